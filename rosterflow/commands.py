"""CLI command handlers. Each takes a Spark session and the parsed arguments."""

import inspect
from argparse import Namespace
from contextlib import ExitStack
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rosterflow.plans.registry import discover_jobs
from rosterflow.schemas import DEAD_LETTER_SCHEMA, DUMP_LINE_SCHEMA, RESPONSE_SCHEMA
from rosterflow.sources import catalog
from rosterflow.sources.backfill import backfill as load_dumps
from rosterflow.sources.batch_folder import BatchFolder
from rosterflow.sources.cassandra import CassandraTable
from rosterflow.sources.keyed_table import KeyedTable
from rosterflow.sources.landing import stream_responses
from rosterflow.sources.topics import FolderTopic, KafkaTopic, Topic
from rosterflow.streaming.consumer import Consumer
from rosterflow.streaming.email_index import EmailIndex
from rosterflow.streaming.fetcher import Fetcher
from rosterflow.streaming.monitors import BurstMonitor, Monitor, RejectRateMonitor
from rosterflow.streaming.progress import ProgressLog
from rosterflow.streaming.publisher import Publisher
from rosterflow.streaming.runtime import (
    StreamConfig,
    await_termination,
    run_with_retries,
    stop_on_signals,
)

VIEWS = {
    "reject-rates": RejectRateMonitor,
    "bursts": BurstMonitor,
    "emails": EmailIndex,
}


def fetch(spark: SparkSession, args: Namespace) -> None:
    """Poll the user API on each trigger and write the responses to the landing directory."""
    fetcher = Fetcher(args.url, args.records, args.retries, args.retry_seconds)
    with stop_on_signals() as stop:
        await_termination(
            fetcher.start(spark, args.landing, _build_schedule(args), args.runs), stop
        )


def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish user records from the API responses in the landing directory to the topic."""
    publisher = Publisher(_build_topic(spark, args), not args.random_ids, args.reports)

    def start_query() -> StreamingQuery:
        return publisher.start(
            stream_responses(spark, args.landing, args.format), _build_schedule(args)
        )

    with stop_on_signals() as stop:
        run_with_retries(start_query, args.retries, args.retry_seconds, stop)


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Batch-publish the responses of completed runs; fail if any run had no usable response."""
    responses_df = spark.read.schema(RESPONSE_SCHEMA).parquet(
        args.responses, recursiveFileLookup=True
    )
    runs_df = Publisher(_build_topic(spark, args), stable_ids=True).publish_runs(
        responses_df, args.report
    )
    if failed_count := runs_df.filter("run_status = 'failed'").count():
        raise SystemExit(
            f"{failed_count} runs had no usable response; see {args.report}"
        )


def consume(spark: SparkSession, args: Namespace) -> None:
    """Upsert the topic's messages into the user table, creating it if it does not exist."""
    if args.cassandra:
        table = CassandraTable(_build_table_name(args)).provision(spark, args.replicas)
    else:
        table = _provision_user_table(spark, args)
    dead_letters = args.dead_letters and BatchFolder(
        spark, args.dead_letters, DEAD_LETTER_SCHEMA
    )
    with stop_on_signals() as stop, ExitStack() as listeners:
        progress_log = args.progress and listeners.enter_context(
            ProgressLog(spark, args.progress)
        )
        on_batch = progress_log.note_write if progress_log else None
        consumer = Consumer(table, dead_letters, args.skip_failed_batches, on_batch)
        await_termination(consumer.start(*_open_topic_stream(spark, args)), stop)


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Load raw record dumps directly into the user table; reruns add no duplicate users."""
    lines_df = spark.read.schema(DUMP_LINE_SCHEMA).parquet(args.dumps)
    print(load_dumps(lines_df, _provision_user_table(spark, args)))


def follow(spark: SparkSession, args: Namespace) -> None:
    """Maintain a streaming view of the topic: reject rates, bursts or the email index."""
    if args.lateness and not issubclass(VIEWS[args.view], Monitor):
        raise ValueError(f"{args.view} keeps no stream state for --lateness to bound")
    options = {"lateness": args.lateness} if args.lateness else {}
    view = VIEWS[args.view](spark, args.location, **options)
    with stop_on_signals() as stop:
        await_termination(view.start(*_open_topic_stream(spark, args)), stop)


def report(spark: SparkSession, args: Namespace) -> None:
    """Show the current results of a view maintained by the follow command."""
    _output_result(VIEWS[args.view](spark, args.location).report(), args)


def preview(spark: SparkSession, args: Namespace) -> None:
    """Show the id, name and email of a few users."""
    _provision_user_table(spark, args)
    _output_result(catalog.preview(spark, _build_table_name(args), args.rows), args)


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run a Spark SQL query in the user table's namespace."""
    _provision_user_table(spark, args)
    _output_result(
        catalog.query_in_namespace(spark, _build_table_name(args), args.query), args
    )


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the user table into a new location and register it there; stop the consumer first."""
    catalog.register_table(
        spark,
        _provision_user_table(spark, args).compact_into(args.into),
        _build_table_name(args),
    )


def run(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in job on a dataset."""
    job = discover_jobs()[args.job]
    if args.location and "location" not in inspect.signature(job).parameters:
        raise ValueError(
            f"{args.job} takes no --location; save its result with --output"
        )
    options = {"location": args.location} if args.location else {}
    _output_result(job(spark, args.data, **options), args)


def _output_result(result_df: DataFrame, args: Namespace) -> None:
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.rows, truncate=args.width)


def _build_topic(spark: SparkSession, args: Namespace) -> Topic:
    if args.topic_folder:
        fail_on_data_loss = args.fail_on_data_loss is not False
        return FolderTopic(
            spark,
            args.topic_folder,
            args.topic,
            args.files_per_trigger,
            fail_on_data_loss,
        )
    return KafkaTopic(
        spark,
        args.brokers,
        args.topic,
        args.offsets_per_trigger,
        bool(args.fail_on_data_loss),
        dict(args.kafka_option),
    )


def _build_schedule(args: Namespace) -> StreamConfig:
    return StreamConfig(args.checkpoint, None if args.once else args.every)


def _open_topic_stream(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, StreamConfig]:
    topic = _build_topic(spark, args)
    stream_config = _build_schedule(args)
    if args.topic_folder:
        stream_config = replace(
            stream_config, lost_files="fail" if topic.fail_on_data_loss else "log"
        )
    return topic.stream(), stream_config


def _build_table_name(args: Namespace) -> catalog.TableName:
    return catalog.TableName(args.namespace, args.table)


def _provision_user_table(spark: SparkSession, args: Namespace) -> KeyedTable:
    return catalog.provision(spark, args.location, _build_table_name(args))
