"""Streaming jobs that process the captured user topic until it is drained.

Unless a job reports on the batches themselves, its result is independent of micro-batch boundaries
and of how late messages arrive.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from rosterflow.schemas import DEAD_LETTER_SCHEMA, MESSAGE_FIELDS
from rosterflow.sources import catalog
from rosterflow.sources.arrivals import append_to_topic, split_into_chunks
from rosterflow.sources.batch_folder import BatchFolder
from rosterflow.sources.datasets import get_captured_topic, read_input
from rosterflow.sources.keyed_table import KeyedTable, write_count
from rosterflow.sources.topics import OFFSETS_PER_TRIGGER, FolderTopic, Topic
from rosterflow.streaming import events
from rosterflow.streaming.backlog import Backlog
from rosterflow.streaming.consumer import Consumer
from rosterflow.streaming.deliveries import (
    DELIVERY_SCHEMA,
    TRACED_USER_SCHEMA,
    count_deliveries_per_message,
    summarize_validation_results,
)
from rosterflow.streaming.drills import simulate_crash_and_replay, simulate_restart
from rosterflow.streaming.email_index import EmailIndex
from rosterflow.streaming.monitors import (
    BurstMonitor,
    Monitor,
    RejectRateMonitor,
    SignUpMonitor,
)
from rosterflow.streaming.progress import ProgressLog
from rosterflow.streaming.runtime import await_termination, single_run_config
from rosterflow.workspace import new_scratch_path


def consume_into_user_table(
    spark: SparkSession, topic: Topic, location: str | None = None
) -> DataFrame:
    """Provision the user table, run the consumer over ``topic`` and read the table by name."""
    table_name = catalog.allocate_scratch_table_name(spark)
    table = catalog.provision(
        spark, location or new_scratch_path(spark, "users"), table_name
    )
    await_termination(Consumer(table).start(topic.stream(), single_run_config(spark)))
    return catalog.read_user_table(spark, table_name)


def stream_users_to_table(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Consume the user topic into the keyed user table, keeping the latest message per id.

    Unparseable messages and those with a non-UUID id are dropped. Tombstones are ignored.
    """
    return consume_into_user_table(spark, get_captured_topic(spark, data_dir), location)


def stream_restart_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a graceful stop while input arrives to show restarts cause no loss or duplicates.

    Returns one row per valid message with its delivery count and the run that first delivered it.
    """
    topic, pending_chunks = _create_incremental_topic(spark, data_dir, deliveries=2)

    def append_pending_chunks() -> None:
        for chunk in pending_chunks:
            append_to_topic(topic, chunk)

    table = KeyedTable(spark, new_scratch_path(spark, "deliveries"), DELIVERY_SCHEMA)
    simulate_restart(
        Consumer(table),
        topic,
        new_scratch_path(spark, "checkpoint"),
        append_pending_chunks,
    )
    return count_deliveries_per_message(table.history())


def stream_replay_failed_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a crash between a write and its commit to show that the replay is idempotent.

    Each user's row includes its write count.
    """
    topic = get_captured_topic(spark, data_dir)
    table = KeyedTable(spark, new_scratch_path(spark, "users"))
    simulate_crash_and_replay(
        Consumer(table), topic, new_scratch_path(spark, "checkpoint")
    )
    return table.read(write_count(), columns=MESSAGE_FIELDS)


def stream_dead_letter_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each message to the user table or the dead-letter sink and count both outputs.

    Returns one row per day and validation result. The counts sum to the topic's row count.
    """
    table = KeyedTable(spark, new_scratch_path(spark, "users"), TRACED_USER_SCHEMA)
    dead_letter_sink = BatchFolder(
        spark, new_scratch_path(spark, "dead-letters"), DEAD_LETTER_SCHEMA
    )
    messages = get_captured_topic(spark, data_dir).stream()
    await_termination(
        Consumer(table, dead_letter_sink).start(messages, single_run_config(spark))
    )
    return summarize_validation_results(table.history(), dead_letter_sink.read())


def stream_rate_limited(
    spark: SparkSession, data_dir: str, offsets_per_trigger: int = OFFSETS_PER_TRIGGER
) -> DataFrame:
    """Consume the topic in rate-limited micro-batches and report which batch read each message.

    Each partition is read in offset order, and all messages in a batch share one ingestion time.
    """
    messages = get_captured_topic(spark, data_dir, for_parsing=False).read()
    backlog = Backlog(messages, offsets_per_trigger)
    receipt_sink = BatchFolder(
        spark, new_scratch_path(spark, "receipts"), events.RECEIPT_SCHEMA
    )
    await_termination(
        events.start_receipt_stream(backlog, receipt_sink, single_run_config(spark)),
        backlog.drained,
    )
    return receipt_sink.read()


def stream_progress_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic in four or more batches and report each one's rows, rates and result."""
    topic, pending_chunks = _create_incremental_topic(spark, data_dir, deliveries=4)
    table = KeyedTable(spark, new_scratch_path(spark, "users"))
    with ProgressLog(spark, new_scratch_path(spark, "progress")) as progress:
        consumer = Consumer(table, on_batch=progress.note_write)
        query = consumer.start(
            topic.stream(), replace(single_run_config(spark), every="0 seconds")
        )
        try:
            query.processAllAvailable()
            for chunk in pending_chunks:
                append_to_topic(topic, chunk)
                query.processAllAvailable()
        finally:
            query.stop()
    return progress.read()


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate user events so that each is emitted once, regardless of producer retries.

    Two messages are duplicates if their id, event time and all profile fields are equal.
    """
    sink = BatchFolder(spark, new_scratch_path(spark, "events"), events.EVENT_SCHEMA)
    messages = get_captured_topic(spark, data_dir).stream()
    await_termination(
        events.start_dedup_stream(messages, sink, single_run_config(spark))
    )
    return sink.read()


def stream_email_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a secondary index for email lookups, which the id-keyed table does not support.

    Returns one row per current email, trimmed and lowercased. Superseded emails are removed.
    """
    index = EmailIndex(spark, new_scratch_path(spark, "email-index"))
    await_termination(
        index.start(
            get_captured_topic(spark, data_dir).stream(), single_run_config(spark)
        )
    )
    return index.report()


def stream_reject_rate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the message reject rate over one-hour sliding windows to flag a broken producer."""
    return _run_monitor(
        spark,
        data_dir,
        RejectRateMonitor(spark, new_scratch_path(spark, "reject-rates")),
    )


def stream_update_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of writes to one user, which indicate a retry storm or a looping producer.

    A burst is two or more messages with at most ten minutes between consecutive messages.
    """
    return _run_monitor(
        spark, data_dir, BurstMonitor(spark, new_scratch_path(spark, "bursts"))
    )


def stream_new_and_known_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new sign-ups and updates to existing users separately for each hour."""
    stored_users = read_input(spark, data_dir, "stored_users")
    return _run_monitor(
        spark,
        data_dir,
        SignUpMonitor(stored_users, new_scratch_path(spark, "sign-ups")),
    )


def _create_incremental_topic(
    spark: SparkSession, data_dir: str, deliveries: int
) -> tuple[FolderTopic, list[DataFrame]]:
    """Return a new topic seeded with the first chunk of captured messages, and the other chunks."""
    messages = get_captured_topic(spark, data_dir, for_parsing=False).read()
    first_chunk, *pending_chunks = split_into_chunks(messages, deliveries)
    topic = replace(
        get_captured_topic(spark, data_dir), path=new_scratch_path(spark, "topic")
    )
    append_to_topic(topic, first_chunk)
    return topic, pending_chunks


def _run_monitor(spark: SparkSession, data_dir: str, monitor: Monitor) -> DataFrame:
    await_termination(
        monitor.start(
            get_captured_topic(spark, data_dir).stream(), single_run_config(spark)
        )
    )
    return monitor.report()
