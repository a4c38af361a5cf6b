"""Jobs that audit a previous consumer's batch history and resume from its offsets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp

from rosterflow.functions.versions import message_version
from rosterflow.operators import consumer_audit
from rosterflow.schemas import MESSAGE_FIELDS, POSITION_COLUMNS
from rosterflow.sources.datasets import get_captured_topic, read_input
from rosterflow.sources.keyed_table import KeyedTable
from rosterflow.streaming.consumer import Consumer
from rosterflow.streaming.deliveries import TRACED_USER_SCHEMA
from rosterflow.streaming.runtime import await_termination, single_run_config
from rosterflow.workspace import materialize, new_scratch_path


def batch_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages that each batch read, kept and dropped, and flag empty batches.

    A message is kept if it has an id in any format. Messages read by several batches count in each.
    """
    messages = get_captured_topic(spark, data_dir).read()
    return consumer_audit.count_rows_per_batch(
        messages, *_read_batches_and_ranges(spark, data_dir)
    )


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the consumer lag and the oldest unread timestamp for each partition.

    Lag is reported in both offsets and messages, which differ when there are offset gaps.
    """
    offsets = consumer_audit.consumer_offsets(
        *_read_batches_and_ranges(spark, data_dir)
    )
    messages = get_captured_topic(spark, data_dir, for_parsing=False).read()
    return consumer_audit.compute_partition_lag(messages, offsets)


def backlog_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the backlog at the start of each batch, to help tune the trigger and rate limit.

    A message is in the backlog from its producer timestamp until the start of the first finished
    batch that included it.
    """
    messages = get_captured_topic(spark, data_dir, for_parsing=False).read()
    return consumer_audit.compute_backlog_per_batch(
        messages, *_read_batches_and_ranges(spark, data_dir)
    )


def recover_lost_rows(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Find users lost in skipped batches and upsert those not superseded by a newer message.

    Returns the latest lost message for each id. The upsert targets the keyed table at ``location``.
    """
    messages = get_captured_topic(spark, data_dir).read()
    lost_users = consumer_audit.lost_users(
        messages, *_read_batches_and_ranges(spark, data_dir)
    )
    lost_users = materialize(lost_users, "lost-users")
    recovered_users = lost_users.filter(~col("superseded")).withColumn(
        "ingested_at", current_timestamp()
    )
    table = KeyedTable(spark, location or new_scratch_path(spark, "recovered-users"))
    table.upsert(recovered_users, message_version())
    return lost_users.drop("msg_ts")


def resume_from_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume from the previous consumer's offsets, streaming to a new table with a new checkpoint.

    Partitions it never consumed are read from the beginning. Each row includes the partition and
    offset of its source message.
    """
    offsets = consumer_audit.consumer_offsets(
        *_read_batches_and_ranges(spark, data_dir)
    )
    unread_messages = get_captured_topic(spark, data_dir, for_parsing=False).stream(
        dict(offsets.collect())
    )
    table = KeyedTable(spark, new_scratch_path(spark, "users"), TRACED_USER_SCHEMA)
    await_termination(Consumer(table).start(unread_messages, single_run_config(spark)))
    return table.read(columns=[*MESSAGE_FIELDS, *POSITION_COLUMNS])


def _read_batches_and_ranges(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_input(spark, data_dir, "sink_batches"), read_input(
        spark, data_dir, "batch_offsets"
    )
