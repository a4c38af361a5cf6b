"""Row versions for conflict resolution: for each key, the write with the highest version wins.

A version is an array of integers compared lexicographically, so a keyed table can order writes
without knowing their source.
"""

from pyspark.sql import Column
from pyspark.sql.functions import array, lit, unix_micros


def message_version() -> Column:
    """Version messages by event time, then partition and offset."""
    return array(unix_micros("msg_ts"), "partition_id", "msg_offset")


def write_version() -> Column:
    """Version journal rows by ingestion time, then event time, then write id."""
    return array(unix_micros("ingested_at"), unix_micros("kafka_ts"), "write_id")


def event_time_version() -> Column:
    """Version journal rows by event time, so they are comparable with the consumer's messages.

    Journal rows have no partition or offset. On equal event times they rank below any message,
    and ties between journal rows are broken by ingestion order.
    """
    sentinel_partition = lit(-1).cast("long")
    return array(
        unix_micros("kafka_ts"),
        sentinel_partition,
        unix_micros("ingested_at"),
        "write_id",
    )


def ingestion_time_version() -> Column:
    """Version rows by ingestion time only.

    Ranks below a journal write with the same ingestion time. A null time ranks lowest.
    """
    return array(unix_micros("ingested_at"))


def min_version() -> Column:
    """Return the lowest possible version, for rows that any write may overwrite."""
    return array().cast("array<long>")
