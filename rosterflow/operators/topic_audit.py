"""Topic health checks that do not parse message payloads. Duplicate input rows count once."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, collect_set, count, count_if, struct

from rosterflow.functions.ids import sha256_digest
from rosterflow.functions.times import HOUR, millis_between, period_start
from rosterflow.operators.messages import message_size_bytes
from rosterflow.operators.ordered import (
    SLICE_ROWS,
    SlicedWindowFunction,
    max_preceding,
    offset_slice,
    lag_value,
    with_sliced_window,
)
from rosterflow.schemas import POSITION_COLUMNS


def missing_offsets(messages: DataFrame, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Return each offset gap in a partition, with the timestamps of the messages on either side."""
    windowed = _scan_partitions(
        messages,
        slice_rows,
        offset_before=lag_value("msg_offset"),
        ts_before=lag_value("msg_ts"),
    )
    offset = col("msg_offset")
    prev_offset = col("offset_before")
    return windowed.filter(offset - prev_offset > 1).select(
        "topic",
        "partition_id",
        (prev_offset + 1).alias("first_missing"),
        (offset - 1).alias("last_missing"),
        (offset - prev_offset - 1).alias("missing_offsets"),
        "ts_before",
        col("msg_ts").alias("ts_after"),
    )


def find_late_messages(messages: DataFrame, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Return messages with an older timestamp than a preceding message in the same partition."""
    windowed = _scan_partitions(
        messages, slice_rows, newest_before=max_preceding("msg_ts")
    )
    return windowed.filter(col("msg_ts") < col("newest_before")).select(
        "topic",
        *POSITION_COLUMNS,
        "msg_ts",
        "newest_before",
        millis_between("msg_ts", "newest_before").alias("behind_ms"),
    )


def find_duplicate_payloads(messages: DataFrame) -> DataFrame:
    """Return each duplicated payload in a single topic, identified by its earliest message."""
    value = col("msg_value")
    payloads = (
        messages.filter(value.isNotNull())
        .select(
            sha256_digest(value).alias("payload"),
            message_size_bytes().alias("bytes"),
            *POSITION_COLUMNS,
            "msg_ts",
        )
        .distinct()
        .groupBy("payload", "bytes")
        .agg(
            F.min(struct("msg_ts", *POSITION_COLUMNS)).alias("first"),
            F.max("msg_ts").alias("last_ts"),
            count("*").alias("copies"),
            # The set is bounded by the topic's partition count and avoids a count_distinct shuffle.
            array_size(collect_set("partition_id"))
            .cast("long")
            .alias("partition_count"),
        )
    )
    return payloads.filter(col("copies") > 1).select(
        "first.partition_id",
        "first.msg_offset",
        col("first.msg_ts").alias("first_ts"),
        "last_ts",
        "copies",
        "partition_count",
        (col("bytes") * (col("copies") - 1)).alias("surplus_bytes"),
    )


def compute_hourly_load(messages: DataFrame) -> DataFrame:
    """Count hourly messages and bytes per partition, with each partition's share of its topic."""
    message_sizes = messages.select(
        "topic",
        *POSITION_COLUMNS,
        period_start("msg_ts", HOUR).alias("hour_start"),
        col("msg_key").isNotNull().alias("keyed"),
        message_size_bytes().alias("bytes"),
    )
    hourly_load = (
        message_sizes.distinct()
        .groupBy("topic", "partition_id", "hour_start")
        .agg(
            count("*").alias("messages"),
            count_if("keyed").alias("keyed_messages"),
            F.sum("bytes").alias("value_bytes"),
            F.max("bytes").alias("max_value_bytes"),
        )
    )
    topic_total = F.sum("messages").over(Window.partitionBy("topic", "hour_start"))
    return hourly_load.withColumn("share_of_topic", col("messages") / topic_total)


def _scan_partitions(
    messages: DataFrame, slice_rows: int, **window_functions: SlicedWindowFunction
) -> DataFrame:
    return with_sliced_window(
        messages.select("topic", *POSITION_COLUMNS, "msg_ts").distinct(),
        keys=["topic", "partition_id"],
        order=["msg_offset"],
        slice_by=offset_slice(slice_rows=slice_rows),
        **window_functions,
    )
