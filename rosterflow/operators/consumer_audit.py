"""Audit what a previous consumer read, wrote and lost, based on its batch history.

``batches`` has one row per micro-batch with its ``outcome``: ``committed``, ``failed`` (nothing
was written, but the offsets advanced) or null (interrupted). ``ranges`` has each batch's offset
range per partition. ``messages`` has the messages of the single topic that was consumed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    coalesce,
    col,
    count_if,
    greatest,
    lit,
    max_by,
    stack,
    struct,
    unix_micros,
    when,
)

from rosterflow.functions.offsets import (
    BLOCK_BITS,
    offset_block_index,
    count_offsets_below,
    offset_bit,
)
from rosterflow.functions.times import MINUTE, floor_div
from rosterflow.operators.messages import extract_valid_users, decode_messages
from rosterflow.operators.ordered import (
    SLICE_ROWS,
    offset_slice,
    with_sliced_window,
    sum_preceding,
)
from rosterflow.operators.ranges import with_min_covering_value
from rosterflow.schemas import POSITION_COLUMNS, PROFILE_FIELDS
from rosterflow.workspace import MAX_BROADCAST_ROWS, broadcast_if_small, materialize


def consumer_offsets(batches: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return the consumer's resume offset per partition, with a broadcast hint if small enough."""
    finished_batches = batches.filter(col("outcome").isNotNull())
    offsets = (
        ranges.join(finished_batches, "batch_id", "left_semi")
        .groupBy("partition_id")
        .agg(F.max("end_offset").alias("consumer_offset"))
    )
    return broadcast_if_small(materialize(offsets, "consumer-offsets"))


def compute_partition_lag(messages: DataFrame, offsets: DataFrame) -> DataFrame:
    """Compute each partition's offset lag and unread message count from ``consumer_offsets``."""
    blocks = (
        messages.join(offsets, "partition_id", "left")
        .groupBy("partition_id", "consumer_offset", offset_block_index())
        .agg(
            F.min("msg_offset").alias("least_offset"),
            F.max("msg_offset").alias("last_offset"),
            bit_or(when(_is_unconsumed(), offset_bit()).otherwise(0)).alias("unread"),
            F.min(when(_is_unconsumed(), col("msg_ts"))).alias("oldest_unread_ts"),
        )
    )
    partitions = blocks.groupBy("partition_id", "consumer_offset").agg(
        F.min("least_offset").alias("least_offset"),
        (F.max("last_offset") + 1).alias("head_offset"),
        F.sum(bit_count("unread")).alias("unread_messages"),
        F.min("oldest_unread_ts").alias("oldest_unread_ts"),
    )
    lag = col("head_offset") - coalesce("consumer_offset", "least_offset")
    return partitions.select(
        "partition_id",
        "head_offset",
        "consumer_offset",
        greatest(lag, lit(0)).alias("offset_lag"),
        "unread_messages",
        "oldest_unread_ts",
    )


def count_rows_per_batch(
    messages: DataFrame,
    batches: DataFrame,
    ranges: DataFrame,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Count the messages that each batch read and how many of them had an id.

    A range's count is the cumulative count at its end minus that at its start, which avoids a range
    join against the messages.
    """
    start = col("start_offset")
    end = col("end_offset")
    bounds = ranges.filter(start < end).select(
        "batch_id",
        "partition_id",
        stack(lit(2), start, lit(-1), end, lit(1)).alias("msg_offset", "sign"),
    )
    bitmasks = decode_messages(messages, fields=()).select(
        *POSITION_COLUMNS,
        offset_bit().alias("read"),
        when(col("id").isNotNull(), offset_bit()).otherwise(0).alias("kept"),
    )
    block_key = ["partition_id", "block"]
    blocks = (
        bitmasks.union(bounds.select(*POSITION_COLUMNS, lit(0), lit(0)))
        .withColumn("block", offset_block_index())
        .groupBy(block_key)
        .agg(bit_or("read").alias("read"), bit_or("kept").alias("kept"))
        .withColumns({"read_count": bit_count("read"), "kept_count": bit_count("kept")})
    )
    cumulative_counts = with_sliced_window(
        materialize(blocks, "offset-blocks"),
        keys=["partition_id"],
        order=["block"],
        slice_by=offset_slice("block", slice_rows),
        read_before=sum_preceding("read_count"),
        kept_before=sum_preceding("kept_count"),
    )

    def count_in_ranges(mask_col: str) -> Column:
        count_below = col(f"{mask_col}_before") + count_offsets_below(
            mask_col, "msg_offset"
        )
        return F.sum(col("sign") * count_below).alias(f"{mask_col}_rows")

    counts = (
        bounds.withColumn("block", offset_block_index())
        .join(cumulative_counts, block_key)
        .groupBy("batch_id")
        .agg(count_in_ranges("read"), count_in_ranges("kept"))
    )
    return (
        batches.select("batch_id", "outcome")
        .join(counts, "batch_id", "left")
        .fillna({"read_rows": 0, "kept_rows": 0})
        .withColumn("dropped_rows", col("read_rows") - col("kept_rows"))
        .withColumn("is_empty", col("kept_rows") == 0)
    )


def compute_backlog_per_batch(
    messages: DataFrame, batches: DataFrame, ranges: DataFrame
) -> DataFrame:
    """Count the messages that had been sent but not yet read at the start of each batch."""
    consumed_ranges = ranges.join(
        batches.filter(col("outcome").isNotNull()), "batch_id"
    )
    sent_messages = messages.select(*POSITION_COLUMNS, "msg_ts").distinct()
    message_times = with_min_covering_value(
        sent_messages, consumed_ranges, "started_at", positions=messages
    )
    sent_at = unix_micros("msg_ts")
    read_at = unix_micros("started_at")

    # A message enters the backlog when it is sent and leaves one microsecond after it is read.
    deltas = message_times.filter(read_at.isNull() | (read_at >= sent_at)).select(
        stack(lit(2), sent_at, lit(1), read_at + 1, lit(-1)).alias("at", "change"),
        lit(False).alias("is_start"),
    )
    batch_starts = batches.select("batch_id", "started_at", read_at.alias("at"))
    timeline = (
        deltas.filter(col("at").isNotNull())
        .union(batch_starts.select("at", lit(0), lit(True)))
        .groupBy("at", "is_start")
        .agg(F.sum("change").alias("change"))
    )
    backlog = with_sliced_window(
        timeline,
        keys=[],
        order=["at", "is_start"],
        slice_by=floor_div(col("at"), MINUTE),
        waiting=sum_preceding("change"),
    )
    return batch_starts.join(backlog.filter("is_start"), "at").select(
        "batch_id", "started_at", "waiting"
    )


def lost_users(
    messages: DataFrame,
    batches: DataFrame,
    ranges: DataFrame,
    broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Return the latest valid message per id that was in a failed batch and never committed.

    It is ``superseded`` if a committed batch wrote a newer message with the same id. Ids and
    positions are enough to determine that, so only the lost messages are fully parsed.
    """
    outcome = col("outcome")
    finished_ranges = ranges.join(
        batches.filter(outcome.isin("committed", "failed")), "batch_id"
    )
    valid_messages = (
        extract_valid_users(messages, fields=())
        .select("id", *POSITION_COLUMNS, "msg_ts")
        .distinct()
    )
    # False sorts before true, so a message in any committed batch is not marked as lost.
    message_outcomes = with_min_covering_value(
        valid_messages,
        finished_ranges.withColumn("lost", outcome == "failed"),
        "lost",
        positions=messages,
    )
    is_lost = col("lost")
    sort_key = struct("msg_ts", *POSITION_COLUMNS)
    losses = (
        message_outcomes.filter(is_lost.isNotNull())
        .groupBy("id")
        .agg(
            count_if(is_lost).alias("lost_messages"),
            F.max(when(is_lost, sort_key)).alias("newest"),
            max_by(~is_lost, sort_key).alias("superseded"),
        )
        .filter(col("lost_messages") > 0)
        .select("id", "lost_messages", "newest.*", "superseded")
    )
    losses = materialize(losses, "losses")

    position_cols = list(POSITION_COLUMNS)
    payloads = _filter_near_offsets(messages, losses, broadcast_rows).select(
        *position_cols, "msg_value"
    )
    latest_lost = payloads.join(losses.drop("id"), position_cols).dropDuplicates(
        position_cols
    )
    return extract_valid_users(latest_lost).select(
        "id", "lost_messages", "msg_ts", *position_cols, *PROFILE_FIELDS, "superseded"
    )


def _filter_near_offsets(
    messages: DataFrame, positions: DataFrame, broadcast_rows: int
) -> DataFrame:
    """Prefilter messages to the offset blocks containing ``positions``, without shuffling them.

    Uses the smallest block size whose block list can be broadcast, or returns all messages if there
    is none. Lost messages occur in contiguous runs, so even a large number of them span few blocks.
    """
    for level in range(64 // BLOCK_BITS):
        block = offset_block_index(levels=level).alias("block")
        blocks = positions.select("partition_id", block).distinct()
        if blocks.count() <= broadcast_rows:
            messages_with_block = messages.select("*", block)
            return messages_with_block.join(
                broadcast(blocks), blocks.columns, "left_semi"
            )
    return messages


def _is_unconsumed() -> Column:
    resume_offset = col("consumer_offset")
    return resume_offset.isNull() | (col("msg_offset") >= resume_offset)
