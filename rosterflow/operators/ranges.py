"""Range join between messages and offset ranges that avoids a Cartesian product.

Offsets are bucketed hierarchically: blocks of 64 offsets, then blocks of 64 blocks, and so on. At
each level, a range produces segments only in the blocks where it starts and ends; the blocks in
between are handled by the next level up. Each message then needs one block lookup per level.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    struct,
    transform,
    when,
)

from rosterflow.functions.offsets import BLOCK_SIZE, BLOCK_BITS, offset_block_index

_BLOCK_KEY = ["partition_id", "_level", "_block"]


def with_min_covering_value(
    df: DataFrame,
    ranges: DataFrame,
    value_column: str,
    positions: DataFrame | None = None,
) -> DataFrame:
    """Add the minimum ``value_column`` among the ranges covering each row's position, or null.

    A range covers the offsets from ``start_offset`` (inclusive) to ``end_offset`` (exclusive) in
    its ``partition_id``. Ranges may overlap and have any width: cost scales with the number of
    rows and of ranges, not their product. ``df`` should be unique by position to keep blocks
    small. ``positions`` is an optional, cheaper source that includes every position in ``df``.
    """
    start = col("start_offset")
    end = col("end_offset")
    intervals = ranges.filter(start < end).select(
        "partition_id",
        start.alias("low"),
        (end - 1).alias("high"),
        col(value_column).alias("value"),
    )
    segments = _pieces(intervals, levels=[0])
    max_block_span = (
        intervals.agg(
            F.max(offset_block_index("high") - offset_block_index("low"))
        ).first()[0]
        or 0
    )
    if max_block_span > 1:
        levels = range(1, max_block_span.bit_length() // BLOCK_BITS + 2)
        position_source = df if positions is None else positions
        segments = segments.unionByName(
            _get_covered_blocks(position_source, intervals, levels)
        )
    return (
        df.withColumn("_block", offset_block_index())
        .join(
            _aggregate_by_block(segments).drop("_level"),
            ["partition_id", "_block"],
            "left",
        )
        .withColumn(value_column, _min_covering_value(col("msg_offset")))
        .drop("_block", "_pieces")
    )


def _pieces(intervals: DataFrame, levels: Sequence[int]) -> DataFrame:
    """Split intervals into segments at ``levels``, with ``low`` and ``high`` in per-level units."""
    level = col("_level")
    low = col("low")
    high = col("high")
    # The units containing an interval's endpoints may be partly covered; lower levels handle them.
    margin = least(level, lit(1))
    block_start = col("_block") * BLOCK_SIZE
    return (
        intervals.withColumn("_level", explode(lit(list(levels))))
        .withColumns(
            {
                "low": offset_block_index(low, level) + margin,
                "high": offset_block_index(high, level) - margin,
            }
        )
        .filter(low <= high)
        .withColumn(
            "_block", explode(array(offset_block_index(low), offset_block_index(high)))
        )
        .withColumns(
            {
                "low": greatest(low, block_start),
                "high": least(high, block_start + (BLOCK_SIZE - 1)),
            }
        )
    )


def _get_covered_blocks(
    positions: DataFrame, intervals: DataFrame, levels: Sequence[int]
) -> DataFrame:
    """Return one level-0 segment for each block of messages that lies fully inside an interval."""
    block = col("block")
    unit_index = offset_block_index(block, col("_level") - 1)
    block_start = block * BLOCK_SIZE
    return (
        positions.select("partition_id", offset_block_index().alias("block"))
        .distinct()
        .withColumn("_level", explode(lit(list(levels))))
        .withColumn("_block", offset_block_index(unit_index))
        .join(_aggregate_by_block(_pieces(intervals, levels)), _BLOCK_KEY)
        .groupBy("partition_id", block)
        .agg(F.min(_min_covering_value(unit_index)).alias("value"))
        .withColumns(
            {
                "_level": lit(0),
                "low": block_start,
                "high": block_start + (BLOCK_SIZE - 1),
            }
        )
        .withColumnRenamed("block", "_block")
    )


def _aggregate_by_block(segments: DataFrame) -> DataFrame:
    """Collect each block's segments into an array.

    Segments with equal bounds are merged first, so each array has under ``BLOCK_SIZE``^2 entries.
    """
    return (
        segments.groupBy(*_BLOCK_KEY, "low", "high")
        .agg(F.min("value").alias("value"))
        .groupBy(*_BLOCK_KEY)
        .agg(collect_list(struct("low", "high", "value")).alias("_pieces"))
    )


def _min_covering_value(unit_index: Column) -> Column:
    def value_if_covered(segment: Column) -> Column:
        return when(unit_index.between(segment.low, segment.high), segment.value)

    return array_min(transform("_pieces", value_if_covered))
