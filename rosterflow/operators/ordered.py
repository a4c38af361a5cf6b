"""Window functions for skewed keys that are too large for one task.

A regular window sends all rows of a key to one task, and a single user id or Kafka partition can
hold a third of the data. Here each key is split into consecutive slices. One window runs within
each slice, a second runs over one summary row per slice, and the two results are combined.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    struct,
    zeroifnull,
)

from rosterflow.functions.times import floor_div
from rosterflow.workspace import broadcast_if_small, materialize

SLICE_ROWS = 65_536

_SLICE_COLUMN = "_slice"
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function that can be evaluated slice by slice."""

    column: str
    over: Callable[[str, WindowSpec], Column]
    summarise: Callable[[str, Column], Column]
    combine: Callable[[Column, Column], Column]


def lag_value(column: str) -> SlicedWindowFunction:
    """Return the previous row's value. Nulls are unsupported; wrap nullable columns in a struct."""
    return SlicedWindowFunction(
        column, lambda name, window: lag(name).over(window), max_by, coalesce
    )


def lead_value(column: str) -> SlicedWindowFunction:
    """Return the next row's value. The column must not contain nulls."""
    return SlicedWindowFunction(
        column, lambda name, window: lead(name).over(window), min_by, coalesce
    )


def max_preceding(column: str) -> SlicedWindowFunction:
    """Return the maximum over all preceding rows."""
    return SlicedWindowFunction(
        column,
        lambda name, window: F.max(name).over(window.rowsBetween(*_PRECEDING_FRAME)),
        lambda name, _: F.max(name),
        greatest,
    )


def sum_preceding(column: str) -> SlicedWindowFunction:
    """Return the sum over all preceding rows, or 0 for the first row."""
    return SlicedWindowFunction(
        column,
        lambda name, window: F.sum(name).over(window.rowsBetween(*_PRECEDING_FRAME)),
        lambda name, _: F.sum(name),
        lambda slice_sum, carry: zeroifnull(slice_sum) + zeroifnull(carry),
    )


def with_sliced_window(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    slice_by: Column,
    some_keys_whole: bool = False,
    **window_funcs: SlicedWindowFunction,
) -> DataFrame:
    """Add one column per window function, partitioned by ``keys`` and ordered by ``order``.

    Rows with a null key are dropped. ``slice_by`` must be non-decreasing in each key's sort order.
    With ``some_keys_whole``, it may be null for all rows of a key that is small enough not to need
    slicing; such keys skip the second window.
    """
    sliced = rows.withColumn(_SLICE_COLUMN, slice_by)
    # The join below infers these filters on one side only. Filtering both lets them share a scan.
    for key in keys:
        sliced = sliced.filter(col(key).isNotNull())
    slice_key = [*keys, _SLICE_COLUMN]
    slice_window = Window.partitionBy(*slice_key).orderBy(*order)
    summary_window = Window.partitionBy(*keys).orderBy(_SLICE_COLUMN)
    # Avoid a struct for a single column, since it forces sort aggregation over hash aggregation.
    sort_key = struct(*order) if len(order) > 1 else col(order[0])

    summary_input = (
        sliced.filter(col(_SLICE_COLUMN).isNotNull()) if some_keys_whole else sliced
    )
    summaries = summary_input.groupBy(*slice_key).agg(
        *[
            f.summarise(f.column, sort_key).alias(name)
            for name, f in window_funcs.items()
        ]
    )
    carry_values = summaries.select(
        *slice_key,
        struct(
            *[
                f.over(name, summary_window).alias(name)
                for name, f in window_funcs.items()
            ]
        ).alias("_carry"),
    )
    return (
        sliced.withColumns(
            {name: f.over(f.column, slice_window) for name, f in window_funcs.items()}
        )
        .join(carry_values, slice_key, "left")
        .withColumns(
            {n: f.combine(col(n), col(f"_carry.{n}")) for n, f in window_funcs.items()}
        )
        .drop(_SLICE_COLUMN, "_carry")
    )


def offset_slice(column: str = "msg_offset", slice_rows: int = SLICE_ROWS) -> Column:
    """Bucket offsets into slices of at most ``slice_rows`` distinct messages per partition."""
    return floor_div(col(column), slice_rows)


def with_hot_key_slices(
    rows: DataFrame, key: str, order: Sequence[str], slice_rows: int = SLICE_ROWS
) -> DataFrame:
    """Add a ``slice`` column that splits hot keys when ``order`` has no natural boundaries.

    The column is null for keys with at most ``slice_rows`` rows. Rows of larger keys are sorted
    globally and split every ``slice_rows`` rows. They are deduplicated first, because identical
    rows cannot be split across slices. The boundaries depend on sampled range partitioning, so the
    result is materialized rather than recomputed.
    """
    key_counts = rows.groupBy(key).count()
    hot_keys = materialize(
        key_counts.filter(col("count") > slice_rows).select(key), "heavy-keys"
    )
    unsliced = rows.withColumn("slice", lit(None).cast("long"))
    if hot_keys.isEmpty():
        return unsliced
    hot_keys = broadcast_if_small(hot_keys)
    sliced = (
        rows.join(hot_keys, key, "left_semi")
        .distinct()
        .orderBy(key, *order)
        .withColumn("slice", monotonically_increasing_id())
        .withColumn("slice", offset_slice("slice", slice_rows))
    )
    return unsliced.join(hot_keys, key, "left_anti").unionByName(
        materialize(sliced, "heavy-key-rows")
    )
