"""Build snapshots and change history from the table writer's write journal.

Rows with the same ``write_id`` are duplicates from a replayed batch. The writes for each id are
applied in ``WRITE_ORDER``.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    lower,
    struct,
)

from rosterflow.functions.ids import is_uuid
from rosterflow.functions.versions import write_version
from rosterflow.operators.groups import latest_per_key
from rosterflow.operators.ordered import (
    SLICE_ROWS,
    lead_value,
    lag_value,
    with_sliced_window,
    sum_preceding,
    with_hot_key_slices,
)
from rosterflow.schemas import PROFILE_FIELDS

WRITE_ORDER = ("ingested_at", "kafka_ts", "write_id")


def filter_valid_id_writes(writes: DataFrame) -> DataFrame:
    """Return the writes whose id is a UUID, with the id lowercased to match the table."""
    return writes.filter(is_uuid(col("id"))).withColumn("id", lower("id"))


def filter_invalid_id_writes(writes: DataFrame) -> DataFrame:
    """Return the distinct writes that the table would reject for an invalid id."""
    return writes.filter(~is_uuid(col("id"))).distinct()


def failed_batches(writes: DataFrame) -> DataFrame:
    """Return the batches that contain a rejected write, with total and invalid row counts."""
    return (
        writes.groupBy("batch_no")
        .agg(
            count("*").alias("row_count"),
            count_if(~is_uuid(col("id"))).alias("bad_rows"),
        )
        .filter(col("bad_rows") > 0)
    )


def snapshot(writes: DataFrame) -> DataFrame:
    """Return the latest write for each id, with its write count and first ingestion time."""
    valid_writes = filter_valid_id_writes(writes)
    latest = latest_per_key(
        valid_writes, ["id"], [*PROFILE_FIELDS, *WRITE_ORDER], write_version()
    )
    # Aggregate separately to keep profile columns out of the distinct count's second shuffle.
    counts = valid_writes.groupBy("id").agg(
        count_distinct("write_id").alias("writes"),
        F.min("ingested_at").alias("first_ingested_at"),
    )
    return latest.join(counts, "id")


def snapshot_as_of(writes: DataFrame, moment: datetime) -> DataFrame:
    """Return the table as of ``moment``, with the number of later writes for each row."""
    if moment.tzinfo is None:
        raise ValueError("moment needs a time zone")
    valid_writes = filter_valid_id_writes(writes)
    is_ingested = col("ingested_at") <= lit(moment)
    columns = [*PROFILE_FIELDS, "ingested_at"]
    latest = latest_per_key(
        valid_writes.filter(is_ingested), ["id"], columns, write_version()
    )
    later_counts = (
        valid_writes.filter(~is_ingested)
        .groupBy("id")
        .agg(count_distinct("write_id").alias("later_writes"))
    )
    return latest.join(later_counts, "id", "left").fillna({"later_writes": 0})


def get_field_changes(writes: DataFrame, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Return one row per write and changed profile field, with the old and new values."""
    updates = _drop_noop_writes(writes, slice_rows).filter(col("before").isNotNull())
    field_values = [
        struct(
            lit(name).alias("field_name"),
            col(f"before.{name}").alias("old_value"),
            col(f"profile.{name}").alias("new_value"),
        )
        for name in PROFILE_FIELDS
    ]
    return (
        updates.select("write_id", "id", "ingested_at", inline(array(*field_values)))
        .filter(_is_distinct_from("old_value", "new_value"))
        .select("write_id", "field_name", "id", "ingested_at", "old_value", "new_value")
    )


def build_version_history(writes: DataFrame, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Build an SCD Type 2 history: every version of each user with its validity period."""
    versions = with_sliced_window(
        _drop_noop_writes(writes, slice_rows).withColumn("one", lit(1)),
        keys=["id"],
        order=WRITE_ORDER,
        slice_by=col("slice"),
        some_keys_whole=True,
        earlier_versions=sum_preceding("one"),
        valid_to=lead_value("ingested_at"),
    )
    return versions.select(
        "id",
        (col("earlier_versions") + 1).alias("version_no"),
        "profile.*",
        col("ingested_at").alias("valid_from"),
        "valid_to",
        col("valid_to").isNull().alias("is_current"),
    )


def _drop_noop_writes(writes: DataFrame, slice_rows: int) -> DataFrame:
    """Keep each id's first write and those whose ``profile`` differs from the previous one.

    The previous profile is added as ``before``. Duplicate writes sort next to each other and
    compare equal, so no separate deduplication step is needed.
    """
    profiles = filter_valid_id_writes(writes).select(
        "id", *WRITE_ORDER, struct(*PROFILE_FIELDS).alias("profile")
    )
    with_previous = with_sliced_window(
        with_hot_key_slices(profiles, "id", WRITE_ORDER, slice_rows),
        keys=["id"],
        order=WRITE_ORDER,
        slice_by=col("slice"),
        some_keys_whole=True,
        before=lag_value("profile"),
    )
    return with_previous.filter(_is_distinct_from("before", "profile"))


def _is_distinct_from(left: str, right: str) -> Column:
    return ~col(left).eqNullSafe(col(right))
