"""Erase users who requested deletion from every table that references them.

A field references an id if its bytes contain the id anywhere, ignoring case. Nothing is parsed, so
malformed messages are searched like any others. Each UUID in a row is extracted and equi-joined to
the requests, which avoids a cross join.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    explode,
    flatten,
    lit,
    posexplode_outer,
    when,
    xxhash64,
    zeroifnull,
)

from rosterflow.functions.ids import uuids_in
from rosterflow.operators.merges import tombstone_user_id
from rosterflow.schemas import POSITION_COLUMNS
from rosterflow.workspace import broadcast_if_small, materialize


@dataclass(frozen=True)
class PiiTableSpec:
    """The key columns, searched columns and send-time column of a table that contains PII.

    Rows sent after a user's latest deletion request are retained. If ``sent`` is None, every row
    that references the user is erased.
    """

    key: Sequence[str]
    searched: Sequence[str]
    sent: str | None
    receipt_column: str


PII_TABLES = {
    "stored_users": PiiTableSpec(["id"], ["id"], None, "erased_stored"),
    "user_writes": PiiTableSpec(["write_id"], ["id"], "kafka_ts", "erased_writes"),
    "user_messages": PiiTableSpec(
        ["topic", *POSITION_COLUMNS],
        ["msg_key", "msg_value"],
        "msg_ts",
        "erased_messages",
    ),
}


def erasure_requests(messages: DataFrame) -> DataFrame:
    """Return each tombstoned ``id`` with the timestamp of its latest tombstone as ``cut_off``."""
    tombstones = messages.select(tombstone_user_id().alias("id"), "msg_ts").dropna()
    return tombstones.groupBy("id").agg(F.max("msg_ts").alias("cut_off"))


def erase_user_data(
    tables: Mapping[str, DataFrame], requests: DataFrame, location: str
) -> DataFrame:
    """Write cleaned copies of the ``PII_TABLES`` as a dataset at ``location`` and verify them.

    The original tables are left for their owner to replace. Returns a receipt, written last, with
    the number of distinct rows erased from each table for each request.
    """
    receipt = materialize(requests, "erasure-requests")
    requests = broadcast_if_small(receipt)
    for name, spec in PII_TABLES.items():
        rows, key_cols = tables[name], list(spec.key)
        rows_to_erase = materialize(
            _find_rows_to_erase(rows, spec, requests), "rows-to-erase"
        )
        keys_to_erase = broadcast_if_small(rows_to_erase.select(key_cols))
        retained = rows.join(keys_to_erase, key_cols, "left_anti").select(rows.columns)
        checksum_observation = Observation()
        retained = retained.observe(
            checksum_observation, *_checksum_aggregates(_row_hash(rows))
        )
        cleaned = materialize(retained, name, f"{location}/{name}.parquet")
        verify_erasure(rows, cleaned, spec, requests, checksum_observation.get)
        erased_counts = (
            rows_to_erase.groupBy("mentioned").count().toDF("id", spec.receipt_column)
        )
        receipt = receipt.join(erased_counts, "id", "left").fillna(
            {spec.receipt_column: 0}
        )
    return materialize(receipt, "receipt", f"{location}/receipt.parquet")


def verify_erasure(
    original: DataFrame,
    cleaned: DataFrame,
    spec: PiiTableSpec,
    requests: DataFrame,
    expected_checksum: dict | None = None,
) -> None:
    """Raise unless ``cleaned`` equals ``original`` minus the rows to erase, counting duplicates.

    ``cleaned`` is searched and checksummed in a single scan. ``expected_checksum`` is the checksum
    of the retained rows, if it was observed during the write; otherwise it is recomputed from
    ``original``.
    """
    references = cleaned.withColumn("content", _row_hash(cleaned)).select(
        "*", posexplode_outer(_referenced_ids(spec)).alias("place", "mentioned")
    )
    hash_once_per_row = when(zeroifnull("place") == 0, col("content"))
    # Avoid null-key skew: rows with no referenced id join on their hash, which never matches an id.
    matches_request = coalesce("mentioned", col("content").cast("string")) == col(
        "request"
    )
    actual = (
        references.join(
            requests.withColumnRenamed("id", "request"), matches_request, "left"
        )
        .agg(
            count_if(matches_request & _is_within_cutoff(spec)).alias("remain"),
            *_checksum_aggregates(hash_once_per_row),
        )
        .first()
        .asDict()
    )
    if actual.pop("remain"):
        raise RuntimeError("rows that had to be erased remain")
    if expected_checksum is None:
        key_cols = list(spec.key)
        keys_to_erase = materialize(
            _find_rows_to_erase(original, spec, requests).select(key_cols),
            "rows-to-erase",
        )
        retained = original.join(
            broadcast_if_small(keys_to_erase), key_cols, "left_anti"
        )
        expected_checksum = (
            retained.agg(*_checksum_aggregates(_row_hash(original))).first().asDict()
        )
    if actual != expected_checksum:
        raise RuntimeError("rows that had to stay were lost or changed")


def _find_rows_to_erase(
    rows: DataFrame, spec: PiiTableSpec, requests: DataFrame
) -> DataFrame:
    """Return the key of each row to erase, once per matching id (``mentioned``)."""
    return (
        rows.withColumn("mentioned", explode(_referenced_ids(spec)))
        .join(requests.withColumnRenamed("id", "mentioned"), "mentioned")
        .filter(_is_within_cutoff(spec))
        .select(*spec.key, "mentioned")
        .distinct()
    )


def _referenced_ids(spec: PiiTableSpec) -> Column:
    """Return the ids in a row to match against erasure requests."""
    ids = flatten(array_compact(array(*map(uuids_in, spec.searched))))
    if "msg_value" in spec.searched:
        # Retain tombstones, or replaying the topic would restore the deleted users.
        return when(col("msg_value").isNotNull(), ids)
    return ids


def _is_within_cutoff(spec: PiiTableSpec) -> Column:
    return col(spec.sent) <= col("cut_off") if spec.sent else lit(True)


def _row_hash(rows: DataFrame) -> Column:
    return xxhash64(*sorted(rows.columns))


def _checksum_aggregates(row_hash: Column) -> list[Column]:
    return [
        count(row_hash).alias("rows"),
        F.sum(row_hash.cast("decimal(38, 0)")).alias("sum"),
    ]
