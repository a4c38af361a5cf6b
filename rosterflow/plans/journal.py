"""Jobs that load the write journal into tables and derive history from it.

Only writes with a valid UUID id are used, and writes duplicated by a replay are deduplicated.
Writes for an id are ordered by ingestion time, then event time, then journal position.
"""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.types import StructField, StructType

from rosterflow.functions.versions import ingestion_time_version, write_version
from rosterflow.operators import journal, sketches
from rosterflow.schemas import LONG, USER_SCHEMA
from rosterflow.sources.batch_folder import enforce_schema, generate_batch_name
from rosterflow.sources.datasets import read_input
from rosterflow.sources.keyed_table import KeyedTable, merge_action
from rosterflow.workspace import broadcast_if_small, materialize, new_scratch_path

log = logging.getLogger(__name__)

AUDIT_TIMESTAMP = datetime(2025, 2, 20, tzinfo=UTC)


def conform_rows_to_table(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Conform writes to the table's 13-column schema and quarantine those with a non-UUID id.

    Ids are lowercased but never trimmed. ``write_id`` is retained for lineage.
    """
    writes = _read_writes(spark, data_dir)
    materialize(journal.filter_invalid_id_writes(writes), "write-quarantine", location)
    output_schema = StructType([StructField("write_id", LONG), *USER_SCHEMA])
    return enforce_schema(
        journal.filter_valid_id_writes(writes), output_schema
    ).distinct()


def merge_writes_if_newer(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Upsert the journal into the stored rows without letting an older write replace a newer row.

    ``merge_action`` is ``inserted``, ``replaced``, ``stale`` (the stored row is newer) or ``kept``.
    """
    table = KeyedTable(spark, location or new_scratch_path(spark, "users"))
    batch_name = generate_batch_name()
    table.upsert(read_input(spark, data_dir, "stored_users"), ingestion_time_version())
    table.upsert(
        journal.filter_valid_id_writes(_read_writes(spark, data_dir)),
        write_version(),
        batch_name,
    )
    return table.read(merge_action(batch_name))


def load_skipping_failed_batches(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    failures: str | None = None,
) -> DataFrame:
    """Load the journal into a keyed table, recording and skipping batches with an invalid id.

    Batches are atomic, so the valid rows of a failed batch are skipped too. Each load appends its
    failed batches to the ``failures`` directory, which defaults to ``<location>-failed-batches``.
    """
    writes = _read_writes(spark, data_dir)
    load_id = generate_batch_name()
    table = KeyedTable(spark, location or new_scratch_path(spark, "users"))
    failures_path = f"{failures or f'{table.location}-failed-batches'}/load={load_id}"
    failed_batches = materialize(
        journal.failed_batches(writes), "failed-batches", failures_path
    )
    batch_count, row_count = failed_batches.agg(count("*"), F.sum("row_count")).first()
    if batch_count:
        log.error(
            "skipped %d batches with %d rows, listed in %s",
            batch_count,
            row_count,
            failures_path,
        )
    valid_writes = writes.join(
        broadcast_if_small(failed_batches), "batch_no", "left_anti"
    )
    table.upsert(journal.filter_valid_id_writes(valid_writes), write_version(), load_id)
    return table.read()


def compact_write_log(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Compact the journal into a snapshot with one row per user.

    Each row holds the user's latest write, write count and first ingestion time.
    """
    return materialize(
        journal.snapshot(_read_writes(spark, data_dir)), "snapshot", location
    )


def table_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = AUDIT_TIMESTAMP
) -> DataFrame:
    """Rebuild a point-in-time snapshot of the table, for an audit or to roll back a bad load.

    The cutoff applies to ingestion time, not event time.
    """
    return journal.snapshot_as_of(_read_writes(spark, data_dir), moment)


def user_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the field-level changes made by each write, which the table does not retain."""
    return journal.get_field_changes(_read_writes(spark, data_dir))


def user_version_history(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write an SCD Type 2 history table with each user version and its validity interval.

    No-op writes do not create a version. A user's intervals have no overlaps or gaps.
    """
    return materialize(
        journal.build_version_history(_read_writes(spark, data_dir)),
        "user-history",
        location,
    )


def approx_ingest_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily ingestion latency, including messages with invalid ids."""
    return sketches.estimate_daily_latency(_read_writes(spark, data_dir))


def _read_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "user_writes")
