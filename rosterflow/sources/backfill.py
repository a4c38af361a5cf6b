"""Backfill a keyed table from raw record dumps, bypassing the topic."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp, lit
from pyspark.sql.types import StructField, StructType

from rosterflow.functions.ids import deterministic_uuid
from rosterflow.functions.versions import ingestion_time_version
from rosterflow.operators.publishing import RecordCounter, RunStats
from rosterflow.operators.records import flatten_records, parse_dump_lines
from rosterflow.schemas import LONG, USER_SCHEMA
from rosterflow.sources.keyed_table import KeyedTable

# The user table schema plus the source record id, for lineage.
BACKFILL_SCHEMA = StructType([StructField("record_id", LONG), *USER_SCHEMA])


def backfill(lines: DataFrame, table: KeyedTable) -> RunStats:
    """Upsert the valid records and return the run statistics.

    Ids are derived from the source file and record id, so a rerun overwrites the same rows.
    """
    counter = RecordCounter(parse_dump_lines(lines))
    users = flatten_records(counter.records).withColumns(
        {
            "id": deterministic_uuid(lit("dump"), "source_file", "record_id"),
            "ingested_at": current_timestamp(),
        }
    )
    table.upsert(users, ingestion_time_version())
    return counter.stats()
