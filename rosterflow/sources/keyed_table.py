"""A primary-key table backed by plain Parquet files."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when
from pyspark.sql.types import ArrayType, StructType

from rosterflow.functions.text import quote_sql_string
from rosterflow.functions.versions import min_version
from rosterflow.operators.groups import latest_per_key
from rosterflow.schemas import BOOLEAN, LONG, STRING, USER_SCHEMA, build_schema
from rosterflow.sources.batch_folder import (
    BatchFolder,
    enforce_schema,
    generate_batch_name,
)
from rosterflow.sources.files import HadoopFileSystem

VERSION_COLUMN = "_version"
DELETED_COLUMN = "_deleted"
BATCH_COLUMN = "_batch"
_METADATA_SCHEMA = build_schema(
    **{VERSION_COLUMN: ArrayType(LONG), DELETED_COLUMN: BOOLEAN, BATCH_COLUMN: STRING}
)

# The directory name ends with the bucket count, which Parquet files do not record.
_SNAPSHOT_DIR_PREFIX = "snapshot-"


@dataclass(frozen=True)
class Snapshot:
    """Parquet files with one row per key, bucketed and sorted by the key."""

    path: str
    buckets: int


class KeyedTable:
    """A merge-on-read table: writes append to a log, and reads take each key's highest version.

    The cost of an upsert therefore depends only on its own rows, not on the table size, and it
    needs no shuffle. The result does not depend on write order or batching.
    ``compact_into`` keeps reads cheap as the log grows.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType = USER_SCHEMA,
        keys: Sequence[str] = ("id",),
    ):
        self.spark = spark
        self.schema = schema
        self.keys = list(keys)
        self._files = HadoopFileSystem(spark, location)
        self.location = self._files.absolute(location)
        self.log = BatchFolder(
            spark, f"{location}/log", StructType([*schema, *_METADATA_SCHEMA])
        )

    def upsert(
        self,
        rows: DataFrame,
        version: Column,
        batch: str | None = None,
        deleted: Column | bool = False,
    ) -> int | None:
        """Insert or replace whole rows, or write tombstones where ``deleted`` is true.

        Columns not in the table schema are dropped. Returns the number of rows written, or
        ``None`` if the named ``batch`` was already written, in which case this is a no-op.
        """
        batch = batch or generate_batch_name()
        return self.log.append(
            _with_metadata_columns(rows, version, batch, deleted), batch
        )

    def restore(self, rows: DataFrame) -> None:
        """Load rows with the minimum version, so that any other write takes precedence."""
        self.upsert(rows, min_version())

    def read(
        self, *aggregates: Column, columns: Sequence[str] | None = None
    ) -> DataFrame:
        """Return the current rows: the keys, then all other columns or only those in ``columns``.

        ``aggregates`` are additional expressions computed over each key's ``history``.
        """
        selected_columns = [*(columns or self.schema.names), DELETED_COLUMN]
        latest_df = reduce(
            DataFrame.union,
            (self._latest(df, selected_columns, aggregates) for df in self._parts()),
        )
        return latest_df.filter(~col(DELETED_COLUMN)).drop(DELETED_COLUMN)

    def history(self) -> DataFrame:
        """Return every stored version of every key, from both the snapshot and the log."""
        reader = self.spark.read.schema(self.log.schema)
        return reader.parquet(self.location, recursiveFileLookup=True)

    def snapshot(self) -> Snapshot | None:
        """Return the base snapshot, or ``None`` if ``compact_into`` did not create this table."""
        for name in self._files.children(self.location):
            if name.startswith(_SNAPSHOT_DIR_PREFIX):
                return Snapshot(
                    f"{self.location}/{name}",
                    int(name.removeprefix(_SNAPSHOT_DIR_PREFIX)),
                )
        return None

    def name_snapshot(self, snapshot: Snapshot, table_name: str) -> None:
        """Register the snapshot in the catalog, the only way to tell Spark about its bucketing."""
        keys = ", ".join(self.keys)
        self.spark.sql(
            f"CREATE TABLE {table_name} ({self.log.schema.toDDL()}) USING parquet"
            f" CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {snapshot.buckets} BUCKETS"
            f" LOCATION {quote_sql_string(snapshot.path)}"
        )

    def compact_into(
        self, location: str, *upserts: tuple[DataFrame, Column]
    ) -> "KeyedTable":
        """Write a compacted copy (a snapshot and an empty log), leaving this table unchanged.

        Versions and tombstones are kept, so late writes resolve the same way in the copy.
        There is one bucket per shuffle partition, so the shuffle that deduplicates the rows also
        buckets them. ``upserts`` are ``(rows, version)`` pairs to merge during the compaction.
        """
        fs = HadoopFileSystem(self.spark, location)
        if fs.exists(location):
            raise FileExistsError(f"{location} exists already")
        compacted = KeyedTable(self.spark, location, self.schema, self.keys)
        num_buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        staging_path = f"{compacted.location}/_staged"
        temp_table = f"rosterflow_{uuid.uuid4().hex}"
        upsert_dfs = [
            enforce_schema(
                _with_metadata_columns(*upsert, generate_batch_name()), self.log.schema
            )
            for upsert in upserts
        ]
        versions_df = reduce(DataFrame.union, upsert_dfs, self.history())

        # Bucketing requires saveAsTable. The table is external, so dropping it keeps its files.
        latest_df = self._latest(versions_df, self.log.schema.names)
        writer = latest_df.repartition(num_buckets, *self.keys).write
        writer.bucketBy(num_buckets, self.keys).sortBy(self.keys).saveAsTable(
            temp_table, "parquet", path=staging_path
        )
        self.spark.sql(f"DROP TABLE {temp_table}")
        fs.rename(
            staging_path, f"{compacted.location}/{_SNAPSHOT_DIR_PREFIX}{num_buckets}"
        )
        return compacted

    def _parts(self) -> list[DataFrame]:
        """Split the history into snapshot-only keys, which need no shuffle, and all other keys."""
        snapshot = self.snapshot()
        temp_table = f"rosterflow_{uuid.uuid4().hex}"
        if not snapshot:
            return [self.history()]
        self.name_snapshot(snapshot, temp_table)
        snapshot_df = self.spark.table(temp_table)
        log_df = self.log.read()
        self.spark.sql(f"DROP TABLE {temp_table}")
        log_keys_df = log_df.select(self.keys).distinct()
        return [
            snapshot_df.join(log_keys_df, self.keys, "left_anti"),
            snapshot_df.join(log_keys_df, self.keys, "left_semi").unionByName(log_df),
        ]

    def _latest(
        self,
        versions_df: DataFrame,
        columns: Sequence[str],
        aggregates: Sequence[Column] = (),
    ) -> DataFrame:
        value_columns = [name for name in columns if name not in self.keys]
        return latest_per_key(
            versions_df, self.keys, value_columns, col(VERSION_COLUMN), *aggregates
        )


def _with_metadata_columns(
    df: DataFrame, version: Column, batch: str, deleted: Column | bool = False
) -> DataFrame:
    return df.withColumns(
        {
            VERSION_COLUMN: version,
            DELETED_COLUMN: lit(deleted),
            BATCH_COLUMN: lit(batch),
        }
    )


def merge_action(batch: str) -> Column:
    """Return an aggregate for ``KeyedTable.read`` that classifies how ``batch`` affected each row.

    One of ``inserted``, ``replaced``, ``stale`` (older version) or ``kept`` (key not in the batch).
    """
    incoming = F.max(when(col(BATCH_COLUMN) == batch, col(VERSION_COLUMN)))
    existing = F.max(
        when(col(BATCH_COLUMN) != batch, struct(VERSION_COLUMN, DELETED_COLUMN))
    )
    return (
        when(incoming.isNull(), "kept")
        .when(incoming < existing[VERSION_COLUMN], "stale")
        .when(existing.isNull() | existing[DELETED_COLUMN], "inserted")
        .otherwise("replaced")
        .alias("merge_action")
    )


def write_count() -> Column:
    """Count writes per key, as a ``KeyedTable.read`` aggregate. Compacted writes count as one."""
    return count("*").alias("writes")
