"""Register and query the user table in the Spark SQL catalog."""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from rosterflow.functions.text import quote_sql_string
from rosterflow.schemas import USER_NAMESPACE, USER_SCHEMA, USER_TABLE
from rosterflow.sources.keyed_table import DELETED_COLUMN, VERSION_COLUMN, KeyedTable
from rosterflow.workspace import new_scratch_path

PREVIEW_COLUMNS = ("id", "first_name", "last_name", "email")
PREVIEW_ROWS = 10

_WRITES_PER_PREVIEWED_ROW = 10
_LOCATION_PROPERTY = "rosterflow.location"
_SCRATCH_COMMENT = "rosterflow scratch namespace"


@dataclass(frozen=True)
class TableName:
    """The qualified SQL name of the user table."""

    namespace: str = USER_NAMESPACE
    table: str = USER_TABLE

    def __post_init__(self):
        for part in (self.namespace, self.table):
            if not re.fullmatch(r"[A-Za-z_]\w*", part, re.ASCII):
                raise ValueError(f"not a plain SQL name: {part!r}")

    def __str__(self) -> str:
        return f"{self.namespace}.{self.table}"


def provision(
    spark: SparkSession, location: str, name: TableName = TableName()
) -> KeyedTable:
    """Create the namespace and the keyed user table if missing, and return the table.

    ``name`` is a view of the 13 user columns over the tables ``<name>_log`` and, after a
    compaction, ``<name>_snapshot``. An existing table keeps its rows and location, so this is
    safe to call on every job start.
    """
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {name.namespace}")
    if spark.catalog.tableExists(str(name)):
        return KeyedTable(spark, _get_table_location(spark, name))
    table = KeyedTable(spark, location)
    register_table(spark, table, name)
    return table


def register_table(
    spark: SparkSession, table: KeyedTable, name: TableName = TableName()
) -> None:
    """Register ``table`` (e.g. a compacted copy) as ``name``, keeping any previous table's files."""
    _unregister_tables(spark, f"{name}_log", f"{name}_snapshot")
    columns_ddl = table.log.schema.toDDL()
    spark.sql(
        f"CREATE TABLE {name}_log ({columns_ddl}) USING parquet"
        f" OPTIONS (recursiveFileLookup true) LOCATION {quote_sql_string(table.log.path)}"
    )
    # Spark applies the rank limit of one before the shuffle, so a hot key does not skew one task.
    # Unlike max_by over a struct, this also allows column pruning.
    latest_query = f"""
        SELECT * EXCEPT (recency)
        FROM (
            SELECT *, row_number() OVER (PARTITION BY id ORDER BY {VERSION_COLUMN} DESC) AS recency
            FROM {name}_log
        )
        WHERE recency = 1
    """
    if snapshot := table.snapshot():
        table.name_snapshot(snapshot, f"{name}_snapshot")
        # Only the log is shuffled, to match the snapshot's bucketing.
        latest_query = f"""
            WITH logged AS ({latest_query})
            SELECT * FROM {name}_snapshot AS kept
            ANTI JOIN logged ON logged.id = kept.id AND logged.{VERSION_COLUMN} >= kept.{VERSION_COLUMN}
            UNION ALL
            SELECT * FROM logged
            ANTI JOIN {name}_snapshot AS kept
                ON logged.id = kept.id AND logged.{VERSION_COLUMN} < kept.{VERSION_COLUMN}
        """
    spark.sql(
        f"CREATE OR REPLACE VIEW {name}"
        f" TBLPROPERTIES ('{_LOCATION_PROPERTY}' = {quote_sql_string(table.location)})"
        f" AS SELECT {', '.join(USER_SCHEMA.names)} FROM ({latest_query}) WHERE NOT {DELETED_COLUMN}"
    )


def register_parquet_files(
    spark: SparkSession, path: str, name: TableName = TableName()
) -> None:
    """Register existing Parquet files (one row per user) as an external user table."""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {name.namespace}")
    spark.catalog.createTable(str(name), path, "parquet", USER_SCHEMA)


def read_user_table(spark: SparkSession, name: TableName = TableName()) -> DataFrame:
    """Read the user table, refreshing it first to pick up writes from other sessions."""
    spark.catalog.refreshTable(str(name))
    return spark.table(str(name))


def query_in_namespace(spark: SparkSession, name: TableName, query: str) -> DataFrame:
    """Run SQL that uses the table's unqualified name, then restore the session's namespace."""
    previous_namespace = spark.catalog.currentDatabase()
    spark.sql(f"USE {name.namespace}")
    try:
        spark.catalog.refreshTable(name.table)
        return spark.sql(query)
    finally:
        spark.catalog.setCurrentDatabase(previous_namespace)


def preview(
    spark: SparkSession, name: TableName = TableName(), num_rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the id, name and email of up to ``num_rows`` arbitrary users.

    For a keyed table, candidate ids are selected first so that only their versions are read and
    deduplicated. Falls back to the full table only if too few candidates still exist.
    """
    query = f"SELECT {', '.join(PREVIEW_COLUMNS)} FROM {name.table}"
    users_df = query_in_namespace(spark, name, query)
    if location := _get_table_properties(spark, name).get(_LOCATION_PROPERTY):
        written_ids_df = (
            KeyedTable(spark, location)
            .history()
            .filter(f"NOT {DELETED_COLUMN}")
            .select("id")
        )
        candidate_ids = [
            row.id for row in written_ids_df.take(num_rows * _WRITES_PER_PREVIEWED_ROW)
        ]
        sample_df = users_df.filter(users_df.id.isin(set(candidate_ids))).limit(
            num_rows
        )
        if (
            len(candidate_ids) < num_rows * _WRITES_PER_PREVIEWED_ROW
            or sample_df.count() == num_rows
        ):
            return sample_df
    return users_df.limit(num_rows)


def allocate_scratch_table_name(spark: SparkSession) -> TableName:
    """Return an available name for a single job's temporary user table in the workspace.

    The default name is used, or reclaimed from an earlier job, only if this function created its
    namespace. Otherwise it falls back to ``<namespace>_scratch``. Reclaiming a name drops catalog
    entries only; the data files are kept.
    """
    for namespace in (USER_NAMESPACE, f"{USER_NAMESPACE}_scratch"):
        spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {namespace} "
            f"COMMENT '{_SCRATCH_COMMENT}' LOCATION {quote_sql_string(new_scratch_path(spark, 'namespace'))}"
        )
        if spark.catalog.getDatabase(namespace).description == _SCRATCH_COMMENT:
            name = TableName(namespace)
            _unregister_tables(spark, str(name))
            return name
    raise RuntimeError(
        f"namespaces {USER_NAMESPACE} and {USER_NAMESPACE}_scratch are both in use"
    )


def _unregister_tables(spark: SparkSession, *names: str) -> None:
    for name in filter(spark.catalog.tableExists, names):
        table_type = spark.catalog.getTable(name).tableType
        if table_type not in ("VIEW", "EXTERNAL"):
            raise RuntimeError(
                f"{name} is a managed table; dropping it would delete its files"
            )
        spark.sql(f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} {name}")


def _get_table_properties(spark: SparkSession, name: TableName) -> dict[str, str]:
    return dict(spark.sql(f"SHOW TBLPROPERTIES {name}").collect())


def _get_table_location(spark: SparkSession, name: TableName) -> str:
    properties = _get_table_properties(spark, name)
    if _LOCATION_PROPERTY not in properties:
        raise RuntimeError(f"{name} exists, but is not a keyed user table")
    return properties[_LOCATION_PROPERTY]
