"""The user table on Apache Cassandra. Needs the Spark Cassandra connector on the classpath."""

import logging
import time
from contextlib import closing
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import get

from rosterflow.operators.groups import latest_per_key
from rosterflow.schemas import PROFILE_FIELDS
from rosterflow.sources.batch_folder import write_and_count
from rosterflow.sources.catalog import TableName

log = logging.getLogger(__name__)

CONNECTOR = "org.apache.spark.sql.cassandra"

# Retry the connection, since the cluster may still be starting up.
MAX_CONNECT_ATTEMPTS = 5
CONNECT_RETRY_DELAY_SECONDS = 5


@dataclass(frozen=True)
class CassandraTable:
    """A table with the 13 user columns and ``id`` as its primary key.

    Hosts and credentials come from the application's ``spark.cassandra.*`` settings.
    """

    name: TableName = TableName()

    def provision(
        self,
        spark: SparkSession,
        replicas: int = 1,
        pause_seconds: float = CONNECT_RETRY_DELAY_SECONDS,
    ) -> "CassandraTable":
        """Create the keyspace and table if missing, using CQL because Spark has no UUID type."""
        profile_columns_ddl = ", ".join(f"{field} text" for field in PROFILE_FIELDS)
        replication = {"class": "SimpleStrategy", "replication_factor": replicas}
        with closing(_connect_with_retries(spark, pause_seconds)) as session:
            session.execute(
                f"CREATE KEYSPACE IF NOT EXISTS {self.name.namespace}"
                f" WITH replication = {replication}"
            )
            session.execute(
                f"CREATE TABLE IF NOT EXISTS {self.name}"
                f" (id uuid PRIMARY KEY, {profile_columns_ddl}, ingested_at timestamp)"
            )
        return self

    def upsert(self, rows: DataFrame, version: Column, batch: str | None = None) -> int:
        """Upsert the latest row for each id and return the number of rows written.

        The first element of ``version``, a timestamp in microseconds, is used as the write time.
        Cassandra resolves conflicts per cell by last-write-wins, so late and replayed batches are
        safe. Deduplicating by id limits a hot key to one write per batch.
        """
        timestamped_df = rows.withColumn("write_time", get(version, 0))
        columns = [*PROFILE_FIELDS, "ingested_at", "write_time"]
        options = {"keyspace": self.name.namespace, "table": self.name.table}
        return write_and_count(
            latest_per_key(timestamped_df, ["id"], columns, version),
            lambda writer: writer.save(
                None, CONNECTOR, "append", writetime="write_time", **options
            ),
        )


def open_session(spark: SparkSession):
    """Open a CQL session through the connector, using the same configuration as the executors."""
    connector = getattr(
        spark._jvm, "com.datastax.spark.connector.cql.CassandraConnector"
    )
    return connector.apply(spark._jsc.getConf()).openSession()


def _connect_with_retries(spark: SparkSession, pause_seconds: float):
    for remaining_attempts in reversed(range(1, MAX_CONNECT_ATTEMPTS)):
        try:
            return open_session(spark)
        except Py4JJavaError:
            log.warning("no answer from Cassandra; %d tries left", remaining_attempts)
            time.sleep(pause_seconds)
    return open_session(spark)
