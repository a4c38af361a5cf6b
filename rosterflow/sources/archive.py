"""Archival of messages that are about to expire under the broker's retention policy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.types import StructField, StructType

from rosterflow.functions.times import HOUR, utc_date
from rosterflow.operators.messages import message_size_bytes
from rosterflow.schemas import DATE, MESSAGE_SCHEMA, POSITION_COLUMNS
from rosterflow.sources.files import HadoopFileSystem

RETENTION_HOURS = 168

_ARCHIVE_SCHEMA = StructType([*MESSAGE_SCHEMA, StructField("msg_date", DATE)])


def filter_expiring_messages(
    messages: DataFrame, retention_hours: int = RETENTION_HOURS
) -> DataFrame:
    """Return the messages sent more than ``retention_hours`` before the latest message."""
    event_time_micros = unix_micros("msg_ts")
    latest_micros = messages.agg(F.max(event_time_micros)).first()[0]
    cutoff_micros = lit(latest_micros).cast("long") - retention_hours * HOUR
    return messages.filter(col("msg_ts") < timestamp_micros(cutoff_micros))


class MessageArchive:
    """A deduplicated archive of raw messages from any topic, partitioned by topic and UTC date."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        HadoopFileSystem(spark, path).make_folder(path)

    def add(self, messages: DataFrame) -> None:
        """Append only the messages that are not yet archived, so reruns are idempotent."""
        incoming = messages.select(
            *MESSAGE_SCHEMA.names, utc_date("msg_ts").alias("msg_date")
        )
        archived = self.read()
        if not archived.isEmpty():
            min_date = incoming.agg(F.min("msg_date")).first()[0]
            recent_archived = archived.filter(col("msg_date") >= lit(min_date))
            incoming = incoming.join(
                recent_archived, ["topic", *POSITION_COLUMNS], "left_anti"
            )
        incoming.distinct().write.partitionBy("topic", "msg_date").parquet(
            self.path, mode="append"
        )

    def read(self) -> DataFrame:
        """Return the archived messages with their ``msg_date``."""
        archived = self.spark.read.schema(_ARCHIVE_SCHEMA).parquet(self.path)
        # Spark reads an empty partition value back as null.
        return archived.fillna({"topic": ""}).select(*_ARCHIVE_SCHEMA.names)

    def manifest(self) -> DataFrame:
        """Return message counts, offset ranges and sizes per topic, date and partition."""
        return (
            self.read()
            .groupBy("topic", "msg_date", "partition_id")
            .agg(
                count("*").alias("messages"),
                count_if(col("msg_value").isNull()).alias("null_values"),
                F.min("msg_offset").alias("min_offset"),
                F.max("msg_offset").alias("max_offset"),
                F.sum(message_size_bytes()).alias("value_bytes"),
            )
        )
