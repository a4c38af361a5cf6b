"""Message topics: a Kafka topic, or a directory of Parquet files that emulates one.

Both return ``MESSAGE_SCHEMA`` rows plus ``headers``, and both send rows that have ``msg_value``
and ``headers``. Messages are sent without a key.
"""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    zeroifnull,
)
from pyspark.sql.types import StructField, StructType

from rosterflow.functions.offsets import OffsetRange, in_offset_ranges
from rosterflow.schemas import (
    HEADERS_TYPE,
    MESSAGE_SCHEMA,
    POSITION_COLUMNS,
    USER_TOPIC,
)
from rosterflow.sources.batch_folder import (
    BatchFolder,
    generate_batch_name,
    write_and_count,
)
from rosterflow.sources.files import HadoopFileSystem

OFFSETS_PER_TRIGGER = 10_000
OFFSETS_PER_TASK = 100_000
BYTES_PER_CORE_PER_TRIGGER = 256 * 2**20

# Without this, a file stream silently skips new files whose modification time is over a week old.
NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "36500d"}

# Delivery: wait for all replicas, retry five times, batch for 10 ms or up to 32 KiB.
PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.retries": "5",
    "kafka.linger.ms": "10",
    "kafka.batch.size": "32768",
}

TOPIC_SCHEMA = StructType([*MESSAGE_SCHEMA, StructField("headers", HEADERS_TYPE)])

# monotonically_increasing_id() stores the row index within its task in the low 33 bits.
_ROWS_PER_TASK = 2**33

# Starting offset per partition; None means the earliest offset.
PartitionOffsets = Mapping[int, int | None]

_KAFKA_EARLIEST = -2


class Topic(Protocol):
    """The topic interface used by the publisher and the consumer."""

    def read(self) -> DataFrame:
        """Read the messages currently in the topic."""

    def stream(self, start: PartitionOffsets | None = None) -> DataFrame:
        """Return a rate-limited stream from ``start``, or from the earliest offsets by default."""

    def send(self, messages: DataFrame, batch_name: str) -> int | None:
        """Send ``messages`` and return their count, or ``None`` if the batch was already sent."""


def get_max_bytes_per_trigger(spark: SparkSession) -> int:
    """Return a micro-batch size for file streams that is just large enough to use every core."""
    return spark.sparkContext.defaultParallelism * BYTES_PER_CORE_PER_TRIGGER


@dataclass(frozen=True)
class FolderTopic:
    """The topic ``name``, backed by the Parquet files under ``path``.

    A stream fails if a file expires while its batch is being read, unless ``fail_on_data_loss`` is
    disabled. ``tasks`` repartitions the input into that many partitions, for when there are too
    few files to use all cores.
    """

    spark: SparkSession
    path: str
    name: str = USER_TOPIC
    files_per_trigger: int | None = None
    fail_on_data_loss: bool = True
    tasks: int | None = None

    def read(self) -> DataFrame:
        return self._load(self.spark.read)

    def stream(self, start: PartitionOffsets | None = None) -> DataFrame:
        """Stream from ``start``, skipping earlier row groups. Unlisted partitions are read fully."""
        if self.files_per_trigger:
            rate_limit = {"maxFilesPerTrigger": self.files_per_trigger}
        else:
            rate_limit = {"maxBytesPerTrigger": get_max_bytes_per_trigger(self.spark)}
        reader = self.spark.readStream.option(
            "ignoreMissingFiles", not self.fail_on_data_loss
        )
        return self._load(
            reader.options(**rate_limit, **NO_FILE_AGE_LIMIT_OPTIONS), start
        )

    def send(self, messages: DataFrame, batch_name: str) -> int | None:
        """Append messages, with each task continuing the offsets of one topic partition.

        Supports only one writer at a time. The next offsets are stored separately from the
        messages, so they outlive expired batches. They are committed before the batch becomes
        visible, so a crash can leave a gap but never reuses an offset.
        """
        folder = BatchFolder(self.spark, self.path, TOPIC_SCHEMA)
        fs = self._files()
        fs.make_folder(offsets_dir := f"{self.path}/_next_offsets")
        num_commits = fs.count_children(offsets_dir)
        if num_commits:
            offsets = json.loads(fs.read_text(f"{offsets_dir}/{num_commits - 1}"))
        else:
            offsets = (
                _advance_offsets([], self.read())
                if fs.count_children(self.path) > 1
                else []
            )

        def commit_offsets(written_df: DataFrame) -> None:
            staging_path = f"{self.path}/_staged/{generate_batch_name()}"
            fs.write_text(
                staging_path, json.dumps(_advance_offsets(offsets, written_df))
            )
            fs.rename(staging_path, f"{offsets_dir}/{num_commits}")

        next_offsets = from_json(lit(json.dumps(offsets)), "array<long>")
        first_offset = zeroifnull(get(next_offsets, spark_partition_id()))
        row_in_task = monotonically_increasing_id().bitwiseAND(_ROWS_PER_TASK - 1)
        records_df = messages.withColumns(
            {
                "msg_key": lit(None).cast("binary"),
                "topic": lit(self.name),
                "partition_id": spark_partition_id().cast("long"),
                "msg_offset": row_in_task + first_offset,
                "msg_ts": current_timestamp(),
                "ts_type": lit(0),
            }
        )
        return folder.append(records_df, batch_name, commit_offsets)

    def fill(self, messages: DataFrame) -> int:
        """Bulk-load a new topic from messages with partitions and offsets; return their count."""
        if self._files().exists(self.path):
            raise FileExistsError(f"{self.path} exists already")
        return BatchFolder(self.spark, self.path, TOPIC_SCHEMA).append(
            messages, generate_batch_name()
        )

    def _files(self) -> HadoopFileSystem:
        return HadoopFileSystem(self.spark, self.path)

    def _load(self, reader, start: PartitionOffsets | None = None) -> DataFrame:
        scan_df = reader.schema(TOPIC_SCHEMA).parquet(
            self.path, recursiveFileLookup=True
        )
        messages = scan_df.filter(col("topic") == self.name)
        if start_ranges := [
            OffsetRange(*item) for item in (start or {}).items() if item[1] is not None
        ]:
            has_start_offset = col("partition_id").isin(
                [r.partition for r in start_ranges]
            )
            messages = messages.filter(
                in_offset_ranges(start_ranges) | ~has_start_offset
            )
        return (
            messages.repartition(self.tasks, *POSITION_COLUMNS)
            if self.tasks
            else messages
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka cluster. Requires the ``spark-sql-kafka-0-10`` package.

    ``options``, such as security settings, are passed to the connector for both reads and writes.
    """

    spark: SparkSession
    brokers: str
    name: str = USER_TOPIC
    offsets_per_trigger: int = OFFSETS_PER_TRIGGER
    fail_on_data_loss: bool = False
    options: dict[str, str] = field(default_factory=dict)

    def read(self) -> DataFrame:
        return self._load(self.spark.read)

    def stream(self, start: PartitionOffsets | None = None) -> DataFrame:
        """Stream the topic. The connector requires ``start``, if given, to list every partition."""
        stream_options = {"maxOffsetsPerTrigger": self.offsets_per_trigger}
        if start:
            offsets = {
                partition: _KAFKA_EARLIEST if offset is None else offset
                for partition, offset in start.items()
            }
            stream_options["startingOffsets"] = json.dumps({self.name: offsets})
        return self._load(self.spark.readStream, **stream_options)

    def send(self, messages: DataFrame, batch_name: str) -> int | None:
        """Send with at-least-once delivery: the broker does not deduplicate a replayed batch."""
        options = {
            "kafka.bootstrap.servers": self.brokers,
            "topic": self.name,
        } | PRODUCER_OPTIONS
        records_df = messages.select(col("msg_value").alias("value"), "headers")
        return write_and_count(
            records_df,
            lambda writer: writer.save(
                None, "kafka", "append", **options | self.options
            ),
        )

    def _load(self, reader, **stream_options: int | str) -> DataFrame:
        options = {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "failOnDataLoss": self.fail_on_data_loss,
            "includeHeaders": True,
            # Split a hot partition's offset range across several tasks.
            "maxRecordsPerPartition": OFFSETS_PER_TASK,
        }
        return reader.load(
            format="kafka", **options | stream_options | self.options
        ).select(
            col("key").alias("msg_key"),
            col("value").alias("msg_value"),
            "topic",
            col("partition").cast("long").alias("partition_id"),
            col("offset").alias("msg_offset"),
            col("timestamp").alias("msg_ts"),
            col("timestampType").alias("ts_type"),
            "headers",
        )


def _advance_offsets(offsets: list[int], messages: DataFrame) -> list[int]:
    """Return the next offsets, indexed by partition id, after appending ``messages``."""
    end_offsets = (
        messages.groupBy("partition_id").agg(F.max("msg_offset") + 1).collect()
    )
    next_offsets = dict(enumerate(offsets)) | dict(end_offsets)
    return [
        next_offsets.get(partition, 0)
        for partition in range(max(next_offsets, default=-1) + 1)
    ]
