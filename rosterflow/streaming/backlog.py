"""Process a topic's backlog in micro-batches with a bounded number of messages.

A broker can limit a batch by offset count, but a file stream can only be limited to whole files.
This module plans each batch's offset ranges from the partition and offset columns alone. A *chunk*
of consecutive batches (identified by the ``stretch`` column) is read at once and cached, so each
batch costs one small job regardless of the size of the topic and its files.
"""

from collections.abc import Callable, Iterator
from itertools import groupby
from operator import attrgetter
from threading import Event

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    bit_count,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    current_timestamp,
    explode,
    flatten,
    format_string,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType

from rosterflow.functions.offsets import (
    OffsetRange,
    offset_block_index,
    in_offset_ranges,
    offset_bit,
    decode_offset_mask,
)
from rosterflow.functions.times import floor_div
from rosterflow.operators.ordered import offset_slice, with_sliced_window, sum_preceding
from rosterflow.schemas import LONG, POSITION_COLUMNS, build_schema
from rosterflow.session import temporary_settings
from rosterflow.sources.batch_folder import BatchFolder
from rosterflow.sources.topics import OFFSETS_PER_TASK
from rosterflow.streaming.runtime import (
    MicroBatch,
    StreamConfig,
    get_batch_timestamp,
    start_stream,
    with_batch_constant,
)
from rosterflow.workspace import cached, materialize, new_scratch_path

SCANS_PER_BATCH = 4
CHUNK_BATCHES = 64
CHUNK_MESSAGES = 640_000
READS_PER_FILE = 4

# Each batch is one small stage, so AQE and detailed plan descriptions cost more than they save.
_STREAM_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.inMemoryColumnarStorage.batchSize": "1024",
}

_PLAN_SCHEMA = build_schema(
    batch=LONG, partition_id=LONG, first=LONG, last=LONG, files=ArrayType(LONG)
)
_PLAN_NAME = "ranges"
# Filter batches by a string tag: each new numeric literal would make Spark compile new code.
_TAG_FORMAT = "%08d"
_EMPTY_RANGE = OffsetRange(partition=0, first=1, last=0)


class Backlog:
    """Streams a topic's messages, at most ``offsets_per_trigger`` distinct ones per batch.

    ``messages`` must be a file scan. Each partition is read in offset order. ``min_batches`` splits
    a small backlog into that many smaller batches. Up to ``batches_per_chunk`` are prefetched.
    Once all messages are read, ``drained`` is set and the stream keeps triggering.
    """

    def __init__(
        self,
        messages: DataFrame,
        offsets_per_trigger: int,
        min_batches: int = 1,
        batches_per_chunk: int = CHUNK_BATCHES,
    ):
        if min(offsets_per_trigger, min_batches) < 1:
            raise ValueError("offsets_per_trigger and least_batches must be at least 1")
        self.sparkSession = messages.sparkSession
        self.drained = Event()
        self._messages = messages
        self._offsets_per_trigger = offsets_per_trigger
        self._least_batches = min_batches
        self._stretch = max(
            1, min(batches_per_chunk, CHUNK_MESSAGES // offsets_per_trigger)
        )

    def start(
        self,
        write_batch: Callable[[DataFrame, MicroBatch], object],
        config: StreamConfig,
    ) -> StreamingQuery:
        """Start a stream that calls ``write_batch`` with each batch, adding ``ingested_at``.

        The plan is stored with the checkpoint, so every batch gets the same offsets on restart.
        """
        spark = self.sparkSession
        plan_folder = BatchFolder(spark, f"{config.checkpoint}/plan", _PLAN_SCHEMA)
        if not plan_folder.holds(_PLAN_NAME):
            plan_folder.append(self._ranges(), _PLAN_NAME)
        batches = None

        def on_trigger(trigger_df: DataFrame, batch: MicroBatch) -> None:
            nonlocal batches
            batches = batches or self._batches(
                trigger_df.sparkSession, plan_folder.read(), batch.number
            )
            if (messages := next(batches, None)) is None:
                self.drained.set()
                return
            try:
                ingested_at = get_batch_timestamp(
                    spark, config.checkpoint, batch.number
                )
                write_batch(
                    with_batch_constant(messages, "ingested_at", ingested_at), batch
                )
            except Exception:
                batches.close()
                raise

        self.drained.clear()
        rate_stream = spark.readStream.format("rate-micro-batch").load(
            rowsPerBatch=1, numPartitions=1
        )
        with temporary_settings(spark, _STREAM_SETTINGS):
            return start_stream(
                rate_stream,
                on_trigger,
                StreamConfig(config.checkpoint, config.every or "0 seconds"),
            )

    def _ranges(self) -> DataFrame:
        """Plan offset ranges by splitting the messages, in partition order, into equal batches.

        Operates on offset blocks throughout. Each range lists the files of all its blocks.
        """
        blocks_df = materialize(self._blocks(), "positions")
        batch_size = self._batch_size(blocks_df)
        cumulative_df = with_sliced_window(
            blocks_df,
            keys=[],
            order=["partition_id", "block"],
            slice_by=struct("partition_id", offset_slice("block")),
            earlier=sum_preceding("count"),
        )
        preceding_count = col("earlier")
        count = col("count")
        batch_ids = sequence(
            floor_div(preceding_count, batch_size),
            floor_div(preceding_count + count - 1, batch_size),
        )
        # A block's offset mask is decoded only if a batch starts or ends inside the block.
        start_index = col("batch") * batch_size - preceding_count
        offsets = decode_offset_mask("block", "mask")
        first_offset = when(start_index > 0, offsets[start_index]).otherwise(
            col("first")
        )
        last_offset = when(
            start_index + batch_size < count, offsets[start_index + batch_size - 1]
        ).otherwise(col("last"))
        return (
            cumulative_df.dropna(subset=["partition_id", "block"])
            .withColumn("batch", explode(batch_ids))
            .groupBy("batch", "partition_id")
            .agg(
                F.min(first_offset).alias("first"),
                F.max(last_offset).alias("last"),
                array_distinct(flatten(collect_set("files"))).alias("files"),
            )
            .sortWithinPartitions("batch")
        )

    def _blocks(self) -> DataFrame:
        """Return one row per offset block with its bitmask, bounds, message count and files."""
        blocks_df = self._messages.groupBy(
            "partition_id", offset_block_index().alias("block")
        ).agg(
            bit_or(offset_bit()).alias("mask"),
            F.min("msg_offset").alias("first"),
            F.max("msg_offset").alias("last"),
            collect_set(_file()).alias("files"),
        )
        # A partition's null-offset rows are never read, but count as one message in a batch.
        return blocks_df.withColumn("count", coalesce(bit_count("mask"), lit(1)))

    def _batch_size(self, blocks_df: DataFrame) -> int:
        """Return the batch size, counting the messages only if ``min_batches`` is more than one."""
        if self._least_batches == 1:
            return self._offsets_per_trigger
        message_count = blocks_df.agg(F.sum("count")).first()[0] or 1
        return min(self._offsets_per_trigger, -(-message_count // self._least_batches))

    def _batches(
        self, session: SparkSession, plan_df: DataFrame, first_batch: int
    ) -> Iterator[DataFrame]:
        """Yield each batch's messages from ``first_batch``. An empty topic yields one empty batch.

        Each chunk is repartitioned by topic partition and offset, so every batch is spread over the
        same few tasks and duplicates are co-located. Sorting lets a batch skip the rest of the cache.
        """
        chunk_expr = floor_div(col("batch"), self._stretch)
        ranges_df = plan_df.filter(col("batch") >= first_batch).withColumn(
            "stretch", chunk_expr
        )
        last_batch = ranges_df.agg(F.max("batch")).first()[0]
        if last_batch is None:
            if first_batch == 0:
                yield self._messages.filter(in_offset_ranges([_EMPTY_RANGE]))
            return

        copy_path = (
            self._copy_by_stretch(ranges_df)
            if _avg_reads_per_file(ranges_df) > READS_PER_FILE
            else None
        )
        num_partitions = max(
            SCANS_PER_BATCH, self._offsets_per_trigger // OFFSETS_PER_TASK
        )
        for chunk_id, batch_ids in groupby(
            range(first_batch, last_batch + 1), lambda n: n // self._stretch
        ):
            chunk_ranges_df = session.createDataFrame(
                ranges_df.filter(f"stretch = {chunk_id}").toArrow()
            ).coalesce(1)
            chunk_df = (
                self._read_copy(f"{copy_path}/stretch={chunk_id}")
                if copy_path
                else self._read(chunk_ranges_df)
            )
            chunk_df = _join_to_ranges(
                chunk_df,
                chunk_ranges_df.withColumn("tag", format_string(_TAG_FORMAT, "batch")),
                "tag",
            )
            with cached(
                chunk_df.repartition(
                    num_partitions, *POSITION_COLUMNS
                ).sortWithinPartitions("tag")
            ) as cached_df:
                for batch_id in batch_ids:
                    yield cached_df.filter(f"tag = '{_TAG_FORMAT % batch_id}'").drop(
                        "tag"
                    )

    def _read(self, ranges_df: DataFrame) -> DataFrame:
        """Read the messages in ``ranges_df``, scanning only the files that contain them."""
        file_ids = [
            file_id
            for (file_id,) in ranges_df.select(explode("files")).distinct().collect()
        ]
        bounds = [OffsetRange(*row) for row in _bounds(ranges_df).collect()]
        return self._messages.filter(_file().isin(file_ids) & in_offset_ranges(bounds))

    def _read_copy(self, path: str) -> DataFrame:
        return self.sparkSession.read.schema(self._messages.schema).parquet(path)

    def _copy_by_stretch(self, ranges_df: DataFrame) -> str:
        """Write a copy of the messages partitioned by chunk, in one pass, and return its path."""
        path = new_scratch_path(self.sparkSession, "stretches")
        _join_to_ranges(self._messages, ranges_df, "stretch").write.parquet(
            path, partitionBy="stretch"
        )
        return path


def start_message_stream(
    messages: DataFrame | Backlog,
    write_batch: Callable[[DataFrame, MicroBatch], object],
    config: StreamConfig,
) -> StreamingQuery:
    """Start a query that calls ``write_batch`` with each micro-batch of a stream or backlog.

    Adds an ``ingested_at`` timestamp that is constant within a batch and stable across replays.
    """
    if isinstance(messages, Backlog):
        return messages.start(write_batch, config)
    return start_stream(
        messages.withColumn("ingested_at", current_timestamp()), write_batch, config
    )


def _file() -> Column:
    """Return a hash of the message's file path. Spark uses filters on it to prune files."""
    return xxhash64("_metadata.file_path")


def _avg_reads_per_file(ranges_df: DataFrame) -> float:
    """Return the average number of chunks that read a file; all do if offsets are unclustered."""
    chunk_files_df = ranges_df.select(
        "stretch", explode("files").alias("file")
    ).distinct()
    return chunk_files_df.groupBy("file").count().agg(avg("count")).first()[0]


def _bounds(ranges_df: DataFrame, *keys: str) -> DataFrame:
    """Return the ``first`` and ``last`` offset of consecutive ranges per partition and ``keys``."""
    by_partition = ranges_df.groupBy("partition_id", *keys)
    return by_partition.agg(F.min("first").alias("first"), F.max("last").alias("last"))


def _join_to_ranges(messages: DataFrame, ranges_df: DataFrame, key: str) -> DataFrame:
    """Range-join messages to ``ranges_df``, adding ``key``. The result uses the ranges' session."""
    joined_df = broadcast(_bounds(ranges_df, key)).join(messages, "partition_id")
    return joined_df.filter("msg_offset BETWEEN first AND last").select(
        *messages.columns, key
    )
