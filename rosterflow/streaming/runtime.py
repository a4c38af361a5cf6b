"""Helpers for starting, awaiting and restarting checkpointed streams."""

import json
import logging
import signal
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Event
from typing import Literal
from urllib.parse import unquote

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from rosterflow.operators.documents import with_column_evaluated_once
from rosterflow.operators.runs import RUN_RETRIES
from rosterflow.session import temporary_settings
from rosterflow.sources.files import HadoopFileSystem
from rosterflow.workspace import new_scratch_path

log = logging.getLogger(__name__)

RETRY_SECONDS = 30
_POLL_SECONDS = 0.1

# Default stream settings, applied unless the session already sets them.
STREAM_DEFAULTS = {
    # Keep state on executor disks rather than on the heap, and upload only its changelog.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Cached micro-batches are too short-lived to be worth compressing.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
}

# On a mounted file system, Spark's default checkpoint manager spawns several processes per file.
MOUNTED_CHECKPOINT_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
}


@dataclass(frozen=True)
class StreamConfig:
    """Checkpoint location and trigger settings for a stream.

    ``every`` is a trigger interval such as ``"10 seconds"``. Batches never overlap, and missed
    triggers are skipped. Without it, the stream processes all available data and then stops.

    Spark silently skips a file that is deleted before its batch starts. For a file stream,
    ``lost_files`` makes such a batch either ``fail``, or ``log`` the missing files and continue.
    """

    checkpoint: str
    every: str | None = None
    lost_files: Literal["fail", "log"] | None = None


def single_run_config(spark: SparkSession) -> StreamConfig:
    """Return a config that processes all available data once, with a new scratch checkpoint."""
    return StreamConfig(new_scratch_path(spark, "checkpoint"))


@dataclass(frozen=True)
class MicroBatch:
    """Identifies a micro-batch; a replay after a restart has the same identity."""

    query_id: str
    number: int

    @property
    def name(self) -> str:
        """A name that is unique across streams, although batch ids reset with each checkpoint."""
        return f"{self.query_id}-{self.number:010d}"


def start_stream(
    df: DataFrame,
    write_fn: Callable[[DataFrame, MicroBatch], object],
    config: StreamConfig,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``write_fn`` for every micro-batch. If it raises, the batch is left uncommitted."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if config.lost_files and (
            missing := _find_missing_files(spark, config.checkpoint, batch_id)
        ):
            if config.lost_files == "fail":
                raise FileNotFoundError(
                    f"{len(missing)} files expired unread: {missing}"
                )
            log.error(
                "batch %d skips %d files that expired unread: %s",
                batch_id,
                len(missing),
                missing,
            )
        sc = batch_df.sparkSession.sparkContext
        write_fn(
            batch_df, MicroBatch(sc.getLocalProperty("sql.streaming.queryId"), batch_id)
        )

    spark = df.sparkSession
    trigger = (
        {"processingTime": config.every} if config.every else {"availableNow": True}
    )
    writer = (
        df.writeStream.outputMode(output_mode)
        .trigger(**trigger)
        .foreachBatch(write_batch)
    )
    is_mounted = HadoopFileSystem(spark, config.checkpoint).is_mounted()
    defaults = STREAM_DEFAULTS | (MOUNTED_CHECKPOINT_DEFAULTS if is_mounted else {})
    unset_defaults = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    # A stream keeps the session settings that are in effect when it starts.
    with temporary_settings(spark, unset_defaults):
        query = writer.start(checkpointLocation=config.checkpoint)
    log.info("stream %s started with checkpoint %s", query.id, config.checkpoint)
    return query


def start_stateful_stream(
    df: DataFrame,
    append_fn: Callable[[DataFrame, str], int | None],
    config: StreamConfig,
    output_mode: str = "append",
) -> StreamingQuery:
    """Write a stateful stream through a sink's ``append_fn``, which is idempotent per batch."""

    def write_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        if append_fn(batch_df, batch.name) is None:
            # The sink already has this batch, but it must still be evaluated to update the state.
            batch_df.write.save(format="noop", mode="append")

    return start_stream(df, write_batch, config, output_mode)


def get_batch_timestamp(spark: SparkSession, checkpoint: str, batch_id: int) -> Column:
    """Return the ``current_timestamp`` of a micro-batch and its replays, without running a job."""
    millis = json.loads(_read_offset_log(spark, checkpoint, batch_id)[1])[
        "batchTimestampMs"
    ]
    return expr(f"timestamp_millis({millis:d})")


def with_batch_constant(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a per-batch constant column while letting all batches reuse the same generated code.

    Spark inlines numeric and timestamp literals into generated code, unless they are in an array.
    """
    return with_column_evaluated_once(df, name, value)


def await_termination(query: StreamingQuery, stop_event: Event | None = None) -> None:
    """Wait until a stream terminates or ``stop_event`` is set, and raise its error, if any.

    An interrupted batch stays uncommitted and is replayed on the next start.
    """
    try:
        while not query.awaitTermination(_POLL_SECONDS):
            if stop_event and stop_event.is_set():
                log.info("stopping stream %s", query.id)
                break
    finally:
        query.stop()


def run_one_batch(
    start_query: Callable[[StreamConfig], StreamingQuery], checkpoint: str
) -> None:
    """Run a stream for at most one micro-batch, and stop it cleanly once the batch is committed.

    The first trigger fires immediately, and the interval is long enough that a second never does.
    """
    query = start_query(StreamConfig(checkpoint, every="36500 days"))
    try:
        while not query.awaitTermination(_POLL_SECONDS):
            if query.status["message"] == "Waiting for next trigger":
                break
    finally:
        query.stop()


def run_with_retries(
    start_query: Callable[[], StreamingQuery],
    retries: int = RUN_RETRIES,
    pause_seconds: float = RETRY_SECONDS,
    stop_event: Event | None = None,
) -> None:
    """Run a stream, restarting it from its checkpoint up to ``retries`` times per failing batch."""
    stop_event = stop_event or Event()
    failures = 0
    while not stop_event.is_set():
        query = start_query()
        try:
            await_termination(query, stop_event)
            return
        except StreamingQueryException:
            made_progress = any(
                progress.numInputRows for progress in query.recentProgress
            )
            failures = 1 if made_progress else failures + 1
            if failures > retries:
                raise
            log.warning(
                "stream failed; retry %d of %d in %s s",
                failures,
                retries,
                pause_seconds,
            )
            stop_event.wait(pause_seconds)


@contextmanager
def stop_on_signals() -> Iterator[Event]:
    """Yield an event that SIGINT and SIGTERM set, so that they do not interrupt a Spark call."""
    stop_event = Event()
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop_event.set())
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        yield stop_event
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)


def _read_offset_log(spark: SparkSession, checkpoint: str, batch_id: int) -> list[str]:
    """Return the lines of a micro-batch's offset log: version, metadata, then source offsets."""
    return (
        HadoopFileSystem(spark, checkpoint)
        .read_text(f"{checkpoint}/offsets/{batch_id}")
        .splitlines()
    )


def _find_missing_files(
    spark: SparkSession, checkpoint: str, batch_id: int
) -> list[str]:
    """Return the files that the checkpoint assigns to a micro-batch but that no longer exist."""
    log_offset = json.loads(_read_offset_log(spark, checkpoint, batch_id)[-1])[
        "logOffset"
    ]
    source_log_glob = f"{checkpoint}/sources/0/{log_offset}{{,.compact}}"
    files_df = spark.read.json(source_log_glob, "path string, batchId long")
    paths = [
        unquote(row.path)
        for row in files_df.filter(files_df.batchId == log_offset).collect()
    ]
    return [path for path in paths if not HadoopFileSystem(spark, path).exists(path)]
