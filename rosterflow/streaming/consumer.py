"""Consume messages from the topic and upsert them into the keyed user table in micro-batches."""

import logging
from collections.abc import Callable
from contextlib import nullcontext
from dataclasses import dataclass
from functools import partial
from typing import Protocol

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, when
from pyspark.sql.streaming import StreamingQuery

from rosterflow.functions.versions import message_version
from rosterflow.operators.messages import validate_messages, message_size_bytes
from rosterflow.sources.batch_folder import BatchFolder
from rosterflow.streaming.backlog import Backlog, start_message_stream
from rosterflow.streaming.runtime import MicroBatch, StreamConfig
from rosterflow.workspace import cached

log = logging.getLogger(__name__)

CONSUMER_INTERVAL = "10 seconds"


class UserSink(Protocol):
    """A table with idempotent upserts by id, so replaying a batch is safe."""

    def upsert(self, rows: DataFrame, version: Column, batch: str) -> int | None: ...


@dataclass(frozen=True)
class WriteResult:
    """The outcome of a micro-batch: ``written``, ``empty``, ``already_written`` or ``failed``.

    ``input_rows`` is observed during the write, so it is set only for the first two statuses.
    """

    status: str
    rows: int = 0
    input_rows: int | None = None


@dataclass(frozen=True)
class Consumer:
    """Parses and validates messages and upserts the valid ones into ``table``.

    Rejected messages are written to ``dead_letters`` if it is set, and are dropped otherwise.
    A failed write stops the stream, and the batch is replayed on restart. With
    ``skip_failed_batches`` the stream logs the failure and continues, losing the batch's rows.
    """

    table: UserSink
    dead_letters: BatchFolder | None = None
    skip_failed_batches: bool = False
    on_batch: Callable[[MicroBatch, WriteResult], None] | None = None

    def start(
        self, messages: DataFrame | Backlog, config: StreamConfig
    ) -> StreamingQuery:
        """Start consuming. ``ingested_at`` is constant within a batch and stable across replays."""
        return start_message_stream(
            messages, partial(self._write_batch, messages.sparkSession), config
        )

    def _write_batch(
        self, spark: SparkSession, messages: DataFrame, batch: MicroBatch
    ) -> None:
        input_metrics = Observation()
        is_rejected = col("reason").isNotNull()
        validated_df = validate_messages(
            messages.observe(input_metrics, count("*").alias("rows"))
        ).withColumns(
            {
                "value_bytes": message_size_bytes(),
                "msg_value": when(is_rejected, col("msg_value")),
            }
        )
        with cached(validated_df) if self.dead_letters else nullcontext():
            can_skip = False
            try:
                if self.dead_letters:
                    self.dead_letters.append(
                        validated_df.filter(is_rejected), batch.name
                    )
                can_skip = self.skip_failed_batches
                rows_written = self.table.upsert(
                    validated_df.filter(~is_rejected), message_version(), batch.name
                )
            except Exception:
                # A write cancelled by stream shutdown does not count as a failure.
                if not spark.streams.get(batch.query_id).isActive:
                    raise
                self._report(batch, WriteResult("failed"))
                if not can_skip:
                    raise
                log.exception(
                    "batch %d could not be written and is skipped", batch.number
                )
                return
        if rows_written is None:
            self._report(batch, WriteResult("already_written"))
        else:
            self._report(
                batch,
                WriteResult(
                    "written" if rows_written else "empty",
                    rows_written,
                    input_metrics.get["rows"],
                ),
            )

    def _report(self, batch: MicroBatch, result: WriteResult) -> None:
        log.info("batch %d: %s, %d rows", batch.number, result.status, result.rows)
        if self.on_batch:
            self.on_batch(batch, result)
