"""A consumer progress log that other processes can read while the consumer runs."""

import json
import threading
import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQueryListener
from pyspark.sql.types import DoubleType

from rosterflow.schemas import TIMESTAMP, LONG, STRING, build_schema
from rosterflow.sources.files import HadoopFileSystem
from rosterflow.streaming.consumer import WriteResult
from rosterflow.streaming.runtime import MicroBatch

PROGRESS_SCHEMA = build_schema(
    query_id=STRING,
    batch_id=LONG,
    started_at=TIMESTAMP,
    input_rows=LONG,
    written_rows=LONG,
    input_rows_per_second=DoubleType(),
    processed_rows_per_second=DoubleType(),
    duration_ms=LONG,
    write_ms=LONG,
    write_result=STRING,
)

_FLUSH_SECONDS = 60


class ProgressLog(StreamingQueryListener):
    """Writes one JSON file per committed or failed micro-batch under ``path``.

    Use it as a context manager around the stream, with ``note_write`` as the consumer's
    ``on_batch`` callback. Spark supplies the timings; the consumer supplies the row counts and the
    write result. A failure is logged immediately with the time it occurred, and a later replay is
    logged as a separate record.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._session = spark
        self._path = path
        self._files = HadoopFileSystem(spark, path)
        self._files.make_folder(path)
        self._unlogged: dict[MicroBatch, WriteResult] = {}
        self._changed = threading.Condition()

    def __enter__(self) -> "ProgressLog":
        self._session.streams.addListener(self)
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        """Wait for the last batch's progress event, since Spark delivers events asynchronously."""
        try:
            with self._changed:
                if not exc_value and not self._changed.wait_for(
                    self._is_complete, _FLUSH_SECONDS
                ):
                    raise TimeoutError(
                        f"no progress was reported for {list(self._unlogged)}"
                    )
        finally:
            self._session.streams.removeListener(self)

    def note_write(self, batch: MicroBatch, result: WriteResult) -> None:
        if result.status == "failed":
            self._log(batch, result, started_at=datetime.now(UTC).isoformat())
            return
        with self._changed:
            self._unlogged[batch] = result

    def read(self) -> DataFrame:
        """Return one row per micro-batch logged so far."""
        return self._session.read.schema(PROGRESS_SCHEMA).json(self._path)

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        batch = MicroBatch(str(progress.id), progress.batchId)
        with self._changed:
            result = self._unlogged.get(batch)
            if result is None:
                return
            # Rescale Spark's rates: they count source rows, which may include other topics' rows or
            # be just rate-source ticks.
            scale_factor = (result.input_rows or 0) / max(progress.numInputRows, 1)
            self._log(
                batch,
                result,
                started_at=progress.timestamp,
                input_rows_per_second=progress.inputRowsPerSecond * scale_factor,
                processed_rows_per_second=progress.processedRowsPerSecond
                * scale_factor,
                duration_ms=progress.batchDuration,
                write_ms=progress.durationMs.get("addBatch"),
            )
            del self._unlogged[batch]
            self._changed.notify_all()

    def onQueryStarted(self, event) -> None:
        """Do nothing; only batches are logged."""

    def onQueryTerminated(self, event) -> None:
        """Do nothing; only batches are logged."""

    def _is_complete(self) -> bool:
        return not self._unlogged

    def _log(self, batch: MicroBatch, result: WriteResult, **timing) -> None:
        entry = timing | {
            "query_id": batch.query_id,
            "batch_id": batch.number,
            "input_rows": result.input_rows,
            "written_rows": result.rows,
            "write_result": result.status,
        }
        path = f"{self._path}/{batch.name}-{uuid.uuid4().hex}.json"
        self._files.write_text(path, json.dumps(entry))
