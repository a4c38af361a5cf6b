"""An idempotent Parquet sink for streams that may replay micro-batches."""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from rosterflow.sources.files import HadoopFileSystem


def enforce_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select exactly the columns of ``schema``; raise if any is missing or has the wrong type."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} is {actual_types.get(field.name, 'missing')}, not {field.dataType.simpleString()}"
        for field in schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise ValueError(f"rows do not fit the table: {'; '.join(mismatches)}")
    return df.select(*schema.names)


def write_and_count(df: DataFrame, write_fn: Callable[[DataFrameWriter], None]) -> int:
    """Write ``df`` with ``write_fn`` and return the row count, computed in the same pass."""
    observation = Observation()
    write_fn(df.observe(observation, count("*").alias("rows")).write)
    return observation.get["rows"]


def generate_batch_name() -> str:
    """Return a unique batch name."""
    return uuid.uuid4().hex


class BatchFolder:
    """An append-only directory with one subdirectory per named batch.

    Each batch is written to a staging path hidden from readers and then renamed into place, so
    commits are atomic. Batches that are already committed are skipped. Like Spark's streaming
    checkpoints, this relies on atomic renames and a single writer per batch name.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.schema = schema
        self._files = HadoopFileSystem(spark, path)
        self.path = self._files.absolute(path)
        self._files.make_folder(self.path)

    def holds(self, batch_name: str) -> bool:
        """Return whether the batch has been committed."""
        return self._files.exists(f"{self.path}/{batch_name}")

    def append(
        self,
        df: DataFrame,
        batch_name: str,
        pre_commit_hook: Callable[[DataFrame], None] | None = None,
    ) -> int | None:
        """Write ``df`` as a batch and return the row count, or ``None`` if it is already committed.

        An empty or failed batch leaves no files behind. For any other batch, ``pre_commit_hook`` is
        called with the staged rows just before they become visible to readers.
        """
        if self.holds(batch_name):
            return None
        staging_path = f"{self.path}/_staged/{generate_batch_name()}"
        df = enforce_schema(df, self.schema)
        try:
            if row_count := write_and_count(
                df, lambda writer: writer.parquet(staging_path)
            ):
                if pre_commit_hook:
                    pre_commit_hook(
                        self.spark.read.schema(self.schema).parquet(staging_path)
                    )
                self._files.rename(staging_path, f"{self.path}/{batch_name}")
        finally:
            self._files.remove(staging_path)
        return row_count

    def read(self) -> DataFrame:
        """Return the rows of all committed batches."""
        return self.spark.read.schema(self.schema).parquet(
            self.path, recursiveFileLookup=True
        )
