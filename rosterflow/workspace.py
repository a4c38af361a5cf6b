"""Scratch space on shared storage that all executors can access and that survives executor loss."""

import logging
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from rosterflow.session import temporary_settings
from rosterflow.sources.files import HadoopFileSystem

log = logging.getLogger(__name__)

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
MAX_BROADCAST_ROWS = 200_000

_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# With this setting, a task sorts its rows by bucket only once it encounters a second bucket.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "2"}


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """An unused path in the folder that the session names in ``spark.checkpoint.dir``.

    All paths of one application lie under its id, so they can be expired together once it ends.
    """
    workspace = f"{_get_shared_root(spark).rstrip('/')}/rosterflow/{spark.sparkContext.applicationId}"
    path = f"{workspace}/{prefix}-{uuid.uuid4().hex}"
    log.info("%s: %s", prefix, path)
    return path


def materialize(
    rows: DataFrame,
    prefix: str,
    location: str | None = None,
    bucket_by: str | None = None,
) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, truncating their lineage.

    The output goes to ``location``, which must not exist yet, or else to a new scratch directory.
    Upstream shuffle files are removed immediately, so a loop needs disk for only one iteration.

    With ``bucket_by``, the result can be grouped by that column repeatedly without a shuffle. Each
    task writes one file per bucket it encounters, so call ``repartition_by_bucket`` on small inputs
    first.
    """
    path = location or new_scratch_path(rows.sparkSession, prefix)
    with temporary_settings(rows.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        if bucket_by:
            return _write_bucketed(rows, bucket_by, path)
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def repartition_by_bucket(rows: DataFrame, key: str) -> DataFrame:
    """Repartition ``rows`` by ``key``, with one partition per bucket of ``materialize``."""
    return rows.repartition(_get_num_buckets(rows.sparkSession), key)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the context; lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def broadcast_if_small(
    rows: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Broadcast a narrow lookup table of up to ``max_rows``; leave larger ones to a shuffle join.

    This triggers a count, so ``rows`` should be materialized or cached.
    """
    return broadcast(rows) if rows.count() <= max_rows else rows


def _get_num_buckets(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _write_bucketed(rows: DataFrame, key: str, path: str) -> DataFrame:
    """Write ``rows`` bucketed by ``key`` through a temporary external table, and read them back.

    Spark supports bucketing only for tables. Dropping an external table keeps its files.
    """
    spark = rows.sparkSession
    table_name = f"rosterflow_{uuid.uuid4().hex}"
    writer = rows.write.bucketBy(_get_num_buckets(spark), key)
    with temporary_settings(spark, _CONCURRENT_WRITER_SETTINGS):
        writer.saveAsTable(
            table_name, "parquet", path=HadoopFileSystem(spark, path).absolute(path)
        )
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def _get_shared_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get(CHECKPOINT_DIR_CONF, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        return _get_local_root()
    raise RuntimeError(
        f"set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
    )


@cache
def _get_local_root() -> str:
    return tempfile.mkdtemp(prefix="rosterflow-")
