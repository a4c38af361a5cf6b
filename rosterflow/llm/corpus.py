"""Corpus table schemas, readers and helpers for selecting documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, lit, struct, xxhash64

from rosterflow.llm.arrays import BATCH_BYTES
from rosterflow.sources.datasets import input_path
from rosterflow.sources.files import HadoopFileSystem
from rosterflow.workspace import broadcast_if_small

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "conversations": "conv_id long, turn long, role string, text string",
}

BROADCAST_KEYS = 1_000_000
_SPLIT_BYTES = 4 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``NAME.parquet`` from a corpus with its declared schema.

    Every job starts here, so this also sets the session's Arrow batch size limit if it is unset.
    Spark's default allows 64 MB batches, and each task holds several copies off-heap.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, BATCH_BYTES)
    return spark.read.schema(SCHEMAS[name]).parquet(input_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all documents, repartitioning if the table is too small for one input split per core."""
    docs = read_table(spark, data_dir, "documents")
    path = input_path(data_dir, "documents")
    num_cores = spark.sparkContext.defaultParallelism
    if HadoopFileSystem(spark, path).size(path) < num_cores * _SPLIT_BYTES:
        return docs.repartition(num_cores, "doc_id")
    return docs


def assign_fold(num_folds: int) -> Column:
    """Return a document's fold for holdout splits: the CRC-32 of its id, modulo ``num_folds``."""
    return crc32(coalesce(col("doc_id").cast("string"), lit(""))) % num_folds


def document_key() -> Column:
    """Return a composite key of id and text hash, which tolerates null or reused ids."""
    return struct("doc_id", xxhash64(coalesce("text", lit(""))).alias("text_hash"))


def keyed(docs: DataFrame) -> DataFrame:
    """Return each document's key as ``doc``, nesting its columns in ``row`` to avoid name clashes."""
    return docs.select(document_key().alias("doc"), struct("*").alias("row"))


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against the ``doc`` keys of ``excluded``, which should be materialized."""
    keys = broadcast_if_small(excluded.select("doc"), BROADCAST_KEYS)
    return keyed(docs).join(keys, "doc", "left_anti").select("row.*")


def get_consistent_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one ``label``, 0 or 1, per ``doc_id``, dropping other values and conflicting labels."""
    return (
        labels.filter(col("doc_id").isNotNull() & col(label_col).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(label_col).alias("label"), F.max(label_col).alias("highest"))
        .filter(col("label") == col("highest"))
        .drop("highest")
    )
