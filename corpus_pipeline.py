"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize documents.

Each stage takes the session, the previous stage's output and the corpus directory, which contains
the labelled documents and the benchmark. Every stage but the last only filters rows and preserves
the input schema. Null text is treated as empty, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from rosterflow.llm.columns import null_to_empty
from rosterflow.llm.contamination import drop_contaminated
from rosterflow.llm.corpus import read_documents, read_table
from rosterflow.llm.near_duplicates import drop_near_duplicates
from rosterflow.llm.pieces import PieceModel
from rosterflow.llm.quality import QualityModel
from rosterflow.llm.toxicity import ToxicityModel
from rosterflow.workspace import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass a quality classifier fit on the corpus labels (all if no labels)."""
    model = QualityModel.fit(
        read_documents(spark, sf_dir), read_table(spark, sf_dir, "labels")
    )
    return model.keep_good(docs)


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity classifier fit on the corpus labels (none if no labels)."""
    model = ToxicityModel.fit(
        read_documents(spark, sf_dir), read_table(spark, sf_dir, "labels")
    )
    return model.drop_toxic(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the lowest id, per cluster of near-duplicates (80% similarity)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the corpus benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``doc_id``, token ``ids``, token count and whether decoding is lossless."""
    encoded_df = docs.select(
        "doc_id", "text", PieceModel.load().round_trip("text").alias("coded")
    )
    return encoded_df.select(
        "doc_id",
        "coded.ids",
        size("coded.ids").cast("long").alias("n_tokens"),
        (col("coded.decoded") == null_to_empty("text")).alias("lossless"),
    )


STAGES = [
    ("quality", filter_quality),
    ("toxicity", filter_toxicity),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing each stage's output to shared storage."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
