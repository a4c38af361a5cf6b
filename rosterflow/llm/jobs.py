"""Predefined jobs that each apply one operator to every document in a corpus directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
)

from rosterflow.llm import quality, toxicity
from rosterflow.llm.columns import null_to_empty
from rosterflow.llm.contamination import find_contamination
from rosterflow.llm.corpus import assign_fold, read_documents, read_table
from rosterflow.llm.language_model import score_documents
from rosterflow.llm.license_templates import LICENSE_NAMES
from rosterflow.llm.licenses import scan_licenses
from rosterflow.llm.minhash import MinHash
from rosterflow.llm.near_duplicates import find_duplicate_groups
from rosterflow.llm.pieces import PieceModel
from rosterflow.llm.shards import shard_hash_prefix, write_shards
from rosterflow.workspace import new_scratch_path


def piece_digests(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode and decode each document, and hash both outputs for comparison across runs."""
    round_trip = PieceModel.load(model_path).round_trip("text")
    return (
        read_documents(spark, data_dir)
        .select("doc_id", round_trip.alias("coded"))
        .select(
            "doc_id",
            size("coded.ids").cast("long").alias("n_tokens"),
            sha2(_join_with_commas(col("coded.ids")), 256).alias("ids_sha256"),
            sha2("coded.decoded", 256).alias("decoded_sha256"),
        )
    )


def shard_documents(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write the corpus as size-bounded shards and read back each document's shard assignment."""
    shards = write_shards(
        read_documents(spark, data_dir), location or new_scratch_path(spark, "shards")
    )
    return shards.select(
        "doc_id",
        "shard",
        shard_hash_prefix("shard").alias("hash_prefix"),
        octet_length(null_to_empty("text")).cast("long").alias("n_bytes"),
        "shard_bytes",
    )


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positions of common license names and all matched license labels per document.

    ``score`` is the highest match score, or 0 if nothing matches.
    """
    name_spans = F.filter(
        "spans", lambda span: span["template"].isin(list(LICENSE_NAMES))
    )
    return (
        scan_licenses(read_documents(spark, data_dir))
        .withColumn("base", name_spans)
        .select(
            "doc_id",
            "n_words",
            size("base").cast("long").alias("n_base"),
            array_min("base.start").cast("long").alias("first_word"),
            array_max("base.start").cast("long").alias("last_word"),
            _join_with_commas(sort_array(array_distinct("base.label"))).alias(
                "base_labels"
            ),
            _join_with_commas(sort_array(array_distinct("spans.label"))).alias(
                "labels"
            ),
            coalesce(array_max("spans.score"), lit(0.0)).alias("score"),
        )
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents that contain benchmark items, verbatim or re-parameterised."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return (
        find_contamination(read_documents(spark, data_dir), benchmark)
        .filter("contaminated")
        .drop("doc")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a bigram model and a unigram baseline trained on 6 of 7 folds."""
    return (
        score_documents(read_documents(spark, data_dir), learn=assign_fold(7) != 2)
        .withColumn("learned", ~col("learned"))
        .withColumnsRenamed({"learned": "held_out", "unigram_score": "base_score"})
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for quality, holding out the labels of one of four folds."""
    docs = read_documents(spark, data_dir)
    held_out = assign_fold(4) == 2
    model = quality.QualityModel.fit(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return _predict_held_out(docs, held_out, model.score("text"), quality.THRESHOLD)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out the labels of one of five folds."""
    docs = read_documents(spark, data_dir)
    held_out = assign_fold(5) == 0
    model = toxicity.ToxicityModel.fit(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return _predict_held_out(docs, held_out, model.score("text"), toxicity.THRESHOLD)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at 85% Jaccard similarity and flag the lowest id per component as kept."""
    groups = find_duplicate_groups(read_documents(spark, data_dir), MinHash(percent=85))
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def _join_with_commas(values: Column) -> Column:
    return array_join(values.cast("array<string>"), ",")


def _predict_held_out(
    docs: DataFrame, held_out: Column, score: Column, threshold: float
) -> DataFrame:
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
