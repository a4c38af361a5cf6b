"""Tests that shard assignment matches recursively splitting oversized hash buckets."""

import random
from collections import Counter, defaultdict

from pyspark.sql.functions import lit, xxhash64

from rosterflow.llm import jobs
from rosterflow.llm.shards import assign_shards, shard_hash_prefix, write_shards
from tests.llm.support import EDGE_CASE_DOCS, documents, uses_python_udf
from tests.support import assert_same_rows, collect_rows


def reference_shard_assignments(
    sizes: dict[str, int], max_bytes: int, prefix: str = ""
) -> dict[str, str]:
    if sum(sizes.values()) <= max_bytes or len(sizes) == 1:
        return dict.fromkeys(sizes, prefix)
    assignments = {}
    for child_prefix in (prefix + "0", prefix + "1"):
        child_sizes = {
            bits: size for bits, size in sizes.items() if bits.startswith(child_prefix)
        }
        assignments |= reference_shard_assignments(child_sizes, max_bytes, child_prefix)
    return assignments


def test_splits_only_oversized_buckets_even_with_large_documents(spark):
    rng = random.Random(3)
    rows = [(n, "é" * rng.choice([0, 5, 40])) for n in range(10, 3000)]
    rows += [(7, "x" * 30_000), (8, "x" * 9_999), *EDGE_CASE_DOCS]
    sharded = assign_shards(documents(spark, rows), max_bytes=10_000)
    results = sharded.select(
        xxhash64("doc_id"), "text", shard_hash_prefix("shard")
    ).collect()

    sizes = {
        f"{id_hash % 2**64:064b}": len((text or "").encode())
        for id_hash, text, _ in results
    }
    assert len(results) == len(rows)
    assert dict(zip(sizes, (row[2] for row in results))) == reference_shard_assignments(
        sizes, 10_000
    )
    assert not uses_python_udf(sharded)


def test_overflowing_duplicate_rows_are_spread_across_shards_without_data_loss(
    spark, tmp_path
):
    rows = (
        [(n, "some text") for n in range(10, 400)]
        + [(9, "again and again")] * 300
        + EDGE_CASE_DOCS
    )
    docs = documents(spark, rows, clashing=True).withColumn("shard", lit("stale"))
    written = write_shards(docs, str(tmp_path / "shards"), max_bytes=1000)
    assert_same_rows(
        collect_rows(written.drop("shard", "shard_bytes")),
        collect_rows(docs.drop("shard")),
    )

    sizes = defaultdict(int)
    for row in written.collect():
        sizes[row.shard, row.shard_bytes] += len((row.text or "").encode())
    assert all(
        reported_size == size <= 1000 for (_, reported_size), size in sizes.items()
    )
    file_counts = Counter(
        path.parent.name for path in (tmp_path / "shards").glob("*/*.parquet")
    )
    assert file_counts == {f"shard={shard}": 1 for shard, _ in sizes}


def test_corpus_growth_moves_documents_only_to_child_shards(spark):
    def get_shard_prefixes(n_docs: int) -> dict[int, str]:
        docs = documents(spark, [(n, "ten bytes.") for n in range(n_docs)])
        return dict(
            assign_shards(docs, 700)
            .select("doc_id", shard_hash_prefix("shard"))
            .collect()
        )

    before = get_shard_prefixes(1000)
    after = get_shard_prefixes(1100)
    assert all(after[doc_id].startswith(prefix) for doc_id, prefix in before.items())
    assert 0 < sum(after[doc_id] != prefix for doc_id, prefix in before.items()) < 700


def test_job_lists_every_document_once(spark, sample_data):
    result = jobs.shard_documents(spark, sample_data.path).select("doc_id", "n_bytes")
    expected = [
        {"doc_id": doc["doc_id"], "n_bytes": len((doc["text"] or "").encode())}
        for doc in sample_data["documents"]
    ]
    assert_same_rows(collect_rows(result), expected)
