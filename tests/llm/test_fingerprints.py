"""Tests for shingle hash sketches: downsampling, exact merging and containment estimates."""

import pytest

from rosterflow.llm.fingerprints import (
    sketch_to_hex,
    containment,
    estimate_containment,
    merge,
    resemblance,
    sketch,
)
from tests.llm.support import (
    EDGE_CASE_DOCS,
    documents,
    generate_text,
    uses_python_udf,
    get_shingles,
)

LONG_TEXT = generate_text(1, 100_000)


def downsample_hashes(hashes: list[int], scale: int) -> list[int]:
    return sorted({h for h in hashes if h < 2**63 // scale}) or sorted(hashes)[:1]


def test_sketch_contains_all_hashes_below_threshold(spark):
    rows = [
        *EDGE_CASE_DOCS,
        *EDGE_CASE_DOCS,
        (9, "again " * 50),
        *((n, generate_text(n, n)) for n in range(10, 60)),
    ]
    docs = documents(spark, rows, clashing=True)
    sketches = docs.select(
        "text", sketch("text", scale=1), sketch("text"), sketch_to_hex(sketch("text"))
    )
    assert sketches.count() == len(rows) and not uses_python_udf(sketches)
    for text, all_hashes, sampled_hashes, hex_string in sketches.collect():
        assert len(all_hashes) == len(get_shingles(text))
        assert sampled_hashes == downsample_hashes(all_hashes, 8)
        assert hex_string == "".join(f"{h:016X}" for h in sampled_hashes)


def test_merged_sketches_equal_sketch_of_union(spark):
    texts = [
        None,
        "short",
        "another short one",
        generate_text(2, 300),
        generate_text(3, 40),
    ]
    pairs = spark.createDataFrame(
        [(a, b) for a in texts for b in texts], "a string, b string"
    )
    merged = [merge(sketch("a"), sketch("b"), scale=scale) for scale in (8, 32)]
    for a, b, same_scale, coarser_scale in pairs.select(
        sketch("a", 1), sketch("b", 1), *merged
    ).collect():
        assert (same_scale, coarser_scale) == (
            downsample_hashes(a + b, 8),
            downsample_hashes(a + b, 32),
        )


def test_estimates_containment_for_texts_of_very_different_lengths(spark):
    excerpt = "\n".join(LONG_TEXT.splitlines()[100:140])
    parts = [excerpt, f"{excerpt} {generate_text(2, 1080)}", generate_text(3, 500)]
    pairs = spark.createDataFrame(
        [(part, LONG_TEXT) for part in parts], "part string, whole string"
    )
    part_sketch = sketch("part")
    whole_sketch = sketch("whole")
    for text, containment_score, resemblance_score in pairs.select(
        "part",
        containment(part_sketch, whole_sketch),
        resemblance(part_sketch, whole_sketch),
    ).collect():
        shingles = get_shingles(text)
        assert containment_score == pytest.approx(
            len(shingles & get_shingles(LONG_TEXT)) / len(shingles), abs=0.08
        )
        assert resemblance_score < 0.02


def test_empty_sketches_match_only_empty_sketches(spark):
    pairs = spark.createDataFrame(
        [(None, ""), ("", "x"), ("x", " "), ("x", "X")], ["a", "b"]
    )
    metrics = [
        metric(sketch("a"), sketch("b")) for metric in (containment, resemblance)
    ]
    assert pairs.select(*metrics).collect() == [(1, 1), (0, 0), (0, 0), (1, 1)]


def test_concatenated_document_is_contained_in_source_corpus(spark):
    corpus = documents(spark, [(n, generate_text(n, 400)) for n in range(20)] * 2)
    rows = [
        (1, f"{generate_text(3, 400)} {generate_text(7, 400)}"),
        (2, generate_text(99, 400)),
        (3, None),
    ] * 2
    estimates = estimate_containment(
        documents(spark, rows, clashing=True), corpus
    ).collect()
    assert sorted(estimates) == [(1, pytest.approx(1, abs=0.04)), (2, 0), (3, 0)]


def test_empty_input_returns_no_sketches(spark):
    assert documents(spark, []).select(sketch("text")).collect() == []
