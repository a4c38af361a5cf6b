"""Tests for MinHash near-duplicate detection against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from rosterflow.llm import verification
from rosterflow.llm.minhash import CirculantHasher, MinHash
from rosterflow.llm.near_duplicates import drop_near_duplicates, find_duplicate_groups
from rosterflow.llm.verification import build_verified_edges
from tests.llm.support import (
    EDGE_CASE_DOCS,
    documents,
    generate_words,
    generate_text,
    get_shingles,
)
from tests.support import assert_same_rows, collect_rows


def components(nodes, edges) -> dict[int, int]:
    component_ids = {node: node for node in nodes}
    for a, b in edges:
        low, high = sorted([component_ids[a], component_ids[b]])
        if low != high:
            component_ids = {
                node: low if label == high else label
                for node, label in component_ids.items()
            }
    return component_ids


def brute_force_similar_pairs(
    shingle_sets: dict[int, frozenset], percent: int
) -> list[tuple[int, int]]:
    return [
        (a, b)
        for (a, set_a), (b, set_b) in combinations(shingle_sets.items(), 2)
        if set_a and 100 * len(set_a & set_b) >= percent * len(set_a | set_b)
    ]


def make_near_duplicate_texts() -> list[str]:
    """Generate edited copies of one text, sliding windows, shared boilerplate and borderline pairs."""
    rng = random.Random(7)
    base_words = generate_words(1, 150)
    chain_words = generate_words(2, 400)
    texts = []
    for _ in range(200):
        edits = {
            rng.randrange(0, 150, 10): rng.choice("xy")
            for _ in range(rng.randint(0, 5))
        }
        texts.append([edits.get(pos, word) for pos, word in enumerate(base_words)])
    texts += [chain_words[start : start + 100] for start in range(0, 300, 6)]
    texts += [
        generate_words(3, 80) + generate_words(n, rng.randint(3, 30))
        for n in range(10, 90)
    ]
    texts += [
        generate_words(seed, count)
        for seed, count in [(4, 24), (4, 21), (5, 24), (5, 20)]
    ]
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


def test_signature_values_are_minima_over_circular_shifts_of_one_permutation():
    hasher = CirculantHasher(40, seed=1)
    shingles = np.random.default_rng(1).integers(-(2**63), 2**63, 5000)
    positions = hasher.scatter[shingles % len(hasher.scatter)]
    expected = [np.roll(hasher.order, -shift)[positions].min() for shift in range(40)]
    assert hasher.signature(shingles).tolist() == expected


def test_signature_match_rate_approximates_jaccard_similarity():
    hasher = CirculantHasher(2000, seed=2)
    shingles = np.arange(1000)
    matches = hasher.signature(shingles[:800]) == hasher.signature(shingles[200:])
    assert matches.mean() == pytest.approx(0.6, abs=0.04)


@pytest.mark.parametrize(("percent", "block_members"), [(85, 16), (80, 1024)])
def test_connected_components_match_brute_force(spark, percent, block_members):
    texts = dict(
        enumerate(
            [*make_near_duplicate_texts(), "ONE", "one\n", "one two", None, ""],
            start=10,
        )
    )
    texts |= {doc_id: text for doc_id, text in EDGE_CASE_DOCS if doc_id is not None}
    docs = documents(spark, [*texts.items(), *[(10, texts[10])] * 200], clashing=True)
    result = find_duplicate_groups(docs, MinHash(percent), block_members).drop("doc")

    shingle_sets = {doc_id: get_shingles(text) for doc_id, text in texts.items()}
    expected = [
        {
            "doc_id": doc_id,
            "n_shingles": len(shingle_sets[doc_id]),
            "component_id": component_id,
            "kept": doc_id == component_id,
            "copies": 201 if doc_id == 10 else 1,
        }
        for doc_id, component_id in components(
            shingle_sets, brute_force_similar_pairs(shingle_sets, percent)
        ).items()
    ]
    assert_same_rows(collect_rows(result), expected)


@pytest.mark.parametrize("block_members", [7, 1024])
def test_finds_edges_between_members_that_do_not_match_leader(spark, block_members):
    rng = random.Random(8)
    shingle_sets = {
        node: frozenset(rng.sample(range(14), rng.randint(5, 9))) for node in range(120)
    }
    edges = build_verified_edges(
        spark.createDataFrame(
            [(0, node) for node in shingle_sets if node], "leader long, node long"
        ),
        spark.createDataFrame(
            [(n, sorted(s)) for n, s in shingle_sets.items()], ["node", "shingles"]
        ),
        MinHash(75),
        block_members,
    ).collect()
    assert components(shingle_sets, edges) == components(
        shingle_sets, brute_force_similar_pairs(shingle_sets, 75)
    )


def test_verification_cost_is_linear_for_edited_copies_with_unique_shingles(
    spark, monkeypatch
):
    rng = random.Random(9)
    base_set = frozenset(range(100))
    captured_tiles = []
    shingle_sets = {0: base_set} | {
        n: base_set - set(range(20 * n, 20 * n + 14)) for n in range(1, 5)
    }
    for node in range(5, 800):
        start = rng.randrange(80)
        replaced = range(start, start + rng.randint(9, 18))
        shingle_sets[node] = base_set.difference(replaced) | {
            1000 * node + pos for pos in replaced
        }

    def capture_tiles(*args, original_tiles=verification._tiles):
        captured_tiles.append(original_tiles(*args))
        return captured_tiles[0]

    monkeypatch.setattr(verification, "_tiles", capture_tiles)
    edges = build_verified_edges(
        spark.createDataFrame(
            [(0, node) for node in shingle_sets if node], "leader long, node long"
        ),
        spark.createDataFrame(
            [(n, sorted(s)) for n, s in shingle_sets.items()], ["node", "shingles"]
        ),
        MinHash(80),
        block_members=16,
    ).collect()

    pairs = brute_force_similar_pairs(shingle_sets, 80)
    assert components(shingle_sets, edges) == components(shingle_sets, pairs)
    assert components(shingle_sets, edges) != components(
        shingle_sets, [pair for pair in pairs if 0 in pair]
    )
    assert captured_tiles[0].count() < len(shingle_sets)


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    long_text = generate_text(1, 200_000)
    unique_rows = [
        *EDGE_CASE_DOCS,
        (20, long_text),
        (20, generate_text(2, 50)),
        (None, generate_text(3, 50)),
    ]
    duplicate_rows = [
        (21, long_text + " more"),
        (22, "ONE"),
        *unique_rows,
        (23, generate_text(3, 50)),
    ]
    deduplicated = drop_near_duplicates(
        documents(spark, unique_rows + duplicate_rows, clashing=True)
    )
    assert_same_rows(
        collect_rows(deduplicated),
        collect_rows(documents(spark, unique_rows, clashing=True)),
    )
