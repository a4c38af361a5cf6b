"""Tests for the Pitman-Yor language model's sampling distributions and document scores."""

import random
from collections import Counter
from functools import cache
from itertools import pairwise, product
from math import log10, prod
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from rosterflow.llm import jobs, tallies
from rosterflow.llm.arrays import factorize_hashes, combine_hashes
from rosterflow.llm.language_model import score_documents
from rosterflow.llm.pitman_yor import PitmanYor
from rosterflow.llm.seating import sample_gamma, sample_table_counts
from rosterflow.llm.tallies import pack_uints, unpack
from rosterflow.session import temporary_settings
from tests.llm.support import (
    EDGE_CASE_DOCS,
    documents,
    generate_words,
    generate_text,
    tokenize,
)
from tests.support import assert_same_rows, collect_rows, capture_stages

END = " "
SEEDS = combine_hashes(np.arange(40_000, dtype=np.uint64))
SHORT_CHAIN_MODEL = PitmanYor(burn_in=0, samples=2)


def table_count_distribution(
    customers: int, weight: float, discount: float
) -> np.ndarray:
    """Return the exact conditional distribution of table counts in a Chinese restaurant process."""
    log_weights = np.zeros(1)
    for n_seated in range(1, customers):
        log_join_weights = log_weights + np.log(
            n_seated - discount * np.arange(1, n_seated + 1)
        )
        log_weights = np.logaddexp(
            [*log_join_weights, -np.inf], [-np.inf, *(log_weights + np.log(weight))]
        )
    return np.exp(log_weights - np.logaddexp.reduce(log_weights))


@pytest.mark.parametrize("customers", [2, 7, 64, 65, 1500])
@pytest.mark.parametrize("weight", [0.01, 2.0, 40.0, 3000.0])
def test_table_counts_follow_conditional_distribution(customers, weight):
    samples = sample_table_counts(
        np.full(len(SEEDS), customers), np.full(len(SEEDS), weight), 0.85, SEEDS
    )
    frequencies = np.bincount(samples, minlength=customers + 1)[1:] / len(SEEDS)
    ks_distance = np.abs(
        np.cumsum(frequencies - table_count_distribution(customers, weight, 0.85))
    ).max()
    assert ks_distance < (0.01 if customers <= 64 else 0.04)


@pytest.mark.parametrize("shape", [0.2, 1.0, 50.0])
def test_gamma_samples_have_expected_mean_and_variance(shape):
    samples = sample_gamma(np.full(len(SEEDS), shape), SEEDS)
    assert (samples.mean(), samples.var()) == pytest.approx((shape, shape), rel=0.06)


@pytest.mark.parametrize("values", [[], [0], [255, 256], [2**64 - 1, 0, 7]])
def test_packing_is_lossless(values):
    assert unpack(pack_uints(np.array(values, np.uint64))).tolist() == values


def test_factorize_distinguishes_hashes_differing_only_in_low_bits():
    hashes = np.concatenate([SEEDS, SEEDS[::3] ^ np.uint64(5), SEEDS[::2]])
    expected = np.unique(hashes, return_index=True, return_inverse=True)
    assert all(map(np.array_equal, factorize_hashes(hashes), expected))


def posterior_predictive(texts: list[str], model: PitmanYor):
    """Return a function giving a text's exact log10 posterior predictive probability.

    Enumerates every seating arrangement, so it is only feasible for a tiny corpus.
    """
    d, strength = model.discount, model.strength
    bigram_counts = Counter(
        bigram for text in texts for bigram in pairwise([END, *text.split(), END])
    )
    vocab = sorted({word for _, word in bigram_counts})
    base_prob = 1 / (len(vocab) + 1)

    @cache
    def stirling(c: int, t: int) -> float:
        if not 0 < t <= c:
            return float(c == t)
        return stirling(c - 1, t - 1) + (c - 1 - d * t) * stirling(c - 1, t)

    def likelihood(word_counts: dict[str, tuple[int, int]]) -> float:
        customers, tables = map(sum, zip(*word_counts.values()))
        stirling_factor = prod(stirling(*counts) for counts in word_counts.values())
        new_table_factor = prod(strength + d * n for n in range(tables))
        return (
            stirling_factor
            * new_table_factor
            / prod(strength + n for n in range(customers))
        )

    def predict(
        word_counts: dict[str, tuple[int, int]], word: str, parent_prob: float
    ) -> float:
        customers, tables = map(sum, zip((0, 0), *word_counts.values()))
        c, t = word_counts.get(word, (0, 0))
        return (c - d * t + (strength + d * tables) * parent_prob) / (
            strength + customers
        )

    seatings = []
    for tables in product(*(range(1, c + 1) for c in bigram_counts.values())):
        bigram_seating = dict(zip(bigram_counts, zip(bigram_counts.values(), tables)))
        contexts = {
            u: {w: counts for (v, w), counts in bigram_seating.items() if v == u}
            for u in vocab
        }
        parent_customers = [
            sum(t for (_, v), (_, t) in bigram_seating.items() if v == w) for w in vocab
        ]
        for parent_tables in product(*(range(1, c + 1) for c in parent_customers)):
            parent = dict(zip(vocab, zip(parent_customers, parent_tables)))
            weight = prod(
                map(likelihood, [parent, *contexts.values()])
            ) * base_prob ** sum(parent_tables)
            seatings.append((weight, contexts, parent))

    def probability(u: str, w: str) -> float:
        probs = [
            predict(contexts.get(u, {}), w, predict(parent, w, base_prob))
            for _, contexts, parent in seatings
        ]
        return np.average(probs, weights=[weight for weight, *_ in seatings])

    return lambda text: sum(
        log10(probability(*p)) for p in pairwise([END, *text.split(), END])
    )


@pytest.mark.parametrize(
    ("training", "model", "tolerance"),
    [
        (["a b c"], SHORT_CHAIN_MODEL, 1e-12),
        (["a b a b a b", "a b", "b"], PitmanYor(0.5, 2.0, burn_in=1, samples=12), 0.06),
    ],
)
def test_scores_approximate_exact_posterior_predictive(
    spark, training, model, tolerance
):
    texts = [*training, "", "a", "b a", "a b", "new a"]
    docs = documents(spark, list(enumerate(texts)))
    scored = score_documents(docs, col("doc_id") < len(training), model)
    exact_score = posterior_predictive(training, model)
    for row in scored.collect():
        assert row.score == pytest.approx(
            exact_score(texts[row.doc_id]), abs=tolerance * row.n_tokens
        )
        assert row.perplexity == pytest.approx(10 ** (-row.score / row.n_tokens))


def test_scores_are_independent_of_block_size_and_favour_learned_word_order(
    spark, monkeypatch
):
    monkeypatch.setattr(tallies, "FAN", 4)
    rng = random.Random(6)
    phrases = [generate_words(n, 4) for n in range(30)]
    rows = [(n, " ".join(sum(rng.choices(phrases, k=20), []))) for n in range(10, 200)]
    held_out = sum(phrases, [])
    rows += [
        (-1, " ".join(held_out)),
        (-2, " ".join(held_out[::-1])),
        (9, generate_text(1, 100_000)),
    ]
    docs = documents(spark, rows + EDGE_CASE_DOCS + EDGE_CASE_DOCS, clashing=True)

    single_block, multi_block = (
        sorted(
            score_documents(
                df, col("doc_id") > 0, SHORT_CHAIN_MODEL, block_bytes
            ).collect(),
            key=str,
        )
        for df, block_bytes in [(docs.coalesce(1), 1 << 30), (docs, 5000)]
    )
    assert single_block == multi_block and len(single_block) == docs.count()
    by_id = {row.doc_id: row for row in single_block}
    assert by_id[-1].perplexity * 50 < by_id[-2].perplexity
    assert [by_id[n].n_tokens for n in (1, 2, 3, 4)] == [1, 1, 1, 2]


def measure_shuffle_bytes(spark, texts: list[str], model: PitmanYor) -> int:
    docs = spark.createDataFrame(
        list(enumerate(texts)), "doc_id long, text string"
    ).coalesce(1)
    stages = capture_stages(
        spark, lambda: score_documents(docs, lit(True), model).collect()
    )
    return sum(stage.shuffleWriteBytes() for stage in stages)


def test_raw_tokens_are_not_shuffled(spark):
    tokens = random.Random(1).choices(generate_words(1, 32), k=800_000)
    assert (
        measure_shuffle_bytes(spark, [" ".join(tokens)], SHORT_CHAIN_MODEL)
        < len(tokens) / 8
    )


def test_additional_sweep_does_not_shuffle_word_hashes(spark):
    words = [f"w{n}" for n in range(50_000)]
    one_sweep_bytes, two_sweep_bytes = (
        measure_shuffle_bytes(spark, [" ".join(words)], PitmanYor(burn_in=0, samples=n))
        for n in (1, 2)
    )
    assert 0 < two_sweep_bytes - one_sweep_bytes < len(words)


def test_bucketing_preserves_edge_case_and_duplicate_scores_and_leaks_no_tables(spark):
    docs = documents(spark, EDGE_CASE_DOCS + EDGE_CASE_DOCS)
    tables_before = spark.catalog.listTables()
    bucketed_rows = collect_rows(
        score_documents(docs, col("doc_id") > 0, SHORT_CHAIN_MODEL)
    )
    with temporary_settings(spark, {"spark.sql.sources.bucketing.enabled": "false"}):
        shuffled_rows = collect_rows(
            score_documents(docs, col("doc_id") > 0, SHORT_CHAIN_MODEL)
        )
    assert_same_rows(bucketed_rows, shuffled_rows)
    assert len(bucketed_rows) == 2 * len(EDGE_CASE_DOCS)
    assert spark.catalog.listTables() == tables_before


def test_scores_are_zero_without_training_data(spark):
    scored = score_documents(
        documents(spark, EDGE_CASE_DOCS), lit(False), SHORT_CHAIN_MODEL
    ).collect()
    assert {(row.score, row.unigram_score, row.n_known) for row in scored} == {
        (0, 0, 0)
    }


def test_job_counts_training_fold_tokens_exactly(spark, sample_data):
    tokens = {
        doc["doc_id"]: [*tokenize(doc["text"]), END] for doc in sample_data["documents"]
    }
    held_out = {doc_id for doc_id in tokens if crc32(str(doc_id).encode()) % 7 == 2}
    counts = Counter(
        token for doc_id in tokens.keys() - held_out for token in tokens[doc_id]
    )
    total = counts.total()

    rows = collect_rows(jobs.language_model_scores(spark, sample_data.path))
    assert sorted(row["doc_id"] for row in rows) == sorted(tokens)
    for row in rows:
        token_counts = [counts[token] for token in tokens[row["doc_id"]]]
        assert row["held_out"] == (row["doc_id"] in held_out)
        assert (row["n_tokens"], row["n_known"]) == (
            len(token_counts),
            np.count_nonzero(token_counts),
        )
        assert row["train_tokens"] == total
        unigram_score = sum(
            log10((c + 1) / (total + len(counts) + 1)) for c in token_counts
        )
        assert row["base_score"] == pytest.approx(unigram_score, rel=1e-12)
        assert -np.inf < row["score"] < 0
