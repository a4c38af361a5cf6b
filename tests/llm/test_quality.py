"""Tests that the quality model matches regularised discriminant analysis and classifies unseen text."""

from zlib import crc32

import numpy as np
import pytest

from rosterflow.llm import jobs, quality
from rosterflow.llm.quality import QualityModel
from rosterflow.llm.text_statistics import STATISTICS, text_statistics
from tests.llm.support import EDGE_CASE_DOCS, documents, generate_words, generate_text
from tests.support import assert_same_rows, collect_rows


def make_corrupted_text(seed: int) -> str:
    """Generate synthetic low-quality text: pipe-delimited, upper-case or repetitive."""
    words = generate_words(seed, 30 + seed % 90)
    variants = [
        " | ".join(words),
        "!! ".join(words).upper(),
        " ".join(sorted(words[:4] * 20)),
    ]
    return variants[seed % 3]


HIGH_QUALITY_DOCS = [(n, generate_text(n, 20 + n)) for n in range(100, 250)]
LOW_QUALITY_DOCS = [(n, make_corrupted_text(n)) for n in range(300, 360)]
LABELS = [(n, 1) for n, _ in HIGH_QUALITY_DOCS] + [(n, 0) for n, _ in LOW_QUALITY_DOCS]


def fit(spark, labels: list[tuple], **options) -> QualityModel:
    docs = documents(
        spark, HIGH_QUALITY_DOCS + LOW_QUALITY_DOCS + EDGE_CASE_DOCS, clashing=True
    )
    labels_df = spark.createDataFrame(labels, "doc_id long, quality int")
    return QualityModel.fit(docs, labels_df, **options)


def test_computes_statistics_for_short_text(spark):
    stats_df = documents(spark, [(1, "Go go go, NOW\n42 | go go.")]).select(
        text_statistics("text")
    )
    stats = dict(zip(STATISTICS, stats_df.first()[0]))
    sizes = {name: np.expm1(stats.pop(name)) for name in STATISTICS[:3]}
    assert sizes == pytest.approx(
        {"words": 8, "word_length": 18 / 9, "words_per_line": 4}
    )
    assert {name: round(np.sin(value) ** 2 * 13) for name, value in stats.items()} == {
        "repeated": 1,
        "stuttered": 0,
        "letterless": 2,
        "with_symbols": 1,
        "with_digits": 1,
        "upper_case": 1,
        "capitalised": 1,
        "short": 4,
        "before_stop": 1,
        "before_comma": 1,
    }


@pytest.mark.parametrize("broadcast_keys", [0, 1000])
def test_log_densities_match_regularised_gaussians(spark, monkeypatch, broadcast_keys):
    monkeypatch.setattr(quality, "BROADCAST_KEYS", broadcast_keys)
    invalid_labels = [(1, 0), (1, 1), (2, None), (None, 0), (3, 7), (999, 0)]
    model = fit(spark, LABELS + LABELS[:9] + invalid_labels, pooling=0.3, shrinkage=0.2)
    features = documents(spark, HIGH_QUALITY_DOCS + LOW_QUALITY_DOCS).select(
        "doc_id", text_statistics("text").alias("x")
    )
    log_densities = [model.classes[label].log_density(features.x) for label in (0, 1)]
    rows = features.select("doc_id", "x", *log_densities).collect()

    x = np.array([row.x for row in rows])
    y = np.array([dict(LABELS)[row.doc_id] for row in rows])
    class_covs = [np.cov(x[y == label].T, bias=True) for label in (0, 1)]
    pooled_cov = np.average(class_covs, axis=0, weights=np.bincount(y))
    for label in (0, 1):
        cov = 0.8 * (0.7 * class_covs[label] + 0.3 * pooled_cov) + np.diag(
            0.2 * pooled_cov.diagonal() + 1e-4
        )
        centred = x - x[y == label].mean(axis=0)
        mahalanobis_sq = np.sum(centred @ np.linalg.inv(cov) * centred, axis=1)
        expected = (
            np.log(np.mean(y == label))
            - (mahalanobis_sq + np.linalg.slogdet(cov)[1]) / 2
        )
        assert [row[2 + label] for row in rows] == pytest.approx(expected, abs=1e-6)


def test_filter_preserves_unseen_prose_and_edge_cases_get_valid_scores(spark):
    model = fit(spark, LABELS)
    good_rows = [(n, generate_text(n, 150)) for n in range(20)] * 2
    docs = documents(
        spark,
        good_rows + [(n, make_corrupted_text(n)) for n in range(20)],
        clashing=True,
    )
    assert_same_rows(
        collect_rows(model.keep_good(docs)),
        collect_rows(documents(spark, good_rows, clashing=True)),
    )

    edge_case_df = documents(
        spark, [*EDGE_CASE_DOCS, (9, generate_text(1, 500_000)), (10, "x" * 3_000_000)]
    )
    assert all(
        0 <= row[0] <= 1 for row in edge_case_df.select(model.score("text")).collect()
    )


@pytest.mark.parametrize(
    ("labels", "score"), [([], 1), (LABELS[:5], 1), (LABELS[-5:], 0)]
)
def test_score_is_constant_when_a_class_is_missing(spark, labels, score):
    scores = documents(spark, EDGE_CASE_DOCS).select(fit(spark, labels).score("text"))
    assert {row[0] for row in scores.collect()} == {score}


def test_job_is_accurate_on_held_out_fold(spark, sample_data):
    rows = {
        row["doc_id"]: row
        for row in collect_rows(jobs.quality_scores(spark, sample_data.path))
    }
    assert len(rows) == len(sample_data["documents"])
    for doc_id, row in rows.items():
        assert row["held_out"] == (crc32(str(doc_id).encode()) % 4 == 2)
        assert row["predicted"] == (row["score"] >= 0.7)
    for label in (0, 1):
        class_rows = [
            rows[record["doc_id"]]
            for record in sample_data["labels"]
            if record["quality"] == label
        ]
        assert (
            np.mean(
                [row["predicted"] == label for row in class_rows if row["held_out"]]
            )
            > 0.93
        )
