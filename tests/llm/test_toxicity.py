"""Tests for the subsequence kernel and the toxicity classifier's handling of obfuscated insults.

The insults and surrounding sentences are synthetic test data.
"""

import random
from collections import Counter
from itertools import combinations
from zlib import crc32

import numpy as np
import pytest

from rosterflow.llm import jobs
from rosterflow.llm.string_kernel import SubsequenceKernel, WordSvm
from rosterflow.llm.toxic_sentences import (
    labelled_sentences,
    normalize_text,
    find_obfuscation_splits,
)
from rosterflow.llm.toxicity import ToxicityModel
from tests.llm.support import EDGE_CASE_DOCS, documents, generate_words, generate_text
from tests.support import assert_same_rows, collect_rows

INSULTS = ["numbskull", "blockhead", "nitwit", "halfwit"]


def make_toxic_text(seed: int, *insults: str, length: int = 60) -> str:
    rng = random.Random(seed)
    words = generate_text(seed, length).split(" ")
    for insult in insults:
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


CLEAN_DOCS = [(n, generate_text(n, 60)) for n in range(100, 400)]
TOXIC_DOCS = [
    (n, make_toxic_text(n, *random.Random(n).sample(INSULTS, 1 + n % 2)))
    for n in range(400, 470)
]


@pytest.fixture(scope="module")
def model(spark):
    labels = (
        [(n, 0) for n, _ in CLEAN_DOCS + EDGE_CASE_DOCS]
        + [(n, 1) for n, _ in TOXIC_DOCS]
        + [(400, None)]
    )
    docs = documents(
        spark, CLEAN_DOCS + TOXIC_DOCS + TOXIC_DOCS[:5] + EDGE_CASE_DOCS, clashing=True
    )
    return ToxicityModel.fit(
        docs, spark.createDataFrame(labels, "doc_id long, toxic int")
    )


def brute_force_kernel(word_a: str, word_b: str, decay: float) -> float:
    def extract_features(word: str) -> Counter:
        padded = ["begin", *word, "end"]
        weights = Counter()
        for i, j, k in combinations(range(len(padded)), 3):
            weights[padded[i], padded[j], padded[k]] += decay ** (k - i + 1)
        return weights

    def dot(a: Counter, b: Counter) -> float:
        return sum(weight * b[key] for key, weight in a.items())

    a = extract_features(word_a)
    b = extract_features(word_b)
    return dot(a, b) / (dot(a, a) * dot(b, b)) ** 0.5


def test_subsequence_kernel_matches_brute_force():
    landmarks = ["banana", "a", "né漢😀", *generate_words(1, 10)]
    words = [
        "bandana",
        "aaaa",
        "q",
        "qqxq",
        "😀漢én",
        *landmarks,
        *generate_words(2, 20),
    ]
    expected = [
        [brute_force_kernel(word, landmark, 0.6) for landmark in landmarks]
        for word in words
    ]
    np.testing.assert_allclose(
        SubsequenceKernel(landmarks, 0.6).matrix(words), expected, atol=1e-5
    )


def test_svm_matches_exact_kernel_svm_when_all_words_are_landmarks():
    words = sorted({*INSULTS, *generate_words(3, 60)})
    signs = np.where(np.isin(words, INSULTS), 1, -1)
    kernel = SubsequenceKernel(words, 0.7)
    margins = WordSvm.fit(kernel, words, signs, np.full(len(words), 5.0)).margins(words)
    dual_coefs = 5 * signs * np.maximum(1 - signs * margins, 0)
    np.testing.assert_allclose(
        margins, (kernel.matrix(words) + 1) @ dual_coefs, atol=1e-3
    )


def test_normalize_text_joins_separated_letters_and_chunks_long_words(spark):
    long_word = "abcdefghijklmnopqrstuvwxyz0123456789ABCD"
    texts = documents(
        spark, [(1, f"You N-i.t*w_i+t, n i t w i t! Is\xa0it a ox? {long_word}")]
    )
    chunks = [long_word.lower()[start : start + 24] for start in (0, 12, 24)]
    expected = ["you", "nitwit", "nitwit", "is", "it", "a", "ox", *chunks]
    assert texts.select(normalize_text("text")).first()[0].split() == expected


def test_near_duplicates_of_toxic_text_do_not_flag_benign_words(spark):
    original = make_toxic_text(1, "nitwit").replace(".", " harmless.", 1).split(" ")
    copies = [
        [*original[:n], f"edit{n}", *original[n + 1 :]] for n in range(len(original))
    ]
    rows = [(0, text) for _, text in CLEAN_DOCS] + [(1, text) for _, text in TOXIC_DOCS]
    rows += [(1, " ".join(words)) for words in copies]
    texts = spark.createDataFrame(rows, "label int, text string")
    sentences, toxic_words = labelled_sentences(texts, max_words=99)
    assert {word for word in toxic_words if not word.startswith("edit")} == set(INSULTS)
    for row in sentences.filter("label = 1").collect():
        assert toxic_words.keys() & set(row.sentence.split())


def test_obfuscation_splits_exclude_pairs_of_common_words(spark):
    sentences = spark.createDataFrame(
        [(0, "half the wit")], "label int, sentence string"
    )
    splits = find_obfuscation_splits(sentences, ["halfwit"])
    assert len(splits) == 5 and ("half", "wit") not in splits


def test_drops_obfuscated_insults_and_preserves_clean_rows(spark, model):
    obfuscations = [
        "NITWIT!",
        "n i t w i t",
        "h.a.l.f.w.i.t",
        "numbxskull",
        "blockheaad",
        "nit7wit",
    ]
    obfuscations += ["nit wit", "bloc khead"]
    toxic_rows = [
        (n, make_toxic_text(n, obfuscation))
        for n, obfuscation in enumerate(obfuscations)
    ]
    toxic_rows.append(
        (9, generate_text(1, 200_000) + make_toxic_text(9, *INSULTS * 500, length=2000))
    )
    clean_rows = (
        [(n, generate_text(n, 80)) for n in range(1000, 1200)]
        + EDGE_CASE_DOCS * 2
        + [(10, "x" * 300_000)]
    )
    filtered = model.drop_toxic(
        documents(spark, toxic_rows + clean_rows, clashing=True)
    )
    assert_same_rows(
        collect_rows(filtered),
        collect_rows(documents(spark, clean_rows, clashing=True)),
    )


def test_model_trains_on_single_sentence_documents(spark):
    rows = [(n, generate_text(n, 8)) for n in range(30)]
    rows += [(n, make_toxic_text(n, "nitwit", length=8)) for n in range(30, 36)]
    labels = spark.createDataFrame(
        [(n, int(n >= 30)) for n, _ in rows], "doc_id long, toxic int"
    )
    model = ToxicityModel.fit(documents(spark, rows), labels)
    filtered = model.drop_toxic(
        documents(spark, [(1, "What a nitwit."), (2, "What a day.")])
    )
    assert [row.doc_id for row in filtered.collect()] == [2]


def test_job_is_accurate_on_held_out_fold(spark, sample_data):
    rows = {
        row["doc_id"]: row
        for row in collect_rows(jobs.toxicity_scores(spark, sample_data.path))
    }
    assert len(rows) == len(sample_data["documents"])
    for doc_id, row in rows.items():
        assert row["held_out"] == (crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
    for label, min_recall in [(0, 0.97), (1, 0.8)]:
        class_rows = [
            rows[record["doc_id"]]
            for record in sample_data["labels"]
            if record["toxic"] == label
        ]
        assert (
            np.mean(
                [row["predicted"] == label for row in class_rows if row["held_out"]]
            )
            >= min_recall
        )
