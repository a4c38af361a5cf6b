"""A toxicity classifier that is robust to obfuscation with inserted spaces and characters.

A sentence's score is the maximum of its word scores, which come from the SVM in ``string_kernel``.
It is trained on labelled sentences as a multiple-instance SVM (Andrews et al., 2002), alternating
between selecting each sentence's top-scoring word and refitting the SVM to those words. Logistic
regression on the count and density of a document's toxic words then gives its probability.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, exp, lit, xxhash64

from rosterflow.llm.arrays import BATCH_BYTES, TokenizedTexts, map_slices, split_words
from rosterflow.llm.columns import bind_once, null_to_empty
from rosterflow.llm.corpus import get_consistent_labels
from rosterflow.llm.string_kernel import SubsequenceKernel, WordSvm
from rosterflow.llm.toxic_sentences import (
    labelled_sentences,
    normalize_text,
    find_obfuscation_splits,
)
from rosterflow.workspace import materialize

THRESHOLD = 0.5

_TRAINING_ROUNDS = 3
_WORDS_PER_ROUND = 1500

WordSplits = Sequence[tuple[str, str]]


@dataclass(frozen=True)
class ToxicityModel:
    """A word-level SVM, obfuscation splits of toxic words, and logistic regression coefficients."""

    svm: WordSvm | None = None
    splits: WordSplits = ()
    curve: tuple[float, ...] = ()

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        docs_per_label: int = 4000,
        landmarks: int = 400,
        decay: float = 0.7,
        cost: float = 10.0,
    ) -> "ToxicityModel":
        """Train on the documents, or single sentences, that have a ``toxic`` value in ``labels``.

        At most ``docs_per_label`` documents per label are sampled by a hash of their ids, then
        deduplicated by id and by text. If no toxic words are found in the sample, the model scores
        every text as non-toxic.
        """
        texts = _sample_labeled_docs(
            docs, get_consistent_labels(labels, "toxic"), docs_per_label
        )
        sentences, toxic = labelled_sentences(texts, _WORDS_PER_ROUND)
        if not toxic:
            return cls()

        train = partial(_train_svm, landmarks=landmarks, decay=decay, cost=cost)
        clean = {}
        for _ in range(_TRAINING_ROUNDS):
            top_words = _find_top_scoring_words(sentences, train(toxic, clean))
            toxic, clean = top_words[1], top_words[0] | clean
        svm = train(toxic, clean)
        splits = find_obfuscation_splits(sentences, toxic)

        examples = texts.select(
            "label", _toxicity_features("text", svm, splits)
        ).collect()
        return cls(
            svm,
            splits,
            _fit_logistic_regression(*map(np.array, zip(*sorted(examples)))),
        )

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic; null and empty texts score as non-toxic."""
        if self.svm is None:
            return lit(0.0)
        intercept, *weights = self.curve
        log_odds = bind_once(
            _toxicity_features(text, self.svm, self.splits),
            lambda features: sum(
                weight * features[i] for i, weight in enumerate(weights)
            )
            + intercept,
        )
        return 1 / (1 + exp(-log_odds))

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that score below ``threshold``, unchanged. Does not shuffle."""
        return docs.filter(self.score("text") < threshold)


def _sample_labeled_docs(
    docs: DataFrame, labels: DataFrame, docs_per_label: int
) -> DataFrame:
    matched_labels = labels.join(docs.select("doc_id").distinct(), "doc_id")
    clean, toxic = (
        matched_labels.filter(col("label") == label)
        .orderBy(xxhash64("doc_id"))
        .limit(docs_per_label)
        for label in (0, 1)
    )
    texts = docs.select("doc_id", null_to_empty("text").alias("text"))
    sampled = texts.join(broadcast(clean.union(toxic)), "doc_id")
    deduplicated = sampled.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    return materialize(
        deduplicated.select("label", "text").distinct(), "toxicity-sample"
    )


def _train_svm(
    toxic: Mapping[str, float],
    clean: Mapping[str, float],
    landmarks: int,
    decay: float,
    cost: float,
) -> WordSvm:
    """Fit the SVM to count-weighted words, using the first words of each class as landmarks.

    Toxic landmarks are augmented with variants that have one character inserted, which widens the
    margin against that kind of obfuscation.
    """
    landmark_words = list(dict.fromkeys([*list(toxic)[: landmarks // 2], *clean]))[
        :landmarks
    ]
    examples = [(word, 1, np.log1p(count)) for word, count in toxic.items()]
    examples += [
        (f"{word[:i]}_{word[i:]}", 1, weight / len(word))
        for word, _, weight in examples[: landmarks // 2]
        for i in range(1, len(word))
    ]
    examples += [(word, -1, np.log1p(count)) for word, count in clean.items()]
    # Add a negative example so that words unlike any landmark are classified as non-toxic.
    examples.append(("_", -1, len(toxic)))
    words, signs, weights = zip(*examples)
    kernel = SubsequenceKernel(landmark_words, decay)
    return WordSvm.fit(kernel, words, np.array(signs), cost * np.array(weights))


def _find_top_scoring_words(
    sentences: DataFrame, svm: WordSvm
) -> dict[int, dict[str, int]]:
    """For each label, map words to the number of sentences in which they score highest.

    Toxic words are ordered by descending count, and clean words by descending margin so that hard
    negatives come first.
    """

    def select_top_words(texts: pa.Array) -> pa.Array:
        words = split_words(texts)
        margins = svm.margins(words.vocabulary.to_pylist())[words.codes]
        max_margins = np.full(len(texts), -np.inf)
        np.maximum.at(max_margins, words.rows, margins)
        is_max = margins == max_margins[words.rows]
        codes = np.zeros(len(texts), np.int32)
        codes[words.rows[is_max]] = words.codes[is_max]
        top_words = words.vocabulary.take(pa.array(codes, mask=words.per_text == 0))
        return pa.StructArray.from_arrays([top_words, max_margins], ["word", "margin"])

    top_word = map_slices(
        col("sentence"),
        partial(map, select_top_words),
        "struct<word: string, margin: double>",
    )
    word_stats = materialize(
        sentences.select("label", top_word.alias("worst"))
        .groupBy("label", "worst.word")
        .agg(
            F.count("*").alias("uses"),
            F.round(F.max("worst.margin"), 3).alias("margin"),
        ),
        "worst-words",
    ).dropna()

    def collect_top_words(label: int, order_by: str) -> dict[str, int]:
        ranked = word_stats.filter(col("label") == label).orderBy(
            desc(order_by), "word"
        )
        return {row.word: row.uses for row in ranked.take(_WORDS_PER_ROUND)}

    return {0: collect_top_words(0, "margin"), 1: collect_top_words(1, "uses")}


def _toxicity_features(text: Column | str, svm: WordSvm, splits: WordSplits) -> Column:
    """Return the log-scaled count and density of toxic words in a text."""

    def compute_features(texts: pa.Array) -> pa.Array:
        words = split_words(texts)
        toxic_counts = words.total(
            np.clip(2 * svm.margins(words.vocabulary.to_pylist()), 0, 1)
        )
        toxic_counts = toxic_counts + _count_splits(words, splits)
        density_pct = 100 * toxic_counts / np.maximum(words.per_text, 10)
        return pa.array(
            np.log1p([toxic_counts, density_pct]).T.tolist(), pa.list_(pa.float64())
        )

    return map_slices(
        normalize_text(text),
        partial(map, compute_features),
        "array<double>",
        BATCH_BYTES,
    )


def _count_splits(words: TokenizedTexts, splits: WordSplits) -> np.ndarray:
    """Count the bigrams in each text that match one of the ``splits``."""

    def is_in(values: pa.Array, value_set: list[str]) -> np.ndarray:
        return np.asarray(pc.is_in(values, pa.array(value_set, values.type)))

    is_prefix, is_suffix = (
        is_in(words.vocabulary, [split[i] for split in splits]) for i in (0, 1)
    )
    left_codes = words.codes[:-1]
    right_codes = words.codes[1:]
    same_text = np.diff(words.rows) == 0
    candidate_indices = np.flatnonzero(
        is_prefix[left_codes] & is_suffix[right_codes] & same_text
    )
    fragments = (
        words.vocabulary.take(codes[candidate_indices]).cast(pa.string())
        for codes in (left_codes, right_codes)
    )
    is_split = is_in(
        pc.binary_join_element_wise(*fragments, " "), [*map(" ".join, splits)]
    )
    return np.bincount(words.rows[candidate_indices], is_split, len(words.per_text))


def _fit_logistic_regression(
    labels: np.ndarray, features: np.ndarray
) -> tuple[float, ...]:
    """Fit a logistic regression with weak L2 regularization using Newton's method."""
    design = np.column_stack([np.ones(len(labels)), features])
    weights = np.zeros(design.shape[1])
    ridge = 0.1 * np.eye(design.shape[1])
    for _ in range(30):
        predicted = (1 + np.tanh(design @ weights / 2)) / 2
        hessian = design.T * (predicted * (1 - predicted)) @ design + ridge
        weights += np.linalg.solve(
            hessian, design.T @ (labels - predicted) - ridge @ weights
        )
    return tuple(weights.tolist())
