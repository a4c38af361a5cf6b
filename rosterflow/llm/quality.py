"""Document quality classifier using regularized discriminant analysis (Friedman, 1989).

Good and bad documents are each modeled as a Gaussian over ``text_statistics``. Each class has its
own covariance because good prose is tightly clustered, while low-quality text varies widely.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_prepend,
    broadcast,
    exp,
    flatten,
    lit,
    posexplode,
    transform,
    zip_with,
)

from rosterflow.llm.columns import bind_once
from rosterflow.llm.corpus import BROADCAST_KEYS, get_consistent_labels
from rosterflow.llm.text_statistics import STATISTICS, text_statistics
from rosterflow.workspace import materialize

THRESHOLD = 0.7

_MIN_VARIANCE = 1e-4


@dataclass(frozen=True)
class Gaussian:
    """A prior-weighted class density with a precomputed inverse Cholesky factor."""

    mean: np.ndarray
    whitening: np.ndarray
    log_peak: float

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray, prior: float) -> "Gaussian":
        factor = np.linalg.cholesky(covariance)
        return cls(
            mean, np.linalg.inv(factor), np.log(prior) - np.log(factor.diagonal()).sum()
        )

    def log_density(self, features: Column) -> Column:
        """Return the prior-weighted log density, up to a constant shared by all classes."""

        def array_sum(terms: Column) -> Column:
            return aggregate(terms, lit(0.0), lambda acc, x: acc + x)

        def squared_deviation(row: Column, center: Column) -> Column:
            return F.pow(
                array_sum(zip_with(row, features, lambda a, b: a * b)) - center, 2
            )

        rows = array(*map(lit, self.whitening.tolist()))
        centers = lit((self.whitening @ self.mean).tolist())
        return (
            float(self.log_peak)
            - array_sum(zip_with(rows, centers, squared_deviation)) / 2
        )


@dataclass(frozen=True)
class QualityModel:
    """A classifier with one Gaussian per label seen in training (0 = bad, 1 = good)."""

    classes: dict[int, Gaussian]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        pooling: float = 0.1,
        shrinkage: float = 0.1,
    ) -> "QualityModel":
        """Fit on all documents with a ``quality`` in ``labels``, without deduplicating them.

        Each class covariance is shrunk toward the pooled covariance by ``pooling``, then toward the
        pooled diagonal by ``shrinkage``. Only aggregates are collected to the driver.
        """
        moments = _compute_class_moments(
            _build_training_examples(
                docs, materialize(get_consistent_labels(labels, "quality"), "labels")
            )
        )
        counts = {label: sums[0, 0] for label, sums in moments.items()}
        priors = {
            label: count / sum(counts.values()) for label, count in counts.items()
        }
        means = {label: sums[0, 1:] / counts[label] for label, sums in moments.items()}
        class_covs = {
            label: sums[1:, 1:] / counts[label] - np.outer(means[label], means[label])
            for label, sums in moments.items()
        }
        pooled_cov = sum(priors[label] * class_covs[label] for label in class_covs)

        def regularize(covariance: np.ndarray) -> np.ndarray:
            blended_cov = (1 - pooling) * covariance + pooling * pooled_cov
            variances = shrinkage * pooled_cov.diagonal() + _MIN_VARIANCE
            return (1 - shrinkage) * blended_cov + np.diag(variances)

        return cls(
            {
                k: Gaussian.of(means[k], regularize(class_covs[k]), priors[k])
                for k in class_covs
            }
        )

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is good. Null or empty text counts as zero words.

        Always returns 1 if training saw no bad documents, and 0 if it saw only bad ones.
        """
        if len(self.classes) < 2:
            return lit(float(0 not in self.classes))
        bad, good = self.classes[0], self.classes[1]
        log_odds = bind_once(
            text_statistics(text), lambda x: good.log_density(x) - bad.log_density(x)
        )
        return 1 / (1 + exp(-log_odds))

    def keep_good(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Filter to rows scoring at least ``threshold``, without modifying or shuffling them."""
        return docs.filter(self.score("text") >= threshold)


def _build_training_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Join labels to text statistics without shuffling the text.

    Small label sets are broadcast; otherwise the statistics are computed before the join.
    """
    features = text_statistics("text").alias("statistics")
    if labels.count() <= BROADCAST_KEYS:
        labeled_docs = docs.select("doc_id", "text").join(broadcast(labels), "doc_id")
        return labeled_docs.select("label", features)
    return docs.select("doc_id", features).join(labels, "doc_id")


def _compute_class_moments(examples: DataFrame) -> dict[int, np.ndarray]:
    """Sum outer products of (1, statistics) per label, giving count, sums and second moments."""
    outer_product = bind_once(
        array_prepend("statistics", 1.0),
        lambda x: flatten(transform(x, lambda a: transform(x, lambda b: a * b))),
    )
    sums = (
        examples.select("label", posexplode(outer_product))
        .groupBy("label", "pos")
        .sum("col")
    )
    dim, moments = len(STATISTICS) + 1, {}
    for label, pos, total in sums.collect():
        moments.setdefault(label, np.zeros((dim, dim))).flat[pos] = total
    return moments
