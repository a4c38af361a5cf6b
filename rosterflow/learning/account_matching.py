"""Supervised record linkage: predict whether two accounts belong to the same person.

Accounts are compared field by field. Each comparison is symmetric and yields agree, disagree or
unknown. A logistic regression trained on labelled pairs uses the comparisons as features.
"""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    exp,
    levenshtein,
    lit,
    lower,
    nullif,
    regexp_replace,
    substring_index,
    trim,
    when,
    xxhash64,
)

from rosterflow.learning.holdout import data_split, filter_train_rows
from rosterflow.operators.documents import with_column_evaluated_once
from rosterflow.schemas import PROFILE_FIELDS
from rosterflow.workspace import materialize

# Fields that get an additional edit-distance comparison to tolerate typos.
FUZZY_MATCH_FIELDS = ("first_name", "last_name", "email")
MAX_EDIT_DISTANCE = 2
DERIVED_MATCH_FIELDS = ("birth_day", "email_name", "phone_digits")
NUM_COMPARISONS = (
    len(PROFILE_FIELDS) + len(DERIVED_MATCH_FIELDS) + len(FUZZY_MATCH_FIELDS)
)

# Scores are rounded, so log-odds just below zero still count as a match.
_ROUNDING_MARGIN = 1e-5


@dataclass(frozen=True)
class MatchModel:
    """Logistic model with one weight per comparison. The defaults amount to a majority vote."""

    weights: tuple[float, ...] = (1.0,) * NUM_COMPARISONS
    intercept: float = 0.0

    def score(self, features_df: DataFrame) -> DataFrame:
        """Add the match probability ``score`` and the boolean label ``predicted``."""
        terms = (
            col("agreement")[index] * weight
            for index, weight in enumerate(self.weights)
        )
        probability = 1 / (1 + exp(-sum(terms, lit(self.intercept))))
        return features_df.withColumn("score", F.round(probability, 6)).withColumn(
            "predicted", col("score") >= 0.5
        )

    def may_match(self) -> Column:
        """Build a cheap prefilter that keeps every match by assuming best-case fuzzy comparisons."""
        exact_features = _exact_match_features()
        best_case_intercept = self.intercept + sum(
            map(abs, self.weights[len(exact_features) :])
        )
        terms = (
            feature * weight for feature, weight in zip(exact_features, self.weights)
        )
        return sum(terms, lit(best_case_intercept)) >= -_ROUNDING_MARGIN


def build_pair_features(pairs_df: DataFrame, users_df: DataFrame) -> DataFrame:
    """Return the pairs whose accounts both exist, with ``data_split`` and ``agreement`` vector."""
    return with_agreement_vector(assign_pair_splits(pairs_df), users_df).select(
        "pair_id", "same_person", "data_split", "agreement"
    )


def assign_pair_splits(pairs_df: DataFrame) -> DataFrame:
    """Add each pair's ``data_split``."""
    return pairs_df.withColumn("data_split", data_split("pair_id", "same_person"))


def with_agreement_vector(pairs_df: DataFrame, users_df: DataFrame) -> DataFrame:
    """Add the ``agreement`` vector for ``id_a`` and ``id_b``, dropping pairs with a missing account."""
    return compare_prepared_accounts(pairs_df, prepare_accounts(users_df))


def compare_prepared_accounts(pairs_df: DataFrame, accounts_df: DataFrame) -> DataFrame:
    """Like ``with_agreement_vector``, but takes the output of ``prepare_accounts``.

    Both sides of each join are plain shuffles, so adaptive query execution can split the skewed
    partitions caused by accounts that appear in many pairs.
    """
    joined_df = pairs_df.join(
        accounts_df.toDF("id_a", "hashes_a", "texts_a"), "id_a"
    ).join(accounts_df.toDF("id_b", "hashes_b", "texts_b"), "id_b")
    return joined_df.select(*pairs_df.columns, agreement().alias("agreement"))


def prepare_accounts(users_df: DataFrame) -> DataFrame:
    """Return each account's ``id``, ``hashes`` for exact matching and ``texts`` for fuzzy matching."""
    match_fields = {name: col("clues")[index] for index, name in enumerate(clues())}
    # Shuffle hashes instead of values that are only compared for equality; a picture can be 70 KB.
    hashes = array(
        *[when(value != "", xxhash64(value)) for value in match_fields.values()]
    )
    texts = array(*[nullif(match_fields[name], lit("")) for name in FUZZY_MATCH_FIELDS])
    accounts_df = with_column_evaluated_once(
        users_df, "clues", array(*clues().values())
    ).select("id", hashes, texts)
    return accounts_df.toDF("id", "hashes", "texts")


def agreement() -> Column:
    """Build the agreement vector for a joined pair of rows from ``prepare_accounts``."""
    text_pairs = [
        (col("texts_a")[i], col("texts_b")[i]) for i in range(len(FUZZY_MATCH_FIELDS))
    ]
    return array(
        *_exact_match_features(),
        *(
            _encode_agreement(levenshtein(*pair, MAX_EDIT_DISTANCE) >= 0)
            for pair in text_pairs
        )
    )


def fit_match_model(features_df: DataFrame) -> MatchModel:
    """Fit the model on the training split.

    Identical vectors are first aggregated into weighted rows to keep the optimizer's input small.
    """
    label = col("same_person").cast("double").alias("label")
    pattern_counts_df = materialize(
        filter_train_rows(features_df).groupBy("agreement", label).count(), "patterns"
    )
    if pattern_counts_df.isEmpty():
        return MatchModel()
    estimator = LogisticRegression(weightCol="count", regParam=0.001, maxIter=25)
    model = estimator.fit(
        pattern_counts_df.withColumn("features", array_to_vector(col("agreement")))
    )
    return MatchModel(tuple(model.coefficients.toArray().tolist()), model.intercept)


def clues() -> dict[str, Column]:
    """Return the match fields by name: normalized profile fields plus ``DERIVED_MATCH_FIELDS``."""
    normalized_fields = {name: lower(trim(name)) for name in PROFILE_FIELDS}
    derived_fields = (
        substring_index(normalized_fields["dob"], "t", 1),
        regexp_replace(substring_index(normalized_fields["email"], "@", 1), r"\d", ""),
        regexp_replace("phone", r"\D", ""),
    )
    return normalized_fields | dict(
        zip(DERIVED_MATCH_FIELDS, derived_fields, strict=True)
    )


def _exact_match_features() -> list[Column]:
    indices = range(NUM_COMPARISONS - len(FUZZY_MATCH_FIELDS))
    return [
        _encode_agreement(col("hashes_a")[i] == col("hashes_b")[i]) for i in indices
    ]


def _encode_agreement(is_match: Column) -> Column:
    return when(is_match, 1).when(~is_match, -1).otherwise(0)
