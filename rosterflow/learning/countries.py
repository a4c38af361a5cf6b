"""Predict a record's country from its names, phone and post code with naive Bayes."""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    element_at,
    least,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    struct,
)

from rosterflow.functions.variants import get_string_field
from rosterflow.learning.holdout import data_split, filter_train_rows
from rosterflow.operators.records import flatten_records
from rosterflow.workspace import materialize

FEATURE_FIELDS = ("first_name", "last_name", "phone", "post_code")

# A model is a dense matrix of countries by token buckets, at most 64 MB. There are about 250
# countries, so a single model has room for roughly as many alternative spellings.
COUNTRIES_PER_MODEL = 512
TOKEN_BUCKETS = 2**14
SMOOTHING = 0.05


@dataclass(frozen=True)
class CountryModel:
    """A classifier for a subset of ``countries``; ``rows`` is its training row count.

    Naive Bayes scores each country using only that country's rows, so the best prediction across
    several models equals the prediction of a single model trained on all their countries.
    """

    countries: tuple[str, ...]
    rows: int
    classifier: NaiveBayesModel

    def improve(self, examples: DataFrame) -> DataFrame:
        """Update each row's ``guess`` if this model predicts a more likely country."""
        scores = col("scores")
        best_score = array_max(scores)
        # Priors are relative to this model's rows; convert them to counts to compare across models.
        log_total = math.log(self.rows + SMOOTHING * len(self.countries))
        best_position = array_position(scores, best_score).cast("int")
        country = element_at(lit(list(self.countries)), best_position)
        prediction = struct(
            (-best_score - log_total).alias("cost"), country.alias("country")
        )
        return (
            self.classifier.transform(_with_features(examples))
            .withColumn("scores", vector_to_array(col("rawPrediction")))
            .withColumn("guess", least("guess", prediction))
            .select(*examples.columns)
        )


def country_examples(records: DataFrame) -> DataFrame:
    """Return valid records with their feature fields, nullable ``country`` and ``data_split``."""
    country = nullif(get_string_field(col("record"), "location.country"), lit(""))
    return (
        flatten_records(records)
        .select("record_id", *FEATURE_FIELDS, country.alias("country"))
        .withColumn("data_split", data_split("record_id", "country"))
    )


def fit_country_models(
    examples: DataFrame, countries_per_model: int = COUNTRIES_PER_MODEL
) -> Iterator[CountryModel]:
    """Fit on all training rows, yielding one model per batch of ``countries_per_model`` countries."""
    train_df = remaining_df = filter_train_rows(examples)
    estimator = NaiveBayes(smoothing=SMOOTHING, predictionCol="", probabilityCol="")
    while (
        country_counts := remaining_df.groupBy("country")
        .count()
        .sort("country")
        .take(countries_per_model)
    ):
        countries, row_counts = map(list, zip(*country_counts, strict=True))
        label = array_position(lit(countries), col("country")) - 1
        labelled_df = remaining_df.filter(col("country") <= countries[-1]).withColumn(
            "label", label
        )
        yield CountryModel(
            tuple(countries),
            sum(row_counts),
            estimator.fit(_with_features(labelled_df)),
        )
        remaining_df = train_df.filter(col("country") > countries[-1])


def predict_countries(examples: DataFrame, models: Iterable[CountryModel]) -> DataFrame:
    """Add ``predicted_country`` to every row; it is null only if there is no model."""
    predictions = examples.withColumn(
        "guess", lit(None).cast("struct<cost:double,country:string>")
    )
    for model in models:
        predictions = materialize(model.improve(predictions), "country-guesses")
    return predictions.withColumn("predicted_country", col("guess.country")).drop(
        "guess"
    )


def _with_features(examples: DataFrame) -> DataFrame:
    """Add hashed features: name trigrams and non-ASCII letters, and phone and post code formats."""
    names = lower(concat_ws(" ", lit(""), "first_name", "last_name", lit("")))
    phone, post_code = (coalesce(name, lit("")) for name in ("phone", "post_code"))
    # Longer post code prefixes identify smaller regions: 52-056 gives 5, 52, 52-0.
    prefixes = [
        regexp_extract(post_code, rf"^(\W*\w){{{depth}}}", 0) for depth in range(4)
    ]
    region_tokens = [
        concat_ws(" ", _format_pattern(post_code), prefix) for prefix in prefixes
    ]
    tokens = concat(
        regexp_extract_all(names, lit(r"([^ -~])")),
        regexp_extract_all(names, lit("(?=(...))")),
        array(concat(lit("phone "), _format_pattern(phone)), *region_tokens),
    )
    hashing_tf = HashingTF(
        numFeatures=TOKEN_BUCKETS, inputCol="tokens", outputCol="features"
    )
    return hashing_tf.transform(examples.withColumn("tokens", tokens))


def _format_pattern(text: Column) -> Column:
    return regexp_replace(regexp_replace(text, r"\p{L}", "A"), r"\d", "9")
