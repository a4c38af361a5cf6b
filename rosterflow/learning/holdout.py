"""Train/test splitting and holdout evaluation."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, lit, pmod, when

TEST_SPLIT_MODULUS = 5


@dataclass(frozen=True)
class Evaluation:
    """A model's record on the held-out rows."""

    test_rows: int
    errors: int

    def __str__(self) -> str:
        return f"{self.errors} errors on {self.test_rows} held-out rows"


def data_split(id_col: str, label_col: str) -> Column:
    """Assign a deterministic split: ``unlabelled``, ``test`` for every fifth id, or ``train``."""
    return (
        when(col(label_col).isNull(), "unlabelled")
        .when(pmod(id_col, lit(TEST_SPLIT_MODULUS)) == 0, "test")
        .otherwise("train")
    )


def filter_train_rows(df: DataFrame) -> DataFrame:
    """Return the training split, the only rows whose labels may be used to fit a model."""
    return df.filter(col("data_split") == "train")


def evaluate(df: DataFrame, label_col: str, prediction_col: str) -> Evaluation:
    """Count the test rows and those where the prediction differs from the label."""
    is_error = ~col(label_col).eqNullSafe(col(prediction_col))
    counts = df.filter(col("data_split") == "test").agg(count("*"), count_if(is_error))
    return Evaluation(*counts.first())
