"""Jobs that process bulk dumps of raw records."""

import logging

from pyspark.sql import DataFrame, SparkSession

from rosterflow.learning.countries import (
    country_examples,
    fit_country_models,
    predict_countries,
)
from rosterflow.learning.holdout import evaluate
from rosterflow.operators import json_census
from rosterflow.operators.records import (
    flatten_records,
    parse_dump_lines,
    rejected_records,
)
from rosterflow.schemas import PROFILE_FIELDS
from rosterflow.sources.backfill import BACKFILL_SCHEMA, backfill
from rosterflow.sources.datasets import read_input
from rosterflow.sources.keyed_table import KeyedTable
from rosterflow.sources.splits import repartition_for_parsing
from rosterflow.workspace import materialize, new_scratch_path

log = logging.getLogger(__name__)


def flatten_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each valid nested record into the 11 profile fields.

    Missing fields get a default, while explicit nulls stay null; see ``operators.records``.
    """
    return flatten_records(_read_dump_records(spark, data_dir)).select(
        "record_id", *PROFILE_FIELDS
    )


def quarantine_raw_users(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Quarantine records that cannot be flattened, each with its first validation error.

    The error is ``bad_json``, ``not_object`` or the path that is missing or has the wrong type.
    """
    rejected = rejected_records(_read_dump_records(spark, data_dir))
    quarantined = rejected.select("record_id", "source_file", "reason", "body")
    return materialize(quarantined, "record-quarantine", location)


def backfill_raw_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dumps into a new keyed table twice; the rerun must be idempotent and add no rows.

    This is a trial run on a scratch table. The ``backfill`` command loads a real table once.
    """
    table = KeyedTable(spark, new_scratch_path(spark, "backfill"), BACKFILL_SCHEMA)
    lines = _read_dump_lines(spark, data_dir)
    for attempt in ("load", "rerun"):
        stats = backfill(lines, table)
        log.info("backfill %s: %s", attempt, stats)
    return table.read().select(*BACKFILL_SCHEMA.names)


def raw_path_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness of each JSON path used in flattening, per dump file.

    Every record that is a JSON object is counted once per path as missing, null, empty or filled.
    """
    return json_census.profile_path_completeness(_read_dump_lines(spark, data_dir))


def discover_raw_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all JSON paths and types in the records, to find fields flattening ignores or misreads.

    Paths have the form ``$.name.first`` or ``$.tags[]``, and each includes an example record.
    """
    return json_census.build_path_inventory(_read_dump_lines(spark, data_dir))


def user_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate valid records by country, gender and age band to check a feed's distribution."""
    return json_census.aggregate_demographics(_read_dump_records(spark, data_dir))


def learn_missing_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a country for every valid record, using models trained on the labeled records.

    One in five records is held out from training, and the holdout errors are logged.
    """
    examples = materialize(
        country_examples(_read_dump_records(spark, data_dir)), "country-examples"
    )
    predictions = predict_countries(examples, fit_country_models(examples))
    log.info("country model: %s", evaluate(predictions, "country", "predicted_country"))
    return predictions.select("record_id", "country", "data_split", "predicted_country")


def _read_dump_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_for_parsing(
        read_input(spark, data_dir, "raw_users"), "record_id"
    )


def _read_dump_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_dump_lines(_read_dump_lines(spark, data_dir))
