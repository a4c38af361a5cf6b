"""Jobs that process landed API responses, from parsing to publishing and loading the user table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, size

from rosterflow.operators import runs
from rosterflow.operators.documents import JSON_LIMITS
from rosterflow.operators.messages import decode_messages, message_text
from rosterflow.operators.responses import (
    with_record_metadata,
    parse_responses,
    explode_records_with_json,
    rejected_responses,
)
from rosterflow.plans.streams import consume_into_user_table
from rosterflow.schemas import MESSAGE_FIELDS
from rosterflow.sources.batch_folder import generate_batch_name
from rosterflow.sources.datasets import read_input
from rosterflow.sources.splits import repartition_for_parsing
from rosterflow.sources.topics import FolderTopic
from rosterflow.streaming.publisher import Publisher
from rosterflow.workspace import materialize, new_scratch_path


def explode_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each valid response's results into one row per element, including invalid records.

    A response is valid if its status is below 400 and its body is a JSON object whose ``results``
    is an array or is missing. Each row has the element's index, JSON type, username and JSON text.
    """
    records = explode_records_with_json(
        parse_responses(_read_responses(spark, data_dir))
    )
    return with_record_metadata(records).select(
        "response_id", "record_no", "run_id", "json_type", "username", "record_json"
    )


def quarantine_responses(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Quarantine invalid responses with their rejection reason and raw body.

    The reason is the first of ``no_answer``, ``http_error``, ``bad_json``, ``not_object``,
    ``results_null`` and ``results_not_list`` that applies. Invalid records within the results
    array do not invalidate the response.
    """
    parsed_responses = parse_responses(_read_responses(spark, data_dir))
    return materialize(
        rejected_responses(parsed_responses), "response-quarantine", location
    )


def cap_run_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Limit each run to the 50 records it requested, across all attempts.

    Records are ranked by attempt, response and index, before any validation.
    """
    return runs.limit_records_per_run(_read_responses(spark, data_dir))


def run_retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each run succeeded, exhausted its retries or can still be retried.

    Each row also has the first successful attempt, its delay from the scheduled time, and the
    number of records fetched by later attempts, which end up as duplicate users.
    """
    return runs.summarize_retries(_read_responses(spark, data_dir))


def missed_schedule_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the once-a-minute ingest schedule; missed runs are never backfilled.

    Returns one row per gap between two minutes with a valid response. The failed run count
    distinguishes an API outage from a stopped scheduler, which produces no failed runs.
    """
    return runs.find_schedule_gaps(_read_responses(spark, data_dir))


def publish_run_stats(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write the published, failed and total record counts for each completed attempt.

    An attempt with empty results has zero for all three counts; an invalid response has no row.
    """
    stats = runs.compute_response_stats(
        parse_responses(_read_responses(spark, data_dir))
    )
    return materialize(stats, "run-stats", location)


def publish_users(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Publish every valid record with a new id and return the topic's messages.

    Messages have no key and always contain 12 fields, including nulls. Skipped records are logged
    by validation error.
    """
    field_count = size(from_json(message_text(), "map<string,string>", JSON_LIMITS))
    return decode_messages(_publish_to_topic(spark, data_dir, location).read()).select(
        "topic", "msg_key", field_count.alias("member_count"), *MESSAGE_FIELDS
    )


def surface_failed_runs(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Publish valid records and write a report that distinguishes failed runs from empty ones.

    The ``ingest`` command does the same, and also exits with an error if any run failed.
    """
    publisher = Publisher(FolderTopic(spark, new_scratch_path(spark, "topic")))
    return publisher.publish_runs(_read_responses(spark, data_dir), location)


def ingest_end_to_end(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Run the publisher, consume the published messages and return the user table.

    The table gains one row per valid record, since each is published with a unique id.
    """
    return consume_into_user_table(spark, _publish_to_topic(spark, data_dir), location)


def _read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_for_parsing(
        read_input(spark, data_dir, "api_responses"), "response_id"
    )


def _publish_to_topic(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> FolderTopic:
    topic = FolderTopic(spark, location or new_scratch_path(spark, "topic"))
    Publisher(topic).publish(
        _read_responses(spark, data_dir), run=generate_batch_name()
    )
    return topic
