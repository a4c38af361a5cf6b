"""Jobs that parse, validate and repair the user topic's message payloads."""

from pyspark.sql import DataFrame, SparkSession

from rosterflow.operators.json_census import detect_schema_drift
from rosterflow.operators.messages import (
    dead_letters,
    extract_users_with_id,
    backfill_missing_ids,
)
from rosterflow.operators.publishing import user_messages
from rosterflow.operators.repair import unwrap_users
from rosterflow.schemas import POSITION_COLUMNS
from rosterflow.sources.batch_folder import generate_batch_name
from rosterflow.sources.datasets import get_captured_topic
from rosterflow.sources.topics import FolderTopic
from rosterflow.workspace import materialize, new_scratch_path


def parse_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse messages into user rows, add an ingestion timestamp and drop rows without an id.

    The id format is not validated, and rows are not deduplicated.
    """
    return extract_users_with_id(get_captured_topic(spark, data_dir).read())


def quarantine_messages(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Quarantine messages that fail validation, preserving their raw bytes.

    The reason is ``null_value``, ``blank``, ``malformed``, ``missing_id`` or ``bad_id``.
    """
    rejected_messages = dead_letters(get_captured_topic(spark, data_dir).read())
    return materialize(rejected_messages, "message-quarantine", location)


def repair_dead_letters(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Recover users from incorrectly encoded messages and republish them as well-formed messages.

    Handles byte-order marks, double-encoded JSON and array-wrapped payloads. Repaired messages are
    sent to the topic directory at ``location``, with their source position in the headers.
    """
    messages = get_captured_topic(spark, data_dir, for_parsing=False).read()
    users = materialize(unwrap_users(messages), "repaired-users")
    output_topic = FolderTopic(
        spark, location or new_scratch_path(spark, "repaired-topic")
    )
    output_topic.send(
        user_messages(users, header_columns=(*POSITION_COLUMNS, "item_no")),
        generate_batch_name(),
    )
    return users


def assign_stable_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign users without an id a deterministic one that is stable across replays.

    The id is the MD5 of ``topic|partition|offset``, formatted as a UUID.
    """
    return backfill_missing_ids(get_captured_topic(spark, data_dir).read())


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per day, the JSON fields that the message schema ignores or coerces to strings.

    One row per day, top-level field and JSON type, marked ``ok``, ``coerced`` or ``undeclared``.
    """
    return detect_schema_drift(get_captured_topic(spark, data_dir).read())
