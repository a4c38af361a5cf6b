"""Jobs that merge and reconcile the topic with the stored user table.

A message is valid if it parses and its id is a UUID. The latest message for an id is determined by
event time, then partition, then offset.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp

from rosterflow.functions.versions import (
    min_version,
    message_version,
    event_time_version,
)
from rosterflow.operators.erasure import PII_TABLES, erase_user_data, erasure_requests
from rosterflow.operators.journal import filter_valid_id_writes
from rosterflow.operators.merges import (
    merge_cells,
    reconcile,
    extract_upserts_and_deletes,
)
from rosterflow.operators.messages import extract_valid_users
from rosterflow.plans.streams import consume_into_user_table
from rosterflow.schemas import MESSAGE_FIELDS
from rosterflow.sources.batch_folder import generate_batch_name
from rosterflow.sources.datasets import get_captured_topic, read_input
from rosterflow.sources.keyed_table import KeyedTable, merge_action
from rosterflow.workspace import materialize, new_scratch_path


def merge_messages_into_table(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Upsert each user's latest message into the stored rows and report the merge action per row.

    A message replaces the whole row. ``merge_action`` is ``inserted``, ``replaced`` or ``kept``.
    """
    table = _load_stored_table(spark, data_dir, location)
    batch_name = generate_batch_name()
    users = _with_ingested_at(
        extract_valid_users(get_captured_topic(spark, data_dir).read())
    )
    table.upsert(users, message_version(), batch_name)
    return table.read(merge_action(batch_name))


def merge_with_deletes(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Merge the topic into the stored rows, treating tombstones (keyed null values) as deletes.

    Deletes are ordered like any other message, so a newer message reinserts the user.
    """
    table = _load_stored_table(spark, data_dir, location)
    changes = _with_ingested_at(
        extract_upserts_and_deletes(get_captured_topic(spark, data_dir).read())
    )
    table.upsert(changes, message_version(), deleted=col("deleted"))
    return table.read(columns=MESSAGE_FIELDS)


def merge_partial_updates(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Apply messages as partial updates that change only the fields they contain."""
    stored_users = read_input(spark, data_dir, "stored_users")
    merged_users = merge_cells(stored_users, get_captured_topic(spark, data_dir).read())
    return materialize(merged_users, "merged-users", location)


def reconcile_topic_with_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each user matches, differs or exists in only one of the table and the topic.

    Mismatched rows list the fields that differ.
    """
    stored_users = read_input(spark, data_dir, "stored_users")
    return reconcile(stored_users, get_captured_topic(spark, data_dir).read())


def rebuild_user_table(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Rebuild a lost user table from its backup, the journal and the topic's retained messages.

    The backup and journal are compacted into a snapshot bucketed by id, and the consumer catches up
    on top of it. As in the consumer's own table, the write with the latest event time wins
    regardless of ingestion time, and any write takes precedence over the backup.
    """
    table = KeyedTable(spark, new_scratch_path(spark, "empty-table")).compact_into(
        location or new_scratch_path(spark, "users"),
        (read_input(spark, data_dir, "stored_users"), min_version()),
        (
            filter_valid_id_writes(read_input(spark, data_dir, "user_writes")),
            event_time_version(),
        ),
    )
    return consume_into_user_table(
        spark, get_captured_topic(spark, data_dir), table.location
    )


def erase_deleted_users(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Copy the backup, journal and messages without deleted users and return a receipt per user.

    Every record that references a deleted user is removed, up to the time of the user's latest
    deletion. Tombstones are retained.
    """
    requests = erasure_requests(
        get_captured_topic(spark, data_dir, for_parsing=False).read()
    )
    tables = {name: read_input(spark, data_dir, name) for name in PII_TABLES}
    return erase_user_data(
        tables, requests, location or new_scratch_path(spark, "cleaned")
    )


def _load_stored_table(
    spark: SparkSession, data_dir: str, location: str | None
) -> KeyedTable:
    table = KeyedTable(spark, location or new_scratch_path(spark, "users"))
    table.restore(read_input(spark, data_dir, "stored_users"))
    return table


def _with_ingested_at(users: DataFrame) -> DataFrame:
    return users.withColumn("ingested_at", current_timestamp())
