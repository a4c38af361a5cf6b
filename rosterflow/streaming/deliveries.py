"""Audit metrics for the messages a consumer delivered to its sinks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from rosterflow.functions.times import utc_date
from rosterflow.operators.messages import message_size_bytes
from rosterflow.schemas import (
    TIMESTAMP,
    INT,
    LONG,
    MESSAGE_FIELDS,
    POSITION_COLUMNS,
    build_schema,
)

# User table schema with source metadata for each row, for consumers that need auditing.
TRACED_USER_SCHEMA = build_schema(
    *MESSAGE_FIELDS,
    ingested_at=TIMESTAMP,
    partition_id=LONG,
    msg_offset=LONG,
    msg_ts=TIMESTAMP,
    value_bytes=LONG,
)

# Minimal message schema for identifying which consumer run (``start``) delivered a message.
DELIVERY_SCHEMA = build_schema(
    "id", "email", partition_id=LONG, msg_offset=LONG, start=INT
)


def summarize_validation_results(
    accepted_df: DataFrame, dead_letter_df: DataFrame
) -> DataFrame:
    """Count rows and bytes per day and validation result.

    The accepted and dead-letter sinks together cover the whole topic.
    """
    results_df = accepted_df.select(
        "msg_ts", lit("accepted").alias("verdict"), "value_bytes"
    ).union(dead_letter_df.select("msg_ts", "reason", message_size_bytes()))
    return results_df.groupBy(utc_date("msg_ts").alias("msg_date"), "verdict").agg(
        count("*").alias("row_count"), F.sum("value_bytes").alias("value_bytes")
    )


def count_deliveries_per_message(accepted_df: DataFrame) -> DataFrame:
    """Return the delivery count and the minimum ``start`` for each message in the sink."""
    return accepted_df.groupBy(*POSITION_COLUMNS, "id", "email").agg(
        count("*").alias("deliveries"), F.min("start").alias("first_start")
    )
