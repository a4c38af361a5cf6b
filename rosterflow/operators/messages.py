"""Decode and validate user messages, separating valid users from dead letters."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    from_json,
    lit,
    lower,
    octet_length,
    when,
    zeroifnull,
)

from rosterflow.functions.ids import is_uuid, deterministic_uuid
from rosterflow.functions.text import decode_utf8
from rosterflow.operators.documents import JSON_LIMITS, with_column_evaluated_once
from rosterflow.schemas import POSITION_COLUMNS, PROFILE_FIELDS, build_schema

_CORRUPT_RECORD_COLUMN = "_unreadable"


def message_text() -> Column:
    """Return the message value decoded as UTF-8."""
    return decode_utf8(col("msg_value"))


def message_size_bytes() -> Column:
    """Return the size of the message value in bytes, or 0 for a tombstone."""
    return zeroifnull(octet_length("msg_value")).cast("long")


def with_user_fields(
    df: DataFrame, text: Column, fields: Sequence[str] = PROFILE_FIELDS
) -> DataFrame:
    """Parse ``text`` once and add ``parses``, ``id`` and the requested profile ``fields``.

    Parsing succeeds if the text starts with a complete JSON object; single quotes and NaN are
    allowed. Non-string values are returned as JSON text. ``id`` is null if parsing fails.
    """
    schema = build_schema("id", *fields, _CORRUPT_RECORD_COLUMN)
    user = from_json(
        text,
        schema,
        JSON_LIMITS | {"columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN},
    )
    is_parsed = (
        col("_user").isNotNull() & col(f"_user.{_CORRUPT_RECORD_COLUMN}").isNull()
    )
    return (
        with_column_evaluated_once(df, "_user", user)
        .select(
            "*",
            is_parsed.alias("parses"),
            when(is_parsed, col("_user.id")).alias("id"),
            *[f"_user.{name}" for name in fields],
        )
        .drop("_user")
    )


def decode_messages(
    messages: DataFrame, fields: Sequence[str] = PROFILE_FIELDS
) -> DataFrame:
    """Parse each message value and add the columns from ``with_user_fields``."""
    # The JSON parser already replaces invalid UTF-8 with U+FFFD, so a plain cast is enough.
    return with_user_fields(messages, col("msg_value").cast("string"), fields)


def extract_users_with_id(messages: DataFrame) -> DataFrame:
    """Return the messages with any non-null id, along with producer and ingestion timestamps."""
    return (
        decode_messages(messages)
        .filter(col("id").isNotNull())
        .select(
            *POSITION_COLUMNS,
            "id",
            *PROFILE_FIELDS,
            col("msg_ts").alias("kafka_ts"),
            current_timestamp().alias("ingested_at"),
        )
    )


def validate_messages(
    messages: DataFrame, fields: Sequence[str] = PROFILE_FIELDS
) -> DataFrame:
    """Decode each message and add a rejection ``reason``, which is null for valid messages.

    Ids are lowercased to match the table.
    """
    user_id = col("id")
    reason = (
        when(is_uuid(user_id), lit(None))
        .when(user_id.isNotNull(), "bad_id")
        .when(col("parses"), "missing_id")
        .when(col("msg_value").isNull(), "null_value")
        .when(message_text().rlike(r"\A[ \t\r\n]*\z"), "blank")
        .otherwise("malformed")
    )
    validated = with_column_evaluated_once(
        decode_messages(messages, fields), "reason", reason
    )
    return validated.withColumn("id", lower(user_id)).drop("parses")


def extract_valid_users(
    messages: DataFrame, fields: Sequence[str] = PROFILE_FIELDS
) -> DataFrame:
    """Return the messages that parse successfully and whose id is a UUID."""
    return (
        validate_messages(messages, fields)
        .filter(col("reason").isNull())
        .drop("reason")
    )


def dead_letters(messages: DataFrame) -> DataFrame:
    """Return the distinct rejected messages with their rejection reason and raw value."""
    return (
        validate_messages(messages, fields=())
        .filter(col("reason").isNotNull())
        .select(*POSITION_COLUMNS, "msg_ts", "reason", "msg_value")
        .distinct()
    )


def backfill_missing_ids(messages: DataFrame) -> DataFrame:
    """Return messages with profile data but no id, deriving one from their topic position."""
    needs_id = (
        col("parses") & col("id").isNull() & coalesce(*PROFILE_FIELDS).isNotNull()
    )
    return (
        decode_messages(messages)
        .filter(needs_id)
        .select(
            *POSITION_COLUMNS,
            deterministic_uuid("topic", *POSITION_COLUMNS).alias("id"),
            *PROFILE_FIELDS,
        )
        .distinct()
    )
