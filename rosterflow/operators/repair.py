"""Recover users from messages that were rejected only because their payload was wrapped."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    from_json,
    lower,
    posexplode,
    regexp_replace,
    to_json,
    when,
    zip_with,
)

from rosterflow.functions.ids import is_uuid
from rosterflow.functions.variants import is_object, member, get_string_field
from rosterflow.operators.documents import (
    JSON_LIMITS,
    with_column_evaluated_once,
    with_parsed_json,
)
from rosterflow.operators.messages import message_text, with_user_fields
from rosterflow.schemas import POSITION_COLUMNS, PROFILE_FIELDS

# A wrapped payload starts with a byte-order mark (BOM), or is a JSON string or array.
_WRAPPED_PAYLOAD_PATTERN = r'\A(\x{FEFF}|[ \t\r\n]*["\[])'


def unwrap_users(messages: DataFrame) -> DataFrame:
    """Extract users with a UUID id from BOM-prefixed, double-encoded or array payloads.

    ``item_no`` is the user's index in the array, or 0 if the payload is a single object.
    """
    text, payload = col("text"), col("content")
    wrapped = (
        messages.filter(message_text().rlike(_WRAPPED_PAYLOAD_PATTERN))
        .select(
            *POSITION_COLUMNS,
            regexp_replace(message_text(), r"\A\x{FEFF}", "").alias("text")
        )
        .distinct()
    )
    parsed = with_parsed_json(wrapped, "content", text)
    unquoted = with_column_evaluated_once(
        parsed, "text", coalesce(get_string_field(payload), text)
    )

    # Extract elements from the source text, since serializing the VARIANT would reorder fields.
    # Fall back to serializing only when elements are nested too deeply for Spark to extract.
    array_objects = zip_with(
        member(payload, as_type="array<variant>"),
        coalesce(from_json(text, "array<string>", JSON_LIMITS), array()),
        lambda element, raw_json: when(
            is_object(element), coalesce(raw_json, to_json(element))
        ),
    )
    items = when(is_object(payload), array(text)).otherwise(array_objects)
    candidates = with_parsed_json(unquoted, "content", text).select(
        *POSITION_COLUMNS, posexplode(items).alias("item_no", "item")
    )
    return (
        with_user_fields(candidates, col("item"))
        .filter(is_uuid(col("id")))
        .select(*POSITION_COLUMNS, "item_no", lower("id").alias("id"), *PROFILE_FIELDS)
    )
