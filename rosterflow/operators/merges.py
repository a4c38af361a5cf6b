"""Merge and reconcile topic messages with an existing user table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_size,
    coalesce,
    col,
    concat_ws,
    greatest,
    lower,
    map_keys,
    struct,
    when,
)

from rosterflow.functions.ids import is_uuid
from rosterflow.functions.text import decode_utf8
from rosterflow.functions.variants import member
from rosterflow.functions.versions import min_version, message_version
from rosterflow.operators.documents import parse_variant, with_column_evaluated_once
from rosterflow.operators.groups import latest_per_key
from rosterflow.operators.messages import (
    extract_valid_users,
    validate_messages,
    message_text,
)
from rosterflow.schemas import PROFILE_FIELDS


def tombstone_user_id() -> Column:
    """Return the lowercased key of a tombstone (null value, UUID key), or null otherwise."""
    key = decode_utf8(col("msg_key"))
    return when(col("msg_value").isNull() & is_uuid(key), lower(key))


def extract_upserts_and_deletes(
    messages: DataFrame, fields: Sequence[str] = PROFILE_FIELDS
) -> DataFrame:
    """Return valid users, plus tombstones keyed by a user id and flagged as ``deleted``."""
    return (
        validate_messages(messages, fields)
        .withColumns(
            {
                "deleted": tombstone_user_id().isNotNull(),
                "id": coalesce(tombstone_user_id(), "id"),
            }
        )
        .filter(col("reason").isNull() | col("deleted"))
    )


def merge_cells(stored: DataFrame, messages: DataFrame) -> DataFrame:
    """Take each profile field from the latest message that sets it, or keep the stored value.

    An explicit null counts as an update and clears the field.
    """
    # Only messages with a null field need reparsing to distinguish missing keys from JSON nulls.
    has_nulls = array_size(array_compact(array(*PROFILE_FIELDS))) < len(PROFILE_FIELDS)
    payload = parse_variant(messages, message_text(), standard=False)
    payload_keys = map_keys(member(payload, as_type="map<string,variant>"))
    updates = with_column_evaluated_once(
        extract_valid_users(messages), "mentioned", when(has_nulls, payload_keys)
    )
    versioned_rows = updates.select(
        "id", *PROFILE_FIELDS, "mentioned", message_version().alias("version")
    ).unionByName(
        stored.select("id", *PROFILE_FIELDS, min_version().alias("version")),
        allowMissingColumns=True,
    )
    present_fields = col("mentioned")

    def get_latest_patch(name: str) -> Column:
        patch = when(array_contains(present_fields, name), struct("version", name))
        return F.max(patch).alias(name)

    def resolve_field(name: str) -> Column:
        full_row_value = when(
            col("whole").isNotNull(), struct("whole.version", f"whole.{name}")
        )
        return greatest(full_row_value, name)[name].alias(name)

    # Most rows set every field. Rank those as one struct to shuffle one version instead of eleven.
    latest_full_row = F.max(
        when(present_fields.isNull(), struct("version", *PROFILE_FIELDS))
    )
    return (
        versioned_rows.groupBy("id")
        .agg(latest_full_row.alias("whole"), *map(get_latest_patch, PROFILE_FIELDS))
        .select("id", *map(resolve_field, PROFILE_FIELDS))
    )


def reconcile(stored: DataFrame, messages: DataFrame) -> DataFrame:
    """Compare each id's stored row with its latest message and list the fields that differ."""
    profile = struct(*PROFILE_FIELDS)
    topic_users = extract_valid_users(messages).withColumn("sent", profile)
    joined = latest_per_key(topic_users, ["id"], ["sent"], message_version()).join(
        stored.select("id", profile.alias("stored")), "id", "full"
    )
    mismatches = [
        when(~col(f"sent.{name}").eqNullSafe(col(f"stored.{name}")), name)
        for name in PROFILE_FIELDS
    ]
    status = (
        when(col("stored").isNull(), "only_topic")
        .when(col("sent").isNull(), "only_stored")
        .when(col("sent") == col("stored"), "same")
        .otherwise("different")
    )
    differing_fields = when(col("status") == "different", concat_ws(",", *mismatches))
    return joined.withColumn("status", status).select(
        "id", "status", differing_fields.alias("differing_fields")
    )
