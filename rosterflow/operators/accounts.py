"""Data profiling, date validation, duplicate detection and entity resolution for the user table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    length,
    lit,
    posexplode,
    struct,
    trim,
    when,
    zeroifnull,
)

from rosterflow.functions.ids import hash_text_columns
from rosterflow.functions.text import normalize_contact
from rosterflow.functions.times import parse_iso_instant
from rosterflow.operators.components import connected_components
from rosterflow.operators.groups import with_group_leader
from rosterflow.schemas import PROFILE_FIELDS
from rosterflow.workspace import broadcast_if_small, materialize


def compute_field_stats(users: DataFrame) -> DataFrame:
    """Compute null, blank and distinct counts, maximum length and mode for each profile field."""
    value, frequency = col("value"), col("count")
    values = users.unpivot([], list(PROFILE_FIELDS), "field_name", "value")
    # Add a zero-count row per field so that every field is reported even for an empty table.
    placeholder_rows = users.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(PROFILE_FIELDS))), lit(None), lit(0)
    )
    most_frequent = F.min(
        when(value.isNotNull(), struct((-frequency).alias("rank"), value))
    )

    def count_rows_where(condition):
        return F.sum(when(condition, frequency).otherwise(0))

    return (
        values.groupBy("field_name", "value")
        .count()
        .union(placeholder_rows)
        .groupBy("field_name")
        .agg(
            F.sum(frequency).alias("row_count"),
            count_rows_where(value.isNull()).alias("n_null"),
            count_rows_where(trim(value) == "").alias("n_blank"),
            count(value).alias("n_distinct"),
            F.max(length(value)).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            zeroifnull(-most_frequent["rank"]).alias("top_count"),
        )
    )


def parse_user_dates(users: DataFrame) -> DataFrame:
    """Parse birth and registration dates as timestamps and report validity in ``date_status``."""
    dob = col("dob")
    registered = col("registered_date")
    born_at = col("born_at")
    registered_at = col("registered_at")
    status = (
        when(
            dob.isNull() | (dob == "") | registered.isNull() | (registered == ""),
            "missing",
        )
        .when(born_at.isNull() | registered_at.isNull(), "unreadable")
        .when(registered_at < born_at, "reversed")
        .otherwise("ok")
    )
    return users.withColumns(
        {
            "born_at": parse_iso_instant(dob),
            "registered_at": parse_iso_instant(registered),
        }
    ).select(
        "id", "username", "email", born_at, registered_at, status.alias("date_status")
    )


def find_duplicate_accounts(users: DataFrame) -> DataFrame:
    """Find accounts with identical profile fields and mark the earliest ingested one as kept."""
    sort_key = struct(col("ingested_at").isNull().alias("undated"), "ingested_at", "id")
    accounts = users.filter(coalesce(*PROFILE_FIELDS).isNotNull()).select(
        hash_text_columns(*PROFILE_FIELDS).alias("profile"), sort_key.alias("account")
    )
    return with_group_leader(
        materialize(accounts, "profiles"), ["profile"], "account"
    ).select(
        "account.id",
        col("leader.id").alias("keep_id"),
        col("members").alias("group_size"),
        (col("account.id") == col("leader.id")).alias("is_kept"),
    )


def cluster_by_contact(users: DataFrame) -> DataFrame:
    """Assign every account to a cluster of accounts connected by shared emails or phone numbers.

    Accounts that share a value are represented by their minimum id. An account adds an edge only if
    its email and phone have different representatives, so even a hot key shared by a third of all
    accounts is a single node in a small graph.
    """
    contact_keys = array(normalize_contact("email"), normalize_contact("phone"))
    contacts = users.select(
        "id", posexplode(contact_keys).alias("kind", "contact")
    ).dropna()
    edges = (
        with_group_leader(contacts, ["kind", "contact"], "id")
        .groupBy("id")
        .agg(F.min("leader").alias("a"), F.max("leader").alias("b"))
    )
    edges = materialize(edges, "ties")
    components = connected_components(edges.select("a", "b").distinct())
    linked_accounts = edges.join(
        broadcast_if_small(components), col("a") == col("node"), "left"
    ).select("id", coalesce("component", "a").alias("component"))
    return users.join(
        with_group_leader(linked_accounts, ["component"], "id"), "id", "left"
    ).select(
        "id",
        coalesce("leader", "id").alias("cluster_id"),
        coalesce("members", lit(1)).alias("cluster_size"),
    )
