"""A secondary index from email to accounts, kept in sync with the user topic."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from rosterflow.functions.text import normalize_contact
from rosterflow.functions.versions import message_version
from rosterflow.operators.messages import extract_valid_users
from rosterflow.schemas import LONG, build_schema
from rosterflow.sources.keyed_table import KeyedTable
from rosterflow.streaming.runtime import StreamConfig, start_stateful_stream

EMAIL_BUCKETS = 1024

_INDEX_ENTRY_SCHEMA = build_schema("id", "email_key", bucket=LONG)


class EmailIndex:
    """A keyed table with one entry per account, bucketed by the hash of its email.

    A lookup reads a single bucket, and an email shared by many accounts does not produce an
    oversized row. The streaming state holds each account's latest email and every bucket it has
    been in, so a micro-batch never reads the table: one atomic write upserts each account into its
    current bucket and deletes it from the others.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.entries = KeyedTable(
            spark, location, _INDEX_ENTRY_SCHEMA, keys=("bucket", "id")
        )

    def start(self, messages_df: DataFrame, config: StreamConfig) -> StreamingQuery:
        """Start updating the index from a stream of messages."""
        versioned_email = struct(message_version().alias("version"), "email_key")
        accounts_df = (
            extract_valid_users(messages_df, fields=["email"])
            .withColumn("email_key", normalize_contact("email"))
            .groupBy("id")
            .agg(
                F.max(versioned_email).alias("newest"),
                collect_set(_email_bucket(col("email_key"))).alias("been"),
            )
        )
        return start_stateful_stream(accounts_df, self._file, config, "update")

    def accounts_of(self, email: str) -> DataFrame:
        """Return the ``id`` of every account that currently uses ``email``."""
        email_key = normalize_contact(lit(email))
        bucket_df = self.entries.read().filter(
            col("bucket") == _email_bucket(email_key)
        )
        return bucket_df.filter(col("email_key") == email_key).select("id")

    def report(self) -> DataFrame:
        """Return the account count and the minimum account id for each email in use."""
        aggregates = count("*").alias("accounts"), F.min("id").alias("least_id")
        return self.entries.read().groupBy("email_key").agg(*aggregates)

    def _file(self, accounts_df: DataFrame, batch_name: str) -> int | None:
        entries_df = accounts_df.select(
            "id", "newest.*", explode("been").alias("bucket")
        )
        is_stale = ~col("bucket").eqNullSafe(_email_bucket(col("email_key")))
        sorted_df = entries_df.sortWithinPartitions("bucket")
        return self.entries.upsert(
            sorted_df, col("version"), batch_name, deleted=is_stale
        )


def _email_bucket(email_key: Column) -> Column:
    return when(email_key.isNotNull(), pmod(xxhash64(email_key), lit(EMAIL_BUCKETS)))
