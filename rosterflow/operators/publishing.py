"""Build Kafka messages from API responses and users, and count rejected input."""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, get, lit, struct, uuid

from rosterflow.functions.ids import deterministic_uuid
from rosterflow.functions.wire import to_wire_json
from rosterflow.operators.messages import decode_messages
from rosterflow.operators.records import RECORD_ERROR_REASONS, flatten_records
from rosterflow.operators.responses import RESPONSE_ERROR_REASONS
from rosterflow.schemas import HEADERS_TYPE, PROFILE_FIELDS

ORIGIN_HEADERS = ("response_id", "record_no")


@dataclass(frozen=True)
class RunStats:
    """A run's counts of valid records, and of failed records and unusable responses by reason."""

    success: int
    faults: dict[str, int]
    unusable: dict[str, int] = field(default_factory=dict)

    @property
    def failed(self) -> int:
        return sum(self.faults.values())

    @property
    def total(self) -> int:
        return self.success + self.failed

    def __str__(self) -> str:
        counts = f"success={self.success} failed={self.failed} total={self.total}"
        unusable = f" unusable_responses={self.unusable}" if self.unusable else ""
        return f"{counts} faults={self.faults}{unusable}"


class RecordCounter:
    """Count records by validation error using an ``Observation``, avoiding an extra pass."""

    def __init__(self, records: DataFrame):
        self._counts = Observation()
        error = col("fault")
        self.records = records.observe(
            self._counts,
            count_if(error.isNull()).alias("success"),
            *[count_if(error == name).alias(name) for name in RECORD_ERROR_REASONS],
        )

    def stats(self) -> RunStats:
        """Return the record counts, blocking until ``records`` has been written."""
        counts = self._counts.get
        return RunStats(
            counts["success"], {n: counts[n] for n in RECORD_ERROR_REASONS if counts[n]}
        )


class ResponseErrorCounter:
    """Count unusable responses by reason using an ``Observation``, avoiding an extra pass."""

    def __init__(self, parsed_responses: DataFrame):
        self._counts = Observation()
        counts = [
            count_if(col("reason") == name).alias(name)
            for name in RESPONSE_ERROR_REASONS
        ]
        self.opened = parsed_responses.observe(self._counts, *counts)

    def unusable(self) -> dict[str, int]:
        """Return the counts by reason, blocking until output derived from ``opened`` is written."""
        return {reason: count for reason, count in self._counts.get.items() if count}


def build_messages(records: DataFrame, stable_ids: bool = False) -> DataFrame:
    """Build one message per valid fetched record, with headers identifying its source.

    Ids are random version 4 UUIDs by default. With ``stable_ids`` they are derived from the
    record's source, so resending a record upserts the same row instead of duplicating the user.
    """
    user_id = (
        deterministic_uuid(lit("response"), *ORIGIN_HEADERS) if stable_ids else uuid()
    )
    return user_messages(
        flatten_records(records).withColumn("id", user_id), ORIGIN_HEADERS
    )


def user_messages(users: DataFrame, header_columns: tuple[str, ...] = ()) -> DataFrame:
    """Serialize each user as a wire-format message for ``Topic.send``."""
    return users.select(
        to_wire_json().cast("binary").alias("msg_value"),
        to_kafka_headers(header_columns).alias("headers"),
    )


def to_kafka_headers(columns: Sequence[str]) -> Column:
    """Build one Kafka header per column from its name and its value cast to a string."""
    headers = [struct(lit(name), col(name).cast("string")) for name in columns]
    return array(*headers).cast(HEADERS_TYPE)


def parse_published_messages(
    messages: DataFrame, fields: Sequence[str] = PROFILE_FIELDS
) -> DataFrame:
    """Extract the source record key, user id and ``fields`` from each published message."""
    return decode_messages(messages, fields).select(
        header("response_id").cast("long").alias("response_id"),
        header("record_no").cast("int").alias("record_no"),
        "id",
        *fields,
    )


def header(name: str) -> Column:
    """Return the value of the first header called ``name`` as a string, or null if absent."""
    return get(F.filter("headers", lambda entry: entry.key == name), 0).value.cast(
        "string"
    )
