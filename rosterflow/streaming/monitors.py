"""Stateful streaming monitors for the user topic.

Each monitor aggregates the stream with fixed-size state per group; partial aggregation reduces hot
ids before the shuffle. A micro-batch processes only the groups it updates and appends the results
to a directory. ``report`` aggregates those results and may be called at any time, including from
another process.

By default there is no watermark, so state is kept indefinitely. With ``lateness``, an interval such
as ``"7 days"``, older messages are dropped and their state is evicted.
"""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    current_timestamp,
    explode,
    inline,
    lag,
    lit,
    stack,
    struct,
    unix_micros,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rosterflow.functions.times import HOUR, MINUTE, period_start
from rosterflow.operators.messages import extract_valid_users, decode_messages
from rosterflow.schemas import TIMESTAMP, LONG, POSITION_COLUMNS, build_schema
from rosterflow.sources.batch_folder import BatchFolder
from rosterflow.streaming.runtime import StreamConfig, start_stateful_stream
from rosterflow.workspace import broadcast_if_small, cached

# A one-hour window, sliding every ten minutes, raises an alert if it has at least 20 rows and more
# than 20% of them are dropped.
ALERT_WINDOW = "1 hour"
ALERT_SLIDE = "10 minutes"
ALERT_MIN_ROWS = 20
ALERT_DROP_RATE = 0.2

BURST_GAP = 10 * MINUTE


class Monitor(ABC):
    """A streaming aggregation that stores its updates under ``location``, for a single checkpoint.

    A group's counts never decrease, so the maximum across its updates is the current value.
    """

    schema: StructType

    def __init__(self, spark: SparkSession, location: str, lateness: str | None = None):
        self.updates = BatchFolder(spark, location, self.schema)
        self.lateness = lateness

    def start(self, messages_df: DataFrame, config: StreamConfig) -> StreamingQuery:
        """Start monitoring a stream of messages."""
        aggregated_df = self._aggregate(
            with_optional_watermark(messages_df, self.lateness)
        )
        return start_stateful_stream(aggregated_df, self._note, config, "update")

    @abstractmethod
    def report(self) -> DataFrame:
        """Return the combined results of all micro-batches so far."""

    @abstractmethod
    def _aggregate(self, messages_df: DataFrame) -> DataFrame:
        """Build the streaming aggregation."""

    def _note(self, updated_df: DataFrame, batch_name: str) -> int | None:
        """Write the results, conforming to ``schema``, for the groups that a batch updated."""
        return self.updates.append(updated_df, batch_name)


class RejectRateMonitor(Monitor):
    """Tracks throughput and the fraction of messages without a parseable id, per sliding window."""

    schema = build_schema(
        window_start=TIMESTAMP, window_end=TIMESTAMP, row_count=LONG, dropped=LONG
    )

    def report(self) -> DataFrame:
        drop_rate = col("dropped") / col("row_count")
        should_alert = (col("row_count") >= ALERT_MIN_ROWS) & (
            drop_rate > ALERT_DROP_RATE
        )
        return (
            self.updates.read()
            .groupBy("window_start", "window_end")
            .agg(
                F.max("row_count").alias("row_count"), F.max("dropped").alias("dropped")
            )
            .withColumns({"drop_rate": drop_rate, "alert": should_alert})
        )

    def _aggregate(self, messages_df: DataFrame) -> DataFrame:
        return (
            decode_messages(messages_df, fields=())
            .groupBy(window("msg_ts", ALERT_WINDOW, ALERT_SLIDE))
            .agg(
                count("*").alias("row_count"),
                count_if(col("id").isNull()).alias("dropped"),
            )
            .withColumns(
                {"window_start": col("window.start"), "window_end": col("window.end")}
            )
        )


class BurstMonitor(Monitor):
    """Detects bursts: two or more consecutive messages for a user, at most ``BURST_GAP`` apart.

    Time is divided into slots of length ``BURST_GAP``, so a user's messages in one slot always
    belong to the same burst. The stream aggregates each pair of adjacent slots, and writes a slot
    in the batch in which it becomes part of a burst; isolated messages are never written. Unlike a
    session window, this needs no watermark and does not shuffle all messages of a hot user to one
    task. The report merges the written slots into bursts; a user has at most 144 slots per day.
    """

    schema = build_schema("id", first_ts=TIMESTAMP, last_ts=TIMESTAMP, messages=LONG)

    def report(self) -> DataFrame:
        user_window = Window.partitionBy("id").orderBy("slot")
        return (
            self.updates.read()
            .groupBy("id", period_start("first_ts", BURST_GAP).alias("slot"))
            .agg(*_burst_aggregates(F.max("messages")))
            .withColumn(
                "after_pause",
                _exceeds_burst_gap(lag("last_ts").over(user_window), col("first_ts")),
            )
            .withColumn("burst", count_if("after_pause").over(user_window))
            .groupBy("id", "burst")
            .agg(*_burst_aggregates(F.sum("messages")))
            .drop("burst")
        )

    def _aggregate(self, messages_df: DataFrame) -> DataFrame:
        def aggregate_slot(in_slot: Column) -> Column:
            msg_ts = when(in_slot, col("msg_ts"))
            return struct(F.min(msg_ts), F.max(msg_ts), count(msg_ts)).cast(
                self.schema[1:]
            )

        in_first_slot = col("window.start") == period_start("msg_ts", BURST_GAP)
        within_gap = ~_exceeds_burst_gap(col("first.last_ts"), col("second.first_ts"))
        burst_slots = F.filter(
            array("first", "second"), lambda slot: (slot.messages > 1) | within_gap
        )
        two_slot_window = window(
            "msg_ts", f"{2 * BURST_GAP} microseconds", f"{BURST_GAP} microseconds"
        )
        return (
            extract_valid_users(messages_df, fields=())
            .select("id", "msg_ts", *POSITION_COLUMNS)
            .dropDuplicates(["msg_ts", *POSITION_COLUMNS])
            .withColumn("window", two_slot_window)
            .groupBy("id", "window")
            .agg(
                aggregate_slot(in_first_slot).alias("first"),
                aggregate_slot(~in_first_slot).alias("second"),
            )
            .select("id", inline(burst_slots))
        )


class SignUpMonitor(Monitor):
    """Counts, per hour, the users that are new, returning, or already in ``stored_users``.

    The state tracks the batch in which each id first appeared, overall and within each hour, so a
    batch writes only its increments to the hourly counts. A per-id row is written only when a late
    message changes that id's first hour. User state must never be evicted, so this monitor takes
    no ``lateness``.
    """

    schema = build_schema(
        "id",
        hour_start=TIMESTAMP,
        moved_to=TIMESTAMP,
        new_ids=LONG,
        unknown_ids=LONG,
        stored_ids=LONG,
    )

    def __init__(self, stored_users: DataFrame, location: str):
        super().__init__(stored_users.sparkSession, location)
        self._stored_ids = stored_users.select("id", lit(True).alias("stored"))

    def report(self) -> DataFrame:
        updates_df = self.updates.read()
        is_correction = col("id").isNotNull()
        hourly_deltas = stack(lit(2), "moved_to", lit(1), "hour_start", lit(-1))
        corrections_df = (
            updates_df.filter(is_correction)
            .groupBy("id", "hour_start")
            .agg(F.min("moved_to").alias("moved_to"))
            .select(hourly_deltas.alias("hour_start", "new_ids"))
        )
        return (
            updates_df.filter(~is_correction)
            .unionByName(corrections_df, allowMissingColumns=True)
            .groupBy("hour_start")
            .agg(
                F.sum("new_ids").alias("new_ids"),
                (F.sum("unknown_ids") - F.sum("new_ids")).alias("returning_ids"),
                F.sum("stored_ids").alias("stored_ids"),
            )
        )

    def _aggregate(self, messages_df: DataFrame) -> DataFrame:
        """Aggregate by id and hour, plus one rollup group per id with a null ``hour``."""
        return (
            extract_valid_users(messages_df, fields=())
            .withColumns(
                {"sent": period_start("msg_ts", HOUR), "seen": current_timestamp()}
            )
            .withColumn("hour", explode(array("sent", lit(None))))
            .groupBy("id", "hour")
            .agg(
                F.min(struct("seen", "sent")).alias("debut"),
                F.min("sent").alias("earliest"),
                F.max("seen").alias("now"),
            )
        )

    def _note(self, updated_df: DataFrame, batch_name: str) -> int | None:
        is_new = col("debut.seen") == col("now")
        is_rollup = col("hour").isNull()
        is_backdated = col("earliest") < col("debut.sent")
        is_unknown = col("stored").isNull()
        with cached(updated_df.filter(is_new | is_backdated)) as changes_df:
            changed_ids_df = broadcast_if_small(changes_df.select("id"))
            increments_df = (
                changes_df.join(
                    self._stored_ids.join(changed_ids_df, "id", "left_semi"),
                    "id",
                    "left",
                )
                .filter(is_new | is_unknown)
                .groupBy(
                    when(is_backdated, col("id")).alias("id"),
                    col("debut.sent").alias("hour_start"),
                    when(is_backdated, col("earliest")).alias("moved_to"),
                )
                .agg(
                    count_if(is_new & is_rollup & is_unknown).alias("new_ids"),
                    count_if(~is_rollup & is_unknown).alias("unknown_ids"),
                    count_if(~is_rollup & ~is_unknown).alias("stored_ids"),
                )
            )
            return self.updates.append(increments_df, batch_name)


def with_optional_watermark(messages_df: DataFrame, lateness: str | None) -> DataFrame:
    """Add a watermark on the producer timestamp if ``lateness`` is set."""
    return messages_df.withWatermark("msg_ts", lateness) if lateness else messages_df


def _burst_aggregates(message_count: Column) -> tuple[Column, ...]:
    return (
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        message_count.alias("messages"),
    )


def _exceeds_burst_gap(earlier_ts: Column, later_ts: Column) -> Column:
    return unix_micros(later_ts) - unix_micros(earlier_ts) > BURST_GAP
