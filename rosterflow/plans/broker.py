"""Jobs for broker topic health: ordering, data loss, load and retention."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rosterflow.learning.anomalies import flag_anomalies, hourly_traffic
from rosterflow.operators import rekeying, sketches, topic_audit
from rosterflow.operators.messages import extract_valid_users
from rosterflow.operators.publishing import header
from rosterflow.schemas import POSITION_COLUMNS
from rosterflow.sources.archive import MessageArchive, filter_expiring_messages
from rosterflow.sources.datasets import get_captured_topic, read_input
from rosterflow.sources.topics import FolderTopic
from rosterflow.workspace import new_scratch_path

log = logging.getLogger(__name__)


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the offset gaps that a consumer would silently skip.

    Returns one row per gap in a partition, with the timestamps of the messages on either side.
    """
    return topic_audit.missing_offsets(read_input(spark, data_dir, "user_messages"))


def out_of_order_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages that arrived out of order and report how late they were.

    These would overwrite newer data in a table that applied writes in arrival order.
    """
    return topic_audit.find_late_messages(read_input(spark, data_dir, "user_messages"))


def redelivered_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payloads sent to the user topic more than once and report the wasted bytes.

    Payloads are compared byte for byte. A duplicate row with the same partition and offset does
    not count as a redelivery.
    """
    return topic_audit.find_duplicate_payloads(
        get_captured_topic(spark, data_dir, for_parsing=False).read()
    )


def topic_partition_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly partition traffic to detect skew, oversized messages and unexpected topics."""
    return topic_audit.compute_hourly_load(read_input(spark, data_dir, "user_messages"))


def archive_expiring_messages(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Archive messages older than the broker's retention period and return the archive manifest.

    The manifest has one row per topic, day and partition. Reruns against the same ``location``
    are idempotent.
    """
    archive = MessageArchive(spark, location or new_scratch_path(spark, "archive"))
    archive.add(filter_expiring_messages(read_input(spark, data_dir, "user_messages")))
    return archive.manifest()


def approx_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users per day and per trailing week, for table capacity planning."""
    return sketches.estimate_daily_distinct_users(_read_accepted_ids(spark, data_dir))


def approx_hot_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids that account for at least 0.1% of all writes and would become hot keys."""
    return sketches.find_hot_ids(_read_accepted_ids(spark, data_dir))


def detect_feed_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the user topic's hourly traffic against its daily seasonality and flag anomalies.

    Each anomaly is an ``outage``, a ``surge``, a ``reject_spike`` or a ``size_shift``.
    """
    return flag_anomalies(hourly_traffic(get_captured_topic(spark, data_dir).read()))


def rekey_topic(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    partitions: int = rekeying.KEYED_PARTITIONS,
) -> DataFrame:
    """Copy user and deletion messages to a topic keyed by id, which preserves per-user ordering.

    Returns the new topic's messages, each with its source and new partition and offset.
    """
    source_messages = get_captured_topic(spark, data_dir).read()
    target_topic = FolderTopic(
        spark, location or new_scratch_path(spark, "keyed-topic")
    )
    copied_count = target_topic.fill(
        rekeying.rekey_messages(source_messages, partitions)
    )
    skipped_count = (
        source_messages.select(*POSITION_COLUMNS).distinct().count() - copied_count
    )
    log.info("copied %d messages and left %d behind", copied_count, skipped_count)
    return target_topic.read().select(
        *(
            header(name).cast("long").alias(name)
            for name in ("source_partition", "source_offset")
        ),
        "msg_key",
        "msg_value",
        "msg_ts",
        col("partition_id").alias("new_partition"),
        col("msg_offset").alias("new_offset"),
    )


def _read_accepted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_valid_users(get_captured_topic(spark, data_dir).read(), fields=())
