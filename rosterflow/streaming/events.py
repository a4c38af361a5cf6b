"""Append-only streams derived from the user topic."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, spark_partition_id, unix_micros
from pyspark.sql.streaming import StreamingQuery

from rosterflow.functions.ids import hash_text_columns
from rosterflow.operators.messages import extract_valid_users, decode_messages
from rosterflow.schemas import (
    TIMESTAMP,
    LONG,
    MESSAGE_FIELDS,
    POSITION_COLUMNS,
    STRING,
    build_schema,
)
from rosterflow.sources.batch_folder import BatchFolder
from rosterflow.streaming.backlog import Backlog, start_message_stream
from rosterflow.streaming.monitors import with_optional_watermark
from rosterflow.streaming.runtime import (
    MicroBatch,
    StreamConfig,
    start_stateful_stream,
    with_batch_constant,
)

DEDUP_SALT_BUCKETS = 256

EVENT_SCHEMA = build_schema(*MESSAGE_FIELDS, kafka_ts=TIMESTAMP)
RECEIPT_SCHEMA = build_schema(
    partition_id=LONG, msg_offset=LONG, id=STRING, batch_id=LONG, ingested_at=TIMESTAMP
)


def start_dedup_stream(
    messages_df: DataFrame,
    sink: BatchFolder,
    config: StreamConfig,
    lateness: str | None = None,
) -> StreamingQuery:
    """Deduplicate user events across all partitions and offsets, and append them to ``sink``.

    An event is identified by its id, producer timestamp and 11 profile values. The state holds a
    hash of each event indefinitely or, if ``lateness`` is given, for that interval; older messages
    are then dropped.

    Events are first deduplicated within groups of input partitions (salting), so that duplicates
    of a hot event are not all shuffled to one task. An aggregation would need only one shuffle,
    but would have to keep every event's fields in its state.
    """
    event_hash = hash_text_columns(
        *MESSAGE_FIELDS, unix_micros("msg_ts").cast("string")
    )
    events_df = extract_valid_users(messages_df).select(
        *MESSAGE_FIELDS, "msg_ts", event_hash.alias("event")
    )
    deduplicated_df = (
        with_optional_watermark(events_df, lateness)
        .withColumn("salt", spark_partition_id() % DEDUP_SALT_BUCKETS)
        # The hash already covers msg_ts, but state eviction needs the watermark column in the key.
        .dropDuplicates(["event", "msg_ts", "salt"])
        .dropDuplicates(["event", "msg_ts"])
        .withColumnRenamed("msg_ts", "kafka_ts")
    )
    return start_stateful_stream(deduplicated_df, sink.append, config)


def start_receipt_stream(
    messages: DataFrame | Backlog, sink: BatchFolder, config: StreamConfig
) -> StreamingQuery:
    """Append a receipt for each distinct message in a batch.

    A receipt holds the message's position, its id (if any), the batch id and the ingestion time.
    """

    def write_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        decoded_df = decode_messages(batch_df, fields=())
        receipts_df = decoded_df.select(
            *POSITION_COLUMNS, "id", "ingested_at"
        ).distinct()
        batch_id = lit(batch.number).cast("long")
        sink.append(with_batch_constant(receipts_df, "batch_id", batch_id), batch.name)

    return start_message_stream(messages, write_batch, config)
