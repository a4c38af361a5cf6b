"""Rekey an unkeyed topic by user id, with each user's messages in timestamp order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, conv, lit, reverse, shiftright, substr

from rosterflow.operators.merges import extract_upserts_and_deletes
from rosterflow.operators.ordered import (
    SLICE_ROWS,
    with_sliced_window,
    sum_preceding,
    with_hot_key_slices,
)
from rosterflow.operators.publishing import to_kafka_headers
from rosterflow.schemas import POSITION_COLUMNS
from rosterflow.workspace import materialize

KEYED_PARTITIONS = 12

# MurmurHash2 seed and multiplier that Kafka's default partitioner uses for keyed messages.
_MURMUR_SEED = 0x9747B28C
_MURMUR_MULTIPLIER = 0x5BD1E995
_ID_LENGTH = 36

_SORT_COLUMNS = ("msg_ts", *POSITION_COLUMNS)


def kafka_partition_for_key(user_id: Column, num_partitions: int) -> Column:
    """Return the partition that Kafka's default partitioner assigns to ``user_id``.

    Matching Kafka ensures that later messages for the same user land in the same partition.
    """

    def multiply_uint32(value: Column) -> Column:
        return (value * _MURMUR_MULTIPLIER).bitwiseAND(0xFFFFFFFF)

    def xor_shift(value: Column, bits: int) -> Column:
        return value.bitwiseXOR(shiftright(value, bits))

    def mix_word(state: Column, pos: Column) -> Column:
        word = conv(F.hex(reverse(substr(user_id, pos, lit(4)))), 16, 10).cast("long")
        return multiply_uint32(state).bitwiseXOR(
            multiply_uint32(xor_shift(multiply_uint32(word), 24))
        )

    key_hash = aggregate(
        lit(list(range(1, _ID_LENGTH, 4))),
        lit(_MURMUR_SEED ^ _ID_LENGTH),
        mix_word,
        lambda state: xor_shift(multiply_uint32(xor_shift(state, 13)), 15),
    )
    return key_hash.bitwiseAND(0x7FFFFFFF) % num_partitions


def rekey_messages(
    messages: DataFrame,
    num_partitions: int = KEYED_PARTITIONS,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Deduplicate valid messages and tombstones and rekey them for the new topic.

    Values and timestamps are unchanged, and the headers record the source partition and offset.
    New offsets start at 0 in each partition and follow timestamp order. They are computed with a
    sliced window that excludes the message values, so the values are shuffled only once.
    """
    join_keys = list(POSITION_COLUMNS)
    assignments = (
        extract_upserts_and_deletes(messages, fields=())
        .select("id", *_SORT_COLUMNS)
        .distinct()
        .withColumn("new_partition", kafka_partition_for_key(col("id"), num_partitions))
    )
    assignments = materialize(assignments, "placed")
    sliced = with_hot_key_slices(
        assignments, "new_partition", _SORT_COLUMNS, slice_rows
    )
    new_offsets = with_sliced_window(
        sliced.withColumn("one", lit(1)),
        keys=["new_partition"],
        order=_SORT_COLUMNS,
        slice_by=col("slice"),
        some_keys_whole=True,
        new_offset=sum_preceding("one"),
    )
    return (
        messages.select(*join_keys, "topic", "ts_type", "msg_value")
        .dropDuplicates(join_keys)
        .join(new_offsets, join_keys)
        .withColumnsRenamed(
            {"partition_id": "source_partition", "msg_offset": "source_offset"}
        )
        .withColumnsRenamed(
            {"new_partition": "partition_id", "new_offset": "msg_offset"}
        )
        .withColumn("msg_key", col("id").cast("binary"))
        .withColumn("headers", to_kafka_headers(["source_partition", "source_offset"]))
    )
