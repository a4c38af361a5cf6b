"""Read inputs from a dataset: a directory with one ``NAME.parquet`` file or directory per input.

Every built-in job starts by reading an input, so its Spark session is configured here.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from rosterflow.schemas import (
    DUMP_LINE_SCHEMA,
    BOOLEAN,
    TIMESTAMP,
    LONG,
    MESSAGE_FIELDS,
    MESSAGE_SCHEMA,
    RESPONSE_SCHEMA,
    STRING,
    USER_SCHEMA,
    build_schema,
)
from rosterflow.session import configure_existing_session
from rosterflow.sources.splits import get_parse_parallelism
from rosterflow.sources.topics import FolderTopic

SCHEMAS = {
    "api_responses": RESPONSE_SCHEMA,
    "raw_users": DUMP_LINE_SCHEMA,
    "user_messages": MESSAGE_SCHEMA,
    "stored_users": USER_SCHEMA,
    "user_writes": build_schema(
        *MESSAGE_FIELDS,
        write_id=LONG,
        batch_no=LONG,
        kafka_ts=TIMESTAMP,
        ingested_at=TIMESTAMP,
    ),
    "sink_batches": build_schema(
        batch_id=LONG, started_at=TIMESTAMP, finished_at=TIMESTAMP, outcome=STRING
    ),
    "batch_offsets": build_schema(
        batch_id=LONG, partition_id=LONG, start_offset=LONG, end_offset=LONG
    ),
    "account_pairs": build_schema(
        pair_id=LONG, id_a=STRING, id_b=STRING, same_person=BOOLEAN
    ),
}


def input_path(data_dir: str, name: str) -> str:
    """Return the path of the input ``name`` in a dataset."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input with its declared schema."""
    configure_existing_session(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(input_path(data_dir, name))


def get_captured_topic(
    spark: SparkSession, data_dir: str, for_parsing: bool = True
) -> FolderTopic:
    """Return the user topic backed by the dataset's captured broker messages.

    Set ``for_parsing`` when every value will be parsed, to repartition a small input across cores.
    """
    configure_existing_session(spark)
    topic = FolderTopic(spark, input_path(data_dir, "user_messages"))
    return (
        replace(topic, tasks=get_parse_parallelism(topic.read()))
        if for_parsing
        else topic
    )
