"""Tests for the options and rows passed to the Kafka and Cassandra connectors, with I/O mocked."""

from unittest.mock import Mock

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql.functions import now
from pyspark.sql.streaming import DataStreamReader

from rosterflow.functions.versions import message_version
from rosterflow.operators.messages import extract_valid_users
from rosterflow.operators.publishing import user_messages
from rosterflow.schemas import USER_SCHEMA
from rosterflow.sources import cassandra
from rosterflow.sources.cassandra import CassandraTable
from rosterflow.sources.topics import TOPIC_SCHEMA, KafkaTopic
from tests.support import at, make_df, message, collect_rows, make_user_id

KAFKA_SOURCE_SCHEMA = """
    key binary, value binary, topic string, partition int, offset long, timestamp timestamp,
    timestampType int, headers array<struct<key: string, value: binary>>
"""
NO_NODE_AVAILABLE_ERROR = Py4JJavaError("no node answers", Mock(_target_id="o1"))


@pytest.fixture
def saved(monkeypatch):
    """Patch ``save`` to capture the format, mode, options and rows of its last call."""
    captured = {}

    def mock_save(writer, path=None, format=None, mode=None, **options):
        captured.update(
            format=format, mode=mode, options=options, rows=writer._df.collect()
        )

    monkeypatch.setattr(DataFrameWriter, "save", mock_save)
    return captured


@pytest.fixture
def loaded(spark, monkeypatch):
    """Patch ``load`` to capture its options and return one row with the Kafka source schema."""
    captured = {}

    def mock_load(reader, **options):
        captured.update(options)
        row = (None, b"{}", "users_created", 3, 7, at(5), 0, None)
        return spark.createDataFrame([row], KAFKA_SOURCE_SCHEMA)

    monkeypatch.setattr(DataFrameReader, "load", mock_load)
    monkeypatch.setattr(DataStreamReader, "load", mock_load)
    return captured


def test_kafka_stream_starts_at_earliest_with_rate_limit_and_tolerates_data_loss(
    spark, loaded
):
    KafkaTopic(
        spark, "broker.example:9092", options={"kafka.security.protocol": "SSL"}
    ).stream()
    assert (
        loaded.items()
        >= {
            "format": "kafka",
            "kafka.bootstrap.servers": "broker.example:9092",
            "kafka.security.protocol": "SSL",
            "subscribe": "users_created",
            "startingOffsets": "earliest",
            "failOnDataLoss": False,
            "maxOffsetsPerTrigger": 10_000,
        }.items()
    )


def test_kafka_stream_uses_given_starting_offsets(spark, loaded):
    KafkaTopic(spark, "broker.example:9092").stream({0: 70, 1: None})
    assert loaded["startingOffsets"] == '{"users_created": {"0": 70, "1": -2}}'


def test_kafka_read_maps_rows_to_topic_schema(spark, loaded):
    messages_df = KafkaTopic(spark, "broker.example:9092").read()
    assert messages_df.schema == TOPIC_SCHEMA
    assert collect_rows(messages_df.drop("headers")) == [
        message(7, "{}", seconds=5, partition=3)
    ]


def test_kafka_send_omits_key_and_sets_producer_options(spark, saved):
    users_df = make_df(spark, "stored_users", [{"id": make_user_id(1)}])
    assert (
        KafkaTopic(spark, "broker.example:9092").send(user_messages(users_df), "run")
        == 1
    )
    assert list(saved["rows"][0].asDict()) == ["value", "headers"]
    assert (saved["format"], saved["mode"]) == ("kafka", "append")
    assert saved["options"] == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "topic": "users_created",
        "kafka.acks": "all",
        "kafka.retries": "5",
        "kafka.linger.ms": "10",
        "kafka.batch.size": "32768",
    }


def test_cassandra_upserts_latest_row_per_id_with_message_timestamp_as_writetime(
    spark, saved
):
    user = {"id": make_user_id(1)}
    messages = [
        message(n, user | {"email": str(seconds)}, seconds)
        for n, seconds in enumerate([9, 4])
    ]
    users_df = extract_valid_users(make_df(spark, "user_messages", messages))
    CassandraTable().upsert(
        users_df.withColumn("ingested_at", now()), message_version()
    )
    (row,) = saved["rows"]
    assert list(row.asDict()) == [*USER_SCHEMA.names, "write_time"]
    assert (row.email, row.write_time) == ("9", at(9).timestamp() * 10**6)
    assert saved["options"] == {
        "keyspace": "spark_streams",
        "table": "created_users",
        "writetime": "write_time",
    }


def test_cassandra_provision_retries_connection_then_creates_keyspace_and_table(
    monkeypatch,
):
    session = Mock()
    monkeypatch.setattr(
        cassandra,
        "open_session",
        Mock(side_effect=[NO_NODE_AVAILABLE_ERROR] * 4 + [session]),
    )
    CassandraTable().provision(None, replicas=3, pause_seconds=0)
    keyspace_ddl, table_ddl = (call.args[0] for call in session.execute.call_args_list)
    assert keyspace_ddl.startswith("CREATE KEYSPACE IF NOT EXISTS spark_streams ")
    assert "'replication_factor': 3" in keyspace_ddl
    assert table_ddl.startswith(
        "CREATE TABLE IF NOT EXISTS spark_streams.created_users (id uuid PRIM"
    )
    assert [
        column.split()[0] for column in table_ddl.split("(")[1].split(",")
    ] == USER_SCHEMA.names
    session.close.assert_called_once()


def test_cassandra_provision_raises_after_five_attempts(monkeypatch):
    mock_open_session = Mock(side_effect=NO_NODE_AVAILABLE_ERROR)
    monkeypatch.setattr(cassandra, "open_session", mock_open_session)
    with pytest.raises(Py4JJavaError):
        CassandraTable().provision(None, pause_seconds=0)
    assert mock_open_session.call_count == 5
