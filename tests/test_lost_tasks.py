"""Failed task attempts (e.g. on executor loss) must not leave partial output or inflate counts."""

import pytest
from pyspark import TaskContext

from rosterflow.operators.messages import decode_messages
from rosterflow.schemas import MESSAGE_FIELDS, PROFILE_FIELDS
from rosterflow.sources.datasets import get_captured_topic, read_input
from rosterflow.sources.keyed_table import KeyedTable, write_count
from rosterflow.sources.topics import FolderTopic
from rosterflow.streaming.consumer import Consumer
from rosterflow.streaming.monitors import RejectRateMonitor
from rosterflow.streaming.publisher import Publisher
from rosterflow.streaming.runtime import await_termination, single_run_config
from tests.expected import api as expected_api
from tests.expected import streams as expected_streams
from tests.support import assert_same_rows, collect_rows


@pytest.fixture
def flaky(tmp_path):
    """Yield a transform that fails each task's first attempt after it has emitted all its rows."""
    failure_marker = tmp_path / "a task failed"

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            failure_marker.touch()
            raise OSError("executor lost")

    yield lambda df: df.mapInArrow(fail_first_attempt, df.schema)
    assert failure_marker.exists()


def test_publisher_sends_and_counts_each_record_once(spark, tmp_path, flaky, odd_data):
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    responses = flaky(read_input(spark, odd_data.path, "api_responses"))
    stats = Publisher(topic).publish(responses, "run")
    published = collect_rows(
        decode_messages(topic.read()).select("id", *PROFILE_FIELDS)
    )
    assert_same_rows(published, expected_api.valid_profiles(odd_data), ("id",))
    assert stats.success == len({row["id"] for row in published})


def test_consumer_writes_each_message_once(spark, tmp_path, flaky, odd_data):
    table = KeyedTable(spark, str(tmp_path / "table"))
    messages = flaky(
        get_captured_topic(spark, odd_data.path, for_parsing=False).stream()
    )
    await_termination(Consumer(table).start(messages, single_run_config(spark)))
    rows = collect_rows(table.read(write_count(), columns=MESSAGE_FIELDS))
    assert_same_rows(rows, expected_streams.stream_replay_failed_batch(odd_data))


def test_monitor_counts_each_message_once(spark, tmp_path, flaky, odd_data):
    monitor = RejectRateMonitor(spark, str(tmp_path / "monitor"))
    messages = flaky(
        get_captured_topic(spark, odd_data.path, for_parsing=False).stream()
    )
    await_termination(monitor.start(messages, single_run_config(spark)))
    expected = list(expected_streams.stream_reject_rate_alerts(odd_data))
    assert_same_rows(collect_rows(monitor.report()), expected)
