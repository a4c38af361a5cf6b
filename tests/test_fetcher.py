"""Tests for the fetcher, using local files and mock responses in place of the API.

The people, addresses and malformed responses here are made up for the tests.
"""

import io
import json
from unittest.mock import Mock
from urllib import request
from urllib.error import HTTPError
from urllib.response import addinfourl

import pytest

from rosterflow.operators.runs import summarize_retries
from rosterflow.schemas import RESPONSE_SCHEMA
from rosterflow.sources.batch_folder import BatchFolder
from rosterflow.sources.landing import stream_responses
from rosterflow.sources.topics import FolderTopic
from rosterflow.streaming.fetcher import Fetcher
from rosterflow.streaming.publisher import Publisher
from rosterflow.streaming.runtime import StreamConfig, await_termination
from tests.support import record


def make_http_response(body: bytes) -> addinfourl:
    return addinfourl(io.BytesIO(body), {}, "", 200)


@pytest.fixture
def landing(spark, tmp_path):
    return BatchFolder(spark, str(tmp_path / "landing"), RESPONSE_SCHEMA)


def test_run_retries_until_response_is_usable(monkeypatch):
    http_error = HTTPError("", 503, "busy", {}, io.BytesIO(b"<html>"))
    mock_urlopen = Mock(
        side_effect=[
            TimeoutError(),
            http_error,
            make_http_response(b'{"results": null}'),
            make_http_response(b"{}"),
        ]
    )
    monkeypatch.setattr(request, "urlopen", mock_urlopen)
    attempts = Fetcher(
        "https://api.example/?nat=xx", retries=9, retry_seconds=0
    ).run_function()()
    assert [(try_number, status, body) for try_number, _, status, body in attempts] == [
        (1, None, None),
        (2, 503, "<html>"),
        (3, 200, '{"results": null}'),
        (4, 200, "{}"),
    ]
    mock_urlopen.assert_called_with(
        "https://api.example/?nat=xx&results=50", timeout=15
    )


def test_run_without_response_is_recorded_and_reported_as_exhausted(
    spark, tmp_path, landing
):
    fetcher = Fetcher((tmp_path / "nothing").as_uri(), retry_seconds=0)
    await_termination(
        fetcher.start(spark, landing.path, StreamConfig(str(tmp_path / "fetched")))
    )
    (run,) = summarize_retries(landing.read()).collect()
    assert (run.tries, run.outcome) == (4, "exhausted")


def test_each_start_writes_new_runs_that_publisher_consumes(spark, tmp_path, landing):
    (tmp_path / "api?results=2").write_text(
        json.dumps({"results": [record(), record()]})
    )
    fetcher = Fetcher((tmp_path / "api").as_uri(), records=2, retry_seconds=0)
    for _ in range(2):
        await_termination(
            fetcher.start(
                spark, landing.path, StreamConfig(str(tmp_path / "fetched")), 3
            )
        )
    assert (
        landing.read().select("run_id").distinct().count()
        == landing.read().count()
        == 6
    )

    topic = FolderTopic(spark, str(tmp_path / "topic"))
    responses_df = stream_responses(spark, landing.path)
    await_termination(
        Publisher(topic, stable_ids=True).start(
            responses_df, StreamConfig(str(tmp_path / "sent"))
        )
    )
    assert topic.read().select("msg_value").distinct().count() == 12
