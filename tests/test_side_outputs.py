"""Tests for job side outputs: quarantined rows, upserts, republished messages, audit data and logs.

All users and malformed responses are synthetic.
"""

import logging
import shutil

import pytest
from pyspark.sql.functions import lit

from rosterflow.operators.messages import decode_messages
from rosterflow.operators.publishing import user_messages
from rosterflow.plans import batches, broker, dumps, journal, messages, users
from rosterflow.schemas import MESSAGE_FIELDS, POSITION_COLUMNS
from rosterflow.sources.keyed_table import KeyedTable
from rosterflow.sources.topics import FolderTopic
from rosterflow.streaming.publisher import Publisher
from tests.expected import batches as expected_batches
from tests.expected import messages as expected_messages
from tests.expected import rules
from tests.support import (
    assert_same_rows,
    make_df,
    write_input_file,
    message,
    record,
    response,
    collect_rows,
)


def select_message_fields(rows) -> list[dict]:
    return [rules.select_fields(row, *MESSAGE_FIELDS) for row in rows]


def test_writes_with_invalid_id_are_quarantined(spark, odd_data, tmp_path):
    journal.conform_rows_to_table(spark, odd_data.path, str(tmp_path / "quarantine"))
    writes = rules.once(odd_data["user_writes"], "write_id")
    rejected = [row for row in writes if not rules.is_uuid(row["id"])]
    assert rejected
    assert_same_rows(
        collect_rows(spark.read.parquet(str(tmp_path / "quarantine"))), rejected
    )


def test_lost_rows_are_upserted_unless_superseded(spark, odd_data, tmp_path):
    batches.recover_lost_rows(spark, odd_data.path, str(tmp_path))
    lost_rows = [
        row
        for row in expected_batches.recover_lost_rows(odd_data)
        if not row["superseded"]
    ]
    table_df = KeyedTable(spark, str(tmp_path)).read(columns=MESSAGE_FIELDS)
    assert lost_rows
    assert_same_rows(collect_rows(table_df), select_message_fields(lost_rows))


def test_repaired_dead_letters_are_republished(spark, odd_data, tmp_path):
    messages.repair_dead_letters(spark, odd_data.path, str(tmp_path))
    published = collect_rows(decode_messages(FolderTopic(spark, str(tmp_path)).read()))
    assert published
    repaired = expected_messages.repair_dead_letters(odd_data)
    assert_same_rows(select_message_fields(published), select_message_fields(repaired))


def test_failed_batches_are_recorded_in_side_table_and_logged(
    spark, odd_data, tmp_path, caplog
):
    journal.load_skipping_failed_batches(spark, odd_data.path, str(tmp_path / "users"))
    failed_row_counts = {
        batch_no: len(rows)
        for batch_no, rows in rules.group_by(
            odd_data["user_writes"], "batch_no"
        ).items()
        if not all(rules.is_uuid(row["id"]) for row in rows)
    }
    failed_batches_df = spark.read.parquet(str(tmp_path / "users-failed-batches"))
    assert (
        dict(failed_batches_df.select("batch_no", "row_count").collect())
        == failed_row_counts
    )
    assert (
        f"skipped {len(failed_row_counts)} batches with {sum(failed_row_counts.values())} rows"
        in caplog.text
    )


@pytest.mark.parametrize(
    "job", [users.learn_account_matching, dumps.learn_missing_country]
)
def test_ml_jobs_log_error_count_on_held_out_rows(spark, sample_data, caplog, job):
    caplog.set_level(logging.INFO, "rosterflow")
    test_rows = collect_rows(job(spark, sample_data.path).filter("data_split = 'test'"))
    label_by_pair = {
        pair["pair_id"]: pair["same_person"] for pair in sample_data["account_pairs"]
    }
    if job is users.learn_account_matching:
        errors = sum(
            row["predicted"] != label_by_pair[row["pair_id"]] for row in test_rows
        )
    else:
        errors = sum(row["predicted_country"] != row["country"] for row in test_rows)
    assert f" {errors} errors on {len(test_rows)} held-out rows" in caplog.text


@pytest.mark.parametrize("with_reports", [False, True])
def test_invalid_responses_are_counted_and_logged_as_errors(
    spark, tmp_path, caplog, with_reports
):
    reports_dir = str(tmp_path / "reports") if with_reports else None
    publisher = Publisher(
        FolderTopic(spark, str(tmp_path / "topic")), reports=reports_dir
    )
    responses = [
        response(1, [record()], status_code=500),
        response(2, "<html>"),
        response(3, "{"),
    ]
    stats = publisher.publish(make_df(spark, "api_responses", responses), "outage")
    assert (stats.total, stats.unusable) == (0, {"http_error": 1, "bad_json": 2})
    assert [
        entry.levelname for entry in caplog.records if "outage" in entry.message
    ] == ["ERROR"]


def test_folder_topic_offsets_stay_contiguous_and_unique_after_expiry(spark, tmp_path):
    topic_dir = tmp_path / "user_messages.parquet"
    write_input_file(topic_dir, "user_messages", [message(41, "{}", partition=1)])
    topic = FolderTopic(spark, str(topic_dir))
    seen_offsets = set()
    for batch, num_partitions in [("first", 3), ("second", 1), ("third", 2)]:
        df = spark.range(6, numPartitions=num_partitions)
        topic.send(
            user_messages(df.withColumns(dict.fromkeys(MESSAGE_FIELDS, lit("")))), batch
        )
        seen_offsets |= set(topic.read().select(*POSITION_COLUMNS).collect())
        if batch == "second":
            assert broker.offset_gaps(spark, str(tmp_path)).isEmpty()
            shutil.rmtree(topic_dir / "first")
            shutil.rmtree(topic_dir / "second")
    expected_offsets = {0: range(11), 1: range(41, 47), 2: range(2)}
    assert seen_offsets == {
        (partition, n)
        for partition, offsets in expected_offsets.items()
        for n in offsets
    }
