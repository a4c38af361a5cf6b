"""Compare each job with its brute-force reference on sample, edge-case and empty datasets."""

import json
import uuid
from collections import Counter
from datetime import timedelta
from importlib import import_module
from itertools import pairwise
from operator import itemgetter

import pytest

from rosterflow.plans import (
    api,
    batches,
    broker,
    dumps,
    journal,
    merges,
    messages,
    streams,
    users,
)
from rosterflow.schemas import POSITION_COLUMNS
from tests.expected import api as expected_api
from tests.expected import rules
from tests.support import (
    DataSet,
    assert_same_rows,
    at,
    message,
    collect_rows,
    make_user_id,
)

# Maps each job to its non-deterministic output columns.
EXACT_MATCH_JOBS = {
    api.quarantine_responses: (),
    api.cap_run_records: (),
    api.run_retry_outcomes: (),
    api.missed_schedule_minutes: (),
    api.publish_run_stats: (),
    api.surface_failed_runs: (),
    dumps.flatten_users: (),
    dumps.quarantine_raw_users: (),
    dumps.raw_path_presence: (),
    dumps.discover_raw_schema: (),
    dumps.user_demographics: (),
    messages.parse_messages: ("ingested_at",),
    messages.quarantine_messages: (),
    messages.repair_dead_letters: (),
    messages.assign_stable_ids: (),
    messages.message_schema_drift: (),
    broker.offset_gaps: (),
    broker.out_of_order_messages: (),
    broker.redelivered_messages: (),
    broker.topic_partition_load: (),
    broker.archive_expiring_messages: (),
    batches.batch_row_counts: (),
    batches.consumer_lag: (),
    batches.backlog_over_time: (),
    batches.recover_lost_rows: (),
    batches.resume_from_offsets: (),
    merges.merge_with_deletes: (),
    merges.merge_partial_updates: (),
    merges.reconcile_topic_with_table: (),
    journal.conform_rows_to_table: (),
    journal.merge_writes_if_newer: (),
    journal.load_skipping_failed_batches: (),
    journal.compact_write_log: (),
    journal.table_as_of: (),
    journal.user_change_feed: (),
    journal.user_version_history: (),
    users.provision_user_table: (),
    users.serialize_user_messages: (),
    users.profile_user_table: (),
    users.export_typed_users: (),
    users.duplicate_accounts: (),
    users.link_identities: (),
    streams.stream_users_to_table: ("ingested_at",),
    streams.stream_replay_failed_batch: (),
    streams.stream_dead_letter_split: (),
    streams.stream_drop_redeliveries: (),
    streams.stream_email_index: (),
    streams.stream_reject_rate_alerts: (),
    streams.stream_update_bursts: (),
    streams.stream_new_and_known_users: (),
}


def run_reference_job(job, data) -> list[dict]:
    module = import_module(job.__module__.replace("rosterflow.plans", "tests.expected"))
    return list(getattr(module, job.__name__)(data))


def assert_distinct_uuids(rows, version=None):
    ids = [row["id"] for row in rows]
    assert len(set(ids)) == len(ids)
    assert all(str(uuid.UUID(user_id, version=version)) == user_id for user_id in ids)


def test_explode_responses_preserves_json_values(spark, data):
    rows = collect_rows(api.explode_responses(spark, data.path))
    assert_same_rows(
        rows, run_reference_job(api.explode_responses, data), ("record_json",)
    )
    record_key = itemgetter("response_id", "record_no")
    values = {record_key(row): json.loads(row["record_json"]) for row in rows}
    assert values == {
        record_key(row): row["record"] for row in expected_api.elements(data)
    }


def test_every_valid_record_is_published_with_new_uuid(spark, data):
    rows = collect_rows(api.publish_users(spark, data.path))
    envelope = {"topic": "users_created", "msg_key": None, "member_count": 12}
    assert_same_rows(
        rows, [envelope | row for row in expected_api.valid_profiles(data)], ("id",)
    )
    assert_distinct_uuids(rows, version=4)


def test_end_to_end_ingest_preserves_profiles(spark, data):
    rows = collect_rows(api.ingest_end_to_end(spark, data.path))
    assert_same_rows(rows, expected_api.valid_profiles(data), ("id", "ingested_at"))
    assert_distinct_uuids(rows, version=4)


def test_backfill_loads_each_valid_record_once(spark, data):
    rows = collect_rows(dumps.backfill_raw_users(spark, data.path))
    assert_same_rows(
        rows, run_reference_job(dumps.flatten_users, data), ("id", "ingested_at")
    )
    assert_distinct_uuids(rows)


def test_merge_sets_ingested_at_only_on_upserted_rows(spark, data):
    rows = collect_rows(merges.merge_messages_into_table(spark, data.path))
    stored_ingested_at = {row["id"]: row["ingested_at"] for row in data["stored_users"]}
    for row in rows:
        ingested_at = row.pop("ingested_at")
        assert (ingested_at == stored_ingested_at.get(row["id"])) == (
            row["merge_action"] == "kept"
        )
    assert_same_rows(rows, run_reference_job(merges.merge_messages_into_table, data))


def test_rebuild_keeps_latest_write_across_sources(spark, data):
    rows = collect_rows(merges.rebuild_user_table(spark, data.path).drop("ingested_at"))
    assert_same_rows(rows, run_reference_job(merges.rebuild_user_table, data))


def test_rebuild_with_consumer_lag_matches_uninterrupted_consumer(spark, tmp_path):
    # Fictional users. The first four messages reached the journal about five minutes late,
    # and the first three have expired from the topic.
    events = [
        (1, "old", 0),
        (2, "newest", 100),
        (2, "late", 50),
        (3, "both", 60),
        (1, "new", 180),
    ]
    topic_rows = [
        message(n, {"id": make_user_id(u), "email": e}, t)
        for n, (u, e, t) in enumerate(events)
    ]
    writes = [
        {
            "write_id": n,
            "id": make_user_id(u),
            "email": e,
            "kafka_ts": at(t),
            "ingested_at": at(300 + n),
        }
        for n, (u, e, t) in enumerate(events[:4])
    ]
    backup = [{"id": make_user_id(3), "email": "stale", "ingested_at": at(200)}]
    full_data = DataSet.write(tmp_path / "whole", user_messages=topic_rows)
    retained_data = DataSet.write(
        tmp_path / "left",
        user_messages=topic_rows[3:],
        user_writes=writes,
        stored_users=backup,
    )
    rebuilt = collect_rows(merges.rebuild_user_table(spark, retained_data.path))
    expected = collect_rows(streams.stream_users_to_table(spark, full_data.path))
    assert_same_rows(rebuilt, expected, ("ingested_at",))


def test_preview_shows_ten_stored_users(spark, data):
    rows = collect_rows(users.preview_users(spark, data.path))
    stored = [
        rules.select_fields(r, "id", "first_name", "last_name", "email")
        for r in data["stored_users"]
    ]
    assert len(rows) == len({row["id"] for row in rows}) == min(10, len(stored))
    assert all(row in stored for row in rows)


def test_approx_distinct_users_is_within_tolerance(spark, data):
    rows = collect_rows(broker.approx_distinct_users(spark, data.path))
    users_by_date = rules.group_by(
        rules.accepted(data), lambda row: row["msg_ts"].date()
    )
    assert sorted(row["msg_date"] for row in rows) == sorted(users_by_date)
    for row in rows:
        for column, window_days in (("day_users", 1), ("week_users", 7)):
            window_dates = [
                row["msg_date"] - timedelta(days=days_ago)
                for days_ago in range(window_days)
            ]
            exact_count = len(
                {
                    user["id"]
                    for day in window_dates
                    for user in users_by_date.get(day, [])
                }
            )
            assert abs(row[column] - exact_count) <= max(2, 0.05 * exact_count)


def test_approx_hot_ids_finds_all_heavy_hitters_and_no_infrequent_ids(spark, data):
    estimates = {
        r["id"]: r["est_writes"]
        for r in collect_rows(broker.approx_hot_ids(spark, data.path))
    }
    write_counts = Counter(row["id"] for row in rules.accepted(data))
    error_bound = 0.0005 * write_counts.total()
    assert {
        key for key, count in write_counts.items() if count >= 2 * error_bound
    } <= estimates.keys()
    assert all(
        write_counts[key] >= error_bound >= abs(write_counts[key] - estimates[key])
        for key in estimates
    )


def test_latency_quantiles_are_within_half_percent_rank_error(spark, data):
    rows = collect_rows(journal.approx_ingest_latency(spark, data.path))
    writes = rules.once(data["user_writes"], "write_id")
    writes_by_date = rules.group_by(writes, lambda row: row["ingested_at"].date())
    assert sorted(row["ingest_date"] for row in rows) == sorted(writes_by_date)
    for row in rows:
        latencies = [
            rules.to_millis(w["ingested_at"] - w["kafka_ts"])
            for w in writes_by_date[row["ingest_date"]]
        ]
        assert (row["writes"], row["max_ms"]) == (len(latencies), max(latencies))
        for column, quantile in (("p50_ms", 0.5), ("p95_ms", 0.95), ("p99_ms", 0.99)):
            assert row[column] in latencies
            assert sum(latency < row[column] for latency in latencies) <= (
                quantile + 0.005
            ) * len(latencies)
            assert sum(latency <= row[column] for latency in latencies) >= (
                quantile - 0.005
            ) * len(latencies)


def test_rate_limit_caps_batch_size_and_preserves_partition_order(spark, data):
    expected = [
        rules.select_fields(row, *POSITION_COLUMNS, "id")
        for row in rules.distinct(rules.topic_rows(data))
    ]
    limit = len(expected) // 11 + 1
    rows = collect_rows(streams.stream_rate_limited(spark, data.path, limit))
    assert_same_rows(rows, expected, ("batch_id", "ingested_at"))

    batch_sizes = Counter(map(itemgetter("batch_id", "ingested_at"), rows))
    assert all(size <= limit for size in batch_sizes.values())
    assert all(a[0] < b[0] and a[1] <= b[1] for a, b in pairwise(sorted(batch_sizes)))
    for partition_rows in rules.group_by(rows, "partition_id").values():
        batch_ids = [
            row["batch_id"]
            for row in sorted(partition_rows, key=itemgetter("msg_offset"))
        ]
        assert batch_ids == sorted(batch_ids)


def test_progress_report_counts_each_row_once(spark, data):
    rows = collect_rows(streams.stream_progress_report(spark, data.path))
    input_rows = rules.topic_rows(data)
    assert sorted(row["batch_id"] for row in rows) == (
        [0, 1, 2, 3] if input_rows else [0]
    )
    assert len({row["query_id"] for row in rows}) == 1
    assert sum(row["input_rows"] for row in rows) == len(input_rows)
    assert sum(row["written_rows"] for row in rows) == len(
        rules.normalize_valid_ids(input_rows)
    )
    for row in rows:
        assert row["write_result"] == ("written" if input_rows else "empty")
        assert (
            row["started_at"] is not None and row["duration_ms"] >= row["write_ms"] > 0
        )
        assert (row["processed_rows_per_second"] > 0) == bool(input_rows)


def test_restarts_do_not_lose_or_duplicate_messages(spark, data):
    rows = collect_rows(streams.stream_restart_resume(spark, data.path))
    delivery_groups = rules.group_by(rules.accepted(data), rules.message_order).values()
    expected = [
        rules.select_fields(group[0], *POSITION_COLUMNS, "id", "email")
        | {"deliveries": len(group)}
        for group in delivery_groups
    ]
    assert_same_rows(rows, expected, ("first_start",))
    assert {row["first_start"] for row in rows} == ({1, 2} if rows else set())
