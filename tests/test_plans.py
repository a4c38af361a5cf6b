"""Tests for the physical plan properties that determine job performance at scale."""

import re

import pytest

from rosterflow.operators.consumer_audit import lost_users
from rosterflow.operators.messages import extract_valid_users
from rosterflow.operators.publishing import build_messages
from rosterflow.operators.records import with_validation_error
from rosterflow.operators.responses import parse_responses, explode_records
from rosterflow.plans import api, batches, broker
from rosterflow.sources import catalog
from rosterflow.sources.datasets import get_captured_topic, read_input
from rosterflow.sources.keyed_table import KeyedTable
from rosterflow.sources.splits import get_parse_parallelism
from rosterflow.workspace import broadcast_if_small
from tests.expected import batches as expected_batches
from tests.support import assert_same_rows, make_counter_version, collect_rows

SHUFFLE_PATTERN = re.compile(r"- Exchange ")


@pytest.fixture
def large(spark):
    """Return a session with auto-broadcast and AQE disabled, to plan as if all inputs were large."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return session


@pytest.fixture
def plan_of(capsys):
    def explain(df_or_query) -> str:
        df_or_query.explain()
        return capsys.readouterr().out

    return explain


def test_consuming_parses_once_without_shuffle_or_python_udf(
    large, sample_data, plan_of
):
    messages = get_captured_topic(large, sample_data.path, for_parsing=False).read()
    plan = plan_of(extract_valid_users(messages))
    assert plan.count("from_json(") == 1
    assert "EqualTo(topic,users_created)" in plan
    assert not SHUFFLE_PATTERN.search(plan) and "Python" not in plan


def test_publishing_parses_once_without_shuffle_or_python_udf(
    large, sample_data, plan_of
):
    parsed_df = parse_responses(read_input(large, sample_data.path, "api_responses"))
    plan = plan_of(build_messages(with_validation_error(explode_records(parsed_df))))
    assert plan.count("from_json(") == 1
    assert not SHUFFLE_PATTERN.search(plan) and "Python" not in plan


@pytest.mark.parametrize(
    "job", [broker.offset_gaps, batches.consumer_lag, batches.backlog_over_time]
)
def test_offset_jobs_prune_message_value_column(large, sample_data, plan_of, job):
    assert "msg_value" not in plan_of(job(large, sample_data.path))


def test_sliced_window_scans_input_once(large, sample_data, plan_of):
    assert plan_of(broker.offset_gaps(large, sample_data.path)).count("FileScan") == 1


def test_per_run_limit_is_applied_before_shuffle(large, sample_data, plan_of):
    before_shuffle = SHUFFLE_PATTERN.split(
        plan_of(api.cap_run_records(large, sample_data.path))
    )[1]
    assert "WindowGroupLimit" in before_shuffle


def test_sql_read_deduplicates_log_before_shuffle_and_never_shuffles_snapshot(
    large, sample_data, plan_of, tmp_path
):
    name = catalog.TableName("planned")
    users = read_input(large, sample_data.path, "stored_users")
    table = catalog.provision(large, str(tmp_path / "first"), name)
    table.restore(users)
    _, before_shuffle = SHUFFLE_PATTERN.split(
        plan_of(catalog.read_user_table(large, name))
    )
    assert "WindowGroupLimit" in before_shuffle

    table = table.compact_into(str(tmp_path / "second"))
    table.upsert(users, make_counter_version(1))
    catalog.register_table(large, table, name)
    assert (
        len(list(tmp_path.glob("second/snapshot-*/*.parquet")))
        == table.snapshot().buckets
    )
    plan = plan_of(catalog.read_user_table(large, name).select("id", "email"))
    _, *shuffle_inputs = SHUFFLE_PATTERN.split(plan)
    shuffled_tables = {
        re.search(r"FileScan parquet ([\w.]+)", part)[1] for part in shuffle_inputs
    }
    assert shuffled_tables == {f"spark_catalog.{name}_log"}
    assert "picture" not in plan

    lookup_plan = plan_of(catalog.read_user_table(large, name).filter("id = 'a'"))
    assert "SelectedBucketsCount: 1 out of" in lookup_plan


def test_broadcasts_only_within_row_limit(large, plan_of):
    df, lookup_df = large.range(100), large.range(10)
    assert "Broadcast" in plan_of(
        df.join(broadcast_if_small(lookup_df, max_rows=10), "id")
    )
    assert "Broadcast" not in plan_of(
        df.join(broadcast_if_small(lookup_df, max_rows=9), "id")
    )


def test_input_with_enough_partitions_is_not_repartitioned(spark):
    cores = spark.sparkContext.defaultParallelism
    assert get_parse_parallelism(spark.range(100, numPartitions=cores)) is None


def test_starting_offsets_are_pushed_down_to_scan(
    large, sample_data, plan_of, tmp_path
):
    topic = get_captured_topic(large, sample_data.path, for_parsing=False)
    writer = topic.stream({0: 70, 1: None, 2: 2**40}).writeStream.format("noop")
    query = writer.trigger(availableNow=True).start(checkpointLocation=str(tmp_path))
    query.awaitTermination()
    pushed_filters = plan_of(query).partition("PushedFilters")[2]
    assert all(
        f"GreaterThanOrEqual(msg_offset,{offset})" in pushed_filters
        for offset in (70, 2**40)
    )


def test_lost_users_prefilters_messages_with_semi_join_before_shuffle(
    large, sample_data, plan_of
):
    messages = get_captured_topic(large, sample_data.path, for_parsing=False).read()
    batch_log_dfs = [
        read_input(large, sample_data.path, n)
        for n in ("sink_batches", "batch_offsets")
    ]
    expected = list(expected_batches.recover_lost_rows(sample_data))
    lost_df = lost_users(messages, *batch_log_dfs, broadcast_rows=len(expected) // 2)
    assert_same_rows(collect_rows(lost_df.drop("msg_ts")), expected)
    (before_shuffle,) = [
        part
        for part in SHUFFLE_PATTERN.split(plan_of(lost_df))
        if "user_messages" in part
    ]
    assert re.search("BroadcastHashJoin.*LeftSemi", before_shuffle)


def test_preview_pushes_down_id_filter_and_skips_deleted_rows(
    large, sample_data, plan_of, tmp_path
):
    name = catalog.TableName("shown")
    users = read_input(large, sample_data.path, "stored_users")
    table = catalog.provision(large, str(tmp_path), name)
    table.restore(users)
    assert "PushedFilters: [In(id" in plan_of(catalog.preview(large, name))
    assert catalog.preview(large, name).count() == 10

    retained_ids = [row.id for row in users.tail(12)]
    table.upsert(
        users.filter(~users.id.isin(retained_ids)),
        make_counter_version(1),
        deleted=True,
    )
    preview_ids = {row.id for row in catalog.preview(large, name).collect()}
    assert len(preview_ids) == 10 and preview_ids < set(retained_ids)


def test_read_shuffles_only_keys_in_log(large, sample_data, plan_of, tmp_path):
    users = read_input(large, sample_data.path, "stored_users")
    empty_table = KeyedTable(large, str(tmp_path / "empty"))
    table = empty_table.compact_into(
        str(tmp_path / "compact"), (users, make_counter_version(0))
    )
    table.upsert(users.limit(3), make_counter_version(1))
    plan = plan_of(table.read())
    above_anti_join = plan[: plan.index("LeftAnti")]
    assert (
        not SHUFFLE_PATTERN.search(above_anti_join)
        and plan.count("Bucketed: true") == 2
    )
    assert table.read().count() == users.count()
