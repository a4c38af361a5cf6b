"""Tests for user erasure, topic rekeying and account consolidation. All user data is synthetic."""

import struct
from functools import partial
from operator import itemgetter
from uuid import NAMESPACE_OID, uuid5

import pytest
from pyspark.sql.functions import col, expr

from rosterflow.learning.account_matching import MatchModel
from rosterflow.learning.people import (
    MAX_TILE_MEMBERS,
    assign_person_ids,
    generate_candidate_pairs,
)
from rosterflow.operators import erasure
from rosterflow.operators.erasure import PII_TABLES, erasure_requests, verify_erasure
from rosterflow.operators.rekeying import rekey_messages
from rosterflow.plans import broker, merges, users
from rosterflow.schemas import POSITION_COLUMNS, PROFILE_FIELDS
from rosterflow.session import temporary_settings
from rosterflow.sources.datasets import get_captured_topic
from rosterflow.workspace import broadcast_if_small, materialize
from tests.expected import rules
from tests.expected.merges import get_tombstones
from tests.support import (
    DataSet,
    assert_same_rows,
    make_df,
    job_rows,
    message,
    collect_rows,
    capture_stages,
    make_user_id,
)
from tests.test_learning import assert_halves_baseline_error, assign_split


def matches_erasure_request(row: dict, user_id: str, cut_off) -> bool:
    if "msg_ts" in row:
        fields = (
            [row["msg_key"] or b"", row["msg_value"]]
            if row["msg_value"] is not None
            else []
        )
    else:
        fields = [row["id"].encode()]
    event_ts = row.get("msg_ts") or row.get("kafka_ts") or cut_off
    return event_ts <= cut_off and any(
        user_id.encode() in field.lower() for field in fields
    )


def assert_erasure_matches_brute_force(spark, data: DataSet, output_dir):
    receipt = collect_rows(
        merges.erase_deleted_users(spark, data.path, str(output_dir))
    )
    requests = {
        user_id: row["msg_ts"]
        for user_id, row in rules.newest(get_tombstones(data)).items()
    }
    expected = [
        {"id": user_id, "cut_off": cut_off} for user_id, cut_off in requests.items()
    ]
    for name, table_spec in PII_TABLES.items():
        retained = [
            row
            for row in data[name]
            if not any(matches_erasure_request(row, *r) for r in requests.items())
        ]
        assert_same_rows(
            collect_rows(spark.read.parquet(f"{output_dir}/{name}.parquet")), retained
        )
        for entry in expected:
            erased = [
                row
                for row in data[name]
                if matches_erasure_request(row, entry["id"], entry["cut_off"])
            ]
            entry[table_spec.receipt_column] = len(rules.once(erased, *table_spec.key))
    assert_same_rows(receipt, expected)
    assert_same_rows(
        collect_rows(spark.read.parquet(f"{output_dir}/receipt.parquet")), expected
    )


def test_erasure_matches_brute_force_search(spark, data, tmp_path):
    assert_erasure_matches_brute_force(spark, data, tmp_path)


def test_erasure_finds_overlapping_ids_and_ids_in_invalid_utf8(spark, tmp_path):
    first_id = make_user_id(1)
    second_id = make_user_id(0x456789AB)
    messages = [
        message(0, None, 50, msg_key=first_id.encode()),
        message(1, None, 10, msg_key=second_id.upper().encode()),
        message(
            2,
            b"\xff\xe2" + (first_id[:-8] + second_id).upper().encode(),
            10,
            topic="another",
        ),
        message(3, f"{first_id} and {second_id}", 11),
        message(4, "", 0, msg_key=f"key:{second_id}".encode()),
        message(5, {"id": first_id}, 51),
    ]
    data = DataSet.write(tmp_path / "data", user_messages=messages + messages)
    assert_erasure_matches_brute_force(spark, data, tmp_path / "cleaned")


def test_verification_fails_on_unerased_or_missing_rows(spark):
    stored_df = make_df(
        spark, "stored_users", [{"id": make_user_id(n)} for n in range(3)]
    )
    tombstones_df = make_df(
        spark, "user_messages", [message(0, None, msg_key=make_user_id(0).encode())]
    )
    for output_df, error_pattern in [
        (stored_df, "remain"),
        (stored_df.filter(f"id = '{make_user_id(1)}'"), "lost"),
    ]:
        with pytest.raises(RuntimeError, match=error_pattern):
            verify_erasure(
                stored_df,
                output_df,
                PII_TABLES["stored_users"],
                erasure_requests(tombstones_df),
            )


def test_erasure_scans_input_three_times_and_output_once(spark, tmp_path):
    messages = [message(n, {"id": make_user_id(n)}) for n in range(1, 3000)]
    messages.append(message(0, None, msg_key=make_user_id(1).encode()))
    data = DataSet.write(tmp_path, user_messages=messages)
    stages = capture_stages(
        spark, partial(merges.erase_deleted_users, spark, data.path)
    )
    assert round(sum(stage.inputRecords() for stage in stages) / len(messages)) == 4


@pytest.fixture
def mixed_mentions(tmp_path) -> DataSet:
    """Return a dataset of duplicated messages containing zero, one or many (repeated) user IDs."""
    deleted_id = make_user_id(1)
    active_id = make_user_id(2)
    messages = [
        message(0, None, 10, msg_key=deleted_id.encode()),
        message(1, None),
        message(2, ""),
        message(
            3, f"{active_id} {active_id} {make_user_id(3)}", msg_key=active_id.encode()
        ),
        message(4, f"{active_id} {deleted_id} {deleted_id}", 10),
        message(5, f"{deleted_id} {deleted_id}", 11),
    ]
    stored_users = [{"id": deleted_id}, {"id": active_id}, {"id": ""}]
    return DataSet.write(
        tmp_path / "data", user_messages=messages + messages, stored_users=stored_users
    )


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_erasure_preserves_duplicate_counts_for_rows_with_zero_or_many_ids(
    spark, mixed_mentions, tmp_path, monkeypatch, broadcast_rows
):
    broadcast_with_limit = partial(broadcast_if_small, max_rows=broadcast_rows)
    monkeypatch.setattr(erasure, "broadcast_if_small", broadcast_with_limit)
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_erasure_matches_brute_force(spark, mixed_mentions, tmp_path / "cleaned")


@pytest.mark.parametrize(
    ("damage", "complaint"),
    [
        (lambda df: df.filter("msg_offset != 1"), "lost"),
        (lambda df: df.distinct(), "lost"),
        (lambda df: df.withColumn("ts_type", col("ts_type") + 1), "changed"),
        (
            lambda df: df.withColumn("msg_ts", expr("msg_ts - INTERVAL 1 SECOND")),
            "remain",
        ),
    ],
)
def test_corrupted_output_fails_without_writing_receipt(
    spark, mixed_mentions, tmp_path, monkeypatch, damage, complaint
):
    def materialize_corrupted(df, purpose, location=None):
        written_df = materialize(df, purpose, location)
        return damage(written_df) if purpose == "user_messages" else written_df

    monkeypatch.setattr(erasure, "materialize", materialize_corrupted)
    with pytest.raises(RuntimeError, match=complaint):
        merges.erase_deleted_users(
            spark, mixed_mentions.path, str(tmp_path / "cleaned")
        )
    assert not (tmp_path / "cleaned/receipt.parquet").exists()


def murmur2(key: bytes) -> int:
    multiplier = 0x5BD1E995
    aligned_len = len(key) // 4 * 4
    state = 0x9747B28C ^ len(key)
    for (word,) in struct.iter_unpack("<I", key[:aligned_len]):
        word = word * multiplier % 2**32
        state = (state * multiplier ^ (word ^ word >> 24) * multiplier) % 2**32
    if key[aligned_len:]:
        state = (
            (state ^ int.from_bytes(key[aligned_len:], "little")) * multiplier % 2**32
        )
    state = (state ^ state >> 13) * multiplier % 2**32
    return state ^ state >> 15


def iter_repartitioned_messages(data: DataSet):
    messages = sorted(
        rules.distinct(rules.accepted(data) + get_tombstones(data)),
        key=rules.message_order,
    )
    by_partition = rules.group_by(
        messages, lambda row: murmur2(row["id"].encode()) % 2**31 % 12
    )
    for partition, rows in by_partition.items():
        for offset, row in enumerate(rows):
            yield rules.select_fields(row, "msg_value", "msg_ts") | {
                "source_partition": row["partition_id"],
                "source_offset": row["msg_offset"],
                "msg_key": row["id"].encode(),
                "new_partition": partition,
                "new_offset": offset,
            }


def test_rekeyed_messages_follow_kafka_partitioner_in_timestamp_order(
    spark, data, caplog
):
    assert murmur2(b"abc") == 479470107 and murmur2(b"foobar") == 2**32 - 790332482
    caplog.set_level("INFO", "rosterflow")
    expected = list(iter_repartitioned_messages(data))
    assert_same_rows(collect_rows(broker.rekey_topic(spark, data.path)), expected)
    num_skipped = len(rules.distinct(rules.topic_rows(data))) - len(expected)
    assert (
        f"copied {len(expected)} messages and left {num_skipped} behind" in caplog.text
    )


def test_offsets_of_large_partitions_are_assigned_in_slices(spark, sample_data):
    rekeyed_df = rekey_messages(
        get_captured_topic(spark, sample_data.path).read(), slice_rows=400
    )
    get_position_and_key = itemgetter("new_partition", "new_offset", "msg_key")
    expected = map(get_position_and_key, iter_repartitioned_messages(sample_data))
    assert sorted(rekeyed_df.select(*POSITION_COLUMNS, "msg_key").collect()) == sorted(
        expected
    )


def test_consolidation_keeps_latest_non_empty_value_per_field(spark, data, tmp_path):
    rows = collect_rows(users.consolidate_people(spark, data.path, str(tmp_path)))
    person_ids = {row["id"]: row["person_id"] for row in rows}
    expected = []
    accounts_by_person = rules.group_by(
        data["stored_users"], lambda account: person_ids[account["id"]]
    )
    for accounts in accounts_by_person.values():
        accounts.sort(
            key=lambda a: ([a["ingested_at"]] if a["ingested_at"] else [], a["id"])
        )
        person = {
            n: next((a[n] for a in accounts[::-1] if a[n]), None)
            for n in PROFILE_FIELDS
        }
        person |= {
            "person_id": min(a["id"] for a in accounts),
            "accounts": len(accounts),
        }
        expected += [person | {"id": account["id"]} for account in accounts]
    assert_same_rows(rows, expected)
    assert spark.read.parquet(f"{tmp_path}/people").count() == len(accounts_by_person)
    assert dict(spark.read.parquet(f"{tmp_path}/accounts").collect()) == person_ids


def test_consolidation_beats_baseline_on_held_out_pairs_without_leakage(
    spark, sample_data, tmp_path
):
    rows = job_rows(users.consolidate_people, spark, sample_data)
    person_ids = {row["id"]: row["person_id"] for row in rows}
    pairs = [
        pair | {"data_split": assign_split(pair["pair_id"], pair["same_person"])}
        for pair in sample_data["account_pairs"]
        if {pair["id_a"], pair["id_b"]} <= person_ids.keys()
    ]
    predictions = [
        person_ids[pair["id_a"]] == person_ids[pair["id_b"]] for pair in pairs
    ]
    assert_halves_baseline_error(
        pairs, [pair["same_person"] for pair in pairs], predictions
    )

    train_pairs = [pair for pair in pairs if pair["data_split"] == "train"]
    train_data = DataSet.write(
        tmp_path, account_pairs=train_pairs, stored_users=sample_data["stored_users"]
    )
    assert_same_rows(job_rows(users.consolidate_people, spark, train_data), rows)


def test_large_block_generates_linear_number_of_candidate_pairs(spark):
    accounts = [
        {"id": make_user_id(n), "last_name": "Vell", "phone": "555-0100"}
        for n in range(500)
    ]
    assert (
        generate_candidate_pairs(make_df(spark, "stored_users", accounts)).count()
        == 499
    )


@pytest.mark.parametrize("tile_members", [2, MAX_TILE_MEMBERS])
def test_accounts_are_linked_when_block_leader_does_not_match(spark, tile_members):
    # The name is the only shared blocking key. Accounts match if two of these three fields agree.
    fields = ("post_code", "registered_date", "picture")
    model = MatchModel(intercept=-4.0)
    person_by_values = {
        "aaa": 0,
        "bbb": 1,
        "ccc": 2,
        "ccd": 2,
        "aae": 0,
        "fae": 0,
        "gcd": 2,
        "hhh": 7,
    }
    accounts = [
        {"id": make_user_id(n), "first_name": "Ida", "last_name": "Vell"}
        | dict(zip(fields, values))
        for n, values in enumerate(person_by_values)
    ]
    person_ids_df = assign_person_ids(
        make_df(spark, "stored_users", accounts), model, tile_members
    )
    expected = {
        make_user_id(n): make_user_id(person)
        for n, person in enumerate(person_by_values.values())
    }
    assert dict(person_ids_df.collect()) == expected


def make_unrelated_accounts(spark, count, **shared_fields):
    """Return a DataFrame of synthetic accounts that have only ``shared_fields`` in common."""
    accounts = [
        {
            name: str(uuid5(NAMESPACE_OID, f"{name}{n}"))
            for name in ("id", *PROFILE_FIELDS)
        }
        | shared_fields
        for n in range(count)
    ]
    return make_df(spark, "stored_users", accounts)


def test_entity_resolution_bounds_shuffle_and_output_bytes_per_account(spark):
    accounts = make_unrelated_accounts(spark, 4000)
    stages = capture_stages(
        spark, lambda: assign_person_ids(accounts, MatchModel()).collect()
    )
    assert (
        sum(stage.shuffleWriteBytes() + stage.outputBytes() for stage in stages)
        < 900 * 4000
    )


def test_shuffle_scales_linearly_with_same_name_block_size(spark):
    def count_shuffle_records(num_accounts):
        accounts = make_unrelated_accounts(
            spark, num_accounts, first_name="Ida", last_name="Vell"
        )
        stages = capture_stages(
            spark, lambda: assign_person_ids(accounts, MatchModel(), 2).collect()
        )
        return sum(stage.shuffleWriteRecords() for stage in stages)

    assert count_shuffle_records(400) < 4.2 * count_shuffle_records(100)


def test_rows_with_duplicate_id_resolve_to_one_person(spark):
    names = [(0, "Ida"), (2, "Ida"), (2, "Oda"), (1, "Oda"), (3, "Uma"), (None, "Uma")]
    accounts = [
        {
            "id": None if n is None else make_user_id(n),
            "first_name": name,
            "last_name": name * 3,
        }
        for n, name in names
    ]
    person_ids = assign_person_ids(
        make_df(spark, "stored_users", accounts), MatchModel()
    ).collect()
    expected = {
        make_user_id(n): make_user_id(person) for n, person in enumerate([0, 0, 0, 3])
    } | {None: None}
    assert dict(person_ids) == expected
