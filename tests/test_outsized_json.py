"""Tests for parsing valid JSON with deeply nested or very long values. User data is synthetic."""

import json

import pytest

from rosterflow.operators.records import flatten_records, parse_dump_lines
from rosterflow.plans import api, dumps, merges, messages
from rosterflow.session import ALLOW_DUPLICATE_KEYS_CONF
from tests.support import DataSet, at, make_df, message, record, response, make_user_id

OVERSIZED_JSON_VALUES = {
    "deep_list": "[" * 1_100 + "]" * 1_100,
    "deep_object": '{"a":' * 1_490 + "1" + "}" * 1_490,
    "long_number": "1" * 1_200,
    "long_string": '"' + "x" * 21_000_000 + '"',
}


def dump_with_extra_field(fields: dict, extra_json: str) -> str:
    return f'{{"extra": {extra_json}, {json.dumps(fields)[1:]}'


@pytest.fixture(scope="module", params=OVERSIZED_JSON_VALUES)
def outsized(request, tmp_path_factory) -> str:
    extra_json = OVERSIZED_JSON_VALUES[request.param]
    record_json = dump_with_extra_field(record(), extra_json)
    user_json = dump_with_extra_field(
        {"id": make_user_id(1), "email": "new"}, extra_json
    )
    return DataSet.write(
        tmp_path_factory.mktemp(request.param),
        api_responses=[
            response(1, f'{{"results": [{json.dumps(record())}, {record_json}]}}')
        ],
        raw_users=[
            {
                "record_id": 1,
                "source_file": "dump",
                "landed_at": at(0),
                "body": record_json,
            }
        ],
        user_messages=[message(0, user_json), message(1, f"[{user_json}]")],
        stored_users=[{"id": make_user_id(1), "email": "old", "phone": "kept"}],
    ).path


def test_oversized_field_does_not_drop_record_or_siblings(spark, outsized):
    assert api.quarantine_responses(spark, outsized).isEmpty()
    assert (
        api.explode_responses(spark, outsized)
        .filter("record_json LIKE '%Vell%'")
        .count()
        == 2
    )
    assert api.publish_users(spark, outsized).count() == 2
    assert dumps.quarantine_raw_users(spark, outsized).isEmpty()
    assert dumps.flatten_users(spark, outsized).first().last_name == "Vell"
    paths = dumps.discover_raw_schema(spark, outsized).filter("path LIKE '$.extra%'")
    assert paths.count() in (1, 1_100, 1_491)


def test_oversized_field_does_not_drop_message(spark, outsized):
    assert messages.parse_messages(spark, outsized).first().email == "new"
    assert messages.repair_dead_letters(spark, outsized).first().email == "new"
    assert messages.message_schema_drift(spark, outsized).count() == 3
    merged = merges.merge_partial_updates(spark, outsized).first()
    assert (merged.email, merged.phone) == ("new", "kept")


def test_deeply_nested_profile_field_is_kept_as_json_string(spark):
    body = (
        f'{{"email": {OVERSIZED_JSON_VALUES["deep_object"]}, {json.dumps(record())[1:]}'
    )
    flattened_df = flatten_records(
        parse_dump_lines(make_df(spark, "raw_users", [{"body": body}]))
    )
    assert (
        flattened_df.select("email").first().email
        == OVERSIZED_JSON_VALUES["deep_object"]
    )


def test_record_exceeding_stack_depth_is_rejected_as_bad_json(spark):
    lines = make_df(
        spark,
        "raw_users",
        [{"body": dump_with_extra_field(record(), "[" * 50_000 + "]" * 50_000)}],
    )
    assert parse_dump_lines(lines).select("fault").first().fault == "bad_json"


def test_parsing_requires_duplicate_keys_conf_without_modifying_session(spark):
    session = spark.newSession()
    session.conf.set(ALLOW_DUPLICATE_KEYS_CONF, "false")
    with pytest.raises(RuntimeError, match=ALLOW_DUPLICATE_KEYS_CONF):
        parse_dump_lines(make_df(session, "raw_users", []))
    assert session.conf.get(ALLOW_DUPLICATE_KEYS_CONF) == "false"
