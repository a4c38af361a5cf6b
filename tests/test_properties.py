"""Property-based tests for invariants that must hold for arbitrary input.

All users and corrupted records are synthetic.
"""

import json
import tempfile

from hypothesis import Phase, example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from rosterflow.functions.numbers import format_double
from rosterflow.functions.versions import message_version
from rosterflow.operators.messages import (
    extract_valid_users,
    decode_messages,
    message_text,
)
from rosterflow.operators.publishing import user_messages
from rosterflow.operators.records import (
    READ_PATHS,
    flatten_records,
    parse_dump_lines,
    rejected_records,
)
from rosterflow.schemas import MESSAGE_FIELDS, PROFILE_FIELDS, build_schema
from rosterflow.sources.keyed_table import KeyedTable
from tests.expected import dumps as expected_dumps
from tests.expected.rules import MISSING, message_order
from tests.odd_data import SAMPLE_LOCATION
from tests.support import (
    assert_same_rows,
    make_df,
    message,
    record,
    collect_rows,
    make_user_id,
)

# Shrinking is disabled because each attempt runs a Spark job; failing examples are reported as is.
large_example_settings = settings(
    max_examples=8,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.explicit, Phase.generate],
)

texts = st.text() | st.text(alphabet='\\u0aAF",: {}\x01\x7f\xe9')
json_scalars = st.none() | st.booleans() | texts | st.integers(-(10**30), 10**30)
nonzero_floats = st.floats(allow_nan=False, allow_infinity=False).filter(bool)


@st.composite
def damaged_records(draw):
    raw_record = json.loads(json.dumps(record(location=SAMPLE_LOCATION)))
    for path in draw(
        st.lists(st.sampled_from([*READ_PATHS, "name", "dob"]), max_size=4)
    ):
        *parents, leaf = path.split(".")
        node = raw_record
        for parent in parents:
            node = node.get(parent) if isinstance(node, dict) else None
        if isinstance(node, dict):
            node[leaf] = draw(st.just(MISSING) | json_scalars | nonzero_floats)
            if node[leaf] is MISSING:
                del node[leaf]
    return raw_record


@large_example_settings
@given(st.lists(st.tuples(st.none() | texts, texts), min_size=30))
def test_wire_format_matches_json_dumps_and_round_trips(spark, values):
    users = [
        dict.fromkeys(MESSAGE_FIELDS, value) | {"email": email}
        for value, email in values
    ]
    parsed_df = decode_messages(user_messages(make_df(spark, "stored_users", users)))
    rows = collect_rows(parsed_df.select(*MESSAGE_FIELDS, message_text().alias("text")))
    assert_same_rows(rows, [user | {"text": json.dumps(user)} for user in users])


@large_example_settings
@given(st.lists(nonzero_floats, min_size=200))
@example(
    [0.0, 100.0, -12.5, 1e-4, 9.9e-5, 1e7, 1e16 - 2, 1e16, 2e23, 5e-324, 0.1 + 0.2]
)
def test_format_double_matches_python_repr(spark, values):
    df = spark.createDataFrame([(value,) for value in values], "number double")
    formatted = df.select(format_double(col("number"))).collect()
    assert [text for (text,) in formatted] == list(map(repr, values))


@large_example_settings
@given(st.lists(damaged_records(), min_size=40))
def test_every_record_is_either_flattened_or_rejected(spark, raw_records):
    lines = [
        {"record_id": n, "source_file": "", "body": json.dumps(r)}
        for n, r in enumerate(raw_records)
    ]
    parsed_df = parse_dump_lines(make_df(spark, "raw_users", lines))
    data = {"raw_users": lines}
    flattened_df = flatten_records(parsed_df).select("record_id", *PROFILE_FIELDS)
    rejected_df = rejected_records(parsed_df).select(
        "record_id", "source_file", "reason", "body"
    )
    assert_same_rows(collect_rows(flattened_df), expected_dumps.flatten_users(data))
    assert_same_rows(
        collect_rows(rejected_df), expected_dumps.quarantine_raw_users(data)
    )


@large_example_settings
@given(st.lists(st.tuples(*[st.integers(0, 2)] * 4), min_size=10))
def test_upsert_keeps_latest_message_regardless_of_batching(spark, writes):
    batches = [[], [], []]
    for offset, (user_index, seconds, partition, batch) in enumerate(writes):
        user = {"id": make_user_id(user_index), "email": str(offset)}
        batches[batch].append(message(offset, user, seconds, partition))
    ordered_users = [
        json.loads(row["msg_value"])
        for row in sorted(sum(batches, []), key=message_order)
    ]

    with tempfile.TemporaryDirectory() as table_dir:
        table = KeyedTable(spark, table_dir, build_schema("id", "email"))
        for batch in batches:
            table.upsert(
                extract_valid_users(make_df(spark, "user_messages", batch)),
                message_version(),
            )
        assert dict(table.read().collect()) == {
            user["id"]: user["email"] for user in ordered_users
        }
