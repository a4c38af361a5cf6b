"""A small dataset in which nearly every row is an edge case.

All people, contact data and deliberately corrupted text here are made up for the tests.
"""

import json
import random
from datetime import UTC, datetime, timedelta

from rosterflow.schemas import PROFILE_FIELDS
from tests.support import at, message, record, response, make_user_id

BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
EDGE_CASE_STRINGS = [
    None,
    "",
    "  ",
    "None",
    "Ada",
    "ada",
    " ada ",
    "Zo\N{LATIN SMALL LETTER E WITH DIAERESIS}",
    "Zoe\N{COMBINING DIAERESIS}",
    "\N{LATIN CAPITAL LETTER E WITH ACUTE}va",
    "\N{GRINNING FACE}",
    "\N{HALFWIDTH KATAKANA LETTER A}",
    'say "hi",',
    "tab\tline\nfeed\f\b\r",
    "back\\slash\\u00E9/",
    '","email":"x',
    "\x00\x01\x1f\x7f",
]
EDGE_CASE_DATES = [
    None,
    "",
    "n/a",
    "1984-05-17",
    "1984-05-17 ",
    "1984-05-17\n",
    "1984-5-17",
    "2023-02-29",
    "2024-02-29",
    "1899-12-31",
    "3000-01-01",
    "1900-01-01T00:00:00+18:00",
    "2999-12-31T23:59:59.999999-18:00",
    "2001-01-01T00:00:00+18:01",
    "2001-01-01T00:00:00+05:60",
    "2001-01-01T24:00:00Z",
    "2001-01-01T23:59:60Z",
    "2001-01-01T10:00:00",
    "2001-01-01T10:00:00.5Z",
    "2001-01-01T10:00:00.1234567Z",
    "2001-13-01T10:00:00Z",
]
INVALID_IDS = [
    "",
    "x",
    f" {make_user_id(1)}",
    f"{make_user_id(1)}\n",
    f"{{{make_user_id(1)}}}",
    make_user_id(1)[:-1],
]
SAMPLE_LOCATION = {
    "street": {"number": 5, "name": "Main"},
    "city": "Orm",
    "country": "Velm",
    "postcode": 75,
}


def make_edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    messages = _messages(rng)
    return {
        "raw_users": [
            {
                "record_id": n - 3,
                "source_file": f"dump{n % 2}",
                "landed_at": at(n),
                "body": body,
            }
            for n, body in enumerate(
                make_valid_json_strings() + make_malformed_json_strings()
            )
        ],
        "api_responses": _make_responses(rng),
        "user_messages": messages,
        "stored_users": _make_stored_users(rng),
        "user_writes": _make_writes(rng),
        "sink_batches": _batches(rng, messages),
        "batch_offsets": _ranges(rng, messages),
        "account_pairs": [
            {
                "pair_id": n - 5,
                "id_a": make_user_id(rng.randrange(70)),
                "id_b": make_user_id(rng.randrange(70)),
                "same_person": rng.choice([True, False, None]),
            }
            for n in range(60)
        ],
    }


def make_valid_json_strings() -> list[str]:
    """Return well-formed JSON strings. Most are objects, and some are valid user records."""
    valid_json = json.dumps(record())
    locations = [
        SAMPLE_LOCATION,
        {},
        None,
        "x",
        [],
        *(
            {**SAMPLE_LOCATION, "street": street}
            for street in (None, "5 Main", [], {}, {"name": "Main"})
        ),
        *(
            {k: v for k, v in SAMPLE_LOCATION.items() if k != omitted}
            for omitted in SAMPLE_LOCATION
        ),
        {
            "street": {"number": None, "name": "Main"},
            "city": None,
            "country": "F",
            "postcode": None,
        },
        {"street": {"number": ", ", "name": " a, "}, "city": "\t", "country": "b ,"},
        {"street": {"number": False}, "country": 7},
        {"country": ""},
        *(
            {"postcode": code}
            for code in ("true", True, 100.0, -0.25, 10**20, "SW1A 1AA")
        ),
    ]
    values = [
        record(),
        *(record(location=location) for location in locations),
        *({k: v for k, v in record().items() if k != omitted} for omitted in record()),
        *(
            record(**{parent: invalid})
            for parent in record()
            for invalid in (None, "x", [], {})
        ),
        *(
            record(gender=text, email=text, phone=text)
            for text in [*EDGE_CASE_STRINGS, 5, 2.5, 3.0, False]
        ),
        *(
            record(dob={"date": None, "age": age})
            for age in (0, 9.9, 149, 149.5, -1, "30", True)
        ),
        record(name={"first": None, "last": 12}, login={"username": 5}),
        record(name={"last": "x"}, location={"street": 1}),
        record(login={}, location={"street": 1}),
        record(
            Gender="x", Location=None, tags=[[1, [2]], {"a": [None]}, "s", "t"], none=[]
        ),
        record(**{"name.first": "dotted", "a`b": {"": 1}, "text": '{"a": 1}'}),
        record(deep=json.loads('{"d":' * 12 + "1" + "}" * 12)),
        5,
        None,
        True,
        valid_json,
        [record()],
        {},
    ]
    return [
        *(json.dumps(value, ensure_ascii=n % 2 == 0) for n, value in enumerate(values)),
        valid_json,
        f"\n {json.dumps(record(), indent=1)} \r\n",
        valid_json[:-1] + ', "location": {"postcode": 12.50}}',
        valid_json[:-1] + ', "gender": "a", "gender": "b"}',
        valid_json[:-1] + ', "name": null}',
        '{"location": null, "name": 1, '
        + valid_json[1:-1]
        + ', "location": {"city": "Orm"}}',
    ]


def make_malformed_json_strings() -> list[str | None]:
    """Return malformed JSON inputs, some of which a lenient parser would accept."""
    valid_json = json.dumps(record())
    suffixes = [" sent", valid_json, ",", ",1", ",1]", "]", "}"]
    return [
        None,
        "",
        " ",
        "<html>",
        valid_json[:-1],
        BOM + valid_json,
        valid_json.replace('"', "'"),
        valid_json[:-1] + ', "x": NaN}',
        *(valid_json + suffix for suffix in suffixes),
    ]


def make_message_values() -> list:
    """Return valid and invalid message payloads of every kind the consumer must handle."""
    known_id = make_user_id(1)
    uppercase_id = make_user_id(0xABC).upper()
    valid_json = json.dumps(
        {
            "id": uppercase_id,
            "email": "a@mail.example",
            "address": {"z": 1, "a": [2.50]},
        }
    )
    return [
        None,
        b"",
        b" \t\r\n",
        b"\x0c",
        b"\xff\xfe\x00",
        valid_json.encode("utf-16-le"),
        f'{{"id": "{known_id}", "first_name": "Ren'.encode() + b'\xe9e"}',
        "null",
        "5",
        '"abc"',
        "{}",
        "[]",
        valid_json[:-1],
        valid_json[:-1] + ",}",
        valid_json[:-1] + ', "x": tru}',
        valid_json[:-1] + ', "x": "a\tb"}',
        valid_json[:-1] + ', "phone": "0\t}',
        valid_json + " sent",
        valid_json + '{"id": "next"}',
        f"\n {valid_json} ",
        valid_json.replace('"', "'"),
        valid_json[:-1] + ', "score": NaN, "Email": null, "_unreadable": "x"}',
        valid_json[:-1] + ', "email": null, "gender": 1, "gender": "f"}',
        valid_json[:-1] + ', "id": null}',
        f'{{"id": "x", "id": "{known_id}", "post_code": 12.50, "gender": true, "phone": ["1", 7]}}',
        {"ID": known_id, "first_name": ""},
        {"first_name": None},
        {"id": 5},
        {"id": {"a": [1, 2]}},
        *({"id": invalid_id, "email": "b@mail.example"} for invalid_id in INVALID_IDS),
        BOM + valid_json,
        BOM + BOM + valid_json,
        BOM + valid_json + " sent",
        BOM + valid_json.replace('"', "'"),
        BOM + json.dumps(valid_json),
        json.dumps(valid_json),
        json.dumps(valid_json) + " sent",
        json.dumps(json.dumps(valid_json)),
        json.dumps(BOM + valid_json),
        json.dumps(f"[1, {valid_json}]"),
        f' [null, {valid_json}, {json.dumps(valid_json)}, [{valid_json}], {{"id": "x"}}, {valid_json}]',
        f"[{valid_json}",
    ]


def _make_profile(rng: random.Random) -> dict:
    field_names = rng.sample(PROFILE_FIELDS, rng.randrange(3))
    overrides = {name: rng.choice(EDGE_CASE_STRINGS) for name in field_names}
    return dict.fromkeys(PROFILE_FIELDS, rng.choice([None, "same"])) | overrides


def _make_responses(rng: random.Random) -> list[dict]:
    all_records_body = (
        '{"results": [' + ", ".join(make_valid_json_strings()) + '], "info": {}}'
    )
    bodies = [
        all_records_body,
        all_records_body,
        *([record()] * size for size in (0, 1, 3, 30, 30, 51)),
        "{}",
        '{"Results": [1]}',
        '{"results": null}',
        '{"results": {"a": 1}}',
        '{"results": "[1]"}',
        '{"results": null, "results": [1]}',
        '{"results": [1], "results": 2}',
        '{"results": []} sent',
        "null",
        "[1]",
        *make_malformed_json_strings()[:6],
    ]
    rows = [response(n, body) for n, body in enumerate(bodies)]
    for n in range(100, 190):
        scheduled_seconds = rng.choice([0, 86_280, 400_000]) + rng.randrange(2_400)
        columns = {
            "run_id": 100 + rng.randrange(25),
            "try_number": rng.randint(1, 4),
            "scheduled_at": at(scheduled_seconds),
            "fetched_at": at(scheduled_seconds + rng.uniform(-1, 40)),
            "status_code": rng.choice([200, 200, 200, 399, 400, 503, None]),
        }
        rows.append(response(n, rng.choice(bodies[2:]), **columns))
    return rows


def _messages(rng: random.Random) -> list[dict]:
    values = make_message_values()
    for _ in range(400):
        fields = {k: v for k, v in _make_profile(rng).items() if rng.random() < 0.9}
        fields["email"] = rng.choice(EDGE_CASE_STRINGS[:10])
        user_id = make_user_id(
            rng.choice([1, rng.randrange(30, 90), rng.randrange(30, 90)])
        )
        values.append(fields | {"id": rng.choice([user_id, user_id.upper()])})
    values += rng.sample(values, 60) + [None] * 30
    rng.shuffle(values)

    next_offset = {0: 0, 1: 65_500, 2: 2**40, 3: 7}
    rows = []
    for value in values:
        partition = rng.choice([0, 0, 1, 1, 2, 3])
        next_offset[partition] += rng.choice([1, 1, 1, 1, 2, 90, 5_000])
        day = rng.choice([0, 0, 0, 1, 3, 7, 9])
        seconds = (
            86_400 * day + 300 * rng.randrange(-6, 18) + rng.choice([0, 0, 0, 1e-6])
        )
        key = rng.choice(
            [None, b"\xff", make_user_id(rng.randrange(90)).upper().encode()]
        )
        rows.append(
            message(next_offset[partition], value, seconds, partition, msg_key=key)
        )
    retried_rows = [
        row | {"partition_id": 4, "msg_offset": n} for n, row in enumerate(rows[:40])
    ]
    other_topics = ["Users_Created", "007", "a/b", ""]
    other_topic_rows = [row | {"topic": rng.choice(other_topics)} for row in rows[:60]]
    rows += retried_rows + other_topic_rows
    rows += rng.choices(rows, k=80)
    rng.shuffle(rows)
    return rows


def _make_stored_users(rng: random.Random) -> list[dict]:
    timestamps = [None, *(datetime(2025, 2, day, tzinfo=UTC) for day in (19, 20, 21))]
    rows = []
    for n in range(60):
        profile = _make_profile(rng)
        if n < 2 * len(EDGE_CASE_DATES):
            profile["dob"] = EDGE_CASE_DATES[n // 2]
            profile["registered_date"] = rng.choice(["1990-01-01", *EDGE_CASE_DATES])
        if 10 < n < 30:
            profile["email"] = f"E{n // 2}" if n % 2 else f" e{n // 2}"
            profile["phone"] = f"e{(n + 1) // 2}"
        rows.append(
            {"id": make_user_id(n), **profile, "ingested_at": rng.choice(timestamps)}
        )
    duplicate_accounts = [
        row
        | {"id": make_user_id(0xA0 + n).upper(), "ingested_at": rng.choice(timestamps)}
        for n, row in enumerate(rng.choices(rows[-8:], k=12))
    ]
    return [*rows, *duplicate_accounts, {"id": "not a uuid"}, {"id": ""}]


def _make_writes(rng: random.Random) -> list[dict]:
    midnight = datetime(2025, 2, 20, tzinfo=UTC)
    rows = []
    for n in range(300):
        user_id = make_user_id(
            rng.choice([1, rng.randrange(40, 75), rng.randrange(40, 75)])
        )
        ingested_at = midnight + timedelta(
            microseconds=rng.choice([-(10**11), -1, 0, 0, 1, 10**11])
        )
        rows.append(
            {
                "write_id": n,
                "batch_no": rng.randrange(25),
                "id": (
                    INVALID_IDS[n]
                    if n < len(INVALID_IDS)
                    else rng.choice([user_id, user_id.upper()])
                ),
                **_make_profile(rng),
                "kafka_ts": midnight
                - timedelta(microseconds=rng.randrange(-3, 9) * 700),
                "ingested_at": ingested_at,
            }
        )
    rows += rng.choices(rows, k=40)
    rng.shuffle(rows)
    return rows


def _batches(rng: random.Random, messages: list[dict]) -> list[dict]:
    outcomes = ["committed", "committed", "failed", "failed", None, "unheard of"]
    return [
        {
            "batch_id": n,
            "started_at": rng.choice(messages)["msg_ts"],
            "outcome": outcomes[n % len(outcomes)],
        }
        for n in range(40)
    ]


def _ranges(rng: random.Random, messages: list[dict]) -> list[dict]:
    rows = [{"batch_id": 2, "partition_id": 2, "start_offset": 0, "end_offset": 2**50}]
    for batch_id in range(3, 45):
        for partition in (0, 1, 2, 9):
            offsets = [
                row["msg_offset"]
                for row in messages
                if row["partition_id"] == partition
            ]
            start = rng.choice(offsets or [0])
            end = start + rng.choice([-5, 0, 1, 2, 64, 65, 200, 5_000, 20_000])
            offsets = {"start_offset": start, "end_offset": end}
            rows.append({"batch_id": batch_id, "partition_id": partition} | offsets)
    return rows
