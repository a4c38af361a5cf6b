import hashlib
import uuid
from collections import Counter

from rosterflow.schemas import MESSAGE_FIELDS, POSITION_COLUMNS, PROFILE_FIELDS
from tests.expected.rules import (
    distinct,
    json_type,
    select_fields,
    get_rejection_reason,
    parse_strict_json,
    topic_rows,
    extract_user_fields,
    normalize_valid_ids,
)


def parse_messages(data):
    return [
        select_fields(row, *POSITION_COLUMNS, *MESSAGE_FIELDS)
        | {"kafka_ts": row["msg_ts"]}
        for row in topic_rows(data)
        if row["id"] is not None
    ]


def quarantine_messages(data):
    return [
        select_fields(row, *POSITION_COLUMNS, "msg_ts", "msg_value")
        | {"reason": get_rejection_reason(row)}
        for row in distinct(topic_rows(data))
        if get_rejection_reason(row)
    ]


def repair_dead_letters(data):
    candidates = []
    for row in distinct(topic_rows(data)):
        if row["members"] is None and row["msg_value"]:
            payload = parse_strict_json(
                row["msg_value"].decode("utf-8-sig", errors="replace")
            )
            if isinstance(payload, str):
                payload = parse_strict_json(payload)
            for n, item in enumerate(
                payload if isinstance(payload, list) else [payload]
            ):
                if isinstance(item, dict):
                    candidates.append(
                        select_fields(row, *POSITION_COLUMNS)
                        | {"item_no": n}
                        | extract_user_fields(item)
                    )
    return normalize_valid_ids(candidates)


def assign_stable_ids(data):
    for row in distinct(topic_rows(data)):
        if get_rejection_reason(row) == "missing_id" and any(
            row[name] is not None for name in PROFILE_FIELDS
        ):
            position_key = f"users_created|{row['partition_id']}|{row['msg_offset']}"
            user_id = str(uuid.UUID(hashlib.md5(position_key.encode()).hexdigest()))
            yield select_fields(row, *POSITION_COLUMNS, *PROFILE_FIELDS) | {
                "id": user_id
            }


def message_schema_drift(data):
    counts = Counter(
        (row["msg_ts"].date(), name, json_type(value))
        for row in distinct(topic_rows(data))
        for name, value in (row["members"] or {}).items()
    )
    for (day, name, value_type), message_count in counts.items():
        status = "ok" if value_type in ("string", "null") else "coerced"
        yield {
            "msg_date": day,
            "member_name": name,
            "json_type": value_type,
            "messages": message_count,
            "status": status if name in MESSAGE_FIELDS else "undeclared",
        }
