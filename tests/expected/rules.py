"""Shared record and message parsing and validation rules used to compute expected results."""

import json
import re
from collections import defaultdict
from datetime import datetime, timedelta
from functools import cache
from operator import itemgetter

from rosterflow.schemas import MESSAGE_FIELDS, PROFILE_FIELDS

MISSING = object()

message_order = itemgetter("msg_ts", "partition_id", "msg_offset")
write_order = itemgetter("ingested_at", "kafka_ts", "write_id")


def select_fields(row: dict, *names: str) -> dict:
    return {name: row[name] for name in names}


def group_by(rows, key) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row) if callable(key) else row[key]].append(row)
    return dict(groups)


def once(rows, *key_columns: str) -> list[dict]:
    return [group[0] for group in group_by(rows, itemgetter(*key_columns)).values()]


def to_millis(duration: timedelta) -> int:
    return duration // timedelta(milliseconds=1)


def truncate_to_hour(timestamp: datetime) -> datetime:
    return timestamp.replace(minute=0, second=0, microsecond=0)


def is_uuid(text: str | None) -> bool:
    return bool(
        re.fullmatch(r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}", text or "")
    )


def contact(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), (text or "").strip(" "))


def parse_strict_json(text: str | None):
    """Parse ``text``, returning ``MISSING`` if it is not standard JSON."""
    try:
        return json.loads(text or "", parse_constant=int)
    except ValueError:
        return MISSING


def json_type(value) -> str:
    type_names = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        type(None): "null",
    }
    return type_names.get(type(value), "number")


def get_path(value, path: str):
    for name in path.split("."):
        if not isinstance(value, dict) or name not in value:
            return MISSING
        value = value[name]
    return value


def get_string_at_path(record, path: str) -> str | None:
    value = get_path(record, path)
    return value if isinstance(value, str) else None


def to_text(value) -> str | None:
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def fault(record) -> str | None:
    if not isinstance(record, dict):
        return "bad_json" if record is MISSING else "not_object"
    paths = "location name.first name.last location.street login.username dob.date"
    for path in [*paths.split(), "registered.date", "picture.medium"]:
        value = get_path(record, path)
        if path.startswith("location"):
            if value is not MISSING and not isinstance(value, dict):
                return path
        elif value is MISSING:
            return path
    return None


def profile(record: dict) -> dict:
    def get_field(path, default=None):
        value = get_path(record, path)
        return default if value is MISSING else to_text(value)

    def format_location_field(path):
        value = get_path(record, f"location.{path}")
        return "" if value is MISSING else str(value)

    street = " ".join(map(format_location_field, ["street.number", "street.name"]))
    address_parts = [
        street,
        format_location_field("city"),
        format_location_field("country"),
    ]
    values = [
        get_field("name.first"),
        get_field("name.last"),
        get_field("gender", "unknown"),
        re.sub(r"\A[, ]+|[, ]+\Z", "", ", ".join(address_parts)),
        format_location_field("postcode"),
        get_field("email", ""),
        get_field("login.username"),
        get_field("dob.date"),
        get_field("registered.date"),
        get_field("phone", ""),
        get_field("picture.medium"),
    ]
    return dict(zip(PROFILE_FIELDS, values, strict=True))


def members(value: bytes | None) -> dict | None:
    """Parse a message's leading JSON object, or return ``None``. Allows single quotes and NaN."""

    def to_double_quoted(match):
        if match[1] is None:
            return match[0]
        return (
            '"'
            + match[1].replace("\\'", "'").replace('\\"', '"').replace('"', '\\"')
            + '"'
        )

    text = (value or b"").decode(errors="replace").lstrip(" \t\r\n")
    text = re.sub(r""""(?:[^"\\]|\\.)*"|'((?:[^'\\]|\\.)*)\'""", to_double_quoted, text)
    try:
        parsed, _ = json.JSONDecoder().raw_decode(text)
    except ValueError:
        return None
    return parsed if isinstance(parsed, dict) else None


def extract_user_fields(payload: dict | None) -> dict:
    return {name: to_text((payload or {}).get(name)) for name in MESSAGE_FIELDS}


def get_rejection_reason(row: dict) -> str | None:
    if row["msg_value"] is None:
        return "null_value"
    if not row["msg_value"].strip(b" \t\r\n"):
        return "blank"
    if row["members"] is None:
        return "malformed"
    if row["id"] is None:
        return "missing_id"
    return None if is_uuid(row["id"]) else "bad_id"


@cache
def topic_rows(data) -> list[dict]:
    """Return user topic rows with the parsed payload (``members``), user fields and ``bytes``."""
    rows = []
    for row in data["user_messages"]:
        if row["topic"] == "users_created":
            payload = members(row["msg_value"])
            derived_fields = {"members": payload, "bytes": len(row["msg_value"] or b"")}
            rows.append(row | extract_user_fields(payload) | derived_fields)
    return rows


def distinct(messages: list[dict]) -> list[dict]:
    return once(messages, "topic", "partition_id", "msg_offset")


def normalize_valid_ids(rows: list[dict]) -> list[dict]:
    return [row | {"id": row["id"].lower()} for row in rows if is_uuid(row["id"])]


def accepted(data) -> list[dict]:
    return normalize_valid_ids(topic_rows(data))


def newest(rows: list[dict], sort_key=message_order) -> dict[str, dict]:
    return {
        user_id: max(group, key=sort_key)
        for user_id, group in group_by(rows, "id").items()
    }
