import json
import re
from collections import Counter
from datetime import UTC, datetime, timedelta
from itertools import pairwise
from operator import itemgetter

from rosterflow.schemas import MESSAGE_FIELDS, PROFILE_FIELDS
from tests.expected.rules import contact, group_by, select_fields


def provision_user_table(data):
    return data["stored_users"]


def serialize_user_messages(data):
    for row in data["stored_users"]:
        yield {
            "id": row["id"],
            "json_text": json.dumps(select_fields(row, *MESSAGE_FIELDS)),
        }


def profile_user_table(data):
    for name in PROFILE_FIELDS:
        values = [row[name] for row in data["stored_users"] if row[name] is not None]
        counts = Counter(values)
        top_value = min(counts, key=lambda value: (-counts[value], value), default=None)
        yield {
            "field_name": name,
            "row_count": len(data["stored_users"]),
            "n_null": len(data["stored_users"]) - len(values),
            "n_blank": sum(not value.strip(" ") for value in values),
            "n_distinct": len(counts),
            "max_length": max(map(len, values), default=None),
            "top_value": top_value,
            "top_count": counts[top_value],
        }


def _parse_timestamp(text):
    pattern = r"\d{4}-\d\d-\d\d(T(?!24)\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d))?"
    if not (match := re.fullmatch(pattern, text or "", re.ASCII)):
        return None
    try:
        timestamp = datetime.fromisoformat(text if match[1] else f"{text}T00:00Z")
    except ValueError:
        return None
    in_range = 1900 <= timestamp.year <= 2999 and abs(
        timestamp.utcoffset()
    ) <= timedelta(hours=18)
    return timestamp if in_range else None


def export_typed_users(data):
    for row in data["stored_users"]:
        born_at = _parse_timestamp(row["dob"])
        registered_at = _parse_timestamp(row["registered_date"])
        if not (row["dob"] and row["registered_date"]):
            status = "missing"
        elif not (born_at and registered_at):
            status = "unreadable"
        else:
            status = "reversed" if registered_at < born_at else "ok"
        dates = {
            "born_at": born_at,
            "registered_at": registered_at,
            "date_status": status,
        }
        yield select_fields(row, "id", "username", "email") | dates


def duplicate_accounts(data):
    max_ts = datetime.max.replace(tzinfo=UTC)
    for values, rows in group_by(
        data["stored_users"], itemgetter(*PROFILE_FIELDS)
    ).items():
        if len(rows) > 1 and set(values) != {None}:
            _, keep_id = min((row["ingested_at"] or max_ts, row["id"]) for row in rows)
            for row in rows:
                dedup_fields = {
                    "keep_id": keep_id,
                    "group_size": len(rows),
                    "is_kept": row["id"] == keep_id,
                }
                yield select_fields(row, "id") | dedup_fields


def components(nodes, edges) -> dict:
    """Map each node to the set of nodes in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        smaller, larger = sorted((component_by_node[a], component_by_node[b]), key=len)
        if smaller is not larger:
            larger |= smaller
            component_by_node.update(dict.fromkeys(smaller, larger))
    return component_by_node


def link_identities(data):
    edges = [
        (a["id"], b["id"])
        for field in ("email", "phone")
        for value, rows in group_by(
            data["stored_users"], lambda row: contact(row[field])
        ).items()
        if value
        for a, b in pairwise(rows)
    ]
    for user_id, cluster in components(
        [row["id"] for row in data["stored_users"]], edges
    ).items():
        yield {"id": user_id, "cluster_id": min(cluster), "cluster_size": len(cluster)}
