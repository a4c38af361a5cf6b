from collections import Counter
from datetime import timedelta
from itertools import pairwise
from operator import itemgetter

from rosterflow.schemas import POSITION_COLUMNS
from tests.expected.rules import (
    distinct,
    group_by,
    truncate_to_hour,
    message_order,
    to_millis,
    select_fields,
    topic_rows,
)


def _group_by_partition(data):
    ordered = sorted(distinct(data["user_messages"]), key=itemgetter("msg_offset"))
    return group_by(ordered, itemgetter("topic", "partition_id")).values()


def _value_sizes(rows):
    return [len(row["msg_value"] or b"") for row in rows]


def offset_gaps(data):
    for partition in _group_by_partition(data):
        for before, after in pairwise(partition):
            if missing := range(before["msg_offset"] + 1, after["msg_offset"]):
                yield select_fields(after, "topic", "partition_id") | {
                    "first_missing": missing[0],
                    "last_missing": missing[-1],
                    "missing_offsets": len(missing),
                    "ts_before": before["msg_ts"],
                    "ts_after": after["msg_ts"],
                }


def out_of_order_messages(data):
    for partition in _group_by_partition(data):
        max_ts = partition[0]["msg_ts"]
        for row in partition:
            max_ts = max(max_ts, row["msg_ts"])
            if row["msg_ts"] < max_ts:
                delay = {
                    "newest_before": max_ts,
                    "behind_ms": to_millis(max_ts - row["msg_ts"]),
                }
                yield select_fields(row, "topic", *POSITION_COLUMNS, "msg_ts") | delay


def redelivered_messages(data):
    for value, deliveries in group_by(distinct(topic_rows(data)), "msg_value").items():
        if value is not None and len(deliveries) > 1:
            first = min(deliveries, key=message_order)
            yield select_fields(first, *POSITION_COLUMNS) | {
                "first_ts": first["msg_ts"],
                "last_ts": max(row["msg_ts"] for row in deliveries),
                "copies": len(deliveries),
                "partition_count": len({row["partition_id"] for row in deliveries}),
                "surplus_bytes": len(value) * (len(deliveries) - 1),
            }


def topic_partition_load(data):
    rows = [
        row | {"hour_start": truncate_to_hour(row["msg_ts"])}
        for row in distinct(data["user_messages"])
    ]
    totals = Counter(map(itemgetter("topic", "hour_start"), rows))
    group_columns = ("topic", "partition_id", "hour_start")
    for (topic, _, hour), group in group_by(rows, itemgetter(*group_columns)).items():
        yield select_fields(group[0], *group_columns) | {
            "messages": len(group),
            "keyed_messages": sum(row["msg_key"] is not None for row in group),
            "value_bytes": sum(_value_sizes(group)),
            "max_value_bytes": max(_value_sizes(group)),
            "share_of_topic": len(group) / totals[topic, hour],
        }


def archive_expiring_messages(data):
    rows = [
        row | {"msg_date": row["msg_ts"].date()}
        for row in distinct(data["user_messages"])
    ]
    max_ts = max((row["msg_ts"] for row in rows), default=None)
    expiring = [row for row in rows if row["msg_ts"] < max_ts - timedelta(hours=168)]
    group_columns = ("topic", "msg_date", "partition_id")
    for group in group_by(expiring, itemgetter(*group_columns)).values():
        yield select_fields(group[0], *group_columns) | {
            "messages": len(group),
            "null_values": sum(row["msg_value"] is None for row in group),
            "min_offset": min(row["msg_offset"] for row in group),
            "max_offset": max(row["msg_offset"] for row in group),
            "value_bytes": sum(_value_sizes(group)),
        }
