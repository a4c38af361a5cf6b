from collections import Counter, defaultdict
from datetime import timedelta

from rosterflow.schemas import MESSAGE_FIELDS
from tests.expected.rules import (
    accepted,
    contact,
    distinct,
    group_by,
    truncate_to_hour,
    newest,
    once,
    select_fields,
    get_rejection_reason,
    topic_rows,
)

TEN_MINUTES = timedelta(minutes=10)


def stream_users_to_table(data):
    return [
        select_fields(row, *MESSAGE_FIELDS) for row in newest(accepted(data)).values()
    ]


def stream_replay_failed_batch(data):
    write_counts = Counter(row["id"] for row in accepted(data))
    return [
        row | {"writes": write_counts[row["id"]]} for row in stream_users_to_table(data)
    ]


def stream_dead_letter_split(data):
    groups = group_by(
        topic_rows(data), lambda row: (row["msg_ts"].date(), get_rejection_reason(row))
    )
    for (day, reason), rows in groups.items():
        counts = {
            "row_count": len(rows),
            "value_bytes": sum(row["bytes"] for row in rows),
        }
        yield {"msg_date": day, "verdict": reason or "accepted"} | counts


def stream_drop_redeliveries(data):
    for row in once(accepted(data), "msg_ts", *MESSAGE_FIELDS):
        yield select_fields(row, *MESSAGE_FIELDS) | {"kafka_ts": row["msg_ts"]}


def stream_email_index(data):
    latest_rows = newest(accepted(data)).values()
    for email_key, rows in group_by(
        latest_rows, lambda row: contact(row["email"])
    ).items():
        if email_key:
            min_id = min(row["id"] for row in rows)
            yield {"email_key": email_key, "accounts": len(rows), "least_id": min_id}


def stream_reject_rate_alerts(data):
    windows = defaultdict(list)
    for row in topic_rows(data):
        latest_start = (
            truncate_to_hour(row["msg_ts"]) + row["msg_ts"].minute // 10 * TEN_MINUTES
        )
        for slide in range(6):
            windows[latest_start - slide * TEN_MINUTES].append(row["id"] is None)
    for start, drop_flags in windows.items():
        yield {
            "window_start": start,
            "window_end": start + timedelta(hours=1),
            "row_count": len(drop_flags),
            "dropped": sum(drop_flags),
            "drop_rate": sum(drop_flags) / len(drop_flags),
            "alert": len(drop_flags) >= 20 and 5 * sum(drop_flags) > len(drop_flags),
        }


def stream_update_bursts(data):
    for user_id, rows in group_by(distinct(accepted(data)), "id").items():
        sessions = []
        for msg_ts in sorted(row["msg_ts"] for row in rows):
            if not sessions or msg_ts - sessions[-1][-1] > TEN_MINUTES:
                sessions.append([])
            sessions[-1].append(msg_ts)
        for timestamps in sessions:
            if len(timestamps) > 1:
                bounds = {"first_ts": timestamps[0], "last_ts": timestamps[-1]}
                yield {"id": user_id, **bounds, "messages": len(timestamps)}


def stream_new_and_known_users(data):
    stored_ids = {row["id"] for row in data["stored_users"]}
    hourly_counts = defaultdict(Counter)
    for user_id, rows in group_by(accepted(data), "id").items():
        for n, hour in enumerate(
            sorted({truncate_to_hour(row["msg_ts"]) for row in rows})
        ):
            hourly_counts[hour][
                (
                    "stored_ids"
                    if user_id in stored_ids
                    else "returning_ids" if n else "new_ids"
                )
            ] += 1
    for hour, counts in hourly_counts.items():
        yield {"hour_start": hour} | select_fields(
            counts, "new_ids", "returning_ids", "stored_ids"
        )
