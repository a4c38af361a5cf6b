from collections import Counter
from functools import cache

from rosterflow.schemas import MESSAGE_FIELDS, POSITION_COLUMNS
from tests.expected.rules import (
    accepted,
    distinct,
    group_by,
    message_order,
    newest,
    select_fields,
    topic_rows,
    normalize_valid_ids,
)


def _ranges(data):
    batches = {row["batch_id"]: row for row in data["sink_batches"]}
    matched_offsets = [
        row for row in data["batch_offsets"] if row["batch_id"] in batches
    ]
    return group_by(
        [row | batches[row["batch_id"]] for row in matched_offsets], "partition_id"
    )


@cache
def _messages_with_batches(data):
    ranges = _ranges(data)

    def find_batches(row):
        candidates = ranges.get(row["partition_id"], [])
        offset = row["msg_offset"]
        return [
            batch
            for batch in candidates
            if batch["start_offset"] <= offset < batch["end_offset"]
        ]

    return [row | {"holders": find_batches(row)} for row in distinct(topic_rows(data))]


def _consumer_offsets(data):
    return {
        partition: max(
            (r["end_offset"] for r in rows if r["outcome"] is not None), default=None
        )
        for partition, rows in _ranges(data).items()
    }


def _filter_unread(rows, positions):
    def is_unread(row):
        position = positions.get(row["partition_id"])
        return position is None or row["msg_offset"] >= position

    return list(filter(is_unread, rows))


def batch_row_counts(data):
    counts = Counter(
        (batch["batch_id"], row["id"] is not None)
        for row in _messages_with_batches(data)
        for batch in row["holders"]
    )
    for batch in data["sink_batches"]:
        kept_count = counts[batch["batch_id"], True]
        dropped_count = counts[batch["batch_id"], False]
        yield select_fields(batch, "batch_id", "outcome") | {
            "read_rows": kept_count + dropped_count,
            "kept_rows": kept_count,
            "dropped_rows": dropped_count,
            "is_empty": kept_count == 0,
        }


def consumer_lag(data):
    positions = _consumer_offsets(data)
    for partition, rows in group_by(distinct(topic_rows(data)), "partition_id").items():
        offsets, unread = [row["msg_offset"] for row in rows], _filter_unread(
            rows, positions
        )
        head_offset = max(offsets) + 1
        position = positions.get(partition)
        yield {
            "partition_id": partition,
            "head_offset": head_offset,
            "consumer_offset": position,
            "offset_lag": max(
                0, head_offset - (min(offsets) if position is None else position)
            ),
            "unread_messages": len(unread),
            "oldest_unread_ts": min((row["msg_ts"] for row in unread), default=None),
        }


def backlog_over_time(data):
    wait_intervals = []
    for row in _messages_with_batches(data):
        read_times = [
            batch["started_at"]
            for batch in row["holders"]
            if batch["outcome"] is not None
        ]
        wait_intervals.append((row["msg_ts"], min(read_times, default=None)))
    for batch in data["sink_batches"]:
        now = batch["started_at"]
        backlog = sum(
            sent_at <= now and (read_at is None or read_at >= now)
            for sent_at, read_at in wait_intervals
        )
        yield select_fields(batch, "batch_id", "started_at") | {"waiting": backlog}


def recover_lost_rows(data):
    def has_batch_outcome(row, outcome):
        return any(batch["outcome"] == outcome for batch in row["holders"])

    for rows in group_by(
        normalize_valid_ids(_messages_with_batches(data)), "id"
    ).values():
        committed = [row for row in rows if has_batch_outcome(row, "committed")]
        lost = [
            row
            for row in rows
            if has_batch_outcome(row, "failed")
            and not has_batch_outcome(row, "committed")
        ]
        if lost:
            latest_lost = max(lost, key=message_order)
            yield select_fields(latest_lost, *POSITION_COLUMNS, *MESSAGE_FIELDS) | {
                "lost_messages": len(lost),
                "superseded": any(
                    message_order(row) > message_order(latest_lost) for row in committed
                ),
            }


def resume_from_offsets(data):
    unread = _filter_unread(accepted(data), _consumer_offsets(data))
    return [
        select_fields(row, *MESSAGE_FIELDS, *POSITION_COLUMNS)
        for row in newest(unread).values()
    ]
