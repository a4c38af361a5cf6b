from rosterflow.schemas import MESSAGE_FIELDS, PROFILE_FIELDS
from tests.expected.rules import (
    accepted,
    message_order,
    newest,
    select_fields,
    topic_rows,
    normalize_valid_ids,
    write_order,
)


def _stored_users_by_id(data):
    return {
        row["id"]: select_fields(row, *MESSAGE_FIELDS) for row in data["stored_users"]
    }


def merge_messages_into_table(data):
    table = {
        user_id: row | {"merge_action": "kept"}
        for user_id, row in _stored_users_by_id(data).items()
    }
    for user_id, row in newest(accepted(data)).items():
        action = "replaced" if user_id in table else "inserted"
        table[user_id] = select_fields(row, *MESSAGE_FIELDS) | {"merge_action": action}
    return table.values()


def get_tombstones(data):
    return normalize_valid_ids(
        [
            row | {"id": row["msg_key"].decode(errors="replace")}
            for row in topic_rows(data)
            if row["msg_value"] is None and row["msg_key"]
        ]
    )


def merge_with_deletes(data):
    table = _stored_users_by_id(data)
    for row in sorted(accepted(data) + get_tombstones(data), key=message_order):
        table[row["id"]] = (
            None if row["msg_value"] is None else select_fields(row, *MESSAGE_FIELDS)
        )
    return filter(None, table.values())


def merge_partial_updates(data):
    table = _stored_users_by_id(data)
    for row in sorted(accepted(data), key=message_order):
        present_fields = [name for name in MESSAGE_FIELDS if name in row["members"]]
        table.setdefault(row["id"], dict.fromkeys(MESSAGE_FIELDS)).update(
            select_fields(row, *present_fields)
        )
    return table.values()


def reconcile_topic_with_table(data):
    stored = _stored_users_by_id(data)
    published = newest(accepted(data))
    for user_id in stored.keys() | published.keys():
        if user_id in stored and user_id in published:
            differing_fields = ",".join(
                n for n in PROFILE_FIELDS if stored[user_id][n] != published[user_id][n]
            )
            status = "different" if differing_fields else "same"
        else:
            differing_fields = ""
            status = "only_stored" if user_id in stored else "only_topic"
        yield {
            "id": user_id,
            "status": status,
            "differing_fields": differing_fields or None,
        }


def rebuild_user_table(data):
    """Rebuild the table by replaying journal rows as messages, followed by the topic's messages."""
    journal = sorted(normalize_valid_ids(data["user_writes"]), key=write_order)
    journal_messages = [
        row | {"msg_ts": row["kafka_ts"], "partition_id": -1, "msg_offset": offset}
        for offset, row in enumerate(journal)
    ]
    table = _stored_users_by_id(data) | newest(journal_messages + accepted(data))
    return [select_fields(row, *MESSAGE_FIELDS) for row in table.values()]
