"""DuckDB reference queries for the consumer audits that do not parse message payloads."""

from rosterflow.plans.common_sql import MESSAGES, select_distinct_utc

_INPUTS_CTE = f"""
WITH messages AS ({MESSAGES} WHERE topic = 'users_created'),
batches AS ({select_distinct_utc("sink_batches", "started_at")}),
finished AS (SELECT * FROM batch_offsets JOIN batches USING (batch_id) WHERE outcome IS NOT NULL)
"""

PARTITION_LAG = f"""{_INPUTS_CTE},
marked AS (
    SELECT *, coalesce(msg_offset >= consumer_offset, true) AS unread
    FROM messages
    LEFT JOIN (
        SELECT partition_id, max(end_offset) AS consumer_offset FROM finished GROUP BY partition_id
    ) USING (partition_id)
)
SELECT partition_id,
       max(msg_offset) + 1 AS head_offset,
       consumer_offset,
       greatest(max(msg_offset) + 1 - coalesce(consumer_offset, min(msg_offset)), 0) AS offset_lag,
       count(*) FILTER (unread) AS unread_messages,
       min(msg_ts) FILTER (unread) AS oldest_unread_ts
FROM marked
GROUP BY partition_id, consumer_offset
"""

BACKLOG_PER_BATCH = f"""{_INPUTS_CTE},
stays AS (
    SELECT msg_ts, coalesce(min(started_at), 'infinity') AS read_at
    FROM messages
    LEFT JOIN finished ON messages.partition_id = finished.partition_id
        AND start_offset <= msg_offset AND msg_offset < end_offset
    GROUP BY messages.partition_id, msg_offset, msg_ts
)
SELECT batch_id, started_at, count(msg_ts) AS waiting
FROM batches LEFT JOIN stays ON msg_ts <= started_at AND read_at >= started_at
GROUP BY batch_id, started_at
"""
