"""DuckDB reference queries for the broker health jobs."""

from rosterflow.plans.common_sql import MESSAGES, millis_between

_VALUE_BYTES = "coalesce(octet_length(msg_value), 0)"

MISSING_OFFSETS = f"""
SELECT topic, partition_id,
       lag(msg_offset) OVER log + 1 AS first_missing,
       msg_offset - 1 AS last_missing,
       msg_offset - lag(msg_offset) OVER log - 1 AS missing_offsets,
       lag(msg_ts) OVER log AS ts_before,
       msg_ts AS ts_after
FROM ({MESSAGES})
WINDOW log AS (PARTITION BY topic, partition_id ORDER BY msg_offset)
QUALIFY missing_offsets > 0
"""

LATE_MESSAGES = f"""
WITH scanned AS (
    SELECT topic, partition_id, msg_offset, msg_ts,
           max(msg_ts) OVER (PARTITION BY topic, partition_id ORDER BY msg_offset) AS newest_before
    FROM ({MESSAGES})
)
SELECT *, {millis_between("msg_ts", "newest_before")} AS behind_ms FROM scanned WHERE msg_ts < newest_before
"""

DUPLICATE_PAYLOADS = f"""
SELECT first(partition_id ORDER BY msg_ts, partition_id, msg_offset) AS partition_id,
       first(msg_offset ORDER BY msg_ts, partition_id, msg_offset) AS msg_offset,
       min(msg_ts) AS first_ts,
       max(msg_ts) AS last_ts,
       count(*) AS copies,
       count(DISTINCT partition_id) AS partition_count,
       octet_length(msg_value) * (count(*) - 1) AS surplus_bytes
FROM ({MESSAGES})
WHERE topic = 'users_created' AND msg_value IS NOT NULL
GROUP BY msg_value
HAVING count(*) > 1
"""

HOURLY_LOAD = f"""
WITH hourly AS (
    SELECT topic, partition_id, date_trunc('hour', msg_ts) AS hour_start,
           count(*) AS messages,
           count(msg_key) AS keyed_messages,
           CAST(sum({_VALUE_BYTES}) AS BIGINT) AS value_bytes,
           max({_VALUE_BYTES}) AS max_value_bytes
    FROM ({MESSAGES})
    GROUP BY ALL
)
SELECT *, messages / sum(messages) OVER (PARTITION BY topic, hour_start) AS share_of_topic
FROM hourly
"""

ARCHIVE_MANIFEST = f"""
WITH captured AS ({MESSAGES})
SELECT topic, CAST(msg_ts AS DATE) AS msg_date, partition_id,
       count(*) AS messages,
       count(*) FILTER (msg_value IS NULL) AS null_values,
       min(msg_offset) AS min_offset,
       max(msg_offset) AS max_offset,
       CAST(sum({_VALUE_BYTES}) AS BIGINT) AS value_bytes
FROM captured
WHERE msg_ts < (SELECT max(msg_ts) - INTERVAL 168 HOUR FROM captured)
GROUP BY ALL
"""
