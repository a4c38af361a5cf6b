"""DuckDB reference queries for the expected results of the write journal jobs."""

from rosterflow.plans.common_sql import (
    ID_IS_UUID,
    PROFILE_COLUMNS_SQL,
    USERS,
    select_distinct_utc,
)
from rosterflow.schemas import PROFILE_FIELDS

_WRITES_CTE = f"""
WITH writes AS (
    SELECT * REPLACE (lower(id) AS id), [{PROFILE_COLUMNS_SQL}] AS profile
    FROM ({select_distinct_utc("user_writes", "kafka_ts", "ingested_at")})
    WHERE {ID_IS_UUID}
)"""
_HISTORY_WINDOW = "(PARTITION BY id ORDER BY ingested_at, kafka_ts, write_id)"
_IS_LATEST = f"lead(write_id) OVER {_HISTORY_WINDOW} IS NULL"

CONFORMED_WRITES = (
    f"{_WRITES_CTE} SELECT write_id, id, {PROFILE_COLUMNS_SQL}, ingested_at FROM writes"
)

NEWER_WRITES_MERGED = f"""{_WRITES_CTE},
stored AS ({USERS}),
candidates AS (SELECT id, {PROFILE_COLUMNS_SQL}, ingested_at FROM writes QUALIFY {_IS_LATEST}),
actions AS (
    SELECT coalesce(stored.id, candidates.id) AS id,
           CASE WHEN stored.id IS NULL THEN 'inserted'
                WHEN candidates.id IS NULL THEN 'kept'
                WHEN stored.ingested_at > candidates.ingested_at THEN 'stale'
                ELSE 'replaced' END AS merge_action
    FROM stored FULL JOIN candidates ON stored.id = candidates.id
)
SELECT * FROM stored JOIN actions USING (id) WHERE merge_action IN ('kept', 'stale')
UNION ALL
SELECT * FROM candidates JOIN actions USING (id) WHERE merge_action IN ('inserted', 'replaced')
"""

TABLE_FROM_VALID_BATCHES = f"""{_WRITES_CTE}
SELECT id, {PROFILE_COLUMNS_SQL}, ingested_at
FROM writes
WHERE batch_no NOT IN (SELECT batch_no FROM user_writes WHERE NOT {ID_IS_UUID})
QUALIFY {_IS_LATEST}
"""

SNAPSHOT = f"""{_WRITES_CTE}
SELECT id, {PROFILE_COLUMNS_SQL}, ingested_at, kafka_ts, write_id,
       count(*) OVER (PARTITION BY id) AS writes,
       min(ingested_at) OVER (PARTITION BY id) AS first_ingested_at
FROM writes
QUALIFY {_IS_LATEST}
"""

SNAPSHOT_AS_OF = f"""{_WRITES_CTE},
marked AS (
    SELECT *, ingested_at > TIMESTAMP '2025-02-20 00:00:00' AS later FROM writes
), counted AS (
    SELECT *, count(*) FILTER (later) OVER (PARTITION BY id) AS later_writes FROM marked
)
SELECT id, {PROFILE_COLUMNS_SQL}, ingested_at, later_writes FROM counted WHERE NOT later QUALIFY {_IS_LATEST}
"""

FIELD_CHANGES = f"""{_WRITES_CTE},
compared AS (SELECT *, lag(profile) OVER {_HISTORY_WINDOW} AS earlier FROM writes),
fields AS (
    SELECT write_id, unnest({list(PROFILE_FIELDS)}) AS field_name, id, ingested_at,
           unnest(earlier) AS old_value, unnest(profile) AS new_value
    FROM compared
    WHERE earlier IS NOT NULL
)
SELECT * FROM fields WHERE old_value IS DISTINCT FROM new_value
"""

VERSION_HISTORY = f"""{_WRITES_CTE},
openers AS (SELECT * FROM writes QUALIFY profile IS DISTINCT FROM lag(profile) OVER {_HISTORY_WINDOW})
SELECT id, row_number() OVER {_HISTORY_WINDOW} AS version_no, {PROFILE_COLUMNS_SQL},
       ingested_at AS valid_from,
       lead(ingested_at) OVER {_HISTORY_WINDOW} AS valid_to,
       {_IS_LATEST} AS is_current
FROM openers
"""
