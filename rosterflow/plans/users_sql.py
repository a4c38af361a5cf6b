"""DuckDB reference queries for the expected results of the stored user table jobs."""

from string import ascii_lowercase, ascii_uppercase

from rosterflow.plans.common_sql import PROFILE_COLUMNS_SQL, USERS
from rosterflow.schemas import PROFILE_FIELDS

_ISO_TIMESTAMP_PATTERN = (
    r"(19|2\d)\d\d-\d\d-\d\d"
    r"(T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00)))?"
)


def _parse_timestamp(column: str) -> str:
    timestamp_tz = f"TRY_CAST(if(length({column}) = 10, {column} || 'T00:00:00Z', {column}) AS TIMESTAMPTZ)"
    is_well_formed = f"regexp_full_match({column}, '{_ISO_TIMESTAMP_PATTERN}')"
    return f"if({is_well_formed}, make_timestamp(epoch_us({timestamp_tz})), NULL)"


RESTORED_USERS = USERS

FIELD_PROFILES = f"""
WITH counts AS (
    SELECT field_name, value, count(*) AS n
    FROM (
        SELECT unnest({list(PROFILE_FIELDS)}) AS field_name, unnest([{PROFILE_COLUMNS_SQL}]) AS value
        FROM stored_users
    )
    GROUP BY field_name, value
    UNION ALL
    SELECT unnest({list(PROFILE_FIELDS)}), NULL, 0
)
SELECT field_name,
       CAST(sum(n) AS BIGINT) AS row_count,
       CAST(sum(if(value IS NULL, n, 0)) AS BIGINT) AS n_null,
       CAST(sum(if(trim(value, ' ') = '', n, 0)) AS BIGINT) AS n_blank,
       count(value) AS n_distinct,
       CAST(max(length(value)) AS INTEGER) AS max_length,
       any_value(value ORDER BY n DESC, value) AS top_value,
       max(if(value IS NULL, 0, n)) AS top_count
FROM counts
GROUP BY field_name
"""

TYPED_DATES = f"""
SELECT id, username, email,
       {_parse_timestamp("dob")} AS born_at,
       {_parse_timestamp("registered_date")} AS registered_at,
       CASE WHEN coalesce(dob, '') = '' OR coalesce(registered_date, '') = '' THEN 'missing'
            WHEN born_at IS NULL OR registered_at IS NULL THEN 'unreadable'
            WHEN registered_at < born_at THEN 'reversed'
            ELSE 'ok' END AS date_status
FROM stored_users
"""

DUPLICATE_ACCOUNTS = f"""
SELECT id,
       first_value(id) OVER (PARTITION BY {PROFILE_COLUMNS_SQL} ORDER BY ingested_at NULLS LAST, id) AS keep_id,
       count(*) OVER (PARTITION BY {PROFILE_COLUMNS_SQL}) AS group_size,
       id = keep_id AS is_kept
FROM stored_users
WHERE coalesce({PROFILE_COLUMNS_SQL}) IS NOT NULL
QUALIFY group_size > 1
"""

CONTACT_CLUSTERS = f"""
WITH RECURSIVE contacts AS (
    SELECT id, unnest(['email', 'phone']) AS kind,
           translate(trim(unnest([email, phone]), ' '), '{ascii_uppercase}', '{ascii_lowercase}')
               AS contact
    FROM stored_users
), spokes AS (
    SELECT id AS a, min(id) OVER (PARTITION BY kind, contact) AS b FROM contacts WHERE contact <> ''
), links AS (
    SELECT a, b FROM spokes UNION SELECT b, a FROM spokes
), reached(origin, id) AS (
    SELECT id, id FROM stored_users
    UNION
    SELECT origin, b FROM reached JOIN links ON a = id AND b > origin
)
SELECT id, min(origin) AS cluster_id, count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reached
GROUP BY id
"""
