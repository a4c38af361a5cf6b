"""DuckDB reference queries for the API response jobs."""

from rosterflow.plans.common_sql import (
    select_distinct_utc,
    json_string,
    validate_records_sql,
    member,
    millis_between,
    parse_strict_json,
)

_USERNAME = json_string('"login.username"')

_RESPONSES_CTE = f"""
WITH parsed AS (
    SELECT *, {parse_strict_json("body")} AS envelope
    FROM ({select_distinct_utc("api_responses", "scheduled_at", "fetched_at")})
), listed AS (
    SELECT *, coalesce({member("envelope", "results")}, '[]') AS results FROM parsed
), responses AS (
    SELECT *, CASE
        WHEN status_code IS NULL THEN 'no_answer'
        WHEN status_code >= 400 THEN 'http_error'
        WHEN envelope IS NULL THEN 'bad_json'
        WHEN json_type(envelope) <> 'OBJECT' THEN 'not_object'
        WHEN json_type(results) = 'NULL' THEN 'results_null'
        WHEN json_type(results) <> 'ARRAY' THEN 'results_not_list'
    END AS reason
    FROM listed
), usable AS (
    SELECT *, json_extract(results, '$[*]') AS records FROM responses WHERE reason IS NULL
), elements AS (
    SELECT run_id, try_number, response_id,
           unnest(range(len(records))) AS record_no, unnest(records) AS record
    FROM usable
), judged AS ({validate_records_sql("elements")})
"""

INVALID_RESPONSES = f"""{_RESPONSES_CTE}
SELECT response_id, run_id, status_code, reason, body FROM responses WHERE reason IS NOT NULL
"""

FIRST_RECORDS_PER_RUN = f"""{_RESPONSES_CTE}
SELECT run_id,
       CAST(row_number() OVER run AS INTEGER) AS place,
       response_id,
       CAST(record_no AS INTEGER) AS record_no,
       {_USERNAME} AS username
FROM judged
WINDOW run AS (PARTITION BY run_id ORDER BY try_number, response_id, record_no)
QUALIFY place <= 50
"""

RETRY_OUTCOMES = f"""{_RESPONSES_CTE},
ranked AS (
    SELECT response_id, len(records) AS records,
           row_number() OVER (PARTITION BY run_id ORDER BY try_number, response_id) AS place
    FROM usable
)
SELECT run_id,
       count(*) AS tries,
       min(try_number) FILTER (place = 1) AS good_try,
       min({millis_between("scheduled_at", "fetched_at")}) FILTER (place = 1) AS wait_ms,
       CASE WHEN count(place) > 0 THEN 'succeeded'
            WHEN max(try_number) >= 4 THEN 'exhausted'
            ELSE 'pending' END AS outcome,
       CAST(coalesce(sum(records) FILTER (place > 1), 0) AS BIGINT) AS surplus_records
FROM responses LEFT JOIN ranked USING (response_id)
GROUP BY run_id
"""

SCHEDULE_GAPS = f"""{_RESPONSES_CTE},
gaps AS (
    SELECT lag(due) OVER (ORDER BY due) + INTERVAL 1 MINUTE AS gap_start, due AS gap_end
    FROM (SELECT DISTINCT date_trunc('minute', scheduled_at) AS due FROM usable)
    QUALIFY gap_start < gap_end
)
SELECT gap_start, gap_end,
       date_diff('minute', gap_start, gap_end) AS missed_minutes,
       count(DISTINCT run_id) AS failed_runs
FROM gaps LEFT JOIN responses ON scheduled_at >= gap_start AND scheduled_at < gap_end
GROUP BY gap_start, gap_end
"""

RESPONSE_STATS = f"""{_RESPONSES_CTE}
SELECT response_id, run_id,
       count(record_no) - count(fault) AS success, count(fault) AS failed, count(record_no) AS total
FROM usable LEFT JOIN judged USING (response_id, run_id)
GROUP BY response_id, run_id
"""
