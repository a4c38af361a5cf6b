"""DuckDB reference queries for the raw record dump jobs."""

from rosterflow.operators.records import READ_PATHS
from rosterflow.plans.common_sql import (
    json_string,
    validate_records_sql,
    parse_strict_json,
)


def _field_or_default(path: str, default: str = "") -> str:
    return f"""if("{path}" IS NULL, '{default}', json_extract_string("{path}", '$'))"""


def _format_location_field(path: str) -> str:
    return f"""
    CASE json_type("location.{path}")
        WHEN 'NULL' THEN 'None'
        WHEN 'BOOLEAN' THEN if(CAST("location.{path}" AS BOOLEAN), 'True', 'False')
        ELSE {_field_or_default(f"location.{path}")}
    END"""


def _label_or_unknown(path: str) -> str:
    text = json_string(f'"{path}"')
    return f"coalesce(nullif({text}, ''), 'unknown')"


_PATH_COLUMNS = ", ".join(f'"{path}"' for path in READ_PATHS)

_RECORDS_CTE = f"""
WITH lines AS (SELECT *, {parse_strict_json("body")} AS record FROM raw_users),
judged AS ({validate_records_sql("lines")})
"""

FLAT_USERS = f"""{_RECORDS_CTE}
SELECT record_id,
       {_field_or_default("name.first")} AS first_name,
       {_field_or_default("name.last")} AS last_name,
       {_field_or_default("gender", "unknown")} AS gender,
       trim({_format_location_field("street.number")} || ' ' || {_format_location_field("street.name")} || ', '
            || {_format_location_field("city")} || ', ' || {_format_location_field("country")}, ', ') AS address,
       {_format_location_field("postcode")} AS post_code,
       {_field_or_default("email")} AS email,
       {_field_or_default("login.username")} AS username,
       {_field_or_default("dob.date")} AS dob,
       {_field_or_default("registered.date")} AS registered_date,
       {_field_or_default("phone")} AS phone,
       {_field_or_default("picture.medium")} AS picture
FROM judged
WHERE fault IS NULL
"""

REJECTED_RECORDS = f"""{_RECORDS_CTE}
SELECT record_id, source_file, fault AS reason, body FROM judged WHERE fault IS NOT NULL
"""

PATH_PRESENCE = f"""{_RECORDS_CTE},
found AS (
    SELECT source_file, unnest({list(READ_PATHS)}) AS path,
           CAST(unnest([{_PATH_COLUMNS}]) AS VARCHAR) AS value
    FROM judged
    WHERE json_type(record) = 'OBJECT'
)
SELECT source_file, path,
       count(*) FILTER (value IS NULL) AS n_missing,
       count(*) FILTER (value = 'null') AS n_null,
       count(*) FILTER (value = '""') AS n_empty,
       count(*) FILTER (value NOT IN ('null', '""')) AS n_filled
FROM found
GROUP BY source_file, path
"""

DEMOGRAPHICS = f"""{_RECORDS_CTE},
people AS (
    SELECT {_label_or_unknown("location.country")} AS country,
           {_label_or_unknown("gender")} AS gender,
           CASE WHEN json_type("dob.age") IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                THEN TRY_CAST("dob.age" AS DOUBLE) END AS age
    FROM judged
    WHERE fault IS NULL
)
SELECT country, gender,
       CAST(if(age BETWEEN 0 AND 149, floor(age / 10) * 10, -1) AS INTEGER) AS age_band,
       count(*) AS records,
       count(*) / sum(count(*)) OVER (PARTITION BY country) AS share_of_country
FROM people
GROUP BY country, gender, age_band
"""
