"""DuckDB SQL fragments shared by the ``*_sql`` modules. Output timestamps are timezone-naive UTC."""

from rosterflow.schemas import PROFILE_FIELDS

PROFILE_COLUMNS_SQL = ", ".join(PROFILE_FIELDS)
ID_IS_UUID = (
    "regexp_full_match(id, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')"
)


def select_distinct_utc(table: str, *columns: str) -> str:
    """Build a query that deduplicates ``table`` and converts ``columns`` to timezone-naive UTC."""
    utc_columns = ", ".join(
        f"make_timestamp(epoch_us({name})) AS {name}" for name in columns
    )
    return f"SELECT DISTINCT * REPLACE ({utc_columns}) FROM {table}"


def millis_between(start: str, end: str) -> str:
    """Return SQL for the milliseconds from ``start`` to ``end``, floored to an integer."""
    return f"CAST(floor((epoch_us({end}) - epoch_us({start})) / 1000) AS BIGINT)"


def parse_strict_json(text: str) -> str:
    """Return SQL that parses ``text`` as strict JSON, or yields null if it is invalid.

    DuckDB's own parser would accept trailing commas, NaN and infinity.
    """
    without_strings = rf"""regexp_replace({text}, '"([^"\\]|\\.)*"', '0', 'g')"""
    is_nonstandard = rf"regexp_matches({without_strings}, '(?i),\s*[\]}}]|nan|inf')"
    return f"CAST(CASE WHEN json_valid({text}) AND NOT {is_nonstandard} THEN {text} END AS JSON)"


def member(json_object: str, key: str) -> str:
    """Return SQL for the last value of ``key`` in a JSON object; DuckDB paths return the first."""
    key_index = f"list_position(list_reverse(json_keys({json_object})), '{key}')"
    return f"list_reverse(json_extract({json_object}, '$.*'))[{key_index}]"


def json_string(value: str) -> str:
    """Return SQL that extracts a JSON string's value, or yields null for any other JSON type."""
    return f"CASE WHEN json_type({value}) = 'VARCHAR' THEN json_extract_string({value}, '$') END"


# Fields extracted from a raw record, keyed by parent path.
_NESTED_FIELDS = {
    "record": "gender email phone name login dob registered picture location",
    "name": "first last",
    "login": "username",
    "dob": "date age",
    "registered": "date",
    "picture": "medium",
    "location": "street city country postcode",
    "location.street": "number name",
}


def validate_records_sql(source: str) -> str:
    """Build a query that adds a column per JSON path in ``record`` and a ``fault`` error column."""
    for parent, field_names in _NESTED_FIELDS.items():
        prefix, quoted_parent = (
            "" if parent == "record" else f"{parent}."
        ), f'"{parent}"'
        path_columns = ", ".join(
            f'{member(quoted_parent, name)} AS "{prefix}{name}"'
            for name in field_names.split()
        )
        source = f"(SELECT *, {path_columns} FROM {source})"
    return f"""
    SELECT *, CASE
        WHEN record IS NULL THEN 'bad_json'
        WHEN json_type(record) <> 'OBJECT' THEN 'not_object'
        WHEN json_type(location) <> 'OBJECT' THEN 'location'
        WHEN "name.first" IS NULL THEN 'name.first'
        WHEN "name.last" IS NULL THEN 'name.last'
        WHEN json_type("location.street") <> 'OBJECT' THEN 'location.street'
        WHEN "login.username" IS NULL THEN 'login.username'
        WHEN "dob.date" IS NULL THEN 'dob.date'
        WHEN "registered.date" IS NULL THEN 'registered.date'
        WHEN "picture.medium" IS NULL THEN 'picture.medium'
    END AS fault
    FROM {source}
    """


MESSAGES = select_distinct_utc("user_messages", "msg_ts")
USERS = select_distinct_utc("stored_users", "ingested_at")
