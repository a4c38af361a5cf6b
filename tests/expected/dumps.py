from collections import Counter, defaultdict

from tests.expected.rules import (
    MISSING,
    get_path,
    fault,
    group_by,
    json_type,
    select_fields,
    profile,
    parse_strict_json,
    get_string_at_path,
)

PATHS = """
    gender email phone name.first name.last login.username dob.date registered.date picture.medium
    location location.street location.street.number location.street.name location.city
    location.country location.postcode
""".split()


def _parse_lines(data):
    return [
        row | {"record": parse_strict_json(row["body"])} for row in data["raw_users"]
    ]


def _object_lines(data):
    return [row for row in _parse_lines(data) if isinstance(row["record"], dict)]


def valid_lines(data):
    return [row for row in _parse_lines(data) if not fault(row["record"])]


def flatten_users(data):
    return [
        select_fields(row, "record_id") | profile(row["record"])
        for row in valid_lines(data)
    ]


def quarantine_raw_users(data):
    return [
        select_fields(row, "record_id", "source_file", "body")
        | {"reason": fault(row["record"])}
        for row in _parse_lines(data)
        if fault(row["record"])
    ]


def raw_path_presence(data):
    for source_file, rows in group_by(_object_lines(data), "source_file").items():
        for path in PATHS:
            values = [get_path(row["record"], path) for row in rows]
            counts = {
                "n_missing": values.count(MISSING),
                "n_null": values.count(None),
                "n_empty": values.count(""),
            }
            filled_count = len(values) - sum(counts.values())
            yield {
                "source_file": source_file,
                "path": path,
                "n_filled": filled_count,
            } | counts


def _walk_json_paths(path, value):
    children = []
    if isinstance(value, dict):
        children = [(f"{path}.{name}", child) for name, child in value.items()]
    elif isinstance(value, list):
        children = [(f"{path}[]", child) for child in value]
    for child_path, child in children:
        yield child_path, json_type(child)
        yield from _walk_json_paths(child_path, child)


def discover_raw_schema(data):
    ids_by_path_and_type = defaultdict(list)
    for row in _object_lines(data):
        for key in _walk_json_paths("$", row["record"]):
            ids_by_path_and_type[key].append(row["record_id"])
    for (path, value_type), ids in ids_by_path_and_type.items():
        counts = {
            "records": len(set(ids)),
            "occurrences": len(ids),
            "first_record_id": min(ids),
        }
        yield {"path": path, "json_type": value_type} | counts


def user_demographics(data):
    group_counts = Counter()
    country_counts = Counter()
    for row in valid_lines(data):
        age = get_path(row["record"], "dob.age")
        age_band = (
            int(age // 10 * 10) if type(age) in (int, float) and 0 <= age <= 149 else -1
        )
        country = get_string_at_path(row["record"], "location.country") or "unknown"
        group_counts[
            country, get_string_at_path(row["record"], "gender") or "unknown", age_band
        ] += 1
        country_counts[country] += 1
    for (country, gender, age_band), record_count in group_counts.items():
        counts = {
            "records": record_count,
            "share_of_country": record_count / country_counts[country],
        }
        yield {"country": country, "gender": gender, "age_band": age_band} | counts
