"""Validate and flatten the nested user records returned by the API.

These operators work on a VARIANT column named ``record``.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    concat,
    lit,
    transform,
    when,
    zip_with,
)

from rosterflow.functions.variants import is_object, member, variant_to_text
from rosterflow.operators.documents import with_column_evaluated_once, with_parsed_json

# Paths to validate, in order of error precedence. Those in OPTIONAL_OBJECTS must be objects when
# present; all others are required but may be null.
VALIDATED_PATHS = (
    "location",
    "name.first",
    "name.last",
    "location.street",
    "login.username",
    "dob.date",
    "registered.date",
    "picture.medium",
)
OPTIONAL_OBJECTS = ("location", "location.street")
RECORD_ERROR_REASONS = ("bad_json", "not_object", *VALIDATED_PATHS)

# Source paths of the directly copied profile fields, and the defaults used for missing paths.
FIELD_SOURCE_PATHS = {
    "first_name": "name.first",
    "last_name": "name.last",
    "gender": "gender",
    "email": "email",
    "username": "login.username",
    "dob": "dob.date",
    "registered_date": "registered.date",
    "phone": "phone",
    "picture": "picture.medium",
}
MISSING_FIELD_DEFAULTS = {"gender": "unknown", "email": "", "phone": ""}

# Address component paths, each mapped to its trailing separator.
ADDRESS_PARTS = {
    "location.street.number": " ",
    "location.street.name": ", ",
    "location.city": ", ",
    "location.country": "",
}
POST_CODE_PATH = "location.postcode"

READ_PATHS = (
    *FIELD_SOURCE_PATHS.values(),
    *OPTIONAL_OBJECTS,
    *ADDRESS_PARTS,
    POST_CODE_PATH,
)


def parse_dump_lines(lines: DataFrame) -> DataFrame:
    """Parse and validate each ``body`` as one JSON record, adding ``record`` and ``fault``."""
    return with_validation_error(with_parsed_json(lines, "record", col("body")))


def with_validation_error(records: DataFrame) -> DataFrame:
    """Add ``fault``: the first matching entry of ``RECORD_ERROR_REASONS``, or null if valid."""
    record = col("record")
    error = when(record.isNull(), "bad_json").when(~is_object(record), "not_object")
    for path in VALIDATED_PATHS:
        is_missing = member(record, path).isNull()
        is_invalid = (
            ~is_object(record, path) & ~is_missing
            if path in OPTIONAL_OBJECTS
            else is_missing
        )
        error = error.when(is_invalid, path)
    return with_column_evaluated_once(records, "fault", error)


def filter_valid_records(records: DataFrame) -> DataFrame:
    """Return the records that passed validation."""
    return records.filter(col("fault").isNull()).drop("fault")


def rejected_records(records: DataFrame) -> DataFrame:
    """Return the records that failed validation, with ``fault`` renamed to ``reason``."""
    return records.filter(col("fault").isNotNull()).withColumnRenamed("fault", "reason")


def flatten_records(records: DataFrame, null_text: str = "None") -> DataFrame:
    """Keep the valid records and add the 11 profile fields.

    Directly copied fields preserve nulls. Address and post code are never null: a missing
    component becomes an empty string and a null component becomes ``null_text``.
    """

    def format_location_part(value: Column) -> Column:
        fallback = when(value.isNull(), "").otherwise(null_text)
        return coalesce(variant_to_text(value, capital_booleans=True), fallback)

    copied_values = zip_with(
        _extract_fields(FIELD_SOURCE_PATHS.values()),
        lit([MISSING_FIELD_DEFAULTS.get(name) for name in FIELD_SOURCE_PATHS]),
        lambda value, default: when(value.isNull(), default).otherwise(
            variant_to_text(value)
        ),
    )
    location_values = transform(
        _extract_fields([POST_CODE_PATH, *ADDRESS_PARTS]), format_location_part
    )

    values = col("_texts")
    fields = {
        name: values[index]
        for index, name in enumerate([*FIELD_SOURCE_PATHS, "post_code"])
    }
    address_parts = [
        concat(values[index], lit(separator))
        for index, separator in enumerate(ADDRESS_PARTS.values(), start=len(fields))
    ]
    fields["address"] = btrim(concat(*address_parts), lit(", "))
    extracted = with_column_evaluated_once(
        filter_valid_records(records), "_texts", concat(copied_values, location_values)
    )
    return extracted.withColumns(fields).drop("_texts")


def _extract_fields(paths: Iterable[str]) -> Column:
    return array(*[member(col("record"), path) for path in paths])
