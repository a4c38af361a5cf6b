"""Opening API responses: a usable body is ``{"results": [record, ...]}``."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    from_json,
    is_variant_null,
    lit,
    posexplode,
    posexplode_outer,
    to_json,
    when,
)

from rosterflow.functions.variants import is_object, json_type, member, get_string_field
from rosterflow.operators.documents import (
    JSON_LIMITS,
    with_column_evaluated_once,
    with_parsed_json,
)

MIN_HTTP_ERROR_STATUS = 400

# Reasons for rejecting a response, in the order they are checked.
RESPONSE_ERROR_REASONS = (
    "no_answer",
    "http_error",
    "bad_json",
    "not_object",
    "results_null",
    "results_not_list",
)


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse each body and add its results array as ``records``, or a rejection ``reason``.

    Exactly one of the two is null. A body without ``results`` is valid and has no records.
    """
    status = col("status_code")
    envelope = col("envelope")
    records = col("records")
    success_body = when(status < MIN_HTTP_ERROR_STATUS, col("body"))
    parsed = with_parsed_json(responses, "envelope", success_body)
    with_records = with_column_evaluated_once(
        parsed, "records", member(envelope, "results", "array<variant>")
    )
    results = member(envelope, "results")
    reason = (
        when(records.isNotNull(), lit(None))
        .when(status.isNull(), "no_answer")
        .when(status >= MIN_HTTP_ERROR_STATUS, "http_error")
        .when(envelope.isNull(), "bad_json")
        .when(~is_object(envelope), "not_object")
        .when(is_variant_null(results), "results_null")
        .when(results.isNotNull(), "results_not_list")
    )
    return (
        with_column_evaluated_once(with_records, "reason", reason)
        .withColumn("records", when(col("reason").isNull(), coalesce(records, array())))
        .drop("envelope")
    )


def rejected_responses(parsed_responses: DataFrame) -> DataFrame:
    """Return the responses that would fail an entire run, with their raw bodies."""
    return parsed_responses.filter(col("reason").isNotNull()).select(
        "response_id", "run_id", "status_code", "reason", "body"
    )


def explode_records(parsed_responses: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode valid responses into one row per ``record``, with its array index in ``record_no``.

    With ``keep_empty``, a valid response with no records yields one row with both columns null.
    """
    explode = posexplode_outer if keep_empty else posexplode
    return (
        parsed_responses.filter(col("reason").isNull())
        .select("*", explode("records").alias("record_no", "record"))
        .drop("body", "records", "reason")
    )


def explode_records_with_json(parsed_responses: DataFrame) -> DataFrame:
    """Like ``explode_records``, but also add each element's JSON text as ``record_json``.

    Serializing a VARIANT object is about 30 times slower than parsing it, so the JSON for objects
    is extracted from the response body instead.
    """
    record = col("record.records")
    raw_records = from_json("body", "results array<string>", JSON_LIMITS)["results"]
    zipped = arrays_zip("records", coalesce(raw_records, array()).alias("cut"))
    record_json = coalesce(when(is_object(record), col("record.cut")), to_json(record))
    return explode_records(parsed_responses.withColumn("records", zipped)).withColumns(
        {"record": record, "record_json": record_json}
    )


def with_record_metadata(records: DataFrame) -> DataFrame:
    """Add each record's ``json_type`` and ``username``."""
    record = col("record")
    return records.withColumns(
        {
            "json_type": json_type(record),
            "username": get_string_field(record, "login.username"),
        }
    )
