"""Metrics and status reports for scheduled ingest runs, derived from their API responses."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_or,
    col,
    count_distinct,
    count_if,
    posexplode_outer,
    row_number,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)

from rosterflow.functions.times import (
    DAY,
    MINUTE,
    millis_between,
    period_index,
    period_start,
)
from rosterflow.operators.ordered import max_preceding, with_sliced_window
from rosterflow.operators.records import with_validation_error
from rosterflow.operators.responses import (
    RESPONSE_ERROR_REASONS,
    with_record_metadata,
    parse_responses,
    explode_records,
)
from rosterflow.workspace import materialize

# Each run requests 50 records and is retried up to three times.
RECORDS_PER_RUN = 50
RUN_RETRIES = 3


def compute_response_stats(parsed_responses: DataFrame) -> DataFrame:
    """Count the valid, invalid and total records in each valid response."""
    records = with_validation_error(explode_records(parsed_responses, keep_empty=True))
    success = count_if(col("fault").isNull())
    total = F.count("record_no")
    return records.groupBy("response_id", "run_id").agg(
        success.alias("success"),
        (total - success).alias("failed"),
        total.alias("total"),
    )


def run_report(parsed_responses: DataFrame) -> DataFrame:
    """Report each run's ``run_status``, record counts and invalid response counts by reason.

    A run with no valid response has status ``failed`` and null record counts rather than zeros.
    All other runs are ``empty``, ``all_rejected`` or ``published``.
    """
    exploded_records = posexplode_outer("records").alias("record_no", "record")
    reason = col("reason")
    has_valid_response = bool_or(col("reason").isNull())
    success = count_if(col("fault").isNull())
    total = F.count("record_no")
    status = (
        when(~has_valid_response, "failed")
        .when(total == 0, "empty")
        .when(success == 0, "all_rejected")
        .otherwise("published")
    )
    counts = {"success": success, "failed": total - success, "total": total}
    return (
        with_validation_error(
            parsed_responses.select("run_id", "reason", exploded_records)
        )
        .groupBy("run_id")
        .agg(
            status.alias("run_status"),
            *(
                when(has_valid_response, count).alias(name)
                for name, count in counts.items()
            ),
            *(count_if(reason == name).alias(name) for name in RESPONSE_ERROR_REASONS),
        )
    )


def limit_records_per_run(
    responses: DataFrame, limit: int = RECORDS_PER_RUN
) -> DataFrame:
    """Return the first ``limit`` records of each run across all attempts, valid or not.

    Spark also applies the rank limit before the shuffle, so even a run with many responses
    shuffles at most ``limit`` rows per task.
    """
    records = with_record_metadata(explode_records(parse_responses(responses)))
    run_window = Window.partitionBy("run_id").orderBy(
        "try_number", "response_id", "record_no"
    )
    return (
        records.withColumn("place", row_number().over(run_window))
        .filter(col("place") <= limit)
        .select("run_id", "place", "response_id", "record_no", "username")
    )


def summarize_retries(
    responses: DataFrame, max_retries: int = RUN_RETRIES
) -> DataFrame:
    """Summarize each run's outcome, time to first success and records fetched after that."""
    is_valid = col("reason").isNull()
    attempts = parse_responses(responses).select(
        "run_id",
        "try_number",
        when(
            is_valid,
            struct(
                "try_number",
                "response_id",
                millis_between("scheduled_at", "fetched_at").alias("wait_ms"),
                array_size("records").alias("records"),
            ),
        ).alias("good"),
    )
    runs = attempts.groupBy("run_id").agg(
        F.count("*").alias("tries"),
        F.max("try_number").alias("last_try"),
        F.min("good").alias("first_good"),
        F.sum("good.records").alias("records"),
    )
    return runs.select(
        "run_id",
        "tries",
        col("first_good.try_number").alias("good_try"),
        "first_good.wait_ms",
        when(col("first_good").isNotNull(), "succeeded")
        .when(col("last_try") > max_retries, "exhausted")
        .otherwise("pending")
        .alias("outcome"),
        zeroifnull(col("records") - col("first_good.records")).alias("surplus_records"),
    )


def find_schedule_gaps(responses: DataFrame) -> DataFrame:
    """Find ranges of minutes with no valid response and count the failed runs in each."""
    is_valid = col("reason").isNull()
    attempts = parse_responses(responses).select(
        period_start("scheduled_at", MINUTE).alias("minute"),
        when(~is_valid, col("run_id")).alias("failed_run"),
    )
    attempts = materialize(attempts.distinct(), "run-minutes")

    covered_minute = when(col("failed_run").isNull(), col("minute"))
    minutes = with_sliced_window(
        attempts.groupBy("minute").agg(F.max(covered_minute).alias("covered")),
        keys=[],
        order=["minute"],
        slice_by=period_index("minute", DAY),
        last_covered=max_preceding("covered"),
    )
    # Each interval runs from one covered minute (exclusive) to the next (inclusive).
    gap_start = timestamp_micros(unix_micros("last_covered") + MINUTE)
    failed_in_gap = when(col("covered").isNull(), col("failed_run"))
    intervals = (
        attempts.join(minutes, "minute")
        .groupBy(gap_start.alias("gap_start"))
        .agg(
            F.max("covered").alias("gap_end"),
            count_distinct(failed_in_gap).alias("failed_runs"),
        )
    )
    missed_minutes = period_index("gap_end", MINUTE) - period_index("gap_start", MINUTE)
    return intervals.filter(missed_minutes > 0).select(
        "gap_start", "gap_end", missed_minutes.alias("missed_minutes"), "failed_runs"
    )
