"""Detect anomalous hours in a topic's traffic against its daily seasonality.

Three metrics are tracked per hour: message count, typical size of accepted messages and reject
rate. Each baseline is a median over the same hour of day across days, so it is robust to
incidents. Deviations are scaled by the topic's observed noise and flagged using Chauvenet's
criterion: fewer than 0.5 deviations of that size are expected by chance in the whole series.

Timestamps are set by producers and can be far off, so the series range and the baselines use only
days with regular traffic. Hours outside that range are reported as ``stray_time`` anomalies and
excluded from the baselines.
"""

from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    exp,
    greatest,
    lit,
    log,
    median,
    percentile,
    pmod,
    sqrt,
    stddev,
    timestamp_micros,
    try_divide,
    when,
)

from rosterflow.functions.times import HOUR, floor_div, period_index
from rosterflow.operators.messages import validate_messages, message_size_bytes
from rosterflow.workspace import materialize

SCORE_COLUMNS = ("volume_score", "size_score", "reject_score")

# A regular day has at least this fraction of the message-weighted median daily volume.
REGULAR_DAY_FRACTION = 0.05

# Converts a median absolute deviation to the standard deviation of a normal distribution.
_MAD_TO_SIGMA = 1.4826


def hourly_traffic(messages_df: DataFrame) -> DataFrame:
    """Aggregate messages by hour, filling in empty hours within the active period.

    ``stray`` flags hours outside the active period, and ``regular`` flags hours on regular days.
    """
    log_size = when(~col("refused"), log("bytes"))
    validated_df = validate_messages(messages_df, fields=()).select(
        "partition_id",
        "msg_offset",
        period_index("msg_ts", HOUR).alias("hour"),
        message_size_bytes().alias("bytes"),
        col("reason").isNotNull().alias("refused"),
    )
    hourly_df = (
        validated_df.distinct()
        .groupBy("hour")
        .agg(
            count("*").alias("messages"),
            count_if("refused").alias("rejects"),
            avg(log_size).alias("log_size"),
            stddev(log_size).alias("log_size_spread"),
        )
    )
    hourly_df = materialize(hourly_df, "hourly-traffic")
    daily_df = hourly_df.groupBy(_day_index().alias("day")).agg(
        F.sum("messages").alias("volume")
    )
    median_volume = (
        daily_df.agg(percentile("volume", 0.5, col("volume"))).first()[0] or 0
    )
    daily_df = daily_df.filter(col("volume") >= REGULAR_DAY_FRACTION * median_volume)
    first_hour, last_hour = _find_active_period(hourly_df, daily_df)
    hour_spine_df = messages_df.sparkSession.range(first_hour, last_hour + 1).toDF(
        "hour"
    )
    return (
        hour_spine_df.join(hourly_df, "hour", "full")
        .fillna({"messages": 0, "rejects": 0})
        .withColumns(
            {"day": _day_index(), "stray": ~col("hour").between(first_hour, last_hour)}
        )
        .join(daily_df, "day", "left")
        .withColumn("regular", col("volume").isNotNull())
        .drop("day", "volume")
    )


def flag_anomalies(traffic_df: DataFrame) -> DataFrame:
    """Return each hour with its expected values, z-scores and ``anomaly`` label.

    The label is the first of ``stray_time``, ``outage``, ``reject_spike``, ``surge`` and
    ``size_shift`` that applies, or null for a normal hour.
    """
    scored_df = _with_anomaly_scores(_with_baselines(traffic_df.filter("NOT stray")))
    scored_df = scored_df.unionByName(
        traffic_df.filter("stray"), allowMissingColumns=True
    )
    scored_df = materialize(scored_df, "scored-hours")
    mad_exprs = [median(when(col("regular"), F.abs(name))) for name in SCORE_COLUMNS]
    num_hours, *mads = scored_df.agg(count_if(~col("stray")), *mad_exprs).first()
    threshold = -NormalDist().inv_cdf(0.25 / (len(SCORE_COLUMNS) * max(num_hours, 1)))
    # Sampling noise alone gives each score a standard deviation of 1; scale down for noisier topics.
    rescaled_scores = {
        name: col(name) / max(1.0, _MAD_TO_SIGMA * (mad or 0))
        for name, mad in zip(SCORE_COLUMNS, mads, strict=True)
    }
    anomaly = (
        when(col("stray"), "stray_time")
        .when(col("volume_score") < -threshold, "outage")
        .when(col("reject_score") > threshold, "reject_spike")
        .when(col("volume_score") > threshold, "surge")
        .when(F.abs("size_score") > threshold, "size_shift")
    )
    return scored_df.withColumns(rescaled_scores).select(
        timestamp_micros(col("hour") * HOUR).alias("hour_start"),
        "messages",
        "expected_messages",
        "rejects",
        "expected_rejects",
        exp("log_size").alias("typical_bytes"),
        exp("expected_log_size").alias("expected_bytes"),
        *SCORE_COLUMNS,
        anomaly.alias("anomaly"),
        anomaly.isNotNull().alias("is_anomaly"),
    )


def _day_index() -> Column:
    return floor_div(col("hour"), 24)


def _find_active_period(
    hourly_df: DataFrame, regular_days_df: DataFrame
) -> tuple[int, int]:
    """Return the first and last non-empty hour of the regular days, extended by contiguous traffic.

    The extension covers partial days at the start and end of a capture.
    """
    first_day, last_day = regular_days_df.agg(F.min("day"), F.max("day")).first()
    if first_day is None:
        return 0, -1
    is_near_boundary = (F.abs(_day_index() - first_day) <= 1) | (
        F.abs(_day_index() - last_day) <= 1
    )
    boundary_hours = {
        row.hour for row in hourly_df.filter(is_near_boundary).select("hour").collect()
    }
    in_range_hours = [
        hour for hour in boundary_hours if first_day <= hour // 24 <= last_day
    ]
    first_hour = min(in_range_hours)
    last_hour = max(in_range_hours)
    while first_hour - 1 in boundary_hours:
        first_hour -= 1
    while last_hour + 1 in boundary_hours:
        last_hour += 1
    return first_hour, last_hour


def _with_baselines(traffic_df: DataFrame) -> DataFrame:
    """Add the expected volume, reject count and message size for each hour.

    Expected volume is the day's level times an hour-of-day seasonal factor, so low weekend traffic
    is not flagged. A mostly empty day has no level of its own and falls back to the median level.
    """
    day_window = Window.partitionBy(_day_index())
    hour_of_day_window = Window.partitionBy(pmod("hour", lit(24)))
    message_count = col("messages")
    seasonal_factor = col("share")

    def seasonal_median(value: Column | str) -> Column:
        return median(when(col("regular"), coalesce(value))).over(hour_of_day_window)

    def if_regular_and_positive(name: str) -> Column:
        return when(col("regular") & (col(name) > 0), col(name))

    reject_rate = greatest(
        seasonal_median(try_divide("rejects", message_count)),
        seasonal_median("day_reject_rate"),
    )
    return (
        traffic_df.withColumns(
            {
                "day_mean": avg(message_count).over(day_window),
                "day_reject_rate": try_divide(
                    F.sum("rejects").over(day_window),
                    F.sum(message_count).over(day_window),
                ),
            }
        )
        .withColumns(
            {
                "share": seasonal_median(try_divide(message_count, "day_mean")),
                "usual_level": seasonal_median(if_regular_and_positive("day_mean")),
                "expected_rejects": message_count * reject_rate,
                "expected_log_size": seasonal_median("log_size"),
                "usual_spread": seasonal_median("log_size_spread"),
            }
        )
        .withColumn(
            "level", median(try_divide(message_count, seasonal_factor)).over(day_window)
        )
        .withColumn(
            "expected_messages",
            seasonal_factor * coalesce(if_regular_and_positive("level"), "usual_level"),
        )
    )


def _with_anomaly_scores(hourly_df: DataFrame) -> DataFrame:
    size_std_error = greatest("usual_spread", "log_size_spread") * F.pow(
        col("messages") - col("rejects"), -0.5
    )
    return hourly_df.withColumns(
        {
            "volume_score": _poisson_z_score("messages", "expected_messages"),
            "reject_score": _poisson_z_score("rejects", "expected_rejects"),
            "size_score": try_divide(
                col("log_size") - col("expected_log_size"), size_std_error
            ),
        }
    )


def _poisson_z_score(observed_col: str, expected_col: str) -> Column:
    """Compute a Poisson count's z-score using the variance-stabilizing Anscombe transform."""
    return 2 * (sqrt(col(observed_col) + 3 / 8) - sqrt(col(expected_col) + 3 / 8))
