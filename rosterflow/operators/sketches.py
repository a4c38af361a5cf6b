"""Approximate aggregations with mergeable sketches, which shuffle a few KB per task, not all ids."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
    when,
)

from rosterflow.functions.times import millis_between, utc_date

# 2^15 registers give a standard error of 0.6%.
HLL_PRECISION = 15
DAYS_PER_WEEK = 7

# The relative rank error of each quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
LATENCY_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}

HOT_KEY_MIN_SHARE = 0.001
SKETCH_MERGE_TASKS = 64


def estimate_daily_distinct_users(users: DataFrame) -> DataFrame:
    """Estimate the daily and trailing 7-day distinct id counts for each day with messages."""
    daily_sketches = users.groupBy(utc_date("msg_ts").alias("day")).agg(
        hll_sketch_agg("id", HLL_PRECISION).alias("ids")
    )
    days_back = col("days_back")
    daily_estimate = when(days_back == 0, hll_sketch_estimate("ids"))
    return (
        daily_sketches.withColumn("days_back", explode(lit(list(range(DAYS_PER_WEEK)))))
        .groupBy(date_add("day", days_back).alias("msg_date"))
        .agg(
            F.max(daily_estimate).alias("day_users"),
            hll_sketch_estimate(hll_union_agg("ids")).alias("week_users"),
        )
        .filter(col("day_users").isNotNull())
    )


def estimate_daily_latency(writes: DataFrame) -> DataFrame:
    """Return approximate quantiles and the maximum of producer-to-table latency per ingest date."""
    latencies = writes.select(
        "write_id",
        utc_date("ingested_at").alias("ingest_date"),
        millis_between("kafka_ts", "ingested_at").alias("delay"),
    ).distinct()
    quantiles = percentile_approx(
        "delay", list(LATENCY_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return latencies.groupBy("ingest_date").agg(
        count("*").alias("writes"),
        *[quantiles[index].alias(name) for index, name in enumerate(LATENCY_QUANTILES)],
        F.max("delay").alias("max_ms"),
    )


def find_hot_ids(users: DataFrame, min_share: float = HOT_KEY_MIN_SHARE) -> DataFrame:
    """Return every id with at least ``min_share`` of the rows, and none with less than half that.

    A frequent-items sketch tracking k ids overcounts by less than 3 N / k. With k = 12 / min_share
    the error is under a quarter of ``min_share``, so a threshold of 0.75 * min_share meets both
    guarantees. Sketches are merged in two stages so that no single task receives all of them.
    """
    max_items_tracked = math.ceil(12 / min_share)
    partial_sketches = (
        users.select(
            "id", pmod(spark_partition_id(), lit(SKETCH_MERGE_TASKS)).alias("merger")
        )
        .groupBy("merger")
        .agg(
            expr(f"approx_top_k_accumulate(id, {max_items_tracked})").alias("sketch"),
            count("*").alias("total"),
        )
    )
    # Group by a constant because a global aggregation fails in any task with no sketch to merge.
    merged_sketch = partial_sketches.groupBy(lit(True)).agg(
        expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
        F.sum("total").alias("total"),
    )
    frequent_items = expr(f"approx_top_k_estimate(sketch, {math.ceil(2 / min_share)})")
    return (
        merged_sketch.select("total", inline(frequent_items))
        .filter(col("count") >= 0.75 * min_share * col("total"))
        .select(col("item").alias("id"), col("count").alias("est_writes"))
    )
