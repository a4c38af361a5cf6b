"""Increase parallelism for small, highly compressed inputs that are expensive to parse."""

from pyspark.sql import DataFrame

TASKS_PER_SPLIT = 8


def get_parse_parallelism(scan_df: DataFrame) -> int | None:
    """Return the target partition count for a file scan, or ``None`` if it has enough splits.

    Splits are enough once they use more than half the cores, so large inputs are never shuffled.
    """
    num_cores = scan_df.sparkSession.sparkContext.defaultParallelism
    num_splits = scan_df.rdd.getNumPartitions()
    return (
        min(num_cores, num_splits * TASKS_PER_SPLIT)
        if 0 < 2 * num_splits <= num_cores
        else None
    )


def repartition_for_parsing(scan_df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a file scan by ``keys`` if ``get_parse_parallelism`` finds too few splits."""
    num_partitions = get_parse_parallelism(scan_df)
    return scan_df.repartition(num_partitions, *keys) if num_partitions else scan_df
