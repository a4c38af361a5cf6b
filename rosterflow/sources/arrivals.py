"""Simulate incremental arrival by appending captured messages to a folder topic in chunks."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, percentile_approx

from rosterflow.sources.batch_folder import generate_batch_name
from rosterflow.sources.files import HadoopFileSystem
from rosterflow.sources.topics import FolderTopic


def split_into_chunks(messages: DataFrame, num_chunks: int) -> list[DataFrame]:
    """Split ``messages`` into ``num_chunks`` ranges with roughly equal numbers of offsets.

    Returns fewer chunks if there are too few distinct offsets. Each row belongs to exactly one
    chunk, and the chunks follow offset order within each partition.
    """
    offset = col("msg_offset")
    quantiles = [(i + 1) / num_chunks for i in range(num_chunks)]
    upper_bounds = (
        messages.select(offset)
        .distinct()
        .agg(percentile_approx(offset, quantiles))
        .first()[0]
    )
    split_points = sorted(set(upper_bounds or []))[:-1]
    if not split_points:
        return [messages]
    first_range = offset.isNull() | (offset <= split_points[0])
    last_range = offset > split_points[-1]
    middle_ranges = [
        (offset > low) & (offset <= high) for low, high in pairwise(split_points)
    ]
    return [
        messages.filter(predicate)
        for predicate in (first_range, *middle_ranges, last_range)
    ]


def append_to_topic(topic: FolderTopic, messages: DataFrame) -> None:
    """Atomically append messages that already have a partition and offset.

    A running stream sees either all of the messages or none.
    """
    batch_name = generate_batch_name()
    messages.write.parquet(staging_path := f"{topic.path}/_staged/{batch_name}")
    HadoopFileSystem(topic.spark, topic.path).rename(
        staging_path, f"{topic.path}/{batch_name}"
    )
