"""The landing directory, where the fetcher or any other user API client writes responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64

from rosterflow.schemas import RESPONSE_SCHEMA
from rosterflow.sources.topics import (
    NO_FILE_AGE_LIMIT_OPTIONS,
    get_max_bytes_per_trigger,
)

LANDING_FORMATS = ("parquet", "json")


def stream_responses(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Stream newly landed responses as ``RESPONSE_SCHEMA`` rows.

    ``parquet`` files already have that schema. Each ``json`` file is the body of one successful
    request; its path hash is the response id and its modification time is the response timestamp.
    """
    reader = spark.readStream.options(
        recursiveFileLookup=True,
        maxBytesPerTrigger=get_max_bytes_per_trigger(spark),
        **NO_FILE_AGE_LIMIT_OPTIONS,
    )
    if file_format == "parquet":
        return reader.schema(RESPONSE_SCHEMA).parquet(path)
    if file_format != "json":
        raise ValueError(
            f"file_format must be one of {LANDING_FORMATS}, not {file_format!r}"
        )
    file_id = xxhash64("_metadata.file_path")
    landed_at = col("_metadata.file_modification_time")
    return reader.text(path, wholetext=True).select(
        file_id.alias("response_id"),
        file_id.alias("run_id"),
        lit(1).alias("try_number"),
        landed_at.alias("scheduled_at"),
        landed_at.alias("fetched_at"),
        lit(200).alias("status_code"),
        col("value").alias("body"),
    )
