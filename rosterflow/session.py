"""Spark session setup. Cluster, memory and shared directories are set via ``spark-submit``."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

import pyspark
from pyspark.sql import SparkSession

KAFKA_PACKAGE = f"org.apache.spark:spark-sql-kafka-0-10_2.13:{pyspark.__version__}"

ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"

SESSION_SETTINGS = {
    ALLOW_DUPLICATE_KEYS_CONF: "true",
    # Spark parses JSON recursively, so deep nesting can crash the JVM at the default stack size.
    "spark.driver.defaultJavaOptions": "-Xss16m",
    "spark.executor.defaultJavaOptions": "-Xss16m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the Python call site costs several JVM calls per column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Every executor would spend seconds loading ICU tables just to lowercase hex digits.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Iterative jobs and streams rerun the same plans, so keep their generated code cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Every plan and AQE update is rendered for listeners; simple mode is the cheapest.
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "rosterflow",
    settings: Mapping[str, str] | None = None,
    packages: Sequence[str] = (),
) -> SparkSession:
    """Get or create a session. ``settings`` override the defaults; ``packages`` are appended."""
    config = SESSION_SETTINGS | dict(settings or {})
    if packages:
        all_packages = filter(None, [config.get("spark.jars.packages"), *packages])
        config["spark.jars.packages"] = ",".join(all_packages)
    return SparkSession.builder.appName(app_name).config(map=config).getOrCreate()


def configure_existing_session(spark: SparkSession) -> None:
    """Apply the only setting the jobs require to an externally created session."""
    spark.conf.set(ALLOW_DUPLICATE_KEYS_CONF, "true")


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``settings`` within the context and restore the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
