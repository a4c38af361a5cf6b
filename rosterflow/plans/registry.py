"""Registry for looking up built-in jobs by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rosterflow.plans import (
    api,
    batches,
    broker,
    dumps,
    journal,
    merges,
    messages,
    streams,
    users,
)

_JOB_MODULES = (api, dumps, messages, broker, batches, streams, merges, journal, users)


def discover_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the job modules' public functions that take ``(spark, data_dir)``, keyed by name."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def summary(job: Callable) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(job).splitlines()[0]
