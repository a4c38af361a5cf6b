"""Helpers for building small test inputs and comparing results."""

import json
import uuid
from collections import Counter
from collections.abc import Callable, Iterator
from datetime import UTC, datetime, timedelta
from functools import cache
from itertools import islice, takewhile
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, lit
from pyspark.sql.pandas.types import to_arrow_schema

from rosterflow.sources.datasets import SCHEMAS

START_TIME = datetime(2025, 3, 1, tzinfo=UTC)


class DataSet:
    """A dataset on disk; ``data["name"]`` returns an input table's rows as dictionaries."""

    def __init__(self, folder: Path):
        self.path = str(folder)

    @classmethod
    def write(cls, folder: Path, **tables: list[dict]) -> "DataSet":
        """Write each input table as three Parquet files so that its rows span several tasks."""
        for name in SCHEMAS:
            for part in range(3):
                write_input_file(
                    folder / f"{name}.parquet", name, tables.get(name, [])[part::3]
                )
        return cls(folder)

    @cache
    def __getitem__(self, name: str) -> list[dict]:
        return pq.read_table(f"{self.path}/{name}.parquet").to_pylist()


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[name]))


def make_df(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the schema of input table ``name``; omitted columns are null."""
    return spark.createDataFrame(make_arrow_table(name, rows), SCHEMAS[name])


def write_input_file(folder: Path, name: str, rows: list[dict]) -> None:
    """Add one Parquet file with the schema of input table ``name`` to ``folder``."""
    folder.mkdir(parents=True, exist_ok=True)
    temp_path = folder / f".{uuid.uuid4().hex}"
    pq.write_table(make_arrow_table(name, rows), temp_path)
    temp_path.rename(folder / f"{temp_path.name[1:]}.parquet")


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


@cache
def job_rows(job, spark: SparkSession, data: DataSet) -> list[dict]:
    """Run a job and return its output rows, cached across tests."""
    return collect_rows(job(spark, data.path))


def assert_same_rows(
    actual: list[dict], expected: list[dict], ignored_columns: tuple[str, ...] = ()
):
    """Assert that the rows are equal as multisets, excluding ``ignored_columns``.

    The ignored columns must still be non-null in ``actual``.
    """

    def to_multiset(rows):
        return Counter(
            tuple(
                sorted(
                    (name, value)
                    for name, value in row.items()
                    if name not in ignored_columns
                )
            )
            for row in rows
        )

    assert all(row[name] is not None for row in actual for name in ignored_columns)
    actual_counts = to_multiset(actual)
    expected_counts = to_multiset(expected)
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not unexpected and not missing
    ), f"surplus: {unexpected[:3]}\nmissing: {missing[:3]}"


def get_stage_io_counts(spark: SparkSession) -> Counter:
    """Return the total input and output record count of each recent stage, keyed by stage ID."""
    recent_stages = islice(_iter_stages(spark), 50)
    return Counter(
        {
            stage.stageId(): stage.inputRecords() + stage.outputRecords()
            for stage in recent_stages
        }
    )


def capture_stages(spark: SparkSession, action: Callable[[], object]) -> list:
    """Run ``action`` and return the metrics of the stages it executed."""
    last_stage_id = next((stage.stageId() for stage in _iter_stages(spark)), -1)
    action()
    new_stages = takewhile(
        lambda stage: stage.stageId() > last_stage_id, _iter_stages(spark)
    )
    return [stage for stage in new_stages if stage.numCompleteTasks()]


def _iter_stages(spark: SparkSession) -> Iterator:
    """Iterate over the session's stages, newest first."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    jvm = spark._jvm
    quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
    any_status = jvm.java.util.ArrayList()
    stages = context.statusStore().stageList(None, False, False, quantiles, any_status)
    return map(stages.apply, range(stages.size()))


def make_counter_version(number: int) -> Column:
    return array(lit(number).cast("long"))


def make_user_id(number: int) -> str:
    return f"{number:08x}-abcd-4def-8abc-0123456789ab"


def at(seconds: float) -> datetime:
    return START_TIME + timedelta(seconds=seconds)


def message(
    offset: int, value, seconds: float = 0, partition: int = 0, **columns
) -> dict:
    """Build a user topic message. ``value`` may be bytes, a string, None or JSON-serializable."""
    if not isinstance(value, str | bytes | None):
        value = json.dumps(value)
    return {
        "msg_key": None,
        "msg_value": value.encode() if isinstance(value, str) else value,
        "topic": "users_created",
        "partition_id": partition,
        "msg_offset": offset,
        "msg_ts": at(seconds),
        "ts_type": 0,
    } | columns


def response(response_id: int, body, **columns) -> dict:
    """Build a successful first-attempt response, wrapping a list body in a ``results`` envelope."""
    return {
        "response_id": response_id,
        "run_id": response_id,
        "try_number": 1,
        "scheduled_at": at(60 * response_id),
        "fetched_at": at(60 * response_id + 1),
        "status_code": 200,
        "body": json.dumps({"results": body}) if isinstance(body, list) else body,
    } | columns


def record(**members) -> dict:
    """Build a valid raw record for a fictional user; ``members`` overrides top-level fields."""
    return {
        "name": {"first": "Ada", "last": "Vell"},
        "login": {"username": "ada1"},
        "dob": {"date": "1984-05-17T08:30:00.123Z", "age": 40},
        "registered": {"date": "2020-01-02T03:04:05.678Z"},
        "picture": {"medium": "https://faces.example/1.jpg"},
    } | members
