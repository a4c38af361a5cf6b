"""Fetch responses from the user API and write them to the landing directory."""

import json
import time
from collections.abc import Callable
from dataclasses import astuple, dataclass
from datetime import UTC, datetime
from http.client import HTTPException
from urllib import request
from urllib.error import HTTPError

from pyspark.sql import SparkSession
from pyspark.sql.functions import current_timestamp, inline, udf, xxhash64
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType

from rosterflow.operators.responses import MIN_HTTP_ERROR_STATUS
from rosterflow.operators.runs import RECORDS_PER_RUN, RUN_RETRIES
from rosterflow.schemas import TIMESTAMP, INT, RESPONSE_SCHEMA, STRING, build_schema
from rosterflow.sources.batch_folder import BatchFolder
from rosterflow.streaming.runtime import RETRY_SECONDS, StreamConfig, start_stream

TIMEOUT_SECONDS = 15

_ATTEMPTS_TYPE = ArrayType(
    build_schema(try_number=INT, fetched_at=TIMESTAMP, status_code=INT, body=STRING)
)


@dataclass(frozen=True)
class Fetcher:
    """Requests ``records`` users per run from the API at ``url``, retrying on failure.

    Requests are made on the executors. Every attempt is stored unmodified, including failed ones,
    because the jobs that report on retries and missed minutes read them.
    """

    url: str
    records: int = RECORDS_PER_RUN
    retries: int = RUN_RETRIES
    retry_seconds: float = RETRY_SECONDS
    timeout_seconds: float = TIMEOUT_SECONDS

    def start(
        self,
        spark: SparkSession,
        landing_path: str,
        config: StreamConfig,
        runs_per_trigger: int = 1,
    ) -> StreamingQuery:
        """Start a stream that executes ``runs_per_trigger`` runs in parallel on every trigger."""
        sink = BatchFolder(spark, landing_path, RESPONSE_SCHEMA)
        num_partitions = min(runs_per_trigger, spark.sparkContext.defaultParallelism)
        rate_df = spark.readStream.load(
            format="rate-micro-batch",
            rowsPerBatch=runs_per_trigger,
            numPartitions=num_partitions,
        )
        fetch_udf = udf(
            self.run_function(), _ATTEMPTS_TYPE, useArrow=True
        ).asNondeterministic()
        attempts_df = (
            rate_df.select(
                "value",
                current_timestamp().alias("scheduled_at"),
                fetch_udf().alias("tries"),
            )
            .select(
                "*", xxhash64("scheduled_at", "value").alias("run_id"), inline("tries")
            )
            .withColumn("response_id", xxhash64("run_id", "try_number"))
        )
        return start_stream(
            attempts_df, lambda df, batch: sink.append(df, batch.name), config
        )

    def run_function(self) -> Callable[[], list[tuple]]:
        """Build a function that executes one run and returns its attempts.

        It is self-contained, so it is pickled by value and executors do not need this package.
        """
        url, records, retries, retry_seconds, timeout_seconds = astuple(self)
        request_url = f"{url}{'&' if '?' in url else '?'}results={records}"

        def send_request() -> tuple[int | None, str | None]:
            try:
                try:
                    response = request.urlopen(request_url, timeout=timeout_seconds)
                except HTTPError as http_error:
                    response = http_error
                with response:
                    return response.status or 200, response.read().decode(
                        errors="replace"
                    )
            except (OSError, HTTPException):
                return None, None

        def is_valid_response(status: int | None, body: str | None) -> bool:
            if status is None or status >= MIN_HTTP_ERROR_STATUS:
                return False
            try:
                payload = json.loads(body)
            except ValueError:
                return False
            return isinstance(payload, dict) and isinstance(
                payload.get("results", []), list
            )

        def fetch_with_retries() -> list[tuple]:
            attempts = []
            while True:
                status, body = send_request()
                attempts.append((len(attempts) + 1, datetime.now(UTC), status, body))
                if is_valid_response(status, body) or len(attempts) > retries:
                    return attempts
                time.sleep(retry_seconds)

        return fetch_with_retries
