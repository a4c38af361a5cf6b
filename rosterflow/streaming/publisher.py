"""Publish records from landed API responses to the topic."""

import logging
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rosterflow.operators.publishing import (
    RecordCounter,
    ResponseErrorCounter,
    RunStats,
    build_messages,
)
from rosterflow.operators.records import rejected_records, with_validation_error
from rosterflow.operators.responses import (
    parse_responses,
    explode_records_with_json,
    rejected_responses,
    explode_records,
)
from rosterflow.operators.runs import compute_response_stats, run_report
from rosterflow.sources.batch_folder import BatchFolder, generate_batch_name
from rosterflow.sources.topics import Topic
from rosterflow.streaming.runtime import StreamConfig, start_stream
from rosterflow.workspace import cached, materialize

log = logging.getLogger(__name__)

PUBLISHER_INTERVAL = "1 minute"


@dataclass(frozen=True)
class Publisher:
    """Flattens the records of API responses and sends the valid ones to ``topic``.

    Invalid records and responses never block valid ones. Both are counted by reason, and a run with
    an unusable response is logged as an error. If ``reports`` is set, each run writes its
    ``run_stats``, ``rejected_responses`` and ``rejected_records`` to that directory.
    """

    topic: Topic
    stable_ids: bool = False
    reports: str | None = None

    def publish(self, responses_df: DataFrame, run: str) -> RunStats | None:
        """Publish one run and return its stats, or ``None`` if ``run`` was already published."""
        parsed_df = parse_responses(responses_df)
        if not self.reports:
            return self._send(parsed_df, run)
        with cached(parsed_df):
            self._report(parsed_df, run)
            return self._send(parsed_df, run)

    def publish_runs(
        self, responses_df: DataFrame, location: str | None = None
    ) -> DataFrame:
        """Publish all attempts of completed runs, then store and return their ``run_report``."""
        self.publish(responses_df, generate_batch_name())
        return materialize(
            run_report(parse_responses(responses_df)), "run-report", location
        )

    def start(self, responses_df: DataFrame, config: StreamConfig) -> StreamingQuery:
        """Publish a stream of responses, one run per micro-batch."""
        return start_stream(
            responses_df, lambda df, batch: self.publish(df, batch.name), config
        )

    def _send(self, parsed_df: DataFrame, run: str) -> RunStats | None:
        error_counter = ResponseErrorCounter(parsed_df)
        record_counter = RecordCounter(
            with_validation_error(explode_records(error_counter.opened))
        )
        if (
            self.topic.send(
                build_messages(record_counter.records, self.stable_ids), run
            )
            is None
        ):
            log.info("run %s was published before", run)
            return None
        stats = replace(record_counter.stats(), unusable=error_counter.unusable())
        log_fn = (
            log.error if stats.unusable else log.warning if stats.failed else log.info
        )
        log_fn("run %s: %s", run, stats)
        return stats

    def _report(self, parsed_df: DataFrame, run: str) -> None:
        reports = {
            "run_stats": compute_response_stats(parsed_df),
            "rejected_responses": rejected_responses(parsed_df),
            "rejected_records": rejected_records(
                with_validation_error(explode_records_with_json(parsed_df))
            ).select("response_id", "record_no", "reason", "record_json"),
        }
        for name, df in reports.items():
            BatchFolder(df.sparkSession, f"{self.reports}/{name}", df.schema).append(
                df, run
            )
