"""Compare each job's output with its equivalent DuckDB SQL query."""

from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pytest

from rosterflow.plans import (
    api,
    api_sql,
    batches,
    batches_sql,
    broker,
    broker_sql,
    dumps,
    dumps_sql,
    journal,
    journal_sql,
    users,
    users_sql,
)
from rosterflow.sources.datasets import SCHEMAS, input_path
from tests.support import assert_same_rows, job_rows

SQL_BY_JOB = {
    api.quarantine_responses: api_sql.INVALID_RESPONSES,
    api.cap_run_records: api_sql.FIRST_RECORDS_PER_RUN,
    api.run_retry_outcomes: api_sql.RETRY_OUTCOMES,
    api.missed_schedule_minutes: api_sql.SCHEDULE_GAPS,
    api.publish_run_stats: api_sql.RESPONSE_STATS,
    dumps.flatten_users: dumps_sql.FLAT_USERS,
    dumps.quarantine_raw_users: dumps_sql.REJECTED_RECORDS,
    dumps.raw_path_presence: dumps_sql.PATH_PRESENCE,
    dumps.user_demographics: dumps_sql.DEMOGRAPHICS,
    broker.offset_gaps: broker_sql.MISSING_OFFSETS,
    broker.out_of_order_messages: broker_sql.LATE_MESSAGES,
    broker.redelivered_messages: broker_sql.DUPLICATE_PAYLOADS,
    broker.topic_partition_load: broker_sql.HOURLY_LOAD,
    broker.archive_expiring_messages: broker_sql.ARCHIVE_MANIFEST,
    batches.consumer_lag: batches_sql.PARTITION_LAG,
    batches.backlog_over_time: batches_sql.BACKLOG_PER_BATCH,
    journal.conform_rows_to_table: journal_sql.CONFORMED_WRITES,
    journal.merge_writes_if_newer: journal_sql.NEWER_WRITES_MERGED,
    journal.load_skipping_failed_batches: journal_sql.TABLE_FROM_VALID_BATCHES,
    journal.compact_write_log: journal_sql.SNAPSHOT,
    journal.table_as_of: journal_sql.SNAPSHOT_AS_OF,
    journal.user_change_feed: journal_sql.FIELD_CHANGES,
    journal.user_version_history: journal_sql.VERSION_HISTORY,
    users.provision_user_table: users_sql.RESTORED_USERS,
    users.profile_user_table: users_sql.FIELD_PROFILES,
    users.export_typed_users: users_sql.TYPED_DATES,
    users.duplicate_accounts: users_sql.DUPLICATE_ACCOUNTS,
    users.link_identities: users_sql.CONTACT_CLUSTERS,
}


def run_duckdb_query(query: str, data_dir: str) -> list[dict]:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(input_path(data_dir, name))
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
        result = connection.sql(query)
        columns, rows = result.columns, result.fetchall()
    return [dict(zip(columns, map(_zoned, row), strict=True)) for row in rows]


def _zoned(value):
    return value.replace(tzinfo=UTC) if isinstance(value, datetime) else value


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, data, job):
    assert_same_rows(
        job_rows(job, spark, data), run_duckdb_query(SQL_BY_JOB[job], data.path)
    )
