"""Tests for the CLI, run both in-process and as a subprocess.

The people and malformed messages here are made up for the tests.
"""

import json
import signal
import subprocess
import sys
import time
from pathlib import Path

import pytest

import rosterflow
from rosterflow.cli import build_parser
from rosterflow.plans.registry import discover_jobs, summary
from tests.expected import broker as expected_broker
from tests.support import write_input_file, message, record, response, make_user_id

PROCESS_TIMEOUT_SECONDS = 120


@pytest.fixture
def command(spark, capsys):
    def run(command_line: str, *extra_args: str) -> str:
        args = build_parser().parse_args([*command_line.split(), *extra_args])
        args.command(spark, args)
        return capsys.readouterr().out

    return run


def start_consumer(folder: Path) -> subprocess.Popen:
    command_line = (
        f"consume --topic-folder {folder}/topic --location {folder}/u --checkpoint {folder}/c"
        f" --conf spark.sql.warehouse.dir={folder}"
    )
    return subprocess.Popen(
        [sys.executable, "-m", "rosterflow", *command_line.split()],
        cwd=Path(rosterflow.__file__).parent.parent,
        stderr=subprocess.PIPE,
        text=True,
    )


def test_end_to_end_from_landing_folder_to_sql(command, tmp_path):
    records = [record(email="ada@mail.example"), 5]
    write_input_file(tmp_path / "landing", "api_responses", [response(1, records)])
    write_input_file(tmp_path / "topic", "user_messages", [message(0, "{")])
    topic_args = f"--topic-folder {tmp_path}/topic --once"
    table_args = f"--location {tmp_path}/users --namespace from_cli"
    command(
        f"publish --landing {tmp_path}/landing {topic_args} --checkpoint {tmp_path}/published"
    )
    command(
        f"consume {topic_args} {table_args} --checkpoint {tmp_path}/consumed"
        f" --dead-letters {tmp_path}/dead --progress {tmp_path}/progress"
    )
    assert list((tmp_path / "dead").rglob("*.parquet"))
    assert list((tmp_path / "progress").glob("*.json"))
    assert "ada@mail.example" in command(f"preview {table_args}")
    command(f"compact {table_args} --into {tmp_path}/compacted")
    assert "|ada1" in command(
        f"sql {table_args} --width 0", "SELECT username FROM created_users"
    )


def test_ingest_publishes_successful_runs_before_exiting_on_failed_run(
    command, spark, tmp_path
):
    responses = [response(1, [record()]), response(2, [record()], status_code=503)]
    write_input_file(tmp_path / "landing", "api_responses", responses)
    command_line = (
        f"ingest --responses {tmp_path}/landing --topic-folder {tmp_path}/topic"
    )
    with pytest.raises(SystemExit, match="1 runs had no usable response"):
        command(f"{command_line} --report {tmp_path}/report")
    report_df = spark.read.parquet(f"{tmp_path}/report").select("run_id", "run_status")
    assert dict(report_df.collect()) == {1: "published", 2: "failed"}
    assert (
        spark.read.parquet(f"{tmp_path}/topic", recursiveFileLookup=True).count() == 1
    )


def test_run_writes_output_and_refuses_to_overwrite(command, spark, tmp_path, odd_data):
    command_line = (
        f"run profile_user_table --data {odd_data.path} --output {tmp_path}/out"
    )
    command(command_line)
    assert spark.read.parquet(f"{tmp_path}/out").count() == 11
    with pytest.raises(Exception, match="already exists"):
        command(command_line)


def test_run_persists_job_data_at_given_location(command, spark, tmp_path, odd_data):
    command_line = f"run archive_expiring_messages --data {odd_data.path} --location {tmp_path}/archive"
    for _ in range(2):
        command(command_line)
    expected_count = sum(
        row["messages"] for row in expected_broker.archive_expiring_messages(odd_data)
    )
    assert spark.read.parquet(f"{tmp_path}/archive").count() == expected_count


def test_backfill_is_idempotent(command, tmp_path):
    bodies = [json.dumps(record()), json.dumps(record()), "{"]
    raw_rows = [
        {"record_id": n, "source_file": "a", "body": body}
        for n, body in enumerate(bodies)
    ]
    write_input_file(tmp_path / "dumps", "raw_users", raw_rows)
    table_args = f"--location {tmp_path}/users --namespace backfilled"
    for _ in range(2):
        assert "success=2 failed=1 total=3" in command(
            f"backfill --dumps {tmp_path}/dumps {table_args}"
        )
    assert "|  2|" in command(
        f"sql {table_args}", "SELECT count(*) AS n FROM created_users"
    )


def test_report_reads_view_materialized_by_follow(command, tmp_path):
    user = {"id": make_user_id(1), "email": " Ada@Mail.Example"}
    write_input_file(tmp_path / "topic", "user_messages", [message(0, user)])
    view_args = f"emails --location {tmp_path}/view"
    command(
        f"follow {view_args} --topic-folder {tmp_path}/topic --checkpoint {tmp_path}/c --once"
    )
    assert "|ada@mail.example|" in command(f"report {view_args}")


def test_view_with_lateness_limit_drops_late_messages(command, tmp_path):
    view_args = f"bursts --location {tmp_path}/view"
    user = {"id": make_user_id(1)}
    follow_command = f"follow {view_args} --topic-folder {tmp_path}/topic --checkpoint {tmp_path}/c --once"
    for seconds in (86_400, 0):
        write_input_file(
            tmp_path / "topic",
            "user_messages",
            [message(seconds + n, user, seconds) for n in (0, 1)],
        )
        command(follow_command, "--lateness", "1 hour")
    assert command(f"report {view_args}").count(make_user_id(1)) == 1


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert all(
        f"| `{name}` | {summary(job)} |" in readme
        for name, job in discover_jobs().items()
    )


def test_default_trigger_and_retry_settings():
    common_args = "--brokers broker.example:9092 --checkpoint c"
    publish_args = build_parser().parse_args(
        f"publish --landing l {common_args}".split()
    )
    consume_args = build_parser().parse_args(
        f"consume --location l {common_args}".split()
    )
    assert (publish_args.every, publish_args.retries, publish_args.retry_seconds) == (
        "1 minute",
        3,
        30,
    )
    assert (consume_args.every, consume_args.offsets_per_trigger) == (
        "10 seconds",
        10_000,
    )


def test_consumer_shuts_down_gracefully_on_sigint(tmp_path):
    write_input_file(
        tmp_path / "topic", "user_messages", [message(0, {"id": make_user_id(1)})]
    )
    with start_consumer(tmp_path) as process:
        deadline = time.time() + PROCESS_TIMEOUT_SECONDS
        while not (tmp_path / "c/commits/0").exists() and time.time() < deadline:
            time.sleep(0.2)
        process.send_signal(signal.SIGINT)
        _, log = process.communicate(timeout=PROCESS_TIMEOUT_SECONDS)
    assert process.returncode == 0
    assert "batch 0: written, 1 rows" in log and "Traceback" not in log


def test_consumer_exits_nonzero_on_startup_error(tmp_path):
    with start_consumer(tmp_path) as process:
        _, log = process.communicate(timeout=PROCESS_TIMEOUT_SECONDS)
    assert process.returncode == 1 and "PATH_NOT_FOUND" in log
