from datetime import timedelta
from itertools import pairwise
from operator import itemgetter

from tests.expected.rules import (
    MISSING,
    fault,
    group_by,
    json_type,
    to_millis,
    select_fields,
    profile,
    parse_strict_json,
    get_string_at_path,
)


def _response_error_reason(status, body):
    if status is None:
        return "no_answer"
    if status >= 400:
        return "http_error"
    if not isinstance(body, dict):
        return "bad_json" if body is MISSING else "not_object"
    results_type = json_type(body.get("results", []))
    return {"array": None, "null": "results_null"}.get(results_type, "results_not_list")


def opened(data):
    for row in sorted(
        data["api_responses"], key=itemgetter("try_number", "response_id")
    ):
        body = parse_strict_json(row["body"])
        reason = _response_error_reason(row["status_code"], body)
        yield row | {
            "reason": reason,
            "records": [] if reason else body.get("results", []),
        }


def elements(data):
    return [
        row
        | {
            "record_no": n,
            "record": record,
            "username": get_string_at_path(record, "login.username"),
        }
        for row in opened(data)
        for n, record in enumerate(row["records"])
    ]


def valid_profiles(data):
    return [
        profile(row["record"]) for row in elements(data) if not fault(row["record"])
    ]


def explode_responses(data):
    return [
        select_fields(row, "response_id", "record_no", "run_id", "username")
        | {"json_type": json_type(row["record"])}
        for row in elements(data)
    ]


def quarantine_responses(data):
    columns = ("response_id", "run_id", "status_code", "reason", "body")
    return [select_fields(row, *columns) for row in opened(data) if row["reason"]]


def cap_run_records(data):
    return [
        select_fields(row, "run_id", "response_id", "record_no", "username")
        | {"place": rank}
        for run_records in group_by(elements(data), "run_id").values()
        for rank, row in enumerate(run_records[:50], start=1)
    ]


def run_retry_outcomes(data):
    for run_id, attempts in group_by(opened(data), "run_id").items():
        successes = [row for row in attempts if not row["reason"]]
        exhausted = any(row["try_number"] >= 4 for row in attempts)
        yield {
            "run_id": run_id,
            "tries": len(attempts),
            "good_try": successes[0]["try_number"] if successes else None,
            "wait_ms": (
                to_millis(successes[0]["fetched_at"] - successes[0]["scheduled_at"])
                if successes
                else None
            ),
            "outcome": (
                "succeeded" if successes else "exhausted" if exhausted else "pending"
            ),
            "surplus_records": sum(len(row["records"]) for row in successes[1:]),
        }


def missed_schedule_minutes(data):
    minute = timedelta(minutes=1)
    scheduled_times = [row["scheduled_at"] for row in opened(data) if not row["reason"]]
    for previous, end in pairwise(
        sorted({ts.replace(second=0, microsecond=0) for ts in scheduled_times})
    ):
        start = previous + minute
        if start < end:
            run_ids = {
                r["run_id"]
                for r in data["api_responses"]
                if start <= r["scheduled_at"] < end
            }
            yield {
                "gap_start": start,
                "gap_end": end,
                "missed_minutes": (end - start) // minute,
                "failed_runs": len(run_ids),
            }


def publish_run_stats(data):
    for row in opened(data):
        if not row["reason"]:
            total = len(row["records"])
            failed = sum(bool(fault(record)) for record in row["records"])
            counts = {"success": total - failed, "failed": failed, "total": total}
            yield select_fields(row, "response_id", "run_id") | counts


def surface_failed_runs(data):
    reasons = (
        "no_answer http_error bad_json not_object results_null results_not_list".split()
    )
    stats_by_run = group_by(publish_run_stats(data), "run_id")
    for run_id, attempts in group_by(opened(data), "run_id").items():
        row = {
            name: sum(attempt["reason"] == name for attempt in attempts)
            for name in reasons
        }
        for name in ("success", "failed", "total"):
            row[name] = (
                sum(stats[name] for stats in stats_by_run[run_id])
                if run_id in stats_by_run
                else None
            )
        status = (
            "published"
            if row["success"]
            else "all_rejected" if row["total"] else "empty"
        )
        yield row | {
            "run_id": run_id,
            "run_status": status if run_id in stats_by_run else "failed",
        }
