"""Fetch, publish or consume users, follow the topic, look after the table, or run a job.

Set-up errors and failed streams end the process with a traceback and a non-zero status. SIGINT and
SIGTERM stop a running stream cleanly; its next start goes on from the checkpoint.
"""

import logging
from argparse import ArgumentParser, BooleanOptionalAction, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence

from rosterflow import commands
from rosterflow.operators.runs import RECORDS_PER_RUN, RUN_RETRIES
from rosterflow.plans.registry import discover_jobs, summary
from rosterflow.schemas import USER_NAMESPACE, USER_TABLE, USER_TOPIC
from rosterflow.session import KAFKA_PACKAGE, build_session
from rosterflow.sources.catalog import PREVIEW_ROWS
from rosterflow.sources.landing import LANDING_FORMATS
from rosterflow.sources.topics import OFFSETS_PER_TRIGGER
from rosterflow.streaming.consumer import CONSUMER_INTERVAL
from rosterflow.streaming.publisher import PUBLISHER_INTERVAL
from rosterflow.streaming.runtime import RETRY_SECONDS

CELL_WIDTH = 40


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command in a session of its own, which is closed whatever happens."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("rosterflow").setLevel(logging.INFO)
    packages = [KAFKA_PACKAGE] if getattr(args, "brokers", None) else []
    with build_session(
        f"rosterflow-{args.command.__name__}", dict(args.conf), packages
    ) as spark:
        args.command(spark, args)


def build_parser() -> ArgumentParser:
    """The command line; each command's function is left in ``command``."""
    parser = ArgumentParser(prog="rosterflow", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Callable, *option_groups: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        sub = subparsers.add_parser(
            command.__name__,
            help=command.__doc__,
            description=command.__doc__,
            formatter_class=RawDescriptionHelpFormatter,
        )
        sub.set_defaults(command=command)
        _add_key_value_option(sub, "--conf", "a Spark setting")
        for add_options in option_groups:
            add_options(sub)
        return sub

    add(commands.fetch, _stream_options, _landing_options, _fetcher_options)
    add(
        commands.publish,
        _topic_options,
        _stream_options,
        _landing_options,
        _publisher_options,
    )
    ingest = add(commands.ingest, _topic_options)
    ingest.add_argument(
        "--responses", required=True, help="Parquet files of API responses"
    )
    ingest.add_argument(
        "--report", required=True, help="new folder for one row per run"
    )
    add(
        commands.consume,
        _topic_options,
        _stream_options,
        _name_options,
        _consumer_options,
    )
    backfill = add(commands.backfill, _table_options)
    backfill.add_argument("--dumps", required=True, help="Parquet files of dump lines")
    follow = add(commands.follow, _view_options, _topic_options, _stream_options)
    follow.add_argument(
        "--lateness", help="ignore messages later than this, such as '7 days'"
    )
    add(commands.report, _view_options, _result_options)
    add(commands.preview, _table_options, _result_options)
    add(commands.sql, _table_options, _result_options).add_argument("query")
    compact = add(commands.compact, _table_options)
    compact.add_argument("--into", required=True, help="the table's new location")
    add(commands.run, _job_options, _result_options)
    return parser


def _add_key_value_option(parser: ArgumentParser, flag: str, meaning: str) -> None:
    def key_value(text: str) -> tuple[str, str]:
        key, value = text.split("=", 1)
        return key, value

    parser.add_argument(
        flag,
        type=key_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help=meaning,
    )


def _topic_options(parser: ArgumentParser) -> None:
    place = parser.add_mutually_exclusive_group(required=True)
    place.add_argument("--brokers", help="Kafka bootstrap servers")
    place.add_argument("--topic-folder", help="folder that stands in for the broker")
    parser.add_argument("--topic", default=USER_TOPIC, help="default: %(default)s")
    _add_key_value_option(
        parser, "--kafka-option", "an option of Spark's Kafka connector"
    )
    reading = parser.add_argument_group("reading the topic")
    reading.add_argument(
        "--offsets-per-trigger",
        type=int,
        default=OFFSETS_PER_TRIGGER,
        help="batch size on Kafka; default: %(default)s",
    )
    reading.add_argument("--files-per-trigger", type=int, help="batch size on a folder")
    reading.add_argument(
        "--fail-on-data-loss",
        action=BooleanOptionalAction,
        help="stop at messages that expired unread, or log them and go on; "
        "default: stop on a folder, go on with Kafka",
    )


def _stream_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--checkpoint", required=True, help="shared folder for the stream's state"
    )
    pace = parser.add_mutually_exclusive_group()
    pace.add_argument(
        "--every", default=CONSUMER_INTERVAL, help="interval; default: %(default)s"
    )
    pace.add_argument(
        "--once", action="store_true", help="work off what is there, then stop"
    )


def _landing_options(parser: ArgumentParser) -> None:
    parser.set_defaults(every=PUBLISHER_INTERVAL)
    parser.add_argument(
        "--landing", required=True, help="folder in which responses arrive"
    )
    parser.add_argument(
        "--retries", type=int, default=RUN_RETRIES, help="of a failed run"
    )
    parser.add_argument("--retry-seconds", type=float, default=RETRY_SECONDS)


def _fetcher_options(parser: ArgumentParser) -> None:
    parser.add_argument("--url", required=True, help="address of the user API")
    parser.add_argument(
        "--records", type=int, default=RECORDS_PER_RUN, help="to ask for per run"
    )
    parser.add_argument(
        "--runs", type=int, default=1, help="to make side by side per trigger"
    )


def _publisher_options(parser: ArgumentParser) -> None:
    parser.add_argument("--format", choices=LANDING_FORMATS, default="parquet")
    parser.add_argument(
        "--reports", help="folder for run statistics and rejected input"
    )
    parser.add_argument(
        "--random-ids", action="store_true", help="not ids that survive retries"
    )


def _consumer_options(parser: ArgumentParser) -> None:
    store = parser.add_mutually_exclusive_group(required=True)
    store.add_argument("--location", help="folder of the Parquet user table")
    store.add_argument(
        "--cassandra", action="store_true", help="write to Cassandra instead"
    )
    parser.add_argument(
        "--replicas", type=int, default=1, help="for a new Cassandra keyspace"
    )
    parser.add_argument("--dead-letters", help="folder for refused messages")
    parser.add_argument("--progress", help="folder for one JSON file per micro-batch")
    parser.add_argument(
        "--skip-failed-batches", action="store_true", help="go on and lose them"
    )


def _view_options(parser: ArgumentParser) -> None:
    parser.add_argument("view", choices=commands.VIEWS)
    parser.add_argument(
        "--location", required=True, help="folder in which the view is kept"
    )


def _name_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--namespace", default=USER_NAMESPACE, help="default: %(default)s"
    )
    parser.add_argument("--table", default=USER_TABLE, help="default: %(default)s")


def _table_options(parser: ArgumentParser) -> None:
    _name_options(parser)
    parser.add_argument(
        "--location", required=True, help="folder of the Parquet user table"
    )


def _job_options(parser: ArgumentParser) -> None:
    jobs = discover_jobs()
    listing = (f"  {name}\n      {summary(job)}" for name, job in jobs.items())
    parser.epilog = "\n".join(["jobs:", *listing])
    parser.add_argument("job", choices=jobs, metavar="JOB")
    parser.add_argument("--data", required=True, help="folder of the data set")
    parser.add_argument(
        "--location", help="for a job that writes a table, topic or archive: where"
    )


def _result_options(parser: ArgumentParser) -> None:
    parser.add_argument("--rows", type=int, default=PREVIEW_ROWS, help="rows to show")
    parser.add_argument(
        "--width", type=int, default=CELL_WIDTH, help="per cell; 0 for no limit"
    )
    parser.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
