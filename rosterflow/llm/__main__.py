"""Apply one operator to a corpus folder, and write its result as Parquet."""

import inspect
from argparse import ArgumentParser
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rosterflow.llm import jobs
from rosterflow.session import build_session


def build_parser() -> ArgumentParser:
    """Build a parser with one subcommand per job, storing the job's function in ``job``."""
    parser = ArgumentParser(prog="python -m rosterflow.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in inspect.getmembers(jobs, inspect.isfunction):
        if job.__module__ == jobs.__name__ and not name.startswith("_"):
            description = inspect.getdoc(job)
            summary = description.splitlines()[0].replace("%", "%%")
            subparser = subparsers.add_parser(
                name, help=summary, description=description
            )
            subparser.add_argument("corpus", help="the folder with documents.parquet")
            subparser.add_argument(
                "output", help="a folder for the result; it must not exist yet"
            )
            subparser.set_defaults(job=job)
    return parser


def write_result(
    spark: SparkSession, job: Callable[..., DataFrame], corpus: str, output: str
):
    job(spark, corpus).write.parquet(output)


if __name__ == "__main__":
    arguments = build_parser().parse_args()
    with build_session(f"rosterflow-{arguments.job.__name__}") as session:
        write_result(session, **vars(arguments))
