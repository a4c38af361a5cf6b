"""Tests for running corpus jobs by name from the CLI, using synthetic texts."""

import pytest
from pyspark.errors import AnalysisException

from rosterflow.llm.__main__ import build_parser, write_result
from tests.llm.support import write_corpus
from tests.llm.test_jobs import JOBS


def test_help_lists_every_job():
    help_text = build_parser().format_help()
    assert all(job.__name__ in help_text for job in JOBS)


def test_job_writes_result_and_refuses_to_overwrite(spark, tmp_path):
    rows = [(1, "Under the MIT License.", None, None, None)]
    corpus_path = write_corpus(spark, tmp_path, documents=rows)
    output_path = str(tmp_path / "result")
    arguments = vars(
        build_parser().parse_args(["license_mentions", corpus_path, output_path])
    )

    write_result(spark, **arguments)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_result(spark, **arguments)
    assert spark.read.parquet(output_path).select("doc_id", "labels").collect() == [
        (1, "mit")
    ]
