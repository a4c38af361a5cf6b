"""Tests for the built-in jobs (SQL parity, empty corpora) and the end-to-end pipeline."""

import subprocess
import sys
from pathlib import Path

import duckdb
import pytest

import corpus_pipeline
from rosterflow.llm import jobs, jobs_sql
from rosterflow.llm.corpus import read_documents
from rosterflow.llm.pieces import PieceModel
from tests.llm.support import EDGE_CASE_DOCS, documents, generate_text, write_corpus
from tests.llm.test_quality import make_corrupted_text
from tests.llm.test_toxicity import CLEAN_DOCS, TOXIC_DOCS, make_toxic_text
from tests.support import assert_same_rows, collect_rows

JOBS = [
    jobs.piece_digests,
    jobs.shard_documents,
    jobs.license_mentions,
    jobs.benchmark_leaks,
    jobs.language_model_scores,
    jobs.quality_scores,
    jobs.toxicity_scores,
    jobs.near_duplicates,
]
SQL_BY_JOB = {
    jobs.license_mentions: jobs_sql.LICENSE_NAME_POSITIONS_SQL,
    jobs.near_duplicates: jobs_sql.SHINGLE_COMPONENTS_SQL,
}


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    return write_corpus(spark, tmp_path_factory.mktemp("empty-corpus"))


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_reference_sql(spark, sample_data, job):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_data.path}/documents.parquet").create_view(
        "documents"
    )
    result = connection.sql(SQL_BY_JOB[job])
    expected = [dict(zip(result.columns, row)) for row in result.fetchall()]
    assert_same_rows(
        collect_rows(job(spark, sample_data.path).select(result.columns)), expected
    )


@pytest.mark.parametrize("job", [*JOBS, corpus_pipeline.run])
def test_empty_corpus_returns_empty_result(spark, empty_corpus, job):
    assert job(spark, empty_corpus).collect() == []


@pytest.fixture(scope="module")
def wordless_corpus(spark, tmp_path_factory):
    return write_corpus(
        spark,
        tmp_path_factory.mktemp("wordless-corpus"),
        documents=[(n, text, None, None, None) for n, text in EDGE_CASE_DOCS[:3]],
        labels=[(1, 0, 1), (2, 1, 0), (3, None, 1)],
        benchmark=[(None, None)],
    )


@pytest.mark.parametrize("job", JOBS)
def test_job_handles_corpus_without_words(spark, wordless_corpus, job):
    expected = [] if job is jobs.benchmark_leaks else [1, 2, 3]
    assert (
        sorted(row.doc_id for row in job(spark, wordless_corpus).collect()) == expected
    )


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    benchmark_text = generate_text(7, 30)
    spam_docs = [(n, make_corrupted_text(n)) for n in range(500, 560)]
    unlabelled_docs = [
        (600, make_corrupted_text(600)),
        (601, make_toxic_text(601, "nitwit", "blockhead")),
        (602, CLEAN_DOCS[0][1] + " Again."),
        (603, f"{generate_text(8, 27)}\n{benchmark_text}"),
        (604, generate_text(604, 60)),
    ]
    rows = CLEAN_DOCS + CLEAN_DOCS[:3] + TOXIC_DOCS + spam_docs + unlabelled_docs
    corpus_dir = write_corpus(
        spark,
        tmp_path,
        documents=[(n, text, None, "made-up", len(text)) for n, text in rows],
        labels=[
            (n, int(n < 500), int(400 <= n < 500))
            for n, _ in CLEAN_DOCS + TOXIC_DOCS + spam_docs
        ],
        benchmark=[(1, benchmark_text)],
    )
    encoded = corpus_pipeline.run(spark, corpus_dir).filter(
        "lossless AND n_tokens = size(ids)"
    )
    decoded = encoded.select("doc_id", PieceModel.load().decode("ids")).collect()
    assert sorted(decoded) == [*CLEAN_DOCS, unlabelled_docs[-1]]
    assert read_documents(spark, corpus_dir).count() == len(rows)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_preserves_edge_case_rows_without_labels_or_benchmark(
    spark, empty_corpus, name, stage
):
    docs = documents(spark, EDGE_CASE_DOCS, clashing=True)
    result = stage(spark, docs, empty_corpus)
    if name == "tokenization":
        docs = docs.select("doc_id")
        result = result.filter("lossless").select("doc_id")
    assert result.dtypes == docs.dtypes
    assert_same_rows(collect_rows(result), collect_rows(docs))


def test_jobs_run_without_package_installed_on_executors(sample_data, tmp_path):
    script = f"""
import sys
sys.path.insert(0, {str(Path(corpus_pipeline.__file__).parent)!r})
import corpus_pipeline
from rosterflow.llm.jobs import language_model_scores
from rosterflow.session import build_session

spark = build_session(settings={{"spark.master": "local[2]", "spark.sql.shuffle.partitions": "2"}})
for job in (language_model_scores, corpus_pipeline.run):
    assert job(spark, {str(Path(sample_data.path).with_name("sf0.001"))!r}).collect()
"""
    subprocess.run(
        [sys.executable, "-c", script], cwd=tmp_path, check=True, timeout=600
    )
