"""Tests that results are unchanged when every task reading documents fails midway and is retried."""

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from rosterflow.llm.language_model import score_documents
from rosterflow.llm.near_duplicates import find_duplicate_groups
from rosterflow.llm.pitman_yor import PitmanYor
from rosterflow.llm.shards import assign_shards
from tests.llm.support import documents, generate_text
from tests.support import assert_same_rows, collect_rows

OPERATORS = {
    "shards": lambda docs: assign_shards(docs, max_bytes=5_000),
    "near_duplicates": lambda docs: find_duplicate_groups(docs).drop("doc"),
    "language_model": lambda docs: score_documents(
        docs, lit(True), PitmanYor(burn_in=0, samples=1), block_bytes=2_000
    ),
}


def fail_task_once(docs: DataFrame) -> DataFrame:
    def fail_mid_batch_on_first_attempt(batches):
        for batch in batches:
            yield batch[: len(batch) // 2]
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("executor lost")
            yield batch[len(batch) // 2 :]

    return docs.mapInArrow(fail_mid_batch_on_first_attempt, docs.schema)


@pytest.mark.parametrize("name", OPERATORS)
def test_task_retries_do_not_change_results(spark, name):
    docs = documents(
        spark, [(n, generate_text(n % 20, 60 + n % 3)) for n in range(120)]
    )
    assert_same_rows(
        collect_rows(OPERATORS[name](fail_task_once(docs))),
        collect_rows(OPERATORS[name](docs)),
    )
