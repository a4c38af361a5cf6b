"""Helpers for building small test corpora. All texts, words and labels are synthetic."""

import random
import re
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rosterflow.llm.corpus import SCHEMAS

_ASCII_LOWERCASE_TABLE = str.maketrans(ascii_uppercase, ascii_lowercase)
_SYLLABLES = "ba ke ri lo mu na se ti vo zu an el ir on ust dra fle gri".split()

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "doc row hash slot found bucket words tokens node score size part event".split()
)

EDGE_CASE_DOCS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "One"),
    (5, "ÉCOLE École école straße İ \x00 😀 漢字"),
    (None, "a text without an id"),
    (-(2**63), "the least id"),
    (2**63 - 1, "the greatest id"),
]


def documents(
    spark: SparkSession, rows: list[tuple], clashing: bool = False
) -> DataFrame:
    """Build a three-partition (doc_id, text) DataFrame; ``clashing`` adds conflicting columns."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    docs_df = spark.createDataFrame(table).repartition(3)
    return docs_df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMN_NAMES if clashing}
    )


def write_corpus(spark: SparkSession, corpus_dir: Path, **tables: list[tuple]) -> str:
    for name, schema in SCHEMAS.items():
        df = spark.createDataFrame(tables.get(name, []), schema)
        df.coalesce(2).write.parquet(str(corpus_dir / f"{name}.parquet"))
    return str(corpus_dir)


def tokenize(text: str | None, token_pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(token_pattern, (text or "").translate(_ASCII_LOWERCASE_TABLE))


def get_shingles(text: str | None) -> frozenset[tuple[str, ...]]:
    words = tokenize(text)
    return frozenset(
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
    )


def generate_words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(seed: int, word_count: int) -> str:
    """Generate text with nine words per sentence and three sentences per line."""
    words = generate_words(seed, word_count)
    sentences = [
        " ".join(words[i : i + 9]).capitalize() + "." for i in range(0, word_count, 9)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 3]) for i in range(0, len(sentences), 3)
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_udf(df: DataFrame) -> bool:
    return bool(re.search("Python|Pandas|Arrow", get_physical_plan(df)))
