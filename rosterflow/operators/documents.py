"""Helpers for parsing JSON text once per row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    concat,
    explode,
    from_json,
    lit,
    try_variant_get,
    when,
    xxhash64,
)

from rosterflow.session import ALLOW_DUPLICATE_KEYS_CONF

# The parser's default limits (1,000 nesting levels, 1,000 digits, 20 MB strings) reject valid JSON.
# Number length stays capped because parsing time is quadratic in the number of digits.
JSON_LIMITS = {
    "maxNestingDepth": str(2**31 - 1),
    "maxNumLen": str(1_000_000),
    "maxStringLen": str(2**31 - 1),
}

# Spark builds a VARIANT recursively; at twice this depth, a stack overflow crashes the JVM.
MAX_VARIANT_DEPTH = 1_500


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column that is evaluated exactly once per row.

    Predicate pushdown inlines a projected expression into every predicate that references it. Spark
    cannot push a filter on a generator's output below it, so the value is emitted via ``explode``.
    """
    return df.withColumn(name, explode(array(value)))


def parse_variant(df: DataFrame, text: Column, standard: bool = True) -> Column:
    """Parse the first JSON value in ``text`` as a VARIANT.

    Single quotes and NaN are accepted if ``standard`` is false. Duplicate keys resolve to the last
    value. Spark supports that only through a session config read at execution time, so it must be
    enabled on the session.
    """
    if df.sparkSession.conf.get(ALLOW_DUPLICATE_KEYS_CONF) != "true":
        raise RuntimeError(
            f"set {ALLOW_DUPLICATE_KEYS_CONF} to true, as build_session does"
        )
    strict_options = (
        {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
        if standard
        else {}
    )
    options = JSON_LIMITS | strict_options | {"maxNestingDepth": str(MAX_VARIANT_DEPTH)}
    return from_json(text, "variant", options)


def with_parsed_json(df: DataFrame, name: str, text: Column) -> DataFrame:
    """Add ``text`` as a VARIANT column, or null unless it is exactly one standard JSON value.

    Spark's parser ignores anything after the first value. To detect trailing content, the text is
    parsed as ``[text, sentinel]``, where the sentinel is the text's hash. The sentinel is the second
    element only if nothing follows the first value.
    """
    sentinel = xxhash64(text)
    wrapped = concat(lit("["), text, lit(","), sentinel.cast("string"), lit("]"))
    parsed = with_column_evaluated_once(df, name, parse_variant(df, wrapped))
    is_valid = try_variant_get(name, "$[1]", "long") == sentinel
    return with_column_evaluated_once(
        parsed, name, when(is_valid, try_variant_get(name, "$[0]", "variant"))
    )
