"""Helpers for JSON stored as VARIANT, which distinguishes a missing field from a JSON null.

Paths are dot-separated field names such as ``location.city``; an empty path selects the root value.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    expr,
    initcap,
    left,
    lit,
    schema_of_variant,
    try_element_at,
    try_variant_get,
    when,
)

from rosterflow.functions.numbers import format_double

_SCALAR_TYPES = "map('VOID', 'null', 'STRING', 'string', 'BOOLEAN', 'boolean')"

# Spark types inferred for numbers written with a fraction or an exponent. 100.0 is a low-precision
# decimal with scale 0, whereas an integer is only inferred as a decimal at 19 digits or more.
_FLOAT_TYPES = r"\A(DOUBLE|DECIMAL\(((\d|1[0-8]),|\d+,[1-9]))"


def member(value: Column, path: str = "", as_type: str = "variant") -> Column:
    """Return the field at ``path``, or SQL null if it is missing or cannot be cast to ``as_type``."""
    return try_variant_get(value, f"$.{path}" if path else "$", as_type)


def is_object(value: Column, path: str = "") -> Column:
    """Check whether ``path`` holds a JSON object. Only objects can be cast to an empty struct."""
    return member(value, path, "struct<>").isNotNull()


def json_type(value: Column) -> Column:
    """Return the JSON type name, or SQL null if the value is missing.

    The name is one of ``object``, ``array``, ``string``, ``number``, ``boolean`` or ``null``.
    """
    scalar_type = try_element_at(expr(_SCALAR_TYPES), schema_of_variant(value))
    return (
        when(is_object(value), "object")
        .when(_is_array(value), "array")
        .when(value.isNotNull(), coalesce(scalar_type, lit("number")))
    )


def get_string_field(value: Column, path: str = "") -> Column:
    """Return the field at ``path`` if it is a JSON string, otherwise null."""
    # Only JSON strings can be cast to binary.
    return member(value, path, "binary").cast("string")


def variant_to_text(value: Column, capital_booleans: bool = False) -> Column:
    """Return strings unchanged, other values as JSON text, and null for missing or null values."""
    text = member(value, as_type="string")
    # Skip schema inference for objects and arrays, because Spark recurses deeply into them.
    spark_type = when(~left(text, lit(1)).isin("{", "["), schema_of_variant(value))
    formatted = when(spark_type.isin("STRING", "BIGINT"), text).when(
        spark_type.rlike(_FLOAT_TYPES), format_double(text.try_cast("double"))
    )
    if capital_booleans:
        formatted = formatted.when(spark_type == "BOOLEAN", initcap(text))
    return formatted.otherwise(text)


def _is_array(value: Column) -> Column:
    return member(value, as_type="array<variant>").isNotNull()
