"""Text normalization."""

import re
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import make_valid_utf8, translate, trim, when


def normalize_contact(text: Column | str) -> Column:
    """Normalize an email or phone for comparison: trim spaces, lowercase A-Z, null if empty."""
    trimmed = trim(text)
    return when(trimmed != "", translate(trimmed, ascii_uppercase, ascii_lowercase))


def decode_utf8(value: Column) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return make_valid_utf8(value.cast("string"))


def quote_sql_string(text: str) -> str:
    """Escape and quote ``text`` as a Spark SQL string literal."""
    return "'" + re.sub(r"(['\\])", r"\\\1", text) + "'"
