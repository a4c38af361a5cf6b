"""Column expressions for texts and word arrays. All run in the JVM, without Python UDFs."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    get,
    greatest,
    lit,
    regexp_extract_all,
    size,
    transform,
    translate,
)

NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def extract_lowercase_words(
    text: Column | str, pattern: str = NON_WHITESPACE_PATTERN
) -> Column:
    """Lowercase the ASCII letters in ``text`` and return all matches of ``pattern``."""
    lowercased = translate(null_to_empty(text), ascii_uppercase, ascii_lowercase)
    return regexp_extract_all(lowercased, lit(pattern), 0)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it per element."""
    return transform(F.array(value), lambda bound: func(bound))[0]


def map_sliding_windows(
    items: Column, width: int, combine: Callable[..., Column], at_least: int = 0
) -> Column:
    """Apply ``combine(first, second, ...)`` to each sliding window of ``width`` array elements.

    With ``at_least=1``, a non-empty array shorter than ``width`` yields one null-padded window.
    """

    def map_windows(array: Column) -> Column:
        first_elements = F.slice(
            array, 1, greatest(size(array) - width + 1, lit(at_least))
        )
        return transform(
            first_elements,
            lambda first, i: combine(
                first, *(get(array, i + n) for n in range(1, width))
            ),
        )

    return bind_once(items, map_windows)
