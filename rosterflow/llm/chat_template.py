r"""Chat template with escaping that prevents message content from being parsed as a turn marker.

A turn is ``<|im_start|>ROLE\nTEXT<|im_end|>\n``. In message text, ``<|`` is escaped as ``<\|``, and
an existing ``<\|`` gets one more backslash. All other text is unchanged. Roles are
percent-encoded.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_replace,
    split,
    struct,
    substr,
    substring_index,
    transform,
    url_decode,
    url_encode,
)

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"


def header(role: Column | str) -> Column:
    return concat(lit(TURN_START), url_encode(role), lit("\n"))


def escape(text: Column | str) -> Column:
    return regexp_replace(text, r"<(\\*+\|)", r"<\\$1")


def unescape(text: Column | str) -> Column:
    return regexp_replace(text, r"<\\(\\*+\|)", "<$1")


def parse_turns(formatted: Column | str) -> Column:
    """Parse a formatted conversation into turns, each with its original ``role`` and ``text``."""

    def parse_turn(raw_turn: Column) -> Column:
        first_line = substring_index(raw_turn, "\n", 1)
        return struct(
            url_decode(substr(first_line, lit(len(TURN_START) + 1))).alias("role"),
            unescape(substr(raw_turn, length(first_line) + 2)).alias("text"),
        )

    raw_turns = F.filter(split(formatted, re.escape(TURN_END)), lambda turn: turn != "")
    return transform(raw_turns, parse_turn)


def extract_masked_spans(formatted: Column | str, mask: Column | str) -> Column:
    """Return the unescaped text of each span in a loss mask."""
    return transform(
        mask,
        lambda span: unescape(substr(formatted, span["start"] + 1, span["length"])),
    )
