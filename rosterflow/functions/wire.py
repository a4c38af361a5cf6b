"""The topic's wire format: ASCII-only JSON with a space after each separator and explicit nulls."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    concat,
    concat_ws,
    left,
    lit,
    lower,
    replace,
    split,
    substr,
    to_json,
    transform,
    when,
    zip_with,
)

from rosterflow.schemas import MESSAGE_FIELDS

# Printable ASCII, excluding double quotes and backslashes.
_NO_ESCAPE_PATTERN = r"\A[ !#-\[\]-~]*+\z"

# Serialized JSON has no raw control characters, so one is a safe placeholder for escaped backslashes.
_BACKSLASH_PLACEHOLDER = "\x01"


def to_wire_json(fields: Sequence[str] = MESSAGE_FIELDS) -> Column:
    """Serialize the string columns ``fields`` as a JSON object, byte-identical to ``json.dumps``."""
    entries = zip_with(
        lit([f'"{name}": ' for name in fields]),
        array(*fields),
        lambda key_prefix, text: concat(key_prefix, _encode_json_value(text)),
    )
    return concat(lit("{"), concat_ws(", ", entries), lit("}"))


def _encode_json_value(text: Column) -> Column:
    """Encode a string as JSON. Most values only need quoting, so they bypass the JSON writer."""
    json_array = to_json(array(text), {"writeNonAsciiCharacterAsCodePoint": "true"})
    escaped = _replace(btrim(json_array, lit("[]")), "\x7f", r"\u007f")
    return (
        when(text.isNull(), "null")
        .when(text.rlike(_NO_ESCAPE_PATTERN), concat(lit('"'), text, lit('"')))
        .otherwise(_lowercase_unicode_escapes(escaped))
    )


def _lowercase_unicode_escapes(text: Column) -> Column:
    """Convert Spark's uppercase hex digits in Unicode escapes to the wire format's lowercase."""

    def lowercase_hex_digits(segment: Column, index: Column) -> Column:
        lowercased = concat(lower(left(segment, lit(4))), substr(segment, lit(5)))
        return when(index == 0, segment).otherwise(lowercased)

    segments = split(_replace(text, "\\\\", _BACKSLASH_PLACEHOLDER), r"\\u")
    return _replace(
        array_join(transform(segments, lowercase_hex_digits), r"\u"),
        _BACKSLASH_PLACEHOLDER,
        "\\\\",
    )


def _replace(text: Column, old: str, new: str) -> Column:
    return replace(text, lit(old), lit(new))
