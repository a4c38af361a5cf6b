"""UUID and content hash expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    decode,
    lit,
    lower,
    md5,
    regexp_extract_all,
    regexp_replace,
    sha2,
    to_json,
    transform,
    unhex,
)

_UUID_PATTERN = (
    r"\p{XDigit}{8}-\p{XDigit}{4}-\p{XDigit}{4}-\p{XDigit}{4}-\p{XDigit}{12}"
)


def is_uuid(text: Column) -> Column:
    """Check whether ``text`` is exactly a UUID (8-4-4-4-12 hex digits, case-insensitive)."""
    # Anchor with \z because $ would also match before a trailing newline.
    return text.rlike(rf"\A{_UUID_PATTERN}\z")


def uuids_in(field: str) -> Column:
    """Extract all UUIDs from a field's bytes in lowercase, including overlapping matches."""
    decoded = decode(col(field).cast("binary"), "ISO-8859-1")
    matches = regexp_extract_all(decoded, lit(f"(?=({_UUID_PATTERN}))"))
    return transform(matches, lambda x: lower(x))


def deterministic_uuid(*parts: Column | str) -> Column:
    """Return the MD5 of ``parts`` joined by ``|``, formatted as a UUID."""
    digest = md5(concat_ws("|", *parts))
    return regexp_replace(digest, "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5")


def sha256_digest(value: Column) -> Column:
    """Return the 32-byte SHA-256 digest, to shuffle and compare instead of the full value."""
    return unhex(sha2(value, 256))


def hash_text_columns(*columns: Column | str) -> Column:
    """Hash several string columns into one digest. Nulls and empty strings hash differently."""
    return sha256_digest(to_json(array(*columns)))
