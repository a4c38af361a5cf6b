"""UTC timestamp arithmetic on epoch microseconds."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    when,
)

MILLISECOND = 1_000
MINUTE = 60_000 * MILLISECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_ISO_DATE = r"(19|2\d)\d\d-\d\d-\d\d"
_ISO_TIME = r"T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
_ISO_ZONE = r"(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))"


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide 64-bit integers exactly, rounding toward negative infinity."""
    divisor = lit(divisor)
    return call_function("div", dividend - pmod(dividend, divisor), divisor)


def period_index(timestamp: Column | str, period_micros: int) -> Column:
    """Return the number of whole periods between the epoch and ``timestamp``."""
    return floor_div(unix_micros(timestamp), period_micros)


def period_start(timestamp: Column | str, period_micros: int) -> Column:
    """Truncate ``timestamp`` to the start of its UTC minute, hour or other period."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(period_micros)))


def utc_date(timestamp: Column | str) -> Column:
    """Return the calendar date of ``timestamp`` in UTC."""
    return date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Return the milliseconds from ``start`` to ``end``, rounded toward negative infinity."""
    return floor_div(unix_micros(end) - unix_micros(start), MILLISECOND)


def parse_iso_instant(text: Column) -> Column:
    """Parse an ISO date (as midnight UTC) or an ISO timestamp with a zone, for years 1900 to 2999.

    Any other input returns null. Spark's cast also accepts padded, partial and zoneless strings,
    so the format is validated first and the cast only has to reject nonexistent dates.
    """
    zoned_text = when(text.rlike(rf"\A{_ISO_DATE}{_ISO_TIME}{_ISO_ZONE}\z"), text).when(
        text.rlike(rf"\A{_ISO_DATE}\z"), concat(text, lit("T00:00:00Z"))
    )
    return zoned_text.try_cast("timestamp")
