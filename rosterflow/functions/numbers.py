"""Number formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    format_string,
    get,
    lit,
    printf,
    regexp_replace,
    transform,
    when,
)

_DOUBLE_DIGITS = 17


def format_double(number: Column) -> Column:
    """Format a double in its shortest round-trip form: ``12.5``, ``100.0``, ``1e-05``, ``2e+16``.

    Spark's built-in cast would produce ``1.0E-5``, and switches to scientific notation at 1e7.
    """
    magnitude = F.abs(number)
    fixed_point = regexp_replace(format_string("%.21f", number), r"(?<=\d)0+$", "")
    candidates = transform(
        lit([f"%.{precision}e" for precision in range(_DOUBLE_DIGITS)]),
        lambda pattern: printf(pattern, number),
    )
    scientific = get(
        F.filter(candidates, lambda text: text.try_cast("double") == number), 0
    )
    return when(
        (magnitude == 0) | ((magnitude >= 1e-4) & (magnitude < 1e16)), fixed_point
    ).otherwise(scientific)
