"""Per-group operations that are resistant to data skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    xxhash64,
    zeroifnull,
)

from rosterflow.workspace import broadcast_if_small, materialize

ROWS_PER_SALT = 65_536


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    version: Column,
    *aggregates: Column,
) -> DataFrame:
    """Return ``columns`` from the row with the highest ``version`` per key, plus ``aggregates``.

    Partial aggregation lets each task reduce a hot key to one row before the shuffle.
    """
    latest = max_by(struct(*columns), version).alias("_latest")
    grouped = df.groupBy(*keys).agg(latest, *aggregates)
    return grouped.select(*keys, "_latest.*", *grouped.columns[len(keys) + 1 :])


def with_group_leader(
    df: DataFrame,
    keys: Sequence[str],
    rank_col: str,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Keep rows in groups of two or more, adding the group's ``leader`` and ``members`` count.

    The leader is the minimum of ``rank_col``, which should be unique. The join back to ``df`` is
    salted: each group gets one salt per ``rows_per_salt`` members, and rows are assigned to salts by
    a hash of ``rank_col``. Only groups above that size need a salt-count lookup, and there can be
    only a few of them.
    """
    keys = list(keys)
    groups = df.groupBy(keys).agg(
        F.min(rank_col).alias("leader"), count("*").alias("members")
    )
    groups = materialize(groups.filter(col("members") > 1), "groups")

    num_salts = ceil(col("members") / rows_per_salt)
    skewed_groups = broadcast_if_small(
        groups.filter(num_salts > 1).select(*keys, num_salts.alias("_salts"))
    )
    salted_groups = groups.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return (
        df.join(skewed_groups, keys, "left")
        .withColumn("_salt", zeroifnull(pmod(xxhash64(rank_col), "_salts")))
        .join(salted_groups, [*keys, "_salt"])
        .drop("_salt", "_salts")
    )
