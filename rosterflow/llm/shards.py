"""Size-bounded sharding using extendible hashing.

A shard holds the documents whose hashed IDs share a bit prefix. Starting from a single bucket, each
oversized bucket is split on the next bit while the others are left unchanged. As a corpus grows,
documents therefore only move out of shards that overflow.

A bucket's ID is its prefix with a leading 1 bit, so ``n`` splits into ``2n`` and ``2n + 1``.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    octet_length,
    shiftright,
    shiftrightunsigned,
    struct,
    substr,
    xxhash64,
)

from rosterflow.llm.columns import null_to_empty
from rosterflow.workspace import broadcast_if_small, materialize

SHARD_BYTES = 32 << 20
MAX_BROADCAST_SLOTS = 2_000_000

_HASH_BITS = 62
_PAGE_BITS = 8


def assign_shards(docs: DataFrame, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Add each document's ``shard`` and that shard's size, ``shard_bytes``, in UTF-8 bytes of text.

    All rows are kept, and existing columns with those names are replaced. No shard exceeds
    ``max_bytes``, except that an oversized document gets its own shard. Rows with the same ID
    (including null) share a shard unless their total size exceeds the limit; then they are salted.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    rows = docs.select(
        struct("*").alias("row"),
        _hash_address("doc_id").alias("address"),
        octet_length(null_to_empty("text")).alias("bytes"),
    )
    sizes = _compute_address_sizes(rows)
    hot_addresses = sizes.filter((col("bytes") > max_bytes) & (col("rows") > 1)).select(
        "address"
    )
    if not hot_addresses.isEmpty():
        rows = _salt_hot_addresses(rows, broadcast_if_small(hot_addresses))
        sizes = _compute_address_sizes(rows)

    rows = rows.withColumn("found", lit(None))
    for depth, page in _build_directory(sizes, max_bytes):
        rows = (
            rows.withColumn("slot", _bucket_at_depth(depth))
            .join(page, "slot", "left")
            .select("row", "address", coalesce("found", "bucket").alias("found"))
        )
    other_cols = docs.drop("shard", "shard_bytes").columns
    return rows.select(
        *(col("row")[name].alias(name) for name in other_cols), "found.*"
    )


def write_shards(docs: DataFrame, path: str, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Write one Parquet file per ``shard=N`` partition under a new ``path`` and read them back."""
    sharded = assign_shards(docs, max_bytes)
    sharded.repartition("shard").write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(sharded.schema).parquet(path)


def shard_hash_prefix(shard: Column | str) -> Column:
    """Return the hash prefix shared by a shard's documents, as a string of 0s and 1s."""
    return substr(F.bin(shard), lit(2))


def _hash_address(*keys: Column | str) -> Column:
    """Return a row's bucket ID at the maximum depth."""
    return shiftrightunsigned(xxhash64(*keys), 64 - _HASH_BITS).bitwiseOR(
        1 << _HASH_BITS
    )


def _bucket_at_depth(depth: int) -> Column:
    return shiftright("address", _HASH_BITS - depth)


def _compute_address_sizes(rows: DataFrame) -> DataFrame:
    agg_exprs = F.sum("bytes").alias("bytes"), count("*").alias("rows")
    return materialize(rows.groupBy("address").agg(*agg_exprs), "shard-loads")


def _salt_hot_addresses(rows: DataFrame, hot_addresses: DataFrame) -> DataFrame:
    """Give each row of a hot address a unique address, materialized to stay stable on retry."""
    salted = rows.join(hot_addresses, "address", "left_semi").withColumn(
        "address", _hash_address("address", monotonically_increasing_id())
    )
    unsalted = rows.join(hot_addresses, "address", "left_anti")
    return unsalted.unionByName(materialize(salted, "scattered-rows"))


def _build_directory(
    sizes: DataFrame, max_bytes: int
) -> Iterator[tuple[int, DataFrame]]:
    """Yield the directory as (depth, page) pairs, each page indexed by ``depth`` prefix bits.

    The first page is deep enough for uniformly distributed data. Later pages cover only the slots
    that are still oversized, so a few huge documents do not repeatedly double the whole directory.
    """
    total_bytes = sizes.agg(F.sum("bytes")).first()[0] or 0
    min_depth = 0
    depth = (total_bytes // max_bytes).bit_length() + 1
    while True:
        page = materialize(
            _build_directory_page(sizes, min_depth, depth, max_bytes), "shard-directory"
        )
        page = broadcast_if_small(page, MAX_BROADCAST_SLOTS)
        yield depth, page
        sizes = sizes.withColumn("slot", _bucket_at_depth(depth)).join(
            page, "slot", "left_anti"
        )
        if sizes.isEmpty():
            return
        sizes = materialize(sizes, "shard-loads")
        min_depth = depth + 1
        depth = min(depth + _PAGE_BITS, _HASH_BITS)


def _build_directory_page(
    sizes: DataFrame, min_depth: int, depth: int, max_bytes: int
) -> DataFrame:
    """Map each ``slot`` of ``depth`` bits to the shallowest ``bucket`` that needs no split."""
    slots = sizes.groupBy(_bucket_at_depth(depth).alias("slot")).agg(
        F.sum("bytes").alias("bytes"), count("*").alias("addresses")
    )
    ancestors = array(
        *(shiftright("slot", bits) for bits in range(depth - min_depth + 1))
    )
    candidates = slots.withColumn("shard", explode(ancestors))
    valid_shards = (
        candidates.groupBy("shard")
        .agg(F.sum("bytes").alias("shard_bytes"), F.sum("addresses").alias("addresses"))
        .filter((col("shard_bytes") <= max_bytes) | (col("addresses") == 1))
    )
    return (
        candidates.select("slot", "shard")
        .join(valid_shards, "shard")
        .groupBy("slot")
        .agg(F.min(struct("shard", "shard_bytes")).alias("bucket"))
    )
