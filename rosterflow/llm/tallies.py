"""Corpus-wide counts for high-cardinality keys, which can be as numerous as the tokens.

Equivalent to a ``groupBy(key).sum()`` joined back to its input, which row by row would shuffle many
times the corpus size. Instead, each block of documents sends its distinct keys as one packed array
per key range and receives an array of totals in the same order. Each key is sent once per block
regardless of its frequency, and keys are hashes, so the ranges are not skewed.

If every block of a large corpus wrote to every range, the arrays would shrink to single keys. Tree
aggregation avoids this: at most ``FAN`` blocks are summed together, and the partial sums act as
blocks for the next level, which uses finer ranges. Totals propagate back down the same tree.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from rosterflow.llm.arrays import factorize_hashes, combine_hashes, sizes_to_offsets
from rosterflow.workspace import repartition_by_bucket

FAN = 256
KEYS_PER_SHARD = 1_000_000

TALLY_SCHEMA = "block long, shard long, pool long, keys binary, counts binary"
_TOTALS_SCHEMA = "block long, shard long, totals binary, hosted array<long>"


def pack_uints(values: np.ndarray) -> bytes:
    """Compress unsigned integers as byte planes, lowest first, dropping all-zero high planes."""
    values = np.ascontiguousarray(values, "<u8")
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    planes = values.view(np.uint8).reshape(-1, 8).T[:width]
    return bytes([width]) + zstandard.compress(planes.tobytes(), 1)


def unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    values = np.zeros((planes.shape[1], 8), np.uint8)
    for byte_idx, plane in enumerate(planes):
        values[:, byte_idx] = plane
    return values.view("<u8").ravel()


@dataclass(frozen=True)
class Exchange:
    """A shuffle layout: the number of input ``blocks`` and of key-range ``shards``."""

    blocks: int
    shards: int

    @classmethod
    def sized(cls, n_blocks: int, keys: int, n_cores: int) -> "Exchange":
        """Create an exchange sized for ``keys`` keys in total across all blocks."""
        return cls(n_blocks, min(max(keys // KEYS_PER_SHARD, n_cores), FAN))

    @property
    def teams(self) -> int:
        """The number of block groups. A *pool* holds one group's tallies for one shard."""
        return -(-self.blocks // FAN)

    def tally(self, block: int, keys: np.ndarray, counts: np.ndarray) -> pa.Table:
        """Partition a block's sorted, distinct 64-bit ``keys`` and rows of ``counts`` by shard."""
        shard_ids = ((keys >> 32) * np.uint64(self.shards) >> 32).view(np.int64)
        starts = np.flatnonzero(np.diff(shard_ids, prepend=-1))
        shard_slices = [slice(*bounds) for bounds in pairwise([*starts, len(keys)])]
        group_id = int(combine_hashes(np.array([block], np.uint64))[0]) % self.teams
        return pa.table(
            {
                "block": np.full(len(starts), block),
                "shard": shard_ids[starts],
                "pool": shard_ids[starts] * self.teams + group_id,
                "keys": [pack_uints(keys[part]) for part in shard_slices],
                "counts": [pack_uints(counts[:, part]) for part in shard_slices],
            }
        )

    def add_up(
        self,
        tallies: DataFrame,
        derive_rows: Callable[[np.ndarray, np.ndarray], list] | None = None,
    ) -> DataFrame:
        """Return, for each tally, the totals of its keys across all blocks.

        ``derive_rows(keys, totals)`` may return extra rows computed from the totals. A final row
        flags the keys that the block owns (*hosts*); each key has exactly one owner.
        """
        parent = Exchange(self.teams, self.shards * min(self.teams, FAN))

        def aggregate_final(pool_table: pa.Table) -> pa.Table:
            pool = _TallyPool(pool_table)
            derived = derive_rows(pool.keys, pool.sums) if derive_rows else []
            return pool.answers(
                np.vstack([pool.sums, *derived, np.ones(len(pool.keys), int)])
            )

        def aggregate_partial(pool_table: pa.Table) -> pa.Table:
            pool = _TallyPool(pool_table)
            return parent.tally(pool_table["pool"][0].as_py(), pool.keys, pool.sums)

        def distribute_totals(pool_table: pa.Table, answers: pa.Table) -> pa.Table:
            return _TallyPool(pool_table).answers(block_totals(answers))

        pools = tallies.groupBy("pool")
        if self.teams <= 1:
            return pools.applyInArrow(aggregate_final, _TOTALS_SCHEMA)
        parent_totals = parent.add_up(
            pools.applyInArrow(aggregate_partial, TALLY_SCHEMA), derive_rows
        )
        return pools.cogroup(parent_totals.groupBy("block")).applyInArrow(
            distribute_totals, _TOTALS_SCHEMA
        )


class _TallyPool:
    """A block group's tallies for one shard, aggregated to distinct ``keys`` and rows of ``sums``.

    A block's keys and counts arrive in one row, or in two after ``attach_updated_counts``.
    """

    def __init__(self, pool_table: pa.Table):
        pool_table = pool_table.sort_by("block")
        self._senders = pool_table.select(["block", "shard"]).filter(
            pool_table["keys"].is_valid()
        )
        keys, counts = (
            map(unpack, filter(None, pool_table[name].to_pylist()))
            for name in ("keys", "counts")
        )
        keys = list(keys)
        counts = np.hstack(
            [
                rows.reshape(-1, len(block_keys))
                for rows, block_keys in zip(counts, keys)
            ]
        )
        self._bounds = sizes_to_offsets([len(block_keys) for block_keys in keys])
        self.keys, self._first, self._key_of = factorize_hashes(np.hstack(keys))
        self.sums = np.array(
            [np.bincount(self._key_of, row) for row in counts], np.int64
        )

    def answers(self, totals: np.ndarray) -> pa.Table:
        """Split ``totals`` by block, assigning each key the pool owns to its first block."""
        packed, owned_sums = [], []
        for start, stop in pairwise(self._bounds):
            block_values = totals.take(self._key_of[start:stop], axis=1)
            block_values[-1] &= self._first[self._key_of[start:stop]] >= start
            packed.append(pack_uints(block_values))
            owned_sums.append((block_values[:-1] @ block_values[-1]).tolist())
        id_cols = {name: self._senders[name] for name in ("block", "shard")}
        return pa.table(id_cols | {"totals": packed, "hosted": owned_sums})


def attach_updated_counts(stored: DataFrame, tallies: DataFrame) -> DataFrame:
    """Union new counts with keys already ``stored`` by pool, so only the counts are shuffled."""
    counts = repartition_by_bucket(tallies.drop("keys"), "pool")
    return counts.unionByName(stored.drop("counts"), allowMissingColumns=True)


def block_totals(answers: pa.Table) -> np.ndarray:
    """Concatenate one block's per-shard results into rows of totals, in the order of its keys."""
    parts = answers.sort_by("shard")["totals"].to_pylist()
    n_rows = len(answers["hosted"][0]) + 1
    return np.hstack([unpack(part).reshape(n_rows, -1) for part in parts]).view(
        np.int64
    )


def compute_grand_totals(answers: DataFrame, rows: int) -> list[int]:
    """Sum each row of totals over all distinct keys."""
    sums = [zeroifnull(F.sum(col("hosted")[row])) for row in range(rows)]
    return list(answers.agg(*sums).first())
