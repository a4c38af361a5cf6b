"""Offset sets represented as ranges and bitmasks.

Grouping messages into blocks of 64 offsets and OR-ing their bits deduplicates them while
shuffling one row per block, whereas ``distinct`` would shuffle one row per message.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_get,
    call_function,
    col,
    expr,
    lit,
    pmod,
    sequence,
)

BLOCK_BITS = 6
BLOCK_SIZE = 2**BLOCK_BITS


class OffsetRange(NamedTuple):
    """A partition's offsets from ``first`` to ``last``, inclusive."""

    partition: int
    first: int
    last: int = 2**63 - 1


def in_offset_ranges(ranges: Sequence[OffsetRange]) -> Column:
    """Build a filter for messages in any of ``ranges`` that can be pushed down to file scans."""

    def build_predicate(subset: Sequence[OffsetRange]) -> str:
        if len(subset) == 1:
            return "partition_id = {:d}L AND msg_offset BETWEEN {:d}L AND {:d}L".format(
                *subset[0]
            )
        return f"({build_predicate(subset[::2])}) OR ({build_predicate(subset[1::2])})"

    return expr(build_predicate(ranges)) if ranges else lit(False)


def offset_block_index(
    offset: Column | str = "msg_offset", levels: Column | int = 1
) -> Column:
    """Return the block index of ``offset``; each extra level in ``levels`` groups 64 blocks."""
    return call_function("shiftright", offset, lit(levels) * BLOCK_BITS)


def offset_bit(offset: Column | str = "msg_offset") -> Column:
    """Return the bit that represents ``offset`` in its block's bitmask."""
    return call_function("shiftleft", lit(1).cast("long"), _bit_position(offset))


def decode_offset_mask(block_col: str, mask_col: str) -> Column:
    """Decode a block's bitmask into a sorted array of offsets."""
    block_start = col(block_col) * BLOCK_SIZE
    block_offsets = sequence(block_start, block_start + (BLOCK_SIZE - 1))
    return F.filter(
        block_offsets, lambda offset: bit_get(mask_col, _bit_position(offset)) == 1
    )


def count_offsets_below(mask: Column | str, offset: Column | str) -> Column:
    """Count the offsets in ``mask`` that are less than ``offset``, which must be in the same block."""
    upper_bits = call_function("shiftrightunsigned", mask, _bit_position(offset))
    return bit_count(mask) - bit_count(upper_bits)


def _bit_position(offset: Column | str) -> Column:
    return pmod(offset, lit(BLOCK_SIZE)).cast("int")
