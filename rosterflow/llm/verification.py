"""Exact similarity verification within candidate duplicate groups, without enumerating all pairs.

Each member is compared with its group's leader, which resolves most groups in linear time. Members
that match the leader are already connected and need no comparison with each other. An unmatched
member (the ``stray`` column) may still match another member, but only a potential bridge (the
``helpful`` column): one that could be more similar to some member than the leader is. Copies that
differ only by dates, ids or other unique tokens are not bridges, however low their similarity.
Unmatched members and bridges are compared in tiles of bounded size, each of which returns only a
spanning forest.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    bool_or,
    ceil,
    col,
    concat,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from rosterflow.llm.minhash import MinHash
from rosterflow.workspace import broadcast_if_small, materialize

MAX_BLOCK_MEMBERS = 1024

_SHINGLES_PER_MEMBER = 1000
_COLUMN_BATCH_SIZE = 2048


def build_verified_edges(
    groups: DataFrame,
    shingle_sets: DataFrame,
    minhash: MinHash,
    block_members: int = MAX_BLOCK_MEMBERS,
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connectivity as all similar pairs within groups.

    ``groups`` has one row per ``leader`` and non-leader ``node``; ``shingle_sets`` has each node's
    ``shingles``.
    """
    members = materialize(
        _diff_against_leaders(groups, shingle_sets, minhash), "group-members"
    )
    leader_edges = members.filter(~col("stray")).select("leader", "node").toDF("a", "b")
    tiles = _tiles(_filter_unresolved_members(members, minhash), block_members)

    def build_forest(tile: pa.Table) -> pa.Table:
        return _build_spanning_forest(tile, minhash)

    return leader_edges.union(
        tiles.groupBy("leader", "tile").applyInArrow(build_forest, "a long, b long")
    )


def _diff_against_leaders(
    groups: DataFrame, shingle_sets: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return each member's ``size`` and its ``gained`` and ``lost`` shingles relative to the leader.

    Both sides of each join are plain shuffles, so adaptive query execution can split a skewed group.
    """
    added = array_except("shingles", "model")
    removed = array_except("model", "shingles")
    size = col("size")
    matches_leader = minhash.similar(size - F.size("gained"), size + F.size("lost"))
    return (
        groups.join(shingle_sets, "node")
        .join(
            shingle_sets.withColumnsRenamed({"node": "leader", "shingles": "model"}),
            "leader",
        )
        .withColumns(
            {"size": F.size("shingles").cast("long"), "gained": added, "lost": removed}
        )
        .select(
            "leader", "node", "size", "gained", "lost", (~matches_leader).alias("stray")
        )
    )


def _filter_unresolved_members(members: DataFrame, minhash: MinHash) -> DataFrame:
    """Keep the unmatched members and bridges that share enough shingles to match another member.

    This prunes large groups whose members have only boilerplate in common. The bridge test is an
    upper bound: replacing the leader with a member at best adds its non-unique gained shingles to
    an intersection, while the union gains its unique shingles and at best drops all its lost ones.
    """
    unresolved_groups = materialize(
        members.groupBy("leader")
        .agg((bool_or("stray") & (count("*") > 1)).alias("open"))
        .filter("open"),
        "open-groups",
    )
    members = members.join(broadcast_if_small(unresolved_groups), "leader", "left_semi")
    unique_shingle_counts = (
        members.select("leader", "node", explode("gained").alias("shingle"))
        .groupBy("leader", "shingle")
        .agg(F.min("node").alias("node"), count("*").alias("holders"))
        .filter(col("holders") == 1)
        .groupBy("leader", "node")
        .agg(count("*").alias("alone"))
    )
    size = col("size")
    num_unique = zeroifnull("alone")
    is_bridge = (
        minhash.surplus(F.size("gained") - num_unique, num_unique - F.size("lost")) > 0
    )
    return materialize(
        members.join(unique_shingle_counts, ["leader", "node"], "left")
        .withColumns({"helpful": is_bridge, "changes": concat("gained", "lost")})
        .filter(
            minhash.similar(size - num_unique, size) & (col("stray") | col("helpful"))
        )
        .select("leader", "node", "size", "stray", "helpful", "changes"),
        "unsettled-members",
    )


def _plan_block_layouts(members: DataFrame, block_members: int) -> DataFrame:
    """Compute the number of active and passive blocks for each group.

    *Active* members are compared with all others. Every missing edge joins an unmatched member to a
    bridge, so whichever of those two sets needs fewer blocks is made active.
    """
    load = greatest(F.size("changes") / _SHINGLES_PER_MEMBER, lit(1)) / block_members

    def build_layout(active_col: str) -> Column:
        return struct(
            ceil(F.sum(when(col(active_col), load).otherwise(0))).alias(
                "active_blocks"
            ),
            ceil(F.sum(when(col(active_col), 0).otherwise(load))).alias(
                "passive_blocks"
            ),
            lit(active_col == "stray").alias("strays_active"),
        )

    cheapest_layout = least(build_layout("stray"), build_layout("helpful")).alias(
        "layout"
    )
    layouts = (
        members.groupBy("leader").agg(cheapest_layout).select("leader", "layout.*")
    )
    return materialize(layouts.filter(col("active_blocks") > 0), "group-layouts")


def _tiles(members: DataFrame, block_members: int) -> DataFrame:
    """Hash-partition each group into blocks and pair every active block with all later blocks.

    Active blocks are numbered first. A ``tile`` compares its ``first`` block with both of its
    blocks, so only the last block needs a tile of its own.
    """
    layouts = broadcast_if_small(_plan_block_layouts(members, block_members))
    is_active = when(col("strays_active"), col("stray")).otherwise(col("helpful"))
    active_blocks = col("active_blocks")
    block = col("block")
    other_block = col("other")
    last_block = active_blocks + col("passive_blocks") - 1
    hash_bucket = partial(pmod, xxhash64("node"))
    assigned_block = when(is_active, hash_bucket(active_blocks)).otherwise(
        active_blocks + hash_bucket("passive_blocks")
    )
    paired_blocks = sequence(
        lit(0), when(is_active, last_block).otherwise(active_blocks - 1)
    )
    return (
        members.join(layouts, "leader")
        .withColumn("block", assigned_block)
        .withColumn("other", explode(paired_blocks))
        .filter((block != other_block) | (block == last_block))
        .withColumn(
            "tile",
            least(block, other_block) * (last_block + 1) + greatest(block, other_block),
        )
        .select(
            "leader",
            "tile",
            "node",
            "size",
            "changes",
            (block <= other_block).alias("first"),
        )
    )


def _build_spanning_forest(tile: pa.Table, minhash: MinHash) -> pa.Table:
    """Return the edges of a spanning forest that connects the similar members of a tile.

    The symmetric difference of two members' shingles equals that of their diffs against the leader.
    """
    nodes = tile["node"].to_numpy()
    sizes = tile["size"].to_numpy()
    diffs = tile["changes"].combine_chunks()
    first_block = np.flatnonzero(tile["first"].to_numpy())
    diff_sizes = pc.list_value_length(diffs).to_numpy()

    roots = np.arange(len(nodes))
    for member, overlaps in zip(
        first_block, _compute_intersection_sizes(diffs, first_block)
    ):
        sym_diff_sizes = diff_sizes[member] + diff_sizes - 2 * overlaps
        total_sizes = sizes[member] + sizes
        is_matched_root = np.zeros(len(nodes), bool)
        is_matched_root[
            roots[
                minhash.similar(
                    total_sizes - sym_diff_sizes, total_sizes + sym_diff_sizes
                )
            ]
        ] = True
        roots[is_matched_root[roots]] = member
    return pa.table({"a": nodes, "b": nodes[roots]}).filter(nodes != nodes[roots])


def _compute_intersection_sizes(
    sets: pa.Array, query_indices: np.ndarray
) -> np.ndarray:
    """Compute each query set's intersection size with every set, using incidence matrix products."""
    values = sets.flatten().to_numpy()
    set_indices = pc.list_parent_indices(sets).to_numpy()
    order = np.argsort(values)
    is_run_start = np.ones(len(values) + 1, bool)
    is_run_start[1:-1] = np.diff(values[order]) != 0
    is_shared = ~(is_run_start[:-1] & is_run_start[1:])
    set_indices = set_indices[order[is_shared]]
    columns = np.cumsum(is_run_start[:-1][is_shared]) - 1

    overlaps = np.zeros((len(query_indices), len(sets)), np.int32)
    for column_offset in range(0, columns.max(initial=-1) + 1, _COLUMN_BATCH_SIZE):
        start, stop = np.searchsorted(
            columns, [column_offset, column_offset + _COLUMN_BATCH_SIZE]
        )
        incidence = np.zeros(
            (len(sets), columns[stop - 1] - column_offset + 1), np.float32
        )
        incidence[set_indices[start:stop], columns[start:stop] - column_offset] = 1
        overlaps += (incidence[query_indices] @ incidence.T).astype(np.int32)
    overlaps[np.arange(len(query_indices)), query_indices] = pc.list_value_length(
        sets
    ).to_numpy()[query_indices]
    return overlaps
