"""Entity resolution: find matching accounts, cluster them into people, and merge their profiles."""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from rosterflow.learning.account_matching import (
    MatchModel,
    agreement,
    clues,
    prepare_accounts,
    compare_prepared_accounts,
)
from rosterflow.operators.components import connected_components
from rosterflow.operators.groups import with_group_leader
from rosterflow.schemas import PROFILE_FIELDS
from rosterflow.session import temporary_settings
from rosterflow.workspace import broadcast_if_small, materialize

# Accounts are compared if they agree on any two of these keys. Typos and updated contact details
# still leave two keys intact, while a shared phone or a common name alone creates no candidate.
BLOCKING_KEYS = (
    "first_name",
    "last_name",
    "birth_day",
    "address",
    "email",
    "username",
    "phone_digits",
)

MAX_TILE_MEMBERS = 1024
SPLITS_PER_BLOCK = 16

# Whole-stage codegen fuses the account comparison and its join into a method too large for the JIT.
_CODEGEN_LIMIT_CONF = {"spark.sql.codegen.hugeMethodLimit": "8000"}


def generate_candidate_pairs(users: DataFrame) -> DataFrame:
    """Return the first-pass candidates: each account paired with the lowest id in each of its blocks.

    The pair count is linear in the number of accounts, and these pairs are enough to resolve a
    block whose accounts all belong to one person.
    """
    return _build_leader_pairs(_assign_blocks(prepare_accounts(users)))


def assign_person_ids(
    users: DataFrame, model: MatchModel, max_tile_members: int = MAX_TILE_MEMBERS
) -> DataFrame:
    """Return each account's ``id`` and ``person_id``, the lowest id among its transitive matches.

    The result is equivalent to scoring every pair of accounts that share a block. Matches with
    block leaders are clustered first, and only pairs still in different clusters are then compared.
    For a block of distinct people, runtime is quadratic in the block size.
    """
    keyed_accounts = _with_surrogate_keys(prepare_accounts(users))
    # An account is in up to 21 blocks, so match on its compact surrogate key instead of its long id.
    accounts = keyed_accounts.select(col("number").alias("id"), "hashes", "texts")
    with temporary_settings(users.sparkSession, _CODEGEN_LIMIT_CONF):
        clusters = _cluster_accounts(
            accounts, model, max_tile_members
        ).withColumnRenamed("id", "number")
    account_groups = clusters.join(keyed_accounts, "number").select("id", "group")
    account_leaders = with_group_leader(account_groups, ["group"], "id")
    person_id = coalesce("leader", "id").alias("person_id")
    return (
        users.select("id").join(account_leaders, "id", "left").select("id", person_id)
    )


def merge_profiles(users: DataFrame, person_ids: DataFrame) -> DataFrame:
    """Return each person's number of ``accounts`` and the latest non-empty value of each field."""

    def get_latest_value(field: str) -> Column:
        non_empty = when(col(field) != "", struct("ingested_at", "id", field))
        return F.max(non_empty)[field].alias(field)

    by_person = users.join(person_ids, "id").groupBy("person_id")
    return by_person.agg(
        count("*").alias("accounts"), *map(get_latest_value, PROFILE_FIELDS)
    )


def predict_pair_matches(pairs: DataFrame, person_ids: DataFrame) -> DataFrame:
    """Return the pairs of existing accounts, with ``predicted`` true if they share a person id."""
    for side in "ab":
        pairs = pairs.join(person_ids.toDF(f"id_{side}", f"owner_{side}"), f"id_{side}")
    return pairs.withColumn("predicted", col("owner_a") == col("owner_b"))


def _with_surrogate_keys(accounts: DataFrame) -> DataFrame:
    """Add a surrogate key, ``number``, per id: the generated id of its first materialized row."""
    numbered = accounts.dropna(subset="id").withColumn(
        "number", monotonically_increasing_id()
    )
    numbered = materialize(numbered, "numbered-accounts")
    id_stats = numbered.groupBy("id").agg(
        F.min("number").alias("first"), count("*").alias("copies")
    )
    duplicate_ids = materialize(
        id_stats.filter("copies > 1").select("id", "first"), "repeated-ids"
    )
    joined = numbered.join(broadcast_if_small(duplicate_ids), "id", "left")
    return joined.withColumn("number", coalesce("first", "number")).drop("first")


def _cluster_accounts(
    accounts: DataFrame, model: MatchModel, max_tile_members: int
) -> DataFrame:
    """Return each account's ``id`` and ``group``, its connected component in the match graph."""
    members = materialize(_assign_blocks(accounts), "block-members")
    leader_matches = model.score(
        compare_prepared_accounts(_build_leader_pairs(members), accounts)
    ).filter("predicted")
    singletons = accounts.select("id").distinct().withColumn("group", col("id"))
    groups = _merge_linked_groups(
        singletons, leader_matches.select("id_a", "id_b")
    ).select("id", "group")
    groups = materialize(groups, "grouped-accounts")

    pairs = _build_cross_group_pairs(
        members, groups, accounts, max_tile_members
    ).filter(model.may_match())
    matches = model.score(pairs.withColumn("agreement", agreement())).filter(
        "predicted"
    )
    return _merge_linked_groups(groups, matches.select("group_a", "group_b").distinct())


def _assign_blocks(accounts: DataFrame) -> DataFrame:
    """Return one row per ``block`` and member ``id``, excluding the lowest id, its ``leader``."""
    key_indices = map(list(clues()).index, BLOCKING_KEYS)

    def hash_key_pair(left_index: int, right_index: int) -> Column:
        key_hashes = [col("hashes")[left_index], col("hashes")[right_index]]
        both_present = key_hashes[0].isNotNull() & key_hashes[1].isNotNull()
        return when(both_present, xxhash64(lit([left_index, right_index]), *key_hashes))

    blocks = array(
        *(hash_key_pair(*index_pair) for index_pair in combinations(key_indices, 2))
    )
    account_blocks = accounts.select("id", explode(blocks).alias("block"))
    members = with_group_leader(account_blocks.dropna(), ["block"], "id")
    return members.filter("id != leader").select("block", "id", "leader")


def _build_leader_pairs(members: DataFrame) -> DataFrame:
    return members.select("id", "leader").toDF("id_a", "id_b").distinct()


def _merge_linked_groups(accounts: DataFrame, edges: DataFrame) -> DataFrame:
    """Assign the same ``group`` to all accounts whose groups are connected by ``edges``."""
    components = connected_components(edges.toDF("a", "b")).withColumnRenamed(
        "node", "group"
    )
    joined = accounts.join(components, "group", "left")
    return joined.withColumn("group", coalesce("component", "group")).drop("component")


def _build_cross_group_pairs(
    members: DataFrame, groups: DataFrame, accounts: DataFrame, max_tile_members: int
) -> DataFrame:
    """Return the ``accounts`` data for every pair of block members in different ``groups``.

    At least one account in each pair is outside the leader's group, flagged as ``stray``. A block's
    flagged members and its full member list are each hashed into splits of about
    ``max_tile_members``, and every pair of splits is joined as one tile. This spreads a large block
    over many tasks and shuffles accounts rather than pairs. The split count is capped at
    ``SPLITS_PER_BLOCK`` to bound account replication; beyond that, the splits grow instead.
    """
    members = materialize(
        members.join(groups, "id")
        .join(groups.toDF("leader", "leading"), "leader")
        .select(
            "block", "id", "group", (col("group") != col("leading")).alias("stray")
        ),
        "judged-members",
    )
    block_sizes = members.groupBy("block").agg(
        count_if("stray").alias("a"), count("*").alias("b")
    )
    split_counts = [
        least(ceil(col(side) / max_tile_members), lit(SPLITS_PER_BLOCK)).alias(
            f"parts_{side}"
        )
        for side in "ab"
    ]
    layouts = materialize(
        block_sizes.filter("a > 0 and b > 1").select("block", *split_counts),
        "block-layouts",
    )
    members = members.join(broadcast_if_small(layouts), "block").join(accounts, "id")

    def alias_payload_columns(side: str) -> list[Column]:
        return [
            col(name).alias(f"{name}_{side}") for name in ("group", "hashes", "texts")
        ]

    def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        return df.select(
            "block",
            pmod(xxhash64("id"), f"parts_{side}").alias(f"part_{side}"),
            explode(sequence(lit(0), col(f"parts_{other_side}") - 1)).alias(
                f"part_{other_side}"
            ),
            col("stray").alias(f"stray_{side}"),
            *alias_payload_columns(side),
        )

    large_blocks = members.filter("parts_b > 1")
    unmatched = assign_tiles(large_blocks.filter("stray"), "a", "b")
    all_members = assign_tiles(large_blocks, "b", "a")
    # Force a sort-merge join: a broadcast would keep a block's tiles in the tasks that read it.
    tiled_pairs = unmatched.join(
        all_members.hint("merge"), ["block", "part_a", "part_b"]
    )
    # Blocks with a single split are self-joined, so both sides can reuse one shuffle.
    left, right = (
        members.filter("parts_b = 1").select("block", *alias_payload_columns(side))
        for side in "ab"
    )
    untiled_pairs = left.join(right.hint("merge"), "block").filter("group_a < group_b")
    return untiled_pairs.union(
        tiled_pairs.filter("group_a < group_b or not stray_b").select(
            untiled_pairs.columns
        )
    )
