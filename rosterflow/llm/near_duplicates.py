"""Near-duplicate detection using circulant MinHash LSH, verified against full shingle sets.

Documents with identical shingle sets are first collapsed into one node, so exact duplicates add no
further work. Nodes that share an LSH bucket are candidates. Only candidate texts are read again,
for ``verification``, and the verified edges are grouped into connected components.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    count,
    explode,
    monotonically_increasing_id,
    struct,
)

from rosterflow.llm.corpus import BROADCAST_KEYS, document_key, keyed, exclude_documents
from rosterflow.llm.minhash import MinHash
from rosterflow.llm.verification import MAX_BLOCK_MEMBERS, build_verified_edges
from rosterflow.operators.components import connected_components
from rosterflow.operators.groups import with_group_leader
from rosterflow.workspace import broadcast_if_small, materialize


def find_duplicate_groups(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    max_block_members: int = MAX_BLOCK_MEMBERS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag per document.

    Groups are the connected components of the similarity graph. Each is identified by its lowest
    document id, and that document is the one kept. Documents without words match nothing. Duplicate
    rows produce one result, with their count in ``copies`` and the document key in ``doc``. Other
    input columns are ignored.
    """
    summaries = docs.select(
        document_key().alias("doc"), minhash.summary("text").alias("summary")
    )
    summaries = materialize(summaries.select("doc", "summary.*"), "minhash-summaries")
    nodes = materialize(
        summaries.filter(col("n_shingles") > 0)
        .groupBy("digest")
        .agg(F.min("doc").alias("doc"), any_value("buckets").alias("buckets"))
        .withColumn("node", monotonically_increasing_id()),
        "distinct-sets",
    )
    groups = _build_candidate_groups(nodes)
    shingle_sets = _build_shingle_sets(
        docs, nodes.join(groups.select("node"), "node", "left_semi"), minhash
    )
    non_leaders = groups.filter(col("node") != col("leader"))
    components = connected_components(
        build_verified_edges(non_leaders, shingle_sets, minhash, max_block_members)
    )

    linked_nodes = materialize(
        nodes.select("node", "digest", "doc").join(components, "node"), "linked"
    )
    component_leaders = with_group_leader(linked_nodes, ["component"], "doc").select(
        "digest", "leader"
    )
    leader_or_self = coalesce("leader", "doc").alias("first")
    canonical_by_digest = materialize(
        nodes.join(component_leaders, "digest", "left").select(
            "digest", leader_or_self
        ),
        "group-firsts",
    )
    canonical_doc = coalesce("first", "doc")
    return (
        summaries.groupBy("doc", "n_shingles", "digest")
        .agg(count("*").alias("copies"))
        .join(canonical_by_digest, "digest", "left")
        .withColumns(
            {
                "component_id": canonical_doc["doc_id"],
                "kept": canonical_doc == col("doc"),
            }
        )
        .select("doc.doc_id", "n_shingles", "component_id", "kept", "copies", "doc")
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep one unmodified row per ``find_duplicate_groups`` component, even if that row repeats."""
    duplicates = find_duplicate_groups(docs, minhash).filter(
        ~col("kept") | (col("copies") > 1)
    )
    duplicates = materialize(duplicates.select("doc", "kept"), "duplicates")
    unique_docs = exclude_documents(docs, duplicates)
    repeated_keys = duplicates.filter("kept")
    if repeated_keys.isEmpty():
        return unique_docs
    repeated_docs = keyed(docs).join(
        broadcast_if_small(repeated_keys, BROADCAST_KEYS), "doc", "left_semi"
    )
    return unique_docs.union(repeated_docs.dropDuplicates(["doc"]).select("row.*"))


def _build_candidate_groups(nodes: DataFrame) -> DataFrame:
    """Pair each ``node`` with the ``leader`` of each shared bucket, so all candidates share a group.

    The leader is the member with the largest total bucket size across its shared buckets. That is
    the most central node of a duplicate cluster, so the cluster's buckets mostly merge into a
    single group.
    """
    node_buckets = nodes.select("node", explode("buckets").alias("bucket"))
    shared_buckets = materialize(
        with_group_leader(node_buckets, ["bucket"], "node"), "shared-buckets"
    )
    node_ranks = shared_buckets.groupBy("node").agg(
        struct((-F.sum("members")).alias("solitude"), "node").alias("standing")
    )
    ranked = shared_buckets.select("node", "bucket").join(node_ranks, "node")
    with_leaders = with_group_leader(ranked, ["bucket"], "standing")
    groups = with_leaders.select(col("leader.node").alias("leader"), "node").distinct()
    return materialize(groups, "candidate-groups")


def _build_shingle_sets(
    docs: DataFrame, nodes: DataFrame, minhash: MinHash
) -> DataFrame:
    candidates = materialize(nodes.select("doc", "node"), "candidates")
    return materialize(
        docs.select(document_key().alias("doc"), "text")
        .join(broadcast_if_small(candidates, BROADCAST_KEYS), "doc")
        .select("node", minhash.shingles("text").alias("shingles"))
        .dropDuplicates(["node"]),
        "shingle-sets",
    )
