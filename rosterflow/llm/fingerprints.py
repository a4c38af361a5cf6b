"""Fingerprints that keep a fixed fraction of a text's shingle hashes (FracMinHash).

The same hash range is kept for every text, so a sketch is a uniform sample of its shingles
regardless of text length. Unlike fixed-size sketches, this gives reliable containment estimates
between a paragraph and a book. The sketch of a union is the union of the sketches.

``sketch``, ``merge`` and the similarity measures are column expressions: they need no shuffle,
return one result per row, including duplicates, and leave other columns unchanged.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    array_min,
    array_union,
    avg,
    coalesce,
    concat,
    explode,
    explode_outer,
    greatest,
    lit,
    lpad,
    shiftrightunsigned,
    size,
    sort_array,
    transform,
    try_divide,
    xxhash64,
    zeroifnull,
)

from rosterflow.llm.columns import (
    bind_once,
    extract_lowercase_words,
    map_sliding_windows,
)
from rosterflow.llm.corpus import document_key
from rosterflow.workspace import materialize

SCALE = 8
SHINGLE_SIZE = 5

_MAX_HASH = (1 << 63) - 1


def sketch(
    text: Column | str, scale: int = SCALE, shingle_size: int = SHINGLE_SIZE
) -> Column:
    """Return a text's sorted word shingle hashes in the lowest 1/``scale`` of the hash range.

    A text with fewer than ``shingle_size`` words forms a single shingle. If no hash is in range,
    the minimum is kept so that short texts remain distinguishable. Null texts and texts without
    words have an empty sketch.
    """

    def hash_shingle(*words: Column) -> Column:
        return shiftrightunsigned(xxhash64(*words), 1)

    return _downsample_hashes(
        map_sliding_windows(
            extract_lowercase_words(text), shingle_size, hash_shingle, at_least=1
        ),
        scale,
    )


def merge(*sketches: Column | str, scale: int = SCALE) -> Column:
    """Merge ``sketches`` into the sketch of their union; a larger ``scale`` also downsamples it."""
    return _downsample_hashes(concat(*sketches), scale)


def containment(part: Column | str, whole: Column | str) -> Column:
    """Estimate the fraction of the shingles in ``part`` that also occur in ``whole``.

    An empty sketch is contained only in another empty sketch.
    """
    fraction = try_divide(size(array_intersect(part, whole)), size(part))
    return coalesce(fraction, (size(whole) == 0).cast("double"))


def resemblance(one: Column | str, other: Column | str) -> Column:
    """Estimate the Jaccard similarity of two sketches, or return 1 if both are empty."""
    intersection = array_intersect(one, other)
    union = array_union(one, other)
    return coalesce(try_divide(size(intersection), size(union)), lit(1.0))


def sketch_to_hex(hashes: Column | str) -> Column:
    """Encode a sketch as a string of 16 hexadecimal digits per hash."""
    return array_join(transform(hashes, lambda x: lpad(F.hex(x), 16, "0")), "")


def estimate_containment(
    docs: DataFrame, corpus: DataFrame, scale: int = SCALE
) -> DataFrame:
    """Return each ``doc_id`` and ``contains``, the estimated fraction of it found in ``corpus``.

    The merged corpus sketch is a table with one row per hash, so it scales to any size. Texts
    without words score 0, and duplicate rows produce one result.
    """
    corpus_hashes = corpus.select(
        explode(sketch("text", scale)).alias("hash")
    ).distinct()
    return (
        docs.select(document_key().alias("doc"), sketch("text", scale).alias("sketch"))
        .select("doc", explode_outer("sketch").alias("hash"))
        .join(
            materialize(corpus_hashes.withColumn("known", lit(1)), "corpus-sketch"),
            "hash",
            "left",
        )
        .groupBy("doc")
        .agg(avg(zeroifnull("known")).alias("contains"))
        .select("doc.doc_id", "contains")
    )


def _downsample_hashes(hashes: Column, scale: int) -> Column:
    def filter_by_threshold(all_hashes: Column) -> Column:
        threshold = greatest(lit(_MAX_HASH // scale), array_min(all_hashes))
        return bind_once(
            threshold, lambda max_hash: F.filter(all_hashes, lambda x: x <= max_hash)
        )

    return sort_array(array_distinct(bind_once(hashes, filter_by_threshold)))
