"""Detect benchmark items in a corpus, either verbatim or with different numbers, names and units.

Each text is tokenized into two views: verbatim, and a template with typed placeholders in its
slots. Token windows shared by a document and an item are aligned into passages. A passage counts
only if its slot substitutions are consistent, which distinguishes a re-parameterised question from
one that is merely similar.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    collect_set,
    explode,
    get,
    inline_outer,
    least,
    lit,
    max_by,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from rosterflow.llm import slots
from rosterflow.llm.corpus import document_key, exclude_documents
from rosterflow.llm.slots import (
    NAME,
    NUMBER,
    UNIT,
    canonicalize_token,
    kind,
    normalized_form,
)
from rosterflow.workspace import broadcast_if_small, materialize

BROADCAST_WINDOWS = 5_000_000

_CHUNK_TOKENS = 512
_VIEW_KEYS = ("doc", "item", "verbatim", "item_tokens")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    min_tokens: int = 13,
    min_share: float = 0.8,
    min_item_tokens: int = 5,
) -> DataFrame:
    """Return one row per document and item (``item_id``, ``text``) that share a token window.

    Besides ``doc_id`` and ``item_id``, each row has ``item_tokens`` (the item's length),
    ``matched_tokens`` (item tokens covered by consistent passages), ``changed_slots`` (matched
    tokens with a different value) and ``contaminated``, which is true if at least ``min_tokens``
    tokens or ``min_share`` of the item matched. The metrics come from the best-matching view; in a
    template, each slot counts as one token.

    Slots alone would match any numeric table, so a template passage must contain half a window of
    fixed (non-slot) words, or all of the item's fixed words. An item without fixed words can only
    match verbatim.

    An item shorter than ``window`` must match in full. Items with fewer than ``min_item_tokens``
    tokens, including null and empty ones, would match by chance and are ignored. Duplicate
    documents and items count once, and extra columns are ignored. The texts are scanned once. If
    the benchmark's hashes can be broadcast, only matching windows are shuffled; for a small
    benchmark, only passages are.
    """
    item_key = struct(
        "item_id", xxhash64(slots.wording(slots.tokens("text"))).alias("wording")
    )
    items = (
        _build_token_views(benchmark.select(item_key.alias("item"), "text"), "item")
        .distinct()
        .withColumn("item_tokens", size("tokens"))
        .withColumn("width", least("item_tokens", lit(window)))
    )
    items = materialize(items, "benchmark-items").filter(
        col("item_tokens") >= min_item_tokens
    )
    widths = sorted(
        row.width for row in items.select("width").distinct().collect()
    ) or [window]
    item_windows = materialize(_build_item_windows(items, widths), "benchmark-windows")
    item_hashes = broadcast_if_small(item_windows.select("hash"), BROADCAST_WINDOWS)

    doc_views = _build_token_views(
        docs.select(document_key().alias("doc"), "text"), "doc"
    )
    shared_windows = _explode_windows(doc_views, widths).join(
        item_hashes, "hash", "left_semi"
    )
    matches = _aggregate_matches(
        _align_passages(
            shared_windows.join(broadcast_if_small(item_windows), ["hash", "verbatim"])
        )
    )

    matched_tokens = col("matched_tokens")
    item_tokens = col("item_tokens")
    metrics = struct("item_tokens", "matched_tokens", "changed_slots", "contaminated")
    ranking_key = struct(
        "contaminated", matched_tokens / item_tokens, "verbatim", metrics
    )
    threshold = least(lit(min_tokens), ceil(item_tokens * min_share))
    return (
        matches.withColumn("contaminated", matched_tokens >= threshold)
        .groupBy("doc", "item")
        .agg(max_by(metrics, ranking_key).alias("best"))
        .select("doc.doc_id", "item.item_id", "best.*", "doc")
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **criteria) -> DataFrame:
    """Return the rows of ``docs``, unchanged, that ``find_contamination`` does not flag."""
    contaminated = find_contamination(docs, benchmark, **criteria).filter(
        "contaminated"
    )
    return exclude_documents(
        docs, materialize(contaminated.select("doc"), "contaminated")
    )


def _build_token_views(texts: DataFrame, key: str) -> DataFrame:
    """Return two rows of ``tokens`` per text: the ``verbatim`` view and the template view."""
    views = array(slots.wording(col("read")), slots.template(col("read")))
    return (
        texts.select(key, slots.tokens("text").alias("read"))
        .select(key, posexplode(views).alias("view", "tokens"))
        .select(key, (col("view") == 0).alias("verbatim"), "tokens")
    )


def _explode_windows(views: DataFrame, widths: list[int]) -> DataFrame:
    """Explode ``tokens`` into one row per ``window``, with offset ``at`` and a per-view ``hash``.

    Each text is first split into overlapping chunks. Generated code then emits the windows one at a
    time, so they are never all in memory. Each token of a window is fetched once, which keeps that
    code under the JVM's 8,000-byte method size limit for JIT compilation.
    """
    passthrough_cols = [name for name in views.columns if name != "tokens"]
    tokens, chunk, offset, length = map(col, ("tokens", "stretch", "step", "length"))

    def get_chunk(start: Column) -> Column:
        last = least(start + _CHUNK_TOKENS + max(widths), size(tokens)) - 1
        return transform(sequence(start, last), lambda i: tokens[i])

    def get_window_token(n: int) -> Column:
        token = get(chunk, offset + n)
        return token if n < min(widths) else when(length > n, token)

    chunks = transform(
        sequence(lit(0), size(tokens) - 1, lit(_CHUNK_TOKENS)), get_chunk
    )
    chunks = when(size(tokens) > _CHUNK_TOKENS, chunks).otherwise(array(tokens))
    num_windows = least(size(chunk) - length + 1, lit(_CHUNK_TOKENS))
    token_cols = {f"member{n}": get_window_token(n) for n in range(max(widths))}
    canonical_tokens = [
        canonicalize_token(col(name), keep_values=col("verbatim"))
        for name in token_cols
    ]
    return (
        views.select(*passthrough_cols, posexplode(chunks).alias("n", "stretch"))
        .withColumn("length", explode(lit(widths)))
        .withColumn(
            "step", explode(when(num_windows > 0, sequence(lit(0), num_windows - 1)))
        )
        .withColumns(token_cols)
        .select(
            *passthrough_cols,
            (col("n") * _CHUNK_TOKENS + offset).alias("at"),
            F.slice(chunk, offset + 1, length).alias("window"),
            xxhash64(*canonical_tokens).alias("hash"),
        )
    )


def _build_item_windows(items: DataFrame, widths: list[int]) -> DataFrame:
    """Return all item windows, with ``words_needed``: the minimum fixed words for a passage."""
    verbatim = col("verbatim")
    fixed_word_count = _count_fixed_words(col("tokens"))
    min_words = when(verbatim, 0).otherwise(
        least(fixed_word_count, ceil(col("width") / 2))
    )
    return (
        _explode_windows(
            items.filter(verbatim | (fixed_word_count > 0)).withColumn(
                "words_needed", min_words
            ),
            widths,
        )
        .filter(size("window") == col("width"))
        .drop("width")
        .withColumnsRenamed({"at": "item_at", "window": "item_window"})
    )


def _align_passages(window_matches: DataFrame) -> DataFrame:
    """Collect the ``pairs`` of item token (``asked``) and document token (``found``) per alignment.

    Alignments with fewer than ``words_needed`` fixed words are treated as numeric tables and dropped.
    """

    def build_token_pair(doc_token: Column, offset: Column) -> Column:
        return struct(
            (col("item_at") + offset).alias("item_at"),
            col("item_window")[offset].alias("asked"),
            doc_token.alias("found"),
        )

    return (
        window_matches.withColumn(
            "pair", explode(transform("window", build_token_pair))
        )
        .groupBy(*_VIEW_KEYS, "words_needed", col("at") - col("item_at"))
        .agg(sort_array(collect_set("pair")).alias("pairs"))
        .filter(_count_fixed_words(col("pairs.asked")) >= col("words_needed"))
    )


def _aggregate_matches(passages: DataFrame) -> DataFrame:
    """Count the tokens matched and changed by consistent passages, per document, item and view."""
    is_changed = normalized_form(col("asked")) != normalized_form(col("found"))
    is_consistent = col("verbatim") | _has_consistent_substitutions(col("pairs"))
    return (
        passages.select(*_VIEW_KEYS, inline_outer(when(is_consistent, col("pairs"))))
        .groupBy(*_VIEW_KEYS)
        .agg(
            size(collect_set("item_at")).alias("matched_tokens"),
            size(collect_set(when(is_changed, col("item_at")))).alias("changed_slots"),
        )
    )


def _has_consistent_substitutions(pairs: Column) -> Column:
    """Check that each item value has a single replacement and that distinct names stay distinct.

    Equal numbers are the same value only if the same token follows them, so
    ``3 pens and 3 books`` has two values.
    """

    def build_substitution(pair: Column, index: Column) -> Column:
        item_token = pair["asked"]
        quantified_token = when(
            kind(item_token) == NUMBER, get(pairs, index + 1)["asked"]
        )
        return struct(
            kind(item_token).alias("kind"),
            xxhash64(item_token, quantified_token).alias("slot"),
            normalized_form(pair["found"]).alias("value"),
        )

    def all_distinct(values: Column) -> Column:
        return size(array_distinct(values)) == size(values)

    substitutions = F.filter(
        transform(pairs, build_substitution), lambda x: _is_parameter(x["kind"])
    )
    substitutions = array_distinct(substitutions)
    name_substitutions = F.filter(substitutions, lambda x: x["kind"] == NAME)
    return all_distinct(substitutions["slot"]) & all_distinct(
        name_substitutions["value"]
    )


def _count_fixed_words(tokens: Column) -> Column:
    return size(F.filter(tokens, lambda token: ~_is_parameter(kind(token))))


def _is_parameter(token_kind: Column) -> Column:
    return token_kind.isin(NUMBER, NAME, UNIT)
