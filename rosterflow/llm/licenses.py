"""Fuzzy matching of license notices using n-gram diagonal voting.

When a document contains a template, their shared word n-grams all have the same offset (document
position minus template position), i.e. they lie on one alignment diagonal. An inserted or deleted
word shifts the remaining n-grams to an adjacent diagonal.
"""

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count_if,
    explode,
    flatten,
    floor,
    greatest,
    inline,
    lag,
    least,
    lit,
    map_from_arrays,
    posexplode_outer,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from rosterflow.llm.columns import extract_lowercase_words, map_sliding_windows
from rosterflow.llm.corpus import document_key
from rosterflow.llm.license_templates import TEMPLATES
from rosterflow.workspace import MAX_BROADCAST_ROWS

# Matches a sequence of digits, lowercase letters and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_MAX_SHIFT = 8


def scan_licenses(
    docs: DataFrame,
    templates: Mapping[str, str] = TEMPLATES,
    ngram_size: int = 3,
    min_score: float = 0.8,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the sorted ``spans`` that match a template per document.

    ``templates`` maps template text to labels. Each span has zero-based word offsets ``start``
    (inclusive) and ``stop`` (exclusive), a ``label``, a ``template`` and a ``score``: the number of
    matching words divided by the length of the template or the span, whichever is longer. Templates
    shorter than five words must match exactly. Spans of different templates may overlap.

    The text is scanned once and only n-gram matches (votes) are shuffled. Documents without words
    have no spans, duplicate rows produce one result, and other columns are ignored.
    """
    lengths = [len(re.findall(WORD_PATTERN, text.lower())) for text in templates]
    if not lengths or 0 in lengths:
        raise ValueError("there must be templates, each with at least one word")
    widths = sorted({min(length, ngram_size) for length in lengths})
    template_index = _build_template_ngrams(docs.sparkSession, templates, widths)
    if sum(lengths) <= MAX_BROADCAST_ROWS:
        template_index = broadcast(template_index)

    texts = docs.select(document_key().alias("doc"), "text")
    is_match = col("template").isNotNull()
    vote = struct(
        "at", "template_at", (col("gram") == col("template_gram")).alias("agrees")
    )
    diagonals = (
        _explode_ngrams(texts, "doc", widths)
        .drop("width")
        .join(template_index, "hash", "left")
        # Keep each document's first n-gram even if unmatched, so every document is in the output.
        .filter(is_match | (zeroifnull("at") == 0))
        .withColumn("diagonal", col("at") - col("template_at"))
        .groupBy("doc", "n_words", "template", "diagonal")
        .agg(collect_set(when(is_match, vote)).alias("votes"))
    )
    bands = _merge_adjacent_diagonals(diagonals.repartition("doc"))
    verified_span = when(col("span.score") >= min_score, col("span"))
    return (
        bands.withColumn("span", _verify_alignment(col("votes"), col("template")))
        .groupBy("doc", "n_words")
        .agg(sort_array(collect_list(verified_span)).alias("spans"))
        .select("doc.doc_id", col("n_words").cast("long"), "spans")
    )


def _explode_ngrams(texts: DataFrame, key: str, widths: list[int]) -> DataFrame:
    """Explode texts into word n-grams and positions for each width; null if a text has none."""
    words = col("words")
    ngrams_by_width = [
        struct(
            lit(width).alias("width"),
            map_sliding_windows(
                words, width, lambda *tokens: concat_ws(" ", *tokens)
            ).alias("grams"),
        )
        for width in widths
    ]
    return (
        texts.select(key, extract_lowercase_words("text", WORD_PATTERN).alias("words"))
        .withColumn("n_words", size(words))
        .select(key, "n_words", inline(array(*ngrams_by_width)))
        .select(key, "n_words", "width", posexplode_outer("grams").alias("at", "gram"))
        .withColumn("hash", xxhash64("gram"))
    )


def _build_template_ngrams(
    spark: SparkSession, templates: Mapping[str, str], widths: list[int]
) -> DataFrame:
    template_map = map_from_arrays(lit(list(templates)), lit(list(templates.values())))
    templates_df = spark.range(1, numPartitions=1).select(
        explode(template_map).alias("text", "label")
    )
    return (
        _explode_ngrams(
            templates_df.withColumn("given", struct("text", "label")), "given", widths
        )
        .filter(col("width") == least("n_words", lit(widths[-1])))
        .select(
            "hash",
            struct("given.*", "n_words", "width").alias("template"),
            col("at").alias("template_at"),
            col("gram").alias("template_gram"),
        )
    )


def _merge_adjacent_diagonals(diagonals: DataFrame) -> DataFrame:
    """Merge votes of diagonals within a fifth of the template length, capped at ``_MAX_SHIFT``."""
    window = Window.partitionBy("doc", "template").orderBy("diagonal")
    shift = col("diagonal") - lag("diagonal").over(window)
    max_shift = least(floor(col("template.n_words") / 5), lit(_MAX_SHIFT))
    return (
        diagonals.withColumn("apart", shift > max_shift)
        .withColumn("band", count_if("apart").over(window))
        .groupBy("doc", "n_words", "template", "band")
        .agg(sort_array(flatten(collect_list("votes"))).alias("votes"))
    )


def _verify_alignment(votes: Column, template: Column) -> Column:
    """Reduce the votes to a scored span, counting only exact word matches in template order."""
    width = template["width"]

    def make_state(
        start: Column, stop: Column, template_stop: Column, n_matched: Column
    ) -> Column:
        return struct(
            start.alias("start"),
            stop.alias("stop"),
            template_stop.alias("template_stop"),
            n_matched.alias("agreeing"),
        )

    def extend_span(span: Column, vote: Column) -> Column:
        stop = vote["at"] + width
        template_stop = vote["template_at"] + width
        n_added = least(
            width, stop - span["stop"], template_stop - span["template_stop"]
        )
        start = coalesce(span["start"], vote["at"])
        extended = make_state(start, stop, template_stop, span["agreeing"] + n_added)
        return when(vote["agrees"] & (n_added > 0), extended).otherwise(span)

    def score_span(span: Column) -> Column:
        length = greatest(template["n_words"], span["stop"] - span["start"])
        return struct(
            span["start"].alias("start"),
            span["stop"].alias("stop"),
            template["label"].alias("label"),
            template["text"].alias("template"),
            (span["agreeing"] / length).alias("score"),
        )

    initial_state = make_state(lit(None).cast("int"), lit(0), lit(0), lit(0))
    return aggregate(votes, initial_state, extend_span, score_span)
