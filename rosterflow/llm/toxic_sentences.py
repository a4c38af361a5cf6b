"""Derive sentence-level toxicity labels from document-level labels.

Every sentence of a clean document is clean, but most sentences of a toxic one are harmless too. A
sentence inherits the toxic label only if it contains a word whose stem is strongly associated with
toxic documents.
"""

from collections.abc import Iterable
from math import log, prod

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    concat,
    count,
    desc,
    explode,
    greatest,
    inline,
    left,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    struct,
    xxhash64,
    zeroifnull,
)

from rosterflow.llm.columns import null_to_empty, map_sliding_windows
from rosterflow.workspace import materialize

MAX_WORD_LENGTH = 24

_SENTENCE_END = r"(?<=\S\S[.!?])\s|\n"
_STEM_LENGTHS = range(4, 9)
_MIN_PURITY = 0.9
_SIGNIFICANCE_LEVEL = 1e-9


def normalize_text(text: Column | str) -> Column:
    """Normalize text to lowercase alphanumeric words, rejoining obfuscated words.

    Punctuation is removed, including within words, and consecutive single letters are joined. Words
    longer than ``MAX_WORD_LENGTH`` characters are split into chunks that overlap by half.
    """
    stride = MAX_WORD_LENGTH // 2
    spaced = replace(null_to_empty(text), lit("\N{NO-BREAK SPACE}"), lit(" "))
    alphanumeric = regexp_replace(lower(spaced), r"[^a-z\s\p{L}\p{N}]+", "")
    joined = regexp_replace(alphanumeric, r" (?<=(?<!\S)\S )(?=\S(?!\S))", "")
    long_word_pattern = rf"(?:\G|(?<!\S))(\S{{{stride}}})(?=(\S{{{stride}}})\S)"
    return regexp_replace(joined, long_word_pattern, "$1$2 ")


def labelled_sentences(
    texts: DataFrame, max_words: int
) -> tuple[DataFrame, dict[str, float]]:
    """Return each distinct, normalized ``sentence`` in ``texts`` whose ``label`` can be inferred.

    Also returns up to ``max_words`` toxic indicator words, mapped to their weighted counts.
    """
    sentences = materialize(
        texts.withColumn("doc", xxhash64("text"))
        .select(
            "label", "doc", explode(F.split("text", _SENTENCE_END)).alias("sentence")
        )
        .groupBy("label", normalize_text("sentence").alias("sentence"))
        .agg(F.min("doc").alias("doc")),
        "sentences",
    )
    clean, candidates = (sentences.filter(col("label") == label) for label in (0, 1))
    indicators = (
        _find_toxic_indicator_words(clean, candidates)
        .orderBy(desc("toxic"), "word")
        .limit(max_words)
    )
    indicators = materialize(indicators, "telling-words")
    toxic = (
        candidates.withColumn("word", explode(_sentence_words()))
        .join(broadcast(indicators), "word", "left_semi")
        .select("label", "sentence")
        .distinct()
    )
    labelled = materialize(clean.drop("doc").unionByName(toxic), "labelled-sentences")
    return labelled, dict(
        sorted(indicators.collect(), key=lambda row: (-row.toxic, row.word))
    )


def find_obfuscation_splits(
    sentences: DataFrame, words: Iterable[str]
) -> list[tuple[str, str]]:
    """Return the two-part splits of ``words`` that are unlikely to occur by chance in clean text."""
    splits = [(word[:i], word[i:]) for word in words for i in range(1, len(word))]
    fragment_array = F.split(
        lit(" ".join({fragment for split in splits for fragment in split})), " "
    )
    fragments = sentences.sparkSession.range(1).select(
        explode(fragment_array).alias("half")
    )
    clean_words = sentences.filter(col("label") == 0).select(
        explode(_sentence_words()).alias("word")
    )
    matched = clean_words.join(broadcast(fragments), col("word") == col("half"), "left")
    counts = dict(matched.groupBy("half").count().collect())
    total_count = sum(counts.values())
    return [
        split
        for split in splits
        if counts.keys().isdisjoint(split)
        or prod(counts.get(fragment, 0.5) / total_count for fragment in split)
        < _SIGNIFICANCE_LEVEL
    ]


def _sentence_words() -> Column:
    return regexp_extract_all("sentence", lit(r"\S+"), 0)


def _count_distinct_contexts(sentences: DataFrame) -> DataFrame:
    """Return a weighted row per ``word`` and distinct context (previous and next word).

    Contexts that share a neighbour are down-weighted, so the harmless words of a heavily duplicated
    toxic text count about once, even if the copies vary.
    """
    padded = concat(array(lit("")), _sentence_words(), array(lit("")))
    trigrams = map_sliding_windows(padded, 3, struct)
    context_counts = [
        count("*").over(Window.partitionBy("word", side))
        for side in ("before", "after")
    ]
    return (
        sentences.select("doc", inline(trigrams).alias("before", "word", "after"))
        .groupBy("word", "before", "after")
        .agg(F.min("doc").alias("doc"))
        .select(
            "word",
            "doc",
            (1 / greatest(*context_counts)).cast("decimal(8, 4)").alias("toxic"),
        )
    )


def _find_toxic_indicator_words(clean: DataFrame, candidates: DataFrame) -> DataFrame:
    """Find words with a stem that passes a log-likelihood ratio test for toxicity against chance."""
    clean_words = clean.select(
        explode(_sentence_words()).alias("word"), lit(1).alias("clean")
    )
    sums = [
        zeroifnull(F.sum(name)).cast("double").alias(name)
        for name in ("toxic", "clean")
    ]
    word_counts = materialize(
        _count_distinct_contexts(candidates)
        .unionByName(clean_words, allowMissingColumns=True)
        .groupBy("word")
        .agg(*sums, F.min("doc").alias("one_doc"), F.max("doc").alias("another_doc")),
        "word-uses",
    )
    total_toxic, total_clean = word_counts.agg(*sums).first()
    base_rate = min((total_toxic + 1) / (total_toxic + total_clean + 2), 0.5)
    toxic_llr = log(_MIN_PURITY / base_rate)
    clean_llr = log((1 - _MIN_PURITY) / (1 - base_rate))

    terminated_word = concat("word", lit(" "))
    stems = array_distinct(
        array(terminated_word, *(left(terminated_word, lit(n)) for n in _STEM_LENGTHS))
    )
    by_stem = word_counts.withColumn("stem", explode(stems))
    candidate_stems = materialize(
        by_stem.groupBy("stem")
        .agg(*sums, (F.min("one_doc") < F.max("another_doc")).alias("in_several_docs"))
        .withColumn("evidence", col("toxic") * toxic_llr + col("clean") * clean_llr)
        .filter(col("in_several_docs") & (col("evidence") > 0)),
        "suspect-stems",
    )
    # Correct for multiple testing: about as many stems are tested as there are words. Cap the
    # threshold so that a small sample still yields its top stems.
    max_evidence = candidate_stems.agg(F.max("evidence")).first()[0] or 0
    threshold = min(log(total_toxic + total_clean + 1), max_evidence / 2)
    return (
        by_stem.filter(col("toxic") > col("clean"))
        .join(candidate_stems.filter(col("evidence") >= threshold), "stem", "left_semi")
        .select("word", "toxic")
        .distinct()
    )
