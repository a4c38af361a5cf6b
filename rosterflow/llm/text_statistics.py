"""Language-agnostic text statistics, transformed to be approximately normally distributed."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import make_valid_utf8

from rosterflow.llm.arrays import TokenizedTexts, map_slices, split_words
from rosterflow.llm.columns import null_to_empty

# Word classes whose frequencies distinguish prose from menus, all-caps text and noise.
WORD_CLASS_PATTERNS = {
    "letterless": r"^\PL+$",
    "with_symbols": r"""[^\pL\pM\pN.,;:?'"()\-]""",
    "with_digits": r"\pN",
    "upper_case": r"^\P{Ll}*\p{Lu}\P{Ll}*$",
    "capitalised": r"^\p{Lu}\p{Ll}",
    "short": r"^\pL{1,3}$",
    "before_stop": r"[.?]$",
    "before_comma": r"[,;:]$",
}
STATISTICS = (
    "words",
    "word_length",
    "words_per_line",
    "repeated",
    "stuttered",
    *WORD_CLASS_PATTERNS,
)

# Pseudocount added to each ratio's denominator so one unusual word cannot dominate a short text.
_PRIOR_WORDS = 5


def text_statistics(text: Column | str) -> Column:
    """Return the ``STATISTICS`` as an array of log sizes and arcsine-square-root ratios."""
    texts = make_valid_utf8(null_to_empty(text))
    return map_slices(
        texts, lambda slices: map(_compute_statistics, slices), "array<double>"
    )


def _compute_statistics(texts: pa.Array) -> pa.Array:
    words = split_words(texts)
    n_words = words.per_text
    n_lines = pc.count_substring(texts, "\n").to_numpy() + 1
    n_chars = words.total(pc.utf8_length(words.vocabulary))
    sizes = [n_words, n_chars / (n_words + 1), n_words / n_lines]
    counts = [
        *_count_repeated_words(words),
        *(
            words.total(pc.match_substring_regex(words.vocabulary, p))
            for p in WORD_CLASS_PATTERNS.values()
        ),
    ]
    ratios = np.array(counts) / (n_words + _PRIOR_WORDS)
    features = np.vstack([np.log1p(sizes), np.arcsin(np.sqrt(ratios))]).T
    return pa.FixedSizeListArray.from_arrays(features.ravel(), len(STATISTICS)).cast(
        pa.list_(pa.float64())
    )


def _count_repeated_words(words: TokenizedTexts) -> list[np.ndarray]:
    """Return per-text counts of all repeated words and of consecutively repeated words."""
    keys = words.rows.astype(np.int64) << 32 | words.codes
    return [
        np.bincount(
            words.rows[1:], ordered_keys[1:] == ordered_keys[:-1], len(words.per_text)
        )
        for ordered_keys in (np.sort(keys), keys)
    ]
