"""Helpers for processing Arrow text batches within a task, in slices of bounded size."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from xxhash import xxh3_64_intdigest

BATCH_BYTES = 6 << 20
SLICE_BYTES = 2 << 20


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words: ``vocabulary[codes[i]]`` is a word of the text at ``rows[i]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    rows: np.ndarray
    per_text: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for each word in the vocabulary."""
        word_bytes = to_object_array(self.vocabulary.cast(pa.large_binary()))
        return np.fromiter(
            map(xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )

    def total(self, word_values) -> np.ndarray:
        """Sum ``word_values``, one value per vocabulary entry, over the words of each text."""
        return np.bincount(
            self.rows, np.asarray(word_values, float)[self.codes], len(self.per_text)
        )


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace. The texts must not be null."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    non_empty = pc.binary_length(encoded.dictionary).to_numpy()[codes] > 0
    rows = pc.list_parent_indices(word_lists).to_numpy()[non_empty]
    return TokenizedTexts(
        encoded.dictionary,
        codes[non_empty],
        rows,
        np.bincount(rows, minlength=len(texts)),
    )


def to_object_array(values: pa.Array) -> np.ndarray:
    """Convert strings or bytes to Python objects, several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False)


def sizes_to_offsets(sizes) -> np.ndarray:
    """Return the start offsets of contiguous items of the given sizes, plus the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def slice_by_size(sizes, target_size: int = SLICE_BYTES) -> list[slice]:
    """Split rows into slices that exceed ``target_size`` by less than the size of their last row."""
    slice_ids = sizes_to_offsets(np.asarray(sizes))[:-1] // target_size
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return [slice(start, stop) for start, stop in pairwise([*starts, len(slice_ids)])]


def map_slices(
    column: Column,
    func: Callable[[Iterable[pa.Array]], Iterable[pa.Array]],
    return_type: str,
    target_size: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF, called once per task on slices of texts or arrays."""

    def get_sizes(values: pa.Array) -> pa.Array:
        return (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )(values)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from func(
            batch[rows]
            for batch in batches
            for rows in slice_by_size(get_sizes(batch), target_size)
        )
        pa.default_memory_pool().release_unused()

    return arrow_udf(process_batches, return_type)(column)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every bit affects every other."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def combine_hashes(*arrays: np.ndarray) -> np.ndarray:
    """Combine unsigned arrays element-wise into 64-bit hashes. Argument order matters."""
    hashes = np.uint64(0x9E3779B97F4A7C15)
    for array in arrays:
        hashes = splitmix64(hashes + array)
    return hashes


def factorize_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted unique hashes, their first-occurrence indices, and the inverse indices.

    Sorting values is much faster than an argsort, so each index is packed into the low bits of its
    hash. A second sort then only has to reorder the few hashes that differ in those bits alone.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    packed = np.sort(hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64))
    order = (packed & index_mask).view(np.int64)
    order = order[np.argsort(hashes[order], kind="stable")]
    sorted_hashes = hashes[order]
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = sorted_hashes[1:] != sorted_hashes[:-1]
    inverse = np.empty(len(hashes), np.intp)
    inverse[order] = np.cumsum(is_first) - 1
    starts = np.flatnonzero(is_first)
    return sorted_hashes[starts], order[starts], inverse
