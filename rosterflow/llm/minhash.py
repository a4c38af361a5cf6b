"""Shingle sets and their circulant MinHash signatures (C-MinHash; Li and Li, 2022)."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import ceil, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column
from xxhash import xxh3_128_digest

from rosterflow.llm.arrays import (
    combine_hashes,
    map_slices,
    sizes_to_offsets,
    split_words,
)
from rosterflow.llm.columns import null_to_empty

_UNIVERSE_SIZE = 1 << 20
_SHINGLE_BATCH_SIZE = 2048


class CirculantHasher:
    """Computes MinHash signatures with two permutations instead of one per hash function.

    The first permutation randomises the set's elements. Signature value ``k`` is their minimum
    under the second permutation circularly shifted by ``k``, so all hash values of a shingle form
    one contiguous slice of the second permutation's table.
    """

    def __init__(self, num_hashes: int, seed: int):
        rng = np.random.default_rng(seed)
        self.scatter, self.order = (
            rng.permutation(_UNIVERSE_SIZE).astype(np.int32) for _ in "12"
        )
        wrapped = np.append(self.order, self.order[: num_hashes - 1])
        self._shifts = sliding_window_view(wrapped, num_hashes)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        indices = self.scatter[shingles & (_UNIVERSE_SIZE - 1)]
        min_hashes = np.full(self._shifts.shape[1], _UNIVERSE_SIZE, np.int32)
        for start in range(0, len(indices), _SHINGLE_BATCH_SIZE):
            values = self._shifts[indices[start : start + _SHINGLE_BATCH_SIZE]]
            np.minimum(min_hashes, values.min(axis=0), out=min_hashes)
        return min_hashes


@dataclass(frozen=True)
class MinHash:
    """Configuration for shingling, the Jaccard similarity threshold and LSH banding.

    A text's shingle set holds the 64-bit hashes of its ``shingle_words``-word n-grams; a shorter
    text forms a single shingle. Text is split on ASCII whitespace and A-Z are lowercased. Two sets
    are similar if their Jaccard similarity is at least ``percent`` percent. The number of bands is
    chosen so that a similar pair shares no bucket with probability below ``miss_rate``.
    """

    percent: int = 80
    shingle_words: int = 5
    band_rows: int = 5
    miss_rate: float = 1e-7
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.percent <= 100:
            raise ValueError("percent must be above 0 and at most 100")

    @property
    def bands(self) -> int:
        band_miss_prob = 1 - (self.percent / 100) ** self.band_rows
        return ceil(log(self.miss_rate, band_miss_prob)) if band_miss_prob else 1

    def similar(self, intersection, union):
        """Check whether the Jaccard threshold is met. Accepts scalars, arrays or columns."""
        return self.surplus(intersection, union) >= 0

    def surplus(self, intersection, union):
        """Return the intersection's margin over the threshold, in hundredths of a shingle."""
        return 100 * intersection - self.percent * union

    def shingles(self, text: Column | str) -> Column:
        """Return the text's full shingle set as a sorted array."""

        def shingle_batches(batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
            return (
                pa.array(self._sets(texts), pa.list_(pa.int64())) for texts in batches
            )

        return map_slices(null_to_empty(text), shingle_batches, "array<long>")

    def summary(self, text: Column | str) -> Column:
        """Return a struct of the set's size ``n_shingles``, its ``digest`` and LSH ``buckets``."""
        return_type = "struct<n_shingles: long, digest: binary, buckets: array<long>>"
        return map_slices(null_to_empty(text), self._summarise, return_type)

    def _summarise(self, batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
        hasher = None
        for texts in batches:
            hasher = hasher or CirculantHasher(self.bands * self.band_rows, self.seed)
            shingle_sets = self._sets(texts)
            signatures = np.array(
                [hasher.signature(shingles) for shingles in shingle_sets], np.uint64
            )
            rows = signatures.reshape(
                len(shingle_sets), self.band_rows, self.bands
            ).swapaxes(0, 1)
            buckets = combine_hashes(np.arange(self.bands, dtype=np.uint64), *rows)
            fields = {
                "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
                "digest": pa.array(map(xxh3_128_digest, shingle_sets), pa.binary()),
                "buckets": pa.array(list(buckets.view(np.int64)), pa.list_(pa.int64())),
            }
            yield pa.StructArray.from_arrays(list(fields.values()), list(fields))

    def _sets(self, texts: pa.Array) -> list[np.ndarray]:
        words = split_words(pc.ascii_lower(texts))
        width = self.shingle_words
        # Zero-pad each text so shingles never cross into the next one and short texts fill a window.
        offsets = sizes_to_offsets(words.per_text + width)
        padded = np.zeros(offsets[-1], np.uint64)
        padded[np.arange(len(words.rows)) + width * words.rows] = words.hashes()[
            words.codes
        ]
        hashes = combine_hashes(*sliding_window_view(padded, width).T).view(np.int64)
        counts = np.maximum(words.per_text - width + 1, words.per_text > 0)
        return [
            _deduplicate_sorted(hashes[start : start + n])
            for start, n in zip(offsets, counts)
        ]


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
