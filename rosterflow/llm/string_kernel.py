"""Word-level support vector machine using the string subsequence kernel of Lodhi et al. (2002).

Similarity is based on shared three-symbol subsequences, including word boundary markers. Each
character that a subsequence skips multiplies its weight by ``decay``, so an inserted character
weakens a match without eliminating it. The kernel is normalized to 1 for identical words.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

_SYMBOL_BITS = 7
_OTHER, _BEGIN, _END, _FIRST_LETTER = range(4)
_SUBSEQUENCE_BATCH_SIZE = 1 << 17


class SubsequenceKernel:
    """Subsequence kernel between arbitrary words and a fixed list of ``landmarks``.

    Exact when the landmarks use at most 125 distinct characters; beyond that, symbol IDs collide.
    """

    def __init__(self, landmarks: Sequence[str], decay: float):
        self.landmarks = list(landmarks)
        self.decay = decay
        alphabet = np.unique(_to_code_points(self.landmarks))
        self._symbols = np.full(alphabet[-1] + 2, _OTHER, np.uint8)
        capacity = (1 << _SYMBOL_BITS) - _FIRST_LETTER
        self._symbols[alphabet] = _FIRST_LETTER + np.arange(len(alphabet)) % capacity

    def matrix(self, words: Sequence[str]) -> np.ndarray:
        """Return the kernel matrix, with one row per word and one column per landmark."""
        vocabulary, features = self.landmark_features()
        row_lookup = np.full(1 << 3 * _SYMBOL_BITS, -1, np.int32)
        row_lookup[vocabulary] = np.arange(len(vocabulary))
        values = np.zeros((len(words), len(self.landmarks)))
        for indices, subsequences, weights, norms in self._expand(words):
            for index, rows, norm in zip(indices, row_lookup[subsequences.T], norms):
                values[index] = weights[rows >= 0] @ features[rows[rows >= 0]] / norm
        return values

    def landmark_features(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the landmarks' distinct subsequences and their normalized weights per landmark."""
        batches = list(self._expand(self.landmarks))
        vocabulary = np.unique(np.concatenate([batch[1].ravel() for batch in batches]))
        features = np.zeros((len(vocabulary), len(self.landmarks)), np.float32)
        for indices, subsequences, weights, norms in batches:
            coords = np.searchsorted(vocabulary, subsequences), indices
            np.add.at(features, coords, weights[:, None] / norms)
        return vocabulary, features

    def weigh(
        self, words: Sequence[str], vocabulary: np.ndarray, coeffs: np.ndarray
    ) -> np.ndarray:
        """Return the dot product of each word's normalized subsequence weights with ``coeffs``.

        ``vocabulary`` gives the subsequence that each coefficient applies to.
        """
        coeff_lookup = np.zeros(1 << 3 * _SYMBOL_BITS)
        coeff_lookup[vocabulary] = coeffs
        scores = np.zeros(len(words))
        for indices, subsequences, weights, norms in self._expand(words):
            scores[indices] = weights @ coeff_lookup.take(subsequences) / norms
        return scores

    def _expand(self, words: Sequence[str]) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (indices, subsequences, weights, norms) for each batch of equal-length words."""
        lengths = np.fromiter(map(len, words), np.intp, len(words))
        code_points = _to_code_points(words)
        starts = np.cumsum(lengths) - lengths
        for length in np.flatnonzero(np.bincount(lengths)[1:]) + 1:
            first, second, third = np.array(list(combinations(range(length + 2), 3))).T
            weights = self.decay ** (third - first - 2)
            word_indices = np.flatnonzero(lengths == length)
            batch_size = _SUBSEQUENCE_BATCH_SIZE // len(weights) + 1
            for indices in np.split(
                word_indices, range(batch_size, len(word_indices), batch_size)
            ):
                chars = code_points[starts[indices] + np.arange(length)[:, None]]
                symbols = _add_boundary_markers(
                    self._symbols.take(chars, mode="clip"), _BEGIN, _END
                )
                subsequences = (symbols << 2 * _SYMBOL_BITS)[first]
                subsequences += (symbols << _SYMBOL_BITS)[second]
                subsequences += symbols[third]
                yield indices, subsequences, weights, self._norms(
                    _add_boundary_markers(chars, -1, -2)
                )

    def _norms(self, chars: np.ndarray) -> np.ndarray:
        """Return each word's norm in the kernel's feature space.

        Each pair of equal middle characters adds the product of the matches before and after it.
        """
        matches = (chars[:, None] == chars).astype(float)
        positions = np.arange(len(chars))
        gap_weights = np.tril(self.decay ** abs(positions[:, None] - positions - 1), -1)
        before, after = (
            gaps @ np.tensordot(gaps, matches, 1)
            for gaps in (gap_weights, gap_weights.T)
        )
        return np.sqrt(np.einsum("ijw,ijw,ijw->w", matches, before, after))


@dataclass(frozen=True)
class WordSvm:
    """A trained SVM, with the sum over landmarks precomputed as one coefficient per subsequence."""

    kernel: SubsequenceKernel
    subsequences: np.ndarray
    values: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        kernel: SubsequenceKernel,
        words: Sequence[str],
        labels: np.ndarray,
        costs: np.ndarray,
    ) -> "WordSvm":
        """Fit on words labeled 1 or -1, using the landmarks' Nyström features."""
        eigenvalues, eigenvectors = np.linalg.eigh(kernel.matrix(kernel.landmarks))
        is_significant = eigenvalues > 1e-4
        whitening = eigenvectors[:, is_significant] / np.sqrt(
            eigenvalues[is_significant]
        )
        features = np.column_stack(
            [kernel.matrix(words) @ whitening, np.ones(len(words))]
        )
        weights = _minimise_squared_hinge(features, labels, costs)
        vocabulary, landmark_features = kernel.landmark_features()
        return cls(
            kernel,
            vocabulary,
            landmark_features @ (whitening @ weights[:-1]),
            weights[-1],
        )

    def margins(self, words: Sequence[str]) -> np.ndarray:
        """Return decision values, positive for class 1. Runtime is cubic in word length."""
        return self.kernel.weigh(words, self.subsequences, self.values) + self.bias


def _minimise_squared_hinge(
    features: np.ndarray, labels: np.ndarray, costs: np.ndarray
):
    """Minimize the squared hinge loss using Newton's method.

    Repeats least squares on the active set (examples within the margin) until it stops changing.
    """
    active = np.ones(len(labels), bool)
    for _ in range(50):
        weighted = features[active].T * costs[active]
        hessian = weighted @ features[active] + np.eye(features.shape[1])
        weights = np.linalg.solve(hessian, weighted @ labels[active])
        active, prev_active = labels * (features @ weights) < 1, active
        if (active == prev_active).all() or not active.any():
            break
    return weights


def _to_code_points(words: Sequence[str]) -> np.ndarray:
    return np.frombuffer("".join(words).encode("utf-32-le"), "<i4")


def _add_boundary_markers(chars: np.ndarray, begin: int, end: int) -> np.ndarray:
    padded = np.empty((len(chars) + 2, chars.shape[1]), np.int32)
    padded[0], padded[1:-1], padded[-1] = begin, chars, end
    return padded
