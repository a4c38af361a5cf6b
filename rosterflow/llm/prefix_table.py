"""Byte-pair encoding (BPE) by dynamic programming over prefixes instead of iterative merging.

A sequence of pieces is a valid BPE encoding if and only if every adjacent pair is the encoding of
its own text. Each prefix of a word therefore has a unique last piece: among the pieces that end at
that position, the only one compatible with the last piece of the preceding prefix.
"""

from collections.abc import Callable
from functools import cache, lru_cache
from itertools import accumulate, pairwise
from math import inf

import numpy as np

# Sentinel for out-of-vocabulary characters and for the empty prefix.
NO_PIECE = 0

_MEMO_BITS = 19
_MIN_VECTORIZED_BATCH = 32


class _PairCache:
    """Vectorizes a function of two integers, memoizing its results in a fixed-size cache."""

    def __init__(self, func: Callable[[int, int], int]):
        self.one = lru_cache(1 << 13)(func)
        self._keys = np.full(1 << _MEMO_BITS, -1)
        self._answers = np.zeros(1 << _MEMO_BITS, np.int32)

    def __call__(self, firsts: np.ndarray, seconds: np.ndarray | int) -> np.ndarray:
        keys = firsts.astype(np.int64) << 32 | seconds
        slots = keys * 0x2545F4914F6CDD1D >> 64 - _MEMO_BITS
        results = self._answers[slots]
        misses = np.flatnonzero(self._keys[slots] != keys)
        new_keys, inverse = np.unique(keys[misses], return_inverse=True)
        computed = [self.one(*divmod(key, 1 << 32)) for key in new_keys.tolist()]
        results[misses] = np.array(computed)[inverse]
        self._keys[slots[misses]], self._answers[slots[misses]] = (
            keys[misses],
            results[misses],
        )
        return results


class PrefixTable:
    """Tokenizes words with a BPE vocabulary in which the highest-scoring piece is merged first.

    An Aho-Corasick automaton finds the pieces that end at each character. Its states are the piece
    prefixes listed in ``spellings``, and a piece's ID is its index in that list.
    Every character of a piece must itself be a piece.
    """

    def __init__(self, scores: dict[str, float]):
        self._scores = scores
        self.spellings = [
            "",
            *dict.fromkeys(prefix for p in scores for prefix in accumulate(p)),
        ]
        self._numbers = {prefix: state for state, prefix in enumerate(self.spellings)}
        self._lengths = np.array([*map(len, self.spellings)])
        self._growth = cache(self._growth)
        self._step, self._match = _PairCache(self._step), _PairCache(self._match)
        self._compatible = _PairCache(self._compatible)

    def split(
        self, code_points: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize the words delimited by ``offsets`` and return piece end positions and IDs."""
        last_piece = self._fill(code_points, offsets)
        is_end = np.zeros(len(code_points), bool)
        positions = offsets[1:] - 1
        starts = offsets[:-1]
        while len(positions) >= _MIN_VECTORIZED_BATCH:
            is_end[positions] = True
            positions = positions - np.maximum(self._lengths[last_piece[positions]], 1)
            positions, starts = (
                positions[positions >= starts],
                starts[positions >= starts],
            )
        for pos, start in zip(positions.tolist(), starts.tolist()):
            while pos >= start:
                is_end[pos] = True
                pos -= len(self.spellings[last_piece[pos]]) or 1
        return np.flatnonzero(is_end), last_piece[is_end]

    def _fill(self, code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the last piece of every prefix.

        The loop is vectorized across words, with a scalar fallback for the few longest ones.
        """
        last_piece = np.zeros(len(code_points), np.int32)
        positions = offsets[:-1]
        ends = offsets[1:]
        states = np.zeros(len(positions), np.int32)
        depth = 0
        while len(positions) >= _MIN_VECTORIZED_BATCH:
            states = self._step(states, code_points[positions])
            pending = positions
            pieces = self._match(states, 0)
            while len(pending):
                last_piece[pending], lengths = pieces, self._lengths[pieces]
                prev_pieces = np.where(
                    lengths > depth, NO_PIECE, last_piece[pending - lengths]
                )
                rejected = np.flatnonzero(self._compatible(prev_pieces, pieces) == 0)
                pending = pending[rejected]
                pieces = self._match(pieces[rejected], 1)
            active = np.flatnonzero(positions + 1 < ends)
            positions = positions[active] + 1
            ends = ends[active]
            states = states[active]
            depth = depth + 1

        step = self._step.one
        match = self._match.one
        compatible = self._compatible.one
        for pos, end, state in zip(positions.tolist(), ends.tolist(), states.tolist()):
            row = [NO_PIECE, *last_piece[pos - depth : pos].tolist()]
            for code_point in code_points[pos:end].tolist():
                piece = match(state := step(state, code_point), 0)
                while not compatible(row[-len(self.spellings[piece])], piece):
                    piece = match(piece, 1)
                row.append(piece)
            last_piece[pos - depth : end] = row[1:]
        return last_piece

    def _step(self, state: int, code_point: int) -> int:
        """Append a character and return the next state: the longest suffix that starts a piece."""
        suffix = self.spellings[state] + chr(code_point)
        while suffix not in self._numbers:
            suffix = suffix[1:]
        return self._numbers[suffix]

    def _match(self, state: int, skip: int) -> int:
        """Return the longest piece that is a suffix of the state, skipping ``skip`` characters."""
        suffix = self.spellings[state][skip:]
        while suffix and suffix not in self._scores:
            suffix = suffix[1:]
        return self._numbers[suffix]

    def _compatible(self, left: int, right: int) -> bool:
        """Return whether two adjacent pieces both merge fully, with no cross-boundary merge."""
        if right == NO_PIECE:
            return True
        right_steps = self._growth(right)
        reachable = right_steps[-1][1] == self.spellings[right]
        if left == NO_PIECE or not reachable:
            return reachable
        left_steps = self._growth(left)
        left_idx = 0
        right_idx = 0
        while True:
            left_score, _, left_part = left_steps[left_idx]
            right_score, right_part, _ = right_steps[right_idx]
            boundary_score = self._scores.get(left_part + right_part, -inf)
            # Ties are broken in favor of the leftmost merge.
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == -inf:
                return True
            if left_score >= right_score:
                left_idx += 1
            else:
                right_idx += 1

    def _growth(self, piece: int) -> list[tuple[float, str, str]]:
        """Return (next merge score, first part, last part) for each merge step of a piece."""
        parts, steps = list(self.spellings[piece]), []
        while True:
            scores = [self._scores.get(a + b, -inf) for a, b in pairwise(parts)]
            best_score = max(scores, default=-inf)
            steps.append((best_score, parts[0], parts[-1]))
            if best_score == -inf:
                return steps
            idx = scores.index(best_score)
            parts[idx : idx + 2] = [parts[idx] + parts[idx + 1]]
