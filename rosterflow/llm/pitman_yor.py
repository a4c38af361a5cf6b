"""Blocked Gibbs sampling steps for a hierarchical Pitman-Yor bigram model (Teh, 2006).

Uses Chinese restaurant process terminology: each context word has a restaurant, the tokens that
follow it are its customers, and their word types are the dishes. Each table adds one customer to a
parent restaurant shared by all contexts, whose base distribution is uniform over the vocabulary
plus one unknown word.

Given one auxiliary gamma variable per restaurant and the parent's probability of each word, the
dishes are conditionally independent, so all blocks can be resampled in parallel. The parent
probabilities are drawn as independent gammas divided by their expected sum, which is exact only in
the large-corpus limit.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from rosterflow.llm.arrays import combine_hashes
from rosterflow.llm.seating import sample_gamma, sample_table_counts
from rosterflow.llm.token_blocks import hash_bigrams

_RESTAURANT, _SHARE, _TABLES, _PARENT_TABLES = range(4)


class BigramCounts(NamedTuple):
    """Corpus counts (``customers``) of (``context``, ``dish``) bigrams, indexed into ``words``."""

    words: np.ndarray
    context: np.ndarray
    dish: np.ndarray
    customers: np.ndarray


class SeatingStats(NamedTuple):
    """Sufficient statistics passed between sweeps, either per word or summed over all words."""

    tables: np.ndarray
    parent_customers: np.ndarray
    tokens: np.ndarray
    parent_tables: np.ndarray
    known: np.ndarray


@dataclass(frozen=True)
class PitmanYor:
    """Model hyperparameters and the number of burn-in and sampling Gibbs sweeps."""

    discount: float = 0.85
    strength: float = 10.0
    burn_in: int = 2
    samples: int = 3
    seed: int = 0

    def __post_init__(self):
        if not (
            0 < self.discount < 1
            and self.strength > 0
            and self.burn_in >= 0 < self.samples
        ):
            raise ValueError(
                "need 0 < discount < 1, a positive strength and at least one sample"
            )

    def tables(
        self,
        sweep: int,
        bigrams: BigramCounts,
        prev_stats: SeatingStats,
        global_stats: SeatingStats,
    ) -> np.ndarray:
        """Sample each bigram's table count, given the previous sweep's statistics."""

        def sample_word_gammas(
            word_indices: np.ndarray, shape: np.ndarray, stream_id: int
        ) -> np.ndarray:
            unique_indices = np.flatnonzero(np.bincount(word_indices))
            draws = np.zeros(len(shape))
            seeds = self._seeds(bigrams.words[unique_indices], sweep, stream_id)
            draws[unique_indices] = sample_gamma(shape[unique_indices], seeds)
            return draws[word_indices]

        tables = bigrams.customers.copy()
        repeated_indices = np.flatnonzero(bigrams.customers > 1)
        context = bigrams.context[repeated_indices]
        dish = bigrams.dish[repeated_indices]
        aux_gamma = sample_word_gammas(
            context, self.strength / self.discount + prev_stats.tables, _RESTAURANT
        )
        parent_mass = sample_word_gammas(
            dish, self._parent_mass(prev_stats, global_stats), _SHARE
        )
        weight = (
            self.discount
            * aux_gamma
            * parent_mass
            / (self.strength + global_stats.parent_customers)
        )
        seeds = self._seeds(hash_bigrams(bigrams.words, context, dish), sweep, _TABLES)
        tables[repeated_indices] = sample_table_counts(
            tables[repeated_indices], weight, self.discount, seeds
        )
        return tables

    def parent_tables(
        self,
        sweep: int,
        words: np.ndarray,
        customers: np.ndarray,
        global_stats: SeatingStats,
    ) -> np.ndarray:
        """Sample each word's parent table count, given the previous sweep's global totals."""
        shape = self.strength / self.discount + global_stats.parent_tables
        aux_gamma = np.random.default_rng([self.seed, sweep]).gamma(shape)
        weight = np.full(
            len(words), self.discount * aux_gamma / (global_stats.known + 1)
        )
        seeds = self._seeds(words, sweep, _PARENT_TABLES)
        return sample_table_counts(customers, weight, self.discount, seeds)

    def predictive(
        self,
        bigrams: BigramCounts,
        seatings: list[SeatingStats],
        global_stats: list[SeatingStats],
    ):
        """Return each bigram's predictive probability, averaged over the sweeps in ``seatings[1:]``.

        Per-bigram table counts are not stored; they are recomputed from the same random seeds.
        """
        total = np.zeros(len(bigrams.customers))
        for sample in range(1, self.samples + 1):
            tables = self.tables(
                self.burn_in + sample,
                bigrams,
                seatings[sample - 1],
                global_stats[sample - 1],
            )
            parent_probs = self._parent_mass(seatings[sample], global_stats[sample])
            parent_probs /= self.strength + global_stats[sample].parent_customers
            backoff_weight = self.strength + self.discount * seatings[sample].tables
            total += bigrams.customers - self.discount * tables
            total += backoff_weight[bigrams.context] * parent_probs[bigrams.dish]
        # Every token has a successor, so a context's customer count equals its token count.
        return (
            total
            / self.samples
            / (self.strength + seatings[-1].tokens)[bigrams.context]
        )

    def _parent_mass(
        self, seating: SeatingStats, global_stats: SeatingStats
    ) -> np.ndarray:
        new_table_mass = (
            self.strength + self.discount * global_stats.parent_tables
        ) / (global_stats.known + 1)
        return (
            seating.parent_customers
            - self.discount * seating.parent_tables
            + new_table_mass
        )

    def _seeds(self, keys: np.ndarray, sweep: int, stream_id: int) -> np.ndarray:
        stream_seed = np.random.SeedSequence(
            [self.seed, sweep, stream_id]
        ).generate_state(1, np.uint64)
        return combine_hashes(keys ^ stream_seed)
