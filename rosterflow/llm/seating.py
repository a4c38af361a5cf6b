"""Sampling of table counts for the Pitman-Yor Chinese restaurant process.

Every sample is a deterministic function of a 64-bit seed, so a dish gets the same table count in
every task and on every retry, and results do not depend on how the corpus is partitioned.
"""

import numpy as np

from rosterflow.llm.arrays import combine_hashes

MAX_EXACT_CUSTOMERS = 64

_NORMAL_APPROX_THRESHOLD = 10
_BISECTION_STEPS = 24


def sample_table_counts(
    customers: np.ndarray, weight: np.ndarray, discount: float, seeds: np.ndarray
) -> np.ndarray:
    """Sample the number of tables for each dish, resampling all of its ``customers`` jointly.

    The probability of ``t`` tables is proportional to ``S(customers, t) * weight ** t``, where
    ``S`` is the generalized Stirling number: the total weight of all seatings at ``t`` tables.
    Above ``MAX_EXACT_CUSTOMERS``, a saddle-point approximation of this distribution is used.
    """
    tables = np.minimum(customers, 1)
    weight = np.maximum(weight, 1e-300)
    capped_counts = np.minimum(customers, MAX_EXACT_CUSTOMERS + 1).astype(np.uint8)
    group_ends = np.bincount(capped_counts, minlength=MAX_EXACT_CUSTOMERS + 2).cumsum()
    dishes_by_count = np.split(
        np.argsort(capped_counts, kind="stable"), group_ends[:-1]
    )

    log_stirling = np.zeros(1)
    for count in range(2, MAX_EXACT_CUSTOMERS + 1):
        log_existing = log_stirling + np.log(count - 1 - discount * np.arange(1, count))
        log_stirling = np.logaddexp(
            np.append(log_existing, -np.inf), np.append(-np.inf, log_stirling)
        )
        dishes = dishes_by_count[count]
        tables[dishes] = 1 + _sample_power_series(
            log_stirling, weight[dishes], seeds[dishes]
        )
    dishes = dishes_by_count[-1]
    tables[dishes] = _sample_large_table_counts(
        customers[dishes], weight[dishes], discount, seeds[dishes]
    )
    return tables


def sample_gamma(shape: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Sample unit-scale gamma variates using Marsaglia-Tsang rejection sampling."""
    samples = _sample_uniform(seeds, 0) ** (1 / shape)
    pending, stream = np.arange(len(shape)), 1
    while len(pending):
        mode = shape[pending] + 2 / 3
        pending_seeds = seeds[pending]
        normal = _sample_normal(pending_seeds, stream)
        cube = np.maximum(1 + normal / np.sqrt(9 * mode), 1e-50) ** 3
        bound = normal**2 / 2 + mode * (1 - cube + np.log(cube))
        accepted = np.log(_sample_uniform(pending_seeds, stream + 2)) < bound
        samples[pending[accepted]] *= (mode * cube)[accepted]
        pending, stream = pending[~accepted], stream + 3
    return samples


def _sample_large_table_counts(
    customers: np.ndarray, weight: np.ndarray, discount: float, seeds: np.ndarray
) -> np.ndarray:
    """Sample table counts using a saddle-point approximation.

    The number of tables after the first is Poisson, conditioned on the total customer count.
    ``odds`` exponentially tilts the table sizes so that their expected total matches that count.
    """
    log_odds = np.zeros(len(customers))
    for step in 16 / 2 ** np.arange(_BISECTION_STEPS):
        odds = np.exp(log_odds)
        remainder = np.exp(-discount * np.log1p(odds))
        mean_rest = weight * odds * remainder
        mean_first = (1 - discount) * odds
        log_odds += np.where(mean_rest + mean_first < customers - 1, step, -step)

    poisson_rate = weight / discount * (1 - remainder)
    var_rest = mean_rest * (1 + mean_first)
    var_first = mean_first * (1 + odds)
    variance = var_rest + var_first
    skew = var_rest * (1 + mean_first) + var_first * (mean_rest + 1 + 2 * odds)
    mean = np.maximum(
        poisson_rate + (mean_rest * skew / variance - var_rest) / variance / 2, 1e-300
    )
    std = np.sqrt(np.maximum(poisson_rate - mean_rest**2 / variance, 0))
    extra_tables = np.rint(mean + std * _sample_normal(seeds, 1))
    use_poisson = mean < _NORMAL_APPROX_THRESHOLD
    log_factorials = np.append(
        0, np.cumsum(np.log(np.arange(1, 4 * _NORMAL_APPROX_THRESHOLD)))
    )
    extra_tables[use_poisson] = _sample_power_series(
        -log_factorials, mean[use_poisson], seeds[use_poisson]
    )
    return np.clip(1 + extra_tables, 1, customers)


def _sample_power_series(
    log_coeffs: np.ndarray, base: np.ndarray, seeds: np.ndarray
) -> np.ndarray:
    """Sample ``k`` per ``base`` with probability proportional to ``coeffs[k] * base ** k``."""
    logits = log_coeffs[:, None] + np.outer(np.arange(len(log_coeffs)), np.log(base))
    cumulative = np.tri(len(log_coeffs)) @ np.exp(logits - logits.max(axis=0))
    return (cumulative < _sample_uniform(seeds, 0) * cumulative[-1]).sum(axis=0)


def _sample_uniform(seeds: np.ndarray, stream: int) -> np.ndarray:
    return ((combine_hashes(seeds + np.uint64(stream)) >> 12) + 0.5) / 2**52


def _sample_normal(seeds: np.ndarray, stream: int) -> np.ndarray:
    radius = np.sqrt(-2 * np.log(_sample_uniform(seeds, stream)))
    return radius * np.cos(2 * np.pi * _sample_uniform(seeds, stream + 1))
