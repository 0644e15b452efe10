"""Deterministic hash-based sampling, independent of row order and partitioning."""

import math

import numpy as np

POISSON_BITS = 12

# The constants of the SplitMix64 generator.
_STEP = 0x9E3779B97F4A7C15
_MIXERS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB))


def seeded_hash(keys: np.ndarray, counters: np.ndarray | int) -> np.ndarray:
    """Return the 64-bit SplitMix64 output at each counter position, using each key as the seed."""
    steps = np.atleast_1d(counters).astype(np.uint64) + 1
    state = keys.astype(np.uint64, copy=False) + steps * _STEP
    for shift, multiplier in _MIXERS:
        state ^= state >> shift
        state *= multiplier
    return state ^ state >> 31


def poisson_quantiles(mean: int) -> np.ndarray:
    """Return a lookup table of evenly spaced Poisson quantiles, indexed by `POISSON_BITS` bits."""
    if mean == 0:
        return np.zeros(2**POISSON_BITS, np.int64)
    half_width = 8 * math.isqrt(mean) + 8
    counts = np.arange(max(mean - half_width, 0), mean + half_width)
    log_weights = np.cumsum(np.log(mean / np.maximum(counts, 1)))
    cumulative = np.cumsum(np.exp(log_weights - log_weights.max()))
    probabilities = (np.arange(2**POISSON_BITS) + 0.5) / 2**POISSON_BITS
    return counts[np.searchsorted(cumulative, probabilities * cumulative[-1])]


def sample_without_replacement(
    keys: np.ndarray, n_draws: int, n_choices: int
) -> np.ndarray:
    """Sample `n_draws` distinct integers in `[0, n_choices)` for each key, in ascending order."""
    samples = np.zeros((len(keys), n_draws), np.int64)
    rows = np.arange(len(keys))
    needs_draw = np.ones(samples.shape, bool)
    attempt = 0
    while len(rows):
        draws = (
            seeded_hash(keys[rows, None], attempt * n_draws + np.arange(n_draws))
            % n_choices
        )
        samples[rows] = np.sort(
            np.where(needs_draw, draws.astype(np.int64), samples[rows])
        )
        needs_draw = np.diff(samples[rows], prepend=-1) == 0
        has_duplicates = needs_draw.any(axis=1)
        rows = rows[has_duplicates]
        needs_draw = needs_draw[has_duplicates]
        attempt = attempt + 1
    return samples
