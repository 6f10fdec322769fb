"""SetSketch (Ertl, 2021): a sketch that is mergeable like HyperLogLog and locality-sensitive like MinHash.

Each element generates an ascending sequence of exponentially spaced points, each assigned to a random register.
A register stores its minimum point, quantized to an integer on a logarithmic scale. Sampling stops for an element
once its points exceed every register's minimum, so a large set costs little more than one point per element.
"""

from __future__ import annotations

import numpy as np

from seatwise.llm.arrays import GOLDEN_GAMMA, offsets_to_segment_ids, mix64

NUM_REGISTERS = 256
BASE = 1.001
RATE = 20.0

_SIMILARITY_GRID = np.linspace(0, 1, 201)


def build_set_sketches(offsets: np.ndarray, elements: np.ndarray) -> np.ndarray:
    """Return one row of registers for each set ``elements[offsets[i]:offsets[i + 1]]`` of 64-bit hashes."""
    minima = np.full((len(offsets) - 1, NUM_REGISTERS), np.inf)
    set_ids = offsets_to_segment_ids(offsets)
    last_points = np.zeros(len(elements))
    n_draws = 0
    while len(elements):
        draws = np.arange(n_draws, n_draws + 1 + n_draws // 3, dtype=np.uint64)
        bits = mix64(elements + GOLDEN_GAMMA * draws[:, None])
        uniform = ((bits >> np.uint64(11)).view(np.int64) + 1) * 2.0**-53
        points = last_points - np.log(uniform).cumsum(axis=0) / (RATE * NUM_REGISTERS)
        register_indices = set_ids * NUM_REGISTERS + (
            bits.view(np.int64) & (NUM_REGISTERS - 1)
        )
        np.minimum.at(minima.ravel(), register_indices.ravel(), points.ravel())
        active = np.flatnonzero(points[-1] < minima.max(axis=1)[set_ids])
        elements = elements[active]
        set_ids = set_ids[active]
        last_points = points[-1][active]
        n_draws = n_draws + len(draws)
    return np.clip(np.floor(1 - np.log(minima) / np.log(BASE)), 0, 2**16 - 1).astype(
        np.uint16
    )


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the sketch of the union of two sets."""
    return np.maximum(left, right)


class JointLikelihood:
    """Likelihood of the Jaccard similarity for pairs of non-empty sets, given their sketches and cardinalities.

    It uses the number of greater and smaller registers as well as the number of equal ones, which makes the
    estimate more precise than MinHash's when the cardinalities differ.
    """

    def __init__(
        self,
        left: np.ndarray,
        right: np.ndarray,
        left_sizes: np.ndarray,
        right_sizes: np.ndarray,
    ) -> None:
        self._greater = (left > right).sum(axis=1)
        self._smaller = (left < right).sum(axis=1)
        self._left_share = left_sizes / (left_sizes + right_sizes)
        self._most = np.minimum(left_sizes, right_sizes) / np.maximum(
            left_sizes, right_sizes
        )

    def log_at(self, similarity: np.ndarray | float) -> np.ndarray:
        left = self._left_share
        right = 1 - self._left_share
        p_greater = _exceedance_probability(left - right * similarity)
        p_smaller = _exceedance_probability(right - left * similarity)
        n_equal = NUM_REGISTERS - self._greater - self._smaller
        return (
            self._greater * _safe_log(p_greater)
            + self._smaller * _safe_log(p_smaller)
            + n_equal * _safe_log(1 - p_greater - p_smaller)
        )

    def estimate(self) -> np.ndarray:
        return (
            _SIMILARITY_GRID[
                self.log_at(_SIMILARITY_GRID[:, None] * self._most).argmax(axis=0)
            ]
            * self._most
        )


def choose_lsh_bands(similarity: float, max_miss_rate: float) -> tuple[int, int]:
    """Return the (bands, registers per band) that minimize candidate pairs within ``max_miss_rate`` at ``similarity``."""
    for band_size in range(NUM_REGISTERS, 1, -1):
        if (1 - similarity**band_size) ** (NUM_REGISTERS // band_size) <= max_miss_rate:
            return NUM_REGISTERS // band_size, band_size
    return NUM_REGISTERS, 1


def _exceedance_probability(exclusive_fraction: np.ndarray) -> np.ndarray:
    return -np.log1p(-exclusive_fraction * (BASE - 1) / BASE) / np.log(BASE)


def _safe_log(probability: np.ndarray) -> np.ndarray:
    return np.log(np.maximum(probability, 1e-300))
