"""Weighted word shingles, probability Jaccard similarity and ProbMinHash (Ertl, 2020).

A shingle's weight is its relative frequency in the text. For texts with no repeated shingles,
probability Jaccard (Moulton and Jiang, 2018) equals the Jaccard similarity of their shingle sets.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from crewlens.llm.words import GOLDEN_GAMMA, mix64, window_hashes, word_hashes
from crewlens.llm.workers import lengths_to_offsets

REGISTER_BITS = 24

# Prevents floating-point error from rejecting a pair that is exactly at the threshold.
TOLERANCE = 1e-9


@dataclass(frozen=True)
class Shingles:
    """A text's distinct shingle hashes in ascending order, with weights that sum to 1."""

    hashes: np.ndarray
    weights: np.ndarray


def shingle(texts: pa.Array, size: int) -> list[Shingles]:
    """Compute the weighted word shingles of each text.

    A text with fewer than `size` words yields one shingle, and a text with no words yields none.
    """
    words, offsets = word_hashes(texts)
    ngram_hashes = window_hashes(words, "1" * size)
    shingle_sets = []
    for start, end in pairwise(offsets.tolist()):
        if end - start >= size:
            text_hashes = ngram_hashes[start : end - size + 1]
        else:
            text_hashes = window_hashes(words[start:end], "1" * max(end - start, 1))
        hashes, counts = np.unique(text_hashes, return_counts=True)
        shingle_sets.append(Shingles(hashes, counts / max(len(text_hashes), 1)))
    return shingle_sets


def compute_signatures(shingle_sets: list[Shingles], n_registers: int) -> np.ndarray:
    """Compute a ProbMinHash signature matrix with one row per text.

    The probability that two rows match in a register is the texts' probability Jaccard similarity.

    Each shingle generates a Poisson process with its weight as the rate. Each arrival is assigned
    to a random register, which stores the shingle with the earliest arrival. A shingle becomes
    inactive once its arrival time reaches the maximum across its text's registers, usually after
    one arrival. Active shingles double their draws each iteration, so short texts also finish in
    few iterations.
    """
    text_indices = np.repeat(
        np.arange(len(shingle_sets)),
        [len(shingles.hashes) for shingles in shingle_sets],
    )
    hashes = np.concatenate([shingles.hashes for shingles in shingle_sets])
    weights = np.concatenate([shingles.weights for shingles in shingle_sets])
    min_times = np.full(len(shingle_sets) * n_registers, np.inf)
    signatures = np.zeros(len(min_times), np.uint64)
    last_arrivals, n_draws = np.zeros(len(hashes)), 0
    while len(hashes):
        draw_indices = np.arange(n_draws + 1, max(2 * n_draws, 1) + 1, dtype=np.uint64)
        random_bits = mix64(hashes + (draw_indices * GOLDEN_GAMMA)[:, None])
        uniform = ((random_bits >> REGISTER_BITS).view(np.int64) + 0.5) / 2 ** (
            64 - REGISTER_BITS
        )
        arrivals = last_arrivals - np.cumsum(np.log(uniform), axis=0)
        register_indices = (
            random_bits.view(np.int64) & (2**REGISTER_BITS - 1)
        ) * n_registers >> REGISTER_BITS
        slots = (text_indices * n_registers + register_indices).ravel()
        times = (arrivals / weights).ravel()
        np.minimum.at(min_times, slots, times)
        min_indices = np.flatnonzero(times == min_times[slots])
        signatures[slots[min_indices]] = hashes[min_indices % len(hashes)]

        stop_times = min_times.reshape(-1, n_registers).max(axis=1)
        active = np.flatnonzero(times[-len(hashes) :] < stop_times[text_indices])
        text_indices = text_indices[active]
        hashes = hashes[active]
        weights = weights[active]
        last_arrivals = arrivals[-1, active]
        n_draws = n_draws + len(draw_indices)
    return signatures.reshape(-1, n_registers)


def compute_band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Compute one LSH key per text and band. Keys match if all registers in the band match."""
    position_salts = np.arange(signatures.shape[1], dtype=np.uint64) * GOLDEN_GAMMA
    return (
        mix64(signatures + position_salts)
        .reshape(len(signatures), n_bands, -1)
        .sum(axis=2)
        .view(np.int64)
    )


def probability_jaccard(left: Shingles, right: Shingles) -> float:
    """Compute the exact probability Jaccard similarity of two weighted shingle sets.

    This is the sum over shared i of 1 / (sum over all j of max(x[j] / x[i], y[j] / y[i])). After
    sorting by x / y, the maximum is the second term up to i and the first term after i.
    """
    _, i, j = np.intersect1d(
        left.hashes, right.hashes, assume_unique=True, return_indices=True
    )
    order = np.argsort(left.weights[i] / right.weights[j])
    x = left.weights[i][order]
    y = right.weights[j][order]
    x_suffix_sum = 1 - np.cumsum(x)
    y_prefix_sum = 1 - y.sum() + np.cumsum(y)
    return float(np.sum(1 / (x_suffix_sum / x + y_prefix_sum / y)))


class SimilarityBounds:
    """Vectorised upper bounds on the similarity between one text and each text in a block.

    If shared shingles account for fractions p and q of two texts' weights, their probability
    Jaccard is at most 1 / (1 / p + 1 / q - 1). The bound is exact when no shingles are repeated.
    """

    def __init__(self, shingle_sets: list[Shingles], block_start: int):
        self._texts = shingle_sets
        self._bounds = lengths_to_offsets(
            [len(shingles.hashes) for shingles in shingle_sets]
        )
        encoded = pa.array(
            np.concatenate([shingles.hashes for shingles in shingle_sets])
        ).dictionary_encode()
        self._ids = encoded.indices.to_numpy().astype(np.intp)
        self._held = np.zeros(len(encoded.dictionary))
        self._block_ids = self._ids[self._bounds[block_start] :]
        self._block_weights = np.concatenate(
            [shingles.weights for shingles in shingle_sets[block_start:]]
        )
        self._block_starts = self._bounds[block_start:-1] - self._bounds[block_start]

    def against_block(self, text_index: int) -> np.ndarray:
        shingle_ids = self._ids[self._bounds[text_index] : self._bounds[text_index + 1]]
        self._held[shingle_ids] = self._texts[text_index].weights
        shared_weights = self._held[self._block_ids]
        self._held[shingle_ids] = 0
        p = np.add.reduceat(shared_weights, self._block_starts)
        q = np.add.reduceat(
            self._block_weights * (shared_weights > 0), self._block_starts
        )
        return p * q / (p + q - p * q).clip(np.finfo(float).tiny)
