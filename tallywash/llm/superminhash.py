"""Vectorized computation of shingle sets and their SuperMinHash signatures.

Each shingle seeds its own permutation of the signature slots and generates a candidate value for
the j-th slot: j plus a random fraction. Since a shingle never gives two slots the same rank, the
slots are negatively correlated and estimate similarity with lower variance than independent
MinHashes. Ranks are processed in ascending order, so a set can stop early once all its slots are
filled. See Ertl, "SuperMinHash - A New Minwise Hashing Algorithm for Jaccard Similarity Estimation"
(2017).
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallywash.llm.spans import (
    GOLDEN_GAMMA,
    WHITESPACE,
    expand_group_indices,
    hash_tokens,
    mix64,
)

_BYTE_CLASSES = np.ones(256, np.uint8)
_BYTE_CLASSES[list(WHITESPACE)] = 0

# Slot values are fixed-point numbers, with the rank stored above the fraction bits.
FRACTION_BITS = 48
UNSET = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingling and LSH settings. Texts match if their Jaccard similarity is at least `percent`.

    Signatures use enough bands of `band_slots` slots that a pair exactly at the threshold has a
    false negative probability of at most `miss_chance`. It is far lower for more similar pairs.
    """

    percent: int = 80
    shingle_words: int = 5
    band_slots: int = 6
    miss_chance: float = 1e-6

    def __post_init__(self):
        if not 0 < self.percent <= 100:
            raise ValueError("percent must be from 1 to 100")

    @property
    def bands(self) -> int:
        """The number of bands in a signature."""
        band_miss_prob = 1 - (self.percent / 100) ** self.band_slots
        return (
            math.ceil(math.log(self.miss_chance, band_miss_prob))
            if band_miss_prob
            else 1
        )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes.

        Texts are split on ASCII whitespace, and only A-Z is lowercased. A text with fewer than
        `shingle_words` words yields one shingle, and a text with no words yields an empty set.
        """
        word_hashes, counts = hash_tokens(pc.ascii_lower(texts), _BYTE_CLASSES)
        padding = self.shingle_words - 1
        starts = np.cumsum(counts + padding) - counts - padding
        text_indices, positions = expand_group_indices(counts)
        padded = np.zeros(len(word_hashes) + padding * (len(texts) + 1), np.uint64)
        padded[starts[text_indices] + positions] = word_hashes
        shingles = np.zeros(len(padded) - padding, np.uint64)
        for offset in range(self.shingle_words):
            shingles = mix64(shingles + padded[offset : offset + len(shingles)])
        ends = starts + np.maximum(counts - padding, np.minimum(counts, 1))
        return [
            _sorted_unique(shingles[start:end])
            for start, end in zip(starts, ends, strict=True)
        ]

    def buckets(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return each set's LSH bucket keys, one hash per signature band."""
        signatures = compute_signatures(sets, self.bands * self.band_slots)
        banded = signatures.reshape(len(sets), self.bands, self.band_slots)
        return mix64(banded).sum(axis=2).view(np.int64)

    def links(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether the exact Jaccard similarity of two sets meets the threshold."""
        overlap = len(np.intersect1d(left, right, assume_unique=True))
        return overlap > 0 and 100 * overlap >= self.percent * (
            len(left) + len(right) - overlap
        )


def compute_signatures(sets: list[np.ndarray], num_slots: int) -> np.ndarray:
    """Return a signature of `num_slots` values per set, using a vectorized Fisher-Yates shuffle.

    Most sets finish after a few steps, so each permutation is stored sparsely as its swap history.
    """
    signatures = np.full((len(sets), num_slots), UNSET, np.uint64)
    set_indices = np.repeat(np.arange(len(sets)), [len(elements) for elements in sets])
    rng_states = np.concatenate([np.empty(0, np.uint64), *sets])
    swap_targets = swap_values = np.empty((0, len(rng_states)), np.uint16)
    for rank in range(num_slots):
        rng_states = rng_states + GOLDEN_GAMMA
        random_bits = mix64(rng_states)
        target = (rank + ((random_bits >> 32) * (num_slots - rank) >> 32)).astype(
            np.uint16
        )
        candidates = (rank << FRACTION_BITS) | (
            mix64(random_bits) >> (64 - FRACTION_BITS)
        )
        np.minimum.at(
            signatures.ravel(),
            set_indices * num_slots
            + _lookup_permutation(target, swap_targets, swap_values),
            candidates,
        )

        active = np.flatnonzero((signatures == UNSET).any(axis=1)[set_indices])
        if not len(active):
            break
        set_indices = set_indices[active]
        rng_states = rng_states[active]
        target = target[active]
        swap_targets = swap_targets.take(active, axis=1)
        swap_values = swap_values.take(active, axis=1)
        displaced = _lookup_permutation(
            np.full_like(target, rank), swap_targets, swap_values
        )
        swap_targets = np.vstack([swap_targets, target])
        swap_values = np.vstack([swap_values, displaced])
    return signatures


def _lookup_permutation(
    positions: np.ndarray, swap_targets: np.ndarray, swap_values: np.ndarray
) -> np.ndarray:
    """Return the slot last swapped into each element's position, or the position if unswapped."""
    slots = positions.copy()
    swaps = np.flatnonzero(swap_targets == positions)
    slots[swaps % max(len(positions), 1)] = swap_values.ravel()[swaps]
    return slots


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])
