"""MinHash LSH bands, with odd sketches (Mitzenmacher, Pagh and Pham, 2014) to filter candidate pairs.

Each MinHash sample flips one bit of a set's sketch. Samples shared by two sets cancel out in the XOR of their
sketches, so the Hamming distance depends only on the differing samples and is small for similar sets.
"""

import math
from dataclasses import dataclass

import numpy as np

from barlake.llm.texts import Ragged, splitmix64


@dataclass(frozen=True)
class OddSketcher:
    """Compute MinHash signatures, LSH band keys and odd sketches.

    With the defaults, the false negative rate (missing all bands or failing the sketch filter) is 1 in 100,000
    for a pair with similarity 0.8.

    ``bits`` must be a multiple of 64. ``slack`` is the tolerance of the sketch filter, in standard deviations.
    """

    samples: int = 512
    bits: int = 512
    bands: int = 40
    band_width: int = 6
    slack: float = 4.5
    seed: int = 0

    def __post_init__(self):
        if self.bits % 64 or self.bands * self.band_width > self.samples:
            raise ValueError(
                "A sketch needs whole 64-bit words, and enough samples for its bands."
            )

    def sample(self, sets: Ragged) -> np.ndarray:
        """Return one row of MinHash samples per set, with each sample hashed together with its index."""
        multipliers = (
            np.random.default_rng(self.seed).integers(
                1 << 32, size=self.samples, dtype=np.uint32
            )
            | 1
        )
        elements = sets.values.astype(np.uint32) | 1
        non_empty = np.flatnonzero(sets.lengths)
        starts = sets.offsets[non_empty]
        permuted = np.empty_like(elements)
        min_hashes = np.zeros((len(sets.lengths), self.samples), np.int64)
        for index, multiplier in enumerate(multipliers):
            min_hashes[non_empty, index] = np.minimum.reduceat(
                np.multiply(elements, multiplier, out=permuted), starts
            )
        return splitmix64(min_hashes + (np.arange(self.samples) << 32))

    def band_keys(self, samples: np.ndarray) -> np.ndarray:
        return (
            samples[:, : self.bands * self.band_width]
            .reshape(-1, self.bands, self.band_width)
            .sum(axis=2)
        )

    def fold(self, samples: np.ndarray) -> np.ndarray:
        """Return the odd sketch (parity bitmap) of each row of samples, packed into bytes."""
        bit_indices = samples % self.bits + self.bits * np.arange(len(samples))[:, None]
        flips = np.bincount(bit_indices.ravel(), minlength=len(samples) * self.bits)
        return np.packbits(flips.reshape(-1, self.bits) & 1, axis=1)

    def may_reach(
        self, similarity: float, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the left and right sketch pairs whose sets may meet the ``similarity`` threshold."""
        return compute_hamming_distances(left, right) <= self._most_differing_bits(
            similarity
        )

    def estimate(self, distances: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity from the Hamming distances between sketches."""
        parity_bias = np.maximum(1 - 2 * distances / self.bits, 1 / self.bits)
        return np.maximum(1 + self.bits / (4 * self.samples) * np.log(parity_bias), 0)

    def _most_differing_bits(self, similarity: float) -> float:
        flips = 2 * self.samples * (1 - similarity)
        decay = math.exp(-2 * flips / self.bits)
        sketch_variance = self.bits / 4 * (1 - decay**2) - flips * decay**2
        sampling_variance = 4 * self.samples * similarity * (1 - similarity) * decay**2
        return self.bits / 2 * (1 - decay) + self.slack * math.sqrt(
            sketch_variance + sampling_variance
        )


def compute_hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the pairwise Hamming distances between the left and right sketches."""
    distances = np.zeros((len(left), len(right)), np.int32)
    for left_word, right_word in zip(left.view(np.uint64).T, right.view(np.uint64).T):
        distances += np.bitwise_count(left_word[:, None] ^ right_word)
    return distances
