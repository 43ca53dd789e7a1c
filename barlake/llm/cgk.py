"""Locality-sensitive hashing (LSH) for edit distance via the Chakraborty-Goldenberg-Koucký embedding (2016).

At each step, a random walk emits the symbol at its pointer. A random bit that depends only on the step and that
symbol decides whether the pointer advances. Walks that diverge at an edit tend to realign and then stay aligned,
so a small edit distance gives a small Hamming distance. Each key hashes one walk's output at a few sampled steps.
"""

from typing import NamedTuple

import numpy as np

_KEYS_PER_WALK = 8
_STEPS_PER_KEY = 4
_NUM_TRIALS = 1000
_MAX_WALKS = 1024


class RandomWalks(NamedTuple):
    """Walk parameters: a coin-flip multiplier per step (``coins``), and sampled ``steps`` and hash ``factors`` per key."""

    coins: np.ndarray
    steps: np.ndarray
    factors: np.ndarray

    def embed(self, windows: np.ndarray) -> np.ndarray:
        """Return the emitted symbols, indexed by (step, walk, window). Walks wrap around at the end of a window."""
        doubled = np.tile(windows, 2)
        pointers = np.tile(
            np.arange(len(windows)) * doubled.shape[1], (len(self.coins), 1)
        )
        embedding = np.empty((self.coins.shape[1], *pointers.shape), np.uint32)
        for step, coins in enumerate(self.coins.T):
            embedding[step] = doubled.take(pointers)
            pointers += embedding[step] * coins[:, None] >> 31
        return embedding

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """Return one column of LSH keys per window. Each input window must be a row of well-mixed 32-bit symbols."""
        sampled = self.embed(windows)[
            self.steps, np.arange(len(self.coins))[:, None, None]
        ]
        return np.einsum("wksn,wks->wkn", sampled, self.factors).reshape(
            -1, len(windows)
        )


def generate_walks(
    window_size: int, length: int, n_edits: int, recall: float, rng: np.random.Generator
) -> RandomWalks:
    """Generate walks over windows of ``window_size`` symbols until they reach ``recall`` in a simulation.

    Each trial applies ``n_edits`` random edits to a sequence of ``length`` symbols, and succeeds if the first
    windows of the edited and original sequences share a key. Identical windows always do.
    """
    originals = rng.integers(
        1 << 32, size=(_NUM_TRIALS, length + n_edits), dtype=np.uint32
    )
    edited = np.array(
        [
            _apply_random_edits(seq, length, n_edits, rng)[:window_size]
            for seq in originals.tolist()
        ],
        np.uint32,
    )
    walks, missed = [], np.arange(_NUM_TRIALS)
    while not walks or len(missed) > (1 - recall) * _NUM_TRIALS:
        if len(walks) == _MAX_WALKS:
            raise ValueError(
                f"A recall of {recall} is out of reach for {n_edits} edits in {length} words."
            )
        walks.append(_sample_random_walk(window_size, rng))
        missed = missed[
            (
                walks[-1].keys(originals[missed, :window_size])
                != walks[-1].keys(edited[missed])
            ).all(axis=0)
        ]
    return RandomWalks(*map(np.concatenate, zip(*walks)))


def _sample_random_walk(window_size: int, rng: np.random.Generator) -> RandomWalks:
    coins = rng.integers(1 << 32, size=(1, 2 * window_size), dtype=np.uint32) | 1
    steps = rng.random((1, _KEYS_PER_WALK, 2 * window_size)).argsort()[
        :, :, :_STEPS_PER_KEY
    ]
    return RandomWalks(coins, steps, rng.integers(1 << 63, size=steps.shape) | 1)


def _apply_random_edits(
    symbols: list[int], length: int, n_edits: int, rng: np.random.Generator
) -> list[int]:
    for pos in sorted(rng.permutation(length)[:n_edits].tolist(), reverse=True):
        new_symbol = int(rng.integers(1 << 32))
        symbols[pos : pos + 1] = ([], [new_symbol], [new_symbol, symbols[pos]])[
            new_symbol % 3
        ]
    return symbols
