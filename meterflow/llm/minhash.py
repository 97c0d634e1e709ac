"""MinHash signatures and early Bayesian pruning of candidate pairs.

Pruning follows BayesLSH-Lite (Satuluri and Parthasarathy, 2012).
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

from meterflow.llm.arrays import splitmix64

# MinHash values are stored as one byte each, so unrelated values collide with probability 1/256.
_COLLISION_PROBABILITY = 1 / 256


@dataclass(frozen=True)
class JaccardSettings:
    """Settings for linking texts whose shingle sets have a Jaccard similarity >= ``threshold``.

    A shingle has ``shingle_words`` words, and an LSH band has ``band_values`` MinHash values (at
    most 7). ``tolerance`` bounds the probability that a pair at the threshold shares no band, and
    is also the posterior probability below which a pair is pruned.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    tolerance: float = 1e-6
    band_values: int = 6
    values_per_look: int = 32
    # For each pruning round, the signature slice to compare and the minimum cumulative matches.
    looks: list[tuple[slice, int]] = field(
        default_factory=list, init=False, repr=False, compare=False
    )

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and 0 < self.tolerance < 1
            and 0 < self.band_values < 8
        ):
            raise ValueError(f"can't search with {self}")
        if self.bands > 256:
            raise ValueError(f"a threshold of {self.threshold} needs fewer band_values")
        n_hashes = self.bands * self.band_values
        for start in range(0, n_hashes, self.values_per_look):
            span = slice(start, min(start + self.values_per_look, n_hashes))
            self.looks.append(
                (span, int(np.argmax(self.posterior(span.stop) >= self.tolerance)))
            )

    @property
    def bands(self) -> int:
        """Number of LSH bands needed to meet ``tolerance``; 46 by default."""
        miss_probability = max(1 - self.threshold**self.band_values, self.tolerance)
        return int(np.ceil(np.log(self.tolerance) / np.log(miss_probability)))

    def posterior(self, n_compared: int) -> np.ndarray:
        """Return P(similarity >= threshold) for 0 to ``n_compared`` matches (uniform prior)."""
        similarity = np.linspace(0, 1, 2001)
        p_match = np.minimum(
            similarity + (1 - similarity) * _COLLISION_PROBABILITY, 1 - 1e-12
        )
        matches = np.arange(n_compared + 1)[:, None]
        likelihood = matches * np.log(p_match) + (n_compared - matches) * np.log1p(
            -p_match
        )
        likelihood = np.exp(likelihood - likelihood.max(axis=1, keepdims=True))
        return likelihood[:, similarity >= self.threshold].sum(axis=1) / likelihood.sum(
            axis=1
        )

    def sign(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute a signature row of one-byte MinHash values from each text's shingle hashes."""
        n_hashes = self.bands * self.band_values
        multipliers = (
            splitmix64(np.arange(1, n_hashes + 1, dtype=np.uint64)).astype(np.uint32)
            | 1
        )
        shingles = hashes.astype(np.uint32) | 1
        permuted = np.empty_like(shingles)
        min_hashes = np.empty((n_hashes, len(offsets) - 1), np.uint32)
        for multiplier, row in zip(multipliers, min_hashes):
            np.minimum.reduceat(
                np.multiply(shingles, multiplier, out=permuted), offsets[:-1], out=row
            )
        return np.ascontiguousarray(
            splitmix64(min_hashes.astype(np.uint64)).astype(np.uint8).T
        )

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Pack the band index and values into one integer key per signature and band."""
        keys = np.zeros((len(signatures), self.bands, 8), np.uint8)
        keys[:, :, 0] = np.arange(self.bands)
        keys[:, :, 1 : 1 + self.band_values] = signatures.reshape(
            -1, self.bands, self.band_values
        )
        return keys.view("<i8")[:, :, 0]

    def plausible(self, signatures: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        """Return the ``pairs`` of row indices, one per column, that pass every pruning round."""
        matches = np.zeros(pairs.shape[1], np.int64)
        for span, min_matches in self.looks:
            values = signatures[:, span]
            matches = matches + np.count_nonzero(
                values[pairs[0]] == values[pairs[1]], axis=1
            )
            pairs = pairs[:, matches >= min_matches]
            matches = matches[matches >= min_matches]
        return pairs
