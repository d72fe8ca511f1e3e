"""Improved consistent weighted sampling (ICWS) for estimating weighted Jaccard similarity.

See Ioffe, "Improved consistent sampling, weighted minhash and L1 sketching" (2010).
"""

import numpy as np

from spellwork.llm.arrays import mix64

_SHINGLE_BATCH_SIZE = 2048
_MAX_HASH = np.uint32(2**32 - 1)


class WeightedMinHash:
    """MinHash for weighted sets, where each sample's collision probability is the weighted Jaccard similarity.

    A sample is the shingle that minimises a = c / exp(r (t - beta + 1)), together with t = floor(ln w / r + beta),
    where r and c are Gamma(2, 1) and beta is uniform. All three are derived from a cheap hash, the rank, so that
    at ``usual_weight`` a is an increasing function of the rank alone. Since a is non-increasing in the weight, a
    shingle at or below that weight can never beat one at that weight with a lower rank. Most shingles can therefore
    be pruned by rank without computing a.
    """

    def __init__(self, num_samples: int, seed: int, usual_weight: float = 1.0):
        rng = np.random.default_rng(seed)
        self.usual_weight = usual_weight
        self.factors = rng.integers(
            2**32, size=(num_samples, 1), dtype=np.uint32
        ) | np.uint32(1)
        self.salts = rng.integers(2**63, size=num_samples)

    def signature(self, hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return one integer per sample, encoding the selected shingle and its t."""
        signature = np.zeros(len(self.salts), np.int64)
        min_log_a = np.full(len(self.salts), np.inf)
        for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
            batch = slice(start, start + _SHINGLE_BATCH_SIZE)
            ranks = self.factors * hashes[batch].astype(np.uint32)
            rel_weights = weights[batch] / self.usual_weight
            cutoffs = (ranks | (rel_weights != 1) * _MAX_HASH).min(
                axis=1, keepdims=True
            )
            sample, shingle = np.divmod(
                np.flatnonzero((ranks <= cutoffs) | (rel_weights > 1)), len(rel_weights)
            )
            candidates = hashes[batch][shingle]
            log_a, t = _draw_samples(
                ranks[sample, shingle],
                candidates ^ self.salts[sample],
                rel_weights[shingle],
            )
            np.minimum.at(min_log_a, sample, log_a)
            is_min = log_a == min_log_a[sample]
            signature[sample[is_min]] = candidates[is_min] + t[is_min].astype(np.int64)
        return signature


def _draw_samples(
    ranks: np.ndarray, seeds: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute ln a and t for each candidate.

    The sum of two exponential variates is Gamma(2, 1), and the ratio of either to the sum is uniform and independent
    of the sum. This yields c and, from the ratio, another exponential variate. r and beta are derived the same way.
    """
    exp1 = -np.log1p(-(ranks + 0.5) / 2**32)
    exp2, exp3 = -np.log(
        (mix64(seeds.view(np.uint64)).view(np.uint32).reshape(-1, 2).T + 0.5) / 2**32
    )
    log_c = np.log(exp1 + exp2)
    r = log_c - np.log(exp1) + exp3
    beta = exp3 / r
    t = np.floor(np.log(weights) / r + beta)
    return log_c - r * (t - beta + 1), t


def weighted_jaccard(
    first: tuple[np.ndarray, np.ndarray], second: tuple[np.ndarray, np.ndarray]
) -> float:
    """Return sum(min weights) / sum(max weights) for two non-empty weighted sets, each sorted by hash."""
    (hashes, weights), (other_hashes, other_weights) = first, second
    idx = np.minimum(np.searchsorted(other_hashes, hashes), len(other_hashes) - 1)
    intersection = np.minimum(weights, other_weights[idx])[
        other_hashes[idx] == hashes
    ].sum()
    return intersection / (weights.sum() + other_weights.sum() - intersection)
