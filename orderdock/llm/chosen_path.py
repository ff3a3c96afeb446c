"""Trees for a chosen-path similarity join (Christiani, Pagh and Sivertsen, 2018).

Each set is represented by its MinHash signature. Every tree node samples a few hash functions at
random and routes each of its sets to one child per sampled function, keyed by the set's MinHash
value. With 1 / threshold samples on average, two sets at the similarity threshold share about one
path at every depth, while the paths of less similar sets quickly diverge.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from math import comb

import numpy as np
import pyarrow as pa

from orderdock.llm.arrays import flatten_bytes, mix64

SIGNATURE_LENGTH = 128

_MULTIPLIERS = mix64(np.arange(1, SIGNATURE_LENGTH + 1, dtype=np.uint64)).astype(
    np.uint32
) | np.uint32(1)
_HASH_BATCH_SIZE = 2048
_MAX_TREES = 10_000


def signature(members: np.ndarray) -> bytes:
    """Compute the MinHash signature of a set of 64-bit hashes, keeping 16 bits per value."""
    odd_hashes = (members >> 32).astype(np.uint32) | np.uint32(1)
    min_hashes = np.full(SIGNATURE_LENGTH, 2**32 - 1, np.uint32)
    for start in range(0, len(odd_hashes), _HASH_BATCH_SIZE):
        hashed = odd_hashes[start : start + _HASH_BATCH_SIZE, None] * _MULTIPLIERS
        np.minimum(min_hashes, hashed.min(axis=0), out=min_hashes)
    return (min_hashes >> 1).astype("<u2").tobytes()


def to_signature_matrix(signatures: pa.Array) -> np.ndarray:
    return flatten_bytes(signatures)[0].view("<u2").reshape(-1, SIGNATURE_LENGTH)


@dataclass(frozen=True)
class ChosenPathForest:
    """A forest sized to find a pair at the similarity ``threshold`` with probability ``recall``.

    This holds even if every node branches down to ``max_depth``. Most paths end much earlier, and
    most pairs exceed the threshold; either reduces false negatives by orders of magnitude.
    """

    threshold: float
    recall: float
    max_depth: int

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1 and self.max_depth > 0):
            raise ValueError(
                "need 0 < threshold <= 1, 0 < recall < 1 and a positive depth"
            )

    @cached_property
    def least_agreement(self) -> int:
        """Minimum MinHash matches for a full comparison. Uses 1% of the false negative budget."""
        return int(
            np.searchsorted(np.cumsum(self._agreement_odds()), (1 - self.recall) / 100)
        )

    @cached_property
    def trees(self) -> int:
        base_fanout, extra_prob = divmod(1 / self.threshold, 1)
        match_counts = np.arange(SIGNATURE_LENGTH + 1)
        collision_prob = (match_counts >= self.least_agreement).astype(float)
        for _ in range(self.max_depth):
            miss_prob = 1 - collision_prob * match_counts / SIGNATURE_LENGTH
            collision_prob = 1 - miss_prob**base_fanout * (
                1 - extra_prob + extra_prob * miss_prob
            )
        match_pmf = self._agreement_odds()
        for num_trees in range(1, _MAX_TREES):
            if match_pmf @ (1 - collision_prob) ** num_trees <= 1 - self.recall:
                return num_trees
        raise ValueError("that recall is out of reach at this threshold and depth")

    def roots(self, set_count: int) -> tuple[np.ndarray, np.ndarray]:
        """Assign every set to the root of every tree, returning row indices and node ids."""
        rows, tree_ids = np.divmod(np.arange(set_count * self.trees), self.trees)
        return rows, mix64(tree_ids.astype(np.uint64) + np.uint64(1))

    def children(
        self, rows: np.ndarray, nodes: np.ndarray, signatures: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Route sets to child nodes. A node's id is its path hash, which seeds its sampling."""
        base_fanout, extra_prob = divmod(1 / self.threshold, 1)
        fanouts = int(base_fanout) + (mix64(nodes) / 2.0**64 < extra_prob)
        child_rows, child_nodes = [], []
        for branch in range(int(base_fanout) + 1):
            has_branch = fanouts > branch
            seeds = mix64(nodes[has_branch] + np.uint64(branch + 1))
            child_rows.append(rows[has_branch])
            child_nodes.append(
                mix64(
                    seeds
                    + signatures[child_rows[-1], seeds % np.uint64(SIGNATURE_LENGTH)]
                )
            )
        return np.concatenate(child_rows), np.concatenate(child_nodes)

    def _agreement_odds(self) -> np.ndarray:
        """Return the binomial PMF of the MinHash match count for two sets at the threshold."""
        p_match = self.threshold
        p_mismatch = 1 - self.threshold
        return np.array(
            [
                comb(SIGNATURE_LENGTH, n)
                * p_match**n
                * p_mismatch ** (SIGNATURE_LENGTH - n)
                for n in range(SIGNATURE_LENGTH + 1)
            ]
        )
