"""A hierarchical index for Hamming-distance search (Tang et al., EDBT 2015).

Fingerprints that are adjacent in Gray code order share many bits. They form the leaves of a tree
in which each node stores a pattern and mask for the bits common to all its leaves, excluding those
covered by an ancestor. A search accumulates the Hamming distance as it descends and prunes a
subtree as soon as the distance exceeds the limit.
"""

from collections.abc import Iterator

import numpy as np

_FAN_OUT = 4
_QUERIES_PER_SEARCH = 256


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the rank of each 64-bit code in the reflected Gray code sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> np.uint64(shift))
    return codes


class GrayIndex:
    """Index over unsigned 64-bit ``fingerprints``, deduplicated and sorted in Gray code order."""

    def __init__(self, fingerprints: np.ndarray):
        distinct = np.unique(fingerprints)
        self.fingerprints = distinct[np.argsort(gray_rank(distinct))]

        # Node patterns and masks for each level, ordered from the root to the leaves.
        self._levels: list[tuple[np.ndarray, np.ndarray]] = []
        and_bits = or_bits = self.fingerprints
        shared_masks = ~(and_bits ^ or_bits)
        while len(and_bits) > 1:
            patterns, child_masks = and_bits, shared_masks
            group_starts = np.arange(0, len(patterns), _FAN_OUT)
            and_bits = np.bitwise_and.reduceat(and_bits, group_starts)
            or_bits = np.bitwise_or.reduceat(or_bits, group_starts)
            shared_masks = ~(and_bits ^ or_bits)
            self._levels.insert(
                0,
                (
                    patterns,
                    child_masks
                    & ~np.repeat(shared_masks, _FAN_OUT)[: len(child_masks)],
                ),
            )
        self._levels.insert(0, (and_bits, shared_masks))

    def close_pairs(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of index pairs ``(i, j)``, with ``j < i``, within ``max_distance`` bits."""
        for start in range(0, len(self.fingerprints), _QUERIES_PER_SEARCH):
            query = np.arange(
                start, min(start + _QUERIES_PER_SEARCH, len(self.fingerprints))
            )
            node = np.zeros_like(query)
            distance = np.zeros(len(query), np.uint8)
            for depth, (patterns, masks) in enumerate(self._levels, start=1):
                children = node[:, None] * _FAN_OUT + np.arange(_FAN_OUT)
                diff_bits = self.fingerprints[query, None] ^ patterns.take(
                    children, mode="clip"
                )
                diff_bits &= masks.take(children, mode="clip")
                child_distances = distance[:, None] + np.bitwise_count(diff_bits)
                first_leaf = children * _FAN_OUT ** (len(self._levels) - depth)
                candidates = np.nonzero(
                    (child_distances <= max_distance) & (first_leaf < query[:, None])
                )
                query = query[candidates[0]]
                node = children[candidates]
                distance = child_distances[candidates]
            yield query, node

    def groups(self, max_distance: int) -> np.ndarray:
        """Label each fingerprint with the lowest index in its connected component of close pairs."""
        roots = np.arange(len(self.fingerprints))
        for left, right in self.close_pairs(max_distance):
            while (roots_differ := roots[left] != roots[right]).any():
                left = roots[left[roots_differ]]
                right = roots[right[roots_differ]]
                np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
                while (roots[roots] != roots).any():
                    roots = roots[roots]
        return roots
