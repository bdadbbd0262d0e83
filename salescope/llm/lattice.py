"""Word probabilities under a unigram subword model (Kudo, ACL 2018).

A word's lattice has an edge for every vocabulary piece that occurs in it, and each path through
the lattice is one segmentation. The forward algorithm sums the probabilities of all paths.
"""

import math
from collections.abc import Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import sentencepiece

from salescope.llm.arrays import (
    binary_array,
    to_bytes_and_offsets,
    segment_ids,
    run_start_mask,
    segment_sums,
)
from salescope.llm.workers import bounded_slices

# Words are prefixed with a space. A line feed never occurs in a word, so it marks end of document.
WORD_START = b" "
END = b"\n"

# A lattice uses a few hundred bytes of memory per input byte.
LATTICE_BYTES = 2**16

# Number of candidate positions to check when splitting a long word.
_CUT_CANDIDATES = 256
# Below this many edges per step, a scalar loop is faster than vectorised operations.
_MIN_EDGES_PER_STEP = 32


class SubwordVocabulary:
    """Byte-level subword pieces, with ``scores`` normalised to natural-log probabilities.

    Missing single bytes are added with the lowest score, so that any text can be segmented.
    """

    def __init__(self, scores: Mapping[bytes, float]):
        min_score = min(scores.values(), default=0.0)
        scores = {bytes([byte]): min_score for byte in range(256)} | dict(scores)
        self.pieces = list(scores)
        self.scores = np.array(list(scores.values()), float)
        self.scores -= np.logaddexp.reduce(self.scores)

        # Build a trie with nodes numbered breadth-first, so that their keys are already sorted.
        prefixes = {
            piece[:size] for piece in scores for size in range(1, len(piece) + 1)
        }
        sorted_prefixes = sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
        nodes = {b"": -1} | {
            prefix: node for node, prefix in enumerate(sorted_prefixes)
        }
        self._keys = np.array(
            [256 * nodes[prefix[:-1]] + prefix[-1] for prefix in sorted_prefixes]
        )
        self._piece_at = np.full(len(sorted_prefixes), -1)
        self._piece_at[[nodes[piece] for piece in scores]] = np.arange(len(scores))

    @classmethod
    def from_sentencepiece(cls, path: str) -> "SubwordVocabulary":
        """Load pieces and scores from a SentencePiece model file.

        A unigram model's scores are log probabilities. A BPE model's are only ranks, which are
        converted to probabilities using Zipf's law.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        reserved_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        ids = [
            i
            for i in range(len(model))
            if not any(check(i) for check in reserved_checks)
        ]
        scores = np.array([model.get_score(i) for i in ids])
        if (scores == scores.round()).all():
            scores = -np.log1p(np.argsort(np.argsort(-scores, kind="stable")))
        pieces = (model.id_to_piece(i).replace("▁", " ").encode() for i in ids)
        return cls(dict(zip(pieces, scores, strict=True)))

    def occurrences(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the start, end and id of each piece in the strings delimited by ``offsets``."""
        starts = np.arange(len(data))
        limits = offsets[1:][segment_ids(offsets)]
        nodes, size = data.astype(np.int64), 1
        matches = [(starts, starts + 1, self._piece_at[nodes])]
        while (in_bounds := starts + size < limits[starts]).any():
            starts = starts[in_bounds]
            keys = 256 * nodes[in_bounds] + data[starts + size]
            nodes = np.searchsorted(self._keys, keys)
            exists = self._keys.take(nodes, mode="clip") == keys
            starts = starts[exists]
            nodes = nodes[exists]
            size = size + 1
            is_piece = self._piece_at[nodes] >= 0
            matches.append(
                (
                    starts[is_piece],
                    starts[is_piece] + size,
                    self._piece_at[nodes[is_piece]],
                )
            )
        return tuple(map(np.concatenate, zip(*matches, strict=True)))

    def independent_parts(
        self, strings: pa.Array, part_bytes: int
    ) -> tuple[pa.Array, np.ndarray]:
        """Split strings about every ``part_bytes``; return the parts and per-string offsets.

        No piece spans a cut point, so a string's probability is the product over its parts.
        """
        data, offsets = to_bytes_and_offsets(strings)
        margin = max(map(len, self.pieces))
        width = _CUT_CANDIDATES + 2 * margin
        window_starts = np.arange(part_bytes, len(data) - width, part_bytes)
        windows = data[window_starts[:, None] + np.arange(width)].ravel()
        starts, ends, _ = self.occurrences(
            windows, width * np.arange(len(window_starts) + 1)
        )
        is_cut = _cut_point_mask(starts, ends, len(windows))[:-1].reshape(-1, width)[
            :, margin:-margin
        ]
        boundaries = np.union1d(
            offsets,
            (window_starts + margin + is_cut.argmax(axis=1))[is_cut.any(axis=1)],
        )
        return binary_array(data, boundaries), np.searchsorted(boundaries, offsets)


def log_probabilities(
    strings: pa.Array,
    vocabulary: SubwordVocabulary,
    scores: np.ndarray,
    lattice_bytes: int = LATTICE_BYTES,
) -> np.ndarray:
    """Compute ``Lattice.log_probabilities`` in batches of about ``lattice_bytes``."""
    parts, offsets = vocabulary.independent_parts(strings, lattice_bytes)
    part_log_probs = np.zeros(len(parts))
    for rows in bounded_slices(parts, lattice_bytes):
        part_log_probs[rows] = Lattice(
            parts[rows], vocabulary, scores
        ).log_probabilities()
    return segment_sums(part_log_probs, offsets)


def expected_counts(
    strings: pa.Array,
    counts: np.ndarray,
    vocabulary: SubwordVocabulary,
    scores: np.ndarray,
    lattice_bytes: int = LATTICE_BYTES,
) -> np.ndarray:
    """Compute ``Lattice.expected_counts`` in batches of about ``lattice_bytes``."""
    parts, offsets = vocabulary.independent_parts(strings, lattice_bytes)
    part_counts = counts[segment_ids(offsets)]
    piece_counts = np.zeros(len(scores))
    for rows in bounded_slices(parts, lattice_bytes):
        piece_counts += Lattice(parts[rows], vocabulary, scores).expected_counts(
            part_counts[rows]
        )
    return piece_counts


class Lattice:
    """Lattices for a batch of non-empty strings, given a natural-log probability for each piece.

    A position that no piece spans is a cut point: all paths pass through it. The lattices are split
    into segments at these points, and the recursion is vectorised across all segments.
    """

    def __init__(
        self, strings: pa.Array, vocabulary: SubwordVocabulary, scores: np.ndarray
    ):
        data, offsets = to_bytes_and_offsets(strings)
        self._starts, self._ends, self._pieces = vocabulary.occurrences(data, offsets)
        self._weights = scores[self._pieces]
        self._n_pieces = len(scores)

        is_cut = _cut_point_mask(self._starts, self._ends, len(data))
        self._cuts, self._stretch = (
            np.flatnonzero(is_cut),
            (np.cumsum(is_cut) - 1)[self._starts],
        )
        self._is_inner, self._first_stretch = ~is_cut, np.searchsorted(
            self._cuts, offsets
        )
        self._forward, cut_log_probs = self._sweep(self._starts, self._ends, self._cuts)
        self._totals = cut_log_probs[1:]

    def log_probabilities(self) -> np.ndarray:
        """Return each string's natural-log probability, marginalised over its segmentations."""
        return segment_sums(self._totals, self._first_stretch)

    def expected_counts(self, counts: np.ndarray) -> np.ndarray:
        """Return the expected count of each piece, weighting the strings by ``counts``."""
        backward, _ = self._sweep(self._ends, self._starts, self._cuts[1:])
        edge_log_probs = (
            self._forward[self._starts] + self._weights + backward[self._ends]
        )
        posteriors = np.exp(edge_log_probs - self._totals[self._stretch])
        edge_counts = counts[segment_ids(self._first_stretch)][self._stretch]
        return np.bincount(self._pieces, posteriors * edge_counts, self._n_pieces)

    def _sweep(
        self, sources: np.ndarray, targets: np.ndarray, origins: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a forward or backward pass in log space from each segment's origin.

        Return the total path log probabilities at the inner positions and at the cut points.
        """
        distances = np.abs(targets - origins[self._stretch])
        order = np.argsort((distances << 32) + targets)
        sources, targets, weights = sources[order], targets[order], self._weights[order]
        is_run_start = run_start_mask(targets)
        log_probs, inner = np.zeros((2, len(self._is_inner)))
        steps = np.append(np.flatnonzero(run_start_mask(distances[order])), len(order))
        n_vectorized = (
            np.flatnonzero(np.diff(steps) >= _MIN_EDGES_PER_STEP).max(initial=-1) + 1
        )
        for start, end in pairwise(steps[: n_vectorized + 1]):
            (run_starts,) = is_run_start[start:end].nonzero()
            nodes = targets[start + run_starts]
            sums = np.logaddexp.reduceat(
                inner[sources[start:end]] + weights[start:end], run_starts
            )
            log_probs[nodes], inner[nodes] = sums, sums * self._is_inner[nodes]

        # Finish the few longest segments, such as runs of one character, in a scalar loop.
        remaining = (
            column[steps[n_vectorized] :].data
            for column in (sources, targets, weights, is_run_start)
        )
        log_probs_view = log_probs.data
        inner_view = inner.data
        is_inner = self._is_inner.data
        total = 0.0
        for source, target, weight, is_first in zip(*remaining, strict=True):
            path_log_prob = inner_view[source] + weight
            total = path_log_prob if is_first else _log_add(total, path_log_prob)
            log_probs_view[target], inner_view[target] = total, total * is_inner[target]
        return inner, log_probs[self._cuts]


def _cut_point_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of the positions from 0 to ``size`` that are not strictly inside any span."""
    max_ends = np.zeros(size + 1, np.int64)
    np.maximum.at(max_ends, starts + 1, ends)
    return np.maximum.accumulate(max_ends) == np.arange(size + 1)


def _log_add(a: float, b: float) -> float:
    return (a if a > b else b) + math.log1p(math.exp(-abs(a - b)))
