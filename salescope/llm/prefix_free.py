"""Suffix sorting by prefix-free parsing (Boucher et al., 2019), which suits repetitive text.

A trigger is a short byte window whose rolling hash is a multiple of the modulus. A phrase runs from
one trigger to the end of the next. The distinct phrases form the dictionary, and the text becomes
the parse: a short sequence of phrases. No trigger lies inside a phrase, so no phrase suffix is a
proper prefix of another. Two text suffixes can therefore be compared by the remainders of their
first phrases, with ties broken by the parse suffixes that follow.
"""

import numpy as np

from salescope.llm.arrays import (
    distinct_substrings,
    to_bytes_and_offsets,
    rolling_hashes,
    run_start_mask,
)

# Nine bits encode the 256 byte values plus an end sentinel, and seven symbols fit in an int64.
_SYMBOL_BITS = 9
_SYMBOLS_PER_KEY = 7


def sort_suffixes(
    data: np.ndarray, positions: np.ndarray, trigger_bytes: int = 4, modulus: int = 16
) -> np.ndarray:
    """Return the indices that sort the suffixes of ``data`` at ``positions`` in byte order."""
    triggers = np.flatnonzero(
        rolling_hashes(data, trigger_bytes) % np.uint64(modulus) == 0
    )
    starts = np.append(0, triggers[triggers > 0])
    ends = np.append(starts[1:] + trigger_bytes, len(data))
    phrases, parse = distinct_substrings(data, starts, ends)

    dictionary, offsets = to_bytes_and_offsets(phrases)
    dictionary_ranks = _dictionary_ranks(dictionary, offsets)
    phrase_ranks = dictionary_ranks[offsets[parse]]
    parse_ranks = _suffix_ranks(phrase_ranks, np.arange(len(parse), 0, -1), 1)

    parse_idx = np.searchsorted(starts, positions, "right") - 1
    remainder_ranks = dictionary_ranks[
        offsets[parse[parse_idx]] + positions - starts[parse_idx]
    ]
    return np.argsort((remainder_ranks << 32) + parse_ranks[parse_idx + 1])


def _dictionary_ranks(dictionary: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Rank the suffixes of all phrases, ending each suffix at its phrase boundary."""
    size = len(dictionary)
    lengths = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(size)
    symbols = np.pad(dictionary, (0, _SYMBOLS_PER_KEY)).astype(np.int16) + 1
    keys = np.zeros(size, np.int64)
    for i in range(_SYMBOLS_PER_KEY):
        keys <<= _SYMBOL_BITS
        keys += symbols[i : i + size]
    excess_bits = _SYMBOL_BITS * np.maximum(_SYMBOLS_PER_KEY - lengths, 0)
    return _suffix_ranks(keys >> excess_bits << excess_bits, lengths, _SYMBOLS_PER_KEY)


def _suffix_ranks(keys: np.ndarray, lengths: np.ndarray, depth: int) -> np.ndarray:
    """Build the inverse suffix array by prefix doubling.

    ``keys`` encodes the first ``depth`` symbols of each suffix. Ranks start at 1, and equal
    suffixes share a rank. A trailing entry with rank 0 represents the empty suffix.
    """
    ranks = np.append(np.ones(len(keys), np.int64), 0)
    tied = np.arange(len(keys))
    while len(tied):
        order = np.argsort(keys)
        tied = tied[order]
        is_run_start = run_start_mask(keys[order])
        prev_ranks = ranks[tied]
        ranks[tied] = (
            prev_ranks
            + _run_start_indices(is_run_start)
            - _run_start_indices(run_start_mask(prev_ranks))
        )

        tied = tied[~(is_run_start & np.roll(is_run_start, -1))]
        tied = tied[lengths[tied] >= depth]
        keys = (ranks[tied] << 32) + np.where(
            lengths[tied] > depth, ranks[tied + depth], 0
        )
        depth *= 2
    return ranks


def _run_start_indices(is_run_start: np.ndarray) -> np.ndarray:
    return np.maximum.accumulate(np.arange(len(is_run_start)) * is_run_start)
