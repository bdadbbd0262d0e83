"""Linear-time byte-pair encoding of a word, using backtracking instead of merging.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is compatible,
meaning that re-encoding the pair yields the same two tokens. Working backwards from the end of the
word, the encoder tries the longest Aho-Corasick match, falls back to shorter matches while the pair
is incompatible, and backtracks when none remain. Each suffix of the word has only one valid
sequence, so no position is reached twice.
"""

import math
from collections.abc import Sequence

import ahocorasick

_NONE = -1
_MAX_PAIR_TABLE_SIZE = 2**18


class BacktrackingEncoder:
    """BPE encoder for an alphabet and merges that each create a new token from earlier ones.

    Tokens are identified by rank, in creation order: alphabet characters first, then merges.
    """

    def __init__(self, alphabet: str, merges: Sequence[tuple[int, int]]):
        self._n_symbols = len(alphabet)
        self._parts = [None] * len(alphabet) + list(merges)
        self._merged = {pair: token for token, pair in enumerate(merges, len(alphabet))}
        self._compatible: dict[int, bool] = {}

        # A token is unreachable if earlier merges segment its text differently.
        token_texts = list(alphabet)
        reachable = set(range(len(alphabet)))
        for token, (left, right) in enumerate(merges, len(alphabet)):
            token_texts.append(token_texts[left] + token_texts[right])
            if {left, right} <= reachable and self._stay_apart(left, right, token):
                reachable.add(token)
        vocab = {token_texts[token]: token for token in reachable}

        self._sizes = [len(text) for text in token_texts]
        self._shorter = [
            next(
                (vocab[text[i:]] for i in range(1, len(text)) if text[i:] in vocab),
                _NONE,
            )
            for text in token_texts
        ]
        self._automaton = ahocorasick.Automaton()
        for text, token in vocab.items():
            self._automaton.add_word(text, token)
        self._automaton.make_automaton()

    def encode(self, word: str) -> list[int]:
        """Return the same tokens as applying the merges in rank order, leftmost first."""
        # Keep only the longest match ending at each position, which the automaton yields first.
        longest_match = [_NONE] * (len(word) + 1)
        for end, token in self._automaton.iter(word):
            if longest_match[end] == _NONE:
                longest_match[end] = token
        lengths = self._sizes
        suffix_links = self._shorter
        pair_cache = self._compatible
        tokens, pos = [], len(word) - 1
        token = longest_match[pos]
        while pos >= 0:
            if token == _NONE:
                token = tokens.pop()
                pos += lengths[token]
                is_compatible = False
            elif (
                is_compatible := not tokens or pair_cache.get(token << 32 | tokens[-1])
            ) is None:
                is_compatible = self._table_pair(token, tokens[-1])
            if is_compatible:
                tokens.append(token)
                pos -= lengths[token]
                token = longest_match[pos]
            else:
                token = suffix_links[token]
        return tokens[::-1]

    def _table_pair(self, left: int, right: int) -> bool:
        """Check whether a pair is compatible and store the result in the lazily filled cache."""
        if len(self._compatible) >= _MAX_PAIR_TABLE_SIZE:
            self._compatible.clear()
        is_compatible = self._compatible[left << 32 | right] = self._stay_apart(
            left, right, math.inf
        )
        return is_compatible

    def _stay_apart(self, left: int, right: int, rank_limit: float) -> bool:
        """Return True if no merge ranked below ``rank_limit`` crosses the token boundary.

        Undoes both tokens' merges in reverse order to check every pair that met at the boundary.
        """
        while self._merged.get((left, right), math.inf) >= rank_limit:
            if max(left, right) < self._n_symbols:
                return True
            if left > right:
                rank_limit, left = left, self._parts[left][1]
            else:
                # On equal rank, the merge across the boundary wins because it is further left.
                rank_limit = right + 1
                right = self._parts[right][0]
        return False
