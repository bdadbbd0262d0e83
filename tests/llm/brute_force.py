"""Brute-force reference implementations of operators, shared by several test modules."""

import re
from collections import Counter
from itertools import combinations

import xxhash

from tests.llm.corpora import nulls_last_key, split_words


def signed(value: int) -> int:
    return value - 2**64 * (value >= 2**63)


def simhash(text: str | None) -> int:
    words = split_words(text, lower=True)
    shingle_starts = range(max(len(words) - 2, bool(words)))
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42)
        for i in shingle_starts
    ]
    bit_counts = (sum(value >> bit & 1 for value in hashes) for bit in range(64))
    return signed(
        sum(1 << bit for bit, n in enumerate(bit_counts) if 2 * n > len(hashes))
    )


def close_pairs(hashes, max_distance: int = 3) -> list[tuple]:
    return [
        (a, b)
        for a, b in combinations(hashes, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def min_reachable_nodes(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return {node: min(component) for node, component in components.items()}


def simhash_components(rows) -> list[tuple]:
    """Return (id, SimHash, component's minimum id, component's minimum SimHash) for each row."""
    doc_hashes = [(doc_id, simhash(text)) for doc_id, text in rows]
    distinct_hashes = {value for _, value in doc_hashes}
    roots = min_reachable_nodes(distinct_hashes, close_pairs(distinct_hashes))
    min_id_by_root = {}
    for doc_id, value in sorted(doc_hashes, key=lambda row: nulls_last_key(row[0])):
        min_id_by_root.setdefault(roots[value], doc_id)
    return [
        (doc_id, value, min_id_by_root[roots[value]], roots[value])
        for doc_id, value in doc_hashes
    ]


def without_copied_bytes(rows, window_size: int) -> Counter:
    """Remove byte windows that also occur in a document with a lower id, with nulls ordered last.

    Return a multiset of (id, size in bytes, removed byte count, removed spans, remaining bytes).
    """
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_id_by_window = {}
    for doc_id, data in sorted(encoded_docs, key=lambda row: nulls_last_key(row[0])):
        for start in range(len(data) - window_size + 1):
            first_id_by_window.setdefault(data[start : start + window_size], doc_id)
    results = Counter()
    for doc_id, data in encoded_docs:
        removed_mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if first_id_by_window[data[start : start + window_size]] != doc_id:
                removed_mask[start : start + window_size] = b"\1" * window_size
        remaining_bytes = bytes(
            byte
            for byte, is_removed in zip(data, removed_mask, strict=True)
            if not is_removed
        )
        spans = tuple(match.span() for match in re.finditer(b"\1+", removed_mask))
        results[doc_id, len(data), sum(removed_mask), spans, remaining_bytes] += 1
    return results
