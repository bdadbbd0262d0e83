"""Memory-efficient memoisation of a function over many short strings."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_MAX_KEY_BYTES = 32


class BatchMemoizer:
    """Applies a bytes-to-bytes function to whole arrays, once per distinct value.

    Results for short values are held in an LRU cache of ``capacity`` entries. The cache is an Arrow
    table, which uses about an eighth of the memory of the equivalent Python objects.
    """

    def __init__(self, compute: Callable[[bytes], bytes], capacity: int):
        self._compute, self._capacity = compute, capacity
        self._recent = pa.table(
            dict.fromkeys(["key", "result"], pa.array([], pa.binary()))
        )

    def __call__(self, values: pa.Array) -> pa.Array:
        encoded = values.cast(pa.binary()).dictionary_encode()
        keys = encoded.dictionary
        key_indices = pc.index_in(self._recent["key"], keys)
        hit_indices = key_indices.drop_null().to_numpy()
        is_miss = np.ones(len(keys), bool)
        is_miss[hit_indices] = False

        computed = pa.array(
            map(self._compute, keys.filter(is_miss).to_numpy(False)), pa.binary()
        )
        cached = self._recent["result"].filter(key_indices.is_valid())
        order = np.argsort(np.append(hit_indices, np.flatnonzero(is_miss)))
        results = pa.concat_arrays([*cached.chunks, computed]).take(order)

        is_cacheable = pc.less_equal(pc.binary_length(keys), _MAX_KEY_BYTES)
        batch_entries = pa.table({"key": keys, "result": results}).filter(is_cacheable)
        lru_entries = pa.concat_tables(
            [batch_entries, self._recent.filter(key_indices.is_null())]
        )
        self._recent = lru_entries[: self._capacity].combine_chunks()
        return results.take(encoded.indices)
