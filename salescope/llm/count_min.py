"""A corpus-wide count-min sketch that is merged per shard and never broadcast.

To distinguish unique keys from duplicates, the sketch must grow with the corpus, so no machine
holds all of it. Each block builds a sparse partial sketch of its keys, partitioned by shard. Each
shard sums its partial sketches and returns one bit per key and threshold to each block.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from salescope.llm.arrays import (
    binary_array,
    to_bytes_and_offsets,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
)
from salescope.llm.blocks import DocumentBlocks, repartition_round_robin
from salescope.llm.workers import Columns, to_arrow_table
from salescope.schemas import BIGINT, BINARY, schema_of

# A shard has 2**20 lines (buckets), each with 3 rows of 16 counters. A key maps to one line and
# increments one counter per row, so 32 bits address all its counters. At two keys per line, about
# 1 in 200 unique keys is falsely reported as a duplicate.
_DEPTH = 3
_COLUMN_BITS = 4
_KEYS_PER_LINE = 2
_KEYS_PER_SHARD = _KEYS_PER_LINE << (32 - _DEPTH * _COLUMN_BITS)

_PARTIAL_SKETCH_SCHEMA = schema_of(
    shard=BIGINT, block=BIGINT, addresses=BINARY, counts=BINARY
)
_LOOKUP_RESULTS_SCHEMA = schema_of(
    block=BIGINT, shard=BIGINT, n_bits=BIGINT, reached=BINARY
)


@dataclass(frozen=True)
class CountMin:
    """Count-min sketch that tests the frequency of 64-bit hashes against each of ``thresholds``.

    Counts are never underestimated, so there are no false negatives.
    """

    n_shards: int
    n_lines: int
    thresholds: tuple[int, ...]

    @classmethod
    def sized_for(
        cls, blocks: DocumentBlocks, n_keys: int, thresholds: Sequence[int]
    ) -> "CountMin":
        """Create a sketch sized for about ``n_keys`` keys. Extra keys only inflate estimates."""
        n_shards = blocks.count_for(n_keys, _KEYS_PER_SHARD)
        return cls(
            n_shards, max(n_keys // (n_shards * _KEYS_PER_LINE), 1), tuple(thresholds)
        )

    def answers(
        self,
        blocks: DocumentBlocks,
        extract_keys: Callable[[pa.RecordBatch], np.ndarray],
    ) -> DataFrame:
        """Build and merge the per-block sketches, returning the lookup results for ``reached``."""
        partials = blocks.apply(
            lambda block_id, batch: self._sketch(block_id, extract_keys(batch)),
            _PARTIAL_SKETCH_SCHEMA,
        )
        shards = repartition_round_robin(partials, "shard").groupBy("shard")
        results_df = shards.applyInArrow(
            lambda group: self._merge(group), _LOOKUP_RESULTS_SCHEMA
        )
        # Add a shuffle boundary so later passes reuse the results instead of recomputing them.
        return results_df.repartition("block")

    def reached(self, keys: np.ndarray, results: pa.Table) -> np.ndarray:
        """Return one mask per threshold, marking the block's keys whose estimate reaches it."""
        results = results.sort_by("shard")
        packed, offsets = to_bytes_and_offsets(results["reached"].combine_chunks())
        bits = np.unpackbits(packed)[
            concat_ranges(8 * offsets[:-1], results["n_bits"].to_numpy())
        ]
        flags_by_address = bits.view(bool).reshape(-1, len(self.thresholds))
        addresses, inverse = np.unique(self._addresses(keys), return_inverse=True)
        if len(flags_by_address) != len(addresses):
            raise RuntimeError("the documents changed between two passes over them")
        return flags_by_address[inverse].T

    def _addresses(self, keys: np.ndarray) -> np.ndarray:
        """Map each key to a shard (upper 32 bits) and an address within it (lower 32 bits)."""
        return keys % np.uint64(self.n_shards << 32)

    def _sketch(self, block_id: int, keys: np.ndarray) -> Columns:
        """Build one block's sparse sketch as addresses and counts, with one row per shard."""
        addresses, counts = np.unique(self._addresses(keys), return_counts=True)
        counts = np.minimum(counts, max(self.thresholds)).astype("<u4")
        shards = (addresses >> np.uint64(32)).astype(np.int64)
        shard_starts = np.flatnonzero(run_start_mask(shards))
        byte_offsets = 4 * np.append(shard_starts, len(addresses))
        return {
            "shard": shards[shard_starts],
            "block": np.full(len(shard_starts), block_id),
            "addresses": binary_array(addresses.astype("<u4"), byte_offsets),
            "counts": binary_array(counts, byte_offsets),
        }

    def _merge(self, partials: pa.Table) -> pa.Table:
        """Sum a shard's partial sketches and test each address's minimum against the thresholds."""
        addresses, byte_offsets = to_bytes_and_offsets(
            partials["addresses"].combine_chunks()
        )
        addresses = addresses.view("<u4")
        offsets = byte_offsets // 4
        # Floats avoid integer overflow and stay exact far beyond any threshold.
        counts = (
            to_bytes_and_offsets(partials["counts"].combine_chunks())[0]
            .view("<u4")
            .astype(np.float32)
        )
        lines = (addresses >> (_DEPTH * _COLUMN_BITS)) % self.n_lines
        estimates = np.full(len(addresses), np.inf, np.float32)
        for row in range(_DEPTH):
            cells = (lines << _COLUMN_BITS) + (
                addresses >> (row * _COLUMN_BITS)
            ) % 2**_COLUMN_BITS
            counters = np.zeros(self.n_lines << _COLUMN_BITS, np.float32)
            np.add.at(counters, cells, counts)
            np.minimum(estimates, counters[cells], out=estimates)
        meets_threshold = estimates[:, None] >= np.array(self.thresholds, np.float32)
        n_bits = np.diff(offsets) * len(self.thresholds)
        results = {
            "n_bits": n_bits,
            "reached": _pack_bit_segments(meets_threshold.ravel(), n_bits),
        }
        return to_arrow_table(
            results | {"block": partials["block"], "shard": partials["shard"]},
            _LOOKUP_RESULTS_SCHEMA,
        )


def _pack_bit_segments(bits: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Pack consecutive bit segments into binary values, padding each to a byte boundary."""
    offsets = lengths_to_offsets((lengths + 7) // 8)
    padded = np.zeros(8 * offsets[-1], bool)
    padded[concat_ranges(8 * offsets[:-1], lengths)] = bits
    return binary_array(np.packbits(padded), offsets)
