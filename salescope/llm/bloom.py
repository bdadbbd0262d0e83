"""Bloom filters that split a DataFrame without shuffling it, so only candidates need a shuffle."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.llm.arrays import binary_array, to_bytes_and_offsets, run_start_mask
from salescope.llm.workers import ship_package, to_arrow_table
from salescope.schemas import BIGINT, BINARY, BOOLEAN, schema_of
from salescope.session import target_partition_count
from salescope.sources.storage import materialize

MAX_FILTER_BYTES = 64 * 2**20

# Each hash sets one bit in each 16-bit lane of a single 64-bit filter word.
_BITS_PER_HASH = 4
_HASHES_PER_WORD = 4
_WORDS_PER_SHARD = 2**18
_MAX_WORDS = 2**48

# A filter word: "once" holds the bits set by at least one hash, "twice" those set by at least two.
_WORD_DTYPE = np.dtype([("index", "<i8"), ("once", "<i8"), ("twice", "<i8")])
_PARTIAL_FILTER_SCHEMA = schema_of(shard=BIGINT, words=BINARY)
_SET_BITS_SCHEMA = schema_of(index=BIGINT, bits=BIGINT)


def split_duplicate_candidates(
    df: DataFrame, key: str, max_filter_bytes: int = MAX_FILTER_BYTES
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose ``key`` is definitely unique and duplicate candidates.

    The first pass builds a partial Bloom filter per batch that also tracks bits set at least twice.
    The filters are merged by shard, so they can be of any size. The bits set twice are then folded
    into a filter of at most ``max_filter_bytes``, which is broadcast for the second pass. The
    default is sized for 30 million duplicate keys; beyond that, the false positive rate increases.
    """
    ship_package(df.sparkSession)
    n_words = _next_power_of_two(df.count() // _HASHES_PER_WORD)
    duplicate_bits_df = _bits_set_twice(df.select(F.xxhash64(key)), n_words)
    return _split(df, key, duplicate_bits_df, min(8 * n_words, max_filter_bytes))


def split_match_candidates(
    df: DataFrame,
    key: str,
    lookup_df: DataFrame,
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose ``key`` is definitely not in ``lookup_df`` and match candidates.

    ``lookup_df`` can be of any size. Only a filter of at most ``max_filter_bytes`` is broadcast.
    """

    def compute_set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            index, bits = _word_and_bits(batch[0].to_numpy(), _MAX_WORDS)
            yield from to_arrow_table(
                {"index": index, "bits": bits}, _SET_BITS_SCHEMA
            ).to_batches()

    ship_package(df.sparkSession)
    set_bits_df = lookup_df.select(F.xxhash64(key)).mapInArrow(
        compute_set_bits, _SET_BITS_SCHEMA
    )
    return _split(df, key, set_bits_df, max_filter_bytes)


def _split(
    df: DataFrame, key: str, set_bits_df: DataFrame, max_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Fold the bits into one broadcast filter and return (non-matching rows, candidate rows)."""
    set_bits_df = materialize(set_bits_df)
    max_words = _next_power_of_two(max(max_bytes // 8, 1)) // 2
    n_words = min(_next_power_of_two(set_bits_df.count()), max_words)
    folded_bits = (
        set_bits_df.groupBy(F.col("index") % n_words).agg(F.bit_or("bits")).toArrow()
    )
    words = np.zeros(n_words, np.int64)
    words[folded_bits[0].to_numpy()] = folded_bits[1].to_numpy()
    broadcast_filter = df.sparkSession.sparkContext.broadcast(words)

    def might_contain(hashes: pa.Array) -> pa.Array:
        index, bits = _word_and_bits(hashes.to_numpy(), n_words)
        return pa.array(broadcast_filter.value[index] & bits == bits)

    is_candidate = F.arrow_udf(might_contain, BOOLEAN)(F.xxhash64(key))
    return df.filter(~is_candidate), df.filter(is_candidate)


def _next_power_of_two(number: int) -> int:
    return 2 ** number.bit_length()


def _word_and_bits(hashes: np.ndarray, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    lane_masks = [
        1 << (16 * lane + (hashes >> 4 * lane) % 16) for lane in range(_BITS_PER_HASH)
    ]
    return (hashes >> 4 * _BITS_PER_HASH) % n_words, np.bitwise_or.reduce(lane_masks)


def _bits_set_twice(hashes_df: DataFrame, n_words: int) -> DataFrame:
    """Return the merged filter words with enough bits set twice to signal a possible duplicate."""
    words_per_shard = min(
        _WORDS_PER_SHARD,
        max(n_words // target_partition_count(hashes_df.sparkSession), 1),
    )

    def build_partial_filters(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Emit only non-zero words so that the shuffle cost scales with the row count.
        for batch in batches:
            words = np.zeros(len(batch), _WORD_DTYPE)
            words["index"], words["once"] = _word_and_bits(batch[0].to_numpy(), n_words)
            words = _merge_words(words)
            shards = words["index"] // words_per_shard
            shard_starts = np.flatnonzero(run_start_mask(shards))
            offsets = _WORD_DTYPE.itemsize * np.append(shard_starts, len(words))
            partials = {
                "shard": shards[shard_starts],
                "words": binary_array(words.view(np.uint8), offsets),
            }
            yield from to_arrow_table(partials, _PARTIAL_FILTER_SCHEMA).to_batches()

    def merge_partial_filters(partials: pa.Table) -> pa.Table:
        words = _merge_words(
            to_bytes_and_offsets(partials["words"].combine_chunks())[0].view(
                _WORD_DTYPE
            )
        )
        words = words[
            np.bitwise_count(words["twice"].view(np.uint64)) >= _BITS_PER_HASH
        ]
        return to_arrow_table(
            {"index": words["index"], "bits": words["twice"]}, _SET_BITS_SCHEMA
        )

    return (
        hashes_df.mapInArrow(build_partial_filters, _PARTIAL_FILTER_SCHEMA)
        .groupBy("shard")
        .applyInArrow(merge_partial_filters, _SET_BITS_SCHEMA)
    )


def _merge_words(words: np.ndarray) -> np.ndarray:
    """Merge filter words with the same index pairwise and return them sorted by index."""
    words = words[np.argsort(words["index"])]
    while not (is_start := run_start_mask(words["index"])).all():
        positions = np.arange(len(words))
        right_idx = np.flatnonzero(
            (positions - np.maximum.accumulate(positions * is_start)) % 2
        )
        left = words[right_idx - 1]
        right = words[right_idx]
        words["twice"][right_idx - 1] |= right["twice"] | (left["once"] & right["once"])
        words["once"][right_idx - 1] |= right["once"]
        words = np.delete(words, right_idx)
    return words
