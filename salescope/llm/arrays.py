"""NumPy helpers for ragged arrays, stored as a flat array plus ascending segment offsets."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_HASH_BASE = 0x9E3779B97F4A7C15


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment, returning 0 for empty segments."""
    sums = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    non_empty = offsets[:-1] < offsets[1:]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def min_per_group(values: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Return the minimum value of each group, indexed by zero-based group ID."""
    minimums = np.full(group_ids.max(initial=-1) + 1, np.iinfo(np.int64).max)
    np.minimum.at(minimums, group_ids, values)
    return minimums


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_start = np.ones(len(starts), bool)
    is_start[1:] = starts[1:] > ends[:-1]
    return starts[is_start], ends[np.roll(is_start, -1)]


def to_bytes_and_offsets(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of an Arrow string array's bytes, along with the string offsets."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of ``to_bytes_and_offsets``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per segment."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def iter_substrings(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> Iterator[bytes]:
    """Yield the bytes of each span lazily, since there may be many overlapping spans."""
    raw = data.tobytes()
    return (raw[start:end] for start, end in zip(starts.data, ends.data, strict=True))


def distinct_substrings(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode the spans, returning the distinct substrings and each span's index."""
    dictionary: dict[bytes, int] = {}
    index_iter = (
        dictionary.setdefault(substring, len(dictionary))
        for substring in iter_substrings(data, starts, ends)
    )
    indices = np.fromiter(index_iter, np.int64)
    return pa.array(list(dictionary), pa.binary()), indices


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit polynomial hash of each window of ``width`` values in log(width) steps."""
    if len(values) < width:
        return np.zeros(0, np.uint64)
    values_u64 = values.astype(np.uint64)
    hashes, current_width = values_u64, 1
    for bit in f"{width:b}"[1:]:
        hashes = (
            hashes[:-current_width] * np.uint64(pow(_HASH_BASE, current_width, 2**64))
            + hashes[current_width:]
        )
        current_width *= 2
        if bit == "1":
            hashes = hashes[:-1] * np.uint64(_HASH_BASE) + values_u64[current_width:]
            current_width += 1
    return mix_hashes(hashes)


def mix_hashes(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixer so that every output bit depends on all input bits."""
    for _ in range(2):
        values = (values + np.uint64(1)) * np.uint64(_HASH_BASE)
        values ^= values >> np.uint64(32)
    return values
