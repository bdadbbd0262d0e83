"""Suffix array deduplication: remove byte spans that a document shares with an earlier one."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from salescope.llm.arrays import (
    distinct_substrings,
    to_bytes_and_offsets,
    min_per_group,
    merge_spans,
    concat_ranges,
    rolling_hashes,
    run_start_mask,
    mix_hashes,
)
from salescope.llm.blocks import BLOCK_BYTES, DocumentBlocks
from salescope.llm.count_min import CountMin
from salescope.llm.documents import validate_documents, unpack_row
from salescope.llm.prefix_free import sort_suffixes
from salescope.llm.texts import SPANS_TYPE, TextBatch
from salescope.llm.workers import Columns, to_arrow_table
from salescope.schemas import BIGINT, BINARY, schema_of

# Number of windows processed per chunk, to bound memory use on very long texts.
_STRIDE = 2**16
# Passages overlap, so their total size is about four times that of the source text.
_PASSAGE_OVERHEAD = 4

# ``place`` packs a passage's block id (upper 32 bits) and its index (lower 32 bits).
_PASSAGES_SCHEMA = schema_of(
    bucket=BIGINT, place=BIGINT, first_id=BIGINT, passage=BINARY
)
_MATCHES_SCHEMA = schema_of(block=BIGINT, passage_no=BIGINT, start=BIGINT, end=BIGINT)


def remove_duplicate_spans(
    docs: DataFrame,
    length: int = 50,
    block_bytes: int = BLOCK_BYTES,
    hot_count: int = 2**14,
) -> DataFrame:
    """Remove every window of ``length`` bytes that also occurs in a document with a lower id.

    Texts are compared as UTF-8, with null treated as empty, and windows are matched against the
    original input. The earliest occurrence is kept, as are repeats within a document or among rows
    with the same id; null ids sort last. The result preserves every row of ``docs`` and replaces
    ``text`` with the ``kept`` bytes (removal can split a multi-byte character), ``n_bytes`` (before
    removal), ``n_removed`` and ``removed_spans``. Existing columns with these names are
    overwritten, and empty input returns no rows.

    The corpus is sorted in buckets of at most about ``block_bytes`` that co-locate equal windows.

    1. A window's anchor (minimizer) is its substring with the lowest rolling hash. Consecutive
       windows with the same anchor form a passage, which is shuffled to that anchor's bucket. A
       count-min sketch filters out passages whose anchor occurs only once, as they cannot match.
    2. Each block deduplicates its passages before the shuffle. If an anchor reaches ``hot_count``
       occurrences, its windows are bucketed by their own hashes to avoid skew from common phrases.
    3. Each bucket sorts its suffixes using prefix-free parsing, making equal windows adjacent.
       All but those with the lowest id are sent back to their blocks for removal.
    """
    if length < 1:
        raise ValueError("length must be at least 1")
    blocks = DocumentBlocks(validate_documents(docs), block_bytes)
    n_passages = 2 * blocks.n_bytes // (length - _anchor_bytes(length) + 2)
    sketch = CountMin.sized_for(blocks, n_passages, thresholds=[2, hot_count])
    answers = sketch.answers(
        blocks, lambda rows: _anchored_runs(TextBatch(rows["text"]), length)[2]
    )

    n_buckets = blocks.count_for(_PASSAGE_OVERHEAD * blocks.n_bytes, block_bytes)
    passages_df = blocks.apply(
        partial(_bucket_passages, sketch, length, n_buckets),
        _PASSAGES_SCHEMA,
        answers=answers,
    )
    matches_df = passages_df.groupBy("bucket").applyInArrow(
        lambda bucket: _find_duplicate_spans(bucket, length), _MATCHES_SCHEMA
    )

    schema = schema_of(
        row=blocks.row_type,
        kept=BINARY,
        n_bytes=BIGINT,
        n_removed=BIGINT,
        removed_spans=SPANS_TYPE,
    )
    deduped_df = blocks.apply(
        partial(_remove_spans_in_block, sketch, length),
        schema,
        answers=answers,
        matches=matches_df,
    )
    return unpack_row(deduped_df, {name: name for name in schema.names[1:]}).drop(
        "text"
    )


def _anchor_bytes(length: int) -> int:
    """Return an anchor size long enough to be rare in prose, yet shared by many windows."""
    return max(2 * length // 5, 1)


def _anchored_runs(texts: TextBatch, length: int) -> tuple[np.ndarray, ...]:
    """Return the start, window count and anchor key of each run of windows sharing an anchor."""
    anchor_bytes = _anchor_bytes(length)
    n_windows = np.maximum(texts.ends - texts.starts - length + 1, 0)
    segment_lengths = np.column_stack(
        [n_windows, np.diff(texts.offsets) - n_windows]
    ).ravel()
    is_window_start = np.repeat(np.tile([True, False], len(n_windows)), segment_lengths)

    runs = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))]
    for chunk_start in range(0, len(texts.data) - length + 1, _STRIDE):
        hashes = rolling_hashes(
            texts.data[chunk_start : chunk_start + _STRIDE + length - 1], anchor_bytes
        )
        anchors = _sliding_minimum(hashes, length - anchor_bytes + 1)
        in_bounds = is_window_start[chunk_start : chunk_start + len(anchors)]
        run_starts = np.flatnonzero(run_start_mask(anchors) | run_start_mask(in_bounds))
        sizes = np.diff(run_starts, append=len(anchors))
        is_valid = in_bounds[run_starts]
        runs.append(
            (
                chunk_start + run_starts[is_valid],
                sizes[is_valid],
                mix_hashes(anchors[run_starts[is_valid]]),
            )
        )
    starts, sizes, keys = map(np.concatenate, zip(*runs, strict=True))

    # Periodic text has one anchor throughout. Split long runs so each part adds to its count.
    n_parts = -(-sizes // length)
    run_idx = np.repeat(np.arange(len(sizes)), n_parts)
    part_offsets = length * concat_ranges(np.zeros_like(sizes), n_parts)
    return (
        starts[run_idx] + part_offsets,
        np.minimum(sizes[run_idx] - part_offsets, length),
        keys[run_idx],
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


@dataclass(frozen=True)
class _Passages:
    """A block's candidate passages: per-occurrence arrays and the distinct ``contents``."""

    starts: np.ndarray
    ends: np.ndarray
    doc_ids: np.ndarray
    anchors: np.ndarray
    is_hot: np.ndarray
    passage_nos: np.ndarray
    contents: pa.Array

    @classmethod
    def of(
        cls,
        sketch: CountMin,
        length: int,
        texts: TextBatch,
        doc_ids: pa.Array,
        answers: pa.Table,
    ) -> "_Passages":
        starts, n_windows, anchors = _anchored_runs(texts, length)
        is_repeated, is_hot = sketch.reached(anchors, answers)
        n_parts = np.where(is_hot, n_windows, is_repeated)
        run_idx = np.repeat(np.arange(len(starts)), n_parts)
        starts = concat_ranges(starts, n_parts)
        ends = starts + np.where(is_hot, 1, n_windows)[run_idx] + length - 1
        contents, passage_nos = distinct_substrings(texts.data, starts, ends)
        ids = doc_ids.fill_null(np.iinfo(np.int64).max).to_numpy()[
            texts.text_at(starts)
        ]
        return cls(
            starts, ends, ids, anchors[run_idx], is_hot[run_idx], passage_nos, contents
        )

    def first_ids(self) -> np.ndarray:
        """Return the lowest document id in this block for each entry of ``contents``."""
        return min_per_group(self.doc_ids, self.passage_nos)


def _bucket_passages(
    sketch: CountMin,
    length: int,
    n_buckets: int,
    block: int,
    rows: pa.RecordBatch,
    answers: pa.Table,
) -> Columns:
    passages = _Passages.of(
        sketch, length, TextBatch(rows["text"]), rows["doc_id"], answers
    )
    _, first_idx = np.unique(passages.passage_nos, return_index=True)
    keys = passages.anchors[first_idx]
    is_hot = passages.is_hot[first_idx]
    hot_windows = passages.contents.filter(is_hot).to_numpy(False)
    keys[is_hot] = np.fromiter(map(xxhash.xxh3_64_intdigest, hot_windows), np.uint64)
    return {
        "bucket": (keys % np.uint64(n_buckets)).astype(np.int64),
        "place": (block << 32) + np.arange(len(keys)),
        "first_id": passages.first_ids(),
        "passage": passages.contents,
    }


def _find_duplicate_spans(bucket: pa.Table, length: int) -> pa.Table:
    """Return the spans of each passage in a bucket that also occur under a lower ``first_id``."""
    encoded = bucket["passage"].combine_chunks().dictionary_encode()
    content_idx = encoded.indices.to_numpy()
    doc_ids = bucket["first_id"].to_numpy()
    data, offsets = to_bytes_and_offsets(encoded.dictionary)
    n_windows = np.diff(offsets) - length + 1

    positions = concat_ranges(offsets[:-1], n_windows)
    window_doc_ids = np.repeat(min_per_group(doc_ids, content_idx), n_windows)
    order = sort_suffixes(data, positions)
    group_ids = np.cumsum(_differs_from_previous(data, positions[order], length)) - 1
    min_doc_ids = np.zeros(len(data), np.int64)
    min_doc_ids[positions[order]] = min_per_group(window_doc_ids[order], group_ids)[
        group_ids
    ]

    row_idx = np.repeat(np.arange(len(content_idx)), n_windows[content_idx])
    window_starts = concat_ranges(offsets[content_idx], n_windows[content_idx])
    is_duplicate = min_doc_ids[window_starts] < doc_ids[row_idx]
    row_idx = row_idx[is_duplicate]
    window_starts = window_starts[is_duplicate]
    packed_starts = (row_idx << 32) + window_starts - offsets[content_idx[row_idx]]
    starts, ends = merge_spans(packed_starts, packed_starts + length)
    block, passage_no = np.divmod(bucket["place"].to_numpy()[starts >> 32], 2**32)
    spans = {
        "block": block,
        "passage_no": passage_no,
        "start": starts % 2**32,
        "end": ends % 2**32,
    }
    return to_arrow_table(spans, _MATCHES_SCHEMA)


def _differs_from_previous(
    data: np.ndarray, suffixes: np.ndarray, length: int
) -> np.ndarray:
    """Flag each suffix whose common prefix with the previous one is under ``length`` bytes."""
    windows = sliding_window_view(data, length)
    differs = np.ones(len(suffixes), bool)
    for chunk_start in range(1, len(suffixes), _STRIDE):
        chunk = windows[suffixes[chunk_start - 1 : chunk_start + _STRIDE]]
        differs[chunk_start : chunk_start + _STRIDE] = (chunk[1:] != chunk[:-1]).any(
            axis=1
        )
    return differs


def _remove_spans_in_block(
    sketch: CountMin,
    length: int,
    block: int,
    rows: pa.RecordBatch,
    answers: pa.Table,
    matches: pa.Table,
) -> Columns:
    texts = TextBatch(rows["text"])
    passages = _Passages.of(sketch, length, texts, rows["doc_id"], answers)

    # Matches apply to a passage's lowest id in this block. For higher ids, remove it entirely.
    is_duplicate = passages.doc_ids > passages.first_ids()[passages.passage_nos]
    matches = matches.sort_by("passage_no")
    match_offsets = np.searchsorted(
        matches["passage_no"], np.arange(len(passages.contents) + 1)
    )
    n_matches = np.diff(match_offsets)[passages.passage_nos]
    match_idx = concat_ranges(match_offsets[passages.passage_nos], n_matches)
    passage_starts = np.repeat(passages.starts, n_matches)
    starts, ends = merge_spans(
        np.append(
            passage_starts + matches["start"].to_numpy()[match_idx],
            passages.starts[is_duplicate],
        ),
        np.append(
            passage_starts + matches["end"].to_numpy()[match_idx],
            passages.ends[is_duplicate],
        ),
    )
    return {
        "row": rows["row"],
        "kept": texts.without(starts, ends),
        "n_bytes": texts.ends - texts.starts,
        "n_removed": texts.per_text(ends - starts, starts),
        "removed_spans": texts.listed(starts, ends),
    }
