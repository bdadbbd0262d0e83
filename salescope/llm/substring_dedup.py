"""Substring deduplication: remove repeated word sequences, using a count-min sketch prefilter."""

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.llm.arrays import merge_spans, rolling_hashes, iter_substrings
from salescope.llm.blocks import BLOCK_BYTES, DocumentBlocks
from salescope.llm.count_min import CountMin
from salescope.llm.documents import validate_documents, unpack_row
from salescope.llm.texts import SPANS_TYPE, WordSpans
from salescope.llm.workers import Columns
from salescope.schemas import BIGINT, BINARY, BOOLEAN, schema_of

# Typical word length including the trailing space. Only used to size the sketch.
_BYTES_PER_WORD = 6

# ``place`` packs a window's block id (upper 32 bits) and first word index (lower 32 bits).
_SUSPECTS = schema_of(digest_high=BIGINT, digest_low=BIGINT, place=BIGINT)


def remove_repeated_windows(
    docs: DataFrame, window: int = 35, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove from ``text`` every sequence of ``window`` words that occurs more than once.

    Words are split on ASCII whitespace and compared exactly. All occurrences are removed, including
    the first and those within one document, so no tie-breaking is needed and duplicate rows are
    all emptied. Windows are matched against the original input. The result preserves every row and
    column of ``docs`` and adds ``n_words`` (before removal), ``n_removed`` and ``removed_spans``
    (byte ranges). A word is removed with its trailing whitespace; everything else is unchanged, and
    null text stays null. Ids are ignored. Existing columns with the output names are overwritten,
    and empty input returns no rows.

    1. Each block of about ``block_bytes`` counts its windows in a count-min sketch, and the
       sketches are merged. They never underestimate, so no repeated window is missed.
    2. Only candidate windows (those estimated to repeat) are grouped, by a 128-bit digest of their
       words. Duplicates are aggregated map-side and only false positives are sent back, so a
       window shared by most documents causes no skew.
    3. Each block removes its candidate windows, excluding the false positives.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    blocks = DocumentBlocks(validate_documents(docs), block_bytes)
    sketch = CountMin.sized_for(
        blocks, blocks.n_bytes // _BYTES_PER_WORD, thresholds=[2]
    )
    answers = sketch.answers(
        blocks, lambda rows: _window_keys(WordSpans(rows["text"]), window)
    )

    false_positives_df = (
        blocks.apply(
            partial(_hash_candidate_windows, sketch, window), _SUSPECTS, answers=answers
        )
        .groupBy("digest_high", "digest_low")
        .agg(F.count("*").alias("n"), F.min("place").alias("place"))
        .filter(F.col("n") == 1)
        .select(
            F.shiftright("place", 32).alias("block"),
            (F.col("place") % 2**32).alias("word"),
        )
    )
    schema = schema_of(
        row=blocks.row_type,
        has_text=BOOLEAN,
        kept=BINARY,
        n_words=BIGINT,
        n_removed=BIGINT,
        removed_spans=SPANS_TYPE,
    )
    deduped_df = blocks.apply(
        partial(_remove_windows_in_block, sketch, window),
        schema,
        answers=answers,
        false_alarms=false_positives_df,
    )
    text = F.when(F.col("has_text"), F.col("kept").cast("string"))
    return unpack_row(
        deduped_df, {"text": text} | {name: name for name in schema.names[3:]}
    )


def _window_keys(words: WordSpans, window: int) -> np.ndarray:
    vocabulary, word_ids = words.distinct()
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary.to_numpy(False)), np.uint64
    )
    return rolling_hashes(word_hashes[word_ids], window)[words.window_starts(window)]


def _find_candidate_windows(
    sketch: CountMin, window: int, words: WordSpans, answers: pa.Table
) -> np.ndarray:
    """Return the first word index of each window that the sketch estimates to be repeated."""
    (is_repeated,) = sketch.reached(_window_keys(words, window), answers)
    return words.window_starts(window)[is_repeated]


def _hash_candidate_windows(
    sketch: CountMin, window: int, block: int, rows: pa.RecordBatch, answers: pa.Table
) -> Columns:
    words = WordSpans(rows["text"])
    start_words = _find_candidate_windows(sketch, window, words, answers)
    digests = map(
        xxhash.xxh3_128_digest, iter_substrings(*words.joined(start_words, window))
    )
    halves = np.fromiter(digests, "S16").view(np.int64)
    return {
        "digest_high": halves[::2],
        "digest_low": halves[1::2],
        "place": (block << 32) + start_words,
    }


def _remove_windows_in_block(
    sketch: CountMin,
    window: int,
    block: int,
    rows: pa.RecordBatch,
    answers: pa.Table,
    false_alarms: pa.Table,
) -> Columns:
    words = WordSpans(rows["text"])
    texts = words.texts
    start_words = _find_candidate_windows(sketch, window, words, answers)
    start_words = start_words[~np.isin(start_words, false_alarms["word"].to_numpy())]

    starts = words.starts[start_words]
    next_word_starts = np.append(words.starts, len(texts.data))[start_words + window]
    starts, ends = merge_spans(
        starts, np.minimum(next_word_starts, texts.ends[texts.text_at(starts)])
    )
    words_in_span = np.searchsorted(words.starts, ends) - np.searchsorted(
        words.starts, starts
    )
    return {
        "row": rows["row"],
        "has_text": rows["text"].is_valid(),
        "kept": texts.without(starts, ends),
        "n_words": words.counts,
        "n_removed": texts.per_text(words_in_span, starts),
        "removed_spans": texts.listed(starts, ends),
    }
