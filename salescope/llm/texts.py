"""Text batches stored as a single UTF-8 byte array, with word tokenization and span removal."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.types import ArrayType

from salescope.llm.arrays import (
    binary_array,
    to_bytes_and_offsets,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
)
from salescope.schemas import BIGINT, schema_of

# Half-open ranges of a text's UTF-8 bytes.
SPANS_TYPE = ArrayType(schema_of(start=BIGINT, end=BIGINT))


class TextBatch:
    """Texts concatenated in ``data``, each followed by a space so no word or span crosses texts.

    Text ``i`` is ``data[starts[i]:ends[i]]``. Null texts are treated as empty.
    """

    def __init__(self, texts: pa.Array):
        delimited = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", b" "
        )
        self.data, self.offsets = to_bytes_and_offsets(delimited)
        self.starts, self.ends = self.offsets[:-1], self.offsets[1:] - 1

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each byte position in ``data``."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def per_text(self, values: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Sum ``values`` per text, given their byte ``positions`` in ascending order."""
        return segment_sums(values, np.searchsorted(positions, self.offsets))

    def listed(self, starts: np.ndarray, ends: np.ndarray) -> pa.ListArray:
        """Convert sorted spans of ``data`` to one text-relative ``SPANS_TYPE`` list per text."""
        text_starts = self.starts[self.text_at(starts)]
        spans = pa.StructArray.from_arrays(
            [starts - text_starts, ends - text_starts], ["start", "end"]
        )
        return list_array(spans, np.searchsorted(starts, self.offsets))

    def without(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return each text's bytes with the given sorted, non-overlapping spans removed."""
        boundaries = np.concatenate(
            [[0], np.column_stack([starts, ends]).ravel(), [len(self.data)]]
        )
        keep_mask = np.repeat(
            np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries)
        )
        keep_mask[self.ends] = False
        lengths = self.ends - self.starts - self.per_text(ends - starts, starts)
        return binary_array(self.data[keep_mask], lengths_to_offsets(lengths))


class WordSpans:
    """Byte spans of words split on ASCII whitespace, indexed across all texts in a batch.

    Word ``i`` is ``texts.data[starts[i]:ends[i]]``, and ``offsets`` delimits the words of each
    text.
    """

    def __init__(self, texts: pa.Array):
        self.texts = TextBatch(texts)
        data = self.texts.data
        self._in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
        boundaries = np.flatnonzero(np.diff(self._in_word, prepend=False))
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self.offsets = np.searchsorted(self.starts, self.texts.offsets)
        self.counts = np.diff(self.offsets)

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the distinct words (as bytes) and the indices."""
        words = binary_array(
            self.texts.data[self._in_word], lengths_to_offsets(self.ends - self.starts)
        )
        encoded = words.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def window_starts(self, length: int) -> np.ndarray:
        """Return the first word index of every window of ``length`` words within a single text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - length + 1, 0))

    def joined(
        self, start_words: np.ndarray, length: np.ndarray | int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a byte buffer and start/end offsets of word sequences joined by single spaces."""
        data, offsets = self._single_spaced
        return data, offsets[start_words], offsets[start_words + length] - 1

    @cached_property
    def _single_spaced(self) -> tuple[np.ndarray, np.ndarray]:
        keep_mask = self._in_word.copy()
        keep_mask[self.ends] = True
        data = self.texts.data[keep_mask]
        offsets = lengths_to_offsets(self.ends - self.starts + 1)
        data[offsets[1:] - 1] = ord(" ")
        return data, offsets
