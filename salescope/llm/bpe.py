"""Encode and decode documents using byte-level BPE vocabularies with an end-of-word suffix."""

import json
import re
from array import array
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType
from tokenizers import Tokenizer

from salescope.llm.arrays import (
    binary_array,
    to_bytes_and_offsets,
    list_array,
    lengths_to_offsets,
    segment_sums,
)
from salescope.llm.bpe_encoder import BacktrackingEncoder
from salescope.llm.documents import validate_documents, valid_utf8_text
from salescope.llm.memo import BatchMemoizer
from salescope.llm.texts import WordSpans
from salescope.llm.workers import Columns, annotate
from salescope.schemas import INT, STRING, schema_of

# Token IDs and decoded tokens use far more memory than the input text, so use smaller slices.
SLICE_BYTES = 2 * 2**20

_TOKEN_IDS_TYPE = ArrayType(INT)
_WORD_CACHE_SIZE = 2**19

# Byte-level vocabularies map these bytes to the same code point, and the rest to U+0100 onwards.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = dict(enumerate(sorted({*range(256)} - {*_VISIBLE_BYTES}), start=0x100))

# Fast path: most words are Latin-1 letters followed by punctuation and can skip the pre-tokenizer.
_PLAIN_LETTERS = "".join(
    filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)]))
)
_PLAIN_MARKS = '!"#$%&()*+,-./:;=?@'


class BpeCodec:
    """BPE codec that loads a ``tokenizers`` JSON file and matches that library's output.

    The file's normalizer and pre-tokenizer must lowercase the text, drop whitespace and split
    letters from punctuation; other configurations are rejected. The file is read once on the
    driver, and lookup tables are built lazily in each process that uses them.
    """

    def __init__(self, path: str):
        self._content = Path(path).read_bytes()
        config = json.loads(self._content)
        empty_vocab = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        tokenizer = Tokenizer.from_str(json.dumps(config | empty_vocab))
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        if not self._supports(config):
            raise ValueError(f"{path} is no lower-case, byte-level BPE with word ends")

        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = map(re.escape, sorted(self._special, key=len, reverse=True))
        self._special_pattern = re.compile(f"({'|'.join(longest_first) or '(?!)'})")

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token IDs of each text, encoding each distinct word in the batch once."""
        words = WordSpans(texts)
        unique_words, inverse = words.distinct()
        ids, offsets = to_bytes_and_offsets(
            self._word_ids(unique_words.cast(pa.string())).take(inverse)
        )
        return list_array(ids.view(np.int32), offsets[words.offsets] // 4)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Look up each list's tokens in the offset table and join them with spaces."""
        token_bytes, token_offsets = self._offset_table
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        is_known = np.isin(flat_ids, np.flatnonzero(np.diff(token_offsets)))
        n_known = segment_sums(
            is_known, lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        )
        tokens = binary_array(token_bytes, token_offsets).take(flat_ids[is_known])
        return pc.binary_join(
            list_array(tokens, lengths_to_offsets(n_known)), b" "
        ).cast(pa.string())

    def _supports(self, config: dict) -> bool:
        model = config["model"]
        flags = ("single_word", "lstrip", "rstrip", "normalized")
        return bool(
            model.get("end_of_word_suffix")
            and not any(
                map(
                    model.get, ("dropout", "continuing_subword_prefix", "ignore_merges")
                )
            )
            and not any(
                token[flag] for token in config["added_tokens"] for flag in flags
            )
            and all(
                re.fullmatch(r"<\S*>", token["content"])
                for token in config["added_tokens"]
            )
            and not config["decoder"]
            and config["normalizer"]
            and config["pre_tokenizer"]
            and self._split(f" Ab{_PLAIN_MARKS}\n\tÉ") == ["ab", _PLAIN_MARKS, "Ã©"]
        )

    def _split(self, text: str) -> list[str]:
        """Normalize and split text into byte-level pre-tokens, which merges never cross."""
        normalized = self._normalizer.normalize_str(text)
        return [
            pre_token for pre_token, _ in self._splitter.pre_tokenize_str(normalized)
        ]

    def _word_ids(self, words: pa.Array) -> pa.Array:
        """Return the packed 32-bit token IDs of each word, as delimited by ASCII whitespace."""
        suffixes = pc.utf8_ltrim(words, _PLAIN_LETTERS)
        letters = pc.utf8_lower(pc.ascii_rtrim(words, _PLAIN_MARKS))
        use_fast_path = pc.equal(pc.ascii_ltrim(suffixes, _PLAIN_MARKS), "")
        encode_letters, encode_punctuation, encode_fallback = self._memos
        return pc.binary_join_element_wise(
            encode_letters(pc.if_else(use_fast_path, letters, "")),
            encode_punctuation(pc.if_else(use_fast_path, suffixes, "")),
            encode_fallback(pc.if_else(use_fast_path, "", words)),
            b"",
        )

    def _ids_by_general_rules(self, word: bytes) -> bytes:
        ids = []
        for segment in self._special_pattern.split(word.decode()):
            if segment in self._special:
                ids.append(array("i", [self._special[segment]]).tobytes())
            else:
                pre_tokens = (
                    pre_token.translate(_CHAR_TO_BYTE)
                    for pre_token in self._split(segment)
                )
                ids += (
                    self._part_ids(pre_token.encode("latin-1"))
                    for pre_token in pre_tokens
                )
        return b"".join(ids)

    def _part_ids(self, pre_token: bytes) -> bytes:
        """Return the packed 32-bit token IDs of one pre-token."""
        encoder, vocab_ids = self._encoder_and_ids
        symbols = (
            pre_token[:-1].decode("latin-1") + chr(256 + pre_token[-1])
            if pre_token
            else ""
        )
        return array(
            "i", [vocab_ids[token] for token in encoder.encode(symbols)]
        ).tobytes()

    @cached_property
    def _memos(self) -> list[BatchMemoizer]:
        """Per-process token ID caches for recent letter runs, punctuation and fallback words."""
        encoders = (self._part_ids, self._part_ids, self._ids_by_general_rules)
        return [BatchMemoizer(encode, _WORD_CACHE_SIZE) for encode in encoders]

    @cached_property
    def _encoder_and_ids(self) -> tuple[BacktrackingEncoder, list[int]]:
        """The encoder and the mapping from its token ranks to vocabulary IDs."""
        model = json.loads(self._content)["model"]
        byte_to_char = {byte: char for char, byte in _CHAR_TO_BYTE.items()}
        base_tokens = [chr(byte_to_char.get(byte, byte)) for byte in range(256)]
        base_tokens += [token + model["end_of_word_suffix"] for token in base_tokens]
        ranks = {token: rank for rank, token in enumerate(base_tokens)}
        merges = []
        for left, right in model["merges"]:
            if left not in ranks or right not in ranks or left + right in ranks:
                raise ValueError(
                    f"merging {left} {right} makes no new token from earlier ones"
                )
            merges.append((ranks[left], ranks[right]))
            ranks[left + right] = len(ranks)
        # The encoder represents byte b as chr(b), or as chr(256 + b) at the end of a word.
        encoder = BacktrackingEncoder("".join(map(chr, range(512))), merges)
        return encoder, [model["vocab"][token] for token in ranks]

    @cached_property
    def _offset_table(self) -> tuple[np.ndarray, np.ndarray]:
        """Concatenated token bytes and the start offset of each ID. Unused IDs have zero length."""
        token_to_id = json.loads(self._content)["model"]["vocab"] | self._special
        id_to_token = {token_id: token for token, token_id in token_to_id.items()}
        return to_bytes_and_offsets(
            pa.array([id_to_token.get(i, "") for i in range(max(id_to_token) + 1)])
        )

    def __getstate__(self) -> dict:
        return {
            name: value
            for name, value in vars(self).items()
            if not hasattr(BpeCodec, name)
        }


def encode_documents(docs: DataFrame, codec: BpeCodec) -> DataFrame:
    """Add an ``ids`` column with the token IDs of the full text, empty for null or blank text.

    Special tokens are never inserted, but are encoded if they appear in the text. Encoding takes
    linear time, even for very long words. All rows, including duplicates, and all columns are
    preserved, except that an existing ``ids`` column is replaced. Empty input returns no rows.
    """
    broadcast_codec = docs.sparkSession.sparkContext.broadcast(codec)

    def encode_batch(texts: pa.Array) -> Columns:
        return {"ids": broadcast_codec.value.encode(texts)}

    return annotate(
        validate_documents(docs),
        valid_utf8_text(),
        encode_batch,
        schema_of(ids=_TOKEN_IDS_TYPE),
        SLICE_BYTES,
    )


def decode_documents(encoded_df: DataFrame, codec: BpeCodec) -> DataFrame:
    """Add a ``decoded`` column with the vocabulary tokens for ``ids``, joined by spaces.

    Null and unknown IDs are skipped, and a null list decodes to an empty string.
    """
    broadcast_codec = encoded_df.sparkSession.sparkContext.broadcast(codec)

    def decode_batch(ids: pa.Array) -> Columns:
        return {"decoded": broadcast_codec.value.decode(ids)}

    return annotate(
        encoded_df, "ids", decode_batch, schema_of(decoded=STRING), SLICE_BYTES
    )


def round_trip(docs: DataFrame, codec: BpeCodec) -> DataFrame:
    """Combine ``encode_documents`` and ``decode_documents`` in a single Python worker pass."""
    broadcast_codec = docs.sparkSession.sparkContext.broadcast(codec)

    def round_trip_batch(texts: pa.Array) -> Columns:
        ids = broadcast_codec.value.encode(texts)
        return {"ids": ids, "decoded": broadcast_codec.value.decode(ids)}

    schema = schema_of(ids=_TOKEN_IDS_TYPE, decoded=STRING)
    return annotate(
        validate_documents(docs),
        valid_utf8_text(),
        round_trip_batch,
        schema,
        SLICE_BYTES,
    )
