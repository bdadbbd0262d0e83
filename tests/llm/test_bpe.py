import os
import random
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from salescope.llm.bpe import BpeCodec, decode_documents, encode_documents
from salescope.llm.bpe_encoder import BacktrackingEncoder
from tests.llm.corpora import preserves_conflicting_columns, make_edge_case_rows

FRAGMENTS = [
    "'s",
    "'LL",
    "'",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    " ",
    "́",
    "J̌",
    "ΑΣ",
    ".",
]


def reference_round_trip(tokenizer, text: str | None) -> tuple[tuple, str]:
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return tuple(ids), tokenizer.decode(ids, skip_special_tokens=False)


def assert_matches_reference(codec, tokenizer, texts: list[str]) -> None:
    ids = codec.encode(pa.array(texts, pa.string()))
    actual = zip(
        map(tuple, ids.to_pylist()), codec.decode(ids).to_pylist(), strict=True
    )
    assert list(actual) == [reference_round_trip(tokenizer, text) for text in texts]


def apply_merges_sequentially(word: str, merges: list[tuple[int, int]]) -> list[int]:
    tokens = ["ab".index(symbol) for symbol in word]
    for token, pair in enumerate(merges, start=2):
        for index in range(len(word)):
            if tuple(tokens[index : index + 2]) == pair:
                tokens[index : index + 2] = [token]
    return tokens


def test_backtracking_matches_sequential_merges_for_random_vocabularies():
    rng = random.Random(0)
    for _ in range(150):
        merges = []
        while len(merges) < 12:
            pair = rng.randrange(len(merges) + 2), rng.randrange(len(merges) + 2)
            merges += [pair] * (pair not in merges)
        encoder = BacktrackingEncoder("ab", merges)
        for length in range(25):
            word = "".join(rng.choices("aab", k=length))
            assert encoder.encode(word) == apply_merges_sequentially(word, merges)


@given(
    st.lists(st.lists(st.text(max_size=4) | st.sampled_from(FRAGMENTS)).map("".join))
)
def test_encoding_matches_reference_for_arbitrary_text(codec, tokenizer, texts):
    assert_matches_reference(codec, tokenizer, texts)


def test_encoding_matches_reference_for_latin_characters(codec, tokenizer):
    texts = [f"{c} a{c} {c}B {c}{c}?! x{c}y" for c in map(chr, range(0x250))]
    assert_matches_reference(codec, tokenizer, texts)


def test_encoding_matches_reference_for_very_long_words(codec, tokenizer):
    long_word = "".join(random.Random(0).choices("aehinrst", k=100_000))
    assert_matches_reference(
        codec, tokenizer, [long_word, "a" * 100_000, "!" * 100_001]
    )


def test_unknown_and_null_ids_are_skipped(codec):
    ids = pa.array([[0, None, 10**6, -4, 1], None, []], pa.list_(pa.int32()))
    assert codec.decode(ids).to_pylist() == ['! "', "", ""]


def test_rejects_unsupported_vocabulary():
    with pytest.raises(ValueError, match="word ends"):
        BpeCodec(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_edge_case_round_trip_matches_reference(odd_docs, codec, tokenizer):
    rows = decode_documents(encode_documents(odd_docs, codec), codec).collect()
    expected = Counter(
        (doc_id, *reference_round_trip(tokenizer, text))
        for doc_id, text in make_edge_case_rows()
    )
    assert (
        Counter((row.doc_id, tuple(row.ids), row.decoded) for row in rows) == expected
    )
    assert preserves_conflicting_columns(rows)
