import math
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from salescope.llm.lattice import (
    Lattice,
    SubwordVocabulary,
    expected_counts,
    log_probabilities,
)
from salescope.llm.lm_scoring import score_documents
from salescope.llm.queries import load_subword_vocabulary
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    make_random_text,
    split_words,
)

PIECES = [b"a", b"k", b"ka", b" ka", b"aka", b"kalo", b"lo", b"xx", b"xxx", b" "]
VOCABULARY = SubwordVocabulary(
    {piece: -1 - rank / 3 for rank, piece in enumerate(PIECES)}
)
SCORES = dict(zip(VOCABULARY.pieces, VOCABULARY.scores, strict=True))


def segmentations(text: bytes) -> list[list[bytes]]:
    prefixes = [
        text[:size] for size in range(1, len(text) + 1) if text[:size] in SCORES
    ]
    return [
        [prefix, *rest]
        for prefix in prefixes
        for rest in segmentations(text[len(prefix) :])
    ] or [[]]


@cache
def log10_probability(text: bytes) -> float:
    forward = [0.0]
    for end in range(1, len(text) + 1):
        starts = [
            start for start in range(max(end - 4, 0), end) if text[start:end] in SCORES
        ]
        forward.append(
            np.logaddexp.reduce([forward[s] + SCORES[text[s:end]] for s in starts])
        )
    return forward[-1] / math.log(10)


@pytest.mark.parametrize(
    "copies", [1, 7, 40], ids=["edge by edge", "mixed", "all at once"]
)
def test_lattice_sums_over_all_segmentations(copies):
    strings = [b" kakalo", b"a", b"xxxxxxx", b"?\xff", b"akakaxxlo"] * copies
    counts = np.arange(len(strings)) + 1
    marginals = []
    piece_counts = np.zeros(len(SCORES))
    for string, count in zip(strings, counts, strict=True):
        paths = [
            (path, math.exp(sum(map(SCORES.get, path))))
            for path in segmentations(string)
        ]
        marginals.append(sum(prob for _, prob in paths))
        for path, prob in paths:
            np.add.at(
                piece_counts,
                list(map(VOCABULARY.pieces.index, path)),
                count * prob / marginals[-1],
            )
    lattice = Lattice(pa.array(strings), VOCABULARY, VOCABULARY.scores)
    assert np.exp(lattice.log_probabilities()) == pytest.approx(
        marginals, rel=1e-12, abs=0
    )
    assert lattice.expected_counts(counts) == pytest.approx(piece_counts)


def test_splitting_long_words_preserves_scores_and_counts():
    long_word = "".join(split_words(make_random_text(3000, 0))).encode()
    strings = [
        b"a",
        long_word,
        b"x" * 2500,
        b" kalo",
        b"ak" * 900 + long_word[:2000],
        b"lo",
    ]
    words = pa.array(strings)
    counts = np.arange(1, 7)
    model = (VOCABULARY, VOCABULARY.scores)
    parts, _ = VOCABULARY.independent_parts(pa.array([long_word]), 500)
    assert (
        b"".join(parts.to_pylist()) == long_word
        and max(map(len, parts.to_pylist())) < 1000
    )
    expected = [math.log(10) * log10_probability(string) for string in strings]
    assert log_probabilities(words, *model, lattice_bytes=500) == pytest.approx(
        expected, rel=1e-11
    )
    unsplit_counts = Lattice(words, *model).expected_counts(counts)
    assert expected_counts(words, counts, *model, lattice_bytes=500) == pytest.approx(
        unsplit_counts
    )


def test_edge_cases_match_brute_force_for_broadcast_and_joined_tokens(odd_docs):
    rows = [
        (
            doc_id,
            [*(f" {word}".encode() for word in split_words(text, lower=True)), b"\n"],
        )
        for doc_id, text in make_edge_case_rows()
    ]
    counts = Counter(
        t for doc_id, tokens in rows if doc_id and doc_id % 3 for t in tokens
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    expected = [
        (
            doc_id,
            None if doc_id is None else doc_id % 3 == 0,
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
            sum(math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens),
            sum(map(log10_probability, tokens)),
        )
        for doc_id, tokens in rows
    ]
    held_out = F.col("doc_id") % 3 == 0
    actual = score_documents(
        odd_docs, VOCABULARY, held_out, em_rounds=0, max_broadcast_tokens=50
    )
    assert_same_rows(actual, expected)


def test_em_improves_held_out_likelihood_only_for_training_language(spark):
    texts = [
        make_random_text(300, 0),
        make_random_text(300, 1, "bb"),
        *(make_random_text(300, seed) for seed in range(2, 30)),
    ]
    vocabulary = load_subword_vocabulary()
    scored_df = score_documents(
        make_documents_df(spark, enumerate(texts)), vocabulary, F.col("doc_id") < 2
    )
    gains = []
    for row in scored_df.filter("held_out").orderBy("doc_id").collect():
        tokens = pa.array(
            [*(f" {word}" for word in split_words(texts[row.doc_id])), "\n"]
        )
        baseline = (
            Lattice(tokens, vocabulary, vocabulary.scores).log_probabilities().sum()
        )
        gains.append((row.score - baseline / math.log(10)) / row.n_tokens)
    assert gains[0] > 1 and gains[1] < 0
