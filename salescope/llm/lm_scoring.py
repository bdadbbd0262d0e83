"""Language-model scoring of documents with a subword lattice model and a word-count baseline."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from salescope.functions.columns import null_to_zero
from salescope.llm import lattice
from salescope.llm.arrays import list_array, lengths_to_offsets, segment_sums
from salescope.llm.documents import validate_documents
from salescope.llm.lattice import END, WORD_START, SubwordVocabulary
from salescope.llm.texts import WordSpans
from salescope.llm.workers import (
    Columns,
    annotate,
    bounded_slices,
    ship_package,
    to_arrow_table,
)
from salescope.schemas import BIGINT, BINARY, DOUBLE, schema_of
from salescope.sources.storage import materialize

_SMOOTHING = 0.1
# The vocabulary's initial scores act as a prior with this total pseudo-count of pieces.
_PRIOR_PIECES = 1000

_TOKEN_COUNTS_SCHEMA = schema_of(token=BINARY, n_all=BIGINT, n_train=BIGINT)
_PIECE_COUNTS_SCHEMA = schema_of(piece=BIGINT, uses=DOUBLE)
# Per-token terms that are summed into document totals.
_TERM_TYPES = {"n_known": BIGINT, "log_count": DOUBLE, "score": DOUBLE}


def score_documents(
    docs: DataFrame,
    vocabulary: SubwordVocabulary,
    held_out: Column,
    em_rounds: int = 2,
    max_broadcast_tokens: int = 2**18,
) -> DataFrame:
    """Score every row using models trained on the rows where ``held_out`` is false.

    Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end token; a null
    or empty text has only the end token. Scores do not underflow at any text length. Duplicate rows
    are counted separately. Rows with a null ``held_out`` are scored but excluded from training.
    Other columns are ignored, and empty input returns no rows. The output columns are:

    - ``doc_id``, ``held_out`` and ``n_tokens``;
    - ``n_known``: the number of the row's tokens that were seen in training;
    - ``train_tokens``: the total number of training tokens;
    - ``base_score``: the log10 probability from training token counts with add-0.1 smoothing;
    - ``score``: the log10 probability under the subword model, marginalised over segmentations.

    The vocabulary's pieces are fixed. Their scores are fitted to the training text by ``em_rounds``
    of expectation maximisation, and are unchanged with 0 rounds or no training rows.

    Pieces do not cross word boundaries, so each distinct word's lattice is evaluated once. At most
    ``max_broadcast_tokens`` frequent tokens are broadcast. The rest are joined, and none of them
    can be a hot key, as each makes up less than ``2 / max_broadcast_tokens`` of the corpus.
    """
    ship_package(docs.sparkSession)
    docs = validate_documents(docs).select("doc_id", "text", held_out.alias("held_out"))
    counts_df = _count_tokens(docs)
    stats = _Census.of(counts_df, max_broadcast_tokens)

    scores = vocabulary.scores
    prior = _PRIOR_PIECES * np.exp(vocabulary.scores)
    for _ in range(em_rounds):
        piece_counts = _expected_piece_counts(counts_df, vocabulary, scores) + prior
        scores = np.log(piece_counts / piece_counts.sum())
    terms_df = _token_terms(counts_df, vocabulary, scores)
    is_frequent = F.col("n_all") >= stats.frequent_from
    totals_df = _document_totals(
        docs, terms_df.filter(is_frequent), terms_df.filter(~is_frequent)
    )

    log_total = math.log10(stats.n_train + _SMOOTHING * (stats.n_distinct + 1))
    return totals_df.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(stats.n_train).cast(BIGINT).alias("train_tokens"),
        (F.col("log_count") - F.col("n_tokens") * log_total).alias("base_score"),
        "score",
    )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct tokens, each occurrence's index into them, and per-text offsets."""
    words = WordSpans(pc.ascii_lower(texts))
    distinct, word_ids = words.distinct()
    prefixed = pc.binary_join_element_wise(WORD_START, distinct, b"")
    token_ids = np.insert(word_ids, words.offsets[1:], len(distinct))
    return (
        pa.concat_arrays([prefixed, pa.array([END])]),
        token_ids,
        lengths_to_offsets(words.counts + 1),
    )


def _count_tokens(docs: DataFrame) -> DataFrame:
    """Count each ``token`` in the whole corpus and in the training rows."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in bounded_slices(batch["text"]):
                tokens, ids, offsets = _tokenize(batch["text"][rows])
                is_train = ~batch["held_out"][rows].fill_null(True).to_numpy(False)
                n_train = np.bincount(
                    ids[np.repeat(is_train, np.diff(offsets))], None, len(tokens)
                )
                counts = {
                    "token": tokens,
                    "n_all": np.bincount(ids),
                    "n_train": n_train,
                }
                yield from to_arrow_table(counts, _TOKEN_COUNTS_SCHEMA).to_batches()

    partial_df = docs.select("text", "held_out").mapInArrow(
        count_partition, _TOKEN_COUNTS_SCHEMA
    )
    sums = (F.sum(name).alias(name) for name in ("n_all", "n_train"))
    return materialize(partial_df.groupBy("token").agg(*sums))


@dataclass(frozen=True)
class _Census:
    """Total and distinct training token counts, and the minimum count for a broadcast token."""

    n_train: int
    n_distinct: int
    frequent_from: int

    @classmethod
    def of(cls, counts_df: DataFrame, max_broadcast_tokens: int) -> "_Census":
        histogram_df = counts_df.groupBy(F.length(F.bin("n_all")).alias("bits")).agg(
            F.count("*").alias("n_tokens"),
            F.sum("n_train").alias("n_train"),
            F.count_if(F.col("n_train") > 0).alias("n_distinct"),
        )
        rows = sorted(histogram_df.collect(), reverse=True)
        exceeds_limit = np.cumsum([row.n_tokens for row in rows]) > max_broadcast_tokens
        threshold = 2 ** rows[exceeds_limit.argmax()].bits if exceeds_limit.any() else 1
        return cls(
            sum(r.n_train for r in rows), sum(r.n_distinct for r in rows), threshold
        )


def _expected_piece_counts(
    counts_df: DataFrame, vocabulary: SubwordVocabulary, scores: np.ndarray
) -> np.ndarray:
    """Compute expected piece counts over all segmentations of the training text (the E-step)."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(scores))
        for batch in batches:
            n_train = batch["n_train"].to_numpy()
            counts += lattice.expected_counts(
                batch["token"], n_train, vocabulary, scores
            )
        (piece_ids,) = counts.nonzero()
        yield from to_arrow_table(
            {"piece": piece_ids, "uses": counts[piece_ids]}, _PIECE_COUNTS_SCHEMA
        ).to_batches()

    partial_df = counts_df.filter(F.col("n_train") > 0).mapInArrow(
        count_partition, _PIECE_COUNTS_SCHEMA
    )
    pieces, piece_counts = partial_df.groupBy("piece").sum("uses").toArrow().columns
    return np.bincount(pieces.to_numpy(), piece_counts.to_numpy(), len(scores))


def _token_terms(
    counts_df: DataFrame, vocabulary: SubwordVocabulary, scores: np.ndarray
) -> DataFrame:
    def score_tokens(tokens: pa.Array) -> Columns:
        return {
            "score": lattice.log_probabilities(tokens, vocabulary, scores) / np.log(10)
        }

    scored_df = annotate(counts_df, "token", score_tokens, schema_of(score=DOUBLE))
    n_train = F.col("n_train")
    return materialize(scored_df).withColumns(
        {
            "n_known": (n_train > 0).cast(BIGINT),
            "log_count": F.log10(n_train + _SMOOTHING),
        }
    )


def _document_totals(
    docs: DataFrame, frequent_df: DataFrame, rare_df: DataFrame
) -> DataFrame:
    """Return each row with ``n_tokens`` and the sums of its per-token terms."""
    lookup = frequent_df.select("token", *_TERM_TYPES).toArrow().combine_chunks()
    broadcast_lookup = docs.sparkSession.sparkContext.broadcast(lookup)

    def sum_frequent_terms(texts: pa.Array) -> Columns:
        tokens, ids, offsets = _tokenize(texts)
        matches = broadcast_lookup.value.take(
            pc.index_in(tokens, broadcast_lookup.value["token"])
        )
        sums = {
            n: segment_sums(matches[n].fill_null(0).to_numpy()[ids], offsets)
            for n in _TERM_TYPES
        }
        is_rare = matches["token"].is_null().to_numpy()[ids]
        rare_tokens = list_array(
            tokens.take(ids[is_rare]),
            lengths_to_offsets(segment_sums(is_rare, offsets)),
        )
        return sums | {"n_tokens": np.diff(offsets), "rest": rare_tokens}

    schema = schema_of(n_tokens=BIGINT, rest=ArrayType(BINARY), **_TERM_TYPES)
    frequent_sums_df = annotate(docs, "text", sum_frequent_terms, schema).drop("text")
    indexed_df = materialize(
        frequent_sums_df.withColumn("row_no", F.monotonically_increasing_id())
    )
    rare_sums_df = (
        indexed_df.select("row_no", F.explode("rest").alias("token"))
        .join(rare_df, "token")
        .groupBy("row_no")
        .agg(F.struct(*(F.sum(name).alias(name) for name in _TERM_TYPES)).alias("rare"))
    )
    totals = {
        name: F.col(name) + null_to_zero(F.col("rare")[name]) for name in _TERM_TYPES
    }
    return indexed_df.join(rare_sums_df, "row_no", "left").withColumns(totals)
