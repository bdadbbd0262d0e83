"""Language identification from averaged subword embeddings (Joulin et al., EACL 2017)."""

import pickle
import zlib
from collections.abc import Iterable
from dataclasses import dataclass, replace
from itertools import compress, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions.columns import seeded_uniform
from salescope.llm.arrays import (
    binary_array,
    to_bytes_and_offsets,
    segment_ids,
    rolling_hashes,
    segment_sums,
)
from salescope.llm.documents import validate_documents, valid_utf8_text
from salescope.llm.texts import WordSpans
from salescope.llm.workers import Columns, annotate, bounded_slices, ship_package
from salescope.schemas import BINARY, BOOLEAN, DOUBLE, STRING, enforce_schema, schema_of

UNDETERMINED = "und"

_SUBWORD_BYTES = (2, 3, 4)
_BUCKET_BITS = 16
_DIMENSIONS = 16
_LEARNING_RATE = 2.0
_MIN_UPDATES = 5000
_CALIBRATION_STRIDE = 8
_MIN_CALIBRATION_TEXTS = 32
# As in Platt scaling, label smoothing prevents overconfidence on a perfectly classified sample.
_LABEL_SMOOTHING = 1e-4
_EXCERPT_WORDS = (1, 2, 4, 8, 16, 32)
# Each byte of a distinct word yields three subwords, so process texts in 1 MiB slices.
_SLICE_BYTES = 2**20

# Digits and punctuation carry little language signal, so treat them as word separators.
_LETTERS_ONLY = np.array(
    [b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256)], "u1"
)

_BUCKET_SHARE_DTYPE = np.dtype([("bucket", np.uint16), ("share", np.float32)])
_LABELLED_SCHEMA = schema_of(text=STRING, lang=STRING)
_PREDICTIONS_SCHEMA = schema_of(lang_pred=STRING, score=DOUBLE, rejected=BOOLEAN)


@dataclass(frozen=True)
class LanguageClassifier:
    """A softmax classifier over the mean embedding of a text's hashed subwords.

    The mean is less reliable for texts with few subwords, so the logits for ``n`` subwords are
    scaled by ``sharpness * n / (n + half_trust)``. Both parameters are fitted on held-out texts.
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    sharpness: float = 1.0
    half_trust: float = 0.0

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return calibrated language probabilities for each text, without truncating it."""
        return self._calibrated(*self._logits(texts))

    def calibrate(self, texts: list[str], labels: np.ndarray) -> "LanguageClassifier":
        """Return a copy whose scaling minimises log loss on the texts and their short excerpts."""
        excerpts = [
            " ".join(
                words[len(words) // 2 :][: _EXCERPT_WORDS[i % len(_EXCERPT_WORDS)]]
            )
            for i, words in enumerate(map(str.split, texts))
        ]
        logits, n_subwords = self._logits(pa.array([*texts, *excerpts], pa.string()))
        targets = np.eye(len(self.languages))[np.tile(labels, 2)] + _LABEL_SMOOTHING

        def log_loss(candidate: LanguageClassifier) -> float:
            return -(
                targets * np.log(candidate._calibrated(logits, n_subwords) + 1e-300)
            ).sum()

        grid = product(np.geomspace(1 / 8, 32, 33), [0, *np.geomspace(1, 1024, 21)])
        return min(
            (replace(self, sharpness=s, half_trust=h) for s, h in grid), key=log_loss
        )

    def _logits(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the logits and subword count of each text.

        The model is linear, so each bucket and each distinct word is scored only once.
        """
        bucket_values = [
            np.ones(len(self.embeddings)),
            *self.weights @ self.embeddings.T,
        ]
        sums = np.zeros((len(texts), len(bucket_values)))
        for rows in bounded_slices(texts, _SLICE_BYTES):
            sums[rows] = np.column_stack(
                list(map(_Subwords(texts[rows]).sums, bucket_values))
            )
        return sums[:, 1:] / np.maximum(sums[:, :1], 1), sums[:, 0]

    def _calibrated(self, logits: np.ndarray, n_subwords: np.ndarray) -> np.ndarray:
        shrinkage = n_subwords / np.maximum(n_subwords + self.half_trust, 1)
        return _softmax(logits * (self.sharpness * shrinkage)[:, None])


def fit_language_classifier(
    labelled_df: DataFrame,
    max_documents: int = 8000,
    max_bytes: int = 32 * 2**20,
    epochs: int = 3,
    seed: int = 0,
) -> LanguageClassifier:
    """Train a classifier to predict ``lang`` from ``text``, using SGD on a bounded sample.

    The sample holds distinct, untruncated texts. The ``max_documents`` and ``max_bytes`` limits are
    split equally across languages, so neither a common language nor duplicates can dominate.
    An eighth of the sample is held out for calibration, unless that gives too few texts. Rows with
    no label or no letters are ignored. The result is independent of row order and partitioning.
    Training runs in a single task, and the sample is never collected to the driver.
    """
    sample_df = _sample_training_texts(
        enforce_schema(labelled_df, _LABELLED_SCHEMA, "documents"),
        max_documents,
        max_bytes,
        seed,
    )
    ship_package(labelled_df.sparkSession)

    def train(rows: pa.Table) -> pa.Table:
        return pa.table(
            {
                "model": [
                    zlib.compress(pickle.dumps(_fit_classifier(rows, epochs, seed)))
                ]
            }
        )

    model_rows = (
        sample_df.groupBy().applyInArrow(train, schema_of(model=BINARY)).collect()
    )
    if not model_rows:
        return LanguageClassifier(
            (), np.zeros((0, _DIMENSIONS)), np.zeros((0, _DIMENSIONS))
        )
    return pickle.loads(zlib.decompress(model_rows[0].model))


def identify_languages(
    docs: DataFrame, classifier: LanguageClassifier, min_confidence: float = 0.9
) -> DataFrame:
    """Add ``lang_pred``, its calibrated probability as ``score``, and ``rejected``.

    Predictions use the full text and no other column; ties go to the language that sorts first.
    A row is rejected if its score is below ``min_confidence``. A text that is null or has no
    letters is labelled ``und``, scores 0 and is rejected. A classifier trained on no rows predicts
    ``und`` for every text and rejects only those without letters. All rows are preserved, including
    duplicates, as are all columns that do not share a name with the new ones. Empty input returns
    no rows.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(classifier)

    def predict(texts: pa.Array) -> Columns:
        languages = broadcast_model.value.languages
        has_letter = (
            pc.match_substring_regex(texts, r"\p{L}").fill_null(False).to_numpy(False)
        )
        # Column 0 is "und", which argmax selects only when every language has zero probability.
        probs = np.zeros((len(texts), 1 + len(languages)))
        if languages:
            probs[has_letter, 1:] = broadcast_model.value.probabilities(texts)[
                has_letter
            ]
        scores = probs.max(axis=1)
        return {
            "lang_pred": pa.array([UNDETERMINED, *languages]).take(
                probs.argmax(axis=1)
            ),
            "score": scores,
            "rejected": ~has_letter | ((scores < min_confidence) & bool(languages)),
        }

    return annotate(
        validate_documents(docs), valid_utf8_text(), predict, _PREDICTIONS_SCHEMA
    )


class _Subwords:
    """Hashed byte n-grams (2 to 4 bytes) of lowercased words, including word boundary markers."""

    def __init__(self, texts: pa.Array):
        data, offsets = to_bytes_and_offsets(pc.utf8_lower(texts.fill_null("")))
        self._words = WordSpans(binary_array(_LETTERS_ONLY[data], offsets))
        distinct, self._place = self._words.distinct()
        self._n_distinct = len(distinct)

        data, offsets = to_bytes_and_offsets(
            pc.binary_join_element_wise(b"<", distinct, b">", b"")
        )
        byte_to_word = segment_ids(offsets)
        buckets = []
        word_ids = []
        for size in _SUBWORD_BYTES:
            hashes = rolling_hashes(data, size) >> np.uint64(64 - _BUCKET_BITS)
            within_word = byte_to_word[: len(hashes)] == byte_to_word[size - 1 :]
            buckets.append(hashes[within_word].view(np.int64))
            word_ids.append(byte_to_word[: len(hashes)][within_word])
        self._buckets = np.concatenate(buckets)
        self._word_of = np.concatenate(word_ids)

    def sums(self, bucket_values: np.ndarray) -> np.ndarray:
        """Sum ``bucket_values`` over the subwords of each text."""
        word_sums = np.bincount(
            self._word_of, bucket_values[self._buckets], self._n_distinct
        )
        return segment_sums(word_sums[self._place], self._words.offsets)

    def shares(self) -> np.ndarray:
        """Return each non-empty bucket and its relative frequency across all texts."""
        buckets, inverse = np.unique(self._buckets, return_inverse=True)
        counts = np.bincount(inverse, np.bincount(self._place)[self._word_of])
        return np.rec.fromarrays([buckets, counts / counts.sum()], _BUCKET_SHARE_DTYPE)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _sample_training_texts(
    labelled_df: DataFrame, max_documents: int, max_bytes: int, seed: int
) -> DataFrame:
    """Sample texts stratified by ``lang``; ``place`` is the random rank within each language."""
    size = F.octet_length("text")
    valid_df = labelled_df.select(valid_utf8_text().alias("text"), "lang").filter(
        F.isnotnull("lang") & F.col("text").rlike(r"\p{L}")
    )
    totals = (
        valid_df.groupBy("lang").agg(F.count("*"), F.sum(size)).take(max_documents + 1)
    )
    if len(totals) > max_documents:
        raise ValueError("there are more languages than max_documents")
    doc_quota, byte_quota = (
        n // max(len(totals), 1) for n in (max_documents, max_bytes)
    )

    # Hash-sample down to about the quota first, so only the sample is sorted for the exact cutoff.
    fractions = [min(doc_quota / n, byte_quota / n_bytes) for _, n, n_bytes in totals]
    fraction = F.map_from_arrays(
        F.lit([row.lang for row in totals]).cast("array<string>"),
        F.lit(fractions).cast("array<double>"),
    )[F.col("lang")]
    sample_key = seeded_uniform(["text"], seed)
    sampled_df = valid_df.filter(
        (sample_key < fraction) & (size <= byte_quota)
    ).distinct()
    window = Window.partitionBy("lang").orderBy(sample_key)
    ranked_df = sampled_df.withColumns(
        {"place": F.rank().over(window), "used": F.sum(size).over(window)}
    )
    return ranked_df.filter(
        (F.col("place") <= doc_quota) & (F.col("used") <= byte_quota)
    )


def _fit_classifier(sample: pa.Table, epochs: int, seed: int) -> LanguageClassifier:
    sample = sample.sort_by([("place", "ascending"), ("lang", "ascending")])
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    is_held_out = sample["place"].to_numpy() % _CALIBRATION_STRIDE == 0
    is_held_out &= is_held_out.sum() >= _MIN_CALIBRATION_TEXTS

    train_texts = compress(sample["text"], ~is_held_out)
    parameters = _train_sgd(
        train_texts, labels[~is_held_out], len(languages), epochs, seed
    )
    classifier = LanguageClassifier(tuple(languages), *parameters)
    if not is_held_out.any():
        return classifier
    return classifier.calibrate(
        sample["text"].filter(is_held_out).to_pylist(), labels[is_held_out]
    )


def _train_sgd(
    texts: Iterable[pa.Scalar],
    labels: np.ndarray,
    n_languages: int,
    epochs: int,
    seed: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit embeddings and output weights one text at a time, decaying the learning rate to 0."""
    rng = np.random.default_rng(seed)
    # Initialise to zero so that subwords unseen in training do not favour any language.
    embeddings = np.zeros((2**_BUCKET_BITS, _DIMENSIONS), np.float32)
    weights = rng.normal(size=(n_languages, _DIMENSIONS)).astype(np.float32)
    # Use one growing buffer: unlike many small arrays, its memory returns to the OS when freed.
    buffer, ends = bytearray(), []
    for text in texts:
        buffer += _Subwords(pa.array([text.as_py()])).shares().tobytes()
        ends.append(len(buffer) // _BUCKET_SHARE_DTYPE.itemsize)
    examples = np.split(np.frombuffer(buffer, _BUCKET_SHARE_DTYPE), ends)[:-1]

    n_updates = max(epochs * len(examples), _MIN_UPDATES)
    order = rng.permutation(n_updates) % len(examples)
    for row, lr in zip(
        order, np.linspace(_LEARNING_RATE, 0, n_updates).tolist(), strict=True
    ):
        buckets = examples[row]["bucket"].astype(int)
        frequencies = examples[row]["share"].copy()
        vectors = embeddings.take(buckets, axis=0)
        mean_embedding = frequencies @ vectors
        error = _softmax(weights @ mean_embedding)
        error[labels[row]] -= 1
        embeddings[buckets] = vectors - np.outer(frequencies, lr * error @ weights)
        weights -= np.outer(lr * error, mean_embedding)
    return embeddings, weights
