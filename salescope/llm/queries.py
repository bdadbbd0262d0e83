"""Queries that run each operator on the full ``documents`` table and hash any long outputs.

Vocabulary files are loaded from the directory in the ``TOKENIZER_DIR`` environment variable.
Constants ending in ``_SQL`` are DuckDB reference queries used by the tests.
"""

import os
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm import bpe, exact_dedup, language_id, packing, sharding, simhash
from salescope.llm.documents import null_to_empty, read_documents, normalize_whitespace
from salescope.llm.lattice import SubwordVocabulary
from salescope.llm.lm_scoring import score_documents
from salescope.llm.substring_dedup import remove_repeated_windows
from salescope.llm.suffix_dedup import remove_duplicate_spans
from salescope.sources.storage import create_temp_dir

# The end-of-document token id used in training sequences.
END_ID = 1


def load_bpe_codec(folder: str | None = None) -> bpe.BpeCodec:
    """Load the BPE codec used to tokenise the corpus."""
    return bpe.BpeCodec(
        os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )


def load_subword_vocabulary(folder: str | None = None) -> SubwordVocabulary:
    """Load the scored subword vocabulary that the language model uses to segment words."""
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return SubwordVocabulary.from_sentencepiece(path)


def held_out(n_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the first of ``n_folds`` folds; null for a null id."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == 0


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_documents(spark, data_dir).select("doc_id", "text")


WORD_COUNT_SCORES_SQL = rf"""
WITH RECURSIVE checksums(doc_id, step, crc) AS (
    SELECT DISTINCT doc_id, 0, 4294967295 FROM documents
    UNION ALL
    SELECT doc_id, step + 1, xor(crc >> 1, 3988292384
        * (xor(crc, ascii(substr(doc_id::VARCHAR, step // 8 + 1)) >> (step % 8)) & 1))
    FROM checksums WHERE step < 8 * length(doc_id::VARCHAR)
), folds AS (
    SELECT doc_id, xor(arg_max(crc, step), 4294967295) % 10 = 0 AS held_out
    FROM checksums GROUP BY doc_id
), tokens AS MATERIALIZED (
    SELECT row_no, doc_id, held_out, unnest(list_append(regexp_extract_all(
        translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}'),
        '[^\x20\x09-\x0D]+'), '')) AS token
    FROM (SELECT *, row_number() OVER () AS row_no FROM documents) LEFT JOIN folds USING (doc_id)
), counts AS (
    SELECT token, count(*) AS n FROM tokens WHERE NOT held_out GROUP BY token
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(n) AS n_known,
    (SELECT coalesce(sum(n), 0)::BIGINT FROM counts) AS train_tokens,
    sum(log10((coalesce(n, 0) + 0.1) / (SELECT coalesce(sum(n + 0.1), 0) + 0.1 FROM counts)))
        AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY row_no, doc_id, held_out
"""


def lattice_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under models trained on 90% of the ids."""
    return score_documents(
        _read_texts(spark, data_dir), load_subword_vocabulary(), held_out(10)
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a classifier trained on 80% of the ids."""
    docs = read_documents(spark, data_dir).withColumn("held_out", held_out(5))
    classifier = language_id.fit_language_classifier(docs.filter(~F.col("held_out")))
    predictions_df = language_id.identify_languages(docs, classifier)
    return predictions_df.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return bpe.round_trip(_read_texts(spark, data_dir), load_bpe_codec()).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def hashed_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to shards, then read them back and return one row per document."""
    path = f"{create_temp_dir(spark, 'shards')}/documents"
    return sharding.write_shards(read_documents(spark, data_dir), path).select(
        "doc_id",
        "shard",
        "depth",
        "n_bytes",
        F.sha2(null_to_empty("text"), 256).alias("text_sha256"),
    )


def copied_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents and return per-document statistics."""
    return remove_duplicate_spans(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def packing_plan(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` into 4,096-token sequences and return each chunk's placement and checksum."""
    chunks_df = packing.chunk_documents(docs, load_bpe_codec(), END_ID)
    return packing.pack_pieces(
        chunks_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``packing_plan`` for all documents."""
    return packing_plan(_read_texts(spark, data_dir))


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the lowest id among its near duplicates."""
    components_df = simhash.near_duplicates(_read_texts(spark, data_dir))
    return components_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


EXACT_DUPLICATES_SQL = r"""
WITH hashed AS (
    SELECT doc_id,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       row_number() OVER (copies ORDER BY doc_id NULLS LAST) = 1 AS kept, text_sha256
FROM hashed
WINDOW copies AS (PARTITION BY text_sha256)
"""


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and whether deduplication retains it."""
    return exact_dedup.exact_duplicates(_read_texts(spark, data_dir))


REPEATED_WINDOWS_SQL = r"""
WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place,
           len(words) AS n_words
    FROM split
), windows AS (
    SELECT *, place + 34 <= n_words AS is_whole,
           string_agg(word, ' ') OVER (PARTITION BY row_no ORDER BY place
                                       ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING) AS content
    FROM placed
), judged AS (
    SELECT *, is_whole AND count(*) OVER (PARTITION BY content) > 1 AS is_repeated FROM windows
), kept AS (
    SELECT row_no, place, word FROM judged
    QUALIFY NOT bool_or(is_repeated) OVER (PARTITION BY row_no ORDER BY place
                                           ROWS BETWEEN 34 PRECEDING AND CURRENT ROW)
)
SELECT doc_id, len(words) AS n_words, len(words) - count(word) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place), '')) AS kept_sha256
FROM split LEFT JOIN kept USING (row_no)
GROUP BY row_no, doc_id, len(words)
"""


def repeated_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 35-word windows and return per-document statistics."""
    normalized_text = F.trim(normalize_whitespace("text"))
    return remove_repeated_windows(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )
