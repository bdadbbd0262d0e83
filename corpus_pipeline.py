"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory. All stages
except the last preserve their input columns, regardless of column names. Every stage processes
texts without truncation and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm.documents import pack_row, read_documents, unpack_row
from salescope.llm.exact_dedup import drop_exact_duplicates
from salescope.llm.language_id import fit_language_classifier, identify_languages
from salescope.llm.queries import packing_plan
from salescope.llm.simhash import drop_near_duplicates
from salescope.llm.substring_dedup import remove_repeated_windows
from salescope.sources.storage import materialize


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the ``lang`` labels and drop the documents it rejects.

    Null texts and texts without letters are dropped. Rows with a missing label or ID are classified
    as usual, and duplicate rows are either all kept or all dropped.
    """
    packed_df = docs.select("doc_id", "text", pack_row(docs))
    classified_df = identify_languages(packed_df, fit_language_classifier(docs))
    return unpack_row(classified_df.filter(~F.col("rejected")))


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that are identical apart from whitespace, keeping the lowest ID.

    Null texts are treated as empty and null IDs sort last. Duplicate rows are reduced to one.
    """
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of SimHash near-duplicates.

    Null and blank texts form one cluster and null IDs sort last. Duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated 35-word windows, update ``n_chars``, and drop rows that lose every word.

    Every occurrence is removed, so duplicate rows of at least 35 words are all dropped. Rows with
    no words removed, including those with null or empty text, pass through unchanged.
    """
    packed_df = docs.select(
        "doc_id", "text", pack_row(docs).withField("text", F.lit("")).alias("row")
    )
    is_unchanged = F.col("n_removed") == 0
    deduped_df = remove_repeated_windows(packed_df).filter(
        is_unchanged | (F.col("n_removed") < F.col("n_words"))
    )
    updates = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        new_n_chars = F.char_length("text").cast(docs.schema["n_chars"].dataType)
        updates["n_chars"] = F.when(is_unchanged, F.col("row.n_chars")).otherwise(
            new_n_chars
        )
    return unpack_row(deduped_df, updates)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a sequence of at most 4,096 tokens.

    Long texts are split into chunks, a null or empty text becomes a single end token, and duplicate
    rows are packed separately.
    """
    return packing_plan(docs)


STAGES = [
    ("language_id", keep_identified_languages),
    ("exact_dedup", keep_one_exact_copy),
    ("simhash_near_dedup", keep_one_near_copy),
    ("substring_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
