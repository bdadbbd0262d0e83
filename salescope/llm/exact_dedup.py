"""Exact deduplication that shuffles only the duplicate candidates flagged by a Bloom filter.

Texts are compared by the SHA-256 of the full text after collapsing each run of ASCII whitespace to
a single space. Null is treated as an empty string. Empty input returns no rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.llm.bloom import MAX_FILTER_BYTES, split_duplicate_candidates
from salescope.llm.documents import (
    validate_documents,
    first_by_id,
    first_row,
    pack_row,
    normalize_whitespace,
    unpack_row,
)
from salescope.operators.joins import lookup_join
from salescope.sources.storage import materialize


def exact_duplicates(
    docs: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Exactly one row per group is marked ``kept``, even if IDs are duplicated: one with the lowest
    ``doc_id`` (nulls last). Other columns are ignored. The texts are read once, and both passes
    run over the materialized hashes.
    """
    row_id = F.monotonically_increasing_id().alias("row_no")
    hashed_df = materialize(
        validate_documents(docs).select("doc_id", _text_sha256(), row_id)
    )
    unique_df, candidates_df = split_duplicate_candidates(
        hashed_df, "text_sha256", max_filter_bytes
    )

    groups_df = candidates_df.groupBy("text_sha256").agg(
        first_by_id("row_no").alias("first"), F.count("*").alias("group_size")
    )
    labeled_df = lookup_join(
        candidates_df, groups_df, ["text_sha256"], "inner", ["row_no"]
    ).select(
        "doc_id",
        F.col("first.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row_no") == F.col("first.row_no")).alias("kept"),
        "text_sha256",
    )
    return labeled_df.union(
        unique_df.select("doc_id", "doc_id", F.lit(1), F.lit(True), "text_sha256")
    )


def drop_exact_duplicates(
    docs: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Deduplicate by text, keeping the row with the lowest ``doc_id`` (nulls last) unchanged.

    Ties on the ID are broken by the remaining columns, and identical rows collapse to one.
    All columns are preserved, regardless of their names.
    """
    docs = validate_documents(docs)
    hashed_df = docs.select(pack_row(docs), _text_sha256())
    unique_df, candidates_df = split_duplicate_candidates(
        hashed_df, "text_sha256", max_filter_bytes
    )
    deduplicated_df = candidates_df.groupBy("text_sha256").agg(
        first_row(docs).alias("row")
    )
    return unpack_row(unique_df.unionByName(deduplicated_df))


def _text_sha256() -> Column:
    return F.sha2(normalize_whitespace("text"), 256).alias("text_sha256")
