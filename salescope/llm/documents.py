"""The documents table schema, and helpers for passing its columns through operators."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.functions.columns import ColumnOrName, as_column
from salescope.schemas import BIGINT, STRING, enforce_schema, schema_of

DOCUMENTS_SCHEMA = schema_of(doc_id=BIGINT, text=STRING)

# Matches any run of ASCII whitespace other than a single space.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def validate_documents(docs: DataFrame) -> DataFrame:
    """Return ``docs`` with ``doc_id`` as a bigint, raising if ``doc_id`` or ``text`` is missing."""
    return enforce_schema(docs, DOCUMENTS_SCHEMA, "documents")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table ``documents.parquet`` of a data folder."""
    return validate_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(as_column(text), F.lit(""))


def valid_utf8_text() -> Column:
    """Return ``text`` with invalid UTF-8 replaced by U+FFFD, so it can be decoded safely."""
    return F.make_valid_utf8("text")


def normalize_whitespace(text: ColumnOrName) -> Column:
    """Collapse each run of ASCII whitespace to a single space."""
    return F.regexp_replace(null_to_empty(text), _IRREGULAR_WHITESPACE_PATTERN, " ")


def first_by_id(*tiebreakers: ColumnOrName) -> Column:
    """Aggregate to a struct of the lowest ``doc_id`` (nulls last) and its tiebreaker columns."""
    return F.min(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", *tiebreakers))


def first_row(docs: DataFrame) -> Column:
    """Aggregate the ``pack_row`` structs of ``docs`` to the one with the lowest ``doc_id``.

    Ties are broken by text and then by the remaining columns, so the result is deterministic.
    """
    row = F.col("row")
    other_cols = F.struct(
        *(row[name].alias(name) for name in docs.columns if name != "text")
    )
    sort_key = F.struct(
        row.doc_id.isNull(), row.doc_id, row.text, F.to_json(other_cols)
    )
    return F.min_by(row, sort_key)


def pack_row(df: DataFrame) -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return F.struct(*map(as_column, df.columns)).alias("row")


def unpack_row(
    df: DataFrame, new_cols: Mapping[str, ColumnOrName] | None = None
) -> DataFrame:
    """Expand the ``row`` struct and append ``new_cols``, replacing columns of the same name."""
    new_cols = new_cols or {}
    # Evaluate these in a separate projection so their inputs cannot resolve to fields of ``row``.
    computed = (
        as_column(expr).alias(f"added_{i}") for i, expr in enumerate(new_cols.values())
    )
    columns = {
        name.lower(): F.col("row")[name].alias(name)
        for name in df.select("row.*").columns
    }
    for i, name in enumerate(new_cols):
        columns[name.lower()] = F.col(f"added_{i}").alias(name)
    return df.select("row", *computed).select(*columns.values())
