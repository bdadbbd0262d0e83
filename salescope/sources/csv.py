"""Read and write CSV directories with headers, in a portable format that preserves free text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from salescope.functions.columns import as_column
from salescope.schemas import STRING, SchemaError, is_compatible_type
from salescope.sources.storage import is_complete, overwrite_writer

# UTF-8 with a header. Embedded quotes are escaped by doubling, and whitespace is not trimmed.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Multiline CSV files cannot be split across tasks, so limit the number of rows per file.
_ROWS_PER_FILE = 1_000_000


def write_csv(df: DataFrame, path: str, compression: str = "none") -> None:
    """Write a CSV directory in overwrite mode. Nulls and empty strings both become empty fields."""
    writer = overwrite_writer(df).option("maxRecordsPerFile", _ROWS_PER_FILE)
    writer.csv(
        path, compression=compression, emptyValue="", lineSep="\n", **_CSV_OPTIONS
    )


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read CSV files with the given schema, or infer one from all rows.

    The read fails if a header or value does not match the schema.
    """
    return spark.read.csv(
        path,
        schema,
        inferSchema=schema is None,
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
        **_CSV_OPTIONS,
    )


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names from the CSV header."""
    return spark.read.csv(path, **_CSV_OPTIONS).columns


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of ``write_csv``, raising an error if the write did not complete."""
    if not is_complete(spark, path):
        raise FileNotFoundError(f"there is no complete export at {path}")
    return read_csv(spark, path, schema)


def read_validated_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Validate the inferred column types against ``schema``, then read with that schema.

    Values are parsed directly as the declared types, because casting from the inferred types
    would drop the leading zeros from strings such as ``007``.
    """
    inferred_df = read_csv(spark, path)
    if inferred_df.columns != schema.names:
        raise SchemaError(
            f"{path}: the header is {inferred_df.columns}, not {schema.names}"
        )
    mismatches = [
        actual
        for actual, expected in zip(inferred_df.schema, schema, strict=True)
        if not _can_parse_as(actual.dataType, expected.dataType)
    ]
    if mismatches:
        # An all-null column is inferred as string but is compatible with any type.
        counts = inferred_df.agg(
            *(F.count(as_column(field.name)) for field in mismatches)
        ).first()
        errors = [
            f"column {field.name} reads as {field.dataType.simpleString()}, "
            f"not {schema[field.name].dataType.simpleString()}"
            for field, count in zip(mismatches, counts, strict=True)
            if count
        ]
        if errors:
            raise SchemaError(f"{path}: {'; '.join(errors)}")
    return read_csv(spark, path, schema)


def _can_parse_as(inferred: DataType, declared: DataType) -> bool:
    """Return whether CSV values of the inferred type can be parsed as the declared type."""
    is_bigint_to_double = (inferred.simpleString(), declared.simpleString()) == (
        "bigint",
        "double",
    )
    return (
        declared == STRING
        or is_bigint_to_double
        or is_compatible_type(inferred, declared)
    )
