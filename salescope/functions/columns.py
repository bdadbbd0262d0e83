"""General-purpose column helpers."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Return the input as a Column, quoting names so that dots are treated literally."""
    if isinstance(column, Column):
        return column
    return F.col("`" + column.replace("`", "``") + "`")


def null_to_zero(column: ColumnOrName) -> Column:
    """Replace nulls with 0."""
    return F.coalesce(as_column(column), F.lit(0))


def total(column: ColumnOrName) -> Column:
    """Sum the column, returning 0 instead of null for an empty or all-null group."""
    return null_to_zero(F.sum(as_column(column)))


def ratio_or_zero(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either value is null."""
    return null_to_zero(F.try_divide(numerator, denominator))


def explode_records(records: Iterable[Mapping[str, Column]]) -> Column:
    """Explode each input row into one row per record. Records map column names to expressions."""
    structs = [
        F.struct(*(value.alias(name) for name, value in r.items())) for r in records
    ]
    return F.inline(F.array(*structs))


def column_name(columns: Iterable[str]) -> Column:
    """Map ``column_no`` to its name. Unpivoted rows use the index as it is cheaper to compare."""
    return F.lit(list(columns))[F.col("column_no")].alias("column_name")


def seeded_uniform(columns: Iterable[ColumnOrName], seed: int) -> Column:
    """Return a pseudorandom number in [0, 1) derived only from the seed and the column values.

    Unlike ``rand``, the result is deterministic across repartitioning and task retries.
    """
    hashed = F.xxhash64(F.lit(seed).cast("bigint"), *map(as_column, columns))
    return F.shiftrightunsigned(hashed, 11) / float(2**53)
