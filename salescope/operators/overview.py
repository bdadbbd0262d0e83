"""Table-level statistics: columns, data types, duplicate rows and null counts."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.functions.columns import as_column, explode_records, total
from salescope.operators.cleaning import dedup_rows
from salescope.operators.joins import null_safe_join
from salescope.session import can_broadcast, small_tasks
from salescope.sources.storage import materialize


def union_table_reports(
    tables: Mapping[str, DataFrame], report_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Run a report on each table and union the results, with a leading ``table_name`` column."""
    reports = [
        report_fn(df).select(F.lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, reports)


def table_info(df: DataFrame) -> DataFrame:
    """Return each column's position, data type and non-null count, with the table's row count."""
    return df.select(
        explode_records(
            {
                "column_name": F.lit(field.name),
                "position": F.lit(position),
                "data_type": F.lit(field.dataType.simpleString()),
                "n_rows": F.count("*"),
                "n_non_null": F.count(as_column(field.name)),
            }
            for position, field in enumerate(df.schema, start=1)
        )
    )


def _count_row_nulls(df: DataFrame) -> Column:
    return sum(as_column(name).isNull().cast("int") for name in df.columns)


def _overview(
    n_columns: int, n_rows: Column, n_distinct: Column, n_missing: Column
) -> dict[str, Column]:
    return {
        "n_rows": n_rows,
        "n_columns": F.lit(n_columns),
        "n_duplicate_rows": n_rows - n_distinct,
        "n_missing_cells": n_missing,
        "missing_share": F.try_divide(n_missing, n_rows * n_columns),
    }


def table_overview(df: DataFrame) -> DataFrame:
    """Count rows, columns, duplicate rows and null cells.

    The first pass shuffles only row hashes and aggregates the rows whose hash is unique. The
    remaining rows are compared by value, so hash collisions are harmless. If there are too many
    duplicate hashes to broadcast, all rows are compared by value.
    """
    row_hash = F.xxhash64(*map(as_column, df.columns))
    n_rows = F.col("_n")

    def count_by_value(rows: DataFrame) -> DataFrame:
        return dedup_rows(rows, order=(), count_as="_n").select(
            n_rows,
            F.lit(1).alias("_distinct"),
            (n_rows * _count_row_nulls(df)).alias("_nulls"),
        )

    with small_tasks(df):
        hash_counts = materialize(
            df.groupBy(row_hash.alias("_hash"))
            .agg(F.count("*").alias("_n"), F.sum(_count_row_nulls(df)).alias("_nulls"))
            .groupBy(F.when(n_rows > 1, F.col("_hash")).alias("_shared"))
            .agg(F.sum(n_rows).alias("_n"), F.sum("_nulls").alias("_nulls"))
        )
    duplicate_hashes = hash_counts.select("_shared").dropna()
    unique_counts = hash_counts.filter(F.isnull("_shared")).select(
        n_rows, n_rows.alias("_distinct"), "_nulls"
    )
    if duplicate_hashes.isEmpty():
        counts = unique_counts
    elif can_broadcast(hash_counts):
        candidates = df.join(
            F.broadcast(duplicate_hashes), row_hash == F.col("_shared"), "semi"
        )
        counts = unique_counts.unionByName(count_by_value(candidates))
    else:
        counts = count_by_value(df)
    stats = _overview(
        len(df.columns), total(n_rows), total("_distinct"), total("_nulls")
    )
    return counts.select(*(stat.alias(name) for name, stat in stats.items()))


def sales_overviews(
    sales: DataFrame, customers: DataFrame, table_names: Sequence[str]
) -> DataFrame:
    """Compute ``table_overview`` for raw and enriched sales, labelled by the two ``table_names``.

    Joining deduplicated sales to deduplicated customers yields no duplicates, and the other
    statistics can be derived from per-customer counts. The sales are therefore shuffled once and
    never joined at row level.
    """
    null_count = _count_row_nulls(sales)
    attributes = customers.drop("customer_id")
    n_sales_cols = len(sales.columns)
    n_attribute_cols = len(attributes.columns)
    sales_counts = (
        dedup_rows(sales, order=(), count_as="_n")
        .groupBy("customer_id")
        .agg(
            F.sum("_n").alias("n_raw"),
            F.sum(F.col("_n") * null_count).alias("raw_nulls"),
            F.count("*").alias("n_sales"),
            F.sum(null_count).alias("sale_nulls"),
        )
    )
    version_counts = (
        customers.distinct()
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("n_versions"),
            F.sum(_count_row_nulls(attributes)).alias("detail_nulls"),
        )
    )
    defaults = {"n_versions": 1, "detail_nulls": n_attribute_cols}
    joined = null_safe_join(
        sales_counts, version_counts, ["customer_id"], "left"
    ).fillna(defaults)

    n_enriched = total(joined.n_sales * joined.n_versions)
    n_missing = total(
        joined.sale_nulls * joined.n_versions + joined.n_sales * joined.detail_nulls
    )
    overviews = (
        _overview(n_sales_cols, total("n_raw"), total("n_sales"), total("raw_nulls")),
        _overview(n_sales_cols + n_attribute_cols, n_enriched, n_enriched, n_missing),
    )
    table_stats = zip(table_names, overviews, strict=True)
    return joined.select(
        explode_records({"table_name": F.lit(n), **stats} for n, stats in table_stats)
    )


def distinct_shape(df: DataFrame) -> DataFrame:
    """Return the table's shape before and after deduplication."""
    n_distinct = F.col("n_rows") - F.col("n_duplicate_rows")
    return table_overview(df).select(
        "n_columns", "n_rows", n_distinct.alias("n_distinct_rows")
    )
