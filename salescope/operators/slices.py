"""Dashboard slices: sales filtered to one territory, subchannel and brand."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions.columns import null_to_zero
from salescope.operators.base_table import base_table, expanded_base_table
from salescope.operators.cleaning import valid_month_sales
from salescope.operators.history import attributable_sales
from salescope.operators.joins import lookup_join
from salescope.operators.ordering import asc_nulls_last
from salescope.operators.totals import enriched_totals
from salescope.schemas import LEDGER_ORDER, TARGET_BRAND
from salescope.sources.storage import materialize

FILTERS = ("territory", "subchannel", "brand")


@dataclass(frozen=True)
class Slice:
    """The selected value for each dashboard filter. ``None`` matches no rows."""

    territory: str | None
    subchannel: str | None
    brand: str | None


def _matches_location(territory: str, subchannel: str) -> Column:
    return (F.col("territory") == territory) & (F.col("subchannel") == subchannel)


def filter_slice(df: DataFrame, selection: Slice) -> DataFrame:
    """Return rows that exactly match the selected filter values. Nulls never match."""
    in_location = _matches_location(selection.territory, selection.subchannel)
    return df.filter(in_location & (F.col("brand") == selection.brand))


def _filter_sales_by_customers(
    sales: DataFrame, customers: DataFrame, condition: Column
) -> DataFrame:
    """Keep only sales of customers matching ``condition``, as history is computed per customer."""
    customer_ids = customers.filter(condition).select("customer_id").distinct()
    return materialize(
        lookup_join(sales, customer_ids, ["customer_id"], "inner", LEDGER_ORDER)
    )


def slice_points(
    sales: DataFrame,
    customers: DataFrame,
    selection: Slice,
    target_brand: str = TARGET_BRAND,
) -> DataFrame:
    """Compute history features and the label for each sale in the slice from the raw tables."""
    filtered_sales = _filter_sales_by_customers(
        sales.filter(F.col("brand").isin(selection.brand, target_brand)),
        customers,
        _matches_location(selection.territory, selection.subchannel),
    )
    points = filter_slice(
        base_table(filtered_sales, customers, target_brand), selection
    )
    return points.select(
        "seq", "customer_id", "month", "prior_vol", "prior_discount", "target"
    )


def expanded_slice(
    sales: DataFrame,
    customers: DataFrame,
    territory: str,
    subchannel: str,
    target_brand: str = TARGET_BRAND,
) -> DataFrame:
    """Build ``expanded_base_table`` for one territory and subchannel.

    Sales without a customer are excluded, and only customers in that location are expanded.
    """
    in_location = _matches_location(territory, subchannel)
    filtered_sales = _filter_sales_by_customers(
        attributable_sales(sales).drop("month"), customers, in_location
    )
    return expanded_base_table(filtered_sales, customers, target_brand).filter(
        in_location
    )


def normalize_filter_columns(df: DataFrame) -> DataFrame:
    """Convert empty filter values to null, matching how the dashboard reads an export."""
    return df.withColumns({name: F.nullif(F.col(name), F.lit("")) for name in FILTERS})


def non_empty_slices(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Return ``n_rows`` and the first ``seq`` per filter combination in sales with a valid month.

    Duplicates count towards ``n_rows``, so deduplicate the input first if needed.
    """
    first_seq = F.min("seq").alias("seq")
    totals = normalize_filter_columns(
        enriched_totals(valid_month_sales(sales), customers, FILTERS, first_seq)
    )
    return totals.groupBy(*FILTERS).agg(first_seq, F.sum("n_lines").alias("n_rows"))


def filter_options(slice_stats: DataFrame) -> DataFrame:
    """List each filter's values, including null, in order of first appearance.

    The first value is the default. Like the functions below, this takes the output of
    ``non_empty_slices``. It also accepts the rows of a stored base table.
    """
    options = (
        slice_stats.unpivot("seq", list(FILTERS), "column_name", "value")
        .groupBy("column_name", "value")
        .agg(F.min("seq").alias("first_seq"))
    )
    window = Window.partitionBy("column_name").orderBy(
        "first_seq", F.asc_nulls_last("value")
    )
    return options.select(
        "column_name",
        F.row_number().over(window).alias("position"),
        "value",
        "first_seq",
    ).withColumn("is_default", F.col("position") == 1)


def default_slice_summary(slice_stats: DataFrame) -> DataFrame:
    """Return the slice selected by the default filter values, with ``n_rows`` and ``is_empty``.

    The slice is empty if the first sale has a null filter value, because nulls never match.
    """
    defaults = slice_stats.agg(
        *(
            F.min_by(name, F.struct("seq", *asc_nulls_last(name))).alias(name)
            for name in FILTERS
        )
    )
    return _with_row_counts(defaults, slice_stats)


def _with_row_counts(slices: DataFrame, slice_stats: DataFrame) -> DataFrame:
    return slices.join(slice_stats, list(FILTERS), "left").select(
        *FILTERS,
        null_to_zero("n_rows").alias("n_rows"),
        F.isnull("n_rows").alias("is_empty"),
    )


def slice_availability(slice_stats: DataFrame) -> DataFrame:
    """Return ``n_rows`` and ``is_empty`` for every combination of filter values.

    Each filter's values are indexed, and each combination is encoded as a mixed-radix integer
    whose bases are the filter cardinalities. This generates the Cartesian product from a
    distributed range, so only the three cardinalities are collected to the driver.
    """
    slice_stats = materialize(slice_stats.drop("seq"))
    options = (
        slice_stats.unpivot([], list(FILTERS), "filter", "value").dropna().distinct()
    )
    cardinalities = options.agg(
        *(F.count_if(F.col("filter") == name) for name in FILTERS)
    ).first()
    digit = F.row_number().over(Window.partitionBy("filter").orderBy("value")) - 1
    indexed = options.withColumn("digit", digit)

    grid = slice_stats.sparkSession.range(math.prod(cardinalities))
    stride = 1
    for name, cardinality in zip(FILTERS, cardinalities, strict=True):
        values = indexed.filter(F.col("filter") == name).select(
            "digit", F.col("value").alias(name)
        )
        grid = grid.withColumn("digit", F.expr(f"id div {stride} % {cardinality}"))
        grid = grid.join(values, "digit").drop("digit")
        stride *= cardinality
    return _with_row_counts(grid, slice_stats)
