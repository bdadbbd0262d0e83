"""Approximate aggregations with documented error bounds, for when exact ones are too expensive."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from salescope.functions.columns import as_column, explode_records, null_to_zero
from salescope.functions.months import format_month
from salescope.operators.cleaning import distinct_customer_locations
from salescope.operators.history import attributable_sales
from salescope.operators.roc import auc_aggregates, count_classes
from salescope.session import target_partition_count

# The theta sketch retains the 2**14 smallest hashes. It is exact up to that cardinality, has a
# standard error of 0.8% above it, and is deterministic for a given set of values.
_THETA_LOG_SIZE = 14


def _group_input_splits(df: DataFrame, by: Sequence[str] = ()) -> GroupedData:
    """Group input splits for two-stage aggregation, so no single task merges every sketch.

    Each split is sketched in its own task. The first stage merges sketches within each group, and
    the second merges the groups. The number of groups scales with cluster size, not data size.
    """
    group_id = F.spark_partition_id() % target_partition_count(df.sparkSession)
    return df.withColumn("_group", group_id).groupBy(*by, "_group")


def _fill_missing_column_stats(df: DataFrame, stats: DataFrame) -> DataFrame:
    """Return stats per ``column_name`` in schema order, filled with 0 for an empty table."""
    names = df.sparkSession.tvf.posexplode(F.lit(df.columns)).toDF(
        "position", "column_name"
    )
    return (
        names.join(stats, "column_name", "left")
        .fillna(0)
        .orderBy("position")
        .drop("position")
    )


def _distinct_sketch(value: Column) -> Column:
    """Build a theta sketch of non-null values, hashed first so empty strings are not skipped."""
    return F.theta_sketch_agg(
        F.when(value.isNotNull(), F.xxhash64(value)), _THETA_LOG_SIZE
    )


def approx_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    percentiles: Sequence[int] = (5, 25, 50, 75, 95),
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate percentiles per column and group to within a normalized ``rank_error``.

    The KLL sketch is randomized. It is sized so that this bound exceeds six standard errors.
    """
    sketch_size = math.ceil(8 / rank_error)
    sketches = explode_records(
        {
            "column_name": F.lit(name),
            "n_values": F.count(as_column(name)),
            "sketch": F.kll_sketch_agg_double(
                as_column(name).cast("double"), sketch_size
            ),
        }
        for name in columns
    )
    ranks = F.lit([percentile / 100 for percentile in percentiles])
    quantiles = F.kll_sketch_get_quantile_double(
        F.kll_merge_agg_double("sketch", sketch_size), ranks
    )
    return (
        _group_input_splits(df, by)
        .agg(sketches)
        .filter(F.col("n_values") > 0)
        .groupBy(*by, "column_name")
        .agg(F.sum("n_values").alias("n_values"), quantiles.alias("values"))
        .select("*", F.posexplode("values").alias("place", "value"))
        .withColumn("pct", F.lit(list(percentiles))[F.col("place")])
        .select(*by, "column_name", "pct", "n_values", "value")
    )


def approx_column_distincts(df: DataFrame) -> DataFrame:
    """Compute each column's exact non-null count and approximate distinct count."""
    sketches = explode_records(
        {
            "column_name": F.lit(name),
            "n_values": F.count(as_column(name)),
            "sketch": _distinct_sketch(as_column(name)),
        }
        for name in df.columns
    )
    n_distinct = F.theta_sketch_estimate(F.theta_union_agg("sketch", _THETA_LOG_SIZE))
    by_column = _group_input_splits(df).agg(sketches).groupBy("column_name")
    stats = by_column.agg(
        F.sum("n_values").alias("n_values"), n_distinct.alias("n_distinct")
    )
    return _fill_missing_column_stats(df, stats)


def approx_frequent_values(df: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return each column's frequent values (heavy hitters) as strings, with estimated counts.

    All values in more than ``min_share`` of the rows are included, and none in fewer than half
    that. The sketch error is below ``min_share / 8``, so the cutoff is set between these bounds.
    """
    top_k = math.ceil(2 / min_share)
    max_tracked = math.ceil(32 / min_share)
    sketches = explode_records(
        {
            "column_name": F.lit(name),
            "table_rows": F.count("*"),
            "sketch": F.call_function(
                "approx_top_k_accumulate",
                as_column(name).cast("string"),
                F.lit(max_tracked),
            ),
        }
        for name in df.columns
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), F.lit(max_tracked)
    )
    top_items = F.call_function("approx_top_k_estimate", merged_sketch, F.lit(top_k))
    by_column = _group_input_splits(df).agg(sketches).groupBy("column_name")
    stats = by_column.agg(
        F.sum("table_rows").alias("table_rows"), top_items.alias("top")
    )
    candidates = stats.select(
        "column_name", "table_rows", F.inline("top").alias("value", "n_rows")
    )
    is_frequent = F.col("n_rows") > 0.75 * min_share * F.col("table_rows")
    return candidates.filter(F.isnotnull("value") & is_frequent).drop("table_rows")


def approx_active_customers(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Estimate active customers per territory and subchannel, by month, by year and overall.

    Sales are deduplicated to customer-months before the join to avoid skew from high-volume
    customers. Yearly and overall estimates are computed by merging the monthly sketches.
    """
    customer_months = (
        attributable_sales(sales).select("customer_id", "month").distinct()
    )
    monthly_sketches = (
        customer_months.join(distinct_customer_locations(customers), "customer_id")
        .groupBy("territory", "subchannel", "month")
        .agg(_distinct_sketch(F.col("customer_id")).alias("sketch"))
    )
    periods = F.array(format_month(), F.date_format("month", "yyyy"), F.lit("all"))
    merged_sketch = F.theta_union_agg("sketch", _THETA_LOG_SIZE)
    return (
        monthly_sketches.withColumn("period", F.explode(periods))
        .groupBy("territory", "subchannel", "period")
        .agg(F.theta_sketch_estimate(merged_sketch).alias("n_customers"))
    )


def approx_roc_auc(
    scores: DataFrame, by: Sequence[str] = (), bins: int = 1024
) -> DataFrame:
    """Estimate ROC AUC from a histogram of scores in [0, 1].

    Scores in the same bin are treated as ties, so the error is at most half the fraction of
    positive-negative pairs whose scores are unequal but less than ``1 / bins`` apart.
    """
    histogram = count_classes(
        scores, [*by, F.floor(F.col("score") * bins).alias("bin")]
    )
    window = Window.partitionBy(*by).orderBy(F.desc("bin"))
    positives_above = F.sum("positives").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    ranked = histogram.withColumn("positives_above", null_to_zero(positives_above))
    return ranked.groupBy(*by).agg(*auc_aggregates())
