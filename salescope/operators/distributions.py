"""Summary statistics, histograms and extreme values of columns.

These functions make multiple passes to avoid shuffling every value of a numeric column, so
materialize the input first if it is expensive to compute.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType

from salescope.functions.columns import (
    as_column,
    column_name,
    explode_records,
    null_to_zero,
)
from salescope.operators.joins import outer_join_aggregates
from salescope.operators.ordering import top_per_group
from salescope.operators.quantiles import exact_quantiles
from salescope.sources.storage import create_local_df

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

# Sign multiplier that sorts the most extreme value on each side first.
_SIDES = {"smallest": 1, "largest": -1}
_BUCKETS_PER_VALUE = 20


def _columns_of_type(df: DataFrame, dtype: type[DataType]) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, dtype)]


def _unpivot_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    values = F.array(*(as_column(name).cast("double") for name in columns))
    return df.select(F.posexplode(values).alias("column_no", "value")).dropna()


def describe_numeric(df: DataFrame) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact quartiles of each numeric column."""
    num_cols = _columns_of_type(df, NumericType)
    aggs = {
        "n_values": F.count,
        "mean": F.avg,
        "std": F.stddev,
        "min": F.min,
        "max": F.max,
    }
    summaries = explode_records(
        {"column_no": F.lit(index)}
        | {
            label: agg_fn(as_column(name).cast("double"))
            for label, agg_fn in aggs.items()
        }
        for index, name in enumerate(num_cols)
    )
    values = _unpivot_values(df, num_cols).withColumns(
        {"number": F.col("value"), "n_rows": F.lit(1)}
    )
    stats_dfs = [df.select(summaries), exact_quantiles(values, QUARTILES)]
    return outer_join_aggregates(stats_dfs, ["column_no"]).select(
        column_name(num_cols), "n_values", "mean", "std", "min", *QUARTILES, "max"
    )


def describe_text(df: DataFrame) -> DataFrame:
    """Compute the count, distinct count and mode of each string column.

    Ties for the mode resolve to the first value in code point order.
    """
    columns = _columns_of_type(df, StringType)
    values = explode_records(
        {"column_name": F.lit(name), "value": as_column(name)} for name in columns
    )
    counts = df.select(values).dropna().groupBy("column_name", "value").count()
    # Add a zero count per column so that columns with no values still appear in the result.
    zeros = create_local_df(
        df.sparkSession, [(name, None, 0) for name in columns], counts.schema
    )
    return (
        counts.unionByName(zeros)
        .groupBy("column_name")
        .agg(
            F.sum("count").alias("n_values"),
            F.count("value").alias("n_distinct"),
            F.min_by("value", F.struct(-F.col("count"), "value")).alias("top_value"),
            F.nullifzero(F.max("count")).alias("top_count"),
        )
    )


def describe_all(df: DataFrame) -> DataFrame:
    """Union ``describe_text`` and ``describe_numeric``; inapplicable statistics are null."""
    if not _columns_of_type(df, StringType):
        return describe_numeric(df)
    if not _columns_of_type(df, NumericType):
        return describe_text(df)
    return describe_text(df).unionByName(describe_numeric(df), allowMissingColumns=True)


def histograms(df: DataFrame, columns: Sequence[str], bins: int = 10) -> DataFrame:
    """Compute an equal-width histogram of each column, including empty bins.

    The last bin includes the maximum, and a constant column has a single bin.
    """
    values = _unpivot_values(df, columns)
    # One row per column, so it is safe to broadcast.
    ranges = values.groupBy("column_no").agg(
        F.min("value").alias("low"), F.max("value").alias("high")
    )
    low = F.col("low")
    span = F.col("high") - F.col("low")
    index = F.col("bin")
    last_bin = F.when(span > 0, bins - 1).otherwise(0)
    value_bin = F.least(
        F.floor(F.try_divide(bins * (F.col("value") - low), span)), last_bin
    )
    bin_counts = (
        values.join(F.broadcast(ranges), "column_no")
        .groupBy("column_no", "low", "high", value_bin.cast("int").alias("bin"))
        .count()
        .groupBy("column_no", "low", "high")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("bin", "count"))).alias("counts")
        )
    )
    upper_edge = F.when(index < last_bin, low + (index + 1) * span / bins).otherwise(
        F.col("high")
    )
    return bin_counts.withColumn(
        "bin", F.explode(F.sequence(F.lit(0), last_bin))
    ).select(
        column_name(columns),
        "bin",
        (low + index * span / bins).alias("lower_edge"),
        upper_edge.alias("upper_edge"),
        null_to_zero(F.col("counts")[index]).alias("n_rows"),
    )


def extremes(df: DataFrame, columns: Sequence[str], k: int = 10) -> DataFrame:
    """Return the ``k`` smallest and ``k`` largest distinct values of each column, with counts.

    The first pass hashes the values into buckets. Buckets are disjoint, so the ``k``-th smallest
    bucket minimum is an upper bound on the ``k`` smallest values. The maxima bound the largest
    values in the same way. The second pass counts only the values within those bounds.
    """
    values = _unpivot_values(df, columns)
    group_keys = ["column_no", "side"]
    bucket = F.pmod(F.xxhash64("value"), F.lit(_BUCKETS_PER_VALUE * k))
    bucket_extremes = values.groupBy("column_no", bucket.alias("bucket")).agg(
        explode_records(
            {"side": F.lit(side), "end": F.min(sign * F.col("value"))}
            for side, sign in _SIDES.items()
        )
    )
    kth_extreme = F.when(F.col("position") == k, F.col("end"))
    # One row per column. A side with fewer than ``k`` buckets is unbounded.
    bounds = (
        top_per_group(bucket_extremes, group_keys, ["end"], k)
        .groupBy("column_no")
        .agg(
            *(
                F.max(F.when(F.col("side") == side, kth_extreme)).alias(side)
                for side in _SIDES
            )
        )
    )

    def is_within_bound(side: str) -> Column:
        return F.isnull(side) | (_SIDES[side] * F.col("value") <= F.col(side))

    candidates = (
        values.join(F.broadcast(bounds), "column_no")
        .filter(is_within_bound("smallest") | is_within_bound("largest"))
        .groupBy("column_no", "value")
        .agg(F.count("*").alias("n_rows"))
    )
    signed_values = explode_records(
        {"side": F.lit(side), "signed": sign * F.col("value")}
        for side, sign in _SIDES.items()
    )
    ranked = top_per_group(
        candidates.select("*", signed_values), group_keys, ["signed"], k
    )
    return ranked.select(column_name(columns), "side", "position", "value", "n_rows")
