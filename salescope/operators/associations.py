"""Pairwise association measures between the columns of a table."""

from collections.abc import Sequence
from functools import reduce
from itertools import combinations, permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.functions.columns import as_column, explode_records, null_to_zero
from salescope.schemas import STRING, schema_of
from salescope.sources.storage import create_local_df

_PAIR = ("column_a", "column_b")


def associations(
    df: DataFrame, num_cols: Sequence[str], cat_cols: Sequence[str]
) -> DataFrame:
    """Compute each ordered column pair's association over the ``n_rows`` where both are non-null.

    Numeric pairs use ``pearson`` correlation. Categorical pairs use the ``uncertainty``
    coefficient, the fraction of ``column_a``'s entropy explained by ``column_b``. Mixed pairs use
    the ``correlation_ratio``. ``value`` is null where a constant column leaves it undefined.

    ``df`` is scanned once per pair type, so materialize it first if it is expensive to compute.
    """
    results = []
    if len(num_cols) > 1:
        results.append(_add_reverse_pairs(_pearson(df, num_cols)))
    if len(cat_cols) > 1:
        results.append(_uncertainty(df, cat_cols))
    if num_cols and cat_cols:
        results.append(_add_reverse_pairs(_correlation_ratio(df, num_cols, cat_cols)))
    if not results:
        raise ValueError("associations need at least two columns")

    measure_by_numeric_count = ("uncertainty", "correlation_ratio", "pearson")
    pairs = create_local_df(
        df.sparkSession,
        (
            (a, b, measure_by_numeric_count[(a in num_cols) + (b in num_cols)])
            for a, b in permutations([*num_cols, *cat_cols], 2)
        ),
        schema_of(column_a=STRING, column_b=STRING, measure=STRING),
    )
    return pairs.join(
        reduce(DataFrame.unionByName, results), list(_PAIR), "left"
    ).select(*_PAIR, "measure", null_to_zero("n_rows").alias("n_rows"), "value")


def _add_reverse_pairs(pairs: DataFrame, value_of_reverse: str = "value") -> DataFrame:
    a, b = map(F.col, _PAIR)
    forward = {"column_a": a, "column_b": b, "value": F.col("value")}
    reverse = {"column_a": b, "column_b": a, "value": F.col(value_of_reverse)}
    return pairs.select(explode_records([forward, reverse]), "n_rows")


def _is_non_constant(value: Column) -> Column:
    """Check whether a column varies. Uses min and max, as variance is subject to rounding error."""
    return F.min(value) < F.max(value)


def _pearson(df: DataFrame, num_cols: Sequence[str]) -> DataFrame:
    def correlate_pair(a: str, b: str) -> dict[str, Column]:
        x, y = as_column(a), as_column(b)
        non_null = x.isNotNull() & y.isNotNull()
        is_defined = _is_non_constant(F.when(non_null, x)) & _is_non_constant(
            F.when(non_null, y)
        )
        # ``corr`` raises on a constant column even inside ``when``, but ``regr_r2`` does not.
        correlation = F.signum(F.covar_pop(x, y)) * F.sqrt(F.regr_r2(x, y))
        return {
            "column_a": F.lit(a),
            "column_b": F.lit(b),
            "n_rows": F.count_if(non_null),
            "value": F.when(is_defined, correlation),
        }

    return df.select(
        explode_records(correlate_pair(a, b) for a, b in combinations(num_cols, 2))
    )


def _correlation_ratio(
    df: DataFrame, num_cols: Sequence[str], cat_cols: Sequence[str]
) -> DataFrame:
    """Compute the ratio from moments per category combination, to avoid exploding input rows."""
    aggs = {
        "n": F.count,
        "mean": F.avg,
        "variance": F.var_pop,
        "low": F.min,
        "high": F.max,
    }
    numeric_stats = explode_records(
        {"column_b": F.lit(name)}
        | {
            label: agg_fn(as_column(name).cast("double"))
            for label, agg_fn in aggs.items()
        }
        for name in num_cols
    )
    category_values = explode_records(
        {"column_a": F.lit(name), "category": as_column(name).cast("string")}
        for name in cat_cols
    )
    group_stats = (
        df.groupBy(*map(as_column, cat_cols))
        .agg(numeric_stats)
        .select(category_values, "column_b", *aggs)
        .filter(F.isnotnull("category") & (F.col("n") > 0))
    )
    n = F.col("n")
    deviation = F.col("mean") - F.col("grand_mean")
    # One row per column pair, so it is safe to broadcast.
    means = group_stats.groupBy(*_PAIR).agg(
        (F.sum(n * F.col("mean")) / F.sum(n)).alias("grand_mean")
    )
    category_stats = (
        group_stats.join(F.broadcast(means), list(_PAIR))
        .groupBy(*_PAIR, "category")
        .agg(
            F.sum(n).alias("n"),
            (F.sum(n * deviation) ** 2 / F.sum(n)).alias("between"),
            F.sum(n * (F.col("variance") + deviation * deviation)).alias("total"),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
        )
    )
    ratio = F.sqrt(F.try_divide(F.sum("between"), F.sum("total")))
    return category_stats.groupBy(*_PAIR).agg(
        F.sum(n).alias("n_rows"),
        F.when(F.min("low") < F.max("high"), ratio).alias("value"),
    )


def _uncertainty(df: DataFrame, cat_cols: Sequence[str]) -> DataFrame:
    value_pairs = explode_records(
        {
            "column_a": F.lit(a),
            "column_b": F.lit(b),
            "a": as_column(a).cast("string"),
            "b": as_column(b).cast("string"),
        }
        for a, b in combinations(cat_cols, 2)
    )
    pair_counts = (
        df.groupBy(*map(as_column, cat_cols))
        .agg(F.count("*").alias("_n"))
        .select(value_pairs, "_n")
        .dropna()
    )
    # Compute joint and marginal counts. In a marginal row, the other column is null.
    grouping_sets = [[*_PAIR, "a", "b"], [*_PAIR, "a"], [*_PAIR, "b"]]
    counts = pair_counts.groupingSets(grouping_sets, *_PAIR, "a", "b").agg(
        F.sum("_n").alias("n")
    )
    a_only, b_only = F.isnull("b"), F.isnull("a")
    n_rows = F.sum(F.when(a_only, F.col("n")))

    def entropy(condition: Column) -> Column:
        return (
            F.log(n_rows) - F.sum(F.when(condition, F.col("n") * F.log("n"))) / n_rows
        )

    mutual_info = F.greatest(
        entropy(a_only) + entropy(b_only) - entropy(~a_only & ~b_only), F.lit(0.0)
    )

    def theils_u(marginal: Column) -> Column:
        return F.when(
            F.count_if(marginal) > 1, F.try_divide(mutual_info, entropy(marginal))
        )

    pairs = counts.groupBy(*_PAIR).agg(
        n_rows.alias("n_rows"),
        theils_u(a_only).alias("value"),
        theils_u(b_only).alias("reverse"),
    )
    return _add_reverse_pairs(pairs, value_of_reverse="reverse")
