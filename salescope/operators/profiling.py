"""Exact column profiles of any flat table."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType, StructField

from salescope.functions.columns import (
    as_column,
    column_name,
    explode_records,
    null_to_zero,
    total,
)
from salescope.operators.joins import outer_join_aggregates
from salescope.operators.ordering import top_per_group
from salescope.operators.quantiles import exact_quantiles
from salescope.session import small_tasks
from salescope.sources.storage import materialize, create_local_df

PERCENTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}

_BUCKETS = 1024


@dataclass(frozen=True)
class AlertLimits:
    """Thresholds above which ``Profile.alerts`` flags a column."""

    distinct_texts: int = 50
    missing_share: float = 0.01
    zero_share: float = 0.01
    skewness: float = 20.0


def _typed_value_fields(column_index: int, field: StructField) -> dict[str, Column]:
    """Map a column's value to typed fields. ``whole`` avoids precision loss for large integers."""
    value = as_column(field.name)
    data_type = field.dataType
    is_numeric = isinstance(data_type, NumericType)
    null = F.lit(None)
    return {
        "column_no": F.lit(column_index),
        "text": (null if is_numeric else value).cast("string"),
        "whole": (value if isinstance(data_type, IntegralType) else null).cast(
            "bigint"
        ),
        "number": F.nanvl((value if is_numeric else null).cast("double"), null),
    }


def _is_missing() -> Column:
    return F.isnull("text") & F.isnull("number")


def _count_rows_where(condition: Column) -> Column:
    return total(F.when(condition, F.col("n_rows")))


class Profile:
    """Per-column statistics derived from a single materialized table of value counts.

    The input is scanned once, regardless of the number of columns or reports. A dominant value
    aggregates to one row of the value counts, so it causes no skew. Every DataFrame broadcast in
    this class has one row per column.
    """

    def __init__(self, df: DataFrame):
        fields = list(enumerate(df.schema))
        self._name = column_name(df.columns)
        self._is_numeric = F.col("column_no").isin(
            [i for i, field in fields if isinstance(field.dataType, NumericType)]
        )
        unpivoted = df.select(
            explode_records(_typed_value_fields(i, field) for i, field in fields)
        )
        value_counts = unpivoted.groupBy(unpivoted.columns).agg(
            F.count("*").alias("n_rows")
        )
        with small_tasks(df):
            self._counts = materialize(value_counts)
        self._numbers = self._counts.filter(F.isnotnull("number")).drop("text", "whole")
        # Zero-count placeholder rows ensure every column is reported, even for an empty table.
        placeholders = [(i, None, None, None, 0) for i, _ in fields]
        self._blanks = create_local_df(
            df.sparkSession, placeholders, self._counts.schema
        )

    def _moments(self) -> DataFrame:
        """Compute counts, min, max and moments; two passes avoid precision loss for large means."""
        value, weight = F.col("number"), F.col("n_rows")
        # Use a constant column's value as its mean to avoid rounding error in the deviations.
        mean = F.when(F.min(value) == F.max(value), F.min(value)).otherwise(
            F.sum(value * weight) / F.sum(weight)
        )
        means = self._numbers.groupBy("column_no").agg(mean.alias("mean"))
        deviation = value - F.col("mean")
        squared_deviation = deviation * deviation
        aggregates = (
            self._counts.unionByName(self._blanks)
            .join(F.broadcast(means), "column_no", "left")
            .groupBy("column_no")
            .agg(
                _count_rows_where(_is_missing()).alias("n_missing"),
                _count_rows_where(~_is_missing()).alias("n_values"),
                F.count_if(~_is_missing()).alias("n_distinct"),
                F.when(self._is_numeric, _count_rows_where(value == 0)).alias("n_zero"),
                F.when(self._is_numeric, _count_rows_where(value < 0)).alias(
                    "n_negative"
                ),
                F.sum(value * weight).alias("total"),
                F.max("mean").alias("mean"),
                F.min(value).alias("min"),
                F.max(value).alias("max"),
                F.sum(weight * squared_deviation).alias("squares"),
                F.sum(weight * squared_deviation * deviation).alias("cubes"),
                F.sum(weight * squared_deviation * squared_deviation).alias("fourths"),
            )
        )
        n = F.col("n_values").cast("double")
        sum_squares = F.col("squares")
        skewness = F.try_divide(F.sqrt(n) * F.col("cubes"), sum_squares**1.5)
        excess_kurtosis = (
            F.try_divide(n * F.col("fourths"), sum_squares * sum_squares) - 3
        )
        return aggregates.withColumns(
            {
                "variance": F.when(n > 1, sum_squares / (n - 1)),
                "skewness": F.when(n > 2, skewness * F.sqrt(n * (n - 1)) / (n - 2)),
                "kurtosis": F.when(
                    n > 3,
                    ((n + 1) * excess_kurtosis + 6) * (n - 1) / ((n - 2) * (n - 3)),
                ),
            }
        )

    def statistics(self) -> DataFrame:
        """Return missing and distinct counts, plus moments and percentiles for numeric columns.

        Variance, skewness and excess kurtosis are bias-corrected for sample size.
        """
        percentiles = exact_quantiles(self._numbers, PERCENTILES)
        return outer_join_aggregates(
            [self._moments(), percentiles], ["column_no"]
        ).select(
            self._name,
            *("n_missing", "n_distinct", "n_zero", "n_negative"),
            *("total", "mean", "variance", "min", "max"),
            (F.col("max") - F.col("min")).alias("value_range"),
            *PERCENTILES,
            (F.col("p75") - F.col("p25")).alias("iqr"),
            *("skewness", "kurtosis"),
        )

    def frequencies(self, k: int = 10) -> DataFrame:
        """Return each column's ``k`` most frequent values and their shares of all rows.

        Ties are broken by ascending value. Strings and integers are reported in ``value_text``,
        and other numeric types in ``value_number``.

        Values are hashed into buckets to prune candidates before sorting. Buckets are disjoint,
        so a value whose count is below the k-th largest per-bucket maximum cannot be in the top k.
        """
        bucket = F.pmod(F.xxhash64("text", "whole", "number"), F.lit(_BUCKETS))
        max_count = F.max(F.when(~_is_missing(), F.col("n_rows")))
        kth_max_count = F.get(F.sort_array(F.collect_list("peak"), asc=False), k - 1)
        thresholds = (
            self._counts.groupBy("column_no", bucket.alias("bucket"))
            .agg(F.sum("n_rows").alias("n_rows"), max_count.alias("peak"))
            .groupBy("column_no")
            .agg(
                F.sum("n_rows").alias("table_rows"),
                null_to_zero(kth_max_count).alias("least"),
            )
        )
        candidates = self._counts.join(F.broadcast(thresholds), "column_no").filter(
            ~_is_missing() & (F.col("n_rows") >= F.col("least"))
        )
        order = [-F.col("n_rows"), "number", "whole", "text"]
        return top_per_group(candidates, ["column_no"], order, k).select(
            self._name,
            "position",
            F.coalesce("text", F.col("whole").cast("string")).alias("value_text"),
            F.when(F.isnull("whole"), F.col("number")).alias("value_number"),
            "n_rows",
            (F.col("n_rows") / F.col("table_rows")).alias("share"),
        )

    def alerts(self, limits: AlertLimits = AlertLimits()) -> DataFrame:
        """Return one row per column and triggered alert, with the observed metric value."""
        n_rows = F.col("n_values") + F.col("n_missing")
        n_distinct = F.col("n_distinct")
        missing_share = F.try_divide("n_missing", n_rows)
        zero_share = F.try_divide("n_zero", n_rows)
        is_text = ~self._is_numeric
        checks = {
            "constant": (n_distinct, n_distinct == 1),
            "unique": (n_distinct, (n_distinct == n_rows) & (n_rows > 1)),
            "high_cardinality": (
                n_distinct,
                is_text & (n_distinct > limits.distinct_texts),
            ),
            "missing": (missing_share, missing_share > limits.missing_share),
            "zeros": (zero_share, zero_share > limits.zero_share),
            "skewed": (F.col("skewness"), F.abs("skewness") > limits.skewness),
        }
        check_results = explode_records(
            {
                "alert": F.lit(alert),
                "observed": F.when(condition, observed).cast("double"),
            }
            for alert, (observed, condition) in checks.items()
        )
        return (
            self._moments()
            .select(self._name, check_results)
            .filter(F.isnotnull("observed"))
        )
