"""Ranking, running totals and top-k selection for groups that may be too large for one task."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from salescope.functions.columns import ColumnOrName, as_column, null_to_zero
from salescope.operators.joins import null_safe_join
from salescope.operators.sampling import sample_approx_rows
from salescope.session import target_partition_count
from salescope.sources.storage import materialize

BLOCK = "_block"

_SAMPLES_PER_BLOCK = 16
_MAX_BLOCKS = 2**16


def asc_nulls_last(column: ColumnOrName) -> list[Column]:
    """Return sort keys for ascending order with nulls last."""
    return [as_column(column).isNull(), as_column(column)]


def desc_nulls_last(column: ColumnOrName) -> list[Column]:
    """Return sort keys for descending order with nulls last. The column must be numeric."""
    return asc_nulls_last(-as_column(column))


class BlockedWindow:
    """A skew-tolerant equivalent of ``Window.partitionBy(by).orderBy(order)``.

    A regular window sorts each partition in a single task. This class range-partitions rows on
    ``(by, order)`` into blocks of roughly equal size. Window functions run within each block, and
    cross-block state comes from a summary with at most two rows per block.

    Block boundaries are sampled once from ``sample_from``, which may be the input table or a
    cheaper one with a similar key distribution. They affect task balance but never the result,
    and are embedded in the plan as literals, so they are stable across task retries. Keys sort
    ascending with nulls first; see ``asc_nulls_last`` and ``desc_nulls_last`` for other orders.
    """

    def __init__(
        self,
        sample_from: DataFrame,
        by: Sequence[str],
        order: Sequence[ColumnOrName],
        blocks_per_task: int = 4,
    ):
        self._spark = sample_from.sparkSession
        self._by = list(by)
        self._order = [as_column(key) for key in order]
        self._key = F.struct(
            *by, *(key.alias(f"_key_{i}") for i, key in enumerate(self._order))
        )
        self._within_block = Window.partitionBy(*by, BLOCK).orderBy(*self._order)
        self._across_blocks = Window.partitionBy(*by).orderBy(BLOCK)

        keys = sample_from.select(self._key.alias("key"))
        target_blocks = min(
            blocks_per_task * target_partition_count(self._spark), _MAX_BLOCKS
        )
        self._key_type = keys.schema["key"].dataType
        self._cuts = _evenly_spaced_keys(keys, 2 ** math.ceil(math.log2(target_blocks)))

    def with_block(self, df: DataFrame) -> DataFrame:
        """Add a ``BLOCK`` ID, non-decreasing in sort order, by binary search over the boundaries.

        The other methods call this automatically. Calling it first lets them share a shuffle.
        """
        if BLOCK in df.columns:
            return df
        blocked = df.withColumns({"_key": self._key, BLOCK: F.lit(0)})
        # One projection per search step supports codegen; a higher-order function would not.
        stride = len(self._cuts)
        while stride > 1:
            midpoint = self._constant(self._cuts[stride // 2 :: stride])[F.col(BLOCK)]
            in_upper_half = F.when(F.col("_key") >= midpoint, 1).otherwise(0)
            blocked = blocked.withColumn(BLOCK, 2 * F.col(BLOCK) + in_upper_half)
            stride //= 2
        return blocked.drop("_key")

    def with_totals(
        self,
        df: DataFrame,
        before: Mapping[str, ColumnOrName],
        overall: Mapping[str, ColumnOrName] | None = None,
    ) -> DataFrame:
        """Add sums over the group's preceding rows (``before``) or all its rows (``overall``).

        Both arguments map output column names to the values to sum. An empty sum is 0.
        """
        amounts = {**before, **(overall or {})}

        def sum_over(window: WindowSpec, name: str, amount: ColumnOrName) -> Column:
            end = -1 if name in before else Window.unboundedFollowing
            return null_to_zero(
                F.sum(amount).over(window.rowsBetween(Window.unboundedPreceding, end))
            )

        def combine_totals(name: str) -> Column:
            local_sum = sum_over(self._within_block, name, amounts[name])
            carried_sum = F.col("_carried")[name]
            return (
                null_to_zero(carried_sum) + local_sum
                if name in before
                else F.coalesce(carried_sum, local_sum)
            )

        block_sums = self._block_summary(
            df, *(F.sum(amounts[name]).alias(name) for name in amounts)
        )
        cross_block_sums = [
            sum_over(self._across_blocks, name, name).alias(name) for name in amounts
        ]
        summary = block_sums.select(
            *self._by, BLOCK, F.struct(*cross_block_sums).alias("_carried")
        )
        return self._windowed(
            df, summary, {name: combine_totals(name) for name in amounts}
        )

    def row_number(self, df: DataFrame, name: str) -> DataFrame:
        """Add a 1-based row number within each group, as a bigint."""
        return self.with_totals(df, before={name: F.lit(1)}).withColumn(
            name, F.col(name) + 1
        )

    def with_neighbours(self, df: DataFrame, value: Column) -> DataFrame:
        """Add the lag and lead of a non-null ``value`` as ``previous`` and ``next``."""
        edge_values = self._block_summary(
            df,
            F.min_by(value, self._key).alias("first"),
            F.max_by(value, self._key).alias("last"),
        ).select(
            *self._by,
            BLOCK,
            F.lag("last").over(self._across_blocks).alias("previous"),
            F.lead("first").over(self._across_blocks).alias("next"),
        )
        neighbours = {
            "previous": F.coalesce(F.lag(value).over(self._within_block), "previous"),
            "next": F.coalesce(F.lead(value).over(self._within_block), "next"),
        }
        return self._windowed(df, edge_values, neighbours)

    def _block_summary(self, df: DataFrame, *aggregates: Column) -> DataFrame:
        """Aggregate per block for groups that contain a boundary; only these can span blocks."""
        if self._by:
            boundaries = self._spark.tvf.inline(self._constant(self._cuts))
            boundary_groups = boundaries.select(*self._by).distinct()
            df = null_safe_join(df, F.broadcast(boundary_groups), self._by, "inner")
        return self.with_block(df).groupBy(*self._by, BLOCK).agg(*aggregates)

    def _windowed(
        self, df: DataFrame, summary: DataFrame, new_cols: dict[str, Column]
    ) -> DataFrame:
        joined = null_safe_join(
            self.with_block(df), F.broadcast(summary), [*self._by, BLOCK], "left"
        )
        return joined.select(
            *map(as_column, df.columns), *(c.alias(n) for n, c in new_cols.items())
        )

    def _constant(self, keys: Sequence[str]) -> Column:
        return F.from_json(F.lit(f"[{','.join(keys)}]"), ArrayType(self._key_type))


def _evenly_spaced_keys(keys: DataFrame, count: int) -> list[str]:
    """Return ``count`` ascending JSON keys that split a fixed-size sample into equal ranges."""
    sample = sample_approx_rows(keys, count * _SAMPLES_PER_BLOCK)
    sorted_sample = sample.agg(F.sort_array(F.collect_list("key")).alias("keys"))
    boundaries = F.transform(
        F.sequence(F.lit(0), F.lit(count - 1)),
        lambda i: F.to_json(F.col("keys")[(i / count * F.size("keys")).cast("int")]),
    )
    return sorted_sample.select(F.when(F.size("keys") > 0, boundaries)).first()[0] or []


def top_per_group(
    df: DataFrame, by: Sequence[str], order: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based ``position``.

    For ``k`` up to ``windowGroupLimitThreshold``, Spark applies the limit in each task before the
    shuffle. Above it, a regular window would send each whole group to one task, so
    ``BlockedWindow`` is used instead.
    """
    if k <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        window = Window.partitionBy(*by).orderBy(*order)
        ranked = df.withColumn("position", F.row_number().over(window))
    else:
        ranked = number_rows(df, by, order)
    top_k = ranked.filter(F.col("position") <= k)
    return top_k.withColumn("position", F.col("position").cast("int"))


def number_rows(
    df: DataFrame, by: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Add a ``position`` row number within groups of any size, computing ``df`` only once."""
    materialized = materialize(df)
    return BlockedWindow(materialized, by, order).row_number(materialized, "position")


def sort_by_measure(
    report: DataFrame, measure: str, key: str, ascending: bool = True
) -> DataFrame:
    """Sort a report with one row per category and add a 1-based ``position``; ``key`` breaks ties."""
    order = [
        F.asc_nulls_last(measure) if ascending else F.desc_nulls_last(measure),
        key,
    ]
    position = F.row_number().over(Window.orderBy(*order))
    return report.withColumn("position", position).orderBy("position")


def first_rows(df: DataFrame, order: Sequence[ColumnOrName], n: int = 1) -> DataFrame:
    """Return the first ``n`` rows in the given order, without a full sort."""
    return df.orderBy(*order).limit(n)
