"""Exact quantiles for high-cardinality columns that do not fit in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescope.operators.ordering import BLOCK, BlockedWindow


def exact_quantiles(
    value_counts: DataFrame, probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute ``quantile_lists`` and return each quantile as a named column."""
    quantile_cols = (
        F.col("quantiles")[i].alias(name) for i, name in enumerate(probabilities)
    )
    return quantile_lists(value_counts, list(probabilities.values())).select(
        "column_no", *quantile_cols
    )


def quantile_lists(
    value_counts: DataFrame, probabilities: Sequence[float]
) -> DataFrame:
    """Compute a ``quantiles`` array of ``number`` per ``column_no``, weighted by ``n_rows``.

    Quantile ``p`` is linearly interpolated at the 0-based position ``p * (n - 1)`` of the sorted
    values. Spark's ``percentile`` would collect all of a column's values in one task. Instead,
    values are counted per block, and only the blocks containing a target position are shuffled
    and sorted.
    """
    window = BlockedWindow(value_counts, ["column_no"], ["number"], blocks_per_task=16)
    blocked = window.with_block(value_counts)

    def find_targets(start: Column, end: Column) -> Column:
        """Return the quantile targets that need a value at a position in ``[start, end)``."""
        targets = F.transform(
            F.lit(list(probabilities)),
            lambda p, i: F.struct(
                i.alias("no"), (p * (F.col("n_values") - 1)).alias("place")
            ),
        )
        return F.filter(
            targets, lambda target: (target.place > start - 1) & (target.place < end)
        )

    column_window = Window.partitionBy("column_no")
    start = F.col("start")
    block_ranges = (
        blocked.groupBy("column_no", BLOCK)
        .agg(F.sum("n_rows").alias("size"))
        .withColumn("n_values", F.sum("size").over(column_window))
        .withColumn(
            "start", F.sum("size").over(column_window.orderBy(BLOCK)) - F.col("size")
        )
    )
    # Small enough to broadcast: at most two blocks per column and quantile.
    target_blocks = F.broadcast(
        block_ranges.filter(F.size(find_targets(start, start + F.col("size"))) > 0)
    )

    block_window = Window.partitionBy("column_no", BLOCK).orderBy("number")
    running_count = F.col("reached")
    # A frequent value cannot be split across blocks, so pre-aggregate its rows before the shuffle.
    bounding_values = (
        blocked.join(target_blocks, ["column_no", BLOCK])
        .groupBy("column_no", BLOCK, "start", "n_values", "number")
        .agg(F.sum("n_rows").alias("n_rows"))
        .withColumn("reached", start + F.sum("n_rows").over(block_window))
        .select(
            "column_no",
            "number",
            F.inline(find_targets(running_count - F.col("n_rows"), running_count)),
        )
    )
    lower, upper = F.min("number"), F.max("number")
    return (
        bounding_values.repartition("column_no")
        .groupBy("column_no", "no")
        .agg((lower + F.max(F.col("place") % 1) * (upper - lower)).alias("value"))
        .groupBy("column_no")
        .agg(
            F.sort_array(F.collect_list(F.struct("no", "value"))).value.alias(
                "quantiles"
            )
        )
    )
