"""Measure distribution drift between stored and incoming data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_SIDES = ("stored", "delivered")


def category_drift(
    stored: DataFrame, incoming: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compare the count and share of each string column's values across the two datasets.

    Null is its own category, and empty strings count as null. ``distance`` is the column's total
    variation distance: the fraction of rows that must change for the distributions to match. If a
    dataset is empty, its shares and the distance are null. Columns must have low cardinality, as
    each column's counts are summed in a single task.
    """
    combined = stored.select(*columns, F.lit("stored").alias("side")).union(
        incoming.select(*columns, F.lit("delivered"))
    )
    counts = (
        combined.unpivot("side", list(columns), "column_name", "value")
        .groupBy("column_name", F.nullif(F.col("value"), F.lit("")).alias("value"))
        .agg(*(F.count_if(F.col("side") == side).alias(f"n_{side}") for side in _SIDES))
    )
    window = Window.partitionBy("column_name")
    shares = counts.withColumns(
        {
            f"{s}_share": F.try_divide(f"n_{s}", F.sum(f"n_{s}").over(window))
            for s in _SIDES
        }
    )
    share_diff = F.abs(F.col("stored_share") - F.col("delivered_share"))
    distance = F.sum(share_diff).over(window) / 2
    return shares.withColumn("distance", F.when(distance > 1, 1.0).otherwise(distance))
