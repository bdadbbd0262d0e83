"""Data for the volume vs. revenue scatter plot: all points, binned counts, or a sample."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.functions.bands import discount_band
from salescope.functions.columns import seeded_uniform
from salescope.functions.discounts import discount_rate
from salescope.operators.ordering import top_per_group

_POINT_COLUMNS = ("seq", "vol", "net_rev", "discount_band")


def _with_discount_band(sales: DataFrame) -> DataFrame:
    return sales.withColumn("discount_band", discount_band(discount_rate()))


def _prepare_plot_data(sales: DataFrame) -> DataFrame:
    return _with_discount_band(
        sales.filter(F.isnotnull("vol") & F.isnotnull("net_rev"))
    )


def volume_revenue_points(sales: DataFrame) -> DataFrame:
    """Return the volume, revenue and discount band of every row."""
    return _with_discount_band(sales).select(*_POINT_COLUMNS)


def volume_revenue_density(
    sales: DataFrame, vol_step: float = 1.0, revenue_step: float = 1_000_000.0
) -> DataFrame:
    """Count sales per discount band and grid cell, binning each axis as ``floor(value / step)``."""
    return (
        _prepare_plot_data(sales)
        .groupBy(
            "discount_band",
            F.floor(F.col("vol") / vol_step).alias("vol_cell"),
            F.floor(F.col("net_rev") / revenue_step).alias("revenue_cell"),
        )
        .agg(F.count("*").alias("n_sales"))
    )


def volume_revenue_sample(
    distinct_sales: DataFrame, size: int = 1000, seed: int = 0
) -> DataFrame:
    """Return a reproducible stratified sample of up to ``size`` sales per discount band.

    The sampling key depends only on the seed and the sale's values, so the sample is independent
    of input order and partitioning.
    """
    sample_key = seeded_uniform(distinct_sales.drop("seq").columns, seed)
    points = _prepare_plot_data(distinct_sales).select(
        *_POINT_COLUMNS, sample_key.alias("lot")
    )
    sampled = top_per_group(points, ["discount_band"], ["lot", "seq"], size)
    # Safe to broadcast: one row per discount band, and there are only seven bands.
    band_sizes = points.groupBy("discount_band").agg(F.count("seq").alias("band_size"))
    return sampled.join(F.broadcast(band_sizes), "discount_band").select(
        *_POINT_COLUMNS, "band_size"
    )
