"""Approximate queries with bounded error, for inputs too large for exact computation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.operators import sketches
from salescope.operators.evaluation import filter_evaluable_rows
from salescope.sources.tables import read_inputs, read_sales, read_table


def approx_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of volume, revenue and discount per brand."""
    sales = read_sales(spark, data_dir).filter(F.isnotnull("brand"))
    return sketches.approx_quantiles(
        sales, ["vol", "net_rev", "discount"], by=["brand"]
    )


def approx_column_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values in each column of the raw sales."""
    return sketches.approx_column_distincts(read_sales(spark, data_dir).drop("seq"))


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values above roughly 1% frequency in a sales column, such as a skewed customer key."""
    dimensions = read_sales(spark, data_dir).select(
        "customer_id", "ym", "brand", "segment", "remark"
    )
    return sketches.approx_frequent_values(dimensions)


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active customers per territory and subchannel: by month, by year and overall."""
    return sketches.approx_active_customers(*read_inputs(spark, data_dir))


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ROC AUC per model and month."""
    scores = filter_evaluable_rows(read_table(spark, data_dir, "holdout_scores"))
    return sketches.approx_roc_auc(
        scores.filter(F.isnotnull("month")), ["model_name", "month"]
    )
