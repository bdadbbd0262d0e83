"""Sampling helpers for balancing work across tasks. The samples never affect results."""

from pyspark.sql import DataFrame

from salescope.session import target_partition_count

SAMPLES_PER_TASK = 200


def sample_approx_rows(df: DataFrame, n_rows: int) -> DataFrame:
    """Sample approximately ``n_rows`` rows, or return all rows if there are fewer."""
    return df.sample(min(1.0, n_rows / max(df.count(), 1)), seed=0)


def sample_for_partitioning(keys: DataFrame) -> DataFrame:
    """Collect a sample of narrow rows, scaled to the cluster size, for reuse as ``sample_from``."""
    spark = keys.sparkSession
    sampled = sample_approx_rows(keys, SAMPLES_PER_TASK * target_partition_count(spark))
    return spark.createDataFrame(sampled.toArrow(), keys.schema).coalesce(1)
