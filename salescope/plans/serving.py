"""Serve dashboard slices from a precomputed base table."""

from collections.abc import Sequence
from dataclasses import asdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.operators.base_table import base_table
from salescope.operators.slices import (
    FILTERS,
    Slice,
    normalize_filter_columns,
    filter_options,
    filter_slice,
)
from salescope.schemas import TARGET_BRAND, enforce_input_schemas
from salescope.sources.storage import is_complete, create_local_df, write_table

_POINT_COLUMNS = ("seq", "month", "prior_vol", "prior_discount", "target")


def store_base_table(
    sales: DataFrame, customers: DataFrame, output_dir: str, brand: str = TARGET_BRAND
) -> dict[str, DataFrame]:
    """Write the full base table as ``slices``, along with the dashboard's ``filter_options``.

    Rows are sorted by the filter columns, so a slice spans few row groups and Parquet statistics
    let readers skip the rest. Sorting by ``seq`` last lets a very large slice span several tasks.
    """
    table = normalize_filter_columns(
        base_table(*enforce_input_schemas(sales, customers), brand)
    )
    stored = write_table(table.orderBy(*FILTERS, "seq"), f"{output_dir}/slices")
    options = write_table(filter_options(stored), f"{output_dir}/filter_options")
    return {"slices": stored, "filter_options": options}


def read_slice(spark: SparkSession, base_table_dir: str, selection: Slice) -> DataFrame:
    """Read one slice of a stored base table, pushing its filters down to the scan."""
    return filter_slice(_read(spark, f"{base_table_dir}/slices"), selection)


def default_slice(spark: SparkSession, base_table_dir: str) -> Slice:
    """Return the dashboard's default slice: each filter's first value in a stored base table."""
    defaults = _read(spark, f"{base_table_dir}/filter_options").filter("is_default")
    return Slice(
        *map(dict(defaults.select("column_name", "value").collect()).get, FILTERS)
    )


def selection_points(
    spark: SparkSession, base_table_dir: str, selections: Sequence[Slice]
) -> DataFrame:
    """Return each selection's scatter points, 1-based ``selection_no`` and ``n_points`` count.

    A selection with no matching rows returns a single row with null point columns.
    """

    def get_points(selection_no: int, selection: Slice) -> DataFrame:
        points = read_slice(spark, base_table_dir, selection).select(*_POINT_COLUMNS)
        if not (n_points := points.count()):
            points = create_local_df(
                spark, [(None,) * len(_POINT_COLUMNS)], points.schema
            )
        return points.select(
            F.lit(selection_no).alias("selection_no"),
            *(
                F.lit(value).cast("string").alias(name)
                for name, value in asdict(selection).items()
            ),
            F.lit(n_points).cast("bigint").alias("n_points"),
            *_POINT_COLUMNS,
        )

    return reduce(
        DataFrame.union, (get_points(*args) for args in enumerate(selections, start=1))
    )


def _read(spark: SparkSession, path: str) -> DataFrame:
    if not is_complete(spark, path):
        raise FileNotFoundError(f"there is no complete table at {path}")
    return spark.read.parquet(path)
