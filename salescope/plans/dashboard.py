"""Publish the dashboard's inputs: the exported base table and the model."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from salescope.models.boosted import BoostingParams
from salescope.plans.export import export_base_table
from salescope.plans.modelling import save_boosted_model
from salescope.schemas import TARGET_BRAND
from salescope.session import run_concurrently


@dataclass(frozen=True)
class DashboardPaths:
    """Input paths for the scoring jobs."""

    export: str
    model: str


def publish_dashboard_inputs(
    sales: DataFrame,
    customers: DataFrame,
    output_dir: str,
    params: BoostingParams = BoostingParams(),
    brand: str = TARGET_BRAND,
) -> DashboardPaths:
    """Export the base table as gzipped CSV and train the boosted model concurrently."""
    export = partial(export_base_table, compression="gzip")
    run_concurrently(
        sales.sparkSession,
        [
            partial(
                save_boosted_model,
                sales,
                customers,
                f"{output_dir}/training",
                params,
                brand,
            ),
            partial(export, sales, customers, f"{output_dir}/export", brand),
        ],
    )
    return DashboardPaths(
        f"{output_dir}/export/base_table", f"{output_dir}/training/model"
    )
