"""Command-line interface: ``python -m salescope JOB --data DIR --output DIR``.

Each job below is a subcommand, and its keyword-only parameters are that subcommand's options.
"""

import argparse
import inspect
from collections.abc import Callable, Sequence
from typing import get_args

from pyspark.sql import SparkSession

from salescope.models.boosted import BoostingParams
from salescope.models.tracking import RunStore
from salescope.operators.slices import Slice
from salescope.plans import (
    exploration,
    export,
    ingest,
    modelling,
    scoring,
    selection,
    serving,
    versioning,
)
from salescope.plans.training_data import IncrementalTrainingTable, build_training_table
from salescope.schemas import TARGET_BRAND
from salescope.session import build_session
from salescope.sources.storage import write_table
from salescope.sources.tables import (
    read_customers,
    read_inputs,
    read_sales,
    stream_table,
)
from salescope.sources.workbooks import DATA_SHEET
from salescope.streaming.sales import start_customer_scoring, start_territory_summary
from salescope.streaming.workbooks import start_workbook_ingest


def explore(
    spark: SparkSession,
    *,
    sales: str,
    customers: str,
    output: str,
    keep_extra_columns: bool = False,
    profile: bool = False,
) -> None:
    """Build enriched sales and business reports from sales and customer workbooks."""
    exploration.explore_workbooks(
        sales, customers, output, keep_extra_columns=keep_extra_columns, profile=profile
    )


def version_workbooks(
    spark: SparkSession, *, sales: str, customers: str, output: str
) -> None:
    """Record each workbook's checksum and store the files, deduplicated by content."""
    versioning.version_workbooks({"sales": sales, "customers": customers}, output)


def merge_sales(
    spark: SparkSession,
    *,
    data: str,
    workbooks: str,
    output: str,
    sheet: str = DATA_SHEET,
) -> None:
    """Merge new sales from a directory of workbooks into the existing sales."""
    ingest.merge_sales_workbooks(read_sales(spark, data), workbooks, output, sheet)[
        "report"
    ].show()


def upsert_customers(
    spark: SparkSession, *, data: str, workbooks: str, output: str
) -> None:
    """Upsert customer records from a directory of workbooks."""
    ingest.upsert_customer_workbooks(read_customers(spark, data), workbooks, output)


def validate(spark: SparkSession, *, data: str, output: str) -> None:
    """Quarantine sales records that fail validation."""
    exploration.validate_sales(*read_inputs(spark, data), output)[
        "problem_counts"
    ].show()


def profile(spark: SparkSession, *, data: str, output: str) -> None:
    """Write a full data profile of the enriched sales."""
    exploration.profile_sales(*read_inputs(spark, data), output)


def export_table(
    spark: SparkSession, *, data: str, output: str, brand: str = TARGET_BRAND
) -> None:
    """Export the analytical base table as CSV."""
    export.export_base_table(*read_inputs(spark, data), output, brand)


def export_workbooks(
    spark: SparkSession,
    *,
    sales: str,
    customers: str,
    output: str,
    sheet: str = DATA_SHEET,
    brand: str = TARGET_BRAND,
) -> None:
    """Build the analytical base table from sales and customer workbooks and export it as CSV."""
    export.export_base_table_from_workbooks(sales, customers, output, sheet, brand)


def store_table(
    spark: SparkSession, *, data: str, output: str, brand: str = TARGET_BRAND
) -> None:
    """Write the base table and its filter lists for querying by slice."""
    serving.store_base_table(*read_inputs(spark, data), output, brand)


def slice_points(
    spark: SparkSession,
    *,
    stored: str,
    output: str,
    territory: str,
    subchannel: str,
    brand: str = TARGET_BRAND,
) -> None:
    """Write the scatter plot points for one slice of a stored base table."""
    points_df = serving.selection_points(
        spark, stored, [Slice(territory, subchannel, brand)]
    )
    write_table(points_df, f"{output}/points")


def refresh_training(
    spark: SparkSession, *, data: str, output: str, brand: str = TARGET_BRAND
) -> None:
    """Incrementally update the training table with sales added since the last run."""
    sales, customers = read_inputs(spark, data)
    IncrementalTrainingTable(customers, output, brand).apply(sales)


def train_logistic(
    spark: SparkSession, *, data: str, output: str, brand: str = TARGET_BRAND
) -> None:
    """Fit the logistic model and write its scores and hold-out reports."""
    reports = modelling.train_logistic(*read_inputs(spark, data), output, brand)
    reports["classification_report"].show()


def train_boosted(
    spark: SparkSession,
    *,
    data: str,
    output: str,
    brand: str = TARGET_BRAND,
    experiment: str | None = None,
    iterations: int | None = None,
    early_stopping_rounds: int | None = None,
    learning_rate: float | None = None,
    depth: int | None = None,
) -> None:
    """Fit and save the boosted model. With --experiment, log it to the run store at --output."""
    inputs = read_inputs(spark, data)
    params = BoostingParams(iterations, early_stopping_rounds, learning_rate, depth)
    if experiment:
        print(
            modelling.train_and_log(
                *inputs, RunStore(spark, output), experiment, params, brand
            )
        )
    else:
        modelling.train_boosted(*inputs, output, params, brand)[
            "classification_report"
        ].show()


def backtest(
    spark: SparkSession,
    *,
    data: str,
    output: str,
    brand: str = TARGET_BRAND,
    months: int = 3,
) -> None:
    """Backtest both models on the latest months using point-in-time features."""
    tables = build_training_table(
        *read_inputs(spark, data), output, brand, point_in_time=True
    )
    selection.backtest(tables["training_table"], output, months)["roc_auc"].show()


def search(
    spark: SparkSession,
    *,
    data: str,
    output: str,
    experiment: str,
    brand: str = TARGET_BRAND,
) -> None:
    """Search boosting hyperparameters, log each trial as a run, and save the best model."""
    tables = build_training_table(
        *read_inputs(spark, data), output, brand, point_in_time=True
    )
    store = RunStore(spark, f"{output}/runs")
    selection.search_parameters(tables["training_table"], output, store, experiment)[
        "trials"
    ].show()


def forecast(
    spark: SparkSession, *, data: str, output: str, brand: str = TARGET_BRAND
) -> None:
    """Rank all customers by their propensity to buy the brand next month."""
    inputs = read_inputs(spark, data)
    modelling.save_forecast_model(*inputs, output, brand=brand)
    scoring.score_next_month(*inputs, f"{output}/model", output, brand)


def score_slice(
    spark: SparkSession,
    *,
    table: str,
    model: str,
    output: str,
    territory: str,
    subchannel: str,
    brand: str = TARGET_BRAND,
) -> None:
    """Score one slice of an exported base table by month using a saved model."""
    rates_df = scoring.score_slice(
        spark, table, model, Slice(territory, subchannel, brand)
    )
    write_table(rates_df, f"{output}/monthly_rates").orderBy("month").show(120)


def score_all_slices(
    spark: SparkSession, *, table: str, model: str, output: str
) -> None:
    """Score every slice of an exported base table by month using a saved model."""
    scoring.score_all_slices(spark, table, model, output)


def log_forecast(
    spark: SparkSession,
    *,
    data: str,
    runs: str,
    experiment: str,
    brand: str = TARGET_BRAND,
) -> None:
    """Fit the boosted model on point-in-time features, log the run and print its ID."""
    inputs = read_inputs(spark, data)
    store = RunStore(spark, runs)
    print(modelling.log_forecast_model(*inputs, store, experiment, brand=brand))


def score_deliveries(
    spark: SparkSession,
    *,
    data: str,
    sales: str,
    customers: str,
    runs: str,
    run_id: str,
    output: str,
    brand: str = TARGET_BRAND,
) -> None:
    """Ingest sales and customer workbooks and score their customer-months with a logged model."""
    inputs = read_inputs(spark, data)
    store = RunStore(spark, runs)
    scoring.ingest_and_score_workbooks(
        *inputs, sales, customers, store, run_id, output, brand
    )


def stream_workbooks(
    spark: SparkSession, *, workbooks: str, output: str, interval: str | None = None
) -> None:
    """Ingest each sales workbook exactly once as it arrives in a directory."""
    start_workbook_ingest(workbooks, output, interval=interval).result()


def stream_territories(
    spark: SparkSession, *, data: str, output: str, interval: str | None = None
) -> None:
    """Update the monthly territory summary as sales arrive."""
    sales = stream_table(spark, data, "sales_ledger")
    customers = read_customers(spark, data)
    start_territory_summary(sales, customers, output, interval).result()


def stream_scores(
    spark: SparkSession,
    *,
    data: str,
    model: str,
    output: str,
    brand: str = TARGET_BRAND,
    interval: str | None = None,
) -> None:
    """Rescore customers with a saved forecast model as their sales arrive."""
    sales = stream_table(spark, data, "sales_ledger")
    customers = read_customers(spark, data)
    start_customer_scoring(sales, customers, model, output, brand, interval).result()


_JOBS = (
    explore,
    version_workbooks,
    merge_sales,
    upsert_customers,
    validate,
    profile,
    export_table,
    export_workbooks,
    store_table,
    slice_points,
    refresh_training,
    train_logistic,
    train_boosted,
    backtest,
    search,
    forecast,
    score_slice,
    score_all_slices,
    log_forecast,
    score_deliveries,
    stream_workbooks,
    stream_territories,
    stream_scores,
)
_HELP = {
    "data": "folder of the input tables",
    "output": "folder that the job writes its results into",
    "sales": "folder of sales workbooks",
    "customers": "folder of customer workbooks",
    "workbooks": "folder of delivered workbooks",
    "table": "folder of an exported base table",
    "stored": "output folder of store-table",
    "runs": "folder of the store of training runs",
    "keep_extra_columns": "carry undeclared workbook columns along",
    "profile": "also write a full profile of the enriched sales",
    "model": "folder of a saved model",
    "interval": "keep running, with a batch this often (such as '1 minute')",
}


def _add_job_arguments(subparser: argparse.ArgumentParser, job: Callable) -> None:
    for name, parameter in inspect.signature(job).parameters.items():
        option = f"--{name.replace('_', '-')}"
        if parameter.annotation is bool:
            subparser.add_argument(option, action="store_true", help=_HELP.get(name))
        elif parameter.kind is parameter.KEYWORD_ONLY:
            subparser.add_argument(
                option,
                type=(get_args(parameter.annotation) or [parameter.annotation])[0],
                required=parameter.default is parameter.empty,
                default=parameter.default,
                help=_HELP.get(name),
            )


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = argparse.ArgumentParser(
        prog="salescope", description="Sales analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in _JOBS:
        name = job.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        _add_job_arguments(subparser, job)
    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    job(build_session(f"salescope {job.__name__}"), **options)
