"""Scoring jobs that apply a saved model without retraining it."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescope.models.features import FEATURES, NUMERIC_FEATURES
from salescope.models.persistence import load_model, load_signature
from salescope.models.scoring import predict_label, predict_probability, rescaled_to
from salescope.models.tracking import RunStore
from salescope.operators.cleaning import valid_month_sales, dedup_within_partitions
from salescope.operators.evaluation import monthly_prediction_rate
from salescope.operators.history import CUSTOMER_MONTH
from salescope.operators.ordering import number_rows
from salescope.operators.slices import FILTERS, Slice, filter_slice
from salescope.operators.training import build_next_month_features, point_in_time_table
from salescope.plans.export import read_base_table
from salescope.plans.ingest import (
    MERGED_ORDER,
    merge_sales_workbooks,
    upsert_customer_workbooks,
)
from salescope.plans.serving import read_slice
from salescope.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    TARGET_BRAND,
    enforce_schema,
    enforce_input_schemas,
    schema_of,
)
from salescope.sources.folders import Workbooks
from salescope.sources.storage import materialize, create_local_df, write_tables

_MONTHLY_RATES_SCHEMA = schema_of(
    month=DATE,
    n_rows=BIGINT,
    n_predicted=BIGINT,
    prediction_rate=DOUBLE,
    mean_score=DOUBLE,
)
_MONTHLY_SCORES_SCHEMA = schema_of(
    month=DATE,
    n_rows=BIGINT,
    discount_scaled_mean=DOUBLE,
    vol_scaled_mean=DOUBLE,
    mean_score=DOUBLE,
)


def score_slice(
    spark: SparkSession,
    export_path: str,
    model_path: str,
    selection: Slice,
    refit_scaler: bool = True,
) -> DataFrame:
    """Return a slice's predicted purchase rate and mean score by month.

    By default the history features are scaled by their range within the slice, matching the
    dashboard, so a row's prediction depends on the filters. Set ``refit_scaler=False`` to keep
    the scaling from training. An empty slice returns no rows and skips loading the model.
    """
    slice_df = filter_slice(read_base_table(spark, export_path), selection)
    features = materialize(slice_df.select("month", *FEATURES).hint("rebalance"))
    if features.isEmpty():
        return create_local_df(spark, [], _MONTHLY_RATES_SCHEMA)
    model = load_model(spark, model_path)
    if refit_scaler:
        model = rescaled_to(model, features)
    return monthly_prediction_rate(predict_label(model, features))


def score_stored_slice(
    spark: SparkSession, base_table_dir: str, model_path: str, selection: Slice
) -> DataFrame:
    """Return monthly means of the scaled features and score for a slice of a stored base table.

    Features are scaled as in training, so a row's score does not depend on the slice. An empty
    slice returns no rows and skips loading the model.
    """
    features = read_slice(spark, base_table_dir, selection).select("month", *FEATURES)
    if features.isEmpty():
        return create_local_df(spark, [], _MONTHLY_SCORES_SCHEMA)
    model = load_model(spark, model_path)
    scaled = model.stages[0].transform(predict_probability(model, features))
    return scaled.groupBy("month").agg(
        F.count("*").alias("n_rows"),
        F.avg("prior_discount_scaled").alias("discount_scaled_mean"),
        F.avg("prior_vol_scaled").alias("vol_scaled_mean"),
        F.avg("score").alias("mean_score"),
    )


def score_all_slices(
    spark: SparkSession, export_path: str, model_path: str, output_dir: str
) -> dict[str, DataFrame]:
    """Write ``slice_scores``: predicted and actual purchase rates by slice and month.

    Features are scaled as in training, so a score does not depend on the slice. The table is
    sorted by the filter columns to enable data skipping in ``read_slice_scores``.
    """
    base_df = read_base_table(spark, export_path).dropna(
        subset=["customer_id", *FILTERS]
    )
    # Sales with the same customer, brand and month share features, so deduplicate before scoring.
    inputs = base_df.select(*CUSTOMER_MONTH, *FILTERS, *NUMERIC_FEATURES, "target")
    deduped = dedup_within_partitions(inputs, count_as="count")
    bought = F.max("target").over(Window.partitionBy(*CUSTOMER_MONTH))
    scored = predict_label(
        load_model(spark, model_path), deduped.withColumn("bought", bought)
    )

    def weighted_mean(col_name: str) -> Column:
        return F.sum(F.col("count") * F.col(col_name)) / F.sum("count")

    rates = scored.groupBy(*FILTERS, "month").agg(
        F.sum("count").alias("n_rows"),
        weighted_mean("bought").alias("buyer_rate"),
        weighted_mean("score").alias("mean_score"),
        weighted_mean("prediction").alias("prediction_rate"),
    )
    return write_tables({"slice_scores": rates.orderBy(*FILTERS, "month")}, output_dir)


def read_slice_scores(
    spark: SparkSession, output_dir: str, selection: Slice
) -> DataFrame:
    """Read one slice's monthly scores from the output of ``score_all_slices``."""
    return filter_slice(spark.read.parquet(f"{output_dir}/slice_scores"), selection)


def score_next_month(
    sales: DataFrame,
    customers: DataFrame,
    model_path: str,
    output_dir: str,
    brand: str = TARGET_BRAND,
) -> dict[str, DataFrame]:
    """Write ``next_month_scores``: each customer's purchase probability, ranked within territory.

    The model must have been trained on point-in-time features. Customers without sales are
    scored too.
    """
    features = build_next_month_features(
        *enforce_input_schemas(sales, customers), brand
    )
    scored = predict_probability(load_model(sales.sparkSession, model_path), features)
    ranked = number_rows(
        scored, ["territory"], [-F.col("score"), "customer_id", "subchannel"]
    )
    return write_tables({"next_month_scores": ranked}, output_dir)


def ingest_and_score_workbooks(
    ledger: DataFrame,
    customer_master: DataFrame,
    sales_workbooks: Workbooks,
    customer_workbooks: Workbooks,
    store: RunStore,
    run_id: str,
    output_dir: str,
    brand: str = TARGET_BRAND,
) -> dict[str, DataFrame]:
    """Ingest new workbooks and write ``scores`` for every customer-month with a workbook sale.

    The ``sales`` and ``customers`` tables, initialized from ``ledger`` and ``customer_master``,
    are updated first. The run's model must have been trained on point-in-time features.
    """
    spark = ledger.sparkSession
    model_path = store.model_path(run_id)
    model = load_model(spark, model_path)
    signature = load_signature(spark, model_path)
    merged = merge_sales_workbooks(ledger, sales_workbooks, f"{output_dir}/ledger")
    upserted = upsert_customer_workbooks(
        customer_master, customer_workbooks, f"{output_dir}/master"
    )
    sales = merged["sales"]
    customers = upserted["customers"]

    workbook_sales = valid_month_sales(sales.filter(F.col("origin") == "workbook"))
    features = point_in_time_table(sales, customers, brand, MERGED_ORDER).join(
        workbook_sales.select(*CUSTOMER_MONTH).distinct(), list(CUSTOMER_MONTH), "semi"
    )
    scores = predict_probability(
        model, enforce_schema(features, signature["inputs"], "features")
    )
    return {
        "sales": sales,
        "customers": customers,
        "rejected_sales_files": merged["rejected_files"],
        "rejected_customer_files": upserted["rejected_files"],
        **write_tables({"scores": scores}, output_dir),
    }
