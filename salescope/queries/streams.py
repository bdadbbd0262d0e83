"""Queries that run a streaming job over all available input and return its final output table."""

from pyspark.sql import DataFrame, SparkSession

from salescope.plans.modelling import save_forecast_model
from salescope.queries.shared_sql import (
    HISTORY_VIEWS_SQL,
    SALES_VIEWS_SQL,
    SCORE_VIEWS_SQL,
    confusion_sql,
)
from salescope.queries.untrained import empty_if_untrained
from salescope.sources.storage import create_temp_dir
from salescope.sources.tables import read_customers, read_inputs, stream_table
from salescope.streaming import monitor, sales, workbooks


def _read_sales_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "sales_ledger")


def stream_workbook_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the sales workbook stream and return each file's status, row count and totals."""
    files = stream_table(spark, data_dir, "sales_workbooks")
    ingest_log = workbooks.start_workbook_ingest(
        files, create_temp_dir(spark, "stream")
    ).result()
    return ingest_log.select("file_id", "status", "n_rows", "vol_sum", "net_rev_sum")


def stream_enrich_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the sales stream and enrich it with customer territory and subchannel."""
    inputs = _read_sales_stream(spark, data_dir), read_customers(spark, data_dir)
    return sales.start_enrichment(*inputs, create_temp_dir(spark, "stream")).result()


STREAM_ENRICH_SALES_SQL = f"""{SALES_VIEWS_SQL}
SELECT customer_id, ym, brand, segment, vol, net_rev, discount, remark, territory, subchannel
FROM enriched"""


def stream_territory_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the sales stream into monthly metrics by territory and subchannel."""
    inputs = _read_sales_stream(spark, data_dir), read_customers(spark, data_dir)
    summary = sales.start_territory_summary(
        *inputs, create_temp_dir(spark, "stream")
    ).result()
    return summary.drop("n_rates", "rate_sum")


STREAM_TERRITORY_SUMMARY_SQL = f"""{SALES_VIEWS_SQL}
SELECT territory, subchannel, month, count(*) AS n_sales,
    count(DISTINCT customer_id) AS n_customers, coalesce(sum(net_rev), 0) AS net_rev_sum,
    coalesce(sum(vol), 0) AS vol_sum, avg(discount_rate) AS discount_rate_mean
FROM enriched WHERE territory IS NOT NULL AND subchannel IS NOT NULL AND month IS NOT NULL
GROUP BY ALL"""


def stream_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each customer's monthly label and leakage-free history, including late-arriving sales."""
    sales_stream = _read_sales_stream(spark, data_dir)
    output_dir = create_temp_dir(spark, "stream")
    history = sales.start_customer_history(sales_stream, output_dir).result()
    return history.drop("brand_discount", "brand_vol")


STREAM_CUSTOMER_HISTORY_SQL = f"{HISTORY_VIEWS_SQL} SELECT * FROM active_months"


@empty_if_untrained(
    """customer_id bigint, territory string, subchannel string, last_month date,
    prior_discount double, prior_vol double, score double"""
)
def stream_score_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model, then return the latest purchase probability per customer with sales."""
    (ledger, customers), output_dir = read_inputs(spark, data_dir), create_temp_dir(
        spark, "stream"
    )
    save_forecast_model(ledger, customers, output_dir)
    return sales.start_customer_scoring(
        _read_sales_stream(spark, data_dir),
        customers,
        f"{output_dir}/model",
        output_dir,
    ).result()


def stream_model_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly confusion matrix, precision and recall for each model."""
    scores = stream_table(spark, data_dir, "holdout_scores")
    return monitor.start_model_monitor(
        scores, create_temp_dir(spark, "stream")
    ).result()


STREAM_MODEL_MONITOR_SQL = f"""{SCORE_VIEWS_SQL}
SELECT model_name, month, {confusion_sql("0.5")},
    coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall
FROM judged WHERE month IS NOT NULL GROUP BY model_name, month"""
