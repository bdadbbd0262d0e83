"""Queries for purchase history, the analytical base table (ABT) and the training tables."""

from pyspark.sql import DataFrame, SparkSession

from salescope.operators import base_table, history, training
from salescope.plans.export import export_base_table
from salescope.plans.training_data import IncrementalTrainingTable, build_training_table
from salescope.queries.shared_sql import HISTORY_VIEWS_SQL, SALES_VIEWS_SQL
from salescope.sources.storage import create_temp_dir
from salescope.sources.tables import read_inputs, read_sales


def sort_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers to deduplicated sales, ordered by customer, month and arrival sequence."""
    ordered = history.sort_history(read_sales(spark, data_dir))
    return ordered.select(
        "position", "seq", "customer_id", "ym", "brand", "vol", "discount"
    )


SORT_HISTORY_SQL = f"""{SALES_VIEWS_SQL}
SELECT row_number() OVER (ORDER BY customer_id NULLS LAST, ym NULLS LAST, seq) AS position,
    seq, customer_id, ym, brand, vol, discount
FROM sales"""


def _prior_total_sql(amount: str, amount_alias: str, total_alias: str) -> str:
    return f"""{SALES_VIEWS_SQL}
SELECT seq, customer_id, month, {amount} AS {amount_alias},
    CASE WHEN {amount} IS NOT NULL AND customer_id IS NOT NULL
         THEN coalesce(sum({amount}) OVER earlier, 0) END AS {total_alias}
FROM sales WHERE target = 1 AND month IS NOT NULL
WINDOW earlier AS (PARTITION BY customer_id ORDER BY ym, seq
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""


def prior_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the customer's cumulative target-brand volume before each sale of that brand."""
    return history.prior_volume(read_sales(spark, data_dir))


PRIOR_VOLUME_SQL = _prior_total_sql("vol", "vol", "prior_vol")


def prior_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the customer's cumulative target-brand discount before each sale of that brand."""
    return history.prior_discount(read_sales(spark, data_dir))


PRIOR_DISCOUNT_SQL = _prior_total_sql("abs(discount)", "abs_discount", "prior_discount")


def brand_history_all_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time history and labels for every brand, so any brand can be the target."""
    return history.brand_history_all_brands(read_sales(spark, data_dir))


BRAND_HISTORY_ALL_BRANDS_SQL = f"""{HISTORY_VIEWS_SQL}
SELECT a.customer_id, a.month, s.brand,
    coalesce(sum(abs(discount)) FILTER (WHERE s.month < a.month), 0) AS prior_discount,
    coalesce(sum(vol) FILTER (WHERE s.month < a.month), 0) AS prior_vol,
    max((s.month = a.month)::INT) AS target
FROM active_months a JOIN sales s ON s.customer_id = a.customer_id AND s.month <= a.month
WHERE s.brand IS NOT NULL GROUP BY a.customer_id, a.month, s.brand"""


def labelled_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the modelling columns, month and target-brand label of sales with a valid month."""
    labelled = base_table.labelled_sales(*read_inputs(spark, data_dir))
    return labelled.select(
        "seq", *(c for c in base_table.BASE_COLUMNS if c in labelled.columns)
    )


LABELLED_SALES_SQL = f"""{HISTORY_VIEWS_SQL}
SELECT * EXCLUDE (prior_vol, prior_discount) FROM base_table"""


def abt_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the base table of labelled sales with purchase history to CSV and read it back."""
    output_dir = create_temp_dir(spark, "export")
    return export_base_table(*read_inputs(spark, data_dir), output_dir)["base_table"]


ABT_EXPORT_SQL = f"""{HISTORY_VIEWS_SQL}
SELECT * REPLACE (nullif(territory, '') AS territory, nullif(subchannel, '') AS subchannel,
                  nullif(brand, '') AS brand)
FROM base_table"""


def abt_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the base table using only history before each sale's month, to avoid label leakage."""
    return base_table.point_in_time_base_table(*read_inputs(spark, data_dir))


ABT_POINT_IN_TIME_SQL = f"""{HISTORY_VIEWS_SQL}
SELECT b.* REPLACE (coalesce(a.prior_vol, 0) AS prior_vol,
                    coalesce(a.prior_discount, 0) AS prior_discount)
FROM base_table b LEFT JOIN active_months a USING (customer_id, month)"""


def abt_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure join fan-out as the many-to-many base table's row count per customer and month."""
    return base_table.fanout_audit(*read_inputs(spark, data_dir))


ABT_FANOUT_AUDIT_SQL = f"""{SALES_VIEWS_SQL}, sizes AS (
    SELECT customer_id, month, count(*) AS n_rows, sum(target)::BIGINT AS n_target,
        greatest(sum(target), 1)::HUGEINT AS k
    FROM enriched WHERE customer_id IS NOT NULL AND month IS NOT NULL GROUP BY ALL
)
SELECT * EXCLUDE (k), (n_rows * k)::DECIMAL(38, 0) AS rows_after_volume,
    (n_rows * k * k * k)::DECIMAL(38, 0) AS rows_after_discount
FROM sizes"""


def training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer-month table of history features and target-brand purchase labels."""
    output_dir = create_temp_dir(spark, "training")
    return build_training_table(*read_inputs(spark, data_dir), output_dir)[
        "training_table"
    ]


TRAINING_TABLE_SQL = f"{HISTORY_VIEWS_SQL} SELECT * FROM training"


def customer_month_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the base table by customer-month; it must reconcile with the training table."""
    return training.customer_month_rollup(
        base_table.base_table(*read_inputs(spark, data_dir))
    )


def training_table_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the incremental training table with three batches of sales and read it back."""
    sales, customers = read_inputs(spark, data_dir)
    table = IncrementalTrainingTable(customers, create_temp_dir(spark, "refresh"))
    table.backfill(sales)
    return table.read()


def training_table_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training table with features from earlier months only, to avoid label leakage."""
    return training.point_in_time_table(*read_inputs(spark, data_dir))


TRAINING_TABLE_POINT_IN_TIME_SQL = f"{HISTORY_VIEWS_SQL} SELECT * FROM point_in_time"


def label_leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare label leakage in the original and point-in-time history features."""
    inputs = read_inputs(spark, data_dir)
    original = training.audit_label_leakage(
        training.training_table(*inputs), "original"
    )
    point_in_time = training.audit_label_leakage(
        training.point_in_time_table(*inputs), "point_in_time"
    )
    return original.unionByName(point_in_time)


LABEL_LEAKAGE_AUDIT_SQL = f"""{HISTORY_VIEWS_SQL}, both_tables AS (
    SELECT 'original' AS variant, * FROM training
    UNION ALL SELECT 'point_in_time', * FROM point_in_time
), cells(variant, has_history) AS (VALUES
    ('original', false), ('original', true), ('point_in_time', false), ('point_in_time', true)
)
SELECT c.variant, has_history, count(target) AS n_rows, count(nullif(target, 0)) AS n_buyers,
    avg(target) AS buyer_rate
FROM cells c LEFT JOIN both_tables t
    ON t.variant = c.variant AND has_history = (prior_vol <> 0 OR prior_discount <> 0)
GROUP BY ALL"""
