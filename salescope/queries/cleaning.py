"""Cleaning, enrichment and validation queries for the raw tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.operators import cleaning
from salescope.plans import exploration
from salescope.queries.shared_sql import SALES_VIEWS_SQL
from salescope.sources.csv import read_validated_csv, write_csv
from salescope.sources.storage import create_temp_dir
from salescope.sources.tables import read_customers, read_inputs, read_sales


def dedup_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate sales, keeping the first occurrence of each with its occurrence count."""
    return cleaning.dedup_rows(read_sales(spark, data_dir), count_as="n_copies")


DEDUP_SALES_SQL = """
SELECT min(seq) AS seq, customer_id, ym, brand, segment, vol, net_rev, discount, remark,
    count(*) AS n_copies
FROM sales_ledger GROUP BY ALL"""


def dedup_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate customer records and count versions per customer to identify conflicts."""
    return cleaning.customer_versions(read_customers(spark, data_dir))


DEDUP_CUSTOMERS_SQL = """
SELECT customer_id, territory, subchannel, count(*) AS n_copies,
    count(*) OVER (PARTITION BY customer_id) AS n_versions
FROM customer_master GROUP BY customer_id, territory, subchannel"""


def sales_rates_and_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the discount rate and the volume, revenue and discount bands per distinct sale."""
    sales = cleaning.dedup_rows(read_sales(spark, data_dir))
    return cleaning.with_rates_and_bands(sales).drop(*sales.drop("seq").columns)


SALES_RATES_AND_BANDS_SQL = f"""{SALES_VIEWS_SQL}
SELECT seq, abs(discount) AS abs_discount, discount_rate,
    nullif(discount_rate, 0) AS discount_rate_nonzero,
    CASE WHEN vol > 1 AND vol <= 1.5 THEN '(1-1.5]'
         WHEN vol > 1.5 AND vol <= 2.5 THEN '(1.5-2.5]'
         WHEN vol > 2.5 AND vol <= 9.5 THEN '(2.5-9.5]' ELSE '>9.5' END AS volume_band,
    CASE WHEN net_rev = 0 THEN '0'
         WHEN net_rev > 0 AND net_rev <= 2.6e6 THEN '(0-2.6M]'
         WHEN net_rev > 2.6e6 AND net_rev <= 3.5e6 THEN '(2.6M-3.5M]'
         WHEN net_rev > 3.5e6 AND net_rev <= 34e6 THEN '(3.5M-34M]' ELSE '>34M' END AS revenue_band,
    discount_band
FROM sales"""


def enrich_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich deduplicated sales with the customer's territory and subchannel."""
    return cleaning.enrich_sales(*read_inputs(spark, data_dir))


ENRICH_SALES_SQL = f"""{SALES_VIEWS_SQL}
SELECT * EXCLUDE (discount_rate, month, target, discount_band) FROM enriched"""


def validate_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per raw sale and failed validation rule."""
    output_dir = create_temp_dir(spark, "validation")
    invalid = exploration.validate_sales(*read_inputs(spark, data_dir), output_dir)[
        "quarantine"
    ]
    return invalid.select(
        "seq", F.explode("problems").alias("problem"), "customer_id", "ym"
    )


VALIDATE_SALES_SQL = f"""{SALES_VIEWS_SQL}, versions AS (
    SELECT customer_id, count(*) AS n FROM customers GROUP BY ALL
), checked AS (
    SELECT seq, unnest([
        CASE WHEN seq NOT IN (SELECT seq FROM sales) THEN 'repeat' END,
        CASE WHEN ym IS NULL OR ym NOT IN (SELECT ym FROM sales WHERE month IS NOT NULL)
             THEN 'bad_month' END,
        CASE WHEN customer_id IS NULL THEN 'no_customer_id'
             WHEN n IS NULL THEN 'unknown_customer'
             WHEN n > 1 THEN 'conflicting_customer' END,
        CASE WHEN vol + net_rev + discount IS NULL THEN 'missing_measure' END
    ]) AS problem, customer_id, ym
    FROM sales_ledger LEFT JOIN versions USING (customer_id)
)
SELECT * FROM checked WHERE problem IS NOT NULL"""


def sales_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw sales to CSV and read them back, validating the inferred schema."""
    sales = read_sales(spark, data_dir)
    path = f"{create_temp_dir(spark, 'exchange')}/sales"
    write_csv(sales, path)
    return read_validated_csv(spark, path, sales.schema)


SALES_CSV_ROUND_TRIP_SQL = """
SELECT * REPLACE (
    nullif(brand, '') AS brand, nullif(segment, '') AS segment, nullif(remark, '') AS remark
) FROM sales_ledger"""
