"""Queries for sales reporting and training run comparison."""

from pyspark.sql import DataFrame, SparkSession

from salescope.operators import reports, runs, scatter
from salescope.operators.cleaning import dedup_rows
from salescope.queries.cleaning import enrich_sales
from salescope.queries.shared_sql import SALES_VIEWS_SQL
from salescope.sources.tables import read_customers, read_sales, read_table


def _distinct_sales_and_customers(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, ...]:
    return dedup_rows(read_sales(spark, data_dir)), read_customers(spark, data_dir)


def territory_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate customer count, discount rate, revenue and volume by territory and subchannel."""
    return reports.territory_summary(*_distinct_sales_and_customers(spark, data_dir))


TERRITORY_SUMMARY_SQL = f"""{SALES_VIEWS_SQL}
SELECT territory, subchannel, count(DISTINCT customer_id) AS n_customers,
    min(discount_rate) AS discount_rate_min, max(discount_rate) AS discount_rate_max,
    avg(discount_rate) AS discount_rate_mean,
    min(net_rev) AS net_rev_min, max(net_rev) AS net_rev_max, avg(net_rev) AS net_rev_mean,
    coalesce(sum(net_rev), 0) AS net_rev_sum,
    min(vol) AS vol_min, max(vol) AS vol_max, avg(vol) AS vol_mean, coalesce(sum(vol), 0) AS vol_sum
FROM enriched WHERE territory IS NOT NULL AND subchannel IS NOT NULL GROUP BY ALL"""


def customer_month_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales rows per customer and month, showing that the pair is not a unique key."""
    return reports.customer_month_counts(
        *_distinct_sales_and_customers(spark, data_dir)
    )


CUSTOMER_MONTH_COUNTS_SQL = f"""{SALES_VIEWS_SQL}
SELECT customer_id, ym, count(brand) AS n_sales
FROM enriched WHERE customer_id IS NOT NULL AND ym IS NOT NULL GROUP BY ALL"""


def brand_unit_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total revenue, total volume and revenue per unit for each brand."""
    return reports.brand_unit_revenue(*_distinct_sales_and_customers(spark, data_dir))


BRAND_UNIT_REVENUE_SQL = f"""{SALES_VIEWS_SQL}
SELECT brand, coalesce(sum(net_rev), 0) AS net_rev_sum, coalesce(sum(vol), 0) AS vol_sum,
    net_rev_sum / nullif(vol_sum, 0) AS revenue_per_unit
FROM enriched WHERE brand IS NOT NULL GROUP BY brand"""


def brand_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each brand's share of sales rows and revenue per unit, ranked by ascending share."""
    return reports.brand_share(*_distinct_sales_and_customers(spark, data_dir))


BRAND_SHARE_SQL = f"""{SALES_VIEWS_SQL}
SELECT brand, count(customer_id) AS n_sales,
    100 * count(customer_id) / (SELECT count(*) FROM enriched) AS share_pct,
    coalesce(sum(net_rev), 0) / nullif(sum(vol), 0) AS revenue_per_unit,
    (row_number() OVER (ORDER BY count(customer_id), brand))::INT AS position
FROM enriched WHERE brand IS NOT NULL GROUP BY brand"""


def segment_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product segment's share of sales rows, ranked by ascending share."""
    return reports.segment_share(*_distinct_sales_and_customers(spark, data_dir))


SEGMENT_SHARE_SQL = f"""{SALES_VIEWS_SQL}
SELECT segment, count(customer_id) AS n_sales,
    100 * count(customer_id) / (SELECT count(*) FROM enriched) AS share_pct,
    (row_number() OVER (ORDER BY count(customer_id), segment))::INT AS position
FROM enriched WHERE segment IS NOT NULL GROUP BY segment"""


def segment_discount_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate discount rates and amounts by segment and month."""
    return reports.segment_discount_trend(dedup_rows(read_sales(spark, data_dir)))


SEGMENT_DISCOUNT_TREND_SQL = f"""{SALES_VIEWS_SQL}
SELECT segment, month, count(*) AS n_sales, count(nullif(discount_rate, 0)) AS n_discounted,
    avg(discount_rate) AS rate_mean, avg(nullif(discount_rate, 0)) AS rate_nonzero_mean,
    coalesce(sum(abs(discount)), 0) AS abs_discount_sum, coalesce(sum(net_rev), 0) AS net_rev_sum
FROM sales WHERE segment IS NOT NULL AND month IS NOT NULL GROUP BY ALL"""


def segment_territory_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by territory and segment, with each group's top brand by volume."""
    return reports.segment_territory_mix(
        *_distinct_sales_and_customers(spark, data_dir)
    )


SEGMENT_TERRITORY_MIX_SQL = f"""{SALES_VIEWS_SQL}, pairs AS (
    SELECT territory, segment, count(*) AS n_sales, coalesce(sum(vol), 0) AS vol_sum,
        coalesce(sum(net_rev), 0) AS net_rev_sum
    FROM enriched WHERE territory IS NOT NULL AND segment IS NOT NULL GROUP BY ALL
), leaders AS (
    SELECT territory, segment, brand AS top_brand
    FROM enriched WHERE brand IS NOT NULL GROUP BY territory, segment, brand
    QUALIFY row_number() OVER (
        PARTITION BY territory, segment ORDER BY coalesce(sum(vol), 0) DESC, brand) = 1
)
SELECT pairs.*,
    100 * net_rev_sum / nullif(sum(net_rev_sum) OVER (PARTITION BY territory), 0) AS revenue_pct,
    top_brand
FROM pairs LEFT JOIN leaders USING (territory, segment)"""


def band_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sales assigned to each volume and revenue band, and those within its bounds."""
    return reports.band_distribution(dedup_rows(read_sales(spark, data_dir)))


BAND_DISTRIBUTION_SQL = f"""{SALES_VIEWS_SQL}, measured AS (
    SELECT 'vol' AS measure, vol AS x FROM sales UNION ALL SELECT 'net_rev', net_rev FROM sales
), bands(measure, band, low, high) AS (VALUES
    ('vol', '(1-1.5]', 1e0, 1.5e0), ('vol', '(1.5-2.5]', 1.5, 2.5), ('vol', '(2.5-9.5]', 2.5, 9.5),
    ('vol', '>9.5', 9.5, 'inf'::DOUBLE), ('net_rev', '0', 0, 0), ('net_rev', '(0-2.6M]', 0, 2.6e6),
    ('net_rev', '(2.6M-3.5M]', 2.6e6, 3.5e6), ('net_rev', '(3.5M-34M]', 3.5e6, 34e6),
    ('net_rev', '>34M', 34e6, 'inf'::DOUBLE)
), counted AS (
    SELECT *, (SELECT count(*) FROM measured m
               WHERE m.measure = b.measure AND (x = high OR x > low AND x < high)) AS n_strict
    FROM bands b
)
SELECT measure, band,
    (n_strict + isinf(high)::INT
        * ((SELECT count(*) FROM sales) - (sum(n_strict) OVER (PARTITION BY measure)))
    )::BIGINT AS n_sales,
    n_strict
FROM counted"""


def volume_revenue_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the volume vs. revenue scatter plot points with their discount bands."""
    return scatter.volume_revenue_points(enrich_sales(spark, data_dir))


VOLUME_REVENUE_POINTS_SQL = f"""{SALES_VIEWS_SQL}
SELECT seq, vol, net_rev, discount_band FROM enriched"""


def volume_revenue_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin volume vs. revenue into a 2D histogram that can be plotted at any data size."""
    return scatter.volume_revenue_density(dedup_rows(read_sales(spark, data_dir)))


VOLUME_REVENUE_DENSITY_SQL = f"""{SALES_VIEWS_SQL}
SELECT discount_band, floor(vol)::BIGINT AS vol_cell, floor(net_rev / 1e6)::BIGINT AS revenue_cell,
    count(*) AS n_sales
FROM sales WHERE vol IS NOT NULL AND net_rev IS NOT NULL GROUP BY ALL"""


def volume_revenue_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of 1,000 volume vs. revenue points per discount band."""
    return scatter.volume_revenue_sample(dedup_rows(read_sales(spark, data_dir)))


def run_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare logged training runs, ranked by ROC AUC within each experiment."""
    return runs.compare_runs(read_table(spark, data_dir, "run_log"))


_LOGGED_COLUMNS_SQL = ", ".join(
    f"max({kind}_value) FILTER (WHERE kind = '{kind}' AND name = '{name}') AS {name}"
    for kind, names in (("param", runs.PARAMETERS), ("metric", runs.METRICS))
    for name in names
)
RUN_COMPARISON_SQL = f"""
WITH entries AS (
    SELECT experiment, run_id, kind, name, logged_at,
        CASE WHEN kind = 'param' THEN param_value END AS param_value,
        CASE WHEN kind = 'metric' AND NOT isnan(metric_value) THEN metric_value END AS metric_value
    FROM run_log
), latest AS (
    SELECT * FROM entries QUALIFY row_number() OVER (
        PARTITION BY experiment, run_id, kind, name
        ORDER BY logged_at DESC, param_value DESC NULLS LAST, metric_value DESC NULLS LAST) = 1
), runs AS (
    SELECT experiment, run_id, {_LOGGED_COLUMNS_SQL} FROM latest GROUP BY ALL
)
SELECT *, (row_number() OVER (
    PARTITION BY experiment ORDER BY roc_auc_score DESC NULLS LAST, run_id))::INT AS position
FROM runs"""
