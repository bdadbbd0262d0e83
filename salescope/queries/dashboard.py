"""Queries for the dashboard's filters, scatter plot and monthly predictions."""

from pyspark.sql import DataFrame, SparkSession

from salescope.operators import slices
from salescope.operators.cleaning import dedup_rows
from salescope.operators.slices import Slice
from salescope.plans import scoring, serving
from salescope.plans.dashboard import publish_dashboard_inputs
from salescope.plans.modelling import save_boosted_model
from salescope.queries.shared_sql import HISTORY_VIEWS_SQL, SALES_VIEWS_SQL
from salescope.queries.untrained import empty_if_untrained
from salescope.sources.storage import create_temp_dir
from salescope.sources.tables import read_inputs

DEFAULT_SLICE = Slice(territory="Norte", subchannel="Tienda", brand="Marca1")
_SELECTIONS = (
    DEFAULT_SLICE,
    Slice(territory="Centro", subchannel="Mayorista", brand="Marca2"),
    Slice(territory="Norte", subchannel="Tienda", brand="Marca0"),
)

_FILTER_VIEWS_SQL = f"""{SALES_VIEWS_SQL}, filters AS (
    SELECT seq, nullif(territory, '') AS territory, nullif(subchannel, '') AS subchannel,
        nullif(brand, '') AS brand
    FROM enriched WHERE month IS NOT NULL
)"""


def slice_filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each filter's values in order of first appearance and flag the default."""
    return slices.filter_options(slices.non_empty_slices(*read_inputs(spark, data_dir)))


SLICE_FILTER_OPTIONS_SQL = f"""{_FILTER_VIEWS_SQL}, seen AS (
    SELECT seq, unnest(['territory', 'subchannel', 'brand']) AS column_name,
        unnest([territory, subchannel, brand]) AS value
    FROM filters
), ranked AS (
    SELECT column_name,
        (row_number() OVER (PARTITION BY column_name ORDER BY min(seq), value NULLS LAST))::INT
            AS position,
        value, min(seq) AS first_seq
    FROM seen GROUP BY column_name, value
)
SELECT *, position = 1 AS is_default FROM ranked"""


def opening_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the slice selected by the default filters, with its row count and ``is_empty``."""
    sales, customers = read_inputs(spark, data_dir)
    return slices.default_slice_summary(
        slices.non_empty_slices(dedup_rows(sales), customers)
    )


OPENING_SLICE_SQL = f"""{_FILTER_VIEWS_SQL}, defaults AS (
    SELECT first(territory ORDER BY seq, territory NULLS LAST) AS territory,
        first(subchannel ORDER BY seq, subchannel NULLS LAST) AS subchannel,
        first(brand ORDER BY seq) AS brand
    FROM filters
)
SELECT territory, subchannel, brand, count(seq) AS n_rows, count(seq) = 0 AS is_empty
FROM defaults LEFT JOIN filters USING (territory, subchannel, brand) GROUP BY ALL"""


def slice_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each combination of filter values has data."""
    sales, customers = read_inputs(spark, data_dir)
    return slices.slice_availability(
        slices.non_empty_slices(dedup_rows(sales), customers)
    )


SLICE_AVAILABILITY_SQL = f"""{_FILTER_VIEWS_SQL}, pairs AS (
    SELECT territory, unnest((SELECT list(DISTINCT subchannel) FROM filters)) AS subchannel
    FROM (SELECT DISTINCT territory FROM filters)
), triples AS (
    SELECT *, unnest((SELECT list(DISTINCT brand) FROM filters)) AS brand FROM pairs
)
SELECT territory, subchannel, brand, count(seq) AS n_rows, count(seq) = 0 AS is_empty
FROM triples LEFT JOIN filters USING (territory, subchannel, brand)
WHERE territory IS NOT NULL AND subchannel IS NOT NULL AND brand IS NOT NULL GROUP BY ALL"""


def slice_points(
    spark: SparkSession, data_dir: str, chosen: Slice = DEFAULT_SLICE
) -> DataFrame:
    """Return each sale's history features and label for one territory, subchannel and brand."""
    return slices.slice_points(*read_inputs(spark, data_dir), chosen)


SLICE_POINTS_SQL = f"""{HISTORY_VIEWS_SQL}
SELECT seq, customer_id, month, prior_vol, prior_discount, target
FROM base_table WHERE territory = 'Norte' AND subchannel = 'Tienda' AND brand = 'Marca1'"""


def dashboard_from_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scatter points for the default slice and three others from one stored base table."""
    output_dir = create_temp_dir(spark, "serving")
    serving.store_base_table(*read_inputs(spark, data_dir), output_dir)
    selections = [serving.default_slice(spark, output_dir), *_SELECTIONS]
    return serving.selection_points(spark, output_dir, selections)


DASHBOARD_FROM_EXPORT_SQL = f"""{HISTORY_VIEWS_SQL}, stored_rows AS (
    SELECT * REPLACE (nullif(territory, '') AS territory, nullif(subchannel, '') AS subchannel,
        nullif(brand, '') AS brand)
    FROM base_table
), selections(selection_no, territory, subchannel, brand) AS (
    SELECT 1, first(territory ORDER BY seq, territory NULLS LAST),
        first(subchannel ORDER BY seq, subchannel NULLS LAST), first(brand ORDER BY seq)
    FROM stored_rows
    UNION ALL VALUES (2, 'Norte', 'Tienda', 'Marca1'), (3, 'Centro', 'Mayorista', 'Marca2'),
        (4, 'Norte', 'Tienda', 'Marca0')
)
SELECT selections.*, count(seq) OVER (PARTITION BY selection_no) AS n_points,
    seq, month, prior_vol, prior_discount, target
FROM selections LEFT JOIN stored_rows USING (territory, subchannel, brand)"""


def abt_expanded_slice(
    spark: SparkSession, data_dir: str, chosen: Slice = DEFAULT_SLICE
) -> DataFrame:
    """Build the many-to-many base table for the slice's territory, subchannel and target brand."""
    sales, customers = read_inputs(spark, data_dir)
    return slices.expanded_slice(
        sales, customers, chosen.territory, chosen.subchannel, target_brand=chosen.brand
    )


ABT_EXPANDED_SLICE_SQL = f"""{HISTORY_VIEWS_SQL}, paired AS (
    SELECT e.*, coalesce(prior_vol, 0) AS prior_vol
    FROM enriched e LEFT JOIN volume_offers USING (customer_id, month)
    WHERE month IS NOT NULL AND customer_id IN (
        SELECT customer_id FROM located WHERE territory = 'Norte' AND subchannel = 'Tienda')
), discount_offers AS (
    SELECT customer_id, month,
        CASE WHEN discount IS NOT NULL THEN sum(abs(discount)) OVER earlier END AS prior_discount
    FROM paired WHERE target = 1
    WINDOW earlier AS (PARTITION BY customer_id ORDER BY month, seq
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT seq, territory, subchannel, discount, brand, month, customer_id, vol, target, prior_vol,
    coalesce(prior_discount, 0) AS prior_discount, strftime(month, '%Y-%m') AS month_label
FROM paired LEFT JOIN discount_offers USING (customer_id, month)
WHERE territory = 'Norte' AND subchannel = 'Tienda'"""


@empty_if_untrained(
    "month date, n_rows bigint, n_predicted bigint, prediction_rate double"
)
def score_slice(
    spark: SparkSession, data_dir: str, chosen: Slice = DEFAULT_SLICE
) -> DataFrame:
    """Compute a slice's monthly predicted buyer rate from a fresh export and saved model."""
    output_dir = create_temp_dir(spark, "dashboard")
    paths = publish_dashboard_inputs(*read_inputs(spark, data_dir), output_dir)
    return scoring.score_slice(spark, paths.export, paths.model, chosen).drop(
        "mean_score"
    )


@empty_if_untrained(
    """territory string, subchannel string, brand string, month date, n_rows bigint,
    buyer_rate double, mean_score double, prediction_rate double"""
)
def score_all_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean purchase probability and actual buyer rate per slice and month."""
    output_dir = create_temp_dir(spark, "dashboard")
    paths = publish_dashboard_inputs(*read_inputs(spark, data_dir), output_dir)
    return scoring.score_all_slices(spark, paths.export, paths.model, output_dir)[
        "slice_scores"
    ]


@empty_if_untrained(
    """month date, n_rows bigint, discount_scaled_mean double, vol_scaled_mean double,
    mean_score double"""
)
def score_slice_training_scale(
    spark: SparkSession, data_dir: str, chosen: Slice = DEFAULT_SLICE
) -> DataFrame:
    """Compute a slice's monthly purchase probability from the stored base table and saved model."""
    inputs = read_inputs(spark, data_dir)
    output_dir = create_temp_dir(spark, "serving")
    save_boosted_model(*inputs, output_dir)
    serving.store_base_table(*inputs, output_dir)
    return scoring.score_stored_slice(spark, output_dir, f"{output_dir}/model", chosen)
