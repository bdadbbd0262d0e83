"""Customer-month training tables for the classifiers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.functions.columns import explode_records, seeded_uniform
from salescope.operators.cleaning import (
    customer_versions,
    valid_month_sales,
    dedup_rows,
    distinct_customer_locations,
)
from salescope.operators.history import (
    CUSTOMER_MONTH,
    as_prior_totals,
    attributable_sales,
    brand_months,
    summarize_brand_chunks,
    brand_totals,
    fill_missing_history,
    filter_brand,
    history_features,
    is_brand,
    point_in_time_months,
)
from salescope.schemas import LEDGER_ORDER, TARGET_BRAND

TRAINING_KEY = (*CUSTOMER_MONTH, "territory", "subchannel")
TRAINING_COLUMNS = (*TRAINING_KEY, "prior_discount", "prior_vol", "target")


def label_customer_months(
    sales: DataFrame, customers: DataFrame, brand: str = TARGET_BRAND
) -> DataFrame:
    """Return the training table's keys and ``target`` without computing history features."""
    by_customer_month = attributable_sales(sales).groupBy(*CUSTOMER_MONTH)
    labelled = by_customer_month.agg(F.max(is_brand(brand)).alias("target"))
    with_locations = labelled.join(
        distinct_customer_locations(customers), "customer_id"
    )
    return with_locations.select(*TRAINING_KEY, "target")


def build_activity_runs(
    sales: DataFrame, brand: str = TARGET_BRAND, order: Sequence[str] = LEDGER_ORDER
) -> DataFrame:
    """Union ``summarize_brand_chunks`` with an empty chunk per customer-month with other sales."""
    other_sales = attributable_sales(sales.filter(is_brand(brand) == 0))
    return summarize_brand_chunks(sales, brand, order).unionByName(
        other_sales.select(*CUSTOMER_MONTH).distinct(), allowMissingColumns=True
    )


def build_training_rows(monthly_history: DataFrame, customers: DataFrame) -> DataFrame:
    """Build the training table from ``brand_months`` of the full ``build_activity_runs`` output."""
    # Customer versions with nulls still fan out the sales, so count them before dropping them.
    customer_locations = (
        customer_versions(customers)
        .select("customer_id", "territory", "subchannel", "n_versions")
        .dropna()
        .distinct()
    )
    target = (F.col("n_brand_sales") > 0).cast("int")
    return (
        monthly_history.join(customer_locations, "customer_id")
        .withColumns({**history_features(), "target": target})
        .select(*TRAINING_COLUMNS)
    )


def training_table(
    sales: DataFrame,
    customers: DataFrame,
    brand: str = TARGET_BRAND,
    order: Sequence[str] = LEDGER_ORDER,
) -> DataFrame:
    """Build history features and a label per customer, active month, territory and subchannel.

    The features leak the label: they include the current month's sales and are 0 whenever the
    brand was not bought, so a nonzero feature implies ``target`` is 1. They match what the
    dashboard shows; use ``point_in_time_table`` for prediction.
    """
    return build_training_rows(
        brand_months(build_activity_runs(sales, brand, order)), customers
    )


def point_in_time_table(
    sales: DataFrame,
    customers: DataFrame,
    brand: str = TARGET_BRAND,
    order: Sequence[str] = LEDGER_ORDER,
) -> DataFrame:
    """Build ``training_table`` rows with totals from prior months only, counting each sale once."""
    monthly_history = point_in_time_months(sales, brand, order)
    return monthly_history.join(
        distinct_customer_locations(customers), "customer_id"
    ).select(*TRAINING_COLUMNS)


def build_next_month_features(
    sales: DataFrame, customers: DataFrame, brand: str = TARGET_BRAND
) -> DataFrame:
    """Build every customer's point-in-time features for the month after the latest sale."""
    brand_sales = attributable_sales(dedup_rows(filter_brand(sales, brand)))
    totals = as_prior_totals(
        brand_sales.groupBy("customer_id").agg(*brand_totals(brand))
    )
    next_month = valid_month_sales(sales).agg(F.add_months(F.max("month"), 1)).scalar()
    customer_history = distinct_customer_locations(customers).join(
        totals, "customer_id", "left"
    )
    features = fill_missing_history(customer_history).withColumn("month", next_month)
    return features.select(*TRAINING_KEY, "prior_discount", "prior_vol")


def customer_month_rollup(base_table: DataFrame, keep_keys: bool = True) -> DataFrame:
    """Roll up a base table, expanded or not, into the training table using per-group maximums."""
    aggregated = (
        base_table.dropna(subset=list(TRAINING_KEY))
        .groupBy(*TRAINING_KEY)
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("prior_discount", "prior_vol", "target")
            )
        )
    )
    return aggregated if keep_keys else aggregated.drop(*CUSTOMER_MONTH)


def train_test_split(
    table: DataFrame,
    test_share: float = 0.2,
    seed: int = 0,
    keys: Sequence[str] = TRAINING_KEY,
) -> DataFrame:
    """Add a ``split`` column: ``test`` for a random fraction of rows and ``train`` for the rest.

    A row's assignment depends only on the seed and its keys, so it is stable as the table grows.
    """
    if not 0 <= test_share <= 1:
        raise ValueError(f"test_share must lie between 0 and 1, not {test_share}")
    is_test = seeded_uniform(keys, seed) < test_share
    return table.withColumn("split", F.when(is_test, "test").otherwise("train"))


def audit_label_leakage(table: DataFrame, variant: str) -> DataFrame:
    """Compute the buyer rate for training rows with and without history.

    A rate of 1 among rows with history indicates label leakage.
    """
    has_history = (F.col("prior_vol") != 0) | (F.col("prior_discount") != 0)
    counts = table.select(
        explode_records(
            {
                "variant": F.lit(variant),
                "has_history": F.lit(history_flag),
                "n_rows": F.count_if(has_history == history_flag),
                "n_buyers": F.count_if(
                    (has_history == history_flag) & (F.col("target") == 1)
                ),
            }
            for history_flag in (False, True)
        )
    )
    return counts.withColumn("buyer_rate", F.try_divide("n_buyers", "n_rows"))
