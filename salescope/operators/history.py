"""Customer purchase history for a brand, prior to each sale or month.

Functions take raw sales and deduplicate them internally, after filtering to the rows they need.
A customer's history is ordered by month, then by arrival. Sales can be heavily skewed towards one
customer, so sale-level windows are split into blocks, and windows partitioned only by customer
run on monthly aggregates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions.columns import null_to_zero, total
from salescope.functions.discounts import abs_discount
from salescope.operators.cleaning import valid_month_sales, dedup_rows
from salescope.operators.ordering import BLOCK, BlockedWindow, asc_nulls_last
from salescope.schemas import LEDGER_ORDER, TARGET_BRAND

CUSTOMER_MONTH = ("customer_id", "month")


def is_brand(brand: str) -> Column:
    """Return 1 for an exact brand match and 0 otherwise, including for null brands."""
    return F.col("brand").eqNullSafe(brand).cast("int")


def filter_brand(sales: DataFrame, brand: str = TARGET_BRAND) -> DataFrame:
    """Keep sales that match ``brand`` exactly."""
    return sales.filter(F.col("brand") == brand)


def label_target(sales: DataFrame, brand: str = TARGET_BRAND) -> DataFrame:
    """Add ``target``, which is 1 for the brand's sales and 0 for all others."""
    return sales.withColumn("target", is_brand(brand))


def attributable_sales(sales: DataFrame) -> DataFrame:
    """Keep sales with a non-null ``customer_id`` and a valid ``month``."""
    return valid_month_sales(sales.filter(F.isnotnull("customer_id")))


def sort_history(sales: DataFrame) -> DataFrame:
    """Deduplicate sales and add ``position``, ordered by customer, ``ym`` and arrival, nulls last."""
    order = [*asc_nulls_last("customer_id"), *asc_nulls_last("ym"), "seq"]
    return BlockedWindow(sales, [], order).row_number(dedup_rows(sales), "position")


def _brand_total_before(
    sales: DataFrame, brand: str, output_col: str, amount: Column
) -> DataFrame:
    brand_sales = filter_brand(sales, brand)
    window = BlockedWindow(brand_sales, ["customer_id"], ["ym", "seq"])
    totals = window.with_totals(
        valid_month_sales(dedup_rows(brand_sales)), before={output_col: amount}
    )
    is_valid = amount.isNotNull() & F.isnotnull("customer_id")
    return totals.withColumn(output_col, F.when(is_valid, F.col(output_col)))


def prior_volume(sales: DataFrame, brand: str = TARGET_BRAND) -> DataFrame:
    """Compute the customer's cumulative brand volume before each sale of the brand.

    Includes earlier sales in the same month. The total is null if the sale's volume or customer
    is null.
    """
    totals = _brand_total_before(sales, brand, "prior_vol", F.col("vol"))
    return totals.select("seq", *CUSTOMER_MONTH, "vol", "prior_vol")


def prior_discount(sales: DataFrame, brand: str = TARGET_BRAND) -> DataFrame:
    """Compute the cumulative absolute discount before each sale, as in ``prior_volume``."""
    totals = _brand_total_before(sales, brand, "prior_discount", abs_discount())
    discount = abs_discount().alias("abs_discount")
    return totals.select("seq", *CUSTOMER_MONTH, discount, "prior_discount")


def _last_non_null(value: Column) -> Column:
    """Return the group's last non-null value, ordered by ``_place``."""
    return F.max_by(value, F.when(value.isNotNull(), F.col("_place")))


def summarize_brand_chunks(
    sales: DataFrame,
    brand: str = TARGET_BRAND,
    order: Sequence[str] = LEDGER_ORDER,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Aggregate the brand's sales into chunks of consecutive sales within a customer-month.

    Most months fit in one chunk; very large ones span several, indexed by ``stretch``. The output
    has everything ``brand_months`` needs, so chunks can be persisted and appended incrementally.
    ``peak_before`` and ``last_before`` are the maximum and last prior cumulative volume within
    the chunk, taken over sales with a non-null volume.
    """
    brand_sales = filter_brand(sales, brand)
    sample_source = (
        brand_sales if sample_from is None else filter_brand(sample_from, brand)
    )
    blocked_window = BlockedWindow(sample_source, ["customer_id"], ["ym", *order])
    blocked = blocked_window.with_block(
        attributable_sales(dedup_rows(brand_sales, order))
    )
    chunk_window = Window.partitionBy(*CUSTOMER_MONTH, BLOCK).orderBy(*order)
    prior_vol = null_to_zero(
        F.sum("vol").over(chunk_window.rowsBetween(Window.unboundedPreceding, -1))
    )
    ranked = blocked.withColumns(
        {
            "_place": F.row_number().over(chunk_window),
            "_before": F.when(F.isnotnull("vol"), prior_vol),
        }
    )
    return ranked.groupBy(*CUSTOMER_MONTH, F.col(BLOCK).alias("stretch")).agg(
        F.count("*").alias("n_sales"),
        F.bool_or(F.isnull("vol")).alias("lacks_vol"),
        total("vol").alias("vol_sum"),
        total(abs_discount()).alias("discount_sum"),
        F.max("_before").alias("peak_before"),
        _last_non_null(F.col("_before")).alias("last_before"),
        _last_non_null(F.col("vol")).alias("last_vol"),
        _last_non_null(abs_discount()).alias("last_discount"),
    )


def brand_months(chunks: DataFrame, order: Sequence[str] = ("stretch",)) -> DataFrame:
    """Roll up chunk summaries to one row per customer and month.

    ``peak_before`` and ``last_before`` become cumulative from the customer's first sale.
    ``weighted_discount`` is the running sum of monthly sale count times monthly discount total,
    including the current month.
    """
    chunk_window = Window.partitionBy("customer_id").orderBy("month", *order)
    vol_offset = null_to_zero(
        F.sum("vol_sum").over(chunk_window.rowsBetween(Window.unboundedPreceding, -1))
    )
    monthly = (
        chunks.withColumns(
            {"_place": F.row_number().over(chunk_window), "_carried": vol_offset}
        )
        .groupBy(*CUSTOMER_MONTH)
        .agg(
            total("n_sales").alias("n_brand_sales"),
            F.bool_or("lacks_vol").alias("lacks_vol"),
            (total("n_sales") * total("discount_sum")).alias("weighted_discount"),
            F.max(F.col("_carried") + F.col("peak_before")).alias("peak_before"),
            _last_non_null(F.col("_carried") + F.col("last_before")).alias(
                "last_before"
            ),
            _last_non_null(F.col("last_vol")).alias("last_vol"),
            _last_non_null(F.col("last_discount")).alias("last_discount"),
        )
    )
    cumulative_window = Window.partitionBy("customer_id").orderBy("month")
    return monthly.withColumn(
        "weighted_discount", F.sum("weighted_discount").over(cumulative_window)
    )


def history_features() -> dict[str, Column]:
    """Derive ``prior_discount`` and ``prior_vol`` from ``brand_months`` output and ``n_versions``.

    The results equal the per-customer-month maxima in ``expanded_base_table`` but avoid its join
    fan-out. That table repeats each sale ``n_versions`` times, once per customer record, and
    counts each discount once per sale of the brand in its month. A sale with a null volume
    contributes 0 to the maximum. Both features are 0 in months with no sales of the brand.
    """
    n_versions = F.coalesce("n_versions", F.lit(1))
    discount = n_versions * n_versions * F.col("weighted_discount") - F.col(
        "last_discount"
    )
    # Duplicates of a sale can only raise the maximum when no later sale follows them.
    volume = F.greatest(
        n_versions * F.col("peak_before"),
        n_versions * F.col("last_before") + (n_versions - 1) * F.col("last_vol"),
        F.when(F.col("lacks_vol"), 0.0),
    )
    return {"prior_discount": null_to_zero(discount), "prior_vol": null_to_zero(volume)}


def brand_totals(brand: str) -> list[Column]:
    """Return the ``brand_discount`` and ``brand_vol`` aggregates. Expects deduplicated sales."""
    matches_brand = F.col("brand") == brand
    return [
        total(F.when(matches_brand, abs_discount())).alias("brand_discount"),
        total(F.when(matches_brand, F.col("vol"))).alias("brand_vol"),
    ]


def as_prior_totals(totals: DataFrame) -> DataFrame:
    """Rename full-history ``brand_totals`` for use as the following month's features."""
    return totals.withColumnsRenamed(
        {"brand_discount": "prior_discount", "brand_vol": "prior_vol"}
    )


def with_prior_month_totals(
    monthly: DataFrame, by: Sequence[str] = ("customer_id",)
) -> DataFrame:
    """Add ``prior_discount`` and ``prior_vol``: the ``brand_totals`` of strictly earlier months."""
    prior_window = (
        Window.partitionBy(*by)
        .orderBy("month")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return monthly.withColumns(
        {
            "prior_discount": null_to_zero(F.sum("brand_discount").over(prior_window)),
            "prior_vol": null_to_zero(F.sum("brand_vol").over(prior_window)),
        }
    )


def point_in_time_months(
    sales: DataFrame, brand: str = TARGET_BRAND, order: Sequence[str] = LEDGER_ORDER
) -> DataFrame:
    """Return each active customer-month with its ``target`` and the totals of earlier months."""
    # Other brands' sales only mark a month as active, so they need no deduplication.
    combined_sales = dedup_rows(filter_brand(sales, brand), order).unionByName(
        sales.filter(is_brand(brand) == 0)
    )
    monthly = (
        attributable_sales(combined_sales)
        .groupBy(*CUSTOMER_MONTH)
        .agg(F.max(is_brand(brand)).alias("target"), *brand_totals(brand))
    )
    return with_prior_month_totals(monthly).drop("brand_discount", "brand_vol")


def fill_missing_history(df: DataFrame) -> DataFrame:
    """Set both history features to 0 where a join found no history."""
    return df.fillna(0.0, ["prior_discount", "prior_vol"])


def brand_history_all_brands(sales: DataFrame) -> DataFrame:
    """Compute each brand's label and strictly prior totals for every active customer-month.

    A brand's rows start at the customer's first purchase of it. Each purchase month is
    forward-filled over the active months until the next purchase, so the cost scales with the
    output size and no cross join of customers, months and brands is needed.
    """
    purchases = (
        attributable_sales(dedup_rows(sales))
        .groupBy(*CUSTOMER_MONTH, "brand")
        .agg(
            total(abs_discount()).alias("brand_discount"),
            total("vol").alias("brand_vol"),
        )
    )
    customer_window = Window.partitionBy("customer_id").orderBy("month")
    unbounded_window = customer_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # The calendar array has one entry per month, regardless of the customer's sale count.
    with_calendar = purchases.withColumns(
        {
            "calendar": F.sort_array(F.collect_set("month").over(unbounded_window)),
            "place": F.dense_rank().over(customer_window),
        }
    ).filter(F.isnotnull("brand"))

    next_position = F.lead("place").over(
        Window.partitionBy("customer_id", "brand").orderBy("month")
    )
    span = F.coalesce(next_position, F.size("calendar") + 1) - F.col("place")
    forward_filled = (
        with_prior_month_totals(with_calendar, by=("customer_id", "brand"))
        .withColumn("span", span)
        .drop("month")
        .select(
            "*",
            F.posexplode(F.slice("calendar", "place", "span")).alias("offset", "month"),
        )
    )
    is_purchase_month = F.col("offset") == 0

    def get_prior_total(prior_col: str, amount_col: str) -> Column:
        return (
            F.col(prior_col)
            + F.when(is_purchase_month, 0.0).otherwise(F.col(amount_col))
        ).alias(prior_col)

    return forward_filled.select(
        *CUSTOMER_MONTH,
        "brand",
        get_prior_total("prior_discount", "brand_discount"),
        get_prior_total("prior_vol", "brand_vol"),
        is_purchase_month.cast("int").alias("target"),
    )
