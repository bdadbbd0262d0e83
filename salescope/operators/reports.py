"""Business reports. Rows with a null grouping key are excluded from the groups.

Reports that take ``customers`` aggregate the enriched sales with left join semantics: a sale
counts once per distinct matching customer row, or once if there is no match.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions.bands import REVENUE_BANDS, VOLUME_BANDS
from salescope.functions.columns import explode_records, total
from salescope.functions.discounts import abs_discount, discount_rate, zero_to_null
from salescope.operators.cleaning import valid_month_sales
from salescope.operators.ordering import sort_by_measure
from salescope.operators.totals import enriched_totals


def territory_summary(distinct_sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Summarize customers, discount rate, revenue and volume by territory and subchannel."""

    def build_summary_stats(name: str) -> list[Column]:
        return [
            F.min(f"{name}_min").alias(f"{name}_min"),
            F.max(f"{name}_max").alias(f"{name}_max"),
            F.try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_count")).alias(
                f"{name}_mean"
            ),
        ]

    return (
        enriched_totals(
            distinct_sales, customers, ["territory", "subchannel", "customer_id"]
        )
        .filter(F.isnotnull("territory") & F.isnotnull("subchannel"))
        .groupBy("territory", "subchannel")
        .agg(
            F.count_distinct("customer_id").alias("n_customers"),
            *build_summary_stats("discount_rate"),
            *build_summary_stats("net_rev"),
            _aliased_sum("net_rev_sum"),
            *build_summary_stats("vol"),
            _aliased_sum("vol_sum"),
        )
    )


def customer_month_counts(distinct_sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Count sale lines with a non-null brand per customer and ``ym``, including invalid months."""
    keys = ["customer_id", "ym"]
    n_sales = F.count("brand").alias("n_sales")
    keyed_sales = distinct_sales.filter(F.isnotnull("customer_id") & F.isnotnull("ym"))
    return (
        enriched_totals(keyed_sales, customers, keys, n_sales)
        .groupBy(*keys)
        .agg(_aliased_sum("n_sales"))
    )


def _aliased_sum(name: str) -> Column:
    return total(name).alias(name)


def _revenue_per_unit() -> Column:
    return F.try_divide(total("net_rev_sum"), total("vol_sum")).alias(
        "revenue_per_unit"
    )


def brand_unit_revenue(distinct_sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute total revenue, total volume and revenue per unit for each brand."""
    return (
        enriched_totals(
            distinct_sales.filter(F.isnotnull("brand")), customers, ["brand"]
        )
        .groupBy("brand")
        .agg(_aliased_sum("net_rev_sum"), _aliased_sum("vol_sum"), _revenue_per_unit())
    )


def line_share(
    distinct_sales: DataFrame, customers: DataFrame, key: str, *extra_aggs: Column
) -> DataFrame:
    """Compute each ``key``'s sale lines with a customer ID as a percentage of all lines.

    Results are sorted in ascending order. The denominator is computed from the grouped rows
    before the null group is dropped, so the sales are scanned only once. ``extra_aggs`` are
    additional aggregates over ``enriched_totals``.
    """
    n_sales = F.count("customer_id").alias("n_sales")
    totals = enriched_totals(distinct_sales, customers, [key], n_sales)
    groups = totals.groupBy(key).agg(
        _aliased_sum("n_lines"), _aliased_sum("n_sales"), *extra_aggs
    )
    share = 100 * F.col("n_sales") / F.sum("n_lines").over(Window.partitionBy())
    extra_cols = groups.drop(key, "n_lines", "n_sales").columns
    shares = groups.select(key, "n_sales", share.alias("share_pct"), *extra_cols)
    return sort_by_measure(shares.filter(F.isnotnull(key)), "n_sales", key)


def brand_share(distinct_sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute each brand's share of all sale lines and its revenue per unit."""
    return line_share(distinct_sales, customers, "brand", _revenue_per_unit())


def segment_share(distinct_sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute each product segment's share of all sale lines."""
    return line_share(distinct_sales, customers, "segment")


def segment_discount_trend(distinct_sales: DataFrame) -> DataFrame:
    """Compute discount frequency and depth by segment and month."""
    nonzero_rate = zero_to_null("rate")
    return (
        valid_month_sales(distinct_sales.filter(F.isnotnull("segment")))
        .withColumn("rate", discount_rate())
        .groupBy("segment", "month")
        .agg(
            F.count("*").alias("n_sales"),
            F.count(nonzero_rate).alias("n_discounted"),
            F.avg("rate").alias("rate_mean"),
            F.avg(nonzero_rate).alias("rate_nonzero_mean"),
            total(abs_discount()).alias("abs_discount_sum"),
            total("net_rev").alias("net_rev_sum"),
        )
    )


def segment_territory_mix(distinct_sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute each segment's revenue share and top brand by volume within each territory."""
    keys = ["territory", "segment", "brand"]
    brand_totals = (
        enriched_totals(distinct_sales, customers, keys)
        .filter(F.isnotnull("territory") & F.isnotnull("segment"))
        .groupBy(*keys)
        .agg(
            _aliased_sum("n_lines"),
            _aliased_sum("vol_sum"),
            _aliased_sum("net_rev_sum"),
        )
    )
    brand_sort_key = F.when(F.isnotnull("brand"), F.struct(-F.col("vol_sum"), "brand"))
    segment_totals = brand_totals.groupBy("territory", "segment").agg(
        F.sum("n_lines").alias("n_sales"),
        _aliased_sum("vol_sum"),
        _aliased_sum("net_rev_sum"),
        F.min_by("brand", brand_sort_key).alias("top_brand"),
    )
    territory_revenue = F.sum("net_rev_sum").over(Window.partitionBy("territory"))
    revenue_pct = F.try_divide(100 * F.col("net_rev_sum"), territory_revenue)
    return segment_totals.select(
        *segment_totals.drop("top_brand").columns,
        revenue_pct.alias("revenue_pct"),
        "top_brand",
    )


def band_distribution(distinct_sales: DataFrame) -> DataFrame:
    """Count sales per volume and revenue band, including empty bands.

    ``n_sales`` counts sales labelled with the band, and ``n_strict`` counts those whose value is
    within its range. The difference is the sales that match no band and fall back to the top one.
    """
    band_specs = {"vol": VOLUME_BANDS, "net_rev": REVENUE_BANDS}
    band_counts = distinct_sales.groupBy(
        *(
            bands.label(measure, strict=True).alias(measure)
            for measure, bands in band_specs.items()
        )
    ).count()

    def count_sales_where(condition: Column) -> Column:
        return total(F.when(condition, F.col("count")))

    return band_counts.select(
        explode_records(
            {
                "measure": F.lit(measure),
                "band": F.lit(band),
                "n_sales": count_sales_where(
                    F.coalesce(measure, F.lit(bands.fallback)) == band
                ),
                "n_strict": count_sales_where(F.col(measure) == band),
            }
            for measure, bands in band_specs.items()
            for band in bands.upper_edges
        )
    )
