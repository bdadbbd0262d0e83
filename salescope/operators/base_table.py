"""The analytical base table: valid-month sales with customer, label and purchase history."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.functions.columns import null_to_zero
from salescope.functions.discounts import abs_discount
from salescope.functions.months import format_month
from salescope.operators.cleaning import (
    customer_versions,
    valid_month_sales,
    dedup_rows,
)
from salescope.operators.history import (
    CUSTOMER_MONTH,
    attributable_sales,
    brand_months,
    summarize_brand_chunks,
    fill_missing_history,
    filter_brand,
    history_features,
    is_brand,
    label_target,
    point_in_time_months,
)
from salescope.operators.joins import lookup_join
from salescope.operators.ordering import BlockedWindow
from salescope.operators.sampling import sample_for_partitioning
from salescope.schemas import CUSTOMERS_SCHEMA, LEDGER_ORDER, TARGET_BRAND
from salescope.session import target_partition_count
from salescope.sources.storage import materialize

BASE_COLUMNS = (
    "territory",
    "subchannel",
    "discount",
    "brand",
    "month",
    "customer_id",
    "vol",
    "target",
    "prior_vol",
    "prior_discount",
    "month_label",
)

# Salting per customer-month: target output rows per bucket, and maximum buckets per task.
_PAIRS_PER_PIECE = 64
_PIECES_PER_TASK = 4


def labelled_sales(
    sales: DataFrame,
    customers: DataFrame,
    brand: str = TARGET_BRAND,
    order: Sequence[str] = LEDGER_ORDER,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Build the base table without history features, including each customer's ``n_versions``."""
    valid_sales = valid_month_sales(dedup_rows(sales, order))
    versions = customer_versions(customers).select(
        *CUSTOMERS_SCHEMA.names, "n_versions"
    )
    sample_source = sales if sample_from is None else sample_from
    joined = lookup_join(
        valid_sales, versions, ["customer_id"], "left", order, sample_source
    )
    return label_target(joined, brand).withColumn("month_label", format_month())


def _sales_with_history(
    sales: DataFrame,
    customers: DataFrame,
    monthly_history: DataFrame,
    brand: str,
    order: Sequence[str],
    sample_from: DataFrame,
) -> DataFrame:
    """Return ``labelled_sales`` with the columns of the matching ``monthly_history`` row, if any.

    Each customer's versions and history are collected into one row, so sales need only one join
    and at most one shuffle for both. That row has one entry per month, regardless of sales count.
    """
    metrics = F.struct(*monthly_history.drop(*CUSTOMER_MONTH).columns)
    entries = monthly_history.select(
        "customer_id", F.struct("month", metrics).alias("entry")
    )
    location = F.struct("territory", "subchannel").alias("place")
    locations = customers.distinct().select("customer_id", location)
    customer_lookup = (
        entries.unionByName(locations, allowMissingColumns=True)
        .groupBy("customer_id")
        .agg(
            F.map_from_entries(F.collect_list("entry")).alias("_months"),
            F.collect_list("place").alias("_places"),
        )
    )
    labelled = label_target(valid_month_sales(dedup_rows(sales, order)), brand)
    joined = lookup_join(
        labelled, customer_lookup, ["customer_id"], "left", order, sample_from
    )
    return joined.withColumn("_figures", F.col("_months")[F.col("month")]).select(
        *order,
        *CUSTOMER_MONTH,
        *("brand", "vol", "discount", "target", "_figures.*"),
        format_month().alias("month_label"),
        F.nullifzero(F.array_size("_places")).alias("n_versions"),
        F.inline_outer("_places"),
    )


def base_table(
    sales: DataFrame,
    customers: DataFrame,
    brand: str = TARGET_BRAND,
    order: Sequence[str] = LEDGER_ORDER,
) -> DataFrame:
    """Build one row per distinct valid-month sale and customer version, with history features."""
    sample = sample_for_partitioning(sales.select("customer_id", "ym", "brand", *order))
    history = brand_months(summarize_brand_chunks(sales, brand, order, sample))
    enriched = _sales_with_history(sales, customers, history, brand, order, sample)
    return enriched.withColumns(history_features()).select(*order, *BASE_COLUMNS)


def point_in_time_base_table(
    sales: DataFrame,
    customers: DataFrame,
    brand: str = TARGET_BRAND,
    order: Sequence[str] = LEDGER_ORDER,
) -> DataFrame:
    """Build ``base_table`` with totals from strictly earlier months, counting each sale once."""
    history = point_in_time_months(sales, brand, order).drop("target")
    enriched = _sales_with_history(
        sales, customers, history, brand, order, sample_from=sales
    )
    return fill_missing_history(enriched).select(*order, *BASE_COLUMNS)


def _joined_month_sizes(
    sales: DataFrame, customers: DataFrame, brand: str
) -> DataFrame:
    """Count total and target-brand rows per customer-month after joining sales to customers."""
    versions = (
        customers.distinct()
        .groupBy("customer_id")
        .agg(F.count("*").alias("n_versions"))
    )
    return (
        attributable_sales(dedup_rows(sales))
        .groupBy(*CUSTOMER_MONTH)
        .agg(F.count("*").alias("n_rows"), F.sum(is_brand(brand)).alias("n_target"))
        .join(versions, "customer_id", "left")
        .fillna(1, ["n_versions"])
        .withColumns(
            {name: F.col(name) * F.col("n_versions") for name in ("n_rows", "n_target")}
        )
    )


def fanout_audit(
    sales: DataFrame, customers: DataFrame, brand: str = TARGET_BRAND
) -> DataFrame:
    """Count the rows per customer-month after each history join in ``expanded_base_table``.

    Counts are exact up to 38 digits, and null on overflow.
    """
    fanout = F.greatest("n_target", F.lit(1)).cast("decimal(38,0)")
    after_volume = F.try_multiply(F.col("n_rows").cast("decimal(38,0)"), fanout)
    after_discount = F.try_multiply(after_volume, F.try_multiply(fanout, fanout))
    return _joined_month_sizes(sales, customers, brand).select(
        *CUSTOMER_MONTH,
        "n_rows",
        "n_target",
        after_volume.alias("rows_after_volume"),
        after_discount.alias("rows_after_discount"),
    )


def expanded_base_table(
    sales: DataFrame, customers: DataFrame, brand: str = TARGET_BRAND
) -> DataFrame:
    """Build the many-to-many base table, for reconciliation with exports built the same way.

    Each row is joined to the prior cumulative volume of every target-brand row in its
    customer-month. The same self-join is then applied to the result for discounts. A month with
    ``n`` rows, ``k`` of them for the brand, therefore fans out to ``n * k**3`` rows. Run
    ``fanout_audit`` first, and filter ``sales`` to the customers you need.
    """
    sample = valid_month_sales(
        sample_for_partitioning(sales.select("customer_id", "ym", "brand", "seq"))
    )
    brand_sample = filter_brand(sample, brand)
    sizes = materialize(_joined_month_sizes(sales, customers, brand))
    brand_sales = attributable_sales(dedup_rows(filter_brand(sales, brand)))
    joined = lookup_join(
        brand_sales, sizes, CUSTOMER_MONTH, "inner", LEDGER_ORDER, brand_sample
    )

    n = F.col("n_rows").cast("double")
    k = F.col("n_target")
    vol_copies = F.col("n_versions")
    discount_copies = F.col("n_versions") * k
    amounts = {
        "prior_vol": vol_copies * F.col("vol"),
        "prior_discount": discount_copies * abs_discount(),
    }
    window = BlockedWindow(brand_sample, ["customer_id"], ["ym", "seq"])
    history = materialize(window.with_totals(joined, before=amounts))

    df = labelled_sales(sales, customers, brand, sample_from=sample).drop("n_versions")
    df = lookup_join(df, sizes, CUSTOMER_MONTH, "left", LEDGER_ORDER, sample)
    df = df.withColumn("lot", F.xxhash64("seq", "territory", "subchannel"))
    df = attach_history(df, history, "prior_vol", F.col("vol"), vol_copies, n * k)
    df = attach_history(
        df, history, "prior_discount", abs_discount(), discount_copies, n * k**3
    )
    return df.select("seq", *BASE_COLUMNS)


def attach_history(
    rows: DataFrame,
    offers: DataFrame,
    name: str,
    amount: Column,
    copies: Column,
    n_pairs: Column,
) -> DataFrame:
    """Left-join the running totals in ``offers`` on customer and month; unmatched rows get 0.

    Each row of ``offers`` represents ``copies`` identical sales. The first copy has the total in
    column ``name``, and each subsequent copy adds ``amount``. All get 0 if the amount is null.

    A few rows can fan out heavily, so each customer-month is salted according to ``n_pairs``, its
    output row count, which must be available on both sides. Rows are assigned to salt buckets by
    the hash in ``lot``, and ``offers`` is replicated to every bucket. ``lot`` is rehashed for each
    output row.
    """
    n_partitions = target_partition_count(rows.sparkSession)
    max_buckets = F.lit(_PIECES_PER_TASK * n_partitions)
    # Rows with no matching history can go to any bucket.
    n_buckets = F.ceil(F.least(F.nullifzero(n_pairs) / _PAIRS_PER_PIECE, max_buckets))

    def repartition_by_salt(df: DataFrame, salt: Column) -> DataFrame:
        """Assign a month's salt buckets to partitions round-robin. AQE must not coalesce them."""
        first_partition = F.pmod(F.xxhash64(*CUSTOMER_MONTH), F.lit(n_partitions))
        partition_id = ((first_partition + F.col("_piece")) % n_partitions).cast("int")
        salted = df.withColumn("_piece", salt).withColumn("_task", partition_id)
        return salted.repartitionById(n_partitions, "_task")

    join_keys = [*CUSTOMER_MONTH, "_piece", "_task"]
    replicated = repartition_by_salt(
        offers, F.explode(F.sequence(F.lit(0), n_buckets - 1))
    ).select(
        *join_keys,
        name,
        amount.alias("_step"),
        copies.alias("_copies"),
        F.col("seq").alias("_offer"),
    )
    return (
        repartition_by_salt(rows, F.pmod("lot", n_buckets))
        .join(replicated, join_keys, "left")
        .withColumn(
            "_copy", F.explode_outer(F.sequence(F.lit(0), F.col("_copies") - 1))
        )
        .withColumn(name, null_to_zero(F.col(name) + F.col("_copy") * F.col("_step")))
        .withColumn("lot", F.xxhash64("lot", "_offer", "_copy"))
        .drop("_piece", "_task", "_step", "_copies", "_offer", "_copy")
    )
