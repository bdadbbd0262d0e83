"""Deduplicate raw sales, validate their months and enrich them with customer data."""

from collections.abc import Iterator, Sequence
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from salescope.functions.bands import discount_band, revenue_band, volume_band
from salescope.functions.columns import as_column
from salescope.functions.discounts import abs_discount, discount_rate, zero_to_null
from salescope.functions.months import is_valid_month, parse_month
from salescope.operators.joins import lookup_join
from salescope.schemas import BIGINT, LEDGER_ORDER

_BATCHES_PER_DEDUP = 32


def dedup_rows(
    df: DataFrame, order: Sequence[str] = LEDGER_ORDER, count_as: str | None = None
) -> DataFrame:
    """Deduplicate on all columns except ``order``, keeping the first row by ``order``.

    Nulls compare equal. ``count_as`` names an optional column for the number of copies. Uses an
    aggregation rather than a window, so any number of duplicates is combined before the shuffle.
    """
    key_cols = [as_column(name) for name in df.columns if name not in order]
    if len(order) == 1:
        order_aggs = [F.min(order[0]).alias(order[0])]
    else:
        order_aggs = [F.min(F.struct(*order))[name].alias(name) for name in order]
    grouped = df.groupBy(*key_cols).agg(*order_aggs, F.count("*").alias("_copies"))
    count_cols = [F.col("_copies").alias(count_as)] if count_as else []
    return grouped.select(*map(as_column, df.columns), *count_cols)


def dedup_within_partitions(df: DataFrame, count_as: str) -> DataFrame:
    """Deduplicate rows within chunks of consecutive Arrow batches, without a shuffle.

    Duplicates in different chunks remain separate rows with partial counts in ``count_as``. This
    shrinks skewed groups before a shuffle on a subset of the columns, where ``groupBy`` would need
    an extra shuffle on all of them.
    """
    columns = df.columns

    def dedup_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, _BATCHES_PER_DEDUP)):
            groups = pa.Table.from_batches(chunk).group_by(columns, use_threads=False)
            counts = groups.aggregate([([], "count_all")]).select(
                [*columns, "count_all"]
            )
            yield from counts.rename_columns([*columns, count_as]).to_batches()

    return df.mapInArrow(
        dedup_batches, StructType([*df.schema, StructField(count_as, BIGINT)])
    )


def customer_versions(customers: DataFrame) -> DataFrame:
    """Return distinct customer rows with ``n_copies`` per row and ``n_versions`` per customer.

    Joining to a customer with multiple versions duplicates each of its sales.
    """
    versions = dedup_rows(customers, order=(), count_as="n_copies")
    return versions.withColumn(
        "n_versions", F.count("*").over(Window.partitionBy("customer_id"))
    )


def distinct_customer_locations(customers: DataFrame) -> DataFrame:
    """Return the distinct customer, territory and subchannel combinations that have no nulls."""
    return (
        customers.select("customer_id", "territory", "subchannel").dropna().distinct()
    )


def valid_month_sales(sales: DataFrame) -> DataFrame:
    """Filter to sales with a valid ``ym`` and add the first day of that month as ``month``."""
    return sales.filter(is_valid_month()).withColumn("month", parse_month())


def undated_sales(sales: DataFrame) -> DataFrame:
    """Return the sales rejected by ``valid_month_sales``, with a ``reason`` column."""
    reason = F.when(F.col("ym").isNull(), "missing_month").otherwise("invalid_month")
    # Invalid rows are rare, so rebalance to avoid writing one small file per input split.
    return (
        sales.filter(~is_valid_month()).withColumn("reason", reason).hint("rebalance")
    )


def attach_customers(
    sales: DataFrame,
    customers: DataFrame,
    spread_by: Sequence[str] = LEDGER_ORDER,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Left-join sales to the distinct customer rows and add a ``matched`` flag.

    The join on ``customer_id`` is null-safe, and yields one row per customer version. Customer
    columns whose names collide with sales columns are prefixed with ``customer_``. See
    ``lookup_join`` for ``spread_by`` and ``sample_from``.
    """
    shared_cols = set(sales.columns) & set(customers.drop("customer_id").columns)
    renamed = customers.withColumnsRenamed(
        {name: f"customer_{name}" for name in shared_cols}
    )
    versions = renamed.distinct().withColumn("matched", F.lit(True))
    joined = lookup_join(
        sales, versions, ["customer_id"], "left", spread_by, sample_from
    )
    return joined.withColumn("matched", F.col("matched").isNotNull())


def enrich_sales(
    sales: DataFrame, customers: DataFrame, order: Sequence[str] = LEDGER_ORDER
) -> DataFrame:
    """Deduplicate sales and join the customer columns to produce the input for reports."""
    return attach_customers(
        dedup_rows(sales, order), customers, order, sample_from=sales
    )


def with_rates_and_bands(sales: DataFrame) -> DataFrame:
    """Add the absolute discount, the discount rate, and the volume, revenue and discount bands."""
    df = sales.withColumns(
        {"abs_discount": abs_discount(), "discount_rate": discount_rate()}
    )
    return df.withColumns(
        {
            "discount_rate_nonzero": zero_to_null("discount_rate"),
            "volume_band": volume_band(),
            "revenue_band": revenue_band(),
            "discount_band": discount_band("discount_rate"),
        }
    )
