"""Partial aggregates of enriched sales that avoid shuffling raw sales for the customer join."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.functions.discounts import discount_rate
from salescope.operators.joins import null_safe_join
from salescope.schemas import CUSTOMERS_SCHEMA
from salescope.session import can_broadcast

_STATISTICS = {"min": F.min, "max": F.max, "sum": F.sum, "count": F.count}


def enriched_totals(
    sales: DataFrame, customers: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Partially aggregate sales by ``keys``, with the same join fan-out as ``attach_customers``.

    A key may have multiple rows, so callers must aggregate again. Rows contain ``n_lines``; the
    ``_min``, ``_max``, ``_sum`` and ``_count`` of ``vol``, ``net_rev`` and ``discount_rate``; and
    any ``extra_aggs``. Spark prunes the aggregates that the caller does not use.

    Customers are broadcast if they fit within the broadcast threshold. Otherwise, sales are
    pre-aggregated per customer before the join, reducing even the largest customer to a few rows.
    """
    measures = {
        "vol": F.col("vol"),
        "net_rev": F.col("net_rev"),
        "discount_rate": discount_rate(),
    }
    aggregates = [F.count("*").alias("n_lines"), *extra_aggs] + [
        agg_func(measure).alias(f"{name}_{suffix}")
        for name, measure in measures.items()
        for suffix, agg_func in _STATISTICS.items()
    ]
    distinct_customers = customers.distinct().select(*CUSTOMERS_SCHEMA.names)
    if can_broadcast(distinct_customers):
        joined = null_safe_join(
            sales, F.broadcast(distinct_customers), ["customer_id"], "left"
        )
        return joined.groupBy(*keys).agg(*aggregates)
    sales_keys = [key for key in keys if key not in CUSTOMERS_SCHEMA.names]
    customer_totals = sales.groupBy("customer_id", *sales_keys).agg(*aggregates)
    return null_safe_join(customer_totals, distinct_customers, ["customer_id"], "left")
