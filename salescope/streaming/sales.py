"""Streaming sales jobs. Sales are deduplicated across all batches, with no time limit."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions.columns import as_column, total
from salescope.functions.discounts import discount_rate
from salescope.models.persistence import load_model
from salescope.models.scoring import predict_probability
from salescope.operators.cleaning import (
    attach_customers,
    valid_month_sales,
    distinct_customer_locations,
)
from salescope.operators.history import (
    CUSTOMER_MONTH,
    as_prior_totals,
    attributable_sales,
    brand_totals,
    is_brand,
    with_prior_month_totals,
)
from salescope.operators.joins import null_safe_join
from salescope.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    INT,
    SALES_SCHEMA,
    STRING,
    TARGET_BRAND,
    enforce_schema,
    enforce_input_schemas,
    schema_of,
)
from salescope.sources.batches import BatchTable
from salescope.sources.storage import create_local_df
from salescope.streaming.runner import RunningStream, start_stream

_HISTORY_INPUT_COLUMNS = (*CUSTOMER_MONTH, "brand", "vol", "discount")
_TERRITORY_MONTH_KEY = ("territory", "subchannel", "month")
_TERRITORY_SUMMARY_SCHEMA = schema_of(
    territory=STRING,
    subchannel=STRING,
    month=DATE,
    n_sales=BIGINT,
    n_customers=BIGINT,
    net_rev_sum=DOUBLE,
    vol_sum=DOUBLE,
    discount_rate_mean=DOUBLE,
    n_rates=BIGINT,
    rate_sum=DOUBLE,
)
_CUSTOMER_HISTORY_SCHEMA = schema_of(
    customer_id=BIGINT,
    month=DATE,
    n_sales=BIGINT,
    target=INT,
    prior_discount=DOUBLE,
    prior_vol=DOUBLE,
    brand_discount=DOUBLE,
    brand_vol=DOUBLE,
)
_CUSTOMER_TOTALS_SCHEMA = schema_of(
    customer_id=BIGINT, last_month=DATE, brand_discount=DOUBLE, brand_vol=DOUBLE
)
_CUSTOMER_SCORES_SCHEMA = schema_of(
    customer_id=BIGINT,
    territory=STRING,
    subchannel=STRING,
    last_month=DATE,
    prior_discount=DOUBLE,
    prior_vol=DOUBLE,
    score=DOUBLE,
)


def _dedup_stream(sales: DataFrame) -> DataFrame:
    """Drop ``seq`` and deduplicate rows within and across micro-batches.

    ``dropDuplicates`` would send all duplicates of a row to one task, whereas an aggregation
    combines them before the shuffle. It emits every group updated by a batch, and a row is new if
    its min and max batch timestamps are equal. Spark reuses the timestamp when it replays a batch.
    """
    dedup_columns = [as_column(name) for name in sales.columns if name != "seq"]
    grouped = sales.withColumn("_seen", F.current_timestamp()).groupBy(*dedup_columns)
    is_new = F.min("_seen") == F.max("_seen")
    return grouped.agg(is_new.alias("_new")).filter("_new").drop("_new")


def _hash_remarks(sales: DataFrame) -> DataFrame:
    """Hash ``remark`` to keep the state small in jobs that only need it for deduplication."""
    return sales.withColumn("remark", F.unhex(F.sha2("remark", 256)))


def _merge_aggregates(
    existing: DataFrame,
    updates: DataFrame,
    key_columns: Sequence[str],
    *agg_exprs: Column,
) -> DataFrame:
    """Merge a batch's aggregates into the existing ones. ``changed`` flags the batch's keys."""
    combined = updates.withColumn("changed", F.lit(True)).unionByName(
        existing, allowMissingColumns=True
    )
    return combined.groupBy(*key_columns).agg(
        *agg_exprs, F.bool_or("changed").alias("changed")
    )


def _sum_columns(*names: str) -> list[Column]:
    return [total(name).alias(name) for name in names]


def start_enrichment(
    sales: DataFrame, customers: DataFrame, output_dir: str, interval: str | None = None
) -> RunningStream:
    """Join each new sale to its customer attributes and append it to ``enriched_sales``."""
    sales, customers = enforce_input_schemas(sales, customers)
    deduped = _dedup_stream(sales)

    def enrich_batch(batch: DataFrame, batch_id: int) -> DataFrame:
        return attach_customers(batch, customers, spread_by=batch.columns).drop(
            "matched"
        )

    schema = enrich_batch(
        create_local_df(sales.sparkSession, [], deduped.schema), 0
    ).schema
    table = BatchTable(sales.sparkSession, f"{output_dir}/enriched_sales", schema)
    return start_stream(deduped, table, enrich_batch, output_dir, interval)


def start_territory_summary(
    sales: DataFrame, customers: DataFrame, output_dir: str, interval: str | None = None
) -> RunningStream:
    """Upsert monthly aggregates per territory and subchannel into ``territory_summary``.

    A customer's first sale in a month also emits a marker row. Counting markers makes the exact
    distinct customer count additive, so every metric can be updated from a batch's own totals.
    """
    sales, customers = enforce_input_schemas(sales, customers)
    markers = attributable_sales(sales).select(
        *CUSTOMER_MONTH, F.lit(True).alias("_marker")
    )
    valid_sales = valid_month_sales(_hash_remarks(sales))
    events = _dedup_stream(valid_sales.unionByName(markers, allowMissingColumns=True))
    customer_locations = customers.distinct().dropna(subset=["territory", "subchannel"])
    table = BatchTable(
        sales.sparkSession,
        f"{output_dir}/territory_summary",
        _TERRITORY_SUMMARY_SCHEMA,
        _TERRITORY_MONTH_KEY,
    )

    def compute_summary_updates(batch: DataFrame, batch_id: int) -> DataFrame:
        per_customer = batch.groupBy(*CUSTOMER_MONTH).agg(
            F.count_if(F.isnull("_marker")).alias("n_sales"),
            F.count("_marker").alias("n_customers"),
            F.sum("net_rev").alias("net_rev_sum"),
            F.sum("vol").alias("vol_sum"),
            F.count(discount_rate()).alias("n_rates"),
            F.sum(discount_rate()).alias("rate_sum"),
        )
        batch_totals = null_safe_join(
            per_customer, customer_locations, ["customer_id"], "inner"
        )
        sum_exprs = _sum_columns(*per_customer.drop(*CUSTOMER_MONTH).columns)
        merged = _merge_aggregates(
            table.read(before=batch_id), batch_totals, _TERRITORY_MONTH_KEY, *sum_exprs
        )
        mean_rate = F.try_divide("rate_sum", "n_rates")
        return merged.filter("changed").withColumn("discount_rate_mean", mean_rate)

    return start_stream(events, table, compute_summary_updates, output_dir, interval)


def start_customer_history(
    sales: DataFrame,
    output_dir: str,
    brand: str = TARGET_BRAND,
    interval: str | None = None,
) -> RunningStream:
    """Upsert each active month's label and totals over prior months into ``customer_history``.

    A late-arriving sale rewrites only that customer's rows for its month and later months.
    """
    sales = enforce_schema(sales, SALES_SCHEMA, "sales")
    deduped = _dedup_stream(attributable_sales(_hash_remarks(sales))).select(
        *_HISTORY_INPUT_COLUMNS
    )
    table = BatchTable(
        sales.sparkSession,
        f"{output_dir}/customer_history",
        _CUSTOMER_HISTORY_SCHEMA,
        CUSTOMER_MONTH,
    )

    def compute_history_updates(batch: DataFrame, batch_id: int) -> DataFrame:
        batch_totals = batch.groupBy(*CUSTOMER_MONTH).agg(
            F.count("*").alias("n_sales"),
            F.max(is_brand(brand)).alias("target"),
            *brand_totals(brand),
        )
        merged = _merge_aggregates(
            table.read(
                before=batch_id, matching=batch.select("customer_id").distinct()
            ),
            batch_totals,
            CUSTOMER_MONTH,
            F.max("target").alias("target"),
            *_sum_columns("n_sales", "brand_discount", "brand_vol"),
        )
        is_affected = F.bool_or("changed").over(
            Window.partitionBy("customer_id").orderBy("month")
        )
        return (
            with_prior_month_totals(merged)
            .withColumn("affected", is_affected)
            .filter("affected")
        )

    return start_stream(deduped, table, compute_history_updates, output_dir, interval)


def start_customer_scoring(
    sales: DataFrame,
    customers: DataFrame,
    model_path: str,
    output_dir: str,
    brand: str = TARGET_BRAND,
    interval: str | None = None,
) -> RunningStream:
    """Rescore customers as their sales arrive and upsert the results into ``customer_scores``.

    The saved model must have been trained on point-in-time features.
    """
    sales, customers = enforce_input_schemas(sales, customers)
    deduped = _dedup_stream(attributable_sales(_hash_remarks(sales))).select(
        *_HISTORY_INPUT_COLUMNS
    )
    spark = sales.sparkSession
    model = load_model(spark, model_path)
    totals_table = BatchTable(
        spark, f"{output_dir}/customer_totals", _CUSTOMER_TOTALS_SCHEMA, ["customer_id"]
    )
    scores_table = BatchTable(
        spark, f"{output_dir}/customer_scores", _CUSTOMER_SCORES_SCHEMA, ["customer_id"]
    )

    def rescore_customers(batch: DataFrame, batch_id: int) -> DataFrame:
        batch_totals = batch.groupBy("customer_id").agg(
            F.max("month").alias("last_month"), *brand_totals(brand)
        )
        merged = _merge_aggregates(
            totals_table.read(
                before=batch_id, matching=batch_totals.select("customer_id")
            ),
            batch_totals,
            ["customer_id"],
            F.max("last_month").alias("last_month"),
            *_sum_columns("brand_discount", "brand_vol"),
        )
        totals_table.write(merged, batch_id)
        enriched_totals = totals_table.read_batch(batch_id).join(
            distinct_customer_locations(customers), "customer_id"
        )
        return predict_probability(model, as_prior_totals(enriched_totals))

    return start_stream(deduped, scores_table, rescore_customers, output_dir, interval)
