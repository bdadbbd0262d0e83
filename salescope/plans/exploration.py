"""Exploratory data analysis jobs: business reports, validation and profiling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType

from salescope.operators import reports
from salescope.operators.associations import associations
from salescope.operators.cleaning import (
    attach_customers,
    dedup_rows,
    enrich_sales,
    with_rates_and_bands,
)
from salescope.operators.distributions import extremes, histograms
from salescope.operators.joins import outer_join_aggregates
from salescope.operators.overview import (
    distinct_shape,
    union_table_reports,
    table_info,
    table_overview,
)
from salescope.operators.profiling import AlertLimits, Profile
from salescope.operators.validation import find_invalid_sales, problem_counts
from salescope.plans.ingest import ingest_inputs
from salescope.schemas import WORKBOOK_ORDER, enforce_input_schemas
from salescope.session import small_tasks
from salescope.sources.folders import Workbooks
from salescope.sources.storage import materialize, write_table, write_tables
from salescope.sources.workbooks import FIRST_SHEET, Sheet

CATEGORIES = ("brand", "segment", "territory", "subchannel")
MEASURES = ("vol", "net_rev", "discount", "discount_rate")
BANDS = ("volume_band", "revenue_band", "discount_band")


def enrich_workbooks(
    sales_workbooks: Workbooks,
    customer_workbooks: Workbooks,
    output_dir: str,
    sheet: Sheet = FIRST_SHEET,
    keep_extra_columns: bool = False,
) -> dict[str, DataFrame]:
    """Ingest workbooks and write ``distinct_sales`` and ``enriched_sales`` (with rates and bands).

    With ``keep_extra_columns``, undeclared columns are kept and included in the deduplication key.
    """
    workbooks = sales_workbooks, customer_workbooks
    ingested = ingest_inputs(*workbooks, output_dir, sheet, keep_extra_columns)
    sales = write_table(
        dedup_rows(ingested["sales"], WORKBOOK_ORDER), f"{output_dir}/distinct_sales"
    )
    joined = attach_customers(
        sales, ingested["customers"].drop(*WORKBOOK_ORDER), WORKBOOK_ORDER
    )
    with small_tasks(joined):
        enriched = write_table(
            with_rates_and_bands(joined), f"{output_dir}/enriched_sales"
        )
    return {**ingested, "distinct_sales": sales, "enriched_sales": enriched}


def explore_workbooks(
    sales_workbooks: Workbooks,
    customer_workbooks: Workbooks,
    output_dir: str,
    sheet: Sheet = FIRST_SHEET,
    keep_extra_columns: bool = False,
    profile: bool = False,
) -> dict[str, DataFrame]:
    """Run ``enrich_workbooks``, then write business reports and an optional ``profile`` folder."""
    workbooks = sales_workbooks, customer_workbooks
    tables = enrich_workbooks(*workbooks, output_dir, sheet, keep_extra_columns)
    inputs = {
        name: tables[name].drop(*WORKBOOK_ORDER) for name in ("sales", "customers")
    }
    sales = tables["distinct_sales"]
    customers = inputs["customers"]
    summaries = {
        "table_info": union_table_reports(inputs, table_info),
        "distinct_shape": union_table_reports(inputs, distinct_shape),
        "territory_summary": reports.territory_summary(sales, customers),
        "customer_month_counts": reports.customer_month_counts(sales, customers),
        "brand_share": reports.brand_share(sales, customers),
        "segment_share": reports.segment_share(sales, customers),
    }
    if profile:
        tables |= _write_profile(
            _select_profile_columns(tables), f"{output_dir}/profile", AlertLimits()
        )
    return {**tables, **write_tables(summaries, output_dir)}


def validate_sales(
    sales: DataFrame, customers: DataFrame, output_dir: str
) -> dict[str, DataFrame]:
    """Write invalid sales to ``quarantine`` and validation failure counts to ``problem_counts``."""
    invalid_sales = find_invalid_sales(*enforce_input_schemas(sales, customers))
    quarantine = write_table(invalid_sales, f"{output_dir}/quarantine")
    counts = write_table(problem_counts(quarantine), f"{output_dir}/problem_counts")
    return {"quarantine": quarantine, "problem_counts": counts}


def profile_sales(
    sales: DataFrame,
    customers: DataFrame,
    output_dir: str,
    limits: AlertLimits = AlertLimits(),
) -> dict[str, DataFrame]:
    """Write a full profile of the enriched sales, including rates and bands.

    Each section is a separate table. ``summary`` has one row per column with its type, statistics,
    most frequent value, most strongly associated column and alerts. ``column_summary`` is a shorter
    version, with the most frequent value of string columns and the quartiles of numeric columns.
    """
    enriched = enrich_sales(*enforce_input_schemas(sales, customers)).drop(
        "seq", "matched"
    )
    with small_tasks(enriched):
        materialized = materialize(enriched)
    return _write_profile(with_rates_and_bands(materialized), output_dir, limits)


def profile_workbooks(
    sales_workbooks: Workbooks,
    customer_workbooks: Workbooks,
    output_dir: str,
    sheet: Sheet = FIRST_SHEET,
    limits: AlertLimits = AlertLimits(),
) -> dict[str, DataFrame]:
    """Run ``enrich_workbooks``, then write the ``profile_sales`` tables for the ingested sales."""
    tables = enrich_workbooks(sales_workbooks, customer_workbooks, output_dir, sheet)
    return {
        **tables,
        **_write_profile(_select_profile_columns(tables), output_dir, limits),
    }


def _select_profile_columns(tables: dict[str, DataFrame]) -> DataFrame:
    return tables["enriched_sales"].drop(*WORKBOOK_ORDER, "matched", "abs_discount")


def _write_profile(
    enriched: DataFrame, output_dir: str, limits: AlertLimits
) -> dict[str, DataFrame]:
    fractional_cols = [
        f.name for f in enriched.schema if isinstance(f.dataType, FractionalType)
    ]
    profile = Profile(enriched)
    sections = {
        "statistics": profile.statistics(),
        "associations": associations(enriched, MEASURES, [*CATEGORIES, *BANDS]),
        "overview": table_overview(enriched),
        "columns": table_info(enriched),
        "frequencies": profile.frequencies(),
        "extremes": extremes(enriched, fractional_cols),
        "histograms": histograms(enriched, fractional_cols),
        "alerts": profile.alerts(limits),
    }
    stored = write_tables(sections, output_dir)
    summaries = {
        "summary": _build_profile_overview(stored),
        "column_summary": _build_column_summary(stored),
    }
    return {**stored, **write_tables(summaries, output_dir)}


def _build_column_summary(sections: dict[str, DataFrame]) -> DataFrame:
    top_values = sections["frequencies"].filter(F.col("position") == 1)
    aggregates = [
        sections["columns"].drop("n_rows", "position"),
        sections["statistics"],
        top_values,
    ]
    is_string = F.col("data_type") == "string"
    return outer_join_aggregates(aggregates, ["column_name"]).select(
        "column_name",
        F.col("n_non_null").alias("n_values"),
        "n_missing",
        "n_distinct",
        F.when(is_string, F.col("value_text")).alias("top_value"),
        F.when(is_string, F.col("n_rows")).alias("top_count"),
        "mean",
        F.sqrt("variance").alias("std"),
        *("min", "p25", "p50", "p75", "max"),
    )


def _build_profile_overview(sections: dict[str, DataFrame]) -> DataFrame:
    top_values = sections["frequencies"].filter(F.col("position") == 1)
    top_values = top_values.select(
        "column_name",
        F.coalesce("value_text", F.col("value_number").cast("string")).alias(
            "top_value"
        ),
        F.col("share").alias("top_share"),
    )
    valid_associations = sections["associations"].filter(F.isnotnull("value"))
    strength = F.struct(F.abs("value"), "column_b")
    top_associations = valid_associations.groupBy(
        F.col("column_a").alias("column_name")
    ).agg(
        F.max_by("column_b", strength).alias("closest_column"),
        F.max_by("value", strength).alias("association"),
    )
    alerts_by_column = sections["alerts"].groupBy("column_name")
    alerts = alerts_by_column.agg(
        F.array_join(F.sort_array(F.collect_set("alert")), ", ").alias("alerts")
    )
    aggregates = [
        sections["columns"],
        sections["statistics"],
        top_values,
        top_associations,
        alerts,
    ]
    return outer_join_aggregates(aggregates, ["column_name"])
