"""Queries that ingest and analyze incoming workbooks."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.functions.columns import as_column
from salescope.operators.cleaning import dedup_rows, with_rates_and_bands
from salescope.operators.drift import category_drift
from salescope.plans import exploration, ingest, versioning
from salescope.plans.export import export_base_table_from_workbooks
from salescope.schemas import WORKBOOK_ORDER
from salescope.sources.storage import create_temp_dir
from salescope.sources.tables import read_customers, read_sales, read_table
from salescope.sources.workbooks import (
    CUSTOMER_LAYOUT,
    DATA_SHEET,
    FIRST_SHEET,
    SALES_LAYOUT,
    audit_sheets,
    profile_sheet_columns,
)


def _read_sales_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sales_workbooks")


def _read_customer_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "customer_workbooks")


def _union_with_source(sales: DataFrame, customers: DataFrame) -> DataFrame:
    return sales.select(F.lit("sales").alias("source"), "*").unionByName(
        customers.withColumn("source", F.lit("customers"))
    )


def workbook_sheet_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each workbook's sheets with their header validation results and row counts."""
    sales_audit = audit_sheets(_read_sales_workbooks(spark, data_dir), SALES_LAYOUT)
    customer_audit = audit_sheets(
        _read_customer_workbooks(spark, data_dir), CUSTOMER_LAYOUT
    )
    return _union_with_source(sales_audit, customer_audit)


def workbook_column_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the headers in the workbook data sheets with their non-null counts and data types."""
    sales_profile = profile_sheet_columns(
        _read_sales_workbooks(spark, data_dir), DATA_SHEET
    )
    return _union_with_source(
        sales_profile,
        profile_sheet_columns(_read_customer_workbooks(spark, data_dir), DATA_SHEET),
    )


def ingest_sales_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed rows from the data sheet of each valid sales workbook."""
    files = _read_sales_workbooks(spark, data_dir)
    output_dir = create_temp_dir(spark, "ingest")
    return ingest.ingest_workbooks(files, output_dir, SALES_LAYOUT, DATA_SHEET)["rows"]


def ingest_customer_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed rows from the first sheet of each valid customer workbook."""
    files = _read_customer_workbooks(spark, data_dir)
    output_dir = create_temp_dir(spark, "ingest")
    return ingest.ingest_workbooks(files, output_dir, CUSTOMER_LAYOUT, FIRST_SHEET)[
        "rows"
    ]


def merge_sales_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales ledger after an insert-only merge of the workbook sales."""
    ledger = read_sales(spark, data_dir)
    files = _read_sales_workbooks(spark, data_dir)
    return ingest.merge_sales_workbooks(ledger, files, create_temp_dir(spark, "merge"))[
        "sales"
    ]


def upsert_customer_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer master after upserting the latest workbook row for each customer."""
    customers = read_customers(spark, data_dir)
    files = _read_customer_workbooks(spark, data_dir)
    output_dir = create_temp_dir(spark, "upsert")
    return ingest.upsert_customer_workbooks(customers, files, output_dir)["customers"]


def exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the exploration job on each workbook's first sheet and return the territory summary."""
    files = _read_sales_workbooks(spark, data_dir), _read_customer_workbooks(
        spark, data_dir
    )
    output_dir = create_temp_dir(spark, "exploration")
    return exploration.explore_workbooks(*files, output_dir)["territory_summary"]


def carry_extra_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return enriched workbook sales with each source's undeclared columns as header=value pairs."""
    files = _read_sales_workbooks(spark, data_dir), _read_customer_workbooks(
        spark, data_dir
    )
    output_dir = create_temp_dir(spark, "extras")
    tables = exploration.enrich_workbooks(*files, output_dir, keep_extra_columns=True)
    extra_columns = sorted(tables["extra_columns"].collect())

    def serialize_extra_columns(source: str) -> Column:
        pairs = [
            F.concat(F.lit(f"{extra.header}="), as_column(extra.column_name))
            for extra in extra_columns
            if extra.source == source
        ]
        return F.nullif(F.concat_ws("|", *pairs), F.lit(""))

    return tables["enriched_sales"].select(
        *WORKBOOK_ORDER,
        *(column.name for column in SALES_LAYOUT if column.required),
        serialize_extra_columns("sales").alias("sale_extras"),
        "territory",
        "subchannel",
        serialize_extra_columns("customers").alias("customer_extras"),
    )


def profile_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full profile of the enriched workbook sales and return its column summary."""
    files = _read_sales_workbooks(spark, data_dir), _read_customer_workbooks(
        spark, data_dir
    )
    return exploration.profile_workbooks(*files, create_temp_dir(spark, "profile"))[
        "column_summary"
    ]


def delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in brand, segment and band distributions between stored and incoming sales."""
    stored_sales = dedup_rows(read_sales(spark, data_dir))
    incoming_sales = dedup_rows(ingest_sales_workbooks(spark, data_dir), WORKBOOK_ORDER)
    inputs = with_rates_and_bands(stored_sales), with_rates_and_bands(incoming_sales)
    return category_drift(*inputs, ["brand", "segment", *exploration.BANDS])


def version_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each workbook's checksum and size, and whether it duplicates an earlier file."""
    files = {
        "sales": _read_sales_workbooks(spark, data_dir),
        "customers": _read_customer_workbooks(spark, data_dir),
    }
    return versioning.version_workbooks(files, create_temp_dir(spark, "versions"))[
        "manifest"
    ]


def abt_from_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the analytical base table from workbooks only, export it to CSV and read it back."""
    files = _read_sales_workbooks(spark, data_dir), _read_customer_workbooks(
        spark, data_dir
    )
    return export_base_table_from_workbooks(*files, create_temp_dir(spark, "export"))[
        "base_table"
    ]
