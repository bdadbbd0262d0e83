"""Ingest workbooks into standalone tables, or merge them into existing tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.operators.cleaning import dedup_rows
from salescope.operators.joins import find_new_rows
from salescope.schemas import (
    BIGINT,
    CUSTOMERS_SCHEMA,
    SALES_SCHEMA,
    STRING,
    WORKBOOK_ORDER,
    enforce_schema,
    schema_of,
)
from salescope.sources.batches import BATCH, BatchTable
from salescope.sources.folders import WorkbookFileSet, Workbooks, open_workbooks
from salescope.sources.storage import cached, create_local_df, write_tables
from salescope.sources.workbooks import (
    CUSTOMER_LAYOUT,
    DATA_SHEET,
    FIRST_SHEET,
    SALES_LAYOUT,
    Layout,
    Sheet,
    extend_layout,
    rejected_files,
    scan_sheets,
    extract_typed_rows,
)

# Lineage columns of the stored sales, identifying where each sale was first seen.
MERGED_ORDER = ("origin", "source_id", "row_no")

_SALE_COLUMNS = [column.name for column in SALES_LAYOUT]
# Sort key for a customer's incoming rows; the row with the highest key is the latest.
_RECENCY_ORDER = ("modified_at", "file_id", "row_no")


def _scan(
    workbooks: Workbooks | WorkbookFileSet, layout: Layout, sheet: Sheet
) -> DataFrame:
    file_set = open_workbooks(workbooks)
    return file_set.identified(scan_sheets(file_set.files, layout, sheet))


def ingest_workbooks(
    workbooks: Workbooks, output_dir: str, layout: Layout, sheet: Sheet
) -> dict[str, DataFrame]:
    """Load one sheet of every workbook as typed ``rows``, and list the ``rejected_files``."""
    with cached(_scan(workbooks, layout, sheet)) as scanned:
        tables = {
            "rows": extract_typed_rows(scanned, layout),
            "rejected_files": rejected_files(scanned),
        }
        return write_tables(tables, output_dir)


def ingest_inputs(
    sales_workbooks: Workbooks,
    customer_workbooks: Workbooks,
    output_dir: str,
    sheet: Sheet,
    keep_extra_columns: bool = False,
) -> dict[str, DataFrame]:
    """Load ``sales`` and ``customers`` from their workbooks, and list the rejected files.

    With ``keep_extra_columns``, undeclared columns are also loaded as strings, and the
    ``extra_columns`` table maps each non-required header to its column name.
    """
    sales_files, customer_files = map(
        open_workbooks, (sales_workbooks, customer_workbooks)
    )
    sales_layout, customer_layout, tables = SALES_LAYOUT, CUSTOMER_LAYOUT, {}
    if keep_extra_columns:
        sales_layout = extend_layout(sales_files.files, SALES_LAYOUT, sheet, "sale_")
        customer_layout = extend_layout(
            customer_files.files, CUSTOMER_LAYOUT, sheet, "customer_"
        )
        extra_columns = [
            (source, column.header, column.name)
            for source, layout in (
                ("sales", sales_layout),
                ("customers", customer_layout),
            )
            for column in layout
            if not column.required
        ]
        schema = schema_of(source=STRING, header=STRING, column_name=STRING)
        tables["extra_columns"] = create_local_df(
            sales_files.files.sparkSession, extra_columns, schema
        )
    with (
        cached(_scan(sales_files, sales_layout, sheet)) as sales,
        cached(_scan(customer_files, customer_layout, sheet)) as customers,
    ):
        tables |= {
            "sales": extract_typed_rows(sales, sales_layout),
            "customers": extract_typed_rows(customers, customer_layout),
            "rejected_sales_files": rejected_files(sales),
            "rejected_customer_files": rejected_files(customers),
        }
        return write_tables(tables, output_dir)


def _get_or_create_table(
    path: str, initial_rows: DataFrame, key: tuple[str, ...] = ()
) -> BatchTable:
    """Return the table at ``path``, initializing it with ``initial_rows`` if it does not exist."""
    table = BatchTable(initial_rows.sparkSession, path, initial_rows.schema, key)
    if not table.has(0):
        table.write(initial_rows, 0)
    return table


def merge_sales_workbooks(
    ledger: DataFrame, workbooks: Workbooks, output_dir: str, sheet: Sheet = DATA_SHEET
) -> dict[str, DataFrame]:
    """Insert incoming sales not already in the ``sales`` table. Existing rows are never updated.

    The first run initializes the table from the deduplicated ``ledger``. ``origin``, ``source_id``
    and ``row_no`` record where each sale was first seen. Each run writes ``report`` and
    ``rejected_files`` under ``deliveries``, then appends the new rows as its last step.
    """
    initial_rows = dedup_rows(
        enforce_schema(ledger, SALES_SCHEMA, "sales").select(*SALES_SCHEMA.names)
    ).select(
        F.lit("ledger").alias("origin"),
        F.col("seq").alias("source_id"),
        F.lit(0).alias("row_no"),
        *_SALE_COLUMNS,
    )
    table = _get_or_create_table(f"{output_dir}/sales", initial_rows)
    batch_id = table.next_batch_id()

    with (
        cached(_scan(workbooks, SALES_LAYOUT, sheet)) as scanned,
        cached(
            dedup_rows(extract_typed_rows(scanned, SALES_LAYOUT), WORKBOOK_ORDER)
        ) as deduped,
        cached(find_new_rows(deduped, table.read(), _SALE_COLUMNS)) as new_sales,
    ):
        n_delivered = extract_typed_rows(scanned, SALES_LAYOUT).count()
        n_inserted = new_sales.count()
        report = create_local_df(
            ledger.sparkSession,
            [(n_delivered, n_inserted, n_delivered - n_inserted)],
            schema_of(n_delivered=BIGINT, n_inserted=BIGINT, n_skipped=BIGINT),
        )
        audit_tables = write_tables(
            {"report": report, "rejected_files": rejected_files(scanned)},
            f"{output_dir}/deliveries/{batch_id}",
        )
        lineage_cols = {"origin": F.lit("workbook"), "source_id": F.col("file_id")}
        table.write(new_sales.withColumns(lineage_cols), batch_id)
    return {"sales": table.read(), **audit_tables}


def upsert_customer_workbooks(
    customer_master: DataFrame,
    workbooks: Workbooks,
    output_dir: str,
    sheet: Sheet = FIRST_SHEET,
) -> dict[str, DataFrame]:
    """Upsert each customer's latest incoming row into ``customers``, replacing its existing rows.

    The first run initializes the table from the deduplicated ``customer_master``. ``action`` is
    this run's outcome: ``inserted``, ``updated``, ``unchanged``, or ``kept`` if the customer has no
    incoming row at least as recent as the stored one. Each run writes ``rejected_files`` and
    ``rows_without_id`` under ``deliveries`` before updating the table.
    """
    deduped_master = (
        enforce_schema(customer_master, CUSTOMERS_SCHEMA, "customers")
        .select(*CUSTOMERS_SCHEMA.names)
        .distinct()
    )
    master_rows = deduped_master.withColumns(
        {
            "modified_at": F.lit(None).cast("timestamp"),
            "file_id": F.lit(None).cast("bigint"),
            "row_no": F.lit(None).cast("int"),
        }
    )
    has_id = F.isnotnull("customer_id")
    initial_rows = master_rows.filter(has_id).withColumn("action", F.lit("kept"))
    table = _get_or_create_table(
        f"{output_dir}/customers", initial_rows, key=("customer_id",)
    )
    batch_id = table.next_batch_id()

    with cached(_scan(workbooks, CUSTOMER_LAYOUT, sheet)) as scanned:
        incoming = extract_typed_rows(scanned, CUSTOMER_LAYOUT, "modified_at")
        rows_to_validate = (
            incoming.unionByName(master_rows) if batch_id == 1 else incoming
        )
        audit_tables = write_tables(
            {
                "rejected_files": rejected_files(scanned),
                "rows_without_id": rows_to_validate.filter(~has_id),
            },
            f"{output_dir}/deliveries/{batch_id}",
        )
        table.write(_get_customer_changes(incoming.filter(has_id), table), batch_id)

    action = F.when(F.col(BATCH) == batch_id, F.col("action")).otherwise("kept")
    customers = table.read_stamped().select(
        *CUSTOMERS_SCHEMA.names, action.alias("action")
    )
    return {"customers": customers, **audit_tables}


def _get_customer_changes(incoming: DataFrame, table: BatchTable) -> DataFrame:
    """Return each customer's latest incoming row and ``action``, unless a stored row is newer."""
    recency = F.struct(*_RECENCY_ORDER)
    location = F.struct("territory", "subchannel")
    latest_rows = (
        incoming.groupBy("customer_id")
        .agg(
            F.max(F.struct(*_RECENCY_ORDER, "territory", "subchannel")).alias("winner")
        )
        .select("customer_id", "winner.*")
    )
    stored = (
        table.read(matching=latest_rows.select("customer_id"))
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("n_stored"),
            F.max(recency).alias("stored_recency"),
            F.max(location).alias("stored_location"),
        )
    )
    is_new = F.isnull("n_stored")
    is_unchanged = (F.col("n_stored") == 1) & (location == F.col("stored_location"))
    action = (
        F.when(is_new, "inserted").when(is_unchanged, "unchanged").otherwise("updated")
    )
    return (
        latest_rows.join(stored, "customer_id", "left")
        .filter(is_new | (recency >= F.col("stored_recency")))
        .withColumn("action", action)
    )
