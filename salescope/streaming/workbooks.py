"""Exactly-once streaming ingestion of sales workbooks."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescope.functions.columns import total
from salescope.schemas import BIGINT, DOUBLE, INT, STRING, TIMESTAMP, schema_of
from salescope.sources.batches import BatchTable
from salescope.sources.folders import (
    Workbooks,
    open_workbooks,
    list_skipped_files,
    stream_workbook_folder,
)
from salescope.sources.storage import cached
from salescope.sources.workbooks import (
    DATA_SHEET,
    SALES_LAYOUT,
    Sheet,
    rejected_files,
    scan_sheets,
    extract_typed_rows,
)
from salescope.streaming.runner import RunningStream, start_batches

_FILE_STATUS_TYPES = {
    "file_id": BIGINT,
    "path": STRING,
    "modified_at": TIMESTAMP,
    "status": STRING,
    "reason": STRING,
}
_FILE_TOTAL_TYPES = {"n_rows": BIGINT, "vol_sum": DOUBLE, "net_rev_sum": DOUBLE}


def loaded_sales(spark: SparkSession, output_dir: str) -> BatchTable:
    """Return the table of typed rows that ``start_workbook_ingest`` writes to ``output_dir``."""
    column_types = {column.name: column.data_type for column in SALES_LAYOUT}
    schema = schema_of(file_id=BIGINT, row_no=INT, **column_types)
    return BatchTable(spark, f"{output_dir}/sales", schema)


def quarantined_files(spark: SparkSession, output_dir: str) -> BatchTable:
    """Return the table of files rejected by ``start_workbook_ingest``, with the reasons."""
    return BatchTable(
        spark, f"{output_dir}/rejected_files", schema_of(**_FILE_STATUS_TYPES)
    )


def start_workbook_ingest(
    workbooks: Workbooks,
    output_dir: str,
    sheet: Sheet = DATA_SHEET,
    interval: str | None = None,
) -> RunningStream:
    """Ingest new workbooks and record each one's status, row count and totals in ``files``.

    ``workbooks`` is a stream of the workbook table, or a folder. Files in a folder get ids in
    arrival order. Empty files and hidden files (incomplete uploads) are quarantined with the
    next batch. A batch's file records are written after its sales rows.
    """
    is_folder = isinstance(workbooks, str)
    spark = SparkSession.active() if is_folder else workbooks.sparkSession
    sales_table = loaded_sales(spark, output_dir)
    rejected_table = quarantined_files(spark, output_dir)
    files_table = BatchTable(
        spark,
        f"{output_dir}/files",
        schema_of(**_FILE_STATUS_TYPES, **_FILE_TOTAL_TYPES),
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if files_table.has(batch_id):
            return
        with cached(scan_sheets(batch, SALES_LAYOUT, sheet)) as scanned:
            if is_folder:
                skipped_files = list_skipped_files(spark, workbooks)
                scanned = _assign_file_ids(
                    scanned, skipped_files, files_table.read(before=batch_id)
                )
            sales_table.write(extract_typed_rows(scanned, SALES_LAYOUT), batch_id)
            rejected_table.write(rejected_files(scanned), batch_id)
            files_table.write(
                _build_file_records(scanned, sales_table.read_batch(batch_id)), batch_id
            )

    if is_folder:
        stream = stream_workbook_folder(spark, workbooks)
    else:
        stream = open_workbooks(workbooks).files
    return start_batches(stream, files_table, write_batch, output_dir, interval)


def _assign_file_ids(
    scanned: DataFrame, skipped_files: DataFrame, processed_files: DataFrame
) -> DataFrame:
    """Add newly skipped files to the batch and assign ids continuing from ``processed_files``.

    A batch has a bounded number of files, so sorting their paths in a single partition is safe.
    """
    newly_skipped = skipped_files.join(processed_files, "path", "anti")
    records = scanned.unionByName(
        newly_skipped.withColumn("status", F.lit("unreadable")),
        allowMissingColumns=True,
    )
    row_number = F.row_number().over(Window.orderBy("modified_at", "path")).cast(BIGINT)
    file_id = (row_number + processed_files.count()).alias("file_id")
    return records.join(
        records.filter(F.isnotnull("status")).select("path", file_id), "path"
    )


def _build_file_records(scanned: DataFrame, sales: DataFrame) -> DataFrame:
    totals = sales.groupBy("file_id").agg(
        F.count("*").alias("n_rows"),
        total("vol").alias("vol_sum"),
        total("net_rev").alias("net_rev_sum"),
    )
    file_statuses = scanned.filter(F.isnotnull("status"))
    return file_statuses.join(totals, "file_id", "left").fillna(
        0, list(_FILE_TOTAL_TYPES)
    )
