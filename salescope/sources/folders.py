"""Read directories of xlsx files through the same interface as a workbook table."""

import posixpath
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.operators.ordering import number_rows
from salescope.schemas import (
    BIGINT,
    BINARY,
    STRING,
    TIMESTAMP,
    WORKBOOKS_SCHEMA,
    enforce_schema,
    schema_of,
)
from salescope.sources.storage import (
    ListedFile,
    copy_file,
    list_files,
    create_temp_dir,
    create_local_df,
)
from salescope.sources.workbooks import (
    FIRST_SHEET,
    Layout,
    Sheet,
    infer_layout,
    scan_sheets,
    extract_typed_rows,
)

# A workbook table, or the path to a directory of xlsx files.
Workbooks = DataFrame | str

_FILE_SCHEMA = schema_of(
    path=STRING, modificationTime=TIMESTAMP, length=BIGINT, content=BINARY
)
_LISTING_SCHEMA = schema_of(
    path=STRING, modified_at=TIMESTAMP, size=BIGINT, scanned_path=STRING
)
_READ_OPTIONS = {
    "format": "binaryFile",
    "schema": _FILE_SCHEMA,
    "pathGlobFilter": "*.[xX][lL][sS][xX]",
    "recursiveFileLookup": True,
}
_FILES_PER_PAGE = 100_000


@dataclass(frozen=True)
class WorkbookFileSet:
    """A set of workbook ``files`` with at least ``path`` and ``content`` columns.

    Files read from a directory get their IDs from a join with ``listing``. Extract the required
    data before calling ``identified`` to avoid shuffling the binary content.
    """

    files: DataFrame
    listing: DataFrame | None = None

    def identified(self, records_df: DataFrame) -> DataFrame:
        """Attach ``file_id``, ``path`` and ``modified_at`` to rows derived from ``files``."""
        if self.listing is None:
            return records_df
        scanned_df = records_df.withColumnRenamed("path", "scanned_path")
        return self.listing.join(scanned_df, "scanned_path").drop("scanned_path")


def open_workbooks(workbooks: Workbooks | WorkbookFileSet) -> WorkbookFileSet:
    """Open a workbook table or a directory of xlsx files as a ``WorkbookFileSet``.

    Directories are read recursively, with file IDs assigned by modification time and path.
    """
    if isinstance(workbooks, str):
        return _open_folder(SparkSession.active(), workbooks)
    if isinstance(workbooks, DataFrame):
        return WorkbookFileSet(
            enforce_schema(workbooks, WORKBOOKS_SCHEMA, "workbooks").select(
                *WORKBOOKS_SCHEMA.names
            )
        )
    return workbooks


def read_excel(
    spark: SparkSession,
    folder: str,
    sheet: Sheet = FIRST_SHEET,
    layout: Layout | None = None,
) -> DataFrame:
    """Read one sheet from every valid workbook in a directory.

    If ``layout`` is omitted, columns and types are inferred, which requires an extra pass. Use
    ``plans.ingest.ingest_workbooks`` to find out which files were skipped and why.
    """
    file_set = _open_folder(spark, folder)
    layout = layout or infer_layout(file_set.files, sheet)
    return extract_typed_rows(
        file_set.identified(scan_sheets(file_set.files, layout, sheet)), layout
    )


def stream_workbook_folder(
    spark: SparkSession, folder: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream xlsx files from a directory tree, except those reported by ``list_skipped_files``."""
    stream_df = spark.readStream.load(
        folder, maxFilesPerTrigger=files_per_batch, **_READ_OPTIONS
    )
    return stream_df.select(
        "path", F.col("modificationTime").alias("modified_at"), "content"
    )


def list_skipped_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the hidden or empty xlsx files that Spark's file stream skips, with a ``reason``."""
    rows = [
        (
            file.path,
            file.modified_at,
            "its name is hidden" if file.size else "it has no bytes",
        )
        for file in _list_workbooks(spark, folder)
        if file.is_hidden or not file.size
    ]
    return create_local_df(
        spark, rows, schema_of(path=STRING, modified_at=TIMESTAMP, reason=STRING)
    )


def _list_workbooks(spark: SparkSession, folder: str) -> Iterator[ListedFile]:
    return (
        file
        for file in list_files(spark, folder)
        if file.path.lower().endswith(".xlsx")
    )


def _open_folder(spark: SparkSession, folder: str) -> WorkbookFileSet:
    """Open a directory, using a full listing to include the empty and hidden files Spark skips."""
    staging_dir = create_temp_dir(spark, "hidden-files")
    listing_df = _write_listing(spark, _list_workbooks(spark, folder), staging_dir)
    empty_files_df = listing_df.filter(F.col("size") == 0).select(
        "scanned_path", F.lit(b"")
    )
    files_df = (
        spark.read.load([folder, staging_dir], **_READ_OPTIONS)
        .select("path", "content")
        .union(empty_files_df)
    )
    numbered_df = number_rows(listing_df.drop("size"), [], ["modified_at", "path"])
    return WorkbookFileSet(
        files_df, numbered_df.withColumnRenamed("position", "file_id")
    )


def _write_listing(
    spark: SparkSession, files: Iterable[ListedFile], staging_dir: str
) -> DataFrame:
    """Write the file listing in pages, copying hidden files to paths that Spark will scan."""

    def prepare_entry(index: int, file: ListedFile) -> tuple:
        scanned_path = file.path
        if file.is_hidden and file.size:
            scanned_path = copy_file(
                spark, file.path, posixpath.join(staging_dir, f"{index}.xlsx")
            )
        return file.path, file.modified_at, file.size, scanned_path

    entries = (prepare_entry(*file) for file in enumerate(files))
    folder = create_temp_dir(spark, "listing")
    while page := list(islice(entries, _FILES_PER_PAGE)):
        create_local_df(spark, page, _LISTING_SCHEMA).coalesce(1).write.mode(
            "append"
        ).parquet(folder)
    return spark.read.schema(_LISTING_SCHEMA).parquet(folder)
