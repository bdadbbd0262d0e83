"""Parse xlsx workbooks from tables or directories, in parallel across files."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DataType, StructType

from salescope.functions.parsing import parse_as, parse_number, parse_integer
from salescope.schemas import BIGINT, BOOLEAN, DOUBLE, INT, STRING, schema_of
from salescope.session import estimate_size_bytes
from salescope.sources import xlsx

# Pickle the parser by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(xlsx)

# A sheet is selected by name or by zero-based index.
Sheet = str | int
DATA_SHEET = "Base 3"
FIRST_SHEET = 0

_ROWS_PER_BATCH = 10_000
_SMALL_SPLIT_BYTES = 32 * 2**20


@dataclass(frozen=True)
class SheetColumn:
    """A mapping from an exact source header to a target column name and type."""

    header: str
    name: str
    data_type: DataType
    required: bool = True


Layout = tuple[SheetColumn, ...]

# Column mappings for the source sales and customer workbooks.
SALES_LAYOUT = (
    SheetColumn("Cliente", "customer_id", BIGINT),
    SheetColumn("ym", "ym", INT),
    SheetColumn("brand", "brand", STRING),
    SheetColumn("segment", "segment", STRING),
    SheetColumn("vol", "vol", DOUBLE),
    SheetColumn("nr", "net_rev", DOUBLE),
    SheetColumn("desc", "discount", DOUBLE),
    SheetColumn("remark", "remark", STRING, required=False),
)
CUSTOMER_LAYOUT = (
    SheetColumn("Cliente", "customer_id", BIGINT),
    SheetColumn("Gerencia", "territory", STRING),
    SheetColumn("subcanal", "subchannel", STRING),
)

_FILE_COLUMNS = ("file_id", "path", "modified_at")


def _flat_map_files(
    files_df: DataFrame,
    parse_file: Callable[[bytes], Iterable[tuple]],
    schema: StructType,
) -> DataFrame:
    """Parse each file into records of ``schema``, preceded by the file's metadata columns."""
    metadata_cols = [name for name in _FILE_COLUMNS if name in files_df.columns]
    output_schema = StructType([*files_df.select(*metadata_cols).schema, *schema])
    record_types = to_arrow_schema(schema).types
    names = output_schema.names
    batch_size = _ROWS_PER_BATCH

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = (
                (file_index, *record)
                for file_index, content in enumerate(batch["content"])
                for record in parse_file(content.as_py() or b"")
            )
            while chunk := list(islice(records, batch_size)):
                file_indices, *fields = zip(*chunk, strict=True)
                metadata = (
                    batch.select(metadata_cols).take(pa.array(file_indices)).columns
                )
                yield pa.record_batch(
                    [*metadata, *map(pa.array, fields, record_types)], names
                )

    # Repartition small inputs: parsing costs far more per byte than Spark's split sizing assumes.
    parallelism = files_df.sparkSession.sparkContext.defaultParallelism
    if (
        "file_id" in metadata_cols
        and estimate_size_bytes(files_df) < parallelism * _SMALL_SPLIT_BYTES
    ):
        files_df = files_df.repartition(parallelism, "file_id")
    return files_df.select(*metadata_cols, "content").mapInArrow(
        parse_batches, output_schema
    )


def scan_sheets(files_df: DataFrame, layout: Layout, sheet: Sheet) -> DataFrame:
    """Parse one sheet per file, as input to ``extract_typed_rows`` and ``rejected_files``.

    Each file produces one ``status`` record. A ``loaded`` file also produces one record per
    non-empty data row, with the layout's columns as strings in ``cells``.
    """
    headers = [column.header for column in layout]
    required = [column.header for column in layout if column.required]

    def parse_sheet(content: bytes) -> list[tuple]:
        # Buffer all rows so that a corrupt file produces no partial output.
        try:
            workbook = xlsx.Workbook(content)
            if (name := workbook.find_sheet(sheet)) is None:
                return [
                    (
                        "no_sheet",
                        f"no sheet {sheet!r} among {workbook.sheet_names}",
                        None,
                        None,
                    )
                ]
            header_map, rows = workbook.table(name)
            if missing := [header for header in required if header not in header_map]:
                return [("bad_header", f"row 1 lacks {', '.join(missing)}", None, None)]
            positions = [header_map.get(header) for header in headers]
            records = [
                (None, None, row_no, [values.get(p) for p in positions])
                for row_no, values in rows
            ]
            return [("loaded", None, None, None), *records]
        except xlsx.DAMAGE as error:
            return [("unreadable", f"{type(error).__name__}: {error}", None, None)]

    schema = schema_of(
        status=STRING, reason=STRING, row_no=INT, cells=ArrayType(STRING)
    )
    return _flat_map_files(files_df, parse_sheet, schema)


def extract_typed_rows(
    scanned_df: DataFrame, layout: Layout, *file_columns: str
) -> DataFrame:
    """Parse the data rows of ``scan_sheets`` as the layout's types. Invalid values become null."""
    typed_cols = [
        parse_as(F.col("cells")[index], column.data_type).alias(column.name)
        for index, column in enumerate(layout)
    ]
    return scanned_df.where(F.isnull("status")).select(
        "file_id", "row_no", *typed_cols, *file_columns
    )


def rejected_files(scanned_df: DataFrame) -> DataFrame:
    """Return files with status ``unreadable``, ``no_sheet`` or ``bad_header``, and the reason."""
    rejected_df = scanned_df.where(F.col("status") != "loaded")
    return rejected_df.select(*_FILE_COLUMNS, "status", "reason").hint("rebalance")


def audit_sheets(files_df: DataFrame, layout: Layout) -> DataFrame:
    """Check the required headers and count the non-empty data rows of every sheet in every file.

    An unreadable file produces a single row with ``sheet_no`` 0.
    """
    required = {column.header for column in layout if column.required}

    def audit_workbook(content: bytes) -> list[tuple]:
        try:
            workbook, sheets = xlsx.Workbook(content), []
            for sheet_no, name in enumerate(workbook.sheet_names, start=1):
                header_map, rows = workbook.table(name)
                sheets.append(
                    (sheet_no, name, required <= set(header_map), sum(1 for _ in rows))
                )
            return sheets
        except xlsx.DAMAGE:
            return [(0, None, False, 0)]

    schema = schema_of(
        sheet_no=INT, sheet_name=STRING, header_ok=BOOLEAN, n_rows=BIGINT
    )
    return _flat_map_files(files_df, audit_workbook, schema).select(
        "file_id", *schema.names
    )


def profile_sheet_columns(files_df: DataFrame, sheet: Sheet) -> DataFrame:
    """Profile a sheet's columns across all readable files, returning one row per ``header``.

    ``position`` is the header's leftmost column in any file. ``data_type`` is the narrowest of
    bigint, double and string that fits all values. A single non-numeric value makes the column a
    string; compare ``n_numbers`` with ``n_values`` to detect this.
    """

    def extract_cells(content: bytes) -> list[tuple]:
        try:
            workbook = xlsx.Workbook(content)
            if (name := workbook.find_sheet(sheet)) is None:
                return []
            header_map, rows = workbook.table(name)
            cells = [
                (h, None, row[p])
                for _, row in rows
                for h, p in header_map.items()
                if p in row
            ]
            return [
                (header, position, None) for header, position in header_map.items()
            ] + cells
        except xlsx.DAMAGE:
            return []

    cells_df = _flat_map_files(
        files_df, extract_cells, schema_of(header=STRING, place=INT, text=STRING)
    )
    n_values = F.count("text")
    n_numbers = F.count(parse_number("text"))
    data_type = (
        F.when((n_values == 0) | (n_numbers < n_values), "string")
        .when(F.count(parse_integer("text")) < n_values, "double")
        .otherwise("bigint")
    )
    return cells_df.groupBy("header").agg(
        F.min("place").alias("position"),
        F.count("place").alias("n_files"),
        n_values.alias("n_values"),
        n_numbers.alias("n_numbers"),
        data_type.alias("data_type"),
    )


def _collect_headers_within_limit(headers_df: DataFrame, max_headers: int) -> list[Row]:
    rows = headers_df.take(max_headers + 1)
    if len(rows) > max_headers:
        raise ValueError(f"the files have over {max_headers} different headers")
    return rows


def infer_layout(
    files_df: DataFrame, sheet: Sheet, max_headers: int = xlsx.MAX_COLUMNS
) -> Layout:
    """Infer a layout of optional columns from all headers, using types that preserve every value.

    Each distinct header becomes a column, so exceeding ``max_headers`` raises ``ValueError``.
    """
    columns = _collect_headers_within_limit(
        profile_sheet_columns(files_df, sheet).orderBy("position", "header"),
        max_headers,
    )
    types = {"bigint": BIGINT, "double": DOUBLE, "string": STRING}
    return tuple(
        SheetColumn(
            column.header, column.header, types[column.data_type], required=False
        )
        for column in columns
    )


def extend_layout(
    files_df: DataFrame,
    layout: Layout,
    sheet: Sheet,
    prefix: str,
    max_headers: int = xlsx.MAX_COLUMNS,
) -> Layout:
    """Extend ``layout`` with an optional string column per extra header in the files that match it.

    New columns are named ``prefix`` plus the header. Spark column names are case-insensitive, so
    underscores are appended to resolve collisions. Raises ``ValueError`` if there are more than
    ``max_headers`` extra headers.
    """
    declared = {column.header for column in layout}
    required = {column.header for column in layout if column.required}

    def find_extra_headers(content: bytes) -> list[tuple]:
        try:
            workbook = xlsx.Workbook(content)
            name = workbook.find_sheet(sheet)
            headers = set() if name is None else set(workbook.table(name)[0])
        except xlsx.DAMAGE:
            return []
        return (
            [(header,) for header in headers - declared] if required <= headers else []
        )

    headers_df = (
        _flat_map_files(files_df, find_extra_headers, schema_of(header=STRING))
        .select("header")
        .distinct()
    )
    columns = {column.name.lower(): column for column in layout}
    for (header,) in _collect_headers_within_limit(
        headers_df.orderBy("header"), max_headers
    ):
        name = prefix + header
        while name.lower() in columns:
            name += "_"
        columns[name.lower()] = SheetColumn(header, name, STRING, required=False)
    return tuple(columns.values())
