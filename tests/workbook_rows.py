"""Expected rows for the realistic workbooks, computed with a simple reference parser."""

import pyarrow.parquet as pq

from salescope.schemas import BIGINT, DOUBLE, INT, STRING
from salescope.sources.workbooks import CUSTOMER_LAYOUT, SALES_LAYOUT
from tests.brute_force import parse_workbook_cells
from tests.building import make_arrow_table
from tests.comparing import collect_rows

ROWS_PER_FILE = 2**20


def read_input_rows(data_dir: str, table: str) -> list[tuple]:
    return collect_rows(pq.read_table(f"{data_dir}/{table}.parquet"))


def expected_rows(data_dir: str, table: str, layout, sheet: str | None) -> list[tuple]:
    """Parse a table of workbooks into typed rows, using the named sheet or the first by default."""

    def try_cast(text: str | None, data_type) -> object:
        try:
            return text and {STRING: str, DOUBLE: float, BIGINT: int, INT: int}[
                data_type
            ](text)
        except ValueError:
            return None

    rows = []
    for file_id, _, _, content in read_input_rows(data_dir, table):
        sheets = parse_workbook_cells(content) or {"": {}}
        cells = sheets.get(sheet or next(iter(sheets)), {})
        col_letters = {header: letter for letter, header in cells.pop(1, {}).items()}
        if all(column.header in col_letters for column in layout if column.required):
            for row_no, row in cells.items():
                values = (
                    try_cast(row.get(col_letters.get(c.header)), c.data_type)
                    for c in layout
                )
                rows.append((file_id, row_no, *values))
    return sorted(rows)


def to_ledger_tables(sales: list[tuple], customers: list[tuple]) -> dict:
    """Convert typed workbook rows to the Arrow tables read by the SQL queries."""
    ledger_rows = [
        (file_id * ROWS_PER_FILE + row_no, *rest) for file_id, row_no, *rest in sales
    ]
    return {
        "sales_ledger": make_arrow_table("sales_ledger", ledger_rows),
        "customer_master": make_arrow_table(
            "customer_master", [row[2:] for row in customers]
        ),
    }


def read_workbooks_as_ledger(data_dir: str, sheet: str | None) -> dict:
    return to_ledger_tables(
        expected_rows(data_dir, "sales_workbooks", SALES_LAYOUT, sheet),
        expected_rows(data_dir, "customer_workbooks", CUSTOMER_LAYOUT, sheet),
    )
