"""Test data builders. All data is synthetic, including the deliberately corrupt files."""

import io
import random
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from salescope.operators.runs import METRICS, PARAMETERS
from salescope.sources.storage import create_local_df
from salescope.sources.tables import TABLE_SCHEMAS

SALES_HEADER = ["Cliente", "ym", "brand", "segment", "vol", "nr", "desc", "remark"]
CUSTOMER_HEADER = ["Cliente", "Gerencia", "subcanal"]
WHOLESALER_ID = 5_000_000_000

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_DOCUMENT_RELS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"


def make_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return create_local_df(spark, rows, struct_type)


def make_sale(
    seq, customer=1, ym=202401, brand="Marca1", vol=1.0, discount=-1.0, remark=None
) -> tuple:
    return seq, customer, ym, brand, "Core", vol, 100.0, discount, remark


def timestamp_at_hour(hour: int) -> datetime:
    return datetime(2025, 1, 1, tzinfo=UTC) + timedelta(hours=hour)


def make_arrow_table(name: str, rows: Iterable[Sequence]) -> pa.Table:
    schema = to_arrow_schema(TABLE_SCHEMAS[name])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_data_folder(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Append one Parquet part file to each named table in a data folder."""
    for name, rows in tables.items():
        table_dir = folder / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        part_index = len(list(table_dir.iterdir()))
        pq.write_table(
            make_arrow_table(name, rows), table_dir / f"part-{part_index}.parquet"
        )
    return str(folder)


def make_edge_case_sales(n_rows: int = 600, seed: int = 1) -> list[tuple]:
    """Generate sales ordered by a non-contiguous ``seq``. Amounts sum exactly in floating point."""
    choice = random.Random(seed).choice
    customers = [WHOLESALER_ID] * 12 + [None, 99, *range(1, 23)]
    months = [202311, 202312, 202401, 202402, 202403, 202406] * 4 + [
        None,
        202313,
        2024,
        0,
        202400,
    ]
    brands = ["Marca1"] * 4 + [
        "Marca2",
        "Marca2",
        "Marca3",
        "marca1",
        "Marca1 ",
        "",
        None,
    ]
    remarks = [None] * 9 + ["", " a, b ", 'said "no"\nthen \\ left', "🎉"]
    rows = []
    for index in range(n_rows):
        new_values = (
            choice(customers),
            choice(months),
            choice(brands),
            choice(["Core", "Básico", "Básico", "", None]),
            choice([None, -40.0, -2.5, 0.0, 1.0, 1.25, 1.5, 2.5, 9.5, 9.75, 30.0]),
            choice(
                [
                    None,
                    -5.0,
                    0.0,
                    20.0,
                    80.0,
                    2.6e6,
                    3.5e6,
                    34e6,
                    34e6 + 1,
                    float(index),
                ]
            ),
            choice([None, 0.0, 0.0, -5.0, 5.0, -20.0, -30.0, -80.0, -1e6]),
            choice(remarks),
        )
        rows.append(
            (7 * index - 50, *(choice(rows)[1:] if index % 8 == 7 else new_values))
        )
    return rows


def make_edge_case_customers() -> list[tuple]:
    territories = ["Norte", "Norte", "Sur", "norte", 'Costa, "B"', "", "Ａ", "🌴"]
    base_rows = [
        (i, territories[i % 8], ["Tienda", "Tienda", "Bar"][i % 3])
        for i in range(1, 26)
    ]
    return [
        *base_rows,
        *base_rows[:4],
        (WHOLESALER_ID, "Sur", "Mayorista"),
        (1, "Sur", "Bar"),
        (1, None, "Bar"),
        (2, "Sur", None),
        (9, "Norte", ""),
        (None, "Norte", "Tienda"),
        (None, None, None),
        (77, "Isla", "Kiosco"),
    ]


def make_brand_loyalty_tables(n_customers: int = 300) -> dict[str, list[tuple]]:
    """Build the edge-case tables plus customers with a fixed propensity for the target brand."""
    rng = random.Random(5)
    tables = make_edge_case_tables()
    for customer in range(1000, 1000 + n_customers):
        location = rng.choice(["Norte", "Sur"]), rng.choice(["Tienda", "Bar"])
        tables["customer_master"].append((customer, *location))
        propensity = rng.choice([0.0, 0.2, 0.9])
        for ym in rng.sample(range(202401, 202413), 8):
            brand = "Marca1" if rng.random() < propensity else "Marca2"
            vol = rng.randrange(-2, 40) / 4
            discount = -5.0 * rng.randrange(4)
            seq = customer * 100 + ym % 100
            tables["sales_ledger"].append(
                make_sale(seq, customer, ym, brand, vol, discount)
            )
    return tables


def make_edge_case_scores(n_rows: int = 900) -> list[tuple]:
    rng = random.Random(2)
    choice, rows = rng.choice, []
    for _ in range(n_rows):
        model = choice(
            ["distinct", "distinct", "tied", "Tied", "buyers_only", "no_buyers"]
        )
        target = {"buyers_only": 1, "no_buyers": 0}.get(
            model, choice([0, 0, 1, 1, 2, None])
        )
        score = choice([None, 0.0, 0.3, 0.5, 0.7, 0.8, 0.9, 1.0])
        if model == "distinct":
            score = rng.random() ** (9 if target == 0 else 3)
        month = choice([date(2021, 1, 1), date(2021, 3, 1), None])
        customer = choice([WHOLESALER_ID] * 4 + [None, 99, *range(1, 9)])
        rows.append((customer, month, model, target, score))
    return rows + rows[:30]


def make_edge_case_run_log(n_rows: int = 500) -> list[tuple]:
    choice = random.Random(3).choice
    return [
        (
            f"run{choice(range(12))}",
            choice(["propensity", "propensity", "Propensity", ""]),
            choice(["param", "metric"]),
            choice([*PARAMETERS, *METRICS, "roc_auc_score", "roc_auc_score", "other"]),
            choice([None, "10", "9", ""]),
            choice([None, float("nan"), 0.0, 0.5, 0.75]),
            timestamp_at_hour(choice([0, 0, 1])),
        )
        for _ in range(n_rows)
    ]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    sales = make_edge_case_sales()
    random.Random(4).shuffle(sales)
    return {
        "sales_ledger": sales,
        "customer_master": make_edge_case_customers(),
        "holdout_scores": make_edge_case_scores(),
        "run_log": make_edge_case_run_log(),
    }


def make_sheet_xml(rows: Iterable[Sequence]) -> str:
    """Render rows as worksheet XML, using inline strings and omitting cells that are None."""

    def render_cell(address: str, value: object) -> str:
        if isinstance(value, str):
            text = f'<t xml:space="preserve">{escape(value)}</t>'
            return f'<c r="{address}" t="inlineStr"><is>{text}</is></c>'
        return "" if value is None else f'<c r="{address}"><v>{value!r}</v></c>'

    return "".join(
        f'<row r="{row_no}">{"".join(render_cell(f"{chr(65 + i)}{row_no}", v) for i, v in enumerate(row))}</row>'
        for row_no, row in enumerate(rows, start=1)
    )


def make_workbook(
    sheets: Mapping[str, Iterable[Sequence] | str], shared_strings: str = ""
) -> bytes:
    """Build an xlsx file from sheets given as rows or XML. Sheet parts are numbered in reverse."""
    parts = {
        "xl/sharedStrings.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{shared_strings}</sst>'
    }
    relationships = [
        f'<Relationship Id="s" Type="{_DOCUMENT_RELS_NS}/sharedStrings" Target="sharedStrings.xml"/>'
    ]
    sheet_elements = []
    for index, (name, rows) in enumerate(sheets.items()):
        part = f"xl/worksheets/sheet{len(sheets) - index}.xml"
        body = rows if isinstance(rows, str) else make_sheet_xml(rows)
        parts[part] = (
            f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{body}</sheetData></worksheet>'
        )
        relationships.append(
            f'<Relationship Id="r{index}" Type="{_DOCUMENT_RELS_NS}/worksheet" Target="/{part}"/>'
        )
        sheet_elements.append(
            f'<sheet name={quoteattr(name)} sheetId="{9 - index}" r:id="r{index}"/>'
        )
    parts["xl/_rels/workbook.xml.rels"] = (
        f'<Relationships xmlns="{_PACKAGE_RELS_NS}">{"".join(relationships)}</Relationships>'
    )
    parts["xl/workbook.xml"] = (
        f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_DOCUMENT_RELS_NS}"><sheets>{"".join(sheet_elements)}</sheets></workbook>'
    )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def make_sales_workbook(sales: Iterable[tuple]) -> bytes:
    """Build a workbook from sales ledger rows, dropping ``seq``."""
    return make_workbook({"Base 3": [SALES_HEADER, *(row[1:] for row in sales)]})


def make_customer_workbook(customers: Iterable[tuple]) -> bytes:
    return make_workbook({"Base 3": [CUSTOMER_HEADER, *customers]})


def make_workbook_records(*contents: bytes) -> list[tuple]:
    """Build workbook table rows with ids starting at 1 and modification times an hour apart."""
    return [
        (i, f"año {i}.xlsx", timestamp_at_hour(i), content)
        for i, content in enumerate(contents, start=1)
    ]
