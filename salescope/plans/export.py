"""Exporting the analytical base table as the CSV folder that the dashboard reads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from salescope.operators.base_table import base_table, point_in_time_base_table
from salescope.operators.cleaning import undated_sales
from salescope.plans.ingest import ingest_inputs
from salescope.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    INT,
    STRING,
    TARGET_BRAND,
    WORKBOOK_ORDER,
    enforce_input_schemas,
    schema_of,
)
from salescope.sources.csv import read_export, read_header, write_csv
from salescope.sources.folders import Workbooks
from salescope.sources.storage import write_table
from salescope.sources.workbooks import DATA_SHEET, Sheet

# Every column that an export may have; it has ``seq``, or else ``file_id`` and ``row_no``.
_EXPORT_COLUMNS = schema_of(
    seq=BIGINT,
    file_id=BIGINT,
    row_no=INT,
    territory=STRING,
    subchannel=STRING,
    discount=DOUBLE,
    brand=STRING,
    month=DATE,
    customer_id=BIGINT,
    vol=DOUBLE,
    target=INT,
    prior_vol=DOUBLE,
    prior_discount=DOUBLE,
    month_label=STRING,
)


def read_base_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a complete export in its declared types, with its months as dates."""
    schema = StructType([_EXPORT_COLUMNS[name] for name in read_header(spark, path)])
    return read_export(spark, path, schema)


def export_base_table(
    sales: DataFrame,
    customers: DataFrame,
    output_dir: str,
    brand: str = TARGET_BRAND,
    point_in_time: bool = False,
    compression: str = "none",
) -> dict[str, DataFrame]:
    """Write the ``base_table`` as CSV, and set the ``undated_sales`` aside.

    With ``point_in_time``, the history features come from strictly earlier months.
    ``compression`` names a codec for the files, such as ``gzip``.
    """
    sales, customers = enforce_input_schemas(sales, customers)
    build = point_in_time_base_table if point_in_time else base_table
    return _export(build(sales, customers, brand), sales, output_dir, compression)


def export_base_table_from_workbooks(
    sales_workbooks: Workbooks,
    customer_workbooks: Workbooks,
    output_dir: str,
    sheet: Sheet = DATA_SHEET,
    brand: str = TARGET_BRAND,
) -> dict[str, DataFrame]:
    """As ``export_base_table``, from raw workbooks. Sales arrive by file and then by row."""
    loaded = ingest_inputs(sales_workbooks, customer_workbooks, output_dir, sheet)
    customers = loaded["customers"].drop(*WORKBOOK_ORDER)
    table = base_table(loaded["sales"], customers, brand, WORKBOOK_ORDER)
    return {**loaded, **_export(table, loaded["sales"], output_dir)}


def _export(
    table: DataFrame, sales: DataFrame, output_dir: str, compression: str = "none"
) -> dict[str, DataFrame]:
    undated = write_table(undated_sales(sales), f"{output_dir}/undated_sales")
    write_csv(table, f"{output_dir}/base_table", compression)
    exported = read_export(table.sparkSession, f"{output_dir}/base_table", table.schema)
    return {"base_table": exported, "undated_sales": undated}
