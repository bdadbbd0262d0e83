"""Helpers for comparing results as multisets of rows, with a tolerance for floating-point sums."""

from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from salescope.sources.tables import TABLE_SCHEMAS


def run_sql(query: str, tables: str | Mapping[str, pa.Table]) -> pa.Table:
    """Run a DuckDB query against a data folder or in-memory tables."""
    with duckdb.connect() as connection:
        if isinstance(tables, str):
            for name in TABLE_SCHEMAS:
                if (path := Path(tables, f"{name}.parquet")).exists():
                    files = path / "*.parquet" if path.is_dir() else path
                    connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        else:
            for name, table in tables.items():
                connection.register(name, table)
        return connection.sql(query).to_arrow_table()


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect a result as plain tuples, preserving row order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def _sort_for_comparison(table: pa.Table) -> pa.Table:
    """Sort by the non-double columns first so that rounding errors cannot misalign rows."""
    exact_columns = [column for column in table.columns if column.type != pa.float64()]
    rounded_columns = [
        column.cast(pa.float32())
        for column in table.columns
        if column.type == pa.float64()
    ]
    sort_keys = pa.table(
        {
            str(index): column
            for index, column in enumerate(exact_columns + rounded_columns)
        }
    )
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | Iterable[tuple]
) -> None:
    """Assert that both results contain the same rows, including duplicates, in any order."""
    actual, expected = (
        r.toArrow() if isinstance(r, DataFrame) else r for r in (actual, expected)
    )
    if not isinstance(expected, pa.Table):
        records = [dict(zip(actual.column_names, row, strict=True)) for row in expected]
        expected = pa.Table.from_pylist(records, actual.schema)
    assert (
        actual.shape == expected.shape
    ), f"shape {actual.shape}, expected {expected.shape}"
    actual, expected = _sort_for_comparison(actual), _sort_for_comparison(expected)
    for actual_col, expected_col in zip(actual.columns, expected.columns, strict=True):
        matches = pc.equal(actual_col, expected_col)
        if actual_col.type == pa.float64():
            tolerance = pc.add(pc.multiply(pc.abs(expected_col), 1e-9), 1e-11)
            matches = pc.or_(
                matches,
                pc.less_equal(pc.abs(pc.subtract(actual_col, expected_col)), tolerance),
            )
        matches = pc.coalesce(
            matches, pc.and_(actual_col.is_null(), expected_col.is_null())
        )
        if (mismatch_index := pc.index(matches, False).as_py()) >= 0:
            actual_row, expected_row = (
                table.slice(mismatch_index, 1).to_pylist()
                for table in (actual, expected)
            )
            raise AssertionError(f"found {actual_row}, expected {expected_row}")


def assert_matches_sql(
    df: DataFrame, query: str, tables: str | Mapping[str, pa.Table]
) -> None:
    """Assert that the DataFrame matches the query result's column names, types and rows."""
    actual = df.toArrow()
    expected = run_sql(query, tables)
    actual_fields, expected_fields = (
        [(f.name, f.type) for f in table.schema] for table in (actual, expected)
    )
    assert (
        actual_fields == expected_fields
    ), f"columns {actual_fields}, expected {expected_fields}"
    assert_same_rows(actual, expected)
