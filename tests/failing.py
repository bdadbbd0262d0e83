"""Fault injection for testing job recovery."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import DataFrameWriter


class Stop(Exception):
    """Raised to simulate the job being killed."""


@contextmanager
def stop_before_marker(table: str) -> Iterator[None]:
    """Fail Parquet writes to ``table``, leaving data files but no ``_SUCCESS`` marker."""
    original_write = DataFrameWriter.parquet

    def write_then_fail(writer: DataFrameWriter, path: str) -> None:
        if f"/{table}/" not in path:
            return original_write(writer, path)
        original_write(
            writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"),
            path,
        )
        raise Stop(path)

    with patch.object(DataFrameWriter, "parquet", write_then_fail):
        yield
