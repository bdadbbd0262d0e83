"""Utilities for running this package's NumPy code on executors in size-bounded batches."""

import io
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import salescope
from salescope.functions.columns import ColumnOrName, as_column
from salescope.llm.arrays import lengths_to_offsets, run_start_mask
from salescope.sources.storage import create_temp_dir, write_bytes

Columns = Mapping[str, np.ndarray | pa.Array | list]

SLICE_BYTES = 4 * 2**20

_contexts_with_package = weakref.WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per SparkContext, so it need not be installed."""
    if spark.sparkContext in _contexts_with_package:
        return
    package_dir = Path(salescope.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    path = f"{create_temp_dir(spark, 'code')}/salescope-{uuid.uuid4().hex}.zip"
    write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _contexts_with_package.add(spark.sparkContext)


def to_arrow_table(columns: Columns, schema: StructType) -> pa.Table:
    """Build an Arrow table from ``columns`` with types matching the Spark ``schema``."""
    return pa.table(dict(columns), schema=to_arrow_schema(schema))


def bounded_slices(values: pa.Array, slice_bytes: int = SLICE_BYTES) -> list[slice]:
    """Group texts or id lists into slices of about ``slice_bytes``, never splitting a value."""
    if pa.types.is_list(values.type):
        sizes = 4 * pc.list_value_length(values).fill_null(0).to_numpy()
    else:
        sizes = pc.binary_length(values).fill_null(0).to_numpy()
    boundaries = [
        *np.flatnonzero(run_start_mask(lengths_to_offsets(sizes)[:-1] // slice_bytes)),
        len(values),
    ]
    return list(map(slice, boundaries, boundaries[1:]))


def annotate(
    df: DataFrame,
    input_col: ColumnOrName,
    compute_fn: Callable[[pa.Array], Columns],
    schema: StructType,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute_fn`` to ``input_col`` in an Arrow UDF.

    ``compute_fn`` must return one row per input row. Only ``input_col`` is sent to the Python
    workers, and no shuffle is needed.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in bounded_slices(batch, slice_bytes):
                yield from to_arrow_table(
                    compute_fn(batch[row_slice]), schema
                ).to_struct_array().chunks
                # Arrow's pool would otherwise retain freed memory, even while this worker is idle.
                pa.default_memory_pool().release_unused()

    ship_package(df.sparkSession)
    # Mark the UDF nondeterministic so the optimizer does not repeat it in filters on its result.
    compute_udf = F.arrow_udf(process_batches, schema).asNondeterministic()
    temp_col = "_" + max([*df.columns, *schema.names], key=len)
    return (
        df.withColumn(temp_col, compute_udf(as_column(input_col)))
        .withColumns({name: as_column(temp_col)[name] for name in schema.names})
        .drop(temp_col)
    )
