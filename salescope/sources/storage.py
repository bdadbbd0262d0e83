"""Parquet output and temporary storage utilities for any Hadoop-compatible file system."""

import tempfile
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from datetime import UTC, datetime
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from salescope.session import run_concurrently


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the directory has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{path}/_SUCCESS")


def list_child_names(spark: SparkSession, path: str) -> list[str]:
    """Return the names of a directory's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


class ListedFile(NamedTuple):
    """File metadata from a directory listing.

    A file is hidden from Spark if any component of its relative path starts with ``_`` or ``.``.
    """

    path: str
    modified_at: datetime
    size: int
    is_hidden: bool


def list_files(spark: SparkSession, folder: str) -> Iterator[ListedFile]:
    """Recursively yield every file in a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    root = fs.makeQualified(hadoop_path).toString().rstrip("/")
    statuses = fs.listFiles(hadoop_path, True)
    while statuses.hasNext():
        status = statuses.next()
        path = status.getPath().toString()
        modified_at = datetime.fromtimestamp(status.getModificationTime() / 1000, UTC)
        is_hidden = any(
            name.startswith(("_", ".")) for name in path.removeprefix(root).split("/")
        )
        yield ListedFile(path, modified_at, status.getLen(), is_hidden)


def copy_file(spark: SparkSession, source: str, target: str) -> str:
    """Copy a file without overwriting and return the fully qualified target path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, target)
    copy = spark._jvm.org.apache.hadoop.fs.FileUtil.copy
    conf = spark._jsc.hadoopConfiguration()
    remove_source = overwrite = False
    copy(
        *_resolve_hadoop_path(spark, source),
        fs,
        hadoop_path,
        remove_source,
        overwrite,
        conf,
    )
    return fs.makeQualified(hadoop_path).toString()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small binary file, overwriting any existing file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(content)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, overwriting any existing file."""
    write_bytes(spark, path, text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="salescope-"))
    return sc.getCheckpointDir()


def create_temp_dir(spark: SparkSession, purpose: str) -> str:
    """Make a new folder under ``spark.checkpoint.dir`` that lasts as long as the application."""
    path = f"{_shared_folder(spark).rstrip('/')}/salescope-{purpose}-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def overwrite_writer(df: DataFrame) -> DataFrameWriter:
    """Return an overwrite-mode writer that creates the success marker ``is_complete`` checks."""
    writer = df.write.mode("overwrite")
    return writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table in overwrite mode and read it back."""
    overwrite_writer(df).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_tables(tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write independent tables concurrently to ``<folder>/<name>`` and read them back."""
    spark = next(iter(tables.values())).sparkSession
    writes = [
        partial(write_table, df, f"{folder}/{name}") for name, df in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, writes), strict=True))


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared temporary storage so that it survives executor loss."""
    return write_table(df, f"{create_temp_dir(df.sparkSession, 'step')}/rows")


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache ``df`` until the context exits. Lost partitions are recomputed from lineage."""
    df.persist()
    try:
        df.count()
        yield df
    finally:
        df.unpersist()


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting a Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
