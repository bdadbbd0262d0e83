"""Crash-safe Parquet tables that are updated incrementally, one batch at a time.

Each batch is a regular Spark write to a numbered subdirectory and is committed only once its
success marker exists. An interrupted batch is therefore invisible to readers and can be retried.
A batch writes only its own rows and never modifies earlier ones. A table supports a single writer.

Keyed tables upsert rows, so they write periodic snapshots to compact superseded versions. Readers
do not need directories numbered below the latest snapshot. Those directories are not deleted,
because a reader may still be using them, and can be expired later.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from salescope.schemas import BIGINT
from salescope.sources.storage import (
    list_child_names,
    is_complete,
    overwrite_writer,
    create_local_df,
)

BATCH = "batch_id"

_BATCHES_PER_SNAPSHOT = 100


class BatchTable:
    """A table where each batch appends rows or, if ``key`` is set, upserts them by key."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str] = (),
    ):
        self._spark = spark
        self._path = path
        self._key = list(key)
        self._columns = schema.names
        self._stored_schema = StructType(
            [*schema.toNullable(), StructField(BATCH, BIGINT)]
        )

    def has(self, batch_id: int) -> bool:
        """Return whether the batch has been committed."""
        has_success_marker = is_complete(self._spark, self._folder("batch", batch_id))
        return has_success_marker or (
            bool(self._key) and batch_id < self.next_batch_id()
        )

    def next_batch_id(self) -> int:
        """Return the last committed batch ID plus one, or 0 for a new table."""
        return max(self._folders(), default=-1) + 1

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Write a batch, overwriting any previous attempt with the same ID."""
        if self._key and batch_id and batch_id % _BATCHES_PER_SNAPSHOT == 0:
            self._write_snapshot(before=batch_id)
        batch_df = rows.select(
            *self._columns, F.lit(batch_id).cast(BIGINT).alias(BATCH)
        )
        overwrite_writer(batch_df).parquet(self._folder("batch", batch_id))

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the rows written by a single batch."""
        return self._scan([self._folder("batch", batch_id)]).drop(BATCH)

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the current table, or its state prior to batch ID ``before``.

        ``matching`` filters the table with a semi join on all of its columns, which must be key
        columns if the table has a key. Latest versions are then resolved only for matching rows.
        """
        return self.read_stamped(before, matching).drop(BATCH)

    def read_stamped(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Like ``read``, but include each row's batch ID in the ``BATCH`` column."""
        folders = self._folders(before)
        df = self._scan(list(folders.values()))
        if matching is not None:
            df = df.join(matching, matching.columns, "semi").select(df.columns)
        if self._key and len(folders) > 1:
            latest_batch = F.max(BATCH).over(Window.partitionBy(*self._key))
            df = df.withColumn("_latest", latest_batch).filter(
                F.col(BATCH) == F.col("_latest")
            )
        return df.drop("_latest")

    def _write_snapshot(self, before: int) -> None:
        """Snapshot only the earlier batches, since the current batch may still be retried."""
        folder = self._folder("snapshot", before - 1)
        if not is_complete(self._spark, folder):
            overwrite_writer(self.read_stamped(before)).parquet(folder)

    def _folder(self, kind: str, number: int) -> str:
        return f"{self._path}/{kind}-{number:09d}"

    def _folders(self, before: int | None = None) -> dict[int, str]:
        """Return the paths of the latest committed snapshot and later committed batches, by ID.

        Batches commit sequentially, so only the newest batch needs its success marker checked.
        """
        candidates = []
        for name in list_child_names(self._spark, self._path):
            kind, _, batch_id = name.partition("-")
            if kind in ("batch", "snapshot") and (
                before is None or int(batch_id) < before
            ):
                candidates.append(
                    (int(batch_id), kind == "snapshot", f"{self._path}/{name}")
                )
        folders = {}
        for batch_id, is_snapshot, folder in sorted(candidates, reverse=True):
            if (folders and not is_snapshot) or is_complete(self._spark, folder):
                folders[batch_id] = folder
                if is_snapshot:
                    break
        return folders

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return create_local_df(self._spark, [], self._stored_schema)
        return self._spark.read.schema(self._stored_schema).parquet(*folders)
