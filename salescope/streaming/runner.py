"""Start streaming queries that write to a ``BatchTable`` with exactly-once semantics."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from salescope.sources.batches import BatchTable
from salescope.sources.storage import cached, exists

# Defaults for state that exceeds executor memory. Explicit session settings take precedence.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count requires a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class RunningStream:
    """A started streaming query and its output table."""

    query: StreamingQuery
    table: BatchTable

    def result(self) -> DataFrame:
        """Wait for the query to terminate, then read the output table."""
        self.query.awaitTermination()
        return self.table.read()


def start_stream(
    stream_df: DataFrame,
    table: BatchTable,
    transform_batch: Callable[[DataFrame, int], DataFrame],
    output_dir: str,
    interval: str | None,
) -> RunningStream:
    """Start a stateful query that writes ``transform_batch(batch_df, batch_id)`` to ``table``."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Spark commits a micro-batch's state only if the batch is fully computed, even on replay.
        with cached(batch_df):
            if not table.has(batch_id):
                table.write(transform_batch(batch_df, batch_id), batch_id)

    return start_batches(stream_df, table, write_batch, output_dir, interval)


def start_batches(
    stream_df: DataFrame,
    table: BatchTable,
    write_batch: Callable[[DataFrame, int], None],
    output_dir: str,
    interval: str | None,
) -> RunningStream:
    """Start a query that writes to ``table`` by calling ``write_batch(batch_df, batch_id)``.

    The callback runs for every micro-batch, including replays. With a trigger ``interval`` such as
    ``"1 minute"``, the query keeps running. Otherwise it processes the available data and stops.
    """
    checkpoint_dir = f"{output_dir}/checkpoint"
    if table.has(0) and not exists(stream_df.sparkSession, checkpoint_dir):
        # A new checkpoint restarts batch IDs at 0, so new batches would be mistaken for replays.
        raise FileNotFoundError(
            f"{output_dir} holds a stream's table but not its checkpoint"
        )
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(
            **({"processingTime": interval} if interval else {"availableNow": True})
        )
    )
    with _use_state_store_settings(stream_df.sparkSession):
        return RunningStream(writer.start(), table)


@contextmanager
def _use_state_store_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply state store defaults while a query starts and copies the session config."""
    unset_keys = [key for key in _STATE_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
