"""SparkSession setup and helpers for size estimation, partition tuning and concurrent actions."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import RLock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

_MAX_CONCURRENT_ACTIONS = 4
_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Recording the Python call site of every expression triples the time spent building plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Sales data compresses well, so 1 MB of input is enough to justify a separate task.
    "spark.sql.files.openCostInBytes": "1m",
    # Split skewed join partitions even if it requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Above 2,000 partitions Spark records only average block sizes, which would hide skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
}

_SMALL_TASK_BYTES = 16 * 2**20
_TASK_SIZE_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    # Downstream reads cannot split a Parquet row group across tasks.
    "parquet.block.size",
)
# Approximate upper bound on the ratio of shuffle size to Parquet size.
_SHUFFLE_EXPANSION_FACTOR = 4
_MAX_PARTITIONS = 2**17
_UNKNOWN_BYTES = 2**63 - 1
_SETTINGS_LOCK = RLock()


def build_session(
    app_name: str = "salescope",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession with the recommended settings, which do not affect results."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def target_partition_count(spark: SparkSession) -> int:
    """Return the number of partitions to use for a large table on this cluster."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df`` without triggering a Spark job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def can_broadcast(df: DataFrame) -> bool:
    """Whether a table is within ``spark.sql.autoBroadcastJoinThreshold``."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return estimate_size_bytes(df) <= sql_conf.autoBroadcastJoinThreshold()


def _estimate_source_bytes(df: DataFrame) -> int:
    """Estimate the total size of the tables ``df`` reads, skipping those of unknown size."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )
    return sum(size for size in sizes if size < _UNKNOWN_BYTES)


@contextmanager
def small_tasks(df: DataFrame) -> Iterator[None]:
    """Temporarily cap partition sizes so that task count, not task size, scales with ``df``.

    Grouping by nearly unique keys needs 10 to 20 times a task's compressed input size in memory,
    which is too much at Spark's default partition sizes. The overrides apply to the whole session,
    including other threads, and are reverted on exit. Settings that already produce smaller tasks
    are left unchanged.
    """
    spark = df.sparkSession
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    required_partitions = min(
        _SHUFFLE_EXPANSION_FACTOR * _estimate_source_bytes(df) // _SMALL_TASK_BYTES,
        _MAX_PARTITIONS,
    )
    with _SETTINGS_LOCK:
        original_conf = spark.conf.getAll
        partitions_key = "spark.sql.shuffle.partitions"
        overrides = {
            key: _SMALL_TASK_BYTES
            for key in _TASK_SIZE_SETTINGS
            if key not in original_conf
            or parse_bytes(original_conf[key]) > _SMALL_TASK_BYTES
        }
        if required_partitions > int(spark.conf.get(partitions_key)):
            overrides[partitions_key] = required_partitions
        try:
            for key, value in overrides.items():
                spark.conf.set(key, str(value))
            yield
        finally:
            for key in overrides:
                if key in original_conf:
                    spark.conf.set(key, original_conf[key])
                else:
                    spark.conf.unset(key)


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions in a bounded thread pool and return results in input order.

    Reports and model training spend much of their time in small stages, so running them
    concurrently improves cluster utilization.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
