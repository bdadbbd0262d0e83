"""File-based experiment tracking for the parameters, metrics and models of training runs."""

import uuid
from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salescope.schemas import (
    RUN_LOG_SCHEMA,
    STRING,
    TIMESTAMP,
    enforce_schema,
    schema_of,
)
from salescope.sources.storage import exists, is_complete, create_local_df, write_table

_EXPERIMENTS_SCHEMA = schema_of(experiment=STRING, created_at=TIMESTAMP)


def new_run_id() -> str:
    """Generate a unique run ID."""
    return uuid.uuid4().hex


class RunStore:
    """Stores the ``log`` and ``experiments`` tables, and each run's model under ``models``.

    Each run writes to its own directories, so concurrent runs are safe and earlier runs are never
    modified. A run's log rows are written last, as a single file, so they appear atomically.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path

    def import_log(self, run_log: DataFrame) -> None:
        """Seed the store from an existing run log. Subsequent imports are no-ops."""
        if not is_complete(self._spark, f"{self._path}/log/imported"):
            rows = enforce_schema(run_log, RUN_LOG_SCHEMA, "run log").select(
                *RUN_LOG_SCHEMA.names
            )
            experiments = rows.groupBy("experiment").agg(
                F.min("logged_at").alias("created_at")
            )
            write_table(experiments, f"{self._path}/experiments/imported")
            write_table(rows, f"{self._path}/log/imported")

    def log(self) -> DataFrame:
        """Return one row per parameter or metric of every completed run."""
        return self._read("log", RUN_LOG_SCHEMA)

    def experiments(self) -> DataFrame:
        """Return each experiment with its creation time."""
        by_experiment = self._read("experiments", _EXPERIMENTS_SCHEMA).groupBy(
            "experiment"
        )
        return by_experiment.agg(F.min("created_at").alias("created_at"))

    def model_path(self, run_id: str) -> str:
        """Return the path to a run's model."""
        return f"{self._path}/models/{run_id}"

    def log_run(
        self,
        experiment: str,
        run_id: str,
        params: Mapping[str, object],
        metrics: Mapping[str, float | None],
    ) -> None:
        """Log a completed run, creating its experiment if it does not exist."""
        now = datetime.now(UTC)
        existing = self._read("experiments", _EXPERIMENTS_SCHEMA).filter(
            F.col("experiment") == experiment
        )
        if existing.isEmpty():
            self._add("experiments", run_id, [(experiment, now)], _EXPERIMENTS_SCHEMA)
        entries = [
            ("param", k, None if v is None else str(v), None) for k, v in params.items()
        ]
        entries += [("metric", name, None, value) for name, value in metrics.items()]
        self._add(
            "log",
            run_id,
            [(run_id, experiment, *entry, now) for entry in entries],
            RUN_LOG_SCHEMA,
        )

    def _add(
        self, table: str, run_id: str, rows: list[tuple], schema: StructType
    ) -> None:
        df = create_local_df(self._spark, rows, schema).coalesce(1)
        df.write.parquet(f"{self._path}/{table}/run-{run_id}")

    def _read(self, table: str, schema: StructType) -> DataFrame:
        table_path = f"{self._path}/{table}"
        if not exists(self._spark, table_path):
            return create_local_df(self._spark, [], schema)
        return self._spark.read.schema(schema).parquet(
            table_path, recursiveFileLookup=True
        )
