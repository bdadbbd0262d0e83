"""Monitor production model performance as ground-truth labels arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.functions import metrics
from salescope.operators.evaluation import (
    apply_threshold,
    confusion_matrix,
    filter_evaluable_rows,
)
from salescope.schemas import SCORES_SCHEMA, enforce_schema
from salescope.sources.batches import BatchTable
from salescope.streaming.runner import RunningStream, start_stream

_MODEL_MONTH_KEY = ("model_name", "month")


def start_model_monitor(
    scores: DataFrame,
    output_dir: str,
    threshold: float = 0.5,
    interval: str | None = None,
) -> RunningStream:
    """Stream confusion counts, precision and recall per model and month into ``model_monitor``."""
    evaluable_df = filter_evaluable_rows(
        enforce_schema(scores, SCORES_SCHEMA, "scores")
    ).filter(F.isnotnull("month"))
    metrics_df = confusion_matrix(
        apply_threshold(evaluable_df, threshold), _MODEL_MONTH_KEY
    ).withColumns({"precision": metrics.precision(), "recall": metrics.recall()})
    table = BatchTable(
        scores.sparkSession,
        f"{output_dir}/model_monitor",
        metrics_df.schema,
        _MODEL_MONTH_KEY,
    )
    return start_stream(
        metrics_df, table, lambda batch_df, batch_id: batch_df, output_dir, interval
    )
