"""Classification metrics computed from confusion matrices.

Inputs have a binary ``target`` and either a ``score`` or a binary ``prediction``. ``by`` lists
the grouping columns that identify a model or slice; if empty, the whole input is one group. Each
report scans the input once, regardless of the number of thresholds.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.functions import metrics
from salescope.functions.columns import explode_records, ratio_or_zero
from salescope.functions.metrics import CONFUSION_CELLS, binarize_score

# The thresholds that the sales team chooses between.
DECISION_THRESHOLDS = (0.7, 0.8, 0.9)

_CELLS = tuple(CONFUSION_CELLS.values())
_CLASS_METRICS = {
    "precision": metrics.precision,
    "recall": metrics.recall,
    "f1": metrics.f1,
}


def filter_evaluable_rows(scores: DataFrame) -> DataFrame:
    """Keep rows with a non-null score and a target of 0 or 1."""
    return scores.filter(F.isnotnull("score") & F.col("target").isin(0, 1))


def apply_threshold(scores: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Add ``prediction``, which is 1 for a score at or above the threshold."""
    return scores.withColumn("prediction", binarize_score(threshold))


def apply_thresholds(
    scores: DataFrame, thresholds: Sequence[float] = DECISION_THRESHOLDS
) -> DataFrame:
    """Add one prediction column per threshold, e.g. ``prediction_70`` for 0.7."""
    return scores.withColumns(
        {f"prediction_{_to_percent(t)}": binarize_score(t) for t in thresholds}
    )


def _to_percent(threshold: float) -> int:
    percent = round(100 * threshold)
    if abs(100 * threshold - percent) > 1e-9:
        raise ValueError(f"threshold {threshold} is not a whole percentage")
    return percent


def confusion_counts(prediction: Column) -> list[Column]:
    """Return the ``tn``, ``fp``, ``fn`` and ``tp`` aggregate expressions for a prediction."""
    return [
        F.count_if((F.col("target") == actual) & (prediction == predicted)).alias(cell)
        for (actual, predicted), cell in CONFUSION_CELLS.items()
    ]


def confusion_matrix(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the confusion matrix for each group. Empty cells are 0."""
    return predictions.groupBy(*by).agg(*confusion_counts(F.col("prediction")))


def _confusion_by_threshold(
    scores: DataFrame, by: Sequence[str], key_col: str, thresholds: dict[int, float]
) -> DataFrame:
    """Compute all confusion matrices in one aggregation, then explode to one row per threshold."""
    wide = scores.groupBy(*by).agg(
        F.array(
            *(
                F.struct(
                    F.lit(key).alias(key_col),
                    F.lit(float(threshold)).alias("threshold"),
                    *confusion_counts(binarize_score(threshold)),
                )
                for key, threshold in thresholds.items()
            )
        ).alias("matrices")
    )
    return wide.select(*by, F.inline("matrices"))


def _positive_class_metrics() -> list[Column]:
    return [metric(1).alias(name) for name, metric in _CLASS_METRICS.items()]


def _class_report_rows() -> Column:
    """Explode a confusion matrix into per-class, macro average and weighted average rows."""

    def build_row(label: str, support: Column, combine) -> dict[str, Column]:
        values = {
            name: combine(metric(0), metric(1))
            for name, metric in _CLASS_METRICS.items()
        }
        return {
            "label": F.lit(label),
            **values,
            "support": support,
            "accuracy": metrics.accuracy(),
        }

    n_negative = metrics.support(0)
    n_positive = metrics.support(1)
    n_rows = metrics.row_count()
    return explode_records(
        [
            build_row("0", n_negative, lambda neg, pos: neg),
            build_row("1", n_positive, lambda neg, pos: pos),
            build_row("macro avg", n_rows, lambda neg, pos: (neg + pos) / 2),
            build_row(
                "weighted avg",
                n_rows,
                lambda neg, pos: ratio_or_zero(
                    neg * n_negative + pos * n_positive, n_rows
                ),
            ),
        ]
    )


def classification_report(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute per-class and averaged precision, recall and F1, with support and accuracy."""
    return confusion_matrix(predictions, by).select(*by, _class_report_rows())


def threshold_sweep(
    scores: DataFrame, by: Sequence[str] = (), steps: int = 10
) -> DataFrame:
    """Compute confusion counts, precision, recall and F1 at evenly spaced thresholds in [0, 1].

    Thresholds are computed as ``step * (1 / steps)`` in floating point, so step 7 of 10 is
    slightly above 0.7 and a score of exactly 0.7 is classified as negative.
    """
    thresholds = {step: step * (1 / steps) for step in range(steps + 1)}
    return _confusion_by_threshold(scores, by, "step", thresholds).select(
        "*", *_positive_class_metrics()
    )


def threshold_reports(
    scores: DataFrame,
    by: Sequence[str] = (),
    thresholds: Sequence[float] = DECISION_THRESHOLDS,
) -> DataFrame:
    """Compute the classification report and confusion counts at each threshold."""
    matrices = _confusion_by_threshold(
        scores, by, "threshold_pct", {_to_percent(t): t for t in thresholds}
    )
    return matrices.select(*by, "threshold_pct", _class_report_rows(), *_CELLS)


def holdout_metrics(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute accuracy, positive-class precision, recall and F1, and hard-label ROC AUC."""
    return confusion_matrix(predictions, by).select(
        *by,
        metrics.row_count().alias("n_rows"),
        metrics.accuracy().alias("accuracy"),
        *_positive_class_metrics(),
        metrics.hard_label_auc().alias("hard_label_auc"),
    )


def monthly_prediction_rate(
    predictions: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the monthly positive prediction count, rate and mean score over scored rows."""
    return (
        predictions.filter(F.isnotnull("score") & F.isnotnull("month"))
        .groupBy(*by, "month")
        .agg(
            F.count("*").alias("n_rows"),
            F.sum("prediction").alias("n_predicted"),
            F.avg("prediction").alias("prediction_rate"),
            F.avg("score").alias("mean_score"),
        )
    )
