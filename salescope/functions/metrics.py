"""Classifier metrics computed from the confusion matrix columns ``tn``, ``fp``, ``fn`` and ``tp``.

``label`` selects the class to evaluate. Metrics return 0 when the denominator is 0.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from salescope.functions.columns import ColumnOrName, as_column, ratio_or_zero

# Maps each (actual, predicted) class pair to its confusion matrix column.
CONFUSION_CELLS = {(0, 0): "tn", (0, 1): "fp", (1, 0): "fn", (1, 1): "tp"}


def _confusion_count(actual: int, predicted: int) -> Column:
    return F.col(CONFUSION_CELLS[actual, predicted])


def binarize_score(threshold: float, score: ColumnOrName = "score") -> Column:
    """Return 1 if the score is at or above the threshold, 0 if below, and null for a null score."""
    return (as_column(score) >= threshold).cast("int")


def support(label: int) -> Column:
    """Return the number of rows whose actual class is ``label``."""
    return _confusion_count(label, 0) + _confusion_count(label, 1)


def row_count() -> Column:
    """Return the total number of rows across both classes."""
    return support(0) + support(1)


def precision(label: int = 1) -> Column:
    """Return the fraction of predictions of the class that are correct."""
    return ratio_or_zero(
        _confusion_count(label, label),
        _confusion_count(0, label) + _confusion_count(1, label),
    )


def recall(label: int = 1) -> Column:
    """Return the fraction of rows in the class that are predicted correctly."""
    return ratio_or_zero(_confusion_count(label, label), support(label))


def f1(label: int = 1) -> Column:
    """Return the harmonic mean of precision and recall."""
    numerator = 2 * _confusion_count(label, label)
    return ratio_or_zero(numerator, numerator + F.col("fp") + F.col("fn"))


def accuracy() -> Column:
    """Return the fraction of predictions that are correct."""
    return ratio_or_zero(F.col("tn") + F.col("tp"), row_count())


def hard_label_auc() -> Column:
    """Return the ROC AUC of 0/1 predictions (macro recall), or null if either class is absent."""
    return F.when((support(0) > 0) & (support(1) > 0), (recall(0) + recall(1)) / 2)
