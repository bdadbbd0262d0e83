"""Exact ROC analysis, without rounding scores or sorting a model's scores in a single task.

Inputs need a non-null ``score`` and a non-null 0/1 ``target``; see
``evaluation.filter_evaluable_rows``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions import metrics
from salescope.operators.cleaning import distinct_customer_locations
from salescope.operators.joins import lookup_join
from salescope.operators.ordering import BlockedWindow
from salescope.sources.storage import materialize

_CUMULATIVE_COUNTS = {"positives_above": "positives", "negatives_above": "negatives"}
_CLASS_SIZES = {"n_positive": "positives", "n_negative": "negatives"}


def count_classes(scores: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Count the ``positives`` and ``negatives`` in each group."""
    return scores.groupBy(*keys).agg(
        F.count_if(F.col("target") == 1).alias("positives"),
        F.count_if(F.col("target") == 0).alias("negatives"),
    )


def auc_aggregates() -> list[Column]:
    """Build class size and ``auc`` aggregates over per-score counts with ``positives_above``."""
    positives = F.sum("positives")
    negatives = F.sum("negatives")
    u_statistic = F.sum(
        F.col("negatives") * (F.col("positives_above") + F.col("positives") / 2)
    )
    return [
        positives.alias("n_positive"),
        negatives.alias("n_negative"),
        F.try_divide(u_statistic, positives.cast("double") * negatives).alias("auc"),
    ]


def _descending_score_window(
    sample_from: DataFrame, by: Sequence[str]
) -> BlockedWindow:
    return BlockedWindow(sample_from, by, [-F.col("score")])


def _counts_at_threshold() -> dict[str, Column]:
    """Build ``fp`` and ``tp`` expressions using each row's score as the threshold."""
    return {
        "fp": F.col("negatives_above") + F.col("negatives"),
        "tp": F.col("positives_above") + F.col("positives"),
    }


def roc_auc(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the area under the ROC curve, or null if either class is absent.

    AUC is the fraction of positive-negative pairs in which the positive scores higher, with ties
    counted as one half.
    """
    ranked = _descending_score_window(scores, by).with_totals(
        count_classes(scores, [*by, "score"]), _CUMULATIVE_COUNTS
    )
    return ranked.groupBy(*by).agg(*auc_aggregates())


def roc_curve(
    scores: DataFrame, by: Sequence[str] = (), drop_intermediate: bool = True
) -> DataFrame:
    """Compute the ROC curve: the origin, then one point per distinct score in descending order.

    With ``drop_intermediate``, an interior point is dropped if its incoming and outgoing steps are
    equal, since it is collinear with its neighbours. ``point_no`` indexes the remaining points.
    """
    # Replace the score with the sort key so both passes use the same columns and share a shuffle.
    negated_scores = scores.withColumn("negated", -F.col("score"))
    window = BlockedWindow(negated_scores, by, ["negated"])
    steps = window.with_block(count_classes(negated_scores, [*by, "negated"]))
    keep_point = F.lit(True)
    if drop_intermediate:
        step = F.struct("positives", "negatives")
        steps = window.with_neighbours(steps, step)
        keep_point = F.isnull("previous") | F.isnull("next") | (F.col("next") != step)
    ranked = window.with_totals(
        steps.withColumn("kept", keep_point),
        before={**_CUMULATIVE_COUNTS, "kept_above": F.col("kept").cast("int")},
        overall=_CLASS_SIZES,
    )
    points = ranked.filter("kept").withColumns(_counts_at_threshold())

    def build_point(
        point_no: Column, threshold: Column, fp: Column, tp: Column
    ) -> Column:
        return F.struct(point_no, threshold, fp, tp).cast(
            "struct<point_no: bigint, threshold: double, fp: bigint, tp: bigint>"
        )

    point = build_point(
        F.col("kept_above") + 1, 0.0 - F.col("negated"), F.col("fp"), F.col("tp")
    )
    origin = build_point(F.lit(0), F.lit(None), F.lit(0), F.lit(0))
    with_origin = F.when(F.col("kept_above") == 0, F.array(origin, point)).otherwise(
        F.array(point)
    )
    return (
        points.select(*by, F.inline(with_origin), "n_negative", "n_positive")
        .withColumn("fpr", F.try_divide("fp", "n_negative"))
        .withColumn("tpr", F.try_divide("tp", "n_positive"))
        .drop("n_negative", "n_positive")
    )


def best_threshold(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Find the score threshold that maximizes F1, breaking ties by the highest threshold."""
    ranked = _descending_score_window(scores, by).with_totals(
        count_classes(scores, [*by, "score"]),
        before=_CUMULATIVE_COUNTS,
        overall=_CLASS_SIZES,
    )
    candidates = (
        ranked.withColumns(_counts_at_threshold())
        .withColumn("fn", F.col("n_positive") - F.col("tp"))
        .withColumns({"f1": metrics.f1(), "threshold": F.col("score")})
    )
    best = F.max(F.struct("f1", "threshold", "tp", "fp", "fn"))
    return candidates.groupBy(*by).agg(
        *(best[name].alias(name) for name in ("threshold", "tp", "fp", "fn", "f1"))
    )


def gains_table(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute row counts, buyer counts and score statistics by decile of descending score.

    Tied scores take the decile of the first tied row, so some deciles may be missing. ``lift`` is
    the ratio of a decile's buyer rate to the overall rate. ``reach`` and ``gain`` are the
    cumulative shares of rows and buyers. ``lift`` and ``gain`` are null if there are no buyers.
    """
    row_count = F.col("positives") + F.col("negatives")
    ranked = _descending_score_window(scores, by).with_totals(
        count_classes(scores, [*by, "score"]),
        before={"n_higher": row_count},
        overall={"n_all": row_count},
    )
    deciles = ranked.groupBy(
        *by, F.expr("int(1 + 10 * n_higher div n_all)").alias("decile")
    ).agg(
        F.sum(row_count).alias("n_rows"),
        F.sum("positives").alias("n_buyers"),
        F.min("score").alias("min_score"),
        (F.sum(row_count * F.col("score")) / F.sum(row_count)).alias("mean_score"),
        (F.sum("positives") / F.sum(row_count)).alias("buyer_rate"),
    )
    group_window = Window.partitionBy(*by)
    running_window = Window.partitionBy(*by).orderBy("decile")
    rows, buyers = F.sum("n_rows"), F.sum("n_buyers")
    return deciles.withColumns(
        {
            "lift": F.try_divide(
                "buyer_rate", buyers.over(group_window) / rows.over(group_window)
            ),
            "reach": rows.over(running_window) / rows.over(group_window),
            "gain": F.try_divide(
                buyers.over(running_window), buyers.over(group_window)
            ),
        }
    )


def metrics_by_slice(
    scores: DataFrame,
    customers: DataFrame,
    by: Sequence[str] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Compute accuracy and ROC AUC by the scored customers' territory and subchannel."""
    group_keys = [*by, "territory", "subchannel"]
    # Pre-aggregate to collapse duplicate rows, which salting cannot spread across partitions.
    with_locations = lookup_join(
        count_classes(scores, [*by, "customer_id", "score"]),
        distinct_customer_locations(customers),
        ["customer_id"],
        "inner",
        [*by, "score"],
        sample_from=scores,
    )
    class_counts = materialize(
        with_locations.groupBy(*group_keys, "score").agg(
            F.sum("positives").alias("positives"), F.sum("negatives").alias("negatives")
        )
    )
    ranked = _descending_score_window(class_counts, group_keys).with_totals(
        class_counts, _CUMULATIVE_COUNTS
    )
    n_correct = F.when(F.col("score") >= threshold, F.col("positives")).otherwise(
        F.col("negatives")
    )
    n_rows = F.sum(F.col("positives") + F.col("negatives"))
    return (
        ranked.groupBy(*group_keys)
        .agg(
            n_rows.alias("n_rows"),
            (F.sum(n_correct) / n_rows).alias("accuracy"),
            *auc_aggregates()
        )
        .select(*group_keys, "n_rows", "n_positive", "accuracy", "auc")
    )
