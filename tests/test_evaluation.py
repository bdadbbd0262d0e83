import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from salescope.operators import evaluation, roc
from salescope.schemas import SCORES_SCHEMA
from tests.building import make_df, make_edge_case_scores
from tests.comparing import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def example(spark):
    rows = [
        (1, 0.9),
        (1, 0.8),
        (0, 0.8),
        (1, 0.7),
        (0, 0.3),
        (1, 0.3),
        (0, 0.1),
        (0, 0.0),
    ]
    return make_df(spark, rows, "target int, score double")


def test_boundary_score_is_negative_in_sweep_but_positive_at_literal_threshold(example):
    sweep = {
        row[0]: row[2:] for row in collect_rows(evaluation.threshold_sweep(example))
    }
    assert sweep[0] == pytest.approx((0, 4, 0, 4, 0.5, 1, 2 / 3))
    assert sweep[7] == pytest.approx((3, 1, 2, 2, 2 / 3, 0.5, 4 / 7))
    assert sweep[10] == (4, 0, 4, 0, 0, 0, 0)
    report = evaluation.threshold_reports(example, thresholds=[0.7]).filter(
        "label = '1'"
    )
    assert collect_rows(report) == [(70, "1", 0.75, 0.75, 0.75, 4, 0.75, 3, 1, 1, 3)]


def test_rejects_thresholds_with_colliding_names(example):
    with pytest.raises(ValueError, match="whole percentage"):
        evaluation.apply_thresholds(example, [0.701, 0.702])


def test_score_auc_differs_from_hard_label_auc(example):
    assert collect_rows(roc.roc_auc(example)) == [(4, 4, 13 / 16)]
    predictions = evaluation.apply_threshold(example)
    assert evaluation.holdout_metrics(predictions).first()["hard_label_auc"] == 0.75


def test_best_threshold_matches_expected_value(example):
    assert_same_rows(roc.best_threshold(example), [(0.3, 4, 2, 0, 0.8)])


def test_roc_curve_drops_only_evenly_spaced_collinear_points(spark):
    rows = [(1, 0.9), (1, 0.8), (1, 0.7), (0, 0.2), (0, 0.1)]
    scores = make_df(spark, rows, "target int, score double")
    assert_same_rows(
        roc.roc_curve(scores),
        [
            (0, None, 0, 0, 0, 0),
            (1, 0.9, 0, 1, 0, 1 / 3),
            (2, 0.7, 0, 3, 0, 1),
            (3, 0.1, 2, 3, 1, 1),
        ],
    )
    assert_same_rows(
        roc.roc_curve(scores, drop_intermediate=False).select("point_no", "threshold"),
        enumerate([None, 0.9, 0.8, 0.7, 0.2, 0.1]),
    )


def test_roc_auc_matches_spark_evaluator_and_is_scale_invariant(spark):
    scores = evaluation.filter_evaluable_rows(
        make_df(spark, make_edge_case_scores(), SCORES_SCHEMA)
    )
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="score", labelCol="target", numBins=0
    )
    scaled_scores = scores.withColumn("score", F.col("score") / 2**40)
    assert roc.roc_auc(scaled_scores).first()["auc"] == pytest.approx(
        evaluator.evaluate(scores)
    )
