"""Test the encoders and classifiers on small datasets with known expected results."""

import random
from datetime import date

import numpy as np
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from salescope.models.boosted import (
    BoostingParams,
    fit_boosted_trees,
    stopping_point,
    tree_importances,
)
from salescope.models.features import (
    Categories,
    LinearEncoder,
    fit_scaler,
    minmax_scale,
)
from salescope.models.logistic import fit_logistic
from salescope.models.persistence import (
    load_model,
    load_signature,
    predict_and_verify,
    save_model,
)
from salescope.models.scoring import predict_label, predict_probability, rescaled_to
from salescope.models.tracking import RunStore
from salescope.operators.training import train_test_split
from salescope.plans.modelling import fit_boosted_on_split
from salescope.plans.selection import backtest, train_with_early_stopping
from salescope.schemas import RUN_LOG_SCHEMA, TRAINING_SCHEMA
from tests.brute_force import design_matrix, logistic, fit_newton_weights
from tests.building import make_df, timestamp_at_hour
from tests.comparing import assert_same_rows, collect_rows

SMALL_MODEL_PARAMS = BoostingParams(iterations=2, depth=2)


def make_synthetic_rows(n_rows: int = 600, noise: float = 0.0) -> list[tuple]:
    """Generate training rows labelled 1 when volume is positive and the territory is not ``Sur``.

    The discount is constant. Each label is flipped with probability ``noise``.
    """
    rng, rows = random.Random(0), []
    for customer_id in range(n_rows):
        territory = rng.choice(["Norte", "Sur", "", "o'k $x"])
        vol = rng.choice([0.0, 1e-9, rng.uniform(0, 1000)])
        target = (vol > 0 and territory != "Sur") != (rng.random() < noise)
        month = date(2024, 1 + customer_id % 6, 1)
        rows.append((customer_id, month, territory, "Bar", 3.0, vol, int(target)))
    return rows


@pytest.fixture(scope="module")
def planted(spark):
    return make_df(spark, make_synthetic_rows(), TRAINING_SCHEMA)


@pytest.fixture(scope="module")
def trees(planted):
    return fit_boosted_on_split(train_test_split(planted), SMALL_MODEL_PARAMS)


@pytest.fixture(scope="module")
def stranger(spark):
    return make_df(
        spark, [(0, date(2025, 1, 1), "Isla", "Kiosco", -7.0, 1e6, 0)], TRAINING_SCHEMA
    )


def test_scaling_maps_constant_column_to_zero_and_does_not_clip(spark):
    df = make_df(spark, [(-5, 3), (0, 3), (5, 3)], "a int, b int")
    assert [row[2:] for row in collect_rows(minmax_scale(df, "ab"))] == [
        (0, 0),
        (0.5, 0),
        (1, 0),
    ]
    out_of_range_df = make_df(spark, [(15, 9)], df.schema)
    assert collect_rows(fit_scaler(df, "ab").transform(out_of_range_df)) == [
        (15, 9, 2, 0)
    ]


def test_one_hot_encoding_rejects_unseen_category(planted, stranger):
    with pytest.raises(Py4JJavaError, match="Unseen label"):
        Categories.fit(planted).one_hot(stranger).collect()


def test_logistic_scores_match_newton_solution_including_unseen_categories(
    planted, stranger
):
    df = planted.union(stranger.withColumn("prior_vol", stranger["prior_vol"] / 500))
    scored = predict_probability(
        fit_logistic(planted, LinearEncoder.fit(planted)), df
    ).toPandas()
    train = planted.toPandas()
    weights = fit_newton_weights(design_matrix(train, train), train.target)
    expected = logistic(design_matrix(scored, train), weights)
    assert scored.score.to_numpy() == pytest.approx(expected, abs=1e-3)


def test_trees_learn_synthetic_rule_and_ignore_irrelevant_features(
    spark, planted, trees, stranger
):
    assert predict_label(trees, planted).where("prediction <> target").isEmpty()
    assert 0 < predict_probability(trees, stranger).first().score < 1
    importances = collect_rows(tree_importances(spark, trees))
    assert importances[2:] == [("prior_discount", 0, 3), ("subchannel", 0, 4)]
    assert importances[0][1] + importances[1][1] == pytest.approx(100)


def test_trees_are_independent_of_test_labels_and_partitioning(planted, trees):
    split_df = train_test_split(planted).repartition(5)
    flipped_df = split_df.withColumn(
        "target", F.expr("IF(split = 'test', 1 - target, target)")
    )
    refitted = fit_boosted_on_split(flipped_df, SMALL_MODEL_PARAMS)
    assert_same_rows(predict_label(refitted, planted), predict_label(trees, planted))


def test_zero_gets_separate_bin_in_large_table_without_key_columns(spark):
    train_df = spark.range(1_000_000).selectExpr(
        "'Sur' AS territory",
        "'Bar' AS subchannel",
        "0D AS prior_discount",
        "double(IF(id % 10 < 7, 0, id % 5000)) AS prior_vol",
        "int(id % 10 >= 7) AS target",
    )
    model = fit_boosted_trees(train_df, BoostingParams(iterations=1, depth=1, bins=8))
    assert (
        predict_label(model, train_df.limit(5000))
        .where("prediction <> target")
        .isEmpty()
    )


def test_exceeding_max_categories_raises(planted):
    with pytest.raises(ValueError, match="over 4 categories"):
        fit_boosted_trees(planted, BoostingParams(max_categories=4))


def test_predict_and_verify_raises_on_score_mismatch(planted, trees):
    rescaled_model = rescaled_to(trees, planted.where("prior_vol > 500"))
    with pytest.raises(SparkRuntimeException, match="does not score as the fitted one"):
        predict_and_verify(rescaled_model, trees, planted).collect()


def test_both_models_fit_single_row_and_trees_reject_empty_input(
    spark, planted, stranger
):
    boosted = fit_boosted_trees(stranger, SMALL_MODEL_PARAMS)
    for model in (boosted, fit_logistic(stranger, LinearEncoder.fit(stranger))):
        assert (
            predict_label(model, planted).where("score < 0.5").count()
            == planted.count()
        )
    assert [row[1] for row in collect_rows(tree_importances(spark, boosted))] == [0] * 4
    with pytest.raises(ValueError, match="no rows"):
        fit_boosted_trees(stranger.limit(0))


def test_save_model_overwrites_existing_and_preserves_predictions(
    spark, planted, trees, tmp_path
):
    path = str(tmp_path / "model")
    with pytest.raises(FileNotFoundError):
        load_model(spark, path)
    for model in (fit_logistic(planted, LinearEncoder.fit(planted)), trees):
        save_model(model, path, planted)
        reloaded = load_model(spark, path)
        assert_same_rows(
            predict_label(reloaded, planted), predict_label(model, planted)
        )
    signature = load_signature(spark, path)
    example = spark.read.parquet(f"{path}/input_example")
    assert signature["inputs"] == example.schema and example.count() == 1
    assert signature["outputs"].names == ["score", "prediction"]


@pytest.mark.parametrize(
    ("losses", "best_and_last"),
    [
        ([3, 2, 2, 2, 1], (2, 4)),
        ([3, 4, 2, 4], (3, 4)),
        ([3, 2, 1], (3, 3)),
        ([1], (1, 1)),
    ],
)
def test_early_stopping_triggers_after_two_rounds_without_improvement(
    losses, best_and_last
):
    assert stopping_point(losses, patience=2) == best_and_last


def test_early_stopping_saves_model_with_lowest_validation_loss(spark, tmp_path):
    df = make_df(spark, make_synthetic_rows(noise=0.2), TRAINING_SCHEMA)
    params = BoostingParams(
        iterations=14, early_stopping_rounds=1, learning_rate=0.5, depth=1
    )
    losses = train_with_early_stopping(df, str(tmp_path), params)["losses"].toPandas()
    best = losses[losses.is_best].squeeze()
    assert 1 < best.round_no < 13 and sorted(losses.round_no) == [
        *range(1, best.round_no + 2)
    ]
    assert best.validation_loss == losses.validation_loss.min()

    model = load_model(spark, str(tmp_path / "model"))
    scored = predict_probability(model, train_test_split(df)).toPandas()
    scored["loss"] = -np.log(
        np.where(scored.target == 1, scored.score, 1 - scored.score)
    )
    loss_by_split = scored.groupby("split").loss.mean().to_dict()
    assert loss_by_split == pytest.approx(
        {"train": best.train_loss, "test": best.validation_loss}
    )


def test_backtest_returns_no_scores_for_single_class_training_data(planted, tmp_path):
    df = planted.where("target = 1 OR month >= '2024-04-01'")
    assert backtest(df, str(tmp_path))["scores"].isEmpty()


def test_run_store_appends_runs_and_experiments_without_overwriting(spark, tmp_path):
    existing_log = [("r0", "known", "param", "depth", "3", None, timestamp_at_hour(0))]
    store = RunStore(spark, str(tmp_path))
    assert store.log().isEmpty()
    for _ in range(2):
        store.import_log(make_df(spark, existing_log, RUN_LOG_SCHEMA))
    store.log_run("known", "r1", {"depth": None}, {})
    store.log_run("new/one", "r2", {"depth": 4}, {"f1_score": 0.5})
    assert_same_rows(
        store.log().drop("logged_at"),
        [
            existing_log[0][:-1],
            ("r1", "known", "param", "depth", None, None),
            ("r2", "new/one", "param", "depth", "4", None),
            ("r2", "new/one", "metric", "f1_score", None, 0.5),
        ],
    )
    created_at = dict(collect_rows(store.experiments()))
    assert created_at["known"] == timestamp_at_hour(0) < created_at["new/one"]
