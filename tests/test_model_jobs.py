"""Test the modelling and scoring jobs against exact reference fits and held-out accuracy."""

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from unittest.mock import patch

import numpy as np
import pandas as pd
import pytest

from salescope.models.boosted import BoostingParams, fit_boosted_trees
from salescope.models.features import FEATURES
from salescope.models.persistence import load_model, save_model
from salescope.models.scoring import predict_label
from salescope.models.tracking import RunStore
from salescope.operators.slices import Slice
from salescope.operators.training import (
    TRAINING_KEY,
    label_customer_months,
    train_test_split,
)
from salescope.plans import modelling, scoring
from salescope.plans.dashboard import publish_dashboard_inputs
from salescope.plans.export import export_base_table, read_base_table
from salescope.queries import dashboard, models, streams
from salescope.queries.shared_sql import HISTORY_VIEWS_SQL
from salescope.schemas import TRAINING_SCHEMA
from salescope.sources.csv import write_csv
from salescope.sources.tables import read_inputs
from tests.brute_force import (
    design_matrix,
    logistic,
    logistic_objective,
    fit_newton_weights,
    roc_auc,
)
from tests.building import make_df, make_brand_loyalty_tables, write_data_folder
from tests.comparing import assert_same_rows, collect_rows, run_sql
from tests.failing import Stop
from tests.measuring import collect_stage_metrics

CUSTOMER_TOTALS_SQL = f"""{HISTORY_VIEWS_SQL}
SELECT customer_id, territory, subchannel, max(month) AS last_month,
    coalesce(sum(target * abs(discount)), 0) AS prior_discount,
    coalesce(sum(target * vol), 0) AS prior_vol
FROM located LEFT JOIN (FROM sales WHERE month IS NOT NULL) USING (customer_id) GROUP BY ALL"""

QUERIES = (
    models.boosted_early_stopping,
    models.boosted_parameter_search,
    models.boosted_propensity,
    models.logistic_coefficients,
    models.logistic_propensity,
    models.model_backtest,
    models.next_month_propensity,
    models.tracked_training_run,
    models.tree_importances,
    dashboard.score_all_slices,
    dashboard.score_slice,
    dashboard.score_slice_training_scale,
    streams.stream_score_customers,
)


@pytest.fixture(scope="module", params=["built", "realistic"])
def data_dir(request, tmp_path_factory) -> str:
    if request.param == "built":
        return write_data_folder(
            tmp_path_factory.mktemp("loyal"), **make_brand_loyalty_tables()
        )
    return request.getfixturevalue("given_dir")


@pytest.fixture(scope="module")
def result_of(spark, data_dir):
    """Return a query result lookup. Queries run concurrently, as each leaves most cores idle."""
    with ThreadPoolExecutor(4) as pool:
        futures = {query: pool.submit(query, spark, data_dir) for query in QUERIES}
    return lambda query: futures[query].result()


@pytest.fixture(scope="module")
def table(data_dir) -> pd.DataFrame:
    return run_sql(f"{HISTORY_VIEWS_SQL} FROM training", data_dir).to_pandas()


@pytest.fixture(scope="module")
def leak_free(data_dir) -> pd.DataFrame:
    return run_sql(f"{HISTORY_VIEWS_SQL} FROM point_in_time", data_dir).to_pandas()


@pytest.fixture(scope="module")
def held_out(spark, data_dir) -> pd.DataFrame:
    """Return the test split keys, so baselines and models are evaluated on the same rows."""
    split_df = train_test_split(label_customer_months(*read_inputs(spark, data_dir)))
    return split_df.where("split = 'test'").select(*TRAINING_KEY).toPandas()


def join_features(scores, features: pd.DataFrame) -> pd.DataFrame:
    joined = scores.toPandas().merge(
        features, on=[*TRAINING_KEY, "target"], validate="1:1"
    )
    assert len(joined) == len(features) == scores.count()
    return joined


def leakage_baseline_accuracy(df: pd.DataFrame) -> float:
    """Return the accuracy of predicting a purchase whenever a history feature is nonzero."""
    return (df.target == ((df.prior_vol != 0) | (df.prior_discount != 0))).mean()


def test_logistic_scores_match_reference_fit_on_train_split(result_of, table):
    scored = join_features(result_of(models.logistic_propensity), table)
    matrix = design_matrix(scored, scored)
    is_train = scored.split == "train"
    expected = logistic(
        matrix, fit_newton_weights(matrix[is_train], scored.target[is_train])
    )
    assert np.abs(scored.score - expected).mean() < 0.0005
    assert (scored.prediction == (scored.score > 0.5)).all()


def test_logistic_job_reports_metrics_on_test_split_only(spark, odd_dir, tmp_path):
    outputs = modelling.train_logistic(*read_inputs(spark, odd_dir), str(tmp_path))
    report = {name: df.toPandas() for name, df in outputs.items()}
    test = report["scores"].query("split == 'test'")
    assert report["confusion_matrix"].sum().sum() == len(test)
    assert report["classification_report"].support.max() == len(test)
    assert (
        len(report["threshold_sweep"]) == 11 and len(report["threshold_reports"]) == 12
    )
    assert report["coefficients"].coefficient.is_monotonic_decreasing

    expected_auc = pytest.approx(roc_auc(test.target, test.score))
    curve = report["roc_curve"].sort_values("point_no")
    assert report["roc_auc"].auc[0] == expected_auc
    assert (curve.fpr.diff() * curve.tpr.rolling(2).mean()).sum() == expected_auc


def test_logistic_coefficients_minimize_objective(result_of, table):
    fitted = result_of(models.logistic_coefficients).toPandas().set_index("feature")
    matrix = design_matrix(table, table)
    weights = np.array(
        [*fitted.coefficient[matrix.columns[:-1]], fitted.intercept.iloc[0]]
    )
    min_loss = logistic_objective(
        matrix, table.target, fit_newton_weights(matrix, table.target)
    )
    assert logistic_objective(matrix, table.target, weights) <= min_loss * (1 + 1e-5)
    assert fitted.coefficient.is_monotonic_decreasing
    assert fitted.position.tolist() == [*range(1, len(weights))]


def test_boosted_trees_exploit_target_leakage(result_of, table):
    scored = join_features(result_of(models.boosted_propensity), table)
    test = scored[scored.split == "test"]
    assert (test.prediction == test.target).mean() >= leakage_baseline_accuracy(
        test
    ) - 0.01
    importances = collect_rows(result_of(models.tree_importances))
    assert importances[0][0] in ("prior_vol", "prior_discount")
    assert sum(row[1] for row in importances) == pytest.approx(100)


def test_tracked_run_logs_four_parameters_and_five_metrics(result_of, table, held_out):
    rows = result_of(models.tracked_training_run).collect()
    params = {row.name: row.param_value for row in rows if row.kind == "param"}
    metrics = {row.name: row.metric_value for row in rows if row.kind == "metric"}
    assert len(rows) == 9 and {row[:2] for row in rows} == {
        ("propensity", rows[0].run_id)
    }
    unset_params = ["iterations", "early_stopping_rounds", "learning_rate", "depth"]
    assert params == dict.fromkeys(unset_params)
    harmonic_mean = 2 / (1 / metrics["precision_score"] + 1 / metrics["recall_score"])
    assert metrics["f1_score"] == pytest.approx(harmonic_mean)
    assert (
        metrics["accuracy_score"]
        >= leakage_baseline_accuracy(table.merge(held_out)) - 0.01
    )


def test_run_is_logged_only_after_model_is_saved(spark, odd_dir, tmp_path):
    store = RunStore(spark, str(tmp_path))
    inputs = read_inputs(spark, odd_dir)
    params = BoostingParams(iterations=2, early_stopping_rounds=1, depth=1)
    with patch.object(modelling, "save_model", side_effect=Stop), pytest.raises(Stop):
        modelling.train_and_log(*inputs, store, "trial", params)
    assert store.log().isEmpty()
    run_id = modelling.train_and_log(*inputs, store, "trial", params)
    assert collect_rows(store.log().groupBy("run_id").count()) == [(run_id, 9)]
    assert store.log().where("name = 'iterations'").first().param_value == "2"
    assert load_model(spark, store.model_path(run_id)).stages[-1].getNumTrees in (1, 2)


def test_early_stopping_beats_base_rate_and_respects_patience(result_of, leak_free):
    losses = result_of(models.boosted_early_stopping).toPandas().set_index("round_no")
    best_round = losses.sort_index().validation_loss.idxmin()
    assert losses.index[losses.is_best].tolist() == [best_round]
    assert sorted(losses.index) == [*range(1, min(best_round + 5, 50) + 1)]
    class_priors = leak_free.target.value_counts(normalize=True)
    assert (
        0
        < losses.train_loss[len(losses)]
        < -(class_priors * np.log(class_priors)).sum()
    )


def test_parameter_search_selects_best_auc_and_beats_volume_baseline(
    result_of, leak_free, held_out
):
    trials = result_of(models.boosted_parameter_search).toPandas()
    param_grid = sorted(zip(trials.depth, trials.learning_rate, strict=True))
    assert param_grid == [(4, 0.1), (4, 0.3), (6, 0.1), (6, 0.3)]
    assert set(trials.n_train + trials.n_test) == {len(leak_free)}
    assert abs(trials.n_test[0] - len(leak_free) / 5) <= 2 * math.sqrt(len(leak_free))
    assert trials.auc[trials.is_best].tolist() == [trials.auc.max()]
    test = leak_free.merge(held_out)
    assert trials.auc.max() > roc_auc(test.target, test.prior_vol)


def test_backtest_trains_only_on_earlier_months(result_of, leak_free):
    is_test = leak_free.month.isin(sorted(set(leak_free.month))[-3:])
    scored = join_features(result_of(models.model_backtest), leak_free[is_test])
    train = leak_free[~is_test]
    weights = fit_newton_weights(design_matrix(train, train), train.target)
    expected = logistic(design_matrix(scored, train), weights)
    assert np.abs(scored.logistic_score - expected).mean() < 0.0005
    assert (
        roc_auc(scored.target, scored.boosted_score)
        >= roc_auc(scored.target, scored.prior_vol) - 0.02
    )


def test_next_month_scores_rank_loyal_buyers_higher_and_match_streaming_scores(
    result_of, data_dir, leak_free
):
    scores = result_of(models.next_month_propensity)
    totals = run_sql(CUSTOMER_TOTALS_SQL, data_dir)
    features = totals.drop_columns("last_month")
    assert_same_rows(scores.select(features.column_names), features)

    sort_columns = ["score", "customer_id", "subchannel"]
    ranked = scores.toPandas().sort_values(sort_columns, ascending=[False, True, True])
    assert set(ranked.month.astype(str)) == {"2025-01-01"}
    assert (ranked.position == ranked.groupby("territory").cumcount() + 1).all()
    purchase_rate = ranked.customer_id.map(
        leak_free.groupby("customer_id").target.mean()
    )
    assert (
        ranked.score[purchase_rate > 0.5].mean()
        > ranked.score[purchase_rate == 0].mean() + 0.2
    )

    stream_output = result_of(streams.stream_score_customers)
    assert_same_rows(stream_output.drop("score"), totals.drop_null())
    stream_scores = stream_output.drop("last_month")
    assert set(
        collect_rows(stream_scores.selectExpr("customer_id", "round(score, 9)"))
    ) <= set(collect_rows(scores.selectExpr("customer_id", "round(score, 9)")))


def test_default_slice_predicts_purchases_for_rows_with_prior_discount(
    result_of, data_dir
):
    points = run_sql(dashboard.SLICE_POINTS_SQL, data_dir).to_pandas()
    rates = result_of(dashboard.score_slice).toPandas().set_index("month")
    assert rates.n_rows.to_dict() == points.month.value_counts().to_dict()
    assert rates.n_predicted.sum() >= 0.9 * (points.prior_discount > 0).sum()
    assert np.allclose(rates.prediction_rate, rates.n_predicted / rates.n_rows)


def test_stored_slice_is_scored_with_training_scaler(result_of, data_dir, table):
    points = run_sql(dashboard.SLICE_POINTS_SQL, data_dir).to_pandas()
    actual = (
        result_of(dashboard.score_slice_training_scale).toPandas().set_index("month")
    )
    assert actual.n_rows.to_dict() == points.month.value_counts().to_dict()
    for name in ("discount", "vol"):
        train_values = table[f"prior_{name}"]
        means = points.groupby("month")[f"prior_{name}"].mean()
        scaled = (means - train_values.min()) / (
            train_values.max() - train_values.min()
        )
        assert actual[f"{name}_scaled_mean"].to_dict() == pytest.approx(
            scaled.to_dict()
        )
    overall_score = np.average(actual.mean_score, weights=actual.n_rows)
    assert 0.9 * (points.prior_discount > 0).mean() <= overall_score < 1


def test_slice_scores_predict_buyer_rates_better_than_base_rate(result_of):
    scores = result_of(dashboard.score_all_slices).toPandas()
    base_rate = np.average(scores.buyer_rate, weights=scores.n_rows)
    model_error = (scores.buyer_rate - scores.mean_score).abs() @ scores.n_rows
    assert model_error < (scores.buyer_rate - base_rate).abs() @ scores.n_rows


@pytest.mark.parametrize("query", QUERIES)
@pytest.mark.parametrize("data_dir", ["built"], indirect=True)
def test_empty_inputs_preserve_output_schema(spark, empty_dir, result_of, query):
    zero_importances = [
        (name, 0, rank) for rank, name in enumerate(sorted(FEATURES), start=1)
    ]
    actual = query(spark, empty_dir)
    assert collect_rows(actual) == (
        zero_importances if query is models.tree_importances else []
    )
    assert actual.dtypes == result_of(query).dtypes


def test_score_slice_refits_scaler_unless_disabled(spark, tmp_path):
    january = date(2024, 1, 1)
    rows = [
        (vol, january, "Sur", "Bar", 0.0, float(vol), int(vol > 50))
        for vol in range(101)
    ]
    train_df = make_df(spark, rows, TRAINING_SCHEMA)
    export_path = f"{tmp_path}/export"
    model_path = f"{tmp_path}/model"
    save_model(
        fit_boosted_trees(train_df, BoostingParams(iterations=1, depth=1)),
        model_path,
        train_df,
    )
    slice_df = train_df.where("prior_vol IN (10, 12, 17, 19, 20)").selectExpr(
        "*", "'Marca1' AS brand"
    )
    write_csv(slice_df, export_path)

    # The model predicts a purchase above the middle of the range: 50 in training, 15 in the slice.
    for refit_scaler, n_predicted in ((True, 3), (False, 0)):
        selected_slice = Slice("Sur", "Bar", "Marca1")
        rates = scoring.score_slice(
            spark, export_path, model_path, selected_slice, refit_scaler
        )
        assert collect_rows(rates.drop("mean_score")) == [
            (january, 5, n_predicted, n_predicted / 5)
        ]
    assert (
        scoring.score_slice(spark, export_path, model_path, selected_slice)
        .first()
        .n_predicted
        == 3
    )


def test_slice_scores_match_row_level_scoring(spark, odd_dir, tmp_path):
    params = BoostingParams(iterations=2, depth=3)
    paths = publish_dashboard_inputs(
        *read_inputs(spark, odd_dir), str(tmp_path), params
    )
    outputs = scoring.score_all_slices(spark, paths.export, paths.model, str(tmp_path))
    scored = predict_label(
        load_model(spark, paths.model), read_base_table(spark, paths.export)
    )
    reference_sql = """
    SELECT territory, subchannel, brand, month, count(*), avg(bought), avg(score), avg(prediction)
    FROM (SELECT *, max(target) OVER (PARTITION BY customer_id, month) AS bought FROM scored)
    WHERE customer_id IS NOT NULL AND territory || subchannel || brand IS NOT NULL GROUP BY ALL"""
    assert_same_rows(
        outputs["slice_scores"], run_sql(reference_sql, {"scored": scored.toArrow()})
    )

    selected_slice = Slice("Sur", "Bar", "Marca2")
    on_demand = scoring.score_slice(
        spark, paths.export, paths.model, selected_slice, refit_scaler=False
    )
    precomputed = scoring.read_slice_scores(spark, str(tmp_path), selected_slice)
    assert not precomputed.isEmpty()
    assert_same_rows(
        on_demand.drop("n_predicted"),
        precomputed.select(on_demand.drop("n_predicted").columns),
    )

    empty_slice = Slice("Norte", "Tienda", "No such brand")
    assert scoring.score_slice(
        spark, paths.export, "no model is needed", empty_slice
    ).isEmpty()


def test_published_export_is_compressed_and_complete(
    spark, odd_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "salescope.plans.dashboard.save_boosted_model", lambda *args: None
    )
    inputs = read_inputs(spark, odd_dir)
    paths = publish_dashboard_inputs(*inputs, str(tmp_path / "published"))
    uncompressed = export_base_table(*inputs, str(tmp_path / "plain"))["base_table"]
    assert_same_rows(read_base_table(spark, paths.export), uncompressed)
    published_bytes, uncompressed_bytes = (
        sum(file.stat().st_size for file in (tmp_path / name).rglob("part-*.csv*"))
        for name in ("published", "plain")
    )
    assert published_bytes < uncompressed_bytes / 2


def test_score_all_slices_aggregates_duplicates_and_shuffles_them_once(spark, tmp_path):
    january = date(2024, 1, 1)
    rows = [
        (vol, january, "Sur", "Bar", 0.0, float(vol), int(vol >= 750))
        for vol in range(1000)
    ]
    train_df = make_df(spark, rows, TRAINING_SCHEMA)
    export_path = f"{tmp_path}/export"
    model_path = f"{tmp_path}/model"
    save_model(
        fit_boosted_trees(train_df, BoostingParams(iterations=1, depth=1)),
        model_path,
        train_df,
    )
    sales = make_df(spark, rows + rows[:1] * 4000, TRAINING_SCHEMA).selectExpr(
        "*", "'Marca1' AS brand"
    )
    write_csv(sales, export_path)

    output_dir = str(tmp_path)
    stages = collect_stage_metrics(
        spark,
        lambda: scoring.score_all_slices(spark, export_path, model_path, output_dir),
    )
    assert sum(stage.shuffled_rows for stage in stages) < 1100
    rates = scoring.read_slice_scores(spark, output_dir, Slice("Sur", "Bar", "Marca1"))
    assert_same_rows(rates["n_rows", "buyer_rate"], [(5000, 0.05)])
