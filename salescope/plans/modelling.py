"""Training jobs that produce a fitted model, scores and hold-out reports from the raw tables."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.models.boosted import BoostingParams, fit_boosted_trees, tree_importances
from salescope.models.features import LinearEncoder, TrainingFacts
from salescope.models.logistic import fit_logistic, logistic_coefficients
from salescope.models.persistence import load_model, predict_and_verify, save_model
from salescope.models.scoring import predict_label
from salescope.models.tracking import RunStore, new_run_id
from salescope.operators import evaluation, roc
from salescope.operators.training import TRAINING_KEY, train_test_split
from salescope.plans.training_data import build_training_table
from salescope.schemas import TARGET_BRAND
from salescope.sources.storage import create_temp_dir, write_table, write_tables

_SCORE_COLUMNS = (*TRAINING_KEY, "target", "split", "score", "prediction")

# Maps each ``holdout_metrics`` column to its logged metric name.
_LOGGED_AS = {
    "accuracy": "accuracy_score",
    "f1": "f1_score",
    "recall": "recall_score",
    "precision": "precision_score",
    "hard_label_auc": "roc_auc_score",
}


def side(table: DataFrame, split: str) -> DataFrame:
    """Return the rows in the given split, ``train`` or ``test``."""
    return table.filter(F.col("split") == split)


def compute_run_metrics(predictions: DataFrame) -> dict[str, float | None]:
    """Return the five hold-out metrics, keyed by their logged names."""
    metrics = evaluation.holdout_metrics(predictions).first()
    return {metric_name: metrics[column] for column, metric_name in _LOGGED_AS.items()}


def fit_boosted_on_split(
    table: DataFrame, params: BoostingParams = BoostingParams(), seed: int = 0
) -> PipelineModel:
    """Fit boosted trees on the train split, scaling features by their ranges in the full table."""
    return fit_boosted_trees(
        side(table, "train"), params, _compute_split_stats(table), seed
    )


def _compute_split_stats(table: DataFrame) -> TrainingFacts:
    return TrainingFacts.of(table, trains=F.col("split") == "train")


def _split_training_table(
    sales: DataFrame, customers: DataFrame, output_dir: str, brand: str, seed: int
) -> DataFrame:
    table = build_training_table(sales, customers, output_dir, brand)["training_table"]
    return train_test_split(table, seed=seed)


def _write_scores(predictions: DataFrame, output_dir: str) -> DataFrame:
    return write_table(predictions.select(*_SCORE_COLUMNS), f"{output_dir}/scores")


def train_logistic(
    sales: DataFrame,
    customers: DataFrame,
    output_dir: str,
    brand: str = TARGET_BRAND,
    seed: int = 0,
) -> dict[str, DataFrame]:
    """Fit logistic regression on 80% of the training table and evaluate on the hold-out set."""
    table = _split_training_table(sales, customers, output_dir, brand, seed)
    stats = _compute_split_stats(table).require_rows()
    encoder = LinearEncoder.fit(table, stats.scaler)
    model = fit_logistic(side(table, "train"), encoder, facts=stats)
    scores = _write_scores(predict_label(model, table), output_dir)
    test_scores = side(scores, "test")
    reports = {
        "roc_curve": roc.roc_curve(test_scores),
        "roc_auc": roc.roc_auc(test_scores),
        "confusion_matrix": evaluation.confusion_matrix(test_scores),
        "classification_report": evaluation.classification_report(test_scores),
        "threshold_sweep": evaluation.threshold_sweep(test_scores),
        "threshold_reports": evaluation.threshold_reports(test_scores),
        "coefficients": logistic_coefficients(sales.sparkSession, model, encoder),
    }
    return {"scores": scores, **write_tables(reports, output_dir)}


def save_boosted_model(
    sales: DataFrame,
    customers: DataFrame,
    output_dir: str,
    params: BoostingParams = BoostingParams(),
    brand: str = TARGET_BRAND,
    seed: int = 0,
) -> tuple[PipelineModel, DataFrame]:
    """Fit boosted trees on 80% of the training table and save the ``model``.

    Returns the fitted model and the split table.
    """
    table = _split_training_table(sales, customers, output_dir, brand, seed)
    model = fit_boosted_on_split(table, params, seed)
    save_model(model, f"{output_dir}/model", table)
    return model, table


def save_forecast_model(
    sales: DataFrame,
    customers: DataFrame,
    output_dir: str,
    params: BoostingParams = BoostingParams(),
    brand: str = TARGET_BRAND,
) -> dict[str, DataFrame]:
    """Fit boosted trees on the full point-in-time table and save the ``model`` for forecasting."""
    tables = build_training_table(
        sales, customers, output_dir, brand, point_in_time=True
    )
    table = tables["training_table"]
    save_model(fit_boosted_trees(table, params), f"{output_dir}/model", table)
    return tables


def train_boosted(
    sales: DataFrame,
    customers: DataFrame,
    output_dir: str,
    params: BoostingParams = BoostingParams(),
    brand: str = TARGET_BRAND,
    seed: int = 0,
) -> dict[str, DataFrame]:
    """Fit boosted trees on 80% of the training table, save the ``model`` and evaluate on the rest.

    Scores and reports come from the reloaded model, so they reflect the saved artifact.
    """
    fitted_model, table = save_boosted_model(
        sales, customers, output_dir, params, brand, seed
    )
    loaded_model = load_model(sales.sparkSession, f"{output_dir}/model")
    scores = _write_scores(
        predict_and_verify(loaded_model, fitted_model, table), output_dir
    )
    reports = {
        "confusion_matrix": evaluation.confusion_matrix(side(scores, "test")),
        "classification_report": evaluation.classification_report(side(scores, "test")),
        "importances": tree_importances(sales.sparkSession, loaded_model),
    }
    return {"scores": scores, **write_tables(reports, output_dir)}


def train_and_log(
    sales: DataFrame,
    customers: DataFrame,
    store: RunStore,
    experiment: str,
    params: BoostingParams = BoostingParams(),
    brand: str = TARGET_BRAND,
    seed: int = 0,
) -> str:
    """Train as in ``train_boosted``, log the run and its model, and return the run ID."""
    work_dir = create_temp_dir(sales.sparkSession, "run")
    table = _split_training_table(sales, customers, work_dir, brand, seed)
    model = fit_boosted_on_split(table, params, seed)
    metrics = compute_run_metrics(predict_label(model, side(table, "test")))
    run_id = new_run_id()
    save_model(model, store.model_path(run_id), side(table, "train"))
    store.log_run(experiment, run_id, params.logged(), metrics)
    return run_id


def log_forecast_model(
    sales: DataFrame,
    customers: DataFrame,
    store: RunStore,
    experiment: str,
    params: BoostingParams = BoostingParams(),
    brand: str = TARGET_BRAND,
) -> str:
    """Train as in ``save_forecast_model``, log the run and its model, and return the run ID."""
    work_dir = create_temp_dir(sales.sparkSession, "run")
    run_id = new_run_id()
    tables = build_training_table(sales, customers, work_dir, brand, point_in_time=True)
    table = tables["training_table"]
    save_model(fit_boosted_trees(table, params), store.model_path(run_id), table)
    store.log_run(experiment, run_id, params.logged(), metrics={})
    return run_id
