"""Training, selection and scoring queries for the purchase propensity models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.models import boosted, logistic
from salescope.models.features import (
    EmptyTrainingTableError,
    LinearEncoder,
    TrainingFacts,
)
from salescope.models.tracking import RunStore
from salescope.operators import training
from salescope.plans import modelling, scoring, selection
from salescope.queries.untrained import empty_if_untrained
from salescope.sources.storage import materialize, create_temp_dir, create_local_df
from salescope.sources.tables import read_inputs, read_table

_SCORES_SCHEMA = """customer_id bigint, month date, territory string, subchannel string, target int,
    split string, score double, prediction int"""


def _point_in_time_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(training.point_in_time_table(*read_inputs(spark, data_dir)))


@empty_if_untrained(_SCORES_SCHEMA)
def logistic_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the logistic model on a random 80% of the training table and score every row."""
    output_dir = create_temp_dir(spark, "logistic")
    return modelling.train_logistic(*read_inputs(spark, data_dir), output_dir)["scores"]


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logistic coefficients fitted on all rows, or no rows if a class is missing."""
    table = materialize(training.training_table(*read_inputs(spark, data_dir)))
    stats = TrainingFacts.of(table)
    if not stats.has_both_classes:
        return create_local_df(spark, [], logistic.COEFFICIENTS_SCHEMA)
    encoder = LinearEncoder.fit(table, stats.scaler)
    model = logistic.fit_logistic(table, encoder, facts=stats)
    return logistic.logistic_coefficients(spark, model, encoder)


@empty_if_untrained(_SCORES_SCHEMA)
def boosted_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the boosted model on a random 80% of the training table, save it and score every row."""
    output_dir = create_temp_dir(spark, "boosted")
    return modelling.train_boosted(*read_inputs(spark, data_dir), output_dir)["scores"]


def tree_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the boosted model's four feature importances; all are 0 if there is no training data."""
    table = materialize(training.training_table(*read_inputs(spark, data_dir)))
    try:
        model = modelling.fit_boosted_on_split(training.train_test_split(table))
    except EmptyTrainingTableError:
        model = None
    return boosted.tree_importances(spark, model)


@empty_if_untrained(
    """experiment string, run_id string, kind string, name string, param_value string,
    metric_value double"""
)
def tracked_training_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log a new training run to a store seeded from the run log and return that run's entries."""
    store = RunStore(spark, create_temp_dir(spark, "runs"))
    store.import_log(read_table(spark, data_dir, "run_log"))
    run_id = modelling.train_and_log(*read_inputs(spark, data_dir), store, "propensity")
    run_log = store.log().filter(F.col("run_id") == run_id)
    return run_log.select(
        "experiment", "run_id", "kind", "name", "param_value", "metric_value"
    )


@empty_if_untrained(
    "round_no int, train_loss double, validation_loss double, is_best boolean"
)
def boosted_early_stopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the boosted model with early stopping and return the losses per boosting round."""
    table = _point_in_time_table(spark, data_dir)
    return selection.train_with_early_stopping(
        table, create_temp_dir(spark, "stopping")
    )["losses"]


@empty_if_untrained(
    """depth int, learning_rate double, n_train bigint, n_test bigint, accuracy double, auc double,
    is_best boolean"""
)
def boosted_parameter_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate four boosted model hyperparameter settings on the holdout set and flag the best."""
    table = _point_in_time_table(spark, data_dir)
    output_dir = create_temp_dir(spark, "search")
    store = RunStore(spark, f"{output_dir}/runs")
    return selection.search_parameters(table, output_dir, store, "propensity-tuning")[
        "trials"
    ]


def model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the latest three months with both models after training on all earlier months."""
    table = _point_in_time_table(spark, data_dir)
    output_dir = create_temp_dir(spark, "backtest")
    return selection.backtest(table, output_dir)["scores"]


@empty_if_untrained(
    """customer_id bigint, month date, territory string, subchannel string, prior_discount double,
    prior_vol double, score double, position bigint"""
)
def next_month_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers within each territory by next month's target-brand purchase probability."""
    inputs = read_inputs(spark, data_dir)
    output_dir = create_temp_dir(spark, "next-month")
    modelling.save_forecast_model(*inputs, output_dir)
    outputs = scoring.score_next_month(*inputs, f"{output_dir}/model", output_dir)
    return outputs["next_month_scores"]


@empty_if_untrained(
    """customer_id bigint, month date, territory string, subchannel string, prior_discount double,
    prior_vol double, target int, score double"""
)
def score_new_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest new workbooks and score their customer-months with a model logged before ingestion."""
    inputs = read_inputs(spark, data_dir)
    output_dir = create_temp_dir(spark, "deliveries")
    store = RunStore(spark, f"{output_dir}/runs")
    run_id = modelling.log_forecast_model(*inputs, store, "propensity-forecast")
    files = (
        read_table(spark, data_dir, f"{source}_workbooks")
        for source in ("sales", "customer")
    )
    return scoring.ingest_and_score_workbooks(
        *inputs, *files, store, run_id, output_dir
    )["scores"]
