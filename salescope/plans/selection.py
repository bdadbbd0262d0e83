"""Model selection jobs. Each takes a stored training table with leakage-free features."""

from collections.abc import Sequence
from functools import partial
from itertools import product

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.models.boosted import BoostingParams, TreeTrainer, fit_boosted_trees
from salescope.models.features import LinearEncoder, TrainingFacts
from salescope.models.logistic import fit_logistic
from salescope.models.persistence import save_model
from salescope.models.scoring import (
    default_prediction,
    predict_label,
    predict_probability,
)
from salescope.models.tracking import RunStore, new_run_id
from salescope.operators import evaluation, roc
from salescope.operators.training import TRAINING_KEY, train_test_split
from salescope.plans.modelling import compute_run_metrics, side
from salescope.schemas import BIGINT, BOOLEAN, DOUBLE, INT, schema_of
from salescope.session import run_concurrently
from salescope.sources.storage import (
    materialize,
    create_local_df,
    write_table,
    write_tables,
)

_LOSSES_SCHEMA = schema_of(
    round_no=INT, train_loss=DOUBLE, validation_loss=DOUBLE, is_best=BOOLEAN
)
_TRIALS_SCHEMA = schema_of(
    depth=INT,
    learning_rate=DOUBLE,
    n_train=BIGINT,
    n_test=BIGINT,
    accuracy=DOUBLE,
    auc=DOUBLE,
    is_best=BOOLEAN,
)


def train_with_early_stopping(
    table: DataFrame,
    output_dir: str,
    params: BoostingParams = BoostingParams(iterations=50, early_stopping_rounds=5),
    seed: int = 0,
) -> dict[str, DataFrame]:
    """Fit boosted trees with early stopping on a 20% hold-out; save the best round's ``model``.

    ``losses`` has the mean training and validation log loss after each round.
    """
    table = train_test_split(table, seed=seed)
    trainer = TreeTrainer(side(table, "train"), params, seed=seed)
    result = trainer.fit_until_stalled(side(table, "test"), params)
    save_model(result.model, f"{output_dir}/model", table)
    round_losses = enumerate(
        zip(result.train_losses, result.validation_losses, strict=True), start=1
    )
    rows = [
        (round_no, *losses, round_no == result.best_round)
        for round_no, losses in round_losses
    ]
    return write_tables(
        {"losses": create_local_df(table.sparkSession, rows, _LOSSES_SCHEMA)},
        output_dir,
    )


def search_parameters(
    table: DataFrame,
    output_dir: str,
    store: RunStore,
    experiment: str,
    depths: Sequence[int] = (4, 6),
    learning_rates: Sequence[float] = (0.1, 0.3),
    iterations: int = 20,
    seed: int = 0,
) -> dict[str, DataFrame]:
    """Grid search over depth and learning rate on a single split, and save the best ``model``.

    Each combination is logged as a run and has a row in ``trials``. The best has the highest ROC
    AUC on the test set; ties are broken by lower depth, then by lower learning rate.
    """
    spark, table = table.sparkSession, train_test_split(table, seed=seed)
    trainer = TreeTrainer(side(table, "train"), seed=seed)
    param_grid = [
        BoostingParams(iterations=iterations, learning_rate=rate, depth=depth)
        for depth, rate in product(sorted(depths), sorted(learning_rates))
    ]

    def run_trial(params: BoostingParams) -> tuple[PipelineModel, float, float | None]:
        model = trainer.fit(params)
        predictions = predict_label(model, side(table, "test"))
        predictions = materialize(predictions.select("target", "score", "prediction"))
        metrics = compute_run_metrics(predictions) | {
            "score_auc": roc.roc_auc(predictions).first()["auc"]
        }
        store.log_run(experiment, new_run_id(), params.logged(), metrics)
        return model, metrics["accuracy_score"], metrics["score_auc"]

    results = run_concurrently(
        spark, [partial(run_trial, params) for params in param_grid]
    )
    aucs = [-1.0 if auc is None else auc for _, _, auc in results]
    best_index = aucs.index(max(aucs))
    save_model(results[best_index][0], f"{output_dir}/model", table)

    split_counts = table.agg(
        *(F.count_if(F.col("split") == name) for name in ("train", "test"))
    ).first()
    rows = [
        (
            params.depth,
            params.learning_rate,
            *split_counts,
            accuracy,
            auc,
            index == best_index,
        )
        for index, (params, (_, accuracy, auc)) in enumerate(
            zip(param_grid, results, strict=True)
        )
    ]
    return write_tables(
        {"trials": create_local_df(spark, rows, _TRIALS_SCHEMA)}, output_dir
    )


def backtest(
    table: DataFrame,
    output_dir: str,
    held_out_months: int = 3,
    params: BoostingParams = BoostingParams(),
) -> dict[str, DataFrame]:
    """Train both models on earlier months and compare their ``scores`` on the latest months.

    Scaling and category encoding are fitted on the training months only. If those months do not
    contain both classes, nothing is scored.
    """
    test_months = (
        table.select("month").distinct().orderBy(F.desc("month")).limit(held_out_months)
    )
    cutoff = F.lit(test_months.agg(F.min("month")).first()[0])
    train_df = table.filter(F.col("month") < cutoff)
    test_df = table.filter(F.col("month") >= cutoff)
    stats = TrainingFacts.of(train_df)
    fit_encoder = partial(LinearEncoder.fit, train_df, stats.scaler)
    trainers = {
        "logistic_score": lambda: fit_logistic(train_df, fit_encoder(), facts=stats),
        "boosted_score": lambda: fit_boosted_trees(train_df, params, stats),
    }
    if stats.has_both_classes:
        models = run_concurrently(table.sparkSession, list(trainers.values()))
        for score_col, model in zip(trainers, models, strict=True):
            test_df = predict_probability(model, test_df, score_col)
    else:
        test_df = test_df.limit(0).withColumns(
            dict.fromkeys(trainers, F.lit(None).cast("double"))
        )
    scores = write_table(
        test_df.select(*TRAINING_KEY, "target", *trainers), f"{output_dir}/scores"
    )

    unpivoted = scores.unpivot("target", list(trainers), "model", "score")
    predictions = unpivoted.withColumn("prediction", default_prediction())
    reports = {
        "roc_auc": roc.roc_auc(unpivoted, ["model"]),
        "classification_report": evaluation.classification_report(
            predictions, ["model"]
        ),
    }
    return {"scores": scores, **write_tables(reports, output_dir)}
