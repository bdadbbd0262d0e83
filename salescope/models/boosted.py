"""The gradient-boosted purchase model.

Tree splits depend only on which bin a value falls in. Training rows are therefore binned once and
aggregated into weighted rows, whose count depends on the bins and categories rather than the data
size. Spark's boosting, which takes one pass per level of every tree, then runs on the aggregate.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.functions.columns import explode_records
from salescope.models.features import (
    CATEGORICAL_FEATURES,
    FEATURES,
    MAX_CATEGORIES,
    SCALED_FEATURES,
    Categories,
    EmptyTrainingTableError,
    TrainingFacts,
    sql_stage,
)
from salescope.operators.ordering import sort_by_measure
from salescope.operators.quantiles import quantile_lists
from salescope.operators.runs import PARAMETERS
from salescope.operators.training import train_test_split
from salescope.schemas import DOUBLE, STRING, schema_of
from salescope.sources.storage import materialize, create_local_df

_BINNED_FEATURES = tuple(f"{name}_bin" for name in SCALED_FEATURES)


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters. Defaults are 20 trees of depth 6, learning rate 0.1 and no early stopping.

    Numeric features are binned at about ``bins`` quantiles of all training rows. Data with over
    ``max_categories`` territories and subchannels is rejected, as the model holds them in memory.
    """

    iterations: int | None = None
    early_stopping_rounds: int | None = None
    learning_rate: float | None = None
    depth: int | None = None
    bins: int = 32
    max_categories: int = MAX_CATEGORIES

    def logged(self) -> dict[str, object]:
        """Return the four hyperparameters logged for a training run."""
        return {name: getattr(self, name) for name in PARAMETERS}

    def resolved(self) -> "BoostingParams":
        """Return a copy with defaults filled in for unset hyperparameters."""
        defaults = {"iterations": 20, "learning_rate": 0.1, "depth": 6}
        return replace(
            self, **{k: v for k, v in defaults.items() if getattr(self, k) is None}
        )


@dataclass(frozen=True)
class EarlyStoppingResult:
    """A model truncated to its best round, with the mean log loss after each completed round."""

    model: PipelineModel
    best_round: int
    train_losses: list[float]
    validation_losses: list[float]


class TreeTrainer:
    """Preprocesses training data once, using the bins in ``params``, for reuse across fits."""

    def __init__(
        self,
        train: DataFrame,
        params: BoostingParams = BoostingParams(),
        facts: TrainingFacts | None = None,
        seed: int = 0,
    ):
        scaler = (facts or TrainingFacts.of(train)).require_rows().scaler
        categories = Categories.fit(train, max_categories=params.max_categories)
        input_cols = [*_BINNED_FEATURES, *categories.code_columns()]
        self._binning = [scaler, _fit_bins(scaler.transform(train), params.bins)]
        self._assembly = [
            *categories.coders(),
            VectorAssembler(inputCols=input_cols, outputCol="features"),
        ]
        self._max_bins = max(
            2 * params.bins, *(len(v) + 1 for v in categories.values.values())
        )
        self._seed = seed
        self._cells = self._fold(train)

    def fit(self, params: BoostingParams = BoostingParams()) -> PipelineModel:
        """Fit all ``iterations`` trees without early stopping."""
        return self._pipeline(self._grow(params.resolved()))

    def fit_until_stalled(
        self, validation: DataFrame, params: BoostingParams
    ) -> EarlyStoppingResult:
        """Fit until the validation loss has not improved for ``early_stopping_rounds`` rounds.

        Spark cannot add trees to a fitted model, so the model is refit with twice as many trees
        until early stopping triggers or ``iterations`` is reached, then truncated to its best round.
        """
        params, patience = params.resolved(), params.early_stopping_rounds
        if not patience or patience < 1:
            raise ValueError("early_stopping_rounds must be at least 1")
        holdout_df = self._fold(validation)
        if holdout_df.isEmpty():
            raise EmptyTrainingTableError("there are no rows to validate on")
        n_trees = min(10 * patience, params.iterations)
        while True:
            gbt_model = self._grow(replace(params, iterations=n_trees))
            losses = _log_losses(gbt_model, holdout_df)
            best_round, last_round = stopping_point(losses, patience)
            if last_round - best_round == patience or n_trees == params.iterations:
                break
            n_trees = min(2 * n_trees, params.iterations)
        model = self._pipeline(
            _truncate_ensemble(validation.sparkSession, gbt_model, best_round)
        )
        return EarlyStoppingResult(
            model,
            best_round,
            _log_losses(gbt_model, self._cells)[:last_round],
            losses[:last_round],
        )

    def _fold(self, df: DataFrame) -> DataFrame:
        """Aggregate to one weighted row per class for each combination of bins and categories."""
        group_cols = [*_BINNED_FEATURES, *CATEGORICAL_FEATURES]
        class_counts = explode_records(
            {"target": F.lit(label), "weight": F.count_if(F.col("target") == label)}
            for label in (0, 1)
        )
        weighted_df = (
            PipelineModel(self._binning)
            .transform(df)
            .groupBy(*group_cols)
            .agg(class_counts)
        )
        assembled_df = PipelineModel(self._assembly).transform(weighted_df)
        return materialize(assembled_df.select("features", "target", "weight"))

    def _grow(self, params: BoostingParams) -> GBTClassificationModel:
        return GBTClassifier(
            labelCol="target",
            weightCol="weight",
            maxIter=params.iterations,
            stepSize=params.learning_rate,
            maxDepth=params.depth,
            maxBins=self._max_bins,
            seed=self._seed,
        ).fit(self._cells)

    def _pipeline(self, gbt_model: GBTClassificationModel) -> PipelineModel:
        return PipelineModel([*self._binning, *self._assembly, gbt_model])


def fit_boosted_trees(
    train: DataFrame,
    params: BoostingParams = BoostingParams(),
    facts: TrainingFacts | None = None,
    seed: int = 0,
) -> PipelineModel:
    """Fit the model. With ``early_stopping_rounds``, hold out 20% of ``train`` for validation."""
    if params.early_stopping_rounds is None:
        return TreeTrainer(train, params, facts, seed).fit(params)
    # Reusing the seed of the train/test split would leave the validation set empty.
    split_df = train_test_split(train, seed=seed + 1)
    trainer = TreeTrainer(
        split_df.filter(F.col("split") == "train"), params, facts, seed
    )
    return trainer.fit_until_stalled(
        split_df.filter(F.col("split") == "test"), params
    ).model


def tree_importances(spark: SparkSession, model: PipelineModel | None) -> DataFrame:
    """Return feature importances as percentages of total split gain, in descending order.

    All importances are 0 if the model is None or has no splits.
    """
    importances = (
        model.stages[-1].featureImportances.toArray()
        if model
        else [0.0] * len(FEATURES)
    )
    rows = [
        (name, 100 * importance)
        for name, importance in zip(FEATURES, importances, strict=True)
    ]
    importances_df = create_local_df(
        spark, rows, schema_of(feature=STRING, importance=DOUBLE)
    )
    return sort_by_measure(importances_df, "importance", "feature", ascending=False)


def stopping_point(losses: Sequence[float], patience: int) -> tuple[int, int]:
    """Return the best and last rounds (1-based) under early stopping with ``patience``."""
    best_round = 1
    for round_no, loss in enumerate(losses, start=1):
        if loss < losses[best_round - 1]:
            best_round = round_no
        elif round_no - best_round == patience:
            return best_round, round_no
    return best_round, len(losses)


def _fit_bins(scaled_df: DataFrame, n_bins: int) -> SQLTransformer:
    """Fit a stage that discretizes each scaled feature into roughly equal-frequency bins.

    Bin edges are exact quantiles over all rows. A value that spans several quantiles, such as 0
    for customers without history, gets its own bin.
    """
    values_df = scaled_df.select(
        F.posexplode(F.array(*SCALED_FEATURES)).alias("column_no", "number"),
        F.lit(1).alias("n_rows"),
    ).dropna()
    quantile_rows = quantile_lists(
        values_df, [step / n_bins for step in range(n_bins)]
    ).collect()
    quantiles = {
        SCALED_FEATURES[column_no]: points for column_no, points in quantile_rows
    }
    if not quantiles:
        raise EmptyTrainingTableError("there are no rows to train on")

    def build_bin_expr(name: str) -> str:
        points = quantiles.get(name, [0.0])
        tie_edges = {
            math.nextafter(p, -math.inf) for p in points if points.count(p) > 1
        }
        edges = sorted({*points, *tie_edges})
        branches = " ".join(
            f"WHEN {name} <= {edge!r}D THEN {i}" for i, edge in enumerate(edges)
        )
        return f"CASE {branches} ELSE {len(edges)} END"

    return sql_stage({f"{name}_bin": build_bin_expr(name) for name in SCALED_FEATURES})


def _log_losses(
    gbt_model: GBTClassificationModel, weighted_df: DataFrame
) -> list[float]:
    """Return the mean log loss after each round. Spark reports deviance, which is twice that."""
    return [deviance / 2 for deviance in gbt_model.evaluateEachIteration(weighted_df)]


def _truncate_ensemble(
    spark: SparkSession, gbt_model: GBTClassificationModel, n_trees: int
) -> GBTClassificationModel:
    """Return a model with the first ``n_trees`` trees. Only the JVM API can construct one."""
    ml = spark._jvm.org.apache.spark.ml
    java_model = gbt_model._java_obj
    java_trees = spark.sparkContext._gateway.new_array(
        ml.regression.DecisionTreeRegressionModel, n_trees
    )
    java_trees[:] = list(java_model.trees())[:n_trees]
    weights = spark._jvm.java.util.Arrays.copyOf(java_model.treeWeights(), n_trees)
    return GBTClassificationModel(
        ml.classification.GBTClassificationModel(
            java_model.uid(), java_trees, weights, java_model.numFeatures()
        )
    )
