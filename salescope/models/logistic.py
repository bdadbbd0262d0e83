"""Logistic regression model for purchase prediction."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.models.features import FEATURES, LinearEncoder, TrainingFacts
from salescope.operators.ordering import sort_by_measure
from salescope.schemas import DOUBLE, INT, STRING, schema_of
from salescope.sources.storage import create_local_df

COEFFICIENTS_SCHEMA = schema_of(
    feature=STRING, coefficient=DOUBLE, intercept=DOUBLE, position=INT
)


def fit_logistic(
    train_df: DataFrame,
    encoder: LinearEncoder,
    c: float = 1.0,
    facts: TrainingFacts | None = None,
) -> PipelineModel:
    """Fit an L2-regularised logistic regression.

    Minimises ``c`` times the summed log loss plus half the sum of squared coefficients. The
    intercept is not penalised. Duplicate rows are first aggregated into one weighted row, which
    preserves the objective and speeds up each solver iteration.
    """
    n_rows = (facts or TrainingFacts.of(train_df)).require_rows().n_rows
    weighted = train_df.groupBy(*FEATURES, "target").agg(F.count("*").alias("weight"))
    # Spark averages the loss instead of summing it, so scale the penalty down to match.
    estimator = LogisticRegression(
        labelCol="target",
        weightCol="weight",
        family="binomial",
        regParam=1 / (c * n_rows),
        standardization=False,
        maxIter=500,
        tol=1e-7,
    )
    classifier = estimator.fit(encoder.stages.transform(weighted))
    return PipelineModel([*encoder.stages.stages, classifier])


def logistic_coefficients(
    spark: SparkSession, model: PipelineModel, encoder: LinearEncoder
) -> DataFrame:
    """Return the feature coefficients in descending order, with the intercept on every row."""
    classifier = model.stages[-1]
    rows = zip(
        encoder.feature_names(), classifier.coefficients.toArray().tolist(), strict=True
    )
    coefficients = create_local_df(
        spark, rows, schema_of(feature=STRING, coefficient=DOUBLE)
    )
    coefficients = coefficients.withColumn("intercept", F.lit(classifier.intercept))
    return sort_by_measure(coefficients, "coefficient", "feature", ascending=False)
