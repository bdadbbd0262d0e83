"""Score data with a fitted pipeline that starts with a scaler and ends with a classifier."""

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.models.features import cast_features, fit_scaler


def predict_probability(
    model: PipelineModel, df: DataFrame, score_col: str = "score"
) -> DataFrame:
    """Add the probability that the customer buys the brand."""
    scored = model.transform(cast_features(df))
    return scored.select(
        *df.columns, vector_to_array("probability")[1].alias(score_col)
    )


def default_prediction() -> Column:
    """Return the label at the default threshold: 1 if ``score`` exceeds 0.5, otherwise 0."""
    return (F.col("score") > 0.5).cast("int")


def predict_label(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add the ``score`` and binary ``prediction`` columns."""
    return predict_probability(model, df).withColumn("prediction", default_prediction())


def rescaled_to(model: PipelineModel, df: DataFrame) -> PipelineModel:
    """Return the model with its scaler refitted on ``df``, keeping the training categories."""
    return PipelineModel([fit_scaler(df), *model.stages[1:]])
