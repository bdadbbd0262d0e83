"""Save and load a model along with its signature and input example."""

import json

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salescope.models.features import FEATURES, cast_features
from salescope.models.scoring import predict_label, predict_probability
from salescope.operators.ordering import first_rows
from salescope.sources.storage import exists, read_text, write_table, write_text

_SIGNATURE_FILE = "signature.json"


def save_model(model: PipelineModel, path: str, inputs: DataFrame) -> None:
    """Save or overwrite a model, using the first row of ``inputs`` as its input example.

    The signature is written last as a completion marker, so a partial save is never loaded.
    """
    model.write().overwrite().save(path)
    first_row = first_rows(cast_features(inputs), order=inputs.columns).select(
        *FEATURES
    )
    example = write_table(first_row, f"{path}/input_example")
    outputs = predict_label(model, example).drop(*FEATURES)
    signature = {
        "inputs": example.schema.jsonValue(),
        "outputs": outputs.schema.jsonValue(),
    }
    write_text(
        inputs.sparkSession,
        f"{path}/{_SIGNATURE_FILE}",
        json.dumps(signature, indent=2),
    )


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    """Load a saved model, including its fitted scaler and categories."""
    if not exists(spark, f"{path}/{_SIGNATURE_FILE}"):
        raise FileNotFoundError(f"there is no complete model at {path}")
    return PipelineModel.load(path)


def predict_and_verify(
    reloaded: PipelineModel, fitted: PipelineModel, df: DataFrame
) -> DataFrame:
    """Run ``predict_label`` with ``reloaded``, failing if ``fitted`` scores any row differently."""
    scored = predict_label(reloaded, predict_probability(fitted, df, "_fitted_score"))
    score = F.when(F.col("score") == F.col("_fitted_score"), F.col("score")).otherwise(
        F.raise_error("the reloaded model does not score as the fitted one")
    )
    return scored.withColumn("score", score).drop("_fitted_score")


def load_signature(spark: SparkSession, path: str) -> dict[str, StructType]:
    """Load the ``inputs`` and ``outputs`` schemas of a saved model."""
    signature = json.loads(read_text(spark, f"{path}/{_SIGNATURE_FILE}"))
    return {key: StructType.fromJson(schema) for key, schema in signature.items()}
