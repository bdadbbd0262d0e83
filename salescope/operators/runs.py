"""Reports on the training run log, which has one row per logged parameter or metric."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.operators.ordering import desc_nulls_last, number_rows

# Names of the hyperparameters and holdout metrics logged by a training run.
PARAMETERS = ("iterations", "early_stopping_rounds", "learning_rate", "depth")
METRICS = (
    "accuracy_score",
    "f1_score",
    "recall_score",
    "precision_score",
    "roc_auc_score",
)


def compare_runs(run_log: DataFrame, rank_by: str = "roc_auc_score") -> DataFrame:
    """Return one row per run with its parameters, metrics and ``position`` in its experiment.

    If a name was logged more than once, the latest entry is used, with timestamp ties broken by
    the largest value. Runs missing the ranking metric sort last, and tied runs sort by ``run_id``.
    """

    def get_latest_value(kind: str, name: str) -> Column:
        entry = F.struct("logged_at", F.col(f"{kind}_value").alias("value"))
        is_match = (F.col("kind") == kind) & (F.col("name") == name)
        return F.max(F.when(is_match, entry))["value"].alias(name)

    runs = run_log.groupBy("experiment", "run_id").agg(
        *(get_latest_value("param", name) for name in PARAMETERS),
        *(get_latest_value("metric", name) for name in METRICS),
    )
    ranked = number_rows(runs, ["experiment"], [*desc_nulls_last(rank_by), "run_id"])
    return ranked.withColumn("position", F.col("position").cast("int"))
