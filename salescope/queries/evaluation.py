"""Per-model evaluation reports on the stored holdout scores."""

from pyspark.sql import DataFrame, SparkSession

from salescope.operators import evaluation, roc
from salescope.queries.shared_sql import SCORE_VIEWS_SQL, confusion_sql
from salescope.sources.tables import read_customers, read_table

_MODEL = ("model_name",)


def _read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "holdout_scores")


def _read_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.filter_evaluable_rows(_read_scores(spark, data_dir))


def _read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.apply_threshold(_read_labelled_scores(spark, data_dir))


def apply_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each score with its binary predictions at thresholds 0.7, 0.8 and 0.9."""
    return evaluation.apply_thresholds(_read_scores(spark, data_dir))


APPLY_THRESHOLD_SQL = """
SELECT *, (score >= 0.7)::INT AS prediction_70, (score >= 0.8)::INT AS prediction_80,
    (score >= 0.9)::INT AS prediction_90
FROM holdout_scores"""


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix at threshold 0.5."""
    return evaluation.confusion_matrix(_read_predictions(spark, data_dir), _MODEL)


CONFUSION_MATRIX_SQL = f"""{SCORE_VIEWS_SQL}
SELECT model_name, {confusion_sql("0.5")} FROM judged GROUP BY ALL"""


def _class_report_sql(threshold_pcts: str) -> str:
    return f"""{SCORE_VIEWS_SQL}, matrices AS (
    SELECT model_name, threshold_pct, {confusion_sql("threshold_pct / 100")}
    FROM (SELECT *, unnest({threshold_pcts}) AS threshold_pct FROM judged) GROUP BY ALL
), counts AS (
    SELECT model_name, threshold_pct, unnest(['0', '1']) AS label, unnest([tn, tp]) AS hits,
        unnest([tn + fn, tp + fp]) AS claimed, unnest([tn + fp, tp + fn]) AS support
    FROM matrices
), classes AS (
    SELECT model_name, threshold_pct, label, coalesce(hits / nullif(claimed, 0), 0) AS p,
        coalesce(hits / nullif(support, 0), 0) AS r,
        coalesce(2 * p * r / nullif(p + r, 0), 0) AS f1, support
    FROM counts
), report AS (
    SELECT * FROM classes
    UNION ALL SELECT model_name, threshold_pct, 'macro avg', avg(p), avg(r), avg(f1), sum(support)
    FROM classes GROUP BY ALL
    UNION ALL SELECT model_name, threshold_pct, 'weighted avg', sum(p * support) / sum(support),
        sum(r * support) / sum(support), sum(f1 * support) / sum(support), sum(support)
    FROM classes GROUP BY ALL
)
SELECT model_name, threshold_pct, label, p AS "precision", r AS recall, f1,
    support::BIGINT AS support, (tn + tp) / (tn + fp + fn + tp) AS accuracy, tn, fp, fn, tp
FROM report JOIN matrices USING (model_name, threshold_pct)"""


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report precision, recall, F1 and support per model and class, with averages and accuracy."""
    return evaluation.classification_report(_read_predictions(spark, data_dir), _MODEL)


CLASSIFICATION_REPORT_SQL = f"""
SELECT * EXCLUDE (threshold_pct, tn, fp, fn, tp) FROM ({_class_report_sql("[50]")})"""


def threshold_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's confusion matrix and per-class metrics at thresholds 0.7, 0.8 and 0.9."""
    return evaluation.threshold_reports(_read_labelled_scores(spark, data_dir), _MODEL)


THRESHOLD_REPORTS_SQL = _class_report_sql("[70, 80, 90]")


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision, recall and F1 at thresholds from 0 to 1 in steps of 0.1."""
    return evaluation.threshold_sweep(_read_labelled_scores(spark, data_dir), _MODEL)


THRESHOLD_SWEEP_SQL = f"""{SCORE_VIEWS_SQL}, matrices AS (
    SELECT model_name, step::INT AS step, step * 0.1::DOUBLE AS threshold,
        {confusion_sql("step * 0.1::DOUBLE")}
    FROM (SELECT *, unnest(range(11)) AS step FROM judged) GROUP BY model_name, step
)
SELECT *, coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1
FROM matrices"""


def holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five metrics logged by a tracked run from each model's binary predictions."""
    return evaluation.holdout_metrics(_read_predictions(spark, data_dir), _MODEL)


HOLDOUT_METRICS_SQL = f"""
SELECT model_name, tn + fp + fn + tp AS n_rows, (tn + tp) / n_rows AS accuracy,
    coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1,
    (tp / nullif(tp + fn, 0) + tn / nullif(tn + fp, 0)) / 2 AS hard_label_auc
FROM ({CONFUSION_MATRIX_SQL})"""


def monthly_prediction_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the predicted buyer rate and mean probability per model and month."""
    predictions = evaluation.apply_threshold(_read_scores(spark, data_dir))
    return evaluation.monthly_prediction_rate(predictions, _MODEL).drop("n_predicted")


MONTHLY_PREDICTION_RATE_SQL = """
SELECT model_name, month, count(*) AS n_rows, avg((score >= 0.5)::INT) AS prediction_rate,
    avg(score) AS mean_score
FROM holdout_scores WHERE score IS NOT NULL AND month IS NOT NULL GROUP BY ALL"""

_POINT_VIEWS_SQL = f"""{SCORE_VIEWS_SQL}, steps AS (
    SELECT model_name, score, sum(1 - target) AS n0, sum(target) AS n1 FROM judged GROUP BY ALL
), points AS (
    SELECT model_name, score AS threshold,
        (sum(n0) OVER down)::BIGINT AS fp, (sum(n1) OVER down)::BIGINT AS tp,
        (lag(score) OVER down) IS NULL OR n0 IS DISTINCT FROM (lead(n0) OVER down)
            OR n1 IS DISTINCT FROM (lead(n1) OVER down) AS kept
    FROM steps WINDOW down AS (PARTITION BY model_name ORDER BY score DESC)
)"""


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC curve, dropping redundant points."""
    return roc.roc_curve(_read_labelled_scores(spark, data_dir), _MODEL)


ROC_CURVE_SQL = f"""{_POINT_VIEWS_SQL}, curve AS (
    SELECT model_name, threshold, fp, tp FROM points WHERE kept
    UNION SELECT model_name, NULL, 0, 0 FROM points
)
SELECT model_name,
    (row_number() OVER (PARTITION BY model_name ORDER BY threshold DESC NULLS FIRST)) - 1
        AS point_no,
    threshold, fp, tp, fp / nullif(max(fp) OVER (PARTITION BY model_name), 0) AS fpr,
    tp / nullif(max(tp) OVER (PARTITION BY model_name), 0) AS tpr
FROM curve"""


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the decision threshold with the highest F1 for each model."""
    return roc.best_threshold(_read_labelled_scores(spark, data_dir), _MODEL)


BEST_THRESHOLD_SQL = f"""{_POINT_VIEWS_SQL}, candidates AS (
    SELECT model_name, threshold, tp, fp, (max(tp) OVER (PARTITION BY model_name)) - tp AS fn
    FROM points
)
SELECT *, 2 * tp / (2 * tp + fp + fn) AS f1 FROM candidates
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY f1 DESC, threshold DESC) = 1"""


def _rank_sum_sql(rows: str, group_cols: str) -> str:
    """Build SQL for each group's ROC AUC (Mann-Whitney rank sum), counts and accuracy."""
    return f"""
SELECT {group_cols}, count(*) AS n_rows, sum(target)::BIGINT AS n_positive,
    n_rows - n_positive AS n_negative, avg(((score >= 0.5)::INT = target)::INT) AS accuracy,
    (sum(target * mean_rank) - n_positive * (n_positive + 1) / 2)
        / nullif(n_positive * n_negative, 0) AS auc
FROM (
    SELECT *, (rank() OVER (PARTITION BY {group_cols} ORDER BY score))
        + ((count(*) OVER (PARTITION BY {group_cols}, score)) - 1) / 2 AS mean_rank
    FROM {rows}
) GROUP BY {group_cols}"""


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC AUC."""
    return roc.roc_auc(_read_labelled_scores(spark, data_dir), _MODEL)


ROC_AUC_SQL = f"""{SCORE_VIEWS_SQL}
SELECT * EXCLUDE (n_rows, accuracy) FROM ({_rank_sum_sql("judged", "model_name")})"""


def metrics_by_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and ROC AUC per model, territory and subchannel."""
    return roc.metrics_by_slice(
        _read_labelled_scores(spark, data_dir), read_customers(spark, data_dir), _MODEL
    )


METRICS_BY_SLICE_SQL = f"""{SCORE_VIEWS_SQL}, located AS (
    SELECT * FROM judged JOIN (SELECT DISTINCT * FROM customer_master) USING (customer_id)
    WHERE territory IS NOT NULL AND subchannel IS NOT NULL
)
SELECT * EXCLUDE (n_negative)
FROM ({_rank_sum_sql("located", "model_name, territory, subchannel")})"""


def propensity_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's lift and cumulative gain (share of buyers reached) by score decile."""
    return roc.gains_table(_read_labelled_scores(spark, data_dir), _MODEL)


PROPENSITY_GAINS_SQL = f"""{SCORE_VIEWS_SQL}, placed AS (
    SELECT *, (1 + 10 * ((rank() OVER (PARTITION BY model_name ORDER BY score DESC)) - 1)
        // (count(*) OVER (PARTITION BY model_name)))::INT AS decile
    FROM judged
), deciles AS (
    SELECT model_name, decile, count(*) AS n_rows, sum(target)::BIGINT AS n_buyers,
        min(score) AS min_score, avg(score) AS mean_score, avg(target) AS buyer_rate
    FROM placed GROUP BY ALL
)
SELECT *, buyer_rate * (sum(n_rows) OVER model) / nullif(sum(n_buyers) OVER model, 0) AS lift,
    (sum(n_rows) OVER so_far) / (sum(n_rows) OVER model) AS reach,
    (sum(n_buyers) OVER so_far) / nullif(sum(n_buyers) OVER model, 0) AS gain
FROM deciles
WINDOW model AS (PARTITION BY model_name), so_far AS (PARTITION BY model_name ORDER BY decile)"""
