"""Feature scaling, encoding and train/test split queries for the training table."""

from pyspark.sql import DataFrame, SparkSession

from salescope.models import features
from salescope.operators import training
from salescope.operators.training import TRAINING_KEY
from salescope.queries.shared_sql import HISTORY_VIEWS_SQL
from salescope.sources.storage import materialize
from salescope.sources.tables import read_inputs

_ENCODING_VIEWS_SQL = f"""{HISTORY_VIEWS_SQL}, encoded AS (
    SELECT customer_id, month, territory, subchannel,
        coalesce((prior_discount - min(prior_discount) OVER ())
            / nullif((max(prior_discount) OVER ()) - (min(prior_discount) OVER ()), 0), 0)
            AS prior_discount_scaled,
        coalesce((prior_vol - min(prior_vol) OVER ())
            / nullif((max(prior_vol) OVER ()) - (min(prior_vol) OVER ()), 0), 0)
            AS prior_vol_scaled,
        (dense_rank() OVER (ORDER BY territory))::INT - 1 AS territory_code,
        (dense_rank() OVER (ORDER BY subchannel))::INT - 1 AS subchannel_code,
        (count(DISTINCT territory) OVER ())::INT AS n_territories,
        (count(DISTINCT subchannel) OVER ())::INT AS n_subchannels
    FROM training
)"""


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale both history features of the training table to [0, 1]."""
    table = materialize(training.training_table(*read_inputs(spark, data_dir)))
    return features.minmax_scale(table).select(*TRAINING_KEY, *features.SCALED_FEATURES)


MINMAX_SCALE_SQL = f"""{_ENCODING_VIEWS_SQL}
SELECT customer_id, month, territory, subchannel, prior_discount_scaled, prior_vol_scaled
FROM encoded"""


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-hot feature index and name of each training row's territory and subchannel."""
    df = materialize(
        training.label_customer_months(*read_inputs(spark, data_dir)).drop("target")
    )
    return features.Categories.fit(df).one_hot(df)


ONE_HOT_SQL = f"""{_ENCODING_VIEWS_SQL}
SELECT customer_id, month, territory, subchannel,
    territory_code AS territory_index, 'territory_' || territory AS territory_feature,
    n_territories + subchannel_code AS subchannel_index,
    'subchannel_' || subchannel AS subchannel_feature,
    n_territories + n_subchannels AS n_indicators
FROM encoded"""


def assemble_linear_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build linear model features in long format: four (index, name, value) entries per row."""
    table = materialize(training.training_table(*read_inputs(spark, data_dir)))
    return features.LinearEncoder.fit(table).entries(table, TRAINING_KEY)


ASSEMBLE_LINEAR_FEATURES_SQL = f"""{_ENCODING_VIEWS_SQL}
SELECT customer_id, month, territory, subchannel,
    unnest([0, 1, 2 + territory_code, 2 + n_territories + subchannel_code]) AS feature_index,
    unnest(['prior_discount', 'prior_vol', 'territory_' || territory, 'subchannel_' || subchannel])
        AS feature_name,
    unnest([prior_discount_scaled, prior_vol_scaled, 1, 1]) AS value
FROM encoded"""


def assemble_tree_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build boosted model features: two scaled values and two category codes per training row."""
    table = materialize(training.training_table(*read_inputs(spark, data_dir)))
    return features.tree_features(table, TRAINING_KEY)


ASSEMBLE_TREE_FEATURES_SQL = f"""{_ENCODING_VIEWS_SQL}
SELECT * EXCLUDE (n_territories, n_subchannels) FROM encoded"""


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the training rows to a reproducible random 80/20 train/test split."""
    return training.train_test_split(
        training.label_customer_months(*read_inputs(spark, data_dir))
    )
