"""Empty-result fallback for queries with no training data."""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from salescope.models.features import EmptyTrainingTableError
from salescope.sources.storage import create_local_df

Query = Callable[..., DataFrame]


def empty_if_untrained(schema_ddl: str) -> Callable[[Query], Query]:
    """Make a query return an empty DataFrame with the given schema if it has no training data."""

    def decorator(query: Query) -> Query:
        @wraps(query)
        def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
            try:
                return query(spark, *args, **kwargs)
            except EmptyTrainingTableError:
                return create_local_df(spark, [], StructType.fromDDL(schema_ddl))

        return wrapper

    return decorator
