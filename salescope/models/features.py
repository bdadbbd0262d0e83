"""The four model features and their encodings, as pipeline stages saved with the model."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.functions.columns import explode_records

NUMERIC_FEATURES = ("prior_discount", "prior_vol")
CATEGORICAL_FEATURES = ("territory", "subchannel")
FEATURES = (*NUMERIC_FEATURES, *CATEGORICAL_FEATURES)
SCALED_FEATURES = tuple(f"{name}_scaled" for name in NUMERIC_FEATURES)

# Models hold their categories in memory. A column with this cardinality is not categorical.
MAX_CATEGORIES = 100_000


class EmptyTrainingTableError(ValueError):
    """Raised when there are no training rows. The job stops and any existing model is kept."""


def cast_features(df: DataFrame) -> DataFrame:
    """Cast numeric features to double and categorical features to string."""
    types = {
        name: "double" if name in NUMERIC_FEATURES else "string" for name in FEATURES
    }
    return df.withColumns(
        {name: F.col(name).cast(dtype) for name, dtype in types.items()}
    )


def sql_stage(columns: Mapping[str, str]) -> SQLTransformer:
    """Build a pipeline stage that adds columns defined by SQL expressions."""
    projections = ", ".join(
        f"{expression} AS {name}" for name, expression in columns.items()
    )
    return SQLTransformer(statement=f"SELECT *, {projections} FROM __THIS__")


def fit_scaler(
    df: DataFrame, columns: Sequence[str] = NUMERIC_FEATURES
) -> SQLTransformer:
    """Fit a stage that adds ``<column>_scaled``, mapping each column's range in ``df`` to [0, 1].

    A constant column scales to 0, whereas Spark's ``MinMaxScaler`` would give 0.5. Values outside
    the fitted range are not clipped.
    """
    return _build_scaler(columns, df.agg(*map(_min_max, columns)).first())


def _min_max(name: str) -> Column:
    return F.array(F.min(name), F.max(name)).cast("array<double>")


def _build_scaler(
    columns: Sequence[str], ranges: Sequence[Sequence[float]]
) -> SQLTransformer:
    return sql_stage(
        {
            f"{name}_scaled": (
                "0D" if low == high else f"({name} - {low!r}D) / {high - low!r}D"
            )
            for name, (low, high) in zip(columns, ranges, strict=True)
        }
    )


@dataclass(frozen=True)
class TrainingFacts:
    """Training table statistics needed before fitting, computed in a single pass."""

    n_rows: int
    has_both_classes: bool
    scaler: SQLTransformer

    @classmethod
    def of(cls, df: DataFrame, trains: Column | None = None) -> "TrainingFacts":
        """Compute label statistics for rows matching ``trains``, and fit the scaler on all rows."""
        label = F.col("target") if trains is None else F.when(trains, F.col("target"))
        n_rows, has_both_classes, *ranges = df.agg(
            F.count(label),
            F.min(label) < F.max(label),
            *map(_min_max, NUMERIC_FEATURES),
        ).first()
        return cls(
            n_rows, bool(has_both_classes), _build_scaler(NUMERIC_FEATURES, ranges)
        )

    def require_rows(self) -> "TrainingFacts":
        """Return ``self``, or raise ``EmptyTrainingTableError`` if there are no training rows."""
        if self.n_rows == 0:
            raise EmptyTrainingTableError("there are no rows to train on")
        return self


def minmax_scale(df: DataFrame, columns: Sequence[str] = NUMERIC_FEATURES) -> DataFrame:
    """Add ``<column>_scaled`` for each column, using its min and max in ``df``."""
    return fit_scaler(df, columns).transform(df)


@dataclass(frozen=True)
class Categories:
    """The distinct values of each categorical column, in code point order. Matching is exact."""

    values: dict[str, list[str]]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str] = CATEGORICAL_FEATURES,
        max_categories: int = MAX_CATEGORIES,
    ) -> "Categories":
        """Collect the distinct non-null values. Raise if the total exceeds ``max_categories``."""
        distinct = df.unpivot([], list(columns), "column", "value").dropna().distinct()
        rows = distinct.orderBy("value").take(max_categories + 1)
        if len(rows) > max_categories:
            raise ValueError(f"{list(columns)} have over {max_categories} categories")
        return cls(
            {
                name: [value for column, value in rows if column == name]
                for name in columns
            }
        )

    def indicators(self) -> dict[str, list[str]]:
        """Return each column's one-hot indicator names, formatted as ``<column>_<value>``."""
        return {
            name: [f"{name}_{v}" for v in values]
            for name, values in self.values.items()
        }

    def indicator_names(self) -> list[str]:
        """Return all indicator names in order."""
        return [
            indicator for names in self.indicators().values() for indicator in names
        ]

    def code_columns(self) -> list[str]:
        """Return the output column names of the indexer stages."""
        return [f"{name}_code" for name in self.values]

    def coders(self) -> list[Transformer]:
        """Build a string indexer per column. Unseen values share one extra index at the end."""
        return [
            StringIndexerModel.from_labels(values, name, f"{name}_code", "keep")
            for name, values in self.values.items()
        ]

    def indicator_coders(self, allow_unseen: bool) -> list[Transformer]:
        """Build stages that add the indicator name as ``<column>_feature`` and index it."""
        on_invalid = "keep" if allow_unseen else "error"
        name_stage = sql_stage(
            {f"{name}_feature": f"'{name}_' || {name}" for name in self.values}
        )
        return [name_stage] + [
            StringIndexerModel.from_labels(
                names, f"{name}_feature", f"{name}_code", on_invalid
            )
            for name, names in self.indicators().items()
        ]

    def one_hot(self, df: DataFrame) -> DataFrame:
        """Add ``<column>_index`` and ``<column>_feature`` for each active one-hot indicator.

        Indicators are indexed from 0 across all columns, and ``n_indicators`` holds their count.
        Values not seen during fitting raise an error.
        """
        encoded_cols, offset = [], 0
        for name, values in self.values.items():
            index = F.col(f"{name}_code").cast("int") + offset
            encoded_cols += [index.alias(f"{name}_index"), f"{name}_feature"]
            offset += len(values)
        indexed = PipelineModel(self.indicator_coders(allow_unseen=False)).transform(df)
        return indexed.select(
            *df.columns, *encoded_cols, F.lit(offset).alias("n_indicators")
        )


def tree_features(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build the boosted model's features: two scaled numeric columns and two category indices."""
    categories = Categories.fit(df)
    encoded = PipelineModel([fit_scaler(df), *categories.coders()]).transform(df)
    codes = [F.col(name).cast("int") for name in categories.code_columns()]
    return encoded.select(*keys, *SCALED_FEATURES, *codes)


@dataclass(frozen=True)
class LinearEncoder:
    """Builds the linear model's ``features``: scaled numeric columns, then one-hot indicators.

    No indicator is dropped, and an unseen category is encoded as all zeros.
    """

    stages: PipelineModel
    categories: Categories

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        scaler: SQLTransformer | None = None,
        max_categories: int = MAX_CATEGORIES,
    ) -> "LinearEncoder":
        """Fit the categories on ``df``, and the scaler too unless ``scaler`` is provided."""
        categories = Categories.fit(df, max_categories=max_categories)
        # ``dropLast`` drops only the index reserved for unseen values.
        encoders = [
            OneHotEncoder(
                inputCol=f"{name}_code", outputCol=f"{name}_indicators", dropLast=True
            )
            for name, values in categories.values.items()
            if values
        ]
        vector_cols = [encoder.getOutputCol() for encoder in encoders]
        stages = [
            scaler or fit_scaler(df),
            *categories.indicator_coders(allow_unseen=True),
            *encoders,
            VectorAssembler(
                inputCols=[*SCALED_FEATURES, *vector_cols], outputCol="features"
            ),
        ]
        return cls(Pipeline(stages=stages).fit(df), categories)

    def feature_names(self) -> list[str]:
        """Return the feature names in vector order."""
        return [*NUMERIC_FEATURES, *self.categories.indicator_names()]

    def entries(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the feature matrix in long format: numeric features and active indicators."""
        slots = [
            (F.lit(index), F.lit(name)) for index, name in enumerate(NUMERIC_FEATURES)
        ]
        offset = len(slots)
        for name, values in self.categories.values.items():
            code = F.col(f"{name}_code").cast("int")
            slots.append(
                (F.when(code < len(values), code + offset), F.col(f"{name}_feature"))
            )
            offset += len(values)
        entries = explode_records(
            {
                "feature_index": index,
                "feature_name": name,
                "value": F.col("values")[index],
            }
            for index, name in slots
        )
        matrix = self.stages.transform(df).withColumn(
            "values", vector_to_array("features")
        )
        return matrix.select(*keys, entries).filter(F.isnotnull("feature_index"))
