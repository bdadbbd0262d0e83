"""Table schemas and input schema validation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
STRING = StringType()
DATE = DateType()
TIMESTAMP = TimestampType()
BINARY = BinaryType()
BOOLEAN = BooleanType()

# Default brand for purchase prediction; jobs can override it.
TARGET_BRAND = "Marca1"

# Columns that define a sale's ingestion order. They are metadata rather than business data:
# duplicates of the same sale have different values.
LEDGER_ORDER = ("seq",)
WORKBOOK_ORDER = ("file_id", "row_no")


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SALES_SCHEMA = schema_of(
    seq=BIGINT,
    customer_id=BIGINT,
    ym=INT,
    brand=STRING,
    segment=STRING,
    vol=DOUBLE,
    net_rev=DOUBLE,
    discount=DOUBLE,
    remark=STRING,
)
CUSTOMERS_SCHEMA = schema_of(customer_id=BIGINT, territory=STRING, subchannel=STRING)
WORKBOOKS_SCHEMA = schema_of(
    file_id=BIGINT, path=STRING, modified_at=TIMESTAMP, content=BINARY
)
SCORES_SCHEMA = schema_of(
    customer_id=BIGINT, month=DATE, model_name=STRING, target=INT, score=DOUBLE
)
RUN_LOG_SCHEMA = schema_of(
    run_id=STRING,
    experiment=STRING,
    kind=STRING,
    name=STRING,
    param_value=STRING,
    metric_value=DOUBLE,
    logged_at=TIMESTAMP,
)
TRAINING_SCHEMA = schema_of(
    customer_id=BIGINT,
    month=DATE,
    territory=STRING,
    subchannel=STRING,
    prior_discount=DOUBLE,
    prior_vol=DOUBLE,
    target=INT,
)

# Maps each target type to the source types that can be upcast to it without loss.
_NARROWER_TYPES = {
    "int": {"tinyint", "smallint"},
    "bigint": {"tinyint", "smallint", "int"},
    "double": {"tinyint", "smallint", "int", "float"},
    "timestamp": {"timestamp_ntz"},
}


class SchemaError(ValueError):
    """Raised when a required input column is missing or has an incompatible type."""


def is_compatible_type(actual: DataType, expected: DataType) -> bool:
    """Return whether ``actual`` matches ``expected`` or can be upcast to it without loss."""
    narrower_types = _NARROWER_TYPES.get(expected.simpleString(), ())
    return actual == expected or actual.simpleString() in narrower_types


def enforce_schema(df: DataFrame, schema: StructType, table_name: str) -> DataFrame:
    """Validate ``df`` against ``schema`` and cast its columns to the declared types.

    Extra columns pass through. NaN is replaced with null because Spark sorts NaN above every
    number, which would always put it in the top band. Raises one ``SchemaError`` listing all errors.
    """
    actual_types = {field.name: field.dataType for field in df.schema}
    errors, casts = [], {}
    for field in schema:
        if field.name not in actual_types:
            errors.append(f"column {field.name} is missing")
        elif not is_compatible_type(actual_types[field.name], field.dataType):
            actual = actual_types[field.name].simpleString()
            expected = field.dataType.simpleString()
            errors.append(f"column {field.name} is {actual}, not {expected}")
        elif field.dataType == DOUBLE:
            casts[field.name] = F.nanvl(F.col(field.name).cast(DOUBLE), F.lit(None))
        elif actual_types[field.name] != field.dataType:
            casts[field.name] = F.col(field.name).cast(field.dataType)
    if errors:
        raise SchemaError(f"{table_name}: {'; '.join(errors)}")
    return df.withColumns(casts) if casts else df


def enforce_input_schemas(
    sales: DataFrame, customers: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Enforce the schemas of the sales and customer inputs used by most jobs."""
    return enforce_schema(sales, SALES_SCHEMA, "sales"), enforce_schema(
        customers, CUSTOMERS_SCHEMA, "customers"
    )
