"""Readers for input tables stored at ``<data_dir>/<name>.parquet`` (a file or a directory)."""

from pyspark.sql import DataFrame, SparkSession

from salescope import schemas

TABLE_SCHEMAS = {
    "sales_ledger": schemas.SALES_SCHEMA,
    "customer_master": schemas.CUSTOMERS_SCHEMA,
    "sales_workbooks": schemas.WORKBOOKS_SCHEMA,
    "customer_workbooks": schemas.WORKBOOKS_SCHEMA,
    "holdout_scores": schemas.SCORES_SCHEMA,
    "run_log": schemas.RUN_LOG_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table and validate it against its declared schema."""
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    return schemas.enforce_schema(df, TABLE_SCHEMAS[name], name)


def read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw sales records."""
    return read_table(spark, data_dir, "sales_ledger")


def read_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw customer records."""
    return read_table(spark, data_dir, "customer_master")


def read_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the raw sales and customer tables, the inputs to most jobs."""
    return read_sales(spark, data_dir), read_customers(spark, data_dir)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a table as a file stream with its declared schema, oldest files first."""
    schema = TABLE_SCHEMAS[name]
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # File streams require a directory or a glob; the braces let a single file match as well.
    return schemas.enforce_schema(
        reader.parquet(f"{data_dir}/{{{name}.parquet}}"), schema, name
    )
