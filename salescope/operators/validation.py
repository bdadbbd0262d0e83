"""Data quality checks that validate raw sales against the jobs' assumptions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.functions.columns import explode_records
from salescope.functions.months import is_valid_month
from salescope.operators.cleaning import dedup_rows
from salescope.operators.joins import lookup_join
from salescope.schemas import LEDGER_ORDER

VALIDATION_CHECKS = (
    "repeat",
    "bad_month",
    "no_customer_id",
    "unknown_customer",
    "conflicting_customer",
    "missing_measure",
)


def find_invalid_sales(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Return raw sales that fail validation, with the failed checks in a ``problems`` array.

    Duplicates are detected by joining first occurrences back on the unique ``seq`` column, so
    even a heavily duplicated sale does not skew the join.
    """
    version_counts = (
        customers.distinct().groupBy("customer_id").agg(F.count("*").alias("_versions"))
    )
    first_occurrences = dedup_rows(sales).select("seq", F.lit(True).alias("_first"))
    joined = lookup_join(
        sales, version_counts, ["customer_id"], "left", LEDGER_ORDER
    ).join(first_occurrences, "seq", "left")
    has_id = F.col("customer_id").isNotNull()
    failure_conditions = {
        "repeat": F.col("_first").isNull(),
        "bad_month": ~is_valid_month(),
        "no_customer_id": ~has_id,
        "unknown_customer": has_id & F.col("_versions").isNull(),
        "conflicting_customer": has_id & (F.col("_versions") > 1),
        "missing_measure": F.isnull("vol") | F.isnull("net_rev") | F.isnull("discount"),
    }
    failed_checks = F.array_compact(
        F.array(*(F.when(failure_conditions[name], name) for name in VALIDATION_CHECKS))
    )
    flagged = joined.withColumn("problems", failed_checks).drop("_versions", "_first")
    return flagged.filter(F.size("problems") > 0)


def problem_counts(invalid_sales: DataFrame) -> DataFrame:
    """Count ``find_invalid_sales`` rows per check, including checks with no failures."""
    counts = invalid_sales.agg(
        *(
            F.count_if(F.array_contains("problems", name)).alias(name)
            for name in VALIDATION_CHECKS
        )
    )
    return counts.select(
        explode_records(
            {"problem": F.lit(name), "n_rows": F.col(name)}
            for name in VALIDATION_CHECKS
        )
    )
