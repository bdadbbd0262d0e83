"""Data profiling queries for the raw inputs, the enriched sales and the training table."""

from collections.abc import Iterable
from itertools import permutations

from pyspark.sql import DataFrame, SparkSession

from salescope.functions.discounts import discount_rate
from salescope.operators import distributions, overview
from salescope.operators.associations import associations
from salescope.operators.cleaning import enrich_sales
from salescope.operators.history import CUSTOMER_MONTH
from salescope.operators.profiling import Profile
from salescope.operators.training import training_table
from salescope.plans.exploration import CATEGORIES, MEASURES, profile_sales
from salescope.queries.shared_sql import HISTORY_VIEWS_SQL, SALES_VIEWS_SQL
from salescope.schemas import CUSTOMERS_SCHEMA, SALES_SCHEMA
from salescope.sources.storage import materialize, create_temp_dir
from salescope.sources.tables import read_inputs

_TEXTS = (*CATEGORIES, "remark")
_WHOLE_NUMBERS = ("customer_id", "ym")
_AMOUNTS = ("vol", "net_rev", "discount")
_RAW_FIELDS = {
    "sales_ledger": SALES_SCHEMA.fields[1:],
    "customer_master": CUSTOMERS_SCHEMA.fields,
}


def _read_raw_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    sales, customers = read_inputs(spark, data_dir)
    return {"sales_ledger": sales.drop("seq"), "customer_master": customers}


def _read_enriched_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich_sales(*read_inputs(spark, data_dir)).drop("seq", "matched")


def _read_sales_with_discount_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_enriched_sales(spark, data_dir).withColumn(
        "discount_rate", discount_rate()
    )


def _union_all_sql(statements: Iterable[str]) -> str:
    return "\nUNION ALL BY NAME\n".join(f"({statement})" for statement in statements)


def table_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns of both raw inputs with their data types and non-null counts."""
    return overview.union_table_reports(
        _read_raw_tables(spark, data_dir), overview.table_info
    )


TABLE_INFO_SQL = _union_all_sql(
    f"""SELECT '{table}' AS table_name, '{field.name}' AS column_name, {position} AS position,
        '{field.dataType.simpleString()}' AS data_type, count(*) AS n_rows,
        count({field.name}) AS n_non_null FROM {table}"""
    for table, fields in _RAW_FIELDS.items()
    for position, field in enumerate(fields, start=1)
)


def profile_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, columns, duplicate rows and nulls in both inputs and the enriched sales."""
    sales, customers = _read_raw_tables(spark, data_dir).values()
    customer_overview = overview.union_table_reports(
        {"customer_master": customers}, overview.table_overview
    )
    return overview.sales_overviews(
        sales, customers, ["sales_ledger", "enriched"]
    ).union(customer_overview)


def _overview_sql(table: str, columns: list[str]) -> str:
    return f"""
    SELECT '{table}' AS table_name, count(*) AS n_rows, {len(columns)} AS n_columns,
        n_rows - count(DISTINCT ({", ".join(columns)})) AS n_duplicate_rows,
        n_rows * n_columns - {" - ".join(f"count({name})" for name in columns)} AS n_missing_cells,
        n_missing_cells / nullif(n_rows * n_columns, 0) AS missing_share
    FROM {table}"""


PROFILE_OVERVIEW_SQL = SALES_VIEWS_SQL + _union_all_sql(
    [
        _overview_sql("sales_ledger", SALES_SCHEMA.names[1:]),
        _overview_sql("customer_master", CUSTOMERS_SCHEMA.names),
        _overview_sql("enriched", [*SALES_SCHEMA.names[1:], "territory", "subchannel"]),
    ]
)


def distinct_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row and column counts for both inputs, before and after deduplication."""
    return overview.union_table_reports(
        _read_raw_tables(spark, data_dir), overview.distinct_shape
    )


DISTINCT_SHAPE_SQL = f"""{SALES_VIEWS_SQL}
SELECT 'sales_ledger' AS table_name, 8 AS n_columns, count(*) AS n_rows,
    (SELECT count(*) FROM sales) AS n_distinct_rows
FROM sales_ledger
UNION ALL
SELECT 'customer_master', 3, count(*), (SELECT count(*) FROM customers) FROM customer_master"""


def _summary_stats_sql(column: str) -> str:
    expr = f"{column}::DOUBLE"
    return f"""avg({expr}) AS mean, stddev_samp({expr}) AS std, min({expr}) AS min,
        quantile_cont({expr}, 0.25) AS p25, quantile_cont({expr}, 0.5) AS p50,
        quantile_cont({expr}, 0.75) AS p75, max({expr}) AS max"""


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics with exact quartiles for both raw inputs' numeric columns."""
    return overview.union_table_reports(
        _read_raw_tables(spark, data_dir), distributions.describe_numeric
    )


DESCRIBE_NUMERIC_SQL = _union_all_sql(
    f"""SELECT '{table}' AS table_name, '{field.name}' AS column_name,
        count({field.name}) AS n_values, {_summary_stats_sql(field.name)} FROM {table}"""
    for table, fields in _RAW_FIELDS.items()
    for field in fields
    if field.name not in _TEXTS
)


def describe_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for the training table's features and label."""
    training_df = training_table(*read_inputs(spark, data_dir))
    return distributions.describe_all(materialize(training_df.drop(*CUSTOMER_MONTH)))


DESCRIBE_TRAINING_TABLE_SQL = HISTORY_VIEWS_SQL + _union_all_sql(
    [
        f"""SELECT '{name}' AS column_name, coalesce(sum(n), 0)::BIGINT AS n_values,
            count(*) AS n_distinct, first({name} ORDER BY n DESC, {name}) AS top_value,
            max(n) AS top_count
        FROM (SELECT {name}, count(*) AS n FROM training GROUP BY ALL)"""
        for name in ("territory", "subchannel")
    ]
    + [
        f"SELECT '{name}' AS column_name, count(*) AS n_values, {_summary_stats_sql(name)} FROM training"
        for name in ("prior_discount", "prior_vol", "target")
    ]
)


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute null and distinct counts, moments and exact percentiles for the enriched sales."""
    return Profile(_read_sales_with_discount_rate(spark, data_dir)).statistics()


PROFILE_COLUMNS_SQL = SALES_VIEWS_SQL + _union_all_sql(
    [
        f"""SELECT '{name}' AS column_name, count(*) - count(x) AS n_missing,
            count(DISTINCT {name}) AS n_distinct, count(*) FILTER (WHERE x = 0) AS n_zero,
            count(*) FILTER (WHERE x < 0) AS n_negative, sum(x) AS total, avg(x) AS mean,
            var_samp(x) AS variance, min(x) AS min, max(x) AS max, max(x) - min(x) AS value_range,
            quantile_cont(x, 0.05) AS p05, quantile_cont(x, 0.25) AS p25,
            quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75,
            quantile_cont(x, 0.95) AS p95, p75 - p25 AS iqr,
            CASE WHEN min(x) < max(x) THEN skewness(centred) END AS skewness,
            CASE WHEN min(x) < max(x) THEN kurtosis(centred) END AS kurtosis
        FROM (SELECT {name}, {name}::DOUBLE AS x, x - (avg(x) OVER ()) AS centred FROM enriched)"""
        for name in (*_WHOLE_NUMBERS, *MEASURES)
    ]
    + [f"""SELECT '{name}' AS column_name, count(*) - count({name}) AS n_missing,
            count(DISTINCT {name}) AS n_distinct FROM enriched""" for name in _TEXTS]
)


def profile_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent values per enriched sales column, with their share of rows."""
    return Profile(_read_enriched_sales(spark, data_dir)).frequencies()


PROFILE_FREQUENCIES_SQL = SALES_VIEWS_SQL + _union_all_sql(
    f"""SELECT '{name}' AS column_name,
        (row_number() OVER (ORDER BY count(*) DESC, {name}))::INT AS position,
        {"NULL" if name in _AMOUNTS else name}::VARCHAR AS value_text,
        {name if name in _AMOUNTS else "NULL"}::DOUBLE AS value_number,
        count(*) AS n_rows, count(*) / (SELECT count(*) FROM enriched) AS share
    FROM enriched WHERE {name} IS NOT NULL GROUP BY {name} ORDER BY position LIMIT 10"""
    for name in (*_WHOLE_NUMBERS, *_AMOUNTS, *_TEXTS)
)


def profile_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each measure's ten smallest and ten largest values to surface outliers and returns."""
    return distributions.extremes(
        _read_sales_with_discount_rate(spark, data_dir), MEASURES
    )


PROFILE_EXTREMES_SQL = SALES_VIEWS_SQL + _union_all_sql(
    f"""SELECT '{name}' AS column_name, '{side}' AS side,
        (row_number() OVER (ORDER BY {name} {direction}))::INT AS position, {name} AS value,
        count(*) AS n_rows
    FROM enriched WHERE {name} IS NOT NULL GROUP BY {name} ORDER BY position LIMIT 10"""
    for name in MEASURES
    for side, direction in (("smallest", "ASC"), ("largest", "DESC"))
)


def profile_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram with ten equal-width bins for each measure in the enriched sales."""
    return distributions.histograms(
        _read_sales_with_discount_rate(spark, data_dir), MEASURES
    )


_MEASURE_VALUES_SQL = _union_all_sql(
    f"SELECT '{name}' AS column_name, {name} AS x FROM enriched WHERE {name} IS NOT NULL"
    for name in MEASURES
)
PROFILE_HISTOGRAMS_SQL = f"""{SALES_VIEWS_SQL}, measured AS ({_MEASURE_VALUES_SQL}), bins AS (
    SELECT *, unnest(range(CASE WHEN lo < hi THEN 10 ELSE 1 END))::INT AS bin
    FROM (SELECT column_name, min(x) AS lo, max(x) AS hi FROM measured GROUP BY ALL)
)
SELECT column_name, bin, lo + bin * (hi - lo) / 10 AS lower_edge,
    CASE WHEN bin = 9 THEN hi ELSE lo + (bin + 1) * (hi - lo) / 10 END AS upper_edge,
    count(*) FILTER (WHERE lo = hi OR bin = least(floor(10 * (x - lo) / (hi - lo)), 9)) AS n_rows
FROM bins JOIN measured USING (column_name) GROUP BY column_name, bin, lo, hi"""


def profile_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise associations across the enriched sales measures and categorical columns."""
    sales = materialize(
        _read_sales_with_discount_rate(spark, data_dir).select(*MEASURES, *CATEGORIES)
    )
    return associations(sales, MEASURES, CATEGORIES)


def _association_sql(a: str, b: str) -> str:
    if a in MEASURES and b in MEASURES:
        metric, term_sql = "pearson", "NULL"
        value_sql = f"CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END"
    elif a in CATEGORIES and b in CATEGORIES:
        metric = "uncertainty"
        term_sql = f"""log2((count(*) OVER (PARTITION BY {a}, {b})) * (count(*) OVER ())
            / (count(*) OVER (PARTITION BY {a})) / (count(*) OVER (PARTITION BY {b})))"""
        value_sql = f"avg(term) / nullif(entropy({a}), 0)"
    else:
        num_col, cat_col = (a, b) if a in MEASURES else (b, a)
        metric = "correlation_ratio"
        term_sql = f"avg({num_col}) OVER (PARTITION BY {cat_col})"
        value_sql = f"CASE WHEN min({num_col}) < max({num_col}) THEN sqrt(var_pop(term) / var_pop({num_col})) END"
    return f"""
    SELECT '{a}' AS column_a, '{b}' AS column_b, '{metric}' AS measure, count(*) AS n_rows,
        {value_sql} AS value
    FROM (SELECT *, {term_sql} AS term FROM enriched WHERE {a} IS NOT NULL AND {b} IS NOT NULL)"""


PROFILE_ASSOCIATIONS_SQL = SALES_VIEWS_SQL + _union_all_sql(
    _association_sql(a, b) for a, b in permutations([*MEASURES, *CATEGORIES], 2)
)


def profile_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag columns that are constant, unique, high-cardinality, often null or zero, or skewed."""
    return Profile(_read_enriched_sales(spark, data_dir)).alerts()


PROFILE_ALERTS_SQL = f"""{SALES_VIEWS_SQL}, profiled AS (
    SELECT *, (SELECT nullif(count(*), 0) FROM enriched) AS n
    FROM ({PROFILE_COLUMNS_SQL}) WHERE column_name <> 'discount_rate'
), checked AS (
    SELECT column_name,
        unnest(['constant', 'unique', 'high_cardinality', 'missing', 'zeros', 'skewed']) AS alert,
        unnest([
            CASE WHEN n_distinct = 1 THEN n_distinct END,
            CASE WHEN n_distinct = n AND n > 1 THEN n_distinct END,
            CASE WHEN n_zero IS NULL AND n_distinct > 50 THEN n_distinct END,
            CASE WHEN n_missing / n > 0.01 THEN n_missing / n END,
            CASE WHEN n_zero / n > 0.01 THEN n_zero / n END,
            CASE WHEN abs(skewness) > 20 THEN skewness END
        ]) AS observed
    FROM profiled
)
SELECT * FROM checked WHERE observed IS NOT NULL"""


def profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full profile of the enriched sales and return its summary, one row per column."""
    return profile_sales(
        *read_inputs(spark, data_dir), create_temp_dir(spark, "profile")
    )["summary"]
