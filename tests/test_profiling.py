from unittest.mock import patch

import numpy as np
import pytest

from salescope.operators.associations import associations
from salescope.operators.distributions import describe_all, extremes, histograms
from salescope.operators.ordering import top_per_group
from salescope.operators.overview import table_overview
from salescope.operators.profiling import AlertLimits, Profile
from salescope.operators.quantiles import exact_quantiles
from salescope.plans.exploration import profile_sales, validate_sales
from salescope.queries.cleaning import VALIDATE_SALES_SQL
from salescope.queries.profiling import PROFILE_ASSOCIATIONS_SQL, PROFILE_COLUMNS_SQL
from salescope.session import small_tasks
from salescope.sources.tables import read_inputs
from tests.building import make_df
from tests.comparing import assert_same_rows, collect_rows, run_sql
from tests.measuring import collect_stage_metrics


@pytest.fixture(scope="module")
def table(spark):
    rows = [
        (x, 0.1, None, 2**53 + i, t)
        for i, (x, t) in enumerate(zip([1, 2, 4, 10], "baab"))
    ]
    return make_df(
        spark, rows, "x int, flat double, blank double, id bigint, `a.b` string"
    )


@pytest.fixture(scope="module")
def profile(table):
    return Profile(table)


def test_statistics_are_interpolated_bias_corrected_and_null_when_undefined(profile):
    stats = {row["column_name"]: row for row in profile.statistics().collect()}
    x = stats["x"]
    flat = stats["flat"]
    blank = stats["blank"]
    assert (x.p25, x.skewness, x.kurtosis) == pytest.approx(
        (1.75, 1.469, 2.031), abs=1e-3
    )
    assert (flat.mean, flat.variance, flat.skewness, flat.kurtosis) == (
        0.1,
        0,
        None,
        None,
    )
    assert (blank.n_missing, blank.n_distinct, blank.n_zero, blank.p50) == (
        4,
        0,
        0,
        None,
    )
    assert (stats["id"].n_distinct, stats["a.b"].n_distinct, stats["a.b"].n_zero) == (
        4,
        2,
        None,
    )


def test_histogram_has_one_bin_for_constant_column_and_none_for_null_column(table):
    assert_same_rows(
        histograms(table, ["x", "flat", "blank"], bins=3),
        [
            ("x", 0, 1, 4, 2),
            ("x", 1, 4, 7, 1),
            ("x", 2, 7, 10, 1),
            ("flat", 0, 0.1, 0.1, 4),
        ],
    )


def test_extremes_lists_low_cardinality_values_as_both_smallest_and_largest(table):
    assert_same_rows(
        extremes(table, ["x", "flat", "blank"], k=2),
        [
            ("x", "smallest", 1, 1, 1),
            ("x", "smallest", 2, 2, 1),
            ("x", "largest", 1, 10, 1),
            ("x", "largest", 2, 4, 1),
            ("flat", "smallest", 1, 0.1, 4),
            ("flat", "largest", 1, 0.1, 4),
        ],
    )


def test_describe_all_handles_string_only_and_numeric_only_tables(table):
    assert collect_rows(describe_all(table.select("`a.b`"))) == [("a.b", 4, 2, "a", 2)]
    numeric_summary = describe_all(table.select("x")).drop("std")
    assert collect_rows(numeric_summary) == [("x", 4, 4.25, 1, 1.75, 3, 5.5, 10)]


def test_frequency_ties_are_broken_by_smallest_value(profile):
    top = profile.frequencies(k=1).select("column_name", "value_text", "value_number")
    assert_same_rows(
        top,
        [
            ("x", "1", None),
            ("flat", None, 0.1),
            ("id", str(2**53), None),
            ("a.b", "a", None),
        ],
    )


def test_frequencies_prunes_rare_values_before_ranking(spark):
    df = spark.range(10_000).selectExpr(
        "IF(id < 500, id % 5, IF(id < 9000, id, NULL)) AS x"
    )
    with patch(
        "salescope.operators.profiling.top_per_group", wraps=top_per_group
    ) as ranking_spy:
        top = Profile(df).frequencies(k=3)
    assert_same_rows(top, [("x", x + 1, str(x), None, 100, 0.01) for x in range(3)])
    assert ranking_spy.call_args.args[0].count() == 5


@pytest.mark.parametrize("n_repeats", [0, 100])
def test_overview_shuffles_only_hashes_for_unique_rows(spark, n_repeats):
    text_exprs = [
        f"sha2(concat(id % 20000, '{name}'), 256) AS {name}" for name in "abc"
    ]
    df = spark.range(20_000 + n_repeats).selectExpr(*text_exprs)
    actual = []
    stages = collect_stage_metrics(
        spark, lambda: actual.extend(collect_rows(table_overview(df)))
    )
    assert actual == [(20_000 + n_repeats, 3, n_repeats, 0, 0)]
    assert sum(stage.shuffled_bytes for stage in stages) < 30 * 20_000


def test_overview_does_not_count_hash_collisions_as_duplicates(spark, shuffling_spark):
    # Hashing skips nulls, so ("x", None) and (None, "x") collide.
    rows = [("x", None, 0.0), (None, "x", 0.0), ("x", None, -0.0), ("y", None, None)]
    for session in (spark, shuffling_spark):
        overview = table_overview(
            make_df(session, rows, "a string, b string, c double")
        )
        assert_same_rows(overview, [(4, 3, 1, 5, 5 / 12)])


def test_profile_task_count_scales_with_table_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("salescope.session._SMALL_TASK_BYTES", 2**16, raising=False)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "4k")
    original_conf = session.conf.getAll

    def get_min_stage_tasks(n_files: int) -> int:
        path = str(tmp_path / str(n_files))
        source_df = session.range(0, 5000 * n_files, 1, n_files).selectExpr(
            "xxhash64(id) AS x"
        )
        source_df.write.parquet(path)
        df = session.read.parquet(path)
        return min(
            stage.tasks for stage in collect_stage_metrics(session, lambda: Profile(df))
        )

    assert get_min_stage_tasks(12) >= 3 * get_min_stage_tasks(2)
    assert session.conf.getAll == original_conf


def test_small_tasks_keeps_stricter_settings_and_restores_config_on_failure(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1g")
    original_conf = session.conf.getAll
    with pytest.raises(InterruptedError), small_tasks(session.range(1)):
        assert session.conf.get("spark.sql.files.maxPartitionBytes") == "1m"
        assert session.conf.get(
            "spark.sql.adaptive.advisoryPartitionSizeInBytes"
        ) == str(2**24)
        raise InterruptedError
    assert session.conf.getAll == original_conf


def test_alert_limits_are_configurable(profile):
    default_alerts = {row[:2] for row in collect_rows(profile.alerts())}
    assert default_alerts == {
        ("x", "unique"),
        ("id", "unique"),
        ("flat", "constant"),
        ("blank", "missing"),
    }
    limits = AlertLimits(distinct_texts=1, skewness=1.4)
    strict_alerts = profile.alerts(limits).where("column_name <> 'id'")
    assert {row[:2] for row in collect_rows(strict_alerts)} - default_alerts == {
        ("a.b", "high_cardinality"),
        ("x", "skewed"),
    }


def test_quantiles_are_exact_for_long_tailed_and_tied_values(spark):
    rng = np.random.default_rng(0)
    values = rng.standard_cauchy(5000)
    counts = rng.integers(1, 4, 5000)
    counts[0] = 5000
    value_counts = make_df(
        spark,
        [(0, *pair) for pair in zip(values.tolist(), counts.tolist(), strict=True)],
        "column_no int, number double, n_rows bigint",
    )
    probabilities = {
        f"q{i}": p for i, p in enumerate([0.0, 0.001, 0.1, 1 / 3, 0.5, 0.99, 1.0])
    }
    expected = np.quantile(np.repeat(values, counts), list(probabilities.values()))
    assert_same_rows(
        exact_quantiles(value_counts, probabilities), [(0, *expected.tolist())]
    )


def test_associations_for_perfectly_correlated_constant_and_null_columns(spark):
    rows = [
        (i, -2.0 * i, 0.1, None, f"fine{i}", f"coarse{i // 2}", "same")
        for i in range(4)
    ]
    schema = "x int, y double, flat double, blank double, fine string, coarse string, same string"
    df = make_df(spark, rows * 3, schema).repartition(5)
    pairs = associations(df, ["x", "y", "flat", "blank"], ["fine", "coarse", "same"])
    actual = {(a, b): (n, value) for a, b, _, n, value in collect_rows(pairs)}
    assert len(actual) == 42
    assert actual["x", "y"] == actual["y", "x"] == (12, pytest.approx(-1))
    assert actual["coarse", "fine"] == (12, pytest.approx(1))
    assert actual["fine", "coarse"] == (12, pytest.approx(0.5))
    assert actual["x", "fine"] == (12, pytest.approx(1))
    assert (
        actual["x", "flat"]
        == actual["flat", "fine"]
        == actual["same", "fine"]
        == (12, None)
    )
    assert actual["x", "blank"] == actual["fine", "blank"] == (0, None)


def test_saved_profile_includes_rates_and_bands(spark, odd_dir, tmp_path):
    report = profile_sales(*read_inputs(spark, odd_dir), str(tmp_path))
    assert {folder.name for folder in tmp_path.iterdir()} == set(report)
    summary = report["summary"].toPandas().set_index("column_name")
    assert {"volume_band", "discount_band", "discount_rate_nonzero"} < set(
        summary.index
    )
    assert summary.loc["volume_band", "top_value"] == ">9.5"
    assert "missing" in summary.loc["remark", "alerts"]

    expected = run_sql(PROFILE_COLUMNS_SQL, odd_dir)
    in_expected = report["summary"]["column_name"].isin(
        expected["column_name"].to_pylist()
    )
    assert_same_rows(
        report["summary"].where(in_expected).select(expected.column_names), expected
    )
    unbanded = report["associations"].where("NOT (column_a || column_b) LIKE '%_band%'")
    assert_same_rows(unbanded, run_sql(PROFILE_ASSOCIATIONS_SQL, odd_dir))


def test_validation_quarantines_full_rows_and_counts_failures_by_rule(
    spark, odd_dir, tmp_path
):
    sales, customers = read_inputs(spark, odd_dir)
    result = validate_sales(sales, customers, str(tmp_path))
    counts_sql = f"SELECT problem, count(*) FROM ({VALIDATE_SALES_SQL}) GROUP BY ALL"
    invalid_sql = (
        f"FROM sales_ledger WHERE seq IN (SELECT seq FROM ({VALIDATE_SALES_SQL}))"
    )
    assert_same_rows(result["problem_counts"], run_sql(counts_sql, odd_dir))
    assert_same_rows(
        result["quarantine"].select(sales.columns), run_sql(invalid_sql, odd_dir)
    )
