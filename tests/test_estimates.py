"""Test that approximate aggregates and random samples stay within their stated error bounds."""

import math

import numpy as np
import pandas as pd
import pytest

from salescope.operators import sketches
from salescope.operators.cleaning import dedup_rows
from salescope.operators.scatter import volume_revenue_sample
from salescope.operators.training import label_customer_months, train_test_split
from salescope.queries import estimates, features, reports
from salescope.queries.shared_sql import (
    HISTORY_VIEWS_SQL,
    SALES_VIEWS_SQL,
    SCORE_VIEWS_SQL,
)
from salescope.sources.tables import read_inputs, read_sales
from tests.brute_force import roc_auc
from tests.comparing import assert_same_rows, collect_rows, run_sql


@pytest.fixture(params=["given_dir", "odd_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def ledger(data_dir: str) -> pd.DataFrame:
    return run_sql("FROM sales_ledger", data_dir).to_pandas(types_mapper=pd.ArrowDtype)


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir):
    values = ledger(data_dir).melt("brand", ["vol", "net_rev", "discount"]).dropna()
    grouped = values.groupby(["brand", "variable"]).value
    groups = {key: rows.to_numpy(float) for key, rows in grouped}
    actual = collect_rows(estimates.approx_quantiles(spark, data_dir))
    assert len(actual) == 5 * len(groups)
    for brand, name, percent, n, value in actual:
        group = groups[brand, name]
        assert n == len(group)
        assert (group < value).sum() <= (percent / 100 + 0.001) * n + 1
        assert (group <= value).sum() >= (percent / 100 - 0.001) * n - 1


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    sales = ledger(data_dir).drop(columns="seq")
    actual = collect_rows(estimates.approx_column_distincts(spark, data_dir))
    assert actual == [
        (name, sales[name].count(), pytest.approx(sales[name].nunique(), rel=0.05))
        for name in sales
    ]


def test_distinct_counts_ignore_row_order_and_duplicates(spark):
    values_df = spark.range(200_000, numPartitions=1)
    duplicated_df = values_df.union(values_df).repartition(7)
    first, second = (
        sketches.approx_column_distincts(df).first()
        for df in (values_df, duplicated_df)
    )
    assert first.n_distinct == second.n_distinct == pytest.approx(200_000, rel=0.05)


def test_frequent_values_include_heavy_hitters_and_exclude_rare_values(spark, data_dir):
    sales = ledger(data_dir)[["customer_id", "ym", "brand", "segment", "remark"]]
    exact = {
        (name, str(v)): n
        for name in sales
        for v, n in sales[name].value_counts().items()
    }
    estimated = {
        row[:2]: row[2]
        for row in collect_rows(estimates.approx_frequent_values(spark, data_dir))
    }
    assert {key for key, n in exact.items() if n > 0.01 * len(sales)} <= set(estimated)
    for key, n in estimated.items():
        assert exact[key] >= 0.005 * len(sales) >= abs(n - exact[key])


def test_finds_frequent_value_in_high_cardinality_column(spark):
    values_df = spark.range(300_000).selectExpr(
        "IF(id % 99 = 0, -1, IF(id % 201 = 1, -2, id)) AS x"
    )
    assert collect_rows(sketches.approx_frequent_values(values_df)) == [
        ("x", "-1", pytest.approx(3031, abs=375))
    ]


def test_active_customer_counts_are_within_five_percent(spark, data_dir):
    statement = f"""{SALES_VIEWS_SQL}, periods AS (
        SELECT *, unnest([strftime(month, '%Y-%m'), strftime(month, '%Y'), 'all']) AS period
        FROM sales JOIN located USING (customer_id) WHERE month IS NOT NULL)
    SELECT territory, subchannel, period, count(DISTINCT customer_id) FROM periods GROUP BY ALL"""
    results = estimates.approx_active_customers(spark, data_dir), run_sql(
        statement, data_dir
    )
    estimated, exact = (
        {row[:3]: row[3] for row in collect_rows(result)} for result in results
    )
    assert estimated == pytest.approx(exact, rel=0.05)


def test_approx_roc_auc_error_is_bounded_by_near_tied_pairs(spark, data_dir):
    labelled_scores = run_sql(f"{SCORE_VIEWS_SQL} FROM judged", data_dir).to_pandas()
    groups = dict(iter(labelled_scores.groupby(["model_name", "month"])))
    actual = collect_rows(estimates.approx_roc_auc(spark, data_dir))
    assert len(actual) == len(groups)
    for model, month, n_positive, n_negative, auc in actual:
        group = groups[model, month]
        positives, negatives = (
            group.score[group.target == t].to_numpy() for t in (1, 0)
        )
        gaps = np.abs(np.subtract.outer(positives, negatives))
        tolerance = 1e-9 + ((gaps > 0) & (gaps < 0.001)).sum() / max(gaps.size, 1) / 2
        assert (n_positive, n_negative) == gaps.shape
        assert auc == pytest.approx(roc_auc(group.target, group.score), abs=tolerance)


def test_stratified_sample_matches_distribution_of_each_band(spark, data_dir):
    statement = f"""{SALES_VIEWS_SQL} SELECT seq, vol, net_rev, discount_band,
        count(*) OVER (PARTITION BY discount_band) FROM sales WHERE vol + net_rev IS NOT NULL"""
    points = run_sql(statement, data_dir)
    sample = reports.volume_revenue_sample(spark, data_dir).toArrow()
    assert set(collect_rows(sample)) <= set(collect_rows(points))
    for band, population in points.to_pandas().groupby("discount_band"):
        band_sample = sample.to_pandas().groupby("discount_band").get_group(band)
        assert (
            len(band_sample) == band_sample.seq.nunique() == min(len(population), 1000)
        )
        for name in ("seq", "vol"):
            ecdfs = [
                np.searchsorted(np.sort(rows[name]), population[name], "right")
                / len(rows)
                for rows in (band_sample, population)
            ]
            assert np.abs(ecdfs[0] - ecdfs[1]).max() <= 0.08


def test_sample_depends_on_seed_but_not_partitioning(spark, odd_dir):
    sales = dedup_rows(read_sales(spark, odd_dir))
    sample = set(collect_rows(volume_revenue_sample(sales, size=10)))
    assert (
        set(collect_rows(volume_revenue_sample(sales.repartition(5), size=10)))
        == sample
    )
    assert set(collect_rows(volume_revenue_sample(sales, size=10, seed=1))) != sample


def test_split_holds_out_twenty_percent_of_each_class_and_month(spark, data_dir):
    split_df = features.train_test_split(spark, data_dir)
    statement = f"{HISTORY_VIEWS_SQL} SELECT * EXCLUDE (prior_discount, prior_vol) FROM training"
    assert_same_rows(split_df.drop("split"), run_sql(statement, data_dir))
    rows = split_df.toPandas().assign(everyone=True)
    for group_col in ("everyone", "target", "month"):
        for _, group in rows.groupby(group_col):
            n_test = (group.split == "test").sum()
            n = len(group)
            assert abs(n_test - n / 5) <= 1 + 2 * math.sqrt(n)


def test_split_depends_on_test_share_and_seed_but_not_partitioning(spark, given_dir):
    sales, customers = read_inputs(spark, given_dir)

    def collect_test_rows(sales, **options) -> set[tuple]:
        split_df = train_test_split(label_customer_months(sales, customers), **options)
        return set(collect_rows(split_df.where("split = 'test'")))

    baseline = collect_test_rows(sales)
    assert (
        collect_test_rows(sales.union(sales).repartition(5))
        == baseline
        != collect_test_rows(sales, seed=1)
    )
    assert len(collect_test_rows(sales, test_share=0.4)) == pytest.approx(
        2 * len(baseline), rel=0.1
    )
