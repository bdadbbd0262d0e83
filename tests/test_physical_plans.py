"""Test the physical plan properties that determine whether a query scales on a large cluster."""

import re
from itertools import pairwise, takewhile

import pytest

from salescope.queries import (
    cleaning,
    dashboard,
    estimates,
    evaluation,
    history,
    profiling,
    reports,
)


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_final_plan(df) -> str:
    df.toArrow()
    return get_physical_plan(df).split("== Initial Plan ==")[0]


@pytest.mark.parametrize(
    "query",
    [
        cleaning.enrich_sales,
        history.sort_history,
        history.prior_volume,
        history.customer_month_rollup,
        history.training_table_point_in_time,
        history.brand_history_all_brands,
        evaluation.roc_curve,
        reports.territory_summary,
    ],
    ids=lambda query: query.__name__,
)
def test_plans_avoid_python_udfs_cartesian_products_and_whole_group_windows(
    shuffling_spark, given_dir, query
):
    plan = get_physical_plan(query(shuffling_spark, given_dir))
    assert not re.search("Python|InArrow|InPandas|CartesianProduct|NestedLoop", plan)
    for window in re.findall(r"windowspecdefinition\((.*?)specifiedwindowframe", plan):
        if re.search(r"\b(seq|score|_w\d+)#", window):
            assert "_block#" in window


@pytest.mark.parametrize(
    "query",
    [
        reports.territory_summary,
        reports.customer_month_counts,
        reports.brand_unit_revenue,
        reports.brand_share,
        reports.segment_share,
        reports.segment_territory_mix,
        dashboard.slice_filter_options,
        dashboard.opening_slice,
        dashboard.slice_availability,
        profiling.profile_overview,
    ],
    ids=lambda query: query.__name__,
)
def test_reports_aggregate_sales_before_joining_customers(
    shuffling_spark, odd_dir, monkeypatch, query
):
    monkeypatch.setattr("salescope.operators.slices.materialize", lambda df: df)
    nodes = get_physical_plan(query(shuffling_spark, odd_dir)).splitlines()
    scan_indices = [
        i for i, node in enumerate(nodes) if re.search("FileScan .*ym#", node)
    ]
    assert scan_indices
    for scan_index in scan_indices:
        pre_join_nodes = list(
            takewhile(lambda node: "Join" not in node, nodes[scan_index::-1])
        )
        shuffle_inputs = [
            child for child, node in pairwise(pre_join_nodes) if "Exchange" in node
        ]
        assert all("HashAggregate" in node for node in shuffle_inputs)
        assert (
            sum(
                bool(re.search(r"keys=\[[^]]*remark#", node)) for node in shuffle_inputs
            )
            <= 1
        )
        assert re.search(
            r"keys=\[customer_id#\d+L(, \w+#\d+){0,2}\]", "".join(pre_join_nodes)
        )


def test_dedup_uses_partial_aggregation_and_single_shuffle(spark, given_dir):
    plan = get_physical_plan(cleaning.dedup_sales(spark, given_dir))
    assert (
        plan.count("Exchange") == 1 and "partial_min(seq" in plan and "Sort" not in plan
    )


def test_prior_volume_pushes_down_brand_filter_and_reuses_shuffle(spark, given_dir):
    plan = get_final_plan(history.prior_volume(spark, given_dir))
    assert plan.count("FileScan") == 1 and "EqualTo(brand,Marca1)" in plan


def test_threshold_sweep_scans_three_columns_once(spark, given_dir):
    plan = get_physical_plan(evaluation.threshold_sweep(spark, given_dir))
    assert re.findall(r"ReadSchema: struct<(.*)>", plan) == [
        "model_name:string,target:int,score:double"
    ]


def test_customers_are_broadcast_only_below_size_threshold(
    spark, shuffling_spark, given_dir
):
    broadcast_plan, shuffle_plan = (
        get_physical_plan(cleaning.enrich_sales(s, given_dir))
        for s in (spark, shuffling_spark)
    )
    assert (
        "BroadcastHashJoin" in broadcast_plan and "SortMergeJoin" not in broadcast_plan
    )
    assert re.search(r"SortMergeJoin .*_salt", shuffle_plan)


@pytest.mark.parametrize(
    "query", [reports.volume_revenue_sample, profiling.profile_frequencies]
)
def test_top_n_limit_is_applied_before_shuffle(spark, given_dir, query):
    assert re.search(
        r"WindowGroupLimit .*Partial", get_physical_plan(query(spark, given_dir))
    )


@pytest.mark.parametrize(
    "query",
    [
        estimates.approx_quantiles,
        estimates.approx_column_distincts,
        estimates.approx_frequent_values,
    ],
)
def test_sketches_use_single_scan_and_two_level_merge(spark, odd_dir, query):
    plan = get_physical_plan(query(spark, odd_dir))
    assert plan.count("FileScan") == 1 and "Coalesce" not in plan
    second_level, first_level = re.findall(r"hashpartitioning\((.*?)\)", plan)[-2:]
    assert "column_name" in second_level and "_group" in first_level
