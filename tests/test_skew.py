"""Test that skew-aware operators match their standard equivalents and balance work across tasks."""

from operator import itemgetter
from unittest.mock import patch

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from salescope.functions.columns import null_to_zero
from salescope.operators import base_table
from salescope.operators.joins import (
    outer_join_aggregates,
    null_safe_join,
    lookup_join,
    find_new_rows,
)
from salescope.operators.ordering import (
    BLOCK,
    BlockedWindow,
    first_rows,
    desc_nulls_last,
    sort_by_measure,
    top_per_group,
)
from salescope.schemas import CUSTOMERS_SCHEMA, SALES_SCHEMA
from tests.brute_force import expanded_rows
from tests.building import make_df, make_sale
from tests.comparing import assert_same_rows, collect_rows

N_ROWS = 30_000


def skewed(spark):
    """Build a skewed DataFrame: 1/3 of keys are 7, 1/6 are null, and ``seq`` has growing gaps."""
    return spark.range(N_ROWS).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 6 = 1 THEN NULL ELSE id % 499 END AS key",
        "id * id * id AS seq",
        "CASE WHEN id % 11 > 0 THEN (id % 23 - 9) / 4 END AS amount",
    )


def largest_group_share(df, group_col) -> float:
    return df.groupBy(group_col).count().agg(F.max("count") / F.sum("count")).first()[0]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(shuffling_spark, how):
    facts = skewed(shuffling_spark)
    lookup_rows = [(7, "a"), (7, "b"), (None, "c"), (8, "d"), (1000, "e")]
    lookup = make_df(shuffling_spark, lookup_rows, "key bigint, name string")
    assert_same_rows(
        lookup_join(facts, lookup, ["key"], how, ["seq"]),
        null_safe_join(facts, lookup, ["key"], how),
    )


def test_salted_join_distributes_hot_key_without_adaptive_execution(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    facts = skewed(session)
    lookup = session.range(499).selectExpr("id AS key", "id AS name")
    unsalted = null_safe_join(facts, lookup, ["key"], "left")
    salted = lookup_join(facts, lookup, ["key"], "left", ["seq"])
    assert (
        largest_group_share(unsalted.withColumn("task", F.spark_partition_id()), "task")
        > 0.33
    )
    assert (
        largest_group_share(salted.withColumn("task", F.spark_partition_id()), "task")
        < 0.1
    )


def test_history_join_distributes_skewed_month_across_partitions(shuffling_spark):
    brands = ["Marca1"] * 6 + ["Marca2"] * 194
    customers = [(1, "Sur", "Bar")]
    sales = [
        make_sale(seq, brand=b, vol=seq + 1.0, discount=-2.0 * seq)
        for seq, b in enumerate(brands)
    ]
    inputs = make_df(shuffling_spark, sales, SALES_SCHEMA), make_df(
        shuffling_spark, customers, CUSTOMERS_SCHEMA
    )
    original_attach_history = base_table.attach_history
    results = []

    def attach_history_spy(*args):
        results.append(original_attach_history(*args))
        return results[-1]

    with patch.object(base_table, "attach_history", attach_history_spy):
        expanded = base_table.expanded_base_table(*inputs)
    for pairs in results:
        plan = pairs._jdf.queryExecution().executedPlan().toString()
        assert plan.index("Join") < plan.index(
            "Exchange"
        ), "pairs must stay where they are made"
        assert (
            largest_group_share(
                pairs.withColumn("task", F.spark_partition_id()), "task"
            )
            <= 0.25
        )
    expected = expanded_rows(sales, customers, "Marca1")
    columns = ("seq", "prior_vol", "prior_discount")
    assert len(results) == 2
    assert_same_rows(expanded.select(*columns), map(itemgetter(*columns), expected))


def test_blocks_are_balanced_and_preserve_sort_order(spark):
    df = skewed(spark)
    blocked_df = BlockedWindow(df, ["key"], ["seq"]).with_block(df)
    assert largest_group_share(blocked_df, BLOCK) < 0.08
    blocks = [
        block
        for (block,) in collect_rows(blocked_df.orderBy("key", "seq").select(BLOCK))
    ]
    assert blocks == sorted(blocks)


@pytest.mark.parametrize("by", [["key"], []])
@pytest.mark.parametrize("sampled", ["true", "key = 8", "false"])
def test_blocked_totals_match_standard_window_for_any_sample(spark, by, sampled):
    df = skewed(spark)
    preceding = (
        Window.partitionBy(*by)
        .orderBy("seq")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals = [
        null_to_zero(F.sum("amount").over(w))
        for w in (preceding, Window.partitionBy(*by))
    ]
    blocked = BlockedWindow(df.filter(sampled), by, ["seq"])
    assert_same_rows(
        blocked.with_totals(
            df, before={"so_far": "amount"}, overall={"in_all": "amount"}
        ),
        df.select("*", *totals),
    )


def test_blocked_row_number_matches_standard_window_at_large_cluster_block_count(spark):
    df = spark.range(100_000).selectExpr("IF(id % 3 = 0, -1, id) AS key", "id AS seq")
    blocked = BlockedWindow(df, ["key"], ["seq"], blocks_per_task=8192)
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("seq"))
    assert_same_rows(blocked.row_number(df, "n"), df.withColumn("n", row_number))


def test_blocked_row_number_lag_and_lead_match_standard_window(spark):
    df = skewed(spark)
    blocked = BlockedWindow(df, ["key"], [*desc_nulls_last("amount"), "seq"])
    window = Window.partitionBy("key").orderBy(F.desc_nulls_last("amount"), "seq")
    assert_same_rows(
        blocked.with_neighbours(blocked.row_number(df, "n"), F.col("seq")),
        df.select(
            "*",
            *(c.over(window) for c in (F.row_number(), F.lag("seq"), F.lead("seq"))),
        ),
    )


@pytest.mark.parametrize("k", [3, 1500])
def test_top_per_group_matches_standard_window(spark, k):
    df = skewed(spark)
    position = F.row_number().over(Window.partitionBy("key").orderBy("seq"))
    expected = df.withColumn("position", position).filter(F.col("position") <= k)
    assert_same_rows(top_per_group(df, ["key"], ["seq"], k), expected)


def test_find_new_rows_handles_hash_collisions(spark):
    # Hashing skips nulls, so ("x", None) and (None, "x") collide.
    existing = make_df(spark, [("x", None), ("y", "")], "a string, b string")
    incoming = make_df(spark, [("x", None), (None, "x"), ("y", None)], existing.schema)
    assert_same_rows(
        find_new_rows(incoming, existing, ["a", "b"]), [(None, "x"), ("y", None)]
    )


def test_outer_join_sort_and_first_rows_on_small_aggregates(spark):
    left = make_df(spark, [("b", 1), ("a", 1), ("c", 5)], "key string, x int")
    joined = outer_join_aggregates(
        [left, make_df(spark, [("d", 2)], "key string, y int")], ["key"]
    )
    ranked = sort_by_measure(joined, "x", "key", ascending=False)
    assert collect_rows(ranked.select("key", "position")) == [
        ("c", 1),
        ("a", 2),
        ("b", 3),
        ("d", 4),
    ]
    assert collect_rows(first_rows(joined, ["key"])) == [("a", 1, None)]
