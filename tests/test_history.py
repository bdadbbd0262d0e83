from datetime import date
from operator import itemgetter

import pytest

from salescope.operators import reports, training
from salescope.operators.base_table import base_table, expanded_base_table, fanout_audit
from salescope.operators.cleaning import dedup_rows, enrich_sales
from salescope.operators.slices import Slice, filter_slice, slice_points
from salescope.plans.export import export_base_table, read_base_table
from salescope.plans.training_data import IncrementalTrainingTable, build_training_table
from salescope.schemas import CUSTOMERS_SCHEMA, SALES_SCHEMA, SchemaError
from salescope.sources.batches import BatchTable
from tests.brute_force import expanded_rows
from tests.building import (
    WHOLESALER_ID,
    make_df,
    make_edge_case_customers,
    make_edge_case_sales,
    make_sale,
)
from tests.comparing import assert_same_rows, collect_rows
from tests.failing import Stop, stop_before_marker

JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))


@pytest.fixture(scope="module")
def example(spark):
    """Return sales and customer DataFrames small enough to verify results by hand."""
    sales = [
        (1, 1, 202401, "Marca1", "Core", 2.0, 90.0, -10.0, None),
        (2, 1, 202401, "Marca1", "Core", 3.0, 80.0, -20.0, None),
        (3, 1, 202401, "Marca2", "Core", 1.0, 50.0, 0.0, None),
        (4, 1, 202402, "Marca2", "Core", 4.0, 60.0, -40.0, None),
        (5, 1, 202403, "Marca1", "Core", 5.0, 70.0, -30.0, None),
        (6, 1, 202403, "Marca1", "Core", 5.0, 70.0, -30.0, None),
        (7, 2, 202401, "Marca2", "Core", 10.0, 0.0, 0.0, None),
        (8, 9, 202401, "Marca1", "Core", 1.5, -5.0, -5.0, None),
    ]
    customers = [(1, "North", "Bar")] * 2 + [(2, "South", "Shop"), (3, "South", "Bar")]
    return make_df(spark, sales, SALES_SCHEMA), make_df(
        spark, customers, CUSTOMERS_SCHEMA
    )


def test_training_tables_match_expected_rows(example):
    assert_same_rows(
        training.training_table(*example).drop("territory", "subchannel"),
        [
            (1, JANUARY, 40, 2, 1),
            (1, FEBRUARY, 0, 0, 0),
            (1, MARCH, 60, 5, 1),
            (2, JANUARY, 0, 0, 0),
        ],
    )
    assert_same_rows(
        training.point_in_time_table(*example).drop("territory", "subchannel"),
        [
            (1, JANUARY, 0, 0, 1),
            (1, FEBRUARY, 30, 5, 0),
            (1, MARCH, 30, 5, 1),
            (2, JANUARY, 0, 0, 0),
        ],
    )
    assert_same_rows(
        training.build_next_month_features(*example).drop("territory", "subchannel"),
        [
            (1, date(2024, 4, 1), 60, 10),
            (2, date(2024, 4, 1), 0, 0),
            (3, date(2024, 4, 1), 0, 0),
        ],
    )


def test_brand_shares_are_sorted_ascending(example):
    shares = collect_rows(reports.brand_share(dedup_rows(example[0]), example[1]))
    assert shares[0] == pytest.approx(("Marca2", 3, 42.857143, 7.333333, 1))
    assert shares[1] == pytest.approx(("Marca1", 4, 57.142857, 20.434783, 2))


def test_dedup_rows_compares_extra_columns_and_is_idempotent(spark):
    df = make_df(
        spark,
        [(3, 1, "a"), (1, 1, "a"), (2, 1, "b")],
        "seq bigint, id int, `x.y` string",
    )
    assert_same_rows(dedup_rows(df, count_as="n"), [(1, 1, "a", 2), (2, 1, "b", 1)])
    assert_same_rows(dedup_rows(dedup_rows(df)), dedup_rows(df))


def test_enrich_sales_prefixes_conflicting_customer_columns(spark):
    schema = "customer_id bigint, territory string, subchannel string, remark string"
    customers = make_df(spark, [(1, "North", "Bar", "closed")], schema)
    enriched = enrich_sales(
        make_df(spark, [make_sale(1, remark="urgent")], SALES_SCHEMA), customers
    )
    assert collect_rows(enriched["remark", "customer_remark"]) == [("urgent", "closed")]


@pytest.mark.parametrize(("seed", "brand"), [(11, "Marca1"), (12, "Marca2")])
def test_closed_form_results_match_brute_force_join(spark, seed, brand):
    sales_rows = make_edge_case_sales(220, seed)
    customer_rows = [*make_edge_case_customers(), (WHOLESALER_ID, "Norte", "Bar")]
    inputs = make_df(spark, sales_rows, SALES_SCHEMA).repartition(5), make_df(
        spark, customer_rows, CUSTOMERS_SCHEMA
    )
    reference_rows = expanded_rows(sales_rows, customer_rows, brand)

    expanded = expanded_base_table(*inputs, brand)
    expected = make_df(
        spark, map(itemgetter(*expanded.columns), reference_rows), expanded.schema
    )
    assert_same_rows(expanded, expected)
    assert_same_rows(
        training.training_table(*inputs, brand),
        training.customer_month_rollup(expected),
    )
    audit_row_count = sum(row[-1] for row in collect_rows(fanout_audit(*inputs, brand)))
    assert audit_row_count == sum(
        row["customer_id"] is not None for row in reference_rows
    )


def test_fanout_counts_exceed_64_bits(spark):
    single_sale = make_df(spark, [make_sale(0)], SALES_SCHEMA)
    sales = single_sale.selectExpr(
        "explode(sequence(1L, 70000L)) AS seq", "* EXCEPT (seq, vol)"
    )
    sales = sales.selectExpr("*", "double(seq) AS vol")
    audit = fanout_audit(sales, make_df(spark, [], CUSTOMERS_SCHEMA)).first()
    assert audit["rows_after_discount"] == 70_000**4 > 2**64


@pytest.mark.parametrize(
    "chosen", [Slice("Sur", "Bar", "Marca2"), Slice("Sur", "Bar", "Nothing")]
)
def test_slice_points_match_filtered_base_table(spark, chosen):
    inputs = make_df(spark, make_edge_case_sales(), SALES_SCHEMA), make_df(
        spark, make_edge_case_customers(), CUSTOMERS_SCHEMA
    )
    points = slice_points(*inputs, chosen)
    assert_same_rows(
        points, filter_slice(base_table(*inputs), chosen).select(points.columns)
    )
    assert points.isEmpty() == (chosen.brand == "Nothing")


def test_jobs_validate_schema_and_quarantine_invalid_month_sales(
    spark, example, tmp_path
):
    sales = make_df(
        spark,
        [make_sale(1), make_sale(2, ym=202313), make_sale(3, ym=None)],
        SALES_SCHEMA,
    )
    for job in (build_training_table, export_base_table):
        quarantined = job(sales, example[1], str(tmp_path / job.__name__))[
            "undated_sales"
        ]
        assert_same_rows(
            quarantined["seq", "reason"], [(2, "invalid_month"), (3, "missing_month")]
        )
        with pytest.raises(SchemaError):
            job(sales.drop("vol"), example[1], str(tmp_path / "unused"))


def test_incomplete_export_is_rejected_and_overwritten_on_rerun(
    spark, example, tmp_path
):
    # Simulate a stale part file left by an interrupted write.
    (tmp_path / "base_table").mkdir()
    (tmp_path / "base_table" / "part-stale.csv").write_text("seq\n99\n")
    with pytest.raises(FileNotFoundError):
        read_base_table(spark, str(tmp_path / "base_table"))
    export_base_table(*example, str(tmp_path))
    assert_same_rows(
        read_base_table(spark, str(tmp_path / "base_table")), base_table(*example)
    )


def test_point_in_time_export_rolls_up_to_point_in_time_table(example, tmp_path):
    exported = export_base_table(*example, str(tmp_path), point_in_time=True)[
        "base_table"
    ]
    rolled_up = training.customer_month_rollup(exported)
    assert_same_rows(rolled_up, training.point_in_time_table(*example))


def test_incremental_refresh_handles_late_data_duplicates_and_restart(
    spark, example, tmp_path
):
    first_batch = [
        make_sale(1, ym=202402, vol=2.0),
        make_sale(2, ym=202403, vol=3.0),
        make_sale(3, customer=2),
    ]
    second_batch = [
        make_sale(4, ym=202401, vol=7.0),
        make_sale(5, ym=202402, vol=2.0),
        make_sale(6, ym=202403),
    ]
    table = IncrementalTrainingTable(example[1], str(tmp_path))
    table.apply(make_df(spark, first_batch, SALES_SCHEMA))
    snapshot = table.read().toArrow()

    with stop_before_marker("training_table"), pytest.raises(Stop):
        table.apply(make_df(spark, second_batch, SALES_SCHEMA))
    assert_same_rows(table.read(), snapshot)

    resumed = IncrementalTrainingTable(example[1], str(tmp_path))
    for batch in (second_batch, second_batch, first_batch):
        resumed.apply(make_df(spark, batch, SALES_SCHEMA))
    expected = training.training_table(
        make_df(spark, first_batch + second_batch, SALES_SCHEMA), example[1]
    )
    assert_same_rows(resumed.read(), expected)

    rewritten = BatchTable(
        spark, str(tmp_path / "training_table"), expected.schema
    ).read_batch(1)
    assert {row[0] for row in collect_rows(rewritten)} == {1}
    with pytest.raises(ValueError, match="ascending seq"):
        resumed.apply(make_df(spark, [make_sale(0, vol=9.0)], SALES_SCHEMA))
