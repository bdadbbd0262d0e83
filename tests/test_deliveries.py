"""Tests for workbook ingestion: extra columns, profiling, drift, versioning and batch scoring."""

from datetime import date
from hashlib import md5

import pytest

from salescope.models.boosted import BoostingParams
from salescope.models.persistence import load_model
from salescope.models.scoring import predict_probability
from salescope.models.tracking import RunStore
from salescope.operators.drift import category_drift
from salescope.plans.exploration import explore_workbooks
from salescope.plans.modelling import log_forecast_model
from salescope.plans.scoring import ingest_and_score_workbooks
from salescope.plans.versioning import (
    restore_workbooks,
    verify_contents,
    version_workbooks,
)
from salescope.queries import models, workbooks
from salescope.queries.cleaning import SALES_RATES_AND_BANDS_SQL
from salescope.queries.shared_sql import SALES_VIEWS_SQL
from salescope.schemas import (
    CUSTOMERS_SCHEMA,
    SALES_SCHEMA,
    TRAINING_SCHEMA,
    WORKBOOKS_SCHEMA,
)
from salescope.sources.tables import read_table
from tests.building import (
    CUSTOMER_HEADER,
    SALES_HEADER,
    make_customer_workbook,
    make_workbook_records,
    make_df,
    make_sale,
    make_sales_workbook,
    make_workbook,
    write_data_folder,
)
from tests.comparing import assert_same_rows, collect_rows, run_sql
from tests.workbook_rows import read_workbooks_as_ledger

SALE_ROW = list(make_sale(0)[1:-1])


@pytest.fixture(scope="module")
def extras_dir(tmp_path_factory) -> str:
    """Write workbooks whose sales differ only in their extra columns, using two column orders."""
    header = [*SALES_HEADER[:-1], "nota", "Nota", "a.b`"]
    first_sheet = [header, [*SALE_ROW, "x", "y"], [*SALE_ROW, "x", None, 7], SALE_ROW]
    second_sheet = [
        ["nota", "Nota", *SALES_HEADER],
        ["x", "y", *SALE_ROW],
        [None, None, *SALE_ROW, "late"],
    ]
    customers = [
        [*CUSTOMER_HEADER, "id"],
        [1, "Sur", "Bar", "A-1"],
        [1, "Sur", "Bar", "A-1"],
    ]
    sheets = first_sheet, second_sheet, [["of a rejected file"]]
    return write_data_folder(
        tmp_path_factory.mktemp("extras"),
        sales_workbooks=make_workbook_records(
            *(make_workbook({"Hoja1": rows}) for rows in sheets)
        ),
        customer_workbooks=make_workbook_records(make_workbook({"Hoja1": customers})),
    )


def test_extra_columns_are_preserved_and_included_in_dedup_key(spark, extras_dir):
    extras = {
        (1, 2): "Nota=y|nota=x",
        (1, 3): "a.b`=7|nota=x",
        (1, 4): None,
        (2, 3): "remark=late",
    }
    assert_same_rows(
        workbooks.carry_extra_columns(spark, extras_dir),
        [
            (*row_key, *SALE_ROW, extra_values, "Sur", "Bar", "id=A-1")
            for row_key, extra_values in extras.items()
        ],
    )


def test_exploration_job_profiles_extra_columns(spark, extras_dir, tmp_path):
    workbook_dfs = (
        read_table(spark, extras_dir, f"{source}_workbooks")
        for source in ("sales", "customer")
    )
    tables = explore_workbooks(
        *workbook_dfs, str(tmp_path), keep_extra_columns=True, profile=True
    )
    non_null_counts = dict(
        collect_rows(tables["column_summary"].select("column_name", "n_values"))
    )
    extras = {"sale_Nota": 1, "sale_nota_": 2, "sale_a.b`": 1, "customer_id_": 4}
    assert extras.items() <= non_null_counts.items() and len(
        non_null_counts
    ) == 15 + len(extras)
    assert collect_rows(tables["customer_month_counts"]) == [(1, 202401, 4)]
    assert collect_rows(tables["rejected_sales_files"]["file_id", "status"]) == [
        (3, "bad_header")
    ]


def test_workbook_profile_matches_reference_sql(spark, given_dir):
    statement = f"""{SALES_VIEWS_SQL}, lines AS (
        SELECT enriched.*, discount_rate_nonzero, volume_band, revenue_band
        FROM enriched JOIN ({SALES_RATES_AND_BANDS_SQL}) USING (seq)
    ), numbers AS (
        UNPIVOT lines ON customer_id::DOUBLE, ym::DOUBLE, vol, net_rev, discount, discount_rate,
            discount_rate_nonzero INTO NAME name VALUE x
    ), texts AS (
        SELECT name, x, count(*) AS n FROM (
            UNPIVOT lines ON brand, segment, remark, territory, subchannel, volume_band,
                revenue_band, discount_band INTO NAME name VALUE x) GROUP BY ALL
    )
    SELECT name, count(x), (SELECT count(*) FROM lines) - count(x), count(DISTINCT x), NULL, NULL,
        avg(x), stddev_samp(x), min(x), quantile_cont(x, 0.25), quantile_cont(x, 0.5),
        quantile_cont(x, 0.75), max(x)
    FROM numbers GROUP BY name
    UNION ALL
    SELECT name, sum(n)::BIGINT, (SELECT count(*) FROM lines) - sum(n)::BIGINT, count(*),
        first(x ORDER BY n DESC, x), max(n), NULL, NULL, NULL, NULL, NULL, NULL, NULL
    FROM texts GROUP BY name"""
    expected = collect_rows(
        run_sql(statement, read_workbooks_as_ledger(given_dir, None))
    )
    assert_same_rows(workbooks.profile_workbooks(spark, given_dir), expected)


def test_drift_compares_category_shares_of_deduplicated_sales(spark, tmp_path):
    existing_sales = [
        make_sale(1),
        make_sale(2),
        make_sale(3, vol=2.0),
        make_sale(4, vol=3.0),
        make_sale(5, brand=""),
    ]
    content = make_sales_workbook([make_sale(0), make_sale(0, brand="Marca9")])
    data_dir = write_data_folder(
        tmp_path,
        sales_ledger=existing_sales,
        sales_workbooks=make_workbook_records(content, content),
    )
    drift = collect_rows(workbooks.delivery_drift(spark, data_dir))
    assert {row[1:] for row in drift if row[0] == "brand"} == {
        ("Marca1", 3, 1, 0.75, 0.5, 0.5),
        (None, 1, 0, 0.25, 0, 0.5),
        ("Marca9", 0, 1, 0, 0.5, 0.5),
    }
    distances = {"brand": 0.5, "segment": 0, "volume_band": 0.5, "revenue_band": 0}
    assert {row[0]: row[-1] for row in drift} == {**distances, "discount_band": 0}

    single_row_df = make_df(spark, [("x",)], "brand string")
    assert collect_rows(
        category_drift(single_row_df, single_row_df.limit(0), ["brand"])
    ) == [("brand", "x", 1, 0, 1, None, None)]


def test_versioning_deduplicates_and_restores_content(spark, tmp_path):
    # Versioning never parses file contents, so the test bytes need not be valid workbooks.
    sales = make_df(
        spark, make_workbook_records(b"first", b"", b"first", b""), WORKBOOKS_SCHEMA
    )
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "_customers.xlsx").write_bytes(b"first")
    store_path = str(tmp_path / "store")
    for _ in range(2):
        tables = version_workbooks(
            {"sales": sales, "customers": str(tmp_path / "in")}, store_path
        )
    assert_same_rows(tables["contents"].select("content"), [(b"",), (b"first",)])

    files = [("sales", 1, b"first", 1), ("sales", 2, b"", 2), ("sales", 3, b"first", 1)]
    files += [("sales", 4, b"", 2), ("customers", 1, b"first", 1)]
    assert_same_rows(
        restore_workbooks(tables["manifest"], store_path).drop("path"),
        [
            (
                source,
                file_id,
                md5(content).hexdigest(),
                len(content),
                first_id,
                file_id != first_id,
                content,
            )
            for source, file_id, content, first_id in files
        ],
    )
    with pytest.raises(RuntimeError, match="no intact copy"):
        verify_contents(tables["manifest"].replace(5, 6, "size"), store_path)


def test_new_months_are_scored_using_ledger_and_workbook_history(spark, tmp_path):
    existing_sales = [
        make_sale(1, vol=4.0),
        make_sale(2, ym=202402, brand="Marca2"),
        make_sale(3, customer=2),
    ]
    ledger = make_df(spark, existing_sales, SALES_SCHEMA)
    customers = make_df(spark, [(1, "Sur", "Bar"), (2, "Sur", "Bar")], CUSTOMERS_SCHEMA)
    incoming_sales = [
        existing_sales[2],
        make_sale(0, ym=202403, vol=2.0),
        make_sale(0, ym=202404, brand="Marca2"),
    ]
    contents = make_sales_workbook(
        [*incoming_sales, make_sale(0, customer=9)]
    ), make_customer_workbook([(1, "Isla", "Bar")])
    workbook_dfs = [
        make_df(spark, make_workbook_records(content), WORKBOOKS_SCHEMA)
        for content in contents
    ]
    run_store = RunStore(spark, str(tmp_path / "runs"))
    run_id = log_forecast_model(
        ledger, customers, run_store, "trial", BoostingParams(iterations=1)
    )

    features = [
        (1, date(2024, 3, 1), "Isla", "Bar", 1.0, 4.0, 1),
        (1, date(2024, 4, 1), "Isla", "Bar", 2.0, 6.0, 0),
    ]
    model = load_model(spark, run_store.model_path(run_id))
    expected = predict_probability(
        model, make_df(spark, features, TRAINING_SCHEMA)
    ).toArrow()
    for _ in range(2):
        tables = ingest_and_score_workbooks(
            ledger, customers, *workbook_dfs, run_store, run_id, str(tmp_path)
        )
        assert_same_rows(tables["scores"], expected)


@pytest.mark.parametrize(
    "query",
    [
        workbooks.carry_extra_columns,
        workbooks.delivery_drift,
        workbooks.version_workbooks,
        models.score_new_deliveries,
    ],
)
def test_empty_tables_return_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
