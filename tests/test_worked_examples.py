"""Test queries against hand-calculated results on a small dataset."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from salescope.operators.slices import Slice
from salescope.plans.serving import read_slice, store_base_table
from salescope.queries import (
    dashboard,
    evaluation,
    features,
    history,
    profiling,
    reports,
)
from salescope.sources.tables import read_inputs
from tests.building import timestamp_at_hour, write_data_folder
from tests.comparing import assert_same_rows

JAN, FEB, MAR = (date(2024, month, 1) for month in (1, 2, 3))

SALES = [
    (1, 1, 202402, "Marca1", "Core", 2.0, 80.0, -20.0, None),
    (2, 1, 202402, "Marca1", "Core", 2.0, 80.0, -20.0, None),  # duplicate
    (3, 1, 202402, "Marca1", "Core", None, 50.0, 50.0, "note"),
    (4, 1, 202401, "Marca1", "Core", 10.0, 3e6, 0.0, None),  # late-arriving record
    (5, 1, 202403, "Marca2", "Core", 12.0, 0.0, None, None),
    (
        6,
        2,
        202401,
        "Marca2",
        "Plus",
        -1.5,
        -30.0,
        0.0,
        None,
    ),  # joins to two customer rows
    (7, None, 202401, "Marca1", None, 1.5, 30.0, -10.0, None),  # null customer key
    (8, 1, 202413, "Marca1", "Plus", 1.0, 100.0, 0.0, None),  # invalid month
]
CUSTOMERS = [
    (1, "Norte", "Tienda"),
    (1, "Norte", "Tienda"),
    (2, "Sur", "Bar"),
    (2, "Sur", None),
]
SCORES = [
    (1, JAN, "m", 1, 0.9),
    (1, FEB, "m", 1, 0.5),
    (1, MAR, "m", 0, 0.5),
    (1, None, "m", 0, 0.1),
    (1, MAR, "m", None, 0.7),
    (2, JAN, "m", 1, 0.2),
]
RUNS = [
    ("a", "e", "param", "depth", "6", None, timestamp_at_hour(0)),
    ("a", "e", "param", "depth", "4", None, timestamp_at_hour(1)),
    ("a", "e", "metric", "roc_auc_score", None, 0.6, timestamp_at_hour(1)),
    ("a", "e", "metric", "roc_auc_score", None, 0.7, timestamp_at_hour(1)),
    ("b", "e", "metric", "roc_auc_score", None, float("nan"), timestamp_at_hour(0)),
    ("c", "e", "metric", "roc_auc_score", None, 0.8, timestamp_at_hour(0)),
]

# Each training row with its scaled discount and volume. Only customer 1 in February has history.
TRAINING = [
    ((1, JAN, "Norte", "Tienda"), 0),
    ((1, FEB, "Norte", "Tienda"), 1),
    ((1, MAR, "Norte", "Tienda"), 0),
    ((2, JAN, "Sur", "Bar"), 0),
]
NON_EMPTY_SLICE_COUNTS = {
    ("Norte", "Tienda", "Marca1"): 3,
    ("Norte", "Tienda", "Marca2"): 1,
    ("Sur", "Bar", "Marca2"): 1,
}

EXPECTED = {
    history.prior_volume: [
        (4, 1, JAN, 10, 0),
        (1, 1, FEB, 2, 10),
        (3, 1, FEB, None, None),
        (7, None, JAN, 1.5, None),
    ],
    history.prior_discount: [
        (4, 1, JAN, 0, 0),
        (1, 1, FEB, 20, 0),
        (3, 1, FEB, 50, 20),
        (7, None, JAN, 10, None),
    ],
    history.sort_history: [
        (1, 4, 1, 202401, "Marca1", 10, 0),
        (2, 1, 1, 202402, "Marca1", 2, -20),
        (3, 3, 1, 202402, "Marca1", None, 50),
        (4, 5, 1, 202403, "Marca2", 12, None),
        (5, 8, 1, 202413, "Marca1", 1, 0),
        (6, 6, 2, 202401, "Marca2", -1.5, 0),
        (7, 7, None, 202401, "Marca1", 1.5, -10),
    ],
    history.brand_history_all_brands: [
        (1, JAN, "Marca1", 0, 0, 1),
        (1, FEB, "Marca1", 0, 10, 1),
        (1, MAR, "Marca1", 70, 12, 0),
        (1, MAR, "Marca2", 0, 0, 1),
        (2, JAN, "Marca2", 0, 0, 1),
    ],
    history.label_leakage_audit: [
        ("original", False, 3, 1, 1 / 3),
        ("original", True, 1, 1, 1),
        ("point_in_time", False, 2, 1, 0.5),
        ("point_in_time", True, 2, 1, 0.5),
    ],
    reports.run_comparison: [
        ("e", "c", *[None] * 8, 0.8, 1),
        ("e", "a", None, None, None, "4", *[None] * 4, 0.7, 2),
        ("e", "b", *[None] * 9, 3),
    ],
    reports.brand_unit_revenue: [
        ("Marca1", 3_000_260, 14.5, 3_000_260 / 14.5),
        ("Marca2", -60, 9, -60 / 9),
    ],
    reports.segment_discount_trend: [
        ("Core", JAN, 1, 0, 0, None, 0, 3e6),
        ("Core", FEB, 2, 2, 0.35, 0.35, 70, 130),
        ("Core", MAR, 1, 0, None, None, 0, 0),
        ("Plus", JAN, 1, 0, 0, None, 0, -30),
    ],
    reports.segment_territory_mix: [
        ("Norte", "Core", 4, 24, 3_000_130, 100 * 3_000_130 / 3_000_230, "Marca1"),
        ("Norte", "Plus", 1, 1, 100, 100 * 100 / 3_000_230, "Marca1"),
        ("Sur", "Plus", 2, -3, -60, 100, "Marca2"),
    ],
    reports.band_distribution: [
        ("vol", "(1-1.5]", 1, 1),
        ("vol", "(1.5-2.5]", 1, 1),
        ("vol", "(2.5-9.5]", 0, 0),
        ("vol", ">9.5", 5, 2),
        ("net_rev", "0", 1, 1),
        ("net_rev", "(0-2.6M]", 4, 4),
        ("net_rev", "(2.6M-3.5M]", 1, 1),
        ("net_rev", "(3.5M-34M]", 0, 0),
        ("net_rev", ">34M", 1, 0),
    ],
    reports.volume_revenue_density: [
        ("(0%-20%]", 2, 0, 1),
        ("0%", 10, 3, 1),
        ("No_Aplica", 12, 0, 1),
        ("0%", -2, -1, 1),
        ("(20%-40%]", 1, 0, 1),
        ("0%", 1, 0, 1),
    ],
    evaluation.metrics_by_slice: [
        ("m", "Norte", "Tienda", 4, 2, 0.75, 3.5 / 4),
        ("m", "Sur", "Bar", 1, 1, 0, None),
    ],
    evaluation.propensity_gains: [
        ("m", 1, 1, 1, 0.9, 0.9, 1, 5 / 3, 0.2, 1 / 3),
        ("m", 3, 2, 1, 0.5, 0.5, 0.5, 5 / 6, 0.6, 2 / 3),
        ("m", 7, 1, 1, 0.2, 0.2, 1, 5 / 3, 0.8, 1),
        ("m", 9, 1, 0, 0.1, 0.1, 0, 0, 1, 1),
    ],
    dashboard.slice_filter_options: [
        ("territory", 1, "Norte", 1, True),
        ("territory", 2, "Sur", 6, False),
        ("territory", 3, None, 7, False),
        ("subchannel", 1, "Tienda", 1, True),
        ("subchannel", 2, "Bar", 6, False),
        ("subchannel", 3, None, 6, False),
        ("brand", 1, "Marca1", 1, True),
        ("brand", 2, "Marca2", 5, False),
    ],
    dashboard.opening_slice: [("Norte", "Tienda", "Marca1", 3, False)],
    dashboard.slice_availability: [
        (
            *slice_key,
            NON_EMPTY_SLICE_COUNTS.get(slice_key, 0),
            slice_key not in NON_EMPTY_SLICE_COUNTS,
        )
        for territory in ("Norte", "Sur")
        for subchannel in ("Tienda", "Bar")
        for slice_key in (
            (territory, subchannel, "Marca1"),
            (territory, subchannel, "Marca2"),
        )
    ],
    profiling.profile_overview: [
        ("sales_ledger", 8, 8, 1, 11, 11 / 64),
        ("customer_master", 4, 3, 1, 1, 1 / 12),
        ("enriched", 8, 10, 0, 14, 14 / 80),
    ],
    features.assemble_linear_features: [
        (*key, *feature)
        for key, scaled in TRAINING
        for feature in (
            (0, "prior_discount", scaled),
            (1, "prior_vol", scaled),
            (2, "territory_Norte", 1) if key[0] == 1 else (3, "territory_Sur", 1),
            (5, "subchannel_Tienda", 1) if key[0] == 1 else (4, "subchannel_Bar", 1),
        )
    ],
    features.assemble_tree_features: [
        (*key, scaled, scaled, *((0, 1) if key[0] == 1 else (1, 0)))
        for key, scaled in TRAINING
    ],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    return write_data_folder(
        tmp_path_factory.mktemp("worked"),
        sales_ledger=SALES,
        customer_master=CUSTOMERS,
        holdout_scores=SCORES,
        run_log=RUNS,
    )


@pytest.fixture(scope="module")
def results(spark, data_dir) -> dict:
    """Map each query to its result future. Run concurrently, as each leaves most cores idle."""
    with ThreadPoolExecutor(4) as pool:
        return {
            q: pool.submit(lambda q=q: q(spark, data_dir).toArrow()) for q in EXPECTED
        }


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_query_returns_expected_rows(results, query):
    assert_same_rows(results[query].result(), EXPECTED[query])


def test_read_slice_pushes_down_filters(spark, data_dir, tmp_path, capsys):
    store_base_table(*read_inputs(spark, data_dir), str(tmp_path))
    slice_df = read_slice(spark, str(tmp_path), Slice("Norte", "Tienda", "Marca1"))
    # February's discounts (20 and 50) each join twice, so the last row's prior sum is 20 + 20 + 50.
    history_df = slice_df.select("seq", "prior_vol", "prior_discount")
    assert_same_rows(history_df, [(4, 0, 0), (1, 10, 90), (3, 10, 90)])
    slice_df.explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "EqualTo(territory,Norte), EqualTo(subchannel,Tienda), EqualTo(brand,Marca1)"
        in plan
    )
    assert "Exchange" not in plan and "sales_ledger" not in plan
