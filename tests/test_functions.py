from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from salescope.functions.bands import discount_band, revenue_band, volume_band
from salescope.functions.columns import seeded_uniform
from salescope.functions.discounts import discount_rate, zero_to_null
from salescope.functions.months import format_month, parse_month
from salescope.functions.parsing import parse_as
from salescope.schemas import BIGINT, DATE, DOUBLE, INT, STRING
from tests.building import make_df
from tests.comparing import collect_rows


def assert_maps(spark, expression, input_type, expected):
    input_df = make_df(spark, [(value,) for value in expected], f"x {input_type}")
    assert dict(collect_rows(input_df.select("x", expression.alias("y")))) == expected


def test_volume_band_is_upper_inclusive_and_defaults_to_top_band(spark):
    in_range = {
        1.25: "(1-1.5]",
        1.5: "(1-1.5]",
        2.5: "(1.5-2.5]",
        9.5: "(2.5-9.5]",
        9.75: ">9.5",
    }
    out_of_range = [1.0, 0.0, -1.0, None]
    assert_maps(
        spark,
        volume_band("x"),
        "double",
        in_range | dict.fromkeys(out_of_range, ">9.5"),
    )
    assert_maps(
        spark,
        volume_band("x", strict=True),
        "double",
        in_range | dict.fromkeys(out_of_range),
    )


def test_revenue_band_has_separate_band_for_zero(spark):
    in_range = {
        0.0: "0",
        1.0: "(0-2.6M]",
        2.6e6: "(0-2.6M]",
        3.5e6: "(2.6M-3.5M]",
        34e6: "(3.5M-34M]",
        34e6 + 1: ">34M",
    }
    assert_maps(
        spark, revenue_band("x"), "double", in_range | {-1.0: ">34M", None: ">34M"}
    )
    assert_maps(
        spark,
        revenue_band("x", strict=True),
        "double",
        in_range | {-1.0: None, None: None},
    )


def test_discount_bands_cover_zero_to_one(spark):
    expected = {
        0.0: "0%",
        0.2: "(0%-20%]",
        0.4: "(20%-40%]",
        0.6: "(40%-60%]",
        0.8: "(60%-80%]",
        1.0: "(80%-100%]",
        **dict.fromkeys([-0.1, 1.1, None], "No_Aplica"),
    }
    assert_maps(spark, discount_band("x"), "double", expected)


def test_discount_rate_ignores_sign_and_is_null_for_zero_denominator(spark):
    assert_maps(
        spark,
        discount_rate("x", F.lit(80.0)),
        "double",
        {-20: 0.2, 20: 0.2, None: None},
    )
    assert_maps(
        spark, discount_rate("x", F.lit(-5.0)), "double", {-5.0: None, 0.0: 0.0}
    )
    assert_maps(spark, zero_to_null("x"), "double", {0.0: None, 0.5: 0.5})


def test_parse_month_accepts_only_valid_yyyymm(spark):
    valid = {
        202401: date(2024, 1, 1),
        202412: date(2024, 12, 1),
        999912: date(9999, 12, 1),
    }
    invalid = dict.fromkeys([202313, 202400, 2024, 0, -202401, 20240101, 99912, None])
    assert_maps(spark, parse_month("x"), "int", valid | invalid)
    assert_maps(spark, format_month(parse_month("x")), "int", {202403: "2024-03"})


def test_strict_parsing_raises_on_invalid_month(spark):
    assert_maps(
        spark,
        parse_month("x", strict=True),
        "int",
        {202401: date(2024, 1, 1), None: None},
    )
    with pytest.raises(SparkRuntimeException, match="202313"):
        make_df(spark, [(202313,)], "ym int").select(parse_month(strict=True)).collect()


@pytest.mark.parametrize(
    ("data_type", "fitting", "unfit"),
    [
        (
            DOUBLE,
            {"1.5": 1.5, " -2 ": -2.0, "1E3": 1e3, ".5": 0.5},
            ["NaN", "inf", "1d", "1e999"],
        ),
        (
            BIGINT,
            {"9007199254740993": 2**53 + 1, "12.0": 12, "4.000000777E9": 4_000_000_777},
            ["1.5", "9223372036854775808", "1e-999", "s/d"],
        ),
        (INT, {"202401": 202401}, ["4000000777", "-", "1,5"]),
        (
            DATE,
            dict.fromkeys(["2024-02-01", "2024-02-01 00:00:00"], date(2024, 2, 1)),
            ["45323"],
        ),
        (STRING, {" 007": " 007"}, []),
    ],
)
def test_parse_as_returns_null_for_invalid_values(spark, data_type, fitting, unfit):
    assert_maps(
        spark,
        parse_as("x", data_type),
        "string",
        fitting | dict.fromkeys([*unfit, None]),
    )


def test_seeded_uniform_is_uniform_and_uncorrelated_across_seeds(spark):
    samples = (
        spark.range(20_000)
        .select(*(seeded_uniform(["id"], seed) for seed in (0, 1)))
        .toPandas()
    )
    assert 0 <= samples.min().min() and samples.max().max() < 1
    assert samples.quantile(0.2).tolist() == pytest.approx([0.2, 0.2], abs=0.01)
    assert abs(samples.corr().iloc[0, 1]) < 0.03
