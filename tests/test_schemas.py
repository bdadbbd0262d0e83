import pytest

from salescope.schemas import (
    CUSTOMERS_SCHEMA,
    DOUBLE,
    SchemaError,
    enforce_schema,
    schema_of,
)
from tests.building import make_df
from tests.comparing import collect_rows


def test_upcasts_narrower_types_and_preserves_extra_columns(spark):
    schema = "customer_id int, territory string, subchannel string, owner string"
    conformed = enforce_schema(
        make_df(spark, [(1, "a", "b", "c")], schema), CUSTOMERS_SCHEMA, "customers"
    )
    assert dict(conformed.dtypes)["customer_id"] == "bigint"
    assert collect_rows(conformed) == [(1, "a", "b", "c")]


def test_reports_all_schema_errors_together(spark):
    error_pattern = "customer_id is string, not bigint.*subchannel is missing"
    with pytest.raises(SchemaError, match=error_pattern):
        enforce_schema(
            make_df(spark, [], "customer_id string, territory string"),
            CUSTOMERS_SCHEMA,
            "customers",
        )


def test_converts_nan_to_null(spark):
    df = make_df(spark, [(float("nan"),), (1.0,)], "x double")
    assert collect_rows(enforce_schema(df, schema_of(x=DOUBLE), "values")) == [
        (None,),
        (1.0,),
    ]
