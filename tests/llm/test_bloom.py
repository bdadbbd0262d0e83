import pytest
from pyspark.sql import functions as F

from salescope.llm.bloom import (
    MAX_FILTER_BYTES,
    split_match_candidates,
    split_duplicate_candidates,
)


def test_unique_rows_are_not_shuffled(spark):
    keys = spark.range(0, 21_000, 1, 4).select((F.col("id") % 20_000).alias("key"))
    unique, candidates = split_duplicate_candidates(keys, "key")
    assert "Exchange" not in unique._jdf.queryExecution().executedPlan().toString()
    n_duplicates, n_candidates = candidates.agg(
        F.count_if(F.col("key") < 1000), F.count("*")
    ).first()
    assert n_duplicates == 2000 and n_candidates < 2200


@pytest.mark.parametrize(
    ("n_listed", "filter_bytes", "most_suspects"),
    [(1000, MAX_FILTER_BYTES, 1100), (1000, 8, 20_000), (0, MAX_FILTER_BYTES, 0)],
    ids=["roomy", "saturated", "empty"],
)
def test_match_candidates_have_no_false_negatives(
    spark, n_listed, filter_bytes, most_suspects
):
    keys = spark.range(0, 20_000, 1, 4)
    lookup_keys = spark.range(n_listed)
    unmatched, candidates = split_match_candidates(
        keys, "id", lookup_keys, filter_bytes
    )
    assert "Exchange" not in unmatched._jdf.queryExecution().executedPlan().toString()
    n_matches, n_candidates = candidates.agg(
        F.count_if(F.col("id") < n_listed), F.count("*")
    ).first()
    assert n_matches == n_listed and n_candidates <= most_suspects
    assert unmatched.count() + n_candidates == 20_000
