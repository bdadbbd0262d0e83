from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from salescope.llm.sharding import assign_shards, write_shards
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import (
    make_documents_df,
    preserves_conflicting_columns,
    make_edge_case_rows,
)


def split_oversized_buckets(
    rows: list[tuple], max_bytes: int, prefix: str = ""
) -> list[tuple]:
    """Assign (doc_id, size, hash bits) rows to shards by recursively splitting on hash prefix."""
    if len(rows) <= 1 or sum(size for _, size, _ in rows) <= max_bytes:
        return [(doc_id, f"s{prefix}", len(prefix), size) for doc_id, size, _ in rows]
    rows_by_bit = {
        bit: [row for row in rows if row[2][len(prefix)] == bit] for bit in "01"
    }
    return [
        r
        for bit in "01"
        for r in split_oversized_buckets(rows_by_bit[bit], max_bytes, prefix + bit)
    ]


def test_only_oversized_buckets_are_split(shuffling_spark):
    docs = make_documents_df(
        shuffling_spark, [(i, "é" * (i % 40)) for i in range(3000)]
    )
    hashed_rows = collect_rows(
        docs.select("doc_id", F.octet_length("text"), F.xxhash64("doc_id", "text"))
    )
    expected = split_oversized_buckets(
        [(i, n + 8, f"{h % 2**64:064b}") for i, n, h in hashed_rows], 200
    )
    assert min(row[2] for row in expected) < 10 < max(row[2] for row in expected)
    assert_same_rows(assign_shards(docs, 200).drop("text"), expected)


def test_duplicate_rows_are_split_across_shards_within_size_limit(spark):
    rows = [(i, "other") if i % 3 else (None, "same") for i in range(600)]
    shards = assign_shards(make_documents_df(spark, rows), 500).groupBy("shard")
    sizes = shards.agg(F.sum("n_bytes"), F.count("*")).collect()
    assert (
        max(size for _, size, _ in sizes) <= 500 and sum(n for _, _, n in sizes) == 600
    )


def test_edge_cases_round_trip_with_one_file_per_shard(odd_docs, tmp_path):
    rows = write_shards(odd_docs, f"{tmp_path}/shards", 20_000).collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(
        make_edge_case_rows()
    )
    assert preserves_conflicting_columns(rows)
    for shard, n_rows in Counter(row.shard for row in rows).items():
        assert (
            n_rows == 1
            or sum(row.n_bytes for row in rows if row.shard == shard) <= 20_000
        )
        assert (
            len(list(Path(tmp_path, "shards", f"shard={shard}").glob("*.parquet"))) == 1
        )


def test_write_shards_fails_if_output_path_exists(spark, tmp_path):
    with pytest.raises(AnalysisException, match="already exists"):
        write_shards(make_documents_df(spark, [(1, "text")]), str(tmp_path))
