import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from salescope.llm.components import connected_components
from salescope.llm.gray_index import GrayIndex, gray_rank
from salescope.llm.simhash import (
    _cells,
    drop_near_duplicates,
    link_fingerprints,
    near_duplicates,
)
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.brute_force import (
    close_pairs,
    simhash_components,
    min_reachable_nodes,
    signed,
)
from tests.llm.corpora import (
    make_documents_df,
    preserves_conflicting_columns,
    make_edge_case_rows,
    make_random_text,
)


def make_clustered_fingerprints(n: int) -> list[int]:
    """Generate clusters by random bit flips, plus a third that differ only in the low 20 bits."""
    rng = random.Random(0)
    fingerprints = [rng.getrandbits(64) for _ in range(n // 10)]
    while len(fingerprints) < 2 * n // 3:
        flipped_bits = rng.sample(range(64), rng.randint(1, 5))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    return sorted({*fingerprints, *(rng.getrandbits(20) for _ in range(n // 3))})


def test_adjacent_gray_codes_differ_by_one_bit():
    codes = np.arange(256, dtype=np.uint64) << np.uint64(56)
    sorted_codes = codes[np.argsort(gray_rank(codes))]
    assert (np.bitwise_count(sorted_codes[1:] ^ sorted_codes[:-1]) == 1).all()


@pytest.mark.parametrize(
    ("size", "distance"), [(1, 3), (2, 64), (17, 9), (700, 0), (700, 3)]
)
def test_gray_index_close_pairs_match_brute_force(size, distance):
    fingerprints = make_clustered_fingerprints(700)[:size]
    index = GrayIndex(np.array(fingerprints * 2, np.uint64))
    pair_indices = np.hstack([np.stack(batch) for batch in index.close_pairs(distance)])
    actual = np.sort(index.fingerprints[pair_indices], axis=0).T.tolist()
    assert sorted(map(tuple, actual)) == close_pairs(fingerprints, distance)


def test_splitting_oversized_cells_preserves_connectivity(shuffling_spark):
    fingerprints = list(map(signed, make_clustered_fingerprints(900)))
    df = shuffling_spark.createDataFrame(pa.table({"fingerprint": fingerprints}))
    edges = collect_rows(link_fingerprints(df, cell_capacity=8))
    assert min_reachable_nodes(fingerprints, edges) == min_reachable_nodes(
        fingerprints, close_pairs(fingerprints)
    )


def test_cells_do_not_exceed_capacity(spark):
    df = spark.range(1024).toDF("fingerprint")
    assert (
        max(Counter(cell for _, cell in collect_rows(_cells(df, 4, 100))).values())
        <= 100
    )


def test_connected_components_handles_path_and_star_graphs(spark):
    chain = random.Random(0).sample(range(20), 20)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((500, leaf) for leaf in range(100, 400)),
    ]
    edges_df = spark.createDataFrame(
        pa.table(list(map(list, zip(*edges, strict=True))), ["a", "b"])
    )
    roots = min_reachable_nodes({node for edge in edges for node in edge}, edges)
    assert_same_rows(
        connected_components(edges_df), [(n, r) for n, r in roots.items() if n != r]
    )


def test_edge_cases_match_brute_force(odd_docs):
    assert_same_rows(
        near_duplicates(odd_docs),
        [row[:3] for row in simhash_components(make_edge_case_rows())],
    )


def test_keeps_one_unmodified_row_per_component(odd_docs):
    deduped_df = drop_near_duplicates(odd_docs)
    rows = deduped_df.collect()
    assert deduped_df.columns == odd_docs.columns and preserves_conflicting_columns(
        rows
    )
    components = {row[2:] for row in simhash_components(make_edge_case_rows())}
    assert Counter(row.doc_id for row in rows) == Counter(
        doc_id for doc_id, _ in components
    )
    assert all((row.doc_id, row.text) in make_edge_case_rows() for row in rows)


def test_deduplicates_large_groups_of_exact_and_near_duplicates(shuffling_spark):
    original = make_random_text(300, 0)
    rows = [(7, make_random_text(20, 1))] * 200 + [
        (100 + i, f"{original} tail{i}") for i in range(200)
    ]
    rows += [(i, make_random_text(20, i)) for i in range(1000, 1200)]
    texts = dict(rows)
    component_ids = {row[2] for row in simhash_components(rows)}
    deduped_df = drop_near_duplicates(make_documents_df(shuffling_spark, rows))
    assert_same_rows(deduped_df, [(doc_id, texts[doc_id]) for doc_id in component_ids])
