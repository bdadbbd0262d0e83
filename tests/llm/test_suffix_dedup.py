import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from salescope.llm.arrays import concat_ranges
from salescope.llm.prefix_free import sort_suffixes
from salescope.llm.suffix_dedup import _anchored_runs, remove_duplicate_spans
from salescope.llm.texts import TextBatch
from tests.llm.brute_force import without_copied_bytes
from tests.llm.corpora import (
    make_documents_df,
    preserves_conflicting_columns,
    make_edge_case_rows,
)


def summarise_rows(rows) -> Counter:
    return Counter(
        (
            r.doc_id,
            r.n_bytes,
            r.n_removed,
            tuple(map(tuple, r.removed_spans)),
            bytes(r.kept),
        )
        for r in rows
    )


@given(
    parts=st.lists(
        st.sampled_from([b"a", b"ab", b"\0", b"\xff", b"banana bandana"]), min_size=1
    ),
    trigger_bytes=st.integers(1, 4),
    modulus=st.integers(1, 9),
)
def test_prefix_free_parsing_builds_correct_suffix_array(parts, trigger_bytes, modulus):
    text = b"".join(parts) * 2
    data = np.frombuffer(text, np.uint8)
    suffix_array = sort_suffixes(data, np.arange(len(text)), trigger_bytes, modulus)
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


def test_periodic_text_splits_into_short_runs_covering_all_windows():
    starts, sizes, _ = _anchored_runs(TextBatch(pa.array(["ha " * 50_000])), 50)
    assert sizes.max() <= 50 and concat_ranges(starts, sizes).tolist() == list(
        range(150_000 - 49)
    )


def test_edge_cases_match_brute_force(odd_docs):
    rows = remove_duplicate_spans(odd_docs, block_bytes=50_000).collect()
    assert summarise_rows(rows) == without_copied_bytes(
        make_edge_case_rows(), 50
    ) and preserves_conflicting_columns(rows)


@pytest.mark.parametrize(
    "hot_count", [12, 10**6], ids=["hot_anchors", "no_hot_anchors"]
)
def test_finds_all_duplicate_spans_in_low_entropy_text(spark, hot_count):
    rng = random.Random(0)
    rows = [
        (i // 2, "".join(rng.choices("abé", k=rng.randrange(60)))) for i in range(200)
    ]
    actual = remove_duplicate_spans(
        make_documents_df(spark, rows), length=12, hot_count=hot_count
    )
    assert summarise_rows(actual.collect()) == without_copied_bytes(rows, 12)
