import re
from collections import Counter, defaultdict
from hashlib import sha256

from salescope.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    make_documents_df,
    nulls_last_key,
    preserves_conflicting_columns,
    make_edge_case_rows,
)


def group_by_digest(rows) -> dict[str, list]:
    groups = defaultdict(list)
    for doc_id, text in sorted(rows, key=lambda row: nulls_last_key(row[0])):
        normalised = re.sub(r"[\x20\x09-\x0D]+", " ", text or "")
        groups[sha256(normalised.encode()).hexdigest()].append((doc_id, text))
    return groups


def expected_report(rows) -> list[tuple]:
    return [
        (doc_id, group[0][0], len(group), index == 0, digest)
        for digest, group in group_by_digest(rows).items()
        for index, (doc_id, _) in enumerate(group)
    ]


def test_duplicate_groups_match_brute_force(odd_docs):
    assert_same_rows(exact_duplicates(odd_docs), expected_report(make_edge_case_rows()))


def test_handles_saturated_bloom_filter_and_skewed_group(shuffling_spark):
    rows = [(i, "copy" if i % 3 == 0 else f"text {i % 1700}") for i in range(3000)]
    actual = exact_duplicates(
        make_documents_df(shuffling_spark, rows), max_filter_bytes=8
    )
    assert_same_rows(actual, expected_report(rows))


def test_dedup_keeps_one_unmodified_row_per_text(odd_docs):
    deduped = drop_exact_duplicates(odd_docs)
    rows = deduped.collect()
    assert deduped.columns == odd_docs.columns and preserves_conflicting_columns(rows)
    expected = [group[0] for group in group_by_digest(make_edge_case_rows()).values()]
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(expected)
