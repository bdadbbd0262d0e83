import random
from collections import Counter

import pytest

from salescope.llm import substring_dedup
from salescope.llm.substring_dedup import remove_repeated_windows
from tests.llm.corpora import (
    make_documents_df,
    preserves_conflicting_columns,
    make_edge_case_rows,
    split_words,
)


def expected_summary(rows, window: int) -> Counter:
    def get_ngrams(words):
        return [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]

    counts = Counter(
        ngram for _, text in rows for ngram in get_ngrams(split_words(text))
    )
    results = Counter()
    for doc_id, text in rows:
        words = split_words(text)
        duplicate_starts = [
            i for i, ngram in enumerate(get_ngrams(words)) if counts[ngram] > 1
        ]
        removed_indices = {
            i + offset for i in duplicate_starts for offset in range(window)
        }
        kept_words = tuple(
            word for i, word in enumerate(words) if i not in removed_indices
        )
        results[doc_id, len(words), len(removed_indices), kept_words] += 1
    return results


def summarise_rows(rows) -> Counter:
    return Counter(
        (r.doc_id, r.n_words, r.n_removed, tuple(split_words(r.text))) for r in rows
    )


def test_edge_cases_match_brute_force(odd_docs):
    rows = remove_repeated_windows(odd_docs, block_bytes=20_000).collect()
    assert summarise_rows(rows) == expected_summary(
        make_edge_case_rows(), 35
    ) and preserves_conflicting_columns(rows)
    assert all(
        (row.doc_id, row.text) in make_edge_case_rows()
        for row in rows
        if not row.n_removed
    )


@pytest.mark.parametrize("bytes_per_word", [6, 10**9], ids=["roomy", "saturated"])
def test_results_are_independent_of_sketch_size(spark, monkeypatch, bytes_per_word):
    monkeypatch.setattr(substring_dedup, "_BYTES_PER_WORD", bytes_per_word)
    rng = random.Random(0)
    rows = [
        (i, " ".join(rng.choices("abcdefgh", k=rng.randrange(30)))) for i in range(200)
    ]
    actual = remove_repeated_windows(make_documents_df(spark, rows), window=4)
    assert summarise_rows(actual.collect()) == expected_summary(rows, 4)


def test_preserves_whitespace_outside_removed_spans_and_shuffles_text_once(spark):
    docs = make_documents_df(spark, [(1, " é\n\na  b\tc \nd\r\n"), (2, "z a b c")])
    deduped_df = remove_repeated_windows(docs, window=3)
    rows = sorted(
        (row.text, [tuple(span) for span in row.removed_spans])
        for row in deduped_df.collect()
    )
    assert rows == [(" é\n\nd\r\n", [(5, 13)]), ("z ", [(2, 7)])]
    final_plan = (
        deduped_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert final_plan.count("SPARK_PARTITION_ID") == 1


def test_results_are_unchanged_after_shuffle_output_loss(spark, odd_docs):
    scala_sc = spark.sparkContext._jsc.sc()
    deduped_df = remove_repeated_windows(odd_docs.select("doc_id", "text"))
    first_shuffle_id = scala_sc.newShuffleId() + 1
    expected = summarise_rows(deduped_df.collect())
    shuffle_ids = range(first_shuffle_id, scala_sc.newShuffleId())
    assert len(shuffle_ids) > 3
    for shuffle_id in shuffle_ids:
        scala_sc.env().mapOutputTracker().unregisterAllMapAndMergeOutput(shuffle_id)
        assert summarise_rows(deduped_df.collect()) == expected
