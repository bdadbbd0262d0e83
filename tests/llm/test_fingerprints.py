import pyarrow as pa
import xxhash

from salescope.llm.fingerprints import (
    WIDTH,
    compare_fingerprints,
    compare_versions,
    fingerprint,
)
from tests.llm.corpora import (
    preserves_conflicting_columns,
    make_edge_case_rows,
    make_random_text,
    with_conflicting_columns,
)


def digests(text: str | None) -> set[int]:
    paragraphs = {line.strip() for line in (text or "").encode().split(b"\n")} - {b""}
    return {
        int.from_bytes(xxhash.xxh64_digest(line, 42), signed=True)
        for line in paragraphs
    }


def make_version_pairs_df(spark, pairs):
    old, new = zip(*pairs, strict=True)
    return spark.createDataFrame(pa.table({"old": old, "new": new})).repartition(2)


def test_compare_versions_recovers_exact_paragraph_diff(spark):
    texts = [text for _, text in make_edge_case_rows()]
    pairs = [
        *zip(texts, texts[1:], strict=False),
        ("a\r\nb\n\nb", " b\na"),
        ("a\nb", "a\nc"),
    ]
    result = compare_versions(
        with_conflicting_columns(make_version_pairs_df(spark, pairs)), "old", ["new"]
    )
    rows = result.collect()
    assert len(rows) == len(pairs) and preserves_conflicting_columns(rows)
    for row in rows:
        old = digests(row.old)
        new = digests(row.new)
        diff = row.new_difference
        assert (diff.removed, diff.added) == (sorted(old - new), sorted(new - old))
        assert diff.likeness == (len(old & new) / len(old | new) if old | new else 1)
        assert (row.old_fingerprint == row.new_fingerprint) == (old == new)
        assert (
            3 * diff.width >= len(old ^ new)
            and len(row.old_fingerprint.split()) <= 3 * WIDTH
        )
    assert {row.new_difference.width > WIDTH for row in rows} == {False, True}
    assert "Python" not in result._jdf.queryExecution().executedPlan().toString()


def test_stored_fingerprints_recover_small_diff_of_long_text(spark):
    long_text = make_random_text(10_000, 0)
    edited_text = "A new first line\n" + long_text.rpartition("\n")[0]
    fingerprints = make_version_pairs_df(
        spark, [(long_text, edited_text), (long_text, None)]
    ).select(fingerprint("old").alias("old"), fingerprint("new").alias("new"))
    result = spark.createDataFrame(fingerprints.toArrow()).select(
        compare_fingerprints("old", "new")
    )
    incomplete_diff, complete_diff = sorted(
        (row[0] for row in result.collect()), key=lambda d: d.complete
    )
    assert complete_diff.complete and not incomplete_diff.complete
    assert set(complete_diff.removed) == digests(long_text) - digests(edited_text)
    assert set(complete_diff.added) == digests("A new first line")
