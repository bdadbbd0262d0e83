import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from salescope.sources.storage import materialize
from tests.llm.corpora import (
    SYLLABLES,
    preserves_conflicting_columns,
    make_random_text,
    with_conflicting_columns,
)

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "n_chars": pa.int64(),
    }
)


def test_each_stage_drops_expected_rows_and_preserves_clean_documents(spark):
    languages = sorted(SYLLABLES) * 10
    clean_rows = [
        (i, make_random_text(60, i, language), language)
        for i, language in enumerate(languages)
    ]
    clean_rows += [
        (None, make_random_text(60, 40), None),
        (0, make_random_text(60, 41), "aa"),
        (50, make_random_text(5000, 42), "aa"),
    ]
    shared_passage = make_random_text(60, 43)
    unique_prefix = make_random_text(200, 44) + " unique\n"
    dirty_rows = [
        (100, None, "aa"),
        (101, "12 345 ...", None),
        (110, clean_rows[3][1].replace(" ", "  "), "aa"),
        clean_rows[4],
        (120, clean_rows[-1][1] + " more", "aa"),
        (130, unique_prefix + shared_passage, "aa"),
        (131, shared_passage, "aa"),
    ]
    records = [
        (i, text, lang, text and len(text)) for i, text, lang in clean_rows + dirty_rows
    ]
    table = pa.table(list(map(list, zip(*records, strict=True))), schema=SCHEMA)
    docs = with_conflicting_columns(spark.createDataFrame(table))

    expected_dtypes = docs.dtypes
    expected_ids = [doc_id for doc_id, *_ in records]
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES[:-1], [(100, 101), (110, 4), (120,), (131,)], strict=True
    ):
        docs = materialize(stage(spark, docs, "unused"))
        rows = docs.collect()
        for doc_id in dropped_ids:
            expected_ids.remove(doc_id)
        assert sorted(str(row.doc_id) for row in rows) == sorted(map(str, expected_ids))
        assert docs.dtypes == expected_dtypes and preserves_conflicting_columns(rows)
    assert {row[:4] for row in rows} == {
        *records[: len(clean_rows)],
        (130, unique_prefix, "aa", len(unique_prefix)),
    }

    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, "unused").collect()
    assert sorted(str(row.doc_id) for row in pieces if row.piece == 0) == sorted(
        map(str, expected_ids)
    )


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    pq.write_table(SCHEMA.empty_table(), tmp_path / "documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
