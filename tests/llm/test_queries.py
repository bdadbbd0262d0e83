import zlib
from collections import Counter
from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from salescope.llm import queries
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.llm.brute_force import simhash_components, without_copied_bytes

EXPECTED_SCHEMAS = {
    queries.lattice_likelihood: "held_out:boolean,n_tokens:bigint,n_known:bigint,"
    "train_tokens:bigint,base_score:double,score:double",
    queries.predicted_languages: "held_out:boolean,lang_pred:string,score:double,rejected:boolean",
    queries.bpe_round_trip: "n_tokens:bigint,ids_sha256:string,decoded_sha256:string",
    queries.hashed_shards: "shard:string,depth:int,n_bytes:bigint,text_sha256:string",
    queries.copied_bytes: "n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept_sha256:string",
    queries.packed_sequences: "piece:int,start:bigint,length:bigint,ids_crc32:bigint,"
    "sequence_id:bigint,offset:bigint",
    queries.simhash_components: "fingerprint:string,component_id:bigint",
    queries.exact_duplicates: "keep_id:bigint,group_size:bigint,kept:boolean,text_sha256:string",
    queries.repeated_windows: "n_words:bigint,n_removed:bigint,kept_sha256:string",
}


@pytest.fixture(scope="module")
def table(given_dir) -> pa.Table:
    return pq.read_table(f"{given_dir}/documents.parquet")


@pytest.fixture(scope="module")
def rows(table) -> list[tuple]:
    return [(row["doc_id"], row["text"]) for row in table.to_pylist()]


def digest(content: bytes | str) -> str:
    return sha256(content.encode() if isinstance(content, str) else content).hexdigest()


@pytest.mark.parametrize("query", EXPECTED_SCHEMAS, ids=lambda query: query.__name__)
def test_empty_table_returns_expected_schema_and_no_rows(spark, tmp_path, query):
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()})
    pq.write_table(schema.empty_table(), tmp_path / "documents.parquet")
    result = query(spark, str(tmp_path))
    assert (
        result.schema.simpleString()
        == f"struct<doc_id:bigint,{EXPECTED_SCHEMAS[query]}>"
    )
    assert result.collect() == []


def test_word_count_scores_match_reference_sql(spark, given_dir, table):
    scored_df = queries.lattice_likelihood(spark, given_dir)
    assert_matches_sql(
        scored_df.drop("score"), queries.WORD_COUNT_SCORES_SQL, {"documents": table}
    )


def test_shards_contain_all_documents(spark, given_dir, rows):
    actual = queries.hashed_shards(spark, given_dir).select("doc_id", "text_sha256")
    assert_same_rows(actual, [(doc_id, digest(text)) for doc_id, text in rows])


def test_exact_duplicates_match_reference_sql(spark, given_dir, table):
    actual = queries.exact_duplicates(spark, given_dir)
    assert_matches_sql(actual, queries.EXACT_DUPLICATES_SQL, {"documents": table})


def test_repeated_windows_match_reference_sql(spark, given_dir, table):
    actual = queries.repeated_windows(spark, given_dir)
    assert_matches_sql(actual, queries.REPEATED_WINDOWS_SQL, {"documents": table})


def test_copied_bytes_match_brute_force(spark, given_dir, rows):
    results = without_copied_bytes(rows, 50).elements()
    expected = [
        (*counts, len(spans), digest(kept_bytes))
        for *counts, spans, kept_bytes in results
    ]
    assert_same_rows(queries.copied_bytes(spark, given_dir), expected)


def test_simhash_components_match_brute_force(spark, given_dir, rows):
    components = simhash_components(rows)
    expected = [
        (doc_id, f"{fingerprint % 2**64:016x}", component_id)
        for doc_id, fingerprint, component_id, _ in components
    ]
    assert_same_rows(queries.simhash_components(spark, given_dir), expected)


def test_token_ids_and_pieces_match_tokenizers_library(
    spark, given_dir, rows, tokenizer
):
    digests, checksums = [], []
    for doc_id, text in rows:
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        digests.append(
            (doc_id, len(ids), digest(" ".join(map(str, ids))), digest(decoded))
        )
        for start in range(0, len(ids) + 1, 4096):
            piece = b"".join(
                i.to_bytes(4, "little") for i in [*ids, 1][start : start + 4096]
            )
            checksums.append((doc_id, start, zlib.crc32(piece)))
    assert_same_rows(queries.bpe_round_trip(spark, given_dir), digests)
    packed_df = queries.packed_sequences(spark, given_dir)
    assert_same_rows(packed_df.select("doc_id", "start", "ids_crc32"), checksums)


def test_predicts_languages_of_held_out_documents(spark, given_dir, table):
    labels = {row["doc_id"]: row["lang"] for row in table.to_pylist()}
    predictions = queries.predicted_languages(spark, given_dir).collect()
    assert all(
        r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in predictions
    )
    match_counts = Counter(
        r.lang_pred == labels[r.doc_id] for r in predictions if r.held_out
    )
    assert match_counts[True] > 0.95 * match_counts.total()
    assert sum(row.rejected for row in predictions) < 0.03 * len(labels)
