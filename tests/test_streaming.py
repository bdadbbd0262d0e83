"""Test that streams match batch results regardless of batching, arrival order and restarts."""

import os
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from salescope.models.boosted import BoostingParams
from salescope.plans.modelling import save_forecast_model
from salescope.plans.scoring import score_next_month
from salescope.queries import streams
from salescope.sources import batches, storage
from salescope.sources.tables import read_customers, read_inputs, stream_table
from salescope.streaming.monitor import start_model_monitor
from salescope.streaming.sales import (
    start_customer_history,
    start_customer_scoring,
    start_enrichment,
    start_territory_summary,
)
from salescope.streaming.workbooks import (
    loaded_sales,
    quarantined_files,
    start_workbook_ingest,
)
from tests.building import (
    make_workbook_records,
    timestamp_at_hour,
    make_edge_case_tables,
    make_sale,
    make_sales_workbook,
    make_workbook,
    write_data_folder,
)
from tests.comparing import assert_same_rows, collect_rows, run_sql
from tests.failing import stop_before_marker


@pytest.fixture
def run_interrupted(spark, tmp_path, monkeypatch):
    """Return a runner that streams rows as three files, failing and replaying the second batch."""
    monkeypatch.setattr(batches, "_BATCHES_PER_SNAPSHOT", 1)

    def run(start, source: str, rows: list[tuple], table: str):
        def run_stream():
            stream = stream_table(spark, str(tmp_path), source, files_per_batch=1)
            return start(stream, str(tmp_path / "out")).result()

        write_data_folder(tmp_path, **{source: rows[0::3]})
        run_stream()
        write_data_folder(tmp_path, **{source: rows[1::3]})
        with stop_before_marker(table), pytest.raises(
            StreamingQueryException, match="Stop"
        ):
            run_stream()
        run_stream()
        # Delete the commit log entry so Spark replays a batch already written to the table.
        for commit_file in ("1", ".1.crc"):
            (tmp_path / "out" / "checkpoint" / "commits" / commit_file).unlink()
        write_data_folder(tmp_path, **{source: rows[2::3]})
        return run_stream()

    return run


def assert_final_state_matches_sql(result, statement: str, data_dir: str) -> None:
    expected = run_sql(statement, data_dir)
    assert_same_rows(result.select(expected.column_names), expected)


@pytest.mark.parametrize(
    ("start", "table", "statement"),
    [
        (start_enrichment, "enriched_sales", streams.STREAM_ENRICH_SALES_SQL),
        (
            start_territory_summary,
            "territory_summary",
            streams.STREAM_TERRITORY_SUMMARY_SQL,
        ),
    ],
    ids=["enrichment", "territory_summary"],
)
def test_customer_join_streams_match_sql(
    spark, odd_dir, run_interrupted, start, table, statement
):
    result = run_interrupted(
        lambda sales, output_dir: start(
            sales, read_customers(spark, odd_dir), output_dir
        ),
        "sales_ledger",
        make_edge_case_tables()["sales_ledger"],
        table,
    )
    assert_final_state_matches_sql(result, statement, odd_dir)


def test_customer_history_matches_sql(odd_dir, run_interrupted):
    sales = make_edge_case_tables()["sales_ledger"]
    result = run_interrupted(
        start_customer_history, "sales_ledger", sales, "customer_history"
    )
    assert_final_state_matches_sql(result, streams.STREAM_CUSTOMER_HISTORY_SQL, odd_dir)


def test_model_monitor_matches_sql(odd_dir, run_interrupted):
    scores = make_edge_case_tables()["holdout_scores"]
    result = run_interrupted(
        start_model_monitor, "holdout_scores", scores, "model_monitor"
    )
    assert_final_state_matches_sql(result, streams.STREAM_MODEL_MONITOR_SQL, odd_dir)


def test_customer_scores_match_batch_scores(spark, odd_dir, run_interrupted, tmp_path):
    (sales, customers), batch_dir = read_inputs(spark, odd_dir), str(tmp_path / "batch")
    save_forecast_model(
        sales, customers, batch_dir, BoostingParams(iterations=2, depth=3)
    )
    result = run_interrupted(
        lambda stream, out: start_customer_scoring(
            stream, customers, f"{batch_dir}/model", out
        ),
        "sales_ledger",
        make_edge_case_tables()["sales_ledger"],
        "customer_scores",
    ).drop("last_month")
    batch_scores = score_next_month(sales, customers, f"{batch_dir}/model", batch_dir)[
        "next_month_scores"
    ]
    assert_same_rows(
        result, batch_scores.join(sales, "customer_id", "semi").select(result.columns)
    )


def test_running_stream_deduplicates_negative_zero_and_uses_rocksdb_state_store(
    spark, tmp_path
):
    write_data_folder(tmp_path, sales_ledger=[make_sale(1, discount=0.0)])
    sales = stream_table(spark, str(tmp_path), "sales_ledger")
    job = start_customer_history(
        sales, str(tmp_path / "out"), interval="100 milliseconds"
    )
    try:
        job.query.processAllAvailable()
        write_data_folder(
            tmp_path / "staged", sales_ledger=[make_sale(2, discount=-0.0)]
        )
        staged_file = tmp_path / "staged" / "sales_ledger.parquet" / "part-0.parquet"
        os.link(staged_file, tmp_path / "sales_ledger.parquet" / "part-1.parquet")
        job.query.processAllAvailable()
    finally:
        job.query.stop()
    assert collect_rows(job.table.read().select("n_sales")) == [(1,)]
    assert "rocksdb" in str(job.query.recentProgress[0])
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_resuming_table_without_checkpoint_raises(spark, odd_dir, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / "model_monitor" / "batch-000000000"))
    with pytest.raises(FileNotFoundError, match="checkpoint"):
        start_model_monitor(
            stream_table(spark, odd_dir, "holdout_scores"), str(tmp_path)
        )


FILES = make_workbook_records(
    make_sales_workbook([make_sale(0, vol=2.0), make_sale(0, vol=None)]),
    make_sales_workbook([make_sale(0, vol=2.0), make_sale(0, vol=None)]),
    make_sales_workbook([]),
    make_workbook({"Hoja1": []}),
    make_workbook({"Base 3": [["Cliente"]]}),
    b"made-up bytes that are no workbook",
)
FILE_RECORDS = [
    (1, "loaded", 2, 2, 200),
    (2, "loaded", 2, 2, 200),
    (3, "loaded", 0, 0, 0),
    (4, "no_sheet", 0, 0, 0),
    (5, "bad_header", 0, 0, 0),
    (6, "unreadable", 0, 0, 0),
]


def test_workbooks_load_exactly_once(spark, run_interrupted, tmp_path):
    records = run_interrupted(start_workbook_ingest, "sales_workbooks", FILES, "files")
    assert_same_rows(records.drop("path", "modified_at", "reason"), FILE_RECORDS)
    loaded = loaded_sales(spark, str(tmp_path / "out")).read()
    assert_same_rows(loaded["file_id", "row_no"], [(1, 2), (1, 3), (2, 2), (2, 3)])
    rejected = quarantined_files(spark, str(tmp_path / "out")).read()
    assert_same_rows(rejected.select("file_id"), [(4,), (5,), (6,)])


def test_folder_ingest_records_each_file_once_without_temp_dir(spark, tmp_path):
    (input_dir := tmp_path / "in").mkdir()
    unscanned_files = [
        (7, "empty.xlsx", timestamp_at_hour(7), b""),
        (8, "_hidden.xlsx", timestamp_at_hour(8), FILES[0][3]),
    ]
    for new_files in (
        FILES,
        unscanned_files,
        [(9, "last.xlsx", timestamp_at_hour(9), FILES[0][3])],
    ):
        for _, name, modified_at, content in new_files:
            (input_dir / name).write_bytes(content)
            os.utime(input_dir / name, (modified_at.timestamp(),) * 2)
        with patch.object(storage, "_shared_folder", side_effect=AssertionError):
            records = start_workbook_ingest(
                str(input_dir), str(tmp_path / "out")
            ).result()
    new_records = [
        (7, "unreadable", 0, 0, 0),
        (8, "unreadable", 0, 0, 0),
        (9, "loaded", 2, 2, 200),
    ]
    assert_same_rows(
        records.drop("path", "modified_at", "reason"), FILE_RECORDS + new_records
    )
    rejected = (
        quarantined_files(spark, str(tmp_path / "out")).read().filter("file_id > 6")
    )
    assert_same_rows(
        rejected.select("reason"), [("it has no bytes",), ("its name is hidden",)]
    )
