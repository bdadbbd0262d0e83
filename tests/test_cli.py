import pytest

from salescope.cli import main
from salescope.queries.history import TRAINING_TABLE_SQL
from tests.building import make_customer_workbook, make_sale, make_sales_workbook
from tests.comparing import assert_matches_sql, collect_rows


def test_export_train_and_score_end_to_end(spark, odd_dir, tmp_path):
    main(["export-table", f"--data={odd_dir}", f"--output={tmp_path}"])
    main(
        ["train-boosted", f"--data={odd_dir}", f"--output={tmp_path}", "--iterations=1"]
    )
    path_args = [
        f"--table={tmp_path}/base_table",
        f"--model={tmp_path}/model",
        f"--output={tmp_path}",
    ]
    main(["score-slice", *path_args, "--territory=Sur", "--subchannel=Mayorista"])

    def read_output(name: str):
        return spark.read.parquet(str(tmp_path / name))

    assert_matches_sql(read_output("training_table"), TRAINING_TABLE_SQL, odd_dir)
    test_df = read_output("scores").filter("split = 'test'")
    assert sum(read_output("confusion_matrix").first()) == test_df.count()
    assert read_output("monthly_rates").count() == 6


def test_explore_reads_workbook_directories(spark, tmp_path):
    contents = {
        "sales": make_sales_workbook([make_sale(0)]),
        "customers": make_customer_workbook([(1, "N", "B")]),
    }
    for name, content in contents.items():
        (tmp_path / name).mkdir()
        (tmp_path / name / "book.XLSX").write_bytes(content)
    main(
        ["explore", *(f"--{name}={tmp_path / name}" for name in (*contents, "output"))]
    )
    report = spark.read.parquet(str(tmp_path / "output" / "territory_summary"))
    assert collect_rows(report)[0][:3] == ("N", "B", 1)


def test_reports_missing_required_option(capsys):
    with pytest.raises(SystemExit):
        main(["profile", "--data=somewhere"])
    assert "--output" in capsys.readouterr().err
