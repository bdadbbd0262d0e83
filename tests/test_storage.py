from pathlib import Path
from unittest.mock import Mock

import pytest

from salescope.schemas import BIGINT, DOUBLE, INT, STRING, SchemaError, schema_of
from salescope.sources import batches
from salescope.sources.batches import BatchTable
from salescope.sources.csv import read_validated_csv, read_csv, write_csv
from salescope.sources.storage import create_temp_dir
from tests.building import make_df
from tests.comparing import assert_same_rows
from tests.failing import Stop, stop_before_marker

NOTES_SCHEMA = schema_of(id=BIGINT, text=STRING, amount=DOUBLE)
KEY_VALUE_SCHEMA = schema_of(key=INT, value=STRING)


def test_csv_round_trip_preserves_free_text_and_numbers(spark, tmp_path):
    # Synthetic strings that commonly break CSV parsers.
    texts = [
        '"',
        '""',
        'a"b"',
        ",",
        "\\",
        'x\\"',
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\n",
        " ",
        " a ",
        "\t",
    ]
    texts += [
        "#x",
        "null",
        "NaN",
        "id,text,amount",
        "text",
        "é é 🎉",
        "a\0b",
        "x" * 50_000,
    ]
    amounts = [0.1, 1e-300, 1.7976931348623157e308, 1 / 3, None]
    rows = [(2**62 + i, text, amounts[i % 5]) for i, text in enumerate(texts)] + [
        (None,) * 3
    ]
    write_csv(
        make_df(spark, [*rows, (0, "", 1.0)], NOTES_SCHEMA).repartition(3),
        str(tmp_path),
    )
    assert_same_rows(
        read_validated_csv(spark, str(tmp_path), NOTES_SCHEMA), [*rows, (0, None, 1.0)]
    )


def test_validated_csv_preserves_leading_zeros_and_accepts_null_column(spark, tmp_path):
    write_csv(make_df(spark, [(9, "stale", 9.0)], NOTES_SCHEMA), str(tmp_path))
    write_csv(make_df(spark, [(1, "007", None)], NOTES_SCHEMA), str(tmp_path))
    assert [dtype for _, dtype in read_csv(spark, str(tmp_path)).dtypes] == [
        "int",
        "int",
        "string",
    ]
    assert_same_rows(
        read_validated_csv(spark, str(tmp_path), NOTES_SCHEMA), [(1, "007", None)]
    )


@pytest.mark.parametrize(
    "text", ["id,text,amount\n1.5,a,1\n", "id,amount,text\n1,1,a\n"]
)
def test_validated_csv_rejects_schema_mismatch(spark, tmp_path, text):
    (tmp_path / "notes.csv").write_text(text)
    with pytest.raises(SchemaError):
        read_validated_csv(spark, str(tmp_path), NOTES_SCHEMA)


def test_batch_upsert_replaces_all_rows_with_matching_keys(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batches, "_BATCHES_PER_SNAPSHOT", 2)
    table = BatchTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, key=["key"])
    assert table.read().isEmpty()
    first_batch = [(1, "a"), (1, "b"), (2, "c"), (2, "d")]
    table.write(make_df(spark, first_batch, KEY_VALUE_SCHEMA), 0)
    table.write(make_df(spark, [(1, "e"), (3, "f")], KEY_VALUE_SCHEMA), 1)
    assert_same_rows(table.read(), [(1, "e"), (2, "c"), (2, "d"), (3, "f")])
    assert_same_rows(table.read(matching=make_df(spark, [(1,)], "key int")), [(1, "e")])

    table.write(make_df(spark, [(2, "g")], KEY_VALUE_SCHEMA), table.next_batch_id())
    assert_same_rows(table.read(), [(1, "e"), (2, "g"), (3, "f")])
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2
    assert_same_rows(table.read(before=1), first_batch)


def test_uncommitted_batch_is_not_visible_until_rewritten(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path / "pairs"), KEY_VALUE_SCHEMA)
    table.write(make_df(spark, [(1, "a")], KEY_VALUE_SCHEMA), 0)
    with stop_before_marker("pairs"), pytest.raises(Stop):
        table.write(make_df(spark, [(1, "lost")], KEY_VALUE_SCHEMA), 1)
    assert_same_rows(table.read(), [(1, "a")])
    table.write(make_df(spark, [(1, "b")], KEY_VALUE_SCHEMA), table.next_batch_id())
    assert_same_rows(table.read(), [(1, "a"), (1, "b")])


def test_temp_dirs_are_unique_and_under_checkpoint_dir(spark):
    first_dir = create_temp_dir(spark, "test")
    second_dir = create_temp_dir(spark, "test")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert first_dir != second_dir and first_dir.startswith(checkpoint_dir)


def test_create_temp_dir_requires_checkpoint_dir_on_cluster():
    session = Mock()
    session.sparkContext.master = "yarn"
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_temp_dir(session, "test")
