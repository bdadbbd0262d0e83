import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from salescope.plans.exploration import explore_workbooks
from salescope.plans.export import export_base_table_from_workbooks
from salescope.plans.ingest import (
    ingest_workbooks,
    merge_sales_workbooks,
    upsert_customer_workbooks,
)
from salescope.queries import streams, workbooks
from salescope.queries.history import ABT_EXPORT_SQL
from salescope.queries.reports import (
    BRAND_SHARE_SQL,
    CUSTOMER_MONTH_COUNTS_SQL,
    SEGMENT_SHARE_SQL,
    TERRITORY_SUMMARY_SQL,
)
from salescope.schemas import CUSTOMERS_SCHEMA, SALES_SCHEMA, WORKBOOKS_SCHEMA
from salescope.sources.folders import open_workbooks, read_excel
from salescope.sources.workbooks import (
    CUSTOMER_LAYOUT,
    SALES_LAYOUT,
    audit_sheets,
    scan_sheets,
)
from salescope.sources.xlsx import Workbook
from tests.brute_force import parse_workbook_cells
from tests.building import (
    CUSTOMER_HEADER,
    SALES_HEADER,
    make_customer_workbook,
    make_workbook_records,
    make_df,
    timestamp_at_hour,
    make_edge_case_customers,
    make_edge_case_sales,
    make_sale,
    make_sales_workbook,
    make_sheet_xml,
    make_workbook,
)
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows
from tests.failing import Stop, stop_before_marker
from tests.workbook_rows import (
    ROWS_PER_FILE,
    to_ledger_tables,
    expected_rows,
    read_workbooks_as_ledger,
    read_input_rows,
)


def with_seq(df):
    seq = F.col("file_id") * ROWS_PER_FILE + F.col("row_no")
    return df.select(seq.alias("seq"), "*").drop("file_id", "row_no")


def test_reads_all_cell_types():
    shared_strings_xml = (
        "<si><r><t>Mar</t></r><r><rPr><b/></rPr><t>ca1</t></r><rPh><t>hint</t></rPh></si>"
        "<si><t></t></si><si><t>a_x000D_b _x005F_x000D_</t></si>"
    )
    rows_xml = (
        '<row r="2"><c r="A2" t="s"><v>0</v></c><c r="AB2"><f>1+1</f><v>2</v></c></row>'
        '<row r="3"><c r="A3" t="s"><v>1</v></c><c r="B3" t="e"><v>#N/A</v></c><c r="C3"/></row>'
        '<row><c t="str"><f>A1</f><v>x</v></c><c/><c t="s"><v>2</v></c><c><f>A1</f></c></row>'
    )
    assert list(
        Workbook(make_workbook({"Data": rows_xml}, shared_strings_xml)).rows("Data")
    ) == [
        (2, {1: "Marca1", 28: "2"}),
        (4, {1: "x", 3: "a\rb _x000D_"}),
    ]


@pytest.fixture(scope="module")
def mixed_files() -> list[tuple]:
    """Return one valid workbook followed by synthetic files, each malformed in a different way."""
    header = ["nr", "note", "Cliente", "ym", "brand", "segment", "vol", "desc"]
    body = [
        [5, None, "7", 202401.0, 12, " a ", "1.5", "s/d"],
        [],
        [None, "just a note"],
        ["", ""],
    ]
    valid_workbook = make_workbook({"Portada": [["cover"]], "Base 3": [header, *body]})
    return make_workbook_records(
        valid_workbook,
        valid_workbook[:-40],
        make_workbook({"Hoja1": [SALES_HEADER, make_sale(0)[1:]]}),
        make_workbook({"Base 3": [SALES_HEADER[1:]]}),
        make_workbook({"Base 3": [[], SALES_HEADER]}),
        make_workbook(
            {
                "Base 3": make_sheet_xml([SALES_HEADER, *[make_sale(0)[1:]] * 500])
                + "<row"
            }
        ),
        b"",
    )


@pytest.mark.parametrize("source", ["table", "folder"])
def test_ingest_quarantines_invalid_files_and_is_idempotent(
    spark, mixed_files, tmp_path, source
):
    (tmp_path / "in" / "50% + más").mkdir(parents=True)
    for _, name, modified_at, content in mixed_files:
        (path := tmp_path / "in" / "50% + más" / name).write_bytes(content)
        os.utime(path, (modified_at.timestamp(),) * 2)
    files = (
        make_df(spark, mixed_files, WORKBOOKS_SCHEMA)
        if source == "table"
        else str(tmp_path / "in")
    )

    for _ in range(2):
        loaded = ingest_workbooks(files, str(tmp_path / "out"), SALES_LAYOUT, "Base 3")
        assert_same_rows(
            loaded["rows"],
            [(1, 2, 7, 202401, "12", " a ", 1.5, 5, None, None), (1, 4, *[None] * 8)],
        )
    rejected = {row.file_id: row for row in loaded["rejected_files"].collect()}
    assert {file_id: row.status for file_id, row in rejected.items()} == {
        **dict.fromkeys([2, 6, 7], "unreadable"),
        3: "no_sheet",
        **dict.fromkeys([4, 5], "bad_header"),
    }
    assert rejected[4].reason == "row 1 lacks Cliente" and rejected[7].path.endswith(
        "año 7.xlsx"
    )


def test_booleans_are_not_parsed_as_numbers_and_formula_text_is_unescaped(
    spark, tmp_path
):
    cells_xml = '<c t="b"><v>1</v></c>' * 7 + '<c t="str"><f>A1</f><v>a_x000D_b</v></c>'
    content = make_workbook(
        {"Base 3": f"{make_sheet_xml([SALES_HEADER])}<row>{cells_xml}</row>"}
    )
    files = make_df(spark, make_workbook_records(content), WORKBOOKS_SCHEMA)
    loaded = ingest_workbooks(files, str(tmp_path), SALES_LAYOUT, "Base 3")
    assert collect_rows(loaded["rows"]) == [
        (1, 2, None, None, "TRUE", "TRUE", None, None, None, "a\rb")
    ]


def test_every_file_in_folder_is_loaded_or_quarantined(spark, tmp_path):
    def make_workbook_with_row(row_xml: str) -> bytes:
        return make_workbook({"Base 3": make_sheet_xml([SALES_HEADER]) + row_xml})

    # The last three files are deliberately malformed.
    contents = {
        "a.xlsx": make_sales_workbook([make_sale(0, customer=1)]),
        "_b.xlsx": make_sales_workbook([make_sale(0, customer=2)]),
        ".late/c.xlsx": make_sales_workbook([make_sale(0, customer=3)]),
        "_empty.xlsx": b"",
        "tall.xlsx": make_workbook_with_row(
            '<row r="99999999999"><c><v>1</v></c></row>'
        ),
        "wide.xlsx": make_workbook_with_row(
            '<row><c r="AAAAAAAAA2"><v>1</v></c></row>'
        ),
    }
    (tmp_path / "in" / ".late").mkdir(parents=True)
    for hour, (name, content) in enumerate(contents.items()):
        (tmp_path / "in" / name).write_bytes(content)
        os.utime(tmp_path / "in" / name, (timestamp_at_hour(hour).timestamp(),) * 2)
    loaded = ingest_workbooks(
        str(tmp_path / "in"), str(tmp_path / "out"), SALES_LAYOUT, "Base 3"
    )
    assert_same_rows(loaded["rows"]["file_id", "customer_id"], [(1, 1), (2, 2), (3, 3)])
    rejected = sorted(loaded["rejected_files"].collect())
    assert [row.path.rpartition("/")[2] for row in rejected] == list(contents)[3:]
    assert {row.status for row in rejected} == {"unreadable"}


def test_folder_scan_parses_workbooks_without_shuffling_content(spark, tmp_path):
    for i in range(200):
        (tmp_path / f"delivered-{i}.xlsx").write_bytes(
            make_sales_workbook([make_sale(0)])
        )
    source = open_workbooks(str(tmp_path))
    records = source.identified(scan_sheets(source.files, SALES_LAYOUT, "Base 3"))
    plan = records._jdf.queryExecution().executedPlan().toString()
    downstream, _, upstream = plan.partition("MapInArrow")
    assert (
        "content" not in downstream
        and "content" in upstream
        and "Exchange" not in upstream
    )
    assert (
        len(set(re.findall(r"delivered-\d+", plan))) < 200
    ), "the plan must not list all paths"


def test_sheet_audit_counts_rows_regardless_of_header(spark, mixed_files):
    assert_same_rows(
        audit_sheets(make_df(spark, mixed_files, WORKBOOKS_SCHEMA), SALES_LAYOUT),
        [
            (1, 1, "Portada", False, 0),
            (1, 2, "Base 3", True, 2),
            (3, 1, "Hoja1", True, 1),
            (4, 1, "Base 3", False, 0),
            (5, 1, "Base 3", False, 1),
            *[(file_id, 0, None, False, 0) for file_id in (2, 6, 7)],
        ],
    )


def test_read_excel_infers_schema_across_files(spark, tmp_path):
    sheets = {
        "a.xlsx": [["id", "vol.", "code", "id"], [1, 2, 7, "shadowed"]],
        "b.xlsx": [["vol.", "id", "code", "extra"], [0.5, "2", "s/d"]],
    }
    for name, rows in sheets.items():
        (tmp_path / name).write_bytes(make_workbook({name: rows}))
    df = read_excel(spark, str(tmp_path)).drop("file_id", "row_no")
    assert (
        df.schema.simpleString()
        == "struct<id:bigint,vol.:double,code:string,extra:string>"
    )
    assert_same_rows(df, [(1, 2, "7", None), (2, 0.5, "s/d", None)])


def test_column_counts_match_reference_parser(spark, given_dir):
    file_counts = Counter()
    value_counts = Counter()
    numeric_counts = Counter()
    for source, table in (
        ("sales", "sales_workbooks"),
        ("customers", "customer_workbooks"),
    ):
        for *_, content in read_input_rows(given_dir, table):
            rows = (parse_workbook_cells(content) or {}).get("Base 3", {})
            for letter, header in rows.pop(1, {}).items():
                texts = [row[letter] for row in rows.values() if letter in row]
                file_counts[source, header] += 1
                value_counts[source, header] += len(texts)
                numeric_counts[source, header] += sum(
                    bool(re.fullmatch(r"-?[\d.]+", t)) for t in texts
                )
    assert_same_rows(
        workbooks.workbook_column_census(spark, given_dir).drop(
            "position", "data_type"
        ),
        [
            (*key, file_counts[key], value_counts[key], numeric_counts[key])
            for key in file_counts
        ],
    )


def test_ingest_matches_reference_parser(spark, given_dir):
    sales = expected_rows(given_dir, "sales_workbooks", SALES_LAYOUT, "Base 3")
    customers = expected_rows(given_dir, "customer_workbooks", CUSTOMER_LAYOUT, None)
    assert_same_rows(workbooks.ingest_sales_workbooks(spark, given_dir), sales)
    assert_same_rows(workbooks.ingest_customer_workbooks(spark, given_dir), customers)

    totals = []
    for file_id, *_ in read_input_rows(given_dir, "sales_workbooks"):
        file_rows = [row for row in sales if row[0] == file_id]
        totals.append(
            (
                file_id,
                len(file_rows),
                *(sum(row[i] or 0 for row in file_rows) for i in (6, 7)),
            )
        )
    assert_same_rows(
        streams.stream_workbook_ingest(spark, given_dir).drop("status"), totals
    )


def test_sheet_audit_matches_reference_parser(spark, given_dir):
    expected = []
    for source, table, required_columns in (
        ("sales", "sales_workbooks", set(SALES_HEADER[:-1])),
        ("customers", "customer_workbooks", set(CUSTOMER_HEADER)),
    ):
        for file_id, _, _, content in read_input_rows(given_dir, table):
            sheets = parse_workbook_cells(content)
            for sheet_no, (name, rows) in enumerate(
                (sheets or {None: {}}).items(), start=bool(sheets)
            ):
                header = set(rows.pop(1, {}).values())
                expected.append(
                    (
                        source,
                        file_id,
                        sheet_no,
                        name,
                        required_columns <= header,
                        len(rows),
                    )
                )
    assert_same_rows(workbooks.workbook_sheet_audit(spark, given_dir), expected)


def test_workbook_jobs_match_sql_on_parsed_rows(spark, given_dir):
    report = workbooks.exploration_report(spark, given_dir)
    assert_matches_sql(
        report, TERRITORY_SUMMARY_SQL, read_workbooks_as_ledger(given_dir, None)
    )
    exported = with_seq(workbooks.abt_from_workbooks(spark, given_dir))
    assert_matches_sql(
        exported, ABT_EXPORT_SQL, read_workbooks_as_ledger(given_dir, "Base 3")
    )


def test_duplicate_edge_case_workbooks_do_not_change_reports_or_export(spark, tmp_path):
    sales_workbooks = make_sales_workbook(
        make_edge_case_sales()[:300]
    ), make_sales_workbook(make_edge_case_sales()[300:])
    files = [
        make_df(spark, make_workbook_records(*contents, *contents), WORKBOOKS_SCHEMA)
        for contents in (
            sales_workbooks,
            [make_customer_workbook(make_edge_case_customers())],
        )
    ]
    reports = explore_workbooks(*files, str(tmp_path / "explored"))
    original_sales = reports["sales"].filter("file_id < 3")
    baseline_tables = to_ledger_tables(
        collect_rows(original_sales), collect_rows(reports["customers"])
    )
    assert_matches_sql(
        reports["territory_summary"], TERRITORY_SUMMARY_SQL, baseline_tables
    )
    assert_matches_sql(
        reports["customer_month_counts"], CUSTOMER_MONTH_COUNTS_SQL, baseline_tables
    )
    assert_matches_sql(reports["brand_share"], BRAND_SHARE_SQL, baseline_tables)
    assert_matches_sql(reports["segment_share"], SEGMENT_SHARE_SQL, baseline_tables)
    assert reports["table_info"].count() == 11

    exported = export_base_table_from_workbooks(*files, str(tmp_path / "exported"))
    assert_matches_sql(
        with_seq(exported["base_table"]), ABT_EXPORT_SQL, baseline_tables
    )


def test_sales_merge_matches_sequential_merge(spark, given_dir):
    origin_by_row = {}
    for seq, *values in sorted(read_input_rows(given_dir, "sales_ledger")):
        origin_by_row.setdefault(tuple(values), ("ledger", seq, 0))
    for row in expected_rows(given_dir, "sales_workbooks", SALES_LAYOUT, "Base 3"):
        origin_by_row.setdefault(row[2:], ("workbook", *row[:2]))
    expected = [origin + values for values, origin in origin_by_row.items()]
    assert_same_rows(workbooks.merge_sales_workbooks(spark, given_dir), expected)


def test_customer_upsert_matches_sequential_upsert(spark, given_dir):
    mtime_by_file = {
        row[0]: row[2] for row in read_input_rows(given_dir, "customer_workbooks")
    }
    updates = expected_rows(given_dir, "customer_workbooks", CUSTOMER_LAYOUT, None)
    latest_by_id = {
        row[2]: row[2:]
        for row in sorted(updates, key=lambda row: mtime_by_file[row[0]])
    }
    existing = set(read_input_rows(given_dir, "customer_master"))
    expected = [(*row, "kept") for row in existing if row[0] not in latest_by_id]
    for customer_id, latest_row in latest_by_id.items():
        matches = [row for row in existing if row[0] == customer_id]
        action = (
            "unchanged"
            if matches == [latest_row]
            else "updated" if matches else "inserted"
        )
        expected.append((*latest_row, action))
    assert_same_rows(
        workbooks.upsert_customer_workbooks(spark, given_dir),
        [row for row in expected if row[0] is not None],
    )


def test_merge_resumes_after_failure_without_inserting_duplicates(spark, tmp_path):
    ledger = make_df(
        spark, [make_sale(5), make_sale(3), make_sale(4, vol=None)], SALES_SCHEMA
    )
    new_sale = make_sale(0, vol=2.0)
    undated_sale = make_sale(0, ym=None)
    contents = (
        make_sales_workbook([make_sale(0, vol=None), new_sale, new_sale]),
        make_sales_workbook([new_sale, undated_sale]),
        b"",
    )
    files = make_df(spark, make_workbook_records(*contents), WORKBOOKS_SCHEMA)

    merge_sales_workbooks(ledger, files.limit(0), str(tmp_path))
    with stop_before_marker("sales"), pytest.raises(Stop):
        merge_sales_workbooks(ledger, files, str(tmp_path))
    for expected_report in [(5, 2, 3), (5, 0, 5)]:
        merged = merge_sales_workbooks(ledger, files, str(tmp_path))
        assert collect_rows(merged["report"]) == [expected_report]
        assert collect_rows(merged["rejected_files"].select("file_id")) == [(3,)]
        assert_same_rows(
            merged["sales"].select("origin", "source_id", "row_no"),
            [
                ("ledger", 3, 0),
                ("ledger", 4, 0),
                ("workbook", 1, 3),
                ("workbook", 2, 3),
            ],
        )


def test_upsert_resumes_after_failure_and_ignores_stale_rows(spark, tmp_path):
    existing = [
        (1, "a", "x"),
        (1, "b", "x"),
        (2, "a", None),
        (3, "a", "x"),
        (3, "b", "x"),
    ]
    master = make_df(spark, [*existing, (None, "a", "x")], CUSTOMERS_SCHEMA)
    newer = make_customer_workbook(
        [(1, "z", "z"), (1, "a", "x"), (2, "a", None), (None, "n", "n")]
    )
    older = make_customer_workbook([(1, "old", "old"), (4, None, None)])
    files = make_df(
        spark,
        [
            (1, "a.xlsx", timestamp_at_hour(9), newer),
            (2, "b.xlsx", timestamp_at_hour(1), older),
        ],
        WORKBOOKS_SCHEMA,
    )

    with stop_before_marker("customers"), pytest.raises(Stop):
        upsert_customer_workbooks(master, files, str(tmp_path))
    result = upsert_customer_workbooks(master, files, str(tmp_path))
    expected = [
        (1, "a", "x", "updated"),
        (2, "a", None, "unchanged"),
        (3, "a", "x", "kept"),
        (3, "b", "x", "kept"),
        (4, None, None, "inserted"),
    ]
    assert_same_rows(result["customers"], expected)
    assert_same_rows(
        result["rows_without_id"]["file_id", "territory"], [(1, "n"), (None, "a")]
    )
    for replayed_files in (files, files.filter("file_id = 2")):
        customers = upsert_customer_workbooks(master, replayed_files, str(tmp_path))[
            "customers"
        ]
        assert_same_rows(customers.drop("action"), [row[:3] for row in expected])
