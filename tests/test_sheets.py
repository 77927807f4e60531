"""Tests for CSV export and workbook ingestion. All sheets are synthetic, and some are deliberately corrupt."""

import io
import zipfile
from collections.abc import Iterator

from pyspark.sql.functions import col

from tests.support import assert_rows, table
from voxcohort.operators.sheets import audit_columns
from voxcohort.plans import preparation
from voxcohort.sources import csv_exports, workbooks
from voxcohort.sources.store import read_parquet
from voxcohort.sources.tables import SCHEMAS
from voxcohort.study import BASELINE, FOLLOWUP

SPREADSHEET_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def make_csv_lines_df(spark, **files):
    rows = [
        (name, line_no, text)
        for name, lines in files.items()
        for line_no, text in enumerate(lines, 1)
    ]
    return table(spark, SCHEMAS["baseline_csv"], *reversed(rows))


def make_workbook(sheet_xml, shared_strings=()):
    """Build an XLSX workbook whose first sheet is stored as sheet2.xml, with a notes sheet as sheet1.xml."""
    members = {
        "xl/workbook.xml": (
            f'<workbook {SPREADSHEET_XMLNS} xmlns:r="{RELATIONSHIPS_NS}"><sheets><sheet r:id="b"/><sheet r:id="a"/></sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": (
            '<Relationships><Relationship Id="a" Target="worksheets/sheet1.xml"/>'
            '<Relationship Id="b" Target="/xl/worksheets/sheet2.xml"/></Relationships>'
        ),
        "xl/sharedStrings.xml": f"<sst {SPREADSHEET_XMLNS}>{''.join(f'<si>{item}</si>' for item in shared_strings)}</sst>",
        "xl/worksheets/sheet1.xml": f"<worksheet {SPREADSHEET_XMLNS}><sheetData>{make_sheet_rows_xml(['note'], [1])}</sheetData></worksheet>",
        "xl/worksheets/sheet2.xml": f"<worksheet {SPREADSHEET_XMLNS}><sheetData>{sheet_xml}</sheetData></worksheet>",
    }
    stream = io.BytesIO()
    with zipfile.ZipFile(stream, "w") as archive:
        for name, text in members.items():
            archive.writestr(name, text)
    return stream.getvalue()


def make_sheet_rows_xml(*rows):
    def make_cell_xml(value):
        if value is None:
            return "<c/>"
        return (
            f'<c t="inlineStr"><is><t>{value}</t></is></c>'
            if isinstance(value, str)
            else f"<c><v>{value}</v></c>"
        )

    return "".join(f"<row>{''.join(map(make_cell_xml, row))}</row>" for row in rows)


def make_xlsx_df(spark, **files):
    return table(spark, "file_path string, xlsx_bytes binary", *files.items())


def test_csv_parsing_uses_per_file_headers_and_rejects_malformed_lines(spark):
    first = [
        'a,"b,c",a',
        '1,"2,5",9\r',
        "",
        'a,"b,c",a\r',
        "N/A",
        '1,"2',
        "1,2,3,4",
        '" 7 ","say ""x"""',
    ]
    exports_df = make_csv_lines_df(
        spark, first=first, second=['"b,c",a', ",1d"], header_only=["z"]
    )
    expected = [
        ("first", 2, ["a", "b,c"], ["1", "2,5"], [1, 2.5]),
        ("first", 5, ["a", "b,c"], ["N/A", None], [None, None]),
        ("first", 8, ["a", "b,c"], [" 7 ", 'say "x"'], [7, None]),
        ("second", 2, ["b,c", "a"], ["", "1d"], [None, None]),
    ]
    assert_rows(csv_exports.parse_export_rows(exports_df), expected)
    malformed_df = csv_exports.find_malformed_lines(exports_df).select(
        "row_no", "problem"
    )
    assert_rows(malformed_df, [(6, "unclosed quote"), (7, "too many cells")])
    assert_rows(
        audit_columns(csv_exports.parse_export_rows(exports_df)),
        [("a", 4, 2, 1, 1, 1, 7), ("b,c", 4, 1, 2, 1, 2.5, 2.5)],
    )


def test_baseline_table_keeps_leading_and_prefixed_columns_and_drops_sparse_lines(
    spark, tmp_path
):
    leading_columns = [
        "subject_id",
        "YSR_sad",
        "YSR_98_ad",
        *[f"item_{i}" for i in range(57)],
    ]
    feature_columns = [f"baseline_f {i}" for i in range(500)]

    def make_line(first_cells, n_missing):
        return ",".join([*first_cells, *["0"] * 57, *['"1,5"'] * (501 - n_missing)])

    lines = [
        ",".join([*leading_columns, *feature_columns, "stray"]),
        make_line("120", 0),
        make_line("251", 500),
        make_line("391", 501),
    ]
    (tmp_path / "export 1.csv").write_text("\ufeff" + "\r\n".join(lines))
    preparation.prepare_baseline(
        csv_exports.read_exports(spark, f"{tmp_path}/*.csv"), f"{tmp_path}/out"
    )
    subjects_df = read_parquet(spark, f"{tmp_path}/out/subjects")
    assert subjects_df.columns[4:64] == [name.lower() for name in leading_columns]
    assert subjects_df.columns[-522:] == BASELINE.targets + feature_columns
    actual_df = subjects_df.select(
        "subject_id",
        "n_missing",
        "ysr_93_98_ad",
        "ysr_sad_binary",
        "baseline_f 0",
        "baseline_f 1",
    )
    assert_rows(actual_df, [(1, 0, 0, 0, 1.5, 1.5), (2, 500, 1, 1, 1.5, None)])
    prevalence_df = read_parquet(spark, f"{tmp_path}/out/prevalence")
    assert_rows(
        prevalence_df.where(col("positives") > 0).select("target", "share"),
        [("ysr_93_98_ad", 0.5)],
    )


def test_cells_keep_their_position_and_corrupt_workbooks_yield_no_cells(spark):
    sheet_xml = (
        '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="AB1" t="inlineStr"><is><t>far</t></is></c></row>'
        '<row r="4"><c r="A4"><v>2.5</v></c><c r="C4" t="e"><v>#NULL!</v></c>'
        '<c r="D4"/><c r="AB4" t="s"><v>1</v></c></row>'
    )
    valid_xlsx = make_workbook(
        sheet_xml,
        ["<r><t>i</t></r><r><t>d</t></r>", '<t xml:space="preserve"> 3,5 </t>'],
    )
    corrupt_tail_xlsx = make_workbook(
        make_sheet_rows_xml(["id"], *[[1]] * 300) + "<row>"
    )
    files_df = make_xlsx_df(
        spark,
        good=valid_xlsx,
        cut=valid_xlsx[:200],
        empty=b"",
        late=corrupt_tail_xlsx,
        bare=make_workbook(make_sheet_rows_xml(["id"])),
    )
    parsed_df = workbooks.parse_workbooks(files_df)
    expected = [
        ("good", 4, 1, "id", None, 2.5),
        ("good", 4, 3, None, "#NULL!", None),
        ("good", 4, 28, "far", " 3,5 ", 3.5),
    ]
    assert_rows(workbooks.explode_workbook_cells(parsed_df), expected)
    assert_rows(
        workbooks.damaged_workbooks(parsed_df).select("file_path"),
        [("cut",), ("empty",), ("late",)],
    )


def test_long_sheet_is_streamed_but_yields_only_an_error_if_its_tail_is_corrupt():
    sheet_xml = make_sheet_rows_xml(["id"], *[[number] for number in range(5000)])
    batches = workbooks.parse_sheet_or_error("long", make_workbook(sheet_xml))
    assert isinstance(batches, Iterator)
    assert [
        row["cells"][0]["number"] for batch in batches for row in batch.to_pylist()
    ] == list(range(5000))
    (error_batch,) = workbooks.parse_sheet_or_error(
        "late", make_workbook(sheet_xml + "<row>")
    )
    assert (
        error_batch["row_no"].to_pylist() == [None]
        and "ParseError" in error_batch["problem"][0].as_py()
    )


def test_followup_table_aligns_workbooks_by_column_name(spark, tmp_path):
    sheet_xml = make_sheet_rows_xml(
        [
            "subject_id",
            "helper",
            "T1_YSR_sad",
            "T1_YSR_93_98_ad",
            "t1_a",
            "t1_b",
            "t1_a",
        ],
        ["007", "call back", 3, 2, 1, "NULL", 99],
        [None] * 3,
        [8.5, None, 5, 9, None, "2,5"],
    )
    (tmp_path / "site").mkdir()
    (tmp_path / "one.xlsx").write_bytes(make_workbook(sheet_xml))
    (tmp_path / "site" / "two.xlsx").write_bytes(
        make_workbook(make_sheet_rows_xml(["t1_b", "subject_id"], [4, 9]))
    )
    (tmp_path / "empty.xlsx").touch()
    preparation.prepare_followup(
        workbooks.read_workbooks(spark, str(tmp_path)), f"{tmp_path}/out"
    )
    subjects_df = read_parquet(spark, f"{tmp_path}/out/subjects")
    assert "helper" not in subjects_df.columns
    assert subjects_df.columns[-13:-2] == FOLLOWUP.median_targets
    actual_df = subjects_df.select(
        "row_no", "subject_id", "t1_ysr_93_98_ad", "t1_ysr_sad_binary", "t1_a", "t1_b"
    )
    assert_rows(
        actual_df,
        [
            (2, 7, 1, 0, 1, None),
            (4, None, None, 1, None, 2.5),
            (2, 9, None, 0, None, 4),
        ],
    )
    assert_rows(
        read_parquet(spark, f"{tmp_path}/out/damaged_workbooks").select("file_path"),
        [(f"{tmp_path}/empty.xlsx",)],
    )


def test_change_table_joins_csv_exports_and_workbooks(spark, tmp_path):
    exports_df = make_csv_lines_df(
        spark,
        export=[
            "subject_id,PQ16_sum,baseline_a,baseline_B",
            "01,1,10,0",
            "02,5,x,0",
            "3,0,0,0",
            "3,0,0,0",
        ],
    )
    sheet_xml = make_sheet_rows_xml(
        ["subject_id", "T1_PQ16_sum", "t1_a", "t1_b"],
        [1, 4, 12, 1],
        [2, 3, 1, 1],
        [3, 0, 0, 0],
    )
    preparation.prepare_changes_from_sheets(
        exports_df, make_xlsx_df(spark, book=make_workbook(sheet_xml)), str(tmp_path)
    )
    changes_df = read_parquet(spark, f"{tmp_path}/changes")
    assert changes_df.columns[7:] == ["a_diff"]
    assert_rows(
        changes_df,
        [
            (1, 3, None, None, 1, None, None, 2),
            (2, -2, None, None, 0, None, None, None),
        ],
    )
    assert_rows(
        read_parquet(spark, f"{tmp_path}/repeated_subjects"), [(3, 2, "baseline")]
    )
