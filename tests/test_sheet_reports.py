"""Check the reports on the stored sheets against a reference parser built on the csv module and regular expressions."""

import csv
import html
import io
import re
import zipfile
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.support import assert_rows, read_parquet_rows
from voxcohort.queries import sheets
from voxcohort.study import SCALES

SCREENING_SCORES = ("PQ16_sum", "PQ14_delusions", "PQ14_hallucinations")


def parse_numeric_cells(row):
    numeric_cells = {
        name: cell
        for name, cell in row.items()
        if re.fullmatch(r"(?ai) *[+-]?\d+([.,]\d+)?(e[+-]?\d+)? *", cell)
    }
    return {name: float(cell.replace(",", ".")) for name, cell in numeric_cells.items()}


def subject_of(numbers):
    return (
        int(numbers["subject_id"])
        if numbers.get("subject_id", 0.5).is_integer()
        else None
    )


@pytest.fixture(scope="module")
def exported(study_folder):
    """Return the cells of each well-formed CSV data line, keyed by column name."""
    stored_rows = read_parquet_rows(study_folder, "baseline_csv")
    lines = {
        (row["file_name"], row["line_no"]): row["line_text"].removesuffix("\r")
        for row in stored_rows
    }
    rows = {}
    for (file, line_no), text in lines.items():
        header, cells = csv.reader([lines[file, 1], text])
        if (
            text.strip()
            and text != lines[file, 1]
            and text.count('"') % 2 == 0
            and len(cells) <= len(header)
        ):
            rows[file, line_no] = dict.fromkeys(header, "") | dict(
                zip(header, cells, strict=False)
            )
    return rows


@pytest.fixture(scope="module")
def entered(study_folder):
    """Return the cells of each data row on each workbook's first sheet, keyed by column name."""
    rows = {}
    for workbook in read_parquet_rows(study_folder, "followup_workbooks"):
        if not zipfile.is_zipfile(content := io.BytesIO(workbook["xlsx_bytes"])):
            continue
        parts = {
            name: zipfile.Path(content, name).read_text("utf-8")
            for name in zipfile.ZipFile(content).namelist()
        }
        rel_id = re.search(r'r:id="(\w+)"', parts["xl/workbook.xml"])[1]
        sheet_xml = parts[
            "xl/"
            + re.search(
                f'Id="{rel_id}".*?Target="(.*?)"', parts["xl/_rels/workbook.xml.rels"]
            )[1]
        ]
        shared_strings = re.findall("(?s)<si>(.*?)</si>", parts["xl/sharedStrings.xml"])
        cells = defaultdict(dict)
        for column, row_no, cell_type, cell_xml in re.findall(
            r'(?s)<c r="([A-Z]+)(\d+)"(?: t="(\w+)")?>(.*?)</c>', sheet_xml
        ):
            value = (
                shared_strings[int(re.sub("<.*?>", "", cell_xml))]
                if cell_type == "s"
                else cell_xml
            )
            cells[int(row_no)][column] = html.unescape(re.sub("<.*?>", "", value))
        header = cells.pop(1, {})
        for row_no, row_cells in cells.items():
            rows[workbook["file_path"], row_no] = {
                name: row_cells.get(column, "") for column, name in header.items()
            }
    return rows


@pytest.fixture(scope="module")
def baseline(exported):
    return {
        key: numbers
        for key, row in exported.items()
        if len(row) - len(numbers := parse_numeric_cells(row)) <= 500
    }


@pytest.fixture(scope="module")
def followup(entered):
    return {key: parse_numeric_cells(row) for key, row in entered.items()}


def reference_summaries(rows, feature_prefix, score_prefix, clinical_label_fn):
    score_columns = [f"{score_prefix}YSR_s{scale}" for scale in SCALES]
    medians = {
        column: np.median([row[column] for row in rows.values() if column in row])
        for column in score_columns
    }
    for key, row in rows.items():
        features = [
            abs(value) for name, value in row.items() if name.startswith(feature_prefix)
        ]
        above_median = [
            int(column in row and row[column] > medians[column])
            for column in score_columns
        ]
        yield *key, subject_of(row), len(features), sum(features), [
            clinical_label_fn(row, scale) for scale in SCALES
        ], above_median


def test_prepare_baseline_matches_reference(spark, study_folder, exported, baseline):
    report_df = sheets.prepare_baseline(spark, study_folder)
    expected = reference_summaries(
        baseline,
        "baseline_",
        "",
        lambda row, s: 1 in (row.get(f"YSR_93_{s}"), row.get(f"YSR_98_{s}")),
    )
    assert_rows(report_df.drop("n_missing"), expected)
    missing_counts = [
        (*key, len(exported[key]) - len(row)) for key, row in baseline.items()
    ]
    assert_rows(report_df.select("file_name", "line_no", "n_missing"), missing_counts)


def test_prepare_followup_matches_reference(spark, study_folder, followup):
    expected = reference_summaries(
        followup,
        "t1_",
        "T1_",
        lambda row, s: {0: 0, 1: 1, 2: 1}.get(row.get(f"T1_YSR_93_98_{s}")),
    )
    expected_with_score = [
        (*row[:3], followup[row[:2]].get("T1_PQ16_sum"), *row[3:]) for row in expected
    ]
    assert_rows(sheets.prepare_followup(spark, study_folder), expected_with_score)


def test_workbook_cells_match_reference(spark, study_folder, entered, followup):
    expected = [
        (*key, name, followup[key].get(name))
        for key, row in entered.items()
        for name in row
        if row[name]
    ]
    assert_rows(
        sheets.workbook_cells(spark, study_folder).drop("column_no", "cell_text"),
        expected,
    )


def test_column_audit_matches_reference(spark, study_folder, exported, entered):
    type_counts = defaultdict(Counter)
    values = defaultdict(list)
    for source, row in [("csv", row) for row in exported.values()] + [
        ("xlsx", row) for row in entered.values()
    ]:
        numbers = parse_numeric_cells(row)
        for name, cell in row.items():
            is_null_token = cell.strip(" ") in ("#NULL!", "NULL", "N/A", "")
            type_counts[source, name][
                "number" if name in numbers else "token" if is_null_token else "junk"
            ] += 1
            values[source, name] += [numbers[name]] if name in numbers else []
    expected = [
        (
            *key,
            n.total(),
            n["number"],
            n["token"],
            n["junk"],
            *[agg(values[key], default=None) for agg in (min, max)],
        )
        for key, n in type_counts.items()
    ]
    assert_rows(sheets.sheet_column_audit(spark, study_folder), expected)


def test_change_table_matches_reference(spark, study_folder, baseline, followup):
    def index_unique_subjects(rows):
        counts = Counter(map(subject_of, rows.values()))
        return {
            subject_of(row): row
            for row in rows.values()
            if counts[subject_of(row)] == 1
        }

    before = index_unique_subjects(baseline)
    after = index_unique_subjects(followup)
    subjects = sorted(before.keys() & after.keys() - {None})
    changes = [
        [
            after[i].get(f"T1_{s}", np.nan) - before[i].get(s, np.nan)
            for s in SCREENING_SCORES
        ]
        for i in subjects
    ]
    cutoffs = np.nanpercentile(changes, [20, 80], axis=0)
    expected = []
    for subject, deltas in zip(subjects, changes, strict=True):
        groups = [
            0 if x <= low else 1 if x >= high else None
            for x, low, high in zip(deltas, *cutoffs, strict=True)
        ]
        n_shared = sum(
            name.startswith("t1_") and f"baseline_{name[3:]}" in before[subject]
            for name in after[subject]
        )
        expected.append(
            (subject, *[None if np.isnan(x) else x for x in deltas], *groups, n_shared)
        )
    assert_rows(sheets.change_cohort_from_sheets(spark, study_folder), expected)
