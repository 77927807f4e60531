"""Jobs that build cleaned, labelled subject tables and the change table from the study sites' spreadsheets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from voxcohort.functions.names import make_names_unique
from voxcohort.operators.features import FeatureTable
from voxcohort.operators.labels import (
    label_prevalence,
    with_baseline_labels,
    with_followup_labels,
)
from voxcohort.operators.sheets import (
    BOOKKEEPING_COLUMNS,
    get_column_positions,
    drop_sparse_rows,
    build_subject_table,
)
from voxcohort.operators.waves import build_change_cohort, repeated_subjects
from voxcohort.runtime import materialize, run_concurrently
from voxcohort.sources.csv_exports import (
    parse_export_headers,
    parse_export_rows,
    find_malformed_lines,
)
from voxcohort.sources.store import publish
from voxcohort.sources.workbooks import (
    damaged_workbooks,
    parse_workbooks,
    to_sheet_rows,
)
from voxcohort.study import BASELINE, CUTOFFS, FOLLOWUP, SCALES

# Number of questionnaire columns at the start of a baseline export. Later columns without the feature prefix are ignored.
LEADING_COLUMNS = 60
# A baseline row with more missing values than this has no usable recording.
MAX_MISSING = 500

# Source column names required to build the labels and the change table.
_SCORE_COLUMNS = [
    *[f"YSR_s{scale}" for scale in SCALES],
    "PQ16_sum",
    "PQ14_delusions",
    "PQ14_hallucinations",
]
_BASELINE_COLUMNS = _SCORE_COLUMNS + [
    f"YSR_{cutoff}_{scale}" for cutoff in CUTOFFS for scale in SCALES
]
_FOLLOWUP_COLUMNS = [
    f"T1_{name}" for name in _SCORE_COLUMNS + [f"YSR_93_98_{scale}" for scale in SCALES]
]


def _build_column_mapping(
    required_columns: Sequence[str], source_columns: Sequence[str]
) -> dict[str, str]:
    """Map source column names to the unique lower-case names used in the wave tables, preserving source order.

    ``required_columns`` are always included and take precedence when two names differ only in case.
    """
    by_precedence = list(
        dict.fromkeys(["subject_id", *required_columns, *source_columns])
    )
    normalized_names = make_names_unique(
        map(str.lower, by_precedence), taken=BOOKKEEPING_COLUMNS
    )
    column_mapping = dict(zip(by_precedence, normalized_names, strict=True))
    return {name: column_mapping[name] for name in (*source_columns, *by_precedence)}


def parse_baseline_subjects(
    lines_df: DataFrame, max_missing: int = MAX_MISSING
) -> FeatureTable:
    """Parse baseline export lines into a numeric, unlabelled table, dropping malformed and overly sparse rows."""
    column_positions = get_column_positions(parse_export_headers(lines_df))
    feature_columns = [
        name for name in column_positions if name.startswith(BASELINE.feature_prefix)
    ]
    leading_columns = [
        name
        for name, position in column_positions.items()
        if position < LEADING_COLUMNS and name not in feature_columns
    ]
    table = build_subject_table(
        parse_export_rows(lines_df),
        _build_column_mapping(_BASELINE_COLUMNS, leading_columns),
        feature_columns,
    )
    return table.transform(materialize).transform(drop_sparse_rows, max_missing)


def parse_followup_subjects(parsed_workbooks_df: DataFrame) -> FeatureTable:
    """Build a numeric, unlabelled table from all rows of the parsed workbooks, dropping the ``helper`` column."""
    rows_df = to_sheet_rows(parsed_workbooks_df)
    column_names = [name for name in get_column_positions(rows_df) if name != "helper"]
    feature_columns = [
        name for name in column_names if name.startswith(FOLLOWUP.feature_prefix)
    ]
    other_columns = [
        name for name in column_names if not name.startswith(FOLLOWUP.feature_prefix)
    ]
    return build_subject_table(
        rows_df,
        _build_column_mapping(_FOLLOWUP_COLUMNS, other_columns),
        feature_columns,
    ).transform(materialize)


def prepare_baseline(lines_df: DataFrame, folder: str) -> FeatureTable:
    """Write the labelled baseline table, the malformed lines and the prevalence of the clinical flags."""
    table = parse_baseline_subjects(lines_df).transform(with_baseline_labels)
    publish(
        folder,
        subjects=table.wide(),
        malformed_lines=find_malformed_lines(lines_df),
        prevalence=label_prevalence(table.rows, BASELINE.clinical_targets),
    )
    return table


def prepare_followup(workbooks_df: DataFrame, folder: str) -> FeatureTable:
    """Write the labelled follow-up table and the list of corrupt workbooks."""
    parsed_workbooks_df = materialize(parse_workbooks(workbooks_df))
    table = parse_followup_subjects(parsed_workbooks_df).transform(with_followup_labels)
    publish(
        folder,
        subjects=table.wide(),
        damaged_workbooks=damaged_workbooks(parsed_workbooks_df),
    )
    return table


def prepare_changes(
    baseline: FeatureTable, followup: FeatureTable, folder: str, **reports: DataFrame
) -> FeatureTable:
    """Write the labelled change table, the subjects rejected as duplicates, and any additional ``reports``."""
    changes = build_change_cohort(baseline, followup)
    baseline_duplicates_df, followup_duplicates_df = (
        repeated_subjects(table.rows).withColumn("wave", lit(wave.name))
        for table, wave in ((baseline, BASELINE), (followup, FOLLOWUP))
    )
    publish(
        folder,
        changes=changes.wide(),
        repeated_subjects=baseline_duplicates_df.unionByName(followup_duplicates_df),
        **reports,
    )
    return changes


def prepare_changes_from_sheets(
    lines_df: DataFrame, workbooks_df: DataFrame, folder: str
) -> FeatureTable:
    """Run ``prepare_changes`` on the raw source files, also reporting malformed lines and corrupt workbooks."""
    parsed_workbooks_df = materialize(parse_workbooks(workbooks_df))
    wave_tables = run_concurrently(
        lines_df.sparkSession,
        [
            lambda: parse_baseline_subjects(lines_df),
            lambda: parse_followup_subjects(parsed_workbooks_df),
        ],
    )
    return prepare_changes(
        *wave_tables,
        folder,
        malformed_lines=find_malformed_lines(lines_df),
        damaged_workbooks=damaged_workbooks(parsed_workbooks_df),
    )
