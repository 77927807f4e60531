"""Queries over the raw CSV exports and Excel workbooks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, lit, transform

from voxcohort.functions.vectors import array_sum
from voxcohort.operators.features import count_non_null
from voxcohort.operators.sheets import audit_columns
from voxcohort.plans import preparation
from voxcohort.queries._inputs import build_change_report
from voxcohort.runtime import new_scratch_folder
from voxcohort.sources import workbooks
from voxcohort.sources.csv_exports import parse_export_rows
from voxcohort.sources.tables import SCHEMAS
from voxcohort.study import BASELINE, FOLLOWUP, StudyWave


def _row_summary(wave: StudyWave) -> list[Column]:
    """Return per-row summary columns: non-null feature count, sum of absolute feature values and labels per scale."""
    return [
        count_non_null().alias("n_features"),
        array_sum(
            transform(array_compact("features"), lambda value: F.abs(value))
        ).alias("feature_total"),
        array(*wave.clinical_targets).alias("clinical"),
        array(*wave.median_targets).alias("above_median"),
    ]


def prepare_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Build a cleaned, labelled subject table from the baseline CSV exports and summarise each retained row."""
    csv_lines = spark.read.schema(SCHEMAS["baseline_csv"]).parquet(
        f"{folder}/baseline_csv.parquet"
    )
    table = preparation.prepare_baseline(
        csv_lines, new_scratch_folder(spark, "baseline")
    )
    source_cols = [col("file").alias("file_name"), col("row_no").alias("line_no")]
    return table.rows.select(
        *source_cols, "subject_id", "n_missing", *_row_summary(BASELINE)
    )


def prepare_followup(spark: SparkSession, folder: str) -> DataFrame:
    """Build a cleaned, labelled subject table from the follow-up workbooks and summarise each row."""
    raw_workbooks = spark.read.schema(SCHEMAS["followup_workbooks"]).parquet(
        f"{folder}/followup_workbooks.parquet"
    )
    return preparation.prepare_followup(
        raw_workbooks, new_scratch_folder(spark, "followup")
    ).rows.select(
        col("file").alias("file_path"),
        "row_no",
        "subject_id",
        col("t1_pq16_sum").alias("pq16_sum"),
        *_row_summary(FOLLOWUP),
    )


def change_cohort_from_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Build the labelled change table directly from the raw files of both waves."""
    csv_lines = spark.read.schema(SCHEMAS["baseline_csv"]).parquet(
        f"{folder}/baseline_csv.parquet"
    )
    raw_workbooks = spark.read.schema(SCHEMAS["followup_workbooks"]).parquet(
        f"{folder}/followup_workbooks.parquet"
    )
    return build_change_report(
        preparation.prepare_changes_from_sheets(
            csv_lines, raw_workbooks, new_scratch_folder(spark, "changes")
        )
    )


def workbook_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per non-empty data cell in the first sheet of each workbook."""
    raw_workbooks = spark.read.schema(SCHEMAS["followup_workbooks"]).parquet(
        f"{folder}/followup_workbooks.parquet"
    )
    return workbooks.explode_workbook_cells(workbooks.parse_workbooks(raw_workbooks))


def sheet_column_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the cells that pass and fail numeric coercion in each source column."""
    raw_workbooks = spark.read.schema(SCHEMAS["followup_workbooks"]).parquet(
        f"{folder}/followup_workbooks.parquet"
    )
    csv_lines = spark.read.schema(SCHEMAS["baseline_csv"]).parquet(
        f"{folder}/baseline_csv.parquet"
    )
    parsed_workbooks = workbooks.parse_workbooks(raw_workbooks)
    csv_audit = audit_columns(parse_export_rows(csv_lines))
    xlsx_audit = audit_columns(workbooks.to_sheet_rows(parsed_workbooks))
    return csv_audit.select(lit("csv").alias("source"), "*").union(
        xlsx_audit.select(lit("xlsx"), "*")
    )
