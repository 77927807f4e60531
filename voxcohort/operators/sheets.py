"""Convert raw spreadsheet rows into numeric subject tables.

A *sheet row* is one line of a CSV export or one row of a workbook. It has a ``file``, a ``row_no`` and
three parallel arrays: the file's distinct column ``names``, the raw cell ``texts`` and the
``numbers`` parsed from them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    count_if,
    inline,
    map_from_arrays,
    posexplode,
    size,
    xxhash64,
)

from voxcohort.functions.numeric import is_null_token, to_bigint_or_null
from voxcohort.functions.vectors import get_map_values
from voxcohort.operators.features import FeatureTable, count_non_null
from voxcohort.runtime import collect_at_most

# Maximum number of columns in a spreadsheet.
MAX_COLUMNS = 16_384
# Columns added to a subject table on top of the source columns.
BOOKKEEPING_COLUMNS = ("row_id", "file", "row_no", "n_missing", "features")


def get_column_positions(sheets: DataFrame) -> dict[str, int]:
    """Map each column name in ``names`` to its lowest position in any file, sorted by position and then name."""
    positions = (
        sheets.select(posexplode("names").alias("place", "name"))
        .groupBy("name")
        .agg(F.min("place"))
    )
    collected = collect_at_most(positions, MAX_COLUMNS, "distinct column names")
    return dict(
        sorted(map(tuple, collected), key=lambda column: (column[1], column[0]))
    )


def build_subject_table(
    sheet_rows: DataFrame, column_mapping: Mapping[str, str], features: Sequence[str]
) -> FeatureTable:
    """Align sheet rows by column name, keeping only the questionnaire and feature columns.

    ``column_mapping`` maps source questionnaire columns to output names, and must include ``subject_id``.
    Each row also gets a ``row_id`` and ``n_missing``, the number of cells without a numeric value.
    """
    output_names = list(column_mapping.values())
    aligned = sheet_rows.select(
        "file",
        "row_no",
        (size("numbers") - count_non_null("numbers")).alias("n_missing"),
        get_map_values(
            map_from_arrays("names", "numbers"), [*column_mapping, *features]
        ).alias("aligned"),
    )
    rows = aligned.select(
        xxhash64("file", "row_no").alias("row_id"),
        "file",
        "row_no",
        "n_missing",
        *[col("aligned")[index].alias(name) for index, name in enumerate(output_names)],
        F.slice("aligned", len(output_names) + 1, len(features)).alias("features"),
    )
    return FeatureTable(
        rows.withColumn("subject_id", to_bigint_or_null("subject_id")), list(features)
    )


def drop_sparse_rows(rows: DataFrame, max_missing: int) -> DataFrame:
    """Drop rows with more than ``max_missing`` missing values from the output of ``build_subject_table``."""
    return rows.where(col("n_missing") <= max_missing)


def audit_columns(sheet_rows: DataFrame) -> DataFrame:
    """Count the numeric, null-token and unparseable cells per ``column_name``, and report the value range."""
    cells = sheet_rows.select(
        inline(arrays_zip("names", "texts", "numbers")).alias(
            "column_name", "text", "number"
        )
    )
    is_missing = col("number").isNull()
    return cells.groupBy("column_name").agg(
        count("*").alias("n_cells"),
        count("number").alias("n_numbers"),
        count_if(is_missing & is_null_token(col("text"))).alias("n_null_tokens"),
        count_if(is_missing & ~is_null_token(col("text"))).alias("n_junk"),
        F.min("number").alias("min_value"),
        F.max("number").alias("max_value"),
    )
