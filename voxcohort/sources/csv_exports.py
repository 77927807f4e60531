"""Parse CSV exports of a subject table into sheet rows (see ``operators.sheets``).

Spark's CSV reader applies one header to all files, but the column order of these exports varies
between files. They are therefore read as text, and each line is joined to its own file's header.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    col,
    concat,
    explode,
    get,
    left,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    sequence,
    size,
    substr,
    transform,
    when,
)

from voxcohort.functions.names import strip
from voxcohort.functions.numeric import parse_number, int_div
from voxcohort.runtime import compute_partition_count
from voxcohort.sources.files import read_lines

# Matches a cell and its trailing comma: any mix of unquoted text and quoted text, which may contain commas.
_CELL_PATTERN = r'((?:[^,"]++|"[^"]*+")*+),'
# Lines of one file that share a join key. Salting the key spreads a very large file across many tasks.
_LINES_PER_KEY = 256


def read_exports(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read CSV files as ``file_name``, ``line_no`` and ``line_text``."""
    return read_lines(spark, paths).withColumnRenamed("file_path", "file_name")


def parse_export_headers(lines_df: DataFrame) -> DataFrame:
    """Return each ``file``'s distinct column ``names`` and the index of each one's first occurrence (``places``)."""
    header, names = col("header"), col("names")
    column_indices = when(
        size(names) == size(header), sequence(lit(0), size(header) - 1)
    ).otherwise(
        transform(names, lambda name: array_position(header, name).cast("int") - 1)
    )
    return (
        _clean_lines(lines_df)
        .where(col("row_no") == 1)
        .repartition(compute_partition_count(lines_df.sparkSession), "file")
        .select(
            "file",
            col("line").alias("header_line"),
            transform(_split_cells("line"), _unquote).alias("header"),
        )
        .withColumn("names", array_distinct(header))
        .select(
            "file",
            "header_line",
            size(header).alias("width"),
            names,
            column_indices.alias("places"),
        )
    )


def parse_export_rows(lines_df: DataFrame) -> DataFrame:
    """Parse the well-formed data lines into sheet rows, padding short lines with nulls."""
    # Checking the cell count in a plain filter would split every line a second time.
    valid_cells = F.filter(
        array(_split_cells("line")), lambda cells: size(cells) <= col("width")
    )
    return (
        _join_lines_to_headers(lines_df)
        .where(~_has_unclosed_quote())
        .withColumn("cells", explode(valid_cells))
        .withColumn(
            "texts", transform("places", lambda index: _unquote(get("cells", index)))
        )
        .select(
            "file",
            "row_no",
            "names",
            "texts",
            transform("texts", parse_number).alias("numbers"),
        )
    )


def find_malformed_lines(lines_df: DataFrame) -> DataFrame:
    """Return the data lines that can't be parsed against their header, with the reason in ``problem``."""
    has_extra_cells = size(_split_cells("line")) > col("width")
    problem = when(_has_unclosed_quote(), "unclosed quote").when(
        has_extra_cells, "too many cells"
    )
    return (
        _join_lines_to_headers(lines_df)
        .select("file", "row_no", problem.alias("problem"), "line")
        .dropna()
    )


def _join_lines_to_headers(lines_df: DataFrame) -> DataFrame:
    body_df = (
        _clean_lines(lines_df)
        .where(col("row_no") > 1)
        .withColumn("stretch", int_div("row_no", _LINES_PER_KEY))
    )
    headers_df = (
        body_df.select("file", "stretch")
        .distinct()
        .join(parse_export_headers(lines_df).hint("merge"), "file")
    )
    repartitioned_df = body_df.repartition(
        compute_partition_count(lines_df.sparkSession), "file", "stretch"
    )
    is_data = (col("line") != col("header_line")) & (strip("line") != "")
    return repartitioned_df.join(headers_df.hint("merge"), ["file", "stretch"]).where(
        is_data
    )


def _has_unclosed_quote() -> Column:
    return (octet_length("line") - octet_length(replace("line", lit('"')))) % 2 == 1


def _clean_lines(lines_df: DataFrame) -> DataFrame:
    text = col("line_text")
    line = when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)
    return lines_df.select(
        col("file_name").alias("file"),
        col("line_no").alias("row_no"),
        line.alias("line"),
    )


def _split_cells(line_col: str) -> Column:
    return regexp_extract_all(concat(line_col, lit(",")), lit(_CELL_PATTERN))


def _unquote(cell: Column) -> Column:
    unquoted = replace(substr(cell, lit(2), length(cell) - 2), lit('""'), lit('"'))
    return when(cell.startswith('"') & cell.endswith('"'), unquoted).otherwise(cell)
