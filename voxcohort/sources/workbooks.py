"""Parse the first sheet of xlsx workbooks into cells or sheet rows (see ``operators.sheets``)."""

from __future__ import annotations

import io
import posixpath
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import islice
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_position,
    coalesce,
    col,
    get,
    inline,
    map_from_arrays,
    map_from_entries,
    map_values,
    map_zip_with,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from voxcohort.functions.numeric import finite, parse_number
from voxcohort.runtime import use_all_cores
from voxcohort.sources.files import read_files

_CELL_TYPE = pa.struct(
    {"column_no": pa.int32(), "cell_text": pa.string(), "number": pa.float64()}
)
_SHEET_ROW_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "row_no": pa.int32(),
        "header": pa.list_(pa.string()),
        "cells": pa.list_(_CELL_TYPE),
        "problem": pa.string(),
    }
)
_ROWS_PER_BATCH, _BATCHES_HELD = 256, 8
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    LookupError,
    ValueError,
    EOFError,
    RuntimeError,
    OSError,
)


def read_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Read the workbooks under ``folder`` as ``file_path`` and ``xlsx_bytes``."""
    return read_files(spark, folder, ".xlsx").withColumnRenamed("content", "xlsx_bytes")


def parse_workbooks(workbooks: DataFrame) -> DataFrame:
    """Return one row per non-empty data row. A corrupt file produces a single row with the error in ``problem``."""

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(
                batch["file_path"].to_pylist(), batch["xlsx_bytes"], strict=True
            ):
                yield from parse_sheet_or_error(path, content.as_py())

    files = use_all_cores(workbooks.select("file_path", "xlsx_bytes"))
    return files.mapInArrow(
        parse_partition, from_arrow_schema(_SHEET_ROW_SCHEMA)
    ).withColumn(
        "cells",
        transform(
            "cells",
            lambda cell: cell.withField(
                "number",
                coalesce(finite(cell["number"]), parse_number(cell["cell_text"])),
            ),
        ),
    )


def parse_sheet_or_error(path: str, content: bytes) -> Iterable[pa.RecordBatch]:
    """Return all rows of a workbook's first sheet, or a single error row if any part of it is corrupt.

    To limit memory use, a large sheet is parsed twice: once to validate it, then lazily as its rows are consumed.
    """
    try:
        batches = _iter_sheet_batches(path, content)
        buffered = list(islice(batches, _BATCHES_HELD))
        n_remaining = sum(1 for _ in batches)
    except _CORRUPT_FILE_ERRORS as error:
        return [
            pa.RecordBatch.from_pylist(
                [{"file_path": path, "problem": repr(error)}], _SHEET_ROW_SCHEMA
            )
        ]
    return _iter_sheet_batches(path, content) if n_remaining else buffered


def damaged_workbooks(parsed_df: DataFrame) -> DataFrame:
    """Return the ``file_path`` and ``problem`` of each workbook that failed to parse."""
    return parsed_df.where(col("problem").isNotNull()).select("file_path", "problem")


def explode_workbook_cells(parsed_df: DataFrame) -> DataFrame:
    """Return one row per non-empty cell, with its column ``header``, ``cell_text`` and ``number``."""
    cells = parsed_df.select("file_path", "row_no", "header", inline("cells"))
    header = get("header", col("column_no") - 1).alias("header")
    return cells.select(
        "file_path", "row_no", "column_no", header, "cell_text", "number"
    )


def to_sheet_rows(parsed_df: DataFrame) -> DataFrame:
    """Convert parsed rows to sheet rows with one entry per distinct header. Duplicate headers keep the first column."""
    header = col("header")
    columns = transform(
        header,
        lambda name, index: struct((index + 1).alias("column_no"), name.alias("name")),
    )
    named_columns = F.filter(columns, lambda column: column["name"].isNotNull())
    unique_columns = when(size("names") == size("named"), col("named")).otherwise(
        F.filter(
            "named",
            lambda column: array_position(header, column["name"])
            == column["column_no"],
        )
    )
    cells_by_column = map_from_arrays(col("cells.column_no"), col("cells"))
    aligned = map_values(
        map_zip_with(
            map_from_entries(unique_columns),
            cells_by_column,
            lambda _key, _name, cell: cell,
        )
    )
    return (
        parsed_df.where(col("problem").isNull())
        .withColumns(
            {"names": array_distinct(array_compact(header)), "named": named_columns}
        )
        .withColumn("aligned", F.slice(aligned, 1, size("names")))
        .select(
            col("file_path").alias("file"),
            "row_no",
            "names",
            col("aligned.cell_text").alias("texts"),
            col("aligned.number").alias("numbers"),
        )
    )


def _iter_sheet_batches(path: str, content: bytes) -> Iterator[pa.RecordBatch]:
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        sheet_path, shared_strings = _find_first_sheet(archive)
        header, rows, row_no = [], [], 0
        for _, element in ElementTree.iterparse(archive.open(sheet_path)):
            if element.tag.rpartition("}")[2] != "row":
                continue
            row_no = int(element.get("r", row_no + 1))
            cells = _parse_row_cells(element, shared_strings)
            element.clear()
            if row_no == 1:
                header_names = {
                    column: f"{number:.15g}" if text is None else text
                    for column, text, number in cells
                }
                header = [
                    header_names.get(column + 1)
                    for column in range(max(header_names, default=0))
                ]
            elif cells:
                rows.append(
                    {
                        "file_path": path,
                        "row_no": row_no,
                        "header": header,
                        "cells": cells,
                    }
                )
            if len(rows) == _ROWS_PER_BATCH:
                yield pa.RecordBatch.from_pylist(rows, _SHEET_ROW_SCHEMA)
                rows = []
        yield pa.RecordBatch.from_pylist(rows, _SHEET_ROW_SCHEMA)


def _find_first_sheet(archive: zipfile.ZipFile) -> tuple[str, list[str]]:
    """Return the archive path of the first sheet in workbook order, and the workbook's shared strings."""

    def resolve_target(rel: ElementTree.Element) -> str:
        return posixpath.normpath(posixpath.join("/xl", rel.attrib["Target"])).lstrip(
            "/"
        )

    rels = {
        rel.get("Id"): rel
        for rel in ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels"))
    }
    first_sheet = ElementTree.fromstring(archive.read("xl/workbook.xml")).findall(
        "{*}sheets/{*}sheet"
    )[0]
    rel_id = {name.rpartition("}")[2]: value for name, value in first_sheet.items()}[
        "id"
    ]
    candidate_paths = [
        resolve_target(rel)
        for rel in rels.values()
        if rel.get("Type", "").endswith("/sharedStrings")
    ]
    strings_path = candidate_paths[0] if candidate_paths else "xl/sharedStrings.xml"
    items = (
        ElementTree.fromstring(archive.read(strings_path)).findall("{*}si")
        if strings_path in archive.namelist()
        else []
    )
    return resolve_target(rels[rel_id]), [_extract_text(item) for item in items]


def _extract_text(item: ElementTree.Element) -> str:
    return "".join(
        run.text or "" for run in item.findall("{*}t") + item.findall("{*}r/{*}t")
    )


def _parse_row_cells(
    row: ElementTree.Element, shared_strings: list[str]
) -> list[tuple[int, str | None, float | None]]:
    """Return ``(column_no, text, number)`` for each non-empty cell, with either the text or the number set."""
    cells, column_no = {}, 0
    for cell in row.iterfind("{*}c"):
        column_letters = cell.get("r", "").rstrip("0123456789")
        column_no = (
            reduce(
                lambda acc, letter: 26 * acc + int(letter, 36) - 9, column_letters, 0
            )
            or column_no + 1
        )
        cell_type = cell.get("t", "n")
        value = cell.findtext("{*}v")
        if cell_type == "inlineStr":
            value = "".join(map(_extract_text, cell.findall("{*}is")))
        elif cell_type == "s" and value:
            value = shared_strings[int(value)]
        if value:
            cells[column_no] = (
                (column_no, None, float(value))
                if cell_type in ("n", "b")
                else (column_no, value, None)
            )
    return list(cells.values())
