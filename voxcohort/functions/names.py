"""String helpers for subject IDs, file names, column names and plot captions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    format_string,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    when,
)

from voxcohort.functions.numeric import ColumnOrName, as_column

# Patterns that capture the subject ID in the file names of raw, denoised and isolated recordings.
RECORDING_SUBJECT_PATTERN = r"IB-([0-9]{5,})"
DENOISED_SUBJECT_PATTERN = r"(?i)_([0-9]{5,})_denoised\.wav"
ISOLATED_SUBJECT_PATTERN = r"separated_IB-([0-9]+)_adolescent\.wav"

_WHITESPACE = " \t\n\r\v\f"


def extract_subject_id(
    name: ColumnOrName, pattern: str = RECORDING_SUBJECT_PATTERN
) -> Column:
    """Extract the subject ID from a file name, preserving leading zeros; return null if there is no match."""
    return nullif(regexp_extract(name, pattern, 1), lit(""))


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing ASCII whitespace."""
    return btrim(text, lit(_WHITESPACE))


def file_name(template: str, *args: ColumnOrName) -> Column:
    """Format a file name from a ``%s`` template. Slashes are percent-encoded to prevent path traversal."""
    percent_escaped = replace(format_string(template, *args), lit("%"), lit("%25"))
    return replace(percent_escaped, lit("/"), lit("%2F"))


def short_name(feature: Column) -> Column:
    """Strip the wave and family prefixes from a feature name: ``t1_paa_zcr_mean`` becomes ``zcr_mean``."""
    return regexp_replace(feature, r"\A[^_]*_[^_]*_?", "")


def format_p_value(p_value: ColumnOrName, alpha: float = 0.05) -> Column:
    """Format a p-value as a plot caption such as ``(p = 0.012) *``, starred if significant, or ``(p = NA)`` if null."""
    p_value = as_column(p_value)
    star = when(p_value < alpha, " *").otherwise("")
    return when(p_value.isNull(), "(p = NA)").otherwise(
        format_string("(p = %.3f)%s", p_value, star)
    )


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier; source spreadsheets have headers with spaces and dots."""
    return "`" + name.replace("`", "``") + "`"


def make_names_unique(names: Iterable[str], taken: Iterable[str] = ()) -> list[str]:
    """Append underscores to empty, taken or duplicate names, comparing case-insensitively as Spark does."""
    seen = {name.lower() for name in taken}
    result = []
    for name in names:
        while not name or name.lower() in seen:
            name += "_"
        seen.add(name.lower())
        result.append(name)
    return result
