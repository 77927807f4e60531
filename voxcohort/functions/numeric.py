"""Numeric expressions that treat NaN, infinity and unparseable text as missing values."""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    call_function,
    coalesce,
    col,
    exp,
    get,
    lit,
    log,
    reflect,
    replace,
    rint,
    shiftrightunsigned,
    trim,
    try_divide,
    when,
    xxhash64,
)

ColumnOrName = Column | str

# Missing-value markers written by statistics packages and spreadsheets.
NULL_TOKENS = ("#NULL!", "NULL", "N/A", "")

# Stricter than Spark's cast, which also accepts "1d", "inf" and hexadecimal; in a spreadsheet those are typos.
_NUMBER_PATTERN = r"\A *[+-]?[0-9]+([.,][0-9]+)?([eE][+-]?[0-9]+)? *\z"


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``; return a ``Column`` unchanged."""
    return col(value) if isinstance(value, str) else value


def is_finite(value: ColumnOrName) -> Column:
    """Return true unless the value is null, NaN or infinite. Spark orders NaN above infinity."""
    return coalesce(F.abs(value) < math.inf, lit(False))


def finite(value: ColumnOrName) -> Column:
    """Replace NaN and infinity with null."""
    return when(F.abs(value) < math.inf, as_column(value))


def ratio_or_zero(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the quotient, or 0 if the denominator is 0 or either operand is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def int_div(numerator: ColumnOrName | int, denominator: Column | int) -> Column | int:
    """Perform exact integer division, truncating towards zero for columns and using ``//`` for two Python ints."""
    if isinstance(numerator, int) and isinstance(denominator, int):
        return numerator // denominator
    return call_function("div", lit(as_column(numerator)), lit(denominator))


def parse_number(text: Column) -> Column:
    """Parse a number with a decimal comma or point; return null if it is invalid or not finite."""
    value = when(
        text.rlike(_NUMBER_PATTERN),
        replace(text, lit(","), lit(".")).try_cast("double"),
    )
    return get(F.filter(array(value), lambda x: F.abs(x) < math.inf), 0)


def is_null_token(text: Column) -> Column:
    """Return true if the text is null or a missing-value marker."""
    return text.isNull() | trim(text).isin(*NULL_TOKENS)


def to_bigint_or_null(value: ColumnOrName) -> Column:
    """Cast to bigint if the value has no fractional part; otherwise return null."""
    value = as_column(value)
    return when(value == rint(value), value.try_cast("bigint"))


def to_ticks(seconds: ColumnOrName, per_second: Column | int) -> Column:
    """Convert seconds to whole milliseconds or samples by truncation; return null for non-finite values."""
    return (as_column(seconds) * per_second).try_cast("bigint")


def sigmoid(margin: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1.0 / (1.0 + exp(-margin))


def deterministic_uniform(seed: int, *keys: ColumnOrName) -> Column:
    """Hash the seed and keys to a uniform value in [0, 1), so task retries produce the same result."""
    return shiftrightunsigned(xxhash64(lit(seed), *keys), 11) / float(2**53)


# Special functions and distributions that Spark SQL lacks.

# The rank-sum test uses the exact distribution if there are no ties and a class has at most this many values.
MAX_EXACT_CLASS_SIZE = 8
_PERIOD = math.lcm(*range(1, MAX_EXACT_CLASS_SIZE + 1))


def erfc(value: Column) -> Column:
    """Compute the complementary error function using the Commons Math library that ships with Spark."""
    return reflect(
        lit("org.apache.commons.math3.special.Erf"), lit("erfc"), value
    ).cast("double")


def digamma(value: Column) -> Column:
    """Compute the digamma function for arguments of at least 1, using six recurrence steps and an asymptotic series."""
    shifted = value + 6.0
    inverse_square = 1.0 / (shifted * shifted)
    series = inverse_square * (
        1 / 12
        - inverse_square * (1 / 120 - inverse_square * (1 / 252 - inverse_square / 240))
    )
    return (
        log(shifted)
        - 0.5 / shifted
        - series
        - sum(1.0 / (value + step) for step in range(6))
    )


def exact_rank_sum_p(u: Column, n_smaller: Column, n_larger: Column) -> Column:
    """Compute the exact two-sided Mann-Whitney p-value from the smaller U statistic; return null if ``u`` is null."""

    @arrow_udf("double")
    def p_values(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        counts_cache: dict[int, list[int]] = {}

        def compute_p_value(u: int, m: int, n: int) -> float:
            if m not in counts_cache:
                counts_cache[m] = _cumulative_partition_counts(m)
            return min(
                1.0,
                2
                * _count_rankings_up_to(u, m, n, counts_cache[m])
                / math.comb(m + n, m),
            )

        for columns in batches:
            rows = zip(*[column.to_pylist() for column in columns], strict=True)
            yield pa.array(
                [None if row[0] is None else compute_p_value(*row) for row in rows],
                pa.float64(),
            )

    return p_values(u, n_smaller, n_larger)


def _cumulative_partition_counts(max_parts: int) -> list[int]:
    """Return a table whose entry k counts the integer partitions of 0 through k into at most ``max_parts`` parts."""
    totals = [1] * (_PERIOD * (max_parts + 1))
    for part in range(1, max_parts + 1):
        for k in range(part, len(totals)):
            totals[k] += totals[k - part]
    return totals


def _count_rankings_up_to(u: int, m: int, n: int, totals: list[int]) -> int:
    """Count the rankings of m against n values whose U statistic is at most ``u``, using inclusion-exclusion."""

    def get_cumulative_count(k: int) -> int:
        if k < len(totals):
            return totals[k] if k >= 0 else 0
        # Within a residue class the totals follow a degree-m polynomial, so forward differences extend them to any n.
        steps, residue = divmod(k, _PERIOD)
        differences, value = totals[residue::_PERIOD], 0
        for order in range(m + 1):
            value += math.comb(steps, order) * differences[0]
            differences = [
                curr - prev for prev, curr in itertools.pairwise(differences)
            ]
        return value

    return sum(
        (-1) ** size * get_cumulative_count(u - size * n - sum(subset))
        for size in range(min(m, u // n) + 1)
        for subset in itertools.combinations(range(1, m + 1), size)
    )
