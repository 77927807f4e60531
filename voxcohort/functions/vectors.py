"""Expressions over array columns."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    col,
    from_json,
    get,
    lit,
    map_values,
    map_zip_with,
    size,
    sqrt,
    when,
    zip_with,
)

from voxcohort.functions.numeric import ColumnOrName, ratio_or_zero


def constant(value: object, data_type: str) -> Column:
    """Build a single literal from a list or dict. ``F.lit`` would create one expression per element."""
    return from_json(lit(json.dumps(value)), data_type)


def array_sum(values: ColumnOrName) -> Column:
    """Sum an array that contains no nulls."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def dot(left: str, right: str, dimensions: int) -> Column:
    """Compute the dot product of two array columns in double precision; return null if an element is missing."""

    # An unrolled sum benefits from codegen, whereas higher-order functions are interpreted and ten times slower.
    # Pairwise summation keeps the expression tree shallow, which keeps query planning fast.
    def sum_products(indices: range) -> Column:
        if len(indices) == 1:
            return get(left, indices[0]).cast("double") * get(right, indices[0])
        return sum_products(indices[: len(indices) // 2]) + sum_products(
            indices[len(indices) // 2 :]
        )

    return sum_products(range(dimensions))


def norm(vector: str, dimensions: int) -> Column:
    """Compute the Euclidean (L2) norm."""
    return sqrt(dot(vector, vector, dimensions))


def unit_vector(vector: ColumnOrName) -> Column:
    """Normalise the vector to unit length; a zero vector stays zero."""
    l2_norm = sqrt(
        aggregate(vector, lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )
    return zip_with(vector, array_repeat(l2_norm, size(vector)), ratio_or_zero)


def get_map_values(map_col: Column, keys: Sequence[str]) -> Column:
    """Return the map's values for the distinct ``keys``, in that order, with null for missing keys.

    Each key lookup scans the whole map, so looking up every key would be quadratic. Zipping with
    a map of the requested keys is linear and preserves their order.
    """
    key_map = constant(dict.fromkeys(keys), "map<string,double>")
    return F.slice(
        map_values(map_zip_with(key_map, map_col, lambda _key, _null, value: value)),
        1,
        len(keys),
    )


def with_count_below(
    df: DataFrame, output_col: str, sorted_array_col: str, length: int, value_col: str
) -> DataFrame:
    """Add ``output_col``, counting how many of the ``length`` elements of an ascending array are below ``value_col``.

    Each binary search step is a separate projection, which Spark compiles into straight-line code.
    """
    df = df.withColumn(output_col, lit(0))
    for stride in (1 << bit for bit in reversed(range(length.bit_length()))):
        is_below = get(sorted_array_col, col(output_col) + (stride - 1)) < col(
            value_col
        )
        df = df.withColumn(
            output_col, col(output_col) + when(is_below, stride).otherwise(0)
        )
    return df
