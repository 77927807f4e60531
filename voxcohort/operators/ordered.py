"""Window operations that stay parallel when group sizes are skewed.

A window sorts each group in a single task, so ``OrderedGroups`` first checks the size of the largest
group. If it fits in one task, plain windows are used. Otherwise the groups are split into tiles of
consecutive rows, the windows run per tile, and the results are adjusted using a one-row summary of
each tile. Both strategies return the same rows. Group keys must not be null.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    explode_outer,
    floor,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    sequence,
    spark_partition_id,
    struct,
)

from voxcohort.functions.numeric import ColumnOrName, as_column, int_div
from voxcohort.runtime import (
    ROWS_PER_TASK,
    max_group_size,
    materialize,
    compute_partition_count,
)

TILE = "_tile"

Aggregate = Callable[[ColumnOrName], Column]
WindowColumns = Callable[[WindowSpec], dict[str, Column]]

_FRAME_THROUGH_CURRENT = (Window.unboundedPreceding, Window.currentRow)
_FRAME_BEFORE_CURRENT = (Window.unboundedPreceding, -1)
_FRAME_UNBOUNDED = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class TiledWindowExpression:
    """A window expression decomposed into four parts so that it can be evaluated per tile."""

    within: Callable[[WindowSpec], Column]
    """Computes the partial result over the sorted rows of one tile."""
    summary: Callable[[Column], Column]
    """Aggregates a tile into a summary value, given the sort key."""
    across: Callable[[Column, WindowSpec], Column]
    """Computes the carry-over from other tiles, using a window over the group's sorted tile summaries."""
    combine: Callable[[Column, Column], Column]
    """Merges the partial result and the carry-over into the final value."""


def _cumulative_expression(
    aggregate: Aggregate, value: ColumnOrName, frame: tuple[int, int], combine: Callable
) -> TiledWindowExpression:
    return TiledWindowExpression(
        within=lambda window: aggregate(value).over(window.rowsBetween(*frame)),
        summary=lambda _key: aggregate(value),
        across=lambda summary, window: aggregate(summary).over(
            window.rowsBetween(*_FRAME_BEFORE_CURRENT)
        ),
        combine=combine,
    )


def _offset_expression(
    offset_fn: Callable, boundary_agg: Callable, value: ColumnOrName
) -> TiledWindowExpression:
    return TiledWindowExpression(
        within=lambda window: offset_fn(value).over(window),
        summary=lambda key: boundary_agg(value, key),
        across=lambda summary, window: offset_fn(summary).over(window),
        combine=coalesce,
    )


def _add_tile_offset(own: Column, carried: Column) -> Column:
    return own + coalesce(carried, lit(0))


def running_sum(value: ColumnOrName) -> TiledWindowExpression:
    """Return the cumulative sum of a non-null column, including the current row."""
    return _cumulative_expression(
        F.sum, value, _FRAME_THROUGH_CURRENT, _add_tile_offset
    )


def row_number() -> TiledWindowExpression:
    """Return the 1-based row number within the group, as a bigint."""
    return running_sum(lit(1))


def dense_rank() -> TiledWindowExpression:
    """Return the 1-based dense rank of the sort key within the group. This expression allows ties."""
    return TiledWindowExpression(
        within=lambda window: F.dense_rank().over(window).cast("bigint"),
        summary=count_distinct,
        across=lambda summary, window: F.sum(summary).over(
            window.rowsBetween(*_FRAME_BEFORE_CURRENT)
        ),
        combine=_add_tile_offset,
    )


def running_max(value: ColumnOrName) -> TiledWindowExpression:
    """Return the cumulative maximum, including the current row."""
    return _cumulative_expression(F.max, value, _FRAME_THROUGH_CURRENT, greatest)


def preceding_max(value: ColumnOrName) -> TiledWindowExpression:
    """Return the maximum over all preceding rows, or null for the first row."""
    return _cumulative_expression(F.max, value, _FRAME_BEFORE_CURRENT, greatest)


def lag_value(value: ColumnOrName) -> TiledWindowExpression:
    """Return the previous row's value of a non-null column, or null for the first row."""
    return _offset_expression(lag, max_by, value)


def following(value: ColumnOrName) -> TiledWindowExpression:
    """Return the next row's value of a non-null column, or null for the last row."""
    return _offset_expression(lead, min_by, value)


def group_aggregate(aggregate: Aggregate, value: ColumnOrName) -> TiledWindowExpression:
    """Return the group-level ``F.sum``, ``F.min`` or ``F.max`` on every row of the group."""
    return TiledWindowExpression(
        within=lambda window: aggregate(value).over(
            window.rowsBetween(*_FRAME_UNBOUNDED)
        ),
        summary=lambda _key: aggregate(value),
        across=lambda summary, window: aggregate(summary).over(
            window.rowsBetween(*_FRAME_UNBOUNDED)
        ),
        combine=lambda _own, carried: carried,
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped on ``by`` and sorted ascending by ``order``, which must be unique within a group."""

    source: DataFrame
    by: tuple[str, ...]
    order: tuple[ColumnOrName, ...]
    largest: int
    tiled: bool
    stored: bool = False
    """Whether ``source`` is cheap to re-read. If not, a tiled scan materializes it first, since it reads it twice."""

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        by: Sequence[str],
        order: Sequence[ColumnOrName],
        largest: int | None = None,
        approximate_place: Column | None = None,
    ) -> OrderedGroups:
        """Create ordered groups from ``rows``, tiling them if the largest group doesn't fit in one task.

        ``largest`` is an upper bound on the group size and is computed from the data if omitted.
        ``approximate_place`` is a number that is non-decreasing in the sort order and grows by about
        one or more per row, such as a frame number. It assigns tiles without a shuffle. Otherwise tiles
        come from range partitioning, which is materialized so that retried tasks see the same boundaries.
        """
        by, order = tuple(by), tuple(order)
        rows_per_task = ROWS_PER_TASK.of(rows)
        largest = max_group_size(rows, by) if largest is None else largest
        if largest <= rows_per_task:
            return cls(rows, by, order, largest, tiled=False)
        if approximate_place is not None:
            return cls(
                rows.withColumn(TILE, floor(approximate_place / rows_per_task)),
                by,
                order,
                largest,
                tiled=True,
            )
        range_partitioned = rows.repartitionByRange(
            compute_partition_count(rows.sparkSession), *by, *order
        )
        tiled_rows = materialize(
            range_partitioned.withColumn(TILE, spark_partition_id())
        )
        return cls(tiled_rows, by, order, largest, tiled=True, stored=True)

    @property
    def rows(self) -> DataFrame:
        """The underlying DataFrame, including added columns but without the internal tile column."""
        return self.source.drop(TILE)

    def where(self, condition: Column) -> OrderedGroups:
        """Filter rows by ``condition``. Later scans see only the remaining rows."""
        return replace(self, source=self.source.where(condition))

    def with_columns(self, **columns: Column) -> OrderedGroups:
        """Add columns that depend only on the current row."""
        return replace(self, source=self.source.withColumns(columns), stored=False)

    def keep(self, *columns: str) -> OrderedGroups:
        """Select only ``columns``, which must include the group keys and sort columns."""
        return replace(
            self, source=self.source.select(*dict.fromkeys([*columns, *self._keys]))
        )

    def scan(self, **exprs: TiledWindowExpression) -> OrderedGroups:
        """Add one column per window expression, named after its keyword."""
        window = self._window()
        columns = {name: expr.within(window) for name, expr in exprs.items()}
        if not self.tiled:
            return self.with_columns(**columns)
        source = self.source if self.stored else materialize(self.source)
        sort_key = struct(
            *[
                as_column(sort_col).alias(f"part_{i}")
                for i, sort_col in enumerate(self.order)
            ]
        )
        carry_cols = {name: f"_carried_{name}" for name in exprs}
        cross_tile_window = Window.partitionBy(*self.by).orderBy(TILE)
        carry_overs = (
            source.groupBy(*self._keys)
            .agg(
                *[
                    expr.summary(sort_key).alias(carry_cols[name])
                    for name, expr in exprs.items()
                ]
            )
            .withColumns(
                {
                    carry_cols[name]: expr.across(
                        col(carry_cols[name]), cross_tile_window
                    )
                    for name, expr in exprs.items()
                }
            )
        )
        combined = source.join(
            carry_overs.hint("shuffle_hash"), self._keys
        ).withColumns(
            {
                name: expr.combine(columns[name], col(carry_cols[name]))
                for name, expr in exprs.items()
            }
        )
        return replace(self, source=combined.drop(*carry_cols.values()), stored=False)

    def nearby(
        self, max_offset: int, columns: WindowColumns, **exprs: TiledWindowExpression
    ) -> DataFrame:
        """Add ``exprs``, then window ``columns`` that read at most ``max_offset`` preceding and following rows."""
        if not self.tiled:
            return self.scan(**exprs).source.withColumns(columns(self._window()))
        return with_bounded_window_columns(
            self.scan(_place=row_number(), **exprs).rows,
            self.by,
            "_place",
            max_offset,
            columns,
        ).drop("_place")

    @property
    def _keys(self) -> list[str]:
        return [*self.by, TILE] if self.tiled else list(self.by)

    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self._keys).orderBy(*self.order)


def with_bounded_window_columns(
    rows: DataFrame,
    by: Sequence[str],
    place: str,
    max_offset: int,
    columns: WindowColumns,
) -> DataFrame:
    """Add window ``columns`` that only read rows whose integer position ``place`` differs by at most ``max_offset``.

    Rows near a tile boundary are replicated into the adjacent tile, so no task has to process a whole group.
    """
    tile_size = ROWS_PER_TASK.of(rows)
    overlapping_tiles = sequence(
        int_div(col(place) - max_offset, tile_size),
        int_div(col(place) + max_offset, tile_size),
    )
    return (
        rows.withColumn(TILE, explode_outer(overlapping_tiles))
        .repartition(compute_partition_count(rows.sparkSession), *by, TILE)
        .withColumns(columns(Window.partitionBy(*by, TILE).orderBy(place)))
        .where(col(TILE) == int_div(place, tile_size))
        .drop(TILE)
    )
