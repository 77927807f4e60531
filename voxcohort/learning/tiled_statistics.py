"""Scaling statistics and mutual information for all training sets, using one sort of columns too large for a task.

Each value is shuffled once, together with its row's label in every set. A feature's sorted values are split into
tiles, and each tile counts its rows per set and class. Cumulative sums of those counts give the global ranks, which
locate the quartiles. They also identify each tile's halo: the adjacent same-class points needed for k-NN distances.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    map_from_entries,
    monotonically_increasing_id,
    nullif,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from voxcohort.functions.numeric import digamma
from voxcohort.functions.vectors import constant
from voxcohort.learning.information import (
    N_NEIGHBOURS,
    digamma_table,
    kth_neighbour_distances,
    noise_key,
    break_ties,
)
from voxcohort.matrices import group_row_indices, to_matrix
from voxcohort.runtime import (
    ROWS_PER_TASK,
    materialize_lookup,
    materialize,
    compute_partition_count,
)

_QUANTILES = {"least": 0.0, "q1": 0.25, "center": 0.5, "q3": 0.75, "greatest": 1.0}
# The k nearest same-class points outside a tile can have radii that overlap it, and those radii need k more points.
_HALO_SIZE = 2 * N_NEIGHBOURS
_TILE_BYTES = 8 << 20
# ``lane`` is a set's index in ``set_ids``. A run is the group of rows with the same lane and label in one tile.
_COLUMN = ["slot", "lane"]
_CLASS = ["slot", "lane", "label"]
_POINT_SCHEMA = "rank bigint, value double, noise bigint"


def statistics_by_tiles(
    cases_df: DataFrame, set_ids: Sequence[int], n_rows: int, with_information: bool
) -> DataFrame:
    """Compute ``center``, ``spread`` and ``mi`` per ``set_id`` and ``slot``, skipping features constant in that set.

    ``cases_df`` has ``features``, the noise key columns, and ``labels`` (negative where a set doesn't train on the row).
    """
    tiles_df = materialize(_build_sorted_tiles(cases_df, len(set_ids)))
    runs_df = materialize(_rank_runs(tiles_df))
    stats_df = materialize(_compute_scaling(tiles_df, runs_df))
    if with_information:
        stats_df = stats_df.join(
            _compute_mutual_information(tiles_df, runs_df, stats_df, n_rows), _COLUMN
        )
    set_id = constant(list(map(int, set_ids)), "array<int>")[col("lane")].alias(
        "set_id"
    )
    return stats_df.select(
        set_id,
        "slot",
        "center",
        "spread",
        "mi" if with_information else lit(0.0).alias("mi"),
    )


def _build_sorted_tiles(cases_df: DataFrame, num_sets: int) -> DataFrame:
    """Return one row per ``slot`` and ``tile``, in sort order, with binary ``values``, ``noise`` and ``labels``."""
    tile_size = max(1, min(ROWS_PER_TASK.of(cases_df), _TILE_BYTES // (16 + num_sets)))

    def pack_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first_batch in batches:
            rows = pa.concat_batches(
                [
                    first_batch,
                    *itertools.islice(
                        batches, max(tile_size // len(first_batch) - 1, 0)
                    ),
                ]
            )
            for slot, indices in group_row_indices(rows["slot"]):
                for tile in (
                    rows.take(indices[start : start + tile_size])
                    for start in range(0, len(indices), tile_size)
                ):
                    arrays = (
                        tile["value"].to_numpy(),
                        tile["noise"].to_numpy(),
                        to_matrix(tile["labels"]).T,
                    )
                    columns = [
                        pa.array([slot], pa.int32()),
                        *[[array.tobytes()] for array in arrays],
                    ]
                    yield pa.record_batch(
                        columns, ["slot", "values", "noise", "labels"]
                    )

    exploded_df = cases_df.select(
        "labels", "shift", "stride", posexplode("features").alias("slot", "value")
    )
    noise = noise_key(col("shift"), col("stride"), col("slot"))
    sort_keys = "slot", "value", "noise"
    return (
        exploded_df.select("slot", "value", noise.alias("noise"), "labels")
        .repartitionByRange(compute_partition_count(cases_df.sparkSession), *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(pack_tiles, "slot int, values binary, noise binary, labels binary")
        .withColumn("tile", monotonically_increasing_id())
    )


def _unpack_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each tile's row, values, noise keys and label matrix (one row per lane)."""
    for row in (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    ):
        values = np.frombuffer(row["values"])
        noise = np.frombuffer(row["noise"], np.int64)
        yield row, values, noise, np.frombuffer(row["labels"], np.int8).reshape(
            -1, len(values)
        )


def _flat_map_tiles(
    tiles_df: DataFrame, func: Callable[..., Iterator[tuple]], columns_ddl: str
) -> DataFrame:
    """Apply ``func`` to each unpacked tile and prefix the tuples it yields with ``slot`` and ``tile``."""
    schema = StructType.fromDDL(f"slot int, tile bigint, lane int, {columns_ddl}")
    arrow_type = pa.struct(to_arrow_schema(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, *arrays in _unpack_tiles(batches):
            records = [
                (row["slot"], row["tile"], *fields) for fields in func(row, *arrays)
            ]
            yield pa.RecordBatch.from_struct_array(pa.array(records, arrow_type))

    return tiles_df.mapInArrow(map_batches, schema)


def _rank_runs(tiles_df: DataFrame) -> DataFrame:
    """Compute each run's ``count``, boundary points (``edges``), offset in its class (``before``) and ``class_size``."""

    def summarize_runs(
        _row: dict, values: np.ndarray, noise: np.ndarray, labels: np.ndarray
    ) -> Iterator[tuple]:
        for (lane, lane_labels), label in itertools.product(enumerate(labels), (0, 1)):
            indices = np.flatnonzero(lane_labels == label)
            ranks = sorted(
                {*range(len(indices))[:_HALO_SIZE], *range(len(indices))[-_HALO_SIZE:]}
            )
            yield lane, label, len(indices), [
                (rank, values[indices[rank]], noise[indices[rank]]) for rank in ranks
            ]

    runs_df = _flat_map_tiles(
        tiles_df,
        summarize_runs,
        f"label int, count bigint, edges array<struct<{_POINT_SCHEMA}>>",
    )
    class_window = Window.partitionBy(*_CLASS)
    offset = F.sum("count").over(class_window.orderBy("tile")) - col("count")
    return runs_df.withColumns(
        {"before": offset, "class_size": F.sum("count").over(class_window)}
    )


def _attach_tile_entries(tiles_df: DataFrame, entries_df: DataFrame) -> DataFrame:
    """Inner join each tile to the list of its ``entries``. A tile has only a few entries per lane."""
    entry_list = collect_list(struct(*entries_df.drop("slot", "tile").columns)).alias(
        "entries"
    )
    return tiles_df.join(
        materialize_lookup(entries_df.groupBy("tile").agg(entry_list)), "tile"
    )


def _compute_scaling(tiles_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Compute scaling from exact quartiles. Only tiles that contain a required order statistic are unpacked."""
    totals = [F.sum(name).alias(name) for name in ("count", "before", "class_size")]
    rank_ranges_df = (
        runs_df.groupBy(*_COLUMN, "tile")
        .agg(*totals)
        .withColumnRenamed("class_size", "n")
    )
    positions = {
        name: (col("n") - 1) * quantile for name, quantile in _QUANTILES.items()
    }
    ranks = array_distinct(
        F.array(
            *[round_fn(pos) for pos in positions.values() for round_fn in (floor, ceil)]
        )
    )
    required_ranks_df = (
        rank_ranges_df.withColumn("rank", explode(ranks))
        .where((col("rank") - col("before")).between(0, col("count") - 1))
        .drop("count")
    )

    def get_order_stats(
        row: dict, values: np.ndarray, _noise: np.ndarray, labels: np.ndarray
    ) -> Iterator[tuple]:
        for entry in row["entries"]:
            yield entry["lane"], entry["n"], entry["rank"], values[
                labels[entry["lane"]] >= 0
            ][entry["rank"] - entry["before"]]

    def interpolate(pos: Column) -> Column:
        low = col("picked")[floor(pos)]
        high = col("picked")[ceil(pos)]
        fraction = pos % 1
        return when(fraction < 0.5, low + (high - low) * fraction).otherwise(
            high - (high - low) * (1 - fraction)
        )

    iqr = nullif(col("q3") - col("q1"), lit(0.0))
    return (
        _flat_map_tiles(
            _attach_tile_entries(tiles_df, required_ranks_df),
            get_order_stats,
            "n bigint, rank bigint, value double",
        )
        .groupBy(*_COLUMN, "n")
        .agg(map_from_entries(collect_list(struct("rank", "value"))).alias("picked"))
        .withColumns({name: interpolate(pos) for name, pos in positions.items()})
        .where(col("least") < col("greatest"))
        .select(
            *_COLUMN,
            "center",
            coalesce(iqr, lit(1.0)).alias("spread"),
            coalesce(iqr, col("greatest") - col("least")).alias("extent"),
        )
    )


def _with_halos(runs_df: DataFrame) -> DataFrame:
    """Replace each run's ``edges`` with its ``halo``: the same-class points just before and after it, sorted by rank."""
    rank = col("rank")
    start = col("before")
    end = col("before") + col("count")
    points_df = (
        runs_df.select(*_CLASS, "before", inline("edges"))
        .withColumn("rank", rank + start)
        .drop("before")
    )
    halo_ranks = concat(
        sequence(start - _HALO_SIZE, start - 1), sequence(end, end + _HALO_SIZE - 1)
    )
    point = when(col("value").isNotNull(), struct("rank", "value", "noise"))
    base_df = runs_df.drop("edges")
    return (
        base_df.withColumn("rank", explode(halo_ranks))
        .join(points_df.hint("merge"), [*_CLASS, "rank"], "left")
        .groupBy(*base_df.columns)
        .agg(sort_array(collect_list(point)).alias("halo"))
    )


def _compute_mutual_information(
    tiles_df: DataFrame, runs_df: DataFrame, scaling_df: DataFrame, n_rows: int
) -> DataFrame:
    """Estimate mutual information, aggregating interior points per tile and boundary points' counts across tiles."""

    def compute_partials(
        row: dict, values: np.ndarray, noise: np.ndarray, labels: np.ndarray
    ) -> Iterator[tuple]:
        digammas = digamma_table(len(values) + N_NEIGHBOURS)
        for run in row["entries"]:
            key = (run["lane"], run["label"], run["class_size"])
            lane_labels = labels[run["lane"]]
            ranks, other_counts = _count_other_class_neighbours(
                run, values, noise, lane_labels, n_rows
            )
            k = min(N_NEIGHBOURS, run["class_size"] - 1)
            local_ranks = ranks - run["before"]
            is_interior = (local_ranks >= k) & (local_ranks < run["count"] - k)
            yield *key, None, 0, digammas[
                k + np.maximum(other_counts[is_interior], 0)
            ].sum()
            for i in np.flatnonzero(
                ~is_interior & (local_ranks >= -k) & (local_ranks < run["count"] + k)
            ):
                yield *key, ranks[i], other_counts[i], 0.0

    entries_df = _with_halos(runs_df).join(
        materialize_lookup(scaling_df.drop("spread")), _COLUMN
    )
    columns_ddl = (
        "label int, class_size bigint, rank bigint, intruders bigint, settled double"
    )
    class_size = col("class_size")
    k = least(col("class_size") - 1, lit(N_NEIGHBOURS))
    boundary_term = digamma(k + greatest(F.sum("intruders"), lit(0)))
    term = when(col("rank").isNull(), F.sum("settled")).otherwise(boundary_term)
    class_term = class_size * (digamma(k) - digamma(class_size)) - col("terms")
    return (
        _flat_map_tiles(
            _attach_tile_entries(tiles_df, entries_df), compute_partials, columns_ddl
        )
        .groupBy(*_CLASS, "class_size", "rank")
        .agg(term.alias("term"))
        .groupBy(*_CLASS, "class_size")
        .agg(F.sum("term").alias("terms"))
        .groupBy(*_COLUMN)
        .agg(
            greatest(
                digamma(F.sum(class_size)) + F.sum(class_term) / F.sum(class_size),
                lit(0.0),
            ).alias("mi")
        )
    )


def _count_other_class_neighbours(
    run: dict, values: np.ndarray, noise: np.ndarray, labels: np.ndarray, n_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the rank of each run and halo point, and the number of the tile's other-class points in its k-NN radius."""

    def jitter_and_sort(raw_values: np.ndarray, noise_keys: np.ndarray) -> np.ndarray:
        centred = raw_values - run["center"]
        return np.sort(
            break_ties(centred, np.abs(centred) + run["extent"], noise_keys, n_rows)
        )

    is_same_class = labels == run["label"]
    is_other_class = labels == 1 - run["label"]
    halo = {
        name: [point[name] for point in run["halo"]]
        for name in ("rank", "value", "noise")
    }
    points = jitter_and_sort(
        np.append(values[is_same_class], halo["value"]),
        np.append(noise[is_same_class], halo["noise"]),
    )
    other_points = jitter_and_sort(values[is_other_class], noise[is_other_class])
    radii = kth_neighbour_distances(points[None], run["class_size"])[0]
    ranks = min([run["before"], *halo["rank"]]) + np.arange(len(points))
    return ranks, other_points.searchsorted(points + radii) - other_points.searchsorted(
        points - radii, "right"
    )
