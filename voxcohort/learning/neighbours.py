"""K-nearest-neighbour search within each group of points, by Euclidean distance.

Point pairs are never materialized as rows: each task compares two bounded blocks of vectors and emits only the
top k. Exact search compares all blocks of a group, because distance bounds cannot prune any of them in a hundred
dimensions. Approximate search uses an inverted file (IVF) index: a large group is partitioned into cells around
k-means centroids, and each query probes its own cell and the nearest few others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    count_if,
    explode,
    lit,
    min_by,
    pmod,
    posexplode,
    sequence,
    when,
    xxhash64,
)

from voxcohort.functions.numeric import deterministic_uniform
from voxcohort.functions.vectors import constant
from voxcohort.learning.sets import sum_by_key
from voxcohort.matrices import (
    from_bytes,
    group_row_indices,
    to_bytes,
    to_list_array,
    to_matrix,
)
from voxcohort.operators.ranking import top_n
from voxcohort.runtime import (
    CELLS_PER_TASK,
    VECTORS_PER_CELL,
    materialize_lookup,
    materialize,
    new_scratch_folder,
    compute_partition_count,
)
from voxcohort.study import SEED

_NEIGHBOUR_SCHEMA = "group int, row_id bigint, probe int, position int, neighbour_row_id bigint, distance double"
_POINT_KEY = ["group", "row_id"]
_QUERY_BATCH_SIZE = 256
# Minimum candidate count for the float32 prefilter, and the chunk size in which it searches for minima.
_SIEVED_FROM, _RUN = 2048, 512
# Squared norms up to this don't overflow in float32, and any underflow is smaller than its reciprocal.
_FLOAT32_SAFE_MAX = 1e30
_BLOCKS_PER_TASK = 2
# A large family is split into this many stripes. The top k are found per stripe, then merged by a shuffle.
_N_STRIPES = 3
_KMEANS_ITERATIONS = 3
_AUDIT_SAMPLE_SIZE = 400
# Relative tolerance for treating distances as tied, since rounding differs between blocks.
_TIE_TOLERANCE = 1e-9


def nearest_neighbours(
    points: DataFrame,
    sizes: Mapping[int, int],
    k: int,
    slack: float = 0.0,
    recall: float = 0.0,
) -> DataFrame:
    """Return up to ``k`` rows per query point, with ``position``, ``neighbour_row_id`` and the exact ``distance``.

    ``points`` has an integer ``group``, a ``row_id``, a ``vector`` and an ``asks`` flag that marks the query points.
    ``sizes`` holds each group's row count. The search is exact unless ``slack`` is set: the fraction by which a
    group's total distance may exceed the exact total. In that case, an exact search on a sample estimates the fewest
    cells to probe to stay within ``slack`` and find at least the fraction ``recall`` of true neighbours, counting ties.
    """
    if not 0 <= recall <= 1:
        raise ValueError("recall must be between 0 and 1")
    if max(sizes.values(), default=0) <= VECTORS_PER_CELL.of(points):
        partitioned = points.withColumn("probe", lit(0)).repartitionById(
            compute_partition_count(points.sparkSession), "group"
        )
        neighbours = partitioned.groupBy("group").applyInArrow(
            lambda table: _compare_blocks(table.filter(table["asks"]), table, k),
            _NEIGHBOUR_SCHEMA,
        )
        return neighbours.drop("probe")
    points = materialize(points)
    if not slack:
        flat_index = _IvfIndex(points.withColumn("cell", lit(0)), centres={})
        queries = flat_index.points.where(col("asks")).withColumn("probe", lit(0))
        return _nearest(flat_index.search(queries, k), k).drop("probe")
    index = _IvfIndex.divide(points, sizes)
    query_points = index.points.where(col("asks"))
    local_knn = materialize(
        _nearest(index.search(query_points.withColumn("probe", lit(0)), k), k)
    )
    radii = local_knn.where(col("position") == k).select(
        *_POINT_KEY, col("distance").alias("reach")
    )
    radius_queries = query_points.join(radii.hint("merge"), _POINT_KEY, "left").fillna(
        np.inf, ["reach"]
    )
    probe_counts = _estimate_probe_counts(
        index, radius_queries, local_knn, k, slack, recall
    )
    return _nearest(
        local_knn.unionByName(
            index.search(index.visits(radius_queries, probe_counts), k)
        ),
        k,
    ).drop("probe")


def nearest_neighbours_in_views(
    points: DataFrame,
    sizes: Sequence[int],
    views: Sequence[Callable[[np.ndarray], np.ndarray]],
    k: int,
) -> DataFrame:
    """The exact ``nearest_neighbours`` of large groups that are overlapping views of the same points.

    A point has a ``family``, whose ``sizes`` are known, a ``row_id``, a ``vector``, its ``groups`` and whether it
    ``asks`` in each. Vectors are stored once for the whole family, in blocks that are paired without a shuffle. A task
    takes some blocks past a stripe of the others, applies the ``views``, and emits only the nearest in the stripe. So
    the comparisons grow with the square of a family, but what is shuffled and stored grows in step with it.
    """
    spark = points.sparkSession
    block_counts = [max(1, -(-size // VECTORS_PER_CELL.of(points))) for size in sizes]
    offsets = np.cumsum([0, *block_counts]).tolist()
    family = col("family")
    offset, block_count = (
        constant(values, "array<int>")[family] for values in (offsets, block_counts)
    )

    def serialize_block(table: pa.Table) -> pa.Table:
        payload = to_bytes(
            table.select(["row_id", "vector", "groups", "asks"]).combine_chunks()
        )
        return (
            table.select(["family", "block"])
            .slice(0, 1)
            .append_column("points", [[payload]])
        )

    def search_stripe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_k: dict[tuple[int, int], pa.Table] = {}
        for candidates, block_id, queries in (
            row for batch in batches for row in zip(*batch.columns, strict=True)
        ):
            for group, neighbours in _compare_views(
                from_bytes(queries), from_bytes(candidates), views, k
            ):
                key = block_id.as_py(), group
                top_k[key] = (
                    _merge_nearest(top_k[key], neighbours, k)
                    if key in top_k
                    else neighbours
                )
        return (
            batch for neighbours in top_k.values() for batch in neighbours.to_batches()
        )

    folder = new_scratch_folder(spark, "neighbours")
    schema = "family int, block int, points binary"
    bucketed = points.withColumn(
        "block", offset + pmod(xxhash64("row_id"), block_count).cast("int")
    )
    serialized = (
        bucketed.repartitionById(offsets[-1], "block")
        .groupBy("block")
        .applyInArrow(serialize_block, schema)
    )
    serialized.write.partitionBy("family").option("compression", "zstd").parquet(folder)
    blocks = spark.read.schema(schema).parquet(folder)
    results = []
    for family_id in range(len(sizes)):
        family_blocks = blocks.where(family == family_id)
        stripes = family_blocks.select(col("points").alias("stored")).coalesce(
            _N_STRIPES
        )
        pairs = stripes.crossJoin(
            family_blocks.select("block", "points").hint("shuffle_replicate_nl")
        )
        results.append(pairs.mapInArrow(search_stripe, _NEIGHBOUR_SCHEMA))
    return _nearest(reduce(DataFrame.union, results), k).drop("probe")


def _compare_views(
    queries: pa.Table,
    stored: pa.Table,
    views: Sequence[Callable[[np.ndarray], np.ndarray]],
    k: int,
) -> Iterator[tuple[int, pa.Table]]:
    """Run ``_compare_blocks`` for each group present in both blocks, after applying that group's view."""

    def get_rows_by_group(block: pa.Table, queries_only: bool) -> dict[int, np.ndarray]:
        groups = block["groups"].combine_chunks()
        is_query = block["asks"].combine_chunks().flatten().to_numpy(False)
        parent_rows = groups.value_parent_indices().to_numpy()
        mask = is_query | (not queries_only)
        return {
            group: parent_rows[indices[mask[indices]]]
            for group, indices in group_row_indices(groups.flatten())
        }

    def apply_view(block: pa.Table, group: int, rows: np.ndarray) -> pa.Table:
        keys = {
            "group": np.full(len(rows), group, np.int32),
            "probe": np.zeros(len(rows), np.int32),
        }
        vectors = to_list_array(views[group](to_matrix(block["vector"])[rows]))
        return pa.table(
            {**keys, "row_id": block["row_id"].take(rows), "vector": vectors}
        )

    candidates = get_rows_by_group(stored, queries_only=False)
    for group, rows in get_rows_by_group(queries, queries_only=True).items():
        if len(rows) and group in candidates:
            yield group, _compare_blocks(
                apply_view(queries, group, rows),
                apply_view(stored, group, candidates[group]),
                k,
            )


def _merge_nearest(one: pa.Table, other: pa.Table, k: int) -> pa.Table:
    """Merge two neighbour tables for the same group, keeping the ``k`` nearest per point."""
    combined = pa.concat_tables([one, other]).combine_chunks()
    order = np.lexsort(
        [
            combined[name].to_numpy()
            for name in ("neighbour_row_id", "distance", "row_id")
        ]
    )
    row_ids = combined["row_id"].to_numpy()[order]
    return combined.take(
        order[np.arange(len(row_ids)) - row_ids.searchsorted(row_ids) < k]
    )


def _nearest(found: DataFrame, k: int, *also_by: str) -> DataFrame:
    return top_n(found, [*_POINT_KEY, *also_by], ["distance", "neighbour_row_id"], k)


def _sample_predicate(
    expected: Mapping[int, float], sizes: Mapping[int, int], seed: int
) -> Column:
    """Build a filter that samples approximately the ``expected`` number of points from each group."""
    fractions = [
        expected.get(group, 0) / max(sizes.get(group, 0), 1)
        for group in range(max(sizes, default=0) + 1)
    ]
    return (
        deterministic_uniform(seed, *_POINT_KEY)
        < constant(fractions, "array<double>")[col("group")]
    )


def _estimate_probe_counts(
    cells: _IvfIndex,
    queries: DataFrame,
    local_knn: DataFrame,
    k: int,
    slack: float,
    recall: float,
) -> dict[int, int]:
    """Return the fewest extra cells to probe per group for a sample to stay within half the allowed slack and misses.

    The other half is a margin for sampling error. Probing every cell within the search radius is exact, so at least
    one probe count always qualifies.
    """
    sizes = dict(queries.groupBy("group").count().collect())
    in_sample = _sample_predicate(
        dict.fromkeys(sizes, _AUDIT_SAMPLE_SIZE), sizes, SEED + 1
    )
    neighbours = local_knn.where(in_sample).unionByName(
        cells.search(cells.visits(queries.where(in_sample), {}), k)
    )
    max_cells = max(map(len, cells.centres.values()))
    probe_grid = [0, *[1 << bit for bit in range(max_cells.bit_length() + 1)]]
    probed = neighbours.withColumn("probes", explode(lit(probe_grid))).where(
        col("probe") <= col("probes")
    )
    kth_distance = F.max(when(col("probes") == probe_grid[-1], col("distance"))).over(
        Window.partitionBy(*_POINT_KEY)
    )
    evaluated = _nearest(probed, k, "probes").withColumn(
        "hit", col("distance") <= (1 + _TIE_TOLERANCE) * kth_distance
    )
    totals = evaluated.groupBy("group", "probes").agg(
        F.count("*"), F.sum("distance"), count_if("hit")
    )
    stats = sorted(map(tuple, totals.collect()))
    exact = {group: (count, distance) for group, _, count, distance, _ in stats}
    return {
        group: probes
        for group, probes, count, distance, hits in reversed(stats)
        if count == exact[group][0]
        and distance <= (1 + slack / 2) * exact[group][1]
        and (not recall or count - hits <= (1 - recall) / 2 * count)
    }


@dataclass(frozen=True)
class _IvfIndex:
    """An inverted file index in which each point is assigned to the ``cell`` of its nearest centroid."""

    points: DataFrame
    centres: Mapping[int, np.ndarray]

    @classmethod
    def divide(cls, points: DataFrame, sizes: Mapping[int, int]) -> _IvfIndex:
        first_points = (
            points.groupBy("group")
            .agg(min_by("vector", "row_id").alias("vector"))
            .toArrow()
        )
        # All centroids together must fit in one task. Cells that remain oversized are sharded at search time.
        max_centroids = CELLS_PER_TASK.of(points) // max(
            1, sum(map(len, first_points["vector"]))
        )
        centroid_counts = {
            group: min(4 * size // VECTORS_PER_CELL.of(points), max_centroids, 2048)
            for group, size in sizes.items()
        }
        sample = (
            points.where(_sample_predicate(centroid_counts, sizes, SEED))
            .toArrow()
            .sort_by("row_id")
            .select(first_points.column_names)
        )
        seeds = pa.concat_tables([first_points, sample.cast(first_points.schema)])
        centres = {
            group: matrix
            for group, _, matrix in _iter_groups(seeds["group"], seeds["vector"])
        }
        for _ in range(_KMEANS_ITERATIONS):
            centres = _update_centroids(points, centres)

        @arrow_udf("int")
        def assign_cell(groups: pa.Array, vectors: pa.Array) -> pa.Array:
            cell_ids = np.zeros(len(groups), np.int32)
            for group, rows, matrix in _iter_groups(groups, vectors):
                cell_ids[rows] = _partial_squared_distances(
                    matrix, centres[group]
                ).argmin(axis=1)
            return pa.array(cell_ids)

        return cls(
            materialize(points.withColumn("cell", assign_cell("group", "vector"))),
            centres,
        )

    def visits(self, queries: DataFrame, probe_counts: Mapping[int, int]) -> DataFrame:
        """Return one row per query and other cell within the radius ``reach``, ranked nearest first in ``probe``."""
        centres = self.centres

        @arrow_udf("array<int>")
        def select_probe_cells(
            groups: pa.Array, vectors: pa.Array, cell_ids: pa.Array, radii: pa.Array
        ) -> pa.Array:
            probe_cells = [None] * len(groups)
            for group, rows, matrix in _iter_groups(groups, vectors):
                centroids = centres[group]
                assigned = cell_ids.to_numpy()[rows]
                radius = radii.to_numpy()[rows]
                partial_distances = _partial_squared_distances(matrix, centroids)
                spacing = np.sqrt(
                    np.maximum(
                        _partial_squared_distances(centroids, centroids)
                        + np.vecdot(centroids, centroids)[:, None],
                        1e-300,
                    )
                )
                # No point in a cell is closer than the hyperplane bisecting its centroid and the query's centroid.
                lower_bounds = (
                    partial_distances
                    - partial_distances[np.arange(len(rows)), assigned, None]
                ) / (2 * spacing[assigned])
                in_range = (lower_bounds < radius[:, None]) & (
                    np.arange(len(centroids)) != assigned[:, None]
                )
                for i, order in enumerate(
                    partial_distances.argsort(axis=1).astype(np.int32)
                ):
                    probe_cells[rows[i]] = order[in_range[i, order]][
                        : probe_counts.get(group) if radius[i] < np.inf else None
                    ]
            return pa.array(probe_cells, pa.list_(pa.int32()))

        with_cells = materialize(
            queries.withColumn(
                "cells", select_probe_cells("group", "vector", "cell", "reach")
            )
        )
        probes = with_cells.select(
            *_POINT_KEY, "vector", posexplode("cells").alias("probe", "cell")
        )
        return probes.withColumn("probe", col("probe") + 1)

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Find the nearest points in each query's ``cell``. Oversized cells are split into a grid of bounded blocks."""
        cell_key = ["group", "cell"]
        limit = VECTORS_PER_CELL.of(queries)
        shard_counts = [
            df.groupBy(*cell_key).agg(ceil(F.count("*") / limit).alias(f"{axis}s"))
            for df, axis in ((queries, "grid_row"), (self.points, "grid_column"))
        ]
        grids = materialize_lookup(shard_counts[0].join(shard_counts[1], cell_key))
        block_key = [*cell_key, "grid_row", "grid_column"]
        # Scale the partition count with the block count so that each task's input stays bounded.
        block_count = (
            grids.agg(F.sum(col("grid_rows") * col("grid_columns"))).first()[0] or 0
        )

        def replicate_to_blocks(
            df: DataFrame, hash_axis: str, replicated_axis: str
        ) -> DataFrame:
            return (
                df.join(grids, cell_key)
                .withColumn(hash_axis, pmod(xxhash64("row_id"), f"{hash_axis}s"))
                .withColumn(
                    replicated_axis,
                    explode(sequence(lit(0), col(f"{replicated_axis}s") - 1)),
                )
            )

        def search_block(block: pa.Table) -> pa.Table:
            return _compare_blocks(
                block.filter(block["probe"].is_valid()),
                block.filter(block["probe"].is_null()),
                k,
            )

        return (
            replicate_to_blocks(queries, "grid_row", "grid_column")
            .unionByName(
                replicate_to_blocks(self.points, "grid_column", "grid_row"),
                allowMissingColumns=True,
            )
            .repartition(
                max(
                    compute_partition_count(queries.sparkSession),
                    block_count // _BLOCKS_PER_TASK,
                ),
                *block_key,
            )
            .groupBy(*block_key)
            .applyInArrow(search_block, _NEIGHBOUR_SCHEMA)
        )


def _iter_groups(
    groups: pa.Array, vectors: pa.Array
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each group with its row indices and vectors. Groups may differ in dimensionality."""
    return (
        (group, rows, to_matrix(vectors.take(rows)))
        for group, rows in group_row_indices(groups)
    )


def _partial_squared_distances(
    queries: np.ndarray, candidates: np.ndarray
) -> np.ndarray:
    """Return pairwise squared distances minus each query's squared norm, which doesn't affect their ranking."""
    return np.vecdot(candidates, candidates) + (-2 * queries) @ candidates.T


def _update_centroids(
    points: DataFrame, centres: Mapping[int, np.ndarray]
) -> dict[int, np.ndarray]:
    def sum_by_cell(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        for group, _, matrix in _iter_groups(batch["group"], batch["vector"]):
            cell_ids = _partial_squared_distances(matrix, centres[group]).argmin(axis=1)
            yield group, (
                cell_ids == np.arange(len(centres[group]))[:, None]
            ) @ np.insert(matrix, 0, 1, axis=1)

    sums = sum_by_key((points, sum_by_cell), keys=len(centres))
    totals = {
        group: flat.reshape(len(centres[group]), -1) for group, flat in sums.items()
    }
    non_empty = {group: total[total[:, 0] > 0] for group, total in totals.items()}
    return {group: total[:, 1:] / total[:, :1] for group, total in non_empty.items()}


def _smallest_k(values: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the column indices and values of each row's ``count`` smallest entries.

    Ties go to the lowest index. The selected entries of ``values`` are overwritten in place.
    """
    chunks = values.reshape(len(values), -1, _RUN)
    rows = np.arange(len(values))
    minima = chunks.min(axis=2)
    columns = np.empty((len(rows), count), np.intp)
    smallest = np.empty((len(rows), count))
    for position in range(count):
        chunk = minima.argmin(axis=1)
        offset = chunks[rows, chunk].argmin(axis=1)
        columns[:, position], smallest[:, position] = (
            chunk * _RUN + offset,
            minima[rows, chunk],
        )
        chunks[rows, chunk, offset] = np.inf
        minima[rows, chunk] = chunks[rows, chunk].min(axis=1)
    return columns, smallest


def _prefilter_knn_float32(
    queries: np.ndarray,
    candidates: np.ndarray,
    self_starts: np.ndarray,
    self_stops: np.ndarray,
    k: int,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the queries whose ``k`` nearest can be proven in float32, with their neighbours and exact distances.

    The float32 pass gives a lower bound on every squared distance. A query is resolved if the bounds of all remaining
    candidates exceed the exact squared distances to its ``k`` nearest.
    """
    candidate_sq_norms = np.vecdot(candidates, candidates)
    query_sq_norms = np.vecdot(queries, queries)
    if (
        len(candidates) < _SIEVED_FROM
        or not max(candidate_sq_norms.max(), query_sq_norms.max()) < _FLOAT32_SAFE_MAX
    ):
        return
    # Upper bound on a dot product's rounding error, relative to the two squared norms.
    rel_error = 2 * (queries.shape[1] + 4) * float(np.finfo(np.float32).eps)
    augmented = np.zeros(
        (-(-len(candidates) // _RUN) * _RUN, queries.shape[1] + 1), np.float32
    )
    augmented[: len(candidates), :-1], augmented[: len(candidates), -1] = (
        -2 * candidates,
        (1 - rel_error) * candidate_sq_norms,
    )
    buffer = np.empty((_QUERY_BATCH_SIZE, len(augmented)), np.float32)
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        rows = np.arange(start, min(start + _QUERY_BATCH_SIZE, len(queries)))
        query_batch = np.insert(
            queries[rows].astype(np.float32), queries.shape[1], 1, axis=1
        )
        bounds = np.matmul(query_batch, augmented.T, out=buffer[: len(rows)])
        bounds[:, len(candidates) :] = np.inf
        for row in rows[self_stops[rows] > self_starts[rows]]:
            bounds[row - start, self_starts[row] : self_stops[row]] = np.inf
        columns, smallest = _smallest_k(bounds, k + 1)
        distances = np.linalg.norm(
            queries[rows, None] - candidates.take(columns[:, :k], axis=0, mode="clip"),
            axis=2,
        )
        next_bound = (
            smallest[:, k]
            + (1 - rel_error) * query_sq_norms[rows]
            - 1 / _FLOAT32_SAFE_MAX
        )
        no_ties = (np.diff(np.sort(distances)) > 0).all(axis=1)
        resolved = (
            (distances.max(axis=1) ** 2 < next_bound) & (next_bound < np.inf) & no_ties
        )
        yield rows[resolved], columns[resolved, :k], distances[resolved]
        # Stop early: with many duplicates, or far from the origin, the prefilter only adds overhead.
        if resolved.mean() < 0.5:
            return


def _compare_blocks(query_block: pa.Table, stored: pa.Table, k: int) -> pa.Table:
    """Return each query point's ``k`` nearest neighbours in ``stored``, excluding self-matches."""
    stored = stored.sort_by("row_id")
    query_ids = query_block["row_id"].to_numpy()
    stored_ids = stored["row_id"].to_numpy()
    nearest = np.zeros((len(query_block), min(k, len(stored))), np.intp)
    distances = np.full(nearest.shape, np.inf)
    if nearest.size:
        origin = np.median(to_matrix(stored["vector"])[:_QUERY_BATCH_SIZE], axis=0)
        queries = to_matrix(query_block["vector"]) - origin
        candidates = to_matrix(stored["vector"]) - origin
        self_starts, self_stops = (
            stored_ids.searchsorted(query_ids, side) for side in ("left", "right")
        )
        unresolved = np.ones(len(queries), bool)
        for rows, *result in _prefilter_knn_float32(
            queries, candidates, self_starts, self_stops, nearest.shape[1]
        ):
            (nearest[rows], distances[rows]), unresolved[rows] = result, False
        # With the squared norms as an extra dimension, one matrix product gives ``_partial_squared_distances``.
        augmented = np.column_stack(
            [-2 * candidates, np.vecdot(candidates, candidates)]
        )
        remaining = unresolved.nonzero()[0]
        for start in range(0, len(remaining), _QUERY_BATCH_SIZE):
            batch_rows = remaining[start : start + _QUERY_BATCH_SIZE]
            partial_distances = (
                np.insert(queries[batch_rows], queries.shape[1], 1, axis=1)
                @ augmented.T
            )
            for row in np.flatnonzero(self_stops[batch_rows] > self_starts[batch_rows]):
                partial_distances[
                    row, self_starts[batch_rows[row]] : self_stops[batch_rows[row]]
                ] = np.inf
            for position in range(nearest.shape[1]):
                selected = np.arange(len(partial_distances)), partial_distances.argmin(
                    axis=1
                )
                exact = np.linalg.norm(
                    queries[batch_rows] - candidates[selected[1]], axis=1
                )
                nearest[batch_rows, position] = selected[1]
                distances[batch_rows, position] = np.where(
                    partial_distances[selected] < np.inf, exact, np.inf
                )
                partial_distances[selected] = np.inf
    order = distances.argsort(axis=1, kind="stable")
    nearest = np.take_along_axis(nearest, order, axis=1)
    distances = np.take_along_axis(distances, order, axis=1)
    rows, positions = np.nonzero(distances < np.inf)
    result = {
        "position": (positions + 1).astype(np.int32),
        "neighbour_row_id": stored_ids[nearest[rows, positions]],
        "distance": distances[rows, positions],
    }
    return pa.table(
        {name: query_block[name].take(rows) for name in (*_POINT_KEY, "probe")} | result
    )
