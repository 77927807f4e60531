"""Speaker diarization by centroid-linkage clustering of each recording's voice embeddings."""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, array_min, col, lit
from pyspark.sql.types import LongType, StructField, StructType

from voxcohort.functions.numeric import int_div
from voxcohort.functions.vectors import unit_vector
from voxcohort.matrices import to_list_array, to_matrix
from voxcohort.operators.ordered import OrderedGroups, row_number, running_sum
from voxcohort.operators.voices import (
    DIMENSIONS,
    SEGMENT_KEY,
    apply_to_ordered_segments,
    has_valid_embedding,
)
from voxcohort.runtime import materialize, compute_partition_count

_POINTS_PER_BATCH = 64


@dataclass(frozen=True)
class LinkageConfig:
    """Clusters merge up to ``max_distance``; those below ``min_size`` then join the most similar large cluster."""

    max_distance: float = 0.5
    min_size: int = 12


def diarize(
    segments: DataFrame,
    linkage: LinkageConfig = LinkageConfig(),
    dimensions: int = DIMENSIONS,
    stretch: int | None = None,
) -> DataFrame:
    """Assign a ``speaker``, numbered from 0 by first appearance, to each valid segment with a non-zero embedding.

    Merges are sequential, so each recording is clustered in a single task, in linear memory and quadratic time:
    about two minutes for 50,000 segments, or three days of speech. For longer recordings, set ``stretch`` to get an
    approximation: chunks of that many segments are clustered in parallel, and then their centroids are clustered.
    """

    def assign_speakers(valid_segments: OrderedGroups) -> DataFrame:
        points = (
            valid_segments.scan(segment_no=row_number())
            .rows.where((array_min("embedding") < 0) | (array_max("embedding") > 0))
            .select(
                *SEGMENT_KEY,
                "segment_no",
                lit(1.0).alias("size"),
                unit_vector("embedding").alias("centroid"),
            )
        )
        clustered = _cluster_points(points, linkage, stretch).drop("size", "centroid")
        by_cluster = OrderedGroups.of(
            clustered, ["rec_id"], ["cluster", "segment_no"], valid_segments.largest
        )
        numbered = by_cluster.scan(
            n=running_sum((col("segment_no") == col("cluster")).cast("int"))
        )
        speaker = (col("n") - 1).cast("int").alias("speaker")
        return numbered.rows.select("rec_id", "segment_no", "start_s", "end_s", speaker)

    return apply_to_ordered_segments(
        segments, has_valid_embedding(dimensions), assign_speakers
    )


def _cluster_points(
    points: DataFrame, linkage: LinkageConfig, stretch: int | None
) -> DataFrame:
    """Add a ``cluster`` column holding the lowest ``segment_no`` in each point's cluster."""
    if stretch is None:
        return _cluster_chunks(
            points.withColumn("stretch", lit(0)), linkage, final=True
        )
    chunked = points.withColumn("stretch", int_div(col("segment_no") - 1, stretch))
    local_clusters = materialize(_cluster_chunks(chunked, linkage, final=False))
    roots = local_clusters.where(col("segment_no") == col("cluster")).select(
        "rec_id", "segment_no", "size", "centroid"
    )
    root_to_cluster = _cluster_points(roots, linkage, None).select(
        "rec_id", col("segment_no").alias("head"), "cluster"
    )
    return (
        local_clusters.withColumnRenamed("cluster", "head")
        .join(root_to_cluster, ["rec_id", "head"])
        .drop("head")
    )


def _cluster_chunks(
    points: DataFrame, linkage: LinkageConfig, final: bool
) -> DataFrame:
    def cluster_chunk(stretch: pa.Table) -> pa.Table:
        stretch = stretch.sort_by("segment_no")
        centroids = to_matrix(stretch["centroid"]).copy()
        sizes = stretch["size"].to_numpy().copy()
        labels = _agglomerate(centroids, sizes, linkage.max_distance)
        if final:
            labels = _merge_small_clusters(labels, centroids, sizes, linkage.min_size)
        updated = {
            "size": sizes,
            "centroid": to_list_array(centroids),
            "cluster": stretch["segment_no"].take(labels),
        }
        return pa.table(
            dict(zip(stretch.column_names, stretch.columns, strict=True)) | updated
        )

    schema = StructType(
        [*points.schema.toNullable(), StructField("cluster", LongType())]
    )
    partitioned = points.repartition(
        compute_partition_count(points.sparkSession), "rec_id", "stretch"
    )
    return partitioned.groupBy("rec_id", "stretch").applyInArrow(cluster_chunk, schema)


def _agglomerate(
    centroids: np.ndarray, sizes: np.ndarray, max_distance: float
) -> np.ndarray:
    """Merge the closest clusters in place up to ``max_distance``; label each point with its cluster's lowest index."""
    labels = np.arange(len(sizes))
    while True:
        # Periodically compact to the active clusters so that already merged points don't slow down every search.
        active = np.unique(labels)
        active_centroids = centroids[active]
        active_sizes = sizes[active]
        max_merges = max(len(active) // 4, _POINTS_PER_BATCH)
        merges = list(
            itertools.islice(
                _iter_merges(active_centroids, active_sizes, max_distance), max_merges
            )
        )
        centroids[active], sizes[active], label_map = (
            active_centroids,
            active_sizes,
            np.arange(len(labels)),
        )
        for target, source in reversed(merges):
            label_map[active[source]] = label_map[active[target]]
        labels = label_map[labels]
        if len(merges) < max_merges:
            return labels


def _iter_merges(
    centroids: np.ndarray, sizes: np.ndarray, max_distance: float
) -> Iterator[tuple[int, int]]:
    """Repeatedly merge the closest pair of clusters into the one with the lower index, yielding each pair.

    Each cluster caches only its nearest neighbor among older clusters, so memory stays linear. Once that neighbor
    changes, the cached distance becomes a lower bound and is recomputed lazily when it is the minimum.
    """
    count = len(sizes)
    sq_norms = np.vecdot(centroids, centroids)
    created_at = -np.arange(count)
    neighbor = np.zeros(count, np.intp)
    sq_dist = np.zeros(count)

    def update_neighbors(points: slice) -> None:
        partial_dist = np.where(
            created_at < created_at[points, None],
            sq_norms - 2 * centroids[points] @ centroids.T,
            np.inf,
        )
        neighbor[points], sq_dist[points] = (
            partial_dist.argmin(axis=1),
            partial_dist.min(axis=1) + sq_norms[points],
        )

    for start in range(0, count, _POINTS_PER_BATCH):
        update_neighbors(slice(start, start + _POINTS_PER_BATCH))
    while (min_sq_dist := sq_dist.min()) <= max_distance**2:
        tied = (sq_dist == min_sq_dist).nonzero()[0]
        point = tied[
            (
                np.minimum(tied, neighbor[tied]) * count
                + np.maximum(tied, neighbor[tied])
            ).argmin()
        ]
        if neighbor[point] >= 0:
            point, other = sorted((point, neighbor[point]))
            sizes[point] += sizes[other]
            centroids[point] += (centroids[other] - centroids[point]) * (
                sizes[other] / sizes[point]
            )
            sq_norms[point], created_at[point] = (
                centroids[point] @ centroids[point],
                created_at.max() + 1,
            )
            sq_norms[other] = sq_dist[other] = np.inf
            neighbor[(neighbor == point) | (neighbor == other)] = -1
            yield point, other
        update_neighbors(slice(point, point + 1))


def _merge_small_clusters(
    labels: np.ndarray, centroids: np.ndarray, sizes: np.ndarray, min_size: int
) -> np.ndarray:
    roots = np.unique(labels)
    large = roots[sizes[roots] >= min_size]
    small = roots[sizes[roots] < min_size]
    if not large.size:
        return labels
    unit_centroids = centroids[large] / np.linalg.norm(
        centroids[large], axis=1, keepdims=True
    )
    label_map = np.arange(len(labels))
    label_map[small] = large[(centroids[small] @ unit_centroids.T).argmax(axis=1)]
    _, first_idx, inverse = np.unique(
        label_map[labels], return_index=True, return_inverse=True
    )
    return first_idx[inverse]
