"""Near-duplicate detection with SimHash (Charikar 2002) and covering locality-sensitive hashing (Pagh 2016).

A covering family is a set of bit masks such that, for any ``radius`` bits, at least one mask excludes them all. Two
fingerprints within the radius therefore share a bucket under some mask: unlike ordinary LSH, no pair is ever missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import cycle, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_count,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    posexplode,
    size,
    struct,
    when,
)
from xxhash import xxh64_intdigest

from voxcohort.functions.vectors import constant
from voxcohort.llm.tables import join_results, join_skewed, row_key, unique_column_name
from voxcohort.llm.text import iter_text_chunks, text_bytes
from voxcohort.runtime import ConfigurableLimit, max_group_size, materialize

# Maximum distinct fingerprints per bucket to compare pairwise; larger buckets are split with additional masks.
MAX_BUCKET_SIZE = ConfigurableLimit("spark.voxcohort.llm.bucketSize", 512)

_SEED = 42
# Approximate number of fingerprints whose edges a task holds in memory at once.
_BATCH_SIZE = 1 << 14


def simhash(text: bytes, shingle_words: int = 3) -> int:
    """Return a text's signed 64-bit fingerprint: a bit is set if over half of its shingles' XXH64 hashes have it set.

    Words are split on ASCII whitespace, and ASCII letters are lowercased. A text with fewer than ``shingle_words``
    words is treated as a single shingle, and a text with no words has fingerprint 0.
    """
    bit_counts, num_shingles, words = np.zeros(64, np.int64), 0, []
    for chunk in iter_text_chunks(text):
        words = words[max(len(words) - shingle_words + 1, 0) :] + chunk.lower().split()
        shingles = map(
            b" ".join,
            zip(*[words[offset:] for offset in range(shingle_words)], strict=False),
        )
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles += len(hashes)
    if words and not num_shingles:
        return int(np.uint64(xxh64_intdigest(b" ".join(words), _SEED)).view(np.int64))
    return int(np.packbits(2 * bit_counts > num_shingles).view(np.int64)[0])


def covering_masks(radius: int, fixed_mask: int = 0) -> list[int]:
    """Return signed masks extending ``fixed_mask``, such that any ``radius`` free bits are all excluded by some mask.

    Each free bit is assigned a non-zero binary vector of length ``radius + 1``, and each such vector defines a mask of
    the bits whose dot product with it is odd. Any ``radius`` vectors are orthogonal to some non-zero vector.
    """
    vectors = range(1, 2 << radius)
    free_bits = [bit for bit in range(64) if not fixed_mask >> bit & 1]
    bit_labels = list(zip(free_bits, cycle(vectors)))
    masks = (
        fixed_mask
        | sum((label & vector).bit_count() % 2 << bit for bit, label in bit_labels)
        for vector in vectors
    )
    return sorted({(mask + (1 << 63)) % (1 << 64) - (1 << 63) for mask in masks})


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the minimum id in its connected component.

    Fingerprints are connected if their Hamming distance is at most ``radius``. Texts are never truncated; null and
    empty texts have fingerprint 0 and are matched normally. ``component_id`` is null only if every id in the component
    is null. Duplicate rows are preserved, other columns are ignored, and empty input returns an empty DataFrame.
    """
    components = _components(docs, shingle_words, radius)
    return components.select(
        col("key.id").alias("doc_id"), "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Keep the row with the minimum id in each ``find_near_duplicates`` component, with all its columns unchanged.

    Ties on the id are broken by the smallest text hash, and only one copy of duplicate rows is kept.
    """
    components = _components(docs, shingle_words, radius)
    has_min_id = col("key.id").eqNullSafe(col("component_id"))
    if max_group_size(docs, ["doc_id"]) <= 1:
        return join_results(
            docs, row_key(), components.where(~has_min_id).select("key"), "left_anti"
        )
    root_col = unique_column_name(docs, "root")
    canonical_keys = (
        components.where(has_min_id)
        .groupBy(col("root").alias(root_col))
        .agg(F.min("key").alias("key"))
    )
    return (
        join_results(docs, row_key(), canonical_keys, "inner")
        .dropDuplicates([root_col])
        .drop(root_col)
    )


def build_hamming_edges(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Return edges (``high``, ``low``) giving the same components as all distinct fingerprint pairs within ``radius``.

    The members of an oversized bucket differ only outside its mask, so a covering family of those bits splits it
    without losing an edge. Each round fixes more bits, until too few are free for a bucket to be oversized.
    """
    # Below min_free_bits, a new mask might not fix any additional bits, but such buckets are small anyway.
    max_size = MAX_BUCKET_SIZE.of(fingerprints)
    min_free_bits = 1 << radius
    pending, masks, edge_dfs = (
        fingerprints.select("fingerprint", lit(0).cast("bigint").alias("fixed")),
        [0],
        [],
    )
    while masks:
        families = constant(
            {fixed: covering_masks(radius, fixed) for fixed in masks},
            "map<string,array<bigint>>",
        )
        masked = pending.withColumn(
            "mask", explode(families[col("fixed").cast("string")])
        )
        bucket = struct(
            "mask", col("fingerprint").bitwiseAND(col("mask")).alias("bits")
        )
        entries = masked.select("fingerprint", bucket.alias("bucket"))
        can_split = 64 - bit_count("bucket.mask") >= min_free_bits
        oversized = materialize(
            entries.groupBy("bucket")
            .count()
            .where((col("count") > max_size) & can_split)
        )
        masks = [
            mask for (mask,) in oversized.select("bucket.mask").distinct().collect()
        ]
        if masks:
            with_counts = join_skewed(
                entries, oversized, "bucket", spread_by="fingerprint", how="left"
            )
            oversized_entries = with_counts.where(col("count").isNotNull())
            deferred = oversized_entries.select(
                "fingerprint", col("bucket.mask").alias("fixed")
            )
            entries = with_counts.where(col("count").isNull())
            pending = materialize(deferred.distinct())
        buckets = entries.groupBy("bucket").agg(
            collect_list("fingerprint").alias("members")
        )
        candidates = buckets.where(size("members") > 1).select("members")
        edge_dfs.append(
            candidates.mapInArrow(
                partial(_emit_bucket_edges, radius), "high bigint, low bigint"
            )
        )
    return reduce(DataFrame.unionByName, edge_dfs)


def _emit_bucket_edges(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare each bucket's members pairwise, and emit one edge from each to the minimum of its local component."""
    for batch in batches:
        members = batch["members"].flatten().to_numpy()
        buckets = pc.list_parent_indices(batch["members"]).to_numpy()
        splits = np.unique(np.searchsorted(buckets, buckets[_BATCH_SIZE::_BATCH_SIZE]))
        for fingerprints, bucket_ids in zip(
            np.split(members, splits), np.split(buckets, splits), strict=True
        ):
            distinct, node_ids = np.unique(fingerprints, return_inverse=True)
            indices = np.arange(len(fingerprints))
            offset = 0
            pairs = [np.empty((2, 0), np.int64)]
            while len(indices):
                offset += 1
                indices = indices[indices + offset < len(fingerprints)]
                indices = indices[bucket_ids[indices] == bucket_ids[indices + offset]]
                matches = indices[
                    np.bitwise_count(
                        (fingerprints[indices] ^ fingerprints[indices + offset]).view(
                            np.uint64
                        )
                    )
                    <= radius
                ]
                pairs.append(np.array([node_ids[matches], node_ids[matches + offset]]))
            roots = distinct[
                find_local_roots(len(distinct), *np.concatenate(pairs, axis=1))
            ]
            yield pa.record_batch(
                [distinct[roots != distinct], roots[roots != distinct]], ["high", "low"]
            )


def connected_components(edges: DataFrame) -> DataFrame:
    """Given (``high``, ``low``) edges, map each non-root ``node`` to ``root``, the minimum node in its component.

    Alternates large-star and small-star steps (Kiveris et al. 2014); the number of rounds grows logarithmically with
    component size. Each round is materialized to avoid recomputation.
    """
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.select(col("high").alias("node"), col("low").alias("root"))


def find_local_roots(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the minimum node in each node's connected component, using only one task's in-memory edges."""
    roots = np.arange(num_nodes)
    while (roots[left] != roots[right]).any():
        endpoint_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's low node with that node's minimum neighbour. Low nodes are skewed, so the join is salted."""
    min_neighbours = (
        edges.groupBy("high")
        .agg(F.min("low").alias("least"))
        .withColumnRenamed("high", "low")
    )
    joined = join_skewed(edges, min_neighbours, "low", spread_by="high", how="left")
    return joined.select("high", coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the minimum among them."""
    with_min = edges.withColumn("least", F.min("low").over(Window.partitionBy("high")))
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return with_min.select(new_high.alias("high"), col("least").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has no other neighbour."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("degree")
    )
    return degrees.where((col("is_high") == 1) & (col("degree") > 1)).isEmpty()


def _components(docs: DataFrame, shingle_words: int, radius: int) -> DataFrame:
    """Return each row's ``key``, ``fingerprint``, ``component_id`` and ``root`` (minimum component fingerprint)."""
    if shingle_words < 1 or not 0 <= radius <= 6:
        raise ValueError(
            "a shingle needs a word, and the radius must lie between 0 and 6"
        )

    @arrow_udf("bigint")
    def compute_fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array(
            [simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    hashed_docs = materialize(
        docs.select(
            row_key().alias("key"),
            compute_fingerprint(text_bytes()).alias("fingerprint"),
        )
    )
    fingerprints = materialize(
        hashed_docs.groupBy("fingerprint").agg(F.min("key.id").alias("least_id"))
    )
    roots = connected_components(
        build_hamming_edges(fingerprints, radius)
    ).withColumnRenamed("node", "fingerprint")
    nodes = roots.unionByName(
        roots.select(col("root").alias("fingerprint"), "root").distinct()
    )
    connected = materialize(fingerprints.join(nodes, "fingerprint"))
    component_ids = connected.groupBy("root").agg(
        F.min("least_id").alias("component_id")
    )
    labelled = join_skewed(
        connected.drop("least_id"), component_ids, "root", spread_by="fingerprint"
    )
    components = fingerprints.join(labelled, "fingerprint", "left").select(
        "fingerprint",
        coalesce("root", "fingerprint").alias("root"),
        coalesce("component_id", "least_id").alias("component_id"),
    )
    return join_skewed(hashed_docs, components, "fingerprint", spread_by="key")
