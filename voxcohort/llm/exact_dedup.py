"""Exact deduplication using composable polynomial fingerprints, verified chunk by chunk.

A text's fingerprint is its length and the value of the polynomial whose coefficients are its bytes, modulo each
of two primes (Karp and Rabin 1987). A chunk that starts at byte ``offset`` contributes its polynomial times
``base ** offset``, so the chunks of a large text can be hashed in separate tasks and then summed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    greatest,
    inline_outer,
    length,
    lit,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
)

from voxcohort.llm.tables import join_results, join_skewed, row_key
from voxcohort.llm.text import text_bytes
from voxcohort.runtime import materialize, compute_partition_count

# (prime, base) pairs: the polynomial is evaluated at the base, modulo a prime below 2 ** 31.
HASH_PARAMS = ((2_147_483_647, 950_706_376), (2_147_483_629, 1_583_458_089))
# Up to this length, a chunk's unreduced polynomial fits in 63 bits.
_MAX_CHUNK_BYTES = 1 << 24


def mark_exact_duplicates(
    docs: DataFrame,
    chunk_bytes: int = 1 << 16,
    fields: Sequence[tuple[int, int]] = HASH_PARAMS,
) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept`` to every row, keeping the largest ``doc_id`` among identical texts.

    Texts are compared byte for byte, so a fingerprint collision costs time but never merges different texts.
    Null and empty texts form one group. Rows with the same id and text count as one document and get the same
    result. A row with a null id is kept only if none of its duplicates has an id. Only texts that share a
    fingerprint are compared, always in chunks. Existing columns with the output names are replaced, and empty input
    gives empty output.
    """
    if not 0 < chunk_bytes <= _MAX_CHUNK_BYTES:
        raise ValueError(f"chunk_bytes must lie between 1 and {_MAX_CHUNK_BYTES}")
    texts = docs.select(row_key().alias("key"), text_bytes().alias("bytes"))
    fingerprints = materialize(compute_fingerprints(texts, chunk_bytes, fields))
    shared_fingerprints = (
        fingerprints.groupBy("fingerprint")
        .count()
        .where(col("count") > 1)
        .select("fingerprint")
    )
    candidates = materialize(
        join_skewed(fingerprints, shared_fingerprints, "fingerprint", spread_by="key")
    )
    members = _verify_duplicates(
        candidates,
        _split_texts_into_chunks(
            join_results(texts, col("key"), candidates, "inner"), chunk_bytes
        ),
    )
    groups = members.groupBy("group").agg(
        F.max("key.id").alias("keep_id"), F.count("*").alias("group_size")
    )
    marked = join_results(
        docs,
        row_key(),
        join_skewed(members, groups, "group", spread_by="key").drop("group"),
    )
    keep_id = coalesce("keep_id", "doc_id")
    size = coalesce("group_size", lit(1))
    return marked.withColumns(
        {
            "keep_id": keep_id,
            "group_size": size,
            "kept": keep_id.eqNullSafe(col("doc_id")),
        }
    )


def compute_fingerprints(
    texts: DataFrame, chunk_bytes: int, fields: Sequence[tuple[int, int]] = HASH_PARAMS
) -> DataFrame:
    """Compute the ``fingerprint`` of ``bytes`` for each ``key``. The result is independent of the chunk size."""
    residue_cols = [f"residue_{i}" for i in range(len(fields))]

    def hash_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = np.array(
            [_modular_powers(prime, base, chunk_bytes) for prime, base in fields]
        )
        for batch in batches:
            chunks = (
                np.frombuffer(chunk.as_py(), np.uint8) for chunk in batch["bytes"]
            )
            values = np.array([powers[:, : len(chunk)] @ chunk for chunk in chunks]).T
            offsets = batch["offset"].to_pylist()
            shifted = [
                value
                % prime
                * np.array([pow(base, offset, prime) for offset in offsets])
                % prime
                for value, (prime, base) in zip(values, fields, strict=True)
            ]
            columns = [
                batch["key"],
                batch["offset"],
                pc.binary_length(batch["bytes"]).cast(pa.int64()),
                *shifted,
            ]
            yield pa.record_batch(columns, ["key", "offset", "length", *residue_cols])

    is_large = length("bytes") > chunk_bytes
    large_text_chunks = _split_texts_into_chunks(
        texts.where(is_large), chunk_bytes
    ).repartition(compute_partition_count(texts.sparkSession), "key", "offset")
    chunks = (
        texts.where(~is_large)
        .withColumn("offset", lit(0).cast("bigint"))
        .unionByName(large_text_chunks)
    )
    schema = chunks.select(
        "key",
        *[col("offset").alias(name) for name in ("offset", "length", *residue_cols)],
    ).schema
    # Repartition by key so that one shuffle covers both deduplicating the chunks of duplicate rows and summing them.
    hashed = chunks.mapInArrow(hash_chunks, schema).repartition("key").distinct()
    sums = [
        (F.sum(name) % prime).alias(name)
        for name, (prime, _) in zip(residue_cols, fields, strict=True)
    ]
    return hashed.groupBy("key").agg(
        struct(F.sum("length").alias("length"), *sums).alias("fingerprint")
    )


def _modular_powers(prime: int, base: int, count: int) -> np.ndarray:
    powers = np.ones(1, np.int64)
    while len(powers) < count:
        powers = np.append(powers, powers * pow(base, len(powers), prime) % prime)
    return powers[:count]


def _split_texts_into_chunks(texts: DataFrame, chunk_bytes: int) -> DataFrame:
    """Explode each row's ``bytes`` into chunks with their ``offset``. An empty text gives one empty chunk."""

    def chunk_at(offset: Column) -> Column:
        return struct(
            offset.cast("bigint").alias("offset"),
            substring("bytes", offset + 1, chunk_bytes).alias("bytes"),
        )

    offsets = sequence(lit(0), greatest(length("bytes") - 1, lit(0)), lit(chunk_bytes))
    return texts.select(
        *texts.drop("bytes").columns, inline_outer(transform(offsets, chunk_at))
    )


def _verify_duplicates(candidates: DataFrame, chunks: DataFrame) -> DataFrame:
    """Assign a ``group`` to each candidate ``key``. Two keys share a group if and only if all their chunks are equal.

    Chunks are deduplicated map-side per fingerprint and offset, so a text with a billion copies is shuffled only once
    per task. If an offset has several distinct chunks, the fingerprint collided and the group is split by content.
    """
    keyed_chunks = chunks.select(
        "key", struct("fingerprint", "offset").alias("place"), "bytes"
    )
    version_counts = (
        keyed_chunks.select("place", "bytes").distinct().groupBy("place").count()
    )
    collisions = materialize(version_counts.where(col("count") > 1).select("place"))
    if collisions.isEmpty():
        return candidates.withColumnRenamed("fingerprint", "group")
    colliding_chunks = join_skewed(keyed_chunks, collisions, "place", spread_by="key")
    chunk_versions = materialize(
        colliding_chunks.select("key", struct("place", "bytes").alias("version"))
    )
    version_ids = chunk_versions.groupBy("version").agg(F.max("key").alias("holder"))
    variants = (
        join_skewed(chunk_versions, version_ids, "version", spread_by="key")
        .groupBy("key")
        .agg(
            sort_array(collect_set(struct("version.place.offset", "holder"))).alias(
                "variant"
            )
        )
    )
    return candidates.join(variants, "key", "left").select(
        "key", struct("fingerprint", "variant").alias("group")
    )
