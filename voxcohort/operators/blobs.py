"""Operators for binary files stored as rows: manifests, fixed-size chunking and encryption."""

from __future__ import annotations

import hashlib
import itertools
import secrets
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aes_encrypt,
    arrow_udf,
    base64,
    col,
    concat,
    format_string,
    length,
    lit,
    posexplode,
    sequence,
    shiftright,
    struct,
    substr,
    to_json,
    try_aes_decrypt,
    unhex,
)

from voxcohort.functions.numeric import int_div
from voxcohort.runtime import literal_table

CHUNK_BYTES = 16_384
KEY_BYTES, NONCE_PREFIX_BYTES = 32, 8


def build_file_manifest(files: DataFrame, max_files: int | None = None) -> DataFrame:
    """Add the common ``root`` of all ``file_path``s, each file's relative path ``rel_name`` and a ``sendable`` flag.

    Empty files are not sendable. Raises ``ValueError`` if there are more than ``max_files`` files.
    """
    # The common prefix of the first and last paths in sort order is the common prefix of all paths.
    count, min_path, max_path = files.agg(
        F.count("*"), F.min("file_path"), F.max("file_path")
    ).first()
    if max_files is not None and count > max_files:
        raise ValueError(
            f"{count} files exceed the limit of {max_files} for one transfer"
        )
    dir_pairs = zip(
        (min_path or "").split("/")[:-1], (max_path or "").split("/")[:-1], strict=False
    )
    root = "/".join(
        name
        for name, _ in itertools.takewhile(lambda pair: pair[0] == pair[1], dir_pairs)
    )
    return files.withColumns(
        {
            "root": lit(root),
            "rel_name": substr("file_path", lit(len(root) + 2)),
            "sendable": col("size") > 0,
        }
    )


def chunk_count(size: Column, chunk_bytes: int = CHUNK_BYTES) -> Column:
    """Return the number of chunks needed to hold ``size`` bytes."""
    return int_div(size.cast("bigint") + chunk_bytes - 1, chunk_bytes)


def split_into_chunks(
    files: DataFrame, content_col: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Explode ``content_col`` into one row per ``chunk``, with ``n_chunks``, ``chunk_no`` and ``byte_offset``."""
    size = length(content_col)
    offsets = sequence(lit(0), size.cast("bigint") - 1, lit(chunk_bytes))
    return (
        files.where(size > 0)
        .select("*", posexplode(offsets).alias("chunk_no", "byte_offset"))
        .withColumns(
            {
                "chunk_no": col("chunk_no").cast("bigint"),
                "n_chunks": chunk_count(size, chunk_bytes),
                "chunk": substr(
                    content_col, (col("byte_offset") + 1).cast("int"), lit(chunk_bytes)
                ),
            }
        )
        .drop(content_col)
    )


def with_encryption_parameters(
    manifest: DataFrame, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Add a fresh random ``nonce_prefix`` and the ``associated_data`` of each file.

    Every evaluation generates new prefixes, so materialize the result before using it for encryption.
    """

    @arrow_udf("binary")
    def generate_nonce_prefix(sizes: pa.Array) -> pa.Array:
        return pa.array(
            [secrets.token_bytes(NONCE_PREFIX_BYTES) for _ in range(len(sizes))],
            pa.binary(),
        )

    # The fields that the receiver authenticates, in the order it expects.
    aad_fields = struct(
        lit(1).alias("aeadversion"),
        chunk_count(col("size"), chunk_bytes).alias("chunkcount"),
        lit(chunk_bytes).alias("chunksize"),
        base64("nonce_prefix").alias("iv"),
        lit(1).alias("aeadterminator"),
    )
    with_nonce = manifest.withColumn(
        "nonce_prefix", generate_nonce_prefix.asNondeterministic()("size")
    )
    return with_nonce.withColumn("associated_data", to_json(aad_fields))


def encrypt_chunks(chunks: DataFrame, key: bytes) -> DataFrame:
    """Replace ``chunk`` with ``sealed``, which holds the nonce, AES-256-GCM ciphertext and authentication tag.

    The nonce is the file's ``nonce_prefix`` followed by the ``chunk_no`` as four little-endian bytes.
    """
    counter_bytes = [shiftright("chunk_no", 8 * i).bitwiseAND(255) for i in range(4)]
    nonce = concat("nonce_prefix", unhex(format_string("%02x" * 4, *counter_bytes)))
    encrypted = aes_encrypt(
        "chunk",
        _key_as_subquery(chunks, key),
        lit("GCM"),
        lit("DEFAULT"),
        nonce,
        "associated_data",
    )
    return chunks.withColumn("sealed", encrypted).drop("chunk")


def decrypt_chunks(encrypted: DataFrame, key: bytes) -> DataFrame:
    """Decrypt ``sealed`` into ``chunk``, which is null if the data was tampered with or the key is wrong."""
    plaintext = try_aes_decrypt(
        "sealed",
        _key_as_subquery(encrypted, key),
        lit("GCM"),
        lit("DEFAULT"),
        "associated_data",
    )
    return encrypted.withColumn("chunk", plaintext)


def _key_as_subquery(df: DataFrame, key: bytes) -> Column:
    """Wrap the key in a scalar subquery. A literal would leak into every query plan and event log."""
    if len(key) != KEY_BYTES:
        raise ValueError(f"the key must have {KEY_BYTES} bytes")
    return literal_table(df.sparkSession, [(key,)], "key binary").scalar()


def digest_chunk_runs(decrypted: DataFrame) -> DataFrame:
    """Compute the digest and sizes of each run of consecutive chunks of a ``rec_id``, in partition row order.

    Each row has the run's ``stored_bytes``, the ``n_chunks`` that decrypted successfully and their ``sha256``.
    """

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        indexed_rows = enumerate(row for batch in batches for row in batch.to_pylist())
        runs = itertools.groupby(
            indexed_rows,
            lambda item: (item[1]["rec_id"], item[1]["chunk_no"] - item[0]),
        )
        for (rec_id, _), run_rows in runs:
            hasher, totals = hashlib.sha256(), Counter()
            for _, row in run_rows:
                hasher.update(row["chunk"] or b"")
                totals.update(
                    stored_bytes=row["size"], n_chunks=int(row["chunk"] is not None)
                )
            yield pa.RecordBatch.from_pylist(
                [{"rec_id": rec_id, **totals, "sha256": hasher.hexdigest()}]
            )

    chunks = decrypted.select(
        "rec_id", "chunk_no", "chunk", length("sealed").alias("size")
    )
    return chunks.mapInArrow(
        digest_partition,
        "rec_id bigint, stored_bytes bigint, n_chunks bigint, sha256 string",
    )
