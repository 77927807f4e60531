"""Corpus-level jobs: validate, decode, denoise and package recordings for transfer."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    explode,
    length,
    max_by,
    sha2,
    sqrt,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from voxcohort.audio.blocks import FULL_SCALE, mono_samples, with_levels
from voxcohort.audio.denoise import denoise_files
from voxcohort.audio.tiles import Tile, Tiling, analyse_tiles
from voxcohort.functions.names import file_name, extract_subject_id
from voxcohort.functions.numeric import int_div
from voxcohort.operators.blobs import (
    CHUNK_BYTES,
    chunk_count,
    decrypt_chunks,
    digest_chunk_runs,
    encrypt_chunks,
    build_file_manifest,
    split_into_chunks,
    with_encryption_parameters,
)
from voxcohort.operators.skew import chunked_broadcast_join
from voxcohort.runtime import (
    max_group_size,
    materialize_lookup,
    materialize,
    compute_partition_count,
)
from voxcohort.sources.files import filter_listed_recordings, parse_worklist_entries
from voxcohort.sources.store import StoredTable, publish
from voxcohort.sources.wav import (
    get_audio_column,
    decode,
    describe_recordings,
    read_samples,
    write_wavs,
)

# Validate a corpus of recordings and store it as blocks.

_AUDIT_TYPE = pa.struct(
    {"rate": pa.int32(), "channels": pa.int32(), "n_instants": pa.int64()}
    | dict.fromkeys(
        ("seconds", "min_amplitude", "max_amplitude", "mean_amplitude"), pa.float64()
    )
)


def file_status() -> Column:
    """Return the validation status of a ``describe_recordings`` row: the failure reason, or ``ok``."""
    return (
        when(col("size") == 0, "zero_bytes")
        .when(col("rate").isNull(), "unreadable")
        .when(col("n_instants") == 0, "no_samples")
        .otherwise("ok")
    )


def audit_amplitudes(recordings: DataFrame) -> DataFrame:
    """Return each recording's status, format and raw amplitude statistics, normalised by the maximum 16-bit value.

    Computing the min and max is cheaper than reading the file, so inline files take a single scan with no shuffle.
    Files referenced by path are read in ranges, and the partial minima, maxima and sums are then aggregated.
    """
    output_columns = [
        "rec_id",
        "file_path",
        file_status().alias("status"),
        *_AUDIT_TYPE.names,
    ]
    if "wav_file" in recordings.columns:
        amplitudes = _compute_amplitude_ranges(recordings.select("rec_id", "wav_file"))
        metadata = describe_recordings(recordings).withColumn(
            "seconds", col("n_instants") / col("rate")
        )
        return metadata.join(amplitudes, "rec_id", "left").select(output_columns)

    def audit_file(wav_bytes: pa.Scalar) -> tuple | None:
        if not (wav := read_samples(wav_bytes)):
            return None
        rate, channels, n_instants, pcm = wav
        samples = np.frombuffer(pcm, "<i2")
        stats = [
            agg(samples) / (FULL_SCALE - 1) if n_instants else None
            for agg in (np.min, np.max, np.mean)
        ]
        return rate, channels, n_instants, n_instants / rate, *stats

    @arrow_udf(from_arrow_type(_AUDIT_TYPE))
    def audit_udf(files: pa.Array) -> pa.Array:
        return pa.array(map(audit_file, files), _AUDIT_TYPE)

    return (
        recordings.withColumns(
            {"size": length("wav_bytes"), "found": audit_udf("wav_bytes")}
        )
        .select("*", "found.*")
        .select(output_columns)
    )


def _compute_amplitude_ranges(audio: DataFrame) -> DataFrame:
    def compute_tile_stats(tile: Tile) -> dict:
        samples = np.frombuffer(tile.pcm, "<i2").reshape(-1, tile.channels)
        core = samples[tile.start - tile.origin : tile.stop - tile.origin]
        return {
            "low": [int(core.min())],
            "high": [int(core.max())],
            "total": [core.sum(dtype=np.int64)],
            "n": [core.size],
        }

    tiling = Tiling(step=lambda rate: rate, context=lambda _rate: 0)
    tile_stats = analyse_tiles(
        audio,
        tiling,
        compute_tile_stats,
        "low bigint, high bigint, total bigint, n bigint",
    )
    aggregates = {
        "min": F.min("low"),
        "max": F.max("high"),
        "mean": F.sum("total") / F.sum("n"),
    }
    normalised = [
        (agg / (FULL_SCALE - 1)).alias(f"{name}_amplitude")
        for name, agg in aggregates.items()
    ]
    return tile_stats.groupBy("rec_id").agg(*normalised)


def store_blocks(recordings: DataFrame, folder: str) -> DataFrame:
    """Write the one-second ``blocks`` of all recordings and the ``rejected`` files that produced no blocks.

    Returns the blocks with a mono ``samples`` column. It is derived at read time from the stored 16-bit
    samples, which take half the space of floats and are the input to the signal operators.
    """
    statuses = describe_recordings(recordings).select(
        "rec_id", "file_path", file_status().alias("status")
    )
    tables = publish(
        folder,
        blocks=decode(recordings),
        rejected=statuses.where(col("status") != "ok"),
    )
    return tables["blocks"].withColumn("samples", mono_samples())


def describe_blocks(blocks: DataFrame) -> DataFrame:
    """Return the position, format and signal levels of each one-second block."""
    return with_levels(blocks).select(
        "rec_id",
        int_div("start_instant", col("rate")).alias("block_no"),
        "rate",
        "channels",
        "start_instant",
        col("length").cast("int").alias("n_instants"),
        "first_sample",
        "last_sample",
        "peak",
        sqrt(col("energy") / col("length")).alias("rms"),
    )


# Denoise the recordings listed in worklists.

_LINE_KEY = ["list_name", "line_no"]


def denoise_corpus(
    worklists: DataFrame, recordings: DataFrame, folder: str
) -> DataFrame:
    """Write ``<wave>_<subject>_denoised.wav`` files to ``folder`` and report on every line that isn't blank.

    A line is ``skipped`` if it has no subject, ``failed`` if its file is absent, unreadable or empty,
    ``replaced`` if a later line has the same output name, and otherwise ``written``. Only written
    lines are denoised, and they report the root mean square before and after.
    """
    line_key = struct(*_LINE_KEY)
    lines = _match_worklist_lines(worklists, recordings)
    latest_lines = materialize_lookup(
        lines.where(col("output_name").isNotNull())
        .groupBy("output_name")
        .agg(
            F.max(line_key).alias("last_line"),
            max_by("rec_id", line_key).alias("rec_id"),
        )
    )
    output_names = latest_lines.groupBy("rec_id").agg(
        collect_list("output_name").alias("names")
    )
    energies = chunked_broadcast_join(
        recordings, output_names, "rec_id", partial(_write_denoised, folder)
    )
    written = latest_lines.join(energies, "output_name").select(
        "last_line.*", "energy_in", "energy_out"
    )
    rms_columns = [
        sqrt(col(f"energy_{side}") / col("n_instants")).alias(f"rms_{side}")
        for side in ("in", "out")
    ]
    status = (
        when(col("subject").isNull(), "skipped")
        .when(col("output_name").isNull(), "failed")
        .when(col("energy_in").isNull(), "replaced")
        .otherwise("written")
    )
    return lines.join(written, _LINE_KEY, "left").select(
        *_LINE_KEY,
        "subject",
        status.alias("status"),
        "output_name",
        "rate",
        "n_instants",
        *rms_columns,
    )


def _write_denoised(folder: str, named: DataFrame) -> DataFrame:
    local, distributed = denoise_files(
        named.select(explode("names").alias("output_name"), get_audio_column(named))
    )
    write = partial(write_wavs, folder=folder, totals=["energy_in", "energy_out"])
    written = write(local, in_order=True)
    return written if distributed is None else written.unionByName(write(distributed))


def _match_worklist_lines(worklists: DataFrame, recordings: DataFrame) -> DataFrame:
    """Return each worklist line with its subject and, if it can be denoised, its recording and output name."""
    valid_recordings = (
        filter_listed_recordings(describe_recordings(recordings), worklists)
        .where(col("n_instants") > 0)
        .groupBy("file_path")
        .agg(F.min(struct("rec_id", "wave", "rate", "n_instants")).alias("source"))
    )
    output_name = when(
        col("rec_id").isNotNull(), file_name("%s_%s_denoised.wav", "wave", "subject")
    )
    return (
        parse_worklist_entries(worklists)
        .join(materialize_lookup(valid_recordings), "file_path", "left")
        .withColumn("subject", extract_subject_id("name"))
        .withColumn("source", when(col("subject").isNotNull(), col("source")))
        .select(*_LINE_KEY, "subject", "source.*")
        .withColumn("output_name", output_name)
    )


# Package a corpus into encrypted chunks for transfer and verify that it can be restored.

_UNCOMPRESSED_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": False,
}


def package_files(
    files: DataFrame,
    key: bytes,
    folder: str,
    chunk_bytes: int = CHUNK_BYTES,
    max_files: int | None = None,
) -> DataFrame:
    """Write the encrypted ``chunks`` and the ``manifest`` for files with ``rec_id``, ``file_path`` and ``content``.

    Returns the manifest. Each run generates new nonce prefixes and materializes them before encrypting. A
    retried task reuses a prefix only for a file with the same digest, so a nonce is never used for two
    different chunks. The key is never persisted.
    """
    files = files.withColumns(
        {"size": length("content").cast("bigint"), "sha256": sha2("content", 256)}
    )
    manifest = build_file_manifest(
        files.select("rec_id", "file_path", "size", "sha256"), max_files
    )
    parameters = _generate_encryption_parameters(
        manifest.select("rec_id", "rel_name", "size", "sha256"), chunk_bytes
    )

    def encrypt(joined: DataFrame) -> DataFrame:
        chunked = split_into_chunks(
            joined.where(sha2("content", 256) == col("sha256")), "content", chunk_bytes
        )
        return encrypt_chunks(chunked, key).select("rec_id", "chunk_no", "sealed")

    encrypted = chunked_broadcast_join(
        files.select("rec_id", "content"),
        parameters.drop("rel_name", "size"),
        "rec_id",
        encrypt,
    )
    chunks = StoredTable(files.sparkSession, f"{folder}/chunks").replace(
        encrypted, **_UNCOMPRESSED_WRITE_OPTIONS
    )
    return publish(
        folder, manifest=verify_package(parameters, chunks, key, chunk_bytes)
    )["manifest"]


def _generate_encryption_parameters(manifest: DataFrame, chunk_bytes: int) -> DataFrame:
    """Generate and materialize the encryption parameters, retrying in the rare case of a nonce prefix collision."""
    while True:
        parameters = materialize(with_encryption_parameters(manifest, chunk_bytes))
        if max_group_size(parameters, ["nonce_prefix"]) <= 1:
            return parameters


def verify_package(
    manifest: DataFrame, chunks: DataFrame, key: bytes, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Decrypt the stored chunks and add a ``status`` to each file in the manifest.

    A file is ``complete`` only if all its chunks decrypt and their combined digest matches the manifest. Empty
    files are ``rejected``, and all others are ``incomplete``.
    """
    restored = _decrypt_and_digest(
        manifest.select("rec_id", "associated_data"), chunks, key
    )
    has_all_chunks = col("n_chunks") == chunk_count(col("size"), chunk_bytes)
    is_complete = has_all_chunks & (col("restored_sha256") == col("sha256"))
    status = (
        when(col("size") == 0, "rejected")
        .when(is_complete, "complete")
        .otherwise("incomplete")
    )
    return (
        manifest.select(
            "rec_id", "rel_name", "size", "sha256", "nonce_prefix", "associated_data"
        )
        .join(restored, "rec_id", "left")
        .fillna(0, ["n_chunks", "stored_bytes"])
        .withColumn("status", status)
    )


def _decrypt_and_digest(files: DataFrame, chunks: DataFrame, key: bytes) -> DataFrame:
    """Return each file's ``stored_bytes``, the ``n_chunks`` that decrypt, and their digest if they are contiguous.

    A digest can't be merged from partial results. A file's chunks are stored together, so they are hashed in the
    partition that reads them, and only the few files that span two input splits need a shuffle.
    """

    def digest_locally(file_chunks: DataFrame) -> DataFrame:
        return digest_chunk_runs(decrypt_chunks(file_chunks, key))

    def shuffle_and_digest(file_chunks: DataFrame) -> DataFrame:
        repartitioned = file_chunks.repartition(
            compute_partition_count(file_chunks.sparkSession), "rec_id"
        )
        return digest_locally(repartitioned.sortWithinPartitions("rec_id", "chunk_no"))

    def aggregate_by_file(runs: DataFrame) -> DataFrame:
        digest = when(count("*") == 1, F.max("sha256")).alias("restored_sha256")
        return runs.groupBy("rec_id").agg(
            *[F.sum(name).alias(name) for name in ("stored_bytes", "n_chunks")], digest
        )

    digests = materialize(
        aggregate_by_file(
            chunked_broadcast_join(chunks, files, "rec_id", digest_locally)
        )
    )
    has_digest = col("restored_sha256").isNotNull()
    if digests.where(~has_digest).isEmpty():
        return digests
    split_files = files.join(digests.where(~has_digest), "rec_id", "left_semi")
    return digests.where(has_digest).unionByName(
        aggregate_by_file(
            chunked_broadcast_join(chunks, split_files, "rec_id", shuffle_and_digest)
        )
    )
