"""Jobs that build the study's feature tables from recordings and frame tracks."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, lit, struct, when

from voxcohort.audio.acoustics import (
    FEATURES,
    TILE_SUMMARY_SCHEMA,
    acoustic_features,
    features_from_summaries,
    summarise_tile,
)
from voxcohort.audio.denoise import GATE_TILING, denoise, denoise_tiles
from voxcohort.audio.frames import FRAME_TILING
from voxcohort.audio.splice import collect_cuts, splice
from voxcohort.audio.tiles import (
    Tile,
    analyse_files,
    analyse_tiles,
    split_off_long_files,
)
from voxcohort.functions.names import (
    ISOLATED_SUBJECT_PATTERN,
    file_name,
    extract_subject_id,
)
from voxcohort.operators.features import FeatureTable
from voxcohort.operators.skew import chunked_broadcast_join
from voxcohort.operators.summaries import functionals, pivot_statistics_to_features
from voxcohort.operators.tracks import TRACKS, get_finite_readings
from voxcohort.operators.waves import drop_duplicated_subjects
from voxcohort.plans.isolation import cuts_from_turns, cuts_from_voices
from voxcohort.runtime import (
    INSTANTS_PER_TILE,
    collect_at_most,
    materialize_lookup,
    materialize,
    run_concurrently,
)
from voxcohort.sources.paths import to_absolute_path
from voxcohort.sources.store import StoredTable, publish
from voxcohort.sources.wav import (
    get_audio_column,
    describe_recordings,
    new_file,
    build_wav_header,
    write_wavs,
)
from voxcohort.study import BASELINE

# Build feature tables from recordings and stored frame tracks. Every job here is safe to interrupt and rerun.

MAX_WAVES = 100


def list_waves(rows: DataFrame) -> list[str]:
    """Return the sorted distinct values of the ``wave`` column."""
    return sorted(
        row.wave
        for row in collect_at_most(rows.select("wave").distinct(), MAX_WAVES, "waves")
    )


def get_wave_table(rows: DataFrame, folder: str, wave: str) -> StoredTable:
    """Return the stored table for one wave under ``folder``."""
    return StoredTable(rows.sparkSession, f"{folder}/wave_{quote(wave, safe='')}")


def to_wide_wave_table(rows: DataFrame, wave: str) -> DataFrame:
    """Return one wave's rows in wide format, with one wave-prefixed column per acoustic feature."""
    wave_rows = rows.where(col("wave") == wave).hint("rebalance")
    return FeatureTable(wave_rows, FEATURES).wide(prefix=f"{wave.lower()}_")


def extract_features(recordings: DataFrame, folder: str) -> FeatureTable:
    """Append a feature row for each new ``.wav`` recording to the wide table of its wave.

    Returns all ``.wav`` recordings with a ``status``: ``skipped`` if there is no subject, ``failed`` if
    unreadable or shorter than a frame, and otherwise ``ok``, with ``n_frames`` and the features.
    """
    spark = recordings.sparkSession
    catalogue = recordings.where(col("file_path").endswith(".wav")).select(
        "rec_id", "file_path", "wave", "subject"
    )
    extracted_table = StoredTable(spark, f"{folder}/extracted")
    for batch in extracted_table.pending_batches(
        recordings, catalogue.where(col("subject").isNotNull())
    ):
        extracted_table.append(
            acoustic_features(batch.select("rec_id", get_audio_column(batch))).rows
        )
    status = (
        when(col("subject").isNull(), "skipped")
        .when(col("n_frames").isNull(), "failed")
        .otherwise("ok")
    )
    extracted = extracted_table.appended(
        "rec_id bigint, n_frames bigint, features array<double>"
    )
    report = catalogue.join(extracted, "rec_id", "left").withColumn("status", status)

    def append_new_rows(wave: str) -> None:
        table = get_wave_table(report, f"{folder}/features", wave)
        new_rows = table.missing(catalogue.where(col("wave") == wave), ["rec_id"]).join(
            extracted, "rec_id"
        )
        if not table.parts() or not new_rows.isEmpty():
            table.append(to_wide_wave_table(new_rows, wave))

    rejected = report.where(col("status") != "ok").select(*catalogue.columns, "status")
    append_jobs = [partial(append_new_rows, wave) for wave in list_waves(catalogue)]
    run_concurrently(spark, [*append_jobs, partial(publish, folder, rejected=rejected)])
    return FeatureTable(report, FEATURES)


def _list_track_files(tracks: DataFrame) -> DataFrame:
    return (
        tracks.select("file_name")
        .distinct()
        .withColumn(
            "subject", extract_subject_id("file_name", ISOLATED_SUBJECT_PATTERN)
        )
    )


def append_track_functionals(tracks: DataFrame, folder: str) -> DataFrame:
    """Append six statistics per track for each file not yet in the table, and return the full table.

    Files with no subject ID in their name are reported and skipped.
    """
    table = StoredTable(tracks.sparkSession, f"{folder}/functionals")
    files = materialize(_list_track_files(tracks))
    summary = functionals(
        get_finite_readings(table.missing(tracks, ["file_name"])),
        ["file_name", "track"],
    )
    new_rows = summary.join(files.dropna(), "file_name").select(
        "file_name", "track", "subject", *summary.columns[2:]
    )
    malformed = files.where(col("subject").isNull()).select("file_name")
    run_concurrently(
        tracks.sparkSession,
        [
            partial(table.append, new_rows),
            partial(publish, folder, malformed_names=malformed),
        ],
    )
    return table.appended(new_rows.schema)


def merge_tracks_with_questionnaires(
    tracks: DataFrame, questionnaires: DataFrame, folder: str
) -> DataFrame:
    """Left join the baseline questionnaires to six statistics per track by subject, then save and return the result.

    ``n_files`` counts the subject's files. If there are several, the one whose name sorts first is used.
    """
    files = (
        _list_track_files(tracks)
        .groupBy(col("subject").try_cast("bigint").alias("subject_id"))
        .agg(count("*").alias("n_files"), F.min("file_name").alias("file_name"))
    )
    readings = get_finite_readings(
        tracks.where(col("track").isin(*TRACKS))
    ).withColumnRenamed("track", "measure")
    file_features = pivot_statistics_to_features(
        functionals(readings, ["file_name", "measure"]), ["file_name"], TRACKS
    )
    subject_features = materialize_lookup(
        files.join(file_features.rows, "file_name", "left")
    )
    merged = questionnaires.join(subject_features, "subject_id", "left").select(
        *questionnaires.columns,
        coalesce("n_files", lit(0)).alias("n_files"),
        "file_name",
        "features",
    )
    return publish(
        folder,
        merged=FeatureTable(merged, file_features.names).wide(BASELINE.feature_prefix),
    )["merged"]


# End-to-end audio pipeline: denoise, isolate the interviewee, extract features, join the questionnaire.

_PROCESSED_SCHEMA = (
    "rec_id bigint, wave string, subject string, route string, n_instants bigint, n_frames bigint, "
    "features array<double>"
)


def build_study_tables(
    recordings: DataFrame,
    turns: DataFrame,
    segments: DataFrame,
    questionnaires: Mapping[str, DataFrame],
    folder: str,
) -> FeatureTable:
    """Incrementally process pending recordings and write one study table per wave.

    ``questionnaires`` maps each wave name to its rows, without features. Besides the ``study`` tables,
    ``folder`` contains the ``denoised`` and ``isolated`` audio and the ``rejected`` files with the
    stage that rejected them. Returns every processed recording with its ``route`` and features.
    """
    spark = recordings.sparkSession
    processed_table = StoredTable(spark, f"{folder}/finished")
    for batch in processed_table.pending_batches(
        recordings, recordings.where(col("subject").isNotNull())
    ):
        processed_table.append(_process_batch(batch, turns, segments, folder))
    processed = processed_table.appended(_PROCESSED_SCHEMA)

    def write_wave(wave: str) -> None:
        rows = (
            attach_questionnaire(processed, questionnaires[wave])
            if wave in questionnaires
            else processed
        )
        get_wave_table(processed, f"{folder}/study", wave).write(
            to_wide_wave_table(rows, wave)
        )

    failed_stage = (
        when(col("subject").isNull(), "naming")
        .when(col("route").isNull(), "decoding")
        .when(col("route") == "none", "isolation")
        .when(col("n_frames") == 0, "extraction")
    )
    rejected = (
        recordings.join(
            processed.select("rec_id", "route", "n_frames"), "rec_id", "left"
        )
        .select("rec_id", "file_path", failed_stage.alias("stage"))
        .where(col("stage").isNotNull())
    )
    write_jobs = [partial(write_wave, wave) for wave in list_waves(processed)]
    run_concurrently(spark, [*write_jobs, partial(publish, folder, rejected=rejected)])
    return FeatureTable(processed, FEATURES)


def attach_questionnaire(rows: DataFrame, questionnaire: DataFrame) -> DataFrame:
    """Left join the questionnaire by ``subject``; its columns are null unless the subject has exactly one row."""
    with_subject_id = rows.withColumn("subject_id", col("subject").try_cast("bigint"))
    return with_subject_id.join(
        materialize_lookup(drop_duplicated_subjects(questionnaire)),
        "subject_id",
        "left",
    )


def _process_batch(
    batch: DataFrame, turns: DataFrame, segments: DataFrame, folder: str
) -> DataFrame:
    """Write the audio for a batch of recordings and return their rows for the ``finished`` table."""
    output_name = file_name("%s_IB-%s_%s.wav", "wave", "subject", "rec_id")
    recordings = batch.select(
        "rec_id", "wave", "subject", output_name.alias("output_name"), "wav_bytes"
    )
    # Cuts are applied to the denoised audio, which is mono.
    formats = materialize_lookup(
        describe_recordings(recordings)
        .where(col("n_instants") > 0)
        .withColumn("channels", lit(1))
    )
    cuts = materialize(_choose_isolation_method(formats, turns, segments))
    short_files, long_blocks = split_off_long_files(
        recordings.select("rec_id", "output_name", "wav_bytes")
    )
    cut_lists = (
        formats.select("rec_id")
        .join(cuts, "rec_id", "left")
        .groupBy("rec_id")
        .agg(collect_cuts().alias("cuts"))
    )
    summaries = chunked_broadcast_join(
        short_files, cut_lists, "rec_id", partial(_summarise_per_file, folder)
    )
    if long_blocks is not None and not long_blocks.isEmpty():
        summaries = summaries.unionByName(
            _summarise_distributed(folder, long_blocks, cuts)
        )
    features = features_from_summaries(summaries, ["rec_id"])
    return (
        formats.select("rec_id", "wave", "subject")
        .join(cuts.select("rec_id", "route", "n_instants").distinct(), "rec_id", "left")
        .join(features.rows, "rec_id", "left")
        .fillna({"route": "none", "n_instants": 0, "n_frames": 0})
    )


def _summarise_per_file(folder: str, files: DataFrame) -> DataFrame:
    """Denoise, splice, write and summarise each file in the task that reads it, to avoid shuffling the audio."""
    output_dir = to_absolute_path(files.sparkSession, folder)
    max_instants = INSTANTS_PER_TILE.of(files)

    def process_file(
        tiles: list[Tile], name: str, cuts: list[list[int]]
    ) -> Iterator[dict | None]:
        def write_audio(subfolder: str, pcm: bytes) -> Tile:
            rate, length = tiles[0].rate, len(pcm) // 2
            if pcm:
                with new_file(f"{output_dir}/{subfolder}", name) as stream:
                    stream.write(build_wav_header(rate, 1, length))
                    stream.write(pcm)
            return Tile(rate, 1, length, 0, length, 0, memoryview(pcm))

        denoised = write_audio(
            "denoised", b"".join(block["pcm"][0] for block in denoise_tiles(tiles))
        )
        isolated = write_audio(
            "isolated",
            b"".join(denoised.pcm[2 * start : 2 * stop] for _, start, stop in cuts),
        )
        return map(summarise_tile, isolated.split(FRAME_TILING, max_instants))

    return analyse_files(
        files,
        GATE_TILING,
        process_file,
        TILE_SUMMARY_SCHEMA,
        extra=["output_name", "cuts"],
    )


def _summarise_distributed(
    folder: str, blocks: DataFrame, cuts: DataFrame
) -> DataFrame:
    """Denoise, splice, write and summarise the few recordings that are long enough to distribute across tasks."""
    denoised = materialize(denoise(blocks))
    isolated = materialize(splice(denoised, cuts, ["rec_id", "output_name"]))
    outputs = {"denoised": denoised, "isolated": isolated}
    run_concurrently(
        blocks.sparkSession,
        [partial(write_wavs, outputs[name], f"{folder}/{name}") for name in outputs],
    )
    return analyse_tiles(
        isolated.drop("output_name"), FRAME_TILING, summarise_tile, TILE_SUMMARY_SCHEMA
    )


def _choose_isolation_method(
    formats: DataFrame, turns: DataFrame, segments: DataFrame
) -> DataFrame:
    """Return each recording's turn-based cuts for the interviewee with the most audio, or else its embedding-based cuts."""
    turn_cuts, embedding_cuts = run_concurrently(
        formats.sparkSession,
        [
            lambda: materialize(
                cuts_from_turns(turns, formats).withColumn("route", lit("turns"))
            ),
            lambda: materialize(
                cuts_from_voices(segments, formats).withColumn(
                    "route", lit("embedding")
                )
            ),
        ],
    )
    priority = struct(col("route") != "turns", -col("n_instants"), "speaker")
    candidates = turn_cuts.unionByName(embedding_cuts, allowMissingColumns=True).where(
        col("n_instants") > 0
    )
    # Safe to broadcast: there is one row per recording, and the batch size is bounded.
    best_candidates = broadcast(
        candidates.groupBy("rec_id").agg(F.min(priority).alias("preference"))
    )
    return candidates.withColumn("preference", priority).join(
        best_candidates, ["rec_id", "preference"], "left_semi"
    )
