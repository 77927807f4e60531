"""Tests for the jobs that write audio and feature tables, including restarts. All recordings are synthetic."""

import hashlib

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.support import (
    assert_rows,
    limits,
    read_wav,
    recordings,
    table,
    synthesize_voice,
    wav_bytes,
)
from voxcohort import commands
from voxcohort.audio.acoustics import FEATURES
from voxcohort.plans import extraction, isolation
from voxcohort.plans.extraction import build_study_tables
from voxcohort.runtime import RECORDINGS_PER_COMMIT
from voxcohort.sources.store import StoredTable, read_parquet
from voxcohort.sources.tables import SCHEMAS

RAMP = np.column_stack([np.arange(20_000), -np.arange(20_000)])
INTERVIEWER = [1.0, 0.0] * 16
PATIENT = [0.0, 1.0] * 16


def make_worklist(spark, *names):
    return table(
        spark,
        SCHEMAS["worklists"],
        *[("list", i, "/audio", name) for i, name in enumerate(names, 1)],
    )


def write_files(folder, files):
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


def read_wav_dir(folder):
    return {path.name: read_wav(path.read_bytes()) for path in folder.iterdir()}


def digest(samples):
    return hashlib.sha256(samples.astype("<i2").tobytes()).hexdigest()


def test_denoise_reports_status_per_line_and_is_idempotent(spark, tmp_path):
    retake = np.column_stack([synthesize_voice(0.4, rate=16000)] * 2)
    files = {
        "IB-00001.wav": wav_bytes(synthesize_voice(0.3)),
        "site é+/IB-00001 again.WAV": wav_bytes(retake, 16000),
        "IB-00002.wav": b"",
    }
    audio_dir = write_files(tmp_path / "audio", files)
    (tmp_path / "list.txt").write_text(
        "IB-00001.wav\r\n \nnotes\nIB-00002.wav\n\tsite é+/IB-00001 again.WAV \nIB-00003.wav"
    )
    for _ in range(2):
        report = commands.denoise(
            spark, [f"{tmp_path}/list.txt"], audio_dir, "T2", f"{tmp_path}/out"
        )
        expected_statuses = [
            (1, "replaced", 8000),
            (3, "skipped", None),
            (4, "failed", None),
            (5, "written", 16000),
            (6, "failed", None),
        ]
        assert_rows(report.select("line_no", "status", "rate"), expected_statuses)
        ((name, (rate, samples)),) = read_wav_dir(tmp_path / "out").items()
        assert (name, rate, samples.shape) == (
            "T2_00001_denoised.wav",
            16000,
            (len(retake), 1),
        )
    rms_levels = [
        np.sqrt(np.mean((signal / 32768) ** 2)) for signal in (retake, samples)
    ]
    assert_rows(report.select("rms_in", "rms_out").dropna(), [rms_levels])
    assert rms_levels[1] < rms_levels[0]


def test_isolate_by_turns_writes_file_per_interviewee_and_skips_it_on_restart(
    spark, tmp_path, either_way
):
    files = {
        "IB-00001.wav": wav_bytes(RAMP),
        "IB-00002.wav": b"made up",
        "IB-00003.wav": wav_bytes(RAMP),
    }
    turn_rows = [
        (0, 0.5, "I"),
        (0.25, 1.25, "A"),
        (1.5, 2, "I"),
        (2.25, 4, "A"),
        (4, 5, "B/.."),
    ]
    turns = table(spark, SCHEMAS["speaker_turns"], *[(1, *turn) for turn in turn_rows])
    inputs = make_worklist(spark, *files, "IB-00001.wav"), recordings(spark, files)
    samples = np.vstack([RAMP[4000:12000], RAMP[18000:]])
    expected = [
        (1, "A", "00001", 2, 2750, 10000, digest(samples)),
        (1, "B/..", "00001", 1, 999, 0, digest(samples[:0])),
    ]
    assert_rows(
        isolation.isolate_by_turns(*inputs, turns, str(tmp_path)).drop("output_name"),
        expected,
    )
    written = read_wav_dir(tmp_path / "audio")
    assert len(written) == 2
    assert np.array_equal(
        written["T1_separated_IB-00001_adolescent_1_A.wav"][1], samples
    )
    assert_rows(
        read_parquet(spark, f"{tmp_path}/rejected").drop("file_path"),
        [(2, "unreadable"), (3, "no interviewee turns")],
    )

    mtimes = {path: path.stat().st_mtime_ns for path in (tmp_path / "audio").iterdir()}
    updated_turns = turns.union(
        table(spark, SCHEMAS["speaker_turns"], (3, 0, 1, "I"), (3, 1, 2, "A"))
    )
    assert (
        isolation.isolate_by_turns(*inputs, updated_turns, str(tmp_path)).count() == 3
    )
    assert all(path.stat().st_mtime_ns == mtime for path, mtime in mtimes.items())


def test_isolate_by_embedding_includes_gap_between_merged_segments(spark, tmp_path):
    files = {"no subject.wav": wav_bytes(RAMP), "IB-00002.wav": wav_bytes(RAMP)}
    segments = [
        (1, 0, 0.25, INTERVIEWER),
        (1, 0.5, 1, PATIENT),
        (1, 1, 2, INTERVIEWER),
        (1, 2, 9, PATIENT),
        (2, 0, 1, PATIENT),
    ]
    inputs = (
        make_worklist(spark, *files),
        recordings(spark, files),
        table(spark, SCHEMAS["voice_segments"], *segments),
    )
    report = isolation.isolate_by_embedding(*inputs, str(tmp_path))
    assert_rows(report.drop("output_name"), [(1, 2, 1, 16000, digest(RAMP[4000:]))])
    assert_rows(
        read_parquet(spark, f"{tmp_path}/rejected").drop("file_path"),
        [(2, "no consistent interviewee segments")],
    )


def test_pending_files_are_written_to_new_worklist(spark, tmp_path):
    files = {"IB-00001.wav": b"", "IB-00002.wav": b""}
    turns = table(spark, SCHEMAS["speaker_turns"], (1, 0, 0, "A"))
    worklist = make_worklist(
        spark, *files, " IB-00002.wav\r", "IB-00003.wav", "notes", ""
    )
    report = isolation.write_pending_worklist(
        worklist, recordings(spark, files), turns, str(tmp_path)
    )
    assert_rows(
        report.select("n_lines", "rec_id", "state"),
        [(2, 2, "pending"), (1, None, "absent"), (1, None, "bad_name")],
    )
    assert [path.read_text() for path in tmp_path.rglob("*.txt")] == ["IB-00002.wav\n"]


def test_diarization_output_can_be_used_to_isolate_interviewee(spark, tmp_path):
    pause = synthesize_voice(0.3, 0)
    speech = np.concatenate(
        [
            part
            for f0 in (110, 240, 112, 236)
            for part in (synthesize_voice(0.7, f0), pause)
        ]
    )
    audio_dir = write_files(
        tmp_path / "audio", {"T1_00001_denoised.wav": wav_bytes(speech)}
    )
    turns = commands.find_speakers(spark, audio_dir, f"{tmp_path}/found")
    assert [row.speaker for row in turns.orderBy("start_s").collect()] == [
        "SPEAKER_00",
        "SPEAKER_01",
    ] * 2
    (tmp_path / "list.txt").write_text("T1_00001_denoised.wav")
    archive_dir = write_files(
        tmp_path / "archive" / "2024", {"T1_00001_denoised.wav": wav_bytes(speech)}
    )
    report = commands.isolate_by_turns(
        spark,
        [f"{tmp_path}/list.txt"],
        archive_dir,
        "T1",
        f"{tmp_path}/found/turns",
        f"{tmp_path}/out",
        denoised=True,
    )
    assert_rows(
        report.select("speaker", "subject", "n_runs"), [("SPEAKER_01", "00001", 2)]
    )


def test_list_pending_resolves_recording_ids_from_catalogue(spark, tmp_path):
    names = ["IB-00001.wav", "site/IB-00002.wav", "IB-00003.wav"]
    audio_dir = write_files(tmp_path / "audio", dict.fromkeys(names, wav_bytes(RAMP)))
    (tmp_path / "list.txt").write_text("\n".join(names))
    catalogue = table(
        spark,
        "rec_id bigint, file_path string",
        (7, f"{audio_dir}/{names[0]}"),
        (8, names[1]),
    )
    catalogue.write.parquet(f"{tmp_path}/catalogue")
    table(
        spark, SCHEMAS["speaker_turns"], (7, 0, 1, "A"), (8, 0, 1, "A")
    ).write.parquet(f"{tmp_path}/turns")
    turns_dir, out_dir, catalogue_dir = (
        f"{tmp_path}/{name}" for name in ("turns", "out", "catalogue")
    )
    report = commands.list_pending(
        spark,
        [f"{tmp_path}/list.txt"],
        audio_dir,
        turns_dir,
        out_dir,
        catalogue=catalogue_dir,
    )
    assert_rows(report.select("subject"), [("00003",)])


def test_feature_extraction_resumes_after_interruption_without_duplicates(
    spark, tmp_path, monkeypatch
):
    files = {
        f"IB-0000{i}.wav": wav_bytes(synthesize_voice(0.2, 100 + 20 * i))
        for i in range(4)
    }
    invalid_files = {
        "IB-00009.wav": wav_bytes(synthesize_voice(0.03)),
        "unnamed.wav": files["IB-00001.wav"],
        "IB-00008.WAV": files["IB-00001.wav"],
    }
    catalogue = recordings(spark, files | invalid_files)
    original_extractor = extraction.acoustic_features
    batches = []

    def fail_on_second_batch(blocks):
        batches.append({row.rec_id for row in blocks.select("rec_id").collect()})
        if len(batches) == 2:
            raise InterruptedError
        return original_extractor(blocks)

    monkeypatch.setattr(extraction, "acoustic_features", fail_on_second_batch)
    with limits(spark, {RECORDINGS_PER_COMMIT: 3}), pytest.raises(InterruptedError):
        extraction.extract_features(catalogue, str(tmp_path))
    for _ in range(2):
        report = extraction.extract_features(catalogue, str(tmp_path)).rows
    assert batches[0] and not batches[0] & batches[2]
    assert_rows(
        report.groupBy("status").count(), [("ok", 4), ("failed", 1), ("skipped", 1)]
    )
    wide_df = spark.read.parquet(
        *StoredTable(spark, f"{tmp_path}/features/wave_T1").commits()
    )
    assert wide_df.columns[4:] == ["n_frames", *[f"t1_{name}" for name in FEATURES]]
    assert_rows(
        wide_df.select("subject", "t1_pros_f0_mean"),
        [(f"0000{i}", 100 + 20 * i) for i in range(4)],
        tolerance=1,
    )


def test_track_functionals_are_appended_once_per_file(spark, tmp_path):
    first, second = (f"separated_IB-0{i}_adolescent.wav" for i in (1, 2))
    initial_rows = [
        (first, 0, "f0", 100),
        (first, 0, "f0", 100),
        (first, 1, "f0", 200),
        ("other.wav", 0, "f0", 1),
    ]
    extraction.append_track_functionals(
        table(spark, SCHEMAS["frame_tracks"], *initial_rows), str(tmp_path)
    )
    for _ in range(2):
        tracks = table(
            spark, SCHEMAS["frame_tracks"], *initial_rows, (second, 0, "zcr", 0.5)
        )
        stored_df = extraction.append_track_functionals(tracks, str(tmp_path))
        assert_rows(
            stored_df.select("subject", "track", "n", "mean"),
            [("01", "f0", 2, 150), ("02", "zcr", 1, 0.5)],
        )
    assert_rows(read_parquet(spark, f"{tmp_path}/malformed_names"), [("other.wav",)])


def test_study_table_uses_preferred_isolation_route_and_reports_rejections_by_stage(
    spark, tmp_path
):
    audio = wav_bytes(
        np.column_stack(
            [
                np.concatenate(
                    [
                        synthesize_voice(1, 0),
                        synthesize_voice(1, 150),
                        synthesize_voice(1, 0),
                    ]
                )
            ]
            * 2
        )
    )
    files = {
        "IB-00001.wav": audio,
        "IB-00002.wav": audio,
        "IB-00003.wav": audio,
        "IB-00004.wav": b"",
        "unnamed.wav": audio,
    }
    turn_rows = [
        (1, 0, 0.5, "I"),
        (1, 0.5, 1, "A"),
        (1, 1, 2, "B"),
        (1, 2, 3, "I"),
        (2, 0, 3, "I"),
        (2, 4, 5, "A"),
    ]
    segment_rows = [
        (rec_id, *segment)
        for rec_id in (1, 2)
        for segment in ((0, 1, INTERVIEWER), (1, 1.03125, PATIENT))
    ]
    inputs = table(spark, SCHEMAS["speaker_turns"], *turn_rows), table(
        spark, SCHEMAS["voice_segments"], *segment_rows
    )
    questionnaires = {
        "T1": table(spark, "subject_id bigint, score double", (1, 7), (2, 8), (2, 9))
    }
    build_study_tables(
        recordings(spark, files).where(col("rec_id") == 1),
        *inputs,
        questionnaires,
        str(tmp_path),
    )
    first_file = tmp_path / "denoised" / "T1_IB-00001_1.wav"
    mtime = first_file.stat().st_mtime_ns
    build_study_tables(recordings(spark, files), *inputs, questionnaires, str(tmp_path))
    assert first_file.stat().st_mtime_ns == mtime

    study_df = read_parquet(spark, f"{tmp_path}/study/wave_T1")
    expected_routes = [
        (1, "turns", 8000, 39, 7),
        (2, "embedding", 248, 0, None),
        (3, "none", 0, 0, None),
    ]
    assert_rows(
        study_df.select("rec_id", "route", "n_instants", "n_frames", "score"),
        expected_routes,
    )
    isolated = read_wav_dir(tmp_path / "isolated")[first_file.name][1]
    assert np.array_equal(isolated, read_wav(first_file.read_bytes())[1][8000:16000])
    energy = np.mean(
        [
            np.mean((isolated[start : start + 400] / 32768) ** 2)
            for start in range(0, 7601, 200)
        ]
    )
    assert_rows(study_df.select("t1_paa_energy_mean").dropna(), [(energy,)])
    expected_rejections = [
        (2, "extraction"),
        (3, "isolation"),
        (4, "decoding"),
        (5, "naming"),
    ]
    assert_rows(
        read_parquet(spark, f"{tmp_path}/rejected").drop("file_path"),
        expected_rejections,
    )
