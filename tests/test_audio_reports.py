"""Tests that compare reports on the stored recordings with plain Python reference implementations on whole files."""

import hashlib
import math
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.support import assert_rows, to_mono, read_wav, read_parquet_rows, tuples
from voxcohort.queries import corpus_jobs, signals, speakers, streams


def parse_subject_id(text):
    return match[1] if (match := re.search("IB-([0-9]{5,})", text)) else None


def compute_frame_energies(recording):
    rate, samples = recording["wav"] or (8000, np.zeros((0, 1)))
    starts = range(0, len(samples) - rate // 20 + 1, rate // 40)
    signal = to_mono(samples)
    return np.array(
        [np.mean(signal[start : start + rate // 20] ** 2) for start in starts]
    )


@pytest.fixture(scope="module")
def catalogue(study_folder):
    return {
        row["rec_id"]: row
        | {
            "wav": read_wav(row["wav_bytes"]),
            "subject": parse_subject_id(row["file_path"]),
        }
        for row in read_parquet_rows(study_folder, "recordings")
    }


@pytest.fixture(scope="module")
def lines(study_folder):
    rows = [
        row
        for row in read_parquet_rows(study_folder, "worklists")
        if row["line_text"].strip()
    ]
    return {
        (
            row["list_name"],
            row["line_no"],
        ): f"{row['folder']}/{row['line_text'].strip()}"
        for row in rows
    }


@pytest.fixture(scope="module")
def isolated(spark, study_folder, catalogue):
    """Return the samples isolated by turns (keyed by recording and speaker) and by embedding (keyed by recording)."""

    def extract_samples(spans):
        chunks_by_key = defaultdict(list)
        for *key, start, end in sorted(tuples(spans)):
            if key[0] in catalogue and catalogue[key[0]]["wav"]:
                rate, samples = catalogue[key[0]]["wav"]
                chunks_by_key[tuple(key)].append(
                    samples[start * rate // 1000 : end * rate // 1000]
                )
        return {key: np.vstack(chunks) for key, chunks in chunks_by_key.items()}

    interviewees = speakers.speaker_roles(spark, study_folder).where(
        col("role") == "adolescent"
    )
    runs = speakers.exclusive_runs(spark, study_folder).join(
        interviewees, ["rec_id", "speaker"]
    )
    spans = speakers.merge_patient_segments(spark, study_folder)
    return (
        extract_samples(
            runs.where(col("mode") == "bridged").select(
                "rec_id", "speaker", "start_ms", "end_ms"
            )
        ),
        extract_samples(
            spans.select(
                "rec_id",
                *[(col(name) * 1000).cast("bigint") for name in ("start_s", "end_s")],
            )
        ),
    )


def test_amplitude_audit(spark, study_folder, catalogue):
    valid_wavs = {
        rec_id: rec["wav"]
        for rec_id, rec in catalogue.items()
        if rec["wav"] and len(rec["wav"][1])
    }
    expected = [
        (
            rec_id,
            "ok",
            rate,
            x.shape[1],
            len(x),
            len(x) / rate,
            x.min() / 32767,
            x.max() / 32767,
            x.mean() / 32767,
        )
        for rec_id, (rate, x) in valid_wavs.items()
    ]
    assert_rows(
        signals.amplitude_audit(spark, study_folder).where(col("status") == "ok"),
        expected,
        tolerance=1e-12,
    )


def test_denoising_report(spark, study_folder, catalogue, lines):
    valid_by_path = {
        rec["file_path"]: rec
        for rec in catalogue.values()
        if rec["wav"] and len(rec["wav"][1])
    }
    expected, seen_names = [], set()
    for line, path in sorted(lines.items(), reverse=True):
        if not parse_subject_id(path) or path not in valid_by_path:
            expected.append(
                (
                    *line,
                    parse_subject_id(path),
                    "failed" if parse_subject_id(path) else "skipped",
                    *[None] * 4,
                )
            )
            continue
        name, (rate, samples) = (
            f"{valid_by_path[path]['wave']}_{parse_subject_id(path)}_denoised.wav",
            valid_by_path[path]["wav"],
        )
        status, rms = (
            ("replaced", None)
            if name in seen_names
            else ("written", np.sqrt(np.mean(to_mono(samples) ** 2)))
        )
        expected.append(
            (*line, parse_subject_id(path), status, name, rate, len(samples), rms)
        )
        seen_names.add(name)
    report = corpus_jobs.denoise_corpus(spark, study_folder)
    assert_rows(report.drop("rms_out"), expected)
    assert report.where(
        (col("rms_out") >= col("rms_in")) & (col("rms_out") > 0)
    ).isEmpty()


def test_isolation_by_turns_and_by_embedding(
    spark, study_folder, catalogue, lines, isolated
):
    by_turns, by_embedding = (
        [
            (*key, len(samples), hashlib.sha256(samples.tobytes()).hexdigest())
            for key, samples in route.items()
            if catalogue[key[0]]["file_path"] in lines.values()
        ]
        for route in isolated
    )
    actual = corpus_jobs.isolate_by_turns(spark, study_folder).select(
        "rec_id", "speaker", "n_instants", "pcm_sha256"
    )
    assert_rows(actual, [row for row in by_turns if catalogue[row[0]]["subject"]])
    assert_rows(
        corpus_jobs.isolate_by_embedding(spark, study_folder).drop(
            "n_segments", "n_spans"
        ),
        by_embedding,
    )


def test_batch_and_streaming_feature_extraction(spark, study_folder, catalogue):
    expected_batch, expected_stream = [], []
    for rec_id, rec in catalogue.items():
        energies = compute_frame_energies(rec)
        status = (
            "skipped" if not rec["subject"] else "ok" if energies.size else "failed"
        )
        n_frames, mean, std = (
            (len(energies), energies.mean(), energies.std())
            if status == "ok"
            else [None] * 3
        )
        expected_stream.append(
            (rec_id, rec["wave"], rec["subject"], status, n_frames, mean)
        )
        if rec["file_path"].endswith(".wav"):
            expected_batch.append((*expected_stream[-1][:5], std))
    columns = ("rec_id", "wave", "subject", "status", "n_frames")
    assert_rows(
        corpus_jobs.extract_features(spark, study_folder).select(
            *columns, "energy_std"
        ),
        expected_batch,
    )
    assert_rows(
        streams.stream_recording_intake(spark, study_folder).select(
            *columns, "energy_mean"
        ),
        expected_stream,
    )


def test_study_table(spark, study_folder, catalogue, isolated):
    responses = defaultdict(list)
    for wave, name, score in (
        ("baseline", "baseline_wave", "pq16_sum"),
        ("T1", "followup_wave", "t1_pq16_sum"),
    ):
        for row in read_parquet_rows(study_folder, name):
            responses[wave, row["subject_id"]].append(
                (row["row_id"], row[score] if math.isfinite(row[score] or 0) else None)
            )
    expected = []
    for rec_id, rec in catalogue.items():
        if rec["subject"] and rec["wav"] and len(rec["wav"][1]):
            by_turns, by_embedding = (
                [len(x) for key, x in route.items() if key[0] == rec_id and len(x)]
                for route in isolated
            )
            n_samples = max(by_turns or by_embedding or [0])
            rate = rec["wav"][0]
            matches = responses[rec["wave"], int(rec["subject"])]
            route = "turns" if by_turns else "embedding" if by_embedding else "none"
            n_frames = len(range(0, n_samples - rate // 20 + 1, rate // 40))
            expected.append(
                (
                    rec_id,
                    route,
                    n_samples,
                    n_frames,
                    *(matches[0] if len(matches) == 1 else (None, None)),
                )
            )
    report = corpus_jobs.recordings_to_study_table(spark, study_folder)
    assert_rows(report.drop("wave", "subject", "energy_mean"), expected)
    assert report.where(col("energy_mean").isNull() != (col("n_frames") == 0)).isEmpty()
