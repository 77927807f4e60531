"""Compare the voice activity and speaker embedding jobs with in-memory reference implementations on full recordings."""

import hashlib
import itertools
import math
from collections import Counter

import numpy as np
import pytest

from tests.support import (
    assert_rows,
    to_mono,
    read_wav,
    recordings,
    read_parquet_rows,
    tuples,
    synthesize_voice,
    wav_bytes,
)
from voxcohort import commands
from voxcohort.audio.networks import (
    BatchNetwork,
    embed_clips,
    batch_by_length,
    lazy_load_network,
    make_onnx_loader,
)
from voxcohort.queries import corpus_jobs, signals
from voxcohort.sources.store import read_parquet
from voxcohort.sources.wav import decode


@pytest.fixture(scope="module")
def models(study_folder):
    pytest.importorskip("onnxruntime")
    return {
        row["model_name"]: row["onnx_bytes"]
        for row in read_parquet_rows(study_folder, "audio_models")
    }


@pytest.fixture(scope="module")
def networks(models):
    return {
        name: lazy_load_network(make_onnx_loader(content))
        for name, content in models.items()
    }


def resample_to_16_khz(signal, rate):
    """Apply ideal FFT resampling, zero-padding the signal to at least twice its length."""
    padded_seconds = 2 * (len(signal) // rate + 1)
    resampled = (
        np.fft.irfft(np.fft.rfft(signal, padded_seconds * rate), padded_seconds * 16000)
        * 16000
        / rate
    )
    return resampled[: math.ceil(len(signal) * 16000 / rate)]


def reference_clip_embedding(networks, resampled, start_s, end_s):
    """Return the sample count and speaker embedding for a segment of a 16 kHz signal."""
    clip = resampled[int(start_s * 16000) : int(end_s * 16000)]
    return len(clip), networks["speaker"](np.pad(clip, (0, max(0, 16000 - len(clip)))))


def reference_unit_embedding(networks, signal, rate, start_s, end_s):
    _, embedding = reference_clip_embedding(
        networks, resample_to_16_khz(signal, rate), start_s, end_s
    )
    return embedding / (np.linalg.norm(embedding) or 1)


def reference_isolation_result(networks, rate, samples):
    signal = to_mono(samples)
    speech_mask = (
        networks["voice_activity"](resample_to_16_khz(signal, rate)) > 0.5
        if len(signal) * 20 >= rate
        else []
    )
    runs = [
        list(run)
        for is_speech, run in itertools.groupby(
            range(len(speech_mask)), speech_mask.__getitem__
        )
        if is_speech
    ]
    segments = [(25 * run[0], 25 * run[-1] + 50) for run in runs]
    embeddings = {
        (start, end): reference_unit_embedding(
            networks, signal, rate, start / 1000, end / 1000
        )
        for start, end in segments
    }
    candidates = [
        segment
        for segment in segments
        if embeddings[segment] @ embeddings[segments[0]] <= 0.6
    ]
    centroid = sum(embeddings[segment] for segment in candidates)
    selected = [
        segment
        for segment in candidates
        if embeddings[segment] @ centroid >= 0.6 * np.linalg.norm(centroid)
    ]
    starts = [
        start
        for i, (start, _) in enumerate(selected)
        if i == 0 or start - selected[i - 1][1] > 20_000
    ]
    ends = [
        end
        for i, (_, end) in enumerate(selected, 1)
        if i == len(selected) or selected[i][0] in starts
    ]
    summary = (
        len(speech_mask),
        len(segments),
        sum(end - start for start, end in segments),
        len(selected),
        starts,
        ends,
    )
    if not selected:
        return "no_interviewee" if segments else "no_speech", *summary, None, None
    spans = zip(starts, ends, strict=True)
    isolated = np.vstack(
        [samples[start * rate // 1000 : end * rate // 1000] for start, end in spans]
    )
    return (
        "written",
        *summary,
        len(isolated),
        hashlib.sha256(isolated.tobytes()).hexdigest(),
    )


def test_isolate_from_audio_matches_reference_with_ideal_resampling(
    spark, study_folder, networks
):
    worklist_paths = {
        f"{row['folder']}/{row['line_text'].strip()}"
        for row in read_parquet_rows(study_folder, "worklists")
    }
    expected = [
        (row["rec_id"], *reference_isolation_result(networks, *wav))
        for row in read_parquet_rows(study_folder, "recordings")
        if row["file_path"] in worklist_paths and (wav := read_wav(row["wav_bytes"]))
    ]
    actual = tuples(corpus_jobs.isolate_from_audio(spark, study_folder))
    assert sorted((row[0], row[2]) for row in actual) == sorted(
        (row[0], row[2]) for row in expected
    )
    assert len([row for row in expected if row not in actual]) <= len(expected) / 20
    assert {row[1] for row in actual} == {"written", "no_speech", "no_interviewee"}


def test_reports_unreadable_and_missing_files_and_applies_threshold(
    spark, tmp_path, models
):
    files = {
        "talk.wav": wav_bytes(synthesize_voice(1)),
        "broken.wav": b"made up",
        "no samples.wav": wav_bytes([]),
    }
    (tmp_path / "audio").mkdir()
    for name, content in (files | models).items():
        (tmp_path / "audio" / name).write_bytes(content)
    (tmp_path / "list.txt").write_text("\n".join([*files, "gone.wav"]))
    audio_dir = f"{tmp_path}/audio"
    output_dir = f"{tmp_path}/out"
    model_paths = f"{audio_dir}/voice_activity", f"{audio_dir}/speaker"
    report_df = commands.isolate_from_audio(
        spark,
        [f"{tmp_path}/list.txt"],
        audio_dir,
        "T1",
        *model_paths,
        output_dir,
        threshold=1.0,
    )
    assert_rows(
        report_df.select("status", "n_frames", "span_ends_ms"),
        [("no_speech", 39, []), ("no_speech", 0, [])],
    )
    expected_rejected = [
        (f"{audio_dir}/broken.wav", "unreadable"),
        (f"{audio_dir}/gone.wav", "absent"),
    ]
    assert_rows(read_parquet(spark, f"{output_dir}/rejected"), expected_rejected)


def test_segment_embeddings_match_full_clip_reference(spark, study_folder, networks):
    audio_by_id = {
        row["rec_id"]: read_wav(row["wav_bytes"])
        for row in read_parquet_rows(study_folder, "recordings")
    }
    resampled = {
        rec_id: resample_to_16_khz(to_mono(wav[1]), wav[0])
        for rec_id, wav in audio_by_id.items()
        if wav
    }
    rows = signals.embed_segments(spark, study_folder).collect()
    for row in rows:
        n_samples, expected = reference_clip_embedding(
            networks, resampled[row.rec_id], row.start_s, row.end_s
        )
        assert row.n_cut == n_samples
        assert np.linalg.norm(
            row.embedding - expected
        ) <= 0.001 + 0.01 * np.linalg.norm(expected)
    assert len(rows) == signals.segment_clips(spark, study_folder).count()


def test_batched_inference_matches_unbatched_with_fewer_calls(spark, models):
    durations_s = [0.3, 0.7, 1.5, 1.5, 2.0] * 12
    clips_df = decode(
        recordings(
            spark,
            {
                str(i): wav_bytes(synthesize_voice(duration, 100 + i))
                for i, duration in enumerate(durations_s)
            },
        )
    )
    load_network = make_onnx_loader(models["speaker"])

    def load_network_reporting_batch_size():
        network = load_network()
        return BatchNetwork(
            lambda batch: np.insert(network.many(batch), 0, len(batch), axis=1)
        )

    unbatched = dict(tuples(embed_clips(clips_df, lambda: load_network().__call__)))
    batched = dict(tuples(embed_clips(clips_df, load_network_reporting_batch_size)))
    assert (
        len(batched) == 60
        and sum(1 / batch_size for batch_size, *_ in batched.values()) <= 12.01
    )
    for rec_id, (_, *embedding) in batched.items():
        assert embedding == pytest.approx(unbatched[rec_id], abs=1e-5)


def test_batch_by_length_bounds_buffer_and_batch_size_without_dropping_clips():
    lengths = [*range(3, 11)] * 30 + [25, 1] + list(range(100, 200))
    consumed = []
    emitted = []
    for limit in (10, 400):
        clips = (
            consumed.append(length) or ({}, np.zeros(length)) for length in lengths
        )
        for batch in batch_by_length(clips, limit):
            emitted += (clip_lengths := [len(samples) for _, samples in batch])
            assert (
                len(set(clip_lengths)) == 1
                and (sum(clip_lengths) <= limit or len(clip_lengths) == 1)
                and sum(consumed) - sum(emitted) <= 32 * limit
            )
    assert sorted(emitted) == sorted(lengths * 2)


def test_diarization_agrees_with_stored_speaker_turns(spark, study_folder, models):
    turns = read_parquet_rows(study_folder, "speaker_turns")
    assignments = []
    for segment in signals.diarize_recordings(spark, study_folder).collect():
        overlap_by_speaker = Counter()
        for turn in (turn for turn in turns if turn["rec_id"] == segment.rec_id):
            overlap_by_speaker[turn["speaker"]] += max(
                0,
                min(turn["end_s"], segment.end_s)
                - max(turn["start_s"], segment.start_s),
            )
        if overlap_by_speaker.total():
            assignments.append(
                (
                    segment.rec_id,
                    segment.speaker,
                    max(overlap_by_speaker, key=overlap_by_speaker.get),
                )
            )
    agreements = [
        (a[1] == b[1]) == (a[2] == b[2])
        for a, b in itertools.combinations(assignments, 2)
        if a[0] == b[0]
    ]
    # A trivial baseline (one speaker overall, or one per interval) would agree on half of the pairs.
    assert len(agreements) > 500
    assert np.mean(agreements) > 0.75
