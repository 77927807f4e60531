"""Check decoding and signal analysis against frame-by-frame reference computations on whole recordings."""

import itertools
import math
import struct
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.support import (
    NAN,
    assert_rows,
    limits,
    to_mono,
    read_wav,
    recordings,
    read_parquet_rows,
    table,
    tuples,
    synthesize_voice,
    wav_bytes,
)
from voxcohort.audio import measures
from voxcohort.audio.acoustics import acoustic_features, summarise_articulation
from voxcohort.audio.denoise import denoise, noise_profile
from voxcohort.audio.frames import (
    changes_in,
    detect_speech,
    measure_frames,
    speech_probabilities,
    find_speech_intervals,
)
from voxcohort.audio.networks import embed_clips, make_onnx_loader
from voxcohort.audio.resample import resample
from voxcohort.plans.corpus import audit_amplitudes, store_blocks
from voxcohort.plans.isolation import extract_segment_clips
from voxcohort.queries import signals
from voxcohort.runtime import INSTANTS_PER_TILE, ROWS_PER_TASK, materialize
from voxcohort.sources.store import read_parquet
from voxcohort.sources.wav import decode, parse_wav

SHORT_TERM_MEASURE_GROUPS = (
    measures.TIME_DOMAIN,
    measures.SPECTRAL_SHAPE,
    measures.MFCC,
    measures.CHROMA,
)
SPEECH_SIGNAL = np.concatenate(
    [
        synthesize_voice(0.3, 0),
        synthesize_voice(0.5, 120),
        synthesize_voice(0.3, 0, seed=1),
        synthesize_voice(0.2, 200),
        synthesize_voice(0.1, 0, seed=2),
    ]
)
CORPUS = {
    "talk": wav_bytes(SPEECH_SIGNAL),
    "stereo": wav_bytes(
        np.column_stack(
            [synthesize_voice(0.4, 180, 11025), synthesize_voice(0.4, 0, 11025)]
        ),
        11025,
    ),
    "opposite_channels": wav_bytes(
        np.column_stack([synthesize_voice(0.2), -synthesize_voice(0.2)])
    ),
    "offset_only": wav_bytes(np.full(900, 77)),
    "too_short": wav_bytes(synthesize_voice(0.03)),
    "no_samples": wav_bytes([]),
    "not_audio": b"made-up bytes",
}
SIGNALS = {
    i: (wav[0], to_mono(wav[1]))
    for i, content in enumerate(CORPUS.values(), 1)
    if (wav := read_wav(content))
}


@pytest.fixture
def blocks(spark):
    return decode(recordings(spark, CORPUS))


@pytest.fixture(
    params=[
        "blocks",
        "small tiles of blocks",
        "small tiles of files",
        "long files apart",
    ]
)
def audio(request, spark, blocks):
    """Yield the corpus as decoded blocks or raw WAV files, under different tile size limits."""
    samples_per_tile = {"blocks": 100_000, "long files apart": 300}.get(
        request.param, 1500
    )
    with limits(
        spark,
        {INSTANTS_PER_TILE: samples_per_tile, ROWS_PER_TASK: samples_per_tile // 100},
    ):
        yield (
            blocks
            if "blocks" in request.param
            else recordings(spark, CORPUS).select("rec_id", "wav_bytes")
        )


def split_into_frames(signal, rate):
    return [
        signal[start : start + rate // 20]
        for start in range(0, len(signal) - rate // 20 + 1, rate // 40)
    ]


def joined(df):
    return np.frombuffer(
        b"".join(pcm for _, pcm in sorted(tuples(df.select("start_instant", "pcm")))),
        "<i2",
    )


def reference_entropy(energies):
    width = len(energies) // 10
    bin_sums = [energies[i * width : (i + 1) * width].sum() for i in range(10)]
    return -sum(
        bin_sum / sum(bin_sums) * math.log2(bin_sum / sum(bin_sums))
        for bin_sum in bin_sums
        if bin_sum > 0
    )


def reference_short_term_measures(frame, prev_frame, rate):
    """Compute the 34 short-term measures of one frame directly from their definitions."""
    w, n_bins = len(frame), len(frame) // 2
    x, x_prev = (
        np.abs(np.fft.fft(values))[:n_bins] / n_bins for values in (frame, prev_frame)
    )
    p, p_prev = (values / (values.sum() or 1) for values in (x, x_prev))
    norm_freqs = np.arange(1, n_bins + 1) / n_bins
    freqs_hz = np.arange(n_bins) * rate / w
    time_domain = [
        np.abs(np.diff(np.sign(frame))).sum() / (2 * (w - 1)),
        np.mean(frame**2),
        reference_entropy(frame**2),
    ]
    rolloff = next(
        (
            k / n_bins
            for k, total in enumerate(np.cumsum(x**2))
            if total > 0.9 * (x**2).sum()
        ),
        0,
    )
    spectral_shape = [
        p @ norm_freqs,
        math.sqrt(p @ (norm_freqs - p @ norm_freqs) ** 2),
        reference_entropy(x**2),
        ((p - p_prev) ** 2).sum(),
        rolloff,
    ]
    mel_edges = 700 * (
        10 ** (np.linspace(0, 2595 * math.log10(1 + rate / 1400), 28) / 2595) - 1
    )
    log_mel = [
        math.log10(
            1e-8
            + x
            @ np.minimum(
                (freqs_hz - low) / (peak - low), (high - freqs_hz) / (high - peak)
            ).clip(0)
        )
        for low, peak, high in zip(
            mel_edges, mel_edges[1:], mel_edges[2:], strict=False
        )
    ]
    mfcc = [
        math.sqrt((2 if n else 1) / 26)
        * np.cos(np.pi * n * (np.arange(26) + 0.5) / 26)
        @ log_mel
        for n in range(13)
    ]
    pitch_class_energy = np.bincount(
        np.rint(12 * np.log2(freqs_hz[1:] / 27.5)).astype(int) % 12, x[1:] ** 2, 12
    )
    chroma = (
        pitch_class_energy / pitch_class_energy.sum() if np.ptp(frame) else np.zeros(12)
    )
    return [*time_domain, *spectral_shape, *mfcc, *chroma, chroma.std()]


def reference_short_term_matrix(signal, rate):
    frames = split_into_frames(signal, rate)
    return np.array(
        [
            reference_short_term_measures(*pair, rate)
            for pair in zip(frames, frames[:1] + frames, strict=False)
        ]
    )


def test_audit_classifies_invalid_files(spark):
    # Synthetic files, most of them deliberately invalid.
    valid_wav = wav_bytes([[-32768, 100], [32767, 1]])
    files = {
        "with_other_chunks": valid_wav[:36]
        + b"LIST\3\0\0\0abc\0"
        + valid_wav[36:]
        + b"LIST\2\0\0\0\xff\x7f",
        "truncated": valid_wav[:-1],
        "eight_bits": valid_wav[:34] + struct.pack("<H", 8) + valid_wav[36:],
        "too_slow": wav_bytes([1, 2], 999),
        "header_only": valid_wav[:20],
        "no_samples": wav_bytes([]),
        "empty": b"",
    }
    unreadable = [(i, "unreadable", *[None] * 7) for i in (2, 3, 4, 5)]
    expected = [
        (1, "ok", 8000, 2, 2, 2 / 8000, -32768 / 32767, 1, 25 / 32767),
        (6, "no_samples", 8000, 1, 0, 0, *[None] * 3),
    ]
    audit_df = audit_amplitudes(recordings(spark, files)).drop("file_path")
    assert_rows(
        audit_df,
        [*expected, *unreadable, (7, "zero_bytes", *[None] * 7)],
        tolerance=1e-12,
    )


@given(st.integers(0, 60), st.binary(max_size=8), st.integers(0, 70))
def test_parser_never_raises_or_overruns_on_corrupt_input(position, garbage, length):
    valid_wav = wav_bytes(np.arange(10))
    corrupt_wav = (
        valid_wav[:position] + garbage + valid_wav[position + len(garbage) :]
    )[:length]
    if parsed := parse_wav(memoryview(corrupt_wav), len(corrupt_wav)):
        _, channels, n_samples, offset = parsed
        assert offset + 2 * channels * n_samples <= len(corrupt_wav)


def test_stored_blocks_contain_each_mono_sample_once(spark, tmp_path):
    stored_df = store_blocks(recordings(spark, CORPUS), str(tmp_path))
    expected = [
        (rec_id, start, signal[start : start + rate].tolist())
        for rec_id, (rate, signal) in SIGNALS.items()
        for start in range(0, len(signal), rate)
    ]
    assert_rows(stored_df.select("rec_id", "start_instant", "samples"), expected)
    assert_rows(
        read_parquet(spark, f"{tmp_path}/rejected").drop("file_path"),
        [(6, "no_samples"), (7, "unreadable")],
    )


def test_frame_measures_and_deltas_match_reference(audio):
    frames = measure_frames(
        audio, [*SHORT_TERM_MEASURE_GROUPS, *map(changes_in, SHORT_TERM_MEASURE_GROUPS)]
    )
    expected = []
    for rec_id, (rate, signal) in SIGNALS.items():
        matrix = reference_short_term_matrix(signal, rate)
        expected += [
            (rec_id, rate, i, [*row, *(row - matrix[max(i - 1, 0)])])
            for i, row in enumerate(matrix)
        ]
    assert_rows(frames.rows, expected, tolerance=1e-8)


def test_frame_reports_of_stored_recordings_match_reference(spark, study_folder):
    reports = (
        signals.frame_time_features,
        signals.frame_spectral_features,
        signals.frame_mfcc,
        signals.frame_chroma,
    )
    time_report, *other_reports = (
        {row[:2]: row[2:] for row in tuples(report(spark, study_folder))}
        for report in reports
    )
    n_frames = 0
    for row in read_parquet_rows(study_folder, "recordings"):
        rate, samples = read_wav(row["wav_bytes"]) or (8000, np.zeros((0, 1)))
        frames = split_into_frames(to_mono(samples), rate)
        n_frames += len(frames)
        for frame_no in range(1, len(frames), 25):
            key = row["rec_id"], frame_no
            actual = [
                *time_report[key][:3],
                *[value for report in other_reports for value in report[key]],
            ]
            assert actual == pytest.approx(
                reference_short_term_measures(
                    frames[frame_no], frames[frame_no - 1], rate
                ),
                abs=1e-6,
            )
    assert {len(report) for report in (time_report, *other_reports)} == {n_frames}


def test_resampled_recordings_preserve_source_samples(spark, study_folder):
    resampled = {}
    for rec_id, *_, samples in sorted(
        tuples(signals.resample_recordings(spark, study_folder))
    ):
        resampled.setdefault(rec_id, []).extend(samples)
    for row in read_parquet_rows(study_folder, "recordings"):
        rate, samples = read_wav(row["wav_bytes"]) or (8000, np.zeros((0, 1)))
        actual = resampled.get(row["rec_id"], [])
        assert len(actual) == math.ceil(len(samples) * 16000 / rate)
        assert rate != 8000 or np.allclose(actual[::2], to_mono(samples), atol=1e-6)


def test_articulation_report_counts_voicing_transitions(spark, study_folder):
    voiced = {
        row[:2]: row[3] > 0 for row in tuples(signals.track_pitch(spark, study_folder))
    }
    transitions = Counter()
    for (rec_id, frame_no), is_voiced in voiced.items():
        if is_voiced != voiced.get((rec_id, frame_no - 1), is_voiced):
            transitions[rec_id, "onset_bark_3" if is_voiced else "offset_bark_3"] += 1
    report_df = signals.articulation_features(spark, study_folder).where(
        col("measure").like("%bark_3")
    )
    assert_rows(
        report_df.select("rec_id", "measure", "n"),
        [(*key, count) for key, count in transitions.items()],
    )


def test_pitch_of_synthetic_voices_noise_and_silence(spark):
    cases = [(65, 8000), (140, 16000), (333, 8000), (210, 44100), (0, 8000)]
    files = {
        str(case): wav_bytes(synthesize_voice(0.3, *case), case[1]) for case in cases
    } | {"flat": CORPUS["offset_only"]}
    for row in (
        measure_frames(decode(recordings(spark, files)), [measures.PITCH])
        .wide()
        .collect()
    ):
        assert row.f0 == pytest.approx([*cases, (0, 0)][row.rec_id - 1][0], rel=0.02)


def test_pitch_of_stored_recordings_matches_autocorrelation(spark, study_folder):
    f0_by_frame = {
        (rec_id, frame_no): f0
        for rec_id, frame_no, _, f0 in tuples(signals.track_pitch(spark, study_folder))
    }
    periodic_matches, aperiodic_matches = [], []
    for row in read_parquet_rows(study_folder, "recordings"):
        rate, samples = read_wav(row["wav_bytes"]) or (8000, np.zeros((0, 1)))
        for frame_no, frame in list(
            enumerate(split_into_frames(to_mono(samples), rate))
        )[::10]:
            x, lags = frame - frame.mean(), range(math.ceil(rate / 350), rate // 60 + 1)
            r = [
                x[:-lag]
                @ x[lag:]
                / (math.sqrt((x[:-lag] @ x[:-lag]) * (x[lag:] @ x[lag:])) or 1)
                for lag in lags
            ]
            peaks = [
                lags[i]
                for i in range(1, len(r) - 1)
                if r[i] >= max(0.9, r[i - 1], r[i + 1])
            ]
            if peaks:
                periodic_matches.append(
                    abs(f0_by_frame[row["rec_id"], frame_no] * peaks[0] / rate - 1)
                    <= 0.05
                )
            elif max(r) < 0.3:
                aperiodic_matches.append(f0_by_frame[row["rec_id"], frame_no] == 0)
    assert np.mean(periodic_matches) > 0.98
    assert np.mean(aperiodic_matches) > 0.98


def test_formants_of_synthetic_vowel(spark):
    time = np.arange(16000) / 16000
    formants = (650, 1750, 2900)
    # Harmonics roll off at 6 dB per octave, as in natural speech, and pass through one resonator per formant.
    gains = {
        hz: math.prod(f * f / abs(f * f - hz * hz + 100j * hz) for f in formants) / hz
        for hz in range(100, 4000, 100)
    }
    vowel = sum(
        2e5 * gain * np.cos(2 * np.pi * hz * time) for hz, gain in gains.items()
    )
    signal = np.concatenate(
        [
            synthesize_voice(0.2, 0, 16000),
            vowel + synthesize_voice(1, 0, 16000, noise=10),
            synthesize_voice(0.2, 0, 16000),
        ]
    )
    summary_df = summarise_articulation(
        decode(recordings(spark, {"vowel": wav_bytes(signal, 16000)}))
    )
    stats = {row.measure: row for row in summary_df.collect()}
    assert (stats["f1"].mean, stats["f2"].mean) == pytest.approx(formants[:2], rel=0.03)
    assert stats["onset_bark_5"].n == stats["offset_delta_delta_mfcc_2"].n == 1


def test_speech_detection_returns_runs_of_high_energy_frames(audio):
    expected = []
    for rec_id, (rate, signal) in SIGNALS.items():
        energies = [np.mean(frame**2) for frame in split_into_frames(signal, rate)]
        speech_mask = [energy > np.mean(energies) / 10 for energy in energies]
        runs = [
            list(run)
            for is_speech, run in itertools.groupby(
                range(len(speech_mask)), speech_mask.__getitem__
            )
            if is_speech
        ]
        for run_no, run in enumerate(runs, 1):
            start = run[0] * (rate // 40)
            end = run[-1] * (rate // 40) + rate // 20
            expected.append((rec_id, run_no, len(run), start / rate, end / rate))
    assert_rows(detect_speech(audio), expected)


def test_speech_detection_accepts_custom_scorer(blocks):
    high_pitch = measures.Measure(
        ("high",), lambda frames: [1.0 * (measures.PITCH.compute(frames)[1] > 190)]
    )
    ((start, end),) = tuples(
        detect_speech(blocks.where(col("rec_id") == 1), high_pitch).select(
            "start_s", "end_s"
        )
    )
    assert (start, end) == pytest.approx((1.1, 1.3), abs=0.03)


def test_vad_model_scores_resampled_frames_against_absolute_threshold(spark, audio):
    def vad_model(samples):
        return 0.02 + np.lib.stride_tricks.sliding_window_view(samples, 800)[::400].std(
            axis=1
        )

    resampled = {}
    for rec_id, _, _, samples in sorted(tuples(resample(audio))):
        resampled.setdefault(rec_id, []).extend(samples)
    scores_df = speech_probabilities(audio, lambda: vad_model)
    frames = [
        (rec_id, *indexed_frame)
        for rec_id, signal in resampled.items()
        for indexed_frame in enumerate(split_into_frames(signal, 16000))
    ]
    assert_rows(
        scores_df.drop("rate"),
        [(*key, 0.02 + np.std(frame)) for *key, frame in frames],
        tolerance=1e-6,
    )
    intervals_df = find_speech_intervals(
        scores_df.where(col("rec_id").isin(1, 3)), threshold=0.05
    ).select("rec_id", "start_s", "end_s")
    assert_rows(intervals_df, [(1, 0.275, 0.825), (1, 1.075, 1.325)])


def test_pure_tone_energy_is_confined_to_its_bark_band(spark):
    tone = wav_bytes(np.rint(16384 * np.sin(2 * np.pi * 1000 * np.arange(400) / 8000)))
    (row,) = (
        measure_frames(decode(recordings(spark, {"tone": tone})), [measures.BARK])
        .wide()
        .collect()
    )
    assert row.bark_9 == pytest.approx(20 * math.log10(0.5), abs=0.01)
    assert max(row.bark_8, row.bark_10, row.bark_18) < -80
    assert row.bark_19 is None


def test_noise_profile_aggregates_all_windows(audio):
    hann, expected = np.hanning(1025)[:-1], []
    for rec_id, (rate, signal) in SIGNALS.items():
        if windows := [
            signal[start : start + 1024] * hann
            for start in range(0, len(signal) - 1023, 256)
        ]:
            levels_db = 20 * np.log10(np.abs(np.fft.rfft(windows)).clip(1e-5))
            moments = enumerate(
                zip(levels_db.mean(axis=0), levels_db.std(axis=0), strict=True)
            )
            expected += [
                (rec_id, k, len(windows), k * rate / 1024, m, s, m + 0.2 * s)
                for k, (m, s) in moments
            ]
    assert_rows(noise_profile(audio), expected, tolerance=1e-6)


def test_denoising_preserves_speech_without_tile_boundary_artifacts(audio):
    denoised_df = materialize(denoise(audio))
    denoised = joined(denoised_df.where(col("rec_id") == 1)).astype(float)
    original = SPEECH_SIGNAL.astype(float)
    hann = np.hanning(1025)[:-1]
    padded = np.pad(original, (768, 1024))
    levels = np.log(
        np.abs(
            np.fft.rfft(
                [
                    original[i : i + 1024] * hann
                    for i in range(0, len(original) - 1023, 256)
                ]
            )
        )
    )
    threshold = np.exp(levels.mean(axis=0) + 0.2 * levels.std(axis=0))
    expected = np.zeros(len(padded))
    for start in range(0, len(padded) - 1023, 256):
        spectrum = np.fft.rfft(padded[start : start + 1024] * hann)
        expected[start : start + 1024] += (
            np.fft.irfft(spectrum * (np.abs(spectrum) >= threshold)) * hann / 1.5
        )
    assert np.abs(denoised - expected[768:-1024]).max() <= 1

    def retained_energy_ratio(span):
        return (denoised[span] ** 2).sum() / (original[span] ** 2).sum()

    assert (
        retained_energy_ratio(slice(0, 1300))
        < 0.7
        < 0.95
        < retained_energy_ratio(slice(3000, 6000))
    )
    assert (
        denoised_df.groupBy("rec_id")
        .sum()
        .where(col("sum(energy_out)") > col("sum(energy_in)"))
        .isEmpty()
    )
    assert not joined(denoised_df.where(col("rec_id") == 3)).any()
    assert len(joined(denoised_df.where(col("rec_id") == 5))) == len(SIGNALS[5][1])


def test_resampling_preserves_phase_and_removes_tones_above_nyquist(spark, either_way):
    def make_tone(freq_hz, rate, n_samples):
        time = np.arange(n_samples) / rate
        return np.sin(2 * np.pi * freq_hz * time) * np.sin(np.pi * time / 2.3) ** 2 / 2

    cases = [
        (2700, 8000),
        (3800, 11025),
        (5500, 44100),
        (5500, 22051),
        (7000, 16000),
        (10500, 44100),
    ]
    files = {
        str(case): wav_bytes(
            np.rint(32768 * make_tone(*case, int(2.3 * case[1]))), case[1]
        )
        for case in cases
    }
    rows = sorted(tuples(resample(decode(recordings(spark, files)))))
    for rec_id, (freq_hz, rate) in enumerate(cases, 1):
        recording_rows = [row for row in rows if row[0] == rec_id]
        n_samples = math.ceil(int(2.3 * rate) * 16000 / rate)
        assert [(row[1], row[2], len(row[3])) for row in recording_rows] == [
            (0, rate, 16000),
            (1, rate, 16000),
            (2, rate, n_samples - 32000),
        ]
        expected = make_tone(freq_hz, 16000, n_samples) * (freq_hz < 8000)
        assert (
            np.abs(np.concatenate([row[3] for row in recording_rows]) - expected).max()
            < 1e-3
        )


def test_clips_are_extracted_in_full_and_padded_to_one_second(spark, either_way):
    intervals = [
        (0.1, 1.35),
        (0.9, 1.1),
        (0.9, 1.1),
        (1.3, 1e300),
        (5, 6),
        (0.5, 0.5),
        (-1, 1),
        (0, NAN),
    ]
    segments_df = table(
        spark,
        "rec_id bigint, start_s double, end_s double",
        *[(1, *interval) for interval in intervals],
        (7, 0, 1),
    )
    clips_df = extract_segment_clips(
        recordings(spark, CORPUS), segments_df, ["rec_id", "clip_no"]
    )
    assert_rows(
        clips_df.select("rec_id", "clip_no").distinct(),
        [(1, clip_no) for clip_no in (1, 2, 3, 4)],
    )
    for clip_no, unpadded in enumerate(
        [
            SPEECH_SIGNAL[800:10800],
            SPEECH_SIGNAL[7200:8800],
            SPEECH_SIGNAL[10400:],
            SPEECH_SIGNAL[:0],
        ],
        1,
    ):
        clip = joined(clips_df.where(col("clip_no") == clip_no))
        assert np.array_equal(clip, np.pad(unpadded, (0, max(0, 8000 - len(unpadded)))))


def test_block_and_clip_reports_of_stored_recordings_match_reference(
    spark, study_folder
):
    wavs = {
        r["rec_id"]: wav
        for r in read_parquet_rows(study_folder, "recordings")
        if (wav := read_wav(r["wav_bytes"]))
    }
    segments = sorted(
        {
            (r["rec_id"], r["start_s"], r["end_s"])
            for r in read_parquet_rows(study_folder, "voice_segments")
        }
    )
    expected_blocks, expected_clips = [], []
    for rec_id, (rate, samples) in wavs.items():
        signal = to_mono(samples)
        for start in range(0, len(signal), rate):
            x = signal[start : start + rate]
            block_stats = x[0], x[-1], np.abs(x).max(), np.sqrt(np.mean(x**2))
            expected_blocks.append(
                (
                    rec_id,
                    start // rate,
                    rate,
                    samples.shape[1],
                    start,
                    len(x),
                    *block_stats,
                )
            )
        unpadded_clips = [
            signal[int(a * rate) : int(b * rate)]
            for segment_rec_id, a, b in segments
            if segment_rec_id == rec_id and 0 <= a < b
        ]
        for clip_no, unpadded in enumerate(unpadded_clips, 1):
            clip = np.pad(unpadded, (0, max(0, rate - len(unpadded))))
            expected_clips.append(
                (
                    rec_id,
                    clip_no,
                    rate,
                    len(unpadded),
                    len(clip),
                    np.sqrt(np.mean(clip**2)),
                    clip[0],
                )
            )
    assert_rows(signals.decode_recordings(spark, study_folder), expected_blocks)
    assert_rows(signals.segment_clips(spark, study_folder), expected_clips)


def test_embeddings_of_same_voice_are_similar_across_sample_rates(spark):
    cases = [(110, 8000), (112, 22050), (240, 8000)]
    clips_df = decode(
        recordings(
            spark,
            {
                str(case): wav_bytes(synthesize_voice(1.2, *case), case[1])
                for case in cases
            },
        )
    )
    low_8khz, low_22khz, high_8khz = (
        np.array(vector) for _, vector in sorted(tuples(embed_clips(clips_df)))
    )
    assert low_8khz @ low_22khz > 0.9
    assert low_8khz @ high_8khz < 0.6


def test_long_clip_is_passed_to_custom_model_in_full(spark, either_way):
    ramp = np.rint(8000 * np.sin(np.linspace(0, np.pi, 8 * 44100)))
    clips_df = decode(recordings(spark, {"ramp": wav_bytes(ramp, 44100)}))
    embeddings_df = embed_clips(
        clips_df, lambda: lambda samples: [len(samples), 32768 * samples.std()]
    )
    assert_rows(embeddings_df, [(1, [8 * 16000, ramp.std()])], tolerance=0.5)


def test_embed_clips_supports_onnx_speaker_model(spark, tmp_path):
    pytest.importorskip("onnxruntime")

    def encode_field(field_number, *parts):
        return bytes([field_number << 3 | 2, sum(map(len, parts))]) + b"".join(parts)

    # Hand-encoded ONNX protobuf with a single ReduceMax node that returns the maximum sample.
    float_type = encode_field(2, encode_field(1, b"\x08\x01"))
    node = encode_field(
        1, encode_field(1, b"x"), encode_field(2, b"y"), encode_field(4, b"ReduceMax")
    )
    graph = encode_field(
        7,
        node,
        encode_field(2, b"peak"),
        encode_field(11, encode_field(1, b"x"), float_type),
        encode_field(12, encode_field(1, b"y"), float_type),
    )
    (tmp_path / "peak.onnx").write_bytes(
        b"\x08\x08" + graph + encode_field(8, b"\x10\x0d")
    )
    clips_df = decode(recordings(spark, {"click": wav_bytes([0, 8192, 0], 16000)}))
    assert_rows(
        embed_clips(clips_df, make_onnx_loader(f"{tmp_path}/peak.onnx")), [(1, [0.25])]
    )


def test_acoustic_features_aggregate_frame_statistics(blocks, either_way):
    features = acoustic_features(blocks)
    rows = {row.rec_id: row for row in features.rows.collect()}
    assert {rec_id: row.n_frames for rec_id, row in rows.items()} == {
        1: 55,
        2: 15,
        3: 7,
        4: 3,
    }
    speech, silence = (
        dict(zip(features.names, rows[rec_id].features, strict=True))
        for rec_id in (1, 3)
    )
    names = [name for measure in SHORT_TERM_MEASURE_GROUPS for name in measure.names]
    for name, values in zip(
        names, reference_short_term_matrix(SIGNALS[1][1], 8000).T, strict=True
    ):
        z = (values - values.mean()) / values.std()
        expected = [
            values.mean(),
            values.std(),
            values.min(),
            values.max(),
            np.mean(z**3),
            np.mean(z**4) - 3,
        ]
        actual = [
            speech[f"paa_{name}_{statistic}"]
            for statistic in ("mean", "std", "min", "max", "skew", "kurtosis")
        ]
        assert actual == pytest.approx(expected, abs=1e-9)
    assert (speech["pros_f0_min"], speech["pros_f0_max"]) == pytest.approx(
        (120, 200), rel=0.03
    )
    assert speech["pros_voiced_s_max"] == pytest.approx(0.5, abs=0.051)
    assert speech["phon_jitter_min"] < 0.1
    assert (
        silence["paa_energy_max"],
        silence["paa_energy_skew"],
        silence["phon_jitter_mean"],
    ) == (0, None, None)
