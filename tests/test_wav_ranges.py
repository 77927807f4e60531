"""Tests that byte-range reads of WAV files match whole-file reads."""

import struct
from contextlib import nullcontext
from unittest import mock

import numpy as np
import pytest
from pyspark.sql.functions import col, explode, lit, spark_partition_id

from tests.support import (
    assert_rows,
    limits,
    table,
    tuples,
    synthesize_voice,
    wav_bytes,
)
from voxcohort.audio.denoise import denoise, denoise_files, noise_profile
from voxcohort.audio.frames import changes_in, measure_frames
from voxcohort.audio.measures import SPECTRAL_SHAPE
from voxcohort.audio.resample import resample
from voxcohort.audio.splice import splice_files
from voxcohort.plans.corpus import audit_amplitudes
from voxcohort.runtime import INSTANTS_PER_TILE
from voxcohort.sources import wav, wav_ranges
from voxcohort.sources.wav import (
    decode,
    describe_recordings,
    read_recording_references,
    read_header,
    read_recordings,
    build_wav_header,
)
from voxcohort.sources.wav_ranges import (
    RANGE_BYTES,
    plan_ranges,
    read_cuts,
    read_instants,
)

SMALL_RANGE_LIMITS = {RANGE_BYTES: 20_000, INSTANTS_PER_TILE: 3000}


def add_extra_chunks(content, size):
    """Insert a dummy LIST chunk, padded if its size is odd, before the format chunk and after the sample data."""
    list_chunk = b"LIST" + struct.pack("<I", size) + b"n" * size + b"\0" * (size % 2)
    return content[:12] + list_chunk + content[12:] + list_chunk


@pytest.fixture(scope="module")
def both_ways(spark, tmp_path_factory):
    audio_dir = tmp_path_factory.mktemp("audio")
    stereo = np.column_stack([synthesize_voice(2.3, f0, 22050) for f0 in (120, 200)])
    files = {
        "long.wav": wav_bytes(synthesize_voice(8.4)),
        "stereo with notes.wav": add_extra_chunks(wav_bytes(stereo, 22050), 2001),
        "cut short.wav": wav_bytes(synthesize_voice(1))[:-9],
        "no samples.wav": wav_bytes([]),
        "tiny.wav": b"RIFF",
        "empty.wav": b"",
        "short.wav": wav_bytes(synthesize_voice(3)),
        ".unfinished.partial": wav_bytes(synthesize_voice(1)),
    }
    for name, content in files.items():
        (audio_dir / name).write_bytes(content)
    return read_recording_references(spark, str(audio_dir), "T1"), read_recordings(
        spark, str(audio_dir), "T1"
    )


def test_range_reads_match_whole_file_formats_and_blocks(spark, both_ways):
    file_refs_df, whole_files_df = both_ways
    assert_rows(
        describe_recordings(file_refs_df), tuples(describe_recordings(whole_files_df))
    )
    with limits(spark, SMALL_RANGE_LIMITS):
        assert sorted(tuples(decode(file_refs_df))) == sorted(
            tuples(decode(whole_files_df))
        )


def test_long_file_is_read_by_multiple_tasks_without_shuffle(spark, both_ways, capsys):
    with limits(spark, SMALL_RANGE_LIMITS):
        blocks = decode(both_ways[0].where(col("file_path").endswith("long.wav")))
    blocks.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert len(set(tuples(blocks.select(spark_partition_id())))) >= 6


@pytest.mark.parametrize(
    "analysis",
    [
        resample,
        noise_profile,
        denoise,
        lambda audio: measure_frames(audio, [changes_in(SPECTRAL_SHAPE)]).rows,
    ],
    ids=["resampling", "noise profile", "denoising", "frames"],
)
def test_analysis_preserves_context_across_range_boundaries(spark, both_ways, analysis):
    file_refs_df, whole_files_df = (
        df.drop("file_path", "wave", "subject") for df in both_ways
    )
    with limits(spark, SMALL_RANGE_LIMITS):
        assert_rows(analysis(file_refs_df), tuples(analysis(whole_files_df)))


def test_amplitude_audit_matches_for_range_and_whole_file_reads(spark, both_ways):
    with limits(spark, SMALL_RANGE_LIMITS):
        assert_rows(
            audit_amplitudes(both_ways[0]), tuples(audit_amplitudes(both_ways[1]))
        )


def test_only_oversized_files_are_denoised_by_multiple_tasks(spark, both_ways):
    file_refs_df, whole_files_df = (
        df.drop("rec_id", "wave", "subject") for df in both_ways
    )
    with limits(spark, SMALL_RANGE_LIMITS):
        single_task_rows, multi_task_rows = map(tuples, denoise_files(file_refs_df))
        assert_rows(denoise(whole_files_df), single_task_rows + multi_task_rows)
    assert {row[0].rpartition("/")[2] for row in single_task_rows} == {"short.wav"}


def test_splicing_matches_for_range_and_whole_file_reads(spark, both_ways):
    cut_rows = [
        ("joined", 30_000, 0, 20_000, 45_000),
        ("joined", 30_000, 25_000, 7, 1007),
        ("empty", 0, 0, 5, 5),
    ]
    cuts = table(
        spark,
        "name string, n_instants int, paste_at int, cut_from int, cut_to int",
        *cut_rows,
    )
    rec_ids = [
        row.rec_id
        for row in describe_recordings(both_ways[0])
        .where(col("n_instants") > 45_000)
        .collect()
    ]
    cuts = cuts.withColumn("rec_id", explode(lit(rec_ids)))
    with limits(spark, SMALL_RANGE_LIMITS):
        actual, expected = (
            tuples(splice_files(recordings, cuts, ["rec_id", "name"], lambda df: df))
            for recordings in both_ways
        )
    assert len(rec_ids) == 2 and sorted(actual) == sorted(expected)


def test_read_cuts_reads_only_requested_ranges_in_bounded_chunks():
    samples = np.arange(30_000, dtype="<i2")
    stream = mock.Mock()
    content = wav_bytes(samples, 1000)
    stream.size.return_value = len(content)
    stream.read_at.side_effect = lambda length, offset: content[
        offset : offset + length
    ]
    wav_file = {
        "path": "any",
        "size": len(content),
        "rate": 1000,
        "channels": 1,
        "samples_at": 44,
    }
    with mock.patch.object(wav_ranges, "opened", return_value=nullcontext(stream)):
        offsets, chunks = zip(
            *read_cuts(wav_file, [(20_000, 24_500), (3, 103)], 8100, limit=5000),
            strict=True,
        )
    assert offsets == (0, 2000, 4000, 6000, 8000)
    assert b"".join(chunks) == samples[20_000:24_500].tobytes() + samples[
        3:103
    ].tobytes() + bytes(2 * 3500)
    assert sum(call.args[0] for call in stream.read_at.call_args_list) == 2 * 4600


def test_read_header_reads_only_header_bytes():
    content = add_extra_chunks(wav_bytes(synthesize_voice(5)), 100_001)
    stream = mock.Mock()
    stream.read_at.side_effect = lambda length, offset: content[
        offset : offset + length
    ]
    with mock.patch.object(wav, "opened", return_value=nullcontext(stream)):
        assert read_header("any", len(content)) == (8000, 1, 40_000, 100_010 + 44)
    assert sum(call.args[0] for call in stream.read_at.call_args_list) < 600


def test_reads_end_of_file_exceeding_row_size_limit_and_detects_modification(
    spark, tmp_path
):
    n_instants = 1_500_000_000
    path = tmp_path / "sparse.wav"
    with path.open("wb") as file:
        file.write(build_wav_header(8000, 1, n_instants))
        file.seek(44 + 2 * (n_instants - 1))
        file.write(b"\x01\x02")
    ranges = (
        plan_ranges(read_recording_references(spark, str(tmp_path), "T1"), lit(8000))
        .orderBy("range_start")
        .collect()
    )
    assert [row.range_start for row in ranges] == [
        0,
        *[row.range_stop for row in ranges[:-1]],
    ]
    assert (
        ranges[-1].range_stop == n_instants
        and 2 * ranges[0].range_stop <= RANGE_BYTES.default
    )
    assert (
        read_instants(ranges[-1].wav_file, n_instants - 2, n_instants)
        == b"\0\0\x01\x02"
    )
    path.write_bytes(wav_bytes([1, 2, 3]))
    with pytest.raises(OSError, match="has changed"):
        read_instants(ranges[0].wav_file, 0, 1)
