"""Tests that streams match the batch result for any micro-batching and recover without lost or duplicate rows."""

import datetime

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import NAN, assert_rows, table, synthesize_voice, wav_bytes
from voxcohort import commands
from voxcohort.sources.store import StoredTable
from voxcohort.sources.tables import SCHEMAS
from voxcohort.streaming.keyed_table import KeyedTable


@pytest.fixture
def deliver(spark, tmp_path):
    """Append rows to a source table, process all available input and return the stream's output table."""

    def run(source, *rows):
        if rows:
            table(spark, SCHEMAS[source], *rows).coalesce(1).write.parquet(
                f"{tmp_path}/{source}.parquet", "append"
            )
        return commands.stream(spark, source, str(tmp_path), f"{tmp_path}/out")

    return run


@pytest.fixture
def deliver_and_crash(deliver, monkeypatch):
    """Like ``deliver``, but fail after the micro-batch is written and before Spark commits it to the checkpoint."""
    original_write = StoredTable.write

    def write_then_fail(*args):
        original_write(*args)
        raise InterruptedError

    def run(source, *rows):
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(StoredTable, "write", write_then_fail)
            deliver(source, *rows)

    return run


def test_readings_are_deduplicated_across_batches(deliver, deliver_and_crash, tmp_path):
    deliver("frame_tracks", ("a", 5, "f0", 100), ("b", 0, "f0", 1), ("b", 1, "f1", NAN))
    deliver_and_crash("frame_tracks", ("a", 5, "f0", 100), ("a", 2, "f0", 300))
    result = deliver("frame_tracks", ("a", 2, "f0", 300), ("a", 0, "f0", 200))
    assert_rows(
        result.drop("std"),
        [("a", "f0", 3, 5, 200, 100, 300), ("b", "f0", 1, 0, 1, 1, 1)],
    )
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "out/checkpoint/offsets/0").read_text()
    )


def test_late_turn_merges_two_sessions(deliver, deliver_and_crash):
    initial_sessions = deliver(
        "speaker_turns",
        (1, 0, 10, "A"),
        (1, 55, 60, "A"),
        (1, 80.5, 81, "A"),
        (1, 30, 31, "B"),
    )
    assert initial_sessions.count() == 4
    deliver_and_crash(
        "speaker_turns", (1, 30, 35, "A"), (1, 0, 10, "A"), (1, 70, 70, "A")
    )
    expected = [
        (1, "A", 0, 60_000, 3),
        (1, "A", 80_500, 81_000, 1),
        (1, "B", 30_000, 31_000, 1),
    ]
    assert_rows(deliver("speaker_turns"), expected)


def test_late_prediction_is_aggregated_by_utc_event_date(spark, deliver):
    def make_prediction(day, label, score):
        return (
            "y",
            "m",
            0,
            1,
            label,
            score,
            datetime.datetime(2024, 1, day, 23, 30, tzinfo=datetime.UTC),
        )

    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        deliver(
            "model_scores",
            make_prediction(1, 1, 0.5),
            make_prediction(30, 0, 0.1),
            make_prediction(2, None, 0.9),
        )
        result = deliver(
            "model_scores", make_prediction(1, 1, 0.5), make_prediction(1, 0, 0.7)
        )
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    expected = [
        (datetime.date(2024, 1, 1), 2, 0, 1, 0, 0.8),
        (datetime.date(2024, 1, 30), 0, 1, 0, 0, 0),
    ]
    assert_rows(result.drop("target", "model"), expected)


def test_each_recording_is_ingested_exactly_once(deliver, deliver_and_crash):
    def make_recording(rec_id, name, content):
        return rec_id, f"/audio/{name}", "T1", None, None, content

    square_wave = make_recording(1, "IB-00001.raw", wav_bytes([16384, -16384] * 400))
    deliver_and_crash(
        "recordings",
        square_wave,
        make_recording(2, "unnamed.wav", wav_bytes(synthesize_voice(0.2))),
    )
    result = deliver(
        "recordings",
        square_wave,
        make_recording(3, "IB-00003.wav", wav_bytes(synthesize_voice(0.03))),
    )
    rejected_rows = [
        (2, None, "skipped", *[None] * 4),
        (3, "00003", "failed", *[None] * 4),
    ]
    assert_rows(
        result.drop("wave"), [(1, "00001", "ok", 3, 1, 0.25, 0.25), *rejected_rows]
    )


def test_snapshots_preserve_unchanged_keys_and_limit_commits_read(spark, tmp_path):
    keyed_table = KeyedTable(
        StoredTable(spark, str(tmp_path)),
        ["key"],
        "key string, value int",
        snapshot_every=2,
    )
    batches = [
        [("a", 1), ("a", 2), ("b", 1)],
        [("a", 3)],
        [("c", 4), ("c", 5)],
        [("c", 6)],
    ]
    for batch_id, rows in enumerate(batches):
        keyed_table.update(table(spark, keyed_table.schema, *rows), batch_id)
    assert_rows(keyed_table.read(), [("a", 3), ("b", 1), ("c", 6)])
    assert {path.split("/")[-2] for path in keyed_table.read().inputFiles()} == {
        "commit-00000003-full",
        "commit-00000004",
    }


def test_lookup_pushes_down_bucket_filter(spark, tmp_path, capsys):
    keyed_table = KeyedTable(StoredTable(spark, str(tmp_path)), ["id"], "id bigint")
    keyed_table.update(spark.range(100), batch_id=0)
    lookup_df = keyed_table.read(near=spark.range(3))
    lookup_df.explain("formatted")
    assert "PushedFilters: [In(bucket" in capsys.readouterr().out
    assert_rows(lookup_df, [(0,), (1,), (2,)])
