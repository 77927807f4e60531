"""Streaming jobs for running aggregates, speaker sessionization and recording ingestion."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_from_unix_date,
    floor,
    lit,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from voxcohort.audio.frames import measure_frames
from voxcohort.audio.measures import TIME_DOMAIN
from voxcohort.operators.metrics import (
    CONFUSION_COUNTS,
    compute_confusion_counts,
    with_point_metrics,
)
from voxcohort.operators.skew import repartition_by_group, apply_with_skew_split
from voxcohort.operators.summaries import statistic_aggregates
from voxcohort.operators.tracks import get_finite_readings
from voxcohort.operators.turns import SPEAKER_KEY, merge_intervals, filter_valid_turns
from voxcohort.runtime import materialize, run_concurrently
from voxcohort.sources.store import StoredTable
from voxcohort.streaming.keyed_table import (
    KeyedTable,
    start_upsert_stream,
    start_stream,
)

# Running aggregates over late, duplicate and out-of-order rows.
#
# Late rows must never be dropped, so these streams have no watermark and their state is unbounded. State is stored on
# disk, so the cost of a micro-batch depends only on the keys it updates.

_SECONDS_PER_DAY = 86_400


def get_functionals_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the output table of ``track_functionals``, with one row per file and track."""
    schema = "file_name string, track string, n bigint, last_frame bigint, mean double, std double, min double, max double"
    return KeyedTable(
        StoredTable(spark, f"{folder}/functionals"), ("file_name", "track"), schema
    )


def track_functionals(
    tracks: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain running statistics per file and track. Readings are deduplicated across all micro-batches."""
    table = get_functionals_table(tracks.sparkSession, folder)
    aggregates = statistic_aggregates()
    running_stats = (
        get_finite_readings(tracks)
        .groupBy(*table.key)
        .agg(
            count("*").alias("n"),
            F.max("frame_no").alias("last_frame"),
            *[aggregates[name] for name in ("mean", "std", "min", "max")],
        )
    )
    return start_upsert_stream(running_stats, "update", table, folder, interval)


def get_confusion_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the output table of ``track_confusion``, with one row per target, model and day."""
    schema = "target string, model string, day date, tp bigint, tn bigint, fp bigint, fn bigint, f1 double"
    return KeyedTable(
        StoredTable(spark, f"{folder}/confusion"), ("target", "model", "day"), schema
    )


def track_confusion(
    scores: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain each model's confusion counts per UTC day of ``scored_at``, for drift monitoring."""
    table = get_confusion_table(scores.sparkSession, folder)
    day = date_from_unix_date(
        floor(unix_seconds("scored_at") / _SECONDS_PER_DAY).cast("int")
    )
    daily_metrics = with_point_metrics(
        compute_confusion_counts(scores.withColumn("day", day), table.key)
    )
    return start_upsert_stream(
        daily_metrics.select(*table.key, *CONFUSION_COUNTS, "f1"),
        "update",
        table,
        folder,
        interval,
    )


# Incremental sessionization of diarized speaker turns.
#
# Spark's session windows either drop late rows or rewrite all sessions in every batch. Instead, the stream only
# deduplicates, and each micro-batch merges its new turns with the stored sessions of the same speakers.

SESSION_GAP_MS = 20_000


def get_session_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the output table of ``track_sessions``. An upsert replaces all of a speaker's sessions."""
    schema = (
        "rec_id bigint, speaker string, start_ms bigint, end_ms bigint, n_turns bigint"
    )
    return KeyedTable(StoredTable(spark, f"{folder}/sessions"), SPEAKER_KEY, schema)


def track_sessions(
    turns: DataFrame,
    folder: str,
    interval: str | None = None,
    max_gap_ms: int = SESSION_GAP_MS,
) -> StreamingQuery:
    """Sessionize each speaker's turns, allowing gaps of up to ``max_gap_ms``. A late turn may merge two sessions."""
    table = get_session_table(turns.sparkSession, folder)

    def sessionize(intervals: DataFrame, max_group_size: int) -> DataFrame:
        turn_count = F.sum("n_turns").alias("n_turns")
        deduplicated = (
            repartition_by_group(intervals, SPEAKER_KEY, max_group_size)
            .groupBy(*SPEAKER_KEY, "start_ms", "end_ms")
            .agg(turn_count)
        )
        return merge_intervals(
            deduplicated, SPEAKER_KEY, max_gap_ms, turn_count, largest=max_group_size
        )

    def merge_with_stored_sessions(batch: DataFrame) -> DataFrame:
        new_turns = materialize(batch.withColumn("n_turns", lit(1).cast("bigint")))
        stored_sessions = table.read(near=new_turns).join(
            new_turns.select(*SPEAKER_KEY).distinct(), SPEAKER_KEY, "left_semi"
        )
        return apply_with_skew_split(
            new_turns.unionByName(stored_sessions), SPEAKER_KEY, sessionize
        )

    return start_upsert_stream(
        filter_valid_turns(turns).dropDuplicates(),
        "append",
        table,
        folder,
        interval,
        merge_with_stored_sessions,
    )


# Ingestion: validate and summarise each recording on arrival.

_INTAKE_SCHEMA = (
    "rec_id bigint, wave string, subject string, status string, "
    "n_frames bigint, zcr_mean double, energy_mean double, energy_max double"
)


def summarise_recordings(recordings: DataFrame) -> DataFrame:
    """Return each recording's ``status`` and, when it is ``ok``, the frame count, zero-crossing rate and energy.

    The status is ``skipped`` if the subject is null, and ``failed`` if the file is unreadable or shorter than a frame.
    """
    files = recordings.where(col("subject").isNotNull()).select("rec_id", "wav_bytes")
    frames = measure_frames(files, [TIME_DOMAIN]).wide()
    summaries = frames.groupBy("rec_id").agg(
        count("*").alias("n_frames"),
        avg("zcr").alias("zcr_mean"),
        avg("energy").alias("energy_mean"),
        F.max("energy").alias("energy_max"),
    )
    status = (
        when(col("subject").isNull(), "skipped")
        .when(col("n_frames").isNull(), "failed")
        .otherwise("ok")
    )
    return recordings.join(summaries, "rec_id", "left").select(
        "rec_id", "wave", "subject", status.alias("status"), *summaries.columns[1:]
    )


def take_in_recordings(
    recordings: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Ingest recordings, idempotently appending each summary to the ``features`` or ``rejects`` table."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        summaries = materialize(summarise_recordings(batch))
        is_accepted = col("status") == "ok"

        def insert_new_rows(table: KeyedTable, rows: DataFrame) -> None:
            table.update(
                rows.join(table.read(near=rows), "rec_id", "left_anti"), batch_id
            )

        routes = zip(
            _get_intake_tables(batch.sparkSession, folder),
            (is_accepted, ~is_accepted),
            strict=True,
        )
        run_concurrently(
            batch.sparkSession,
            [
                partial(insert_new_rows, table, summaries.where(condition))
                for table, condition in routes
            ],
        )

    return start_stream(recordings, "append", process_batch, folder, interval)


def read_intake_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the summaries of all ingested recordings, both accepted and rejected."""
    features, rejects = (table.read() for table in _get_intake_tables(spark, folder))
    return features.unionByName(rejects)


def _get_intake_tables(spark: SparkSession, folder: str) -> list[KeyedTable]:
    return [
        KeyedTable(StoredTable(spark, f"{folder}/{name}"), ["rec_id"], _INTAKE_SCHEMA)
        for name in ("features", "rejects")
    ]
