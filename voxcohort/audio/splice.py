"""Extract spans from recordings and concatenate them into new signals."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    try_multiply,
    when,
)

from voxcohort.audio.blocks import BLOCK_COLUMNS, BLOCK_SCHEMA, block_length, slice_pcm
from voxcohort.functions.numeric import int_div
from voxcohort.operators.ordered import (
    OrderedGroups,
    row_number,
    running_sum,
    group_aggregate,
)
from voxcohort.operators.skew import chunked_broadcast_join
from voxcohort.operators.voices import SEGMENT_KEY, apply_to_ordered_segments
from voxcohort.runtime import materialize_lookup, materialize, compute_partition_count
from voxcohort.sources.wav import iter_block_columns, read_samples
from voxcohort.sources.wav_ranges import RANGE_BYTES, read_cuts

PostProcessor = Callable[[DataFrame], DataFrame]
"""A transformation applied to the blocks of complete signals, such as writing or embedding them."""


def plan_cuts(
    spans: DataFrame, formats: DataFrame, group_by: Sequence[str], order_by: str
) -> DataFrame:
    """Convert millisecond spans to cuts, concatenated within each ``group_by`` group in ``order_by`` order.

    ``formats`` holds the recording metadata. A cut copies the sample range ``[cut_from, cut_to)``, clamped
    to the recording's length, to offset ``paste_at`` in a new signal of length ``n_instants``.
    """

    def to_sample_index(ms_column: str) -> Column:
        return least(int_div(try_multiply(ms_column, "rate"), 1000), col("n_instants"))

    cuts = (
        materialize(spans)
        .join(formats, "rec_id")
        .withColumns(
            {
                "cut_from": to_sample_index("start_ms"),
                "cut_to": greatest(
                    to_sample_index("start_ms"), to_sample_index("end_ms")
                ),
            }
        )
    )
    length = col("cut_to") - col("cut_from")
    cuts_with_offsets = OrderedGroups.of(cuts, group_by, [order_by]).scan(
        paste_at=running_sum(length), n_instants=group_aggregate(F.sum, length)
    )
    return cuts_with_offsets.rows.withColumn("paste_at", col("paste_at") - length)


def collect_cuts() -> Column:
    """Aggregate a signal's non-empty cuts into a sorted array of ``[paste_at, cut_from, cut_to]``."""
    non_empty_cut = when(
        col("cut_from") < col("cut_to"), array("paste_at", "cut_from", "cut_to")
    )
    return sort_array(collect_list(non_empty_cut))


def splice_files(
    files: DataFrame, cuts: DataFrame, keys: Sequence[str], post_process: PostProcessor
) -> DataFrame:
    """Build the signals defined by ``cuts``, identified by its ``keys`` columns, and apply ``post_process``.

    Cut lists are joined to the files, and each file is sliced by the task that reads it, so no audio is
    shuffled and a signal's blocks are contiguous and in order. Signals are zero-padded to ``n_instants``;
    an empty signal produces one empty block. For a file referenced by path, only the cut ranges are read,
    and its signals are distributed across all tasks.
    """
    signal_cuts = cuts.groupBy("rec_id", struct(*keys).alias("keys"), "n_instants").agg(
        collect_cuts().alias("cuts")
    )
    schema = f"{cuts.select(*keys).schema.toNullable().toDDL()}, {BLOCK_SCHEMA}"
    if "wav_file" in files.columns:
        return post_process(
            _read_signals(
                signal_cuts.join(files.select("rec_id", "wav_file"), "rec_id"), schema
            )
        )
    signals_by_recording = signal_cuts.groupBy("rec_id").agg(
        collect_list(struct("keys", "n_instants", "cuts")).alias("signals")
    )

    def splice_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for wav_bytes, signals in (
            row for batch in batches for row in zip(*batch.columns, strict=True)
        ):
            rate, channels, _, samples = read_samples(wav_bytes)
            for signal in signals:
                length, stride = signal["n_instants"].as_py(), 2 * channels
                pcm = b"".join(
                    samples[start * stride : stop * stride]
                    for _, start, stop in signal["cuts"].as_py()
                )
                padded = pcm.ljust(length * stride, b"\0")
                yield from _iter_signal_blocks(
                    signal["keys"], rate, channels, length, [(0, padded)]
                )

    return chunked_broadcast_join(
        files,
        signals_by_recording,
        "rec_id",
        lambda joined: post_process(
            joined.select("wav_bytes", "signals").mapInArrow(splice_partition, schema)
        ),
    )


def _read_signals(signal_cuts: DataFrame, schema: str) -> DataFrame:
    max_range_bytes = RANGE_BYTES.of(signal_cuts)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, *fields in (
            row for batch in batches for row in zip(*batch.columns, strict=True)
        ):
            wav_file, length, cuts = (field.as_py() for field in fields)
            chunks = read_cuts(
                wav_file,
                [(start, stop) for _, start, stop in cuts],
                length,
                max_range_bytes,
            )
            yield from _iter_signal_blocks(
                keys, wav_file["rate"], wav_file["channels"], length, chunks
            )

    signals = signal_cuts.select("keys", "wav_file", "n_instants", "cuts")
    return signals.repartition(
        compute_partition_count(signal_cuts.sparkSession), "keys"
    ).mapInArrow(read_partition, schema)


def _iter_signal_blocks(
    keys: pa.StructScalar,
    rate: int,
    channels: int,
    length: int,
    chunks: Iterable[tuple[int, bytes]],
) -> Iterator[pa.RecordBatch]:
    """Yield one signal's blocks as record batches, given ``(start_instant, pcm)`` chunks."""
    column_batches = (
        columns
        for offset, pcm in chunks
        for columns in iter_block_columns(rate, channels, length, pcm, offset)
    )
    for block_columns in (
        column_batches
        if length
        else [[*np.int32([[rate], [channels]]), [0], [0], [b""]]]
    ):
        key_columns = [
            pa.repeat(value, len(block_columns[0])) for value in keys.values()
        ]
        yield pa.record_batch([*key_columns, *block_columns], [*keys, *BLOCK_COLUMNS])


def splice(blocks: DataFrame, cuts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build signals like ``splice_files``, but from a block table and without padding.

    Cuts and blocks are equi-joined on the recording and a one-second bucket, so a long recording is
    distributed across many tasks. An empty signal produces one empty block.
    """

    def explode_seconds(start: Column, stop: Column) -> Column:
        return explode(
            sequence(int_div(start, col("rate")), int_div(stop - 1, col("rate")))
        ).alias("second")

    def intersect_with_block(start: Column, stop: Column) -> tuple[Column, Column]:
        return greatest(start, block_start), least(stop, block_start + block_length())

    block_start = col("start_instant")
    cut_from = col("cut_from")
    cut_to = col("cut_to")
    slice_start, slice_stop = intersect_with_block(
        col("second") * col("rate"), (col("second") + 1) * col("rate")
    )
    blocks_by_second = blocks.select(
        "*", explode_seconds(block_start, block_start + block_length())
    ).select(
        "rec_id",
        "second",
        slice_start.alias("start_instant"),
        slice_pcm(slice_start, slice_stop).alias("pcm"),
    )
    slice_start, slice_stop = intersect_with_block(cut_from, cut_to)
    signal_columns = [*keys, "rate", "channels", "n_instants"]
    spliced_blocks = (
        cuts.where(cut_from < cut_to)
        .select("*", explode_seconds(cut_from, cut_to))
        .hint("shuffle_hash")
        .join(blocks_by_second, ["rec_id", "second"])
        .where(slice_start < slice_stop)
        .select(
            *signal_columns,
            (col("paste_at") + slice_start - cut_from).alias("start_instant"),
            slice_pcm(slice_start, slice_stop).alias("pcm"),
        )
    )
    empty_signals = (
        cuts.where(col("n_instants") == 0).select(*signal_columns).distinct()
    )
    return spliced_blocks.unionByName(
        empty_signals.withColumns({"start_instant": lit(0), "pcm": lit(b"")})
    )


def plan_clips(
    segments: DataFrame, formats: DataFrame, min_seconds: int = 1
) -> DataFrame:
    """Plan one cut per distinct segment, numbered by ``clip_no``, padding its ``n_cut`` samples to ``min_seconds``."""

    def to_sample_index(seconds_column: str) -> Column:
        return floor(least(col(seconds_column) * col("rate"), col("n_instants")))

    matched_segments = segments.select(*SEGMENT_KEY).join(
        materialize_lookup(formats), "rec_id"
    )
    return (
        apply_to_ordered_segments(
            matched_segments,
            lit(True),
            lambda groups: groups.scan(clip_no=row_number()).rows,
        )
        .withColumns(
            {
                "cut_from": to_sample_index("start_s"),
                "cut_to": to_sample_index("end_s"),
                "paste_at": lit(0),
            }
        )
        .withColumn("n_cut", col("cut_to") - col("cut_from"))
        .withColumn(
            "n_instants", greatest("n_cut", col("rate").cast("bigint") * min_seconds)
        )
    )
