"""Tiled signal processing, which bounds memory use and parallelises long recordings across tasks.

The *audio* input is either a block table (see ``blocks``) or a table of key columns and whole files,
stored inline in ``wav_bytes`` or referenced by ``wav_file`` (see ``sources.wav_ranges``).
Offsets and lengths are measured in sample frames (*instants*), each holding one sample per channel.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    explode_outer,
    first,
    greatest,
    least,
    length,
    lit,
    sequence,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from voxcohort.audio.blocks import block_length, slice_pcm, get_signal_keys, to_mono
from voxcohort.functions.numeric import int_div
from voxcohort.runtime import (
    INSTANTS_PER_TILE,
    has_many_files,
    compute_partition_count,
    use_all_cores,
)
from voxcohort.sources.wav import decode, read_samples
from voxcohort.sources.wav_ranges import (
    RANGE_BYTES,
    plan_ranges,
    read_instants,
    split_oversized_files,
)

# A file with more tiles than this would become a straggler in a scan with only a few tasks per core.
_MAX_LOCAL_TILES = 32
_FORMAT_COLUMNS = ("rate", "channels", "n_instants")


@dataclass(frozen=True)
class Tiling:
    """Tile alignment and overlap for an analysis. Each field is a function of the sample rate (column or number)."""

    step: Callable
    """Tiles start at multiples of this many sample frames."""
    context: Callable
    """The number of additional sample frames that the analysis reads on each side of a tile."""

    def span(self, rate: Column | int, target_length: int) -> Column | int:
        """Return the tile length in sample frames: ``target_length`` rounded up to a multiple of the step."""
        return (int_div(target_length - 1, self.step(rate)) + 1) * self.step(rate)


# The step exceeds the length of any WAV file, so each signal becomes a single tile.
_WHOLE_SIGNAL_TILING = Tiling(step=lambda _rate: 1 << 40, context=lambda _rate: 0)


@dataclass(frozen=True)
class Tile:
    """The sample frames of one signal in the range ``[start, stop)``."""

    rate: int
    channels: int
    n_instants: int
    start: int
    stop: int
    origin: int
    pcm: memoryview
    """The PCM buffer, including context, starting at sample frame ``origin``."""

    def samples(self, start: int, stop: int) -> np.ndarray:
        """Return the mono samples in ``[start, stop)``, zero-padded outside the recording."""
        lo = max(start, 0)
        hi = min(stop, self.n_instants)
        frame_bytes = 2 * self.channels
        mono = to_mono(
            self.pcm[
                (lo - self.origin) * frame_bytes : (hi - self.origin) * frame_bytes
            ],
            self.channels,
        )
        return (
            mono if (lo, hi) == (start, stop) else np.pad(mono, (lo - start, stop - hi))
        )

    def split(self, tiling: Tiling, target_length: int) -> list[Tile]:
        """Split into tiles of about ``target_length`` sample frames that share this tile's PCM buffer."""
        span = tiling.span(self.rate, target_length)
        starts = range(self.start, self.stop, span)
        return [
            replace(self, start=start, stop=min(start + span, self.stop))
            for start in starts
        ]


@dataclass(frozen=True)
class _LazyFileTiles:
    """A lazy iterable over the tiles of a referenced file. Each pass rereads the file, one range at a time."""

    file: dict
    tiling: Tiling
    limit: int
    range_bytes: int

    def __iter__(self) -> Iterator[Tile]:
        rate, channels, n_instants = (self.file[name] for name in _FORMAT_COLUMNS)
        span = self.tiling.span(rate, self.limit)
        stride = span * max(1, self.range_bytes // (2 * channels * span))
        for start in range(0, n_instants, stride):
            yield from _read_tiles(
                self.file,
                start,
                min(start + stride, n_instants),
                self.tiling,
                self.limit,
            )


TileAnalyser = Callable[..., dict | None]
"""Maps a ``Tile`` to equal-length result columns, or to ``None`` if it produces no rows."""


def analyse_tiles(
    audio: DataFrame,
    tiling: Tiling,
    analyse: TileAnalyser,
    schema: str,
    extra: Sequence[str] = (),
) -> DataFrame:
    """Apply ``analyse`` to each tile and return the signal keys plus the result columns in ``schema``.

    For blocks and referenced files, the ``extra`` columns are passed to ``analyse`` instead of being used as keys.
    Inline files are analysed in the task that reads them, without a shuffle. Long ones are repartitioned
    only when the corpus has few files, where a single long recording could become a straggler.
    Referenced files need no skew handling: each task reads its own ranges, including their context.
    """
    keys = [name for name in get_signal_keys(audio) if name not in extra]

    def analyse_row(batch: pa.RecordBatch, row_idx: int) -> list[dict | None]:
        return [
            analyse(
                _assemble_tile(batch, row_idx),
                *[batch[name][row_idx] for name in extra],
            )
        ]

    if "wav_file" in audio.columns:
        return _analyse_ranges(audio, keys, extra, tiling, analyse, schema)
    if "wav_bytes" not in audio.columns:
        return _map_with_keys(
            _group_blocks_by_tile(audio, keys, extra, tiling), keys, analyse_row, schema
        )
    short_df, long_df = split_off_long_files(audio)
    results = analyse_files(
        use_all_cores(short_df), tiling, partial(map, analyse), schema
    )
    return (
        results
        if long_df is None
        else results.unionByName(analyse_tiles(long_df, tiling, analyse, schema))
    )


def split_off_long_files(files: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Return the files to analyse without a shuffle, and the audio of any long enough to cause stragglers.

    The sizes of referenced files are known up front. Inline files are only checked when the scan has few files.
    """
    if "wav_file" in files.columns:
        return split_oversized_files(files)
    if has_many_files(files):
        return files, None
    is_long = length("wav_bytes") > 2 * INSTANTS_PER_TILE.of(files) * _MAX_LOCAL_TILES
    return files.where(~is_long), decode(files.where(is_long), get_signal_keys(files))


def analyse_files(
    files: DataFrame,
    tiling: Tiling,
    analyse: Callable[..., Iterable[dict | None]],
    schema: str,
    extra: Sequence[str] = (),
) -> DataFrame:
    """Like ``analyse_tiles``, but pass all tiles of each readable file to ``analyse`` in the task that reads it."""
    target_length = INSTANTS_PER_TILE.of(files)
    range_bytes = RANGE_BYTES.of(files)

    def load_tiles(batch: pa.RecordBatch, row_idx: int) -> Iterable[Tile] | None:
        if "wav_file" in batch.schema.names:
            file = batch["wav_file"][row_idx].as_py()
            return (
                _LazyFileTiles(file, tiling, target_length, range_bytes)
                if file["n_instants"]
                else None
            )
        rate, channels, n_instants, pcm = read_samples(batch["wav_bytes"][row_idx]) or (
            0,
            0,
            0,
            None,
        )
        return (
            Tile(rate, channels, n_instants, 0, n_instants, 0, pcm).split(
                tiling, target_length
            )
            if n_instants
            else None
        )

    def analyse_file(batch: pa.RecordBatch, row_idx: int) -> Iterable[dict | None]:
        tiles = load_tiles(batch, row_idx)
        return (
            []
            if tiles is None
            else analyse(tiles, *[batch[name][row_idx].as_py() for name in extra])
        )

    return _map_with_keys(
        files,
        [name for name in get_signal_keys(files) if name not in extra],
        analyse_file,
        schema,
    )


def map_signals(
    blocks: DataFrame,
    process: Callable[[Iterator[tuple[dict, Tile]]], Iterable[list[dict]]],
    schema: str,
) -> DataFrame:
    """Repartition short signals across all tasks without splitting them, so several can be processed together.

    ``process`` receives a partition's ``(keys, signal)`` pairs and yields lists of rows with the keys and ``schema``.
    """
    keys = get_signal_keys(blocks)
    output_schema = StructType(
        [*blocks.select(keys).schema, *StructType.fromDDL(schema)]
    ).toNullable()
    arrow_schema = to_arrow_schema(output_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        signals = (
            (key_values, _assemble_tile(batch, row_idx))
            for batch in batches
            for row_idx, key_values in enumerate(batch.select(keys).to_pylist())
        )
        return (
            pa.RecordBatch.from_pylist(rows, arrow_schema) for rows in process(signals)
        )

    return _group_blocks_by_tile(blocks, keys, (), _WHOLE_SIGNAL_TILING).mapInArrow(
        process_partition, output_schema
    )


def _analyse_ranges(
    files: DataFrame,
    keys: Sequence[str],
    extra: Sequence[str],
    tiling: Tiling,
    analyse: TileAnalyser,
    schema: str,
) -> DataFrame:
    target_length = INSTANTS_PER_TILE.of(files)

    def analyse_range(batch: pa.RecordBatch, row_idx: int) -> Iterable[dict | None]:
        file, start, stop = (
            batch[name][row_idx].as_py()
            for name in ("wav_file", "range_start", "range_stop")
        )
        tiles = _read_tiles(file, start, stop, tiling, target_length)
        return (
            analyse(tile, *[batch[name][row_idx] for name in extra]) for tile in tiles
        )

    ranges = plan_ranges(files, lit(tiling.span(col("wav_file.rate"), target_length)))
    return _map_with_keys(ranges, keys, analyse_range, schema)


def _read_tiles(
    file: dict, start: int, stop: int, tiling: Tiling, target_length: int
) -> list[Tile]:
    context = tiling.context(file["rate"])
    origin = max(start - context, 0)
    pcm = read_instants(file, origin, min(stop + context, file["n_instants"]))
    return Tile(
        *[file[name] for name in _FORMAT_COLUMNS], start, stop, origin, pcm
    ).split(tiling, target_length)


def _map_with_keys(
    df: DataFrame,
    keys: Sequence[str],
    map_row: Callable[[pa.RecordBatch, int], Iterable[dict | None]],
    schema: str,
) -> DataFrame:
    output_schema = StructType(
        [*[df.schema[key] for key in keys], *StructType.fromDDL(schema)]
    ).toNullable()
    arrow_schema = to_arrow_schema(output_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, row_idx in (
            (batch, row_idx) for batch in batches for row_idx in range(len(batch))
        ):
            for columns in filter(None, map_row(batch, row_idx)):
                n_rows = len(next(iter(columns.values())))
                yield pa.record_batch(
                    {key: pa.repeat(batch[key][row_idx], n_rows) for key in keys}
                    | columns,
                    arrow_schema,
                )

    return df.mapInArrow(process_partition, output_schema)


def _group_blocks_by_tile(
    blocks: DataFrame, keys: Sequence[str], extra: Sequence[str], tiling: Tiling
) -> DataFrame:
    """Shuffle blocks into one row per signal and ``tile`` index, whose ``pieces`` include the tile's context."""
    context = tiling.context(col("rate"))
    span = col("span")
    tile = col("tile")
    start = col("start_instant")
    stop = start + block_length()
    overlapping_tiles = sequence(
        int_div(greatest(start - context, lit(0)), span),
        int_div(least(stop + context, col("n_instants")) - 1, span),
    )
    slice_start = greatest(start, tile * span - context)
    slice_stop = least(stop, (tile + 1) * span + context)
    return (
        blocks.where(length("pcm") > 0)
        .withColumn("span", lit(tiling.span(col("rate"), INSTANTS_PER_TILE.of(blocks))))
        .withColumn("tile", explode_outer(overlapping_tiles))
        .withColumn(
            "piece",
            struct(
                slice_start.alias("start"),
                slice_pcm(slice_start, slice_stop).alias("pcm"),
            ),
        )
        .repartition(compute_partition_count(blocks.sparkSession), *keys, tile)
        .groupBy(*keys, *_FORMAT_COLUMNS, tile, span)
        .agg(
            sort_array(collect_list("piece")).alias("pieces"),
            *[first(name).alias(name) for name in extra],
        )
    )


def _assemble_tile(batch: pa.RecordBatch, row_idx: int) -> Tile:
    rate, channels, n_instants, tile_idx, span = (
        batch[name][row_idx].as_py() for name in (*_FORMAT_COLUMNS, "tile", "span")
    )
    pieces = batch["pieces"][row_idx].as_py()
    pcm = b"".join(piece["pcm"] for piece in pieces)
    stop = min((tile_idx + 1) * span, n_instants)
    return Tile(
        rate,
        channels,
        n_instants,
        tile_idx * span,
        stop,
        pieces[0]["start"],
        memoryview(pcm),
    )
