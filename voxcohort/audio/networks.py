"""Load user-supplied neural networks and use them to compute clip embeddings."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, least, lit

from voxcohort.audio.resample import (
    MODEL_RATE,
    filter_half_width,
    resample_span,
    resample_tile,
)
from voxcohort.audio.splice import plan_clips, splice_files
from voxcohort.audio.tiles import Tile, map_signals
from voxcohort.functions.numeric import int_div
from voxcohort.operators.voices import DIMENSIONS
from voxcohort.runtime import ConfigurableLimit
from voxcohort.sources.paths import resolve_filesystem

# User-supplied trained networks are passed as loader functions so that each task creates its own instance.

Network = Callable[[np.ndarray], np.ndarray]
"""Maps mono float32 samples at 16 kHz to a speaker embedding or to per-frame speech probabilities."""

NetworkLoader = Callable[[], Network]


@dataclass(frozen=True)
class BatchNetwork:
    """A ``Network`` with batch inference: ``many`` maps a matrix of equal-length signals to one output per row."""

    many: Callable[[np.ndarray], np.ndarray]

    def __call__(self, samples: np.ndarray) -> np.ndarray:
        return self.many(samples[None])


def make_onnx_loader(source: str | bytes) -> NetworkLoader:
    """Create a loader for an ONNX model that takes a batch of waveforms.

    ``source`` is the serialized model or a path on shared storage. The batch size is 1 unless the model's input and
    output both declare a dynamic batch axis.
    """

    def load() -> Network:
        import onnxruntime

        model_bytes = source
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        if isinstance(source, str):
            file_system, path = resolve_filesystem(source)
            with file_system.open_input_stream(path) as stream:
                model_bytes = stream.read()
        session = onnxruntime.InferenceSession(model_bytes, options)
        io_specs = session.get_inputs()[0], session.get_outputs()[0]
        network = BatchNetwork(
            lambda signals: session.run(None, {io_specs[0].name: signals})[0]
        )
        has_dynamic_batch = all(
            len(spec.shape) > 1 and not isinstance(spec.shape[0], int)
            for spec in io_specs
        )
        return network if has_dynamic_batch else network.__call__

    return load


def lazy_load_network(load_network: NetworkLoader) -> Network:
    """Return a function that loads the network on first use in a task and flattens its output to a float64 array."""
    cache: list[Network] = []

    def predict(samples: np.ndarray) -> np.ndarray:
        if not cache:
            cache.append(load_network())
        return np.asarray(cache[0](samples.astype(np.float32)), np.float64).ravel()

    return predict


# Speaker embeddings: one per clip, computed by a user-supplied model.

# Maximum number of audio samples per inference call, unless a single clip exceeds it.
MAX_BATCH_SAMPLES = ConfigurableLimit("spark.voxcohort.batchSamples", 32 * MODEL_RATE)
# Each task buffers clips by length, up to this many batches' worth of samples.
_MAX_PENDING_BATCHES = 32


def spectrum_model() -> Network:
    """Return a baseline model that embeds a clip as its normalised long-term spectrum from 60 Hz to 4 kHz.

    It needs no weights and separates voices by pitch and timbre, but is far less accurate than a trained network.
    """
    n_fft = 1024
    band_edges = np.geomspace(60 + 100, 4000 + 100, DIMENSIONS + 2) - 100
    frequencies = np.fft.rfftfreq(n_fft, 1 / MODEL_RATE)
    filterbank = np.array(
        [
            np.interp(frequencies, band_edges[band : band + 3], [0, 1, 0])
            for band in range(DIMENSIONS)
        ]
    )

    def embed(samples: np.ndarray) -> np.ndarray:
        windows = np.lib.stride_tricks.sliding_window_view(samples, n_fft)[
            :: n_fft // 2
        ] * np.hanning(n_fft)
        band_magnitudes = np.sqrt(
            filterbank @ (np.abs(np.fft.rfft(windows)) ** 2).mean(axis=0)
        )
        centred = band_magnitudes - band_magnitudes.mean()
        return centred / (np.linalg.norm(centred) or 1.0)

    return embed


def embed_segments(
    recordings: DataFrame,
    segments: DataFrame,
    formats: DataFrame,
    load_network: NetworkLoader = spectrum_model,
) -> DataFrame:
    """Compute one ``embedding`` per distinct segment of the recordings in ``formats``, numbered by ``clip_no``.

    A clip is the segment's ``n_cut`` samples, as if the whole recording had been resampled to 16 kHz. Only the source
    samples the resampling filter needs are extracted, so silence between segments is not shuffled or resampled.
    """
    source_rate = col("source_rate")
    first_sample = col("first_sample")
    source_length = col("source_instants")
    resampled_formats = formats.withColumnsRenamed(
        {"rate": "source_rate", "n_instants": "source_instants"}
    ).withColumns(
        {
            "rate": lit(MODEL_RATE),
            "n_instants": int_div(
                source_length * MODEL_RATE + source_rate - 1, source_rate
            ),
        }
    )
    half_width = filter_half_width(source_rate, MODEL_RATE)
    source_bounds = {
        "cut_from": greatest(
            int_div(first_sample * source_rate, MODEL_RATE) - half_width, lit(0)
        ),
        "cut_to": least(
            int_div(col("cut_to") * source_rate, MODEL_RATE) + half_width, source_length
        ),
    }
    cuts = (
        plan_clips(segments, resampled_formats)
        .withColumnRenamed("cut_from", "first_sample")
        .withColumns(source_bounds)
    )
    # Pad empty recordings with one sample of silence so that their clips are still embedded.
    cuts = cuts.withColumn(
        "n_instants", greatest(col("cut_to") - col("cut_from"), lit(1))
    )

    def resample_clip(keys: dict, cut: Tile) -> np.ndarray:
        source_tile = replace(
            cut, origin=keys["cut_from"], n_instants=keys["cut_from"] + cut.n_instants
        )
        return resample_span(
            source_tile,
            MODEL_RATE,
            keys["first_sample"],
            keys["first_sample"] + keys["n_cut"],
        )

    key_columns = [
        "rec_id",
        "clip_no",
        "start_s",
        "end_s",
        "n_cut",
        "first_sample",
        "cut_from",
    ]
    embeddings = splice_files(
        recordings,
        cuts,
        key_columns,
        lambda clips: embed_clips(clips, load_network, resample_clip),
    )
    return embeddings.drop("first_sample", "cut_from")


def embed_clips(
    clips: DataFrame,
    load_network: NetworkLoader = spectrum_model,
    get_samples: Callable[[dict, Tile], np.ndarray] = lambda _keys, clip: resample_tile(
        clip, MODEL_RATE
    ),
) -> DataFrame:
    """Compute one ``embedding`` per signal in a block table, distributing clips over tasks that each load the network.

    A speaker network pools over its input, so each clip is passed whole, at 16 kHz and padded to at least one second.
    Further padding would change the embedding, so batches for a ``BatchNetwork`` contain only equal-length clips.
    """
    max_samples = MAX_BATCH_SAMPLES.of(clips)

    def prepare_clip(keys: dict, clip: Tile) -> tuple[dict, np.ndarray]:
        samples = get_samples(keys, clip).astype(np.float32)
        return keys, np.pad(samples, (0, max(0, MODEL_RATE - len(samples))))

    def embed_partition(signals: Iterator[tuple[dict, Tile]]) -> Iterator[list[dict]]:
        network = None
        for batch in batch_by_length(
            (prepare_clip(*signal) for signal in signals), max_samples
        ):
            network = network or load_network()
            inputs = np.array([samples for _, samples in batch])
            vectors = (
                network.many(inputs)
                if isinstance(network, BatchNetwork)
                else map(network, inputs)
            )
            results = zip(batch, vectors, strict=True)
            yield [
                {**keys, "embedding": np.ravel(vector).astype(np.float32)}
                for (keys, _), vector in results
            ]

    return map_signals(clips, embed_partition, "embedding array<float>")


def batch_by_length(
    clips: Iterable[tuple[dict, np.ndarray]], max_samples: int
) -> Iterator[list[tuple[dict, np.ndarray]]]:
    """Yield batches of equal-length clips with at most ``max_samples`` samples, unless a single clip exceeds that.

    When the buffer is over capacity, the bucket with the most samples is flushed early.
    """
    buckets: dict[int, list] = {}
    buffered_samples = 0
    for clip in clips:
        length = len(clip[1])
        buckets.setdefault(length, []).append(clip)
        buffered_samples += length
        is_full = (len(buckets[length]) + 1) * length > max_samples
        if is_full or buffered_samples > _MAX_PENDING_BATCHES * max_samples:
            flush_length = (
                length
                if is_full
                else max(
                    buckets,
                    key=lambda clip_length: clip_length * len(buckets[clip_length]),
                )
            )
            buffered_samples -= flush_length * len(buckets[flush_length])
            yield buckets.pop(flush_length)
    yield from buckets.values()
