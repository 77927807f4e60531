"""A fingerprint prefilter that discards text with no duplicate windows before more expensive processing.

Most word windows in a corpus are unique. Identifying them takes only a five-byte fingerprint each, whereas an exact
comparison needs all their words. Equal windows always have equal fingerprints, so the filter may produce false
positives but never false negatives.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_list, flatten

from voxcohort.llm.packets import (
    PACKET_SCHEMA,
    ReceivedRecords,
    build_packets,
    shuffle_packets,
)
from voxcohort.llm.tables import join_results, row_key
from voxcohort.llm.text import iter_text_batches, text_bytes
from voxcohort.llm.words import Windows, Words, flag_run_starts, mix64, spread
from voxcohort.runtime import ConfigurableLimit, compute_partition_count

# Bytes of input text per fingerprint comparison task.
SIEVE_BYTES = ConfigurableLimit("spark.voxcohort.llm.sieveBytes", 8 << 20)

_FINGERPRINT_BITS = 40
# Sentinel sent instead of a fingerprint when the map task has already found the window to be a duplicate.
_KNOWN_REPEAT_FLAG = 1 << _FINGERPRINT_BITS
_WINDOWS_PER_BATCH = 1 << 19
# Longer runs of windows are split, which bounds the passage size regardless of text length.
_WINDOWS_PER_PASSAGE = 1 << 12


def find_candidate_passages(docs: DataFrame, length: int) -> DataFrame:
    """Return passages that together cover every window of ``length`` words that occurs more than once.

    Each row has the document ``key``, the ``start`` word offset, and the ``passage`` of ``n_words`` words, each
    followed by one space. Rows with a null id are ignored.
    """
    texts = docs.where(col("doc_id").isNotNull()).select(
        row_key().alias("key"), text_bytes().alias("text")
    )
    doc_id = col("key.id").cast("bigint")
    runs = _find_candidate_runs(texts.select(doc_id.alias("id"), "text"), length)
    run_bounds = flatten(collect_list(array("start", "stop")))
    runs_by_id = runs.groupBy(col("id").alias("key")).agg(run_bounds.alias("runs"))

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in iter_text_batches(batch["text"])
        ):
            words, passages = Words.of(chunk["text"]), []
            for row, bounds in enumerate(chunk["runs"].to_pylist()):
                doc_start, doc_end = words.firsts[row : row + 2].tolist()
                for start, stop in zip(bounds[::2], bounds[1::2], strict=True):
                    # Rows with the same id share their runs, so a run may extend past the end of this text.
                    n_words = min(stop + length - 1, doc_end - doc_start) - start
                    if n_words >= length:
                        passages.append(
                            (
                                row,
                                start,
                                n_words,
                                words.between(
                                    doc_start + start, doc_start + start + n_words
                                ),
                            )
                        )
            if passages:
                rows, *columns = map(pa.array, zip(*passages, strict=True))
                yield pa.record_batch([chunk["key"].take(rows), *columns], schema.names)

    schema = (
        texts.select("key", doc_id, doc_id, "text")
        .toDF("key", "start", "n_words", "passage")
        .schema
    )
    return join_results(texts, doc_id, runs_by_id, "inner").mapInArrow(
        extract_passages, schema
    )


def _find_candidate_runs(texts: DataFrame, length: int) -> DataFrame:
    """Return the runs (``id``, ``start``, ``stop``) of consecutive windows with duplicate fingerprints."""
    total_bytes = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    groups = max(
        compute_partition_count(texts.sparkSession),
        math.ceil(total_bytes / SIEVE_BYTES.of(texts)),
    )

    def emit_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in iter_text_batches(batch["text"])
        ):
            ids = chunk["id"].to_numpy()
            for windows in Words.of(chunk["text"]).windows(length, _WINDOWS_PER_BATCH):
                yield _build_fingerprint_packets(windows, ids, groups)

    def select_candidates(records: ReceivedRecords) -> Iterator[pa.RecordBatch]:
        fingerprints, ids, places = records.columns
        is_candidate = _flag_duplicates(fingerprints)[0] | (
            fingerprints == _KNOWN_REPEAT_FLAG
        )
        ids, places = _deduplicate_positions(ids[is_candidate], places[is_candidate])
        yield build_packets(
            spread(mix64(ids).view(np.int64) + places // _WINDOWS_PER_PASSAGE, groups),
            ids,
            places,
        )

    def merge_into_runs(records: ReceivedRecords) -> Iterator[pa.RecordBatch]:
        ids, places = _deduplicate_positions(*records.columns)
        starts = np.flatnonzero(
            flag_run_starts(places, ids, places // _WINDOWS_PER_PASSAGE)
        )
        stops = places[starts] + np.diff(starts, append=len(places))
        yield pa.record_batch(
            {"id": ids[starts], "start": places[starts], "stop": stops}
        )

    # Map-side duplicate detection depends on row order, so sort to make task retries deterministic.
    packets = texts.sortWithinPartitions("id", "text").mapInArrow(
        emit_fingerprints, PACKET_SCHEMA
    )
    candidates = shuffle_packets(packets, groups, 3, select_candidates, PACKET_SCHEMA)
    return shuffle_packets(
        candidates, groups, 2, merge_into_runs, "id bigint, start bigint, stop bigint"
    )


def _build_fingerprint_packets(
    windows: Windows, ids: np.ndarray, groups: int
) -> pa.RecordBatch:
    """Pack each distinct fingerprint once. Duplicates are partitioned by document to avoid skew from common windows."""
    hashes = windows.hashes()
    duplicate_idx, distinct_idx = (
        np.flatnonzero(mask) for mask in _flag_duplicates(hashes)
    )
    doc_keys = mix64(windows.owners[duplicate_idx]) + hashes[0]
    fingerprints = np.append(
        (hashes[distinct_idx] >> 64 - _FINGERPRINT_BITS).view(np.int64),
        np.full(len(duplicate_idx), _KNOWN_REPEAT_FLAG),
    )
    output_idx = np.append(distinct_idx, duplicate_idx)
    return build_packets(
        spread(np.append(hashes[distinct_idx], doc_keys), groups),
        fingerprints,
        ids[windows.owners[output_idx]],
        windows.places[output_idx],
    )


def _flag_duplicates(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: values that occur more than once, and one representative of each distinct value."""
    order = values.argsort()
    sorted_values = values[order]
    equal_pairs = np.flatnonzero(sorted_values[1:] == sorted_values[:-1])
    is_duplicate = np.zeros(len(values), bool)
    is_representative = np.ones(len(values), bool)
    is_duplicate[order[equal_pairs]] = is_duplicate[order[equal_pairs + 1]] = True
    is_representative[order[equal_pairs + 1]] = False
    return is_duplicate, is_representative


def _deduplicate_positions(
    ids: np.ndarray, places: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((places, ids))
    ids, places = ids[order], places[order]
    is_first = np.ones(len(ids), bool)
    is_first[1:] = (ids[1:] != ids[:-1]) | (places[1:] != places[:-1])
    return ids[is_first], places[is_first]
