"""Tests that check the reports' derived columns against values recomputed in plain Python."""

import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import assert_rows, read_parquet_rows, table, tuples
from voxcohort.llm import queries
from voxcohort.llm.corpus import held_out


def hash_fold(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds


def test_fold_is_assigned_by_doc_id_checksum(spark):
    ids = [*range(-20, 20), 2**62]
    actual = table(spark, "doc_id bigint", *zip([*ids, None])).select(
        "doc_id", held_out(10, 0)
    )
    assert_rows(
        actual,
        [*[(doc_id, hash_fold(doc_id, 10) == 0) for doc_id in ids], (None, False)],
    )


@pytest.mark.parametrize(
    ("report", "threshold"),
    [(queries.quality_scores, 0.5), (queries.toxicity_scores, 0.7)],
)
def test_held_out_labels_do_not_leak_into_scores(
    spark, study_folder, tmp_path, report, threshold
):
    label_rows = read_parquet_rows(study_folder, "labels")
    for row in (row for row in label_rows if hash_fold(row["doc_id"], 3) == 1):
        row.update(quality=1 - row["quality"], toxic=1 - row["toxic"])
    schema = pq.read_schema(f"{study_folder}/labels.parquet")
    pq.write_table(
        pa.Table.from_pylist(label_rows, schema), tmp_path / "labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{study_folder}/documents.parquet")
    scores = tuples(report(spark, study_folder).select("doc_id", "score"))
    expected = [
        (doc_id, hash_fold(doc_id, 3) == 1, score, int(score >= threshold))
        for doc_id, score in scores
    ]
    assert_rows(report(spark, str(tmp_path)), expected)


def test_score_at_threshold_is_predicted_positive(spark):
    scored = table(spark, "doc_id bigint, score double", (1, 0.5), (2, 0.49999))
    assert_rows(
        queries._select_predictions(scored, 0.5).select("doc_id", "predicted"),
        [(1, 1), (2, 0)],
    )


def test_shard_layout_includes_document_size_and_checksum(spark, study_folder, corpus):
    expected = [
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()))
        for doc_id, text in corpus.items()
    ]
    assert_rows(
        queries.shard_layout(spark, study_folder).select(
            "doc_id", "size", "text_crc32"
        ),
        expected,
    )
