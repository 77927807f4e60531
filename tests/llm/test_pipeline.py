"""Integration tests for the corpus pipeline that check each stage's persisted output."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.test_sharding import assert_balanced_contiguous_shards
from tests.llm.texts import EDGE_CASE_ROWS, split_ascii_words, documents
from tests.support import read_parquet_rows
from voxcohort.llm.simhash import find_near_duplicates
from voxcohort.sources.store import StoredTable


@pytest.fixture(scope="module")
def output(spark, study_folder, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("corpus"))
    corpus_pipeline.run(spark, study_folder, output_dir)
    return output_dir


@pytest.fixture(scope="module")
def stages(spark, output):
    return {
        name: StoredTable(spark, f"{output}/{name}").latest()
        for name, _ in corpus_pipeline.STAGES
    }


def ids(df):
    return {row.doc_id for row in df.select("doc_id").collect()}


def test_stages_preserve_document_columns(stages):
    *upstream_dfs, final_df = stages.values()
    assert all(
        df.columns
        == ["doc_id", "text", "lang", "source", "n_chars"]
        == final_df.columns[:5]
        for df in upstream_dfs
    )


def test_drops_toxic_documents_and_keeps_clean_ones(stages, study_folder):
    retained_ids = ids(stages["toxicity"])
    labels = read_parquet_rows(study_folder, "labels")
    clean_ids, toxic_ids = (
        {row["doc_id"] for row in labels if row["toxic"] == label} for label in (0, 1)
    )
    assert len(clean_ids & retained_ids) > 0.98 * len(clean_ids)
    assert len(toxic_ids & retained_ids) < 0.25 * len(toxic_ids)


def test_near_dedup_keeps_one_document_per_component(stages):
    components = find_near_duplicates(stages["toxicity"]).collect()
    assert ids(stages["simhash_near_dedup"]) == {row.component_id for row in components}


def test_decontamination_drops_exactly_the_leaked_documents(
    stages, study_folder, corpus
):
    items = [
        row["text"].casefold() for row in read_parquet_rows(study_folder, "benchmark")
    ]
    input_ids = ids(stages["simhash_near_dedup"])
    leaked_ids = {
        doc_id
        for doc_id in input_ids
        if any(item in corpus[doc_id].casefold() for item in items)
    }
    assert leaked_ids
    assert ids(stages["decontamination"]) == input_ids - leaked_ids


def test_mixing_adds_50_percent_more_words_and_sharding_preserves_rows(stages):
    input_rows, mixed_rows, sharded_rows = (
        stages[name].collect() for name in ("decontamination", "mixing", "sharding")
    )
    word_counts = [
        sum(len(split_ascii_words(row.text)) for row in rows)
        for rows in (input_rows, mixed_rows)
    ]
    assert word_counts[1] / word_counts[0] == pytest.approx(1.5, rel=0.02)
    assert Counter(row[:5] for row in sharded_rows) == Counter(mixed_rows)
    assert_balanced_contiguous_shards(sharded_rows, 24)


def test_rerun_reuses_cached_stage_results(spark, study_folder, output, stages):
    assert (
        corpus_pipeline.run(spark, study_folder, output).count()
        == stages["sharding"].count()
    )
    assert all(
        len(StoredTable(spark, f"{output}/{name}").commits()) == 1 for name in stages
    )


def test_changed_input_or_stage_invalidates_cached_results(
    spark, study_folder, tmp_path, monkeypatch
):
    def run_single_stage(stage):
        monkeypatch.setattr(corpus_pipeline, "STAGES", [("only", stage)])
        return ids(corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out"))

    def keep_all(_spark, docs, _sf_dir):
        return docs

    def keep_none(_spark, docs, _sf_dir):
        return docs.limit(0)

    for name in ("labels", "benchmark"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{study_folder}/{name}.parquet")
    for count in (1, 2):
        documents(spark, ["text"] * count).write.mode("append").parquet(
            f"{tmp_path}/documents.parquet"
        )
        assert run_single_stage(keep_all) == set(range(count))
    assert run_single_stage(keep_none) == set()


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stage_handles_edge_case_rows_and_empty_input(
    spark, study_folder, odd_docs, no_docs, stage
):
    rows = stage(
        spark, odd_docs.withColumn("lang", odd_docs.source), study_folder
    ).collect()
    assert rows
    assert {row[:8] for row in rows} <= {row[:8] for row in EDGE_CASE_ROWS}
    assert (
        stage(spark, no_docs.withColumn("lang", no_docs.source), study_folder).collect()
        == []
    )
