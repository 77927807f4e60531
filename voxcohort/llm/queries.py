"""Predefined reports that apply each operator to a folder of corpus tables. Each takes ``(spark, folder)``."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
    when,
)

from voxcohort.llm.corpus import (
    BYTE_LEVEL_FILE,
    MIXTURE,
    SCHEMAS,
    SENTENCE_PIECE_FILE,
    URL_RULES,
    held_out,
    shard_documents,
    stored_size,
)
from voxcohort.llm.decontamination import mark_contaminated
from voxcohort.llm.exact_dedup import mark_exact_duplicates
from voxcohort.llm.language_model import train_and_score
from voxcohort.llm.mixing import plan_mix
from voxcohort.llm.personal_data import (
    DISCOVERED_KIND,
    SEED_REGEXES,
    find_personal_data,
)
from voxcohort.llm.quality import train_quality_model
from voxcohort.llm.simhash import find_near_duplicates
from voxcohort.llm.substring_dedup import remove_repeats
from voxcohort.llm.text import text_bytes
from voxcohort.llm.token_alignment import align_tokenizers
from voxcohort.llm.tokenizer_files import load_byte_level_bpe, load_sentencepiece
from voxcohort.llm.toxicity import REJECT_THRESHOLD, train_toxicity_model
from voxcohort.llm.url_filter import apply_url_rules
from voxcohort.runtime import literal_table


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being high quality. A third of the labels is held out for evaluation."""
    docs = spark.read.schema(SCHEMAS["documents"]).parquet(
        f"{folder}/documents.parquet"
    )
    labels = spark.read.schema(SCHEMAS["labels"]).parquet(f"{folder}/labels.parquet")
    model = train_quality_model(
        docs,
        labels.where(~held_out(3, 1)).select("doc_id", col("quality").alias("label")),
    )
    return _select_predictions(model.score(docs), 0.5)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being toxic. A third of the labels is held out for evaluation."""
    docs = spark.read.schema(SCHEMAS["documents"]).parquet(
        f"{folder}/documents.parquet"
    )
    labels = spark.read.schema(SCHEMAS["labels"]).parquet(f"{folder}/labels.parquet")
    model = train_toxicity_model(
        docs,
        labels.where(~held_out(3, 1)).select("doc_id", col("toxic").alias("label")),
    )
    return _select_predictions(model.score(docs), REJECT_THRESHOLD)


def shard_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard and slot, with its size and checksum for verifying the written shards.

    The ``law`` column names the balancing strategy, here equal row counts per shard. ``grown_shard`` is always null,
    because adding a shard moves every shard boundary.
    """
    docs = spark.read.schema(SCHEMAS["documents"]).parquet(
        f"{folder}/documents.parquet"
    )
    docs_with_stats = docs.withColumns(
        {"size": stored_size(), "text_crc32": crc32(text_bytes())}
    )
    strategy = lit("rows").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    sharded = shard_documents(docs_with_stats)
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        strategy,
        "shard",
        "slot",
        grown_shard,
        "curve_index",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words the training mix takes from each document, with its source's size and target."""
    docs = spark.read.schema(SCHEMAS["documents"]).parquet(
        f"{folder}/documents.parquet"
    )
    plan = plan_mix(docs, MIXTURE)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def url_verdicts(
    spark: SparkSession, folder: str, listed: DataFrame | None = None
) -> DataFrame:
    """Return each page's verdict from the site rules, falling back to the ``listed`` blocklist if no rule matches."""
    rules = literal_table(spark, URL_RULES, "verdict string, host string, path string")
    pages = spark.read.schema(SCHEMAS["pages"]).parquet(f"{folder}/pages.parquet")
    verdicts = apply_url_rules(pages, rules, listed)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, return the id of the retained copy, the duplicate group size and the text's SHA-256."""
    docs = spark.read.schema(SCHEMAS["documents"]).parquet(
        f"{folder}/documents.parquet"
    )
    hashed_docs = docs.withColumn("text_sha256", sha2(text_bytes(), 256))
    return mark_exact_duplicates(hashed_docs).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under an HMM and a unigram model. A tenth is held out from both."""
    docs = spark.read.schema(SCHEMAS["documents"]).parquet(
        f"{folder}/documents.parquet"
    )
    model, scores = train_and_score(docs, ~held_out(10, 0))
    train_tokens = lit(model.train_tokens).cast("bigint").alias("train_tokens")
    return scores.select(
        "doc_id",
        held_out(10, 0),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag, benchmark match count and smallest word-level edit distance."""
    docs = spark.read.schema(SCHEMAS["documents"]).parquet(
        f"{folder}/documents.parquet"
    )
    benchmark = spark.read.schema(SCHEMAS["benchmark"]).parquet(
        f"{folder}/benchmark.parquet"
    )
    return mark_contaminated(docs, benchmark).select(
        "doc_id", "contaminated", "n_items", "distance"
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with counts and a digest of the seed-kind spans."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    docs = spark.read.schema(SCHEMAS["documents"]).parquet(
        f"{folder}/documents.parquet"
    )
    return find_personal_data(docs).select(
        "doc_id",
        *map(count_spans, SEED_REGEXES),
        sha2(
            format_spans(F.filter("spans", lambda span: span.kind != DISCOVERED_KIND)),
            256,
        ).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        count_spans(DISCOVERED_KIND),
    )


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the minimum id in its connected component of near duplicates."""
    docs = spark.read.schema(SCHEMAS["documents"]).parquet(
        f"{folder}/documents.parquet"
    )
    components = find_near_duplicates(docs)
    return components.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words in 13-word windows found in an earlier document, and hash the remaining text."""
    docs = spark.read.schema(SCHEMAS["documents"]).parquet(
        f"{folder}/documents.parquet"
    )
    cleaned = remove_repeats(docs, min_words=13, keep_spacing=False)
    return cleaned.select(
        "doc_id", "n_words", "n_removed", sha2(text_bytes(), 256).alias("kept_sha256")
    )


def token_alignments(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Summarise the alignment of each document's byte-level and SentencePiece tokens, with a digest of its groups.

    ``tokenizer_dir`` must contain both tokenizer files. It defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    base_dir = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    docs = spark.read.schema(SCHEMAS["documents"]).parquet(
        f"{folder}/documents.parquet"
    )
    bpe = load_byte_level_bpe(base_dir / BYTE_LEVEL_FILE)
    spm = load_sentencepiece(base_dir / SENTENCE_PIECE_FILE)
    digest = when(col("n_groups") > 0, sha2("alignment", 256)).otherwise("")
    return (
        align_tokenizers(docs, bpe, spm)
        .summary()
        .withColumn("groups_sha256", digest)
        .drop("alignment")
    )


def _select_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", held_out(3, 1), "score", predicted)
