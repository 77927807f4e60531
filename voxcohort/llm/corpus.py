"""Schemas of the corpus tables, stored as ``<folder>/<name>.parquet``, and corpus preparation settings."""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, crc32, octet_length

from voxcohort.llm.mixing import MixtureConfig
from voxcohort.llm.sharding import assign_hilbert_shards
from voxcohort.llm.text import text_or_empty
from voxcohort.llm.url_filter import ALLOW, BLOCK

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}

MIXTURE = MixtureConfig(weights=(3, 1, 2), total=1.5, max_copies=2)
NUM_SHARDS = 24
# Model files of the two tokenizers to align.
BYTE_LEVEL_FILE = "byte_bpe_50k.json"
SENTENCE_PIECE_FILE = "piece_bpe_32k.model"
# URL filter rules as (action, host, path).
URL_RULES = (
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
)


def held_out(num_folds: int, fold: int) -> Column:
    """Flag documents assigned to ``fold`` by the CRC32 of ``doc_id``. A document with a null id is in no fold."""
    return (
        (crc32(col("doc_id").cast("string").cast("binary")) % num_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def stored_size() -> Column:
    """Return a document's size in a shard, in bytes: its UTF-8 text plus its 8-byte id."""
    return octet_length(text_or_empty()).cast("bigint") + 8


def shard_documents(docs_df: DataFrame) -> DataFrame:
    """Assign documents to shards so that readers can prune shards by source, language and length."""
    return assign_hilbert_shards(docs_df, ["source", "lang", stored_size()], NUM_SHARDS)


def load_reference_sql(name: str) -> str:
    """Load ``sql/<name>.sql``, an independent DuckDB implementation of a report or some of its columns."""
    return files(__package__).joinpath(f"sql/{name}.sql").read_text("utf-8")
