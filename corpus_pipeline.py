"""From raw documents to a sharded training mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` contains the
labels and benchmark tables. Every stage preserves the document schema, except the last, which adds shard columns.

All stages process texts without truncation, treat null text as empty, accept nulls in any other column and pass extra
columns through, regardless of their names. Empty input produces empty output.
"""

from __future__ import annotations

import argparse
import hashlib
import inspect

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, count, xxhash64

from voxcohort.llm.corpus import MIXTURE, SCHEMAS, NUM_SHARDS, shard_documents
from voxcohort.llm.decontamination import drop_contaminated
from voxcohort.llm.mixing import mix_corpus
from voxcohort.llm.sharding import write_shards
from voxcohort.llm.simhash import drop_near_duplicates
from voxcohort.llm.toxicity import train_toxicity_model
from voxcohort.runtime import build_session, new_scratch_folder
from voxcohort.sources.store import StoredTable


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop documents that score 0.7 or higher.

    Duplicate rows are kept or dropped together. Nothing is dropped unless the labels cover both toxic and clean classes.
    """
    labels = spark.read.schema(SCHEMAS["labels"]).parquet(f"{sf_dir}/labels.parquet")
    model = train_toxicity_model(
        docs, labels.select("doc_id", col("toxic").alias("label"))
    )
    return model.drop_toxic(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the document with the lowest ID in each connected component.

    Duplicate rows belong to the same component, as do all texts with no words.
    """
    return drop_near_duplicates(docs, shingle_words=3, radius=2)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with an exact or fuzzy match of a benchmark item. Duplicate rows are kept or dropped together."""
    benchmark = spark.read.schema(SCHEMAS["benchmark"]).parquet(
        f"{sf_dir}/benchmark.parquet"
    )
    return drop_contaminated(docs, benchmark)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents so that each source reaches its target share of the word count.

    Copies keep their original ID. Null is treated as a separate source, and duplicate rows are sampled together.
    """
    return mix_corpus(docs, MIXTURE)


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sort the mixed corpus along a Hilbert curve and partition it into shards. Each copy of a row gets its own slot.

    Existing ``curve_index``, ``shard`` and ``slot`` columns are overwritten.
    """
    return shard_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each stage's result as Parquet under ``output``.

    A rerun with the same ``output`` reuses a stage's result only if the input files, the config, that stage and all
    upstream stages are unchanged. ``output`` defaults to a new directory under ``spark.checkpoint.dir``.
    """
    output = output or new_scratch_folder(spark, "corpus")
    docs = spark.read.schema(SCHEMAS["documents"]).parquet(
        f"{sf_dir}/documents.parquet"
    )
    lineage_hash = hashlib.sha256(
        repr((_fingerprint_input_files(spark, sf_dir), MIXTURE, NUM_SHARDS)).encode()
    )
    for name, stage in STAGES:
        lineage_hash.update(inspect.getsource(stage).encode())
        stage_table = StoredTable(spark, f"{output}/{name}")
        suffix = f"-{lineage_hash.hexdigest()[:16]}"
        is_current = next(stage_table.newest_first(), "").endswith(suffix)
        docs = (
            stage_table.latest()
            if is_current
            else stage_table.replace(stage(spark, docs, sf_dir), suffix=suffix)
        )
    return docs


def _fingerprint_input_files(spark: SparkSession, sf_dir: str) -> tuple[int, int]:
    """Return the input file count and a checksum of paths, sizes and modification times, without reading contents."""
    table_paths = [
        f"{sf_dir}/{name}.parquet" for name in ("documents", "labels", "benchmark")
    ]
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(table_paths)
    )
    return tuple(
        files_df.agg(
            count("*"), bit_xor(xxhash64("path", "length", "modificationTime"))
        ).first()
    )


def main() -> None:
    """Run the pipeline from the command line and write one directory per shard."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--tables",
        required=True,
        help="the folder with the documents, labels and benchmark",
    )
    parser.add_argument(
        "--output",
        required=True,
        help="the folder for each stage's result and for the shards",
    )
    args = parser.parse_args()
    write_shards(
        run(build_session("corpus pipeline"), args.tables, args.output),
        f"{args.output}/shards",
    )


if __name__ == "__main__":
    main()
