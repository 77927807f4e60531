"""Spark session setup, per-task size limits, and shared scratch storage."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from typing import TypeVar
from urllib.parse import unquote

import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, octet_length, struct, to_json
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")


@dataclass(frozen=True)
class ConfigurableLimit:
    """A size limit that can be overridden through the Spark config ``key``."""

    key: str
    default: int

    def of(self, rows: DataFrame) -> int:
        """Return the limit configured in the session that ``rows`` belongs to."""
        return int(rows.sparkSession.conf.get(self.key, str(self.default)))


# Maximum rows of one group that a single task sorts; larger groups are split into tiles.
ROWS_PER_TASK = ConfigurableLimit("spark.voxcohort.rowsPerTask", 200_000)
# Maximum matrix elements that a single task holds in memory; 16 million doubles take 128 MB.
CELLS_PER_TASK = ConfigurableLimit("spark.voxcohort.cellsPerTask", 16_000_000)
# Time points of a recording that are analysed as one tile.
INSTANTS_PER_TILE = ConfigurableLimit("spark.voxcohort.instantsPerTile", 131_072)
# Vectors that a single task compares pairwise in a nearest-neighbour search.
VECTORS_PER_CELL = ConfigurableLimit("spark.voxcohort.vectorsPerCell", 16_384)
# Recordings that a long-running job commits per batch; an interruption loses at most one batch.
RECORDINGS_PER_COMMIT = ConfigurableLimit(
    "spark.voxcohort.recordingsPerCommit", 100_000
)
# Maximum size of a broadcast lookup table, measured in bytes of JSON.
BROADCAST_BYTES = ConfigurableLimit("spark.voxcohort.broadcastBytes", 128 << 20)

_FILES_PER_CORE = 16
_SMALL_SCAN_BYTES_PER_CORE = 16 << 20
_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHORT_BATCH_BYTES = 4 << 20


def build_session(
    name: str = "voxcohort", master: str | None = None, **overrides: str
) -> SparkSession:
    """Get or create a Spark session with the project's default config; ``overrides`` take precedence."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # A feature table has about a thousand groups; the default of 128 would trigger sort-based aggregation.
        "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
        # Recording a call site for every column expression doubles the time to build a wide plan.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.appName(name).config(map=defaults | overrides)
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's folder under ``spark.checkpoint.dir``, which all executors can access.

    The setting is optional only in local mode, which falls back to a temporary folder that is deleted on exit.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None and not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        if checkpoint_dir is None:
            checkpoint_dir = tempfile.mkdtemp(prefix="voxcohort-")
            atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared folder, so the result is reusable even after an executor is lost."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def short_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap Arrow batches at a few megabytes, unless the session already sets a limit.

    Use this for large rows, such as audio. Each Python worker holds several batches, and Spark allows 64 MB for each.
    """
    if spark.conf.get(_BATCH_BYTES_KEY, None) is not None:
        yield
        return
    spark.conf.set(_BATCH_BYTES_KEY, _SHORT_BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.unset(_BATCH_BYTES_KEY)


def materialize_lookup(rows: DataFrame) -> DataFrame:
    """Checkpoint a per-group lookup table and hint a broadcast join if it is small, otherwise a sort-merge join."""
    lookup_df = materialize(rows)
    size_bytes = (
        lookup_df.select(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    )
    return (
        broadcast(lookup_df)
        if size_bytes <= BROADCAST_BYTES.of(rows)
        else lookup_df.hint("merge")
    )


def max_group_size(rows: DataFrame, group_cols: Sequence[str]) -> int:
    """Return the row count of the largest group."""
    return (
        rows.groupBy(*group_cols)
        .agg(count("*").alias("_size"))
        .agg(F.max("_size"))
        .first()[0]
        or 0
    )


def collect_at_most(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect metadata such as column names, raising ``ValueError`` if there are more than ``limit`` rows."""
    collected = rows.take(limit + 1)
    if len(collected) > limit:
        raise ValueError(f"more than {limit} {description}")
    return collected


def compute_partition_count(spark: SparkSession) -> int:
    """Return the partition count for a CPU-bound stage, whose cost AQE partition coalescing can't account for."""
    conf_keys = (
        "spark.sql.shuffle.partitions",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
    )
    return max(
        spark.sparkContext.defaultParallelism,
        *[int(spark.conf.get(key, None) or 0) for key in conf_keys],
    )


def hadoop_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` that Spark's readers and writers would use for ``path``."""
    jvm_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def _file_count(rows: DataFrame) -> int:
    # ``DataFrame.inputFiles`` would copy potentially millions of file names out of the JVM.
    return len(rows._jdf.inputFiles())


def has_many_files(rows: DataFrame) -> bool:
    """Return whether a scan has enough files per core that large files won't cause significant stragglers."""
    return (
        _file_count(rows)
        >= _FILES_PER_CORE * rows.sparkSession.sparkContext.defaultParallelism
    )


def use_all_cores(rows: DataFrame) -> DataFrame:
    """Repartition a scan of a few small files before expensive per-row work; return other inputs unchanged."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    if not 0 < _file_count(rows) < num_cores:
        return rows
    input_files = [
        hadoop_path(rows.sparkSession, unquote(uri)) for uri in rows.inputFiles()
    ]
    total_bytes = sum(
        file_system.getFileStatus(path).getLen() for file_system, path in input_files
    )
    return (
        rows.repartition(num_cores)
        if total_bytes <= num_cores * _SMALL_SCAN_BYTES_PER_CORE
        else rows
    )


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small parameter table as a local relation, so reading it doesn't start a Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]], max_workers: int = 8
) -> list[T]:
    """Submit independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
