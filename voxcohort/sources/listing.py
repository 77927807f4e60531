"""Paginated file listing for folders of any size."""

from __future__ import annotations

import itertools
import os
from collections.abc import Iterable, Iterator
from functools import reduce

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from voxcohort.runtime import (
    ConfigurableLimit,
    hadoop_path,
    literal_table,
    materialize,
    new_scratch_folder,
    compute_partition_count,
)
from voxcohort.sources.paths import to_absolute_path, is_mounted, resolve_filesystem

# Maximum folder entries per page, which bounds how many are held in memory at once.
LISTING_PAGE_SIZE = ConfigurableLimit("spark.voxcohort.listingPage", 20_000)

_SCHEMA = "file_path string, size bigint, is_folder boolean"
_ENTRY_TYPE = pa.struct(
    {"file_path": pa.string(), "size": pa.int64(), "is_folder": pa.bool_()}
)


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Return ``file_path`` and ``size`` for every file under ``root``, listed breadth-first on the executors.

    Unlike Spark's file sources, this includes empty and hidden files, which audits need to detect.

    On a mounted file system, names are streamed from each folder in pages, and the slow size lookups are distributed
    across all tasks. On an object store or HDFS, ``root`` itself is paginated through Hadoop. Its subfolders are
    listed by Arrow, which loads a whole folder at once, so pass a very large flat folder as the root.
    """
    root = to_absolute_path(spark, root)
    list_level = _list_mounted if is_mounted(root) else _list_remote
    root_df = literal_table(spark, [(root,)], "file_path string")
    levels = [
        (
            materialize(_list_mounted(root_df))
            if is_mounted(root)
            else list_folder_with_hadoop(spark, root)
        )
    ]
    while num_folders := (
        folders_df := levels[-1].where(col("is_folder")).select("file_path")
    ).count():
        levels.append(
            materialize(
                list_level(
                    folders_df.repartition(
                        min(num_folders, compute_partition_count(spark))
                    )
                )
            )
        )
    return (
        reduce(DataFrame.unionByName, levels)
        .where(col("size").isNotNull())
        .drop("is_folder")
    )


def list_folder_with_hadoop(spark: SparkSession, folder: str) -> DataFrame:
    """List one folder using the store's native pagination, writing each page out before fetching the next."""
    file_system, jvm_path = hadoop_path(spark, folder)
    statuses = file_system.listStatusIterator(jvm_path)
    empty_df = literal_table(spark, [], _SCHEMA)
    scratch_path = None

    def iter_entries() -> Iterator[tuple]:
        while statuses.hasNext():
            status = statuses.next()
            is_folder = status.isDirectory()
            yield _join_path(folder, status.getPath().getName()), (
                None if is_folder else status.getLen()
            ), is_folder

    for page in _paginate(iter_entries(), LISTING_PAGE_SIZE.of(empty_df)):
        scratch_path = scratch_path or new_scratch_folder(spark, "listing")
        literal_table(spark, page, _SCHEMA).coalesce(1).write.mode("append").parquet(
            scratch_path
        )
    return (
        spark.read.schema(_SCHEMA).parquet(scratch_path) if scratch_path else empty_df
    )


def iter_path_pages(folder: str, size: int) -> Iterator[list[str]]:
    """Lazily yield the paths in a mounted folder in pages of up to ``size`` entries."""
    with os.scandir(folder) as entries:
        yield from _paginate(
            (_join_path(folder, entry.name) for entry in entries), size
        )


def _list_mounted(folders: DataFrame) -> DataFrame:
    page_size = LISTING_PAGE_SIZE.of(folders)

    def list_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch({"file_path": page})
            for folder in _iter_paths(batches)
            for page in iter_path_pages(folder, page_size)
        )

    def stat_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _to_entry_batch(page, fs.LocalFileSystem().get_file_info(page))
            for page in _paginate(_iter_paths(batches), page_size)
        )

    paths_df = folders.mapInArrow(list_paths, "file_path string")
    return paths_df.repartition(
        compute_partition_count(folders.sparkSession), "file_path"
    ).mapInArrow(stat_paths, _SCHEMA)


def _list_remote(folders: DataFrame) -> DataFrame:
    page_size = LISTING_PAGE_SIZE.of(folders)

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for folder in _iter_paths(batches):
            file_system, fs_path = resolve_filesystem(folder)
            for page in _paginate(
                file_system.get_file_info(fs.FileSelector(fs_path)), page_size
            ):
                yield _to_entry_batch(
                    [_join_path(folder, info.base_name) for info in page], page
                )

    return folders.mapInArrow(list_folders, _SCHEMA)


def _iter_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[str]:
    return (path.as_py() for batch in batches for path in batch["file_path"])


def _paginate(entries: Iterable, size: int) -> Iterator[list]:
    iterator = iter(entries)
    while page := list(itertools.islice(iterator, size)):
        yield page


def _join_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}"


def _to_entry_batch(paths: list[str], file_infos: list[fs.FileInfo]) -> pa.RecordBatch:
    rows = [
        (path, info.size, info.type == fs.FileType.Directory)
        for path, info in zip(paths, file_infos, strict=True)
    ]
    return pa.RecordBatch.from_struct_array(pa.array(rows, _ENTRY_TYPE))
