"""Helpers for resolving paths consistently on the driver and executors."""

from __future__ import annotations

import re

from pyarrow import fs
from pyspark.sql import SparkSession

from voxcohort.runtime import hadoop_path

_REMOTE_URI_PATTERN = re.compile(r"(\w+://[^/]*)(/.*)?", re.DOTALL)


def to_absolute_path(spark: SparkSession, path: str) -> str:
    """Fully qualify ``path`` so that it resolves identically in every task. Only local paths omit the scheme."""
    file_system, jvm_path = hadoop_path(spark, path)
    return file_system.makeQualified(jvm_path).toString().removeprefix("file:")


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Split a ``to_absolute_path`` result into an Arrow file system and a path within it, for use on executors."""
    uri_match = _REMOTE_URI_PATTERN.fullmatch(path)
    if not uri_match:
        return fs.LocalFileSystem(), path
    file_system, bucket = fs.FileSystem.from_uri(
        uri_match[1].replace("s3a://", "s3://")
    )
    return file_system, bucket.rstrip("/") + (uri_match[2] or "")


def is_mounted(path: str) -> bool:
    """Return whether a ``to_absolute_path`` result is on a local or mounted file system."""
    return not _REMOTE_URI_PATTERN.fullmatch(path)
