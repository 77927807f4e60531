"""Manifests for append-only tables: small files that record which compacted parts hold the older commits.

Manifests are immutable and numbered consecutively, so the latest is found by binary search without listing the folder.
"""

from __future__ import annotations

import bisect
import json
import uuid
from dataclasses import asdict, dataclass

from pyspark.sql import SparkSession

from voxcohort.runtime import hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, jvm_path = hadoop_path(spark, path)
    return file_system.exists(jvm_path)


@dataclass(frozen=True)
class Manifest:
    """The compacted ``parts`` that hold the rows of all commits up to and including number ``through``."""

    version: int = 0
    through: int = 0
    parts: tuple[tuple[str, int], ...] = ()
    """The name and compaction level of each part, oldest first."""

    @classmethod
    def newest(cls, spark: SparkSession, table: str) -> Manifest:
        """Load the table's latest manifest, or return an empty one if the table has never been compacted."""

        def is_missing(version: int) -> bool:
            return not exists(spark, _manifest_path(table, version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        if upper_bound == 1:
            return cls()
        version = (
            bisect.bisect_left(
                range(upper_bound), True, upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )
        file_system, jvm_path = hadoop_path(spark, _manifest_path(table, version))
        stream = file_system.open(jvm_path)
        try:
            payload = json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()
        return cls(version, payload["through"], tuple(map(tuple, payload["parts"])))

    def publish(self, spark: SparkSession, table: str) -> None:
        """Publish this manifest by writing a temporary file and renaming it, so readers never see a partial write."""
        file_system, target_path = hadoop_path(
            spark, _manifest_path(table, self.version)
        )
        temp_path = target_path.suffix(f".{uuid.uuid4().hex}.partial")
        stream = file_system.create(temp_path, False)
        try:
            stream.write(json.dumps(asdict(self)).encode())
        finally:
            stream.close()
        if file_system.exists(target_path) or not file_system.rename(
            temp_path, target_path
        ):
            raise RuntimeError(f"another writer has changed {table}")


def _manifest_path(table: str, version: int) -> str:
    return f"{table}/_manifests/{version:08d}.json"
