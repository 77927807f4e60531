"""A keyed table on plain Parquet files that supports micro-batch upserts."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from voxcohort.runtime import literal_table, materialize
from voxcohort.sources.store import StoredTable

_SNAPSHOT_SUFFIX = "-full"
_NUM_BUCKETS = 1 << 14
_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table. Each batch commits rows only for the keys it changes, superseding their earlier rows.

    Every ``snapshot_every``-th commit is a full snapshot of the table, with a name ending in ``-full``.
    Reads start from the latest snapshot, so older commits can be safely deleted.
    Files are sorted by the key's hash bucket, so a lookup skips the Parquet pages of all other buckets.
    """

    store: StoredTable
    key: Sequence[str]
    schema: str
    snapshot_every: int = 20

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally pruned to the hash buckets of the keys in ``near``."""
        live_commits = self._live_commits()
        rows = self._read(live_commits)
        if near is not None and live_commits:
            buckets = (
                near.select(self._bucket()).distinct().toArrow().column(0).to_pylist()
            )
            rows = rows.where(col("bucket").isin(buckets))
        return (self._newest(rows) if len(live_commits) > 1 else rows).drop(
            "batch_id", "bucket"
        )

    def update(self, updates: DataFrame, batch_id: int) -> None:
        """Upsert ``updates``, replacing all existing rows for the keys it contains."""
        live_commits = self._live_commits()
        rows = updates.withColumns(
            {"batch_id": lit(batch_id).cast("bigint"), "bucket": self._bucket()}
        )
        if len(live_commits) < self.snapshot_every:
            self.store.write(rows.sortWithinPartitions("bucket"))
        else:
            snapshot = self._newest(
                materialize(rows).unionByName(self._read(live_commits))
            )
            # Salt with a hash of the entire row so that a hot key can be spread across several files.
            partitioned = snapshot.repartitionByRange(
                "bucket", xxhash64(*snapshot.columns)
            )
            self.store.write(
                partitioned.sortWithinPartitions("bucket"), suffix=_SNAPSHOT_SUFFIX
            )

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the latest commit contains the batch, as happens when Spark replays it after a restart."""
        latest_commit = next(self.store.newest_first(), None)
        return (
            bool(latest_commit)
            and not self._read([latest_commit])
            .where(col("batch_id") == batch_id)
            .isEmpty()
        )

    def _bucket(self) -> Column:
        return pmod(F.hash(*self.key), lit(_NUM_BUCKETS))

    def _live_commits(self) -> list[str]:
        commits = []
        for path in self.store.newest_first():
            commits.append(path)
            if path.endswith(_SNAPSHOT_SUFFIX):
                break
        return commits

    def _read(self, commits: Sequence[str]) -> DataFrame:
        spark = self.store.spark
        schema = f"{self.schema}, batch_id bigint, bucket int"
        return (
            spark.read.schema(schema).parquet(*commits)
            if commits
            else literal_table(spark, [], schema)
        )

    def _newest(self, rows: DataFrame) -> DataFrame:
        latest_batch_ids = rows.groupBy(*self.key).agg(
            F.max("batch_id").alias("batch_id")
        )
        return rows.join(latest_batch_ids, [*self.key, "batch_id"], "left_semi").select(
            *rows.columns
        )


def start_stream(
    stream: DataFrame,
    output_mode: str,
    process_batch: Callable[[DataFrame, int], None],
    folder: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a query checkpointed in ``folder``. Without an ``interval``, it processes the available data and stops.

    State is stored off-heap in RocksDB unless the session configures another state store provider.
    """
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    conf = stream.sparkSession.conf
    triggered_writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    configured_provider = conf.get(_STATE_STORE_PROVIDER_KEY, None)
    conf.set(_STATE_STORE_PROVIDER_KEY, configured_provider or _ROCKSDB_PROVIDER)
    try:
        return triggered_writer.start(checkpointLocation=f"{folder}/checkpoint")
    finally:
        if not configured_provider:
            conf.unset(_STATE_STORE_PROVIDER_KEY)


def start_upsert_stream(
    stream: DataFrame,
    output_mode: str,
    table: KeyedTable,
    folder: str,
    interval: str | None,
    transform: Callable[[DataFrame], DataFrame] = lambda batch: batch,
) -> StreamingQuery:
    """Start a query that applies ``transform`` to each micro-batch and upserts it into ``table`` exactly once."""

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        if table.has_batch(batch_id):
            # A replayed batch must still be evaluated, or the state store would miss its rows.
            batch.write.format("noop").mode("append").save()
        else:
            table.update(transform(batch), batch_id)

    return start_stream(stream, output_mode, upsert_batch, folder, interval)
