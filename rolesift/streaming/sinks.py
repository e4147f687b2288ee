"""Streaming query execution and versioned table sinks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from rolesift.runtime import PARTITIONS_SETTING, get_parallelism
from rolesift.sources import files
from rolesift.sources.tables import (
    TableVersion,
    latest_version,
    live_versions,
    new_version,
)

ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
STREAM_DEFAULTS = {
    # Rows can arrive arbitrarily late, so state never expires and must be kept off the heap.
    "spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Spark would otherwise launch one task per file in a batch just to look up its size.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
}
# A version is compacted with the newer ones once their total size reaches this fraction of its own.
COMPACTION_RATIO = 0.5
MIN_VERSIONS_TO_COMPACT = 8


def run_stream(
    spark: SparkSession, writer: DataStreamWriter, output: str, every: str | None
) -> None:
    """Run a streaming query until it terminates, checkpointing to ``<output>/progress``."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    with _apply_stream_defaults(spark):
        query = (
            writer.option("checkpointLocation", f"{output}/progress")
            .trigger(**trigger)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()


@contextmanager
def _apply_stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply ``STREAM_DEFAULTS`` and a state partition count, without overriding session settings."""
    defaults = STREAM_DEFAULTS | {PARTITIONS_SETTING: str(get_parallelism(spark))}
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@dataclass(frozen=True)
class AppendOnlyTable:
    """A table that commits each micro-batch as a version tagged with its batch ID, making replays idempotent."""

    path: str
    schema: str

    def follow(
        self,
        stream_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        output: str,
        every: str | None,
    ) -> DataFrame:
        """Run a stream, writing the output of ``transform`` for each micro-batch, and return the resulting table."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if not self.merge(transform(batch_df), batch_id):
                # The state store is updated only for consumed rows, so a replayed batch must still be consumed.
                batch_df.write.format("noop").mode("append").save()

        run_stream(
            stream_df.sparkSession,
            stream_df.writeStream.foreachBatch(process_batch),
            output,
            every,
        )
        return self.read(stream_df.sparkSession)

    def merge(self, changes: DataFrame, batch_id: int) -> bool:
        """Write a batch unless it is already committed, and return whether it was written."""
        latest = latest_version(changes.sparkSession, self.path)
        is_new = not latest or latest.number < batch_id
        if is_new:
            self._write(changes, batch_id)
        return is_new

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the rows of all committed batches."""
        return self._stacked(spark, live_versions(spark, self.path))

    def _write(self, changes: DataFrame, batch_id: int) -> None:
        with new_version(
            changes.sparkSession, self.path, batch_id, whole=False
        ) as folder:
            changes.write.parquet(folder)

    def _stacked(self, spark: SparkSession, versions: list[TableVersion]) -> DataFrame:
        return spark.read.schema(self.schema).parquet(
            *(version.folder for version in versions)
        )


@dataclass(frozen=True)
class MergeOnReadTable(AppendOnlyTable):
    """A keyed table that merges batches at read time to avoid a full rewrite per batch.

    Readers merge the versions with ``combine``. To limit their number, recent versions are compacted once there are
    ``fewest_folded`` of them. A large older version is included only when the newer changes reach
    ``COMPACTION_RATIO`` of its size, so each row is rewritten a logarithmic number of times.
    """

    combine: Callable[[DataFrame], DataFrame]
    fewest_folded: int = MIN_VERSIONS_TO_COMPACT

    def read(self, spark: SparkSession) -> DataFrame:
        """Return one row per key, as of the last committed batch."""
        return self.combine(super().read(spark))

    def _write(self, changes: DataFrame, batch_id: int) -> None:
        spark = changes.sparkSession
        versions = live_versions(spark, self.path)
        sizes = [
            files.get_file_count_and_size(spark, version.folder)[1]
            for version in versions
        ]
        cutoffs = [
            index + 1
            for index, size in enumerate(sizes)
            if sum(sizes[:index]) >= COMPACTION_RATIO * size
        ]
        if not cutoffs or cutoffs[-1] < self.fewest_folded:
            super()._write(changes, batch_id)
            return
        to_compact = versions[: cutoffs[-1]]
        parent = next(iter(versions[cutoffs[-1] :]), None)
        with new_version(
            spark, self.path, batch_id, whole=parent is None, builds_on=parent
        ) as folder:
            self.combine(
                self._stacked(spark, to_compact).unionByName(changes)
            ).write.parquet(folder)
