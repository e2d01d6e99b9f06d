"""Streaming file source over a landing directory, with a checkpoint that tracks each job's progress."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from cohortlens.runtime import settings

_STATE_STORE_CONF_PREFIX = "spark.sql.streaming.stateStore"

# For state that grows with the data: store it on disk in RocksDB and checkpoint only each batch's changes.
LARGE_STATE_CONF = {
    f"{_STATE_STORE_CONF_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_CONF_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_CONF_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}

# For a few groups pre-aggregated before the shuffle: use few partitions, as each writes files in every batch.
SMALL_STATE_CONF = {"spark.sql.shuffle.partitions": "4"}


@dataclass(frozen=True)
class Feed:
    """A job's streaming source, which reads Parquet files recursively from a landing directory.

    Without an ``interval``, a run processes the available files and stops, which suits scheduled jobs. With
    one, such as ``"1 minute"``, it keeps running. Each job needs its own ``checkpoint_dir``.
    """

    spark: SparkSession
    landing_dir: str
    checkpoint_dir: str
    max_files_per_batch: int = 10_000
    interval: str | None = None

    @cached_property
    def session(self) -> SparkSession:
        """An isolated copy of the session, so the stream's state settings do not leak into other jobs."""
        stream_session = self.spark.newSession()
        for key, value in self.spark.conf.getAll.items():
            if stream_session.conf.get(key, None) != value:
                stream_session.conf.set(key, value)
        return stream_session

    def read(self, schema: StructType) -> DataFrame:
        # By default, Spark ignores files more than a week older than the newest file it has seen.
        options = {
            "maxFileAge": "36500d",
            "maxFilesPerTrigger": self.max_files_per_batch,
        }
        reader = self.session.readStream.schema(schema).options(
            recursiveFileLookup=True, **options
        )
        return reader.parquet(self.landing_dir)

    def run(
        self, writer: DataStreamWriter, state_conf: Mapping[str, str] | None = None
    ) -> None:
        """Start the query with the given state settings and await termination. Query failures propagate."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        with settings(self.session, state_conf or {}):
            query = (
                writer.option("checkpointLocation", self.checkpoint_dir)
                .trigger(**trigger)
                .start()
            )
        try:
            query.awaitTermination()
        finally:
            query.stop()
