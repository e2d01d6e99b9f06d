"""Idempotent sinks: replaying a batch after a restart leaves the output unchanged."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens import storage

_BATCH_MARKER_PREFIX = "_BATCH_"


def make_overwrite_sink(path: str) -> Callable[[DataFrame, int], None]:
    """Return a ``foreachBatch`` function that overwrites ``path``, for streams in complete output mode."""
    return lambda batch_df, _: batch_df.write.mode("overwrite").parquet(path)


@dataclass(frozen=True)
class MergeSink:
    """Merges batches into a plain Parquet table with exactly-once semantics.

    ``combine`` reduces the union of existing and new rows to one row per key. Its result is first
    staged in the stream's checkpoint directory with a batch ID marker, and only then copied over
    the table. A replay finds the marker and repeats only the copy, so it can neither double-count
    a batch nor read a partially written table.

    With a ``partition`` column, only the partitions affected by a batch are read and rewritten.
    """

    table_dir: str
    checkpoint_dir: str
    combine: Callable[[DataFrame], DataFrame]
    partition: str | None = None

    @property
    def _pending_dir(self) -> str:
        return f"{self.checkpoint_dir}/merged"

    def last_batch(self, spark: SparkSession) -> int | None:
        """Return the last staged batch ID, or None before the first batch or if staging was interrupted."""
        return storage.get_max_marker_number(
            spark, f"{self._pending_dir}/{_BATCH_MARKER_PREFIX}"
        )

    def merge(self, updates_df: DataFrame, batch_id: int) -> DataFrame:
        """Merge one batch and return the rewritten rows."""
        spark = updates_df.sparkSession
        pending_dir = self._pending_dir
        last_batch_id = self.last_batch(spark)
        if last_batch_id is None or batch_id > last_batch_id:
            # A new checkpoint reprocesses the whole landing directory, so batch 0 rebuilds the table.
            input_df = (
                updates_df.unionByName(self._stored(updates_df))
                if batch_id > 0
                else updates_df
            )
            self.combine(input_df).write.mode("overwrite").parquet(pending_dir)
            storage.touch(spark, f"{pending_dir}/{_BATCH_MARKER_PREFIX}{batch_id}")
            last_batch_id = batch_id

        merged_df = spark.read.schema(updates_df.schema).parquet(pending_dir)
        writer = merged_df.write.mode("overwrite")
        if self.partition:
            overwrite_mode = "dynamic" if last_batch_id > 0 else "static"
            writer = writer.partitionBy(self.partition).option(
                "partitionOverwriteMode", overwrite_mode
            )
        writer.parquet(self.table_dir)
        return merged_df

    def _stored(self, updates_df: DataFrame) -> DataFrame:
        existing_df = updates_df.sparkSession.read.schema(updates_df.schema).parquet(
            self.table_dir
        )
        if not self.partition:
            return existing_df
        affected_partitions = [
            row[0] for row in updates_df.select(self.partition).distinct().collect()
        ]
        return existing_df.filter(F.col(self.partition).isin(affected_partitions))
