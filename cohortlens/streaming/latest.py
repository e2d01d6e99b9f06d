"""Maintain the latest record per subject with upserts whose cost scales with batch size, not table size.

A merge rewrites every bucket it touches, and even a small batch touches most of them. Each batch is
therefore deduplicated to one row per subject and staged in ``recent``. Pending batches are compacted into
``current`` once they reach 10% of its size; until then they are merged on read.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortlens import storage
from cohortlens.functions.risk import risk_level
from cohortlens.operators.visits import get_latest_visits
from cohortlens.runtime import get_shuffle_partitions
from cohortlens.schema import PATIENTS
from cohortlens.streaming.feed import Feed
from cohortlens.streaming.sinks import MergeSink

_READINGS = ("age", "cholesterol", "resting_bp", "bmi", "target")
_COLUMNS = ("subject_id", "patient_id", "observed_on", *_READINGS)
_SCHEMA = StructType([PATIENTS[name] for name in _COLUMNS]).add("risk_level", "string")

_MERGE_SHARE = 0.1
# Batches are staged round-robin in this many directories. Each is compacted before its directory is reused.
_PARKING_SLOTS = 100
_MERGED_MARK = "_MERGED"


def _get_latest_records(records: DataFrame) -> DataFrame:
    return get_latest_visits(records, _READINGS).select(*_COLUMNS, risk_level())


def _read_parquet_dirs(spark: SparkSession, *folders: str) -> DataFrame:
    return spark.read.schema(_SCHEMA).parquet(*folders).select(*_SCHEMA.names)


def _list_pending_batch_dirs(spark: SparkSession, table_dir: str) -> list[str]:
    """Return the directories of staged batches that have not been merged yet."""
    markers = storage.glob(spark, f"{table_dir}/recent/*/{_MERGED_MARK}")
    return [
        path
        for path in storage.glob(spark, f"{table_dir}/recent/*")
        if f"{path}/{_MERGED_MARK}" not in markers
    ]


def _get_or_init_bucket_count(feed: Feed, requested_count: int | None) -> int:
    """Return the bucket count, which is set on the first run and cannot change afterwards."""
    marker_prefix = f"{feed.checkpoint_dir}/_BUCKETS_"
    bucket_count = storage.get_max_marker_number(feed.spark, marker_prefix)
    if bucket_count is None:
        bucket_count = requested_count or get_shuffle_partitions(feed.spark)
        storage.touch(feed.spark, f"{marker_prefix}{bucket_count}")
    if requested_count not in (None, bucket_count):
        raise ValueError(
            f"the table was created with {bucket_count} buckets, not {requested_count}"
        )
    return bucket_count


def live_latest_record(feed: Feed, table_dir: str, buckets: int | None = None) -> None:
    """Upsert each subject's latest examination. A late-arriving older record never overwrites a newer one.

    The table is hash-partitioned by subject into ``buckets`` partitions, by default one per shuffle partition.
    """
    spark, buckets = feed.spark, _get_or_init_bucket_count(feed, buckets)
    bucket_col = F.pmod(F.hash("subject_id"), buckets).alias("bucket")

    def deduplicate_and_bucket(df: DataFrame) -> DataFrame:
        # Spark repartitions with the same hash function, so each task writes exactly one bucket.
        return _get_latest_records(df.repartition(buckets, "subject_id")).select(
            "*", bucket_col
        )

    sink = MergeSink(
        f"{table_dir}/current",
        feed.checkpoint_dir,
        deduplicate_and_bucket,
        partition="bucket",
    )

    def should_compact(pending_dirs: list[str], batch_id: int) -> bool:
        if (
            sink.last_batch(spark) in (None, batch_id)
            or len(pending_dirs) == _PARKING_SLOTS
        ):
            return True
        pending_bytes = sum(
            storage.size(spark, batch_dir) for batch_dir in pending_dirs
        )
        return pending_bytes >= _MERGE_SHARE * storage.size(spark, sink.table_dir)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        _get_latest_records(batch_df).write.mode("overwrite").parquet(
            f"{table_dir}/recent/{batch_id % _PARKING_SLOTS}"
        )
        pending_dirs = _list_pending_batch_dirs(spark, table_dir)
        if should_compact(pending_dirs, batch_id):
            sink.merge(
                _read_parquet_dirs(spark, *pending_dirs).select("*", bucket_col),
                batch_id,
            )
            for batch_dir in pending_dirs:
                storage.touch(spark, f"{batch_dir}/{_MERGED_MARK}")

    feed.run(
        feed.read(PATIENTS).select(*_COLUMNS).writeStream.foreachBatch(upsert_batch)
    )


def read_latest_records(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read the table maintained by :func:`live_latest_record`: one row per subject, as of the last batch."""
    current_df = _read_parquet_dirs(spark, f"{table_dir}/current")
    pending_dirs = _list_pending_batch_dirs(spark, table_dir)
    return (
        _get_latest_records(current_df.union(_read_parquet_dirs(spark, *pending_dirs)))
        if pending_dirs
        else current_df
    )
