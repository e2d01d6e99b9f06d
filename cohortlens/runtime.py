"""Spark session setup and execution helpers shared across jobs."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Result = TypeVar("Result")

MAX_BROADCAST_ROWS = 200_000
MAX_BROADCAST_BYTES = 32 * 1024**2
MAX_CONCURRENT_JOBS = 8

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Capturing the Python call site of every column operation takes longer than running a small query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Dashboard queries exceed the default codegen cache size of 100 classes, causing repeated recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(app_name: str = "cohortlens") -> SparkSession:
    """Get or create the Spark session. The master, memory and partition counts come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SESSION_SETTINGS)
        .getOrCreate()
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def cached(frame: DataFrame, keep_partitioning: bool = False) -> Iterator[DataFrame]:
    """Cache a DataFrame and unpersist it on exit. Lineage is preserved, so lost blocks are recomputed.

    Small shuffle partitions are coalesced first. Set ``keep_partitioning`` to skip this so that
    downstream joins can reuse the partitioning.
    """
    cache_conf = {
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": str(
            not keep_partitioning
        )
    }
    with settings(frame.sparkSession, cache_conf):
        frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def run_concurrently(
    spark: SparkSession,
    *actions: Callable[[], Result],
    at_once: int = MAX_CONCURRENT_JOBS,
) -> list[Result]:
    """Run independent Spark actions concurrently in the caller's job group, propagating any exception."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows without starting Python workers."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def broadcast_if_small(lookup_df: DataFrame) -> DataFrame:
    """Materialize a lookup table and add a broadcast hint if it is within the size limits.

    Spark cannot reliably estimate the size of an aggregate, and would shuffle the records before it is known.
    A lookup that exceeds the limits is returned unchanged, falling back to a shuffle join.
    """
    arrow_table = lookup_df.limit(MAX_BROADCAST_ROWS + 1).toArrow()
    if (
        arrow_table.num_rows > MAX_BROADCAST_ROWS
        or arrow_table.nbytes > MAX_BROADCAST_BYTES
    ):
        return lookup_df
    return F.broadcast(
        lookup_df.sparkSession.createDataFrame(arrow_table, lookup_df.schema)
    )
