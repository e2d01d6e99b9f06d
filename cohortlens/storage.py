"""Directory and marker file utilities for any Hadoop-compatible file system configured in Spark."""

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def make_dir(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under a path."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_path_sizes(spark: SparkSession, pattern: str) -> dict[str, int | None]:
    """Map each path matching a glob pattern to its size in bytes, or to None for a directory."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    # Fetch all statuses from the JVM as one string to avoid several Py4J calls per file.
    status_text = spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(
        fs.globStatus(hadoop_path)
    )
    matches = re.findall(
        r"FileStatus\{path=(.*?); isDirectory=(?:true|false; length=(\d+));",
        status_text,
        re.DOTALL,
    )
    return {path: int(length) if length else None for path, length in matches}


def glob(spark: SparkSession, pattern: str) -> list[str]:
    return sorted(list_path_sizes(spark, pattern))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file. It has no content, so it cannot be partially written."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.create(hadoop_path, True).close()


def get_max_marker_number(spark: SparkSession, prefix: str) -> int | None:
    """Return the highest numeric suffix of the marker paths starting with ``prefix``, or None if none exist."""
    name_prefix = prefix.rpartition("/")[2]
    return max(
        (int(path.rpartition(name_prefix)[2]) for path in glob(spark, f"{prefix}*")),
        default=None,
    )


def get_shared_root(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    A local session without one gets a temporary folder, which lasts as long as the process.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="cohortlens-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def create_unique_dir(spark: SparkSession, purpose: str) -> str:
    """Create a uniquely named directory under the shared root."""
    unique_dir = f"{get_shared_root(spark)}/cohortlens-{purpose}-{uuid.uuid4().hex}"
    make_dir(spark, unique_dir)
    return unique_dir


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a new scratch directory for intermediate tables and delete it on exit."""
    scratch_dir = create_unique_dir(spark, purpose)
    try:
        yield scratch_dir
    finally:
        fs, hadoop_path = resolve_hadoop_path(spark, scratch_dir)
        fs.delete(hadoop_path, True)


def materialize(df: DataFrame, base_dir: str | None = None) -> DataFrame:
    """Write a DataFrame to Parquet under ``base_dir`` (default: a new shared directory) and read it back.

    Unlike a cache, the result survives executor loss and is never recomputed.
    """
    spark = df.sparkSession
    path = f"{base_dir or create_unique_dir(spark, 'table')}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
