"""Checkpoint corpus pipeline stages so that an interrupted run resumes after the last completed stage."""

import uuid
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_hexdigest

from cohortlens.llm.tables import read_corpus_table
from cohortlens.storage import glob, touch

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_FINISHED_MARKER = "_FINISHED"


def _fingerprint_inputs(tables: Sequence[DataFrame]) -> str:
    """Hash the paths, sizes and modification times of the tables' files without reading any data columns."""
    file_hash = F.xxhash64(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    )
    file_hashes = reduce(
        DataFrame.union, (table.select(file_hash.alias("stamp")) for table in tables)
    )
    return str(file_hashes.distinct().agg(F.bit_xor("stamp")).first()[0])


def run_resumably(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    work_dir: str,
    side_tables: Sequence[str] = (),
) -> dict[str, str]:
    """Run named stages on the documents in ``data_dir`` and return each stage's Parquet output directory.

    A stage is skipped if ``work_dir`` has a completed checkpoint for the same upstream stages and input files
    (``documents`` and ``side_tables``). Stages are identified by name, so rename a stage when its settings change.
    Each attempt writes to its own directory: nothing is overwritten or deleted, and partial output is
    never read. An empty result is also a valid checkpoint.
    """
    docs, *side_dfs = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", *side_tables)
    )
    fingerprint = _fingerprint_inputs([docs, *side_dfs])
    output_dirs = {}
    for name, stage in stages:
        fingerprint = xxh3_64_hexdigest(f"{fingerprint}/{name}".encode())
        stage_dir = f"{work_dir}/{name}-{fingerprint}"
        marker_pattern = f"{stage_dir}/*/{_FINISHED_MARKER}"
        if not glob(spark, marker_pattern):
            attempt_dir = f"{stage_dir}/{uuid.uuid4().hex}"
            stage(spark, docs, data_dir).write.parquet(attempt_dir)
            touch(spark, f"{attempt_dir}/{_FINISHED_MARKER}")
        output_dirs[name] = glob(spark, marker_pattern)[0].removesuffix(
            f"/{_FINISHED_MARKER}"
        )
        docs = spark.read.parquet(output_dirs[name])
    return output_dirs
