"""Stage raw headerless files from the landing directory as CSV with named columns and normalized nulls."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators.profiling import preview_rows
from cohortlens.schema import FIELDS, MALFORMED_LINE
from cohortlens.sources.csv_files import read_csv, scan_raw_csv, write_csv

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StagingReport:
    """Summary of a staging run: table shape, malformed line count, non-null counts and a row preview."""

    row_count: int
    column_count: int
    malformed_count: int
    non_null_counts: dict[str, int]
    preview: list[dict[str, str | None]]


def stage_records(
    records: DataFrame,
    staged_dir: str,
    quarantine_dir: str,
    lineage_columns: Sequence[str] = (),
) -> StagingReport:
    """Overwrite ``staged_dir`` with well-formed records and ``<quarantine_dir>/lines`` with malformed ones.

    ``lineage_columns`` are written after the data fields. Counts are collected as observed metrics during
    the writes, so they need no extra scan.
    """
    malformed_obs = Observation()
    staged_obs = Observation()
    malformed_df = (
        records.filter(F.isnotnull(MALFORMED_LINE))
        .drop(*FIELDS)
        .observe(malformed_obs, F.count("*").alias("rows"))
    )
    malformed_df.write.mode("overwrite").parquet(f"{quarantine_dir}/lines")

    valid_df = records.filter(F.isnull(MALFORMED_LINE)).select(
        *FIELDS, *lineage_columns
    )
    non_null_count_exprs = (F.count(field).alias(field) for field in FIELDS)
    write_csv(
        valid_df.observe(staged_obs, F.count("*").alias("rows"), *non_null_count_exprs),
        staged_dir,
    )

    staged_df = read_csv(
        records.sparkSession, staged_dir, valid_df.schema, multi_line=False
    )
    counts = staged_obs.get
    preview_df = preview_rows(staged_df.select(*FIELDS))
    report = StagingReport(
        row_count=counts["rows"],
        column_count=len(FIELDS),
        malformed_count=malformed_obs.get["rows"],
        non_null_counts={field: counts[field] for field in FIELDS},
        preview=[row.asDict() for row in preview_df.collect()],
    )
    log.info(
        "staged %d rows and set aside %d malformed lines",
        report.row_count,
        report.malformed_count,
    )
    log.info(
        "filled values in the %d columns: %s",
        report.column_count,
        report.non_null_counts,
    )
    return report


def stage_raw_files(
    spark: SparkSession, landing_dir: str, staged_dir: str, quarantine_dir: str
) -> StagingReport:
    """Stage all headerless CSV files in a landing directory."""
    return stage_records(
        scan_raw_csv(spark, landing_dir, ordered=True), staged_dir, quarantine_dir
    )
