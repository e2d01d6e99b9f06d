"""Resumable end-to-end pipeline from raw input lines to the four extracts."""

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from cohortlens import storage
from cohortlens.functions.columns import fingerprint
from cohortlens.operators.extracts import statistics_extract
from cohortlens.operators.lines import split_lines
from cohortlens.plans.loading import load_patients
from cohortlens.plans.publishing import export_extracts
from cohortlens.plans.staging import stage_records
from cohortlens.sources.csv_files import (
    INPUT_ORDER,
    add_line_numbers,
    read_csv,
    scan_header_csv,
)
from cohortlens.sources.store import PatientStore

log = logging.getLogger(__name__)

_INPUT_MARKER_PREFIX = "_INPUT_"


def raw_to_extracts(
    lines: DataFrame, work_dir: str, database: str = "cardiac"
) -> DataFrame:
    """Stage, load and export raw lines, and return the written statistics extract.

    ``lines`` is evaluated once. It must come from ``scan_lines`` or have a ``line`` column plus identifying
    columns, such as file and line number. These determine key order and identify quarantined records.

    All output is written under ``work_dir``: ``staged``, ``quarantine``, ``store`` and ``extracts``. The job
    stops at the first failed step. A rerun in the same directory skips completed steps and restarts the
    failed one from scratch. It raises ``ValueError`` if the input has changed since it was staged.
    """
    spark = lines.sparkSession
    staged_dir = f"{work_dir}/staged"
    extracts_dir = f"{work_dir}/extracts"
    store = PatientStore(spark, f"{work_dir}/store", database)
    is_file_input = set(INPUT_ORDER) <= set(lines.columns)
    lineage_dtypes = (
        {"source_file": "string", "line_no": "bigint"}
        if is_file_input
        else dict(lines.drop("line").dtypes)
    )
    input_fingerprint = fingerprint(
        ["source_file", "line"] if is_file_input else lines.columns
    )
    if storage.exists(spark, f"{work_dir}/_finished/stage"):
        if not storage.exists(
            spark,
            f"{staged_dir}/{_INPUT_MARKER_PREFIX}{lines.agg(input_fingerprint).first().fingerprint}",
        ):
            raise ValueError(
                f"the input has changed since it was staged in {work_dir}; use a new folder"
            )

    def stage() -> None:
        observation = Observation()
        with storage.scratch_folder(spark, "lines") as scratch_dir:
            materialized = storage.materialize(
                lines.observe(observation, input_fingerprint), scratch_dir
            )
            records = split_lines(
                add_line_numbers(materialized) if is_file_input else materialized
            )
            stage_records(
                records, staged_dir, f"{work_dir}/quarantine", list(lineage_dtypes)
            )
        storage.touch(
            spark,
            f"{staged_dir}/{_INPUT_MARKER_PREFIX}{observation.get['fingerprint']}",
        )

    def load() -> None:
        staged = scan_header_csv(spark, [staged_dir], optional=list(lineage_dtypes))
        staged = staged.withColumns(
            {name: F.col(name).cast(dtype) for name, dtype in lineage_dtypes.items()}
        )
        load_patients(
            staged,
            store,
            f"{work_dir}/quarantine/records",
            list(lineage_dtypes),
            replace=bool(store.deliveries()),
        )

    steps = {
        "stage": stage,
        "load": load,
        "export": lambda: export_extracts(store.read(), extracts_dir),
    }
    for name, step in steps.items():
        completion_marker = f"{work_dir}/_finished/{name}"
        if storage.exists(spark, completion_marker):
            log.info("step %s has already finished", name)
            continue
        step()
        storage.touch(spark, completion_marker)
    return read_csv(
        spark, f"{extracts_dir}/statistics", statistics_extract(store.read()).schema
    )
