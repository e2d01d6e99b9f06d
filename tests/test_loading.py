from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cohortlens import storage
from cohortlens.operators import deliveries
from cohortlens.plans import chain
from cohortlens.plans.staging import stage_raw_files
from cohortlens.runtime import create_local_df, settings
from cohortlens.schema import FIELDS, UPLOAD_FILES
from cohortlens.sources.csv_files import scan_header_csv, scan_lines, scan_raw_csv
from cohortlens.sources.store import PatientStore
from tests.rows import (
    EDGE_CASE_LINES,
    collect_row_counts,
    column,
    line,
    make_patients_df,
    make_staged_df,
)


class SimulatedJobFailure(Exception):
    """Raised to simulate a killed job."""


def stop(*_):
    raise SimulatedJobFailure


@pytest.fixture
def landing(tmp_path) -> str:
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "edge.data").write_text(EDGE_CASE_LINES + "\n1,2,3\n")
    return f"{tmp_path}/landing"


def test_staging_reports_counts_and_quarantines_malformed_lines(
    spark, landing, tmp_path
):
    report = stage_raw_files(spark, landing, f"{tmp_path}/staged", f"{tmp_path}/bad")
    assert (report.row_count, report.column_count, report.malformed_count) == (
        12,
        14,
        1,
    )
    assert report.non_null_counts == dict.fromkeys(FIELDS, 12) | {
        "num_major_vessels": 11,
        "thal": 11,
    }
    assert [row["age"] for row in report.preview] == ["39.0", "40", "50", "51", "60"]
    assert column(spark.read.parquet(f"{tmp_path}/bad/lines"), "malformed_line") == [
        "1,2,3"
    ]


def test_store_can_be_overwritten_from_its_own_data(spark, store):
    store.save(make_patients_df(spark, {"age": 30}))
    store.save(store.read().withColumn("age", F.col("age") + 1), "overwrite")
    assert column(store.read(), "age") == column(spark.table(store.name), "age") == [31]


def test_failed_overwrite_preserves_existing_records(
    spark, store, tmp_path, database_name
):
    store.save(make_patients_df(spark, {}, {}))
    store.save(make_patients_df(spark, {"patient_id": 3}), "append", "more")
    before = collect_row_counts(store.read())
    failing_df = store.read().withColumn(
        "age", F.expr("if(patient_id = 3, raise_error('lost'), age)")
    )
    with pytest.raises(Exception, match="lost"):
        store.save(failing_df, "overwrite")
    assert (
        collect_row_counts(store.read())
        == collect_row_counts(
            PatientStore(spark, f"{tmp_path}/store", database_name).read()
        )
        == before
    )


@pytest.mark.parametrize(
    ("changes", "complaint"),
    [
        ([{"patient_id": 5}] * 2, "key 5 twice"),
        ([{"patient_id": 2}], "key 2 twice"),
        ([{"age": None}], "without age"),
    ],
)
def test_append_with_duplicate_keys_or_null_required_fields_is_not_committed(
    spark, store, changes, complaint
):
    store.save(make_patients_df(spark, {}, {}))
    with pytest.raises(ValueError, match=complaint):
        store.save(make_patients_df(spark, *changes), "append", "faulty")
    assert list(store.deliveries()) == ["initial"] and store.read().count() == 2


def test_pipeline_preserves_line_order_and_lineage_and_detects_changed_input(
    spark, tmp_path, database_name
):
    landing_dir = tmp_path / "landing"
    work_dir = tmp_path / "work"
    landing_dir.mkdir()
    (landing_dir / "a.csv").write_text(f"\n{line(age='0')}\n")
    valid_lines = [line(age=str(age)) for age in range(1, 300)]
    (landing_dir / "b.csv").write_text(
        "\n".join([*valid_lines, "", line(age="x"), "1,2"])
    )

    def run_pipeline():
        with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
            return chain.raw_to_extracts(
                scan_lines(spark, str(landing_dir)), str(work_dir), database_name
            )

    run_pipeline()
    assert column(spark.table(f"{database_name}.patients"), "age", "patient_id") == [
        *range(300)
    ]
    for kind, line_no in {"records": 301, "lines": 302}.items():
        (rejected_row,) = spark.read.parquet(f"{work_dir}/quarantine/{kind}").collect()
        assert (Path(rejected_row.source_file).name, rejected_row.line_no) == (
            "b.csv",
            line_no,
        )
    (landing_dir / "c.csv").write_text(line())
    with pytest.raises(ValueError, match="input has changed"):
        run_pipeline()


@pytest.mark.parametrize("step", ["stage", "load", "export"])
def test_pipeline_resumes_after_failure(
    spark, landing, tmp_path, database_name, monkeypatch, step
):
    work_dir, touch = tmp_path / "work", storage.touch

    def run_pipeline():
        return chain.raw_to_extracts(
            scan_lines(spark, landing), str(work_dir), database_name
        )

    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(
            storage,
            "touch",
            lambda s, path: stop() if Path(path).name == step else touch(s, path),
        )
        run_pipeline()
    assert (work_dir / "extracts").exists() == (step == "export")
    staged_files = set((work_dir / "staged").iterdir())

    assert sum(column(run_pipeline(), "total_patients")) == 8
    assert (set((work_dir / "staged").iterdir()) == staged_files) == (step != "stage")
    master_df = spark.read.csv(f"{work_dir}/extracts/master", header=True)
    assert column(master_df, "patient_id", "patient_id") == list("12345678")
