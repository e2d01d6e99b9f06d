import json

import pandas as pd
import pyarrow.dataset as ds
import pytest

from cohortlens.operators import analyses
from cohortlens.operators.cohorts import Cohort, select_cohort
from cohortlens.operators.extracts import EXTRACTS
from cohortlens.plans import publishing
from cohortlens.runtime import create_local_df, settings
from cohortlens.schema import CHART_PICKS
from cohortlens.sources.clustered import read_clustered, write_clustered
from cohortlens.sources.csv_files import read_csv
from cohortlens.sources.tables import read_patients
from tests.rows import collect_row_counts, column, make_patients_df


@pytest.fixture
def records(spark, odd_tables):
    return read_patients(spark, odd_tables)


def test_export_writes_extracts_and_overwrites_previous_output(
    spark, records, tmp_path
):
    publishing.export_extracts(make_patients_df(spark, {}), str(tmp_path))
    publishing.export_extracts(records, str(tmp_path))
    for name, build_extract in EXTRACTS.items():
        expected_df = build_extract(records)
        written_df = read_csv(spark, f"{tmp_path}/{name}", expected_df.schema)
        assert (
            spark.read.csv(f"{tmp_path}/{name}", header=True).columns
            == expected_df.columns
        )
        assert collect_row_counts(written_df) == collect_row_counts(expected_df)
        assert name != "statistics" or written_df.collect() == expected_df.collect()


def test_report_matches_standalone_analyses(spark, records, tmp_path):
    publishing.analysis_report(records, str(tmp_path))
    for name in [*analyses.GROUPED_ANALYSES, "high_risk_patients"]:
        expected_df = getattr(analyses, name)(records)
        assert collect_row_counts(
            read_csv(spark, f"{tmp_path}/{name}", expected_df.schema)
        ) == collect_row_counts(expected_df)


def test_sort_order_is_preserved_across_part_files(spark, records, tmp_path):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        publishing.analysis_report(records, str(tmp_path))
    parts = [
        pd.read_csv(file)
        for file in sorted((tmp_path / "high_risk_patients").glob("*.csv"))
    ]
    assert len(parts) > 1
    assert list(pd.concat(parts).patient_id) == column(
        analyses.high_risk_patients(records), "patient_id"
    )


@pytest.mark.parametrize(
    "cohort",
    [Cohort(), Cohort(gender="Female", age=(40, None)), Cohort(risk_levels=[])],
)
def test_dashboard_refresh_overwrites_previous_output_and_publishes_kpis(
    spark, records, tmp_path, cohort
):
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        publishing.dashboard_refresh(make_patients_df(spark, {}), str(tmp_path))
        marks_df = publishing.dashboard_refresh(records, str(tmp_path), cohort)
    kpis = analyses.kpi_summary(select_cohort(records, cohort)).first()
    assert [
        json.loads(file.read_text()) for file in (tmp_path / "kpis").glob("*.json")
    ] == [kpis.asDict()]
    totals = [
        total for _, total in marks_df.groupBy("chart").sum("patient_count").collect()
    ]
    assert totals == ([kpis.total_patients] * 8 if kpis.total_patients else [])


def test_selected_marks_filter_all_charts_and_kpis(spark, tmp_path):
    records = make_patients_df(
        spark,
        {"age": 30, "target": 1},
        {"age": 35, "cholesterol": 300},
        {},
        {"age": 20, "gender": "x"},
    )
    selections_df = create_local_df(
        spark,
        [(1, "Under 40", None), (1, None, "High"), (2, "Over 60", None)],
        CHART_PICKS.toDDL(),
    )
    marks_df = publishing.linked_dashboard(
        records, selections_df, str(tmp_path), Cohort(gender="Male")
    )
    assert collect_row_counts(
        marks_df.groupBy("selection_id", "chart").sum("patient_count").drop("chart")
    ) == {(1, 2): 8}
    kpis_df = spark.read.json(f"{tmp_path}/kpis").select(
        "selection_id", "total_patients", "disease_prevalence", "avg_age"
    )
    assert sorted(kpis_df.collect()) == [(1, 2, 50, 32.5), (2, 0, None, None)]


def test_clustered_round_trip_preserves_rows_and_columns(spark, records, tmp_path):
    write_clustered(make_patients_df(spark, {"target": 9}), str(tmp_path))
    write_clustered(records, str(tmp_path))
    assert collect_row_counts(
        read_clustered(spark, str(tmp_path))
    ) == collect_row_counts(records)


def test_clustered_layout_enables_data_skipping(spark, sample_tables, tmp_path):
    many_files_conf = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, many_files_conf):
        write_clustered(read_patients(spark, sample_tables), str(tmp_path))
    dataset = ds.dataset(tmp_path, partitioning="hive")
    age = ds.field("age")
    cholesterol = ds.field("cholesterol")
    predicates = [
        (age >= 60) & (age <= 64),
        cholesterol >= 300,
        ds.field("gender") == "Female",
        ds.field("target") == 1,
    ]
    for predicate in predicates:
        scanned_files = [
            file
            for file in dataset.get_fragments(predicate)
            if file.split_by_row_group(predicate, dataset.schema)
        ]
        assert 0 < len(scanned_files) < 0.6 * len(dataset.files), predicate
