"""Test that the scenario job matches the standalone views while scanning the store fewer times."""

from datetime import date

import pytest

from cohortlens.operators.personal import benchmark_comparison, risk_progress
from cohortlens.operators.regions import regional_prevalence
from cohortlens.operators.segments import (
    high_risk_segments,
    aggregate_by_segment_and_day,
)
from cohortlens.operators.tallies import aggregate_metrics
from cohortlens.operators.trends import prevalence_over_time
from cohortlens.plans import scenarios
from cohortlens.schema import GEOGRAPHY
from cohortlens.sources.csv_files import scan_header_csv
from cohortlens.sources.tables import read_patients, read_table
from tests.rows import CSV_HEADER, collect_row_counts, line, make_patients_df, table


def assert_published_matches_standalone_views(records, geography_df, output_dir):
    views = {
        "high_risk_segments": high_risk_segments(records),
        "regional_prevalence": regional_prevalence(records, geography_df),
        "prevalence_over_time": prevalence_over_time(records),
        "benchmark_comparison": benchmark_comparison(records),
        "risk_progress": risk_progress(records),
    }
    for name, expected_df in views.items():
        published_df = records.sparkSession.read.parquet(f"{output_dir}/{name}")
        assert (published_df.dtypes, collect_row_counts(published_df)) == (
            expected_df.dtypes,
            collect_row_counts(expected_df),
        ), name


def test_load_to_scenarios_scans_store_five_times(spark, store, tmp_path, monkeypatch):
    scan_count = spark.sparkContext.accumulator(0)
    original_read = store.read

    def count_scan(batches):
        scan_count.add(1)
        yield from batches

    def spy_read(with_context):
        records = original_read(with_context)
        return records.coalesce(1).mapInArrow(count_scan, records.schema)

    monkeypatch.setattr(store, "read", spy_read)
    (tmp_path / "a.csv").write_text(
        f"{CSV_HEADER},subject_id,observed_on\n{line()},7,2020-01-01"
    )
    staged_df = scan_header_csv(spark, [f"{tmp_path}/a.csv"], ordered=True)
    scenarios.load_to_scenarios(
        staged_df, table(spark, GEOGRAPHY, []), store, f"{tmp_path}/views"
    )
    assert scan_count.value == 5


def test_published_views_match_standalone_views(spark, any_tables, tmp_path):
    records = read_patients(spark, any_tables)
    geography_df = read_table(spark, any_tables, "geography")
    scenarios.publish_scenarios(records, geography_df, str(tmp_path), records.count())
    assert_published_matches_standalone_views(records, geography_df, tmp_path)


def test_published_views_handle_null_keys_and_duplicate_records(spark, tmp_path):
    null_fields = dict.fromkeys(
        ["age", "gender", "bmi", "cholesterol", "smoker", "subject_id", "observed_on"]
    )
    records = make_patients_df(
        spark,
        *[null_fields | {"target": 1}] * 10,
        *[{"patient_id": 50}] * 10,
        {"target": None},
    )
    geography_df = table(spark, GEOGRAPHY, [])
    scenarios.publish_scenarios(records, geography_df, str(tmp_path))
    assert_published_matches_standalone_views(records, geography_df, tmp_path)


def test_days_and_segments_are_aggregated_separately(spark):
    visits = [
        {"age": age, "observed_on": date(2020, 1, day)}
        for age in (30, 45, 70)
        for day in range(1, 6)
    ]
    assert collect_row_counts(
        aggregate_by_segment_and_day(make_patients_df(spark, *visits)).select("is_day")
    ) == {(False,): 3, (True,): 5}


@pytest.mark.parametrize("min_size", [1, 10])
def test_high_risk_segments_accept_preaggregated_input(spark, odd_tables, min_size):
    records = read_patients(spark, odd_tables)
    aggregated_df = aggregate_metrics(
        records, ["age", "gender", "bmi", "cholesterol", "smoker"]
    )
    assert collect_row_counts(
        high_risk_segments(aggregated_df, min_size)
    ) == collect_row_counts(high_risk_segments(records, min_size))
