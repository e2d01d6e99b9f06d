"""Test operator parameters and edge cases not covered by the SQL comparison tests."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cohortlens.functions.categories import age_group
from cohortlens.operators import (
    analyses,
    associations,
    charts,
    cohorts,
    personal,
    profiling,
    regions,
    segments,
)
from cohortlens.operators.cohorts import Cohort
from cohortlens.operators.prevention import prevention_priorities
from cohortlens.operators.tallies import disease_rate_by
from cohortlens.operators.trends import (
    disease_free_survival,
    disease_incidence,
    prevalence_over_time,
)
from cohortlens.runtime import create_local_df
from cohortlens.schema import GEOGRAPHY
from cohortlens.sources.tables import read_patients
from tests.rows import collect_row_counts, column, make_patients_df


@pytest.mark.parametrize(
    ("cohort", "kept"),
    [
        (Cohort(), [1, 2, 3]),
        (Cohort(cholesterol=(None, None)), [1, 2, 3]),
        (Cohort(cholesterol=(100, None)), [2]),
        (Cohort(cholesterol=(None, 100)), [1, 2]),
        (Cohort(cholesterol=(100, 0)), []),
        (Cohort(disease_status=0), [1, 2]),
        (Cohort(risk_levels=[]), []),
    ],
)
def test_cohort_filters_apply_only_when_set(spark, cohort, kept):
    records = make_patients_df(
        spark,
        {"cholesterol": 0},
        {"cholesterol": 100},
        {"cholesterol": None, "target": 1},
    )
    assert (
        column(cohorts.select_cohort(records, cohort), "patient_id", "patient_id")
        == kept
    )


def test_duplicate_marks_do_not_duplicate_records(spark):
    records = make_patients_df(
        spark, {"age": 30}, {"age": 45}, {"age": 45, "thal": None}
    )
    mark_rows = [("40-50", None), ("40-50", None), ("Under 40", 3)]
    marks_df = create_local_df(spark, mark_rows, "age_group string, thal int")
    selected_df = cohorts.filter_by_marks(records, marks_df, [age_group(), "thal"])
    assert column(selected_df, "patient_id", "patient_id") == [1, 3]


def test_rates_from_cube_match_rates_from_records(spark, odd_tables):
    records = read_patients(spark, odd_tables)
    finest_grain_df = analyses.cohort_cube(records, ["thal", "gender"]).filter(
        "grouping_id = 0"
    )
    assert collect_row_counts(
        disease_rate_by(finest_grain_df, "thal")
    ) == collect_row_counts(disease_rate_by(records, "thal"))


def test_counts_unique_key_and_required_field_violations(spark):
    records = make_patients_df(
        spark,
        {},
        {"patient_id": 1},
        {"patient_id": None},
        {"age": None, "gender": None},
    )
    violations = dict(
        profiling.check_domains(records).filter("violations > 0").collect()
    )
    assert violations == {"unique_key": 1, "required_fields": 2}


def test_trend_line_requires_two_points(spark):
    trend_df = charts.disease_trend_line(
        make_patients_df(spark, {"gender": "Female"}, {"age": 30}, {"age": 40})
    )
    assert set(collect_row_counts(trend_df)) == {
        ("Female", None, None, None, 1),
        ("Male", 0.0, 0.0, 1.0, 2),
    }


def test_correlations_handle_large_means_and_constant_columns(spark):
    records = make_patients_df(
        spark, *({"age": 2**31 - n, "cholesterol": n - 2**31} for n in range(1, 50))
    )
    correlations = {
        (a, b): r for a, b, _, r in associations.factor_correlations(records).collect()
    }
    assert correlations.pop(("age", "cholesterol")) == pytest.approx(-1)
    assert set(correlations.values()) == {None}


def test_campaign_list_includes_segment_exactly_at_threshold(spark):
    unknown_smoking = [
        {"smoker": None, "target": int(n < 3), "subject_id": n} for n in range(10)
    ]
    others = [{"target": int(n < 11), "subject_id": n} for n in range(10, 20)]
    campaign_df = segments.campaign_list(
        make_patients_df(spark, *unknown_smoking, *others)
    )
    assert column(campaign_df, "subject_id", "subject_id") == [*range(3, 10)]


def test_benchmark_comparison_accepts_custom_limits(spark):
    comparison_df = personal.benchmark_comparison(
        make_patients_df(spark, {}), {"max_heart_rate": 150}
    )
    assert comparison_df.collect() == [(1, "max_heart_rate", 150.0, 150.0, 0.0, False)]


def test_region_is_resolved_as_of_observation_date(spark):
    addresses = [
        (1, "B", date(2020, 1, 1)),
        (1, "A", date(2020, 1, 1)),
        (1, None, date(2021, 1, 2)),
    ]
    records = make_patients_df(
        spark, *({"observed_on": date(year, 1, 1)} for year in range(2019, 2023))
    )
    trends_df = regions.regional_trends(
        records, create_local_df(spark, addresses, GEOGRAPHY.toDDL())
    )
    assert column(trends_df, "region", "year") == [None, "A", "A", None]


def test_region_join_does_not_fan_out_on_null_keys_or_duplicates(spark):
    day, next_day = date(2020, 1, 1), date(2020, 1, 2)
    addresses = [
        (None, "A", day),
        (0, "B", day),
        (1, "C", None),
        (2, None, day),
        (2, "D", day),
        (2, "D", day),
    ]
    addresses += [(3, "", date(1969, 1, 1)), (3, "E", next_day)]
    visits = [
        {"subject_id": subject_id, "patient_id": 1}
        for subject_id in (None, 0, 1, 2, 2, 3, 4)
    ]
    records = make_patients_df(
        spark,
        *visits,
        {"subject_id": 2, "observed_on": None},
        {"subject_id": 2, "target": None}
    )
    trends_df = regions.regional_trends(
        records, create_local_df(spark, addresses, GEOGRAPHY.toDDL())
    )
    assert dict(trends_df.select("region", "patient_count").collect()) == {
        None: 3,
        "B": 1,
        "D": 3,
        "": 1,
    }
    assert regions.regional_trends(
        records, create_local_df(spark, [], GEOGRAPHY.toDDL())
    ).collect() == [(None, 2020, 8, 0, 0, None)]


def test_survival_curve_matches_hand_computed_values(spark):
    outcomes = [(11, 1), (11, 0), (21, 1), (31, 0)]
    first_visits = [{"subject_id": subject_id} for subject_id in range(4)]
    last_visits = [
        {"subject_id": subject_id, "observed_on": date(2020, 1, day), "target": target}
        for subject_id, (day, target) in enumerate(outcomes)
    ]
    curve_df = disease_free_survival(
        make_patients_df(spark, *first_visits, *last_visits)
    ).drop("risk_level")
    assert sorted(curve_df.collect()) == [(10, 4, 1, 0.75), (20, 2, 1, 0.375)]


def test_time_at_risk_is_split_by_calendar_year(spark):
    records = make_patients_df(
        spark,
        {"observed_on": date(2019, 12, 22)},
        {"observed_on": date(2021, 1, 6), "target": 1},
    )
    incidence_df = disease_incidence(records).select(
        "year", F.round(F.col("person_years") * 365.25), "onsets"
    )
    assert sorted(incidence_df.collect()) == [
        (2019, 10, 0),
        (2020, 366, 0),
        (2021, 5, 1),
    ]


def test_rejects_unsupported_period_and_funnel_without_filters(spark):
    with pytest.raises(ValueError):
        prevalence_over_time(make_patients_df(spark, {}), ["decade"])
    with pytest.raises(ValueError):
        cohorts.filter_funnel(make_patients_df(spark, {}), Cohort())


def test_high_risk_patients_are_subset_of_high_risk_level(spark, odd_tables):
    high_risk_df = analyses.high_risk_patients(read_patients(spark, odd_tables))
    assert collect_row_counts(
        cohorts.filter_risk_level(high_risk_df, ["High Risk"])
    ) == collect_row_counts(high_risk_df.filter(F.col("age") > 50))


def test_records_with_count_columns_are_not_treated_as_preaggregated(spark):
    records = make_patients_df(spark, {}, {"target": 1}).selectExpr(
        "*", "9 AS patient_count", "9 AS disease_count"
    )
    assert disease_rate_by(records).collect() == [(2, 1, 0.5)]


def test_story_findings_include_smoking_and_bmi(spark):
    obese_smoker = {"smoker": 1, "bmi": Decimal("31.0")}
    diseased = {"target": 1}
    records = make_patients_df(
        spark,
        *[obese_smoker | diseased] * 30,
        *[obese_smoker] * 10,
        *[diseased] * 10,
        *[{}] * 30
    )
    findings_df = charts.story_findings(records).select(
        "dimension", "level", "excess_cases"
    )
    assert findings_df.collect() == [("bmi_category", "Obese", 20), ("smoker", "1", 20)]


def test_population_coverage_includes_unexamined_residents(spark):
    addresses = [
        (1, "North", date(2019, 1, 1)),
        (1, "South", date(2021, 12, 31)),
        (2, "North", date(2020, 6, 1)),
    ]
    records = make_patients_df(
        spark,
        {"target": 1},
        {"target": 0},
        {"subject_id": None, "observed_on": date(2021, 1, 1)},
    )
    coverage_df = regions.population_coverage(
        records, create_local_df(spark, addresses, GEOGRAPHY.toDDL())
    )
    assert sorted(coverage_df.collect()) == [
        ("North", 2020, 2, 1, 1, 1, 0.5, 500),
        ("North", 2021, 1, 0, 1, 0, 0, 0),
        ("South", 2021, 1, 0, 0, 1, 0, 1000),
    ]


def test_excess_cases_are_stratified_by_age(spark):
    """Older smokers have one excess case over same-age non-smokers. The young smoker has no comparison group."""
    outcomes = [
        (70, 1, 1),
        (70, 1, 1),
        (70, 0, 1),
        (70, 0, 0),
        (30, 1, 1),
        (30, None, 0),
    ]
    records = make_patients_df(
        spark, *(dict(zip(["age", "smoker", "target"], values)) for values in outcomes)
    )
    priorities_df = prevention_priorities(
        records, create_local_df(spark, [], GEOGRAPHY.toDDL())
    ).filter("priority <= 2")
    assert sorted(priorities_df.drop("region").collect()) == [
        (scope, *expected)
        for scope in ("all", "region")
        for expected in [("obese", 0, 0, 0, 2), ("smoker", 3, 3, 1, 1)]
    ]
