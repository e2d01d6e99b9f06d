"""Test the physical plan properties that determine whether a query scales to large tables."""

import inspect
import re

import pytest

from cohortlens.queries import models
from cohortlens.queries.catalog import named_queries
from cohortlens.runtime import settings

QUERIES = named_queries()
READ_ONLY_QUERIES = [
    name
    for name, query in QUERIES.items()
    if "output_dir" not in inspect.signature(query).parameters
    and query.__module__ != models.__name__
]


@pytest.fixture
def plan_of(spark, small_tables, capsys):
    """Return a function that captures a query's physical plan as if all tables were too large to auto-broadcast."""

    def explain(name: str) -> str:
        large_table_conf = {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "10000",
        }
        with settings(spark, large_table_conf):
            QUERIES[name](spark, small_tables).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", READ_ONLY_QUERIES)
def test_plan_has_no_python_udfs_cross_joins_or_unpartitioned_windows(plan_of, name):
    plan = plan_of(name)
    assert not re.search("Python|Pandas|Arrow|CartesianProduct|NestedLoopJoin", plan)
    single_partition_inputs = re.findall(r"Exchange SinglePartition.*\n(.*)", plan)
    assert all(
        re.search(r"Aggregate\(keys?=\[\]|LocalLimit", node)
        for node in single_partition_inputs
    )


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        (
            "high_risk_patients",
            [
                "GreaterThan(cholesterol,240)",
                "GreaterThan(resting_bp,140)",
                "GreaterThan(age,50)",
            ],
        ),
        ("cholesterol_by_age_gender", ["GreaterThan(cholesterol,0)"]),
        ("preview_rows", ["LessThanOrEqual(patient_id,"]),
        (
            "select_cohort",
            ["LessThanOrEqual(age,80)", "EqualTo(gender,Male)", "EqualTo(target,0)"],
        ),
    ],
)
def test_predicates_are_pushed_down(plan_of, name, pushed):
    plan = plan_of(name)
    assert all(predicate in plan for predicate in pushed)


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("disease_distribution", "target:int"),
        ("prevalence_by_chest_pain", "chest_pain_type:int,target:int"),
        ("kpi_summary", "age:int,resting_bp:int,cholesterol:int,target:int"),
    ],
)
def test_scans_prune_unused_columns(plan_of, name, columns):
    assert re.findall("ReadSchema: struct<(.*)>", plan_of(name)) == [columns]


@pytest.mark.parametrize(
    "name",
    ["master_extract", "calculated_fields", "benchmark_comparison", "peer_percentiles"],
)
def test_row_level_queries_do_not_shuffle_records(plan_of, name):
    assert not re.search(r"\bExchange", plan_of(name))


@pytest.mark.parametrize(
    "name",
    [
        "cohort_cube",
        "cross_filter",
        "factor_correlations",
        "filter_funnel",
        "gender_share",
        "measure_quartiles",
        "prevalence_over_time",
        "prevention_priorities",
        "regional_prevalence",
        "regional_trends",
        "risk_factor_combinations",
        "risk_factor_odds",
        "saved_filter_kpis",
        "story_scenes",
    ],
)
def test_summaries_scan_records_once(plan_of, name):
    assert len(re.findall(r"FileScan .*patients\.parquet", plan_of(name))) == 1


@pytest.mark.parametrize(
    "name", ["regional_prevalence", "regional_trends", "age_standardized_prevalence"]
)
def test_address_history_join_does_not_force_broadcast(plan_of, name):
    assert "Broadcast" not in plan_of(name)


@pytest.mark.parametrize(
    ("name", "tables"),
    [
        ("regional_prevalence", 2),
        ("age_standardized_prevalence", 2),
        ("risk_progress", 1),
    ],
)
def test_each_table_is_shuffled_by_subject_id_once(plan_of, name, tables):
    assert (
        len(re.findall(r"Exchange hashpartitioning\([^)]*subject_id", plan_of(name)))
        == tables
    )


def test_regional_trends_shuffle_records_once(plan_of):
    plan_above_scan, _ = plan_of("regional_trends").split("patients.parquet")
    assert (
        len(re.findall(r"Exchange hashpartitioning\([^)]*subject_id", plan_above_scan))
        == 1
    )


@pytest.mark.parametrize(
    "name",
    [
        "cholesterol_by_age_gender",
        "heart_rate_by_decade",
        "prevalence_by_chest_pain",
        "statistics_extract",
    ],
)
def test_sorted_summaries_shuffle_once(plan_of, name):
    assert len(re.findall(r"\bExchange", plan_of(name))) == 1
