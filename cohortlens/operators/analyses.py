"""The seven standard analyses, the KPI summary and the cohort cube."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.categories import age_decade, age_group
from cohortlens.functions.columns import ColumnOrName
from cohortlens.functions.measures import percentage, rounded_mean
from cohortlens.functions.risk import on_high_risk_list, risk_level
from cohortlens.operators.tallies import (
    COUNT_METRICS,
    build_agg_exprs,
    is_aggregated,
    metrics_for_means,
    share_of_total,
    sorted_groups,
    aggregate_metrics,
)

# Columns included in record-level listings.
LISTED_COLUMNS = (
    "patient_id",
    "age",
    "gender",
    "cholesterol",
    "resting_bp",
    "max_heart_rate",
    "target",
)

KPI_TOTALS = (*COUNT_METRICS, *metrics_for_means("age"), "high_risk_count")
_HEART_RATE_TOTALS = (
    *metrics_for_means("heart_rate"),
    "heart_rate_min",
    "heart_rate_max",
)


def disease_distribution(patients: DataFrame) -> DataFrame:
    """Count records with and without disease, with each group's percentage of the total."""
    return share_of_total(patients, "target")


def cholesterol_by_age_gender(patients: DataFrame) -> DataFrame:
    """Compute mean cholesterol by age group and gender, over the records in which it was measured."""
    df = (
        patients
        if is_aggregated(patients)
        else patients.filter(F.col("cholesterol") > 0)
    )
    return (
        aggregate_metrics(
            df, [age_group(), "gender"], metrics_for_means("measured_cholesterol")
        )
        .select(
            "age_group",
            "gender",
            rounded_mean("measured_cholesterol", 4).alias("avg_cholesterol"),
            F.col("measured_cholesterol_count").alias("patient_count"),
        )
        .filter(F.col("patient_count") > 0)
        .transform(sorted_groups, "age_group", "gender")
    )


def high_risk_patients(patients: DataFrame) -> DataFrame:
    """Every record with high cholesterol and high blood pressure past the age of 50, oldest first."""
    return (
        patients.filter(on_high_risk_list())
        .select(*LISTED_COLUMNS)
        .orderBy(F.desc("age"), "patient_id")
    )


def prevalence_by_chest_pain(patients: DataFrame) -> DataFrame:
    """Rank chest pain types by their disease rate, as a percentage."""
    return (
        aggregate_metrics(patients, ["chest_pain_type"])
        .select(
            "chest_pain_type",
            F.col("patient_count").alias("total_patients"),
            F.col("disease_count").alias("with_disease"),
            percentage("disease_count", "patient_count").alias("disease_rate"),
        )
        .transform(sorted_groups, F.desc("disease_rate"), "chest_pain_type")
    )


def angina_by_gender(patients: DataFrame) -> DataFrame:
    """Compute mean age, record count and case count by exercise-induced angina and gender."""
    keys = ["exercise_induced_angina", "gender"]
    aggregated = aggregate_metrics(
        patients, keys, [*COUNT_METRICS, *metrics_for_means("age")]
    )
    return aggregated.select(
        *keys, rounded_mean("age", 4).alias("avg_age"), *COUNT_METRICS
    )


def heart_rate_by_decade(patients: DataFrame) -> DataFrame:
    """Compute the mean, minimum and maximum peak heart rate for each decade of age."""
    return (
        aggregate_metrics(
            patients, [age_decade()], ["patient_count", *_HEART_RATE_TOTALS]
        )
        .select(
            "age_decade",
            rounded_mean("heart_rate", 4).alias("avg_max_hr"),
            F.col("heart_rate_min").alias("min_max_hr"),
            F.col("heart_rate_max").alias("max_max_hr"),
            "patient_count",
        )
        .transform(sorted_groups, "age_decade")
    )


def risk_factor_crosstab(patients: DataFrame) -> DataFrame:
    """Compute record and case counts and mean cholesterol (zeros included) by blood sugar and exercise angina."""
    keys = ["fasting_blood_sugar", "exercise_induced_angina"]
    aggregated = aggregate_metrics(
        patients, keys, [*COUNT_METRICS, *metrics_for_means("cholesterol")]
    )
    return aggregated.select(
        *keys, *COUNT_METRICS, rounded_mean("cholesterol", 2).alias("avg_cholesterol")
    )


GROUPED_ANALYSES = {
    "disease_distribution": disease_distribution,
    "cholesterol_by_age_gender": cholesterol_by_age_gender,
    "prevalence_by_chest_pain": prevalence_by_chest_pain,
    "angina_by_gender": angina_by_gender,
    "heart_rate_by_decade": heart_rate_by_decade,
    "risk_factor_crosstab": risk_factor_crosstab,
}


def aggregate_for_analyses(patients: DataFrame) -> DataFrame:
    """Pre-aggregate the records so that all grouped analyses can share a single scan."""
    keys = [
        "age",
        "gender",
        "target",
        "chest_pain_type",
        "fasting_blood_sugar",
        "exercise_induced_angina",
    ]
    metrics = [
        *COUNT_METRICS,
        *metrics_for_means("age", "cholesterol", "measured_cholesterol"),
        *_HEART_RATE_TOTALS,
    ]
    return aggregate_metrics(patients, keys, metrics)


def kpi_columns() -> list[Column]:
    """Return the four KPI columns for a DataFrame aggregated with ``KPI_TOTALS``."""
    return [
        F.col("patient_count").alias("total_patients"),
        percentage("disease_count", "patient_count", 1).alias("disease_prevalence"),
        rounded_mean("age", 1).alias("avg_age"),
        F.col("high_risk_count").alias("high_risk_patients"),
    ]


def kpi_summary(patients: DataFrame) -> DataFrame:
    """Return one row with record count, prevalence, mean age and high-risk count. Supports streaming DataFrames."""
    return aggregate_metrics(patients, [], KPI_TOTALS).select(*kpi_columns())


def cohort_cube(
    patients: DataFrame, dimensions: Sequence[ColumnOrName] | None = None
) -> DataFrame:
    """Compute counts and sums for every subset of the dimensions: by default age group, gender and risk level.

    ``grouping_id`` has a bit set for each rolled-up dimension, with the first as the most significant bit.
    The cube is built from the finest-grained aggregate, so raw records are never duplicated per grouping set.
    """
    dimensions = dimensions or [age_group(), "gender", risk_level()]
    metrics = [*COUNT_METRICS, "age_sum", *metrics_for_means("cholesterol", "bp")]
    aggregated = aggregate_metrics(patients, dimensions, metrics)
    dimension_names = aggregated.columns[: len(dimensions)]
    cube = aggregated.cube(*dimension_names).agg(
        F.grouping_id().cast("int").alias("grouping_id"),
        *build_agg_exprs(aggregated, metrics)
    )
    return cube.select("grouping_id", *dimension_names, *metrics)
