"""Build the four extracts that dashboards read instead of the base table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.categories import (
    age_decade,
    age_group,
    bp_category,
    chest_pain_category,
    cholesterol_category,
)
from cohortlens.functions.measures import rounded_mean
from cohortlens.operators.tallies import (
    COUNT_METRICS,
    metrics_for_means,
    sorted_groups,
    aggregate_metrics,
)
from cohortlens.schema import FIELDS

STATISTICS_KEYS = ("gender", "age_decade")
STATISTICS_METRICS = (
    *COUNT_METRICS,
    *metrics_for_means("cholesterol", "bp", "heart_rate"),
)


def outcome() -> Column:
    """Return ``target`` aliased as ``has_disease``, the name used by extracts and charts."""
    return F.col("target").alias("has_disease")


def demographics_extract(patients: DataFrame) -> DataFrame:
    """Select each record's age, gender, age group and outcome."""
    return patients.select("patient_id", "age", "gender", age_group(), outcome())


def risk_factors_extract(patients: DataFrame) -> DataFrame:
    """Select each record's risk measures, flags, chest pain category and outcome."""
    measure_cols = ["cholesterol", "resting_bp", "max_heart_rate"]
    flag_cols = ["fasting_blood_sugar", "exercise_induced_angina"]
    return patients.select(
        "patient_id",
        "age",
        "gender",
        *measure_cols,
        *flag_cols,
        chest_pain_category(),
        outcome(),
    )


def master_extract(patients: DataFrame) -> DataFrame:
    """Every clinical field of each record, with its age, cholesterol and blood pressure labels."""
    fields = [outcome() if field == "target" else field for field in FIELDS]
    return patients.select(
        "patient_id", *fields, age_group(), cholesterol_category(), bp_category()
    )


def aggregate_statistics(patients: DataFrame) -> DataFrame:
    """Aggregate the additive metrics for the statistics extract."""
    return aggregate_metrics(patients, ["gender", age_decade()], STATISTICS_METRICS)


def format_statistics(totals: DataFrame) -> DataFrame:
    """Format aggregated statistics as extract rows, sorted by age decade and gender."""
    return totals.select(
        *STATISTICS_KEYS,
        F.col("patient_count").alias("total_patients"),
        "disease_count",
        *(
            rounded_mean(name, 2).alias(f"avg_{name}")
            for name in ("cholesterol", "bp", "heart_rate")
        ),
    ).transform(sorted_groups, "age_decade", "gender")


def statistics_extract(patients: DataFrame) -> DataFrame:
    """Compute record counts, disease counts and mean readings (including zeros) by gender and age decade."""
    return format_statistics(aggregate_statistics(patients))


EXTRACTS = {
    "demographics": demographics_extract,
    "risk_factors": risk_factors_extract,
    "statistics": statistics_extract,
    "master": master_extract,
}
