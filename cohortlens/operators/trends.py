"""Population trends: prevalence, incidence, risk level transitions, follow-up and survival."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.columns import explode_rows
from cohortlens.functions.measures import has_disease, ratio
from cohortlens.functions.risk import risk_level
from cohortlens.operators.personal import risk_progress
from cohortlens.operators.tallies import (
    COUNT_METRICS,
    disease_rate_by,
    aggregate_metrics,
)
from cohortlens.operators.visits import build_disease_free_cohort, filter_valid_visits

GRAINS = ("year", "quarter", "month")

_DAYS_PER_YEAR = 365.25


def with_rate_change(rates: DataFrame, series_col: str, period_col: str) -> DataFrame:
    """Add a ``change`` column: the disease rate minus that of the previous available period in the series."""
    previous_rate = F.lag("disease_fraction").over(
        Window.partitionBy(series_col).orderBy(period_col)
    )
    return rates.withColumn("change", F.col("disease_fraction") - previous_rate)


def prevalence_over_time(
    patients: DataFrame, grains: Sequence[str] = GRAINS
) -> DataFrame:
    """Compute the disease rate by calendar period of the examination date, at each of the given grains."""
    if not grains or not set(grains) <= set(GRAINS):
        raise ValueError(f"grains must be among {GRAINS}, not {grains}")
    daily_counts = aggregate_metrics(
        patients.filter(F.isnotnull("observed_on")), ["observed_on"]
    )
    periods = explode_rows(
        {"grain": grain, "period_start": F.trunc("observed_on", grain)}
        for grain in grains
    )
    rates = disease_rate_by(
        daily_counts.select(periods, *COUNT_METRICS), "grain", "period_start"
    )
    return with_rate_change(rates, "grain", "period_start")


def risk_transitions(patients: DataFrame) -> DataFrame:
    """Compute the frequency of each risk level transition between consecutive visits."""
    transitions = (
        risk_progress(patients)
        .filter(F.isnotnull("previous_patient_id"))
        .groupBy(
            F.col("previous_risk_level").alias("from_level"),
            F.col("risk_level").alias("to_level"),
        )
        .agg(
            F.count("*").alias("transition_count"),
            F.count_distinct("subject_id").alias("subject_count"),
            F.sum("days_since_previous").alias("days"),
        )
    )
    count = F.col("transition_count")
    from_level_total = F.sum(count).over(Window.partitionBy("from_level"))
    return transitions.withColumns(
        {"fraction": count / from_level_total, "avg_days": F.col("days") / count}
    ).drop("days")


def cohort_follow_up(patients: DataFrame) -> DataFrame:
    """Count the subjects seen and diagnosed in each follow-up year, by entry-year cohort."""
    person_years = (
        filter_valid_visits(patients)
        .groupBy("subject_id", F.year("observed_on").alias("year"))
        .agg(F.bool_or(has_disease()).alias("ill"))
    )
    subject_window = Window.partitionBy("subject_id")
    year = F.col("year")
    cohort_years = person_years.withColumns(
        {
            "entry_year": F.min(year).over(subject_window),
            "diagnosis_year": F.min(F.when(F.col("ill"), year)).over(subject_window),
        }
    )
    counts = cohort_years.groupBy(
        "entry_year", (year - F.col("entry_year")).alias("years_since")
    ).agg(
        F.count("*").alias("subjects_seen"),
        F.count_if("ill").alias("subjects_with_disease"),
        F.count_if(year == F.col("diagnosis_year")).alias("newly_diagnosed"),
    )
    cumulative_window = Window.partitionBy("entry_year").orderBy("years_since")
    return counts.select(
        "entry_year",
        "years_since",
        F.first("subjects_seen").over(cumulative_window).alias("cohort_size"),
        "subjects_seen",
        "subjects_with_disease",
        F.sum("newly_diagnosed").over(cumulative_window).alias("diagnosed_so_far"),
    )


def disease_free_survival(patients: DataFrame) -> DataFrame:
    """Compute Kaplan-Meier curves of time to first diagnosis, by risk level at the first visit.

    The curves are computed from one aggregated row per risk level and follow-up day, not per subject.
    """
    exit_counts = (
        build_disease_free_cohort(patients, ["cholesterol", "resting_bp"])
        .groupBy(risk_level(), "days")
        .agg(F.count("*").alias("exits"), F.count_if("onset").alias("onsets"))
    )
    level_window = Window.partitionBy("risk_level")
    at_risk = F.sum("exits").over(level_window.orderBy(F.desc("days")))
    event_table = exit_counts.select(
        "risk_level", "days", at_risk.alias("at_risk"), "onsets"
    ).filter(F.col("onsets") > 0)
    survival = F.product(1 - F.col("onsets") / F.col("at_risk")).over(
        level_window.orderBy("days")
    )
    return event_table.withColumn("survival", survival)


def disease_incidence(patients: DataFrame) -> DataFrame:
    """Compute new diagnoses per 1,000 disease-free person-years, by calendar year and baseline risk level.

    Prevalence also depends on who is examined, whereas incidence counts only subjects diagnosed during
    follow-up. Each subject's time at risk is split across the calendar years it spans.
    """
    start_date = F.col("first_on")
    end_date = F.date_add("first_on", "days")
    year = F.col("year")
    year_start = F.make_date(year, F.lit(1), F.lit(1))
    days_at_risk = F.datediff(
        F.least(end_date, F.add_months(year_start, 12)),
        F.greatest(start_date, year_start),
    )
    yearly_totals = (
        build_disease_free_cohort(patients, ["cholesterol", "resting_bp"])
        .withColumn("year", F.explode(F.sequence(F.year(start_date), F.year(end_date))))
        .groupBy("year", risk_level())
        .agg(
            F.count("*").alias("subject_count"),
            (F.sum(days_at_risk) / _DAYS_PER_YEAR).alias("person_years"),
            F.count_if(F.col("onset") & (year == F.year(end_date))).alias("onsets"),
        )
    )
    return yearly_totals.withColumn(
        "rate_per_1000", 1000 * ratio("onsets", "person_years")
    )
