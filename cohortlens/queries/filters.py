"""Dashboard filters applied with typical settings."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from cohortlens.functions.risk import HIGH_RISK, MEDIUM_RISK, risk_level
from cohortlens.operators import cohorts
from cohortlens.operators.analyses import LISTED_COLUMNS
from cohortlens.queries import sql_terms as sql
from cohortlens.sources.tables import read_patients, read_table

_AT_RISK = replace(cohorts.STANDARD_COHORT, risk_levels=(HIGH_RISK, MEDIUM_RISK))
_LISTING = (
    f"SELECT {', '.join(LISTED_COLUMNS)}, {sql.RISK_LEVEL} AS risk_level FROM patients"
)


def _select_listed_columns(records: DataFrame) -> DataFrame:
    return records.select(*LISTED_COLUMNS, risk_level())


def filter_age_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records with age between 20 and 80, inclusive."""
    return _select_listed_columns(
        cohorts.filter_age_range(read_patients(spark, data_dir))
    )


FILTER_AGE_RANGE_SQL = f"{_LISTING} WHERE age BETWEEN 20 AND 80"


def filter_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records for female patients."""
    return _select_listed_columns(
        cohorts.filter_gender(read_patients(spark, data_dir), "Female")
    )


FILTER_GENDER_SQL = f"{_LISTING} WHERE gender = 'Female'"


def filter_cholesterol_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records with cholesterol between 100 and 400, inclusive."""
    return _select_listed_columns(
        cohorts.filter_cholesterol_range(read_patients(spark, data_dir))
    )


FILTER_CHOLESTEROL_RANGE_SQL = f"{_LISTING} WHERE cholesterol BETWEEN 100 AND 400"


def filter_bp_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """The records with a resting blood pressure of 80 to 200."""
    return _select_listed_columns(
        cohorts.filter_bp_range(read_patients(spark, data_dir))
    )


FILTER_BP_RANGE_SQL = f"{_LISTING} WHERE resting_bp BETWEEN 80 AND 200"


def filter_disease_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records with a positive diagnosis."""
    return _select_listed_columns(
        cohorts.filter_disease_status(read_patients(spark, data_dir), 1)
    )


FILTER_DISEASE_STATUS_SQL = f"{_LISTING} WHERE target = 1"


def filter_risk_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records with a high risk level."""
    return _select_listed_columns(
        cohorts.filter_risk_level(read_patients(spark, data_dir), [HIGH_RISK])
    )


FILTER_RISK_LEVEL_SQL = f"{_LISTING} WHERE risk_level = 'High Risk'"


def select_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select medium- or high-risk male patients without disease, within the standard ranges."""
    cohort = replace(_AT_RISK, gender="Male", disease_status=0)
    return _select_listed_columns(
        cohorts.select_cohort(read_patients(spark, data_dir), cohort)
    )


SELECT_COHORT_SQL = f"""{_LISTING}
WHERE age BETWEEN 20 AND 80 AND gender = 'Male' AND cholesterol BETWEEN 100 AND 400
    AND resting_bp BETWEEN 80 AND 200 AND target = 0 AND risk_level <> 'Low Risk'"""


def filter_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records that pass each cohort filter, individually and cumulatively.

    The cohort is medium- or high-risk female patients with disease, within the standard ranges.
    """
    cohort = replace(_AT_RISK, gender="Female", disease_status=1)
    return cohorts.filter_funnel(read_patients(spark, data_dir), cohort)


_FUNNEL_STEPS = {
    "age": "age BETWEEN 20 AND 80",
    "gender": "gender = 'Female'",
    "cholesterol": "cholesterol BETWEEN 100 AND 400",
    "resting_bp": "resting_bp BETWEEN 80 AND 200",
    "disease_status": "target = 1",
    "risk_level": f"{sql.RISK_LEVEL} <> 'Low Risk'",
}

FILTER_FUNNEL_SQL = " UNION ALL ".join(
    f"""SELECT {step} AS step, '{name}' AS filter_name, count(*) FILTER ({condition}) AS kept_alone,
        count(*) FILTER ({" AND ".join(list(_FUNNEL_STEPS.values())[:step])}) AS kept_so_far FROM patients"""
    for step, (name, condition) in enumerate(_FUNNEL_STEPS.items(), start=1)
)


def cross_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute disease counts and rates by gender for each heatmap cross-filter selection."""
    return cohorts.cross_filter(
        read_patients(spark, data_dir), read_table(spark, data_dir, "chart_picks")
    )


CROSS_FILTER_SQL = f"""
SELECT selection_id, gender, {sql.RATES}
FROM (
    SELECT DISTINCT selection_id, patient_id, gender, target
    FROM patients JOIN chart_picks pick
        ON coalesce(pick.age_group = {sql.AGE_GROUP}, true)
        AND coalesce(pick.cholesterol_category = {sql.CHOLESTEROL_CATEGORY}, true))
GROUP BY ALL"""


def saved_filter_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four dashboard KPIs for each saved filter state."""
    filter_states_df = read_table(spark, data_dir, "filter_states")
    return cohorts.saved_filter_kpis(read_patients(spark, data_dir), filter_states_df)


SAVED_FILTER_KPIS_SQL = f"""
SELECT state_id, {sql.KPIS}
FROM filter_states saved LEFT JOIN patients
    ON (age_min IS NULL OR age >= age_min) AND (age_max IS NULL OR age <= age_max)
    AND (cholesterol_min IS NULL OR cholesterol >= cholesterol_min)
    AND (cholesterol_max IS NULL OR cholesterol <= cholesterol_max)
    AND (bp_min IS NULL OR resting_bp >= bp_min) AND (bp_max IS NULL OR resting_bp <= bp_max)
    AND (saved.gender IS NULL OR patients.gender = saved.gender)
    AND (disease_status IS NULL OR target = disease_status)
    AND (risk_levels IS NULL OR list_contains(risk_levels, {sql.RISK_LEVEL}))
GROUP BY ALL"""
