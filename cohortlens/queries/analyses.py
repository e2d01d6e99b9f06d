"""Standard analyses and summaries of the patients table."""

from pyspark.sql import DataFrame, SparkSession

from cohortlens.functions.categories import age_category
from cohortlens.functions.risk import risk_level
from cohortlens.operators import analyses, tallies
from cohortlens.plans import publishing
from cohortlens.queries import sql_terms as sql
from cohortlens.queries.outputs import resolve_output_dir
from cohortlens.sources.tables import read_patients


def disease_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of records with and without disease."""
    return analyses.disease_distribution(read_patients(spark, data_dir))


DISEASE_DISTRIBUTION_SQL = f"""
SELECT target, count(*) AS patient_count, {sql.percent_of("sum(count(*)) OVER ()")} AS percentage
FROM patients GROUP BY 1"""


def cholesterol_by_age_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean cholesterol by age group and gender, excluding null and non-positive values."""
    return analyses.cholesterol_by_age_gender(read_patients(spark, data_dir))


CHOLESTEROL_BY_AGE_GENDER_SQL = f"""
SELECT {sql.AGE_GROUP} AS age_group, gender, {sql.mean("cholesterol", 4)} AS avg_cholesterol,
    count(*) AS patient_count
FROM patients WHERE cholesterol > 0 GROUP BY ALL ORDER BY 1, 2"""


def high_risk_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records that meet the high-risk list criteria, ordered by age descending."""
    return analyses.high_risk_patients(read_patients(spark, data_dir))


HIGH_RISK_PATIENTS_SQL = f"""
SELECT {", ".join(analyses.LISTED_COLUMNS)} FROM patients
WHERE {sql.ON_HIGH_RISK_LIST} ORDER BY age DESC, patient_id"""


def prevalence_by_chest_pain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank chest pain types by disease rate."""
    return analyses.prevalence_by_chest_pain(read_patients(spark, data_dir))


PREVALENCE_BY_CHEST_PAIN_SQL = f"""
SELECT chest_pain_type, count(*) AS total_patients, {sql.CASE_COUNT} AS with_disease,
    {sql.rounded_ratio(f"100 * {sql.CASE_COUNT}", "count(*)", 2)} AS disease_rate
FROM patients GROUP BY ALL ORDER BY 4 DESC, 1 NULLS FIRST"""


def angina_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean age and case counts by exercise-induced angina and gender."""
    return analyses.angina_by_gender(read_patients(spark, data_dir))


ANGINA_BY_GENDER_SQL = f"""
SELECT exercise_induced_angina, gender, {sql.mean("age", 4)} AS avg_age, {sql.COUNTS}
FROM patients GROUP BY ALL"""


def heart_rate_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize maximum heart rate by age decade."""
    return analyses.heart_rate_by_decade(read_patients(spark, data_dir))


HEART_RATE_BY_DECADE_SQL = f"""
SELECT {sql.AGE_DECADE} AS age_decade, {sql.mean("max_heart_rate", 4)} AS avg_max_hr,
    min(max_heart_rate) AS min_max_hr, max(max_heart_rate) AS max_max_hr, count(*) AS patient_count
FROM patients GROUP BY ALL ORDER BY 1"""


def risk_factor_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute case counts and mean cholesterol by elevated fasting blood sugar and exercise-induced angina."""
    return analyses.risk_factor_crosstab(read_patients(spark, data_dir))


RISK_FACTOR_CROSSTAB_SQL = f"""
SELECT fasting_blood_sugar, exercise_induced_angina, {sql.COUNTS},
    {sql.mean("cholesterol", 2)} AS avg_cholesterol
FROM patients GROUP BY ALL"""


def analysis_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all seven standard analyses and return the row count and number of records covered for each."""
    return publishing.analysis_report(
        read_patients(spark, data_dir), resolve_output_dir(spark, output_dir)
    )


ANALYSIS_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS analysis, count(*) AS row_count,
        coalesce(sum({record_count_expr}), 0)::BIGINT AS records_covered FROM ({query})"""
    for name, query, record_count_expr in [
        ("disease_distribution", DISEASE_DISTRIBUTION_SQL, "patient_count"),
        ("cholesterol_by_age_gender", CHOLESTEROL_BY_AGE_GENDER_SQL, "patient_count"),
        ("high_risk_patients", HIGH_RISK_PATIENTS_SQL, "1"),
        ("prevalence_by_chest_pain", PREVALENCE_BY_CHEST_PAIN_SQL, "total_patients"),
        ("angina_by_gender", ANGINA_BY_GENDER_SQL, "patient_count"),
        ("heart_rate_by_decade", HEART_RATE_BY_DECADE_SQL, "patient_count"),
        ("risk_factor_crosstab", RISK_FACTOR_CROSSTAB_SQL, "patient_count"),
    ]
)


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four dashboard KPIs."""
    return analyses.kpi_summary(read_patients(spark, data_dir))


KPI_SUMMARY_SQL = f"SELECT {sql.KPIS} FROM patients"


def disease_rate_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the disease rate by age category, gender and risk level."""
    return tallies.disease_rate_by(
        read_patients(spark, data_dir), age_category(), "gender", risk_level()
    )


DISEASE_RATE_BY_SQL = f"""
SELECT {sql.AGE_CATEGORY} AS age_category, gender, {sql.RISK_LEVEL} AS risk_level, {sql.RATES}
FROM patients GROUP BY ALL"""


def cohort_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of counts and sums over age group, gender and risk level."""
    return analyses.cohort_cube(read_patients(spark, data_dir))


COHORT_CUBE_SQL = f"""
SELECT grouping(age_group, gender, risk_level)::INT AS grouping_id, age_group, gender, risk_level,
    {sql.COUNTS}, sum(age)::BIGINT AS age_sum,
    count(cholesterol) AS cholesterol_count, coalesce(sum(cholesterol), 0)::BIGINT AS cholesterol_sum,
    count(resting_bp) AS bp_count, coalesce(sum(resting_bp), 0)::BIGINT AS bp_sum
FROM (SELECT *, {sql.AGE_GROUP} AS age_group, {sql.RISK_LEVEL} AS risk_level FROM patients)
GROUP BY CUBE (age_group, gender, risk_level) HAVING count(*) > 0"""
