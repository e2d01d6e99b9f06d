"""Datasets for the dashboard charts and data story scenes."""

from pyspark.sql import DataFrame, SparkSession

from cohortlens.operators import charts
from cohortlens.plans import publishing
from cohortlens.queries import sql_terms as sql
from cohortlens.queries.outputs import resolve_output_dir
from cohortlens.sources.tables import read_patients, read_table

_CHOLESTEROL_BIN = "(floor(cholesterol / 20) * 20)::INT"


def prevalence_by_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records by age group and outcome for each gender filter option."""
    return charts.prevalence_by_age_group(read_patients(spark, data_dir))


PREVALENCE_BY_AGE_GROUP_SQL = f"""
SELECT gender AS gender_filter, {sql.AGE_GROUP} AS age_group, target AS has_disease, count(*) AS patient_count
FROM patients GROUP BY ROLLUP (gender), age_group, target"""


def cholesterol_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per cholesterol bin of width 20."""
    return charts.cholesterol_histogram(read_patients(spark, data_dir))


CHOLESTEROL_HISTOGRAM_SQL = f"""
SELECT {_CHOLESTEROL_BIN} AS bin_start, {sql.CHOLESTEROL_CATEGORY} AS cholesterol_category,
    count(*) AS patient_count
FROM patients GROUP BY ALL"""


def risk_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the disease rate by age group and cholesterol category."""
    return charts.risk_heatmap(read_patients(spark, data_dir))


RISK_HEATMAP_SQL = f"""
SELECT {sql.AGE_GROUP} AS age_group, {sql.CHOLESTEROL_CATEGORY} AS cholesterol_category, {sql.RATES}
FROM patients GROUP BY ALL"""


def gender_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of records by gender."""
    return charts.gender_share(read_patients(spark, data_dir))


GENDER_SHARE_SQL = f"""
SELECT gender, count(*) AS patient_count, {sql.percent_of("sum(count(*)) OVER ()")} AS percentage
FROM patients GROUP BY 1"""


def disease_share_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of disease cases by gender."""
    return charts.disease_share_by_gender(read_patients(spark, data_dir))


DISEASE_SHARE_BY_GENDER_SQL = f"""
SELECT gender, count(*) AS disease_count, {sql.percent_of("sum(count(*)) OVER ()")} AS percentage
FROM patients WHERE target = 1 GROUP BY 1"""


def bp_heart_rate_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """One point of blood pressure against peak heart rate per record."""
    return charts.bp_heart_rate_scatter(read_patients(spark, data_dir))


BP_HEART_RATE_SCATTER_SQL = """
SELECT patient_id, resting_bp, max_heart_rate, target AS has_disease, age FROM patients"""


def bp_heart_rate_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the blood pressure vs. heart rate scatter plot into bins of width 10 on each axis."""
    return charts.bp_heart_rate_grid(read_patients(spark, data_dir))


BP_HEART_RATE_GRID_SQL = """
SELECT (floor(resting_bp / 10) * 10)::INT AS bp_start,
    (floor(max_heart_rate / 10) * 10)::INT AS heart_rate_start,
    target AS has_disease, count(*) AS patient_count, avg(age) AS avg_age
FROM patients WHERE resting_bp IS NOT NULL AND max_heart_rate IS NOT NULL GROUP BY ALL"""


def scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic, weighted sample of 1,000 points per outcome."""
    return charts.scatter_sample(read_patients(spark, data_dir))


def disease_count_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count disease cases by gender and age."""
    return charts.disease_count_by_age(read_patients(spark, data_dir))


DISEASE_COUNT_BY_AGE_SQL = (
    f"SELECT gender, age, {sql.CASE_COUNT} AS disease_count FROM patients GROUP BY ALL"
)


def disease_trend_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of case count on age for each gender."""
    return charts.disease_trend_line(read_patients(spark, data_dir))


DISEASE_TREND_LINE_SQL = f"""
SELECT gender, if(count(*) > 1, regr_slope(disease_count, age), NULL) AS slope,
    if(count(*) > 1, regr_intercept(disease_count, age), NULL) AS intercept,
    if(count(*) > 1, regr_r2(disease_count, age), NULL) AS r2, count(*) AS n_points
FROM ({DISEASE_COUNT_BY_AGE_SQL}) GROUP BY gender"""


def chest_pain_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of each outcome within each chest pain category."""
    return charts.chest_pain_breakdown(read_patients(spark, data_dir))


CHEST_PAIN_BREAKDOWN_SQL = f"""
SELECT chest_pain_category, target AS has_disease, count(*) AS patient_count,
    {sql.percent_of("sum(count(*)) OVER (PARTITION BY chest_pain_category)")} AS percentage
FROM (SELECT {sql.CHEST_PAIN_CATEGORY} AS chest_pain_category, target FROM patients) GROUP BY 1, 2"""


def story_scenes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute disease counts and rates by dimension level for each data story scene."""
    return charts.story_scenes(read_patients(spark, data_dir))


def _rates_by_level_sql(*dimensions: tuple[str, str, str]) -> str:
    return " UNION ALL ".join(
        f"""SELECT '{scene}' AS scene, '{dimension}' AS dimension, level, {sql.RATES}
        FROM (SELECT ({level_expr})::VARCHAR AS level, target FROM patients) GROUP BY level"""
        for scene, dimension, level_expr in dimensions
    )


STORY_SCENES_SQL = _rates_by_level_sql(
    ("overview", "total", "'All'"),
    ("risk_factors", "cholesterol_category", sql.CHOLESTEROL_CATEGORY),
    ("risk_factors", "bp_category", sql.BP_CATEGORY),
    ("demographics", "age_group", sql.AGE_GROUP),
    ("demographics", "gender", "gender"),
    *(
        ("clinical", column, column)
        for column in ("resting_ecg", "slope", "num_major_vessels", "thal")
    ),
)


def story_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return subgroups with a significantly higher disease rate than all other records, ranked by excess cases."""
    return charts.story_findings(read_patients(spark, data_dir))


_LIFESTYLE_RATES = _rates_by_level_sql(
    ("lifestyle", "smoker", "smoker"),
    ("lifestyle", "bmi_category", f"if(bmi > 0, {sql.BMI_CATEGORY}, NULL)"),
)

STORY_FINDINGS_SQL = f"""
SELECT * EXCLUDE (n, cases), (cases - disease_count) / nullif(n - patient_count, 0) AS others_fraction,
    disease_count - others_fraction * patient_count AS excess_cases,
    (disease_fraction - others_fraction)
        / nullif(sqrt(cases * (n - cases) / n / patient_count / nullif(n - patient_count, 0)), 0) AS z
FROM (
    SELECT *, (SELECT count(*) FROM patients) AS n, (SELECT {sql.CASE_COUNT} FROM patients) AS cases
    FROM ({STORY_SCENES_SQL} UNION ALL {_LIFESTYLE_RATES}))
WHERE z >= 3 ORDER BY excess_cases DESC, dimension, level NULLS FIRST"""


def dashboard_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the KPIs and all chart datasets with the standard range filters applied."""
    return publishing.dashboard_refresh(
        read_patients(spark, data_dir), resolve_output_dir(spark, output_dir)
    )


_CHART_AXES = [
    ("kpi", "'All'", "'All'"),
    ("age_bars", sql.AGE_GROUP, "target"),
    ("histogram", _CHOLESTEROL_BIN, sql.CHOLESTEROL_CATEGORY),
    ("heatmap", sql.AGE_GROUP, sql.CHOLESTEROL_CATEGORY),
    ("gender_pie", "gender", "'All'"),
    ("scatter", "resting_bp", "max_heart_rate"),
    ("age_trend", "age", "gender"),
    ("chest_pain", sql.CHEST_PAIN_CATEGORY, "target"),
]

DASHBOARD_REFRESH_SQL = " UNION ALL ".join(
    f"""SELECT '{chart}' AS chart, x, series, {sql.COUNTS}, avg(age) AS avg_age
    FROM (SELECT *, ({x_expr})::VARCHAR AS x, ({series_expr})::VARCHAR AS series FROM patients)
    WHERE age BETWEEN 20 AND 80 AND cholesterol BETWEEN 100 AND 400 AND resting_bp BETWEEN 80 AND 200
    GROUP BY x, series""" for chart, x_expr, series_expr in _CHART_AXES
)


def linked_dashboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the KPIs and all chart datasets for each cross-filter selection."""
    patients_df = read_patients(spark, data_dir)
    selections_df = read_table(spark, data_dir, "chart_picks")
    return publishing.linked_dashboard(
        patients_df, selections_df, resolve_output_dir(spark, output_dir)
    )


LINKED_DASHBOARD_SQL = f"""
WITH selected AS (
    SELECT DISTINCT selection_id, patients.* FROM patients JOIN chart_picks
    ON coalesce(age_group = {sql.AGE_GROUP}, true)
        AND coalesce(cholesterol_category = {sql.CHOLESTEROL_CATEGORY}, true))
""" + " UNION ALL ".join(
    f"""SELECT selection_id, '{chart}' AS chart, x, series, {sql.COUNTS}, avg(age) AS avg_age
    FROM (SELECT *, ({x_expr})::VARCHAR AS x, ({series_expr})::VARCHAR AS series FROM selected)
    GROUP BY selection_id, x, series"""
    for chart, x_expr, series_expr in _CHART_AXES
)
