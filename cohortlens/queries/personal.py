"""Patient-facing health metrics and recommendations."""

from pyspark.sql import DataFrame, SparkSession

from cohortlens.operators import advice, personal
from cohortlens.queries import sql_terms as sql
from cohortlens.sources.tables import read_patients


def benchmark_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's cholesterol, blood pressure and body mass against the healthy limits."""
    return personal.benchmark_comparison(read_patients(spark, data_dir))


BENCHMARK_COMPARISON_SQL = " UNION ALL ".join(
    f"""SELECT patient_id, '{metric}' AS metric, {metric}::DOUBLE AS value, {threshold}::DOUBLE AS benchmark,
        value - benchmark AS gap, value < benchmark AS is_below FROM patients"""
    for metric, threshold in [("cholesterol", 200), ("resting_bp", 120), ("bmi", 25)]
)


def risk_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each visit's measurements and risk level with the subject's previous visit."""
    return personal.risk_progress(read_patients(spark, data_dir))


RISK_PROGRESS_SQL = f"""
SELECT patient_id, subject_id, observed_on, lag(patient_id) OVER history AS previous_patient_id,
    (observed_on - lag(observed_on) OVER history)::INT AS days_since_previous,
    cholesterol::BIGINT - lag(cholesterol) OVER history AS cholesterol_change,
    resting_bp::BIGINT - lag(resting_bp) OVER history AS bp_change,
    lag({sql.RISK_LEVEL}) OVER history AS previous_risk_level, {sql.RISK_LEVEL} AS risk_level
FROM {sql.VISITS} WINDOW history AS (PARTITION BY subject_id ORDER BY observed_on, patient_id)"""


def personal_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each subject's latest measurements, changes from baseline and risk level."""
    return personal.personal_dashboard(read_patients(spark, data_dir))


def _non_null_value_sql(agg_func: str, column: str) -> str:
    return f"{agg_func}(v.{column} ORDER BY observed_on, patient_id) FILTER (v.{column} IS NOT NULL)"


PERSONAL_DASHBOARD_SQL = f"""
SELECT *, {sql.RISK_LEVEL} AS risk_level,
    if(cholesterol >= 200, 1, 0) + if(resting_bp >= 120, 1, 0) + if(bmi >= 25, 1, 0) AS limits_reached
FROM (
    SELECT subject_id, count(*) AS visit_count, min(observed_on) AS first_on, max(observed_on) AS last_on,
        {_non_null_value_sql("last", "cholesterol")} AS cholesterol, {_non_null_value_sql("last", "resting_bp")} AS resting_bp,
        {_non_null_value_sql("last", "bmi")} AS bmi,
        ({_non_null_value_sql("last", "cholesterol")})::BIGINT - {_non_null_value_sql("first", "cholesterol")} AS cholesterol_change,
        ({_non_null_value_sql("last", "resting_bp")})::BIGINT - {_non_null_value_sql("first", "resting_bp")} AS bp_change
    FROM {sql.VISITS} v GROUP BY subject_id)"""


def peer_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each record's cholesterol and blood pressure percentile ranks within its gender and age decade."""
    return personal.peer_percentiles(read_patients(spark, data_dir))


def _percentile_rank_sql(column: str) -> str:
    window_spec = (
        f"PARTITION BY gender, {sql.AGE_DECADE}, {column} > 0 ORDER BY {column}"
    )
    return f"if({column} > 0, cume_dist() OVER ({window_spec}), NULL)"


PEER_PERCENTILES_SQL = f"""
SELECT patient_id, gender, {sql.AGE_DECADE} AS age_decade,
    {_percentile_rank_sql("cholesterol")} AS cholesterol_percentile, {_percentile_rank_sql("resting_bp")} AS bp_percentile
FROM patients"""


def lifestyle_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate recommendations for each subject based on their measurements, smoking status and progress."""
    return advice.lifestyle_recommendations(read_patients(spark, data_dir))
