"""Dashboard extracts, returned as DataFrames or exported to CSV."""

from pyspark.sql import DataFrame, SparkSession

from cohortlens.operators import extracts
from cohortlens.plans import publishing
from cohortlens.queries import sql_terms as sql
from cohortlens.queries.outputs import resolve_output_dir
from cohortlens.schema import FIELDS
from cohortlens.sources import csv_files
from cohortlens.sources.tables import read_patients


def demographics_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's age, gender, age group and outcome."""
    return extracts.demographics_extract(read_patients(spark, data_dir))


DEMOGRAPHICS_EXTRACT_SQL = f"""
SELECT patient_id, age, gender, {sql.AGE_GROUP} AS age_group, target AS has_disease FROM patients"""


def risk_factors_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's risk factor measurements, flags, chest pain category and outcome."""
    return extracts.risk_factors_extract(read_patients(spark, data_dir))


RISK_FACTORS_EXTRACT_SQL = f"""
SELECT patient_id, age, gender, cholesterol, resting_bp, max_heart_rate, fasting_blood_sugar,
    exercise_induced_angina, {sql.CHEST_PAIN_CATEGORY} AS chest_pain_category, target AS has_disease
FROM patients"""


def master_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all clinical fields plus age group, cholesterol category and blood pressure category."""
    return extracts.master_extract(read_patients(spark, data_dir))


MASTER_EXTRACT_SQL = f"""
SELECT patient_id, {", ".join(FIELDS[:-1])}, target AS has_disease, {sql.AGE_GROUP} AS age_group,
    {sql.CHOLESTEROL_CATEGORY} AS cholesterol_category, {sql.BP_CATEGORY} AS bp_category
FROM patients"""


def statistics_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts and mean measurements by gender and age decade."""
    return extracts.statistics_extract(read_patients(spark, data_dir))


STATISTICS_EXTRACT_SQL = sql.statistics_query("patients")


def export_extracts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the four extracts as CSV and return the row, column and disease counts for each."""
    return publishing.export_extracts(
        read_patients(spark, data_dir), resolve_output_dir(spark, output_dir)
    )


EXPORT_EXTRACTS_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS "extract", (SELECT count(*) FROM ({query})) AS row_count,
        {column_count} AS column_count, {sql.CASE_COUNT} AS disease_count FROM patients"""
    for name, query, column_count in [
        ("demographics", DEMOGRAPHICS_EXTRACT_SQL, 5),
        ("risk_factors", RISK_FACTORS_EXTRACT_SQL, 10),
        ("statistics", STATISTICS_EXTRACT_SQL, 7),
        ("master", MASTER_EXTRACT_SQL, 18),
    ]
)


def write_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the patient IDs and data fields as CSV, then read the output back and return it."""
    path = f"{resolve_output_dir(spark, output_dir)}/patients"
    patients_df = read_patients(spark, data_dir).select("patient_id", *FIELDS)
    csv_files.write_csv(patients_df, path)
    return csv_files.read_csv(spark, path, patients_df.schema)


WRITE_CSV_SQL = f"SELECT patient_id, {sql.FIELD_LIST} FROM patients"
