"""Clinical categories and calculated fields derived for each patient record."""

from pyspark.sql import DataFrame, SparkSession

from cohortlens.functions import categories, risk
from cohortlens.functions.columns import ColumnOrName
from cohortlens.queries import sql_terms as sql
from cohortlens.sources.tables import read_patients


def _select_patient_columns(
    spark: SparkSession, data_dir: str, *columns: ColumnOrName
) -> DataFrame:
    return read_patients(spark, data_dir).select("patient_id", *columns)


def calculated_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's four calculated fields for each record."""
    category_columns = (
        categories.age_category(),
        categories.bmi_category(),
        categories.cholesterol_status(),
    )
    return _select_patient_columns(
        spark, data_dir, risk.risk_level(), *category_columns
    )


CALCULATED_FIELDS_SQL = f"""
SELECT patient_id, {sql.RISK_LEVEL} AS risk_level, {sql.AGE_CATEGORY} AS age_category,
    {sql.BMI_CATEGORY} AS bmi_category, {sql.CHOLESTEROL_CATEGORY} AS cholesterol_status
FROM patients"""


def age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's age and age group."""
    return _select_patient_columns(spark, data_dir, "age", categories.age_group())


AGE_GROUP_SQL = f"SELECT patient_id, age, {sql.AGE_GROUP} AS age_group FROM patients"


def age_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's age and age decade."""
    return _select_patient_columns(spark, data_dir, "age", categories.age_decade())


AGE_DECADE_SQL = f"SELECT patient_id, age, {sql.AGE_DECADE} AS age_decade FROM patients"


def age_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's age and age category (life stage)."""
    return _select_patient_columns(spark, data_dir, "age", categories.age_category())


AGE_CATEGORY_SQL = (
    f"SELECT patient_id, age, {sql.AGE_CATEGORY} AS age_category FROM patients"
)


def chest_pain_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's chest pain code and its category label."""
    return _select_patient_columns(
        spark, data_dir, "chest_pain_type", categories.chest_pain_category()
    )


CHEST_PAIN_CATEGORY_SQL = f"""
SELECT patient_id, chest_pain_type, {sql.CHEST_PAIN_CATEGORY} AS chest_pain_category FROM patients"""


def cholesterol_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's cholesterol and the category used in the extracts."""
    return _select_patient_columns(
        spark, data_dir, "cholesterol", categories.cholesterol_category()
    )


CHOLESTEROL_CATEGORY_SQL = f"""
SELECT patient_id, cholesterol, {sql.CHOLESTEROL_CATEGORY} AS cholesterol_category FROM patients"""


def cholesterol_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's cholesterol and the status shown on the dashboard."""
    return _select_patient_columns(
        spark, data_dir, "cholesterol", categories.cholesterol_status()
    )


CHOLESTEROL_STATUS_SQL = f"""
SELECT patient_id, cholesterol, {sql.CHOLESTEROL_CATEGORY} AS cholesterol_status FROM patients"""


def bp_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's resting blood pressure and its band."""
    return _select_patient_columns(
        spark, data_dir, "resting_bp", categories.bp_category()
    )


BP_CATEGORY_SQL = (
    f"SELECT patient_id, resting_bp, {sql.BP_CATEGORY} AS bp_category FROM patients"
)


def bmi_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's body mass index (BMI) and its category."""
    return _select_patient_columns(spark, data_dir, "bmi", categories.bmi_category())


BMI_CATEGORY_SQL = (
    f"SELECT patient_id, bmi, {sql.BMI_CATEGORY} AS bmi_category FROM patients"
)


def risk_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's cholesterol, blood pressure and risk level."""
    return _select_patient_columns(
        spark, data_dir, "cholesterol", "resting_bp", risk.risk_level()
    )


RISK_LEVEL_SQL = f"SELECT patient_id, cholesterol, resting_bp, {sql.RISK_LEVEL} AS risk_level FROM patients"
