"""Data cleaning steps, each applied independently to the staged records."""

from pyspark.sql import DataFrame, SparkSession

from cohortlens.operators import cleaning, keys
from cohortlens.plans.loading import RECORD_ORDER, split_records
from cohortlens.queries import sql_terms as sql
from cohortlens.queries.outputs import resolve_output_dir
from cohortlens.schema import FIELDS
from cohortlens.sources.tables import read_table


def _read_staged_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "staged_records")


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop staged records that are missing any of the 14 fields."""
    return cleaning.drop_incomplete(_read_staged_records(spark, data_dir))


DROP_INCOMPLETE_SQL = f"SELECT * FROM staged_records WHERE NOT {sql.IS_INCOMPLETE}"


def binarize_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each staged record's diagnosis grade to a binary (0/1) target."""
    return cleaning.binarize_target(_read_staged_records(spark, data_dir)).select(
        "record_no", "target"
    )


BINARIZE_TARGET_SQL = f"SELECT record_no, {sql.cast_to_stored_type('target')} AS target FROM staged_records"


def decode_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each staged record's gender code to its label."""
    return cleaning.decode_gender(_read_staged_records(spark, data_dir)).select(
        "record_no", "gender"
    )


DECODE_GENDER_SQL = f"SELECT record_no, {sql.cast_to_stored_type('gender')} AS gender FROM staged_records"


def conform_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each staged record's twelve numeric fields to their types in the patients table schema."""
    return cleaning.conform_types(_read_staged_records(spark, data_dir)).drop(
        "file_name", "gender", "target"
    )


CONFORM_TYPES_SQL = f"""
SELECT record_no,
    {", ".join(f"{sql.cast_to_stored_type(f)} AS {f}" for f in FIELDS if f not in ("gender", "target"))}
FROM staged_records"""


def split_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the complete records that fail schema validation, each with its first invalid field."""
    output_dir = resolve_output_dir(spark, output_dir)
    rejected_df = split_records(
        _read_staged_records(spark, data_dir),
        f"{output_dir}/accepted",
        f"{output_dir}/rejected",
    )
    return rejected_df.select("record_no", "file_name", "reject_reason", "raw_value")


SPLIT_REJECTS_SQL = f"""
SELECT record_no, file_name, reject_reason,
    [{sql.FIELD_LIST}][list_position({list(FIELDS)}, reject_reason)] AS raw_value
FROM (SELECT *, {sql.FIRST_INVALID_FIELD} AS reject_reason FROM staged_records WHERE NOT {sql.IS_INCOMPLETE})
WHERE reject_reason IS NOT NULL"""


def assign_patient_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive surrogate keys to the staged records in input order."""
    return keys.assign_patient_id(
        _read_staged_records(spark, data_dir).select("record_no", "file_name"),
        RECORD_ORDER,
    )


ASSIGN_PATIENT_ID_SQL = """
SELECT row_number() OVER (ORDER BY record_no) AS patient_id, record_no, file_name FROM staged_records"""


def stamp_created_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the same load timestamp to every staged record."""
    return cleaning.stamp_created_at(
        _read_staged_records(spark, data_dir).select("record_no", "file_name")
    )
