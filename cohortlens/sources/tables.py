"""Readers for the tables in a data directory, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from cohortlens import schema

SCHEMAS = {
    "patients": schema.PATIENTS,
    "geography": schema.GEOGRAPHY,
    "treatments": schema.TREATMENTS,
    "raw_lines": schema.RAW_LINES,
    "staged_records": schema.STAGED_RECORDS,
    "upload_files": schema.UPLOAD_FILES,
    "filter_states": schema.FILTER_STATES,
    "chart_picks": schema.CHART_PICKS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "patients")
