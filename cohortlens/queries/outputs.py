"""Default output locations for queries that write data."""

import hashlib

from pyspark.sql import SparkSession

from cohortlens import storage
from cohortlens.sources.store import PatientStore


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    return output_dir or storage.create_unique_dir(spark, "output")


def get_database_name(output_dir: str) -> str:
    """Derive a database name from a hash of ``output_dir``, so stores in different directories do not collide."""
    return f"cardiac_{hashlib.sha256(output_dir.encode()).hexdigest()[:16]}"


def open_store(spark: SparkSession, output_dir: str) -> PatientStore:
    return PatientStore(spark, f"{output_dir}/store", get_database_name(output_dir))
