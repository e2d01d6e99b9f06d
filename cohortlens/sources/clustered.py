"""A clustered Parquet layout that enables data skipping on age, gender, diagnosis and cholesterol.

The layout replaces four secondary indexes. Data is partitioned by diagnosis, then sorted by gender,
age band and cholesterol, with the cholesterol sort direction alternating between bands. This keeps
Parquet's row group and page min/max ranges narrow for all three columns, even across a band boundary.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortlens.schema import PATIENTS

_AGE_BAND_YEARS = 10
_ROW_GROUP_BYTES = 16 * 1024**2


def write_clustered(patients: DataFrame, path: str) -> None:
    """Overwrite ``path`` with a clustered copy of all rows and columns of ``patients``."""
    age_band = F.floor(F.col("age") / _AGE_BAND_YEARS)
    clustering_cols = {
        "_band": age_band,
        "_place": F.col("cholesterol") * (1 - 2 * age_band.bitwiseAND(1)),
    }
    # Use patient_id as a tiebreaker to avoid skew when many records share the same clustering values.
    sort_cols = ["target", "gender", *clustering_cols, "patient_id"]
    (
        patients.withColumns(clustering_cols)
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .drop(*clustering_cols)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("parquet.block.size", _ROW_GROUP_BYTES)
        .partitionBy("target")
        .parquet(path)
    )


def read_clustered(
    spark: SparkSession, path: str, schema: StructType = PATIENTS
) -> DataFrame:
    """Read a clustered copy with its columns in their original order."""
    return spark.read.schema(schema).parquet(path).select(*schema.names)
