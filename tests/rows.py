"""Build small DataFrames for tests. All values are synthetic and have no clinical meaning."""

from collections import Counter
from collections.abc import Iterable, Mapping
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cohortlens import schema
from cohortlens.runtime import create_local_df

CSV_HEADER = ",".join(schema.FIELDS)
VALID_CSV_LINE = "55,1,2,130,220,0,1,150,0,1.0,2,0,3,0"
DEFAULT_TEXT_RECORD = dict(zip(schema.FIELDS, VALID_CSV_LINE.split(",")))
DEFAULT_PATIENT = {
    **{field: int(float(text)) for field, text in DEFAULT_TEXT_RECORD.items()},
    "gender": "Male",
    "oldpeak": Decimal("1.0"),
    "bmi": Decimal("24.0"),
    "smoker": 0,
    "area_type": "Urban",
    "subject_id": 1,
    "observed_on": date(2020, 1, 1),
}

# Eight rows at category boundaries, then two with a missing value and two that fail validation.
EDGE_CASE_LINES = """\
39.0,1.0,0.0,119.0,199.0,0.0,0.0,180.0,0.0,0.0,1.0,0.0,3.0,0
40,0,1,120,200,0,1,170,0,0.5,1,0,3,0
50,1,2,141,241,1,2,160,1,1.0,2,1,6,1
51,0,3,141,241,0,0,150,1,1.5,2,2,7,2
60,1,4,140,240,1,1,140,0,2.0,3,3,7,3
61,0,0,139,239,0,2,130,1,2.5,3,0,3,4
55,1,1,121,0,0,0,155,0,0.0,1,0,3,0
63.5,1,3,160,300,1,0,120,1,2.35,2,1,7,1
45,1,0,130,220,0,0,165,0,0.0,1,?,3,0
46,0,0,130,220,0,0,165,0,0.0,1,0,?,1
47,2,0,130,220,0,0,165,0,0.0,1,0,3,0
48,1,0,130,220,0,0,165,0,100.0,1,0,3,1
"""


def table(
    spark: SparkSession, table_schema: StructType, rows: Iterable[Mapping]
) -> DataFrame:
    return create_local_df(
        spark,
        [[row.get(name) for name in table_schema.names] for row in rows],
        table_schema.toDDL(),
    )


def make_patients_df(spark: SparkSession, *overrides: Mapping) -> DataFrame:
    """Build one patient row per mapping of overrides to the defaults, numbering ``patient_id`` from 1."""
    rows = (
        {**DEFAULT_PATIENT, "patient_id": key, **override}
        for key, override in enumerate(overrides, start=1)
    )
    return table(spark, schema.PATIENTS, rows)


def make_staged_df(spark: SparkSession, *overrides: Mapping) -> DataFrame:
    """Build one staged row per mapping of overrides to a valid record, numbering ``record_no`` from 1."""
    rows = (
        {
            **DEFAULT_TEXT_RECORD,
            "record_no": record_no,
            "file_name": "a.csv",
            **override,
        }
        for record_no, override in enumerate(overrides, start=1)
    )
    return table(spark, schema.STAGED_RECORDS, rows)


def line(**overrides: str) -> str:
    return ",".join({**DEFAULT_TEXT_RECORD, **overrides}.values())


def column(df: DataFrame, name: str, order_by: str | None = None) -> list:
    return [row[name] for row in (df.orderBy(order_by) if order_by else df).collect()]


def collect_row_counts(df: DataFrame) -> Counter:
    """Count occurrences of each row for order-independent comparison."""
    return Counter(map(tuple, df.collect()))
