"""Names and types of the columns that the library reads and stores."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_INT = IntegerType()
_LONG = LongType()
_TEXT = StringType()

# The 14 fields of an examination, in file order, with their stored types.
FIELD_TYPES = {
    "age": _INT,
    "gender": _TEXT,
    "chest_pain_type": _INT,
    "resting_bp": _INT,
    "cholesterol": _INT,
    "fasting_blood_sugar": _INT,
    "resting_ecg": _INT,
    "max_heart_rate": _INT,
    "exercise_induced_angina": _INT,
    "oldpeak": DecimalType(3, 1),
    "slope": _INT,
    "num_major_vessels": _INT,
    "thal": _INT,
    "target": _INT,
}
FIELDS = tuple(FIELD_TYPES)

# Optional subject and visit columns. Subject-level, regional and time-series views depend on these.
CONTEXT_TYPES = {
    "bmi": DecimalType(4, 1),
    "smoker": _INT,
    "area_type": _TEXT,
    "subject_id": _LONG,
    "observed_on": DateType(),
}

# Columns that must be non-null in every stored record.
REQUIRED_COLUMNS = ("patient_id", "age", "gender", "target")

# The documented valid values of each categorical field.
DOMAINS = {
    "gender": ("Male", "Female"),
    "chest_pain_type": (0, 1, 2, 3),
    "fasting_blood_sugar": (0, 1),
    "resting_ecg": (0, 1, 2),
    "exercise_induced_angina": (0, 1),
    "num_major_vessels": (0, 1, 2, 3),
    "thal": (3, 6, 7),
    "target": (0, 1),
}

# Corrupt record column for the text readers: holds the raw line if parsing fails, and null otherwise.
MALFORMED_LINE = "malformed_line"


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_TEXT_FIELDS = dict.fromkeys(FIELDS, _TEXT)

TEXT_RECORD = _build_schema(**_TEXT_FIELDS)
STORED_RECORD = _build_schema(
    patient_id=_LONG, **FIELD_TYPES, created_at=TimestampType()
)

PATIENTS = _build_schema(
    patient_id=_LONG, **FIELD_TYPES, created_at=TimestampType(), **CONTEXT_TYPES
)
GEOGRAPHY = _build_schema(subject_id=_LONG, region=_TEXT, valid_from=DateType())
TREATMENTS = _build_schema(subject_id=_LONG, treatment=_TEXT, started_on=DateType())
RAW_LINES = _build_schema(
    file_id=_LONG, line_no=_LONG, line=_TEXT, landed_at=TimestampType()
)
STAGED_RECORDS = _build_schema(record_no=_LONG, file_name=_TEXT, **_TEXT_FIELDS)
UPLOAD_FILES = _build_schema(folder_id=_LONG, file_name=_TEXT, body=_TEXT)
FILTER_STATES = _build_schema(
    state_id=_LONG,
    age_min=_INT,
    age_max=_INT,
    gender=_TEXT,
    cholesterol_min=_INT,
    cholesterol_max=_INT,
    bp_min=_INT,
    bp_max=_INT,
    disease_status=_INT,
    risk_levels=ArrayType(_TEXT),
)
CHART_PICKS = _build_schema(
    selection_id=_LONG, age_group=_TEXT, cholesterol_category=_TEXT
)
