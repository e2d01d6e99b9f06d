"""Cast raw string records to their target types and report those that fail validation.

The load jobs use :func:`validate_records`, which does this in one pass. The individual steps are also
available for data that needs only some of them. Columns other than the 14 fields pass through unchanged.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions import numerals
from cohortlens.schema import CONTEXT_TYPES, FIELD_TYPES, FIELDS, MALFORMED_LINE

LOADED = "loaded"
MALFORMED = "malformed"
INCOMPLETE = "incomplete"
REJECTED = "rejected"

_FIELD_DECODERS = {"gender": numerals.to_gender, "target": numerals.to_diagnosis}
_NUMERIC_FIELDS = tuple(field for field in FIELDS if field not in _FIELD_DECODERS)


def drop_incomplete(records: DataFrame, fields: Sequence[str] = FIELDS) -> DataFrame:
    """Drop records with a missing value in any of ``fields``."""
    return records.filter(f"NOT {numerals.any_missing(*fields)}")


def binarize_target(records: DataFrame) -> DataFrame:
    """Map the graded diagnosis to 1 for any positive grade and 0 otherwise."""
    return records.withColumn("target", F.expr(numerals.to_diagnosis("target")))


def decode_gender(records: DataFrame) -> DataFrame:
    """Map gender codes to labels; unknown codes become null."""
    return records.withColumn("gender", F.expr(numerals.to_gender("gender")))


def conform_types(records: DataFrame) -> DataFrame:
    """Cast the twelve numeric fields to their target types; invalid values become null."""
    return records.withColumns(
        {
            field: F.expr(numerals.to_number(field, FIELD_TYPES[field]))
            for field in _NUMERIC_FIELDS
        }
    )


def cast_context_columns(records: DataFrame) -> DataFrame:
    """Cast any optional columns that are present as strings. Empty or unparseable values become null."""
    cast_exprs = {
        name: numerals.to_number(name, CONTEXT_TYPES[name])
        for name in ("bmi", "smoker", "subject_id")
    }
    cast_exprs |= {
        "area_type": "nullif(area_type, '')",
        "observed_on": "try_cast(observed_on AS DATE)",
    }
    string_cols = [
        name
        for name, dtype in records.dtypes
        if name in cast_exprs and dtype == "string"
    ]
    return records.withColumns({name: F.expr(cast_exprs[name]) for name in string_cols})


def stamp_created_at(
    records: DataFrame, created_at: datetime | None = None
) -> DataFrame:
    """Add the load timestamp, which defaults to the query start time."""
    return records.withColumn(
        "created_at", F.current_timestamp() if created_at is None else F.lit(created_at)
    )


def _with_columns_evaluated_once(
    df: DataFrame, expressions: Mapping[str, str]
) -> DataFrame:
    """Add columns through a generator. A filter pushed through a plain projection would re-evaluate them."""
    struct_fields = ", ".join(
        f"{expression} AS {name}" for name, expression in expressions.items()
    )
    return df.selectExpr("*", f"inline(array(struct({struct_fields})))")


def _build_case_when_sql(conditions: Mapping[str, str]) -> str:
    return f"CASE {' '.join(f'WHEN {condition} THEN {label!r}' for label, condition in conditions.items())} END"


def validate_records(records: DataFrame) -> DataFrame:
    """Cast the 14 string fields and assign a validation status to each record.

    The result contains the typed fields, which are meaningful only for loaded records, plus:

    * ``status``: ``malformed`` if the reader could not split the line, else ``incomplete`` if a field
      is missing, else ``rejected`` if a field is invalid, else ``loaded``;
    * ``reject_reason``: the first invalid field in a rejected record;
    * ``raw``: the 14 original string values of a rejected record.
    """
    exprs = {
        field: numerals.cast_rounded(field, FIELD_TYPES[field])
        for field in _NUMERIC_FIELDS
    }
    exprs |= {field: decode(field) for field, decode in _FIELD_DECODERS.items()}
    # Checking the whole record for non-numeric characters is much cheaper than checking each field.
    exprs["foreign"] = numerals.has_non_numeric_char(
        f"concat({', '.join(_NUMERIC_FIELDS)})"
    )
    converted = _with_columns_evaluated_once(
        records, {f"_{name}": expr for name, expr in exprs.items()}
    )

    status_conditions = (
        {MALFORMED: f"{MALFORMED_LINE} IS NOT NULL"}
        if MALFORMED_LINE in records.columns
        else {}
    )
    status_conditions[LOADED] = " AND ".join(
        ["NOT _foreign", *(f"_{field} IS NOT NULL" for field in FIELDS)]
    )
    status_conditions[INCOMPLETE] = numerals.any_missing(*FIELDS)
    status_conditions[REJECTED] = "true"
    reject_conditions = {
        field: f"_{field} IS NULL OR {numerals.has_non_numeric_char(field)}"
        for field in FIELDS
    }
    return _with_columns_evaluated_once(
        converted, {"status": _build_case_when_sql(status_conditions)}
    ).selectExpr(
        *(f"`{name}`" for name in records.columns if name not in FIELDS),
        *(f"_{field} AS {field}" for field in FIELDS),
        "status",
        f"if(status = '{REJECTED}', {_build_case_when_sql(reject_conditions)}, NULL) AS reject_reason",
        f"if(status = '{REJECTED}', array({', '.join(FIELDS)}), NULL) AS raw",
    )


def get_valid_records(validated: DataFrame) -> DataFrame:
    """Return the typed records that passed validation."""
    return validated.filter(F.col("status") == LOADED).drop(
        "status", "reject_reason", "raw", MALFORMED_LINE
    )


def get_rejected_records(validated: DataFrame) -> DataFrame:
    """Return rejected and malformed records in their raw form, with ``reject_reason`` and ``raw_value``."""
    invalid_value = F.expr(
        f"get(raw, int(array_position(array{FIELDS}, reject_reason)) - 1)"
    )
    malformed_line = (
        MALFORMED_LINE if MALFORMED_LINE in validated.columns else F.lit(None)
    )
    raw_fields = {field: F.expr(f"raw[{index}]") for index, field in enumerate(FIELDS)}
    return (
        validated.filter(F.col("status").isin(REJECTED, MALFORMED))
        .withColumn("raw_value", F.coalesce(invalid_value, malformed_line))
        .withColumns(
            {**raw_fields, "reject_reason": F.coalesce("reject_reason", "status")}
        )
        .drop("status", "raw", MALFORMED_LINE)
    )


def split_rejects(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split records into valid and rejected DataFrames, dropping incomplete records."""
    validated = validate_records(records)
    return get_valid_records(validated), get_rejected_records(validated)
