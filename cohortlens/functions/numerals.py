"""Strict parsing of numeric strings.

A valid numeric string has ASCII digits, an optional sign and decimal point, and optional space padding.
Values are never cast to double, so numbers of any length are compared and rounded exactly.

These functions take and return Spark SQL strings for use in ``expr`` or ``selectExpr``. They are applied to
14 fields at a time, and building the equivalent Column objects takes longer than loading a small delivery.
"""

from pyspark.sql.types import DataType, DecimalType, LongType

# Strings that represent a missing value in staged files.
MISSING_MARKERS = ("", "NA", "N/A", "NaN", "null")

_NON_NUMERIC_CHAR_PATTERN = r"[^0-9.+\- ]"
_NUMBER_PATTERN = r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++) *+\z"
_ZERO_PATTERN = r"\A *+[+-]?+(?:0++\.?+0*+|\.0++) *+\z"
_ONE_PATTERN = r"\A *+\+?+0*+1(?:\.0*+)?+ *+\z"
_POSITIVE_PREFIX_PATTERN = r"\A *+\+?+[0.]*+[1-9]"


def _matches(expr: str, pattern: str) -> str:
    return f"({expr} RLIKE r'{pattern}')"


def is_missing(expr: str) -> str:
    """Check whether the value is null, blank or a missing-value marker."""
    return f"({expr} IS NULL OR trim({expr}) IN {MISSING_MARKERS})"


def any_missing(*exprs: str) -> str:
    """Check whether any value is missing. Generates far less code than checking each one separately."""
    # arrays_overlap returns null rather than false when no marker matches and an input is null.
    trimmed = ", ".join(f"trim({expr})" for expr in exprs)
    return f"coalesce(arrays_overlap(array({trimmed}), array{MISSING_MARKERS}), true)"


def has_non_numeric_char(expr: str) -> str:
    """Check whether the value contains a character that is invalid in a numeric string."""
    return _matches(expr, _NON_NUMERIC_CHAR_PATTERN)


def cast_rounded(expr: str, data_type: DataType) -> str:
    """Cast to an integer or decimal type, rounding half away from zero and returning null on overflow.

    Like any Spark cast, this also accepts exponents, tabs and non-ASCII digits.
    """
    precision = 19 if isinstance(data_type, LongType) else 18
    rounded = (
        expr
        if isinstance(data_type, DecimalType)
        else f"try_cast({expr} AS DECIMAL({precision}, 0))"
    )
    return f"try_cast({rounded} AS {data_type.simpleString()})"


def to_number(expr: str, data_type: DataType) -> str:
    """Parse a numeric string as ``data_type``, returning null for invalid or out-of-range values."""
    return f"if({has_non_numeric_char(expr)}, NULL, {cast_rounded(expr, data_type)})"


def to_gender(code: str) -> str:
    """Map a numeric string to ``Male`` (1) or ``Female`` (0), and anything else to null."""
    return f"CASE WHEN {_matches(code, _ONE_PATTERN)} THEN 'Male' WHEN {_matches(code, _ZERO_PATTERN)} THEN 'Female' END"


def to_diagnosis(grade: str) -> str:
    """Map a positive grade to 1, any other numeric grade to 0, and anything else to null."""
    return f"CASE WHEN {_matches(grade, _NUMBER_PATTERN)} THEN int({_matches(grade, _POSITIVE_PREFIX_PATTERN)}) END"
