"""Expressions for ratios, means and bins. Division by zero always returns null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortlens.functions.columns import ColumnOrName, as_column


def has_disease() -> Column:
    return F.col("target") == 1


def positive_or_null(column: ColumnOrName) -> Column:
    """Replace non-positive values with null, since sources use 0 as a sentinel for "not measured"."""
    column = as_column(column)
    return F.when(column > 0, column)


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    return F.try_divide(numerator, denominator)


def disease_fraction() -> Column:
    """Return the disease rate of an aggregated group as a fraction from 0 to 1."""
    return ratio("disease_count", "patient_count").alias("disease_fraction")


def rounded_ratio(
    numerator_col: str, count_col: str, decimals: int, times: int = 1
) -> Column:
    """Compute ``times * numerator_col / count_col`` for integer columns, rounding half away from zero.

    Rounding uses integer-valued decimals to avoid overflow. A floating-point quotient can fall just
    below the midpoint and round in the wrong direction.
    """
    scale_factor = 10**decimals
    scaled_sql = f"CAST({numerator_col} AS DECIMAL(19, 0)) * {2 * times * scale_factor}"
    adjusted_sql = f"{scaled_sql} + IF({numerator_col} < 0, -{count_col}, {count_col})"
    return F.expr(f"(({adjusted_sql}) DIV NULLIF(2 * {count_col}, 0)) / {scale_factor}")


def percentage(numerator_col: str, total_col: str, decimals: int = 2) -> Column:
    return rounded_ratio(numerator_col, total_col, decimals, times=100)


def rounded_mean(measure: str, decimals: int) -> Column:
    """Compute the rounded mean of a measure from its pre-aggregated ``_sum`` and ``_count`` columns."""
    return rounded_ratio(f"{measure}_sum", f"{measure}_count", decimals)


def bin_start(value: ColumnOrName, width: int) -> Column:
    """Round the value down to a multiple of ``width``."""
    if width <= 0:
        raise ValueError(f"bin width must be positive, not {width}")
    return (F.floor(as_column(value) / width) * width).try_cast("int")
