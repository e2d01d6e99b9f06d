"""Split the lines of headerless CSV files into the 14 fields."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.numerals import MISSING_MARKERS
from cohortlens.schema import FIELDS, MALFORMED_LINE

# Identifies a line in the delivery log. A redelivered line has the same key and text.
LINE_KEY = ("file_id", "line_no")

RAW_MISSING_MARKER = "?"


def deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate the delivery log. Lines with identical text but different keys are kept."""
    return lines.select(*LINE_KEY, "line").distinct()


def field_count(line: Column) -> Column:
    """The number of comma-separated fields, found without splitting the line."""
    return (
        F.octet_length(line)
        - F.octet_length(F.replace(line, F.lit(","), F.lit("")))
        + 1
    )


def has_line_break(line: str = "line") -> Column:
    return F.col(line).contains("\r") | F.col(line).contains("\n")


def split_lines(
    lines: DataFrame, missing_marker: str = RAW_MISSING_MARKER
) -> DataFrame:
    """Replace ``line`` with the 14 fields as trimmed strings, converting missing-value markers to null.

    Blank lines are skipped. Quoting is not supported, so every comma is a delimiter. A line with the wrong
    field count or an embedded line break is kept in ``malformed_line``, with all fields set to null.
    """
    is_well_formed = (field_count(F.col("line")) == len(FIELDS)) & ~has_line_break()
    parsed = lines.filter(F.trim("line") != "").withColumns(
        {
            MALFORMED_LINE: F.when(~is_well_formed, F.col("line")),
            "_cells": F.when(is_well_formed, F.split("line", ",")),
            "_marker": F.lit(missing_marker),
        }
    )
    markers = ", ".join(["_marker", *map(repr, MISSING_MARKERS)])
    return (
        parsed.withColumns(
            {
                field: F.expr(f"trim(_cells[{index}])")
                for index, field in enumerate(FIELDS)
            }
        )
        .withColumns(
            {
                field: F.expr(f"if({field} IN ({markers}), NULL, {field})")
                for field in FIELDS
            }
        )
        .drop("line", "_cells", "_marker")
    )
