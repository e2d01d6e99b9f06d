"""Select and parse one CSV file with a header from the candidates in each delivery folder.

The input has one row per file: ``folder_id``, ``file_name`` and the file contents as ``body``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.columns import explode_rows, first_matching_label
from cohortlens.operators.lines import field_count
from cohortlens.runtime import broadcast_if_small
from cohortlens.schema import CONTEXT_TYPES, FIELDS, MALFORMED_LINE

# The file names to look for in a folder, in priority order.
CANDIDATE_FILE_NAMES = ("revised.csv", "staged.csv", "backup.csv")

OK = "ok"
NO_FILE = "no_file"
BAD_HEADER = "bad_header"

_KNOWN_COLUMNS = (*FIELDS, *CONTEXT_TYPES)
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def _select_preferred_file(
    files: DataFrame, candidates: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return one row per folder with the columns of its highest-priority file, or nulls if it has none."""
    priority = F.array_position(F.lit(list(candidates)), F.col("file_name"))
    preferred_file = F.min_by(
        F.struct("file_name", *columns), F.when(priority > 0, priority)
    )
    return (
        files.groupBy("folder_id")
        .agg(preferred_file.alias("file"))
        .select("folder_id", "file.*")
    )


def _parse_header(files: DataFrame) -> DataFrame:
    """Replace ``body`` with its ``lines``, the header's column count and each field's header position."""
    lines = F.split(F.replace("body", F.lit("\r\n"), F.lit("\n")), "\n")
    with_lines = files.select("*", explode_rows([{"lines": lines}])).drop("body")
    header = F.regexp_replace(F.col("lines")[0], rf"\A{_BYTE_ORDER_MARK}", "")
    with_header = with_lines.withColumn("names", F.split(F.trim(header), " *, *"))
    positions = F.array(
        *(F.expr(f"int(array_position(names, '{name}'))") for name in _KNOWN_COLUMNS)
    )
    return with_header.select(
        "*", explode_rows([{"column_count": F.size("names"), "places": positions}])
    ).drop("names")


def _has_all_fields() -> Column:
    return F.array_min(F.slice("places", 1, len(FIELDS))) > 0


def _upload_status(is_valid: Column) -> Column:
    return first_matching_label(
        {NO_FILE: F.isnull("file_name"), OK: is_valid}, BAD_HEADER
    ).alias("status")


def audit_uploads(
    files: DataFrame, candidates: Sequence[str] = CANDIDATE_FILE_NAMES
) -> DataFrame:
    """Report each folder's preferred file, its header status, and its total and malformed line counts.

    Counts are computed before the shuffle, so file contents are never shuffled.
    """
    data_lines = F.filter(
        "lines", lambda line, index: (index > 0) & (F.trim(line) != "")
    )
    field_counts = F.transform(data_lines, field_count)
    counts = F.struct(
        "column_count",
        F.size("widths").cast("long").alias("line_count"),
        F.size(F.array_remove("widths", F.col("column_count")))
        .cast("long")
        .alias("malformed_count"),
    )
    file_stats = _parse_header(files).withColumn("widths", field_counts)
    file_stats = file_stats.withColumn("counts", F.when(_has_all_fields(), counts))
    folders = _select_preferred_file(file_stats, candidates, ["counts"])
    return folders.select(
        "folder_id", "file_name", _upload_status(F.isnotnull("counts")), "counts.*"
    )


def select_delivery_files(
    files: DataFrame, candidates: Sequence[str] = CANDIDATE_FILE_NAMES
) -> DataFrame:
    """Return each folder's highest-priority ``file_name`` (null if none) without reading file contents."""
    return _select_preferred_file(files, candidates, [])


def find_unreadable_folders(
    selections: DataFrame,
    records: DataFrame,
    candidates: Sequence[str] = CANDIDATE_FILE_NAMES,
) -> DataFrame:
    """Return folders with no candidate file or a bad header, with the reason and the file names tried."""
    no_file = selections.filter(F.isnull("file_name")).withColumn(
        "status", F.lit(NO_FILE)
    )
    bad_header = records.filter(F.isnull("line_no")).select(
        "folder_id", "file_name", F.lit(BAD_HEADER)
    )
    return no_file.union(bad_header).withColumn("tried", F.lit(list(candidates)))


def parse_delivery_files(files: DataFrame, selections: DataFrame) -> DataFrame:
    """Parse each folder's selected file into required and optional string columns, mapped by header name.

    A file missing a required column yields one row with a null ``line_no``; there is no fallback to the next
    candidate. Blank lines are skipped, and lines whose field count differs from the header's are kept in
    ``malformed_line``. File contents are scanned once and are not shuffled if ``selections`` can be broadcast.
    """
    selected_files = files.join(
        broadcast_if_small(selections), ["folder_id", "file_name"], "left_semi"
    )
    lines = (
        _parse_header(selected_files)
        .select(
            "*",
            F.posexplode_outer(F.when(_has_all_fields(), F.col("lines"))).alias(
                "index", "line"
            ),
        )
        .filter(F.isnull("index") | ((F.col("index") > 0) & (F.trim("line") != "")))
        .withColumns({"line_no": F.col("index") + 1, "cells": F.split("line", ",")})
    )
    return lines.select(
        "folder_id",
        "file_name",
        "line_no",
        *(
            F.expr(f"get(cells, places[{index}] - 1) AS {name}")
            for index, name in enumerate(_KNOWN_COLUMNS)
        ),
        F.when(F.size("cells") != F.col("column_count"), F.col("line")).alias(
            MALFORMED_LINE
        ),
    )
