"""CSV readers and writers. Input fields are read as strings; :mod:`cohortlens.operators.cleaning` casts them."""

import csv
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cohortlens import storage
from cohortlens.functions.columns import explode_rows
from cohortlens.operators.lines import RAW_MISSING_MARKER, split_lines
from cohortlens.runtime import broadcast_if_small, create_local_df
from cohortlens.schema import CONTEXT_TYPES, FIELDS, MALFORMED_LINE

# Optional metadata columns added by the scans. Together they identify a row and sort in input order.
INPUT_ORDER = ("source_file", "source_offset", "source_row")

# Preserve text on a round trip: include a header, escape quotes by doubling, write null as empty, and don't trim.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Disable column pruning so the parser can detect lines with the wrong number of fields.
_PARSER_OPTIONS = {
    **CSV_OPTIONS,
    "columnNameOfCorruptRecord": MALFORMED_LINE,
    "columnPruning": False,
}
_WHOLE_LINE_OPTIONS = {
    **CSV_OPTIONS,
    "sep": "\N{INFORMATION SEPARATOR ONE}" * 2,
    "quote": "",
}


def _with_input_order(df: DataFrame) -> DataFrame:
    order_cols = (
        F.col("_metadata.file_path"),
        F.col("_metadata.file_block_start"),
        F.monotonically_increasing_id(),
    )
    return df.withColumns(dict(zip(INPUT_ORDER, order_cols)))


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files into a ``line`` column, along with the ``INPUT_ORDER`` columns."""
    return _with_input_order(spark.read.schema("line string").text(path))


def scan_raw_csv(
    spark: SparkSession,
    path: str,
    missing: str = RAW_MISSING_MARKER,
    ordered: bool = False,
) -> DataFrame:
    """Read headerless, unquoted CSV files into the 14 fields by position, plus ``malformed_line``."""
    lines = scan_lines(spark, path)
    return split_lines(lines if ordered else lines.select("line"), missing)


def add_line_numbers(lines: DataFrame) -> DataFrame:
    """Replace the ordering columns from :func:`scan_lines` with ``source_file`` and a 1-based, per-file ``line_no``.

    The input is read twice and must already be materialized, since two scans may produce different file splits.
    """
    file_col, offset_col, row_col = INPUT_ORDER
    splits = lines.groupBy(file_col, offset_col).agg(
        F.count("*").alias("lines"), F.max(row_col).alias("last_row")
    )
    last_line_no = F.sum("lines").over(Window.partitionBy(file_col).orderBy(offset_col))
    shifts = broadcast_if_small(
        splits.select(
            file_col, offset_col, (last_line_no - F.col("last_row")).alias("shift")
        )
    )
    return lines.join(shifts, [file_col, offset_col]).select(
        file_col, (F.col(row_col) + F.col("shift")).alias("line_no"), "line"
    )


def find_first_existing_path(
    spark: SparkSession, candidate_paths: Sequence[str]
) -> str:
    for path in candidate_paths:
        if storage.exists(spark, path):
            return path
    raise FileNotFoundError(f"no input found; tried {', '.join(candidate_paths)}")


def _build_string_schema(column_names: Sequence[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in column_names])


def _parse_single_line_csv(
    spark: SparkSession, path: str, header: str, num_columns: int
) -> DataFrame:
    """Parse each line independently. Lines are read as one column so Spark validates each file's full header."""
    lines = (
        spark.read.schema(_build_string_schema([header]))
        .options(**_WHOLE_LINE_OPTIONS)
        .csv(path, enforceSchema=False)
    )
    line = F.col("line")
    column_names = [f"_c{index}" for index in range(num_columns)]
    corrupt_col = spark.conf.get("spark.sql.columnNameOfCorruptRecord")
    options = {
        name: str(value) for name, value in CSV_OPTIONS.items() if name != "header"
    }
    parsed = F.when(
        line.contains('"'),
        F.from_csv(
            line, _build_string_schema([*column_names, corrupt_col]).toDDL(), options
        ),
    )
    is_well_formed = F.col("parsed")[corrupt_col].isNull() & (
        F.regexp_count(line, F.lit('"')) % 2 == 0
    )
    parsed_cells = F.array(*(f"parsed.{name}" for name in column_names))
    cells = F.when(F.isnull("parsed"), F.split(line, ",")).when(
        is_well_formed, parsed_cells
    )
    return (
        _with_input_order(lines)
        .toDF("line", *INPUT_ORDER)
        .withColumn("parsed", parsed)
        .select("line", *INPUT_ORDER, explode_rows([{"cells": cells}]))
        .withColumn(
            MALFORMED_LINE, F.when(~F.array_size("cells").eqNullSafe(num_columns), line)
        )
    )


def _parse_multi_line_csv(
    spark: SparkSession, path: str, column_names: list[str]
) -> DataFrame:
    """Parse each file in multiline mode. Spark can validate headers only if the column names are unique."""
    can_validate_header = len(
        {name.lower() for name in column_names} - {"", MALFORMED_LINE}
    ) == len(column_names)
    positional_cols = [f"_c{index}" for index in range(len(column_names))]
    first_line = spark.read.text(path, lineSep="\n").first().value
    scan = spark.read.schema(
        _build_string_schema(
            [
                *(column_names if can_validate_header else positional_cols),
                MALFORMED_LINE,
            ]
        )
    ).options(**_PARSER_OPTIONS)
    scan = scan.csv(
        path,
        multiLine=True,
        enforceSchema=not can_validate_header,
        lineSep=None if "\r" in first_line else "\n",
    )
    return (
        _with_input_order(scan)
        .toDF(*positional_cols, MALFORMED_LINE, *INPUT_ORDER)
        .withColumn("cells", F.array(*positional_cols))
    )


def scan_header_csv(
    spark: SparkSession,
    candidate_paths: Sequence[str],
    ordered: bool = False,
    multi_line: bool = False,
    optional: Sequence[str] = tuple(CONTEXT_TYPES),
) -> DataFrame:
    """Read the first candidate path that exists, mapping the 14 fields by header name.

    ``optional`` columns are included if present, and other columns are ignored. For duplicate column names,
    the first occurrence is used. Lines with the wrong number of fields are kept in ``malformed_line``, as
    are the fragments of a record with a quoted line break. Set ``multi_line`` to parse such records, at the
    cost of making files unsplittable. The read fails if the files in a folder have different headers.
    """
    path = find_first_existing_path(spark, candidate_paths)
    first_row = (
        spark.read.schema("line string")
        .options(**_WHOLE_LINE_OPTIONS)
        .csv(path, header=False)
        .first()
    )
    header = first_row.line if first_row else ""
    column_names = next(csv.reader([header]))
    index_by_name = {
        name.strip(" "): index
        for index, name in reversed(list(enumerate(column_names)))
    }
    if missing_fields := [field for field in FIELDS if field not in index_by_name]:
        raise ValueError(f"the header of {path} lacks {', '.join(missing_fields)}")
    parsed_df = (
        _parse_multi_line_csv(spark, path, column_names)
        if multi_line
        else _parse_single_line_csv(spark, path, header, len(column_names))
    )
    field_exprs = (
        f"nullif(get(cells, {index_by_name[name]}), '') AS {name}"
        for name in (*FIELDS, *optional)
        if name in index_by_name
    )
    return parsed_df.selectExpr(
        *(INPUT_ORDER if ordered else ()), *field_exprs, MALFORMED_LINE
    )


def scan_delivery_folders(spark: SparkSession, root: str) -> DataFrame:
    """Read the subfolders of ``root`` into one row per file, with the folder name as ``folder_id``.

    Each folder also gets a placeholder row so that empty folders are included. ``folder_id`` is numeric if all
    folder names are. Each file must fit in memory; read larger ones with :func:`scan_header_csv`, which splits them.
    """
    folders = [
        path.split("/")[-1]
        for path, size in storage.list_path_sizes(spark, f"{root}/[!._]*").items()
        if size is None
    ]
    file_sizes = storage.list_path_sizes(spark, f"{root}/[!._]*/[!._]*")
    # Spark's file scan skips empty files, so add their rows explicitly.
    placeholder_rows = [(folder, None, None) for folder in folders]
    placeholder_rows += [
        (*path.split("/")[-2:], "") for path, size in file_sizes.items() if size == 0
    ]
    files_df = create_local_df(
        spark, placeholder_rows, "folder_id string, file_name string, body string"
    )
    if any(file_sizes.values()):
        path_parts = F.split("path", "/")
        root_depth = storage.qualify_path(spark, root).count("/") + 1
        binary_df = spark.read.load(
            root, format="binaryFile", recursiveFileLookup=True
        ).filter(F.size(path_parts) == root_depth + 2)
        files_df = files_df.union(
            binary_df.select(
                path_parts[root_depth],
                path_parts[root_depth + 1],
                F.col("content").cast("string"),
            )
        )
    all_numeric = all(
        re.fullmatch(r"0|-?[1-9][0-9]{0,17}", folder) for folder in folders
    )
    return files_df.withColumn(
        "folder_id", F.col("folder_id").cast("bigint" if all_numeric else "string")
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with the DataFrame as CSV, one file per partition."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(
    spark: SparkSession, path: str, schema: StructType, multi_line: bool = True
) -> DataFrame:
    """Read :func:`write_csv` output. If no value has a line break, disable ``multi_line`` to make files splittable."""
    # An empty field is null regardless of nullValue. A sentinel that never occurs keeps a quoted "" as an empty string.
    read_options = {
        "nullValue": "\N{NULL}null",
        "multiLine": multi_line,
        "lineSep": "\n",
    }
    return spark.read.schema(schema).options(**CSV_OPTIONS | read_options).csv(path)
