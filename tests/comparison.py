"""Helpers for checking results against independent reference implementations."""

import math
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortlens.sources.tables import SCHEMAS, table_path


def run_sql(query: str, data_dir: str | Path) -> pa.Table:
    """Run a query in DuckDB with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(query).to_arrow_table()


def _rows(table: pa.Table, ordered: bool) -> list[tuple]:
    if not ordered:
        sort_fields = sorted(
            table.schema, key=lambda field: pa.types.is_floating(field.type)
        )
        table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _values_match(a: object, b: object) -> bool:
    both_floats = isinstance(a, float) and isinstance(b, float)
    return math.isclose(a, b, rel_tol=1e-10, abs_tol=1e-12) if both_floats else a == b


def assert_matches_sql(
    result_df: DataFrame, query: str, data_dir: str | Path, ordered: bool = False
) -> None:
    """Assert that column names, types and rows match the DuckDB result, within floating-point tolerance."""
    actual = result_df.toArrow()
    expected = run_sql(query, data_dir)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types, (
        actual.schema.types,
        expected.schema.types,
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for actual_row, expected_row in zip(
        _rows(actual, ordered), _rows(expected, ordered)
    ):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), (actual_row, expected_row)


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    """Compute ROC AUC, the probability that a positive outranks a negative, using average ranks for ties."""
    n_positives = int((labels == 1).sum())
    return (scores.rank()[labels == 1].sum() - n_positives * (n_positives + 1) / 2) / (
        n_positives * (len(labels) - n_positives)
    )
