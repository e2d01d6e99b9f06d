"""Test the named queries for docstrings and, if they have no reference SQL, for a stable output schema."""

import sys

import pytest

from cohortlens.queries.catalog import named_queries

QUERIES = named_queries()
SQL_STATEMENTS = {
    name: getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None)
    for name, query in QUERIES.items()
}
ORDERED_QUERIES = {
    "cholesterol_by_age_gender",
    "heart_rate_by_decade",
    "high_risk_patients",
    "high_risk_segments",
    "prevalence_by_chest_pain",
    "preview_rows",
    "statistics_extract",
    "story_findings",
}


@pytest.mark.parametrize("name", [name for name in QUERIES if not SQL_STATEMENTS[name]])
def test_query_without_reference_sql_has_same_schema_on_edge_case_and_empty_tables(
    spark, odd_tables, empty_tables, name
):
    edge_case_result, empty_result = (
        QUERIES[name](spark, tables).toArrow() for tables in (odd_tables, empty_tables)
    )
    assert edge_case_result.num_rows > 0
    assert (edge_case_result.schema.names, edge_case_result.schema.types) == (
        empty_result.schema.names,
        empty_result.schema.types,
    )


def test_every_query_has_a_docstring():
    assert all(query.__doc__ for query in QUERIES.values())
