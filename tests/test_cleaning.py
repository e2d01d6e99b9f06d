import random
from datetime import datetime, timezone
from decimal import Decimal

from pyspark.sql import functions as F

from cohortlens.operators import cleaning
from cohortlens.operators.lines import split_lines
from cohortlens.runtime import create_local_df, settings
from cohortlens.schema import FIELDS
from cohortlens.sources.tables import read_table
from tests.rows import VALID_CSV_LINE, collect_row_counts, column, line, make_staged_df


def test_missing_values_take_precedence_over_invalid_values(spark):
    records = make_staged_df(
        spark,
        {},
        {"age": "old", "thal": " NA "},
        {"age": "old"},
        {"thal": None},
        {"thal": "?"},
    )
    statuses = column(cleaning.validate_records(records), "status", "record_no")
    assert statuses == ["loaded", "incomplete", "rejected", "incomplete", "rejected"]


def test_rejected_record_keeps_raw_values_and_reports_first_invalid_field(spark):
    valid_df, rejected_df = cleaning.split_rejects(
        make_staged_df(spark, {"gender": " 2 ", "oldpeak": "100"}, {"slope": "1e0"})
    )
    first, second = rejected_df.orderBy("record_no").collect()
    assert valid_df.isEmpty()
    assert (first.reject_reason, first.raw_value, first.oldpeak, first.age) == (
        "gender",
        " 2 ",
        "100",
        "55",
    )
    assert (second.reject_reason, second.raw_value) == ("slope", "1e0")


def test_values_are_recoded_before_rounding(spark):
    record = {"age": "39.5", "gender": "-0.0", "oldpeak": "1.15", "target": "0.01"}
    valid_df, _ = cleaning.split_rejects(
        make_staged_df(spark, record, {"gender": "0.6"})
    )
    assert collect_row_counts(valid_df.select(*record)) == {
        (40, "Female", Decimal("1.2"), 1): 1
    }


def test_chained_cleaning_steps_match_split_rejects(spark, odd_tables):
    records = read_table(spark, odd_tables, "staged_records")
    cleaned_df = (
        records.transform(cleaning.drop_incomplete)
        .transform(cleaning.binarize_target)
        .transform(cleaning.decode_gender)
        .transform(cleaning.conform_types)
        .dropna(subset=list(FIELDS))
    )
    assert collect_row_counts(cleaned_df) == collect_row_counts(
        cleaning.split_rejects(records)[0]
    )


def test_extra_columns_pass_through(spark):
    valid_df, _ = cleaning.split_rejects(
        make_staged_df(spark, {}).withColumn("ward.name", F.lit(" NA "))
    )
    assert valid_df.first()["ward.name"] == " NA "


def test_stamp_created_at_accepts_explicit_timestamp(spark):
    created_at = datetime(2024, 5, 6, tzinfo=timezone.utc)
    result_df = cleaning.stamp_created_at(make_staged_df(spark, {}), created_at)
    assert result_df.toArrow()["created_at"].to_pylist() == [created_at]


def test_split_lines_trims_fields_and_flags_malformed_lines(spark):
    # Intentionally malformed input.
    lines = [
        line(age=" 63.0 ", thal=" ? ", slope="\tx"),
        None,
        "  ",
        VALID_CSV_LINE + ",",
        VALID_CSV_LINE + "\r",
        "," * 13,
    ]
    rows = split_lines(create_local_df(spark, zip(lines), "line string")).collect()
    assert [row.malformed_line for row in rows] == [
        None,
        VALID_CSV_LINE + ",",
        VALID_CSV_LINE + "\r",
        None,
    ]
    assert (rows[0].age, rows[0].thal, rows[0].slope) == ("63.0", None, "\tx")
    assert set(rows[3]) == {None}
