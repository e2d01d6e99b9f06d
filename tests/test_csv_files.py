import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from cohortlens import runtime
from cohortlens.schema import FIELDS
from cohortlens.sources.csv_files import (
    INPUT_ORDER,
    read_csv,
    scan_header_csv,
    scan_raw_csv,
    write_csv,
)
from tests.rows import (
    CSV_HEADER,
    VALID_CSV_LINE,
    DEFAULT_TEXT_RECORD,
    collect_row_counts,
    column,
    line,
)


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(st.none() | st.text(' \t,"\\#\n\ré1', max_size=6), min_size=30))
@example(["", None, "a", "null", "\r\n", "\N{BYTE ORDER MARK}x", "\0", "x\0y"])
def test_strings_round_trip_through_write_and_read(spark, tmp_path_factory, texts):
    path = f"{tmp_path_factory.mktemp('csv')}/out"
    df = runtime.create_local_df(
        spark, zip(texts, reversed(texts)), "a string, b string"
    )
    write_csv(df, path)
    assert collect_row_counts(read_csv(spark, path, df.schema)) == collect_row_counts(
        df
    )


def test_write_csv_overwrites_output_with_header_and_nulls_as_empty(spark, tmp_path):
    for row in [(1, "old"), (2, None)]:
        write_csv(
            runtime.create_local_df(spark, [row], "a int, b string"), str(tmp_path)
        )
    assert [file.read_text() for file in tmp_path.glob("*.csv")] == ["a,b\n2,\n"]


def test_scan_raw_csv_accepts_custom_null_marker(spark, tmp_path):
    (tmp_path / "a.data").write_text(line(age="-9", thal="?") + "\r\n")
    record = scan_raw_csv(spark, str(tmp_path), missing="-9").first()
    assert (record.age, record.thal, record.target) == (None, "?", "0")


def test_input_order_is_preserved_across_files_and_splits(spark, tmp_path):
    for name, ages in [("b", range(20, 400)), ("a", range(20))]:
        (tmp_path / name).write_text(
            "\n".join([CSV_HEADER, *(line(age=str(age)) for age in ages)])
        )
    with runtime.settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        records = scan_header_csv(spark, [str(tmp_path)], ordered=True)
        assert records.select("source_offset").distinct().count() > 2
        assert column(records.orderBy(*INPUT_ORDER), "age") == [
            str(age) for age in range(400)
        ]


def test_reads_first_existing_path_and_resolves_columns_by_name(spark, tmp_path):
    header = ["note", *(f" {field}" for field in reversed(FIELDS))]
    values = ["x", *reversed(DEFAULT_TEXT_RECORD.values())]
    (tmp_path / "second.csv").write_text(
        f"\N{BYTE ORDER MARK}{','.join(header)}\r\n{','.join(values)}\r\n"
    )
    (tmp_path / "third.csv").write_text(f"{CSV_HEADER}\n{line(age='1')}\n")
    records = scan_header_csv(
        spark, [f"{tmp_path}/{name}.csv" for name in ("first", "second", "third")]
    )
    assert [row.asDict() for row in records.collect()] == [
        DEFAULT_TEXT_RECORD | {"malformed_line": None}
    ]


def test_flags_wrong_field_count_despite_column_pruning(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "\n".join(
            [CSV_HEADER, VALID_CSV_LINE[3:], VALID_CSV_LINE, VALID_CSV_LINE + ",1"]
        )
    )
    projected_df = scan_header_csv(spark, [str(tmp_path)]).select(
        "age", "malformed_line"
    )
    assert column(projected_df, "malformed_line") == [
        VALID_CSV_LINE[3:],
        None,
        VALID_CSV_LINE + ",1",
    ]


@pytest.mark.parametrize("multi_line", [False, True])
def test_uses_first_duplicate_column_and_parses_quoted_fields(
    spark, tmp_path, multi_line
):
    (tmp_path / "a.csv").write_text(
        f'"age","a, b",{CSV_HEADER},AGE\r\n"6""0","x,y",{VALID_CSV_LINE},1\r\n61,,{VALID_CSV_LINE},\r\n'
    )
    records = scan_header_csv(spark, [str(tmp_path)], multi_line=multi_line)
    assert records.select("age", "target", "malformed_line").collect() == [
        ('6"0', "0", None),
        ("61", "0", None),
    ]


def test_quoted_newline_is_malformed_unless_multi_line_is_enabled(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        f'{CSV_HEADER},note\n{line(age="1")},"two\nlines"\n{line(age="2")},plain\n'
    )
    multi_line_df = scan_header_csv(spark, [str(tmp_path)], multi_line=True)
    assert multi_line_df.select("age", "malformed_line").collect() == [
        ("1", None),
        ("2", None),
    ]
    single_line_df = scan_header_csv(spark, [str(tmp_path)])
    assert column(single_line_df, "malformed_line") == [
        f'{line(age="1")},"two',
        'lines"',
        None,
    ]


def test_file_not_found_error_lists_all_candidate_paths(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="one.csv.*two.csv"):
        scan_header_csv(spark, [f"{tmp_path}/one.csv", f"{tmp_path}/two.csv"])


def test_header_missing_required_column_raises(spark, tmp_path):
    (tmp_path / "a.csv").write_text(CSV_HEADER.replace("thal", "Thal"))
    with pytest.raises(ValueError, match="lacks thal"):
        scan_header_csv(spark, [str(tmp_path)])


@pytest.mark.parametrize("multi_line", [False, True])
def test_header_mismatch_across_files_raises(spark, tmp_path, multi_line):
    (tmp_path / "a.csv").write_text(f"{CSV_HEADER}\n{VALID_CSV_LINE}\n")
    (tmp_path / "b.csv").write_text(f"{','.join(reversed(FIELDS))}\n{VALID_CSV_LINE}\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        scan_header_csv(spark, [str(tmp_path)], multi_line=multi_line).collect()
