import json

import pyarrow.parquet as pq
import pytest

from cohortlens.cli import main
from cohortlens.queries.catalog import named_queries
from tests.rows import (
    EDGE_CASE_LINES,
    CSV_HEADER,
    column,
    line,
    make_patients_df,
    make_staged_df,
)


@pytest.fixture
def run(spark, tmp_path, database_name, capsys):
    """Provide a CLI runner that expands ``~`` to ``tmp_path`` and ``$DB`` to the test database, and returns stdout."""

    def run_command(command: str) -> str:
        main(
            [
                arg.replace("~", str(tmp_path))
                for arg in command.replace("$DB", database_name).split()
            ]
        )
        return capsys.readouterr().out

    (tmp_path / "raw").mkdir()
    (tmp_path / "raw" / "edge.data").write_text(EDGE_CASE_LINES)
    return run_command


def test_individual_commands_build_dashboard_from_raw_files(run, tmp_path):
    store_args = "--store ~/store --database $DB"
    assert (
        json.loads(run("stage --landing ~/raw --output ~/staged --quarantine ~/lines"))[
            "row_count"
        ]
        == 12
    )
    assert (
        json.loads(
            run(f"load --csv ~/absent ~/staged {store_args} --quarantine ~/bad")
        )["rows_loaded"]
        == 8
    )
    for _ in range(2):
        run(f"append --csv ~/staged {store_args} --quarantine ~/bad --delivery again")
    assert "|master      |16 " in run(f"export {store_args} --output ~/extracts")
    assert "high_risk_patients" in run(f"report {store_args} --output ~/report")
    run(f"dashboard {store_args} --output ~/board --gender Female --age 50 any")
    (kpi_file,) = (tmp_path / "board" / "kpis").glob("*.json")
    assert json.loads(kpi_file.read_text()) == {
        "total_patients": 4,
        "disease_prevalence": 100.0,
        "avg_age": 56.0,
        "high_risk_patients": 2,
    }


def test_raw_to_extracts_runs_full_pipeline(run, tmp_path):
    assert "avg_heart_rate" in run(
        "raw-to-extracts --landing ~/raw --work-dir ~/work --database $DB"
    )
    assert len(list((tmp_path / "work" / "extracts").iterdir())) == 4


def test_setup_store_from_uploads(run, small_tables):
    upload_args = f"--uploads {small_tables}/upload_files.parquet"
    assert json.loads(
        run(f"setup-store {upload_args} --store ~/s --database $DB --quarantine ~/q")
    )["rows_loaded"]


def test_setup_store_from_delivery_folders(spark, run, tmp_path, database_name):
    for path, age in {
        "week 2/staged.csv": "42",
        "week 1/backup.csv": "9",
        "week 1/revised.csv": "41",
    }.items():
        (tmp_path / "in" / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / path).write_text(f"{CSV_HEADER}\n{line(age=age)}\n")
    run("setup-store --folders ~/in --store ~/s --database $DB --quarantine ~/q")
    assert column(spark.table(f"{database_name}.patients"), "age", "patient_id") == [
        41,
        42,
    ]


def test_scenario_dashboard_and_scoring_commands_on_new_store(
    spark, run, small_tables, tmp_path
):
    visits = [
        f"{line(cholesterol=level)},7,2020-0{month}-01"
        for month, level in [(2, "250"), (1, "210")]
    ]
    (tmp_path / "staged.csv").write_text(
        "\n".join([f"{CSV_HEADER},subject_id,observed_on", *visits])
    )
    store_args = "--store ~/store --database $DB"
    run(
        f"load-to-scenarios --csv ~/staged.csv --geography {small_tables}/geography.parquet {store_args} --output ~/views"
    )
    progress_df = spark.read.parquet(f"{tmp_path}/views/risk_progress")
    assert column(progress_df, "cholesterol_change", "patient_id") == [40, None]
    assert "heatmap" in run(
        f"linked-dashboard {store_args} --picks {small_tables}/chart_picks.parquet --output ~/board"
    )
    run(f"select-model {store_args} --output ~/selected")
    run("score --csv ~/staged.csv --model ~/selected/model --output ~/scores")
    assert column(
        spark.read.parquet(f"{tmp_path}/scores").filter("probability < 0.5"),
        "subject_id",
    ) == [7, 7]


def test_streaming_and_training_commands(spark, run, tmp_path):
    for name, df in {
        "stored": make_patients_df(spark, {}, {"target": 1}),
        "staged": make_staged_df(spark, {}),
    }.items():
        (tmp_path / name).mkdir()
        pq.write_table(df.toArrow(), tmp_path / name / "0.parquet")
    run("live-kpis --landing ~/stored --checkpoint ~/c1 --output ~/kpis")
    run("train --parquet ~/stored --output ~/model")
    run(
        "live-risk-scoring --landing ~/staged --checkpoint ~/c2 --model ~/model --output ~/scores"
    )
    assert column(spark.read.parquet(f"{tmp_path}/kpis"), "disease_prevalence") == [50]
    assert column(spark.read.parquet(f"{tmp_path}/scores"), "probability") == [
        pytest.approx(0.5)
    ]


def test_named_query_prints_or_writes_results(spark, run, small_tables, tmp_path):
    assert "total_patients" in run(f"query kpi_summary --data {small_tables}")
    run(f"query export_extracts --data {small_tables} --output ~/out")
    assert spark.read.parquet(f"{tmp_path}/out/result").count() == 4
    assert (tmp_path / "out" / "master").exists()


def test_query_list_prints_all_named_queries(run, capsys):
    with pytest.raises(SystemExit, match="0"):
        run("query --list")
    assert [entry.split()[0] for entry in capsys.readouterr().out.splitlines()] == list(
        named_queries()
    )


def test_errors_are_not_swallowed(run):
    with pytest.raises(FileNotFoundError):
        run("load --csv ~/absent --store ~/store --database $DB --quarantine ~/bad")
    with pytest.raises(FileNotFoundError):
        run("export --store ~/store --database $DB --output ~/extracts")
    with pytest.raises(SystemExit):
        run("query no_such_query --data ~")
