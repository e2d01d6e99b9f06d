import pytest
from pyspark.sql import functions as F

from cohortlens.llm.resuming import run_resumably
from cohortlens.sources.tables import table_path
from tests.llm.corpus import make_corpus_table, make_documents
from tests.rows import column


@pytest.fixture
def run(spark, tmp_path):
    """Provide a runner for text-replacement stages that returns the executed stage names and final texts."""
    make_documents(spark, ["a", "b", None]).write.parquet(
        table_path(tmp_path, "documents")
    )
    make_corpus_table(spark, "benchmark", [(1, "x")]).write.parquet(
        table_path(tmp_path, "benchmark")
    )

    def run_stages(**stage_exprs):
        executed_stages = []

        def make_stage(name):
            return (
                lambda _, docs, __: executed_stages.append(name)
                or docs.withColumn("text", F.expr(stage_exprs[name])).dropna()
            )

        stages = [(name, make_stage(name)) for name in stage_exprs]
        *_, output_path = run_resumably(
            spark, stages, str(tmp_path), f"{tmp_path}/work", ["benchmark"]
        ).values()
        return executed_stages, column(spark.read.parquet(output_path), "text", "text")

    return run_stages


def test_resumes_from_failed_stage(run):
    with pytest.raises(Exception, match="stopped"):
        run(shout="upper(text)", double="IF(text = 'B', raise_error('stopped'), text)")
    assert run(shout="upper(text)", double="text || text") == (["double"], ["AA", "BB"])
    assert run(shout="upper(text)", double="text || text") == ([], ["AA", "BB"])
    assert run(double="text || text") == (["double"], ["aa", "bb"])


def test_changed_input_invalidates_checkpoints(spark, tmp_path, run):
    assert run(shout="upper(text)") == (["shout"], ["A", "B"])
    make_documents(spark, ["c"]).write.parquet(
        table_path(tmp_path, "documents"), mode="append"
    )
    assert run(shout="upper(text)") == (["shout"], ["A", "B", "C"])
    make_corpus_table(spark, "benchmark", [(2, "y")]).write.parquet(
        table_path(tmp_path, "benchmark"), mode="append"
    )
    assert run(shout="upper(text)") == (["shout"], ["A", "B", "C"])


def test_stages_with_empty_output_are_not_rerun(run):
    assert run(clear="string(NULL)", shout="upper(text)") == (["clear", "shout"], [])
    assert run(clear="string(NULL)", shout="upper(text)") == ([], [])
