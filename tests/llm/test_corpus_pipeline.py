import random

import pytest

import corpus_pipeline
from cohortlens.sources.tables import table_path
from cohortlens.storage import materialize
from tests.llm.corpus import (
    make_corpus_table,
    make_documents,
    extra_columns_preserved,
    generate_prose,
    with_extra_columns,
)

# Synthetic question, not taken from a real benchmark.
BENCHMARK_QUESTION = "Which of the nine moons of the invented planet rises first on the longest night of its year?"
BOILERPLATE_FOOTER = "Subscribe to our newsletter."


@pytest.fixture
def data_dir(spark, tmp_path) -> str:
    make_corpus_table(spark, "benchmark", [(1, BENCHMARK_QUESTION)]).write.parquet(
        table_path(tmp_path, "benchmark")
    )
    return str(tmp_path)


def test_each_stage_removes_only_its_target_defects(spark, data_dir):
    rng = random.Random(1)
    clean = {
        doc_id: generate_prose(rng, rng.randint(150, 400)) for doc_id in range(200)
    } | {200: generate_prose(rng, 50_000)}
    low_quality = {300: clean[0].upper(), 301: "too short", 302: None, 303: ""}
    duplicates = {400: clean[1], 401: f"{clean[2]} And more."} | dict.fromkeys(
        range(600, 700), clean[4]
    )
    contaminated = {
        500: f"{generate_prose(rng, 150)} {BENCHMARK_QUESTION.replace('nine', 'ten')} {generate_prose(rng, 50)}"
    }
    texts = {
        doc_id: f"{text}\n{BOILERPLATE_FOOTER}" if doc_id % 4 == 1 else text
        for doc_id, text in clean.items()
    }
    texts |= low_quality | duplicates | contaminated
    null_id_text = generate_prose(rng, 200)
    rows = [(doc_id, text, "en", "web", None) for doc_id, text in texts.items()] + [
        (None, null_id_text, None, None, None)
    ]
    extra_cols = ("kept", "leaks", "n_lines_dropped", "component_id", "pieces")
    docs = with_extra_columns(
        make_corpus_table(spark, "documents", [*rows, rows[3]]), *extra_cols
    )

    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_docs, docs = docs, materialize(stage(spark, docs, data_dir))
        assert docs.dtypes == input_docs.dtypes and extra_columns_preserved(
            docs, *extra_cols
        )
        stage_outputs[name] = {row.doc_id: row.text for row in docs.collect()}
    assert stage_outputs["quality_rules"].keys() == {
        None,
        *clean,
        *duplicates,
        *contaminated,
    }
    assert (
        stage_outputs["line_dedup"]
        == {None: null_id_text} | clean | duplicates | contaminated
    )
    assert stage_outputs["minhash_near_dedup"].keys() == {None, *clean, *contaminated}
    assert stage_outputs["benchmark_decontamination"].keys() == {None, *clean}
    assert docs.filter("n_chars = length(text)").count() == len(clean) + 1
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)
    assert {row.doc_id for row in packed_df.collect()} == {None, *clean}


def test_pipeline_handles_empty_corpus(spark, data_dir):
    make_documents(spark, []).write.parquet(table_path(data_dir, "documents"))
    result = corpus_pipeline.run(spark, data_dir)
    assert result.collect() == [] and "sequence_id" in result.columns
