"""Test the built-in corpus queries on the sample tables against independent reference results."""

import html
import re
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from cohortlens.llm import queries
from cohortlens.sources.tables import table_path
from tests.comparison import area_under_roc
from tests.llm import brute_force


def read_column_by_id(data_dir: str, table_name: str, column: str) -> dict:
    table = pq.read_table(table_path(data_dir, table_name))
    return dict(zip(table.column(0).to_pylist(), table[column].to_pylist()))


@pytest.fixture(scope="module")
def texts(sample_tables) -> dict[int, str]:
    return read_column_by_id(sample_tables, "documents", "text")


@pytest.mark.parametrize(
    ("query", "statement", "table", "key"),
    [
        (queries.archived_pages, queries.ARCHIVED_PAGES_SQL, "pages", "page_id"),
        (
            queries.texts_without_boilerplate,
            queries.TEXTS_WITHOUT_BOILERPLATE_SQL,
            "documents",
            "doc_id",
        ),
    ],
    ids=["archived_pages", "texts_without_boilerplate"],
)
def test_queries_match_reference_sql(
    spark, sample_tables, query, statement, table, key
):
    with duckdb.connect() as connection:
        connection.read_parquet(table_path(sample_tables, table)).create_view(table)
        expected = connection.sql(statement).to_arrow_table().sort_by(key)
    actual = query(spark, sample_tables).toArrow().sort_by(key)
    assert (
        actual.schema.types == expected.schema.types
        and actual.to_pylist() == expected.to_pylist()
    )


def test_detects_all_verbatim_benchmark_leaks(spark, sample_tables, texts):
    items = {
        item_id: text.casefold()
        for item_id, text in read_column_by_id(
            sample_tables, "benchmark", "text"
        ).items()
    }
    expected = {
        (doc_id, item_id)
        for doc_id, text in texts.items()
        for item_id in items
        if items[item_id] in text.casefold()
    }
    rows = queries.benchmark_leaks(spark, sample_tables).collect()
    assert len(rows) == len(texts) and all(
        row.contaminated == bool(row.leaks) for row in rows
    )
    assert (
        expected
        and {
            (row.doc_id, leak.item_id)
            for row in rows
            for leak in row.leaks
            if not leak.edits
        }
        == expected
    )


def test_detects_all_license_notices(spark, sample_tables, texts):
    license_by_notice = {
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
        "All rights reserved.": "LicenseRef-All-Rights-Reserved",
        "Released under the MIT License.": "MIT",
    }
    expected = {
        doc_id: [name for notice, name in license_by_notice.items() if notice in text]
        for doc_id, text in texts.items()
    }
    assert (
        dict(
            queries.document_licenses(spark, sample_tables)
            .select("doc_id", "licenses")
            .collect()
        )
        == expected
    )


def test_packed_pieces_have_valid_checksums_and_fill_sequences(
    spark, sample_tables, texts
):
    tokenizer = Tokenizer.from_file(queries.get_tokenizer_path())
    token_ids = {
        doc_id: np.array([*tokenizer.encode(text).ids, 1], "<u4")
        for doc_id, text in texts.items()
    }
    tokens_per_sequence = Counter()
    tokens_per_doc = Counter()
    for piece in (
        queries.packed_pieces(spark, sample_tables).orderBy("offset").collect()
    ):
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start :][: piece.length]
        )
        assert (piece.offset, piece.doc_tokens) == (
            tokens_per_sequence[piece.sequence_id],
            len(token_ids[piece.doc_id]),
        )
        tokens_per_sequence[piece.sequence_id] += piece.length
        tokens_per_doc[piece.doc_id] += piece.length
    assert tokens_per_doc == {doc_id: len(ids) for doc_id, ids in token_ids.items()}
    assert max(
        tokens_per_sequence.values()
    ) == 2048 and tokens_per_sequence.total() > 0.99 * 2048 * len(tokens_per_sequence)


def test_page_texts_match_article_content(spark, sample_tables):
    def extract_article_text(page_html: str) -> str:
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    expected = {
        page_id: extract_article_text(page_html)
        for page_id, page_html in read_column_by_id(
            sample_tables, "pages", "html"
        ).items()
    }
    rows = queries.page_texts(spark, sample_tables).collect()
    assert {row.page_id: row.text for row in rows} == expected and all(
        row.n_chars == len(row.text) for row in rows
    )


def test_quality_verdicts_match_labels(spark, sample_tables, texts):
    labels = read_column_by_id(sample_tables, "labels", "quality")
    rows = queries.quality_verdicts(spark, sample_tables).collect()
    assert {row.doc_id: row[1:6] for row in rows} == {
        doc_id: brute_force.base_statistics(t) for doc_id, t in texts.items()
    }
    eval_rows = [row for row in rows if row.doc_id in labels and not row.base_failed]
    assert np.mean([row.kept == labels[row.doc_id] for row in eval_rows]) > 0.99


def test_drops_only_frequent_lines(spark, sample_tables, texts):
    doc_freq = Counter(
        line for text in texts.values() for line in set(text.split("\n"))
    )
    rows = queries.texts_without_boilerplate(spark, sample_tables).collect()
    dropped = {
        line
        for row in rows
        for line in set(texts[row.doc_id].split("\n")) - set(row.text.split("\n"))
    }
    assert (
        len(rows) == len(texts)
        and doc_freq.most_common(1)[0][0] in dropped
        and min(map(doc_freq.get, dropped)) >= 3
    )


def test_loss_spans_cover_each_non_system_turn_once(spark, sample_tables):
    turns = pq.read_table(table_path(sample_tables, "conversations")).to_pylist()
    expected = Counter(
        (t["conv_id"], t["role"], t["text"] + "<|im_end|>")
        for t in turns
        if t["role"] != "system"
    )
    rows = queries.chat_examples(spark, sample_tables).collect()
    training_targets = (
        (row.conv_id, row.perspective, row.text[start:end])
        for row in rows
        for start, end in row.loss_spans
    )
    assert Counter(training_targets) == expected


def test_duplicate_groups_match_brute_force(spark, sample_tables, texts):
    assert sorted(
        queries.duplicate_groups(spark, sample_tables).collect()
    ) == brute_force.duplicate_groups(texts, 2)


def test_toxicity_is_accurate_on_held_out_documents(spark, sample_tables, texts):
    scores = (
        queries.toxicity_scores(spark, sample_tables).toPandas().set_index("doc_id")
    )
    assert dict(scores.held_out) == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in texts
    }
    held_out = (
        scores.assign(
            toxic=scores.index.map(read_column_by_id(sample_tables, "labels", "toxic"))
        )
        .query("held_out")
        .dropna()
    )
    assert (
        area_under_roc(held_out.toxic, held_out.score) > 0.9
        and np.mean(held_out.predicted == held_out.toxic) > 0.94
    )


@pytest.mark.parametrize(
    ("query", "shuffles", "uses_python"),
    [
        (queries.chat_examples, 1, False),
        (queries.document_licenses, 0, False),
        (queries.benchmark_leaks, 0, True),
    ],
)
def test_physical_plans_have_expected_shuffles_and_python_operators(
    spark, small_tables, capsys, query, shuffles, uses_python
):
    query(spark, small_tables).explain()
    plan = capsys.readouterr().out
    assert (
        len(re.findall(r"\bExchange", plan)) == shuffles
        and len(re.findall("Python|Pandas", plan)) == uses_python
    )
