"""Tests for benchmark decontamination. All benchmark items are synthetic."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortlens.llm.cgk import find_closest_substrings
from cohortlens.llm.decontamination import (
    LeakFinder,
    ContaminationConfig,
    drop_contaminated,
    find_leaks,
)
from cohortlens.storage import get_shared_root, size
from tests.llm.brute_force import edit_distance
from tests.llm.corpus import (
    make_corpus_table,
    make_documents,
    extra_columns_preserved,
    with_extra_columns,
    generate_words,
)
from tests.rows import collect_row_counts

TOKEN_IDS = st.integers(1, 3)


def apply_random_edits(rng: random.Random, item: list[str], n_edits: int) -> list[str]:
    edited = list(item)
    for position in sorted(rng.sample(range(len(item)), n_edits), reverse=True):
        edited[position : position + 1] = rng.choice(
            [["changed"], ["added", edited[position]], []]
        )
    return edited


def embed_in_random_text(rng: random.Random, passage: list[str]) -> str:
    return " ".join(
        generate_words(rng, rng.randint(0, 30))
        + passage
        + generate_words(rng, rng.randint(0, 30))
    )


def make_leak_finder(items: list[list[str]], **config_kwargs) -> LeakFinder:
    return LeakFinder(
        range(len(items)),
        [" ".join(item) for item in items],
        ContaminationConfig(**config_kwargs),
    )


@settings(deadline=None, database=None)
@given(st.lists(TOKEN_IDS, min_size=1), st.lists(TOKEN_IDS, min_size=1))
def test_verification_finds_closest_substring(pattern, region):
    (edits,), (start,), (end,) = find_closest_substrings(
        np.array(pattern)[:, None], np.array(region)[:, None]
    )
    assert (
        edits
        == edit_distance(pattern, region, anywhere=True)
        == edit_distance(pattern, region[start:end])
    )


def test_finds_exact_matches_of_every_length():
    rng = random.Random(1)
    items = [
        [f"{word}{length}" for word in generate_words(rng, length)]
        for length in [*range(1, 100), 400]
    ]
    texts = [embed_in_random_text(rng, item) for item in items for _ in range(10)]
    for i, (text, leaks) in enumerate(zip(texts, make_leak_finder(items).leaks(texts))):
        matches = [
            (item_id, edits, text[start:end]) for item_id, edits, start, end in leaks
        ]
        assert matches == [(i // 10, 0, " ".join(items[i // 10]))]


@pytest.mark.parametrize("target_recall", [0.95, 0.99])
def test_meets_target_recall_at_max_edit_distance(target_recall):
    rng = random.Random(2)
    items = [generate_words(rng, length) for length in range(7, 107)]
    texts = [
        embed_in_random_text(rng, apply_random_edits(rng, item, len(item) * 15 // 100))
        for item in items
        for _ in range(20)
    ]
    leaks = make_leak_finder(items, target_recall=target_recall).leaks(texts)
    assert (
        np.mean(
            [
                i // 20 in [leak[0] for leak in doc_leaks]
                for i, doc_leaks in enumerate(leaks)
            ]
        )
        >= target_recall
    )


def test_reported_leaks_agree_with_brute_force():
    rng = random.Random(3)
    items = [generate_words(rng, length) for length in (8, 14, 20, 33)]
    texts = [
        embed_in_random_text(
            rng, apply_random_edits(rng, item, rng.randint(0, len(item) // 3))
        )
        for item in items * 40
    ]
    expected, reported = set(), set()
    for i, (text, leaks) in enumerate(zip(texts, make_leak_finder(items).leaks(texts))):
        distances = [edit_distance(item, text.split(), anywhere=True) for item in items]
        expected |= {
            (i, item_id, edits)
            for item_id, edits in enumerate(distances)
            if 100 * edits <= 15 * len(items[item_id])
        }
        reported |= {(i, item_id, edits) for item_id, edits, _, _ in leaks}
        assert all(
            edit_distance(items[item_id], text[start:end].split()) == edits
            for item_id, edits, start, end in leaks
        )
    assert reported <= expected and len(texts) > len(expected) >= len(
        reported
    ) >= 0.95 * len(expected)


@pytest.mark.parametrize("block_bytes", [40, 10**6])
def test_handles_edge_case_items_and_documents(spark, block_bytes):
    german_item = "Wie groß ist die Straße, bitte?"
    long_prefix = " ".join(generate_words(random.Random(4), 300_000))
    items = [
        (1, german_item),
        (1, german_item),
        (2, german_item),
        (None, "天气很好吗"),
        (4, None),
        (5, ""),
        (6, "?!"),
    ]
    texts = [
        None,
        "",
        "?!",
        f"Maß: {german_item.upper().replace(' ', ' | ')}",
        "今天天气很好吗？",
        f"{long_prefix}\n{german_item}",
    ]
    config = ContaminationConfig(block_bytes=block_bytes)
    rows = sorted(
        find_leaks(
            make_documents(spark, texts),
            make_corpus_table(spark, "benchmark", items),
            config,
        ).collect()
    )
    matches = [
        [(leak.item_id, row.text[leak.start : leak.end]) for leak in row.leaks]
        for row in rows
    ]
    uppercase_match = "WIE | GROSS | IST | DIE | STRASSE, | BITTE"
    assert matches == [
        [],
        [],
        [],
        [(1, uppercase_match), (2, uppercase_match)],
        [(None, "天气很好吗")],
        [(1, german_item[:-1]), (2, german_item[:-1])],
    ]


def test_multi_block_benchmark_does_not_materialize_corpus(spark):
    rng = random.Random(5)
    items = [" ".join(generate_words(rng, 12)) for _ in range(6)]
    texts = [
        " ".join([*generate_words(rng, 20_000), *items[:count]]) for count in (0, 1, 6)
    ] * 2
    benchmark = make_corpus_table(spark, "benchmark", enumerate(items))
    bytes_before = size(spark, get_shared_root(spark))
    rows = sorted(
        find_leaks(
            make_documents(spark, texts),
            benchmark,
            ContaminationConfig(block_bytes=150),
        ).collect()
    )
    assert [[leak.item_id for leak in row.leaks] for row in rows] == [
        [],
        [0],
        list(range(6)),
    ] * 2
    assert size(spark, get_shared_root(spark)) - bytes_before < 20_000


def test_drops_rows_by_text_not_id_and_preserves_columns(spark):
    docs = with_extra_columns(
        make_documents(
            spark, ["a b c", "fine", "fine", "x a b c", None], [None, 1, 1, 1, None]
        ),
        "leaks",
    )
    clean_df = drop_contaminated(
        docs,
        with_extra_columns(
            make_corpus_table(spark, "benchmark", [(1, "a b c")]), "doc_id"
        ),
    )
    assert clean_df.columns == docs.columns and extra_columns_preserved(
        clean_df, "leaks"
    )
    assert collect_row_counts(clean_df.select("doc_id", "text")) == {
        (1, "fine"): 2,
        (None, None): 1,
    }


def test_handles_empty_tables(spark):
    assert (
        drop_contaminated(
            make_documents(spark, ["a"]), make_corpus_table(spark, "benchmark", [])
        ).count()
        == 1
    )
    assert (
        find_leaks(
            make_documents(spark, []), make_corpus_table(spark, "benchmark", [(1, "a")])
        ).collect()
        == []
    )
