"""The low-quality documents in these tests are deliberately corrupted synthetic prose."""

import random

import numpy as np
import pytest

from cohortlens.llm.mcd import chi_square_quantile, fit_mcd
from cohortlens.llm.quality import drop_low_quality, evaluate_quality
from cohortlens.llm.text_statistics import text_statistics
from cohortlens.runtime import create_local_df
from tests.llm.brute_force import base_statistics
from tests.llm.corpus import (
    make_corpus_table,
    make_documents,
    extra_columns_preserved,
    generate_prose,
    with_extra_columns,
    generate_words,
)
from tests.rows import collect_row_counts

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def test_text_statistics_match_reference_implementation(spark):
    rng = random.Random(1)
    fragments = [
        "a",
        "b",
        "A",
        "é😀",
        "#|",
        "<x>",
        " ",
        " ",
        " ",
        "\n",
        "\t",
        "\r\n",
        "\x0b",
        "\x1c",
        "\N{NO-BREAK SPACE}",
    ]
    texts = [
        None,
        "",
        " ",
        "a",
        "a a",
        "a a a",
        "a a a a",
        "a b c x a b c",
        "x\n \nx\n \nx ",
        generate_prose(rng, 60_000),
    ]
    texts += [
        "same " * 50_000,
        *("".join(rng.choices(fragments, k=rng.randint(0, 200))) for _ in range(300)),
    ]
    result = (
        text_statistics(make_documents(spark, texts))
        .orderBy("doc_id")
        .select(*COUNT_COLUMNS)
    )
    assert result.collect() == [base_statistics(text) for text in texts]


def test_chi_square_quantiles_match_reference_values():
    assert chi_square_quantile(0.95, 1) == pytest.approx(3.841, abs=1e-3)
    assert chi_square_quantile(0.975, 6) == pytest.approx(14.449, abs=1e-3)


def test_mcd_estimates_are_robust_to_one_third_outliers(spark, tmp_path):
    rng = np.random.default_rng(1)
    covariance = np.array([[1, 0.8, 0], [0.8, 1, 0.2], [0, 0.2, 2]])
    means = {"a": np.zeros(3), "b": np.array([50, -5, 1])}
    rows = [("too small", point.tolist()) for point in rng.normal(size=(10, 3))]
    for group, mean in means.items():
        outliers = rng.normal(mean + [5, -5, 0], 1, (1500, 3))
        rows += [
            (group, point.tolist())
            for point in [*rng.multivariate_normal(mean, covariance, 3000), *outliers]
        ]
    points = create_local_df(spark, rows, "group string, point array<double>")
    models = dict(fit_mcd(points, [0.001] * 3, str(tmp_path)).collect())
    assert set(models) == set(means)
    for group, model in models.items():
        precision = np.reshape(model.precision, (3, 3))
        assert model.centre == pytest.approx(means[group], abs=0.1)
        assert np.linalg.inv(precision) == pytest.approx(covariance, abs=0.25)
        assert model.log_det == pytest.approx(-np.linalg.slogdet(precision)[1])


def test_rejects_corrupted_text_using_per_group_baselines(spark):
    rng = random.Random(2)

    def generate_text() -> str:
        return generate_prose(rng, rng.randint(60, 400))

    corruptions = [
        str.upper,
        lambda t: t.replace(" ", " | "),
        lambda t: t.replace(" ", "$$$ "),
    ]
    cases = [("en", "web", generate_text(), True) for _ in range(120)] + [
        ("en", "web", generate_text(), True)
    ] * 100
    cases += [
        ("en", "web", corrupt(generate_text()), False) for corrupt in corruptions * 10
    ]
    cases += [("en", None, generate_text().upper(), True) for _ in range(55)] + [
        ("en", None, generate_text(), False)
    ]
    cases += [("en", f"rare {i}", generate_text(), True) for i in range(100)]
    cases += [
        ("en", "rare", corruptions[1](generate_text()), False),
        (None, None, corruptions[2](generate_text()), False),
    ]
    cases += [
        (None, None, generate_text(), True),
        ("en", "web", None, False),
        ("en", "web", "", False),
    ]
    rows = [
        (doc_id, text, lang, source, None)
        for doc_id, (lang, source, text, _) in enumerate(cases)
    ]
    results = (
        evaluate_quality(make_corpus_table(spark, "documents", rows))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.kept for row in results] == [should_keep for *_, should_keep in cases]
    assert [row.doc_id for row in results if row.distance is None] == [
        len(cases) - 2,
        len(cases) - 1,
    ]


def test_rejects_repetitive_text_in_otherwise_non_repetitive_corpus(spark):
    rng = random.Random(4)

    def generate_text(length: int, n_repeated: int = 0) -> str:
        words = generate_words(rng, length - n_repeated)
        return " ".join(words + words[:n_repeated])

    texts = [
        *map(generate_text, range(170, 230)),
        generate_text(200, 20),
        generate_text(200, 49),
    ]
    *inliers, outlier = (
        evaluate_quality(make_documents(spark, texts)).orderBy("doc_id").collect()
    )
    assert all(row.kept and row.distance is not None for row in inliers)
    assert (outlier.n_repeat_words, outlier.base_failed, outlier.kept) == (
        98,
        False,
        False,
    )


def test_falls_back_to_per_row_base_rules_without_a_model(spark):
    unique_words = [
        f"{word}{i}" for i, word in enumerate(generate_words(random.Random(3), 60))
    ]
    min_length_text = " ".join(unique_words[:50])
    half_repeated = " ".join(unique_words[:45] + unique_words[:15])
    texts = [
        min_length_text,
        min_length_text,
        " ".join(unique_words[:49]),
        half_repeated,
        " ".join(unique_words[:44] + unique_words[:15]),
        None,
    ]
    extra_columns = ("groups", "point", "kept", "n_words", "key_hash")
    docs = with_extra_columns(
        make_documents(spark, texts, ids=[1, 1, 1, None, None, 2]), *extra_columns
    )
    filtered = drop_low_quality(docs)
    assert filtered.columns == docs.columns and extra_columns_preserved(
        filtered, *extra_columns
    )
    assert collect_row_counts(filtered.select("doc_id", "text")) == {
        (1, min_length_text): 2,
        (None, half_repeated): 1,
    }


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(make_documents(spark, [])).collect() == []
