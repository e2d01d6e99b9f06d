"""These tests use nonsense words as synthetic insults."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from cohortlens.llm.toxicity import (
    HASH_BITS,
    CharacterNgrams,
    ToxicityModel,
    score_toxicity,
    train_toxicity_model,
)
from tests.llm.corpus import (
    make_corpus_table,
    make_documents,
    extra_columns_preserved,
    generate_prose,
    with_extra_columns,
)
from tests.rows import column

INSULTS = ["snorkwit", "blathergob", "drizzlecrump"]


def generate_comment(rng: random.Random, insults: list[str]) -> str:
    return " ".join(
        f"{generate_prose(rng, rng.randint(10, 40))} {insult}"
        for insult in insults or [""] * 3
    )


@pytest.fixture(scope="module")
def training():
    rng = random.Random(1)
    return [
        (generate_comment(rng, rng.choices(INSULTS, k=3 * toxic)), toxic)
        for toxic in [1, 0, 0, 0, 0] * 50
    ]


@pytest.fixture(scope="module")
def model(spark, training):
    texts = [text for text, _ in training] + [None, "", INSULTS[0], INSULTS[0]]
    ids = [*range(len(texts) - 1), None]
    labels = [(doc_id, None, toxic) for doc_id, (_, toxic) in enumerate(training)]
    labels += [
        labels[0],
        (0, None, 0),
        (250, None, 1),
        (251, None, 1),
        (252, None, None),
        (None, None, 0),
        (999, 0, 1),
    ]
    docs = with_extra_columns(
        make_documents(spark, texts, ids), "toxic", "id", "features"
    )
    return train_toxicity_model(
        docs, with_extra_columns(make_corpus_table(spark, "labels", labels), "text")
    )


def test_ngram_frequencies_match_reference_implementation():
    texts = ["", "I", "Banana, BANANA bandana!", "Größe\n😀 ab"]
    row_indices, _, values = CharacterNgrams().frequencies(
        texts, np.arange(1 << HASH_BITS)
    )
    for row_index, text in enumerate(texts):
        padded_words = [f" {word} " for word in re.findall(r"\w+", text.casefold())]
        counts = Counter(
            word[i : i + n]
            for word in padded_words
            for n in range(3, 7)
            for i in range(len(word) - n + 1)
        )
        n_chars = sum(len(word) - 2 for word in padded_words)
        assert sorted(
            values[row_indices == row_index] ** 2 * (n_chars + 200) / 1000
        ) == pytest.approx(sorted(counts.values()))


def test_model_ratios_match_smoothed_log_count_ratios(model, training):
    ngrams = CharacterNgrams()
    counts = [Counter(), Counter()]
    for text, toxic in training:
        counts[toxic].update(ngrams.present(text).tolist())
    total = counts[0].total() + counts[1].total()
    non_toxic, toxic = (
        np.array([class_counts[b] for b in model.buckets])
        * total
        / class_counts.total()
        + 2
        for class_counts in counts
    )
    assert model.ratios == pytest.approx(np.log(toxic / non_toxic))


def test_classifies_unseen_texts_with_inflected_insults(spark, model):
    rng = random.Random(2)
    variants = [*INSULTS, "SNORKWITS!", "blathergobbing", "megadrizzlecrump"]
    labels = [1, 0] * 100
    docs = make_documents(
        spark,
        [generate_comment(rng, rng.choices(variants, k=3 * toxic)) for toxic in labels],
    )
    assert (
        np.mean(
            np.equal(column(score_toxicity(docs, model), "predicted", "doc_id"), labels)
        )
        >= 0.98
    )


def test_scores_edge_case_rows_using_full_text(spark, model):
    long_text = generate_prose(random.Random(3), 250_000)
    texts = [
        None,
        "",
        "?",
        long_text,
        long_text + f" {INSULTS[0]}" * 10_000,
        INSULTS[1],
        INSULTS[1],
    ]
    scored = score_toxicity(
        with_extra_columns(make_documents(spark, texts), "score", "label"), model
    ).orderBy("doc_id")
    scores = column(scored, "score")
    assert 0 < scores[0] == scores[1] == scores[2] < 0.5 and scores[5] == scores[6] <= 1
    assert column(scored, "predicted") == [
        0,
        0,
        0,
        0,
        1,
        1,
        1,
    ] and extra_columns_preserved(scored, "label")


def test_model_round_trips_through_save_and_load(spark, model, tmp_path):
    model.save(spark, f"{tmp_path}/model")
    assert ToxicityModel.load(spark, f"{tmp_path}/model") == model


@pytest.mark.parametrize("texts", [[], ["only harmless words"] * 3])
def test_scores_default_to_half_when_a_training_class_is_missing(spark, texts):
    docs = make_documents(spark, texts)
    model = train_toxicity_model(
        docs,
        make_corpus_table(
            spark, "labels", [(doc_id, 1, 0) for doc_id in range(len(texts))]
        ),
    )
    assert column(score_toxicity(docs, model), "score") == [0.5] * len(texts)
