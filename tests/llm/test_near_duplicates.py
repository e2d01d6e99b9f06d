import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlens.llm import frames, near_duplicates
from cohortlens.llm.components import connected_components
from cohortlens.llm.minhash import MinHasher
from cohortlens.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from cohortlens.runtime import create_local_df
from tests.llm import brute_force
from tests.llm.corpus import (
    make_documents,
    extra_columns_preserved,
    with_extra_columns,
    generate_words,
)
from tests.rows import collect_row_counts


def apply_random_edits(
    rng: random.Random, original: list[str], n_edits: int
) -> list[str]:
    edited = list(original)
    for position in rng.sample(range(len(edited)), n_edits):
        edited[position] = f"new{rng.random()}"
    return edited


def generate_near_duplicates(rng: random.Random) -> list[str]:
    """Generate clusters of chained and branching edits, with many pairs near the similarity threshold."""
    texts = []
    for _ in range(12):
        cluster = [generate_words(rng, rng.choice([12, 40, 100]))]
        for _ in range(14):
            parent = rng.choice(cluster[-3:])
            edited = apply_random_edits(
                rng, parent, rng.randint(0, len(parent) // 14 + 1)
            )
            cluster.append(edited + generate_words(rng, rng.randint(0, 2)))
        texts += map(" ".join, cluster)
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize("size", [5, 40, 2000])
def test_signatures_estimate_jaccard_similarity(size):
    """Small sets leave most bins empty, so this holds only if densification is unbiased."""
    hasher = MinHasher(shingle_words=1)
    ranks, estimates = hasher.probe_ranks(), []
    for trial in range(200):
        union = [f"w{trial}-{i}" for i in range(size)]
        a, b = (
            hasher.shingle_set(" ".join(subset).encode())
            for subset in (union[: size * 4 // 5], union[size // 5 :])
        )
        estimates.append(
            np.mean(hasher.signature(a, ranks) == hasher.signature(b, ranks))
        )
    assert np.mean(estimates) == pytest.approx(0.6, abs=0.015)
    assert np.std(estimates) < 0.06


def test_connected_components_handles_long_paths_and_star_graphs(spark, tmp_path):
    rng = random.Random(1)
    nodes = rng.sample(range(-500, 500), 400)
    edges = [
        *zip(nodes[:100], nodes[1:100]),
        *((nodes[100], node) for node in nodes[100:250]),
    ]
    edges += [tuple(rng.sample(nodes[250:], 2)) for _ in range(90)] * 2
    result = connected_components(
        create_local_df(spark, edges, "a long, b long"), str(tmp_path)
    )
    expected = brute_force.smallest_reachable(nodes, edges)
    assert sorted(result.collect()) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


def test_groups_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(frames, "MAX_BROADCAST_KEYS", 0)
    rng = random.Random(2)
    long_doc = generate_words(rng, 40_000)
    texts = [
        *generate_near_duplicates(rng),
        None,
        "",
        " \n",
        None,
        "One",
        "oNE\t",
        "É",
        "é",
        "a b c d e",
        "a b c d e f",
        "a b c d",
    ]
    texts += [
        " ".join(long_doc),
        " ".join(apply_random_edits(rng, long_doc, 500)),
        " ".join(long_doc[:20_000] + generate_words(rng, 20_000)),
    ]
    docs = with_extra_columns(
        make_documents(spark, texts), "node", "root", "text_hash", "kept"
    ).repartition(3)
    result = near_duplicate_groups(docs, MinHasher(2))
    assert sorted(result.collect()) == brute_force.duplicate_groups(
        dict(enumerate(texts)), 2
    )


def test_groups_match_brute_force_with_single_lsh_bucket(spark, monkeypatch):
    original_sketch = MinHasher.sketch
    monkeypatch.setattr(
        MinHasher,
        "sketch",
        lambda *args: original_sketch(*args).withField("buckets", F.expr("array(0L)")),
    )
    texts = generate_near_duplicates(random.Random(3))
    result = near_duplicate_groups(make_documents(spark, texts), MinHasher(2))
    assert sorted(result.collect()) == brute_force.duplicate_groups(
        dict(enumerate(texts)), 2
    )


@pytest.fixture
def proposed(monkeypatch) -> list[int]:
    """Record how many candidate pairs each round verifies against the full shingle sets."""
    original_verify = near_duplicates._confirmed
    counts = []

    def count_and_verify(pairs, *args):
        counts.append(pairs.distinct().count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed", count_and_verify)
    return counts


def test_avoids_all_pairs_verification_for_near_threshold_texts_without_a_hub(
    spark, proposed
):
    rng = random.Random(5)
    originals = [generate_words(rng, length) for length in (52, 70)]
    texts = [
        " ".join(apply_random_edits(rng, original, 1))
        for original in originals
        for _ in range(600)
    ]
    result = near_duplicate_groups(make_documents(spark, texts))
    assert sorted(result.collect()) == brute_force.duplicate_groups(
        dict(enumerate(texts)), 5
    )
    assert sum(proposed) < 40 * len(texts)


def test_candidate_count_scales_linearly_with_group_size(spark, proposed):
    rng = random.Random(4)
    original = generate_words(rng, 100)
    edited_docs = [
        apply_random_edits(rng, original, rng.randint(1, 2)) for _ in range(1000)
    ]
    extended_docs = [original + generate_words(rng, 60) for _ in range(500)]
    result = near_duplicate_groups(
        make_documents(spark, map(" ".join, edited_docs + extended_docs)), MinHasher(2)
    )
    assert result.filter("kept").count() == 501
    assert sum(proposed) < 5 * 1500


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    a, b, c = (" ".join(generate_words(random.Random(seed), 60)) for seed in range(3))
    rows = [
        (3, a),
        (3, a),
        (4, f"{a} more"),
        (None, a),
        (None, b),
        (4, c),
        (7, None),
        (7, None),
        (8, ""),
        (9, ""),
    ]
    extra_columns = ("leads", "text_hash", "key_id", "count")
    docs = with_extra_columns(
        make_documents(
            spark, [text for _, text in rows], [doc_id for doc_id, _ in rows]
        ),
        *extra_columns,
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns and extra_columns_preserved(
        deduplicated, *extra_columns
    )
    expected = [(3, a), (None, b), (4, c), (7, None), (8, ""), (9, "")]
    assert collect_row_counts(deduplicated.select("doc_id", "text")) == dict.fromkeys(
        expected, 1
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(make_documents(spark, [])).collect() == []
