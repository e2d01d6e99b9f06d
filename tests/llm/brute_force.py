"""Brute-force reference implementations of the operators."""

import re
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from itertools import combinations

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text: str | None, shingle_size: int) -> set[tuple[str, ...]]:
    words = WORD_PATTERN.findall(
        re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    )
    return {
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, 1))
    } - {()}


def smallest_reachable(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def duplicate_groups(texts: Mapping[int, str | None], shingle_size: int) -> list[tuple]:
    shingle_sets = {
        doc_id: shingles(text, shingle_size) for doc_id, text in texts.items()
    }

    def is_similar(a: set, b: set) -> bool:
        return bool(a) and 100 * len(a & b) >= 80 * (len(a) + len(b) - len(a & b))

    component_ids = smallest_reachable(
        shingle_sets,
        [
            (a, b)
            for a, b in combinations(shingle_sets, 2)
            if is_similar(shingle_sets[a], shingle_sets[b])
        ],
    )
    return [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id in sorted(shingle_sets)
    ]


def base_statistics(text: str | None) -> tuple[int, int, int, int, int]:
    """Return ``(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words)`` for a text."""
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def edit_distance(pattern: Sequence, text: Sequence, anywhere: bool = False) -> int:
    """Return the Levenshtein distance to ``text``, or to its closest substring if ``anywhere`` is set."""
    row = [0 if anywhere else i for i in range(len(text) + 1)]
    for pattern_token in pattern:
        prev_row, row = row, [row[0] + 1]
        for i, text_token in enumerate(text):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[i + 1] + 1,
                    prev_row[i] + (pattern_token != text_token),
                )
            )
    return min(row) if anywhere else row[-1]
