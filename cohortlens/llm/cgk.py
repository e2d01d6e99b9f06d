"""Approximate edit distance search using the CGK embedding (Chakraborty, Goldenberg and Koucký, 2016).

The embedding is a random walk over a sequence: each step emits the current symbol, and a random function
of the step and symbol decides whether to advance. Walks over similar sequences resynchronize soon after
each edit, so a small edit distance maps to a small Hamming distance, which can be detected by sampling a
few coordinates (Zhang and Zhang, 2017). Symbols are 32-bit hashes, and 0 is used for padding.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from cohortlens.llm.batches import distinct, concat_ranges

# Minimum item length per size class. Each item uses the windows of the largest class it qualifies for.
CLASS_LENGTHS = (1, 2, 3, 5, 8, 12, 18, 27, 40, 60)
SAMPLES_PER_WALK = 6
COORDINATES_PER_SAMPLE = 5

_CALIBRATION_TRIALS = 2000
_MAX_WALKS = 200
_WINDOWS_PER_PASS = 8192
_CELLS_PER_PASS = 1 << 17


def edit_budget(length: int, max_edit_percent: int) -> int:
    return length * max_edit_percent // 100


@dataclass(frozen=True)
class Sequences:
    """Sequences packed into one flat array, each followed by enough padding to fill any window."""

    symbols: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, symbols: np.ndarray, lengths: Sequence[int]) -> "Sequences":
        lengths = np.asarray(lengths, np.int64)
        padded_lengths = lengths + CLASS_LENGTHS[-1]
        starts = np.cumsum(padded_lengths) - padded_lengths
        padded = np.zeros(padded_lengths.sum() + CLASS_LENGTHS[-1], np.uint32)
        padded[concat_ranges(starts, lengths)] = symbols
        return cls(padded, starts, lengths)

    def places(
        self, seq_ids: np.ndarray, counts: np.ndarray, stride: int = 1
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sequence IDs and offsets of ``counts`` evenly spaced windows per sequence."""
        return np.repeat(seq_ids, counts), concat_ranges(
            np.zeros_like(counts), counts, stride
        )

    def windows(
        self, seq_ids: np.ndarray, offsets: np.ndarray, width: int
    ) -> np.ndarray:
        """Return one row per window, with a trailing padding symbol that stops walks from advancing."""
        rows = sliding_window_view(self.symbols, width + 1)[
            self.starts[seq_ids] + offsets
        ]
        rows[:, -1] = 0
        return rows

    def columns(
        self, seq_ids: np.ndarray, offsets: np.ndarray, height: int
    ) -> np.ndarray:
        """Return one column per substring, zero-padded at positions outside its sequence."""
        positions = offsets + np.arange(height)[:, None]
        in_bounds = (positions >= 0) & (positions < self.lengths[seq_ids])
        return (
            self.symbols.take(self.starts[seq_ids] + positions, mode="clip") * in_bounds
        )


class CgkEmbedding:
    """A random CGK embedding of windows, with several coordinate samples used as LSH keys."""

    def __init__(self, width: int, rng: np.random.Generator):
        # Each sample draws one coordinate from each segment of the walk so that it covers different symbols.
        segments = np.array_split(
            np.arange(2 * width), min(COORDINATES_PER_SAMPLE, 2 * width)
        )
        sampled_steps = np.array(
            [rng.choice(segment, SAMPLES_PER_WALK) for segment in segments]
        )
        self.samples_at = [
            np.nonzero(sampled_steps == step)[1].tolist()
            for step in range(sampled_steps.max() + 1)
        ]
        self.multipliers = rng.integers(0, 2**32, len(self.samples_at), np.uint32) | 1

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """Hash each sample's coordinates, returning an array of shape (samples, windows)."""
        symbols = windows.ravel()
        positions = np.arange(0, windows.size, windows.shape[1])
        keys = np.zeros((SAMPLES_PER_WALK, len(windows)), np.uint32)
        for multiplier, samples in zip(self.multipliers, self.samples_at):
            hashes = symbols.take(positions, mode="wrap")
            hashes *= multiplier
            for sample in samples:
                keys[sample] += hashes
            positions += hashes >> 31
        return keys


class _LshBuckets:
    """Item windows bucketed by the LSH keys of one walk. A key-prefix bitmap filters out most probes."""

    def __init__(self, keys: np.ndarray):
        order = np.argsort(keys, axis=None)
        self.keys = keys.ravel()[order]
        self.windows = (order % keys.shape[1]).astype(np.int32)
        self.shift = max(27 - keys.size.bit_length(), 10)
        self.occupied = np.zeros(1 << (32 - self.shift), bool)
        self.occupied[self.keys >> self.shift] = True

    def collisions(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of (probe window, item window) pairs that share a key."""
        probes = np.flatnonzero(self.occupied.take(keys >> self.shift, mode="wrap"))
        bucket_starts = np.searchsorted(self.keys, keys.ravel()[probes])
        has_match = self.keys.take(bucket_starts, mode="clip") == keys.ravel()[probes]
        probes = probes[has_match]
        bucket_starts = bucket_starts[has_match]
        counts = (
            np.searchsorted(self.keys, self.keys[bucket_starts], "right")
            - bucket_starts
        )
        return (
            np.repeat(probes % keys.shape[1], counts),
            self.windows[concat_ranges(bucket_starts, counts)],
        )


def _apply_random_edits(
    symbols: np.ndarray, num_edits: int, rng: np.random.Generator
) -> list[int]:
    """Return a copy with ``num_edits`` random substitutions, insertions or deletions at distinct positions."""
    edited = symbols.tolist()
    for position in np.sort(rng.permutation(len(symbols))[:num_edits])[::-1].tolist():
        new_symbol = int(rng.integers(1, 2**32))
        edited[position : position + 1] = (
            [new_symbol],
            [new_symbol, edited[position]],
            [],
        )[new_symbol % 3]
    return edited


class SizeClass:
    """Window parameters and walks for items of at least ``length`` symbols, calibrated to a target recall.

    Text windows start every ``stride`` symbols, and item windows start at every symbol. The window width
    is ``length - stride + 1``, so every occurrence of an item contains a full window and exact matches
    always collide. Walks are added until the target recall is reached on simulated worst cases:
    minimum-length items with the maximum number of edits, placed at a random offset in a text.
    """

    def __init__(
        self, length: int, max_edit_percent: int, target_recall: float, seed: int
    ):
        self.stride = max(length // 3, 1)
        self.width = length - self.stride + 1
        rng = np.random.default_rng([seed, length])
        # Round up to cover slightly longer items in the class, whose budget allows one more edit.
        num_edits = min(
            math.ceil(length * max_edit_percent / 100),
            edit_budget(length * 3 // 2, max_edit_percent),
        )
        items = rng.integers(1, 2**32, (_CALIBRATION_TRIALS, length), np.uint32)
        texts = rng.integers(
            1,
            2**32,
            (_CALIBRATION_TRIALS, length + num_edits + 2 * self.stride),
            np.uint32,
        )
        for item, text, offset in zip(
            items, texts, rng.integers(0, self.stride, _CALIBRATION_TRIALS)
        ):
            edited = _apply_random_edits(item, num_edits, rng)
            text[offset : offset + len(edited)] = edited
        self.walks = list(self._walks_until_found(items, texts, target_recall, rng))

    def _walks_until_found(
        self,
        items: np.ndarray,
        texts: np.ndarray,
        target_recall: float,
        rng: np.random.Generator,
    ) -> Iterator[CgkEmbedding]:
        def hash_windows(
            walk: CgkEmbedding, rows: np.ndarray, stride: int
        ) -> np.ndarray:
            windows = sliding_window_view(rows, self.width, axis=1)[
                :, ::stride
            ].reshape(-1, self.width)
            return walk.keys(np.pad(windows, [(0, 0), (0, 1)])).reshape(
                SAMPLES_PER_WALK, len(rows), -1
            )

        expected_misses = (1 - target_recall) * len(items)
        allowed_misses = max(expected_misses - 2 * expected_misses**0.5, 0)
        for num_walks in count(1):
            yield (walk := CgkEmbedding(self.width, rng))
            has_collision = (
                hash_windows(walk, items, 1)[..., None]
                == hash_windows(walk, texts, self.stride)[..., None, :]
            ).any((0, 2, 3))
            items = items[~has_collision]
            texts = texts[~has_collision]
            if len(items) <= allowed_misses:
                return
            if num_walks == _MAX_WALKS:
                raise ValueError("the target recall is out of reach at this edit rate")


class WindowIndex:
    """LSH index over the item windows of one size class."""

    def __init__(self, size: SizeClass, items: Sequences, item_ids: np.ndarray):
        self.size = size
        self.items, self.offsets = items.places(
            item_ids, items.lengths[item_ids] - size.width + 1
        )
        windows = items.windows(self.items, self.offsets, size.width)
        self.buckets = [_LshBuckets(walk.keys(windows)) for walk in size.walks]

    def candidates(self, texts: Sequences) -> Iterator[np.ndarray]:
        """Yield batches of candidate rows (text ID, item ID, estimated start offset of the item in the text)."""
        width, stride = self.size.width, self.size.stride
        counts = np.where(
            texts.lengths > 0,
            (np.maximum(texts.lengths - width, 0) + stride - 1) // stride + 1,
            0,
        )
        all_text_ids, all_offsets = texts.places(np.arange(len(counts)), counts, stride)
        for start in range(0, len(all_text_ids), _WINDOWS_PER_PASS):
            text_ids = all_text_ids[start : start + _WINDOWS_PER_PASS]
            offsets = all_offsets[start : start + _WINDOWS_PER_PASS]
            windows = texts.windows(text_ids, offsets, width)
            hits = (
                buckets.collisions(walk.keys(windows))
                for walk, buckets in zip(self.size.walks, self.buckets)
            )
            pairs = distinct(
                np.concatenate(
                    [probes * len(self.items) + matches for probes, matches in hits]
                )
            )
            probes, matches = np.divmod(pairs, len(self.items))
            yield np.column_stack(
                [
                    text_ids[probes],
                    self.items[matches],
                    offsets[probes] - self.offsets[matches],
                ]
            )


def find_closest_substrings(
    patterns: np.ndarray, regions: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each column, return the edit distance, start and end of the region's closest substring to the pattern.

    Each dynamic programming cell packs the distance into its high 32 bits and the alignment's start
    offset into its low 32 bits.
    """
    edit_cost = 1 << 32
    positions = np.arange(len(regions) + 1)[:, None]
    row = np.broadcast_to(positions, (len(positions), regions.shape[1]))
    for symbols in patterns:
        next_row = row + edit_cost
        np.minimum(
            next_row[1:], row[:-1] + edit_cost * (regions != symbols), out=next_row[1:]
        )
        row = (
            np.minimum.accumulate(next_row - edit_cost * positions)
            + edit_cost * positions
        )
    distances, starts = np.divmod(row.min(axis=0), edit_cost)
    return distances, starts, row.argmin(axis=0)


class EditDistanceSearcher:
    """Finds substrings whose edit distance to an item is at most ``max_edit_percent`` of the item's length."""

    def __init__(
        self,
        items: Sequences,
        max_edit_percent: int,
        target_recall: float,
        seed: int = 1,
    ):
        self.items = items
        self.max_edit_percent = max_edit_percent
        class_ids = np.searchsorted(CLASS_LENGTHS, items.lengths, "right") - 1
        self.indexes = [
            WindowIndex(
                SizeClass(length, max_edit_percent, target_recall, seed),
                items,
                item_ids,
            )
            for class_id, length in enumerate(CLASS_LENGTHS)
            if len(item_ids := np.flatnonzero(class_ids == class_id))
        ]

    def matches(self, texts: Sequences) -> np.ndarray:
        """Return the closest match found for each (text, item) pair, breaking ties by earliest position.

        The result is a sorted array of rows (text ID, item ID, edit distance, start, end).
        """
        best_matches = np.zeros((0, 5), np.int64)
        for index in self.indexes:
            pending = []
            for candidates in index.candidates(texts):
                pending.append(candidates)
                if sum(map(len, pending)) > _CELLS_PER_PASS:
                    best_matches = self._with_verified(best_matches, pending, texts)
                    pending = []
            best_matches = self._with_verified(best_matches, pending, texts)
        return best_matches

    def _with_verified(
        self, best_matches: np.ndarray, pending: list[np.ndarray], texts: Sequences
    ) -> np.ndarray:
        candidates = np.unique(np.concatenate([best_matches[:0, :3], *pending]), axis=0)
        lengths = self.items.lengths[candidates[:, 1]]
        verified = [best_matches]
        for length in distinct(lengths).tolist():
            length_group = candidates[lengths == length]
            batches = np.array_split(
                length_group,
                min(
                    len(length_group) * length // _CELLS_PER_PASS + 1, len(length_group)
                ),
            )
            verified += [self._verified(batch, length, texts) for batch in batches]
        ranked = np.unique(np.concatenate(verified), axis=0)
        return ranked[np.diff(ranked[:, :2], axis=0, prepend=-1).any(axis=1)]

    def _verified(
        self, candidates: np.ndarray, length: int, texts: Sequences
    ) -> np.ndarray:
        """Verify candidates for items of the given length by exact edit distance, and return the matches."""
        max_edits = edit_budget(length, self.max_edit_percent)
        text_ids, item_ids, offsets = candidates.T
        offsets = offsets - 2 * max_edits
        patterns = self.items.columns(item_ids, np.zeros_like(item_ids), length)
        regions = texts.columns(text_ids, offsets, length + 4 * max_edits)

        # Each item symbol with no match near its expected position costs an edit. This prunes most candidates.
        has_nearby_match = np.zeros(patterns.shape, bool)
        for shift in range(4 * max_edits + 1):
            has_nearby_match |= patterns == regions[shift : shift + length]
        is_viable = has_nearby_match.sum(axis=0) >= length - max_edits
        if not is_viable.any():
            return np.zeros((0, 5), np.int64)
        distances, starts, ends = find_closest_substrings(
            patterns[:, is_viable], regions[:, is_viable]
        )
        rows = np.column_stack(
            [
                text_ids[is_viable],
                item_ids[is_viable],
                distances,
                offsets[is_viable] + starts,
                offsets[is_viable] + ends,
            ]
        )
        return rows[distances <= max_edits]
