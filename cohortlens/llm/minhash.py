"""Shingling and MinHash sketches using one-permutation hashing with optimal densification (Shrivastava, 2017)."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from cohortlens.llm.batches import distinct


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function with the SplitMix64 constants."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


@dataclass(frozen=True)
class MinHasher:
    """Computes MinHash signatures and locality-sensitive hashing (LSH) buckets.

    Sets with Jaccard similarity s share no bucket with probability about ``(1 - s**rows)**bands``.
    With the defaults, this false negative rate is 3e-6 at s = 0.8 and below 1e-8 at s = 0.85.
    """

    shingle_words: int = 5
    bands: int = 32
    rows: int = 5
    seed: int = 1

    def __post_init__(self):
        if min(self.shingle_words, self.bands, self.rows) < 1:
            raise ValueError("shingle_words, bands and rows must be positive")

    def shingle_set(self, text: bytes) -> np.ndarray:
        """Return the sorted 64-bit hashes of a text's distinct shingles. The hash serves as the single permutation.

        Text is ASCII-lowercased and split on ASCII whitespace. A text with at least one word but fewer
        than ``shingle_words`` produces a single shingle.
        """
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        width = max(min(self.shingle_words, len(word_hashes)), 1)
        hashes = np.full(len(word_hashes) - width + 1, self.seed, np.uint64)
        for offset in range(width):
            hashes = _mix64(hashes + word_hashes[offset : offset + len(hashes)])
        return distinct(hashes)

    def probe_ranks(self) -> np.ndarray:
        """Return a matrix whose ``[j, i]`` is bin j's rank in bin i's probe order: itself first, then random."""
        n_bins = self.bands * self.rows
        sort_keys = np.random.default_rng(self.seed).random((n_bins, n_bins))
        np.fill_diagonal(sort_keys, -1)
        return sort_keys.argsort(axis=0).argsort(axis=0).astype(np.uint16)

    @staticmethod
    def signature(shingles: np.ndarray, probe_ranks: np.ndarray) -> np.ndarray:
        """Return the minimum hash per bin, filling each empty bin from the first non-empty bin it probes."""
        bins = (((shingles >> 32) * len(probe_ranks)) >> 32).astype(np.intp)
        min_indices = np.flatnonzero(np.concatenate([[True], bins[1:] != bins[:-1]]))
        return shingles[min_indices[probe_ranks[bins[min_indices]].argmin(axis=0)]]

    def shingles(self, text: Column) -> Column:
        """Return the text's full shingle set as an array of hashes."""

        @F.arrow_udf("array<bigint>")
        def shingles_udf(texts: pa.Array) -> pa.Array:
            shingle_sets = [
                self.shingle_set(text.as_py() or b"").view(np.int64) for text in texts
            ]
            return pa.array(shingle_sets, pa.list_(pa.int64()))

        return shingles_udf(text.cast("binary"))

    def sketch(self, text: Column) -> Column:
        """Return a struct of the shingle count, the set's 128-bit ``fingerprint`` and one LSH bucket per band.

        The fingerprint and buckets are null for an empty set.
        """
        probe_ranks = self.probe_ranks()
        weights = (
            np.random.default_rng(self.seed).integers(
                0, 2**64, (self.bands, self.rows), np.uint64
            )
            | 1
        )
        sketch_type = pa.struct(
            {
                "n_shingles": pa.int64(),
                "fingerprint": pa.binary(),
                "buckets": pa.list_(pa.int64()),
            }
        )

        def compute_sketch(text: bytes) -> tuple:
            shingles = self.shingle_set(text)
            if not len(shingles):
                return 0, None, None
            signature_bands = self.signature(shingles, probe_ranks).reshape(
                weights.shape
            )
            return (
                len(shingles),
                xxh3_128_digest(shingles.tobytes()),
                (signature_bands * weights).sum(axis=1).view(np.int64),
            )

        @F.arrow_udf("n_shingles bigint, fingerprint binary, buckets array<bigint>")
        def sketch_udf(texts: pa.Array) -> pa.Array:
            return pa.array(
                [compute_sketch(text.as_py() or b"") for text in texts], sketch_type
            )

        return sketch_udf(text.cast("binary"))
