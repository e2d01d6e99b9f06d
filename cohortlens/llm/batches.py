"""NumPy and Arrow array helpers for executor-side code."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def iter_text_slices(texts: pa.Array, max_bytes: int) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``max_bytes`` to limit a task's memory usage.

    Nulls become empty strings. Texts are never split, so a slice can exceed the limit by at most
    the size of its last text.
    """
    texts = texts.fill_null("")
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // max_bytes, prepend=-1)
    )
    for start, end in zip(starts, [*starts[1:], len(texts)]):
        yield texts.slice(start, end - start)


def concat_ranges(starts: np.ndarray, counts: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate ranges of ``counts[i]`` values that begin at ``starts[i]`` and increase by ``step``."""
    offsets = np.cumsum(counts) - counts
    return np.repeat(starts - offsets * step, counts) + np.arange(
        0, counts.sum() * step, step
    )


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Several times faster than ``numpy.unique`` on hashes."""
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_first[1:])
    return sorted_values[is_first]
