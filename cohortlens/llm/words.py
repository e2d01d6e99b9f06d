"""Tokenise texts into sequences of word hashes, ignoring case, punctuation and whitespace."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import regex

# Scripts written without spaces. Each character is treated as a separate word.
UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)
WORD_CHAR_PATTERN = r"[\p{L}\p{M}\p{N}]"

_LAST_CODE_POINT = 0x3FFFF
_HASH_BASE = 0x9E3779B1


@dataclass(frozen=True)
class Words:
    """Words from a batch of texts, as flat arrays. Bounds are code point offsets in the case-folded text."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    per_text: np.ndarray


class WordHasher:
    """Vectorised tokeniser for batches of texts. Word hashes are 32-bit and never 0."""

    def __init__(self):
        alphabet = (
            np.arange(_LAST_CODE_POINT + 1, dtype="<u4")
            .tobytes()
            .decode("utf-32-le", "surrogatepass")
        )
        values = np.random.default_rng(0).integers(2, 2**32, len(alphabet), np.uint32)
        # Separators map to 0. The lowest bit flags characters that can be part of a multi-character word.
        self._values = np.zeros_like(values)
        for match in regex.finditer(f"{WORD_CHAR_PATTERN}+", alphabet):
            self._values[slice(*match.span())] = values[slice(*match.span())] | 1
        for match in regex.finditer(f"{UNSPACED_SCRIPT_PATTERN}+", alphabet):
            self._values[slice(*match.span())] &= 0xFFFFFFFE

    def characters(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash value of each case-folded character and the start offset of each text.

        Separators map to 0, and each text is zero-padded on both sides.
        """
        folded_texts = [text.casefold() for text in texts]
        code_points = np.frombuffer(
            " ".join(["", *folded_texts, ""]).encode("utf-32-le"), "<u4"
        )
        return self._values.take(code_points, mode="clip"), np.cumsum(
            [1, *(len(text) + 1 for text in folded_texts)]
        )

    def split(self, texts: Sequence[str]) -> Words:
        values, text_starts = self.characters(texts)
        same_word = ((values[1:] & values[:-1]) & 1).astype(bool)
        in_word = values != 0
        starts = np.flatnonzero(in_word[1:] & ~same_word) + 1
        ends = np.flatnonzero(in_word[:-1] & ~same_word) + 1

        # Compute each word's polynomial hash as a difference of prefix sums.
        powers = np.cumprod(
            np.full(len(values), _HASH_BASE, np.uint32), dtype=np.uint32
        )
        sums = np.cumsum(values * powers, dtype=np.uint32)
        hashes = (
            (sums[ends - 1] - sums[starts - 1])
            * powers[-starts]
            * np.uint32(pow(int(powers[-1]), -1, 2**32))
        )
        word_counts = np.diff(np.searchsorted(starts, text_starts))
        text_offsets = np.repeat(text_starts[:-1], word_counts)
        return Words(
            np.maximum(hashes ^ (hashes >> 15), 1),
            starts - text_offsets,
            ends - text_offsets,
            word_counts,
        )


def to_original_span(text: str, start: int, end: int) -> tuple[int, int]:
    """Map a span in the case-folded text, which may be longer, to the covering span in the original text."""
    if len(text.casefold()) == len(text):
        return int(start), int(end)
    folded_ends = np.cumsum([len(character.casefold()) for character in text])
    return (
        int(np.searchsorted(folded_ends, start, "right")),
        int(np.searchsorted(folded_ends, end)) + 1,
    )
