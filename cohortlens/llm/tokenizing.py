"""Fast, exact tokenization for large volumes of text."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Encoding, Tokenizer
from xxhash import xxh3_64_intdigest

from cohortlens.llm.batches import concat_ranges, iter_text_slices

TOKEN_TYPE = np.dtype("<u4")

_SLICE_BYTES = 2 * 1024**2
_WORDS_PER_CALL = 256
_MAX_KNOWN_WORDS = 1_000_000
_MAX_KNOWN_IDS = 8_000_000
_FIRST_COMBINING_BYTE = "\N{COMBINING GRAVE ACCENT}".encode()[0]
_PROBE = " It's 12.5  Words, U.S.A.,\tOr\n\nso...: É \N{COMBINING ACUTE ACCENT}x\r\n(The End.) "


def _normalise_texts(texts: pa.Array) -> pa.Array:
    """Reduce distinct words by lowercasing word-initial ASCII letters and splitting periods and commas from letters."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].copy()
    is_letter = (data | 0x20) - ord("a") < 26
    # Preserve case before a combining mark, which may compose only with the lowercase letter.
    data[1:-1] |= (
        is_letter[1:-1] & (data[:-2] == ord(" ")) & (data[2:] < _FIRST_COMBINING_BYTE)
    ) * np.uint8(0x20)
    punct_positions = (
        np.flatnonzero(
            is_letter[:-1] & ((data[1:] == ord(".")) | (data[1:] == ord(",")))
        )
        + 1
    )
    offsets = offsets - offsets[0]
    buffers = offsets + np.searchsorted(punct_positions, offsets), np.insert(
        data, punct_positions, ord(" ")
    )
    return pa.LargeStringArray.from_buffers(len(texts), *map(pa.py_buffer, buffers))


class TextEncoder:
    """Encodes texts with a ``tokenizers`` definition, without special tokens, padding or truncation.

    Many tokenizers ignore case and whitespace, and tokenize words and punctuation independently. If a probe
    string confirms this, each distinct word is encoded once and cached. The cache is cleared when full, and
    is reused across tasks when the encoder is broadcast. Other tokenizers encode each text in full.
    """

    def __init__(self, tokenizer_path: str):
        self._tokenizer = Tokenizer.from_file(tokenizer_path)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._forget()
        added_tokens = " ".join(
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        probe = f"{_PROBE}{added_tokens} {added_tokens.title()}"
        self.by_word = (
            self._encode(probe).ids
            == self._encode_by_word(pa.array([probe]))[0].tolist()
        )

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the token ids of each text in order. Null text yields an empty array."""
        for chunk in iter_text_slices(texts, _SLICE_BYTES):
            if self.by_word:
                yield from self._encode_by_word(chunk)
            else:
                yield from (
                    np.array(self._encode(text).ids, TOKEN_TYPE)
                    for text in chunk.to_pylist()
                )

    def _encode(self, text: str) -> Encoding:
        return self._tokenizer.encode(text, add_special_tokens=False)

    def _remember(self, words: list[str]) -> None:
        """Cache the token ids of new words. Encoding them as one string and splitting by offset is twice as fast."""
        ids, bounds = [], [self._bounds]
        for batch_start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[batch_start : batch_start + _WORDS_PER_CALL]
            encoding = self._encode(" ".join(batch))
            word_ends = np.cumsum([len(word) + 1 for word in batch]) - 1
            token_starts = [start for start, _ in encoding.offsets]
            bounds.append(
                len(self._ids) + len(ids) + np.searchsorted(token_starts, word_ends)
            )
            ids += encoding.ids
        self._ids, self._bounds = np.concatenate(
            [self._ids, np.array(ids, TOKEN_TYPE)]
        ), np.concatenate(bounds)

    def _forget(self) -> None:
        """Reset the cache to hold only the empty string. Its arrays use a quarter of the memory of a dict."""
        self._words = pa.array([""], pa.large_string())
        self._ids, self._bounds = np.zeros(0, TOKEN_TYPE), np.zeros(2, np.int64)
        self._sorted_hashes, self._slot_by_hash = np.array(
            [xxh3_64_intdigest(b"")], np.uint64
        ), np.zeros(1, np.int32)

    def _slots_of(self, words: pa.Array) -> np.ndarray:
        """Return the cache slot of each word, inserting any that are missing. ``words`` must be distinct."""
        if len(self._words) > _MAX_KNOWN_WORDS or len(self._ids) > _MAX_KNOWN_IDS:
            self._forget()
        word_bytes = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(map(xxh3_64_intdigest, word_bytes), np.uint64, len(words))
        order = np.argsort(hashes)
        hashes, words = hashes[order], words.take(order)
        positions = np.searchsorted(self._sorted_hashes, hashes)
        slots = self._slot_by_hash.take(positions, mode="clip")
        misses = np.flatnonzero(
            pc.not_equal(self._words.take(slots), words).to_numpy(zero_copy_only=False)
        )
        slots[misses] = len(self._words) + np.arange(len(misses))
        self._sorted_hashes = np.insert(
            self._sorted_hashes, positions[misses], hashes[misses]
        )
        self._slot_by_hash = np.insert(
            self._slot_by_hash, positions[misses], slots[misses]
        )
        self._words = pa.concat_arrays(
            [self._words, words.take(misses)], pa.system_memory_pool()
        )
        self._remember(words.take(misses).to_numpy(zero_copy_only=False).tolist())
        return slots[np.argsort(order)]

    def _encode_by_word(self, texts: pa.Array) -> list[np.ndarray]:
        words = pc.ascii_split_whitespace(_normalise_texts(texts))
        dict_encoded = words.flatten().dictionary_encode()
        slots = self._slots_of(dict_encoded.dictionary)
        starts = self._bounds[slots]
        ends = self._bounds[slots + 1]
        word_indices = dict_encoded.indices.to_numpy()
        token_counts = (ends - starts)[word_indices]
        ids = self._ids[concat_ranges(starts[word_indices], token_counts)]
        token_offsets = np.concatenate([[0], np.cumsum(token_counts)])
        return np.split(ids, token_offsets[words.offsets.to_numpy()[1:-1]])
