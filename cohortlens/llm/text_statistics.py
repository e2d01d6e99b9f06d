"""Compute text statistics using built-in Spark functions, without a shuffle."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_NGRAM_SIZE = 3


def _ngram_at(words: Column, start: Column) -> list[Column]:
    return [
        words[start + offset] if offset else words[start]
        for offset in range(REPEAT_NGRAM_SIZE)
    ]


def _filter_adjacent_duplicates(
    sorted_items: Column, is_equal: Callable[[Column, Column], Column]
) -> Column:
    def has_adjacent_duplicate(item: Column, index: Column) -> Column:
        return is_equal(item, F.get(sorted_items, index - 1)) | is_equal(
            item, F.get(sorted_items, index + 1)
        )

    return F.filter(sorted_items, has_adjacent_duplicate)


def _hash_ngrams(words: Column) -> Column:
    """Return a sorted array with one long per word n-gram: hash in the high 32 bits, position in the low 32."""

    def pack_hash_and_position(_: Column, position: Column) -> Column:
        return F.shiftleft(F.xxhash64(*_ngram_at(words, position)), 32).bitwiseOR(
            position
        )

    start_words = F.slice(
        words, 1, F.greatest(F.size(words) - REPEAT_NGRAM_SIZE + 1, F.lit(0))
    )
    return F.sort_array(F.transform(start_words, pack_hash_and_position))


def _candidate_duplicate_ngrams(words: Column, ngram_hashes: Column) -> Column:
    """Return the text and position of the few n-grams that share a hash, sorted so that duplicates are adjacent."""
    candidates = _filter_adjacent_duplicates(
        ngram_hashes, lambda a, b: F.shiftright(a.bitwiseXOR(b), 32) == 0
    )
    positions = F.transform(
        candidates, lambda packed: packed.bitwiseAND(0xFFFFFFFF).cast("int")
    )

    def build_ngram(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", *_ngram_at(words, start)).cast("binary").alias("run"),
            start.alias("at"),
        )

    return F.sort_array(F.transform(positions, build_ngram))


def _count_words_in_repeats(candidates: Column) -> Column:
    starts = F.sort_array(
        _filter_adjacent_duplicates(candidates, lambda a, b: a["run"] == b["run"])["at"]
    )

    def merge_span(acc: Column, start: Column) -> Column:
        end = start + REPEAT_NGRAM_SIZE
        return F.struct(
            (acc["count"] + end - F.greatest(start, acc["end"])).alias("count"),
            end.alias("end"),
        )

    return F.aggregate(
        starts, F.struct(F.lit(0).alias("count"), F.lit(0).alias("end")), merge_span
    )["count"]


def text_statistics(texts: DataFrame) -> DataFrame:
    """Replace the ``text`` column with its statistics. Words are split on ASCII whitespace; null text has no words.

    - ``n_words``, ``word_chars``: number of words and total code points in them
    - ``n_symbols`` (see ``SYMBOL_PATTERN``), ``n_capitals``, ``n_non_letters``: counts among those code points
    - ``n_lines``, ``n_dup_lines``: number of non-blank lines, and how many of them duplicate an earlier line
    - ``n_repeat_words``: number of words covered by a repeated trigram, including its first occurrence

    Materialize the result before filtering on it, or Spark will inline the expressions once per use in the filter.
    """
    words, lines = F.col("words"), F.col("lines")
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count("unusual", F.lit(SYMBOL_PATTERN)),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_words_in_repeats(F.col("suspects")),
        "n_lines": F.size(lines),
        "n_capitals": F.regexp_count("unusual", F.lit(r"\p{Lu}")),
        "n_non_letters": F.regexp_count("unusual", F.lit(r"[^\p{L}\p{M}]")),
    }
    return (
        texts.withColumn("text", F.coalesce("text", F.lit("")))
        .withColumn("words", F.regexp_extract_all("text", F.lit(r"\S+"), 0))
        .withColumn(
            "lines", F.filter(F.split("text", "\n"), lambda line: line.rlike(r"\S"))
        )
        .withColumn("unusual", F.regexp_replace("text", r"[a-z \t-\r]+", ""))
        .withColumn("hashed", _hash_ngrams(words))
        .withColumn("suspects", _candidate_duplicate_ngrams(words, F.col("hashed")))
        .withColumns({name: count.cast("long") for name, count in counts.items()})
        .drop("text", "words", "lines", "unusual", "hashed", "suspects")
    )
