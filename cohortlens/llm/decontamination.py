"""Find and remove documents that contain an exact or near-duplicate copy of a benchmark item."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from cohortlens.llm.batches import iter_text_slices
from cohortlens.llm.cgk import EditDistanceSearcher, Sequences
from cohortlens.llm.frames import join_lookup, broadcast_with_code, unique_column_name
from cohortlens.llm.words import WordHasher, to_original_span
from cohortlens.storage import materialize, scratch_folder

_SLICE_BYTES = 2 * 1024**2


@dataclass(frozen=True)
class ContaminationConfig:
    """Settings for benchmark contamination detection.

    An item has leaked if a passage matches it within ``max_edit_percent`` word edits per 100 item words.
    Exact copies are always found, and copies at the edit limit are found with probability ``target_recall``.
    The benchmark is indexed in blocks of about ``block_bytes`` of text, each costing one pass over the corpus.
    """

    max_edit_percent: int = 15
    target_recall: float = 0.95
    block_bytes: int = 2 * 1024**2

    def __post_init__(self):
        if not (
            0 <= self.max_edit_percent < 50
            and 0 < self.target_recall < 1
            and self.block_bytes > 0
        ):
            raise ValueError(
                "max_edit_percent must be under 50, target_recall a share, and block_bytes positive"
            )


class LeakFinder:
    """Searches texts for one block of benchmark items."""

    def __init__(
        self, item_ids: Sequence, item_texts: Sequence[str], config: ContaminationConfig
    ):
        self._item_ids = item_ids
        self._hasher = WordHasher()
        words = self._hasher.split(item_texts)
        items = Sequences.of(words.hashes, words.per_text)
        self._search = EditDistanceSearcher(
            items, config.max_edit_percent, config.target_recall
        )

    def leaks(self, texts: Sequence[str]) -> list[list[tuple]]:
        """Return a list of ``(item_id, edits, start, end)`` matches for each text."""
        words = self._hasher.split(texts)
        offsets = np.cumsum(words.per_text) - words.per_text
        leaks = [[] for _ in texts]
        for text_idx, item_idx, edits, start, end in self._search.matches(
            Sequences.of(words.hashes, words.per_text)
        ).tolist():
            span = to_original_span(
                texts[text_idx],
                words.starts[offsets[text_idx] + start],
                words.ends[offsets[text_idx] + end - 1],
            )
            leaks[text_idx].append((self._item_ids[item_idx], edits, *span))
        return leaks


def _find_block_leaks(
    items: DataFrame, text_col: str, config: ContaminationConfig
) -> Column:
    block = items.toArrow()
    finder = LeakFinder(block["item_id"].to_pylist(), block["text"].to_pylist(), config)
    broadcast_finder = broadcast_with_code(items.sparkSession, finder)
    return_type = DataType.fromDDL(
        f"array<struct<item_id: {items.dtypes[0][1]}, edits: int, start: bigint, end: bigint>>"
    )
    arrow_type = to_arrow_type(return_type)

    @F.arrow_udf(return_type)
    def find_leaks_udf(texts: pa.Array) -> pa.Array:
        batches = iter_text_slices(texts, _SLICE_BYTES)
        return pa.array(
            [
                leaks
                for batch in batches
                for leaks in broadcast_finder.value.leaks(batch.to_pylist())
            ],
            arrow_type,
        )

    return find_leaks_udf(text_col)


def _find_leaks_by_digest(
    docs: DataFrame,
    blocks: Sequence[DataFrame],
    text_col: str,
    config: ContaminationConfig,
) -> DataFrame:
    """Return ``(digest, leaks)`` for contaminated texts. Runs one pass per block, materializing only the matches."""
    with scratch_folder(docs.sparkSession, "leaks") as scratch_dir:
        block_matches = []
        for block in blocks:
            leak = F.explode(_find_block_leaks(block, text_col, config)).alias("leak")
            block_matches.append(
                materialize(
                    docs.select(F.sha2(text_col, 256).alias("digest"), leak).distinct(),
                    scratch_dir,
                )
            )
        return materialize(
            reduce(DataFrame.union, block_matches)
            .groupBy("digest")
            .agg(F.collect_list("leak").alias("leaks"))
        )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    leaks_col: str = "leaks",
) -> DataFrame:
    """Add a ``leaks`` column with each matched item's id, ``edits``, and the passage's ``start`` and ``end``.

    Texts are compared word by word, ignoring case, punctuation and whitespace. Sliding windows, sized to
    the item lengths, cover each full text. Each window is embedded by CGK random walks, samples of the embedding
    are looked up in the item index, and every collision is verified by exact edit distance, so no match over
    the edit limit is reported. The span, in code points, is the closest passage found; ties go to the earliest.

    Results depend only on a document's text, so duplicate texts, duplicate rows and null ids need no special
    handling. Null or empty text has no leaks. Items without words are ignored, duplicate items count once, and
    identical items with different ids are all reported. Items and texts may be of any length.

    The corpus is never materialized. A single-block benchmark needs no shuffle; matches from any additional
    blocks are joined to the documents once, using the text digest as the join key.
    """
    items = benchmark.select(
        F.col(item_id_col).alias("item_id"), F.col(item_text_col).alias("text")
    )
    items = items.where(F.col("text") != "").distinct()
    num_blocks = max(
        math.ceil(
            (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0)
            / config.block_bytes
        ),
        1,
    )
    first_block, *extra_blocks = (
        items.where(F.pmod(F.xxhash64("item_id", "text"), num_blocks) == block_idx)
        for block_idx in range(num_blocks)
    )
    first_block_leaks = _find_block_leaks(first_block, text_col, config)
    if not extra_blocks:
        return docs.withColumn(leaks_col, F.sort_array(first_block_leaks))
    joined, extra_leaks_col = join_lookup(
        docs,
        F.sha2(text_col, 256),
        _find_leaks_by_digest(docs, extra_blocks, text_col, config),
    )
    return joined.withColumn(
        leaks_col,
        F.sort_array(
            F.concat(first_block_leaks, F.coalesce(extra_leaks_col, F.array()))
        ),
    ).drop(extra_leaks_col)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Return the rows in which ``find_leaks`` finds no leaks, preserving all input columns."""
    leaks_col = unique_column_name(docs, "leaks")
    annotated = find_leaks(
        docs, benchmark, config, text_col, item_id_col, item_text_col, leaks_col
    )
    return annotated.where(F.size(leaks_col) == 0).drop(leaks_col)
