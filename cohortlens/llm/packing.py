"""Pack tokenized documents into training sequences using bounded-space online best-fit bin packing."""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import islice
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortlens.llm.frames import broadcast_with_code, small_arrow_batches
from cohortlens.llm.tokenizing import TOKEN_TYPE, TextEncoder
from cohortlens.storage import materialize, create_unique_dir

PARTITIONS_PER_MERGE = 16
_WINDOWS_PER_BATCH = 512


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids, beginning at offset ``start``."""

    doc_id: object
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        return self._replace(ids=self.ids[:length]), self._replace(
            start=self.start + length, ids=self.ids[length:]
        )


@dataclass
class ContextWindow:
    room: int
    pieces: list[Piece] = field(default_factory=list)
    closed: bool = False

    def fill_from(self, piece: Piece) -> Piece | None:
        """Append as much of the piece as fits and return the remainder, if any."""
        head, remainder = (
            piece.cut(self.room) if len(piece.ids) > self.room else (piece, None)
        )
        self.pieces.append(head)
        self.room -= len(head.ids)
        return remainder


class BestFitPacker:
    """Best-fit bin packer that keeps at most ``limit`` windows open, sorted by ascending remaining capacity."""

    def __init__(
        self,
        capacity: int,
        limit: int,
        max_padding: int,
        windows: Iterable[ContextWindow] = (),
    ):
        self.capacity = capacity
        self.limit = limit
        self.max_padding = max_padding
        self.open = sorted(windows, key=attrgetter("room"))

    def add(self, piece: Piece | None) -> Iterator[ContextWindow]:
        """Pack a piece and yield any windows closed as a result."""
        while piece is not None:
            best_fit_index = bisect_left(
                self.open, len(piece.ids), key=attrgetter("room")
            )
            if best_fit_index < len(self.open):
                window = self.open.pop(best_fit_index)
            elif len(piece.ids) >= self.capacity or len(self.open) < self.limit:
                window = ContextWindow(self.capacity)
            else:
                window = self.open.pop(0)
                window.closed = window.room <= self.max_padding
            if not window.closed:
                piece = window.fill_from(piece)
                window.closed = window.room == 0
            if window.closed:
                yield window
            else:
                insort(self.open, window, key=attrgetter("room"))

    def drain(self) -> Iterator[ContextWindow]:
        """Repack the emptiest window into the others until at most one is open, and yield all resulting windows."""
        while len(self.open) > 1:
            emptiest_window = self.open.pop()
            self.limit = len(self.open)
            for piece in emptiest_window.pieces:
                yield from self.add(piece)
        yield from self.open


def _window_to_row(window: ContextWindow) -> dict:
    pieces, offset = [], 0
    for doc_id, doc_tokens, start, ids in window.pieces:
        pieces.append((doc_id, start, len(ids), doc_tokens, offset))
        offset += len(ids)
    token_ids = b"".join(piece.ids.tobytes() for piece in window.pieces)
    return {
        "n_tokens": offset,
        "token_ids": token_ids,
        "pieces": pieces,
        "closed": window.closed,
    }


def _row_to_window(row: dict, capacity: int) -> ContextWindow:
    ids = np.frombuffer(row["token_ids"], TOKEN_TYPE)
    pieces = [
        Piece(
            p["doc_id"], p["doc_tokens"], p["start"], ids[p["offset"] :][: p["length"]]
        )
        for p in row["pieces"]
    ]
    return ContextWindow(capacity - len(ids), pieces)


def _to_record_batches(
    windows: Iterator[ContextWindow], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    while rows := [
        _window_to_row(window) for window in islice(windows, _WINDOWS_PER_BATCH)
    ]:
        yield pa.RecordBatch.from_pylist(rows, schema)


def _pad_sequences(windows: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        capacity
    )
    pad_buffer = F.lit(np.full(capacity, pad_id, TOKEN_TYPE).tobytes())
    padding = F.substring(
        pad_buffer, 1, (padded_length - F.col("n_tokens")) * TOKEN_TYPE.itemsize
    )
    return windows.select(
        "sequence_id",
        "n_tokens",
        F.concat("token_ids", padding).alias("token_ids"),
        "pieces",
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 2048,
    open_windows: int = 64,
    max_padding: int = 16,
    pad_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize documents, append ``end_id`` to each, and pack them into sequences of ``capacity`` tokens.

    Each input partition keeps up to ``open_windows`` windows open. A document goes into the best-fitting
    window; if it fits in none, the fullest is emitted and a new one is opened. Documents are split only if they
    exceed the capacity, or to fill a window that would otherwise need more than ``max_padding`` padding tokens.
    The remaining open windows are then merged, ``PARTITIONS_PER_MERGE`` partitions per task. Only these
    windows are shuffled, and each merge leaves at most one sequence that exceeds ``max_padding``.

    Returns one row per sequence with a unique ``sequence_id``, ``n_tokens``, ``token_ids`` and ``pieces`` (doc_id,
    start in the document, length, doc_tokens, offset in the sequence). ``token_ids`` holds little-endian
    unsigned 32-bit ids, padded with ``pad_id`` to the capacity unless ``n_tokens`` is a power of two.
    The result is read back from shared storage, so sequence ids are stable. The packing depends on the input
    partitioning, and best-fit ties go to the window that reached that fill level first.

    Every row is packed, including duplicates and rows with a null id. A null or empty text produces only
    ``end_id``, and texts are never truncated. Other columns are ignored.
    """
    if capacity < 1 or open_windows < 1:
        raise ValueError("capacity and open_windows must be positive")
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    piece_ddl = f"doc_id: {texts.dtypes[0][1]}, start: bigint, length: bigint, doc_tokens: bigint, offset: bigint"
    schema = StructType.fromDDL(
        f"n_tokens int, token_ids binary, pieces array<struct<{piece_ddl}>>, closed boolean"
    )
    arrow_schema = to_arrow_schema(schema)
    encoder = broadcast_with_code(spark, TextEncoder(tokenizer_path))
    end_token = np.array([end_id], TOKEN_TYPE)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[ContextWindow]:
        packer = BestFitPacker(capacity, open_windows, max_padding)
        for batch in batches:
            for doc_id, ids in zip(
                batch["doc_id"].to_pylist(), encoder.value.encode(batch["text"])
            ):
                yield from packer.add(
                    Piece(doc_id, len(ids) + 1, 0, np.concatenate([ids, end_token]))
                )
        yield from packer.open

    def merge_open_windows(table: pa.Table) -> pa.Table:
        windows = [
            _row_to_window(row, capacity)
            for row in table.sort_by("sequence_id").to_pylist()
        ]
        merged = BestFitPacker(capacity, len(windows), max_padding, windows).drain()
        return pa.Table.from_batches(
            _to_record_batches(merged, arrow_schema), arrow_schema
        )

    output_dir = create_unique_dir(spark, "sequences")
    even_id = 2 * F.monotonically_increasing_id()
    merge_group = F.floor(F.spark_partition_id() / PARTITIONS_PER_MERGE)
    windows = texts.mapInArrow(
        lambda batches: _to_record_batches(pack_partition(batches), arrow_schema),
        schema,
    )
    windows = windows.withColumns({"sequence_id": even_id, "merge_group": merge_group})
    with small_arrow_batches(spark):
        windows.write.parquet(f"{output_dir}/windows", compression="zstd")
    windows = spark.read.schema(windows.schema).parquet(f"{output_dir}/windows")
    merged = (
        windows.where("NOT closed")
        .groupBy("merge_group")
        .applyInArrow(merge_open_windows, schema)
    )
    merged = materialize(merged.withColumn("sequence_id", even_id + 1), output_dir)
    return _pad_sequences(
        windows.where("closed").drop("merge_group").unionByName(merged),
        capacity,
        pad_id,
    )


def explode_sequence_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with its ``sequence_id`` and its slice of ``token_ids``."""
    bytes_per_token = TOKEN_TYPE.itemsize
    piece_token_ids = F.substring(
        "token_ids",
        (F.col("offset") * bytes_per_token + 1).cast("int"),
        (F.col("length") * bytes_per_token).cast("int"),
    )
    return sequences.select("sequence_id", "token_ids", F.inline("pieces")).withColumn(
        "token_ids", piece_token_ids
    )
