"""Pack tokenised documents into training sequences using online, bounded-space bin packing.

Each input partition keeps a fixed number of windows (bins) open. A document is added to the
best-fit window; if none fits, the fullest window is closed and a new one is opened. Windows still
open at the end of each partition are then merged. Only these leftover windows are shuffled.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapworks.llm.batches import (
    Batches,
    Record,
    ddl_to_arrow_schema,
    to_record_batches,
    set_default_batch_size,
)
from lapworks.llm.tokens import TOKEN_ID_DTYPE, Encoder, broadcast_encoder
from lapworks.session import ship_module_by_value
from lapworks.workspace import materialize_as_parquet

ship_module_by_value(__name__)

_WINDOW_DDL = """
    sequence_id bigint, n_tokens bigint, token_ids binary, is_open boolean,
    pieces array<struct<
        doc_id: bigint, doc_tokens: bigint, start: bigint, length: bigint, offset: bigint>>"""


@dataclass(frozen=True)
class PackingConfig:
    """Sequence packing settings.

    If an evicted window would need more than `max_padding` padding tokens, the incoming document
    is split to fill it. Each merge task handles the leftovers of `merged_partitions` partitions.
    """

    capacity: int = 2048
    open_windows: int = 32
    max_padding: int = 16
    merged_partitions: int = 8
    end_id: int = 1
    pad_id: int = 0


def pack_documents(
    docs: DataFrame, tokenizer_file: str, packing: PackingConfig = PackingConfig()
) -> DataFrame:
    """Pack documents into rows of `sequence_id`, `n_tokens`, `token_ids` and `pieces`.

    Each text is tokenised and terminated with `end_id`; null or empty text yields only `end_id`.
    Every row is packed, including duplicates and rows with a null `doc_id`; other columns are
    ignored. `token_ids` holds little-endian 32-bit ids, padded to capacity unless the token count
    is a power of two. Each piece records a document's token range and its `offset` in the sequence.
    Sequence ids are unique but not consecutive. `tokenizer_file` is read on the submitting machine.
    """
    set_default_batch_size(docs.sparkSession)
    schema = ddl_to_arrow_schema(_WINDOW_DDL)
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_file)
    pack = partial(_pack_partition, encoder, packing, schema)
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
    windows = materialize_as_parquet(texts.mapInArrow(pack, _WINDOW_DDL))

    def merge_group(open_windows: pa.Table) -> pa.Table:
        rows = open_windows.sort_by("sequence_id").to_pylist()
        merged = merge_windows(
            [_record_to_window(row, packing) for row in rows], packing
        )
        windows_with_ids = zip((row["sequence_id"] for row in rows), merged)
        return pa.Table.from_pylist(
            [_window_to_record(*window, packing) for window in windows_with_ids], schema
        )

    partition_group = F.expr(f"(sequence_id >> 32) div {packing.merged_partitions}")
    merged = (
        windows.filter("is_open")
        .groupBy(partition_group)
        .applyInArrow(merge_group, _WINDOW_DDL)
    )
    return windows.filter("NOT is_open").unionByName(merged).drop("is_open")


def unpack_sequences(sequences: DataFrame) -> DataFrame:
    """Explode sequences into one row per piece, with its `sequence_id` and `token_ids` slice."""
    piece_token_ids = "substring(token_ids, int(4 * offset + 1), int(4 * length))"
    pieces = sequences.selectExpr("sequence_id", "token_ids", "inline(pieces)")
    return pieces.withColumn("token_ids", F.expr(piece_token_ids))


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids, beginning at token index `start`."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple[Piece, Piece]:
        """Split the piece into its first `length` tokens and the remainder."""
        remainder = self._replace(start=self.start + length, ids=self.ids[length:])
        return self._replace(ids=self.ids[:length]), remainder


@dataclass(order=True)
class Window:
    """A sequence being packed. Windows sort by free capacity, fullest first."""

    free: int
    pieces: list[Piece] = field(default_factory=list, compare=False)
    is_open: bool = field(default=True, compare=False)

    def fill(self, piece: Piece) -> Piece:
        """Append as much of the piece as fits and return the remainder."""
        head, remainder = piece.cut(self.free)
        self.pieces.append(head)
        self.free -= len(head.ids)
        return remainder

    def closed(self) -> Window:
        """Return a shallow copy of the window marked as closed."""
        return Window(self.free, self.pieces, is_open=False)


def pack_best_fit(
    documents: Iterable[Piece], packing: PackingConfig
) -> Iterator[Window]:
    """Pack documents by best fit, yielding windows as they close and then those still open."""
    windows: list[Window] = []
    for piece in documents:
        while size := len(piece.ids):
            best_fit_index = bisect_left(windows, Window(size))
            is_evicted = False
            if best_fit_index < len(windows):
                window = windows.pop(best_fit_index)
            elif len(windows) < packing.open_windows or size >= packing.capacity:
                window = Window(packing.capacity)
            else:
                window, is_evicted = windows.pop(0), True
            if not is_evicted or window.free > packing.max_padding:
                piece = window.fill(piece)
            if is_evicted or window.free == 0:
                yield window.closed()
            else:
                insort(windows, window)
    yield from windows


def merge_windows(
    open_windows: Iterable[Window], packing: PackingConfig
) -> Iterator[Window]:
    """Merge the emptiest windows into the fullest. Only the last may exceed `max_padding`."""
    windows = deque(sorted(open_windows))
    while windows:
        fullest = windows.popleft()
        while windows and fullest.free > packing.max_padding:
            emptiest = windows[-1]
            piece = emptiest.pieces.pop()
            emptiest.free += len(piece.ids)
            if len((remainder := fullest.fill(piece)).ids):
                emptiest.fill(remainder)
            elif not emptiest.pieces:
                windows.pop()
        yield fullest.closed()


def _pack_partition(
    encoder: Callable[[], Encoder],
    packing: PackingConfig,
    schema: pa.Schema,
    batches: Batches,
) -> Batches:
    end_token = np.array([packing.end_id], TOKEN_ID_DTYPE)
    documents = (
        Piece(doc_id, len(ids) + 1, 0, np.concatenate([ids, end_token]))
        for batch in batches
        for doc_id, ids in zip(
            batch["doc_id"].tolist(), encoder().encode(batch["text"])
        )
    )
    windows_with_ids = enumerate(
        pack_best_fit(documents, packing), TaskContext.get().partitionId() << 32
    )
    return to_record_batches(
        (_window_to_record(*window, packing) for window in windows_with_ids), schema
    )


def _window_to_record(
    sequence_id: int, window: Window, packing: PackingConfig
) -> Record:
    num_tokens = packing.capacity - window.free
    padding = np.full(
        0 if num_tokens.bit_count() == 1 else window.free,
        packing.pad_id,
        TOKEN_ID_DTYPE,
    )
    offsets = accumulate((len(piece.ids) for piece in window.pieces), initial=0)
    return {
        "sequence_id": sequence_id,
        "n_tokens": num_tokens,
        "token_ids": b"".join([*(piece.ids for piece in window.pieces), padding]),
        "is_open": window.is_open,
        "pieces": [
            (piece.doc_id, piece.doc_tokens, piece.start, len(piece.ids), offset)
            for piece, offset in zip(window.pieces, offsets)
        ],
    }


def _record_to_window(record: Record, packing: PackingConfig) -> Window:
    ids = np.frombuffer(record["token_ids"], TOKEN_ID_DTYPE)
    pieces = [
        Piece(doc_id, doc_tokens, start, ids[offset : offset + length])
        for doc_id, doc_tokens, start, length, offset in map(
            dict.values, record["pieces"]
        )
    ]
    return Window(packing.capacity - record["n_tokens"], pieces)
