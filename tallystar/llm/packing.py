"""Pack tokenised documents into training sequences with bounded-space best-fit bin packing.

Each partition keeps a fixed number of windows (bins) open. A document goes into the window it fits most tightly; if it
fits none, the fullest window is emitted to make room for a new one. Windows still open at the end of each partition
are then merged. Based on Csirik and Johnson, "Bounded Space On-Line Bin Packing: Best Is Better than First" (2001).
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import batched
from operator import attrgetter
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    expr,
    lit,
    rpad,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallystar.llm.batches import split_batches, rebatch_by_key
from tallystar.llm.corpus import prepare_for_python_workers
from tallystar.llm.tokens import TOKEN_ID_DTYPE, encoder_for
from tallystar.runtime import stage

# Number of partitions whose leftover windows are merged in one task. Each merge leaves one short sequence.
PARTITIONS_PER_MERGE = 8

_TEXT_BYTES_PER_STEP = 2**21
_SEQUENCE_BITS = 32
_PIECES_SCHEMA = pa.schema(
    [
        (name, pa.int64())
        for name in ("sequence_id", "offset", "length", "doc_id", "start", "doc_tokens")
    ]
    + [("ids", pa.binary()), ("is_leftover", pa.bool_())]
)


@dataclass(frozen=True)
class PackingConfig:
    """Configuration for sequence packing.

    Attributes:
        length: maximum number of tokens per sequence.
        separator_id: token id appended to every document.
        open_windows: maximum number of open sequences per partition.
        max_gap: a window with more free space than this is filled with the head of the document that did not fit
            before it is emitted. Set it to ``length`` to split only documents that are longer than a sequence.
    """

    length: int = 2048
    separator_id: int = 1
    open_windows: int = 64
    max_gap: int = 16


class _Piece(NamedTuple):
    doc_id: int | None
    start: int
    doc_tokens: int
    ids: bytes | memoryview

    @property
    def length(self) -> int:
        return len(self.ids) // TOKEN_ID_DTYPE.itemsize

    def cut(self, length: int) -> tuple[_Piece, _Piece]:
        ids = memoryview(self.ids)
        byte_offset = length * TOKEN_ID_DTYPE.itemsize
        return self._replace(ids=ids[:byte_offset]), self._replace(
            start=self.start + length, ids=ids[byte_offset:]
        )


@dataclass
class _Window:
    room: int
    pieces: list[_Piece] = field(default_factory=list)

    def add(self, piece: _Piece) -> _Window:
        """Append a copy of the piece, so that an open window does not keep an entire long document in memory."""
        self.pieces.append(piece._replace(ids=bytes(piece.ids)))
        self.room -= piece.length
        return self


_FREE_SPACE_KEY = attrgetter("room")


def get_default_tokenizer_path() -> str:
    """Return the path of the byte-level BPE tokenizer in the ``TOKENIZER_DIR`` directory."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError("Give the path of a tokenizer file, or set TOKENIZER_DIR")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    packing: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Tokenise documents and pack them into sequences, returning one row per document piece.

    The columns are ``sequence_id``, ``offset``, ``length``, ``doc_id``, ``start``, ``doc_tokens`` and ``ids``.
    ``ids`` holds the piece's tokens as little-endian 32-bit integers; ``start`` is its position in the document and
    ``offset`` its position in the sequence. Every token belongs to exactly one piece, and sequences have no gaps. Only
    leftover windows are shuffled. The tokenizer file is read on the driver.

    A null or empty text yields only the separator. A long text fills whole sequences and its remainder is packed. Every
    row is packed, including duplicates and rows with a null id. Best-fit ties go to the window filled first. Other
    columns are ignored, and an empty corpus returns no rows.
    """
    tokenizer_json = Path(tokenizer_path or get_default_tokenizer_path()).read_text(
        encoding="utf-8"
    )
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows: list[_Window] = []
        first_id = TaskContext.get().partitionId() << _SEQUENCE_BITS
        sequence_ids = iter(range(first_id, first_id + 2**_SEQUENCE_BITS))
        documents = _tokenize_batches(batches, tokenizer_bc.value, packing.separator_id)
        yield from _windows_to_batches(
            _pack_best_fit(documents, windows, packing), sequence_ids, is_leftover=False
        )
        yield from _windows_to_batches(windows, sequence_ids, is_leftover=True)

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in rebatch_by_key(batches, "merge"):
            merge_keys = table["merge"].to_numpy()
            for key in np.unique(merge_keys):
                yield from _merge_leftovers(table.filter(merge_keys == key), packing)

    schema = from_arrow_schema(_PIECES_SCHEMA)
    packed = stage(
        prepare_for_python_workers(
            docs.select(col("doc_id").cast("long"), "text")
        ).mapInArrow(pack_partition, schema)
    )
    merge_key = expr(f"sequence_id div {PARTITIONS_PER_MERGE << _SEQUENCE_BITS}")
    leftovers = (
        packed.where("is_leftover").withColumn("merge", merge_key).repartition("merge")
    )
    merged = leftovers.sortWithinPartitions("sequence_id", "offset").mapInArrow(
        merge_partition, schema
    )
    return packed.where("NOT is_leftover").unionByName(merged).drop("is_leftover")


def build_padded_sequences(
    pieces: DataFrame, length: int = PackingConfig.length, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into ``(sequence_id, n_tokens, offsets, ids)``, where ``offsets`` holds each piece's start.

    ``ids`` is padded to ``length``, unless the token count is a power of two and so exactly fills a smaller window.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "ids"))).alias("parts")
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces
    )
    ids = aggregate(
        "parts.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    padded = rpad(
        ids,
        length * TOKEN_ID_DTYPE.itemsize,
        lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes()),
    )
    ids = when(bit_count("n_tokens") == 1, ids).otherwise(padded)
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("parts.offset").alias("offsets"),
        ids.alias("ids"),
    )


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch], tokenizer_json: str, separator_id: int
) -> Iterator[_Piece]:
    separator = np.array(separator_id, TOKEN_ID_DTYPE).tobytes()
    # Disable tokenizer parallelism by default, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    for batch in split_batches(batches, _TEXT_BYTES_PER_STEP):
        for doc_id, ids in zip(
            batch["doc_id"].to_pylist(),
            encoder_for(tokenizer_json).encode(batch["text"]),
            strict=True,
        ):
            yield _Piece(
                doc_id, 0, len(ids) // TOKEN_ID_DTYPE.itemsize + 1, ids + separator
            )


def _pack_best_fit(
    documents: Iterable[_Piece], windows: list[_Window], packing: PackingConfig
) -> Iterator[_Window]:
    """Pack documents and yield windows as they close. Updates the open ``windows`` in place, sorted fullest first."""
    for piece in documents:
        while piece.length > packing.length:
            head, piece = piece.cut(packing.length)
            yield _Window(packing.length).add(head)
        if len(windows) == packing.open_windows and windows[-1].room < piece.length:
            fullest = windows.pop(0)
            if fullest.room > packing.max_gap:
                head, piece = piece.cut(fullest.room)
                fullest.add(head)
            yield fullest
        yield from _place_piece(piece, windows, packing.length)


def _place_piece(
    piece: _Piece, windows: list[_Window], capacity: int
) -> Iterator[_Window]:
    """Add a piece to the best-fit window, or to a new one if none fits, and yield that window if it is now full."""
    best_fit_idx = bisect_left(windows, piece.length, key=_FREE_SPACE_KEY)
    window = (
        windows.pop(best_fit_idx) if best_fit_idx < len(windows) else _Window(capacity)
    ).add(piece)
    if window.room:
        insort(windows, window, key=_FREE_SPACE_KEY)
    else:
        yield window


def _merge_leftovers(
    leftovers: pa.Table, packing: PackingConfig
) -> Iterator[pa.RecordBatch]:
    """Repeatedly redistribute the emptiest window's pieces across the other windows while they have free space."""
    windows_by_id: dict[int, _Window] = {}
    for row in leftovers.to_pylist():
        piece = _Piece(*(row[name] for name in _Piece._fields))
        windows_by_id.setdefault(row["sequence_id"], _Window(packing.length)).add(piece)
    windows = sorted(windows_by_id.values(), key=_FREE_SPACE_KEY)
    closed = []
    while len(windows) > 1:
        overflow = _Window(packing.length)
        for piece in sorted(
            windows.pop().pieces, key=attrgetter("length"), reverse=True
        ):
            while windows and packing.max_gap < windows[-1].room < piece.length:
                head, piece = piece.cut(windows[-1].room)
                closed.append(windows.pop().add(head))
            if windows and piece.length <= windows[-1].room:
                closed += _place_piece(piece, windows, packing.length)
            else:
                overflow.add(piece)
        if overflow.pieces:
            closed.append(overflow)
    return _windows_to_batches(closed + windows, iter(windows_by_id), is_leftover=False)


def _windows_to_batches(
    windows: Iterable[_Window], sequence_ids: Iterator[int], is_leftover: bool
) -> Iterator[pa.RecordBatch]:
    for window_batch in batched(windows, 256):
        rows = []
        for window in window_batch:
            sequence_id, offset = next(sequence_ids), 0
            for piece in window.pieces:
                rows.append((sequence_id, offset, piece.length, *piece, is_leftover))
                offset += piece.length
        yield pa.record_batch(
            list(map(list, zip(*rows, strict=True))), schema=_PIECES_SCHEMA
        )
