"""Pack documents into training sequences using bounded-space best-fit bin packing (Csirik and Johnson, 2001).

Each partition streams its documents into a fixed number of open context windows. A document goes into the window with
the tightest fit; if none has enough capacity, the fullest window is emitted and a new one opened. Only the windows
still open at the end of a partition are shuffled, so that they can be merged across partitions.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    crc32,
    floor,
    inline,
    make_valid_utf8,
    shiftright,
    substring,
)
from pyspark.sql.pandas.types import from_arrow_schema

from shelfcast.llm.tokenizing import TOKEN_DTYPE, Encoder, read_tokenizer
from shelfcast.llm.words import iter_text_chunks
from shelfcast.sources.scratch import Workspace

_PIECE_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")
_SEQUENCES_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "n_tokens": pa.int64(),
        "pieces": pa.list_(pa.struct(dict.fromkeys(_PIECE_FIELDS, pa.int64()))),
        "tokens": pa.binary(),
    }
)

_TEXT_CHUNK_BYTES = 12 << 20
_PARTITIONS_PER_MERGE = 32

# A sequence id stores the partition id in its high bits and a per-partition counter in these low bits. Leftover
# windows get ids greater than all others.
_SEQUENCE_NUMBER_BITS = 32
_FIRST_LEFTOVER_ID = 1 << 62


@dataclass(frozen=True)
class PackingSettings:
    """Configuration for sequence packing.

    ``max_padding`` trades padding against document splits. A window with more free space than this is filled with the
    start of the document that did not fit before being emitted. If it equals ``length``, only documents longer than a
    sequence are split.
    """

    length: int = 2048
    open_windows: int = 64
    max_padding: int = 16
    end_id: int = 1
    pad_id: int = 0

    def __post_init__(self) -> None:
        if min(self.length, self.open_windows) < 1 or self.max_padding < 0:
            raise ValueError(
                "length and open_windows must be positive, and max_padding not negative."
            )


class _Piece(NamedTuple):
    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray

    def split(self, count: int) -> tuple["_Piece", "_Piece"]:
        return self._replace(ids=self.ids[:count]), self._replace(
            start=self.start + count, ids=self.ids[count:]
        )


_Window = list[_Piece]


class _OpenWindows:
    """A fixed-size pool of windows that can still accept pieces."""

    def __init__(self, settings: PackingSettings):
        self._settings = settings
        self._windows: list[_Window] = [[] for _ in range(settings.open_windows)]
        self._room = np.full(settings.open_windows, settings.length)

    def place(self, piece: _Piece) -> Iterator[_Window]:
        """Add ``piece`` to the best-fitting window and yield any windows closed as a result."""
        length = self._settings.length
        while len(piece.ids) >= length:
            full_piece, piece = piece.split(length)
            yield [full_piece]
        if not len(piece.ids):
            return

        if len(piece.ids) > self._room.max():
            fullest = int(self._room.argmin())
            if self._room[fullest] > self._settings.max_padding:
                head, piece = piece.split(int(self._room[fullest]))
                self._windows[fullest].append(head)
            yield self._windows[fullest]
            self._windows[fullest], self._room[fullest] = [], length

        best_fit = int(
            np.where(self._room >= len(piece.ids), self._room, length + 1).argmin()
        )
        # Copy the slice so that it does not keep the whole document's token array in memory.
        self._windows[best_fit].append(piece._replace(ids=piece.ids.copy()))
        self._room[best_fit] -= len(piece.ids)

    def leftovers(self) -> list[_Window]:
        """Return the non-empty open windows, fullest first."""
        return [
            self._windows[index]
            for index in np.argsort(self._room, kind="stable")
            if self._windows[index]
        ]


def pack_documents(
    documents: DataFrame,
    settings: PackingSettings = PackingSettings(),
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize and pack documents into one row per sequence: `sequence_id`, `n_tokens`, `pieces` and `tokens`.

    `tokens` holds ``settings.length`` little-endian 32-bit token ids, padded after the first `n_tokens`. Each piece
    records its `doc_id`, its `start` and `length` within the document's `doc_tokens` tokens, and its `offset` in the
    sequence. Sequence ids are unique but not consecutive.

    Every input row is packed exactly once and terminated with ``end_id``, including duplicates and rows with a null id.
    Null text is treated as empty, long documents span multiple sequences, and empty input produces no sequences. Only
    `doc_id` and `text` are read. The tokenizer file is loaded on the driver and broadcast to the executors.
    """
    schema = from_arrow_schema(_SEQUENCES_SCHEMA)
    tokenizer = documents.sparkSession.sparkContext.broadcast(
        read_tokenizer(tokenizer_path)
    )
    texts = documents.select(
        col("doc_id").cast("long"), make_valid_utf8("text").alias("text")
    )
    pack = partial(_pack_partition, settings=settings, tokenizer=tokenizer)
    with Workspace(documents.sparkSession) as workspace:
        packed = workspace.keep(texts.mapInArrow(pack, schema))

    is_leftover = col("sequence_id") >= _FIRST_LEFTOVER_ID
    merge_group = floor(
        shiftright("sequence_id", _SEQUENCE_NUMBER_BITS) / _PARTITIONS_PER_MERGE
    )
    leftovers = (
        packed.where(is_leftover).withColumn("group", merge_group).groupBy("group")
    )
    return packed.where(~is_leftover).unionByName(
        leftovers.applyInArrow(lambda table: _repack_leftovers(table, settings), schema)
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode ``sequences`` into one row per piece, with the CRC-32 checksum of its tokens as `ids_crc32`."""
    bytes_per_token = TOKEN_DTYPE.itemsize
    token_bytes = substring(
        "tokens",
        (col("offset") * bytes_per_token + 1).cast("int"),
        (col("length") * bytes_per_token).cast("int"),
    )
    pieces = sequences.select("sequence_id", "tokens", inline("pieces")).withColumn(
        "ids_crc32", crc32(token_bytes)
    )
    return pieces.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def _pack_partition(
    batches: Iterator[pa.RecordBatch], settings: PackingSettings, tokenizer: Broadcast
) -> Iterator[pa.RecordBatch]:
    open_windows = _OpenWindows(settings)
    first_id = TaskContext.get().partitionId() << _SEQUENCE_NUMBER_BITS
    closed_windows = (
        window
        for piece in _tokenize_documents(batches, tokenizer, settings.end_id)
        for window in open_windows.place(piece)
    )
    yield from _to_sequence_batches(closed_windows, first_id, settings)
    yield from _to_sequence_batches(
        open_windows.leftovers(), _FIRST_LEFTOVER_ID + first_id, settings
    )


def _tokenize_documents(
    batches: Iterator[pa.RecordBatch], tokenizer: Broadcast, end_id: int
) -> Iterator[_Piece]:
    encoder = None
    end_token = np.array([end_id], TOKEN_DTYPE)
    for batch in batches:
        encoder = encoder or Encoder(tokenizer.value)
        for rows, texts in iter_text_chunks(batch["text"], _TEXT_CHUNK_BYTES):
            token_ids, offsets = encoder.encode(texts)
            for doc_id, doc_token_ids in zip(
                batch["doc_id"][rows].to_pylist(), np.split(token_ids, offsets[1:-1])
            ):
                yield _Piece(
                    doc_id,
                    0,
                    len(doc_token_ids) + 1,
                    np.concatenate([doc_token_ids, end_token]),
                )


def _repack_leftovers(leftovers: pa.Table, settings: PackingSettings) -> pa.Table:
    """Repack the leftover windows of a group of partitions, longest piece first (best-fit decreasing)."""
    rows = leftovers.sort_by("sequence_id").to_pylist()
    pieces = []
    for row in rows:
        token_ids = np.frombuffer(row["tokens"], TOKEN_DTYPE)
        for doc_id, start, length, doc_tokens, offset in map(
            dict.values, row["pieces"]
        ):
            pieces.append(
                _Piece(doc_id, start, doc_tokens, token_ids[offset : offset + length])
            )

    open_windows = _OpenWindows(settings)
    closed_windows = [
        window
        for piece in sorted(pieces, key=lambda piece: -len(piece.ids))
        for window in open_windows.place(piece)
    ]
    closed_windows += _compact_windows(open_windows.leftovers(), settings)
    return pa.Table.from_batches(
        _to_sequence_batches(closed_windows, rows[0]["sequence_id"], settings),
        _SEQUENCES_SCHEMA,
    )


def _compact_windows(
    windows: list[_Window], settings: PackingSettings
) -> Iterator[_Window]:
    """Move tokens from the last windows into the first, so that at most one window exceeds ``max_padding``."""
    while windows:
        window = windows.pop(0)
        free_space = settings.length - sum(len(piece.ids) for piece in window)
        while windows and free_space > settings.max_padding:
            head, tail = windows[-1].pop().split(free_space)
            window.append(head)
            free_space -= len(head.ids)
            if len(tail.ids):
                windows[-1].append(tail)
            elif not windows[-1]:
                windows.pop()
        yield window


def _to_sequence_batches(
    windows: Iterable[_Window], first_id: int, settings: PackingSettings
) -> Iterator[pa.RecordBatch]:
    def build_row(sequence_id: int, window: _Window) -> dict:
        tokens = np.full(settings.length, settings.pad_id, TOKEN_DTYPE)
        pieces = []
        offset = 0
        for piece in window:
            tokens[offset : offset + len(piece.ids)] = piece.ids
            pieces.append(
                (piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, offset)
            )
            offset += len(piece.ids)
        return {
            "sequence_id": sequence_id,
            "n_tokens": offset,
            "pieces": pieces,
            "tokens": tokens.tobytes(),
        }

    for batch in batched(enumerate(windows, first_id), 256):
        yield pa.RecordBatch.from_pylist(
            [build_row(*indexed_window) for indexed_window in batch], _SEQUENCES_SCHEMA
        )
