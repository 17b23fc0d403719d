"""Pack documents into fixed windows by best-fit decreasing, with little padding.

A document's token ids, closed by an end id, are first cut into full windows. What is left,
longest first, goes into the open window with the least room that still holds it; a segment
tree over the window's length, marked where open windows have that much room left, finds it
in logarithmic time. No other piece is cut.

Each task packs the documents of its own partition in pools of bounded size, so nothing is
shuffled and a lost task is simply run again with the same result.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureflow.llm.tokens import encoder, tokenizer_text

WINDOW = 2_048
END_ID = 1
TOKENIZER = "word_bpe_49k.json"
#: Pieces packed together; they and their ids are all that a task holds.
POOL = 16_384

PIECES = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("start", pa.int64()),
        ("length", pa.int64()),
        ("ids_crc32", pa.int64()),
        ("doc_tokens", pa.int64()),
        ("sequence_id", pa.int64()),
        ("offset", pa.int64()),
    ]
)


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    ids: bytes
    doc_tokens: int

    @property
    def length(self) -> int:
        return len(self.ids) // 4


class OpenWindows:
    """Windows by the room left in them; finds the tightest that holds a length."""

    def __init__(self, window: int) -> None:
        self._leaves = 1 << window.bit_length()
        self._open = [0] * (2 * self._leaves)
        self._by_room: list[list[int]] = [[] for _ in range(window + 1)]

    def _change(self, room: int, by: int) -> None:
        node = room + self._leaves
        while node:
            self._open[node] += by
            node >>= 1

    def add(self, window: int, room: int) -> None:
        self._by_room[room].append(window)
        self._change(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Removes and returns (window, room) with the least room >= length."""
        node = length + self._leaves
        while not self._open[node]:
            while node & 1:  # a right child: nothing larger under its parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node *= 2
            node += not self._open[node]
        room = node - self._leaves
        self._change(room, -1)
        return self._by_room[room].pop(), room


def best_fit(lengths: list[int], window: int) -> tuple[list[tuple[int, int]], int]:
    """(window, offset) for each length, placed longest first, and the windows used."""
    opened, used = OpenWindows(window), 0
    places: list[tuple[int, int]] = [(0, 0)] * len(lengths)
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        found = opened.take(lengths[i])
        if found is None:
            found, used = (used, window), used + 1
        number, room = found
        places[i] = (number, window - room)
        if room > lengths[i]:
            opened.add(number, room - lengths[i])
    return places, used


def _rows(placed: list[tuple[Piece, int, int]], with_ids: bool) -> pa.RecordBatch:
    columns = [
        [p.doc_id for p, _, _ in placed],
        [p.start for p, _, _ in placed],
        [p.length for p, _, _ in placed],
        [zlib.crc32(p.ids) for p, _, _ in placed],
        [p.doc_tokens for p, _, _ in placed],
        [number for _, number, _ in placed],
        [offset for _, _, offset in placed],
    ]
    arrays = [pa.array(c, pa.int64()) for c in columns]
    if not with_ids:
        return pa.RecordBatch.from_arrays(arrays, schema=PIECES)
    ids = pa.array([p.ids for p, _, _ in placed], pa.binary())
    return pa.RecordBatch.from_arrays([*arrays, ids], schema=PIECES.append(pa.field("ids", pa.binary())))


def pack(
    docs: DataFrame,
    tokenizer: str,
    window: int = WINDOW,
    end_id: int = END_ID,
    with_ids: bool = True,
) -> DataFrame:
    """The pieces of all documents and where each lies.

    ``docs`` has doc_id and text; a null or empty text is one end id. ``tokenizer`` is the
    text of a tokenizer file. Returns doc_id, start and length (in the document's ids),
    ids_crc32, doc_tokens, sequence_id, offset (in the sequence) and, unless ``with_ids`` is
    off, the ids as little-endian unsigned 32-bit integers. Sequences hold at most ``window``
    ids and are to be padded by the reader. Rows that share a doc_id are packed separately.
    """
    end = end_id.to_bytes(4, "little")

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        number = TaskContext.get().partitionId() << 33
        full: list[tuple[Piece, int, int]] = []
        pool: list[Piece] = []

        def filled() -> list[tuple[Piece, int, int]]:
            nonlocal number
            places, used = best_fit([p.length for p in pool], window)
            rows = [(p, number + w, offset) for p, (w, offset) in zip(pool, places, strict=True)]
            number += used
            pool.clear()
            return rows

        for batch in batches:
            ids_of = encode(text.as_py() for text in batch.column(1))
            for doc_id, ids in zip(batch.column(0).to_pylist(), ids_of, strict=True):
                ids += end
                tokens = len(ids) // 4
                for start in range(0, tokens, window):
                    piece = Piece(doc_id, start, ids[4 * start : 4 * (start + window)], tokens)
                    if piece.length == window:
                        full.append((piece, number, 0))
                        number += 1
                    else:
                        pool.append(piece)
                if len(full) >= 1_024:
                    yield _rows(full, with_ids)
                    full = []
                if len(pool) >= POOL:
                    yield _rows(filled(), with_ids)
        yield _rows(full + filled(), with_ids)

    schema = ", ".join(f"{name} long" for name in PIECES.names) + (", ids binary" if with_ids else "")
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(packed, schema)


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every piece of every document with its place in the packed sequences."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return pack(docs, tokenizer_text(TOKENIZER), with_ids=False)
