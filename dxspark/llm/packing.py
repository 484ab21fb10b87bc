"""Pack token sequences of documents into training windows with little padding.

Every partition packs its documents as they come.  It keeps a fixed number of
windows open and puts a piece into the fullest one that has room (best fit).
If none has, it emits the fullest and opens a new one.  A document longer than
a window is cut into full windows and a rest.  When the partitions are done,
their few windows still open are merged: whole ones by best fit, and the last
ones by cutting a piece so that windows are full.

Null texts count as empty and consist of the end id alone, as empty ones do.
Rows without ``doc_id``, or of equal ``doc_id``, are packed like any other.  An
empty table gives no rows.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dxspark.llm import text as tx
from dxspark.llm.tokens import Encoder
from dxspark.session import run_folder

PIECES = pa.schema(
    [("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()), ("ids", pa.binary()), ("sequence_id", pa.int64()), ("offset", pa.int64()), ("filled", pa.int64()), ("open", pa.bool_())]
)
PIECES_SQL = "doc_id long, start long, length long, doc_tokens long, ids binary, sequence_id long, offset long, filled long, open boolean"


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes  # little-endian 32-bit


class Packer:
    """Bounded-space best fit over windows of ``size`` tokens."""

    def __init__(self, size: int, keep: int):
        self.size, self.keep = size, keep
        self.open: list[tuple[int, int]] = []  # (tokens held, window), ascending
        self.held: dict[int, list[Piece]] = {}
        self.made = 0

    def add(self, pieces: list[Piece]) -> list[Piece] | None:
        """Place pieces that belong together; returns a window if one is emitted."""
        length = sum(p.length for p in pieces)
        if length == self.size:
            return pieces
        at = bisect.bisect_right(self.open, (self.size - length, self.made)) - 1
        done = None
        if at >= 0:
            filled, window = self.open.pop(at)
        else:
            if len(self.open) >= self.keep:
                done = self.held.pop(self.open.pop()[1])
            filled, window = 0, self.made
            self.made += 1
            self.held[window] = []
        self.held[window] += pieces
        if filled + length == self.size:
            return self.held.pop(window)  # no window is emitted for want of room in this case
        bisect.insort(self.open, (filled + length, window))
        return done

    def rest(self) -> list[list[Piece]]:
        return [self.held[window] for _, window in reversed(self.open)]


def _rows(windows: list[list[Piece]], first: int, still_open: bool) -> pa.RecordBatch:
    """Windows as rows; they are numbered from ``first``."""
    out: dict[str, list] = {name: [] for name in PIECES.names}
    for number, window in enumerate(windows, first):
        filled, offset = sum(p.length for p in window), 0
        for p in window:
            for name, value in zip(PIECES.names, (*p, number, offset, filled, still_open)):
                out[name].append(value)
            offset += p.length
    return pa.RecordBatch.from_pydict(out, schema=PIECES)


def _cut(p: Piece, length: int) -> tuple[Piece, Piece]:
    return p._replace(length=length, ids=p.ids[: 4 * length]), p._replace(start=p.start + length, length=p.length - length, ids=p.ids[4 * length :])


def _filled_up(windows: list[list[Piece]], size: int) -> list[list[Piece]]:
    """Fill windows to the brim, cutting pieces where one ends; only the last may be short."""
    out: list[list[Piece]] = [[]]
    room = size
    for piece in (p for window in windows for p in window):
        while piece.length > room:
            head, piece = _cut(piece, room)
            if room:
                out[-1].append(head)
            out.append([])
            room = size
        out[-1].append(piece)
        room -= piece.length
    return [w for w in out if w]


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, size: int = 2048, keep_open: int = 64, merge: int = 64) -> DataFrame:
    """Tokenise whole texts, close each with ``end_id`` and pack them into windows of ``size`` tokens.

    One row per piece: doc_id, start (ids of its document before it), length,
    doc_tokens, ids (little-endian 32-bit), sequence_id, offset (place in its
    window) and filled (tokens in the window).  ``merge`` partitions give their
    open windows to one task.  The pieces are kept in the shared work folder.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "packing")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = Encoder.shared(tokenizer), Packer(size, keep_open)
        number = TaskContext.get().partitionId() << 36
        for rows in batches:
            for i, j in tx.pieces(rows["text"]):
                ids, at = encoder.encode(rows["text"][i:j], end_id)
                done = []
                for doc_id, a, b in zip(rows["doc_id"][i:j].to_pylist(), at[:-1].tolist(), at[1:].tolist()):
                    for s in range(a, b, size):
                        e = min(s + size, b)
                        window = packer.add([Piece(doc_id, s - a, e - s, b - a, ids[s:e].astype("<u4").tobytes())])
                        if window:
                            done.append(window)
                if done:
                    yield _rows(done, number, False)
                    number += len(done)
        yield _rows(packer.rest(), number, True)

    def merge_open(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, number = Packer(size, keep_open), (1 << 62) + (TaskContext.get().partitionId() << 36)
        last, window = None, []
        for rows in batches:
            done = []
            for row in rows.to_pylist():
                if row["sequence_id"] != last and window:
                    done.append(packer.add(window))
                    window = []
                last = row["sequence_id"]
                window.append(Piece(*(row[name] for name in Piece._fields)))
            done = [w for w in done if w]
            if done:
                yield _rows(done, number, False)
                number += len(done)
        done = [w for w in [packer.add(window) if window else None] if w]
        yield _rows(done + _filled_up(packer.rest(), size), number, False)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    rows.mapInArrow(pack, PIECES_SQL).write.partitionBy("open").option("compression", "zstd").parquet(f"{folder}/packed")
    packed = spark.read.schema(PIECES_SQL).parquet(f"{folder}/packed")
    left = packed.filter("open")
    group = (F.shiftright(F.col("sequence_id"), 36) / merge).cast("long")
    groups = left.agg(F.max(group)).first()[0]
    if groups is None:
        return packed.drop("open")
    merged = left.withColumn("to", group.cast("int")).repartitionById(groups + 1, F.col("to")).sortWithinPartitions("sequence_id", "offset").drop("to")
    return packed.filter("not open").unionByName(merged.select(*PIECES.names).mapInArrow(merge_open, PIECES_SQL)).drop("open")
