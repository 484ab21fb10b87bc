"""Tokenised corpora as Simple-8b segments in Parquet files.

A file holds one range of ``doc_id`` and its name ascends with the range.  Its
rows are segments: successive documents with their ids, token counts and one
Simple-8b blob of all their token ids, whose blocks can be decoded apart.
Spark commits the files, so a lost executor leaves no half-written segment.

Null texts count as empty; rows without ``doc_id`` come first, and rows of
equal ``doc_id`` are ordered by their texts.  An empty table gives files
without rows.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dxspark.llm import ordering, simple8b
from dxspark.llm import text as tx
from dxspark.llm.tokens import Encoder

SEGMENT = pa.schema([("part", pa.int32()), ("segment", pa.int32()), ("doc_id", pa.list_(pa.int64())), ("n_tokens", pa.list_(pa.int64())), ("before", pa.int64()), ("n_ids", pa.int64()), ("ids", pa.binary())])
SEGMENT_SQL = "part int, segment int, doc_id array<long>, n_tokens array<long>, before long, n_ids long, ids binary"


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int, segment_ids: int = 1 << 20) -> None:
    """Encode whole texts, close each with ``end_id`` and write them in ascending ``doc_id`` to the new folder ``path``.

    A segment is closed once it holds ``segment_ids`` ids; a document is never split.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder.shared(tokenizer)
        part = number = before = held = 0
        doc_ids: list = []
        sizes: list[np.ndarray] = []
        ids: list[np.ndarray] = []

        def segment() -> pa.RecordBatch:
            row = {"part": part, "segment": number, "doc_id": doc_ids, "n_tokens": np.concatenate(sizes).tolist(), "before": before, "n_ids": held, "ids": simple8b.pack(np.concatenate(ids))}
            return pa.RecordBatch.from_pylist([row], schema=SEGMENT)

        for rows in batches:
            for i, j in tx.pieces(rows["text"]):
                some, at = encoder.encode(rows["text"][i:j], end_id)
                part = rows["part"][i].as_py()
                doc_ids += rows["doc_id"][i:j].to_pylist()
                sizes.append(np.diff(at))
                ids.append(some)
                held += len(some)
                if held >= segment_ids:
                    yield segment()
                    number, before, held, doc_ids, sizes, ids = number + 1, before + held, 0, [], [], []
        if doc_ids:
            yield segment()

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    starts = ordering.range_starts(rows, "doc_id", ordering.partitions(rows))
    placed = rows.withColumn("part", ordering.range_of(F.col("doc_id"), starts).cast("int")).repartitionById(max(1, len(starts)), F.col("part"))
    in_order = placed.sortWithinPartitions(F.col("doc_id").asc_nulls_first(), F.xxhash64("text"))
    in_order.mapInArrow(encode, SEGMENT_SQL).write.option("compression", "none").parquet(path)


def _segments(spark: SparkSession, path: str) -> DataFrame:
    """Segments with the number of ids that all earlier ones hold."""
    rows = spark.read.schema(SEGMENT_SQL).parquet(path)
    # One row per range, of which there are as many as files.
    totals = rows.groupBy("part").agg(F.sum("n_ids").alias("held"))
    earlier = totals.select("part", F.coalesce(F.sum("held").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("base"))
    return rows.join(F.broadcast(earlier), "part").withColumn("begin", F.col("base") + F.col("before"))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the files with its decoded ids: doc_id, start (ids before it), ids."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for row in rows.to_pylist():
                ids = simple8b.unpack(row["ids"]).astype(np.int32)
                at = np.append(0, np.cumsum(row["n_tokens"]))
                yield pa.RecordBatch.from_arrays([pa.array(row["doc_id"], pa.int64()), pa.array(row["begin"] + at[:-1]), pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(ids))], ["doc_id", "start", "ids"])

    return _segments(spark, path).select("doc_id", "n_tokens", "ids", "begin").mapInArrow(decode, "doc_id long, start long, ids array<int>")


def token_checksums(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the files: doc_id, start, n_tokens and the CRC-32 of its ids as little-endian 32-bit integers."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for row in rows.to_pylist():
                ids = simple8b.unpack(row["ids"]).astype("<u4")
                at = np.append(0, np.cumsum(row["n_tokens"]))
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(at, at[1:])]
                yield pa.RecordBatch.from_arrays([pa.array(row["doc_id"], pa.int64()), pa.array(row["begin"] + at[:-1]), pa.array(row["n_tokens"], pa.int64()), pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return _segments(spark, path).select("doc_id", "n_tokens", "ids", "begin").mapInArrow(check, "doc_id long, start long, n_tokens long, ids_crc32 long")
