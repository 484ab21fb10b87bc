"""Near-duplicates by MinHash, confirmed on whole shingle sets.

A document's set holds its distinct runs of five words, A to Z lower-cased.
One permutation deals a set's hashes into bins, and every bin keeps its
smallest; an empty bin takes the value of another, drawn by hashing until one
has a value (optimal densification).  Bands of successive bins are the keys of
buckets.  In each bucket the document that meets most others is the centre,
and candidate edges run from it to the rest, so a bucket of n documents gives
n - 1 pairs.  Documents of equal sets go through all this as one.

The centre of a bucket is the member nearest to what its group has in common.
Two documents that are alike, but too far from the centre, share words that
the centre lacks; they meet again, without it, in the bands that hold those
words.  Every edge is confirmed on both whole sets.

Documents without words have an empty set and no links.  Rows without
``doc_id`` are not linked either.  Rows of equal ``doc_id`` count as one
document.  An empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dxspark.llm import text as tx
from dxspark.llm.components import components
from dxspark.session import run_folder

WORDS = 5
BANDS = 32
ROWS = 8
BINS = BANDS * ROWS
#: Members of a star that are confirmed by one task.
STAR_PART = 2000

SKETCH_SQL = "doc_id long, n_shingles long, set_a long, set_b long, keys array<long>"


def minima(sets: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The smallest hash of each bin for ascending sets that lie in a row; a row per set, none of them empty."""
    owner = np.repeat(np.arange(len(at) - 1), np.diff(at))
    cell = owner * BINS + (sets >> np.uint64(64 - BINS.bit_length() + 1)).astype(np.int64)
    first = np.flatnonzero(np.diff(cell, prepend=-1))
    found = np.zeros((len(at) - 1) * BINS, np.uint64)
    full = np.zeros(len(found), bool)
    found[cell[first]], full[cell[first]] = sets[first], True
    held = full.copy()
    empty, attempt = np.flatnonzero(~full), 0
    while len(empty):
        attempt += 1
        bins = empty % BINS
        drawn = (tx.mix((bins + BINS * attempt).astype(np.uint64)) % np.uint64(BINS)).astype(np.int64) + empty - bins
        good = held[drawn]
        found[empty[good]] = found[drawn[good]]
        empty = empty[~good]
    return found.reshape(-1, BINS)


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """One key per band; keys of different bands differ."""
    total = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (len(signatures), 1))
    for row in range(ROWS):
        total = tx.mix(total * np.uint64(0x9E3779B97F4A7C15) + signatures[:, row::ROWS])
    return total.view(np.int64)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in batches:
        for i, j in tx.pieces(rows["text"]):
            sets, at = tx.shingles(tx.words(rows["text"][i:j]), WORDS)
            size = np.diff(at)
            some = np.flatnonzero(size)
            keys = band_keys(minima(sets, np.append(at[some], at[-1]))) if len(some) else np.zeros((0, BANDS), np.int64)
            names = np.zeros((len(size), 2), np.int64)
            for d in some:
                names[d] = np.frombuffer(hashlib.blake2b(sets[at[d] : at[d + 1]], digest_size=16).digest(), np.int64)
            upto = np.append(0, np.cumsum(np.where(size > 0, BANDS, 0))).astype(np.int32)
            yield pa.RecordBatch.from_arrays([rows["doc_id"][i:j], pa.array(size), pa.array(names[:, 0]), pa.array(names[:, 1]), pa.ListArray.from_arrays(pa.array(upto), pa.array(keys.reshape(-1)))], ["doc_id", "n_shingles", "set_a", "set_b", "keys"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in batches:
        for i, j in tx.pieces(rows["text"]):
            sets, at = tx.shingles(tx.words(rows["text"][i:j]), WORDS)
            held = pa.array([sets[a:b].tobytes() for a, b in zip(at, at[1:])], pa.binary())
            yield pa.RecordBatch.from_arrays([rows["doc_id"][i:j], rows["stars"][i:j], held], ["doc_id", "stars", "held"])


def candidate_stars(sketches: DataFrame) -> DataFrame:
    """Edges (centre, doc_id) between documents that share a bucket."""
    buckets = sketches.select("doc_id", F.explode("keys").alias("key"))
    shared = buckets.groupBy("key").agg(F.count("*").alias("members")).filter("members > 1")
    met = buckets.join(shared, "key").withColumn("meets", F.sum("members").over(Window.partitionBy("doc_id")))
    met = met.select("key", "doc_id", "meets").checkpoint()
    centres = met.groupBy("key").agg(F.max(F.struct("meets", (-F.col("doc_id")).alias("id"))).alias("top")).select("key", (-F.col("top.id")).alias("centre"))
    return met.join(centres, "key").filter("centre != doc_id").select("centre", "doc_id").distinct()


def confirm(docs: DataFrame, edges: DataFrame, percent: int) -> DataFrame:
    """Those edges whose sets have ``100 * intersection >= percent * union``."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        star, own = None, None
        for rows in batches:
            found = []
            for centre, part, doc_id, held in zip(*(rows[c].to_pylist() for c in ("centre", "part", "doc_id", "held"))):
                values = np.frombuffer(held, np.uint64)
                if (centre, part) != star:  # the centre comes first
                    star, own = (centre, part), values
                elif doc_id != centre:
                    least, most = sorted((len(own), len(values)))
                    if 100 * least >= percent * most:
                        place = np.minimum(np.searchsorted(own, values), len(own) - 1)
                        common = int(np.count_nonzero(own[place] == values))
                        if 100 * common >= percent * (least + most - common):
                            found.append((centre, doc_id))
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], ["centre", "doc_id"])

    sizes = edges.groupBy("centre").agg(F.ceil(F.count("*") / STAR_PART).alias("parts"))
    own = sizes.select(F.col("centre").alias("doc_id"), F.explode(F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda p: F.struct(F.col("centre"), p.alias("part")))).alias("star"))
    others = edges.join(sizes, "centre").select("doc_id", F.struct("centre", F.pmod(F.xxhash64("doc_id"), F.col("parts")).alias("part")).alias("star"))
    stars = own.union(others).groupBy("doc_id").agg(F.collect_list("star").alias("stars"))
    sets = docs.join(stars, "doc_id").select("doc_id", "stars", "text").mapInArrow(_sets, "doc_id long, stars array<struct<centre:long,part:long>>, held binary")
    met = sets.select("doc_id", "held", F.inline("stars")).repartition("centre", "part")
    in_order = met.sortWithinPartitions("centre", "part", F.col("doc_id") != F.col("centre"))
    return in_order.select("centre", "part", "doc_id", "held").mapInArrow(compare, "centre long, doc_id long")


def link_near_copies(docs: DataFrame, percent: int = 85) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id (smallest ``doc_id`` reachable over links), kept.

    Documents are linked if their sets have ``100 * intersection >= percent * union``.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    path = run_folder(spark, "near-dedup") + "/sketches"
    rows.mapInArrow(_sketch, SKETCH_SQL).write.parquet(path)
    sketches = spark.read.schema(SKETCH_SQL).parquet(path)
    able = sketches.filter("doc_id is not null and n_shingles > 0")
    same = able.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("first"))
    firsts = able.join(same, ["set_a", "set_b"]).select("doc_id", "first", "keys").filter("doc_id = first")
    edges = candidate_stars(firsts).checkpoint()
    near = confirm(rows, edges, percent)
    copies = able.join(same, ["set_a", "set_b"]).filter("doc_id != first").select(F.col("first").alias("centre"), "doc_id")
    found = components(near.union(copies))
    return sketches.join(found, sketches["doc_id"] == found["node"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"), F.coalesce(F.col("component") == F.col("doc_id"), F.lit(True)).alias("kept")
    )


def drop_near_copies(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``docs`` without those that are linked to a document of smaller ``doc_id``."""
    dropped = link_near_copies(docs, percent).filter("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
