"""Order MinHash fingerprints: likeness of texts that follows edit distance.

Every run of ``K`` bytes of a text is numbered by its earlier occurrences and
hashed.  The hash deals it into one of ``SKETCHES`` bins.  A bin keeps its
``KEPT`` smallest entries, puts them back into text order and hashes that
tuple.  Moving passages about therefore changes a fingerprint even though the
set of runs stays the same.  Bins without entries copy another bin, chosen by
hashing, so that short texts get full fingerprints.

Null and empty texts share one fingerprint, which is like itself only.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dxspark.llm import ordering
from dxspark.llm import text as tx

K = 8
SKETCHES = 64
KEPT = 2

_LOW = np.uint64((1 << 24) - 1)
_BIN_SHIFT = np.uint64(64 - SKETCHES.bit_length() + 1)


def _numbered(h: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of (run, earlier occurrences), and the place of each in the text."""
    n = len(h)
    if n <= 1 << 24:  # the place fits below the hash, which sorts faster than by index
        packed = np.sort((h & ~_LOW) | np.arange(n, dtype=np.uint64))
        value, place = packed >> np.uint64(24), (packed & _LOW).astype(np.int64)
    else:
        value = h >> np.uint64(24)
        place = np.argsort(value, kind="stable")
        value = value[place]
    again = np.flatnonzero(value[1:] == value[:-1]) + 1
    if len(again):
        fresh = np.arange(n)
        fresh[again] = 0
        number = again - np.maximum.accumulate(fresh)[again]
        value[again] += number.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    return tx.mix(value), place


def fingerprint(data: bytes) -> np.ndarray:
    """The fingerprint of one UTF-8 text as ``SKETCHES`` 16-bit values."""
    h = tx.hash_windows(np.frombuffer(data, np.uint8), K)
    if not len(h):
        return np.zeros(SKETCHES, np.uint16)
    value, place = _numbered(h)
    rest = value << np.uint64(SKETCHES.bit_length() - 1)
    if len(h) > 60 * SKETCHES:  # the smallest of a bin are nearly always among these
        few = np.flatnonzero(rest < np.uint64(2**64 // len(h) * SKETCHES * 16))
        if (np.bincount((value[few] >> _BIN_SHIFT).astype(np.int64), minlength=SKETCHES) >= KEPT).all():
            value, place = value[few], place[few]
    order = np.argsort(value, kind="stable")
    value, place = value[order], place[order]
    bins = np.searchsorted(value, np.arange(SKETCHES, dtype=np.uint64) << _BIN_SHIFT)
    held = np.diff(np.append(bins, len(value)))
    took = np.minimum(bins[:, None] + np.arange(KEPT), len(value) - 1)
    empty = np.arange(KEPT) >= held[:, None]
    at = np.sort(np.where(empty, len(h), place[took]), axis=1)
    runs = np.where(at < len(h), h[np.minimum(at, len(h) - 1)], np.uint64(0))
    total = np.zeros(SKETCHES, np.uint64)
    for j in range(KEPT):
        total = tx.mix(total * np.uint64(0x2545F4914F6CDD1D) + runs[:, j] + np.uint64(j + 1))
    blank = np.flatnonzero(held == 0)
    attempt = 0
    while len(blank):  # each draws bins until it meets one with entries
        attempt += 1
        draw = (tx.mix(blank.astype(np.uint64) * np.uint64(1_000_003) + np.uint64(attempt)) % np.uint64(SKETCHES)).astype(np.int64)
        good = held[draw] > 0
        total[blank[good]] = total[draw[good]]
        blank = blank[~good]
    return (total >> np.uint64(48)).astype(np.uint16) | np.uint16(1)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of equal values, from 0 to 1."""
    return float(np.mean(a == b))


def as_text(print_: np.ndarray) -> str:
    return print_.astype(">u2").tobytes().hex()


def add_fingerprints(docs: DataFrame, text: str = "text", to: str = "fingerprint") -> DataFrame:
    """``docs`` with the hexadecimal fingerprint of every text in column ``to``, replacing one of that name."""

    @F.pandas_udf("string")
    def of(texts):
        return texts.map(lambda t: as_text(fingerprint((t or "").encode())))

    return docs.withColumn(to, of(F.col(text)))


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of a partition come in order, followed by the first row of the next one."""
    out: dict[str, list] = {}

    def batch() -> pa.RecordBatch:
        done = pa.RecordBatch.from_pydict(out, schema=EDIT_ROWS)
        out.update({name: [] for name in EDIT_ROWS.names})
        return done

    out.update({name: [] for name in EDIT_ROWS.names})
    last = None
    over = False
    for rows in batches:
        for doc_id, text, border in zip(rows["doc_id"].to_pylist(), rows["text"].to_pylist(), rows["border"].to_pylist()):
            if over:
                break
            text = text or ""
            own = fingerprint(text.encode())
            if last is not None:
                before, old, print_ = last
                half = len(old) // 2
                edited = (old[: len(old) - half] + text[:half]).encode()
                changed = fingerprint(edited)
                values = (before, len(old), hashlib.sha256(edited).hexdigest(), as_text(print_), as_text(changed), likeness(print_, changed), likeness(print_, own))
                for name, value in zip(EDIT_ROWS.names, values):
                    out[name].append(value)
            last, over = (doc_id, text, own), border
            if len(out["doc_id"]) >= 5000:
                yield batch()
    yield batch()


EDIT_ROWS = pa.schema(
    [("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()), ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64())]
)


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """How fingerprints respond to edits, for every text of a corpus.

    An edited text is the text with its second half replaced by as much of the
    next document's beginning, in ascending ``doc_id`` (the first document
    follows the last).  Per document: the fingerprints of both texts, how alike
    they are, and how alike the document and the next one are.

    Null texts count as empty.  Rows without ``doc_id`` come first; rows of
    equal ``doc_id`` are ordered by their texts.  An empty table gives no rows.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    starts = ordering.range_starts(rows, "doc_id", ordering.partitions(rows))
    parts = max(1, len(starts))
    part = ordering.range_of(F.col("doc_id"), starts)
    # The first document of a range also goes, as its border, to the range before.
    first = F.col("doc_id") == F.get(F.lit(starts), part) if starts else F.lit(True)
    if starts:
        none = rows.filter(F.col("doc_id").isNull()).limit(1).count()
        first = F.when(part == 0, F.col("doc_id").isNull()).otherwise(first) if none else first
    also = F.struct(((part + parts - 1) % parts).alias("part"), F.lit(True).alias("border"))
    own = F.struct(part.alias("part"), F.lit(False).alias("border"))
    dealt = rows.select("doc_id", "text", F.explode(F.when(first, F.array(own, also)).otherwise(F.array(own))).alias("to"))
    placed = dealt.select("doc_id", "text", "to.part", "to.border").repartitionById(parts, F.col("part"))
    in_order = placed.sortWithinPartitions("border", F.col("doc_id").asc_nulls_first(), F.xxhash64("text"))
    schema = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return in_order.select("doc_id", "text", "border").mapInArrow(_compare, schema)
