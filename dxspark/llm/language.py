"""Language of texts by multinomial naive Bayes over hashed character n-grams.

Texts are read as lower-cased characters, with every run of characters that are not
letters as one space.  All runs of one to four characters count, hashed into a
fixed number of buckets, so the model is one matrix of log probabilities,
languages by buckets, whatever the size of the training table.  It is broadcast:
it holds ``CELLS`` numbers at most, for which tables with more than 256 languages
get fewer buckets.  Scoring takes from the matrix only what the runs of a batch of texts name.

Languages have equal chances before the text is read, so a rare one is found as well.

Null texts and those without a letter are ``und`` with score 0, as are all texts
if there is no training row.  Very long texts are read whole, in parts.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dxspark.llm import text as tx

WIDTHS = (1, 2, 3, 4)
BUCKETS = 1 << 16
#: Numbers in the model, at most.
CELLS = 1 << 24
#: Count that every bucket has in every language beforehand.
SMOOTH = 0.5
UNKNOWN = "und"


class Model(NamedTuple):
    languages: list[str]
    #: Natural log probabilities, languages by buckets.
    log_p: np.ndarray


@cache
def _letters() -> np.ndarray:
    """Which code points are letters or marks on them."""
    return np.fromiter((unicodedata.category(chr(c))[0] in "LM" for c in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


def _spread(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Characters of all texts in a row, other than letters as single spaces, and where each text begins."""
    data, at = tx.utf8(texts)
    chars = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    first = np.concatenate([[0], np.cumsum(data & 0xC0 != 0x80)])[at]
    space = ~_letters()[chars]
    kept = np.ones(len(chars), bool)
    kept[1:] = ~(space[1:] & space[:-1])
    kept[first[first < len(chars)]] = True
    return np.where(space, np.uint32(32), chars)[kept], np.concatenate([[0], np.cumsum(kept)])[first]


def runs(texts: pa.Array, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each width, the buckets of all character runs in a row, and where each text's begin and end."""
    chars, at = _spread(texts)
    shift = np.uint64(64 - (buckets.bit_length() - 1))
    run = np.zeros(len(chars), np.uint64)
    for width in range(1, max(WIDTHS) + 1):
        n = max(0, len(chars) - width + 1)
        run = run[:n] * np.uint64(0x100000001B3) + chars[len(chars) - n :] + np.uint64(1)
        if width in WIDTHS:
            yield ((run * np.uint64(0x9E3779B97F4A7C15)) >> shift).astype(np.int64), at[:-1], np.maximum(at[:-1], at[1:] - width + 1)


def learn(docs: DataFrame, text: str = "text", lang: str = "lang") -> Model:
    """Fit on all rows that have a text and a language."""
    known = docs.filter(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(F.lower(text).alias("text"), F.col(lang).cast("string").alias("lang"))
    languages = sorted(r[0] for r in known.select("lang").distinct().collect())
    buckets = BUCKETS
    while buckets * len(languages) > CELLS:
        buckets //= 2

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(languages) * buckets, np.int64)
        number = pa.array(languages, pa.string())
        for rows in batches:
            label = pa.compute.index_in(rows["lang"].cast(pa.string()), number).to_numpy(zero_copy_only=False)
            for i, j in tx.pieces(rows["text"]):
                for bucket, start, end in runs(rows["text"][i:j], buckets):
                    size = end - start
                    whole = np.repeat(label[i:j] * buckets, size)
                    place = np.arange(size.sum()) + np.repeat(start - np.cumsum(size) + size, size)
                    total += np.bincount(whole + bucket[place], minlength=len(total))
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["cell", "times"])

    total = np.zeros(len(languages) * buckets)
    if languages:  # at most CELLS rows come back, however many were counted
        found = known.mapInArrow(count, "cell long, times long").groupBy("cell").agg(F.sum("times").alias("times")).toPandas()
        total[found["cell"].to_numpy(np.int64)] = found["times"].to_numpy(float)
    total = total.reshape(len(languages), buckets) + SMOOTH
    return Model(languages, np.log(total / total.sum(axis=1, keepdims=True)).astype(np.float32))


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def predict(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """``docs`` without its text, and ``lang_pred`` and ``score``, the share of the chosen language among all."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    keep = [c for c in docs.columns if c != text]
    rows = docs.select(F.struct(*keep).alias("row"), has_letter(F.col(text)).alias("known"), F.lower(text).alias("text"))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, log_p = shared.value
        names = np.array([*languages, UNKNOWN], object)
        for part in batches:
            for i, j in tx.pieces(part["text"]):
                best, score = np.full(j - i, len(languages)), np.zeros(j - i)
                if languages:
                    likely = np.zeros((j - i, len(languages)))
                    for bucket, start, end in runs(part["text"][i:j], log_p.shape[1]):
                        for k, one in enumerate(log_p):
                            upto = np.concatenate([[0.0], np.cumsum(one[bucket], dtype=float)])
                            likely[:, k] += upto[end] - upto[start]
                    known = part["known"][i:j].to_numpy(zero_copy_only=False)
                    best = np.where(known, likely.argmax(axis=1), best)
                    score = np.where(known, 1 / np.exp(likely - likely.max(axis=1, keepdims=True)).sum(axis=1), score)
                yield pa.RecordBatch.from_arrays([part["row"][i:j], pa.array(names[best], pa.string()), pa.array(score)], ["row", "lang_pred", "score"])

    return rows.mapInArrow(choose, f"row {rows.schema['row'].dataType.simpleString()}, lang_pred string, score double").select("row.*", "lang_pred", "score")
