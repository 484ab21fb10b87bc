"""Document quality from a classifier and from what is known of the site.

A logistic classifier over the make-up of a text (shares of kinds of
characters, word lengths, repeated words and lines) gives each document its own
evidence.  Sites and their sections have priors of their own: the mean of their
documents' probabilities, shrunk towards the level above by as much as the
spread between sites justifies (empirical Bayes), so a site with few documents
takes over the mean of all.  The final log-odds are the document's, moved by
how far its section's prior lies from the overall mean.

The classifier is fitted on at most ``EXAMPLES`` labelled documents; the priors
count every document.  Null texts count as empty; a null site or section is one
of its own.  Without labels of both kinds every document is of good quality.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dxspark.llm import text as tx
from dxspark.llm.frames import free_name
from dxspark.session import checkpoint_root

EXAMPLES = 20_000
#: Kinds of bytes: other, blank, lower case or not ASCII, upper case, digit, sentence marks, symbols.
KINDS = np.zeros(256, np.uint8)
KINDS[tx.BLANK] = 1
KINDS[97:123] = KINDS[128:] = 2
KINDS[65:91] = 3
KINDS[48:58] = 4
KINDS[[ord(c) for c in ".,;:?'\"-()"]] = 5
KINDS[[ord(c) for c in "!#$%&*+/<=>@[\\]^_`{|}~"]] = 6
N_KINDS = 7
N_FEATURES = N_KINDS + 5


def features(texts: pa.Array) -> np.ndarray:
    """A row per text: shares of byte kinds, log length, word length, shares of distinct words and lines, lone symbols."""
    data, at = tx.utf8(texts)
    n, size = len(texts), np.diff(at)
    owner = np.repeat(np.arange(n), size)
    kinds = np.bincount(owner * N_KINDS + KINDS[data], minlength=n * N_KINDS).reshape(n, N_KINDS)
    found = tx.words(texts)
    count = np.diff(found.first)
    of = np.repeat(np.arange(n), count)
    distinct = np.bincount(of[np.unique(tx.mix(tx.hash_spans(found.data, found.start, found.end) + of.astype(np.uint64)), return_index=True)[1]], minlength=n)
    alone = np.bincount(of[(found.end - found.start == 1) & (KINDS[found.data[found.start]] == 6)], minlength=n) if len(of) else np.zeros(n)
    ends = np.union1d(np.flatnonzero(data == 10) + 1, at)
    a, b = ends[:-1], ends[1:]
    line_of = np.searchsorted(at, a, "right") - 1
    lines = np.bincount(line_of, minlength=n)[:n]
    fresh = np.bincount(line_of[np.unique(tx.mix(tx.hash_spans(data, a, b) + line_of.astype(np.uint64)), return_index=True)[1]], minlength=n)[:n] if len(a) else lines
    some, words, rows = np.maximum(size, 1), np.maximum(count, 1), np.maximum(lines, 1)
    return np.column_stack([kinds / some[:, None], np.log1p(count), (size - kinds[:, 1]) / words / 10, distinct / words, fresh / rows, alone / words])


def _expand(x: np.ndarray) -> np.ndarray:
    """Features with their squares and roots, so that shares can matter near zero."""
    return np.column_stack([np.ones(len(x)), x, x**2, np.sqrt(x)])


def fit_classifier(docs: DataFrame, labels: DataFrame, examples: int = EXAMPLES) -> np.ndarray | None:
    """Weights of the logistic classifier for good quality, from ``labels`` (doc_id, quality 0 or 1)."""
    known = labels.filter("doc_id is not null and quality in (0, 1)").select("doc_id", F.col("quality").cast("int").alias("quality"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(examples)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            for i, j in tx.pieces(part["text"]):
                x = features(part["text"][i:j])
                yield pa.RecordBatch.from_arrays([part["quality"][i:j], pa.ListArray.from_arrays(pa.array(np.arange(0, x.size + 1, N_FEATURES, dtype=np.int32)), pa.array(x.reshape(-1)))], ["quality", "x"])

    found = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "quality").mapInArrow(rows, "quality int, x array<double>").collect()
    y = np.array([r["quality"] for r in found], float)
    if not len(y) or y.min() == y.max():
        return None
    x = _expand(np.array([r["x"] for r in found]))
    order = np.lexsort(x.T)  # the same sum in whatever order the rows came
    x, y = x[order], y[order]
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x * np.maximum(p * (1 - p), 1e-6)[:, None]).T @ x + 0.1 * np.eye(len(w)), x.T @ (y - p) - 0.1 * w)
    return w


def assess(docs: DataFrame, labels: DataFrame, site: str = "source", section: str = "lang") -> DataFrame:
    """``docs`` with a column ``quality`` (underscores are added if the name is taken).

    It holds own (probability of good quality by the text alone), prior (the
    section's, after shrinking) and score (both combined).
    """
    checkpoint_root(docs.sparkSession)
    name = free_name(docs, "quality")
    weights = fit_classifier(docs, labels)
    if weights is None:
        return docs.withColumn(name, F.struct(F.lit(1.0).alias("own"), F.lit(1.0).alias("prior"), F.lit(1.0).alias("score")))

    @F.pandas_udf("double")
    def own(texts):
        column = pa.array(texts, pa.string(), from_pandas=True)
        logs = [_expand(features(column[i:j])) @ weights for i, j in tx.pieces(column)]
        return texts.iloc[:0].astype(float) if not logs else type(texts)(1 / (1 + np.exp(-np.clip(np.concatenate(logs), -30, 30))))

    p = free_name(docs, "own")
    scored = docs.withColumn(p, own(F.col("text")))
    sections = scored.groupBy(F.col(site).alias("site"), F.col(section).alias("section")).agg(F.count("*").alias("n"), F.sum(p).alias("good")).checkpoint()
    mean, sections = _shrink(sections)
    log_odds = lambda q: F.log(F.greatest(q, F.lit(1e-9)) / F.greatest(1 - q, F.lit(1e-9)))
    joined = scored.join(sections, scored[site].eqNullSafe(sections["site"]) & scored[section].eqNullSafe(sections["section"]))
    total = log_odds(F.col(p)) + log_odds(sections["prior"]) - log_odds(F.lit(mean))
    return joined.select(*(scored[c] for c in docs.columns), F.struct(F.col(p).alias("own"), sections["prior"].alias("prior"), (1 / (1 + F.exp(-total))).alias("score")).alias(name))


def _strength(rows: DataFrame, above) -> float:
    """How many documents the level above counts for: by the method of moments over groups with n and good."""
    share = F.col("good") / F.col("n")
    n, weight, spread, noise = rows.agg(F.count("*"), F.sum("n"), F.sum(F.col("n") * (share - above) ** 2), F.sum(above * (1 - above))).first()
    between = (spread - noise) / weight if weight else 0.0
    average = noise / n if n else 0.25
    return float(min(max(average / between - 1 if between > 0 else 1e6, 1.0), 1e6))


def _shrink(sections: DataFrame) -> tuple[float, DataFrame]:
    """The mean over all documents, and sections with their prior."""
    n, good = sections.agg(F.sum("n"), F.sum("good")).first()
    mean = float(good / n) if n else 0.5
    sites = sections.groupBy("site").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    pull = _strength(sites, F.lit(mean))
    sites = sites.select(F.col("site").alias("of"), ((F.col("good") + pull * mean) / (F.col("n") + pull)).alias("above"))
    both = sections.join(sites, F.col("site").eqNullSafe(F.col("of")))
    pull = _strength(both, F.col("above"))
    return mean, both.select("site", "section", ((F.col("good") + pull * F.col("above")) / (F.col("n") + pull)).alias("prior"))


def drop_poor(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """``docs`` whose score is at least ``least``."""
    name = free_name(docs, "quality")
    return assess(docs, labels).filter(F.col(f"{name}.score") >= least).select(*docs.columns)
