"""Toxicity by the nearest labelled examples under exact TF-IDF cosine.

Terms are words: runs of letters and digits, with A to Z lower-cased and all
characters outside ASCII as letters.  All terms of the examples count.  They weigh by TF-IDF, times
how much likelier they are in toxic examples than in others, so that what makes texts alike is
what tells the classes apart; terms that are no likelier there weigh nothing.

The examples are an inverted index in blocks that knows each term's largest weight in every
block.  Terms that many examples have are rows of a matrix instead, and are added up first.
A search then goes through the blocks by their highest possible cosine and
ends when no other block can hold a nearer example, so its result is exact.

The nearest examples vote with their cosines as weights, and a logistic curve
fitted on the examples, each without its own vote, turns votes into
probabilities.  The examples that voted are returned as evidence.

Examples are a bounded sample: at most ``EXAMPLES`` labelled documents, half of
them toxic if there are as many, and of equal texts the one with the smallest id.  Every document is scored over its whole text.
Documents without any term of weight, such as null and empty texts, get the share of
toxic ones among such examples, and so do all if no label is given.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dxspark.llm import text as tx

EXAMPLES = 4_000
NEAREST = 15
BLOCK = 64
#: Terms in more than one of so many examples count as frequent.
OFTEN = 16
#: Texts whose frequent terms are added up at once.
TOGETHER = 256
#: Examples that every term has beforehand, with the usual share of toxic ones, so that chance leans little.
PRIOR = 20

_WORD = np.zeros(256, bool)
_WORD[[*b"0123456789abcdefghijklmnopqrstuvwxyz", *range(128, 256)]] = True


def count_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, hash of a term, count) for all terms of all texts in a row, by text."""
    data, at = tx.utf8(texts)
    data = tx.LOWER[data]
    word = np.zeros(len(data) + 2, bool)
    word[1:-1] = _WORD[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[at] = True
    start = np.flatnonzero(word[1:-1] & (~word[:-2] | edge[:-1]))
    end = np.flatnonzero(word[1:-1] & (~word[2:] | edge[1:])) + 1
    key, which = np.unique(tx.hash_spans(data, start, end), return_inverse=True)
    owner = np.searchsorted(at, start, "right") - 1
    cell, count = np.unique(owner * max(1, len(key)) + which, return_counts=True)
    owner, term = np.divmod(cell, max(1, len(key)))
    return owner, key[term], count


def _spans(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All places from each start on, as many as its size."""
    return np.arange(size.sum()) + np.repeat(start - np.cumsum(size) + size, size)


class Terms:
    """Terms with their weights; a text's vector has those times one and the log of the count, at unit length."""

    def __init__(self, keys: np.ndarray, weight: np.ndarray):
        order = np.argsort(keys)
        self.keys, self.weight = keys[order], weight[order]

    def vectors(self, owner: np.ndarray, key: np.ndarray, count: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(text, term, weight) of the terms that have weight, by text."""
        term = np.minimum(np.searchsorted(self.keys, key), max(0, len(self.keys) - 1))
        good = self.keys[term] == key if len(self.keys) else np.zeros(len(key), bool)
        owner, term, count = owner[good], term[good], count[good]
        weight = self.weight[term] * (1 + np.log(count))
        return owner, term, weight / np.sqrt(np.bincount(owner, weight**2, texts))[owner]


def weigh_terms(toxic: np.ndarray, owner: np.ndarray, key: np.ndarray) -> Terms:
    """Terms of the examples that lean towards toxic ones; ``toxic`` has a label for each example."""
    keys, which = np.unique(key, return_inverse=True)
    both = np.bincount(which, minlength=len(keys))
    bad = np.bincount(which, toxic[owner], len(keys))
    n, share = len(toxic), toxic.mean()
    lean = np.log((bad / share + PRIOR) / ((both - bad) / (1 - share) + PRIOR))
    kept = lean > 1e-9
    return Terms(keys[kept], (np.log((1 + n) / both) * lean)[kept])


class Index:
    """Block-max inverted index over the vectors of labelled examples."""

    def __init__(self, owner: np.ndarray, term: np.ndarray, weight: np.ndarray, ids: np.ndarray, toxic: np.ndarray, n_terms: int):
        heaviest = np.full(len(ids), -1)
        order = np.lexsort((weight, owner))
        heaviest[owner[order]] = term[order]
        rank = np.lexsort((ids, toxic, heaviest))  # alike examples share blocks
        place = np.empty(len(ids), np.int64)
        place[rank] = np.arange(len(ids))
        self.ids, self.toxic = ids[rank], toxic[rank].astype(float)
        self.blocks = -(-len(ids) // BLOCK)
        often = np.flatnonzero(np.bincount(term, minlength=n_terms) * OFTEN > len(ids))
        self.row = np.full(n_terms, -1)
        self.row[often] = np.arange(len(often))
        dense = self.row[term] >= 0
        self.rows = np.zeros((len(often), self.blocks * BLOCK), np.float32)
        self.rows[self.row[term[dense]], place[owner[dense]]] = weight[dense]
        owner, term, weight = owner[~dense], term[~dense], weight[~dense]
        # Postings ascend by term and place; those of a term in one block are a chunk.
        order = np.lexsort((place[owner], term))
        self.place, self.weight = place[owner][order], weight[order]
        chunk, self.start = np.unique(term[order] * self.blocks + self.place // BLOCK, return_index=True)
        self.size = np.diff(np.append(self.start, len(order)))
        self.most = np.maximum.reduceat(self.weight, self.start) if len(order) else self.weight
        self.block = chunk % self.blocks
        self.first = np.searchsorted(chunk, np.arange(n_terms + 1) * self.blocks)

    def common(self, owner: np.ndarray, terms: np.ndarray, weights: np.ndarray, texts: int) -> np.ndarray:
        """What frequent terms add to the cosine of each text with each example."""
        row = self.row[terms]
        often = row >= 0
        vectors = np.zeros((texts, len(self.rows)), np.float32)
        vectors[owner[often], row[often]] = weights[often]
        return vectors @ self.rows

    def nearest(self, terms: np.ndarray, weights: np.ndarray, k: int, without: int | None = None, common: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Places and cosines of the k nearest examples, nearest first and by place on ties.

        ``common`` can give the text's row of that method's result for many texts.
        """
        if common is None:
            common = self.common(np.zeros(len(terms), np.int64), terms, weights, 1)[0]
        rare = self.row[terms] < 0
        terms, weights = terms[rare], weights[rare]
        chunks = self.first[terms + 1] - self.first[terms]
        at, weight = _spans(self.first[terms], chunks), np.repeat(weights, chunks)
        block = self.block[at]
        bound = np.bincount(block, weight * self.most[at], self.blocks) + common.reshape(-1, BLOCK).max(axis=1)
        found_at, found, step = np.zeros(0, np.int64), np.zeros(0), 2
        order = np.argsort(-bound, kind="stable")
        while len(order):
            least = found[-1] - 1e-6 if len(found) == k else 0.0
            some, order = order[:step], order[step:]
            some = some[bound[some] > max(0.0, least)]
            if not len(some):
                break
            inside = np.zeros(self.blocks, bool)
            inside[some] = True
            here = inside[block]
            size = self.size[at[here]]
            postings = _spans(self.start[at[here]], size)
            cosine = np.bincount(self.place[postings], np.repeat(weight[here], size) * self.weight[postings], len(self.ids))
            cosine = np.where(np.repeat(inside, BLOCK), common, 0)[: len(self.ids)] + cosine
            if without is not None:
                cosine[without] = 0
            places = np.flatnonzero(cosine)
            found_at, found = np.append(found_at, places), np.append(found, cosine[places])
            best = np.lexsort((found_at, -found.round(6)))[:k]
            found_at, found = found_at[best], found[best]
            step *= 4
        return found_at, found

    def vote(self, places: np.ndarray, cosines: np.ndarray) -> float:
        return float(cosines @ self.toxic[places] / cosines.sum())


def _fit_curve(votes: np.ndarray, toxic: np.ndarray, times: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve from votes to probabilities, with smoothed targets; examples count ``times``."""
    n1, n0 = toxic.sum(), (1 - toxic).sum()
    goal = np.where(toxic > 0, (n1 + 1) / (n1 + 2), 1 / (n0 + 2))
    x, w = np.column_stack([votes - 0.5, np.ones(len(votes))]), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ w))
        w += np.linalg.solve((x * (times * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (times * (goal - p)) - 1e-3 * w)
    return float(w[0]), float(w[1])


class Model(NamedTuple):
    terms: Terms
    index: Index | None
    curve: tuple[float, float]
    without: float  # score of a text without terms


def learn(docs: DataFrame, labels: DataFrame, examples: int = EXAMPLES) -> Model:
    """Fit on ``labels`` (doc_id, toxic 0 or 1) of documents; null labels are left out."""
    known = labels.filter("doc_id is not null and toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    order = lambda df: df.orderBy(F.xxhash64("doc_id"), "doc_id")
    bad = order(known.filter("toxic = 1")).limit(examples // 2)
    sample = bad.union(order(known.filter("toxic = 0")).limit(examples // 2)).dropDuplicates(["doc_id"])
    chosen = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").groupBy("text", "toxic").agg(F.min("doc_id").alias("doc_id"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for i, j in tx.pieces(rows["text"]):
                owner, key, times = count_terms(rows["text"][i:j])
                at = pa.array(np.searchsorted(owner, np.arange(j - i + 1)).astype(np.int32))
                yield pa.RecordBatch.from_arrays([rows["doc_id"][i:j], rows["toxic"][i:j], pa.ListArray.from_arrays(at, pa.array(key.view(np.int64))), pa.ListArray.from_arrays(at, pa.array(times))], ["doc_id", "toxic", "terms", "times"])

    # One row for each example, with its distinct terms.
    rows = chosen.select("doc_id", "text", "toxic").mapInArrow(count, "doc_id long, toxic int, terms array<long>, times array<long>").toArrow().sort_by([("doc_id", "ascending"), ("toxic", "ascending")]).combine_chunks()
    ids, toxic = rows["doc_id"].to_numpy(), rows["toxic"].to_numpy()
    clean, bad = (toxic == 0).sum(), (toxic == 1).sum()
    if not clean or not bad:
        return Model(Terms(np.zeros(0, np.uint64), np.zeros(0)), None, (0.0, 0.0), float(bad / (clean + bad)) if clean + bad else 0.0)
    owner = np.repeat(np.arange(len(ids)), pa.compute.list_value_length(rows["terms"]).to_numpy())
    flat = lambda name: pa.concat_arrays([c.flatten() for c in rows[name].chunks]).to_numpy()
    key, times = flat("terms").view(np.uint64), flat("times")
    model = weigh_terms(toxic.astype(float), owner, key)
    owner, term, weight = model.vectors(owner, key, times, len(ids))
    # Sampling takes half of its examples from each class, so shares are weighed back.
    real = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    scale = np.array([real.get(0, 0) / clean, real.get(1, 0) / bad])
    none = toxic[np.bincount(owner, minlength=len(ids)) == 0]
    without = float(((scale[none] * none).sum() + 0.5) / (scale[none].sum() + 1))
    if not len(owner):
        return Model(model, None, (0.0, 0.0), without)
    some, owner = np.unique(owner, return_inverse=True)
    index = Index(owner, term, weight, ids[some], toxic[some], len(model.keys))
    at, votes, label = np.searchsorted(owner, np.arange(len(some) + 1)), [], []
    own = np.lexsort((index.toxic, index.ids))  # where the examples, by id and label, lie in the index
    for i in range(len(some)):
        near = index.nearest(term[at[i] : at[i + 1]], weight[at[i] : at[i + 1]], NEAREST, without=int(own[i]))
        if len(near[0]):
            votes.append(index.vote(*near))
            label.append(toxic[some[i]])
    return Model(model, index, _fit_curve(np.array(votes), np.array(label, float), scale[label] / scale[label].mean()) if votes else (0.0, 0.0), without)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Per document: doc_id, score (0 to 1), predicted (1 from 0.5 on), evidence (doc_id, cosine and label of each voter)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    evidence = pa.list_(pa.struct([("doc_id", pa.int64()), ("cosine", pa.float64()), ("toxic", pa.int32())]))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, index, (slope, shift), without = shared.value
        for rows in batches:
            for i, j in tx.pieces(rows["text"]):
                owner, term, weight = terms.vectors(*count_terms(rows["text"][i:j]), j - i)
                scores, voters = np.full(j - i, without), [[] for _ in range(j - i)]
                at = np.searchsorted(owner, np.arange(j - i + 1))
                for d in range(j - i) if index else ():
                    if d % TOGETHER == 0:
                        some = slice(at[d], at[min(d + TOGETHER, j - i)])
                        common = index.common(owner[some] - d, term[some], weight[some], min(TOGETHER, j - i - d))
                    if at[d] == at[d + 1]:
                        continue
                    places, cosines = index.nearest(term[at[d] : at[d + 1]], weight[at[d] : at[d + 1]], NEAREST, common=common[d % TOGETHER])
                    if len(places):
                        scores[d] = 1 / (1 + np.exp(-slope * (index.vote(places, cosines) - 0.5) - shift))
                        voters[d] = [{"doc_id": int(index.ids[p]), "cosine": float(c), "toxic": int(index.toxic[p])} for p, c in zip(places, cosines)]
                yield pa.RecordBatch.from_arrays([rows["doc_id"][i:j], pa.array(scores), pa.array((scores >= 0.5).astype(np.int32)), pa.array(voters, evidence)], ["doc_id", "score", "predicted", "evidence"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(vote, "doc_id long, score double, predicted int, evidence array<struct<doc_id:long,cosine:double,toxic:int>>")
