"""Probability of documents under subword lattices, summed over all segmentations.

The pieces are those of an existing subword vocabulary and all single bytes.
Each language has its own scores for them, which come from its training words:
expectation-maximisation over the lattice of every distinct word.  Words count
once there, however frequent, since pieces have to spell words not seen before.
A word's probability is the sum over all ways to cut it into pieces, found by a
forward recursion in log space.  A word seen in training is one more arc across
its lattice, with a weight that grows with its count in the language and, a
little, with its count in all languages.  The pieces weigh as much as the words
that the language has once, which is how often new words are to be expected.

The language of a document is never read from its row to score it: of all
languages, the one counts in which its frequent words are likeliest.  So a score
is a lower bound of the sum over languages, and close to it.

Words that a document has used come more often again.  So a document draws its
words from a distribution of its own, which is Dirichlet around the language's
model; its probability is summed over those distributions and over several
strengths of the prior.

Words are split at ASCII white space, with A to Z lower-cased, and every
document closes with an end token.  Words are scored once each, and documents
sum over their words.  Frequent words, a bounded number, go to every task; the
others are joined.

Null and empty texts consist of the end token.  Rows without a language, or with
a rare one, form a language together.  If no document is for training, all words
rest on the pieces alone.  An empty table gives no rows.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from math import lgamma, log, log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dxspark.llm import text as tx
from dxspark.session import run_folder

#: Words of up to so many bytes are read side by side, longer ones one by one.
WHOLE = 48
#: Bytes of a longer word whose pieces are looked up at once.
LONG_STEP = 1 << 16
ROUNDS = 3
#: Strengths of the prior, in words.
PRIORS = (50.0, 2000.0, 100_000.0)
#: A language has at least this share of the training documents; there are 1 / LANGUAGE at most.
LANGUAGE = 0.05
#: Share that counts over all languages have in what a language expects beside its own words.
SHARED = 0.05
#: Words that make up at least this share of all are sent to every task; there are 1 / FREQUENT at most.
FREQUENT = 1e-6
#: Distinct words that a task counts before it passes them on.
HELD_WORDS = 1_000_000


def read_pieces(path: str) -> tuple[np.ndarray, list[int]]:
    """Hashes of the pieces in a rank file (base64 and rank per line), ascending, and which lengths they have.

    Single bytes are always among them; pieces with white space inside fit no word.
    """
    with open(path, "rb") as lines:
        known = {base64.b64decode(line.split()[0]).lower().lstrip(b" ") for line in lines if line.strip()}
    pieces = [p for p in known if len(p) > 1 and not tx.BLANK[np.frombuffer(p, np.uint8)].any()]
    pieces += [bytes([b]) for b in range(256)]
    end = np.cumsum([len(p) for p in pieces])
    hashes = tx.hash_spans(np.frombuffer(b"".join(pieces), np.uint8), end - [len(p) for p in pieces], end, spread=False)
    return np.unique(hashes), sorted(set(map(len, pieces)))


class Lattice:
    """All segmentations of words into pieces.

    ``log_p`` holds, by language, a natural log for each piece and, last, for the end of a word.
    """

    def __init__(self, pieces: np.ndarray, log_p: np.ndarray, widths: list[int]):
        self.pieces, self.widths, self.longest = pieces, widths, max(widths)
        self.by_piece, self.end = np.ascontiguousarray(log_p.T), log_p[:, -1]
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[(pieces >> np.uint64(44)).astype(np.int64)] = True

    def _find(self, h: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the hashes are pieces, and which pieces they are."""
        hit = np.flatnonzero(self.maybe[(h >> np.uint64(44)).astype(np.int64)])
        at = np.minimum(np.searchsorted(self.pieces, h[hit]), len(self.pieces) - 1)
        good = self.pieces[at] == h[hit]
        return hit[good], at[good]

    def _same_length(self, rows: np.ndarray, seen: np.ndarray | None, counts: np.ndarray | None) -> np.ndarray:
        """Log probability of each row of bytes in each language."""
        n, sums, arcs = rows.shape[1], None, []
        ahead = np.full((n + 1, len(rows), len(self.end)), -np.inf)
        ahead[0] = 0
        for j in range(1, n + 1):
            for i in (j - width for width in self.widths if width <= j):
                h, sums = tx.hash_parts(rows, i, j, sums)
                hit, piece = self._find(h)
                if len(hit):
                    ahead[j, hit] = np.logaddexp(ahead[j, hit], ahead[i, hit] + self.by_piece[piece])
                    arcs.append((i, j, hit, piece))
        if counts is not None:
            back, used = np.full(ahead.shape, -np.inf), []
            back[n] = 0
            for i, j, hit, piece in sorted(arcs, key=lambda a: -a[0]):
                step = back[j, hit] + self.by_piece[piece]
                used.append((piece, np.exp(ahead[i, hit] + step - ahead[n, hit]) * seen[hit]))
                back[i, hit] = np.logaddexp(back[i, hit], step)
            which, uses = map(np.concatenate, zip(*used))
            for k in range(len(counts)):
                counts[k] += np.bincount(which, uses[:, k], counts.shape[1])
        return ahead[n]

    def _arcs(self, word: np.ndarray, start: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each of the next ``LONG_STEP`` bytes, the pieces that end there: their lengths and numbers."""
        data = word[max(0, start - self.longest) : start + LONG_STEP]
        first, found = start - max(0, start - self.longest), []
        for width in self.widths:
            at, piece = self._find(tx.raw_windows(data, width))
            new = at + width > first
            found.append(np.stack([at[new] + width - first, np.full(new.sum(), width), piece[new]]))
        end, width, piece = np.concatenate(found, axis=1)
        order = np.argsort(end, kind="stable")
        cuts = np.searchsorted(end[order], np.arange(1, len(data) - first + 2))
        width, piece = width[order], piece[order]
        return [(width[i:j], piece[i:j]) for i, j in zip(cuts, cuts[1:])]

    def _long(self, word: np.ndarray, seen: np.ndarray | None = None, counts: np.ndarray | None = None) -> np.ndarray:
        """Log probability of one word of any length in each language, from the last ``longest`` states at a time."""
        slots, saved = self.longest + 1, []
        ahead = np.full((slots, len(self.end)), -np.inf)  # state j lies at j % slots
        ahead[0] = 0
        for start in range(0, len(word), LONG_STEP):
            if counts is not None:
                saved.append((start, ahead.copy()))
            for to, (width, piece) in enumerate(self._arcs(word, start), start + 1):
                ahead[to % slots] = np.logaddexp.reduce(ahead[(to - width) % slots] + self.by_piece[piece], axis=0)
        total = ahead[len(word) % slots].copy()
        back = np.full(ahead.shape, -np.inf)
        back[len(word) % slots] = 0
        for start, before in reversed(saved):
            # The states of this block again, from those before it; state j lies at j - start + longest.
            arcs = self._arcs(word, start)
            states = np.concatenate([before[np.arange(start - self.longest, start + 1) % slots], np.empty((len(arcs), len(total)))])
            for at, (width, piece) in enumerate(arcs, slots):
                states[at] = np.logaddexp.reduce(states[at - width] + self.by_piece[piece], axis=0)
            for at in range(len(states) - 1, self.longest, -1):
                to, (width, piece) = start + at - self.longest, arcs[at - slots]
                step = back[to % slots] + self.by_piece[piece]
                back[to % slots] = -np.inf
                counts[:, piece] += (np.exp(states[at - width] + step - total) * seen).T
                back[(to - width) % slots] = np.logaddexp(back[(to - width) % slots], step)
        return total

    def words(self, data: np.ndarray, offsets: np.ndarray, seen: np.ndarray | None = None, counts: np.ndarray | None = None) -> np.ndarray:
        """Natural log probability of each word in each language.

        With ``counts``, adds the expected uses of pieces to it, once for each language that has
        ``seen`` the word.
        """
        length = np.diff(offsets)
        out = np.zeros((len(length), len(self.end)))
        for n in np.unique(length[(length > 0) & (length <= WHOLE)]):
            mine = np.flatnonzero(length == n)
            for k in range(0, len(mine), 10_000):
                some = mine[k : k + 10_000]
                out[some] = self._same_length(data[offsets[some][:, None] + np.arange(n)], None if seen is None else seen[some], counts)
        for w in np.flatnonzero(length > WHOLE):
            out[w] = self._long(data[offsets[w] : offsets[w + 1]], None if seen is None else seen[w], counts)
        return out + self.end - np.log1p(-np.exp(self.end))


def _seen(languages: int) -> list[str]:
    return [f"seen{k}" for k in range(languages)]


def _table(part: pa.RecordBatch, columns: list[str]) -> np.ndarray:
    return np.stack([part[c].to_numpy() for c in columns], axis=1)


def count_words(docs: DataFrame, languages: int) -> DataFrame:
    """Distinct words of the whole table with their counts in training documents: word, hash, and a count for each language.

    ``docs`` has columns text, train (boolean) and language (from 0).
    """
    names = _seen(languages)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, words, hashes, seen = np.zeros(0, np.uint64), [], [], []

        def flush() -> pa.RecordBatch:
            keys, which = np.unique(np.concatenate(hashes), return_inverse=True)
            every = np.concatenate(seen)
            total = [pa.array(np.bincount(which, every[:, k], len(keys)).astype(np.int64)) for k in range(languages)]
            fresh = np.concatenate([w[0] for w in words])
            text = pa.concat_arrays([w[1] for w in words]).take(pa.array(np.argsort(fresh, kind="stable")))
            return pa.RecordBatch.from_arrays([text, pa.array(keys.view(np.int64)), *total], ["word", "hash", *names])

        for rows in batches:
            train, language = rows["train"].to_numpy(zero_copy_only=False).astype(bool), rows["language"].to_numpy()
            for i, j in tx.pieces(rows["text"], 4 * tx.BLOCK):
                found = tx.words(rows["text"][i:j])
                size = np.diff(found.first)
                keys, first, which = np.unique(tx.hash_spans(found.data, found.start, found.end), return_index=True, return_inverse=True)
                cell = which * languages + np.repeat(language[i:j], size)
                hashes.append(keys)
                seen.append(np.bincount(cell, np.repeat(train[i:j], size), len(keys) * languages).astype(np.int32).reshape(-1, languages))
                new = np.isin(keys, known, assume_unique=True, invert=True)
                at = first[new]
                words.append((keys[new], pa.array([found.data[a:b].tobytes() for a, b in zip(found.start[at], found.end[at])], pa.binary())))
                known = np.union1d(known, keys[new])
                if len(known) > HELD_WORDS:
                    yield flush()
                    known, words, hashes, seen = known[:0], [], [], []
        if hashes:
            yield flush()

    parts = docs.select("text", "train", "language").mapInArrow(count, "word binary, hash long, " + ", ".join(f"{c} long" for c in names))
    return parts.groupBy("word", "hash").agg(*(F.sum(c).alias(c) for c in names))


def fit_pieces(words: DataFrame, pieces: np.ndarray, widths: list[int], languages: int, rounds: int = ROUNDS) -> np.ndarray:
    """Log probabilities of the pieces and of a word's end in each language, from all its training words."""
    names = _seen(languages)
    log_p = np.full((languages, len(pieces) + 1), -np.log(len(pieces) + 1.0))
    for _ in range(rounds):

        def expect(batches: Iterator[pa.RecordBatch], log_p=log_p) -> Iterator[pa.RecordBatch]:
            lattice, uses = Lattice(pieces, log_p, widths), np.zeros(log_p.shape)
            for rows in batches:
                seen = _table(rows, names) > 0
                lattice.words(*tx.utf8(rows["word"]), seen, uses)
                uses[:, -1] += seen.sum(axis=0)
            some = np.flatnonzero(uses)
            yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(uses.ravel()[some])], ["piece", "uses"])

        # One row for each piece and language at most.
        found = words.select("word", *names).mapInArrow(expect, "piece long, uses double").groupBy("piece").agg(F.sum("uses").alias("uses")).toPandas()
        uses = np.zeros(log_p.size)
        uses[found["piece"].to_numpy(np.int64)] = found["uses"].to_numpy(float)
        uses = uses.reshape(log_p.shape)
        everywhere = uses.sum(axis=0) + 0.01
        uses += 100 * everywhere / everywhere.sum()  # languages with few words lean on the others
        log_p = np.log(uses / uses.sum(axis=1, keepdims=True))
    return log_p


def _rises(log_p: np.ndarray, times: np.ndarray, prior: float) -> np.ndarray:
    """Log of the rising factorial of ``prior * p`` over ``times`` steps."""
    out = log_p + log(prior)
    more = np.flatnonzero(times > 1)
    start = np.exp(out[more])
    out[more] = [lgamma(a + n) - lgamma(a) for a, n in zip(start.tolist(), times[more].tolist())]
    return out


def _rise(log_p: Column, times: Column, prior: float) -> Column:
    first = log_p + log(prior)
    return F.when(times == 1, first).otherwise(F.aggregate(F.sequence(F.lit(1), F.greatest(times - 1, F.lit(1))), first, lambda s, k: s + F.log(F.exp(first) + k)))


def _with_languages(docs: DataFrame) -> tuple[DataFrame, list[int]]:
    """``docs`` with its ``lang`` as a number, and how many training documents each has; 0 stands for all rare ones."""
    train = docs.filter("not held_out")
    total = train.count()
    common = train.filter("lang is not null").groupBy("lang").count().filter(F.col("count") >= max(1.0, total * LANGUAGE)).orderBy("lang").collect()
    number = F.lit(0)
    for k, row in enumerate(common, 1):
        number = F.when(F.col("lang") == row["lang"], k).otherwise(number)
    sizes = [row["count"] for row in common]
    return docs.withColumn("language", number), [total - sum(sizes), *sizes]


def score_documents(docs: DataFrame, vocabulary: str, held_out: str = "held_out", lang: str = "lang") -> DataFrame:
    """Log10 probability of whole texts under the lattice model and under smoothed word counts.

    ``docs`` has doc_id, text, a language and the boolean column ``held_out``,
    whose true rows are not learned from.  ``vocabulary`` is a rank file of pieces.

    Per document: doc_id, held_out, n_tokens, n_known (tokens seen in training),
    train_tokens, base_score (each token by its count and one half), score.
    """
    spark: SparkSession = docs.sparkSession
    folder = run_folder(spark, "lattice-lm")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(F.col(held_out), F.lit(False)).alias("held_out"), F.col(lang).cast("string").alias("lang"))
    rows, documents = _with_languages(rows)
    ends, languages = sum(documents), len(documents)
    names, models = _seen(languages), [f"model{k}" for k in range(languages)]
    count_words(rows.withColumn("train", ~F.col("held_out")), languages).write.parquet(f"{folder}/words")
    words = spark.read.schema("word binary, hash long, " + ", ".join(f"{c} long" for c in names)).parquet(f"{folder}/words")
    pieces, widths = read_pieces(vocabulary)
    log_p = fit_pieces(words, pieces, widths, languages)

    figures = words.agg(F.count_if(sum(F.col(c) for c in names) > 0), *(F.coalesce(F.sum(c), F.lit(0)) for c in names), *(F.count_if(F.col(c) == 1) for c in names)).first()
    sizes, once = np.array(figures[1 : languages + 1], float), np.maximum(1.0, figures[languages + 1 :])
    total, distinct = sum(figures[1 : languages + 1]) + ends, figures[0] + (ends > 0)

    def by_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(pieces, log_p, widths)
        for part in batches:
            seen = _table(part, names)
            every = seen.sum(axis=1)
            spelled = lattice.words(*tx.utf8(part["word"])) + log1p(-SHARED)
            counted = seen / once + SHARED * every[:, None] / max(1, total - ends)
            with np.errstate(divide="ignore"):
                model = np.logaddexp(np.log(counted), spelled) + np.log(once / (sizes + once))
            base = np.log10((every + 0.5) / (total + 0.5 * (distinct + 1)))
            yield pa.RecordBatch.from_arrays([part["hash"], *map(pa.array, (every, (every > 0).astype(np.int64), base, *model.T))], ["hash", "seen", "known", "base", *models])

    words.mapInArrow(by_pieces, "hash long, seen long, known long, base double, " + ", ".join(f"{c} double" for c in models)).write.parquet(f"{folder}/scored")
    logs = spark.read.schema("hash long, seen long, known long, base double, " + ", ".join(f"{c} double" for c in models)).parquet(f"{folder}/scored")
    often = logs.filter(F.col("seen") >= max(1.0, total * FREQUENT)).drop("seen").toPandas()
    often = often.iloc[np.argsort(often["hash"].to_numpy().view(np.uint64))]
    table = spark.sparkContext.broadcast((often["hash"].to_numpy().view(np.uint64), often["known"].to_numpy(), often["base"].to_numpy(), [often[c].to_numpy() for c in models]))
    end_known, end_base = int(ends > 0), log((ends + 0.5) / (total + 0.5 * (distinct + 1))) / log(10)
    end_p = (ends + 1) / (total + 2)
    chance = np.log((np.array(documents) + 1.0) / (ends + languages))
    strengths = [f"prior{k}" for k in range(len(PRIORS))]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row per document with the sums over frequent words, and one for each other word in it."""
        keys, known, by_count, by_model = table.value
        for part in batches:
            for i, j in tx.pieces(part["text"]):
                found = tx.words(part["text"][i:j])
                size = np.diff(found.first)
                owner = np.repeat(np.arange(len(size)), size)
                h = tx.hash_spans(found.data, found.start, found.end)
                _, first, times = np.unique(tx.mix(h + owner.astype(np.uint64)), return_index=True, return_counts=True)
                h, owner = h[first], owner[first]
                at = np.minimum(np.searchsorted(keys, h), max(len(keys) - 1, 0))
                hit = keys[at] == h if len(keys) else np.zeros(len(h), bool)
                to, at, rare = owner[hit], at[hit], np.flatnonzero(~hit)
                likely = np.stack([np.bincount(to, times[hit] * p[at], len(size)) for p in by_model]) + chance[:, None]
                language = likely.argmax(axis=0)
                word = np.choose(language[to], [p[at] for p in by_model])
                whole = [np.bincount(to, times[hit] * known[at], len(size)) + end_known, np.bincount(to, times[hit] * by_count[at], len(size)) + end_base]
                for prior in PRIORS:
                    length = np.array([lgamma(prior) - lgamma(prior + n) for n in size.tolist()])
                    whole.append(np.bincount(to, _rises(word, times[hit], prior), len(size)) + length + size * log1p(-end_p) + log(end_p) + chance[language])
                row, zero = part["row"].to_numpy()[i:j], np.zeros(len(rare))
                columns = [np.concatenate([row, row[owner[rare]]]), np.concatenate([tx.mix(row.astype(np.uint64)), h[rare]]).view(np.int64)]
                columns += [np.concatenate([language, language[owner[rare]]]), np.concatenate([0 * size, times[rare]]), np.concatenate([size + 1, zero]).astype(np.int64), *(np.concatenate([v, zero]) for v in whole)]
                names = [pa.concat_arrays([part[c][i:j], pa.nulls(len(rare), part[c].type)]) for c in ("doc_id", "held_out")]
                yield pa.RecordBatch.from_arrays(names + [pa.array(c) for c in columns], ["doc_id", "held_out", "row", "hash", "language", "times", "n", "known", "base", *strengths])

    numbered = rows.select("doc_id", "text", "held_out").withColumn("row", F.monotonically_increasing_id())
    parts = numbered.mapInArrow(sums, "doc_id long, held_out boolean, row long, hash long, language long, times long, n long, known double, base double, " + ", ".join(f"{c} double" for c in strengths))
    other = logs.select("hash", F.col("known").alias("known_"), F.col("base").alias("base_"), F.array(*models).alias("models"))
    times = F.col("times")
    either = lambda name, word: F.sum(F.when(times > 0, word).otherwise(F.col(name))).alias(name)
    per_row = parts.join(other, "hash", "left").groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.max("held_out").alias("held_out"), F.sum("n").alias("n_tokens"), either("known", times * F.col("known_")), either("base", times * F.col("base_")), *(either(c, _rise(F.get("models", F.col("language").cast("int")), times, prior)) for c, prior in zip(strengths, PRIORS))
    )
    best = F.greatest(*strengths)
    score = (best + F.log(sum(F.exp(F.col(c) - best) for c in strengths) / len(PRIORS))) / log(10)
    return per_row.select(
        "doc_id", "held_out", "n_tokens", F.col("known").cast("long").alias("n_known"), F.lit(total).cast("long").alias("train_tokens"), F.col("base").alias("base_score"), score.alias("score")
    )
