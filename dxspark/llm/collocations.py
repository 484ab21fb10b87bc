"""Phrases whose words come together more often than their parts would suggest.

Phrases are runs of one to three words that no punctuation or line break parts, and
everything is counted for each language apart.  Counts live in weighted acyclic
automata: from the start state one arc reads a head of one or two words, from
there another reads one more word, and each state's weight is how often the
phrase read so far occurs.  The start state weighs as much as all words.

Every task builds such automata from its own documents, one for each range of heads.
The automata of a range are united by adding the weights of equal paths, so a
task holds one range at a time and even the phrases of a very frequent word
spread over all ranges.  A phrase is then composed with the automata that hold
its parts: the head lies on its own path, and other parts are joined.

Only phrases of a least count matter, and no part occurs less often than its
phrase.  So all runs of one and two words are counted first by hash, then those of
three whose parts are frequent, and bitmaps of fixed size mark what is frequent
enough.  A clash of hashes there lets a rare run through, to be dropped later by its
true count, and never drops one.

Letters A to Z are lower-cased.  Null texts are empty, and rows without a
language form the language ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dxspark.llm import text as tx
from dxspark.llm.ordering import partitions
from dxspark.session import run_folder

LEAST = 10
TOP = 2_000
#: Percent of a phrase's occurrences that lie in one longer phrase, from which on it is left out.
INSIDE = 50
UNKNOWN = "und"

#: Bits of a run's hash that choose its place in the bitmap of frequent ones.
BITS = 26
#: Distinct runs that a task holds before it passes them on.
HELD = 3_000_000
#: Arcs that a task holds before it passes them on.
HELD_ARCS = 1_500_000

_GAP = np.zeros(256, bool)
_GAP[[9, 32]] = True
_STOP = np.zeros(256, bool)
_STOP[[*b".,;:!?", *range(10, 14)]] = True
_BLANK = _GAP | _STOP


class Runs:
    """Words of texts, and hashes of the runs of one to three words that begin at each.

    ``one``, ``two`` and ``three`` hold hashes by word; ``fits2`` and ``fits3``
    tell where a run of so many words stays within a piece of text.
    """

    def __init__(self, texts: pa.Array, salt: np.ndarray):
        raw, offsets = tx.utf8(texts)
        self.data = data = tx.LOWER[raw]
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        before, after = edge[:-1].copy(), edge[1:].copy()
        blank = _BLANK[data]
        before[1:] |= blank[:-1]
        after[:-1] |= blank[1:]
        self.start, self.end = np.flatnonzero(before & ~blank), np.flatnonzero(after & ~blank) + 1
        self.owner = np.searchsorted(offsets, self.start, "right") - 1
        piece = np.cumsum(_STOP[data])[self.start] + self.owner if len(self.start) else self.owner
        word = tx.hash_spans(data, self.start, self.end)
        follows = lambda k: np.append(piece[k:] == piece[:-k], np.zeros(min(k, len(piece)), bool)) if len(piece) > k else np.zeros(len(piece), bool)
        self.fits2, self.fits3 = follows(1), follows(2)
        later = lambda k: np.append(word[k:], np.zeros(min(k, len(word)), np.uint64))
        self.one = tx.mix(word + salt[self.owner])
        self.two = tx.mix(self.one * np.uint64(3) + later(1))
        self.three = tx.mix(self.two * np.uint64(5) + later(2))

    def texts(self, first: np.ndarray, words: int) -> pa.Array:
        """Runs of ``words`` words, a space between them."""
        columns = []
        for k in range(words):
            a, b = self.start[first + k], self.end[first + k]
            size = b - a
            upto = np.concatenate([[0], np.cumsum(size)])
            letters = self.data[np.arange(upto[-1]) + np.repeat(a - upto[:-1], size)]
            columns.append(pa.Array.from_buffers(pa.large_binary(), len(a), [None, pa.py_buffer(upto), pa.py_buffer(letters)]))
        return pc.binary_join_element_wise(*columns, pa.scalar(b" ", pa.large_binary())) if words > 1 else columns[0]


def _salts(langs: pa.Array) -> np.ndarray:
    """A number for each language name."""
    names = langs.dictionary_encode()
    data, at = tx.utf8(names.dictionary.cast(pa.string()))
    return tx.mix(tx.hash_spans(data, at[:-1], at[1:]) + np.uint64(1))[names.indices.to_numpy()]


def _summed(keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys ascending, where each was first, and the sums of their times."""
    distinct, first, which = np.unique(keys, return_index=True, return_inverse=True)
    return distinct, first, np.bincount(which, times, len(distinct)).astype(np.int64)


def _marked(bitmap: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Whether the bitmap has these hashes."""
    return bitmap[(key >> np.uint64(67 - BITS)).astype(np.int64)] >> (key >> np.uint64(64 - BITS) & np.uint64(7)).astype(np.uint8) & 1 == 1


def _may_be_three(runs: Runs, two: np.ndarray) -> np.ndarray:
    """Where three words begin whose first two and last two are frequent."""
    return two & np.append(two[1:], np.zeros(min(1, len(two)), bool)) & runs.fits3


def frequent_runs(rows: DataFrame, least: int, shorter: np.ndarray | None = None) -> np.ndarray:
    """Bitmap over the first ``BITS`` bits of hashes, set for every run of one or two words that occurs ``least`` times.

    With that bitmap as ``shorter``, the result is one for runs of three words.
    Counting goes by 32 bits of the hashes and stops at ``least``, which sets some bits too many at most.
    Hashes are passed on in order: the last 16 bits of each, and how many there are for each of the first 16 bits.
    """
    shares = 1 << min(16, max(4, (4 * partitions(rows) - 1).bit_length()))  # ranges of hashes that are summed apart
    each = (1 << 16) // shares
    shared = rows.sparkSession.sparkContext.broadcast(shorter)
    up_to = min(least, 127)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, times, held = [], [], 0

        def flush() -> pa.RecordBatch:
            distinct, _, total = _summed(np.concatenate(keys), np.concatenate(times))
            begin = np.searchsorted(distinct, np.arange(1 << 16, dtype=np.uint32) << np.uint32(16))
            begin = np.append(begin, len(distinct))
            lists = [_lists(np.arange(shares + 1) * each, np.diff(begin).astype(np.int32))]
            lists += [_lists(begin[::each], x) for x in (distinct.astype(np.uint16).view(np.int16), np.minimum(total, up_to).astype(np.int8))]
            return pa.RecordBatch.from_arrays([pa.array(np.arange(shares)), *lists], ["share", "sizes", "keys", "times"])

        for part in batches:
            salt = _salts(part["lang"])
            for i, j in tx.pieces(part["text"]):
                runs = Runs(part["text"][i:j], salt[i:j])
                if shared.value is None:
                    found = np.concatenate([runs.one, runs.two[runs.fits2]])
                else:
                    found = runs.three[_may_be_three(runs, _marked(shared.value, runs.two) & runs.fits2)]
                one, total = np.unique((found >> np.uint64(32)).astype(np.uint32), return_counts=True)
                keys.append(one)
                times.append(np.minimum(total, up_to).astype(np.int8))
                held += len(one)
                if held > HELD:
                    yield flush()
                    keys, times, held = [], [], 0
        if held:
            yield flush()

    def mark(found: pa.Table) -> pa.Table:
        flat = lambda name: pa.concat_arrays([c.flatten() for c in found[name].chunks]).to_numpy()
        first = np.tile(found["share"][0].as_py() * each + np.arange(each, dtype=np.uint32), found.num_rows)
        keys = np.repeat(first, flat("sizes")) << np.uint32(16) | flat("keys").view(np.uint16)
        distinct, _, total = _summed(keys.astype(np.uint32), flat("times"))
        places = np.unique(distinct[total >= up_to] >> np.uint32(32 - BITS)).astype(np.int64)
        first = places[0] >> 3 if len(places) else 0
        bits = np.zeros((places[-1] >> 3) - first + 1 if len(places) else 0, np.uint8)
        np.bitwise_or.at(bits, (places >> 3) - first, np.uint8(1) << (places & 7).astype(np.uint8))
        return pa.table({"first": pa.array([first], pa.int64()), "bits": pa.array([bits.tobytes()], pa.binary())})

    counted = rows.mapInArrow(count, "share long, sizes array<int>, keys array<short>, times array<byte>")
    bitmap = np.zeros(1 << (BITS - 3), np.uint8)
    for part in counted.groupBy("share").applyInArrow(mark, "first long, bits binary").collect():  # 8 MB in all
        some = np.frombuffer(part["bits"], np.uint8)
        bitmap[part["first"] : part["first"] + len(some)] |= some
    return bitmap


class Arcs(NamedTuple):
    """Arcs to states, which are numbered by hashes of what has been read; tails come from the state of their head."""

    state: np.ndarray
    head: np.ndarray
    tail: np.ndarray
    lang: np.ndarray
    weight: np.ndarray
    label: pa.Array

    def take(self, at: np.ndarray) -> Arcs:
        return Arcs(*(x[at] for x in self[:5]), self.label.take(pa.array(at)))


def _united(parts: list[Arcs]) -> Arcs:
    """One arc for each state, with all weight that leads there."""
    whole = Arcs(*(np.concatenate([p[k] for p in parts]) for k in range(5)), pa.concat_arrays([p.label for p in parts]))
    _, first, weight = _summed(whole.state, whole.weight)
    return whole.take(first)._replace(weight=weight)


def _lists(at: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), values if isinstance(values, pa.Array) else pa.array(values))


def _lines(at: np.ndarray, labels: pa.Array) -> pa.Array:
    """Labels of each automaton as lines of one value, which takes far less room than a list; null if there are none."""
    lists = _lists(at, labels.cast(pa.binary()))
    return pc.if_else(pc.equal(pc.list_value_length(lists), 0), pa.scalar(None, pa.binary()), pc.binary_join(lists, pa.scalar(b"\n", pa.binary())))


def _automata(arcs: Arcs, langs: list[str], ranges: int) -> pa.RecordBatch:
    """An automaton for each range and language, its arcs in order of their text."""
    rank = np.empty(len(arcs.state), np.int64)
    rank[pc.sort_indices(arcs.label).to_numpy()] = np.arange(len(rank))
    heads, tails = arcs.take(np.flatnonzero(~arcs.tail)), arcs.take(np.flatnonzero(arcs.tail))
    group = (heads.head % np.uint64(ranges)).astype(np.int64) * len(langs) + heads.lang
    order = np.lexsort((rank[~arcs.tail], group))
    heads, group = heads.take(order), group[order]
    by_state = np.argsort(heads.state)
    under = by_state[np.searchsorted(heads.state, tails.head, sorter=by_state)]
    order = np.lexsort((rank[arcs.tail], under))
    tails, under = tails.take(order), under[order]
    groups = np.unique(group)
    at = np.searchsorted(group, np.append(groups, ranges * len(langs)))
    tail_at = np.searchsorted(under, at)
    columns = [pa.array(groups // len(langs)), pa.array(langs, pa.string()).take(pa.array(groups % len(langs))), _lines(at, heads.label), _lists(at, heads.weight)]
    columns += [_lists(at, np.bincount(under, minlength=len(group)).astype(np.int32)), _lines(tail_at, tails.label), _lists(tail_at, tails.weight)]
    return pa.RecordBatch.from_arrays(columns, ["range", "lang", "heads", "weights", "fans", "tails", "tail_weights"])


AUTOMATON = "range long, lang string, heads binary, weights array<long>, fans array<int>, tails binary, tail_weights array<long>"


def build_automata(rows: DataFrame, shorter: np.ndarray, longer: np.ndarray, ranges: int) -> DataFrame:
    """Automata of all runs that the bitmaps have, one or more for each task, range of heads and language.

    From the start state ``heads`` lead to states with ``weights``.  Each of them has
    a fan of so many ``tails``, which follow in the same order.  An automaton whose one head is
    empty has the weight of a start state.
    """
    shared = rows.sparkSession.sparkContext.broadcast((shorter, longer))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (shorter, longer), parts, held, langs, size = shared.value, [], 0, [], np.zeros(0, np.int64)
        for part in batches:
            salt = _salts(part["lang"])
            names = part["lang"].dictionary_encode()
            langs += [x for x in names.dictionary.to_pylist() if x not in langs]
            of = np.array([langs.index(x) for x in names.dictionary.to_pylist()], np.int64)[names.indices.to_numpy()]
            size = np.append(size, np.zeros(len(langs) - len(size), np.int64))
            for i, j in tx.pieces(part["text"]):
                runs = Runs(part["text"][i:j], salt[i:j])
                lang = of[i:j][runs.owner]
                size += np.bincount(lang, minlength=len(langs))
                one, two = _marked(shorter, runs.one), _marked(shorter, runs.two) & runs.fits2
                three = _may_be_three(runs, two) & _marked(longer, runs.three)
                for words, state, head, there in ((1, runs.one, runs.one, one), (2, runs.two, runs.two, two), (3, runs.three, runs.two, three)):
                    at = np.flatnonzero(there)
                    _, first, weight = _summed(state[at], None)
                    at = at[first]
                    parts.append(Arcs(state[at], head[at], np.full(len(at), words == 3), lang[at], weight, runs.texts(at, words) if words < 3 else runs.texts(at + 2, 1)))
                    held += len(at)
                if held > HELD_ARCS:
                    parts = [_united(parts)]
                    held = len(parts[0].state)
                    if 2 * held > HELD_ARCS:
                        yield _automata(parts[0], langs, ranges)
                        parts, held = [], 0
        if held:
            yield _automata(_united(parts), langs, ranges)
        if langs:
            one, none = np.arange(len(langs) + 1), np.zeros(len(langs) + 1, np.int64)
            empty = pa.array([b""] * len(langs), pa.binary())
            where = pa.array((_salts(pa.array(langs, pa.string())) % np.uint64(ranges)).astype(np.int64))
            yield pa.RecordBatch.from_arrays([where, pa.array(langs, pa.string()), _lines(one, empty), _lists(one, size), _lists(one, np.zeros(len(langs), np.int32)), _lines(none, empty[:0]), _lists(none, size[:0])], ["range", "lang", "heads", "weights", "fans", "tails", "tail_weights"])

    return rows.mapInArrow(build, AUTOMATON)


def unite_automata(automata: DataFrame, least: int) -> DataFrame:
    """Add up the automata of each range and read off all that is frequent: lang, phrase, words, times, head_times.

    ``head_times`` counts the first two of three words.  Rows of no words give a language's number of words.
    """

    def unite(found: pa.Table) -> pa.Table:
        flat = lambda name: pa.concat_arrays([c.flatten() for c in found[name].chunks])
        coded = lambda name: pa.concat_arrays([pc.split_pattern(c.cast(pa.large_binary()), "\n").flatten() for c in found[name].chunks]).dictionary_encode()
        langs = found["lang"].combine_chunks().dictionary_encode()
        heads, tails = coded("heads"), coded("tails")
        of = np.repeat(langs.indices.to_numpy(), pc.list_value_length(found["weights"]).to_numpy()).astype(np.int64)
        head, _, weight = _summed(key := of * len(heads.dictionary) + heads.indices.to_numpy(), flat("weights").to_numpy())
        above = np.searchsorted(head, np.repeat(key, flat("fans").to_numpy()))
        width = max(1, len(tails.dictionary))
        tail, _, tail_weight = _summed(above * width + tails.indices.to_numpy(), flat("tail_weights").to_numpy())
        lang, name = np.divmod(head, max(1, len(heads.dictionary)))
        text = heads.dictionary.take(pa.array(name))
        start = pc.equal(text, b"").to_numpy(zero_copy_only=False)
        some, more = np.flatnonzero((weight >= least) | start), np.flatnonzero(tail_weight >= least)
        above = tail[more] // width
        longer = pc.binary_join_element_wise(text.take(pa.array(above)), tails.dictionary.take(pa.array(tail[more] % width)), pa.scalar(b" ", pa.large_binary()))
        words = np.where(start, 0, pc.count_substring(text, b" ").to_numpy() + 1)[some]
        return pa.table({
            "lang": langs.dictionary.take(pa.array(np.concatenate([lang[some], lang[above]]))),
            "phrase": pa.concat_arrays([text.take(pa.array(some)), longer]).cast(pa.binary()),
            "words": np.concatenate([words, np.full(len(more), 3)]).astype(np.int32),
            "times": np.concatenate([weight[some], tail_weight[more]]),
            "head_times": np.concatenate([0 * some, weight[above]]),
        })

    found = automata.groupBy("range").applyInArrow(unite, "lang string, phrase binary, words int, times long, head_times long")
    return found.withColumn("phrase", F.col("phrase").cast("string"))


def count_phrases(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """Exact counts of all runs of one to three words with at least ``least`` occurrences in their language, as a written table."""
    spark = docs.sparkSession
    rows = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    shorter = frequent_runs(rows, least)
    automata = build_automata(rows, shorter, frequent_runs(rows, least, shorter), 4 * partitions(docs))
    path = run_folder(spark, "collocations") + "/phrases"
    unite_automata(automata, least).write.parquet(path)
    return spark.read.parquet(path)


def _score(times: Column, left: Column, right: Column) -> Column:
    """Millionths of how often the parts go together, rounded down; counts below 10**14 stay exact."""
    exact = lambda c: c.cast("decimal(14,0)")
    return F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * (exact(times) * exact(times)), exact(left) * exact(right))


def collocations(docs: DataFrame, least: int = LEAST, top: int = TOP) -> DataFrame:
    """Best phrases of two and three words in each language: lang, rank, phrase, a, l, r, n, score.

    ``a`` counts the phrase, ``l`` and ``r`` the parts at its weakest cut, and n all words.
    """
    counts = count_phrases(docs, least)
    part = lambda k: F.substring_index("phrase", " ", k)

    def with_part(rows: DataFrame, k: int, words: int, name: str) -> DataFrame:
        """Add how often the first (k > 0) or last words of each phrase occur."""
        parts = counts.filter(F.col("words") == words).select("lang", F.col("phrase").alias("part"), F.col("times").alias(name))
        return rows.withColumn("part", part(k)).join(parts, ["lang", "part"]).drop("part")

    found = with_part(with_part(counts.filter("words > 1"), 1, 1, "first_times"), -1, 1, "last_times")
    threes = with_part(found.filter("words = 3"), -2, 2, "rest_times")
    longer = counts.filter("words = 3").select("lang", F.explode(F.array(part(2), part(-2))).alias("phrase"), "times").groupBy("lang", "phrase").agg(F.max("times").alias("inside"))
    twos = found.filter("words = 2").join(longer, ["lang", "phrase"], "left").filter(F.coalesce(100 * F.col("inside") < INSIDE * F.col("times"), F.lit(True)))

    cut = lambda left, right: F.struct(_score(F.col("times"), F.col(left), F.col(right)).alias("score"), F.col(left).alias("l"), F.col(right).alias("r"))
    one, two = cut("first_times", "rest_times"), cut("head_times", "last_times")
    weakest = F.when(one["score"] <= two["score"], one).otherwise(two)
    columns = ["lang", "phrase", F.col("times").alias("a")]
    scored = threes.select(*columns, weakest.alias("cut")).union(twos.select(*columns, cut("first_times", "last_times"))).select("lang", "phrase", "a", "cut.*")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    best = scored.withColumn("rank", rank).filter(F.col("rank") <= top)
    sizes = counts.filter("words = 0").select("lang", F.col("times").alias("n"))
    return best.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
