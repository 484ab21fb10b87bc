"""Mix sources to target weights, repeating or leaving out documents.

Every source is put into a random order and read round and round until its
target is met, which cuts it into blocks of words.  A splitting tree deals
exact numbers of each source's blocks to the output shards: at each node the
mix of the left half is drawn from the multivariate hypergeometric
distribution.  Every shard then takes its own blocks from a permutation of the
source's blocks and shuffles what it holds.  Large shards are cut into cells by
the random place of each copy, so that no task sorts a whole shard.
"""

from __future__ import annotations

from math import gcd

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dxspark.llm.frames import free_name, small_table
from dxspark.llm.hypergeometric import split_tree
from dxspark.session import run_folder

#: Weights of the sources in ascending order, over and over.
WEIGHTS = (5, 2, 1)
#: A source is read this many times at most.
MOST = 3
#: Blocks of the smallest source that a shard gets, about.
SHARD_BLOCKS = 100
#: All blocks, at most about, so that products of their numbers fit 64 bits; tiny sources can get fewer for it.
MOST_BLOCKS = 10**9
#: Rows of a source that one task orders, at most about.
RANGE_ROWS = 200_000
#: Words that one task shuffles, at most about.
CELL_WORDS = 10_000_000


def targets(sizes: list[int], weights: list[float], most: float = MOST) -> list[float]:
    """Share the sum of all sizes by weight; what a source cannot take goes to the others by weight."""
    out, open_, left = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while open_:
        total = sum(weights[i] for i in open_)
        full = {i for i in open_ if left * weights[i] / total > most * sizes[i]}
        for i in full or open_:
            out[i] = float(most * sizes[i]) if full else left * weights[i] / total
        if not full:
            break
        left -= sum(out[i] for i in full)
        open_ -= full
    return out


def count_words(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def plan_mix(docs: DataFrame, shards: int = 16, seed: int = 1, weights: tuple[float, ...] = WEIGHTS, size: Column | None = None) -> tuple[DataFrame, int]:
    """``docs`` with a column ``mix`` (underscores are added if the name is taken), and the number of cells that a shard needs.

    It holds size (the document's words), source_size, target (words that the
    mix takes from its source) and draws: the shard, random place and words of
    each copy that the mix takes, in an empty array if it takes none.  A copy is
    always the whole document; the last one of a source is taken if the source
    then ends nearer to its target than without it.

    Sources ascend by code point with null last.  Null and empty texts have no
    words and are taken as often as the source is read as a whole.  The
    same rows and seed give the same mix.  ``size`` can give the words of a document, for tables
    without texts.
    """
    spark = docs.sparkSession
    name = free_name(docs, "mix")
    size = count_words(F.col("text")) if size is None else size
    slim = docs.select("source", "doc_id", size.alias("size"))
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), docs.count() // RANGE_ROWS + 1)
    at = lambda doc_id: F.xxhash64(F.lit(seed), doc_id)
    range_ = lambda doc_id: F.pmod(at(doc_id), F.lit(ranges)).cast("int")

    held = slim.groupBy("source", range_(F.col("doc_id")).alias("range")).agg(F.sum("size").alias("words"))
    path = run_folder(spark, "mixing") + "/ranges"  # so that the texts are counted once for it
    held.write.parquet(path)
    held = spark.read.schema(held.schema).parquet(path)
    sources = sorted(held.groupBy("source").agg(F.sum("words")).collect(), key=lambda r: (r[0] is None, r[0] or ""))
    sizes = [r[1] for r in sources]
    goals = targets(sizes, [weights[i % len(weights)] for i in range(len(sizes))])
    least = min((round(t) for t in goals if round(t)), default=1)
    block_words = max(1, least // (shards * SHARD_BLOCKS), round(sum(goals)) // MOST_BLOCKS)
    quotas = [-(-round(t) // block_words) for t in goals]
    rng = np.random.default_rng(seed)
    shares = np.cumsum(split_tree(rng, quotas, shards), axis=0).T.tolist() if sources else []
    plan = []
    for (source, words), target, blocks, upto in zip(sources, goals, quotas, shares):
        step = next(a for a in range(int(blocks * 0.618) + 1, 2 * blocks + 2) if gcd(a, blocks) == 1)
        rounds = int(target // words) if words else 1
        plan.append({"source": source, "source_size": words, "target": target, "rounds": rounds, "more": round(target) - rounds * words if words else 0, "blocks": max(1, blocks), "step": step, "upto": upto})
    plan = small_table(spark, plan, "source string, source_size long, target double, rounds int, more long, blocks long, step long, upto array<long>")

    earlier = Window.partitionBy("source").orderBy("range")
    begins = held.withColumn("begin", F.sum("words").over(earlier) - F.col("words")).drop("words")
    begins = begins.join(plan, begins["source"].eqNullSafe(plan["source"])).select(begins["source"].alias("of"), F.col("range").alias("in"), "begin", *plan.columns[1:])

    own = docs.select(F.struct(*docs.columns).alias("row"), F.col("source").alias("s"), F.col("doc_id").alias("id"), size.alias("size"), range_(F.col("doc_id")).alias("range"))
    inside = Window.partitionBy("s", "range").orderBy(at(F.col("id")), "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = own.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    rows = placed.join(begins, placed["s"].eqNullSafe(begins["of"]) & (placed["range"] == begins["in"]))
    rows = rows.withColumn("begin", F.col("begin") + F.col("inside"))
    once_more = (F.col("size") > 0) & (2 * F.col("begin") + F.col("size") <= 2 * F.col("more"))
    copies = F.col("rounds") + F.when(once_more, 1).otherwise(0)
    block = lambda copy: F.floor((copy * F.col("source_size") + F.col("begin")) / block_words)
    moved = lambda copy: (F.least(block(copy), F.col("blocks") - 1) * F.col("step")) % F.col("blocks")
    # Texts without words lie in no block.
    anywhere = lambda copy: F.pmod(F.xxhash64(F.lit(seed), copy, F.col("id"), F.lit("shard")), F.lit(shards)).cast("int")
    drawn = lambda copy: F.struct(
        F.when(F.col("size") > 0, F.size(F.filter("upto", lambda n: n <= moved(copy)))).otherwise(anywhere(copy)).alias("shard"),
        F.xxhash64(F.lit(seed), copy, F.col("id"), F.lit("place")).alias("place"),
        F.col("size").alias("words"),
    )
    draws = F.when(copies > 0, F.transform(F.sequence(F.lit(0), copies - 1), drawn)).otherwise(F.array().cast("array<struct<shard:int,place:bigint,words:bigint>>"))
    planned = rows.select("row.*", F.struct("size", "source_size", "target", draws.alias("draws")).alias(name))
    return planned, max(1, -(-sum(sizes) // (shards * CELL_WORDS)))


def deal_copies(planned: DataFrame, name: str, shards: int = 16, cells: int = 1) -> DataFrame:
    """The copies that a plan draws, in random order within their shard; each shard fills ``cells`` partitions in a row.

    ``planned`` comes from ``plan_mix`` with the plan in column ``name``; a
    column ``draw`` (underscores are added if the name is taken) is put last.
    Documents that are not drawn have one row with neither draw nor text.
    """
    draw = free_name(planned, "draw")
    drawn = planned.withColumn(draw, F.explode_outer(f"{name}.draws")).withColumn("text", F.when(F.col(draw).isNotNull(), F.col("text")))
    shard = F.coalesce(F.col(f"{draw}.shard"), F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int"))
    cell = F.pmod(F.xxhash64(F.coalesce(f"{draw}.place", "doc_id")), F.lit(cells)).cast("int")
    return drawn.repartitionById(shards * cells, shard * cells + cell).sortWithinPartitions(f"{draw}.place")


def mixed(docs: DataFrame, shards: int = 16, seed: int = 1) -> DataFrame:
    """The mix itself: the drawn documents with the columns of ``docs``, shard after shard, each in random order."""
    planned, cells = plan_mix(docs, shards, seed)
    copies = deal_copies(planned, planned.columns[-1], shards, cells)
    return copies.filter(F.col(copies.columns[-1]).isNotNull()).select(*docs.columns)
