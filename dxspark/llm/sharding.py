"""A uniform shuffle of all rows into shards whose sizes differ by one at most.

Rows are dealt into blocks by hash.  For every block the number of rows that go
to each shard is drawn from the multivariate hypergeometric distribution, so
shard sizes are exact and every assignment is equally likely.  A block orders
its rows at random and deals them out by its counts; each shard then orders
what it has received at random again.  The dealing is worked out on hashes of
the rows; the rows themselves then move to their shards in one exchange.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dxspark.llm.frames import free_name, small_table
from dxspark.llm.hypergeometric import deal
from dxspark.session import run_folder

#: Rows that one task sorts, at most about.
BLOCK_ROWS = 1_000_000


def shuffle_into_shards(docs: DataFrame, shards: int = 16, seed: int = 1) -> DataFrame:
    """``docs`` with shard and slot, a row's place there from 0 (underscores are added if a name is taken).

    The same rows and seed give the same shards, in whatever order or files
    they come; fully repeated rows are interchangeable.  ``docs`` is read twice
    and has to give the same rows each time.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    # Maps cannot be hashed.
    key = F.xxhash64(F.lit(seed), *(c for c, kind in docs.dtypes if "map<" not in kind))
    path = run_folder(spark, "sharding") + "/keys"
    docs.select(key.alias("key")).write.parquet(path)
    keys = spark.read.schema("key long").parquet(path)
    total = keys.count()
    blocks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-total // BLOCK_ROWS))
    by = lambda salt: F.xxhash64(F.lit(salt), "key")
    block = F.pmod(by("block"), F.lit(blocks)).cast("int").alias("block")
    # A shard's random order goes by cell first, so that no task sorts a whole shard.
    cell = F.pmod(by("cell"), F.lit(max(1, -(-blocks // shards)))).alias("cell")

    dealt = keys.select("key", block)
    rng = np.random.default_rng(seed)
    room = [total // shards + (s < total % shards) for s in range(shards)]
    matrix = []
    for number, n in sorted(dealt.groupBy("block").count().collect()):
        goes = deal(rng, room, n)
        room = [a - b for a, b in zip(room, goes)]
        matrix.append({"block": number, "upto": np.cumsum(goes).tolist()})
    matrix = F.broadcast(small_table(spark, matrix, "block int, upto array<long>"))
    shard = F.size(F.filter("upto", lambda n: n < F.col("place"))).alias("shard")

    place = F.row_number().over(Window.partitionBy("block").orderBy("key"))
    sent = dealt.withColumn("place", place).join(matrix, "block").select("key", "block", "place", shard)
    held = sent.groupBy("shard", cell).agg(F.count("*").alias("n"))
    before = held.select("shard", "cell", (F.sum("n").over(Window.partitionBy("shard").orderBy("cell")) - F.col("n")).alias("before"))

    # The last key that a block sends to each shard tells where a row goes, so that rows move once.
    ends = sent.groupBy("block", "shard").agg(F.max("key").alias("last"))
    ends = ends.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("last", "shard"))).alias("ends"))
    rows = docs.select(F.struct(*docs.columns).alias("row"), key.alias("key"))
    goes_to = F.filter("ends", lambda end: end["last"] >= F.col("key"))[0]["shard"].alias("shard")
    whole = lambda some: some.select("*", block).join(F.broadcast(ends), "block").select("row", "key", goes_to)
    # Repeated rows that a block sends to several shards are counted out.
    parted = sent.groupBy("key", "block").agg(F.min("place").alias("first"), F.min("shard").alias("low"), F.max("shard").alias("high"))
    parted = [r.asDict() for r in parted.filter("low < high").select("key", "block", "first").collect()]
    if parted:
        parted = F.broadcast(small_table(spark, parted, "key long, block int, first long"))
        nth = F.row_number().over(Window.partitionBy("key").orderBy("key"))
        counted = rows.join(parted, "key").withColumn("place", F.col("first") + nth - 1).join(matrix, "block").select("row", "key", shard)
        rows = whole(rows.join(parted, "key", "left_anti")).union(counted)
    else:
        rows = whole(rows)

    inside = F.row_number().over(Window.partitionBy("shard", "cell").orderBy(by("second")))
    placed = rows.select("*", cell).withColumn("inside", inside).join(F.broadcast(before), ["shard", "cell"])
    slot = F.col("before") + F.col("inside") - 1
    return placed.select("row.*", F.col("shard").alias(free_name(docs, "shard")), slot.alias(free_name(docs, "slot")))
