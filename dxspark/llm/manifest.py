"""Merkle manifest of a table: one root hash, and for every row the proof that it belongs to it.

Rows are leaves.  Every group of rows (such as a source) has a tree of its own,
and the roots of the groups are the leaves of one more tree.  In all trees
``WIDTH`` consecutive nodes, or what is left at the end, have as parent the hash
of their hashes.  A proof lists for every step to the root the hashes beside the
node, so a row can be checked without reading any other.

Proofs come from pointer jumping.  Every inner node first knows its parent and
the hashes beside it.  Each round joins the nodes to themselves, which doubles
how far up they point and appends what the node there knows, until all
point to the root: a tree of height h takes about log2(h) joins.  Texts are
hashed where they are read and never shuffled, and leaves travel in the run of
``WIDTH`` that shares a parent.

Null values have a hash of their own.  Rows that are equal in group and order
stand in order of their hash, so repeated rows are leaves beside each other.  A
group of one row has the row's hash as root.  An empty table gives no rows.
"""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dxspark.llm.ordering import partitions
from dxspark.session import run_folder

#: Nodes that share a parent, at most.
WIDTH = 16


def row_hash(*fields: Column | str) -> Column:
    """SHA-256 over fields that are null (``-``) or written as byte count, colon and value."""
    parts = []
    for field in fields:
        value = (F.col(field) if isinstance(field, str) else field).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def _joined(hashes: Column) -> Column:
    return F.array_join(hashes, "")


def fold(leaf: Column, proof: Column) -> Column:
    """The hash that a leaf's hash and its proof (an array of ``before`` and ``after``) lead to."""
    return F.aggregate(proof, leaf, lambda h, step: F.sha2(F.concat(step["before"], h, step["after"]), 256))


def _numbered(df: DataFrame, keys: list[str], path: str) -> DataFrame:
    """``df``, written in order of ``keys`` at ``path``, with each row's place from 0 in column ``place``.

    Ranges are sorted apart, and only their row counts reach the driver.
    """
    spark = df.sparkSession
    inside = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    ranges = df.repartitionByRange(partitions(df), *keys).sortWithinPartitions(*keys)
    ranges.select("*", F.spark_partition_id().alias("part"), inside.alias("inside")).write.parquet(path)
    rows = spark.read.parquet(path)
    sizes = dict(rows.groupBy("part").count().collect())
    starts, at = [], 0
    for part in range(max(sizes, default=-1) + 1):
        starts.append(at)
        at += sizes.get(part, 0)
    return rows.withColumn("place", F.get(F.lit(starts or [0]), F.col("part")) + F.col("inside")).drop("part", "inside")


def _grow(nodes: DataFrame, prefix: str, folder: str) -> tuple[list[DataFrame], list[DataFrame]]:
    """Build the levels above ``nodes`` (key, tree, at, n, hash): links to parents, and the root of every tree.

    A link has the node's key, its parent's (``up``) and what the parent hashes before and after it.
    """
    spark, links, roots, level = nodes.sparkSession, [], [], 0
    while True:
        roots.append(nodes.filter("n = 1").select("key", "tree", "hash"))
        most = nodes.agg(F.max("n")).first()[0] or 0
        if most <= 1:
            return links, roots
        level += 1
        run = F.floor(F.col("at") / WIDTH).alias("at")
        found = nodes.filter("n > 1").groupBy("tree", run).agg(F.sort_array(F.collect_list(F.struct(F.col("at").alias("i"), "key", "hash"))).alias("below"), F.max("n").alias("n"))
        key = F.concat_ws("/", F.lit(f"{prefix}{level}"), "tree", "at")
        found.select(key.alias("key"), "tree", "at", F.ceil(F.col("n") / WIDTH).alias("n"), F.sha2(_joined(F.col("below.hash")), 256).alias("hash"), "below").write.parquet(f"{folder}/{prefix}{level}")
        nodes = spark.read.parquet(f"{folder}/{prefix}{level}")
        links.append(_links(nodes.select(F.col("key").alias("up"), F.posexplode("below").alias("i", "node"), F.col("below.hash").alias("all"))).select("node.key", "up", "before", "after"))


def _links(children: DataFrame) -> DataFrame:
    """``children`` (with place ``i`` among the hashes ``all``) with the hashes beside each."""
    before, after = F.slice("all", 1, F.col("i")), F.slice("all", F.col("i") + 2, WIDTH)
    return children.withColumns({"before": _joined(before), "after": _joined(after)})


def _union(tables: list[DataFrame]) -> DataFrame:
    out = tables[0]
    for table in tables[1:]:
        out = out.union(table)
    return out


def prove(rows: DataFrame, group: str, order: str, leaf: str) -> tuple[DataFrame, str | None]:
    """Every row with its proof, and the root (None for an empty table).

    ``rows`` has the hash of each row in column ``leaf``, and is best slim, since
    its columns are written and shuffled.  Added are ``proof`` (an array of
    ``before`` and ``after``, from leaf to root) and ``steps``, how many of them
    lead to the root of the row's group.
    """
    spark, folder = rows.sparkSession, run_folder(rows.sparkSession, "manifest")
    slim = rows.select(F.struct(*rows.columns).alias("row"), F.col(group).alias("g"), F.col(order).alias("o"), F.col(leaf).alias("hash"))
    slim = _numbered(slim, ["g", "o", "hash"], f"{folder}/rows")
    groups = slim.groupBy("g").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    groups = _numbered(groups, ["g"], f"{folder}/groups").withColumnsRenamed({"place": "tree", "g": "of"})
    placed = slim.join(groups, slim["g"].eqNullSafe(groups["of"])).withColumn("at", F.col("place") - F.col("first"))

    # A run holds the leaves of one parent; the leaf of a group of one has none and stands for itself.
    runs = placed.groupBy("tree", F.floor(F.col("at") / WIDTH).alias("at")).agg(F.sort_array(F.collect_list(F.struct(F.col("at").alias("i"), "hash", "row"))).alias("leaves"), F.max("n").alias("n"))
    only = F.col("n") == 1
    parent = F.when(only, F.get("leaves.hash", F.lit(0))).otherwise(F.sha2(_joined(F.col("leaves.hash")), 256))
    runs.select(F.concat_ws("/", F.lit("run"), "tree", "at").alias("key"), "tree", "at", F.ceil(F.col("n") / WIDTH).alias("n"), F.col("n").alias("size"), parent.alias("hash"), "leaves").write.parquet(f"{folder}/runs")
    runs = spark.read.parquet(f"{folder}/runs")

    below, roots = _grow(runs.select("key", "tree", "at", "n", "hash"), "group", folder)
    trees = groups.count()
    tops = _union(roots).select("key", F.lit(0).alias("tree"), F.col("tree").alias("at"), F.lit(trees).alias("n"), "hash")
    tops.write.parquet(f"{folder}/tops")
    above, roots = _grow(spark.read.parquet(f"{folder}/tops"), "top", folder)
    root = _union(roots).first()
    if root is None:
        return rows.limit(0).withColumn("proof", F.array().cast("array<struct<before:string,after:string>>")).withColumn("steps", F.lit(0)), None

    paths = _jump(_union([runs.select("key", F.lit(None).cast("string").alias("up"), F.lit("").alias("before"), F.lit("").alias("after")).limit(0), *below, *above]), root["key"], len(below) + len(above), folder)
    leaves = runs.join(paths, "key", "left").select("path", "size", F.posexplode("leaves").alias("i", "leaf"), F.col("leaves.hash").alias("all"))
    rest = F.coalesce("path", F.array().cast("array<struct<before:string,after:string>>"))
    first = F.when(F.col("size") > 1, F.array(F.struct("before", "after"))).otherwise(F.array().cast("array<struct<before:string,after:string>>"))
    steps = F.aggregate(F.sequence(F.lit(1), F.lit(16)), F.struct(F.col("size").alias("n"), F.lit(0).alias("h")), lambda s, _: F.when(s["n"] > 1, F.struct(F.ceil(s["n"] / WIDTH).alias("n"), (s["h"] + 1).alias("h"))).otherwise(s))["h"]
    return _links(leaves).select("leaf.row.*", F.concat(first, rest).alias("proof"), steps.alias("steps")), root["hash"]


def _jump(links: DataFrame, root: str, height: int, folder: str) -> DataFrame:
    """Per inner node below the root its whole path: key, path."""
    spark = links.sparkSession
    above = lambda up: F.nullif(up, F.lit(root))
    links.select("key", above(F.col("up")).alias("up"), F.array(F.struct("before", "after")).alias("path")).write.parquet(f"{folder}/jump0")
    paths = spark.read.parquet(f"{folder}/jump0")
    for k in range(1, ceil(log2(max(1, height))) + 1):
        far = paths.select(F.col("key").alias("up"), F.col("up").alias("next"), F.col("path").alias("more"))
        moved = paths.filter("up is not null").join(far, "up").select("key", F.col("next").alias("up"), F.concat("path", "more").alias("path"))
        paths.filter("up is null").union(moved).write.parquet(f"{folder}/jump{k}")
        paths = spark.read.parquet(f"{folder}/jump{k}")
    return paths.select("key", "path")
