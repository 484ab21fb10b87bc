"""Exact de-duplication by whole content, safe for texts with very many copies.

Two texts are equal if they are identical once every run of ASCII white space
is one space; null counts as empty.  Equal texts are combined in three steps,
each comparing whole texts and not digests alone: within every task (the
map-side half of the aggregation), then among the tasks that share a salt,
then among the salts.  Only texts that hold a large share of all rows get more
than one salt, so all others move once.

Of equal texts the row of the smallest ``doc_id`` stays.  Rows without
``doc_id`` yield to rows with one, and of fully repeated rows one stays.  An
empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dxspark.llm.frames import free_name
from dxspark.session import run_folder

#: A text with more than this share of all rows is salted, so at most 1 / HEAVY texts are.
HEAVY = 1 / 2000
SALTS = 64


def normalised(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def group_copies(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256."""
    spark = docs.sparkSession
    keyed = docs.select("doc_id", normalised(F.col("text")).alias("body")).withColumns({"digest": F.sha2("body", 256), "check": F.xxhash64("body")})
    path = run_folder(spark, "exact-dedup") + "/digests"
    keyed.select("doc_id", "digest", "check").write.parquet(path)
    digests = spark.read.schema("doc_id long, digest string, check long").parquet(path)

    least = max(2, int(digests.count() * HEAVY))
    heavy = digests.groupBy("digest").count().filter(F.col("count") > least).select("digest", F.lit(True).alias("heavy"))
    salted = keyed.join(F.broadcast(heavy), "digest", "left").withColumn("salt", F.when(F.col("heavy"), F.spark_partition_id() % SALTS).otherwise(-1))
    merged = salted.groupBy("digest", "check", "salt", "body").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("size"))
    several = F.col("salt") >= 0
    # A text without salts is whole already: its row meets no other and needs no text.
    alone = F.when(~several, F.xxhash64("keep_id", "body"))
    winners = merged.groupBy("digest", "check", F.when(several, F.col("body")).alias("body"), alone.alias("alone")).agg(F.min("keep_id").alias("keep_id"), F.sum("size").alias("group_size"))

    documents = digests.groupBy("doc_id", "digest", "check").agg(F.count("*").alias("rows"))
    found = documents.join(winners.select("digest", "check", "keep_id", "group_size"), ["digest", "check"])
    return found.select("doc_id", "keep_id", "group_size", F.explode(F.sequence(F.lit(1), F.col("rows"))).alias("row"), F.col("digest").alias("text_sha256")).select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("row") == 1)).alias("kept"), "text_sha256"
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of every group of equal texts."""
    name = free_name(docs, "digest")
    kept = group_copies(docs).filter("kept").select(F.col("doc_id").alias("keep"), F.col("text_sha256").alias("sha"))
    rows = docs.withColumn(name, F.sha2(normalised(F.col("text")), 256))
    same = rows["doc_id"].eqNullSafe(kept["keep"]) & (rows[name] == kept["sha"])
    return rows.join(kept, same, "left_semi").dropDuplicates(["doc_id", name]).select(*docs.columns)
