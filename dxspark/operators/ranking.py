"""Exact ranks of scores: area under the ROC curve and monotone calibration.

Scored rows are first counted per distinct score, so a frequent score is one row.
Those counts are written in ascending ranges of (model, score); each range is worked
on apart, and only sums or pooled blocks of a range meet those of others, so no
task holds all scores of a model.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dxspark.session import run_folder, ship_package


def ranged_counts(rows: DataFrame, ranges: int | None = None) -> DataFrame:
    """Per model and distinct score its positives and negatives, with the number of the range (``part``) that holds it."""
    spark = rows.sparkSession
    counts = rows.groupBy("model_id", "score").agg(F.count_if(F.col("label") == 1).alias("positives"), F.count_if(F.col("label") == 0).alias("negatives"))
    ranges = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = run_folder(spark, "ranked_scores") + "/counts"
    counts.repartitionByRange(ranges, "model_id", "score").withColumn("part", F.spark_partition_id()).write.parquet(path)
    return spark.read.parquet(path)


def area_under_curve(counts: DataFrame) -> DataFrame:
    """Per model: positives, negatives and the share of (positive, negative) pairs in the right order, ties counting half."""
    wide = lambda c: F.col(c).cast("decimal(19,0)")
    inside = Window.partitionBy("model_id", "part").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    lower = F.coalesce(F.sum("negatives").over(inside), F.lit(0))
    # Twice the pairs won within the range, and what meets the negatives of lower ranges.
    parts = counts.withColumn("lower", lower).groupBy("model_id", "part").agg(
        F.sum("positives").alias("positives"), F.sum("negatives").alias("negatives"),
        F.sum(wide("positives") * (2 * F.col("lower") + F.col("negatives")).cast("decimal(19,0)")).alias("twice"),
    )
    before = Window.partitionBy("model_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("below", F.coalesce(F.sum("negatives").over(before), F.lit(0)))
    total = parts.groupBy("model_id").agg(
        F.sum("positives").alias("positives"), F.sum("negatives").alias("negatives"),
        F.sum(F.col("twice") + 2 * wide("positives") * wide("below")).alias("twice"),
    )
    pairs = F.col("positives").cast("double") * F.col("negatives").cast("double")
    return total.select("model_id", "positives", "negatives", F.try_divide(F.col("twice").cast("double"), 2 * pairs).alias("auc"))


BLOCKS = "model_id int, min_score double, max_score double, rows long, positives long"


def pool_blocks(blocks: list[tuple[float, float, int, int]]) -> list[list]:
    """Merge neighbouring blocks (lowest and highest score, rows, positives) until their positive share strictly rises.

    Shares are compared as products of whole numbers, so equal ones always meet.
    """
    done: list[list] = []
    for low, high, rows, positives in blocks:
        done.append([low, high, rows, positives])
        while len(done) > 1 and done[-2][3] * done[-1][2] >= done[-1][3] * done[-2][2]:
            _, high, rows, positives = done.pop()
            done[-1][1:] = [high, done[-1][2] + rows, done[-1][3] + positives]
    return done


def _pool(table: pa.Table) -> pa.Table:
    table = table.sort_by("min_score")
    columns = [table[c].to_pylist() for c in ("min_score", "max_score", "rows", "positives")]
    low, high, rows, positives = map(list, zip(*pool_blocks(list(zip(*columns)))))
    return pa.table({"model_id": table["model_id"][: len(low)], "min_score": low, "max_score": high, "rows": rows, "positives": positives})


def monotone_calibration(counts: DataFrame) -> DataFrame:
    """The rising map from score to positive share that fits each model's labels best, as blocks of equal share.

    Ranges pool their own scores first.  Pooling can go on from any pooled
    neighbours, so the blocks left over, few beside the scores, give the same fit for any ranges.
    """
    ship_package(counts.sparkSession)
    single = counts.select("part", "model_id", F.col("score").alias("min_score"), F.col("score").alias("max_score"), (F.col("positives") + F.col("negatives")).alias("rows"), "positives")
    own = single.groupBy("model_id", "part").applyInArrow(lambda table: _pool(table.drop(["part"])), BLOCKS)
    whole = own.groupBy("model_id").applyInArrow(lambda table: (out := _pool(table)).append_column("block", pa.array(range(len(out)), pa.int32())), BLOCKS + ", block int")
    return whole.select("model_id", "block", "min_score", "max_score", "rows", "positives", (F.col("positives") / F.col("rows")).alias("probability"))
