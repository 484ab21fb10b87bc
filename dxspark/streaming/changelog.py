"""Append-only changelogs of keyed stream results, with snapshots for cheap reads.

Each micro-batch appends the rows it changed under ``batch_id=<n>``.  The
current table is the latest row per key.  :func:`compact` writes that table
as a snapshot recording the last batch it covers; reading with the snapshot
scans only it and the batch folders after it (partition pruning), so reads
stop growing with the stream's age.  Nothing is ever deleted.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def append(batch: DataFrame, batch_id: int, changes: str) -> None:
    """Append a micro-batch's changed rows; a replayed batch appends identical rows."""
    batch.withColumn("batch_id", F.lit(int(batch_id)).cast("long")).write.mode("append").partitionBy("batch_id").parquet(changes)


def _latest(rows: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    g = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_r"), F.max("batch_id").alias("batch_id"))
    return g.select(*keys, *[F.col(f"_r.{v}").alias(v) for v in values], "batch_id")


def current(
    spark: SparkSession,
    changes: str,
    keys: Sequence[str],
    values: Sequence[str],
    snapshot: str | None = None,
    schema: str | None = None,
) -> DataFrame:
    """Latest row per key: from the changelog alone, or from a snapshot plus the batches after it.

    With ``schema`` (batch_id included) a changelog without rows can be read too.
    """
    log = (spark.read.schema(schema) if schema else spark.read).parquet(changes)
    if snapshot is None:
        return _latest(log, keys, values).drop("batch_id")
    through = _through(spark, snapshot)
    base = spark.read.parquet(f"{snapshot}/rows")
    newer = log.where(F.col("batch_id") > F.lit(through)).select(*keys, *values, "batch_id")
    return _latest(base.select(*keys, *values, "batch_id").unionByName(newer), keys, values).drop("batch_id")


def compact(spark: SparkSession, changes: str, snapshot: str, keys: Sequence[str], values: Sequence[str]) -> None:
    """Write the current table and the last batch it covers to a new snapshot folder."""
    log = spark.read.parquet(changes)
    through = log.agg(F.max("batch_id")).first()[0]
    if through is None:
        return
    _latest(log.where(F.col("batch_id") <= F.lit(through)), keys, values).write.mode("errorifexists").parquet(f"{snapshot}/rows")
    spark.createDataFrame([(json.dumps({"through_batch": int(through)}),)], "meta string").coalesce(1).write.mode(
        "errorifexists"
    ).parquet(f"{snapshot}/meta")


def _through(spark: SparkSession, snapshot: str) -> int:
    return int(json.loads(spark.read.parquet(f"{snapshot}/meta").first()["meta"])["through_batch"])
