"""Upsert batches of the score log into current scores per (id, model_id).

Batches arrive as files of a stream.  Spark's state store keeps the latest
write per key (latest ``scored_at``, then largest ``score_id``); each
micro-batch appends only the keys it changed, tagged with the batch id, to a
changelog.  The stream's checkpoint records which batches were merged, so a
restart neither loses nor re-applies one, and the max-wins rule makes a
repeated batch change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dxspark.schema import SCORE_LOG
from dxspark.streaming import changelog


def read_batches(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    r = spark.readStream.schema(SCORE_LOG)
    if max_files:
        r = r.option("maxFilesPerTrigger", int(max_files))
    return r.parquet(folder)


KEYS = ["id", "model_id"]
VALUES = ["score_id", "scored_at", "score"]


def merge_stream(source: DataFrame, changes: str, checkpoint: str) -> None:
    latest = source.groupBy("id", "model_id").agg(F.max(F.struct("scored_at", "score_id", "score")).alias("w"))

    def write(batch: DataFrame, batch_id: int) -> None:
        changelog.append(batch.select("id", "model_id", "w.score_id", "w.scored_at", "w.score"), batch_id, changes)

    q = (
        latest.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def current_scores(spark: SparkSession, changes: str, snapshot: str | None = None) -> DataFrame:
    """The keyed table: one row per (id, model_id), its latest write."""
    return changelog.current(spark, changes, KEYS, VALUES, snapshot).select(*KEYS, *VALUES)
