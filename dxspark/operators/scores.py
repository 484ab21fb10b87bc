"""Reduce the score log to current scores and attach each record's label."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dxspark.functions.features import is_number
from dxspark.functions.labels import encode_label


def latest_scores(score_log: DataFrame) -> DataFrame:
    """One row per (id, model_id): the latest ``scored_at`` write, then the largest ``score_id``.

    A single hash aggregate with map-side combining, so a hot record or model
    is reduced on every mapper before the shuffle.  ``writes`` counts distinct
    score ids (exact repeats count once).
    """
    agg = score_log.groupBy("id", "model_id").agg(
        F.max(F.struct("scored_at", "score_id", "score")).alias("latest"),
        F.count_distinct("score_id").alias("writes"),
    )
    return agg.select(
        "id",
        "model_id",
        F.col("latest.score_id").alias("score_id"),
        F.col("latest.scored_at").alias("scored_at"),
        F.col("latest.score").alias("score"),
        F.col("writes").cast("long").alias("writes"),
    )


def id_labels(specimens: DataFrame) -> DataFrame:
    """Per id: its label when every row maps to the same class, and its site when all rows agree."""
    lab = encode_label(F.col("diagnosis"))
    g = specimens.groupBy("id").agg(
        F.min(lab).alias("lo"),
        F.max(lab).alias("hi"),
        F.count_if(lab.isNull()).alias("unmapped"),
        F.min("site").alias("site_lo"),
        F.max("site").alias("site_hi"),
        F.count_if(F.col("site").isNull()).alias("site_nulls"),
    )
    return g.select(
        "id",
        F.when((F.col("unmapped") == 0) & (F.col("lo") == F.col("hi")), F.col("lo")).cast("int").alias("label"),
        F.when((F.col("site_nulls") == 0) & (F.col("site_lo") == F.col("site_hi")), F.col("site_lo")).alias("site"),
    )


def current_numeric_scores(score_log: DataFrame) -> DataFrame:
    """Current scores that are numbers (null and NaN dropped)."""
    return latest_scores(score_log).where(is_number("score"))


def scored_rows(score_log: DataFrame, specimens: DataFrame) -> DataFrame:
    """Current numeric scores of records with a consistent label.

    Both sides are aggregated first (at most one row per (id, model) and per
    id), so the join on ``id`` cannot blow up on a hot key.
    """
    labels = id_labels(specimens).where(F.col("label").isNotNull())
    return current_numeric_scores(score_log).join(labels, "id")
