"""Unlabelled arrivals: one record per id from its earliest delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def earliest_deliveries(arrivals: DataFrame, with_count: bool = False) -> DataFrame:
    """One row per id: its earliest ``received_at`` delivery (equal deliveries are copies).

    A single aggregate with map-side combining; ``deliveries`` counts all rows
    of the id, copies included, when requested.
    """
    rest = [c for c in arrivals.columns if c not in ("id", "received_at")]
    aggs = [F.min(F.struct("received_at", *rest)).alias("_first")]
    if with_count:
        aggs.append(F.count(F.lit(1)).alias("deliveries"))
    g = arrivals.groupBy("id").agg(*aggs)
    cols = ["id"] + [F.col(f"_first.{c}").alias(c) for c in arrivals.columns if c != "id"]
    if with_count:
        cols.append("deliveries")
    return g.select(*cols)
