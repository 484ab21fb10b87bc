"""Daily quantile summaries of logged scores that answer any span of days without the log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dxspark.functions.features import is_number
from dxspark.sources.fs import new_version

#: Size parameter of a summary; ranks are off by well under 1% of all scores.
SIZE = 1_000


def utc_day(at: Column) -> Column:
    return F.to_date(F.convert_timezone(None, F.lit("UTC"), at))


def add_days(score_log: DataFrame, path: str, size: int = SIZE) -> None:
    """Append a summary for each model and UTC day in ``score_log`` to the summaries at ``path``.

    Give it only the days that are new; earlier scores are not needed again.
    Copies of a row, which share a ``score_id``, count once, and null and NaN scores do not count.
    """
    once = score_log.where(is_number("score")).groupBy("score_id").agg(F.first(F.struct("model_id", "scored_at", "score")).alias("s")).select("s.*")
    days = once.groupBy("model_id", utc_day(F.col("scored_at")).alias("day")).agg(F.count("*").alias("n"), F.kll_sketch_agg_double("score", F.lit(size)).alias("summary"))
    days.write.parquet(new_version(path))


def read_summaries(spark, path: str) -> DataFrame:
    return spark.read.schema("model_id int, day date, n long, summary binary").parquet(f"{path}/version=*")


def percentiles(summaries: DataFrame, span: Column, name: str, size: int = SIZE) -> DataFrame:
    """Percentiles 1 to 99 per model and span of days, such as a month or ``lit(1)`` for all: model_id, span, q, n, score."""
    merged = summaries.groupBy("model_id", span.alias(name)).agg(F.sum("n").alias("n"), F.kll_merge_agg_double("summary", F.lit(size)).alias("summary"))
    ranks = F.array(*(F.lit(q / 100) for q in range(1, 100)))
    found = merged.select("model_id", name, "n", F.posexplode(F.kll_sketch_get_quantile_double("summary", ranks)).alias("q", "score"))
    return found.select("model_id", name, (F.col("q") + 1).cast("int").alias("q"), "n", "score")
