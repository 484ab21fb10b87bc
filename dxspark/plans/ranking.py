"""Jobs over the score log that need more than counts at thresholds: ranks, calibration, intervals, sketches, agreement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dxspark.operators import evaluation as ev
from dxspark.operators import ranking, resampling, sketches
from dxspark.operators.scores import current_numeric_scores, scored_rows
from dxspark.plans.score_log import SCORED_ROWS_SQL
from dxspark.schema import DEFAULT_THRESHOLD
from dxspark.session import run_folder
from dxspark.sources.tables import read_table


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return scored_rows(read_table(spark, data_dir, "score_log"), read_table(spark, data_dir, "specimens"))


def roc_auc(spark: SparkSession, data_dir: str, ranges: int | None = None) -> DataFrame:
    """Per model, how often a positive record has a higher score than a negative one, whatever the threshold."""
    return ranking.area_under_curve(ranking.ranged_counts(_scored(spark, data_dir), ranges))


def calibrate_scores(spark: SparkSession, data_dir: str, ranges: int | None = None) -> DataFrame:
    """Per model, the rising steps that turn its scores into probabilities (isotonic regression on the labels)."""
    return ranking.monotone_calibration(ranking.ranged_counts(_scored(spark, data_dir), ranges))


def metric_intervals(spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD, seed: int = 42) -> DataFrame:
    """Per model, 95% intervals of sensitivity and specificity over samples of whole sending sites.

    Records of one site resemble each other, so drawing single records would give intervals that are too narrow.
    """
    return resampling.rate_intervals(ev.metrics(_scored(spark, data_dir), keys=("model_id", "site"), threshold=threshold), seed=seed)


def score_sketches(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write a quantile summary per model and day, and read monthly percentiles off the summaries alone.

    With the ``out_dir`` of an earlier call, the days of ``data_dir`` are added to those already there.
    """
    path = f"{out_dir or run_folder(spark, 'score_sketches')}/days"
    sketches.add_days(read_table(spark, data_dir, "score_log"), path)
    return sketches.percentiles(sketches.read_summaries(spark, path), F.to_date(F.date_trunc("month", "day")), "month")


def model_agreement_by_site(spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Per site and pair of models, on how many records that both scored their decisions differ.

    Records that are unknown, or whose rows name several sites, count as one more site (null).
    """
    current = current_numeric_scores(read_table(spark, data_dir, "score_log"))
    one_site = F.when((F.min("site") == F.max("site")) & (F.count("site") == F.count("*")), F.min("site"))
    sites = read_table(spark, data_dir, "specimens").groupBy("id").agg(one_site.alias("site"))
    decided = current.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("model_id", (F.col("score") > threshold).alias("positive")))).alias("by"))
    later = F.expr("transform(by, (a, i) -> transform(slice(by, i + 2, size(by)), b -> struct(a.model_id as model_a, b.model_id as model_b, a.positive != b.positive as differ)))")
    pairs = decided.join(sites, "id", "left").select("site", F.inline(F.flatten(later)))
    found = pairs.groupBy("site", "model_a", "model_b").agg(F.count("*").alias("common"), F.count_if("differ").alias("disagree"))
    return found.withColumn("disagree_share", F.col("disagree") / F.col("common"))


# Reference SQL (DuckDB) over the same tables, used by the tests.

ROC_AUC_SQL = SCORED_ROWS_SQL + """
, g AS (SELECT model_id, score, count(*) FILTER (WHERE label = 1) AS p, count(*) FILTER (WHERE label = 0) AS q FROM scored GROUP BY ALL)
, c AS (SELECT *, coalesce(sum(q) OVER (PARTITION BY model_id ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM g)
SELECT model_id::INT AS model_id, sum(p)::BIGINT AS positives, sum(q)::BIGINT AS negatives,
  (sum(p * (2 * below + q))::DOUBLE / nullif(2.0 * sum(p) * sum(q), 0))::DOUBLE AS auc FROM c GROUP BY model_id
"""

MODEL_AGREEMENT_BY_SITE_SQL = SCORED_ROWS_SQL + """
, n AS (SELECT c.id, c.model_id, c.score > 0.4::DOUBLE AS positive, l.site FROM cur c LEFT JOIN lab l USING (id) WHERE c.score IS NOT NULL AND NOT isnan(c.score))
SELECT a.site, a.model_id::INT AS model_a, b.model_id::INT AS model_b, count(*)::BIGINT AS common,
  count(*) FILTER (WHERE a.positive != b.positive)::BIGINT AS disagree, (count(*) FILTER (WHERE a.positive != b.positive) / count(*))::DOUBLE AS disagree_share
FROM n a JOIN n b ON a.id = b.id AND a.model_id < b.model_id GROUP BY a.site, a.model_id, b.model_id
"""
