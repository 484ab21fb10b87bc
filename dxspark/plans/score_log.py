"""Evaluation jobs over the log of scores written by deployed models.

A record's current score per model is its latest write; it is evaluated
when it is a number and the record has one consistent label.  Every job
here reads only the score log and the labelled specimens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dxspark.functions.metrics import predict_at
from dxspark.operators import evaluation as ev
from dxspark.operators import scores as sc
from dxspark.operators.scores import current_numeric_scores, scored_rows
from dxspark.schema import DEFAULT_THRESHOLD, MAX_FALSE_NEGATIVES, MIN_SENSITIVITY
from dxspark.sources.tables import read_table

PRODUCTION_MODEL = 1


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return scored_rows(read_table(spark, data_dir, "score_log"), read_table(spark, data_dir, "specimens"))


def accuracy(spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Per model, share of current predictions at the threshold that match the label."""
    m = ev.metrics(_scored(spark, data_dir), threshold=threshold)
    return m.select(F.col("model_id").cast("int"), "rows", "correct", "accuracy")


def binary_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model, unweighted clipped log loss of the positive-class scores."""
    m = ev.metrics(_scored(spark, data_dir))
    return m.select("model_id", "rows", "loss")


def weighted_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model, class-weighted loss (divided by the row count) and plain loss."""
    m = ev.metrics(_scored(spark, data_dir))
    return m.select("model_id", "rows", "weighted_loss", "loss")


def confusion_matrix(spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Per model, four (actual, predicted, n) cells."""
    return ev.confusion_long(ev.metrics(_scored(spark, data_dir), threshold=threshold))


def diagnostic_metrics(spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Per model, confusion counts with sensitivity, specificity, precision and NPV."""
    m = ev.metrics(_scored(spark, data_dir), threshold=threshold)
    return m.select("model_id", "tp", "fp", "fn", "tn", "sensitivity", "specificity", "precision", "npv")


def quality_flags(
    spark: SparkSession,
    data_dir: str,
    threshold: float = DEFAULT_THRESHOLD,
    min_sensitivity: float = MIN_SENSITIVITY,
    max_fn: int = MAX_FALSE_NEGATIVES,
) -> DataFrame:
    """Per model, flags for sensitivity below the limit and too many false negatives."""
    m = ev.quality_flags(ev.metrics(_scored(spark, data_dir), threshold=threshold), min_sensitivity, max_fn)
    return m.select("model_id", "sensitivity", "fn", "low_sensitivity", "too_many_fn")


def model_scorecard(spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Per model, every evaluation figure in one row."""
    m = ev.quality_flags(ev.metrics(_scored(spark, data_dir), threshold=threshold))
    return m.select(
        "model_id", "rows", "tp", "fp", "fn", "tn", "accuracy", "loss",
        "sensitivity", "specificity", "precision", "npv", "low_sensitivity", "too_many_fn",
    )


def metrics_by_site(spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Per model and sending site (null is one group), confusion counts and rates."""
    m = ev.metrics(_scored(spark, data_dir), keys=("model_id", "site"), threshold=threshold)
    return m.select("model_id", "site", "rows", "tp", "fp", "fn", "tn", "sensitivity", "specificity", "precision", "npv")


def threshold_sweep(spark: SparkSession, data_dir: str, thresholds=None) -> DataFrame:
    """Per model and candidate threshold, counts, rates and the objective."""
    sw = ev.sweep(_scored(spark, data_dir), thresholds or ev.DEFAULT_THRESHOLDS)
    return sw.select(
        "model_id", "threshold", "tp", "fp", "fn", "tn",
        "sensitivity", "specificity", "precision", "npv", "objective",
    )


def best_threshold(spark: SparkSession, data_dir: str, thresholds=None) -> DataFrame:
    """Per model, the candidate with the highest objective (earliest on ties, 0.5 if none above 0)."""
    sw = ev.sweep(_scored(spark, data_dir), thresholds or ev.DEFAULT_THRESHOLDS)
    return ev.best_threshold(sw).select("model_id", "threshold", "objective")


def fine_threshold_sweep(spark: SparkSession, data_dir: str, steps: int = 100) -> DataFrame:
    """Per model, the sweep over k / 100 for k = 1 .. 99 with the best row marked."""
    sw = ev.mark_best(ev.sweep(_scored(spark, data_dir), ev.fine_grid(steps)))
    return sw.select(
        "model_id",
        (F.col("position") + 1).cast("int").alias("k"),
        "threshold", "tp", "fp", "fn", "tn", "sensitivity", "specificity", "objective", "best",
    )


def safe_threshold(
    spark: SparkSession,
    data_dir: str,
    steps: int = 100,
    min_sensitivity: float = MIN_SENSITIVITY,
    max_fn: int = MAX_FALSE_NEGATIVES,
) -> DataFrame:
    """Per model, the largest grid threshold meeting both quality limits (null if none)."""
    sw = ev.sweep(_scored(spark, data_dir), ev.fine_grid(steps))
    safe = (F.col("sensitivity") >= F.lit(float(min_sensitivity))) & (F.col("fn") <= F.lit(int(max_fn)))
    g = sw.groupBy("model_id").agg(
        F.max_by(F.struct("threshold", "sensitivity", "specificity", "fn"), F.when(safe, F.col("threshold"))).alias("s")
    )
    return g.select(
        "model_id",
        F.col("s.threshold").alias("threshold"),
        F.col("s.sensitivity").alias("sensitivity"),
        F.col("s.specificity").alias("specificity"),
        F.col("s.fn").alias("fn"),
    )


def label_outcomes(spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Each current prediction tagged correct, false negative or false positive."""
    return ev.label_outcomes(_scored(spark, data_dir), threshold)


def sample_report(spark: SparkSession, data_dir: str, n: int = 50, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Per model, the first ``n`` scored records by id with outcome counts over those shown."""
    return ev.sample_report(ev.label_outcomes(_scored(spark, data_dir), threshold), n)


def misclassified_records(
    spark: SparkSession, data_dir: str, model_id: int = PRODUCTION_MODEL, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Records the given model gets wrong, with site and score, for review."""
    rows = _scored(spark, data_dir).where(F.col("model_id") == model_id)
    p = predict_at("score", threshold)
    wrong = rows.where(p != F.col("label"))
    return wrong.select(
        "id",
        "site",
        "label",
        "score",
        F.when(F.col("label") == 1, F.lit("false_negative")).otherwise(F.lit("false_positive")).alias("kind"),
    )


def latest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current score per (id, model_id) with the number of distinct writes."""
    return sc.latest_scores(read_table(spark, data_dir, "score_log"))


def apply_threshold(spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Per distinct score id, the 0/1 prediction at the threshold (null for null or NaN scores)."""
    log = read_table(spark, data_dir, "score_log").select("score_id", "score").dropDuplicates(["score_id"])
    return log.select("score_id", "score", predict_at("score", threshold).alias("prediction"))


def score_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per model, approximate percentiles 1..99 of the current numeric scores.

    ``percentile_approx`` keeps a mergeable quantile sketch per model, so the
    work is one partial/final aggregate; rank error is at most n / accuracy.
    """
    cur = current_numeric_scores(read_table(spark, data_dir, "score_log"))
    probs = F.array(*[F.lit(q / 100.0) for q in range(1, 100)])
    g = cur.groupBy("model_id").agg(F.percentile_approx("score", probs, accuracy).alias("qs"))
    return g.select("model_id", F.posexplode("qs").alias("pos", "score")).select(
        "model_id", (F.col("pos") + 1).cast("int").alias("q"), "score"
    )


def compare_models(spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Pairwise agreement of models on records both scored.

    Scores are pivoted to one row per record (one column per model), and all
    pair statistics are sums over those rows: one shuffle on ``id`` and no
    join that pairs rows.
    """
    cur = current_numeric_scores(read_table(spark, data_dir, "score_log"))
    models = sorted(r[0] for r in cur.select("model_id").distinct().collect())
    if len(models) < 2:
        return spark.createDataFrame([], "model_a int, model_b int, common bigint, disagree bigint, mean_abs_diff double")
    wide = cur.groupBy("id").pivot("model_id", models).agg(F.first("score"))
    aggs, pairs = [], []
    for i, a in enumerate(models):
        for b in models[i + 1:]:
            sa, sb = F.col(f"`{a}`"), F.col(f"`{b}`")
            both = sa.isNotNull() & sb.isNotNull()
            tag = f"{a}_{b}"
            aggs += [
                F.count_if(both).alias(f"c_{tag}"),
                F.count_if(both & ((sa > threshold) != (sb > threshold))).alias(f"d_{tag}"),
                F.sum(F.when(both, F.abs(sa - sb))).alias(f"s_{tag}"),
            ]
            pairs.append((a, b, tag))
    sums = wide.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(a).cast("int").alias("model_a"),
                F.lit(b).cast("int").alias("model_b"),
                F.col(f"c_{t}").alias("common"),
                F.col(f"d_{t}").alias("disagree"),
                F.try_divide(F.col(f"s_{t}"), F.col(f"c_{t}").cast("double")).alias("mean_abs_diff"),
            )
            for a, b, t in pairs
        ]
    )
    return sums.select(F.inline(rows)).where(F.col("common") > 0)


def calibration_curve(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Per model and score bin (tenths of [0, 1]): rows, mean score and observed positive share.

    A well-calibrated model has a positive share close to the mean score in every bin.
    """
    rows = _scored(spark, data_dir)
    b = F.least(F.floor(F.col("score") * F.lit(bins)), F.lit(bins - 1)).cast("int")
    g = rows.groupBy("model_id", b.alias("bin")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("score").alias("mean_score"),
        F.avg(F.col("label").cast("double")).alias("positive_share"),
    )
    return g.select("model_id", "bin", "rows", "mean_score", "positive_share")


# Reference SQL (DuckDB) over the same tables, used by the tests.

SCORED_ROWS_SQL = """
WITH lab AS (
  SELECT id,
    CASE WHEN count(*) FILTER (WHERE lbl IS NULL) = 0 AND min(lbl) = max(lbl) THEN min(lbl) END AS label,
    CASE WHEN count(*) FILTER (WHERE site IS NULL) = 0 AND min(site) = max(site) THEN min(site) END AS site
  FROM (SELECT id, site, CASE WHEN diagnosis = 'B' THEN 0 WHEN diagnosis = 'M' THEN 1 END AS lbl FROM specimens)
  GROUP BY id
), cur AS (
  SELECT id, model_id, score_id, scored_at, score FROM (
    SELECT *, row_number() OVER (PARTITION BY id, model_id ORDER BY scored_at DESC, score_id DESC) AS rn
    FROM score_log) WHERE rn = 1
), scored AS (
  SELECT c.id, c.model_id, c.score, l.label, l.site,
    CASE WHEN c.score > 0.4::DOUBLE THEN 1 ELSE 0 END AS pred,
    -ln(least(greatest(CASE WHEN l.label = 1 THEN c.score ELSE 1 - c.score END, 1e-15::DOUBLE), 1 - 1e-15::DOUBLE)) AS nll
  FROM cur c JOIN lab l USING (id)
  WHERE c.score IS NOT NULL AND NOT isnan(c.score) AND l.label IS NOT NULL
), m AS (
  SELECT model_id, count(*) AS rows,
    count(*) FILTER (WHERE pred = 1 AND label = 1) AS tp,
    count(*) FILTER (WHERE pred = 1 AND label = 0) AS fp,
    count(*) FILTER (WHERE pred = 0 AND label = 1) AS fn,
    count(*) FILTER (WHERE pred = 0 AND label = 0) AS tn,
    count(*) FILTER (WHERE pred = label) AS correct,
    avg(nll) AS loss,
    sum(CASE WHEN label = 1 THEN 2.0::DOUBLE ELSE 1.0::DOUBLE END * nll) / count(*) AS weighted_loss
  FROM scored GROUP BY model_id
), r AS (
  SELECT *, coalesce(tp / nullif(tp + fn, 0), 0.0)::DOUBLE AS sensitivity,
    coalesce(tn / nullif(tn + fp, 0), 0.0)::DOUBLE AS specificity,
    coalesce(tp / nullif(tp + fp, 0), 0.0)::DOUBLE AS precision,
    coalesce(tn / nullif(tn + fn, 0), 0.0)::DOUBLE AS npv
  FROM m
)
"""

ACCURACY_SQL = SCORED_ROWS_SQL + """
SELECT model_id::INT AS model_id, rows::BIGINT AS rows, correct::BIGINT AS correct, (correct / rows)::DOUBLE AS accuracy FROM r
"""

BINARY_LOG_LOSS_SQL = SCORED_ROWS_SQL + "SELECT model_id::INT AS model_id, rows::BIGINT AS rows, loss FROM r"

WEIGHTED_LOG_LOSS_SQL = SCORED_ROWS_SQL + (
    "SELECT model_id::INT AS model_id, rows::BIGINT AS rows, weighted_loss, loss FROM r"
)

CONFUSION_MATRIX_SQL = SCORED_ROWS_SQL + """
SELECT model_id::INT AS model_id, a AS actual, p AS predicted,
  (CASE WHEN a = 0 AND p = 0 THEN tn WHEN a = 0 THEN fp WHEN p = 0 THEN fn ELSE tp END)::BIGINT AS n
FROM r, (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) cells(a, p)
"""

DIAGNOSTIC_METRICS_SQL = SCORED_ROWS_SQL + """
SELECT model_id::INT AS model_id, tp::BIGINT AS tp, fp::BIGINT AS fp, fn::BIGINT AS fn, tn::BIGINT AS tn,
  sensitivity, specificity, precision, npv FROM r
"""

QUALITY_FLAGS_SQL = SCORED_ROWS_SQL + """
SELECT model_id::INT AS model_id, sensitivity, fn::BIGINT AS fn, sensitivity < 0.8::DOUBLE AS low_sensitivity,
  fn > 5 AS too_many_fn FROM r
"""

MODEL_SCORECARD_SQL = SCORED_ROWS_SQL + """
SELECT model_id::INT AS model_id, rows::BIGINT AS rows, tp::BIGINT AS tp, fp::BIGINT AS fp, fn::BIGINT AS fn,
  tn::BIGINT AS tn, (correct / rows)::DOUBLE AS accuracy, loss, sensitivity, specificity, precision, npv,
  sensitivity < 0.8::DOUBLE AS low_sensitivity, fn > 5 AS too_many_fn FROM r
"""

METRICS_BY_SITE_SQL = SCORED_ROWS_SQL + """
, ms AS (
  SELECT model_id, site, count(*) AS rows,
    count(*) FILTER (WHERE pred = 1 AND label = 1) AS tp,
    count(*) FILTER (WHERE pred = 1 AND label = 0) AS fp,
    count(*) FILTER (WHERE pred = 0 AND label = 1) AS fn,
    count(*) FILTER (WHERE pred = 0 AND label = 0) AS tn
  FROM scored GROUP BY model_id, site
)
SELECT model_id::INT AS model_id, site, rows::BIGINT AS rows, tp::BIGINT AS tp, fp::BIGINT AS fp,
  fn::BIGINT AS fn, tn::BIGINT AS tn,
  coalesce(tp / nullif(tp + fn, 0), 0.0)::DOUBLE AS sensitivity,
  coalesce(tn / nullif(tn + fp, 0), 0.0)::DOUBLE AS specificity,
  coalesce(tp / nullif(tp + fp, 0), 0.0)::DOUBLE AS precision,
  coalesce(tn / nullif(tn + fn, 0), 0.0)::DOUBLE AS npv
FROM ms
"""

_SWEEP_SQL = """
, th AS (SELECT * FROM (VALUES {values}) t(pos, threshold))
, sw AS (
  SELECT s.model_id, th.pos, th.threshold,
    count(*) FILTER (WHERE s.score > th.threshold AND s.label = 1) AS tp,
    count(*) FILTER (WHERE s.score > th.threshold AND s.label = 0) AS fp,
    count(*) FILTER (WHERE NOT (s.score > th.threshold) AND s.label = 1) AS fn,
    count(*) FILTER (WHERE NOT (s.score > th.threshold) AND s.label = 0) AS tn
  FROM scored s, th GROUP BY s.model_id, th.pos, th.threshold
), swr AS (
  SELECT *, coalesce(tp / nullif(tp + fn, 0), 0.0)::DOUBLE AS sensitivity,
    coalesce(tn / nullif(tn + fp, 0), 0.0)::DOUBLE AS specificity,
    coalesce(tp / nullif(tp + fp, 0), 0.0)::DOUBLE AS precision,
    coalesce(tn / nullif(tn + fn, 0), 0.0)::DOUBLE AS npv
  FROM sw
), swo AS (SELECT *, 0.7::DOUBLE * sensitivity + 0.3::DOUBLE * specificity AS objective FROM swr)
"""


def _values(ths):
    return ", ".join(f"({i}, {t!r}::DOUBLE)" for i, t in enumerate(ths))


THRESHOLD_SWEEP_SQL = SCORED_ROWS_SQL + _SWEEP_SQL.format(values=_values([0.3, 0.4, 0.5, 0.6, 0.7])) + """
SELECT model_id::INT AS model_id, threshold, tp::BIGINT AS tp, fp::BIGINT AS fp, fn::BIGINT AS fn, tn::BIGINT AS tn,
  sensitivity, specificity, precision, npv, objective FROM swo
"""

BEST_THRESHOLD_SQL = SCORED_ROWS_SQL + _SWEEP_SQL.format(values=_values([0.3, 0.4, 0.5, 0.6, 0.7])) + """
, ranked AS (
  SELECT model_id, threshold, objective,
    row_number() OVER (PARTITION BY model_id ORDER BY objective DESC, pos ASC) AS rn
  FROM swo WHERE objective > 0
)
SELECT m.model_id::INT AS model_id, coalesce(r.threshold, 0.5::DOUBLE) AS threshold, r.objective
FROM (SELECT DISTINCT model_id FROM scored) m LEFT JOIN ranked r ON r.model_id = m.model_id AND r.rn = 1
"""

_FINE = [k / 100 for k in range(1, 100)]

FINE_THRESHOLD_SWEEP_SQL = SCORED_ROWS_SQL + _SWEEP_SQL.format(values=_values(_FINE)) + """
, ranked AS (
  SELECT model_id, pos, row_number() OVER (PARTITION BY model_id ORDER BY objective DESC, pos ASC) AS rn
  FROM swo WHERE objective > 0
)
SELECT s.model_id::INT AS model_id, (s.pos + 1)::INT AS k, s.threshold, s.tp::BIGINT AS tp, s.fp::BIGINT AS fp,
  s.fn::BIGINT AS fn, s.tn::BIGINT AS tn, s.sensitivity, s.specificity, s.objective,
  coalesce(r.rn = 1, false) AS best
FROM swo s LEFT JOIN ranked r ON r.model_id = s.model_id AND r.pos = s.pos AND r.rn = 1
"""

SAFE_THRESHOLD_SQL = SCORED_ROWS_SQL + _SWEEP_SQL.format(values=_values(_FINE)) + """
, safe AS (
  SELECT model_id, threshold, sensitivity, specificity, fn,
    row_number() OVER (PARTITION BY model_id ORDER BY threshold DESC) AS rn
  FROM swo WHERE sensitivity >= 0.8::DOUBLE AND fn <= 5
)
SELECT m.model_id::INT AS model_id, s.threshold, s.sensitivity, s.specificity, s.fn::BIGINT AS fn
FROM (SELECT DISTINCT model_id FROM scored) m LEFT JOIN safe s ON s.model_id = m.model_id AND s.rn = 1
"""

LABEL_OUTCOMES_SQL = SCORED_ROWS_SQL + """
SELECT id, model_id::INT AS model_id, score,
  CASE WHEN label = 1 THEN 'Malignant' ELSE 'Benign' END AS actual,
  CASE WHEN pred = 1 THEN 'Malignant' ELSE 'Benign' END AS predicted,
  CASE WHEN pred = label THEN 'correct' WHEN label = 1 THEN 'false_negative' ELSE 'false_positive' END AS outcome
FROM scored
"""

SAMPLE_REPORT_SQL = SCORED_ROWS_SQL + """
, o AS (
  SELECT id, model_id, score,
    CASE WHEN pred = label THEN 'correct' WHEN label = 1 THEN 'false_negative' ELSE 'false_positive' END AS outcome,
    row_number() OVER (PARTITION BY model_id ORDER BY id) AS rank
  FROM scored
), t AS (SELECT * FROM o WHERE rank <= 50)
SELECT model_id::INT AS model_id, rank::INT AS rank, id, score, outcome,
  (count(*) OVER w)::INT AS shown,
  (count(*) FILTER (WHERE outcome = 'correct') OVER w)::INT AS correct_shown,
  (count(*) FILTER (WHERE outcome = 'false_negative') OVER w)::INT AS fn_shown,
  (count(*) FILTER (WHERE outcome = 'false_positive') OVER w)::INT AS fp_shown
FROM t WINDOW w AS (PARTITION BY model_id)
"""

MISCLASSIFIED_RECORDS_SQL = SCORED_ROWS_SQL + """
SELECT id, site, label::INT AS label, score,
  CASE WHEN label = 1 THEN 'false_negative' ELSE 'false_positive' END AS kind
FROM scored WHERE model_id = 1 AND pred <> label
"""

LATEST_SCORES_SQL = """
SELECT id, model_id::INT AS model_id, score_id, scored_at, score, writes::BIGINT AS writes FROM (
  SELECT *, row_number() OVER (PARTITION BY id, model_id ORDER BY scored_at DESC, score_id DESC) AS rn,
    count(DISTINCT score_id) OVER (PARTITION BY id, model_id) AS writes
  FROM score_log) WHERE rn = 1
"""

APPLY_THRESHOLD_SQL = """
SELECT score_id, score,
  CASE WHEN score IS NULL OR isnan(score) THEN NULL WHEN score > 0.4::DOUBLE THEN 1 ELSE 0 END::INT AS prediction
FROM (SELECT DISTINCT score_id, score FROM score_log)
"""

COMPARE_MODELS_SQL = """
WITH cur AS (
  SELECT id, model_id, score FROM (
    SELECT *, row_number() OVER (PARTITION BY id, model_id ORDER BY scored_at DESC, score_id DESC) AS rn
    FROM score_log) WHERE rn = 1 AND score IS NOT NULL AND NOT isnan(score)
)
SELECT a.model_id::INT AS model_a, b.model_id::INT AS model_b, count(*)::BIGINT AS common,
  count(*) FILTER (WHERE (a.score > 0.4::DOUBLE) <> (b.score > 0.4::DOUBLE))::BIGINT AS disagree,
  avg(abs(a.score - b.score)) AS mean_abs_diff
FROM cur a JOIN cur b ON a.id = b.id AND a.model_id < b.model_id
GROUP BY a.model_id, b.model_id
"""

CALIBRATION_CURVE_SQL = SCORED_ROWS_SQL + """
SELECT model_id::INT AS model_id, least(floor(score * 10), 9)::INT AS bin, count(*)::BIGINT AS rows,
  avg(score) AS mean_score, avg(label::DOUBLE) AS positive_share
FROM scored GROUP BY model_id, least(floor(score * 10), 9)
"""
