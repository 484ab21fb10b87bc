"""Confusion counts, diagnostic rates, threshold sweeps and threshold choice."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dxspark.functions.labels import outcome
from dxspark.functions.metrics import (
    class_weight_of,
    clipped_nll,
    confusion_aggs,
    objective,
    predict_at,
    rate,
    rate_columns,
)
from dxspark.schema import (
    CLASS_WEIGHT,
    DEFAULT_THRESHOLD,
    DEFAULT_THRESHOLDS,
    EPS,
    FALLBACK_THRESHOLD,
    MAX_FALSE_NEGATIVES,
    MIN_SENSITIVITY,
)


def with_prediction(rows: DataFrame, threshold: float = DEFAULT_THRESHOLD, score: str = "score") -> DataFrame:
    return rows.withColumn("prediction", predict_at(score, threshold))


def metrics(
    rows: DataFrame,
    keys: Sequence[str] = ("model_id",),
    threshold: float = DEFAULT_THRESHOLD,
    label: str = "label",
    score: str = "score",
    eps: float = EPS,
    class_weight: float = CLASS_WEIGHT,
) -> DataFrame:
    """All evaluation figures per group in one aggregate.

    Columns: keys, rows, tp, fp, fn, tn, correct, accuracy, loss, weighted_loss,
    sensitivity, specificity, precision, npv.
    """
    pred = predict_at(score, threshold)
    nll = clipped_nll(label, score, eps)
    agg = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        *confusion_aggs(label, pred),
        F.count_if(pred == F.col(label)).alias("correct"),
        F.avg(nll).alias("loss"),
        F.sum(class_weight_of(label, class_weight) * nll).alias("weighted_sum"),
    )
    rates = rate_columns()
    return agg.select(
        *keys,
        "rows",
        "tp",
        "fp",
        "fn",
        "tn",
        "correct",
        rate("correct", "rows").alias("accuracy"),
        "loss",
        (F.col("weighted_sum") / F.col("rows")).alias("weighted_loss"),
        *[c.alias(n) for n, c in rates.items()],
    )


def quality_flags(
    m: DataFrame, min_sensitivity: float = MIN_SENSITIVITY, max_fn: int = MAX_FALSE_NEGATIVES
) -> DataFrame:
    return m.withColumn("low_sensitivity", F.col("sensitivity") < F.lit(float(min_sensitivity))).withColumn(
        "too_many_fn", F.col("fn") > F.lit(int(max_fn))
    )


def confusion_long(m: DataFrame, keys: Sequence[str] = ("model_id",)) -> DataFrame:
    """Four rows per group: (actual, predicted, n), empty cells 0."""
    cells = F.array(
        F.struct(F.lit(0).alias("actual"), F.lit(0).alias("predicted"), F.col("tn").alias("n")),
        F.struct(F.lit(0).alias("actual"), F.lit(1).alias("predicted"), F.col("fp").alias("n")),
        F.struct(F.lit(1).alias("actual"), F.lit(0).alias("predicted"), F.col("fn").alias("n")),
        F.struct(F.lit(1).alias("actual"), F.lit(1).alias("predicted"), F.col("tp").alias("n")),
    )
    return m.select(*keys, F.inline(cells))


def _bucket(score: Column, sorted_thresholds: Sequence[float]) -> Column:
    """Number of thresholds strictly below the score."""
    expr = F.lit(0)
    for t in sorted_thresholds:
        expr = expr + (score > F.lit(float(t))).cast("int")
    return expr


def sweep(
    rows: DataFrame,
    thresholds: Sequence[float] = DEFAULT_THRESHOLDS,
    keys: Sequence[str] = ("model_id",),
    label: str = "label",
    score: str = "score",
) -> DataFrame:
    """Confusion counts and rates at every threshold from one pass over the rows.

    Each row is bucketed by how many thresholds lie below its score, and the
    rows are counted per (group, label, bucket) with map-side combining.  The
    threshold table is then built from that histogram, which holds at most
    2 * (len(thresholds) + 1) rows per group whatever the data size.
    Columns: keys, position (0-based place in the list), threshold, tp, fp,
    fn, tn, sensitivity, specificity, precision, npv, objective.
    """
    ths = [float(t) for t in thresholds]
    ordered = sorted(ths)
    hist = rows.groupBy(*keys, F.col(label).alias("_y"), _bucket(F.col(score), ordered).alias("_b")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    # A row is predicted positive at t exactly when its bucket reaches the number of thresholds <= t.
    entries = F.array(
        *[
            F.struct(
                F.lit(i).alias("position"),
                F.lit(t).alias("threshold"),
                F.lit(sum(1 for u in ths if u <= t)).alias("_need"),
            )
            for i, t in enumerate(ths)
        ]
    )
    wide = hist.select(*keys, "_y", "_b", "_n", F.inline(entries))
    pos = F.col("_b") >= F.col("_need")
    counts = wide.groupBy(*keys, "position", "threshold").agg(
        F.sum(F.when(pos & (F.col("_y") == 1), F.col("_n")).otherwise(0)).cast("long").alias("tp"),
        F.sum(F.when(pos & (F.col("_y") == 0), F.col("_n")).otherwise(0)).cast("long").alias("fp"),
        F.sum(F.when(~pos & (F.col("_y") == 1), F.col("_n")).otherwise(0)).cast("long").alias("fn"),
        F.sum(F.when(~pos & (F.col("_y") == 0), F.col("_n")).otherwise(0)).cast("long").alias("tn"),
    )
    rates = rate_columns()
    out = counts.select(*keys, "position", "threshold", "tp", "fp", "fn", "tn", *[c.alias(n) for n, c in rates.items()])
    return out.withColumn("objective", objective())


def best_threshold(sw: DataFrame, keys: Sequence[str] = ("model_id",), fallback: float = FALLBACK_THRESHOLD) -> DataFrame:
    """Highest objective above 0, earliest position on exact ties; ``fallback`` with null objective otherwise."""
    rank = F.struct(F.col("objective"), -F.col("position"))
    best = sw.groupBy(*keys).agg(
        F.max_by(F.struct("position", "threshold", "objective"), F.when(F.col("objective") > 0, rank)).alias("b"),
        F.max(F.col("objective")).alias("_top"),
    )
    has = F.col("_top") > 0
    return best.select(
        *keys,
        F.when(has, F.col("b.position")).alias("position"),
        F.when(has, F.col("b.threshold")).otherwise(F.lit(float(fallback))).alias("threshold"),
        F.when(has, F.col("b.objective")).alias("objective"),
    )


def mark_best(sw: DataFrame, keys: Sequence[str] = ("model_id",), name: str = "best") -> DataFrame:
    """Flag the row of highest objective above 0 per group, earliest position on ties.

    A window over the sweep rows of each group (one row per threshold), so the
    sweep is computed once and never joined to itself.
    """
    rank = F.when(F.col("objective") > 0, F.struct(F.col("objective"), -F.col("position")))
    top = F.max(rank).over(Window.partitionBy(*keys))
    return sw.withColumn(name, F.coalesce(rank == top, F.lit(False)))


def label_outcomes(rows: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    from dxspark.functions.labels import class_name

    p = predict_at("score", threshold)
    return rows.select(
        "id",
        "model_id",
        "score",
        class_name("label").alias("actual"),
        class_name(p).alias("predicted"),
        outcome(F.col("label"), p).alias("outcome"),
    )


def sample_report(outcomes: DataFrame, n: int = 50, keys: Sequence[str] = ("model_id",)) -> DataFrame:
    """The ``n`` smallest ids per group with their outcome and counts over the rows shown.

    ``row_number() <= n`` lets Spark insert a per-partition group limit before
    the shuffle, so a hot group ships at most ``n`` rows from each mapper.
    """
    w = Window.partitionBy(*keys).orderBy("id")
    top = outcomes.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    g = Window.partitionBy(*keys)
    return top.select(
        *keys,
        F.col("rank").cast("int").alias("rank"),
        "id",
        "score",
        "outcome",
        F.count(F.lit(1)).over(g).cast("int").alias("shown"),
        F.count_if(F.col("outcome") == "correct").over(g).cast("int").alias("correct_shown"),
        F.count_if(F.col("outcome") == "false_negative").over(g).cast("int").alias("fn_shown"),
        F.count_if(F.col("outcome") == "false_positive").over(g).cast("int").alias("fp_shown"),
    )


def fine_grid(steps: int = 100) -> list[float]:
    """Thresholds k / steps for k = 1 .. steps - 1."""
    return [k / steps for k in range(1, steps)]
