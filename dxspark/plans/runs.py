"""Jobs over the logs of training runs: traces, stopping replays, curves and audits.

A run's trace is its latest-logged row per epoch (restarts supersede
earlier rows; exact repeats count once).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dxspark.operators.early_stopping import replay_runs
from dxspark.sources.tables import read_table


def finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def trace(epoch_log: DataFrame) -> DataFrame:
    """One row per (run_id, epoch): the row with the latest ``logged_at``."""
    g = epoch_log.groupBy("run_id", "epoch").agg(
        F.max(F.struct("logged_at", "train_loss", "val_loss", "train_acc", "val_acc")).alias("r")
    )
    return g.select("run_id", "epoch", "r.train_loss", "r.val_loss", "r.train_acc", "r.val_acc", "r.logged_at")


def _replayed(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    t = trace(read_table(spark, data_dir, "epoch_log"))
    runs = read_table(spark, data_dir, "train_runs")
    return replay_runs(t, runs), t, runs


def replay_early_stopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per configured run: where the stopping rules stop it, why, and which epoch they restore."""
    return _replayed(spark, data_dir)[0]


def restore_best_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: the restored epoch's logged figures, and whether it also has the lowest loss."""
    rep, t, _ = _replayed(spark, data_dir)
    at = t.select("run_id", F.col("epoch").alias("restored_epoch"), "train_loss", "val_loss", "train_acc", "val_acc")
    j = rep.join(at, ["run_id", "restored_epoch"], "left")
    upto = t.join(rep.select("run_id", "stop_epoch"), "run_id").where(F.col("epoch") <= F.col("stop_epoch"))
    mins = upto.groupBy("run_id").agg(F.min(F.when(finite(F.col("val_loss")), F.col("val_loss"))).alias("min_val_loss"))
    out = j.join(mins, "run_id", "left")
    return out.select(
        "run_id", "restored_epoch", "train_loss", "val_loss", "train_acc", "val_acc", "min_val_loss",
        F.coalesce(F.col("val_loss") == F.col("min_val_loss"), F.lit(False)).alias("is_min"),
    )


def learning_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: epochs logged, final figures, and the lowest finite validation loss and its epoch."""
    t = trace(read_table(spark, data_dir, "epoch_log"))
    ok = finite(F.col("val_loss"))
    g = t.groupBy("run_id").agg(
        F.count(F.lit(1)).cast("int").alias("epochs"),
        F.max("epoch").alias("last_epoch"),
        F.max_by(F.struct("train_loss", "val_loss", "train_acc", "val_acc"), F.col("epoch")).alias("f"),
        F.min(F.when(ok, F.col("val_loss"))).alias("min_val_loss"),
        F.min_by(F.col("epoch"), F.when(ok, F.struct("val_loss", "epoch"))).alias("min_epoch"),
    )
    return g.select(
        "run_id", "epochs", "last_epoch",
        F.col("f.train_loss").alias("final_train_loss"), F.col("f.val_loss").alias("final_val_loss"),
        F.col("f.train_acc").alias("final_train_acc"), F.col("f.val_acc").alias("final_val_acc"),
        "min_val_loss", "min_epoch",
    )


def run_leaderboard(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` configured runs by lowest finite validation loss (ties by run id)."""
    t = trace(read_table(spark, data_dir, "epoch_log")).where(finite(F.col("val_loss")))
    best = t.groupBy("run_id").agg(
        F.min("val_loss").alias("best_val_loss"),
        F.min_by(F.col("epoch"), F.struct("val_loss", "epoch")).alias("best_epoch"),
    )
    runs = read_table(spark, data_dir, "train_runs").select("run_id", "hidden_dims", "learning_rate", "class_weight")
    ranked = best.join(runs, "run_id").orderBy("best_val_loss", "run_id").limit(top)
    w = Window.orderBy("best_val_loss", "run_id")
    return ranked.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "run_id", "best_val_loss", "best_epoch", "hidden_dims", "learning_rate", "class_weight",
    )


def stop_reason_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hidden-layer architecture and replayed stop reason: runs and mean stop and restored epochs."""
    rep, _, runs = _replayed(spark, data_dir)
    j = rep.join(runs.select("run_id", "hidden_dims"), "run_id")
    return j.groupBy("hidden_dims", "stop_reason").agg(
        F.count(F.lit(1)).alias("runs"),
        F.avg("stop_epoch").alias("mean_stop_epoch"),
        F.avg("restored_epoch").alias("mean_restored_epoch"),
    )


def epoch_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per logged run: repeated rows, restarted, missing and invalid epochs, and whether it is configured."""
    log = read_table(spark, data_dir, "epoch_log")
    d = log.groupBy(*log.columns).agg(F.count(F.lit(1)).alias("copies"))
    per_epoch = d.groupBy("run_id", "epoch").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_distinct("logged_at").alias("stamps"),
        F.max_by(F.col("val_loss"), F.col("logged_at")).alias("latest_val_loss"),
    )
    per_run = per_epoch.groupBy("run_id").agg(
        F.sum("rows").cast("long").alias("rows"),
        F.sum("distinct_rows").cast("long").alias("_distinct"),
        F.count_if(F.col("stamps") > 1).alias("restarted_epochs"),
        (F.max("epoch") + 1 - F.count(F.lit(1))).cast("long").alias("missing_epochs"),
        F.count_if(~finite(F.col("latest_val_loss"))).alias("invalid_epochs"),
    )
    conf = read_table(spark, data_dir, "train_runs").select("run_id", F.lit(True).alias("configured"))
    out = per_run.join(conf, "run_id", "left")
    return out.select(
        "run_id", "rows", (F.col("rows") - F.col("_distinct")).alias("repeated_rows"), "restarted_epochs",
        "missing_epochs", "invalid_epochs", F.coalesce("configured", F.lit(False)).alias("configured"),
    )


# Reference SQL (DuckDB) over the same tables, used by the tests.

_TRACE = """
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id, epoch ORDER BY logged_at DESC) AS rn FROM epoch_log
) WHERE rn = 1
"""
_FINITE = "(val_loss IS NOT NULL AND NOT isnan(val_loss) AND abs(val_loss) <> 'inf'::DOUBLE)"

LEARNING_CURVES_SQL = f"""
WITH t AS ({_TRACE}),
last AS (SELECT run_id, max(epoch) AS last_epoch, count(*) AS epochs FROM t GROUP BY run_id),
mins AS (SELECT run_id, min(val_loss) AS min_val_loss FROM t WHERE {_FINITE} GROUP BY run_id),
me AS (SELECT t.run_id, min(t.epoch) AS min_epoch FROM t JOIN mins m ON m.run_id = t.run_id AND t.val_loss = m.min_val_loss
       GROUP BY t.run_id)
SELECT l.run_id, l.epochs::INT AS epochs, l.last_epoch, f.train_loss AS final_train_loss, f.val_loss AS final_val_loss,
  f.train_acc AS final_train_acc, f.val_acc AS final_val_acc, m.min_val_loss, me.min_epoch
FROM last l JOIN t f ON f.run_id = l.run_id AND f.epoch = l.last_epoch
LEFT JOIN mins m ON m.run_id = l.run_id LEFT JOIN me ON me.run_id = l.run_id
"""

RUN_LEADERBOARD_SQL = f"""
WITH t AS ({_TRACE}),
b AS (SELECT run_id, min(val_loss) AS best_val_loss FROM t WHERE {_FINITE} GROUP BY run_id),
be AS (SELECT b.run_id, b.best_val_loss, min(t.epoch) AS best_epoch FROM b JOIN t ON t.run_id = b.run_id
       AND t.val_loss = b.best_val_loss GROUP BY b.run_id, b.best_val_loss),
r AS (SELECT row_number() OVER (ORDER BY be.best_val_loss, be.run_id) AS rank, be.run_id, be.best_val_loss, be.best_epoch,
      tr.hidden_dims, tr.learning_rate, tr.class_weight FROM be JOIN train_runs tr USING (run_id))
SELECT rank::INT AS rank, run_id, best_val_loss, best_epoch, hidden_dims, learning_rate, class_weight FROM r WHERE rank <= 10
"""

EPOCH_LOG_AUDIT_SQL = f"""
WITH d AS (SELECT run_id, epoch, train_loss, val_loss, train_acc, val_acc, logged_at, count(*) AS copies
           FROM epoch_log GROUP BY ALL),
t AS ({_TRACE}),
pe AS (SELECT run_id, epoch, count(DISTINCT logged_at) AS stamps FROM epoch_log GROUP BY run_id, epoch),
pr AS (SELECT run_id, sum(copies) AS rows, count(*) AS distinct_rows FROM d GROUP BY run_id),
pt AS (SELECT run_id, max(epoch) + 1 - count(*) AS missing_epochs,
       count(*) FILTER (WHERE NOT {_FINITE}) AS invalid_epochs FROM t GROUP BY run_id),
rs AS (SELECT run_id, count(*) FILTER (WHERE stamps > 1) AS restarted_epochs FROM pe GROUP BY run_id)
SELECT pr.run_id, pr.rows::BIGINT AS rows, (pr.rows - pr.distinct_rows)::BIGINT AS repeated_rows,
  rs.restarted_epochs::BIGINT AS restarted_epochs, pt.missing_epochs::BIGINT AS missing_epochs,
  pt.invalid_epochs::BIGINT AS invalid_epochs, pr.run_id IN (SELECT run_id FROM train_runs) AS configured
FROM pr JOIN pt USING (run_id) JOIN rs USING (run_id)
"""

_DEFAULTED = """
SELECT run_id, coalesce(patience, 5) AS patience, coalesce(min_improvement, 0.005::DOUBLE) AS min_improvement,
  coalesce(min_epochs, 20) AS min_epochs, coalesce(performance_threshold, 0.25::DOUBLE) AS performance_threshold,
  coalesce(excellence_threshold, 0.15::DOUBLE) AS excellence_threshold,
  coalesce(max_tiny_improvements, 10) AS max_tiny_improvements, coalesce(absolute_max_epochs, 80) AS absolute_max_epochs
FROM train_runs
"""

REPLAY_SQL = f"""
WITH RECURSIVE tr AS ({_TRACE}),
t AS (SELECT tr.run_id, tr.epoch, tr.val_loss, row_number() OVER (PARTITION BY tr.run_id ORDER BY tr.epoch) AS i, c.*
      EXCLUDE (run_id) FROM tr JOIN ({_DEFAULTED}) c USING (run_id)),
s(run_id, i, epoch, best, p, tk, ck, reason) AS (
  SELECT DISTINCT run_id, 0, NULL::INT, 'inf'::DOUBLE, 0, 0, NULL::INT, NULL::VARCHAR FROM t
  UNION ALL
  SELECT run_id, i, epoch, best2, p2, tk2,
    CASE WHEN sig THEN epoch ELSE ck END,
    CASE WHEN sig THEN NULL
         WHEN tiny AND tk2 >= max_tiny_improvements THEN 'tiny'
         WHEN p2 >= patience THEN 'patience'
         WHEN best2 < excellence_threshold THEN 'excellent'
         WHEN epoch >= min_epochs AND best2 < performance_threshold THEN 'good'
         WHEN epoch >= absolute_max_epochs THEN 'max_epochs'
         WHEN isnan(v) OR isinf(v) THEN 'invalid' END
  FROM (
    SELECT x.*, CASE WHEN sig OR tiny THEN v ELSE best END AS best2, CASE WHEN sig THEN 0 ELSE p + 1 END AS p2,
      CASE WHEN sig THEN 0 WHEN tiny THEN tk + 1 ELSE tk END AS tk2
    FROM (
      SELECT s.run_id, t.i, t.epoch, t.val_loss AS v, s.best, s.p, s.tk, s.ck, t.patience, t.min_epochs,
        t.performance_threshold, t.excellence_threshold, t.max_tiny_improvements, t.absolute_max_epochs,
        (NOT isnan(s.best - t.val_loss) AND s.best - t.val_loss > t.min_improvement AND t.val_loss < s.best) AS sig,
        (NOT (NOT isnan(s.best - t.val_loss) AND s.best - t.val_loss > t.min_improvement AND t.val_loss < s.best)
          AND NOT isnan(t.val_loss) AND t.val_loss < s.best) AS tiny
      FROM s JOIN t ON t.run_id = s.run_id AND t.i = s.i + 1
      WHERE s.reason IS NULL
    ) x
  ) y
),
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY i DESC) AS rn FROM s WHERE i > 0) WHERE rn = 1),
rep AS (
  SELECT run_id, epoch::INT AS stop_epoch, coalesce(reason, 'completed') AS stop_reason, best AS best_val_loss,
    coalesce(ck, epoch)::INT AS restored_epoch
  FROM last
)
"""

REPLAY_EARLY_STOPPING_SQL = REPLAY_SQL + "SELECT * FROM rep"

RESTORE_BEST_EPOCH_SQL = REPLAY_SQL + f"""
, mins AS (
  SELECT rep.run_id, min(tr.val_loss) FILTER (WHERE {_FINITE.replace("val_loss", "tr.val_loss")}) AS min_val_loss
  FROM rep JOIN tr ON tr.run_id = rep.run_id AND tr.epoch <= rep.stop_epoch GROUP BY rep.run_id
)
SELECT rep.run_id, rep.restored_epoch, tr.train_loss, tr.val_loss, tr.train_acc, tr.val_acc, mins.min_val_loss,
  coalesce(tr.val_loss = mins.min_val_loss, false) AS is_min
FROM rep LEFT JOIN tr ON tr.run_id = rep.run_id AND tr.epoch = rep.restored_epoch LEFT JOIN mins ON mins.run_id = rep.run_id
"""

STOP_REASON_SUMMARY_SQL = REPLAY_SQL + """
SELECT r.hidden_dims, rep.stop_reason, count(*)::BIGINT AS runs, avg(rep.stop_epoch) AS mean_stop_epoch,
  avg(rep.restored_epoch) AS mean_restored_epoch
FROM rep JOIN train_runs r USING (run_id) GROUP BY r.hidden_dims, rep.stop_reason
"""
