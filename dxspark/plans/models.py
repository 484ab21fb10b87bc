"""Jobs that apply saved models and scalers to labelled records and arrivals."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dxspark.functions.features import is_number, minmax
from dxspark.functions.labels import encode_label
from dxspark.functions.metrics import clipped_nll
from dxspark.operators import evaluation as ev
from dxspark.operators import records
from dxspark.operators.arrivals import earliest_deliveries
from dxspark.operators.network import Network, batch_gradients, he_init, layer_shapes
from dxspark.operators.scoring import (
    load_bundles,
    saved_probabilities,
    scale_matrix,
    scalers_of,
    score_saved,
)
from dxspark.schema import CLASS_WEIGHT, DEFAULT_THRESHOLD, DEFAULT_THRESHOLDS, EPS, N_FEATURES, feature_names
from dxspark.session import run_folder, ship_package
from dxspark.sources.bundle import load_bundle, save_bundle
from dxspark.sources.tables import read_table

FEATURES = feature_names()
PRODUCTION_MODEL = 1


def _saved(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "models"), read_table(spark, data_dir, "scalers")


def load_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per saved model and layer: shape, activation, parameter count and validity."""
    return layer_shapes(read_table(spark, data_dir, "models"))


def predict_proba(spark: SparkSession, data_dir: str, max_params: int | None = None) -> DataFrame:
    """Both class probabilities of every saved model for every raw record.

    Models within the shipped-size limit are applied in Arrow batches; larger
    ones go through the exact join-based forward pass.
    """
    specimens = read_table(spark, data_dir, "specimens")
    models, scalers = read_table(spark, data_dir, "models"), read_table(spark, data_dir, "scalers")
    return saved_probabilities(specimens, models, scalers, keep=["id"], max_params=max_params)


def predict_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Argmax class of every saved model for every raw record (ties to class 0)."""
    p = predict_proba(spark, data_dir)
    return p.select("id", "model_id", F.when(F.col("p1").isNotNull(), (F.col("p1") > F.col("p0")).cast("int")).alias("predicted_class"))


def validate_model(spark: SparkSession, data_dir: str, eps: float = EPS) -> DataFrame:
    """Per saved model: unweighted clipped cross-entropy and argmax accuracy over the clean records."""
    clean = records.clean_rows(read_table(spark, data_dir, "specimens"), FEATURES)
    p = saved_probabilities(clean, *_saved(spark, data_dir), keep=["id", "label"])
    correct = (F.col("p1") > F.col("p0")).cast("int") == F.col("label")
    return p.groupBy("model_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(clipped_nll("label", "p1", eps)).alias("val_loss"),
        F.avg(correct.cast("double")).alias("val_acc"),
    )


def _labelled_scored(spark: SparkSession, data_dir: str, model_id: int, threshold: float, bundles: str | None) -> DataFrame:
    """Distinct raw rows with a mapped label, scored by one model (score null when unscorable)."""
    s = read_table(spark, data_dir, "specimens")
    rows = s.where(encode_label("diagnosis").isNotNull()).distinct()
    rows = rows.select("id", encode_label("diagnosis").alias("label"), *FEATURES)
    if bundles:
        saved = load_bundle(spark, bundles, model_id)
        models, scalers = saved.model, saved.scaler
    else:
        models, scalers = _saved(spark, data_dir)
    return score_saved(rows, models, scalers, model_id, threshold, keep=["id", "label"])


def evaluate_model(
    spark: SparkSession,
    data_dir: str,
    model_id: int = PRODUCTION_MODEL,
    threshold: float = DEFAULT_THRESHOLD,
    sample_size: int = 50,
    out_dir: str | None = None,
    bundles: str | None = None,
) -> DataFrame:
    """Confusion counts, rates, loss and quality flags of a saved model at a threshold.

    The model's layer widths are validated before scoring; the metrics row and a
    sample report of the first rows by id are written under ``out_dir``.  The model
    comes from the folder ``bundles`` of saved bundles, or else from the tables.
    """
    out_dir = out_dir or run_folder(spark, "evaluate")
    scored = _labelled_scored(spark, data_dir, model_id, threshold, bundles).withColumn("model_id", F.lit(model_id))
    scored.write.mode("errorifexists").parquet(f"{out_dir}/scored")
    scored = spark.read.parquet(f"{out_dir}/scored")
    ok = scored.where(F.col("score").isNotNull())
    m = ev.quality_flags(ev.metrics(ok, threshold=threshold))
    skipped = scored.groupBy("model_id").agg(F.count_if(F.col("score").isNull()).alias("skipped"))
    out = m.join(skipped, "model_id", "right").select(
        F.col("model_id").cast("int"),
        F.lit(float(threshold)).alias("threshold"),
        F.coalesce("rows", F.lit(0)).cast("long").alias("n"),
        "skipped", "tp", "fp", "fn", "tn", "accuracy", "loss",
        "sensitivity", "specificity", "precision", "npv", "low_sensitivity", "too_many_fn",
    )
    out.write.mode("errorifexists").parquet(f"{out_dir}/metrics")
    ev.sample_report(ev.label_outcomes(ok, threshold), sample_size).write.mode("errorifexists").parquet(f"{out_dir}/sample")
    return spark.read.parquet(f"{out_dir}/metrics")


def tune_threshold(
    spark: SparkSession,
    data_dir: str,
    model_id: int = PRODUCTION_MODEL,
    thresholds=None,
    sample_size: int = 50,
    out_dir: str | None = None,
    bundles: str | None = None,
) -> DataFrame:
    """Sweep candidate thresholds on one scoring pass, choose the best and evaluate at it.

    The model comes from the folder ``bundles`` of saved bundles, or else from the tables.
    """
    ths = list(thresholds or DEFAULT_THRESHOLDS)
    out_dir = out_dir or run_folder(spark, "tune")
    scored = _labelled_scored(spark, data_dir, model_id, DEFAULT_THRESHOLD, bundles).withColumn("model_id", F.lit(model_id))
    scored.write.mode("errorifexists").parquet(f"{out_dir}/scored")
    ok = spark.read.parquet(f"{out_dir}/scored").where(F.col("score").isNotNull())
    spare = [] if ev.FALLBACK_THRESHOLD in ths else [ev.FALLBACK_THRESHOLD]
    sw = ev.sweep(ok, ths + spare)
    fallback = (ths + spare).index(ev.FALLBACK_THRESHOLD)
    listed = F.col("position") < len(ths)
    rank = F.when(listed & (F.col("objective") > 0), F.struct(F.col("objective"), -F.col("position")))
    top = F.max(rank).over(Window.partitionBy("model_id"))
    marked = sw.withColumn("_top", top).withColumn(
        "chosen", F.when(F.col("_top").isNull(), F.col("position") == fallback).otherwise(F.coalesce(rank == F.col("_top"), F.lit(False)))
    )
    out = marked.where(listed | F.col("_top").isNull()).select(
        F.col("model_id").cast("int"),
        F.when(listed, F.col("position")).cast("int").alias("position"),
        "threshold", "tp", "fp", "fn", "tn", "sensitivity", "specificity", "precision", "npv", "objective", "chosen",
    )
    out.write.mode("errorifexists").parquet(f"{out_dir}/sweep")
    out = spark.read.parquet(f"{out_dir}/sweep")
    chosen = out.where("chosen").select("threshold").first()
    t = float(chosen[0]) if chosen else ev.FALLBACK_THRESHOLD
    ev.quality_flags(ev.metrics(ok, threshold=t)).withColumn("threshold", F.lit(t)).write.mode("errorifexists").parquet(
        f"{out_dir}/evaluation"
    )
    ev.sample_report(ev.label_outcomes(ok, t), sample_size).write.mode("errorifexists").parquet(f"{out_dir}/sample")
    return out


def score_batch(
    spark: SparkSession,
    data_dir: str,
    model_id: int = PRODUCTION_MODEL,
    threshold: float = DEFAULT_THRESHOLD,
    out_dir: str | None = None,
) -> DataFrame:
    """Score each arrived record (earliest delivery) with a saved model; write the scored table."""
    out_dir = out_dir or run_folder(spark, "score_batch")
    recs = earliest_deliveries(read_table(spark, data_dir, "arrivals"))
    s = score_saved(recs, *_saved(spark, data_dir), model_id, threshold, keep=["id", "received_at"])
    s.select("id", "received_at", "score", "prediction").write.mode("errorifexists").parquet(f"{out_dir}/scored")
    return spark.read.parquet(f"{out_dir}/scored")


def positive_rate_by_site(
    spark: SparkSession, data_dir: str, model_id: int = PRODUCTION_MODEL, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Per site: arrived records, how many were scorable, and the share flagged positive."""
    recs = earliest_deliveries(read_table(spark, data_dir, "arrivals"))
    s = score_saved(recs, *_saved(spark, data_dir), model_id, threshold, keep=["id", "site"])
    g = s.groupBy("site").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("score").isNotNull()).alias("scored"),
        F.count_if(F.col("prediction") == 1).alias("positives"),
    )
    return g.withColumn("positive_rate", F.try_divide(F.col("positives").cast("double"), F.col("scored").cast("double")))


def score_drift_by_site(
    spark: SparkSession, data_dir: str, model_id: int = PRODUCTION_MODEL, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Per sending site and UTC month of measurement: scored arrivals, mean production score
    and positive share, to tell drifting inputs at one site from a change in case mix."""
    recs = earliest_deliveries(read_table(spark, data_dir, "arrivals"))
    s = score_saved(recs, *_saved(spark, data_dir), model_id, threshold, keep=["id", "site", "measured_at"])
    utc = F.convert_timezone(None, F.lit("UTC"), F.col("measured_at"))
    g = s.where(F.col("score").isNotNull()).groupBy("site", F.to_date(F.date_trunc("month", utc)).alias("month")).agg(
        F.count(F.lit(1)).alias("scored"),
        F.avg("score").alias("mean_score"),
        F.avg(F.col("prediction").cast("double")).alias("positive_share"),
    )
    return g.select("site", "month", "scored", "mean_score", "positive_share")


def gradient_sums(
    spark: SparkSession, data_dir: str, model_id: int = PRODUCTION_MODEL, class_weight: float = CLASS_WEIGHT
) -> DataFrame:
    """Summed class-weighted cross-entropy gradients of a saved model over the clean records.

    Each task sums the gradients of its rows with vectorised back-propagation
    and emits one row per parameter; Spark adds the partial sums.
    """
    clean = records.clean_rows(read_table(spark, data_dir, "specimens"), FEATURES)
    net, scaler = load_bundles(*_saved(spark, data_dir), [model_id])[model_id]
    return summed_gradients(clean, net, scaler, class_weight)


def summed_gradients(clean: DataFrame, net: Network, scaler, class_weight: float = CLASS_WEIGHT, features=None) -> DataFrame:
    features = list(features) if features is not None else list(scaler.features)
    lo = np.array(scaler.mins, dtype=np.float64)
    hi = np.array(scaler.maxs, dtype=np.float64)

    def partial(batches):
        gw = [np.zeros_like(w) for w in net.weights]
        gb = [np.zeros_like(b) for b in net.biases]
        seen = False
        for batch in batches:
            if batch.num_rows == 0:
                continue
            seen = True
            x = np.column_stack([batch.column(f).to_numpy(zero_copy_only=False) for f in features]).astype(np.float64)
            y = batch.column("label").to_numpy(zero_copy_only=False).astype(np.int64)
            w = np.where(y == 1, class_weight, 1.0)
            g_w, g_b, _ = batch_gradients(net, scale_matrix(x, lo, hi), y, w)
            for j in range(len(gw)):
                gw[j] += g_w[j]
                gb[j] += g_b[j]
        if not seen:
            return
        layer, unit, k, g = [], [], [], []
        for j, (W, B) in enumerate(zip(gw, gb)):
            fan_in, fan_out = W.shape
            for u in range(fan_out):
                layer += [j] * (fan_in + 1)
                unit += [u] * (fan_in + 1)
                k += list(range(fan_in)) + [-1]
                g += list(W[:, u]) + [B[u]]
        yield pa.RecordBatch.from_arrays(
            [pa.array(layer, pa.int32()), pa.array(unit, pa.int32()), pa.array(k, pa.int32()), pa.array(g, pa.float64())],
            names=["layer", "unit", "k", "g"],
        )

    ship_package(clean.sparkSession)
    parts = clean.select(F.col("label").cast("int"), *features).mapInArrow(partial, "layer int, unit int, k int, g double")
    sums = parts.groupBy("layer", "unit", "k").agg(F.sum("g").alias("g"))
    per = sums.groupBy("layer", "unit").agg(F.array_sort(F.collect_list(F.struct("k", "g"))).alias("e"))
    return per.select(
        "layer",
        "unit",
        F.transform(F.filter("e", lambda x: x["k"] >= 0), lambda x: x["g"]).alias("grad_weights"),
        F.element_at(F.filter("e", lambda x: x["k"] < 0), 1)["g"].alias("grad_bias"),
    )


def scaled_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per saved scaler: min and max of all arrived feature values after scaling, and cells out of [0, 1].

    Scaling is monotonic, so the scaled extremes are the scaled raw extremes:
    one pass computes the raw min and max per feature and, per scaler, the
    count of numbers below its min or above its max.
    """
    arr = read_table(spark, data_dir, "arrivals")
    scalers = scalers_of(read_table(spark, data_dir, "scalers"))
    aggs = []
    for f in FEATURES:
        v = F.when(is_number(f), F.col(f))
        aggs += [F.min(v).alias(f"lo_{f}"), F.max(v).alias(f"hi_{f}")]
    outs = []
    for mid, sc in sorted(scalers.items()):
        terms = [
            F.count_if(is_number(f) & ((F.col(f) < F.lit(lo)) | (F.col(f) > F.lit(hi))))
            for f, lo, hi in zip(FEATURES, sc.mins, sc.maxs)
            if hi != lo
        ]
        aggs.append(sum(terms, F.lit(0)).alias(f"out_{mid}"))
        outs.append(mid)
    one = arr.agg(*aggs)
    entries = []
    for mid in outs:
        sc = scalers[mid]
        los = [minmax(F.col(f"lo_{f}"), lo, hi) for f, lo, hi in zip(FEATURES, sc.mins, sc.maxs)]
        his = [minmax(F.col(f"hi_{f}"), lo, hi) for f, lo, hi in zip(FEATURES, sc.mins, sc.maxs)]
        entries.append(
            F.struct(
                F.lit(mid).cast("int").alias("model_id"), F.least(*los).alias("min_scaled"),
                F.greatest(*his).alias("max_scaled"), F.col(f"out_{mid}").cast("long").alias("out_of_range"),
            )
        )
    return one.select(F.inline(F.array(*entries)))


def arrivals_out_of_range(spark: SparkSession, data_dir: str, model_id: int = PRODUCTION_MODEL) -> DataFrame:
    """Arrived records with features outside the production scaler's fitted range."""
    recs = earliest_deliveries(read_table(spark, data_dir, "arrivals"))
    sc = scalers_of(read_table(spark, data_dir, "scalers"), [model_id])[model_id]
    marks = F.array(
        *[
            F.when(is_number(f) & ((F.col(f) < F.lit(lo)) | (F.col(f) > F.lit(hi))), F.lit(i))
            for i, (f, lo, hi) in enumerate(zip(FEATURES, sc.mins, sc.maxs))
        ]
    )
    out = recs.select("id", "site", "measured_at", F.filter(marks, lambda x: x.isNotNull()).alias("positions"))
    return out.where(F.size("positions") > 0).withColumn("n_out", F.size("positions").cast("int"))


def feature_drift(spark: SparkSession, data_dir: str, model_id: int = PRODUCTION_MODEL) -> DataFrame:
    """Per calendar month of measurement and feature: mean scaled value and share out of range.

    Aggregates per month first (three sums per feature) and unpivots the
    small result, so rows are never multiplied by the number of features.
    """
    recs = earliest_deliveries(read_table(spark, data_dir, "arrivals"))
    sc = scalers_of(read_table(spark, data_dir, "scalers"), [model_id])[model_id]
    utc = F.convert_timezone(None, F.lit("UTC"), F.col("measured_at"))
    month = F.to_date(F.date_trunc("month", utc)).alias("month")
    aggs = []
    for i, (f, lo, hi) in enumerate(zip(FEATURES, sc.mins, sc.maxs)):
        x = minmax(F.col(f), lo, hi)
        aggs += [
            F.count(x).alias(f"n_{i}"),
            F.avg(x).alias(f"m_{i}"),
            F.count_if((x < 0) | (x > 1)).alias(f"o_{i}"),
        ]
    g = recs.groupBy(month).agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(i).alias("pos"), F.col(f"n_{i}").alias("n"), F.col(f"m_{i}").alias("mean_scaled"),
                F.try_divide(F.col(f"o_{i}").cast("double"), F.col(f"n_{i}").cast("double")).alias("out_share"),
            )
            for i in range(len(FEATURES))
        ]
    )
    return g.select("month", F.inline(entries)).where(F.col("n") > 0)


def save_model(
    spark: SparkSession, data_dir: str, model_id: int = PRODUCTION_MODEL, threshold: float = DEFAULT_THRESHOLD,
    root: str | None = None,
) -> DataFrame:
    """Persist a model with its scaler and threshold as a bundle, then read the model table back."""
    root = root or run_folder(spark, "bundles")
    models = read_table(spark, data_dir, "models").where(F.col("model_id") == model_id).drop("model_id")
    scalers = read_table(spark, data_dir, "scalers").where(F.col("model_id") == model_id).drop("model_id")
    save_bundle(spark, root, model_id, models, scalers, threshold)
    b = load_bundle(spark, root, model_id)
    return b.model.select(F.col("model_id").cast("int"), "layer", "unit", "weights", "bias")


def init_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """A seeded He-initialised network per configured training run, built on executors.

    Input width is the number of feature columns of the labelled table; hidden
    sizes and seed come from each run's configuration; two outputs.
    """
    width = len([c for c in read_table(spark, data_dir, "specimens").columns if c.startswith("feature_")])
    runs = read_table(spark, data_dir, "train_runs").select("run_id", "hidden_dims", "random_seed")
    return initialise(runs, width)


#: Parameters of new networks that a task holds at a time, unless a single network has more.
HELD_PARAMS = 500_000


def initial_rows(frames, width: int, outputs: int):
    """Frames of the units of one new network per run, a bounded number of networks in each."""
    columns, rows, held = ["run_id", "layer", "unit", "weights", "bias"], [], 0
    for pdf in frames:
        for run_id, dims, seed in zip(pdf["run_id"], pdf["hidden_dims"], pdf["random_seed"]):
            net = he_init([width] + [int(d) for d in dims] + [outputs], int(seed))
            if rows and held + net.n_params > HELD_PARAMS:
                yield pd.DataFrame(rows, columns=columns)
                rows, held = [], 0
            rows += [(int(run_id), *r) for r in net.rows()]
            held += net.n_params
    if rows:
        yield pd.DataFrame(rows, columns=columns)


def initialise(runs: DataFrame, width: int = N_FEATURES, outputs: int = 2) -> DataFrame:
    ship_package(runs.sparkSession)
    return runs.mapInPandas(lambda frames: initial_rows(frames, width, outputs), "run_id long, layer int, unit int, weights array<double>, bias double")


# Reference SQL (DuckDB) over the same tables, used by the tests.

LOAD_MODEL_SQL = """
WITH per AS (
  SELECT model_id, layer, count(*) AS fan_out, max(len(weights)) AS fan_in, min(len(weights)) AS min_in,
    min(unit) AS u_lo, max(unit) AS u_hi, count(DISTINCT unit) AS u_n
  FROM models GROUP BY model_id, layer
), w AS (
  SELECT *, lag(fan_out) OVER (PARTITION BY model_id ORDER BY layer) AS prev_out,
    max(layer) OVER (PARTITION BY model_id) AS last_layer, min(layer) OVER (PARTITION BY model_id) AS first_layer,
    count(*) OVER (PARTITION BY model_id) AS n_layers
  FROM per
), ok AS (
  SELECT *, (fan_in = min_in AND (prev_out IS NULL OR prev_out = fan_in) AND u_lo = 0 AND u_hi = fan_out - 1
    AND u_n = fan_out AND (layer <> last_layer OR fan_out = 2) AND first_layer = 0
    AND last_layer - first_layer + 1 = n_layers) AS layer_ok
  FROM w
)
SELECT model_id, layer, fan_in::INT AS fan_in, fan_out::INT AS fan_out,
  CASE WHEN layer = last_layer THEN 'softmax' ELSE 'relu' END AS activation,
  (fan_out * (fan_in + 1))::BIGINT AS params, bool_and(layer_ok) OVER (PARTITION BY model_id) AS valid
FROM ok
"""

_F = FEATURES


def _scaled_sql(f: str, i: int) -> str:
    return (
        f"CASE WHEN {f} IS NULL OR isnan({f}) THEN NULL WHEN s.hi{i} = s.lo{i} THEN 0.0 "
        f"ELSE ({f} - s.lo{i}) / (s.hi{i} - s.lo{i}) END"
    )


_SCALER_WIDE = "SELECT model_id, " + ", ".join(
    f"max(CASE WHEN pos = {i} THEN min END) AS lo{i}, max(CASE WHEN pos = {i} THEN max END) AS hi{i}" for i in range(N_FEATURES)
) + " FROM scalers GROUP BY model_id"

SCALED_RANGE_SQL = f"""
WITH s AS ({_SCALER_WIDE}),
cells AS (
  SELECT s.model_id, unnest([{", ".join(_scaled_sql(f, i) for i, f in enumerate(_F))}]) AS x
  FROM arrivals a, s
)
SELECT model_id::INT AS model_id, min(x) AS min_scaled, max(x) AS max_scaled,
  count(*) FILTER (WHERE x < 0 OR x > 1)::BIGINT AS out_of_range
FROM cells GROUP BY model_id
"""

_EARLIEST = """
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY received_at) AS rn FROM arrivals) WHERE rn = 1
"""

ARRIVALS_OUT_OF_RANGE_SQL = f"""
WITH s AS ({_SCALER_WIDE}), r AS ({_EARLIEST}),
p AS (
  SELECT r.id, r.site, r.measured_at, list_filter([{", ".join(
    f"CASE WHEN {f} IS NOT NULL AND NOT isnan({f}) AND ({f} < s.lo{i} OR {f} > s.hi{i}) THEN {i} END"
    for i, f in enumerate(_F))}], lambda x: x IS NOT NULL)::INT[] AS positions
  FROM r, s WHERE s.model_id = 1
)
SELECT id, site, measured_at, positions, len(positions)::INT AS n_out FROM p WHERE len(positions) > 0
"""

FEATURE_DRIFT_SQL = f"""
WITH s AS ({_SCALER_WIDE}), r AS ({_EARLIEST}),
cells AS (
  SELECT date_trunc('month', r.measured_at AT TIME ZONE 'UTC')::DATE AS month,
    unnest(range(0, {N_FEATURES})) AS pos,
    unnest([{", ".join(_scaled_sql(f, i) for i, f in enumerate(_F))}]) AS x
  FROM r, s WHERE s.model_id = 1
)
SELECT month, pos::INT AS pos, count(x)::BIGINT AS n, avg(x) AS mean_scaled,
  (count(*) FILTER (WHERE x < 0 OR x > 1) / count(x))::DOUBLE AS out_share
FROM cells GROUP BY month, pos HAVING count(x) > 0
"""


def _forward_sql(rows: str, models_where: str = "TRUE", max_depth: int = 6) -> str:
    """CTEs computing (rid, model_id, p0, p1) for scorable rows of ``rows`` (rid, features ...).

    Each layer is a join of activations with unnested weight entries and a sum
    per (row, unit); a model leaves through a softmax at its own last layer.
    """
    feats = ", ".join(_F)
    numbers = " AND ".join(f"({f} IS NOT NULL AND NOT isnan({f}))" for f in _F)
    parts = [
        f"r AS MATERIALIZED ({rows})",
        f"m AS (SELECT model_id, max(layer) AS last_layer FROM models WHERE {models_where} GROUP BY model_id)",
        "w AS (SELECT model_id, layer, unit, bias, unnest(range(len(weights))) AS k, unnest(weights) AS wt FROM models)",
        f"v AS (SELECT rid, unnest(range({N_FEATURES})) AS k, unnest([{feats}]) AS x FROM r WHERE {numbers})",
        "a0 AS (SELECT v.rid, m.model_id, v.k, CASE WHEN s.max = s.min THEN 0.0 ELSE (v.x - s.min) / (s.max - s.min) END AS a "
        "FROM v JOIN scalers s ON s.pos = v.k JOIN m ON m.model_id = s.model_id)",
    ]
    for layer in range(max_depth):
        parts.append(
            f"z{layer} AS (SELECT a.rid, a.model_id, w.unit, any_value(w.bias) + sum(a.a * w.wt) AS z "
            f"FROM a{layer} a JOIN w ON w.model_id = a.model_id AND w.layer = {layer} AND w.k = a.k "
            f"GROUP BY a.rid, a.model_id, w.unit)"
        )
        parts.append(
            f"a{layer + 1} AS (SELECT z.rid, z.model_id, z.unit AS k, greatest(z.z, 0.0) AS a FROM z{layer} z "
            f"JOIN m ON m.model_id = z.model_id WHERE m.last_layer > {layer})"
        )
    outs = " UNION ALL ".join(
        f"SELECT z.* FROM z{layer} z JOIN m ON m.model_id = z.model_id WHERE m.last_layer = {layer}" for layer in range(max_depth)
    )
    parts.append(f"zo AS ({outs})")
    parts.append(
        "zz AS (SELECT rid, model_id, max(z) FILTER (WHERE unit = 0) AS z0, max(z) FILTER (WHERE unit = 1) AS z1 "
        "FROM zo GROUP BY rid, model_id)"
    )
    parts.append(
        "p AS (SELECT rid, model_id, exp(z0 - greatest(z0, z1)) / (exp(z0 - greatest(z0, z1)) + exp(z1 - greatest(z0, z1))) AS p0, "
        "exp(z1 - greatest(z0, z1)) / (exp(z0 - greatest(z0, z1)) + exp(z1 - greatest(z0, z1))) AS p1 FROM zz)"
    )
    return "WITH " + ",\n".join(parts) + "\n"


_ALL_SPEC = "row_number() OVER () AS rid, *"

PREDICT_PROBA_SQL = _forward_sql(f"SELECT {_ALL_SPEC} FROM specimens") + """
SELECT r.id, m.model_id::INT AS model_id, p.p0, p.p1
FROM r CROSS JOIN m LEFT JOIN p ON p.rid = r.rid AND p.model_id = m.model_id
"""

PREDICT_CLASS_SQL = _forward_sql(f"SELECT {_ALL_SPEC} FROM specimens") + """
SELECT r.id, m.model_id::INT AS model_id, CASE WHEN p.p1 IS NULL THEN NULL WHEN p.p1 > p.p0 THEN 1 ELSE 0 END::INT AS predicted_class
FROM r CROSS JOIN m LEFT JOIN p ON p.rid = r.rid AND p.model_id = m.model_id
"""


def _clean_rows_sql() -> str:
    from dxspark.plans.specimens import CLEAN_ROWS_SQL

    return f"SELECT row_number() OVER () AS rid, * FROM ({CLEAN_ROWS_SQL})"


VALIDATE_MODEL_SQL = _forward_sql(_clean_rows_sql()) + """
SELECT p.model_id::INT AS model_id, count(*)::BIGINT AS rows,
  avg(-ln(least(greatest(CASE WHEN r.label = 1 THEN p.p1 ELSE p.p0 END, 1e-15::DOUBLE), 1 - 1e-15::DOUBLE))) AS val_loss,
  avg(CASE WHEN (CASE WHEN p.p1 > p.p0 THEN 1 ELSE 0 END) = r.label THEN 1.0 ELSE 0.0 END)::DOUBLE AS val_acc
FROM p JOIN r USING (rid) GROUP BY p.model_id
"""

_LABELLED_DISTINCT = (
    "SELECT row_number() OVER () AS rid, * FROM (SELECT DISTINCT * FROM specimens "
    "WHERE diagnosis = 'B' OR diagnosis = 'M')"
)

EVALUATE_MODEL_SQL = _forward_sql(_LABELLED_DISTINCT, "model_id = 1") + """
, s AS (
  SELECT r.rid, CASE WHEN r.diagnosis = 'M' THEN 1 ELSE 0 END AS label, p.p1 AS score,
    CASE WHEN p.p1 > 0.4::DOUBLE THEN 1 ELSE 0 END AS pred
  FROM r LEFT JOIN p ON p.rid = r.rid
), c AS (
  SELECT count(*) FILTER (WHERE score IS NOT NULL) AS n, count(*) FILTER (WHERE score IS NULL) AS skipped,
    count(*) FILTER (WHERE score IS NOT NULL AND pred = 1 AND label = 1) AS tp,
    count(*) FILTER (WHERE score IS NOT NULL AND pred = 1 AND label = 0) AS fp,
    count(*) FILTER (WHERE score IS NOT NULL AND pred = 0 AND label = 1) AS fn,
    count(*) FILTER (WHERE score IS NOT NULL AND pred = 0 AND label = 0) AS tn,
    avg(-ln(least(greatest(CASE WHEN label = 1 THEN score ELSE 1 - score END, 1e-15::DOUBLE), 1 - 1e-15::DOUBLE)))
      FILTER (WHERE score IS NOT NULL) AS loss
  FROM s
)
SELECT 1 AS model_id, 0.4::DOUBLE AS threshold, n::BIGINT AS n, skipped::BIGINT AS skipped, tp::BIGINT AS tp,
  fp::BIGINT AS fp, fn::BIGINT AS fn, tn::BIGINT AS tn, coalesce((tp + tn) / nullif(n, 0), 0.0)::DOUBLE AS accuracy, loss,
  coalesce(tp / nullif(tp + fn, 0), 0.0)::DOUBLE AS sensitivity, coalesce(tn / nullif(tn + fp, 0), 0.0)::DOUBLE AS specificity,
  coalesce(tp / nullif(tp + fp, 0), 0.0)::DOUBLE AS precision, coalesce(tn / nullif(tn + fn, 0), 0.0)::DOUBLE AS npv,
  coalesce(tp / nullif(tp + fn, 0), 0.0) < 0.8 AS low_sensitivity, fn > 5 AS too_many_fn
FROM c
"""

_EARLIEST_ROWS = (
    "SELECT row_number() OVER () AS rid, * FROM (SELECT * FROM (SELECT *, row_number() OVER "
    "(PARTITION BY id ORDER BY received_at) AS rn_ FROM arrivals) WHERE rn_ = 1)"
)

SCORE_BATCH_SQL = _forward_sql(_EARLIEST_ROWS, "model_id = 1") + """
SELECT r.id, r.received_at, p.p1 AS score, CASE WHEN p.p1 IS NULL THEN NULL WHEN p.p1 > 0.4::DOUBLE THEN 1 ELSE 0 END::INT AS prediction
FROM r LEFT JOIN p ON p.rid = r.rid
"""

POSITIVE_RATE_BY_SITE_SQL = _forward_sql(_EARLIEST_ROWS, "model_id = 1") + """
SELECT r.site, count(*)::BIGINT AS records, count(p.p1)::BIGINT AS scored,
  count(*) FILTER (WHERE p.p1 > 0.4::DOUBLE)::BIGINT AS positives,
  (count(*) FILTER (WHERE p.p1 > 0.4::DOUBLE) / nullif(count(p.p1), 0))::DOUBLE AS positive_rate
FROM r LEFT JOIN p ON p.rid = r.rid GROUP BY r.site
"""

TUNE_THRESHOLD_SQL = _forward_sql(_LABELLED_DISTINCT, "model_id = 1") + """
, s AS (SELECT CASE WHEN r.diagnosis = 'M' THEN 1 ELSE 0 END AS label, p.p1 AS score FROM r JOIN p ON p.rid = r.rid),
th AS (SELECT * FROM (VALUES (0, 0.3::DOUBLE), (1, 0.4::DOUBLE), (2, 0.5::DOUBLE), (3, 0.6::DOUBLE), (4, 0.7::DOUBLE)) t(position, threshold)),
sw AS (
  SELECT th.position, th.threshold,
    count(*) FILTER (WHERE s.score > th.threshold AND s.label = 1) AS tp,
    count(*) FILTER (WHERE s.score > th.threshold AND s.label = 0) AS fp,
    count(*) FILTER (WHERE NOT (s.score > th.threshold) AND s.label = 1) AS fn,
    count(*) FILTER (WHERE NOT (s.score > th.threshold) AND s.label = 0) AS tn
  FROM s, th GROUP BY th.position, th.threshold
), sr AS (
  SELECT *, coalesce(tp / nullif(tp + fn, 0), 0.0)::DOUBLE AS sensitivity, coalesce(tn / nullif(tn + fp, 0), 0.0)::DOUBLE AS specificity,
    coalesce(tp / nullif(tp + fp, 0), 0.0)::DOUBLE AS precision, coalesce(tn / nullif(tn + fn, 0), 0.0)::DOUBLE AS npv FROM sw
), so AS (SELECT *, 0.7::DOUBLE * sensitivity + 0.3::DOUBLE * specificity AS objective FROM sr),
best AS (SELECT position FROM so WHERE objective > 0 ORDER BY objective DESC, position LIMIT 1)
SELECT 1 AS model_id, position::INT AS position, threshold, tp::BIGINT AS tp, fp::BIGINT AS fp, fn::BIGINT AS fn,
  tn::BIGINT AS tn, sensitivity, specificity, precision, npv, objective,
  coalesce(position = (SELECT position FROM best), false) AS chosen
FROM so
"""

SAVE_MODEL_SQL = "SELECT model_id, layer, unit, weights, bias FROM models WHERE model_id = 1"


def _gradient_sql(max_depth: int = 6) -> str:
    """Summed class-weighted cross-entropy gradients of model 1 over the clean records, as SQL."""
    parts = []
    for layer in range(max_depth - 1, -1, -1):
        top = (
            f"SELECT p.rid, p.model_id, u.unit, (CASE WHEN r.label = 1 THEN 2.0 ELSE 1.0 END) * "
            f"((CASE WHEN u.unit = 0 THEN p.p0 ELSE p.p1 END) - (CASE WHEN u.unit = r.label THEN 1.0 ELSE 0.0 END)) AS d "
            f"FROM p JOIN r ON r.rid = p.rid JOIN m ON m.model_id = p.model_id, (VALUES (0), (1)) u(unit) "
            f"WHERE m.last_layer = {layer}"
        )
        if layer < max_depth - 1:
            down = (
                f"SELECT e.rid, e.model_id, e.unit, CASE WHEN z.z > 0 THEN e.e ELSE 0.0 END AS d FROM ("
                f"SELECT d.rid, d.model_id, w.k AS unit, sum(w.wt * d.d) AS e FROM d{layer + 1} d "
                f"JOIN w ON w.model_id = d.model_id AND w.layer = {layer + 1} AND w.unit = d.unit "
                f"GROUP BY d.rid, d.model_id, w.k) e "
                f"JOIN z{layer} z ON z.rid = e.rid AND z.model_id = e.model_id AND z.unit = e.unit"
            )
            parts.append(f"d{layer} AS ({top} UNION ALL {down})")
        else:
            parts.append(f"d{layer} AS ({top})")
    grads = " UNION ALL ".join(
        f"SELECT {layer} AS layer, d.unit, a.k, sum(a.a * d.d) AS g FROM a{layer} a "
        f"JOIN d{layer} d ON d.rid = a.rid AND d.model_id = a.model_id GROUP BY d.unit, a.k"
        for layer in range(max_depth)
    )
    biases = " UNION ALL ".join(
        f"SELECT {layer} AS layer, unit, sum(d) AS g FROM d{layer} GROUP BY unit" for layer in range(max_depth)
    )
    parts.append(f"gw AS ({grads})")
    parts.append(f"gb AS ({biases})")
    return (
        _forward_sql(_clean_rows_sql(), "model_id = 1", max_depth)
        + ", "
        + ",\n".join(parts)
        + """
SELECT gw.layer::INT AS layer, gw.unit::INT AS unit, list(gw.g ORDER BY gw.k) AS grad_weights, any_value(gb.g) AS grad_bias
FROM gw JOIN gb ON gb.layer = gw.layer AND gb.unit = gw.unit GROUP BY gw.layer, gw.unit
"""
    )


GRADIENT_SUMS_SQL = _gradient_sql()

SCORE_DRIFT_BY_SITE_SQL = _forward_sql(_EARLIEST_ROWS, "model_id = 1") + """
SELECT r.site, date_trunc('month', r.measured_at AT TIME ZONE 'UTC')::DATE AS month, count(*)::BIGINT AS scored, avg(p.p1) AS mean_score,
  avg(CASE WHEN p.p1 > 0.4::DOUBLE THEN 1.0 ELSE 0.0 END)::DOUBLE AS positive_share
FROM r JOIN p ON p.rid = r.rid GROUP BY r.site, date_trunc('month', r.measured_at AT TIME ZONE 'UTC')::DATE
"""
