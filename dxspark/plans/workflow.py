"""The end-to-end workflow: prepare, train, tune and evaluate.

Each job writes its tables under a new run folder of the shared checkpoint
directory and returns what it reports.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dxspark.functions.features import feature_vector
from dxspark.operators import evaluation as ev
from dxspark.operators.early_stopping import StoppingRules
from dxspark.operators.halving import halve
from dxspark.operators.network import Network
from dxspark.operators.prepare import Prepared, prepare_records
from dxspark.operators.scaling import Scaler
from dxspark.operators.scoring import load_bundles, probabilities_long
from dxspark.operators.split import TRAIN, VALID
from dxspark.operators.training import FitConfig, fit, fit_many, history_frame, run_epoch, training_rows, epoch_order
from dxspark.schema import DEFAULT_THRESHOLD, DEFAULT_THRESHOLDS, N_FEATURES, feature_names
from dxspark.session import run_folder, ship_package
from dxspark.sources.bundle import Bundle, load_bundle, save_bundle
from dxspark.sources.fs import exists
from dxspark.sources.raw_csv import read_raw
from dxspark.sources.splits import as_vectors, read_split, split_counts, write_splits
from dxspark.sources.tables import read_table

FEATURES = feature_names()


def _prepare(spark: SparkSession, data_dir: str, job: str, fit_on: str = "all", out_dir: str | None = None) -> Prepared:
    out = out_dir or run_folder(spark, job)
    return prepare_records(read_table(spark, data_dir, "specimens"), out, FEATURES, fit_on=fit_on)


def prepare_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records to the prepared table: id, label, split and the scaled features."""
    p = _prepare(spark, data_dir, "prepare")
    return p.table(spark).select("id", "label", "split", *FEATURES)


def prepare_csv(
    spark: SparkSession,
    data_dir: str,
    files: str = "*.csv",
    n_features: int = N_FEATURES,
    test_size: float = 0.2,
    seed: int = 42,
    out_dir: str | None = None,
) -> DataFrame:
    """Raw CSV files without a header in ``data_dir`` to the prepared table, as `prepare_dataset` makes it.

    Each line holds an id, a diagnosis and ``n_features`` measurements.
    ``test_size`` is the share of rows for validation.
    """
    features = feature_names(n_features)
    raw = read_raw(spark, f"{data_dir.rstrip('/')}/{files}", n_features)
    p = prepare_records(raw, out_dir or run_folder(spark, "prepare_csv"), features, test_size, seed)
    return p.table(spark).select("id", "label", "split", *features)


def read_prepared(spark: SparkSession, data_dir: str, split: str = TRAIN) -> DataFrame:
    """One prepared split read back as id, label and the feature vector."""
    p = _prepare(spark, data_dir, "prepare")
    return as_vectors(read_split(spark, p.path, split), FEATURES)


def write_splits_job(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Write the prepared rows partitioned by split and report the rows read back per split."""
    p = _prepare(spark, data_dir, "prepare")
    rows = p.table(spark)
    target = f"{p.out_dir}/splits_{fmt}"
    write_splits(rows, target, fmt)
    return split_counts(spark, target, fmt)


def fit_minmax_train_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both splits scaled with the scaler fitted on the training split only, so
    validation rows do not leak into it: id, label, split and the feature vector."""
    p = _prepare(spark, data_dir, "prepare_train_fit", fit_on="train")
    t = p.table(spark)
    return t.select("id", F.col("label").cast("int").alias("label"), "split", feature_vector(FEATURES).alias("features"))


def _rows(spark: SparkSession, p: Prepared):
    t = p.table(spark)
    train = as_vectors(t.where(F.col("split") == TRAIN), p.features)
    valid = as_vectors(t.where(F.col("split") == VALID), p.features)
    return training_rows(train, valid)


def _save_result(spark: SparkSession, p: Prepared, net: Network, threshold: float, model_id: int = 0) -> Bundle:
    save_bundle(spark, f"{p.out_dir}/bundles", model_id, net.to_df(spark), p.scaler.to_df(spark), threshold)
    return load_bundle(spark, f"{p.out_dir}/bundles", model_id)


def _config(epochs: int, early_stopping: bool, settings: dict) -> FitConfig:
    """Training settings by name; ``rules`` may be a mapping of stopping settings."""
    rules = settings.get("rules")
    if isinstance(rules, Mapping):
        settings = {**settings, "rules": StoppingRules.of(**rules)}
    return FitConfig(epochs=epochs, early_stopping=early_stopping, **settings)


def _train(spark: SparkSession, p: Prepared, config: FitConfig, resume: bool = False, **kw) -> DataFrame:
    """Train on a prepared table, save history and bundle 0 in its folder, and return the history."""
    if not resume:
        spark.createDataFrame([(json.dumps(asdict(config)),)], "config string").coalesce(1).write.parquet(f"{p.out_dir}/settings")
    data = _rows(spark, p)
    try:
        res = fit(data, config, f"{p.out_dir}/run", resume=resume, **kw)
    finally:
        data.release()
    _save_result(spark, p, res.net, DEFAULT_THRESHOLD)
    history_frame(spark, res).write.mode("errorifexists").parquet(f"{p.out_dir}/history")
    return spark.read.parquet(f"{p.out_dir}/history")


def train_model(spark: SparkSession, data_dir: str, epochs: int = 100, out_dir: str | None = None, **settings) -> DataFrame:
    """Train a class-weighted 30-32-16-2 network for a fixed number of epochs and save it.

    Other ``settings`` are those of `FitConfig`, such as ``hidden_dims``,
    ``learning_rate`` or ``batch_size``.  The model is saved as bundle 0 in
    ``<out_dir>/bundles``, which `evaluate_model` and `tune_threshold` can read.
    If the run is interrupted, `resume_training` finishes it from ``out_dir``.
    """
    config = _config(epochs, False, settings)
    p = _prepare(spark, data_dir, "train", out_dir=out_dir)
    _train(spark, p, config)
    return load_bundle(spark, f"{p.out_dir}/bundles", 0).model.select("layer", "unit", "weights", "bias")


def train_with_early_stopping(
    spark: SparkSession, data_dir: str, epochs: int = 1000, out_dir: str | None = None, **settings
) -> DataFrame:
    """Train with the early-stopping rules, restore the last significantly better epoch,
    and return the per-epoch history with the stop reason and the restored epoch.

    ``out_dir`` and ``settings`` are those of `train_model`; ``rules`` holds stopping settings by name.
    """
    config = _config(epochs, True, settings)
    return _train(spark, _prepare(spark, data_dir, "train_es", out_dir=out_dir), config)


def train_epoch(spark: SparkSession, data_dir: str, model_id: int = 1, epoch: int = 0) -> DataFrame:
    """One SGD pass over the training split from a saved model, scaled with its own scaler.

    Returns the updated model rows with the epoch's weighted training loss
    and the updated model's training accuracy.
    """
    from dxspark.operators import records, scaling
    from dxspark.operators.split import stratified_split
    from dxspark.operators.training import evaluate

    out = run_folder(spark, "train_epoch")
    net, scaler = load_bundles(read_table(spark, data_dir, "models"), read_table(spark, data_dir, "scalers"), [model_id])[model_id]
    records.clean_rows(read_table(spark, data_dir, "specimens"), FEATURES).write.mode("errorifexists").parquet(f"{out}/clean")
    split = stratified_split(spark.read.parquet(f"{out}/clean"))
    split.write.mode("errorifexists").parquet(f"{out}/split")
    s = scaling.apply(spark.read.parquet(f"{out}/split"), scaler, keep=["id", "label", "split"])
    data = training_rows(
        as_vectors(s.where(F.col("split") == TRAIN), FEATURES), as_vectors(s.where(F.col("split") == VALID), FEATURES)
    )
    try:
        new, losses = run_epoch(data, {0: net}, {0: FitConfig()}, epoch)
        figures = evaluate(data, new, {0: FitConfig()})[0]
    finally:
        data.release()
    rows = [(*r, losses[0], figures["train_acc"]) for r in new[0].rows()]
    return spark.createDataFrame(
        rows, "layer int, unit int, weights array<double>, bias double, train_loss double, train_acc double"
    )


def epoch_shuffle(spark: SparkSession, data_dir: str, epochs: int = 2, seed: int = 42) -> DataFrame:
    """The seeded per-epoch visiting order of the training rows within their shards.

    One row per (epoch, training id): its shard and its 1-based position in the
    shard's order for that epoch.  Every epoch has a different order.
    """
    import numpy as np
    import pandas as pd

    p = _prepare(spark, data_dir, "shuffle")
    t = p.table(spark).where(F.col("split") == TRAIN)
    data = training_rows(as_vectors(t, FEATURES), as_vectors(t.limit(0), FEATURES), shard_seed=seed)
    try:
        def order(key, pdf):
            ids = pdf["id"].to_numpy()
            out = []
            for e in range(epochs):
                pos = np.empty(len(ids), dtype=np.int64)
                pos[epoch_order(ids, seed, e)] = np.arange(1, len(ids) + 1)
                out.append(pd.DataFrame({"epoch": e, "shard": key[0], "id": ids, "position": pos}))
            return pd.concat(out)

        ship_package(spark)
        res = data.train.select("shard", "id").groupBy("shard").applyInPandas(
            order, "epoch int, shard int, id long, position long"
        )
        res.write.mode("errorifexists").parquet(f"{p.out_dir}/orders")
    finally:
        data.release()
    return spark.read.parquet(f"{p.out_dir}/orders")


def _sweep_valid(spark: SparkSession, p: Prepared, net: Network, thresholds=None):
    ths = list(thresholds or DEFAULT_THRESHOLDS)
    valid = p.table(spark).where(F.col("split") == VALID)
    identity = Scaler(tuple(p.features), tuple(0.0 for _ in p.features), tuple(1.0 for _ in p.features))
    scored = probabilities_long(valid, {0: (net, identity)}, keep=["id", "label"], features=p.features)
    scored = scored.select("id", "label", F.col("model_id"), F.col("p1").alias("score"))
    scored.write.mode("errorifexists").parquet(f"{p.out_dir}/valid_scored")
    s = spark.read.parquet(f"{p.out_dir}/valid_scored")
    sw = ev.sweep(s, ths)
    best = ev.best_threshold(sw).first()
    return s, sw, float(best["threshold"])


def _train_tune_report(spark: SparkSession, p: Prepared, hidden=(32, 16), epochs: int = 1000) -> DataFrame:
    data = _rows(spark, p)
    try:
        res = fit(data, FitConfig(hidden_dims=tuple(hidden), epochs=epochs, early_stopping=True), f"{p.out_dir}/run")
    finally:
        data.release()
    history_frame(spark, res).write.mode("errorifexists").parquet(f"{p.out_dir}/history")
    s, sw, t = _sweep_valid(spark, p, res.net)
    sw.write.mode("errorifexists").parquet(f"{p.out_dir}/sweep")
    _save_result(spark, p, res.net, t)
    m = ev.metrics(s, threshold=t)
    out = m.select(
        F.lit(t).alias("threshold"), F.col("rows").alias("n"), "tp", "fp", "fn", "tn", "accuracy", "sensitivity", "specificity"
    )
    out.coalesce(1).write.mode("errorifexists").parquet(f"{p.out_dir}/final_metrics")
    return spark.read.parquet(f"{p.out_dir}/final_metrics")


def prepare_train_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare, train with early stopping, tune the threshold on the validation split, report."""
    p = _prepare(spark, data_dir, "workflow")
    return _train_tune_report(spark, p)


def resume_training(spark: SparkSession, data_dir: str, epochs: int = 40, interrupt_at: int = 15, out_dir: str | None = None) -> DataFrame:
    """Finish an interrupted training run from its last saved epoch, as if it had never stopped, and return its history.

    ``out_dir`` is the folder of a run of `train_model` or `train_with_early_stopping`, which
    keeps its own table and settings.  Without it, a new run is interrupted after ``interrupt_at`` epochs and finished.
    """
    if out_dir is None:
        p = _prepare(spark, data_dir, "resume")
        config = FitConfig(epochs=epochs)
        data = _rows(spark, p)
        try:
            fit(data, config, f"{p.out_dir}/run", save_every=5, stop_after=interrupt_at)
        finally:
            data.release()
        return _train(spark, p, config, resume=True, save_every=5)
    if exists(spark, f"{out_dir}/history/_SUCCESS"):
        return spark.read.parquet(f"{out_dir}/history")
    settings = json.loads(spark.read.parquet(f"{out_dir}/settings").first()["config"])
    scaler = Scaler.from_df(spark.read.parquet(f"{out_dir}/scaler"))
    config = FitConfig(**{**settings, "hidden_dims": tuple(settings["hidden_dims"]), "rules": StoppingRules(**settings["rules"])})
    return _train(spark, Prepared(f"{out_dir}/prepared", scaler, list(scaler.features), out_dir), config, resume=True)


def train_run_grid(spark: SparkSession, data_dir: str, configs_per_job: int = 32) -> DataFrame:
    """Train one model per configured run (architecture, rate, class weight, seed, stopping
    settings and epoch budget) over the same prepared rows, and rank them by the restored
    model's validation loss.

    Configurations stream from Spark in chunks of ``configs_per_job``; each chunk trains
    together (one job per epoch) and writes its results, so the driver never holds more
    than one chunk of networks.
    """
    from pyspark.sql import Window

    p = _prepare(spark, data_dir, "grid")
    names = ["patience", "min_improvement", "min_epochs", "performance_threshold", "excellence_threshold",
             "max_tiny_improvements", "absolute_max_epochs"]
    schema = (
        "run_id long, hidden_dims array<int>, epochs_run int, stop_reason string, restored_epoch int, "
        "val_loss double, val_acc double"
    )
    runs = read_table(spark, data_dir, "train_runs").orderBy("run_id")
    data = _rows(spark, p)
    try:
        chunk, part = [], 0

        def train(chunk, part):
            configs = {
                i: FitConfig(
                    hidden_dims=tuple(int(d) for d in r["hidden_dims"]),
                    epochs=int(r["epochs"]),
                    learning_rate=float(r["learning_rate"]),
                    class_weight=float(r["class_weight"]),
                    seed=int(r["random_seed"]),
                    early_stopping=True,
                    rules=StoppingRules.of(**{n: r[n] for n in names}),
                )
                for i, r in enumerate(chunk)
            }
            res = fit_many(data, configs, f"{p.out_dir}/run/chunk-{part:06d}", save_every=0, train_acc=False)
            rows = []
            for i, r in res.items():
                at = {h["epoch"]: h for h in r.history}
                h = at.get(r.restored_epoch, r.history[-1])
                rows.append((int(chunk[i]["run_id"]), list(configs[i].hidden_dims), len(r.history), r.stop_reason,
                             r.restored_epoch, h["val_loss"], h["val_acc"]))
            spark.createDataFrame(rows, schema).write.mode("errorifexists").parquet(f"{p.out_dir}/results/chunk-{part:06d}")

        for r in runs.toLocalIterator():
            chunk.append(r)
            if len(chunk) == configs_per_job:
                train(chunk, part)
                chunk, part = [], part + 1
        if chunk:
            train(chunk, part)
    finally:
        data.release()
    results = spark.read.schema(schema).parquet(f"{p.out_dir}/results/chunk-*")
    w = Window.orderBy(F.col("val_loss").asc_nulls_last(), "run_id")
    out = results.withColumn("rank", F.row_number().over(w).cast("int"))
    out.write.mode("errorifexists").parquet(f"{p.out_dir}/ranking")
    return spark.read.parquet(f"{p.out_dir}/ranking")


def halving_run_grid(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Find the best configured run at a fraction of the grid's cost: all train briefly, and the better half goes on, round by round.

    One row per round and run trained in it.  The winner's model of its best epoch is saved as bundle 0 under ``out_dir``.
    """
    p = _prepare(spark, data_dir, "halving", out_dir=out_dir)
    runs = read_table(spark, data_dir, "train_runs").select("run_id", "hidden_dims", "epochs", "learning_rate", "class_weight", "random_seed").orderBy("run_id").collect()
    configs = {i: FitConfig(tuple(r["hidden_dims"]), epochs=r["epochs"], learning_rate=r["learning_rate"], class_weight=r["class_weight"], seed=r["random_seed"]) for i, r in enumerate(runs)}
    data = _rows(spark, p)
    try:
        rows, winner = halve(data, configs, f"{p.out_dir}/run")
    finally:
        data.release()
    if winner:
        _save_result(spark, p, winner, DEFAULT_THRESHOLD)
    found = [(number, runs[i]["run_id"], *rest) for number, i, *rest in rows]
    spark.createDataFrame(found, "round int, run_id long, epochs int, best_val_loss double, kept boolean").coalesce(1).write.parquet(f"{p.out_dir}/rounds")
    return spark.read.parquet(f"{p.out_dir}/rounds")


# Reference SQL (DuckDB) over the same tables, used by the tests.

def _prepared_sql(fit_on: str = "all") -> str:
    from dxspark.plans.specimens import SPLIT_ROWS_SQL

    scope = "" if fit_on == "all" else "WHERE s.split = 'train'"
    stats = ", ".join(f"min(c.{f}) AS lo{i}, max(c.{f}) AS hi{i}" for i, f in enumerate(FEATURES))
    scaled = ", ".join(
        f"CASE WHEN st.hi{i} = st.lo{i} THEN 0.0 ELSE (c.{f} - st.lo{i}) / (st.hi{i} - st.lo{i}) END AS {f}"
        for i, f in enumerate(FEATURES)
    )
    return SPLIT_ROWS_SQL + f"""
, st AS (SELECT {stats} FROM c JOIN s USING (id) {scope})
, prepared AS (SELECT c.id, c.label, s.split, {scaled} FROM c JOIN s USING (id), st)
"""


PREPARE_DATASET_SQL = _prepared_sql("all") + "SELECT * FROM prepared"

READ_PREPARED_SQL = _prepared_sql("all") + (
    f"SELECT id, label, [{', '.join(FEATURES)}]::DOUBLE[] AS features FROM prepared WHERE split = 'train'"
)

WRITE_SPLITS_SQL = _prepared_sql("all") + "SELECT split, count(*)::BIGINT AS rows FROM prepared GROUP BY split"

FIT_MINMAX_TRAIN_ONLY_SQL = _prepared_sql("train") + (
    f"SELECT id, label, split, [{', '.join(FEATURES)}]::DOUBLE[] AS features FROM prepared"
)
