"""Prepare labelled records for training: validate, scale, split and write.

Every intermediate result is written under the run folder, so each stage
reads a short lineage and a lost executor recomputes only its own stage.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dxspark.operators import records, scaling
from dxspark.operators.scaling import Scaler
from dxspark.operators.split import TRAIN, stratified_split
from dxspark.schema import feature_names
from dxspark.sources.splits import write_splits


@dataclass
class Prepared:
    path: str
    scaler: Scaler
    features: list[str]
    out_dir: str

    def table(self, spark) -> DataFrame:
        return spark.read.parquet(self.path)


def prepare_labelled(
    clean: DataFrame,
    out_dir: str,
    features: Sequence[str],
    test_size: float = 0.2,
    seed: int = 42,
    fit_on: str = "all",
    materialize: bool = True,
) -> Prepared:
    """Split one-row-per-key labelled rows, scale them and write the prepared table.

    ``fit_on='all'`` fits the scaler on every clean row before the split;
    ``'train'`` fits it on the training split only, so validation rows do not
    leak into it.  Writes ``clean``, ``prepared`` (partitioned by split) and
    ``scaler`` under ``out_dir``.
    """
    spark = clean.sparkSession
    features = list(features)
    c = clean.select("id", F.col("label").cast("int").alias("label"), *features)
    if materialize:
        c.write.mode("errorifexists").parquet(f"{out_dir}/clean")
        c = spark.read.parquet(f"{out_dir}/clean")
    s = stratified_split(c, test_size, seed)
    if fit_on == "all":
        scaler = scaling.fit(s, features)
    elif fit_on == "train":
        scaler = scaling.fit(s.where(F.col("split") == TRAIN), features)
    else:
        raise ValueError("fit_on is 'all' or 'train'")
    scaled = s.select("id", "label", "split", *scaling.scaled_columns(scaler, features))
    path = f"{out_dir}/prepared"
    write_splits(scaled, path)
    scaler.to_df(spark).coalesce(1).write.mode("errorifexists").parquet(f"{out_dir}/scaler")
    return Prepared(path, scaler, features, out_dir)


def prepare_records(
    raw: DataFrame,
    out_dir: str,
    features: Sequence[str] | None = None,
    test_size: float = 0.2,
    seed: int = 42,
    fit_on: str = "all",
) -> Prepared:
    """Raw labelled records to a prepared table.

    Every row is written to ``routed`` with its reason, partitioned by
    destination (clean or quarantine); counts per reason (unmapped labels
    included) go to ``report``; the clean partition is prepared as in
    :func:`prepare_labelled`.
    """
    spark = raw.sparkSession
    features = list(features) if features is not None else feature_names()
    records.write_routed(raw, f"{out_dir}/routed", features)
    r = records.read_routed(spark, f"{out_dir}/routed", raw)
    r.groupBy("reason").agg(F.count(F.lit(1)).alias("rows")).coalesce(1).write.mode("errorifexists").parquet(
        f"{out_dir}/report"
    )
    from dxspark.functions.labels import encode_label

    clean = r.where(F.col("route") == "clean").select("id", encode_label("diagnosis").alias("label"), *features)
    return prepare_labelled(clean, out_dir, features, test_size, seed, fit_on, materialize=False)
