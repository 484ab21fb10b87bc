"""Intervals of rates by drawing whole groups, such as sending sites, again and again."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dxspark.functions.metrics import rate
from dxspark.session import ship_package

DRAWS = 2_000
#: Draws that one task makes for a model.
TOGETHER = 100


def drawn_rates(cells: np.ndarray, draws: int, seed: list[int]) -> np.ndarray:
    """Sensitivity and specificity of ``draws`` samples, each of as many groups as there are, drawn with equal chances.

    ``cells`` has a row of tp, fn, fp and tn for each group; a rate without rows is 0.
    """
    rng, n = np.random.default_rng(seed), len(cells)
    out = np.zeros((draws, 2))
    for k in range(draws):
        tp, fn, fp, tn = np.bincount(rng.integers(0, n, n), minlength=n) @ cells
        out[k] = tp / max(1, tp + fn), tn / max(1, tn + fp)
    return out


def rate_intervals(cells: DataFrame, group: str = "site", draws: int = DRAWS, seed: int = 42, level: float = 0.95) -> DataFrame:
    """Per model: its groups, both rates over all rows, and their bounds over samples of groups.

    ``cells`` has tp, fp, fn and tn by model and group.  Every task draws some of
    a model's samples from the counts alone, and groups stand in order, so a seed gives one result.
    """
    ship_package(cells.sparkSession)
    parts = -(-draws // TOGETHER)

    def sample(table: pa.Table) -> pa.Table:
        table = table.sort_by([(c, "ascending") for c in ("tp", "fn", "fp", "tn")])
        model, part = table["model_id"][0].as_py(), table["part"][0].as_py()
        counts = np.stack([table[c].to_numpy() for c in ("tp", "fn", "fp", "tn")], axis=1)
        found = drawn_rates(counts, min(TOGETHER, draws - part * TOGETHER), [seed, part])
        return pa.table({"model_id": pa.array([model] * len(found), pa.int32()), "a": found[:, 0], "b": found[:, 1]})

    counts = cells.select("model_id", *(F.col(c).cast("long").alias(c) for c in ("tp", "fn", "fp", "tn")))
    samples = counts.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))).groupBy("model_id", "part").applyInArrow(sample, "model_id int, a double, b double")
    ends = F.array(F.lit((1 - level) / 2), F.lit((1 + level) / 2))
    bounds = samples.groupBy("model_id").agg(F.percentile("a", ends).alias("a"), F.percentile("b", ends).alias("b"))
    total = cells.groupBy("model_id").agg(F.count("*").alias("groups"), *(F.sum(c).alias(c) for c in ("tp", "fn", "fp", "tn")))
    return total.join(bounds, "model_id").select(
        "model_id", F.col("groups").alias(f"{group}s"),
        rate("tp", F.col("tp") + F.col("fn")).alias("sensitivity"), F.col("a")[0].alias("sensitivity_low"), F.col("a")[1].alias("sensitivity_high"),
        rate("tn", F.col("tn") + F.col("fp")).alias("specificity"), F.col("b")[0].alias("specificity_low"), F.col("b")[1].alias("specificity_high"),
    )
