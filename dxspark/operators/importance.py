"""How much a model's loss rises when one feature's values are shuffled among the records."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dxspark.operators.network import Network
from dxspark.operators.scaling import Scaler
from dxspark.operators.scoring import scale_matrix
from dxspark.schema import EPS
from dxspark.session import ship_package

#: Records that exchange values with each other, about.
TOGETHER = 50_000


def shuffled_losses(clean: DataFrame, net: Network, scaler: Scaler, seed: int = 42, eps: float = EPS, together: int = TOGETHER) -> DataFrame:
    """Per feature: position, feature, base_loss, shuffled_loss and importance, their difference.

    A seeded hash of the id deals the records (one row each: id, label, features)
    into random groups of equal size, about, and each group hands every feature's values round by a seeded
    permutation of its own.  So each value is used once, any record can get any
    other's, and one shuffle of the table serves all features.  Groups do not
    depend on how the table is partitioned, and their losses are added exactly.
    """
    ship_package(clean.sparkSession)
    features, groups = list(scaler.features), clean.count() // together + 1
    low, high = np.array(scaler.mins, float), np.array(scaler.maxs, float)

    def losses(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        x = scale_matrix(np.stack([table[f].to_numpy() for f in features], axis=1).astype(float), low, high)
        y = table["label"].to_numpy()
        loss = lambda x: float(-np.log(np.clip(net.forward(x)[np.arange(len(y)), y], eps, 1 - eps)).sum())
        base, shuffled = loss(x), []
        for k in range(len(features)):
            order = np.random.default_rng([seed, k, table["part"][0].as_py()]).permutation(len(y))
            moved = x.copy()
            moved[:, k] = x[order, k]
            shuffled.append(loss(moved))
        return pa.table({"position": pa.array(range(len(features)), pa.int32()), "rows": [len(y)] * len(features), "base": [base] * len(features), "shuffled": shuffled})

    dealt = clean.select("id", "label", *features, F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(groups)).alias("part"))
    sums = dealt.groupBy("part").applyInArrow(losses, "position int, rows long, base double, shuffled double")
    exact = lambda c: F.sum(F.col(c).cast("decimal(38,12)")).cast("double")
    found = sums.groupBy("position").agg((exact("base") / F.sum("rows")).alias("base_loss"), (exact("shuffled") / F.sum("rows")).alias("shuffled_loss"))
    name = F.get(F.lit(features), F.col("position"))
    return found.select("position", name.alias("feature"), "base_loss", "shuffled_loss", (F.col("shuffled_loss") - F.col("base_loss")).alias("importance"))
