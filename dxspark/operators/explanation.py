"""Which measurements raise a record's score most, against a typical record."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dxspark.operators.network import Network
from dxspark.operators.scaling import Scaler
from dxspark.operators.scoring import scale_matrix
from dxspark.session import ship_package


def effects(net: Network, scaler: Scaler, typical: Sequence[float], columns: Sequence[str]) -> Column:
    """Per feature, how far the log-odds of the positive class fall when its value alone becomes the typical one."""
    low, high = np.array(scaler.mins, float), np.array(scaler.maxs, float)
    usual = scale_matrix(np.array([typical], float), low, high)[0]

    def falls(*values: pd.Series) -> pd.Series:
        x = scale_matrix(np.column_stack([v.to_numpy(float) for v in values]), low, high)
        odds = lambda x: np.subtract(*net.last_layer(x).T[::-1])
        whole, out = odds(x), np.empty(x.shape)
        for k in range(x.shape[1]):
            own = x[:, k].copy()
            x[:, k] = usual[k]
            out[:, k] = whole - odds(x)
            x[:, k] = own
        return pd.Series(list(out))

    return F.pandas_udf(falls, "array<double>")(*(F.col(c).cast("double") for c in columns))


def strongest(scored: DataFrame, net: Network, scaler: Scaler, typical: Sequence[float], columns: Sequence[str], most: int = 3) -> DataFrame:
    """For each row of ``scored`` (id, score and the raw ``columns``), up to ``most`` features that raise its score.

    One row each: id, rank, position, feature, value, typical, effect, score.  Features that do not
    raise the score are left out; of equal effects the lower position comes first.
    """
    ship_package(scored.sparkSession)
    rows = scored.select("id", "score", F.array(*(F.col(c).cast("double") for c in columns)).alias("x"), effects(net, scaler, typical, columns).alias("effects"))
    ordered = F.array_sort(F.transform("effects", lambda e, k: F.struct((-e).alias("fall"), k.alias("position"))))
    top = F.filter(F.slice(ordered, 1, most), lambda e: e["fall"] < 0)
    listed = rows.select("id", "score", "x", F.posexplode(top).alias("before", "e")).withColumn("position", F.col("e.position"))
    named = lambda values: F.get(F.lit(list(values)), F.col("position"))
    return listed.select(
        "id", (F.col("before") + 1).alias("rank"), "position", named(scaler.features).alias("feature"), F.get("x", F.col("position")).alias("value"),
        named(map(float, typical)).alias("typical"), (-F.col("e.fall")).alias("effect"), "score",
    )
