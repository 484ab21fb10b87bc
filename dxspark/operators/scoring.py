"""Score rows with saved networks and their scalers.

The features go to Python once per Arrow batch; every requested model is
applied there as a few matrix products, so scoring M models costs one
transfer.  Rows with a null or NaN feature get null probabilities.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dxspark.functions.features import all_numbers
from dxspark.functions.metrics import predict_at
from dxspark.operators.network import ModelTooLarge, Network, collect_models
from dxspark.operators.scaling import Scaler
from dxspark.schema import DEFAULT_THRESHOLD, feature_names


def scale_matrix(x: np.ndarray, lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
    """(v - min) / (max - min) per column, 0 where max = min; unclipped."""
    span = hi - lo
    const = span == 0
    with np.errstate(invalid="ignore", divide="ignore"):
        out = (x - lo) / np.where(const, 1.0, span)
    out[:, const] = 0.0
    return out


def _payload(models: Mapping[int, tuple[Network, Scaler]]):
    out = {}
    for mid, (net, scaler) in models.items():
        lo = np.array([np.nan if v is None else v for v in scaler.mins], dtype=np.float64)
        hi = np.array([np.nan if v is None else v for v in scaler.maxs], dtype=np.float64)
        out[int(mid)] = (net, lo, hi)
    return out


def probability_udf(models: Mapping[int, tuple[Network, Scaler]]):
    """A vectorised UDF of the raw features returning struct p0_<m>, p1_<m> per model."""
    from pyspark.sql import SparkSession

    from dxspark.session import ship_package

    active = SparkSession.getActiveSession()
    if active is not None:
        ship_package(active)
    payload = _payload(models)
    fields = []
    for mid in payload:
        fields += [T.StructField(f"p0_{mid}", T.DoubleType()), T.StructField(f"p1_{mid}", T.DoubleType())]
    schema = T.StructType(fields)

    def probabilities(*cols: pd.Series) -> pd.DataFrame:
        x = np.column_stack([c.to_numpy(dtype=np.float64, na_value=np.nan) for c in cols])
        bad = np.isnan(x).any(axis=1)
        x = np.where(bad[:, None], 0.0, x)
        out = {}
        for mid, (net, lo, hi) in payload.items():
            p = net.forward(scale_matrix(x, lo, hi))
            p[bad] = np.nan
            out[f"p0_{mid}"] = p[:, 0]
            out[f"p1_{mid}"] = p[:, 1]
        return pd.DataFrame(out, columns=[f.name for f in fields])

    return F.pandas_udf(probabilities, schema)


def probability_struct(models: Mapping[int, tuple[Network, Scaler]], features: Sequence[str] | None = None) -> Column:
    features = list(features) if features is not None else feature_names()
    return probability_udf(models)(*[F.col(f).cast("double") for f in features])


def probabilities_long(
    df: DataFrame,
    models: Mapping[int, tuple[Network, Scaler]],
    keep: Sequence[str] = ("id",),
    features: Sequence[str] | None = None,
) -> DataFrame:
    """One row per input row and model: keep..., model_id, p0, p1 (null when unscorable)."""
    features = list(features) if features is not None else feature_names()
    ok = all_numbers(features)
    scored = df.select(*keep, ok.alias("_ok"), probability_struct(models, features).alias("_p"))
    entries = F.array(
        *[
            F.struct(
                F.lit(int(mid)).alias("model_id"),
                F.when(F.col("_ok"), F.col(f"_p.p0_{mid}")).alias("p0"),
                F.when(F.col("_ok"), F.col(f"_p.p1_{mid}")).alias("p1"),
            )
            for mid in models
        ]
    )
    return scored.select(*keep, F.inline(entries))


def score(
    df: DataFrame,
    net: Network,
    scaler: Scaler,
    threshold: float = DEFAULT_THRESHOLD,
    keep: Sequence[str] | None = None,
    features: Sequence[str] | None = None,
    model_id: int = 0,
) -> DataFrame:
    """Add ``p0``, ``score`` (= p1) and ``prediction`` (score > threshold); null when unscorable."""
    features = list(features) if features is not None else feature_names()
    keep = list(keep) if keep is not None else df.columns
    ok = all_numbers(features)
    p = probability_struct({model_id: (net, scaler)}, features)
    out = df.select(*keep, ok.alias("_ok"), p.alias("_p"))
    out = out.select(
        *keep,
        F.when(F.col("_ok"), F.col(f"_p.p0_{model_id}")).alias("p0"),
        F.when(F.col("_ok"), F.col(f"_p.p1_{model_id}")).alias("score"),
    )
    return out.withColumn("prediction", predict_at("score", threshold))


def scalers_of(scalers: DataFrame, model_ids: Sequence[int] | None = None) -> dict[int, Scaler]:
    if model_ids is not None:
        scalers = scalers.where(F.col("model_id").isin([int(m) for m in model_ids]))
    by: dict[int, list] = {}
    for r in scalers.select("model_id", "pos", "feature", "min", "max").collect():
        by.setdefault(int(r[0]), []).append(r)
    out = {}
    for mid, rows in by.items():
        rows.sort(key=lambda r: r[1])
        out[mid] = Scaler(tuple(r[2] for r in rows), tuple(r[3] for r in rows), tuple(r[4] for r in rows))
    return out


def load_bundles(
    models: DataFrame, scalers: DataFrame, model_ids: Sequence[int] | None = None, max_params: int | None = None
):
    """Validated, size-checked networks paired with their scalers, keyed by model id."""
    nets = collect_models(models, model_ids, max_params)
    sc = scalers_of(scalers, list(nets))
    missing = [m for m in nets if m not in sc]
    if missing:
        raise ValueError(f"models {missing} have no scaler")
    for m, net in nets.items():
        if len(sc[m].features) != net.sizes[0]:
            raise ValueError(f"model {m} takes {net.sizes[0]} inputs but its scaler has {len(sc[m].features)}")
    return {m: (nets[m], sc[m]) for m in nets}


def probabilities_by_join(
    df: DataFrame,
    models: DataFrame,
    scalers: DataFrame,
    keep: Sequence[str] = ("id",),
    features: Sequence[str] | None = None,
) -> DataFrame:
    """The same output as :func:`probabilities_long`, computed as joins and aggregates.

    For models too large to ship to tasks.  Equal feature vectors get equal
    probabilities, so each distinct scorable vector is pushed once through
    :func:`forward_by_join` and joined back on the vector; unscorable rows
    keep null probabilities.
    """
    from dxspark.functions.features import minmax
    from dxspark.operators.network import forward_by_join

    features = list(features) if features is not None else feature_names()
    model_ids = sorted(r[0] for r in models.select("model_id").distinct().collect())
    vec = F.struct(*[F.col(f).cast("double").alias(f) for f in features])
    base = df.select(*keep, vec.alias("rid"), all_numbers(features).alias("_ok"))
    distinct = base.where("_ok").select("rid").distinct()
    cells = distinct.select("rid", F.posexplode(F.array(*[F.col(f"rid.{f}") for f in features])).alias("k", "v"))
    sc = scalers.select("model_id", F.col("pos").alias("k"), F.col("min").alias("lo"), F.col("max").alias("hi"))
    x_long = cells.join(sc, "k").select("rid", "model_id", "k", minmax(F.col("v"), F.col("lo"), F.col("hi")).alias("a"))
    probs = forward_by_join(x_long, models)
    rows = base.select(*keep, "rid", "_ok", F.explode(F.array(*[F.lit(int(m)) for m in model_ids])).alias("model_id"))
    j = rows.join(probs, ["rid", "model_id"], "left")
    return j.select(*keep, "model_id", F.when(F.col("_ok"), F.col("p0")).alias("p0"), F.when(F.col("_ok"), F.col("p1")).alias("p1"))


def saved_probabilities(
    df: DataFrame, models: DataFrame, scalers: DataFrame, keep: Sequence[str] = ("id",), max_params: int | None = None
) -> DataFrame:
    """:func:`probabilities_long` for saved models of any size.

    Models within the shipped-size limit are applied in Arrow batches; larger
    ones go through the exact join-based forward pass.
    """
    try:
        bundles = load_bundles(models, scalers, max_params=max_params)
    except ModelTooLarge:
        return probabilities_by_join(df, models, scalers, keep)
    if not bundles:
        raise ValueError("the model tables hold no model to score with")
    return probabilities_long(df, bundles, keep)


def score_saved(
    df: DataFrame, models: DataFrame, scalers: DataFrame, model_id: int, threshold: float, keep: Sequence[str]
) -> DataFrame:
    """Like :func:`score`, with one saved model of any size: keep..., p0, score, prediction."""
    mine = F.col("model_id") == int(model_id)
    p = saved_probabilities(df, models.where(mine), scalers.where(mine), keep)
    return p.select(*keep, "p0", F.col("p1").alias("score")).withColumn("prediction", predict_at("score", threshold))
