"""Dense ReLU/softmax networks stored as tables of units.

A model table has one row per unit: ``layer`` (0 = first hidden layer),
``unit``, ``weights`` (one per input of the layer) and ``bias``.  The last
layer has two units, class 0 and class 1.  Models are model-sized: after a
size check they are collected once and shipped to tasks inside the
vectorised scoring function, where each Arrow batch is a few matrix products.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest number of parameters shipped to tasks with the scoring function.
MAX_SHIPPED_PARAMS = 5_000_000

MODEL_SCHEMA = T.StructType(
    [
        T.StructField("layer", T.IntegerType(), False),
        T.StructField("unit", T.IntegerType(), False),
        T.StructField("weights", T.ArrayType(T.DoubleType(), False), False),
        T.StructField("bias", T.DoubleType(), False),
    ]
)


@dataclass
class Network:
    """Weights as (fan_in, fan_out) matrices and biases as (fan_out,) vectors."""

    weights: list[np.ndarray]
    biases: list[np.ndarray]

    @property
    def sizes(self) -> list[int]:
        return [self.weights[0].shape[0]] + [w.shape[1] for w in self.weights]

    @property
    def n_params(self) -> int:
        return int(sum(w.size + b.size for w, b in zip(self.weights, self.biases)))

    def copy(self) -> "Network":
        return Network([w.copy() for w in self.weights], [b.copy() for b in self.biases])

    def last_layer(self, x: np.ndarray) -> np.ndarray:
        """Sums of the last layer, before softmax; hidden layers are max(0, z)."""
        z = x
        for j, (w, b) in enumerate(zip(self.weights, self.biases)):
            z = (np.maximum(z, 0.0) if j else z) @ w + b
        return z

    def forward(self, x: np.ndarray) -> np.ndarray:
        """Class probabilities: softmax of the last layer, after subtracting the row maximum."""
        z = self.last_layer(x)
        e = np.exp(z - z.max(axis=1, keepdims=True))
        return e / e.sum(axis=1, keepdims=True)

    def flat(self) -> np.ndarray:
        return np.concatenate([np.concatenate([w.ravel(), b.ravel()]) for w, b in zip(self.weights, self.biases)])

    def with_flat(self, v: np.ndarray) -> "Network":
        ws, bs, o = [], [], 0
        for w, b in zip(self.weights, self.biases):
            ws.append(v[o:o + w.size].reshape(w.shape).copy())
            o += w.size
            bs.append(v[o:o + b.size].copy())
            o += b.size
        return Network(ws, bs)

    def rows(self) -> list[tuple[int, int, list[float], float]]:
        out = []
        for layer, (w, b) in enumerate(zip(self.weights, self.biases)):
            for unit in range(w.shape[1]):
                out.append((layer, unit, [float(x) for x in w[:, unit]], float(b[unit])))
        return out

    def to_df(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.rows(), MODEL_SCHEMA)

    @staticmethod
    def from_rows(rows: Sequence) -> "Network":
        by_layer: dict[int, list] = {}
        for r in rows:
            by_layer.setdefault(int(r["layer"]), []).append(r)
        ws, bs = [], []
        for layer in sorted(by_layer):
            units = sorted(by_layer[layer], key=lambda r: r["unit"])
            ws.append(np.array([list(u["weights"]) for u in units], dtype=np.float64).T.copy())
            bs.append(np.array([u["bias"] for u in units], dtype=np.float64))
        return Network(ws, bs)


def he_init(sizes: Sequence[int], seed: int = 42) -> Network:
    """Seeded He initialisation: N(0, 2 / fan_in) weights, zero biases, layer by layer."""
    rng = np.random.RandomState(seed)
    ws, bs = [], []
    for fan_in, fan_out in zip(sizes[:-1], sizes[1:]):
        ws.append(rng.randn(fan_in, fan_out) * np.sqrt(2 / fan_in))
        bs.append(np.zeros(fan_out))
    return Network(ws, bs)


def layer_shapes(models: DataFrame) -> DataFrame:
    """Per (model_id, layer): fan_in, fan_out, activation, params and whether the model chains.

    A model is valid when each layer's units share one weights length, each
    layer's fan_in equals the previous layer's fan_out, units are numbered
    0..fan_out-1 and the last layer has two units.  Depth is inferred.
    """
    per = models.groupBy("model_id", "layer").agg(
        F.count(F.lit(1)).alias("fan_out"),
        F.max(F.size("weights")).alias("fan_in"),
        F.min(F.size("weights")).alias("_min_in"),
        F.min("unit").alias("_u_lo"),
        F.max("unit").alias("_u_hi"),
        F.count_distinct("unit").alias("_u_n"),
    )
    w = Window.partitionBy("model_id").orderBy("layer")
    m = Window.partitionBy("model_id")
    per = (
        per.withColumn("_prev_out", F.lag("fan_out").over(w))
        .withColumn("_last", F.max("layer").over(m))
        .withColumn("_first", F.min("layer").over(m))
        .withColumn("_n_layers", F.count(F.lit(1)).over(m))
    )
    ok = (
        (F.col("fan_in") == F.col("_min_in"))
        & (F.col("_prev_out").isNull() | (F.col("_prev_out") == F.col("fan_in")))
        & (F.col("_u_lo") == 0)
        & (F.col("_u_hi") == F.col("fan_out") - 1)
        & (F.col("_u_n") == F.col("fan_out"))
        & ((F.col("layer") != F.col("_last")) | (F.col("fan_out") == 2))
        & (F.col("_first") == 0)
        & (F.col("_last") - F.col("_first") + 1 == F.col("_n_layers"))
    )
    per = per.withColumn("_ok", ok).withColumn("valid", F.min(F.col("_ok").cast("int")).over(m) == 1)
    return per.select(
        "model_id",
        "layer",
        F.col("fan_in").cast("int"),
        F.col("fan_out").cast("int"),
        F.when(F.col("layer") == F.col("_last"), F.lit("softmax")).otherwise(F.lit("relu")).alias("activation"),
        (F.col("fan_out").cast("long") * (F.col("fan_in").cast("long") + 1)).alias("params"),
        "valid",
    )


class ModelTooLarge(ValueError):
    """The models hold more parameters than are shipped to tasks."""


def collect_models(
    models: DataFrame, model_ids: Sequence[int] | None = None, max_params: int | None = None
) -> dict[int, Network]:
    """Validate and collect models for in-task scoring, after checking their total size
    (``MAX_SHIPPED_PARAMS`` parameters unless ``max_params`` is given)."""
    max_params = MAX_SHIPPED_PARAMS if max_params is None else max_params
    if model_ids is not None:
        models = models.where(F.col("model_id").isin([int(m) for m in model_ids]))
    shapes = layer_shapes(models)
    bad = [r[0] for r in shapes.where(~F.col("valid")).select("model_id").distinct().collect()]
    if bad:
        raise ValueError(f"models {sorted(bad)} do not chain into a two-class output")
    total = shapes.agg(F.sum("params")).first()[0] or 0
    if total > max_params:
        raise ModelTooLarge(
            f"models hold {total} parameters, above the {max_params} shipped to tasks; "
            "score them with forward_by_join"
        )
    nets: dict[int, list] = {}
    for r in models.select("model_id", "layer", "unit", "weights", "bias").collect():
        nets.setdefault(int(r["model_id"]), []).append(r)
    return {mid: Network.from_rows(rows) for mid, rows in sorted(nets.items())}


def batch_gradients(net: Network, x: np.ndarray, y: np.ndarray, w: np.ndarray) -> tuple[list, list, np.ndarray]:
    """Gradients of sum_i w_i * -ln p_i[y_i] (unclipped) for a batch, and each p_i[y_i]."""
    acts, zs = [x], []
    a = x
    last = len(net.weights) - 1
    for j, (W, b) in enumerate(zip(net.weights, net.biases)):
        z = a @ W + b
        zs.append(z)
        if j < last:
            a = np.maximum(z, 0.0)
        else:
            s = z - z.max(axis=1, keepdims=True)
            e = np.exp(s)
            a = e / e.sum(axis=1, keepdims=True)
        acts.append(a)
    p = acts[-1]
    onehot = np.zeros_like(p)
    onehot[np.arange(len(y)), y] = 1.0
    delta = (p - onehot) * w[:, None]
    gw, gb = [None] * len(net.weights), [None] * len(net.weights)
    for j in range(last, -1, -1):
        gw[j] = acts[j].T @ delta
        gb[j] = delta.sum(axis=0)
        if j > 0:
            delta = (delta @ net.weights[j].T) * (zs[j - 1] > 0)
    return gw, gb, p[np.arange(len(y)), y]


def forward_by_join(x_long: DataFrame, models: DataFrame) -> DataFrame:
    """Exact forward pass as joins and aggregates, for models too large to ship to tasks.

    ``x_long`` holds ``(rid, model_id, k, a)``: the scaled input ``k`` of row
    ``rid`` for a model.  Each layer joins activations to the weight entries
    on (model_id, k) and sums per (rid, unit); a model leaves the loop at its
    own last layer through a softmax.  Returns ``(rid, model_id, p0, p1)``.
    """
    entries = models.select("model_id", "layer", "unit", "bias", F.posexplode("weights").alias("k", "w"))
    last = {r[0]: r[1] for r in models.groupBy("model_id").agg(F.max("layer")).collect()}
    depth = max(last.values()) + 1
    a = x_long
    outputs = None
    for layer in range(depth):
        z = (
            a.join(entries.where(F.col("layer") == layer), ["model_id", "k"])
            .groupBy("rid", "model_id", "unit")
            .agg((F.first("bias") + F.sum(F.col("a") * F.col("w"))).alias("z"))
        )
        ending = [m for m, l in last.items() if l == layer]
        if ending:
            g = z.where(F.col("model_id").isin(ending)).groupBy("rid", "model_id").agg(
                F.max(F.when(F.col("unit") == 0, F.col("z"))).alias("z0"),
                F.max(F.when(F.col("unit") == 1, F.col("z"))).alias("z1"),
            )
            top = F.greatest("z0", "z1")
            e0, e1 = F.exp(F.col("z0") - top), F.exp(F.col("z1") - top)
            out = g.select("rid", "model_id", (e0 / (e0 + e1)).alias("p0"), (e1 / (e0 + e1)).alias("p1"))
            outputs = out if outputs is None else outputs.unionByName(out)
        going = [m for m, l in last.items() if l > layer]
        a = z.where(F.col("model_id").isin(going)).select(
            "rid", "model_id", F.col("unit").alias("k"), F.greatest(F.col("z"), F.lit(0.0)).alias("a")
        )
    if outputs is None:
        raise ValueError("models have no layers")
    return outputs
