"""Plain-Python versions of the forward pass and metrics, written from the formulas."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd


def table(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(data_dir, f"{name}.parquet"))


def models(data_dir: str) -> dict:
    m = table(data_dir, "models")
    s = table(data_dir, "scalers")
    out = {}
    for mid, g in m.groupby("model_id"):
        layers = []
        for layer, lg in g.groupby("layer"):
            units = sorted(((int(r.unit), list(r.weights), float(r.bias)) for r in lg.itertuples()))
            layers.append((int(layer), units))
        layers.sort()
        sc = s[s.model_id == mid].sort_values("pos")
        out[int(mid)] = ([u for _, u in layers], list(zip(sc["min"], sc["max"])))
    return out


def number(v) -> bool:
    return v is not None and not (isinstance(v, float) and math.isnan(v))


def forward(model, values):
    """(p0, p1) or None when a value is missing."""
    layers, scaler = model
    if not all(number(v) for v in values):
        return None
    a = [0.0 if hi == lo else (v - lo) / (hi - lo) for v, (lo, hi) in zip(values, scaler)]
    for j, units in enumerate(layers):
        z = [b + sum(w * x for w, x in zip(ws, a)) for _, ws, b in units]
        if j < len(layers) - 1:
            a = [max(0.0, v) for v in z]
        else:
            top = max(z)
            e = [math.exp(v - top) for v in z]
            a = [v / sum(e) for v in e]
    return a[0], a[1]


def label(d):
    return {"B": 0, "M": 1}.get(d) if isinstance(d, str) else None


def sequential_sgd(weights, biases, x, y, order, rate, class_weight):
    """Train a ReLU/softmax network in place, row by row; returns the summed weighted loss."""
    total = 0.0
    for i in order:
        acts = [x[i]]
        for w, b in zip(weights[:-1], biases[:-1]):
            acts.append(np.maximum(acts[-1] @ w + b, 0.0))
        z = acts[-1] @ weights[-1] + biases[-1]
        p = np.exp(z - z.max())
        p /= p.sum()
        share = class_weight if y[i] == 1 else 1.0
        total -= share * math.log(min(max(p[y[i]], 1e-15), 1 - 1e-15))
        error = share * (p - np.eye(2)[y[i]])
        for j in reversed(range(len(weights))):
            below = (weights[j] @ error) * (acts[j] > 0)
            weights[j] -= rate * np.outer(acts[j], error)
            biases[j] -= rate * error
            error = below
    return total
