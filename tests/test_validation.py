import numpy as np
import pytest

from dxspark.operators.importance import shuffled_losses
from dxspark.operators.network import he_init
from dxspark.operators.scaling import Scaler
from dxspark.plans import models


def test_importance_is_a_random_reassignment(spark):
    rng = np.random.default_rng(2)
    n, net = 900, he_init([3, 5, 2], 3)
    x = rng.random((n, 3))
    x[:, 2] = 0.5
    y = (x[:, 0] > 0.5).astype(int)
    rows = spark.createDataFrame([(i, int(y[i]), *map(float, x[i])) for i in range(n)], "id long, label int, a double, b double, c double")
    scaler = Scaler(("a", "b", "c"), (0.0,) * 3, (1.0,) * 3)
    loss = lambda x: -np.log(net.forward(x)[np.arange(n), y]).mean()
    for together in (10_000, 200):
        got = {r["feature"]: r for r in shuffled_losses(rows, net, scaler, together=together).collect()}
        assert sorted(map(tuple, got.values())) == sorted(map(tuple, shuffled_losses(rows.repartition(7), net, scaler, together=together).collect()))
        assert got["c"]["importance"] == pytest.approx(0, abs=1e-9)
        for k, name in enumerate("ab"):
            others = []
            for _ in range(300):
                moved = x.copy()
                moved[:, k] = rng.permutation(x[:, k])
                others.append(loss(moved))
            assert got[name]["base_loss"] == pytest.approx(loss(x))
            assert abs(got[name]["shuffled_loss"] - np.mean(others)) < 6 * np.std(others)
