import numpy as np
import pytest

from dxspark.operators.medians import medians
from dxspark.plans import models


@pytest.mark.parametrize("n", [1, 2, 7, 30_001, 30_000])
def test_medians_are_exact(spark, n):
    rng = np.random.default_rng(n)
    # Even values, values in two heaps, few distinct ones, one alone and a long tail.
    table = np.column_stack([rng.random(n), np.arange(n) % 2 * 5.0, rng.integers(0, 4, n), np.full(n, 3.5), rng.lognormal(0, 4, n)])
    rows = spark.createDataFrame(table.tolist(), "a double, b double, c double, d double, e double").repartition(5)
    assert medians(rows, rows.columns, few=100) == pytest.approx(np.median(table, axis=0).tolist(), rel=1e-15)
    assert medians(rows.limit(0), rows.columns) is None
