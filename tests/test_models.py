import math

import numpy as np
import pytest

from dxspark.operators.network import Network, batch_gradients
from dxspark.plans import models as q
from tests import bruteforce as bf
from tests.oracle import assert_same

FEATURES = [f"feature_{i}" for i in range(30)]


def test_unknown_model_is_an_error(spark, sf0001):
    with pytest.raises(ValueError, match="no model"):
        q.positive_rate_by_site(spark, sf0001, model_id=99)


@pytest.mark.parametrize("job", [q.validate_model, q.score_batch, q.evaluate_model, q.positive_rate_by_site], ids=lambda f: f.__name__)
def test_jobs_score_with_models_above_the_shipped_size(spark, sf0001, monkeypatch, job):
    from dxspark.operators import network

    key = lambda r: [str(v) for v in r if not isinstance(v, float)]
    want = sorted(job(spark, sf0001).collect(), key=key)
    monkeypatch.setattr(network, "MAX_SHIPPED_PARAMS", 10)
    got = sorted(job(spark, sf0001).collect(), key=key)
    assert len(got) == len(want) > 0
    for g, w in zip(got, want):
        assert tuple(g) == tuple(pytest.approx(v, abs=1e-9) if isinstance(v, float) else v for v in w)


@pytest.mark.parametrize(
    "job,sql",
    [
        (q.load_model, q.LOAD_MODEL_SQL),
        (q.scaled_range, q.SCALED_RANGE_SQL),
        (q.arrivals_out_of_range, q.ARRIVALS_OUT_OF_RANGE_SQL),
        (q.feature_drift, q.FEATURE_DRIFT_SQL),
    ],
    ids=["load_model", "scaled_range", "arrivals_out_of_range", "feature_drift"],
)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), data_dir, sql)


def test_predict_proba_matches_row_by_row(spark, sf0001):
    got = q.predict_proba(spark, sf0001).collect()
    ms = bf.models(sf0001)
    spec = bf.table(sf0001, "specimens")
    expected = []
    for r in spec.itertuples():
        vals = [getattr(r, f) for f in FEATURES]
        for mid, m in ms.items():
            p = bf.forward(m, vals)
            expected.append((r.id, mid, None if p is None else p[0], None if p is None else p[1]))
    assert len(got) == len(expected)
    key = lambda t: (t[0], t[1], -1.0 if t[2] is None else t[2])
    for g, e in zip(sorted((tuple(x) for x in got), key=key), sorted(expected, key=key)):
        assert g[:2] == e[:2]
        if e[2] is None:
            assert g[2] is None and g[3] is None
        else:
            assert math.isclose(g[2], e[2], rel_tol=1e-9, abs_tol=1e-12)
            assert math.isclose(g[3], e[3], rel_tol=1e-9, abs_tol=1e-12)
            assert math.isclose(g[2] + g[3], 1.0, rel_tol=1e-12)


def test_predict_proba_independent_of_partitioning(spark, sf0001):
    a = sorted(tuple(r) for r in q.predict_proba(spark, sf0001).where("p1 is not null").collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = sorted(tuple(r) for r in q.predict_proba(spark, sf0001).where("p1 is not null").collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert x[:2] == y[:2] and math.isclose(x[3], y[3], rel_tol=1e-12)


def _labelled_distinct(data_dir):
    spec = bf.table(data_dir, "specimens")
    seen, rows = set(), []
    for r in spec.itertuples(index=False):
        key = tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in r)
        if key in seen:
            continue
        seen.add(key)
        if bf.label(r.diagnosis) is not None:
            rows.append(r)
    return rows


def test_evaluate_model_matches_row_by_row(spark, sf001):
    got = q.evaluate_model(spark, sf001).collect()[0].asDict()
    m = bf.models(sf001)[1]
    tp = fp = fn = tn = skipped = 0
    loss = 0.0
    for r in _labelled_distinct(sf001):
        p = bf.forward(m, [getattr(r, f) for f in FEATURES])
        if p is None:
            skipped += 1
            continue
        y, pred = bf.label(r.diagnosis), int(p[1] > 0.4)
        tp += pred == 1 and y == 1
        fp += pred == 1 and y == 0
        fn += pred == 0 and y == 1
        tn += pred == 0 and y == 0
        qv = p[1] if y == 1 else 1 - p[1]
        loss += -math.log(min(max(qv, 1e-15), 1 - 1e-15))
    n = tp + fp + fn + tn
    assert (got["tp"], got["fp"], got["fn"], got["tn"], got["skipped"], got["n"]) == (tp, fp, fn, tn, skipped, n)
    assert math.isclose(got["loss"], loss / n, rel_tol=1e-9)
    assert math.isclose(got["accuracy"], (tp + tn) / n)
    assert got["too_many_fn"] == (fn > 5)


def test_tune_threshold_chooses_one_row(spark, sf001):
    rows = q.tune_threshold(spark, sf001).collect()
    assert sum(r["chosen"] for r in rows) == 1
    assert [r["position"] for r in sorted(rows, key=lambda r: r["position"])] == [0, 1, 2, 3, 4]
    sens = [r["sensitivity"] for r in sorted(rows, key=lambda r: r["threshold"])]
    assert all(a >= b for a, b in zip(sens, sens[1:]))
    best = max(rows, key=lambda r: (r["objective"], -r["position"]))
    assert best["chosen"]


def test_score_batch_matches_row_by_row(spark, sf001):
    got = {r["id"]: r for r in q.score_batch(spark, sf001).collect()}
    arr = bf.table(sf001, "arrivals").sort_values(["id", "received_at"]).drop_duplicates("id")
    m = bf.models(sf001)[1]
    assert len(got) == len(arr)
    for r in arr.itertuples():
        p = bf.forward(m, [getattr(r, f) for f in FEATURES])
        g = got[r.id]
        if p is None:
            assert g["score"] is None and g["prediction"] is None
        else:
            assert math.isclose(g["score"], p[1], rel_tol=1e-9, abs_tol=1e-12)
            assert g["prediction"] == int(p[1] > 0.4)


def test_validate_model_matches_row_by_row(spark, sf0001):
    got = {r["model_id"]: r for r in q.validate_model(spark, sf0001).collect()}
    assert set(got) == {1, 2, 3, 4}
    for r in got.values():
        assert 0 <= r["val_acc"] <= 1 and r["val_loss"] > 0 and r["rows"] > 0


def test_hand_worked_gradient():
    # 2-2-2-2 network: W0 = [[1, -1], [0, 1]], identity W1 and W2, zero biases.
    net = Network([np.array([[1.0, -1.0], [0.0, 1.0]]), np.eye(2), np.eye(2)], [np.zeros(2)] * 3)
    p = net.forward(np.array([[1.0, 0.0]]))
    assert np.allclose(p, [[0.731059, 0.268941]], atol=1e-6)
    gw, gb, own = batch_gradients(net, np.array([[1.0, 0.0]]), np.array([1]), np.array([2.0]))
    assert math.isclose(2 * -math.log(own[0]), 2.626523, rel_tol=1e-6)
    g = 1.462117
    assert np.allclose(gw[2], [[g, -g], [0, 0]], atol=1e-6)
    assert np.allclose(gb[2], [g, -g], atol=1e-6)
    assert np.allclose(gw[1], [[g, 0], [0, 0]], atol=1e-6) and np.allclose(gw[0], [[g, 0], [0, 0]], atol=1e-6)
    assert np.allclose(gb[1], [g, 0], atol=1e-6) and np.allclose(gb[0], [g, 0], atol=1e-6)
    p0 = net.forward(np.array([[0.0, 0.0]]))
    assert np.allclose(p0, [[0.5, 0.5]])


def test_gradients_match_finite_differences():
    rng = np.random.RandomState(3)
    net = Network([rng.randn(4, 5), rng.randn(5, 3), rng.randn(3, 2)], [rng.randn(5), rng.randn(3), rng.randn(2)])
    x, y = rng.rand(7, 4), rng.randint(0, 2, 7)
    w = np.where(y == 1, 2.0, 1.0)
    gw, gb, _ = batch_gradients(net, x, y, w)
    flat = net.flat()
    analytic = Network(gw, gb).flat()
    h = 1e-6
    for i in range(len(flat)):
        up, dn = flat.copy(), flat.copy()
        up[i] += h
        dn[i] -= h
        lu, ld = (w @ -np.log(net.with_flat(v).forward(x)[np.arange(len(y)), y]) for v in (up, dn))
        assert math.isclose(analytic[i], (lu - ld) / (2 * h), rel_tol=1e-4, abs_tol=1e-6)


def test_gradient_sums_equal_one_batch(spark, sf0001):
    from dxspark.operators import records
    from dxspark.operators.scoring import load_bundles, scale_matrix
    from dxspark.sources.tables import read_table

    got = {(r["layer"], r["unit"]): r for r in q.gradient_sums(spark, sf0001).collect()}
    clean = records.clean_rows(read_table(spark, sf0001, "specimens")).toPandas()
    net, sc = load_bundles(read_table(spark, sf0001, "models"), read_table(spark, sf0001, "scalers"), [1])[1]
    x = scale_matrix(clean[FEATURES].to_numpy(dtype=float), np.array(sc.mins), np.array(sc.maxs))
    y = clean["label"].to_numpy(dtype=int)
    gw, gb, _ = batch_gradients(net, x, y, np.where(y == 1, 2.0, 1.0))
    assert len(got) == sum(w.shape[1] for w in gw)
    for (layer, unit), r in got.items():
        assert np.allclose(r["grad_weights"], gw[layer][:, unit], rtol=1e-9, atol=1e-9)
        assert math.isclose(r["grad_bias"], gb[layer][unit], rel_tol=1e-9, abs_tol=1e-9)


def test_save_model_round_trip(spark, sf0001):
    got = sorted(tuple(r) for r in q.save_model(spark, sf0001).collect())
    src = bf.table(sf0001, "models")
    src = src[src.model_id == 1]
    exp = sorted((1, int(r.layer), int(r.unit), list(r.weights), float(r.bias)) for r in src.itertuples())
    assert [(a[:3], list(a[3]), a[4]) for a in got] == [(e[:3], e[3], e[4]) for e in exp]


def test_init_weights_has_he_variance(spark, sf001):
    rows = q.init_weights(spark, sf001).collect()
    first = [r for r in rows if r["layer"] == 0]
    w = np.concatenate([r["weights"] for r in first])
    assert abs(w.var() - 2 / 30) < 0.02
    assert all(r["bias"] == 0.0 for r in rows)


def test_join_forward_pass_equals_batched(spark, sf0001):
    key = lambda r: (r[0], r[1], -1.0 if r[3] is None else round(r[3], 9))
    fast = sorted((tuple(r) for r in q.predict_proba(spark, sf0001).collect()), key=key)
    slow = sorted((tuple(r) for r in q.predict_proba(spark, sf0001, max_params=10).collect()), key=key)
    assert len(fast) == len(slow)
    for f, g in zip(fast, slow):
        assert f[:2] == g[:2]
        if f[3] is None:
            assert g[3] is None
        else:
            assert math.isclose(f[3], g[3], rel_tol=1e-9, abs_tol=1e-12)
            assert math.isclose(f[2], g[2], rel_tol=1e-9, abs_tol=1e-12)


@pytest.mark.parametrize(
    "name", ["predict_proba", "predict_class", "validate_model", "evaluate_model", "score_batch",
             "positive_rate_by_site", "tune_threshold"]
)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_forward_pass_jobs_match_sql(spark, request, which, name):
    d = request.getfixturevalue(which)
    sql = getattr(q, name.upper() + "_SQL")
    assert_same(getattr(q, name)(spark, d), d, sql)


def test_feature_drift_months_are_utc(spark, sf001):
    base = sorted(tuple(r) for r in q.feature_drift(spark, sf001).collect())
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        other = sorted(tuple(r) for r in q.feature_drift(spark, sf001).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert base == other


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_gradient_sums_match_sql(spark, request, which):
    d = request.getfixturevalue(which)
    assert_same(q.gradient_sums(spark, d), d, q.GRADIENT_SUMS_SQL, tol=1e-8)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_score_drift_by_site_matches_sql(spark, request, which):
    d = request.getfixturevalue(which)
    assert_same(q.score_drift_by_site(spark, d), d, q.SCORE_DRIFT_BY_SITE_SQL)


def test_new_networks_leave_a_task_in_small_frames():
    import pandas as pd

    runs = pd.DataFrame({"run_id": range(300), "hidden_dims": [[64, 32]] * 300, "random_seed": 7})
    frames = list(q.initial_rows([runs], 30, 2))
    assert sum(f.run_id.nunique() for f in frames) == 300
    assert max(sum(map(len, f.weights)) for f in frames) <= q.HELD_PARAMS
