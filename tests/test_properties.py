import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from dxspark.operators import evaluation as ev
from dxspark.operators.split import stratified_split, train_quotas

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

scores = st.lists(
    st.tuples(st.integers(0, 1), st.one_of(st.floats(0, 1), st.sampled_from([0.3, 0.4, 0.5, 0.0, 1.0]))),
    min_size=1,
    max_size=40,
)
thresholds = st.lists(st.sampled_from([0.1, 0.2, 0.3, 0.35, 0.4, 0.5, 0.6, 0.7, 0.9]), min_size=1, max_size=6)


@SETTINGS
@given(rows=scores, ths=thresholds)
def test_sweep_equals_brute_force(spark, rows, ths):
    df = spark.createDataFrame([(i, 1, y, s) for i, (y, s) in enumerate(rows)], "id long, model_id int, label int, score double")
    got = {r["position"]: r for r in ev.sweep(df, ths).collect()}
    for i, t in enumerate(ths):
        tp = sum(1 for y, s in rows if s > t and y == 1)
        fp = sum(1 for y, s in rows if s > t and y == 0)
        fn = sum(1 for y, s in rows if not s > t and y == 1)
        tn = sum(1 for y, s in rows if not s > t and y == 0)
        r = got[i]
        assert (r["tp"], r["fp"], r["fn"], r["tn"]) == (tp, fp, fn, tn)
        assert r["tp"] + r["fp"] + r["fn"] + r["tn"] == len(rows)
    by_t = sorted(got.values(), key=lambda r: r["threshold"])
    assert all(a["sensitivity"] >= b["sensitivity"] for a, b in zip(by_t, by_t[1:]))


@settings(max_examples=200, deadline=None)
@given(n0=st.integers(0, 500), n1=st.integers(0, 500), test_size=st.sampled_from([0.1, 0.2, 0.25, 0.5]))
def test_quotas_fill_the_training_places(n0, n1, test_size):
    q = train_quotas({0: n0, 1: n1}, test_size)
    n = n0 + n1
    if n == 0:
        return
    assert sum(q.values()) == n - math.ceil(test_size * n)
    assert 0 <= q[0] <= n0 and 0 <= q[1] <= n1
    for c, size in ((0, n0), (1, n1)):
        share = size / n * (n - math.ceil(test_size * n))
        assert math.floor(share) <= q[c] <= math.floor(share) + 1


@SETTINGS
@given(labels=st.lists(st.integers(0, 1), min_size=1, max_size=60), seed=st.integers(0, 1000))
def test_split_is_disjoint_complete_and_partition_free(spark, labels, seed):
    df = spark.createDataFrame([(i * 7919, y) for i, y in enumerate(labels)], "id long, label int")
    a = {r["id"]: r["split"] for r in stratified_split(df, seed=seed).collect()}
    b = {r["id"]: r["split"] for r in stratified_split(df.repartition(5), seed=seed).collect()}
    assert a == b
    assert set(a) == {i * 7919 for i in range(len(labels))}
    q = train_quotas({0: labels.count(0), 1: labels.count(1)})
    for c in (0, 1):
        if c in q:
            assert sum(1 for i, y in enumerate(labels) if y == c and a[i * 7919] == "train") == q[c]
