import math

import pytest
from hypothesis import strategies as st
from dxspark.plans import runs as q
from tests import bruteforce as bf
from tests.oracle import assert_same


@pytest.mark.parametrize(
    "job,sql",
    [
        (q.learning_curves, q.LEARNING_CURVES_SQL),
        (q.run_leaderboard, q.RUN_LEADERBOARD_SQL),
        (q.epoch_log_audit, q.EPOCH_LOG_AUDIT_SQL),
    ],
    ids=["learning_curves", "run_leaderboard", "epoch_log_audit"],
)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), data_dir, sql)


HAND = [
    ({}, [0.6] + [0.5] * 10, 6, "patience", 1),
    ({}, [0.3, 0.14, 0.10, 0.099], 3, "excellent", 2),
    ({}, [0.44 - 0.01 * i for i in range(21)] + [0.24], 21, "good", 20),
    ({}, [0.5, float("nan")], 1, "invalid", 0),
    ({"max_tiny_improvements": 3}, [0.5, 0.499, 0.6, 0.498, 0.497], 4, "tiny", 0),
    ({"absolute_max_epochs": 2}, [0.9, 0.8, 0.7, 0.6, 0.6], 4, "max_epochs", 3),
]


def _reference_replay(losses, s):
    """Written from the rule text, independent of the library class."""
    best, p, t, ck = math.inf, 0, 0, None
    for e, v in losses:
        d = best - v
        if d == d and d > s["min_improvement"]:
            best, p, t, ck = v, 0, 0, e
            continue
        if v < best:
            best, p, t = v, p + 1, t + 1
            if t >= s["max_tiny_improvements"]:
                return e, "tiny", best, ck if ck is not None else e
        else:
            p += 1
        for cond, why in [
            (p >= s["patience"], "patience"),
            (best < s["excellence_threshold"], "excellent"),
            (e >= s["min_epochs"] and best < s["performance_threshold"], "good"),
            (e >= s["absolute_max_epochs"], "max_epochs"),
            (v != v or abs(v) == math.inf, "invalid"),
        ]:
            if cond:
                return e, why, best, ck if ck is not None else e
    e = losses[-1][0]
    return e, "completed", best, ck if ck is not None else e


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_replay_matches_rule_text(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = {r["run_id"]: r for r in q.replay_early_stopping(spark, data_dir).collect()}
    log = bf.table(data_dir, "epoch_log").sort_values("logged_at").groupby(["run_id", "epoch"]).tail(1)
    runs = bf.table(data_dir, "train_runs").set_index("run_id")
    defaults = {"patience": 5, "min_improvement": 0.005, "min_epochs": 20, "performance_threshold": 0.25,
                "excellence_threshold": 0.15, "max_tiny_improvements": 10, "absolute_max_epochs": 80}
    expected = {}
    for run_id, g in log.groupby("run_id"):
        if run_id not in runs.index:
            continue
        cfg = runs.loc[run_id]
        s = {k: (v if cfg[k] is None or (isinstance(cfg[k], float) and math.isnan(cfg[k])) else cfg[k]) for k, v in defaults.items()}
        g = g.sort_values("epoch")
        expected[run_id] = _reference_replay(list(zip(g["epoch"], g["val_loss"])), s)
    assert set(got) == set(expected)
    for run_id, (e, why, best, restored) in expected.items():
        r = got[run_id]
        assert (r["stop_epoch"], r["stop_reason"], r["restored_epoch"]) == (e, why, restored), run_id
        assert r["best_val_loss"] == best or (math.isinf(best) and math.isinf(r["best_val_loss"]))


def test_restore_and_summary_agree(spark, sf001):
    rep = {r["run_id"]: r for r in q.replay_early_stopping(spark, sf001).collect()}
    rest = {r["run_id"]: r for r in q.restore_best_epoch(spark, sf001).collect()}
    assert set(rep) == set(rest)
    for k, r in rest.items():
        assert r["restored_epoch"] == rep[k]["restored_epoch"]
    summ = q.stop_reason_summary(spark, sf001).collect()
    assert sum(r["runs"] for r in summ) == len(rep)


@pytest.mark.parametrize(
    "job,sql",
    [
        (q.replay_early_stopping, q.REPLAY_EARLY_STOPPING_SQL),
        (q.restore_best_epoch, q.RESTORE_BEST_EPOCH_SQL),
        (q.stop_reason_summary, q.STOP_REASON_SUMMARY_SQL),
    ],
    ids=["replay", "restore", "summary"],
)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_replay_jobs_match_sql(spark, request, which, job, sql):
    d = request.getfixturevalue(which)
    assert_same(job(spark, d), d, sql)


_losses = st.lists(
    st.one_of(st.floats(0.0, 1.0), st.sampled_from([float("nan"), float("inf"), 0.5, 0.2, 0.14, 0.1])),
    min_size=1,
    max_size=120,
)
_settings = st.fixed_dictionaries(
    {
        "patience": st.integers(1, 8),
        "min_improvement": st.sampled_from([0.0, 0.001, 0.005, 0.05]),
        "min_epochs": st.integers(0, 30),
        "performance_threshold": st.sampled_from([0.1, 0.25, 0.4]),
        "excellence_threshold": st.sampled_from([0.05, 0.15]),
        "max_tiny_improvements": st.integers(1, 12),
        "absolute_max_epochs": st.integers(1, 100),
    }
)
