import pytest

from dxspark.plans import score_log as q
from tests.oracle import assert_same

CASES = [
    (q.accuracy, q.ACCURACY_SQL),
    (q.binary_log_loss, q.BINARY_LOG_LOSS_SQL),
    (q.weighted_log_loss, q.WEIGHTED_LOG_LOSS_SQL),
    (q.confusion_matrix, q.CONFUSION_MATRIX_SQL),
    (q.diagnostic_metrics, q.DIAGNOSTIC_METRICS_SQL),
    (q.quality_flags, q.QUALITY_FLAGS_SQL),
    (q.model_scorecard, q.MODEL_SCORECARD_SQL),
    (q.metrics_by_site, q.METRICS_BY_SITE_SQL),
    (q.threshold_sweep, q.THRESHOLD_SWEEP_SQL),
    (q.best_threshold, q.BEST_THRESHOLD_SQL),
    (q.fine_threshold_sweep, q.FINE_THRESHOLD_SWEEP_SQL),
    (q.safe_threshold, q.SAFE_THRESHOLD_SQL),
    (q.label_outcomes, q.LABEL_OUTCOMES_SQL),
    (q.sample_report, q.SAMPLE_REPORT_SQL),
    (q.misclassified_records, q.MISCLASSIFIED_RECORDS_SQL),
    (q.latest_scores, q.LATEST_SCORES_SQL),
    (q.apply_threshold, q.APPLY_THRESHOLD_SQL),
    (q.compare_models, q.COMPARE_MODELS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), data_dir, sql)


def test_score_quantiles_rank_bound(spark, sf001):
    import bisect
    import math

    from tests.oracle import duck

    _, rows = duck(sf001, q.LATEST_SCORES_SQL)
    by = {}
    for r in rows:
        s = r[4]
        if s is not None and not math.isnan(s):
            by.setdefault(r[1], []).append(s)
    got = q.score_quantiles(spark, sf001).collect()
    assert {r["model_id"] for r in got} == set(by)
    for r in got:
        vals = sorted(by[r["model_id"]])
        n = len(vals)
        target = math.ceil(r["q"] / 100 * n)
        lo, hi = bisect.bisect_left(vals, r["score"]) + 1, bisect.bisect_right(vals, r["score"])
        assert lo <= hi, "returned value must be one of the scores"
        assert lo - 0.001 * n <= target <= hi + 0.001 * n
    for m in by:
        seq = [r["score"] for r in sorted((r for r in got if r["model_id"] == m), key=lambda r: r["q"])]
        assert seq == sorted(seq)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_calibration_curve_matches_sql(spark, request, which):
    d = request.getfixturevalue(which)
    assert_same(q.calibration_curve(spark, d), d, q.CALIBRATION_CURVE_SQL)
