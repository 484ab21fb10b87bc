import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from dxspark.operators import ranking, resampling
from dxspark.plans import ranking as jobs
from dxspark.plans.score_log import SCORED_ROWS_SQL
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("job,sql", [(jobs.roc_auc, jobs.ROC_AUC_SQL), (jobs.model_agreement_by_site, jobs.MODEL_AGREEMENT_BY_SITE_SQL)], ids=["roc_auc", "agreement"])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), data_dir, sql)


def made_up(spark, n=3000, levels=40, seed=3):
    """Scores with many ties, for a model with both labels and one with positives only."""
    rng = np.random.default_rng(seed)
    score = rng.integers(0, levels, n) / levels
    label = (rng.random(n) < score * 0.8).astype(int)
    rows = [(1, float(s), int(y)) for s, y in zip(score, label)] + [(2, 0.5, 1)] * 7
    return rows, spark.createDataFrame(rows, "model_id int, score double, label int")


def test_auc_with_many_ties_equals_all_pairs(spark):
    rows, table = made_up(spark)
    pos, neg = (np.array([s for m, s, y in rows if m == 1 and y == k]) for k in (1, 0))
    want = ((pos[:, None] > neg).sum() + (pos[:, None] == neg).sum() / 2) / len(pos) / len(neg)
    for ranges in (1, 50):
        got = {r["model_id"]: r for r in ranking.area_under_curve(ranking.ranged_counts(table, ranges)).collect()}
        assert got[1]["auc"] == pytest.approx(want, abs=1e-12)
        assert (got[2]["positives"], got[2]["negatives"], got[2]["auc"]) == (7, 0, None)


def least_squares(points):
    """Best rising fit by its definition: the highest, over starts, of the lowest mean of any run from there (made of (score, rows, positives))."""
    n = len(points)
    rows, hits = (np.concatenate([[0], np.cumsum([p[k] for p in points])]) for k in (1, 2))
    mean = lambda a, b: (hits[b] - hits[a]) / (rows[b] - rows[a])
    return [max(min(mean(a, b) for b in range(i + 1, n + 1)) for a in range(i + 1)) for i in range(n)]


@pytest.mark.parametrize("ranges", [1, 50])
def test_calibration_is_the_best_rising_fit(spark, ranges):
    rows, table = made_up(spark)
    counts = defaultdict(lambda: [0, 0])
    for m, s, y in rows:
        if m == 1:
            counts[s][0] += 1
            counts[s][1] += y
    points = [(s, *c) for s, c in sorted(counts.items())]
    blocks = [r for r in ranking.monotone_calibration(ranking.ranged_counts(table, ranges)).orderBy("block").collect() if r["model_id"] == 1]
    assert [r["block"] for r in blocks] == list(range(len(blocks)))
    assert all(a["probability"] < b["probability"] and a["max_score"] < b["min_score"] for a, b in zip(blocks, blocks[1:]))
    for (score, *_), want in zip(points, least_squares(points)):
        assert next(r["probability"] for r in blocks if r["min_score"] <= score <= r["max_score"]) == pytest.approx(want)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_calibration_keeps_all_rows(spark, request, which):
    data_dir = request.getfixturevalue(which)
    want = {r[0]: r[1:] for r in duck(data_dir, SCORED_ROWS_SQL + "SELECT model_id, count(*), sum(label) FROM scored GROUP BY model_id")[1]}
    got = jobs.calibrate_scores(spark, data_dir).groupBy("model_id").agg(F.sum("rows"), F.sum("positives")).collect()
    assert {r[0]: (r[1], r[2]) for r in got} == want


def test_intervals_equal_plain_resampling(spark):
    # Two made-up sites: over all four equally likely draws, sensitivity is 1 once, 0 once and 0.5 twice.
    cells = spark.createDataFrame([(1, "a", 5, 0, 0, 3), (1, "b", 0, 1, 5, 3), (2, None, 3, 0, 1, 0)], "model_id int, site string, tp long, fp long, fn long, tn long")
    got = {r["model_id"]: r for r in resampling.rate_intervals(cells).collect()}
    assert (got[1]["sites"], got[1]["sensitivity"], got[1]["sensitivity_low"], got[1]["sensitivity_high"]) == (2, 0.5, 0.0, 1.0)
    assert got[2]["sensitivity"] == got[2]["sensitivity_low"] == got[2]["sensitivity_high"] == 0.75
    assert got[2]["specificity_low"] == got[2]["specificity_high"] == 0.0


def test_intervals_hold_the_rate_and_repeat(spark, sf001):
    a, b = (sorted(map(tuple, jobs.metric_intervals(spark, sf001).collect())) for _ in range(2))
    assert a == b
    for _, sites, s, s_low, s_high, p, p_low, p_high in a:
        assert sites > 1 and s_low <= s <= s_high and p_low <= p <= p_high


def test_sketches_answer_within_one_percent(spark, sf001, tmp_path):
    _, rows = duck(sf001, "SELECT DISTINCT score_id, model_id, date_trunc('month', scored_at)::DATE, score FROM score_log WHERE score IS NOT NULL AND NOT isnan(score)")
    scores = defaultdict(list)
    for _, model, month, score in rows:
        scores[model, month].append(score)
    got = jobs.score_sketches(spark, sf001, str(tmp_path)).collect()
    assert len(got) == 99 * len(scores)
    for r in got:
        own = np.sort(scores[r["model_id"], r["month"]])
        low, high = np.searchsorted(own, r["score"]) + 1, np.searchsorted(own, r["score"], "right")
        want, slack = math.ceil(r["q"] * len(own) / 100), max(1, 0.01 * len(own))
        assert r["n"] == len(own) and high >= low and low - slack <= want <= high + slack
