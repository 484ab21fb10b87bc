import math

from pyspark.sql import functions as F

from dxspark.functions.labels import encode_label
from dxspark.functions.metrics import predict_at
from dxspark.operators import evaluation as ev
from dxspark.operators import scaling
from dxspark.operators.scores import latest_scores

SCORES = [(1, 0.90), (1, 0.65), (1, 0.45), (1, 0.40), (0, 0.55), (0, 0.35), (0, 0.20), (0, 0.10)]


def _rows(spark):
    return spark.createDataFrame([(i, 7, y, s) for i, (y, s) in enumerate(SCORES)], "id long, model_id int, label int, score double")


def test_labels_exact_codes(spark):
    # Made-up diagnosis codes covering case, space and unknown values.
    df = spark.createDataFrame([("B",), ("M",), ("m",), ("X",), (None,), (" B",), ("B ",), ("Ｍ",)], "d string")
    got = [r[0] for r in df.select(encode_label("d")).collect()]
    assert got == [0, 1, None, None, None, None, None, None]


def test_minmax_cases(spark):
    df = spark.createDataFrame([(10.0, 3.0, 1.0), (20.0, 3.0, None), (30.0, 3.0, 5.0)], "a double, b double, c double")
    sc = scaling.fit(df, ["a", "b", "c"])
    got = [tuple(r) for r in scaling.apply(df, sc).collect()]
    assert got == [(0.0, 0.0, 0.0), (0.5, 0.0, None), (1.0, 0.0, 1.0)]
    later = spark.createDataFrame([(40.0, 3.0, 1.0)], "a double, b double, c double")
    assert scaling.apply(later, sc).first()[0] == 1.5
    nan = spark.createDataFrame([(float("nan"), 1.0, 1.0)], "a double, b double, c double")
    assert scaling.apply(nan, sc).first()[0] is None


def test_sweep_table(spark):
    sw = {r["threshold"]: r for r in ev.sweep(_rows(spark)).collect()}
    expected = {
        0.3: (4, 2, 0, 2, 0.850),
        0.4: (3, 1, 1, 3, 0.750),
        0.5: (2, 1, 2, 3, 0.575),
        0.6: (2, 0, 2, 4, 0.650),
        0.7: (1, 0, 3, 4, 0.475),
    }
    for t, (tp, fp, fn, tn, obj) in expected.items():
        r = sw[t]
        assert (r["tp"], r["fp"], r["fn"], r["tn"]) == (tp, fp, fn, tn)
        assert math.isclose(r["objective"], obj)
    best = ev.best_threshold(ev.sweep(_rows(spark))).first()
    assert best["threshold"] == 0.3


def test_ties_go_to_the_earliest_listed(spark):
    best = ev.best_threshold(ev.sweep(_rows(spark), [0.6, 0.58])).first()
    assert best["threshold"] == 0.6
    high = ev.sweep(_rows(spark), [0.95]).first()
    assert high["precision"] == 0.0 and high["tp"] == 0


def test_no_positive_objective_falls_back(spark):
    rows = spark.createDataFrame([(1, 7, 1, 0.1), (2, 7, 0, 0.9)], "id long, model_id int, label int, score double")
    best = ev.best_threshold(ev.sweep(rows, [0.5])).first()
    assert best["threshold"] == 0.5 and best["objective"] is None


def test_log_loss_and_single_class(spark):
    m = ev.metrics(_rows(spark)).first()
    assert math.isclose(m["loss"], 0.476092, abs_tol=1e-6)
    one = spark.createDataFrame([(1, 7, 1, 0.9), (2, 7, 1, 0.2)], "id long, model_id int, label int, score double")
    r = ev.metrics(one).first()
    assert (r["tp"], r["fn"], r["fp"], r["tn"]) == (1, 1, 0, 0)
    assert r["specificity"] == 0.0 and r["loss"] > 0


def test_strict_threshold(spark):
    rows = spark.createDataFrame([(1, 7, 1, 0.4), (2, 7, 1, None), (3, 7, 1, float("nan"))], "id long, model_id int, label int, score double")
    got = [r[0] for r in rows.select(predict_at("score", 0.4)).collect()]
    assert got == [0, None, None]


def test_latest_score_ties_and_repeats(spark):
    # Made-up score log: a re-score at the same time, an exact repeat and a NaN.
    log = spark.createDataFrame(
        [(1, 5, 1, "2025-01-01 00:00:00", 0.2), (2, 5, 1, "2025-01-01 00:00:00", 0.3), (2, 5, 1, "2025-01-01 00:00:00", 0.3),
         (3, 5, 1, "2024-12-31 00:00:00", 0.9), (4, 6, 1, "2025-01-01 00:00:00", float("nan"))],
        "score_id long, id long, model_id int, scored_at string, score double",
    ).withColumn("scored_at", F.to_timestamp("scored_at"))
    got = {r["id"]: r for r in latest_scores(log).collect()}
    assert got[5]["score_id"] == 2 and got[5]["writes"] == 3
    assert math.isnan(got[6]["score"]) and got[6]["writes"] == 1


def test_empty_inputs(spark):
    from dxspark.operators.scores import scored_rows
    from dxspark.operators.split import stratified_split
    from dxspark.schema import SCORE_LOG, SPECIMENS

    log = spark.createDataFrame([], SCORE_LOG)
    spec = spark.createDataFrame([], SPECIMENS)
    rows = scored_rows(log, spec)
    assert ev.metrics(rows).count() == 0
    assert ev.sweep(rows).count() == 0
    assert stratified_split(spark.createDataFrame([], "id long, label int")).count() == 0


def test_split_single_class_and_tiny(spark):
    from dxspark.operators.split import stratified_split

    one = spark.createDataFrame([(i, 0) for i in range(5)], "id long, label int")
    got = [r["split"] for r in stratified_split(one).collect()]
    assert got.count("valid") == 1 and got.count("train") == 4
    pair = spark.createDataFrame([(1, 0), (2, 1)], "id long, label int")
    got = {r["id"]: r["split"] for r in stratified_split(pair).collect()}
    assert sorted(got.values()) == ["train", "valid"]
