import math

import pytest

from dxspark.plans import workflow as q
from tests.oracle import assert_same

CASES = [
    (q.prepare_dataset, q.PREPARE_DATASET_SQL),
    (q.read_prepared, q.READ_PREPARED_SQL),
    (q.write_splits_job, q.WRITE_SPLITS_SQL),
    (q.fit_minmax_train_only, q.FIT_MINMAX_TRAIN_ONLY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    d = request.getfixturevalue(which)
    assert_same(job(spark, d), d, sql)


def test_csv_files_prepare_like_the_table(spark, sf0001, tmp_path):
    from dxspark.sources.raw_csv import write_raw
    from dxspark.sources.tables import read_table

    write_raw(read_table(spark, sf0001, "specimens"), str(tmp_path / "raw"))
    got = q.prepare_csv(spark, str(tmp_path / "raw")).toPandas().sort_values("id", ignore_index=True)
    assert got.equals(q.prepare_dataset(spark, sf0001).toPandas().sort_values("id", ignore_index=True))
    part = q.prepare_csv(spark, str(tmp_path / "raw"), test_size=0.5, seed=1)
    assert abs(part.where("split = 'valid'").count() - len(got) / 2) <= 1


def test_write_splits_csv_round_trip(spark, sf0001):
    got = {r["split"]: r["rows"] for r in q.write_splits_job(spark, sf0001, fmt="csv").collect()}
    exp = {r["split"]: r["rows"] for r in q.write_splits_job(spark, sf0001).collect()}
    assert got == exp


def test_train_model_meets_quality_bar(spark, sf001):
    import numpy as np

    from dxspark.operators.network import Network

    model = q.train_model(spark, sf001, epochs=30).collect()
    shapes = sorted({(r["layer"], len(r["weights"])) for r in model})
    assert shapes == [(0, 30), (1, 32), (2, 16)]
    assert all(math.isfinite(w) for r in model for w in r["weights"]) and all(math.isfinite(r["bias"]) for r in model)
    valid = q.prepare_dataset(spark, sf001).where("split = 'valid'").toPandas()
    x = valid[[f"feature_{i}" for i in range(30)]].to_numpy(dtype=float)
    y = valid["label"].to_numpy()
    p = Network.from_rows(model).forward(x)
    acc = float(((p[:, 1] > p[:, 0]).astype(int) == y).mean())
    majority = max(y.mean(), 1 - y.mean())
    assert acc >= 0.9 and acc > majority


def test_document_classifier_quality(spark, sf001):
    from dxspark.plans import documents

    r = documents.document_quality_classifier(spark, sf001).collect()[0]
    assert r["tp"] + r["fp"] + r["fn"] + r["tn"] == r["n"]
    assert r["n"] < 50 or r["accuracy"] >= 0.9


def test_workflow_quality_and_laws(spark, sf001):
    r = q.prepare_train_evaluate(spark, sf001).collect()[0]
    assert r["tp"] + r["fp"] + r["fn"] + r["tn"] == r["n"]
    assert r["accuracy"] >= 0.9 and r["sensitivity"] >= 0.8
    assert math.isclose(r["sensitivity"], r["tp"] / (r["tp"] + r["fn"]))


def test_epoch_orders_differ(spark, sf0001):
    rows = q.epoch_shuffle(spark, sf0001).collect()
    by = {}
    for r in rows:
        by.setdefault(r["epoch"], {})[r["id"]] = (r["shard"], r["position"])
    assert set(by[0]) == set(by[1])
    assert any(by[0][i] != by[1][i] for i in by[0])


def test_a_new_save_replaces_the_old_for_readers(spark, tmp_path):
    from dxspark.sources.splits import read_split, write_splits

    target = tmp_path / "existing"
    target.mkdir()
    (target / "keep.txt").write_text("not a table of this library")
    for n in (1, 2):
        write_splits(spark.range(n).selectExpr("id", "'train' AS split"), str(target))
        assert read_split(spark, str(target)).count() == n
    assert (target / "keep.txt").exists()


def test_grid_chunking_does_not_change_results(spark, sf0001):
    one = sorted(tuple(r) for r in q.train_run_grid(spark, sf0001, configs_per_job=1).collect())
    all_ = sorted(tuple(r) for r in q.train_run_grid(spark, sf0001).collect())
    assert one == all_
    assert sorted(r[-1] for r in all_) == list(range(1, len(all_) + 1))


def test_train_save_and_evaluate_through_jobs(spark, sf0001, tmp_path):
    from dxspark.plans import models

    out = str(tmp_path / "run")
    model = q.train_model(spark, sf0001, epochs=20, out_dir=out, hidden_dims=[8], learning_rate=0.01, batch_size=8).collect()
    assert sorted({(r["layer"], len(r["weights"])) for r in model}) == [(0, 30), (1, 8)]
    bundles = f"{out}/bundles"
    swept = models.tune_threshold(spark, sf0001, 0, bundles=bundles).where("chosen").first()
    report = models.evaluate_model(spark, sf0001, 0, swept["threshold"], bundles=bundles).first()
    assert (report["tp"], report["fp"], report["fn"], report["tn"]) == (swept["tp"], swept["fp"], swept["fn"], swept["tn"])
    assert report["accuracy"] > 0.8


def test_interrupted_training_is_finished_from_its_folder(spark, sf0001, tmp_path, monkeypatch):
    import dxspark.plans.workflow as w

    whole = w.train_with_early_stopping(spark, sf0001, epochs=24, hidden_dims=(8,), out_dir=str(tmp_path / "whole"))
    fit = w.fit
    monkeypatch.setattr(w, "fit", lambda *a, **kw: (fit(*a, **kw, stop_after=13), 1 / 0))  # broken off after 13 epochs
    with pytest.raises(ZeroDivisionError):
        w.train_with_early_stopping(spark, sf0001, epochs=24, hidden_dims=(8,), out_dir=str(tmp_path / "cut"))
    seen = []
    monkeypatch.setattr(w, "fit", lambda *a, **kw: (seen.append(kw), fit(*a, **kw))[1])
    for _ in range(2):  # the second call finds it finished
        done = w.resume_training(spark, sf0001, out_dir=str(tmp_path / "cut"))
        assert sorted(map(tuple, done.collect())) == sorted(map(tuple, whole.collect()))
    assert len(seen) == 1
    assert w.load_bundle(spark, str(tmp_path / "cut" / "bundles"), 0).model.exceptAll(w.load_bundle(spark, str(tmp_path / "whole" / "bundles"), 0).model).isEmpty()
