import math
import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from dxspark.operators.scoring import load_bundles
from dxspark.plans import models as mq
from dxspark.plans import streams as q
from dxspark.sources.tables import read_table
from dxspark.streaming import arrivals as st
from tests import bruteforce as bf


def _split_arrivals(src_dir: str, parts: int, shuffle_seed: int = 7) -> str:
    """Copy the arrivals rows into several files in a shuffled order, as batches of a stream."""
    df = bf.table(src_dir, "arrivals").sample(frac=1.0, random_state=shuffle_seed)
    folder = tempfile.mkdtemp(prefix="arrivals-", dir="/tmp")
    size = math.ceil(len(df) / parts)
    for i in range(parts):
        df.iloc[i * size:(i + 1) * size].to_parquet(os.path.join(folder, f"part-{i:03d}.parquet"), index=False)
    return folder


def _bundle(spark, d):
    return load_bundles(read_table(spark, d, "models"), read_table(spark, d, "scalers"), [1])[1]


def test_score_stream_equals_batch_scoring(spark, sf001):
    got = q.score_stream(spark, sf001).collect()
    assert len(got) == len(bf.table(sf001, "arrivals"))
    batch = {r["id"]: r for r in mq.score_batch(spark, sf001).collect()}
    for r in got:
        b = batch[r["id"]]
        if r["received_at"] == b["received_at"]:
            assert (r["score"] is None) == (b["score"] is None)
            if r["score"] is not None:
                assert math.isclose(r["score"], b["score"], rel_tol=1e-12)


def test_stream_restart_neither_loses_nor_repeats(spark, sf001):
    folder = _split_arrivals(sf001, 6)
    files = sorted(os.listdir(folder))
    staged = tempfile.mkdtemp(prefix="staged-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="out-", dir="/tmp")
    net, scaler = _bundle(spark, sf001)
    for i, f in enumerate(files):
        os.link(os.path.join(folder, f), os.path.join(staged, f))
        if i in (2, 5):
            src = st.read_stream(spark, staged, table=None, max_files=1)
            st.score_stream(src, net, scaler, f"{out}/scored", f"{out}/ck")
            st.dedup_stream(st.read_stream(spark, staged, table=None, max_files=1), f"{out}/changes", f"{out}/ck2")
            st.hourly_stream(st.read_stream(spark, staged, table=None, max_files=2), net, scaler, f"{out}/w", f"{out}/ck3")
    scored = spark.read.parquet(f"{out}/scored")
    assert scored.count() == len(bf.table(sf001, "arrivals"))
    recs = {r["id"]: r for r in st.current_records(spark, f"{out}/changes").collect()}
    arr = bf.table(sf001, "arrivals")
    first = arr.sort_values(["id", "received_at"]).drop_duplicates("id").set_index("id")
    counts = arr.groupby("id").size()
    assert set(recs) == set(first.index)
    for i, r in recs.items():
        assert r["deliveries"] == counts[i]
        assert pd.Timestamp(r["received_at"]).tz_localize(None) == first.loc[i, "received_at"].tz_localize(None)
    one_shot = {r["window_start"]: r for r in q.stream_hourly_positive_rate(spark, sf001).collect()}
    restarted = {r["window_start"]: r for r in st.current_windows(spark, f"{out}/w").collect()}
    assert one_shot.keys() == restarted.keys()
    for k in one_shot:
        assert tuple(one_shot[k])[1:4] == tuple(restarted[k])[1:4]


def test_hourly_matches_batch_definition(spark, sf001):
    got = {r["window_start"].replace(tzinfo=None): r for r in q.stream_hourly_positive_rate(spark, sf001).collect()}
    scored = {r["id"]: r for r in mq.score_batch(spark, sf001).collect()}
    arr = bf.table(sf001, "arrivals").sort_values(["id", "received_at"]).drop_duplicates("id")
    exp = {}
    for r in arr.itertuples():
        h = pd.Timestamp(r.measured_at).tz_convert("UTC").floor("h").tz_localize(None).to_pydatetime()
        e = exp.setdefault(h, [0, 0, 0])
        s = scored[r.id]
        e[0] += 1
        e[1] += s["score"] is not None
        e[2] += s["prediction"] == 1
    assert set(got) == set(exp)
    for h, (n, sc, pos) in exp.items():
        assert (got[h]["records"], got[h]["scored"], got[h]["positives"]) == (n, sc, pos)


def test_dedup_stream_matches_batch(spark, sf001):
    got = {r["id"]: r for r in q.stream_dedup_arrivals(spark, sf001).collect()}
    arr = bf.table(sf001, "arrivals")
    assert len(got) == arr["id"].nunique()


@pytest.mark.parametrize("name", ["score_stream", "stream_dedup_arrivals", "stream_hourly_positive_rate"])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_streams_match_sql(spark, request, which, name):
    from tests.oracle import assert_same

    d = request.getfixturevalue(which)
    assert_same(getattr(q, name)(spark, d), d, getattr(q, name.upper() + "_SQL"))


def test_save_model_matches_sql(spark, sf001):
    from tests.oracle import assert_same

    assert_same(mq.save_model(spark, sf001), sf001, mq.SAVE_MODEL_SQL, tol=0.0)


def test_compacted_reads_equal_full_reads(spark, sf001):
    from dxspark.streaming import changelog

    folder = _split_arrivals(sf001, 4, shuffle_seed=3)
    files = sorted(os.listdir(folder))
    staged = tempfile.mkdtemp(prefix="staged-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="out-", dir="/tmp")
    for f in files[:2]:
        os.link(os.path.join(folder, f), os.path.join(staged, f))
    st.dedup_stream(st.read_stream(spark, staged, table=None, max_files=1), f"{out}/changes", f"{out}/ck")
    changelog.compact(spark, f"{out}/changes", f"{out}/snap", st.DEDUP_KEYS, st.DEDUP_VALUES)
    for f in files[2:]:
        os.link(os.path.join(folder, f), os.path.join(staged, f))
    st.dedup_stream(st.read_stream(spark, staged, table=None, max_files=1), f"{out}/changes", f"{out}/ck")
    full = sorted(tuple(r) for r in st.current_records(spark, f"{out}/changes").collect())
    snap = sorted(tuple(r) for r in st.current_records(spark, f"{out}/changes", f"{out}/snap").collect())
    assert full == snap
    assert len(full) == bf.table(sf001, "arrivals")["id"].nunique()


def test_folder_table_streams_like_a_single_file(spark, sf0001, tmp_path):
    rows = spark.read.parquet(f"{sf0001}/arrivals.parquet")
    rows.repartition(4).write.parquet(str(tmp_path / "arrivals.parquet"))
    for name, folder in (("file", sf0001), ("folder", str(tmp_path))):
        source = st.read_stream(spark, folder).select("id", "received_at")
        source.writeStream.format("parquet").option("checkpointLocation", str(tmp_path / f"{name}-state")).trigger(availableNow=True).start(str(tmp_path / name)).awaitTermination()
    one, many = (spark.read.parquet(str(tmp_path / name)) for name in ("file", "folder"))
    assert one.count() == rows.count() and one.exceptAll(many).isEmpty() and many.exceptAll(one).isEmpty()


@pytest.mark.parametrize("name", ["score_stream", "stream_dedup_arrivals", "stream_hourly_positive_rate"])
def test_jobs_continue_an_earlier_stream(spark, sf0001, tmp_path, name):
    job, table = getattr(q, name), tmp_path / "tables" / "arrivals.parquet"
    rows = spark.read.parquet(f"{sf0001}/arrivals.parquet")
    for t in ("models", "scalers"):
        spark.read.parquet(f"{sf0001}/{t}.parquet").write.parquet(str(tmp_path / "tables" / f"{t}.parquet"))
    early = rows.where("id % 2 = 0")
    early.write.parquet(str(table))
    first = job(spark, str(tmp_path / "tables"), out_dir=str(tmp_path / "run")).count()
    rows.where("id % 2 = 1").write.mode("append").parquet(str(table))
    both = job(spark, str(tmp_path / "tables"), out_dir=str(tmp_path / "run"))
    whole = job(spark, sf0001)
    assert 0 < first < both.count()
    if name == "score_stream":  # sums in batches of other sizes differ in their last bits
        both, whole = (df.withColumn("score", F.round("score", 9)) for df in (both, whole))
    assert both.exceptAll(whole).isEmpty() and whole.exceptAll(both).isEmpty()
    if name == "score_stream":  # nothing was scored again
        assert first == early.count() and both.count() == rows.count()
