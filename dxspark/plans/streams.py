"""Streaming jobs run to completion over the arrivals table (``availableNow``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dxspark.operators.scoring import load_bundles
from dxspark.session import run_folder
from dxspark.sources.tables import read_table
from dxspark.streaming import arrivals as st

PRODUCTION_MODEL = 1


def _bundle(spark: SparkSession, data_dir: str, model_id: int):
    return load_bundles(read_table(spark, data_dir, "models"), read_table(spark, data_dir, "scalers"), [model_id])[model_id]


def score_stream(spark: SparkSession, data_dir: str, model_id: int = PRODUCTION_MODEL, max_files: int | None = None, out_dir: str | None = None) -> DataFrame:
    """Every delivery scored by the production model through a restartable stream.

    With the ``out_dir`` of an earlier call, only files that are new since then are scored, and all scores are returned.
    """
    out = out_dir or run_folder(spark, "score_stream")
    net, scaler = _bundle(spark, data_dir, model_id)
    st.score_stream(st.read_stream(spark, data_dir, max_files=max_files), net, scaler, f"{out}/scored", f"{out}/checkpoint")
    return spark.read.schema("id long, measured_at timestamp, received_at timestamp, score double, prediction int").parquet(
        f"{out}/scored"
    )


def stream_dedup_arrivals(spark: SparkSession, data_dir: str, max_files: int | None = None, out_dir: str | None = None) -> DataFrame:
    """One row per arrived id from its earliest delivery, with its delivery count; ``out_dir`` continues an earlier call."""
    out = out_dir or run_folder(spark, "stream_dedup")
    st.dedup_stream(st.read_stream(spark, data_dir, max_files=max_files), f"{out}/changes", f"{out}/checkpoint")
    return st.current_records(spark, f"{out}/changes")


def stream_hourly_positive_rate(
    spark: SparkSession, data_dir: str, model_id: int = PRODUCTION_MODEL, max_files: int | None = None, out_dir: str | None = None
) -> DataFrame:
    """Per UTC hour of measurement: records, scored, positives and the positive rate; ``out_dir`` continues an earlier call."""
    out = out_dir or run_folder(spark, "stream_hourly")
    net, scaler = _bundle(spark, data_dir, model_id)
    st.hourly_stream(st.read_stream(spark, data_dir, max_files=max_files), net, scaler, f"{out}/changes", f"{out}/checkpoint")
    return st.current_windows(spark, f"{out}/changes")


# Reference SQL (DuckDB) over the same tables, used by the tests.

def _sql():
    from dxspark.plans.models import _forward_sql

    earliest = (
        "SELECT row_number() OVER () AS rid, * FROM (SELECT * FROM (SELECT *, row_number() OVER "
        "(PARTITION BY id ORDER BY received_at) AS rn_ FROM arrivals) WHERE rn_ = 1)"
    )
    every = "SELECT row_number() OVER () AS rid, * FROM arrivals"
    score = _forward_sql(every, "model_id = 1") + """
SELECT r.id, r.measured_at, r.received_at, p.p1 AS score,
  CASE WHEN p.p1 IS NULL THEN NULL WHEN p.p1 > 0.4::DOUBLE THEN 1 ELSE 0 END::INT AS prediction
FROM r LEFT JOIN p ON p.rid = r.rid
"""
    hourly = _forward_sql(earliest, "model_id = 1") + """
SELECT time_bucket(INTERVAL 1 HOUR, r.measured_at) AS window_start, count(*)::BIGINT AS records,
  count(p.p1)::BIGINT AS scored, count(*) FILTER (WHERE p.p1 > 0.4::DOUBLE)::BIGINT AS positives,
  (count(*) FILTER (WHERE p.p1 > 0.4::DOUBLE) / nullif(count(p.p1), 0))::DOUBLE AS positive_rate
FROM r LEFT JOIN p ON p.rid = r.rid GROUP BY 1
"""
    return score, hourly


SCORE_STREAM_SQL, STREAM_HOURLY_POSITIVE_RATE_SQL = _sql()

STREAM_DEDUP_ARRIVALS_SQL = """
SELECT f.id, f.site, f.measured_at, f.received_at, c.deliveries FROM (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY received_at) AS rn FROM arrivals) WHERE rn = 1
) f JOIN (SELECT id, count(*)::BIGINT AS deliveries FROM arrivals GROUP BY id) c USING (id)
"""
