"""Streaming jobs over arrivals: scoring, de-duplication and hourly monitoring.

All three are restartable: progress and operator state live in the query's
checkpoint folder, sinks are either Spark's exactly-once file sink or
tables written per micro-batch id, so a replayed batch adds nothing new.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dxspark.operators.network import Network
from dxspark.operators.scaling import Scaler
from dxspark.operators.scoring import score
from dxspark.schema import ARRIVALS, DEFAULT_THRESHOLD
from dxspark.streaming import changelog

HOUR_MICROS = 3_600_000_000


def read_stream(spark: SparkSession, folder: str, table: str | None = "arrivals", max_files: int | None = None) -> DataFrame:
    """Arrivals as a stream with the declared schema: the file or folder ``<table>.parquet``
    in ``folder``, or every Parquet file of the folder when ``table`` is None."""
    r = spark.readStream.schema(ARRIVALS)
    if max_files:
        r = r.option("maxFilesPerTrigger", int(max_files))
    # As a pattern the path may name a file as well as a folder.
    return r.parquet(f"{folder.rstrip('/')}/{table}.parque[t]" if table else folder)


def hour_start(ts: Column) -> Column:
    """Start of the UTC hour holding ``ts``, whatever the session time zone."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(HOUR_MICROS)) * F.lit(HOUR_MICROS))


def _run(q: StreamingQuery) -> None:
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def score_stream(
    source: DataFrame,
    net: Network,
    scaler: Scaler,
    sink: str,
    checkpoint: str,
    threshold: float = DEFAULT_THRESHOLD,
) -> None:
    """Score every delivery (stateless, repeats included) into an exactly-once Parquet sink."""
    s = score(source, net, scaler, threshold, keep=["id", "measured_at", "received_at"], model_id=0)
    q = (
        s.select("id", "measured_at", "received_at", "score", "prediction")
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(sink)
    )
    _run(q)


DEDUP_KEYS = ["id"]
DEDUP_VALUES = ["site", "measured_at", "received_at", "deliveries"]
DEDUP_SCHEMA = "id long, site string, measured_at timestamp, received_at timestamp, deliveries long, batch_id long"


def dedup_stream(source: DataFrame, changes: str, checkpoint: str) -> None:
    """Keep each id's earliest delivery and delivery count in the state store.

    Each micro-batch appends the ids it changed to the changelog ``changes``
    (partitioned by batch id); :func:`current_records` reads the latest row
    per id.
    """
    agg = source.groupBy("id").agg(
        F.min(F.struct("received_at", "site", "measured_at")).alias("first"),
        F.count(F.lit(1)).alias("deliveries"),
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        changelog.append(batch.select("id", "first.site", "first.measured_at", "first.received_at", "deliveries"), batch_id, changes)

    q = (
        agg.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _run(q)


def current_records(spark: SparkSession, changes: str, snapshot: str | None = None) -> DataFrame:
    """One row per id: its latest change (optionally starting from a compacted snapshot)."""
    return changelog.current(spark, changes, DEDUP_KEYS, DEDUP_VALUES, snapshot, DEDUP_SCHEMA)


HOURLY_VALUES = ["window_start", "scored", "positive"]
HOURLY_SCHEMA = "id long, window_start timestamp, scored boolean, positive boolean, batch_id long"


def hourly_stream(
    source: DataFrame,
    net: Network,
    scaler: Scaler,
    changes: str,
    checkpoint: str,
    threshold: float = DEFAULT_THRESHOLD,
) -> None:
    """Keep, per id, the hour of measurement and the outcome of its earliest delivery.

    Deliveries are scored statelessly; the state store keeps the earliest per
    id, so one that arrives late takes the place of a later one.  Each
    micro-batch appends the ids it changed to the changelog ``changes``;
    :func:`current_windows` counts them per hour.
    """
    s = score(source, net, scaler, threshold, keep=["id", "measured_at", "received_at"], model_id=0)
    outcome = F.struct(
        "received_at",
        hour_start(F.col("measured_at")).alias("window_start"),
        F.col("score").isNotNull().alias("scored"),
        F.coalesce(F.col("prediction") == 1, F.lit(False)).alias("positive"),
    )
    first = s.select("id", outcome.alias("delivery")).groupBy("id").agg(F.min("delivery").alias("first"))

    def write(batch: DataFrame, batch_id: int) -> None:
        changelog.append(batch.select("id", *[f"first.{c}" for c in HOURLY_VALUES]), batch_id, changes)

    q = (
        first.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _run(q)


def current_windows(spark: SparkSession, changes: str, snapshot: str | None = None) -> DataFrame:
    """Records, scored, positives and positive rate per UTC hour of measurement, late deliveries included."""
    records = changelog.current(spark, changes, ["id"], HOURLY_VALUES, snapshot, HOURLY_SCHEMA)
    hours = records.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("records"), F.count_if("scored").alias("scored"), F.count_if("positive").alias("positives")
    )
    return hours.withColumn("positive_rate", F.try_divide(F.col("positives").cast("double"), F.col("scored").cast("double")))
