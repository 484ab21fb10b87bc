"""Min-max scaler: fit as one aggregate, apply as column arithmetic on literals.

A fitted scaler is model-sized (two numbers per feature), so it travels to
executors inside the plan as literals and Catalyst folds it into the
projection; no join or broadcast of a table is needed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dxspark.functions.features import is_number, minmax
from dxspark.schema import feature_names

SCALER_SCHEMA = T.StructType(
    [
        T.StructField("pos", T.IntegerType(), False),
        T.StructField("feature", T.StringType(), False),
        T.StructField("min", T.DoubleType(), True),
        T.StructField("max", T.DoubleType(), True),
    ]
)


@dataclass(frozen=True)
class Scaler:
    features: tuple[str, ...]
    mins: tuple[float | None, ...]
    maxs: tuple[float | None, ...]

    def to_df(self, spark: SparkSession) -> DataFrame:
        rows = [(i, f, lo, hi) for i, (f, lo, hi) in enumerate(zip(self.features, self.mins, self.maxs))]
        return spark.createDataFrame(rows, SCALER_SCHEMA)

    @staticmethod
    def from_df(df: DataFrame) -> "Scaler":
        rows = sorted(df.select("pos", "feature", "min", "max").collect(), key=lambda r: r[0])
        return Scaler(tuple(r[1] for r in rows), tuple(r[2] for r in rows), tuple(r[3] for r in rows))


def fit_stats(df: DataFrame, features: Sequence[str] | None = None) -> DataFrame:
    """Per feature position: min and max over numbers (null and NaN ignored; null when none)."""
    features = list(features) if features is not None else feature_names()
    aggs = []
    for f in features:
        v = F.when(is_number(f), F.col(f))
        aggs += [F.min(v).alias(f"lo_{f}"), F.max(v).alias(f"hi_{f}")]
    one = df.agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(i).alias("pos"), F.lit(f).alias("feature"),
                F.col(f"lo_{f}").alias("min"), F.col(f"hi_{f}").alias("max"),
            )
            for i, f in enumerate(features)
        ]
    )
    return one.select(F.inline(entries))


def fit(df: DataFrame, features: Sequence[str] | None = None) -> Scaler:
    return Scaler.from_df(fit_stats(df, features))


def scaled_columns(scaler: Scaler, source: Sequence[str] | None = None) -> list:
    """Scaled expressions for each feature, named as the scaler's features."""
    source = list(source) if source is not None else list(scaler.features)
    out = []
    for f, name, lo, hi in zip(source, scaler.features, scaler.mins, scaler.maxs):
        if lo is None or hi is None:
            out.append(F.lit(None).cast("double").alias(name))
        else:
            out.append(minmax(F.col(f), float(lo), float(hi)).alias(name))
    return out


def apply(df: DataFrame, scaler: Scaler, keep: Sequence[str] = ()) -> DataFrame:
    """Replace the scaler's feature columns by their scaled values (unclipped)."""
    return df.select(*keep, *scaled_columns(scaler))


def profile(df: DataFrame, features: Sequence[str] | None = None) -> DataFrame:
    """Per feature: rows, nulls, NaNs, then min, max, mean and sample stddev over the numbers."""
    features = list(features) if features is not None else feature_names()
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for f in features:
        v = F.when(is_number(f), F.col(f))
        aggs += [
            F.count_if(F.col(f).isNull()).alias(f"nu_{f}"),
            F.count_if(F.isnan(F.col(f))).alias(f"na_{f}"),
            F.min(v).alias(f"lo_{f}"),
            F.max(v).alias(f"hi_{f}"),
            F.avg(v).alias(f"mu_{f}"),
            F.stddev_samp(v).alias(f"sd_{f}"),
        ]
    one = df.agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(i).alias("pos"),
                F.col("_rows").alias("rows"),
                F.col(f"nu_{f}").alias("nulls"),
                F.col(f"na_{f}").alias("nans"),
                F.col(f"lo_{f}").alias("min"),
                F.col(f"hi_{f}").alias("max"),
                F.col(f"mu_{f}").alias("mean"),
                F.col(f"sd_{f}").alias("stddev"),
            )
            for i, f in enumerate(features)
        ]
    )
    return one.select(F.inline(entries))
