"""Prepared tables partitioned by split, and reading one split back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dxspark.functions.features import feature_vector
from dxspark.schema import feature_names
from dxspark.sources.fs import new_version, newest


def write_splits(df: DataFrame, path: str, fmt: str = "parquet", split_col: str = "split") -> None:
    """Write the table partitioned by split as a new version at ``path``, which readers then take.

    Older versions stay as they are.  Parquet carries the schema; CSV gets a header row.  No index column is written.
    """
    path = new_version(path)
    w = df.write.mode("errorifexists").partitionBy(split_col)
    if fmt == "csv":
        w.option("header", "true").csv(path)
    else:
        w.parquet(path)


def read_split(spark: SparkSession, path: str, split: str | None = None, fmt: str = "parquet", schema=None) -> DataFrame:
    """Read the newest version of a prepared table (one split when given; the partition filter prunes the rest)."""
    path = newest(spark, path) or path
    r = spark.read
    if fmt == "csv":
        r = r.option("header", "true")
        if schema is not None:
            r = r.schema(schema)
        df = r.csv(path)
    else:
        df = r.parquet(path)
    if split is not None:
        df = df.where(F.col("split") == F.lit(split))
    return df


def split_counts(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Rows read back per split."""
    return read_split(spark, path, fmt=fmt).groupBy("split").agg(F.count(F.lit(1)).alias("rows"))


def as_vectors(df: DataFrame, features=None, key: str = "id", label: str = "label") -> DataFrame:
    """``key, label, features`` with the features as one array in position order."""
    features = list(features) if features is not None else feature_names()
    return df.select(key, F.col(label).cast("int").alias("label"), feature_vector(features).alias("features"))
