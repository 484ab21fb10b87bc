"""Headerless raw CSV of labelled records, read with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dxspark.schema import N_FEATURES, raw_schema

# Options that keep every value exactly as written: no trimming, empty field = null,
# NaN spelled "NaN", quoted fields may span lines.
READ_OPTIONS = {
    "header": "false",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "nanValue": "NaN",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
    "encoding": "UTF-8",
}

WRITE_OPTIONS = {
    "header": "false",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def read_raw(spark: SparkSession, path: str, n_features: int = N_FEATURES, multi_line: bool = False) -> DataFrame:
    """Scan raw CSV files into ``id, diagnosis, feature_0 ..``; an empty diagnosis reads as null."""
    df = spark.read.options(**READ_OPTIONS).option("multiLine", str(multi_line).lower()).schema(raw_schema(n_features)).csv(path)
    return df.withColumn("diagnosis", F.nullif(F.col("diagnosis"), F.lit("")))


def write_raw(df: DataFrame, path: str, n_features: int = N_FEATURES) -> None:
    """Write records in the raw layout (no header); values are kept as they are."""
    cols = [c.name for c in raw_schema(n_features)]
    df.select(*cols).write.mode("errorifexists").options(**WRITE_OPTIONS).csv(path)


def overview(df: DataFrame) -> DataFrame:
    """Shape of a raw table: rows, number of columns and their names."""
    names = F.array(*[F.lit(c) for c in df.columns])
    return df.agg(F.count(F.lit(1)).alias("rows")).select(
        "rows", F.lit(len(df.columns)).alias("columns"), names.alias("column_names")
    )
