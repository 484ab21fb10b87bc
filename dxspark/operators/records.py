"""Row-level validation of raw labelled records: copies, conflicts and quarantine.

Two rows are equal when every column is equal, null equal to null and NaN
equal to NaN -- exactly Spark's grouping semantics, so equality is decided by
grouping on the whole row rather than by a hash that could collide.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dxspark.functions.features import all_numbers
from dxspark.functions.labels import encode_label
from dxspark.schema import feature_names


def distinct_rows(raw: DataFrame) -> DataFrame:
    """One row per distinct full row, as struct ``row`` with its number of copies.

    Copies are combined map-side, so a group of copies holding a large share
    of the table is reduced before the shuffle.
    """
    return raw.groupBy(F.struct(*raw.columns).alias("row")).agg(F.count(F.lit(1)).alias("copies"))


def id_variants(raw: DataFrame) -> DataFrame:
    """Per id, the number of different rows and (when there is only one) that row."""
    d = distinct_rows(raw)
    return d.groupBy(F.col("row.id").alias("id")).agg(
        F.count(F.lit(1)).alias("variants"),
        F.first("row").alias("row"),
        F.sum("copies").alias("rows"),
    )


def deduplicate(raw: DataFrame) -> DataFrame:
    """One row per id whose rows are all equal; ids with differing rows are left out."""
    v = id_variants(raw).where(F.col("variants") == 1)
    return v.select("row.*")


def conflicting_records(raw: DataFrame, diagnosis: str = "diagnosis") -> DataFrame:
    """Ids with two or more different rows, their distinct diagnoses and whether labels disagree."""
    d = distinct_rows(raw).select("row.*")
    lab = F.coalesce(encode_label(F.col(diagnosis)), F.lit(-1))
    g = d.groupBy("id").agg(
        F.count(F.lit(1)).alias("variants"),
        F.array_sort(F.collect_set(diagnosis)).alias("diagnoses"),
        F.count_distinct(lab).alias("_labels"),
    )
    return g.where(F.col("variants") >= 2).select(
        "id", F.col("variants").cast("long"), "diagnoses", (F.col("_labels") > 1).alias("label_conflict")
    )


def clean_rows(
    raw: DataFrame, features: Sequence[str] | None = None, diagnosis: str = "diagnosis", keep: Sequence[str] = ()
) -> DataFrame:
    """One row per clean id: label maps, every feature is a number, the id has no differing row.

    Output: id, label, the columns in ``keep`` and the feature columns.
    """
    features = list(features) if features is not None else feature_names()
    one = deduplicate(raw)
    lab = encode_label(F.col(diagnosis))
    return one.where(lab.isNotNull() & all_numbers(features)).select("id", lab.alias("label"), *keep, *features)


REASONS = ["unmapped_label", "missing_feature", "conflicting_id", "duplicate"]


def quarantine(raw: DataFrame, features: Sequence[str] | None = None, diagnosis: str = "diagnosis") -> DataFrame:
    """Every raw row with the first rejection reason that applies, null for a clean row.

    Of k equal rows one passes and k - 1 are 'duplicate'.  One aggregate per id
    decides: its rows disagree if its smallest and largest differ, and if they
    agree, the one with the smallest per-scan tag passes.
    """
    features = list(features) if features is not None else feature_names()
    cols = raw.columns
    tagged = raw.withColumn("_tag", F.monotonically_increasing_id())
    row = F.struct(*cols)
    ids = tagged.groupBy(F.col("id").alias("_of")).agg((~F.min(row).eqNullSafe(F.max(row))).alias("_differ"), F.min("_tag").alias("_first"))
    j = tagged.join(ids, F.col("id").eqNullSafe(F.col("_of")))
    lab = encode_label(F.col(diagnosis))
    reason = (
        F.when(lab.isNull(), F.lit("unmapped_label"))
        .when(~all_numbers(features), F.lit("missing_feature"))
        .when(F.col("_differ"), F.lit("conflicting_id"))
        .when(F.col("_tag") != F.col("_first"), F.lit("duplicate"))
    )
    return j.select(*cols, reason.alias("reason"))


def write_routed(raw: DataFrame, path: str, features: Sequence[str] | None = None) -> None:
    """Write every raw row with its reason in one job, partitioned by destination:
    ``route=clean`` holds the clean table and ``route=quarantine`` the rejected rows."""
    routed = quarantine(raw, features)
    route = F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    routed.withColumn("route", route).write.mode("errorifexists").partitionBy("route").parquet(path)


def read_routed(spark: SparkSession, path: str, raw: DataFrame) -> DataFrame:
    """The routed rows of a table like ``raw``, also if there are none."""
    extra = [T.StructField("reason", T.StringType()), T.StructField("route", T.StringType())]
    return spark.read.schema(T.StructType([*raw.schema.fields, *extra])).parquet(path)
