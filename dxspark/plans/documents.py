"""Document quality: text features for the classifier, and the classifier itself."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dxspark.operators.prepare import prepare_labelled
from dxspark.plans.workflow import _train_tune_report
from dxspark.session import run_folder
from dxspark.sources.tables import read_table

DOC_FEATURES = ["f0", "f1", "f2", "f3"]


def text_features(docs: DataFrame, text: str = "text", n_chars: str = "n_chars") -> DataFrame:
    """Four numeric features of a text, over its Unicode code points.

    f0 = ln(1 + n_chars); f1 = share of letters (category L); f2 = share of
    decimal digits (Nd); f3 = distinct words / words, words being the
    non-empty pieces between U+0020 spaces, compared exactly.
    """
    t = F.col(text)
    n = F.length(t)
    letters = F.length(F.regexp_replace(t, r"\P{L}", ""))
    digits = F.length(F.regexp_replace(t, r"\P{Nd}", ""))
    words = F.filter(F.split(t, " "), lambda w: w != F.lit(""))
    return docs.select(
        "*",
        F.log1p(F.col(n_chars).cast("double")).alias("f0"),
        F.when(n > 0, letters / n).alias("f1"),
        F.when(n > 0, digits / n).alias("f2"),
        F.when(F.size(words) > 0, F.size(F.array_distinct(words)) / F.size(words)).alias("f3"),
    )


def document_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled numeric table from documents: label = 1 - quality, and four text features."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(F.col("quality").isin(0, 1))
    j = docs.join(labels, "doc_id")
    f = text_features(j)
    return f.select("doc_id", (F.lit(1) - F.col("quality")).cast("int").alias("label"), *DOC_FEATURES)


def document_quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the network on document features, tune the threshold on the validation split,
    and report the chosen threshold with its confusion counts and accuracy."""
    out = run_folder(spark, "document_quality")
    feats = document_features(spark, data_dir)
    ok = feats
    for c in DOC_FEATURES:
        ok = ok.where(F.col(c).isNotNull())
    p = prepare_labelled(ok.withColumnRenamed("doc_id", "id"), out, DOC_FEATURES)
    r = _train_tune_report(spark, p, hidden=(32, 16))
    return r.select("threshold", "n", "tp", "fp", "fn", "tn", "accuracy")


DOCUMENT_FEATURES_SQL = """
SELECT d.doc_id, (1 - l.quality)::INT AS label, ln(1 + d.n_chars::DOUBLE) AS f0,
  CASE WHEN length(d.text) > 0 THEN length(regexp_replace(d.text, '\\PL', '', 'g')) / length(d.text) END AS f1,
  CASE WHEN length(d.text) > 0 THEN length(regexp_replace(d.text, '\\P{Nd}', '', 'g')) / length(d.text) END AS f2,
  CASE WHEN len(list_filter(string_split(d.text, ' '), lambda w: w <> '')) > 0
    THEN len(list_distinct(list_filter(string_split(d.text, ' '), lambda w: w <> '')))
      / len(list_filter(string_split(d.text, ' '), lambda w: w <> '')) END AS f3
FROM documents d JOIN labels l USING (doc_id) WHERE l.quality IN (0, 1)
"""
