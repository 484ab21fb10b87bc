from collections import Counter

import numpy as np
import pyarrow as pa

from dxspark.llm import jobs, language


def plain_counts(text):
    """Runs of one to four characters, with each stretch of other characters than letters as a space."""
    chars = "".join(c if c.isalpha() else " " for c in text)
    while "  " in chars:
        chars = chars.replace("  ", " ")
    return sorted(Counter(chars[i : i + n] for n in language.WIDTHS for i in range(len(chars) - n + 1)).values())


def test_counts_equal_plain_ones():
    texts = ["one two, two!", "", None, "éèê 漢字 -- 12 x", "a", "  ,  "]
    found = list(language.runs(pa.array(texts), 1 << 40))
    for i, t in enumerate(texts):
        counts = [np.unique(bucket[start[i] : end[i]], return_counts=True)[1] for bucket, start, end in found]
        assert sorted(np.concatenate(counts).tolist()) == plain_counts(t or "")


def test_held_out_documents_are_right(spark, sf001):
    rows = jobs.predicted_languages(spark, sf001).join(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang"), "doc_id").filter("held_out and lang_pred != 'und'").collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in rows]) > 0.97
    assert all(0.25 <= r["score"] <= 1 for r in rows)


def test_odd_rows(spark, documents):
    docs = documents.withColumnRenamed("own", "row")
    found = language.predict(docs, language.learn(docs))
    assert found.columns == [c for c in docs.columns if c != "text"] + ["lang_pred", "score"]
    rows = found.collect()
    assert len(rows) == docs.count()
    assert {r["lang_pred"] for r in rows if r["doc_id"] in (900_001, 900_002, 900_006)} == {"und"}
    empty = language.learn(docs.limit(0))
    assert {(r["lang_pred"], r["score"]) for r in language.predict(docs, empty).collect()} == {("und", 0.0)}
    assert language.predict(docs.limit(0), empty).count() == 0
