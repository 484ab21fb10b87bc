import pytest

from dxspark.plans import documents as q
from tests.oracle import assert_same


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_document_features_match_sql(spark, request, which):
    d = request.getfixturevalue(which)
    assert_same(q.document_features(spark, d), d, q.DOCUMENT_FEATURES_SQL)


def test_text_features_on_built_rows(spark):
    rows = [(1, "ab 12", 5), (2, "", 0), (3, "   ", 3), (4, "x x y", 5), (5, None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    got = {r["doc_id"]: r for r in q.text_features(df).collect()}
    assert got[1]["f1"] == 0.4 and got[1]["f2"] == 0.4 and got[1]["f3"] == 1.0
    assert got[2]["f1"] is None and got[2]["f3"] is None
    assert got[3]["f1"] == 0.0 and got[3]["f3"] is None
    assert abs(got[4]["f3"] - 2 / 3) < 1e-12
    assert got[5]["f0"] is None and got[5]["f1"] is None
