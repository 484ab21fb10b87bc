import pytest

from dxspark.plans import specimens as q
from tests.oracle import assert_same

CASES = [
    (q.encode_labels, q.ENCODE_LABELS_SQL),
    (q.label_audit, q.LABEL_AUDIT_SQL),
    (q.unmapped_labels, q.UNMAPPED_LABELS_SQL),
    (q.class_distribution, q.CLASS_DISTRIBUTION_SQL),
    (q.class_distribution_by_site, q.CLASS_DISTRIBUTION_BY_SITE_SQL),
    (q.dataset_overview, q.DATASET_OVERVIEW_SQL),
    (q.select_features, q.SELECT_FEATURES_SQL),
    (q.deduplicate_specimens, q.DEDUPLICATE_SPECIMENS_SQL),
    (q.conflicting_records, q.CONFLICTING_RECORDS_SQL),
    (q.quarantine_invalid_rows, q.QUARANTINE_INVALID_ROWS_SQL),
    (q.fit_minmax, q.FIT_MINMAX_SQL),
    (q.apply_minmax, q.APPLY_MINMAX_SQL),
    (q.feature_profile, q.FEATURE_PROFILE_SQL),
    (q.stratified_split, q.STRATIFIED_SPLIT_SQL),
    (q.split_summary, q.SPLIT_SUMMARY_SQL),
    (q.class_weights, q.CLASS_WEIGHTS_SQL),
    (q.unscorable_rows, q.UNSCORABLE_ROWS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), data_dir, sql)


def test_split_quotas_hand_worked():
    from dxspark.operators.split import train_quotas

    assert train_quotas({0: 357, 1: 212}) == {0: 285, 1: 170}
    assert train_quotas({0: 10, 1: 5}) == {0: 8, 1: 4}
    assert train_quotas({0: 3, 1: 3}) == {0: 2, 1: 2}


def test_split_refines_large_buckets(spark):
    import dxspark.operators.split as sp

    rows = [(i, i % 3 == 0) for i in range(3000)]
    df = spark.createDataFrame([(i, int(m)) for i, m in rows], "id long, label int")
    small, digits = sp._SMALL, sp._DIGITS
    try:
        sp._SMALL, sp._DIGITS = 20, 1
        refined = {r["id"]: r["split"] for r in sp.stratified_split(df).collect()}
    finally:
        sp._SMALL, sp._DIGITS = small, digits
    plain = {r["id"]: r["split"] for r in sp.stratified_split(df).collect()}
    assert refined == plain
    quota = sp.train_quotas({0: 2000, 1: 1000})
    assert sum(1 for i, s in plain.items() if s == "train" and i % 3 == 0) == quota[1]
    assert sum(1 for i, s in plain.items() if s == "train" and i % 3 != 0) == quota[0]


def test_quarantine_of_an_empty_table(spark, sf0001, tmp_path):
    spark.read.parquet(f"{sf0001}/specimens.parquet").limit(0).write.parquet(str(tmp_path / "specimens.parquet"))
    from dxspark.plans import specimens

    assert specimens.quarantine_invalid_rows(spark, str(tmp_path)).count() == 0
