"""Jobs over the raw labelled records: labels, copies, conflicts, scaling and splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dxspark.functions.features import bad_positions, feature_vector
from dxspark.functions.labels import encode_label
from dxspark.operators import records, scaling
from dxspark.operators.split import stratified_split as split_rows
from dxspark.schema import CLASS_WEIGHT, feature_names
from dxspark.session import checkpoint_root, run_folder
from dxspark.sources.tables import read_table

FEATURES = feature_names()


def _specimens(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "specimens")


def encode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row with its stored diagnosis and exact-code label (null when unmapped)."""
    s = _specimens(spark, data_dir)
    return s.select("id", "diagnosis", encode_label("diagnosis").alias("label"))


def label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per distinct stored diagnosis (null is its own value) and whether it maps."""
    g = _specimens(spark, data_dir).groupBy("diagnosis").agg(F.count(F.lit(1)).alias("rows"))
    lab = encode_label("diagnosis")
    return g.select("diagnosis", "rows", lab.alias("label"), lab.isNull().alias("unmapped"))


def unmapped_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows whose diagnosis does not map, for correction or quarantine."""
    s = _specimens(spark, data_dir)
    return s.where(encode_label("diagnosis").isNull()).select("id", "site", "diagnosis")


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of class 0, class 1 and unmapped, zero counts included."""
    lab = encode_label("diagnosis")
    one = _specimens(spark, data_dir).agg(
        F.count_if(lab == 0).alias("c0"), F.count_if(lab == 1).alias("c1"), F.count_if(lab.isNull()).alias("cn")
    )
    cells = F.array(
        F.struct(F.lit(0).alias("label"), F.col("c0").alias("rows")),
        F.struct(F.lit(1).alias("label"), F.col("c1").alias("rows")),
        F.struct(F.lit(None).cast("int").alias("label"), F.col("cn").alias("rows")),
    )
    return one.select(F.inline(cells))


def class_distribution_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sending site: benign, malignant and unmapped rows and the malignant share."""
    lab = encode_label("diagnosis")
    g = _specimens(spark, data_dir).groupBy("site").agg(
        F.count_if(lab == 0).alias("benign"), F.count_if(lab == 1).alias("malignant"), F.count_if(lab.isNull()).alias("unmapped")
    )
    share = F.try_divide(F.col("malignant").cast("double"), (F.col("benign") + F.col("malignant")).cast("double"))
    return g.select("site", "benign", "malignant", "unmapped", share.alias("malignant_share"))


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, column count and names, and distinct ids of the raw table."""
    s = _specimens(spark, data_dir)
    names = F.array(*[F.lit(c) for c in s.columns])
    one = s.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("id").alias("distinct_ids"))
    return one.select("rows", F.lit(len(s.columns)).alias("columns"), names.alias("column_names"), "distinct_ids")


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw row: id, label and the raw feature vector (nulls and NaN kept in place)."""
    s = _specimens(spark, data_dir)
    return s.select("id", encode_label("diagnosis").alias("label"), feature_vector(FEATURES).alias("features"))


def deduplicate_specimens(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per id whose rows are all equal; conflicting ids are left out."""
    return records.deduplicate(_specimens(spark, data_dir))


def conflicting_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids with differing rows, their distinct diagnoses and whether the label disagrees."""
    return records.conflicting_records(_specimens(spark, data_dir))


def quarantine_invalid_rows(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Route every raw row to the clean table or to quarantine with one reason.

    Writes the routed rows partitioned by destination (``route=clean`` is the
    clean table, ``route=quarantine`` the rejected rows with their reason) and
    ``reason_counts`` under ``out_dir`` (a new run folder by default), and
    returns the routing.
    """
    out_dir = out_dir or run_folder(spark, "quarantine")
    records.write_routed(_specimens(spark, data_dir), f"{out_dir}/routed", FEATURES)
    r = records.read_routed(spark, f"{out_dir}/routed", _specimens(spark, data_dir))
    r.groupBy("reason").agg(F.count(F.lit(1)).alias("rows")).coalesce(1).write.mode("errorifexists").parquet(
        f"{out_dir}/reason_counts"
    )
    return r.select("id", "diagnosis", "reason")


def fit_minmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature position: min and max over all raw rows, ignoring null and NaN."""
    return scaling.fit_stats(_specimens(spark, data_dir), FEATURES)


def apply_minmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row scaled with the scaler fitted on all rows (unclipped, null stays null)."""
    s = _specimens(spark, data_dir)
    scaler = scaling.fit(s, FEATURES)
    scaled = scaling.apply(s.select("id", encode_label("diagnosis").alias("label"), *FEATURES), scaler, keep=["id", "label"])
    return scaled.select("id", "label", feature_vector(FEATURES).alias("features"))


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature: rows, nulls, NaNs, and min, max, mean, stddev over the numbers."""
    return scaling.profile(_specimens(spark, data_dir), FEATURES)


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.clean_rows(_specimens(spark, data_dir), FEATURES)


def stratified_split(spark: SparkSession, data_dir: str, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Clean records split 80/20 with exact per-class quotas, seeded and repeatable."""
    checkpoint_root(spark)
    clean = _clean(spark, data_dir).select("id", "label").checkpoint()
    return split_rows(clean, test_size, seed).select("id", "label", "split")


def split_summary(spark: SparkSession, data_dir: str, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Size and class counts of each split."""
    s = stratified_split(spark, data_dir, test_size, seed)
    return s.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("label") == 0).alias("benign"),
        F.count_if(F.col("label") == 1).alias("malignant"),
    )


def class_weights(spark: SparkSession, data_dir: str, class_weight: float = CLASS_WEIGHT) -> DataFrame:
    """Per class of the clean records: rows, training weight and total weight."""
    one = _clean(spark, data_dir).agg(
        F.count_if(F.col("label") == 0).alias("c0"), F.count_if(F.col("label") == 1).alias("c1")
    )
    cells = F.array(
        F.struct(F.lit(0).alias("label"), F.col("c0").alias("rows"), F.lit(1.0).alias("weight")),
        F.struct(F.lit(1).alias("label"), F.col("c1").alias("rows"), F.lit(float(class_weight)).alias("weight")),
    )
    return one.select(F.inline(cells)).withColumn("total_weight", F.col("rows") * F.col("weight"))


def unscorable_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled and arrived records with a null or NaN feature, and the offending positions."""
    parts = []
    for source in ("specimens", "arrivals"):
        t = read_table(spark, data_dir, source)
        parts.append(t.select(F.lit(source).alias("source"), "id", bad_positions(FEATURES).alias("bad_positions")))
    u = parts[0].unionByName(parts[1])
    return u.where(F.size("bad_positions") > 0).distinct()


# Reference SQL (DuckDB) over the same tables, used by the tests.

_LABEL = "CASE WHEN diagnosis = 'B' THEN 0 WHEN diagnosis = 'M' THEN 1 END"
_ALL = ", ".join(["id", "site", "diagnosis"] + FEATURES)
_NUMBERS = " AND ".join(f"({f} IS NOT NULL AND NOT isnan({f}))" for f in FEATURES)

ENCODE_LABELS_SQL = f"SELECT id, diagnosis, ({_LABEL})::INT AS label FROM specimens"

LABEL_AUDIT_SQL = f"""
SELECT diagnosis, count(*)::BIGINT AS rows, ({_LABEL})::INT AS label, ({_LABEL}) IS NULL AS unmapped
FROM specimens GROUP BY diagnosis
"""

UNMAPPED_LABELS_SQL = f"SELECT id, site, diagnosis FROM specimens WHERE ({_LABEL}) IS NULL"

CLASS_DISTRIBUTION_SQL = f"""
SELECT l.label::INT AS label, (SELECT count(*) FROM specimens s WHERE ({_LABEL}) IS NOT DISTINCT FROM l.label)::BIGINT AS rows
FROM (VALUES (0), (1), (NULL)) l(label)
"""

CLASS_DISTRIBUTION_BY_SITE_SQL = f"""
SELECT site, count(*) FILTER (WHERE ({_LABEL}) = 0)::BIGINT AS benign,
  count(*) FILTER (WHERE ({_LABEL}) = 1)::BIGINT AS malignant,
  count(*) FILTER (WHERE ({_LABEL}) IS NULL)::BIGINT AS unmapped,
  (count(*) FILTER (WHERE ({_LABEL}) = 1) / nullif(count(*) FILTER (WHERE ({_LABEL}) IS NOT NULL), 0))::DOUBLE AS malignant_share
FROM specimens GROUP BY site
"""

DATASET_OVERVIEW_SQL = f"""
SELECT count(*)::BIGINT AS rows, 33 AS columns, [{", ".join(repr(c) for c in _ALL.split(", "))}] AS column_names,
  count(DISTINCT id)::BIGINT AS distinct_ids FROM specimens
"""

SELECT_FEATURES_SQL = f"SELECT id, ({_LABEL})::INT AS label, [{', '.join(FEATURES)}]::DOUBLE[] AS features FROM specimens"

_DISTINCT_ROWS = f"SELECT DISTINCT {_ALL} FROM specimens"

DEDUPLICATE_SPECIMENS_SQL = f"""
WITH d AS ({_DISTINCT_ROWS}), one AS (SELECT id FROM d GROUP BY id HAVING count(*) = 1)
SELECT d.* FROM d JOIN one USING (id)
"""

CONFLICTING_RECORDS_SQL = f"""
WITH d AS ({_DISTINCT_ROWS})
SELECT id, count(*)::BIGINT AS variants, list_sort(list_distinct(list(diagnosis))) AS diagnoses,
  count(DISTINCT coalesce(({_LABEL}), -1)) > 1 AS label_conflict
FROM d GROUP BY id HAVING count(*) >= 2
"""

QUARANTINE_INVALID_ROWS_SQL = f"""
WITH v AS (SELECT id, count(*) AS variants FROM ({_DISTINCT_ROWS}) GROUP BY id),
t AS (SELECT *, row_number() OVER (PARTITION BY {_ALL}) AS copy_no FROM specimens)
SELECT t.id, t.diagnosis,
  CASE WHEN ({_LABEL}) IS NULL THEN 'unmapped_label'
       WHEN NOT ({_NUMBERS}) THEN 'missing_feature'
       WHEN v.variants > 1 THEN 'conflicting_id'
       WHEN copy_no > 1 THEN 'duplicate' END AS reason
FROM t JOIN v USING (id)
"""

FIT_MINMAX_SQL = " UNION ALL ".join(
    f"SELECT {i} AS pos, '{f}' AS feature, min(CASE WHEN NOT isnan({f}) THEN {f} END) AS min, "
    f"max(CASE WHEN NOT isnan({f}) THEN {f} END) AS max FROM specimens"
    for i, f in enumerate(FEATURES)
)

_STATS = ", ".join(
    f"min(CASE WHEN NOT isnan({f}) THEN {f} END) AS lo{i}, max(CASE WHEN NOT isnan({f}) THEN {f} END) AS hi{i}"
    for i, f in enumerate(FEATURES)
)
_SCALED = ", ".join(
    f"CASE WHEN {f} IS NULL OR isnan({f}) THEN NULL WHEN hi{i} = lo{i} THEN 0.0 ELSE ({f} - lo{i}) / (hi{i} - lo{i}) END"
    for i, f in enumerate(FEATURES)
)

APPLY_MINMAX_SQL = f"""
WITH s AS (SELECT {_STATS} FROM specimens)
SELECT id, ({_LABEL})::INT AS label, [{_SCALED}]::DOUBLE[] AS features FROM specimens, s
"""

FEATURE_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT {i} AS pos, count(*)::BIGINT AS rows, count(*) FILTER (WHERE {f} IS NULL)::BIGINT AS nulls, "
    f"count(*) FILTER (WHERE isnan({f}))::BIGINT AS nans, min(CASE WHEN NOT isnan({f}) THEN {f} END) AS min, "
    f"max(CASE WHEN NOT isnan({f}) THEN {f} END) AS max, avg(CASE WHEN NOT isnan({f}) THEN {f} END) AS mean, "
    f"stddev_samp(CASE WHEN NOT isnan({f}) THEN {f} END) AS stddev FROM specimens"
    for i, f in enumerate(FEATURES)
)

CLEAN_ROWS_SQL = f"""
WITH d AS ({_DISTINCT_ROWS}), one AS (SELECT id FROM d GROUP BY id HAVING count(*) = 1)
SELECT d.id, ({_LABEL})::INT AS label, {", ".join("d." + f for f in FEATURES)}
FROM d JOIN one USING (id) WHERE ({_LABEL}) IS NOT NULL AND {_NUMBERS}
"""

SPLIT_ROWS_SQL = f"""
WITH c AS ({CLEAN_ROWS_SQL}),
n AS (SELECT count(*) AS n, count(*) - ceil(0.2::DOUBLE * count(*)) AS n_train FROM c),
k AS (SELECT label, count(*) AS nc FROM c GROUP BY label),
f AS (SELECT label, nc, (nc::DOUBLE / n) * n_train AS share, floor((nc::DOUBLE / n) * n_train) AS fl FROM k, n),
lo AS (SELECT (SELECT n_train FROM n) - sum(fl) AS left_over FROM f),
q AS (SELECT label, fl + CASE WHEN row_number() OVER (ORDER BY share - fl DESC, label) <= (SELECT left_over FROM lo)
      THEN 1 ELSE 0 END AS quota FROM f),
s AS (
  SELECT c.id, c.label, CASE WHEN row_number() OVER (PARTITION BY c.label ORDER BY md5('42:' || c.id::VARCHAR), c.id)
    <= q.quota THEN 'train' ELSE 'valid' END AS split
  FROM c JOIN q USING (label)
)
"""

STRATIFIED_SPLIT_SQL = SPLIT_ROWS_SQL + "SELECT id, label, split FROM s"

SPLIT_SUMMARY_SQL = SPLIT_ROWS_SQL + """
SELECT split, count(*)::BIGINT AS rows, count(*) FILTER (WHERE label = 0)::BIGINT AS benign,
  count(*) FILTER (WHERE label = 1)::BIGINT AS malignant FROM s GROUP BY split
"""

CLASS_WEIGHTS_SQL = f"""
WITH c AS ({CLEAN_ROWS_SQL})
SELECT l.label, (SELECT count(*) FROM c WHERE c.label = l.label)::BIGINT AS rows, l.weight,
  (SELECT count(*) FROM c WHERE c.label = l.label) * l.weight AS total_weight
FROM (VALUES (0, 1.0::DOUBLE), (1, 2.0::DOUBLE)) l(label, weight)
"""

_BAD = "list_filter([" + ", ".join(
    f"CASE WHEN {f} IS NULL OR isnan({f}) THEN {i} END" for i, f in enumerate(FEATURES)
) + "], lambda x: x IS NOT NULL)"

UNSCORABLE_ROWS_SQL = f"""
SELECT DISTINCT * FROM (
  SELECT 'specimens' AS source, id, {_BAD}::INT[] AS bad_positions FROM specimens
  UNION ALL
  SELECT 'arrivals' AS source, id, {_BAD}::INT[] AS bad_positions FROM arrivals
) WHERE len(bad_positions) > 0
"""
