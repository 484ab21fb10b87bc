"""Exact, seeded, stratified train/validation split that scales.

Rows are ordered by ``md5("<seed>:<key>")`` then by key.  For each class the
first ``quota`` rows in that order are training rows.  Instead of ranking
all rows with a window (one task per class), the cut point is found from
small count aggregates over hash-prefix buckets, refined until the boundary
bucket is tiny, and the split itself is a map-only comparison with the cut.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAIN, VALID = "train", "valid"

# Hex digits of the hash added per refinement round (65,536 buckets).
_DIGITS = 4
# A boundary bucket at most this large is resolved exactly on the driver.
_SMALL = 4096


def train_quotas(class_counts: Mapping[int, int], test_size: float = 0.2) -> dict[int, int]:
    """Training places per class: n_valid = ceil(test_size * n); floor of each class's
    share of the n - n_valid places, leftovers to the largest remainders, ties to
    the lowest label."""
    labels = sorted(class_counts)
    n = sum(class_counts[c] for c in labels)
    if n == 0:
        return {c: 0 for c in labels}
    n_valid = math.ceil(test_size * n)
    n_train = n - n_valid
    share = {c: class_counts[c] / n * n_train for c in labels}
    quota = {c: math.floor(share[c]) for c in labels}
    left = n_train - sum(quota.values())
    for c in sorted(labels, key=lambda c: (-(share[c] - quota[c]), c)):
        if left <= 0:
            break
        quota[c] += 1
        left -= 1
    return quota


def order_hash(key: Column, seed: int) -> Column:
    return F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))


def _walk(counts: list[tuple[str, int]], need: int) -> tuple[str, int, int]:
    """Bucket holding the ``need``-th row, rows still needed inside it, and its size."""
    seen = 0
    for bucket, cnt in counts:
        if seen + cnt >= need:
            return bucket, need - seen, cnt
        seen += cnt
    raise ValueError("fewer rows than needed")


def _cuts(df: DataFrame, label_col: str, needs: dict, counts: dict) -> dict:
    """(hash, key) of the ``need``-th row in hash order for every class.

    ``counts`` holds, per class, the row counts of the first hash-prefix
    buckets.  Small boundary buckets of all classes are resolved by one
    collect of their rows; a boundary bucket with more than a few thousand
    rows is refined by counting the next hash digits inside it.
    """
    found: dict = {}
    open_ = {c: ("", need) for c, need in needs.items()}
    while open_:
        small, refine = {}, {}
        for c, (prefix, need) in open_.items():
            bucket, left, cnt = _walk(sorted(counts[c]), need)
            if cnt <= _SMALL or len(bucket) >= 32:
                small[c] = (bucket, left)
            else:
                refine[c] = (bucket, left)
        if small:
            cond = _any([(F.col(label_col) == F.lit(c)) & F.startswith(F.col("_h"), F.lit(b)) for c, (b, _) in small.items()])
            rows: dict = {}
            for r in df.where(cond).select(label_col, "_h", "_k").collect():
                rows.setdefault(r[0], []).append((r[1], r[2]))
            for c, (_, left) in small.items():
                found[c] = sorted(rows[c])[left - 1]
        open_ = refine
        if open_:
            depths = {c: len(b) + _DIGITS for c, (b, _) in open_.items()}
            cond = _any([(F.col(label_col) == F.lit(c)) & F.startswith(F.col("_h"), F.lit(b)) for c, (b, _) in open_.items()])
            counts = {}
            for r in df.where(cond).groupBy(label_col, _prefix(depths, label_col).alias("b")).count().collect():
                counts.setdefault(r[0], []).append((r["b"], r["count"]))
    return found


def _any(conds):
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out


def _prefix(depths: dict, label_col: str) -> Column:
    expr = None
    for c, d in depths.items():
        branch = F.substring(F.col("_h"), 1, d)
        expr = F.when(F.col(label_col) == F.lit(c), branch) if expr is None else expr.when(F.col(label_col) == F.lit(c), branch)
    return expr


def stratified_split(
    df: DataFrame,
    test_size: float = 0.2,
    seed: int = 42,
    key: str = "id",
    label: str = "label",
    split_col: str = "split",
) -> DataFrame:
    """Add ``split`` ('train' / 'valid') with exact per-class quotas.

    ``df`` must hold one row per key with a non-null label; persist it first
    if it is expensive, since the cut search scans it two or three times.
    """
    hashed = df.withColumn("_h", order_hash(F.col(key), seed)).withColumn("_k", F.col(key))
    first = hashed.groupBy(label, F.substring("_h", 1, _DIGITS).alias("b")).count().collect()
    if any(r[0] is None for r in first):
        raise ValueError("stratified_split needs a label on every row")
    counts: dict = {}
    buckets: dict = {}
    for r in first:
        counts[r[0]] = counts.get(r[0], 0) + r["count"]
        buckets.setdefault(r[0], []).append((r["b"], r["count"]))
    quotas = train_quotas(counts, test_size)
    needs = {c: q for c, q in quotas.items() if 0 < q < counts[c]}
    cuts = _cuts(hashed, label, needs, buckets) if needs else {}
    expr = None
    for cls, q in quotas.items():
        if q <= 0:
            is_train = F.lit(False)
        elif q >= counts[cls]:
            is_train = F.lit(True)
        else:
            h, k = cuts[cls]
            is_train = (F.col("_h") < F.lit(h)) | ((F.col("_h") == F.lit(h)) & (F.col("_k") <= F.lit(k)))
        branch = F.when(F.col(label) == F.lit(cls), F.when(is_train, F.lit(TRAIN)).otherwise(F.lit(VALID)))
        expr = branch if expr is None else F.coalesce(expr, branch)
    if expr is None:
        expr = F.lit(None).cast("string")
    return hashed.withColumn(split_col, expr).drop("_h", "_k")
