"""Confusion counts, diagnostic rates and losses as aggregate expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dxspark.schema import EPS, SENSITIVITY_WEIGHT, SPECIFICITY_WEIGHT


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def predict_at(score: Column | str, threshold: Column | float) -> Column:
    """1 when the score is strictly above the threshold, 0 otherwise, null for null or NaN."""
    s = _c(score)
    t = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    return F.when(s.isNull() | F.isnan(s), F.lit(None).cast("int")).otherwise((s > t).cast("int"))


def confusion_aggs(label: Column | str = "label", prediction: Column | str = "prediction") -> list[Column]:
    y, p = _c(label), _c(prediction)
    return [
        F.count_if((p == 1) & (y == 1)).alias("tp"),
        F.count_if((p == 1) & (y == 0)).alias("fp"),
        F.count_if((p == 0) & (y == 1)).alias("fn"),
        F.count_if((p == 0) & (y == 0)).alias("tn"),
    ]


def rate(num: Column | str, den: Column | str) -> Column:
    """num / den, 0 when the denominator is 0."""
    return F.coalesce(F.try_divide(_c(num).cast("double"), _c(den).cast("double")), F.lit(0.0))


def rate_columns(tp="tp", fp="fp", fn="fn", tn="tn") -> dict[str, Column]:
    tp, fp, fn, tn = _c(tp), _c(fp), _c(fn), _c(tn)
    return {
        "sensitivity": rate(tp, tp + fn),
        "specificity": rate(tn, tn + fp),
        "precision": rate(tp, tp + fp),
        "npv": rate(tn, tn + fn),
    }


def objective(sensitivity: Column | str = "sensitivity", specificity: Column | str = "specificity") -> Column:
    return F.lit(SENSITIVITY_WEIGHT) * _c(sensitivity) + F.lit(SPECIFICITY_WEIGHT) * _c(specificity)


def clipped_nll(label: Column | str, score: Column | str, eps: float = EPS) -> Column:
    """-ln q with q the probability given to the true class, clipped to [eps, 1 - eps]."""
    y, s = _c(label), _c(score)
    q = F.when(y == 1, s).otherwise(F.lit(1.0) - s)
    return -F.log(F.least(F.greatest(q, F.lit(eps)), F.lit(1.0 - eps)))


def class_weight_of(label: Column | str, weight: float) -> Column:
    return F.when(_c(label) == 1, F.lit(float(weight))).otherwise(F.lit(1.0))
