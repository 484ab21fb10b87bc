"""Label encoding and decoding as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dxspark.schema import CLASS_NAMES, LABEL_CODES


def encode_label(col: Column | str = "diagnosis", codes: dict[str, int] = LABEL_CODES) -> Column:
    """Exact, case- and space-sensitive code lookup; every other value (and null) is null."""
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for code, cls in codes.items():
        expr = F.when(c == F.lit(code), F.lit(cls)) if expr is None else expr.when(c == F.lit(code), F.lit(cls))
    return expr.cast("int")


def class_name(col: Column | str, names: dict[int, str] = CLASS_NAMES) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for cls, name in names.items():
        expr = F.when(c == F.lit(cls), F.lit(name)) if expr is None else expr.when(c == F.lit(cls), F.lit(name))
    return expr


def outcome(label: Column | str, prediction: Column | str) -> Column:
    """'correct', 'false_negative' (actual 1, predicted 0) or 'false_positive'."""
    y = F.col(label) if isinstance(label, str) else label
    p = F.col(prediction) if isinstance(prediction, str) else prediction
    return (
        F.when(y == p, F.lit("correct"))
        .when((y == 1) & (p == 0), F.lit("false_negative"))
        .when((y == 0) & (p == 1), F.lit("false_positive"))
    )
