"""Feature checks and min-max scaling as column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from dxspark.schema import feature_names


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_number(col: Column | str) -> Column:
    """True for a value that is neither null nor NaN."""
    c = _c(col)
    return c.isNotNull() & ~F.isnan(c)


def all_numbers(cols: Sequence[str] | None = None) -> Column:
    cols = list(cols) if cols is not None else feature_names()
    expr = is_number(cols[0])
    for c in cols[1:]:
        expr = expr & is_number(c)
    return expr


def bad_positions(cols: Sequence[str] | None = None) -> Column:
    """Ascending positions of the features holding null or NaN."""
    cols = list(cols) if cols is not None else feature_names()
    marks = F.array(*[F.when(~is_number(c), F.lit(i)) for i, c in enumerate(cols)])
    return F.filter(marks, lambda x: x.isNotNull())


def minmax(value: Column | str, lo: Column | float, hi: Column | float) -> Column:
    """(v - min) / (max - min); 0 for a constant column; null for a null or NaN value; unclipped."""
    v = _c(value)
    lo = lo if isinstance(lo, Column) else F.lit(float(lo))
    hi = hi if isinstance(hi, Column) else F.lit(float(hi))
    return (
        F.when(~is_number(v), F.lit(None).cast("double"))
        .when(hi == lo, F.lit(0.0))
        .otherwise(F.try_divide(v - lo, hi - lo))
    )


def feature_vector(cols: Sequence[str] | None = None) -> Column:
    cols = list(cols) if cols is not None else feature_names()
    return F.array(*[F.col(c).cast("double") for c in cols])
