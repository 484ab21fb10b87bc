"""Exact medians of many columns in a few passes, without sorting the table."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows around a median from which on its values are looked at one by one.
FEW = 10_000
#: Approximate ranks are off by one part in this many at most.
ACCURACY = 10_000


def medians(df: DataFrame, columns: Sequence[str], few: int = FEW) -> list[float] | None:
    """Each column's median, the mean of the two middle values for an even count; None for an empty table.

    Approximate percentiles close in on the middle of each column until few rows are left there, or
    equal values keep it from shrinking.  The columns hold numbers only: no null and no NaN.
    """
    n, *ends = df.agg(F.count("*"), *(f(c) for c in columns for f in (F.min, F.max))).first()
    if not n:
        return None
    middle = (n - 1) // 2, n // 2
    span = {c: (ends[2 * i], ends[2 * i + 1], 0, n) for i, c in enumerate(columns)}  # lowest, highest, rows below, rows inside
    wide = [c for c in columns if n > few]
    while wide:
        around = []
        for c in wide:
            low, high, below, inside = span[c]
            shares = [max(0.0, (middle[0] - below) / inside - 2 / ACCURACY), min(1.0, (middle[1] + 1 - below) / inside + 2 / ACCURACY)]
            around.append(F.percentile_approx(F.when(F.col(c).between(low, high), F.col(c)), shares, F.lit(ACCURACY)))
        found = dict(zip(wide, df.agg(*around).first()))
        counts = df.agg(*(e for c, (low, high) in found.items() for e in (F.count_if(F.col(c) < low), F.count_if(F.col(c).between(low, high))))).first()
        still = []
        for i, (c, (low, high)) in enumerate(found.items()):
            below, inside = counts[2 * i : 2 * i + 2]
            if below <= middle[0] and middle[1] < below + inside < below + span[c][3]:
                span[c] = low, high, below, inside
                still += [c] if inside > few else []
        wide = still
    values = F.array(*(F.when(F.col(c).between(*span[c][:2]), F.col(c).cast("double")) for c in columns))
    near = df.select(F.posexplode(values).alias("at", "value")).where("value is not null").groupBy("at", "value").count()
    held: dict[int, list] = {}
    for at, value, count in sorted(near.collect()):
        held.setdefault(at, []).append((value, count))
    out = []
    for i, c in enumerate(columns):
        upto = list(accumulate(count for _, count in held[i]))
        a, b = (held[i][bisect_right(upto, k - span[c][2])][0] for k in middle)
        out.append((a + b) / 2)
    return out
