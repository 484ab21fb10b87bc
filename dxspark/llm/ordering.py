"""Deal a table into ascending ranges of a key, one range to a partition."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def partitions(df: DataFrame) -> int:
    """How many ranges to cut a table into: the session's number of shuffle partitions."""
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def range_starts(df: DataFrame, key: str, parts: int) -> list[int]:
    """Smallest key of each of about ``parts`` equal ranges; every start is a key of the table.

    Only ``parts`` numbers reach the driver.  Null keys are left out; an empty
    list means that the table has no key.
    """
    shares = [i / parts for i in range(1, parts)]
    found = df.agg(F.min(key), F.percentile_approx(key, shares, 50 * parts) if shares else F.array().cast("array<long>")).first()
    return [] if found[0] is None else sorted({found[0], *(found[1] or [])})


def range_of(key: Column, starts: list[int]) -> Column:
    """Which range a key lies in, by binary search; null keys lie in the first."""
    if len(starts) < 2:
        return F.lit(0)
    table, n = F.lit(starts), len(starts)
    steps = F.lit([1 << b for b in range(n.bit_length() - 1, -1, -1)])
    ahead = lambda at, step: (at + step < n) & (key >= F.get(table, F.least(at + step, F.lit(n - 1))))
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(ahead(at, step), at + step).otherwise(at))
