"""Ranks within groups of any size, without a task that holds a whole group, and samples by rank."""

from __future__ import annotations

from math import isqrt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def ranked(rows: DataFrame, group: list[str], key: str, ties: list[str], n: int) -> DataFrame:
    """``rows`` with ``rank``: a row's place from 0 in its group, by ``key`` and then ``ties``.

    ``key`` is a bigint spread evenly over all its values, such as a hash, and ``n`` the number of
    rows.  Groups are cut into about sqrt(n) ranges of the key.  Rows are counted by range, and
    numbered within it.  Group columns must not be null.  ``rows`` is read twice.
    """
    cells = max(1, isqrt(n))
    rows = rows.withColumn("cell", F.shiftright((F.shiftright(key, 33) + (1 << 30)) * cells, 31))
    before = Window.partitionBy(*group).orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(*group, "cell").count().withColumn("before", F.coalesce(F.sum("count").over(before), F.lit(0))).drop("count")
    within = Window.partitionBy(*group, "cell").orderBy(key, *ties)
    return rows.join(starts, [*group, "cell"]).withColumn("rank", F.col("before") + F.row_number().over(within) - 1).drop("before", "cell")


def least(rows: DataFrame, key: str, n: int) -> DataFrame:
    """The ``n`` rows with the least ``key``, a hash, or all if there are fewer.

    A cut that about ``n`` rows lie below comes first, so that partitions don't each hand over ``n`` rows to choose from.
    """
    total = rows.count()
    if total <= n:
        return rows
    share = (n + 8 * isqrt(n) + 50) / total  # n rows lie below the cut, but for a chance of less than one in a billion
    return (rows.where(F.col(key) < int(share * 2**64) - 2**63) if share < 1 else rows).orderBy(key).limit(n)
