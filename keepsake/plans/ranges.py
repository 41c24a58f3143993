"""Range joins on lsn intervals, by binning.

Log segments cover lsn ranges, and planning asks "which segment contains
this lsn" or "which segments overlap".  An equi-join on the dataset alone
would pair every segment of a dataset with every other one.  Instead each
interval is split into fixed-width bins of the lsn axis, the join runs on
``(key, bin)`` and the exact condition is applied after it.  The bin width
comes from the data (a high percentile of interval lengths, and at least
their mean), so a typical interval touches one or two bins, all intervals
together touch three times their number at most, however long some are, and
a hot dataset is spread over as many join keys as it has bins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BIN = "_bin"


def choose_bin_width(intervals: DataFrame, lo: str, hi: str, quantile: float = 0.9) -> int:
    """Bin width: the ``quantile`` of interval lengths or their mean, whichever is larger (at least 1)."""
    length = F.when(F.col(hi) >= F.col(lo), F.col(hi) - F.col(lo) + F.lit(1))
    usual, mean = intervals.agg(F.percentile_approx(length, quantile, 1000), F.ceil(F.avg(length))).first()
    return max(1, int(usual or 1), int(mean or 1))


def _bin_of(col: Column, width: int) -> Column:
    return F.floor(col / F.lit(width)).cast("bigint")


def explode_bins(df: DataFrame, lo: str, hi: str, width: int) -> DataFrame:
    """One row per bin the closed interval ``[lo, hi]`` touches (empty intervals drop)."""
    return (df.filter(F.col(hi) >= F.col(lo))
            .withColumn(BIN, F.explode(F.sequence(_bin_of(F.col(lo), width), _bin_of(F.col(hi), width)))))


def points_in_intervals(points: DataFrame, point: str, intervals: DataFrame, lo: str, hi: str,
                        keys: list[str], width: int) -> DataFrame:
    """Pairs of a point and an interval of the same keys with ``lo <= point <= hi``.

    Column names of the two inputs must not clash except for ``keys``.
    """
    p = points.withColumn(BIN, _bin_of(F.col(point), width))
    i = explode_bins(intervals, lo, hi, width)
    return (p.join(i, keys + [BIN], "inner")
            .filter((F.col(lo) <= F.col(point)) & (F.col(point) <= F.col(hi)))
            .drop(BIN))


def overlapping_intervals(left: DataFrame, llo: str, lhi: str, right: DataFrame, rlo: str, rhi: str,
                          keys: list[str], width: int) -> DataFrame:
    """Pairs of closed intervals of the same keys that share a point.

    Each pair is kept only in the bin holding the overlap's first point, so
    no pair appears twice and no de-duplication shuffle is needed.
    """
    a = explode_bins(left, llo, lhi, width)
    b = explode_bins(right, rlo, rhi, width)
    start = F.greatest(F.col(llo), F.col(rlo))
    return (a.join(b, keys + [BIN], "inner")
            .filter((start <= F.least(F.col(lhi), F.col(rhi))) & (_bin_of(start, width) == F.col(BIN)))
            .drop(BIN))
