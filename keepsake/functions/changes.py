"""Change-feed conventions.

A change log holds ``_lsn`` (commit number), ``_commit_ts`` and ``_op``
(``I``, ``U`` or ``D``) followed by the table's columns.  ``I`` and ``U``
rows carry the whole new row, ``D`` rows the row as it was before the delete.
A commit changes a key at most once, so ``(_lsn, key)`` identifies a change;
redelivered rows are exact copies of one another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LSN, COMMIT_TS, OP, RECEIVED_AT = "_lsn", "_commit_ts", "_op", "_received_at"
CHANGE_META = [LSN, COMMIT_TS, OP]
FEED_ONLY = [RECEIVED_AT]
VALID_OPS = ("I", "U", "D")


def is_valid_op(col: Column | None = None) -> Column:
    """True for exactly ``I``, ``U`` or ``D`` (case matters), false for others and NULL."""
    c = F.col(OP) if col is None else col
    return F.coalesce(c.isin(*VALID_OPS), F.lit(False))


def only_valid(feed: DataFrame) -> DataFrame:
    """The rows with a valid ``_op``, by a filter that Parquet scans can apply."""
    return feed.filter(F.col(OP).isin(*VALID_OPS))


def payload_columns(feed: DataFrame) -> list[str]:
    """The table columns carried by a change feed."""
    return [c for c in feed.columns if c not in CHANGE_META + FEED_ONLY]


def valid_changes(feed: DataFrame, keys: list[str]) -> DataFrame:
    """Valid changes of a raw feed, each redelivered change counted once.

    Copies share ``(_lsn, key)``, so de-duplicating on that pair is exact and
    far cheaper than comparing whole rows; the aggregate is partial, so a hot
    key is combined map-side before the shuffle.
    """
    return only_valid(feed).dropDuplicates([LSN, *keys])


def change_log(feed: DataFrame, keys: list[str]) -> DataFrame:
    """The clean change log: valid changes without feed-only columns."""
    cols = CHANGE_META + payload_columns(feed)
    return valid_changes(feed, keys).select(*cols)


def at_or_before(ts, col: str = COMMIT_TS) -> Column:
    return F.col(col) <= F.lit(ts).cast("timestamp_ntz")


def in_interval(after, upto, col: str = COMMIT_TS) -> Column:
    """``after < col <= upto``; either bound may be None."""
    cond = F.lit(True)
    if after is not None:
        cond = cond & (F.col(col) > F.lit(after).cast("timestamp_ntz"))
    if upto is not None:
        cond = cond & (F.col(col) <= F.lit(upto).cast("timestamp_ntz"))
    return cond


def micros_since(col: str | Column, origin) -> Column:
    """Microseconds from ``origin`` to a ``timestamp_ntz`` column."""
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_diff("MICROSECOND", F.lit(origin).cast("timestamp_ntz"), c)


def period_index(col: str | Column, origin, width_seconds: int) -> Column:
    """Index k of the period ``(origin + (k-1)w, origin + kw]`` holding the value.

    A value exactly on a boundary belongs to the period that ends there;
    values at or before ``origin`` get k <= 0.
    """
    w = int(width_seconds) * 1_000_000
    d = micros_since(col, origin)
    return F.when(d > 0, F.floor((d + F.lit(w - 1)) / F.lit(w))).otherwise(F.lit(0)).cast("bigint")


def period_start_index(col: str | Column, origin, width_seconds: int) -> Column:
    """Index k of the period ``[origin + kw, origin + (k+1)w)`` holding the value."""
    w = int(width_seconds) * 1_000_000
    return F.floor(micros_since(col, origin) / F.lit(w)).cast("bigint")


def period_bound(index: Column, origin, width_seconds: int) -> Column:
    """``origin + index * width`` as ``timestamp_ntz``."""
    return F.timestamp_add("SECOND", index * F.lit(int(width_seconds)), F.lit(origin).cast("timestamp_ntz"))
