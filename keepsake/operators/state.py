"""A table's state at a moment, from a base snapshot and its change log.

The state at cut-off ``C`` starts from the base; per key, the valid change
with the highest ``_lsn`` among those with ``_commit_ts <= C`` decides:
``I``/``U`` put its row in place, ``D`` removes the key.  Because commit
times never fall as ``_lsn`` rises, a time filter applies commits whole.

Plan shape (no window over table rows)::

    latest = Scan(log) -> Filter(cut-off) -> HashAggregate(max_by per key)
    state  = Union(LeftAnti(base, latest keys), Filter(latest, _op != 'D'))

``max_by`` is an ordinary aggregate, so a key changed millions of times is
reduced map-side before the shuffle instead of landing in one task.  When the
set of changed keys is small, adaptive execution broadcasts it and the base
is never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keepsake.functions.changes import COMMIT_TS, LSN, OP, in_interval


class CutoffOutOfRange(ValueError):
    """The requested moment is not covered by the snapshot and its log."""


FEW_KEYS = 2_000_000


def pinned_keys(keys: DataFrame) -> DataFrame:
    """``keys``, computed once; if there are few, tables joined with them stay where they are.

    Spark can't tell beforehand how few keys a filter leaves, and would shuffle the whole table to be safe.
    """
    pinned = keys.distinct().checkpoint(eager=True)
    return F.broadcast(pinned) if pinned.count() <= FEW_KEYS else pinned


def latest_changes(changes: DataFrame, keys: list[str], upto=None, after=None) -> DataFrame:
    """Per key, its change with the highest ``_lsn`` in ``(after, upto]``.

    ``changes`` must hold only valid changes; redelivered copies are harmless
    here because copies are identical.  Output columns are those of
    ``changes`` in the same order.
    """
    c = changes.filter(in_interval(after, upto))
    others = [x for x in c.columns if x not in keys]
    return (c.groupBy(*keys)
            .agg(F.max_by(F.struct(*[F.col(f"`{x}`") for x in others]), F.col(LSN)).alias("_r"))
            .select(*keys, "_r.*")
            .select(*c.columns))


def apply_latest(base: DataFrame, latest: DataFrame, keys: list[str]) -> DataFrame:
    """Apply one decisive change per key to ``base`` (upsert or delete)."""
    kept = base.join(latest.select(*keys), keys, "left_anti")
    upserts = latest.filter(F.col(OP) != "D").select(*base.columns)
    return kept.unionByName(upserts)


def state_at(base: DataFrame, changes: DataFrame, keys: list[str], cutoff=None,
             after=None) -> DataFrame:
    """The table as of ``cutoff`` (inclusive); ``None`` means the end of the log.

    ``after`` skips changes already contained in ``base`` (its ``_commit_ts``
    bound), for a base that is a later restore point than the log's start.
    """
    return apply_latest(base, latest_changes(changes, keys, upto=cutoff, after=after), keys)


def check_cutoff(changes: DataFrame, cutoff, snapshot_ts) -> None:
    """Refuse a cut-off before the snapshot or after the end of the log.

    One aggregate row reaches the driver.
    """
    import datetime as dt

    cut = cutoff if isinstance(cutoff, dt.datetime) else dt.datetime.fromisoformat(str(cutoff))
    snap = snapshot_ts if isinstance(snapshot_ts, dt.datetime) else dt.datetime.fromisoformat(str(snapshot_ts))
    if cut < snap:
        raise CutoffOutOfRange(f"cut-off {cut} precedes the snapshot taken at {snap}")
    last = changes.agg(F.max(COMMIT_TS)).first()[0]
    if last is not None and cut > last:
        raise CutoffOutOfRange(f"cut-off {cut} follows the end of the log at {last}")
