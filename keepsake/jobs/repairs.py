"""Undoing an accident in the live table, and measuring what an accident would cost or has left behind."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keepsake import session
from keepsake.functions.changes import COMMIT_TS, LSN, OP, RECEIVED_AT, at_or_before, period_bound, period_index, valid_changes
from keepsake.jobs.orders import (
    _COLS, _VALID, HOURS_IN_WINDOW, KEY, WINDOW_START, _state_sql, largest_delete, live_orders, load, replay_log, revert_commit,
)
from keepsake.operators.sequence import ordered_scan
from keepsake.operators.state import state_at
from keepsake.sources.live import LiveTable
from keepsake.sources.tables import read_table


def undo_commit(live: LiveTable, base: DataFrame, log: DataFrame, target_lsn: int, keys: list[str], commit_ts) -> DataFrame:
    """Undo one commit of a live table in place; returns the keys left alone because they changed again later.

    What was written since stays: a key is only set back if the commit was its last change.  ``base`` and ``log``
    are the table's history, in which changes may be repeated.  The repair is one new commit of I, U and D rows.
    """
    hit = log.filter(F.col(LSN) == target_lsn).select(*keys)
    last = log.select(*keys, LSN).join(hit, keys, "left_semi").groupBy(*keys).agg(F.max(LSN).alias("changed_by"))
    undo = revert_commit(base, log, target_lsn).join(last.filter(F.col("changed_by") == target_lsn), keys, "left_semi").checkpoint()
    newest = log.agg(F.max(LSN)).first()[0]
    live.apply_changes(undo, keys, commit_ts, lsn=int(newest) + 1)
    return last.filter(F.col("changed_by") > target_lsn)


def accident_undo_in_place(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Undo the commit that deleted the most orders, keeping everything written since; returns the repaired table.

    Orders that changed again after the accident are reported in the run's ``left_alone`` folder.
    """
    base, feed = load(spark, tables_dir)
    log = replay_log(feed)
    run = session.new_run_dir(spark, "accident_undo_in_place")
    live = live_orders(spark, run, state_at(base, log, KEY))
    worst = largest_delete(log)
    if worst is not None:
        undo_commit(live, base, log, worst, KEY, dt.datetime(2025, 4, 1, 10)).write.parquet(f"{run}/left_alone")
    return live.current()


def server_loss_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every hour, the changes that the feed had not received yet, which a server's loss at that moment would lose.

    A change counts in the hours between its commit and its receipt, and its order is stale in those of them
    before the order's next change.
    """
    _, feed = load(spark, tables_dir)
    hour = lambda c: F.greatest(period_index(c, WINDOW_START, 3600), F.lit(1))
    changes = valid_changes(feed, KEY).select(*KEY, LSN, COMMIT_TS, hour(COMMIT_TS).alias("from_hour"), hour(RECEIVED_AT).alias("to_hour"))
    seen = ordered_scan(changes, KEY, [LSN], next=["from_hour"]).filter(F.col("from_hour") < F.col("to_hour"))
    last = F.least(F.col("to_hour") - 1, F.lit(HOURS_IN_WINDOW))
    lost = seen.filter(F.col("from_hour") <= last).withColumn("hour", F.explode(F.sequence("from_hour", last)))
    stale = F.coalesce(F.col("hour") < F.col("next_from_hour"), F.lit(True))
    per_hour = lost.groupBy("hour").agg(F.count(F.lit(1)).alias("lost_changes"), F.count_distinct(*KEY).alias("lost_orders"),
                                        F.count_if(stale).alias("stale_orders"), F.min(COMMIT_TS).alias("intact_before"))
    hours = spark.range(1, HOURS_IN_WINDOW + 1).withColumnRenamed("id", "hour").join(per_hour, "hour", "left")
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("lost_changes", "lost_orders", "stale_orders")]
    return hours.select(period_bound(F.col("hour"), WINDOW_START, 3600).alias("crash_at"), *counts, "intact_before")


def restore_reference_check(spark: SparkSession, tables_dir: str, moment: str = "2025-03-21 12:00:00") -> DataFrame:
    """References of stock movements up to ``moment`` to orders that the table restored to it lacks, and why.

    Orders are written as the references name them, so a reference in any other form matches none.
    """
    base, feed = load(spark, tables_dir)
    base, log = base.select(*KEY), replay_log(feed).filter(at_or_before(moment)).select(LSN, COMMIT_TS, OP, *KEY)
    marks = lambda n, known, live: [F.lit(n).alias("moves"), F.lit(known).alias("known"), F.lit(live).alias("live")]
    named = lambda orders, live: orders.select(F.concat(F.lit("SO-"), F.col("order_id").cast("string")).alias("ref"), *marks(0, True, live))
    moves = read_table(spark, tables_dir, "stock_moves").filter(at_or_before(moment, "moved_at") & F.col("ref").isNotNull())
    # One aggregation brings moves and orders together; joins would sort all of them by their names.
    refs = moves.select("ref", *marks(1, False, False)).unionByName(named(state_at(base, log, KEY), True)).unionByName(named(base, False)).unionByName(named(log, False))
    per_ref = refs.groupBy("ref").agg(F.sum("moves").alias("moves"), F.max("known").alias("known"), F.max("live").alias("live"))
    return per_ref.filter((F.col("moves") > 0) & ~F.col("live")).select("ref", "moves", F.when(F.col("known"), "deleted").otherwise("unknown").alias("reason"))


# Reference SQL (DuckDB): the current orders, with the commit of most deletes undone where it was an order's last change.
ACCIDENT_UNDONE_SQL = f"""
WITH v AS ({_VALID}),
x AS (SELECT _lsn FROM v WHERE _op = 'D' GROUP BY _lsn ORDER BY count(*) DESC, _lsn LIMIT 1),
last AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _lsn DESC) = 1),
hit AS (SELECT * FROM last WHERE _lsn IN (SELECT _lsn FROM x)),
before AS (SELECT v.* FROM v JOIN hit h ON h.order_id = v.order_id AND v._lsn < h._lsn
           QUALIFY row_number() OVER (PARTITION BY v.order_id ORDER BY v._lsn DESC) = 1)
SELECT {_COLS} FROM order_rows WHERE order_id NOT IN (SELECT order_id FROM last)
UNION ALL SELECT {_COLS} FROM last WHERE _op <> 'D' AND order_id NOT IN (SELECT order_id FROM hit)
UNION ALL SELECT {_COLS} FROM hit WHERE _op = 'D'
UNION ALL SELECT {_COLS} FROM before WHERE _op <> 'D' AND order_id IN (SELECT order_id FROM hit WHERE _op = 'U')
UNION ALL SELECT {_COLS} FROM order_rows WHERE order_id IN (SELECT order_id FROM hit WHERE _op = 'U')
          AND order_id NOT IN (SELECT order_id FROM before)
"""

# Reference SQL (DuckDB): changes committed but not received at the end of every hour.
UNRECEIVED_CHANGES_SQL = f"""
WITH v AS ({_VALID}),
t AS (SELECT TIMESTAMP '2025-03-01 00:00:00' + k * INTERVAL 1 HOUR AS crash_at FROM range(1, 721) r(k)),
done AS (SELECT t.crash_at, v.order_id, arg_max(v._received_at, v._lsn) AS received FROM t JOIN v ON v._commit_ts <= t.crash_at GROUP BY ALL),
stale AS (SELECT crash_at, count(*) AS n FROM done WHERE received > crash_at GROUP BY crash_at)
SELECT t.crash_at, count(v._lsn) AS lost_changes, count(DISTINCT v.order_id) AS lost_orders,
       coalesce(any_value(s.n), 0) AS stale_orders, min(v._commit_ts) AS intact_before
FROM t LEFT JOIN v ON v._commit_ts <= t.crash_at AND v._received_at > t.crash_at LEFT JOIN stale s ON s.crash_at = t.crash_at GROUP BY t.crash_at
"""

# Reference SQL (DuckDB): references to orders missing at the restored moment.
DANGLING_REFERENCES_SQL = f"""
WITH s AS (SELECT order_id FROM {_state_sql('2025-03-21 12:00:00')} x),
k AS (SELECT order_id FROM order_rows UNION SELECT order_id FROM ({_VALID}) v WHERE _commit_ts <= TIMESTAMP '2025-03-21 12:00:00')
SELECT ref, count(*) AS moves, CASE WHEN ref IN (SELECT 'SO-' || order_id FROM k) THEN 'deleted' ELSE 'unknown' END AS reason
FROM stock_moves WHERE moved_at <= TIMESTAMP '2025-03-21 12:00:00' AND ref IS NOT NULL AND ref NOT IN (SELECT 'SO-' || order_id FROM s)
GROUP BY ref
"""
