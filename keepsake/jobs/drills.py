"""End-to-end recovery jobs: the disaster-recovery drill and a dataset-wide restore.

The drill replays the classic sequence on the recovery table: full backup,
a legitimate change, an accidental delete, a tail backup of the log, then a
restore of the backup replayed to a moment between the two changes.  Every
step is a real write: table versions, captured change rows, a snapshot, a
tail segment and catalog rows, in a fresh workspace folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keepsake import session
from keepsake.functions.changes import COMMIT_TS, LSN, OP
from keepsake.functions.digest import count_and_digest
from keepsake.jobs import backups, orders
from keepsake.operators.diff import DELTA, apply_keyless_diff
from keepsake.operators.state import state_at
from keepsake.sources.catalog import ONLINE, BackupCatalog
from keepsake.sources.live import LiveTable
from keepsake.sources.snapshots import publish_tables, restore_snapshot, write_snapshot
from keepsake.sources.tables import read_table

DRILL_DATASET = "recovery_db"
DRILL_TABLE = "vital_records"


def _ts(v) -> dt.datetime:
    return v if isinstance(v, dt.datetime) else dt.datetime.fromisoformat(str(v))


def replay_keyless(base: DataFrame, log: DataFrame, stop_at) -> DataFrame:
    """Base plus the logged commits with ``_commit_ts <= stop_at``, copies included.

    ``D`` removes one copy of its row and ``I`` adds one; the weights are
    summed per distinct row in one aggregation.
    """
    cols = base.columns
    upto = log.filter(F.col(COMMIT_TS) <= F.lit(stop_at).cast("timestamp_ntz"))
    weights = upto.select(F.when(F.col(OP) == "D", F.lit(-1)).otherwise(F.lit(1)).cast("bigint").alias(DELTA),
                          *cols)
    return apply_keyless_diff(base, weights)


def run_drill(spark: SparkSession, table: DataFrame, run_dir: str, snapshot_at, legit: Column, legit_at,
              accident: Column, accident_at, tail_at, stop_at, replay: bool = True) -> DataFrame:
    """Run the drill on ``table``; returns the table as restored and published."""
    catalog = BackupCatalog.create(spark, f"{run_dir}/catalog")
    catalog.set_state(DRILL_DATASET, ONLINE, change_capture=True)
    live = LiveTable(spark, f"{run_dir}/{DRILL_TABLE}", DRILL_DATASET, catalog).create(table)

    snap = f"{run_dir}/media/full"
    backups.take_full_backup(spark, {DRILL_TABLE: live.current()}, catalog, DRILL_DATASET, snap,
                             "full", "full", clock=_ts(snapshot_at))
    live.delete_where(legit, _ts(legit_at))
    live.delete_where(accident, _ts(accident_at))

    log = live.log()
    tail = orders.archive_tail(log, catalog, DRILL_DATASET, f"{run_dir}/media/tail", taken_at=_ts(tail_at))

    base = restore_snapshot(spark, snap, publish=False)[DRILL_TABLE]
    restored = replay_keyless(base, tail, _ts(stop_at)) if replay else base
    out = live.publish(restored)
    # A new chain starts after the undone commits, so that no later restore replays them.
    backups.take_full_backup(spark, {DRILL_TABLE: out}, catalog, DRILL_DATASET, f"{run_dir}/media/full-after-restore",
                             "after restore", "after restore", clock=_ts(tail_at))
    catalog.set_state(DRILL_DATASET, ONLINE)
    return out


def disaster_recovery_drill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The drill on vital_records: the accident (deleting the oldest batch) is undone.

    Commit 1 (legitimate) deletes rows with NULL data; commit 2 (the accident)
    deletes the smallest batch; the restore stops between them.
    """
    table = read_table(spark, tables_dir, DRILL_TABLE)
    first_batch = table.agg(F.min("batch_id")).first()[0]
    run = session.new_run_dir(spark, "disaster_recovery_drill")
    return run_drill(
        spark, table, run,
        snapshot_at="2025-04-01 10:00:00",
        legit=F.col("data").isNull(), legit_at="2025-04-01 10:00:02",
        accident=F.col("batch_id") == F.lit(first_batch), accident_at="2025-04-01 10:00:05",
        tail_at="2025-04-01 10:00:06", stop_at="2025-04-01 10:00:03")


# -- dataset-wide point-in-time restore -----------------------------------------------------

DATASET_MOMENT = "2025-03-21 12:00:00"


def dataset_as_of(spark: SparkSession, tables_dir: str, moment) -> dict[str, DataFrame]:
    """Every table of the dataset as it stood at ``moment``, from one consistent rule set.

    * orders: the snapshot replayed with its change log up to ``moment``;
    * stock_moves: an append-only ledger, so the moves made by ``moment``;
    * vital_records: loaded in batches, so the batches loaded by ``moment``
      (a batch counts from its first stamped row; rows without a stamp go
      with their batch, and a batch with no stamp at all is kept);
    * products: no history is captured, so the table as it is.
    """
    base, feed = orders.load(spark, tables_dir)
    cut = F.lit(moment).cast("timestamp_ntz")
    out = {"order_rows": state_at(base, orders.replay_log(feed), orders.KEY, moment)}
    out["stock_moves"] = read_table(spark, tables_dir, "stock_moves").filter(F.col("moved_at") <= cut)
    vital = read_table(spark, tables_dir, "vital_records")
    loaded = vital.groupBy("batch_id").agg(F.min("created_at").alias("_loaded_at"))
    out["vital_records"] = (vital.join(loaded, "batch_id", "left")
                            .filter(F.col("_loaded_at").isNull() | (F.col("_loaded_at") <= cut))
                            .select(*vital.columns))
    out["products"] = read_table(spark, tables_dir, "products")
    return out


def dataset_point_in_time_restore(spark: SparkSession, tables_dir: str, moment: str = DATASET_MOMENT) -> DataFrame:
    """Restore all four tables to one moment, publish them together and report each.

    All targets are checked before anything is written; the dataset is set
    ONLINE once every table is published.  Output per table: its name, the
    moment, its row count and digest.
    """
    run = session.new_run_dir(spark, "dataset_point_in_time_restore")
    catalog = BackupCatalog.create(spark, f"{run}/catalog")
    tables = dataset_as_of(spark, tables_dir, moment)
    published = publish_tables(spark, tables, {n: f"{run}/restored/{n}" for n in tables})
    catalog.set_state(backups.DATASET, ONLINE)
    parts = [count_and_digest(df).select(F.lit(n).alias("table_name"),
                                         F.lit(moment).cast("timestamp_ntz").alias("as_of"),
                                         "row_count", "digest")
             for n, df in published.items()]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


# Reference SQL (DuckDB): the drill's restored table is the recovery table without its
# NULL-data rows -- the legitimate delete is kept, the accident undone, repeats kept.
DRILL_RESULT_SQL = "SELECT id, data, created_at, batch_id FROM vital_records WHERE data IS NOT NULL"
