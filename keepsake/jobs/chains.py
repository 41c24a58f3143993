"""Restoring a table from its archived backup sets.

The catalog plans which sets rebuild the table at a moment (see ``plans.chain``): a FULL, perhaps a
DIFF, then LOG segments.  Their media paths lead to the files, and the live table isn't read.

A restore to an earlier moment leaves later commits in the archived log that the table no longer
holds.  So each restore begins a new log chain with a FULL whose position lies after all of them.  Later
moments are restored from the new chain alone.  Earlier ones are still restored from the old chain, up to
the moment at which the new one forked off; what came after that was undone and is refused.
"""

from __future__ import annotations

import datetime as dt
from bisect import bisect_right
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from keepsake import session
from keepsake.functions.changes import COMMIT_TS, LSN, OP
from keepsake.functions.digest import row_hash, sum_of_hashes
from keepsake.jobs.backups import take_full_backup
from keepsake.jobs.orders import (
    HOURS_IN_WINDOW, KEY, ORDERS_AT_CUTOFF_SQL, ORDERS_DATASET, WINDOW_START, archive_segment, changed_since_base, load,
    lsn_at, register_log_set, register_segments, replay_log,
)
from keepsake.operators.diff import apply_keyed_diff
from keepsake.operators.state import state_at
from keepsake.plans.chain import successful, walk_chain
from keepsake.sources.catalog import ONLINE, RESTORING, BackupCatalog
from keepsake.sources.differentials import check_base, read_differential, table_identity, write_differential
from keepsake.sources.live import LiveTable
from keepsake.sources.segments import read_range, write_segments
from keepsake.sources.snapshots import read_snapshot
from keepsake.sources.tables import read_version, write_version

TABLE = "order_rows"
STOPS = ("2025-03-10 12:30:00", "2025-03-21 12:00:00", "2025-03-29 23:45:00")


class ChainIncomplete(ValueError):
    """The catalog's sets don't reach the requested moment."""


class ForeignSegment(ValueError):
    """A backup set belongs to another log chain than the one it is to be applied in."""


def chain_at(catalog: BackupCatalog, dataset: str, stop: dt.datetime) -> tuple[int | None, int | None]:
    """The chain that holds the history of ``dataset`` at ``stop``: its first set's id and the next chain's.

    None stands for no bound.  Walks from the newest chain to its parents; refuses moments that a restore undid.
    """
    chains = catalog.chains(dataset)
    by_id = {c["first_id"]: c for c in chains}
    here = chains[-1]["first_id"] if chains else None
    while here is not None and stop < by_id[here]["started_at"]:
        if stop > by_id[here]["forked_at"]:
            raise ChainIncomplete(f"{dataset} at {stop} was undone by the restore to {by_id[here]['forked_at']}")
        here = by_id[here]["parent_id"]
    return here, next((c["first_id"] for c in chains if here is None or c["first_id"] > here), None)


def _in_chain(bounds: tuple[int | None, int | None]) -> Column:
    low, high = bounds
    inside = F.lit(True) if low is None else F.col("backup_id") >= low
    return inside if high is None else inside & (F.col("backup_id") < high)


def check_chain(catalog: BackupCatalog, dataset: str, sets: list[Row]) -> None:
    """Refuse ``sets`` that aren't all of one chain: a segment of an old chain would bring undone commits back."""
    firsts = [c["first_id"] for c in catalog.chains(dataset)]
    if len({bisect_right(firsts, s["backup_id"]) for s in sets}) > 1:
        raise ForeignSegment(f"sets {[s['backup_id'] for s in sets]} of {dataset} come from more than one log chain")


def chain_sets(catalog: BackupCatalog, dataset: str, stop: dt.datetime) -> list[Row]:
    """The sets that rebuild ``dataset`` at ``stop``, in order, with their media paths.

    One row per backup set reaches the driver, which has to name their files.
    """
    sets = catalog.sets().filter((F.col("dataset") == F.lit(dataset)) & _in_chain(chain_at(catalog, dataset, stop)))
    chain, complete = walk_chain(sets.join(catalog.media(), "media_id", "left"), stop)
    if chain and not complete:
        # An empty segment at the end of the chain shows that nothing was committed until its own end.
        quiet = successful(sets).filter((F.col("kind") == "LOG") & (F.col("from_lsn") == F.col("to_lsn"))
                                        & (F.col("to_lsn") == F.lit(chain[-1]["to_lsn"])) & (F.col("as_of_ts") >= F.lit(stop).cast("timestamp_ntz")))
        chain = chain if quiet.limit(1).count() else []
    if not chain:
        raise ChainIncomplete(f"no complete chain of {dataset} reaches {stop}")
    lost = [s["backup_id"] for s in chain if s["path"] is None]
    if lost:
        raise ChainIncomplete(f"sets {lost} of {dataset} have no media")
    return chain


def _chain_log(spark: SparkSession, logs: list[Row], schema: StructType) -> DataFrame:
    """The changes of a chain's LOG sets, from their media and no others; refused if a set has lost rows."""
    found = []
    for path in dict.fromkeys(s["path"] for s in logs):
        own = [s for s in logs if s["path"] == path]
        if session.path_exists(spark, f"{path}/index"):
            found.append(read_range(spark, path, schema, min(s["from_lsn"] for s in own), max(s["to_lsn"] for s in own)))
        else:  # a single segment is its own folder
            found.append(spark.read.schema(schema).parquet(path))
    return reduce(DataFrame.unionByName, found)


def read_chain(spark: SparkSession, chain: list[Row], table: str, keys: list[str], stop: dt.datetime) -> DataFrame:
    """``table`` at ``stop`` from the sets of a chain; nothing is written.

    Segments may overlap: a change that is read twice counts once.
    """
    state = read_snapshot(spark, chain[0]["path"])[table]
    reached = chain[0]["to_lsn"]
    for s in chain:
        if s["kind"] == "DIFF":
            diff, base = read_differential(spark, s["path"])
            check_base(state, base)
            state, reached = apply_keyed_diff(state, diff, keys), s["to_lsn"]
    logs = [s for s in chain if s["kind"] == "LOG"]
    if not logs:
        return state
    meta = [StructField(LSN, LongType()), StructField(COMMIT_TS, TimestampNTZType()), StructField(OP, StringType())]
    log = _chain_log(spark, logs, StructType(meta + state.schema.fields))
    return state_at(state, log.filter((F.col(LSN) > reached) & (F.col(LSN) <= logs[-1]["to_lsn"])), keys, stop)


def restore_from_sets(spark: SparkSession, catalog: BackupCatalog, dataset: str, table: str, keys: list[str], stop: dt.datetime,
                      target_dir: str, new_full: str, restored_at: dt.datetime) -> DataFrame:
    """Rebuild ``table`` at ``stop``, publish it under ``target_dir`` and start a new chain.

    ``new_full`` is a new folder for the FULL that starts the chain at ``restored_at``.  The dataset
    takes no writes until that FULL is registered.  Returns the published table.
    """
    chain = chain_sets(catalog, dataset, stop)
    check_chain(catalog, dataset, chain)
    parent, _ = chain_at(catalog, dataset, stop)
    catalog.set_state(dataset, RESTORING)
    version = write_version(spark, read_chain(spark, chain, table, keys, stop), target_dir)
    restored = read_version(spark, target_dir, version)
    _, full_id = take_full_backup(spark, {table: restored}, catalog, dataset, new_full, f"after restore to {stop}", "after restore", clock=restored_at)
    catalog.start_chain(dataset, full_id, parent, stop, restored_at)
    catalog.set_state(dataset, ONLINE)
    return restored


def archive_orders(spark: SparkSession, tables_dir: str, run_dir: str, diff_at: str | None = None) -> BackupCatalog:
    """A FULL of the orders, perhaps a DIFF at ``diff_at``, and a LOG segment for each hour, in a new catalog."""
    base, feed = load(spark, tables_dir)
    log = replay_log(feed)
    catalog = BackupCatalog.create(spark, f"{run_dir}/catalog")
    manifest, _ = take_full_backup(spark, {TABLE: base}, catalog, ORDERS_DATASET, f"{run_dir}/media/full", "full", "full", clock=WINDOW_START)
    if diff_at:
        to_lsn, stamp, path = lsn_at(log, diff_at), dt.datetime.fromisoformat(diff_at), f"{run_dir}/media/diff"
        write_differential(base, changed_since_base(base, log, diff_at), path, manifest.first().asDict(), from_lsn=0, to_lsn=to_lsn)
        media_id = catalog.add_media("diff", path)
        catalog.append_sets(catalog.new_set_row(
            catalog.next_id(), ORDERS_DATASET, "DIFF", "diff", stamp, stamp, stamp, 0, to_lsn, session.total_size(spark, path), media_id))
    index = write_segments(log, f"{run_dir}/media/log", WINDOW_START, 3600, HOURS_IN_WINDOW, keys=KEY)
    register_segments(catalog, index, ORDERS_DATASET, f"{run_dir}/media/log")
    return catalog


def replayed_identity(base: DataFrame, log: DataFrame, keys: list[str], stop: dt.datetime) -> dict:
    """Row count and digest of the table that a replay of ``log`` gives at ``stop``; of each row only its hash is replayed."""
    hashed = row_hash(base.schema).alias("_hash")
    replayed = state_at(base.select(*keys, hashed), log.select(LSN, COMMIT_TS, OP, *keys, hashed), keys, stop)
    found = replayed.agg(F.count(F.lit(1)).alias("row_count"), sum_of_hashes(F.col("_hash")).alias("digest")).first()
    return {"row_count": int(found["row_count"]), "digest": str(found["digest"])}


def restore_chain_apply(spark: SparkSession, tables_dir: str, stops: tuple[str, ...] = STOPS) -> DataFrame:
    """The orders at each of ``stops``, rebuilt from archived FULL, DIFF and hourly LOG sets alone.

    Each result is written and compared with a replay of the feed; a difference makes the job fail.
    Returns the order columns behind ``stop_at``.
    """
    run = session.new_run_dir(spark, "restore_chain_apply")
    catalog = archive_orders(spark, tables_dir, run, "2025-03-15 00:00:00")
    base, feed = load(spark, tables_dir)
    found = []
    for i, stop in enumerate(map(dt.datetime.fromisoformat, stops)):
        rebuilt = read_chain(spark, chain_sets(catalog, ORDERS_DATASET, stop), TABLE, KEY, stop)
        rebuilt.write.parquet(f"{run}/restored/{i}")
        restored = spark.read.schema(base.schema).parquet(f"{run}/restored/{i}")
        if table_identity(restored) != replayed_identity(base, replay_log(feed), KEY, stop):
            raise RuntimeError(f"the archived sets don't give the orders of {stop}")
        found.append(restored.select(F.lit(stop).cast("timestamp_ntz").alias("stop_at"), "*"))
    return reduce(DataFrame.unionByName, found)


def restore_new_log_chain(spark: SparkSession, tables_dir: str, stop: str = "2025-03-21 12:00:00", customer: str = "CU00001") -> DataFrame:
    """Restore the orders, go on writing, and restore again: what the first restore undid stays undone.

    After the restore to ``stop`` all orders of ``customer`` are cancelled.  That commit is archived in the new log
    chain, from which the second restore rebuilds the table.  Returns the table afterwards.
    """
    run = session.new_run_dir(spark, "restore_new_log_chain")
    catalog = archive_orders(spark, tables_dir, run)
    restored_at, written_at = dt.datetime(2025, 4, 1, 9), dt.datetime(2025, 4, 1, 10)
    live = LiveTable(spark, f"{run}/live/{TABLE}", ORDERS_DATASET, catalog)
    restore_from_sets(spark, catalog, ORDERS_DATASET, TABLE, KEY, dt.datetime.fromisoformat(stop), live.data_dir, f"{run}/media/full-2", restored_at)
    archive_new_commits(live, f"{run}/media/log-2", lambda lsn: live.update_where(F.col("customer_code") == customer, {"status": F.lit("cancelled")}, written_at, lsn))
    return restore_from_sets(spark, catalog, ORDERS_DATASET, TABLE, KEY, written_at, live.data_dir, f"{run}/media/full-3", dt.datetime(2025, 4, 1, 11))


def archive_new_commits(live: LiveTable, path: str, write: Callable[[int], int]) -> None:
    """Make a write that continues the dataset's registered log, and archive its changes as the next LOG set."""
    last = live.catalog.sets().filter((F.col("dataset") == F.lit(live.dataset)) & F.col("finished_at").isNotNull()).agg(F.max("to_lsn")).first()[0]
    lsn = write(int(last or 0) + 1)
    segment = archive_segment(live.log(after=lsn - 1), path, lsn - 1, lsn)
    register_log_set(live.catalog, live.dataset, f"log-{lsn}", path, segment, lsn - 1, lsn, None)


# Reference SQL (DuckDB): the orders at the restored moment, with one customer's cancelled since.
ORDERS_AFTER_SECOND_RESTORE_SQL = f"""
SELECT * REPLACE (CASE WHEN customer_code = 'CU00001' THEN 'cancelled' ELSE status END AS status) FROM ({ORDERS_AT_CUTOFF_SQL}) s
"""
