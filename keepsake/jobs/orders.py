"""Recovery jobs over the orders table and its change feed.

Inputs (in ``tables_dir``): ``order_rows``, the full snapshot of the orders
table taken at the start of the capture window, and ``order_changes``, the
raw change feed written after it (``_lsn``, ``_commit_ts``, ``_op``, the
order columns and ``_received_at``).  The feed is dirty: redelivered copies,
invalid ``_op`` values and late arrivals.  Every job first reduces it to
*valid changes* (``_op`` exactly ``I``, ``U`` or ``D``, each copy once).

All jobs are lazy DataFrame plans; nothing but single aggregate values (a
commit number, a last commit time) is brought to the driver.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keepsake.functions.changes import (
    CHANGE_META, COMMIT_TS, LSN, OP, RECEIVED_AT, change_log, in_interval,
    is_valid_op, only_valid, payload_columns, period_bound, period_index, valid_changes,
)
from keepsake.functions.normalize import null_safe_equal
from keepsake.operators.diff import keyed_diff, apply_keyed_diff, multiset_compare
from keepsake.operators.sequence import ordered_scan
from keepsake.operators.state import (
    apply_latest, check_cutoff, latest_changes, pinned_keys, state_at,
)
from keepsake import session
from keepsake.jobs.backups import take_full_backup
from keepsake.sources.catalog import ONLINE, RESTORING, BackupCatalog
from keepsake.sources.live import LiveTable
from keepsake.sources.segments import verify_segments, write_segments
from keepsake.sources.differentials import check_base, read_differential, store_differential, write_differential
from keepsake.sources.snapshots import publish_tables, read_snapshot
from keepsake.sources.tables import read_table, read_version, write_version

KEY = ["order_id"]
WINDOW_START = "2025-03-01 00:00:00"   # the snapshot moment and start of the capture window
HOURS_IN_WINDOW = 720
DAYS_IN_WINDOW = 30


def load(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The orders snapshot and its raw change feed."""
    return read_table(spark, tables_dir, "order_rows"), read_table(spark, tables_dir, "order_changes")


def replay_log(feed: DataFrame) -> DataFrame:
    """Valid changes for replay: copies need no removal, being identical."""
    return only_valid(feed).select(*CHANGE_META, *payload_columns(feed))


def clean_log(feed: DataFrame) -> DataFrame:
    """Valid changes, each once, without feed-only columns."""
    return change_log(feed, KEY)


def orders_state(spark: SparkSession, tables_dir: str, cutoff=None) -> DataFrame:
    base, feed = load(spark, tables_dir)
    return state_at(base, replay_log(feed), KEY, cutoff)


def changed_since_base(base: DataFrame, log: DataFrame, cutoff) -> DataFrame:
    """Net changes from ``base`` to its state at ``cutoff``; only keys in the log are compared."""
    latest = latest_changes(log, KEY, upto=cutoff)
    touched = base.join(latest.select(*KEY), KEY, "left_semi").select(*base.columns)
    return keyed_diff(touched, latest.filter(F.col(OP) != "D").select(*base.columns), KEY)


def changed_rows(base: DataFrame, log: DataFrame, moment) -> tuple[DataFrame, DataFrame]:
    """The orders that changed after ``moment``, as they were then and as they are now.

    Each part of the log shrinks to one change per key before any join, so an order with very many
    changes never fills one task.
    """
    now = latest_changes(log, KEY, after=moment)
    changed = lambda df: df.join(now.select(*KEY), KEY, "left_semi").select(*df.columns)
    then = apply_latest(changed(base), changed(latest_changes(log, KEY, upto=moment)), KEY)
    return then, now.filter(F.col(OP) != "D").select(*base.columns)


# -- restores ----------------------------------------------------------------

def restore_point_in_time(spark: SparkSession, tables_dir: str,
                          cutoff: str = "2025-03-21 12:00:00") -> DataFrame:
    """Rebuild the orders table as it stood at ``cutoff`` (inclusive) and publish it.

    Refuses a cut-off before the snapshot or after the end of the log.  The
    base restore and the replay form one lazy plan; the result is written
    once, as a new version of the target table, and the dataset is set
    ONLINE.  Returns the published table.
    """
    base, feed = load(spark, tables_dir)
    log = replay_log(feed)
    check_cutoff(log, cutoff, WINDOW_START)
    run = session.new_run_dir(spark, "restore_point_in_time")
    catalog = orders_catalog(spark, tables_dir, run)
    restored = publish_tables(spark, {"order_rows": state_at(base, log, KEY, cutoff)},
                              {"order_rows": f"{run}/restored/order_rows"})
    catalog.set_state(ORDERS_DATASET, ONLINE)
    return restored["order_rows"]


def snapshot_differential(spark: SparkSession, tables_dir: str,
                          cutoff: str = "2025-03-15 00:00:00") -> DataFrame:
    """Net changed order rows between the snapshot and the state at ``cutoff``.

    The snapshot is stored and registered first, as a FULL set at position 0.
    The differential is taken against the stored copy and carries the digest
    that its manifest holds, so the base isn't hashed again.  It is registered
    as a DIFF set that starts there, and the rows read back are returned.
    """
    base, feed = load(spark, tables_dir)
    log = replay_log(feed)
    run = session.new_run_dir(spark, "snapshot_differential")
    catalog = orders_catalog(spark, tables_dir, run)
    full, _ = take_full_backup(spark, {"order_rows": base}, catalog, ORDERS_DATASET, f"{run}/media/full", "full",
                               "full", clock=WINDOW_START, to_lsn=0)
    to_lsn = lsn_at(log, cutoff)
    path = f"{run}/media/diff"
    stored = read_snapshot(spark, f"{run}/media/full")["order_rows"]
    diff = store_differential(changed_since_base(stored, log, cutoff), path, full.first().asDict(),
                              from_lsn=0, to_lsn=to_lsn)
    stamp = _ts(cutoff)
    media_id = catalog.add_media("diff", path)
    catalog.append_sets(catalog.new_set_row(catalog.next_id(), ORDERS_DATASET, "DIFF", "diff", stamp, stamp,
                                            stamp, 0, to_lsn, session.total_size(spark, path), media_id))
    return diff


def restore_differential(spark: SparkSession, tables_dir: str,
                         cutoff: str = "2025-03-15 00:00:00") -> DataFrame:
    """Rebuild the table at ``cutoff`` from the snapshot and its stored differential.

    The differential is taken and stored first; applying it checks that the
    base is the one it was taken against.
    """
    base, feed = load(spark, tables_dir)
    run = session.new_run_dir(spark, "restore_differential")
    diff = changed_since_base(base, replay_log(feed), cutoff)
    write_differential(base, diff, f"{run}/media/diff")
    return apply_stored_differential(spark, base, f"{run}/media/diff")


def apply_stored_differential(spark: SparkSession, base: DataFrame, path: str) -> DataFrame:
    """Apply a stored keyed differential to ``base``; refuses any other base."""
    diff, recorded = read_differential(spark, path)
    check_base(base, recorded)
    return apply_keyed_diff(base, diff, KEY)


def recover_deleted_rows(spark: SparkSession, tables_dir: str,
                         safe_point: str = "2025-03-21 12:00:00") -> DataFrame:
    """Orders that existed at ``safe_point`` and are gone at the end of the log."""
    base, feed = load(spark, tables_dir)
    then, now = changed_rows(base, replay_log(feed), safe_point)
    return then.join(now.select(*KEY), KEY, "left_anti")


def restore_compare(spark: SparkSession, tables_dir: str,
                    expected_at: str = "2025-03-21 12:00:00") -> DataFrame:
    """Multiset comparison of the state at ``expected_at`` with the current state.

    Whole rows are compared only for keys that changed in between.  The others match by
    definition and are counted, which reads their keys alone.
    """
    base, feed = load(spark, tables_dir)
    log = replay_log(feed)
    expected_rows = state_at(base.select(*KEY), log.select(*CHANGE_META, *KEY), KEY, expected_at).count()
    found = multiset_compare(*changed_rows(base, log, expected_at))
    return found.select((F.lit(expected_rows) - F.col("missing")).alias("matching"), "missing", "extra")


def undo_to_point_diff(spark: SparkSession, tables_dir: str,
                       target: str = "2025-03-21 12:00:00") -> DataFrame:
    """Changes that turn the current table back into its state at ``target``."""
    base, feed = load(spark, tables_dir)
    then, now = changed_rows(base, replay_log(feed), target)
    return keyed_diff(now, then, KEY)


def segment_apply_upsert(spark: SparkSession, tables_dir: str,
                         target_at: str = "2025-03-10 00:00:00",
                         segment_to: str = "2025-03-11 00:00:00") -> DataFrame:
    """Merge the archived segment ``(target_at, segment_to]`` into the table restored at ``target_at``.

    The target is published with the lsn it holds; the segment is archived
    with its bounds; the merge is refused unless the segment starts at the
    table's lsn, and the merged table is written as the next version.
    """
    base, feed = load(spark, tables_dir)
    log = clean_log(feed)
    run = session.new_run_dir(spark, "segment_apply_upsert")
    table_lsn = lsn_at(log, target_at)
    target_dir = f"{run}/restored/order_rows"
    write_version(spark, state_at(base, log, KEY, target_at), target_dir)
    seg_to = lsn_at(log, segment_to)
    segment = archive_segment(log, f"{run}/segments/{table_lsn:020d}-{seg_to:020d}", table_lsn, seg_to)
    return merge_segment(spark, target_dir, table_lsn, segment, table_lsn)


class SegmentMismatch(ValueError):
    """A log segment does not start where the table's changes end."""


def merge_segment(spark: SparkSession, table_dir: str, table_lsn: int, segment: DataFrame,
                  segment_from_lsn: int) -> DataFrame:
    """Upsert and delete by key from one segment; publishes the next version of the table.

    Merging is idempotent: each key takes its segment change with the highest
    ``_lsn``, so merging the same segment again gives the same table.
    """
    if segment_from_lsn != table_lsn:
        raise SegmentMismatch(f"segment starts at lsn {segment_from_lsn}, the table is at {table_lsn}")
    current = read_version(spark, table_dir)
    merged = apply_latest(current, latest_changes(segment, KEY), KEY)
    version = write_version(spark, merged, table_dir)
    return read_version(spark, table_dir, version, schema=current.schema)


def commit_revert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compensating changes that undo the commit with the most deletes.

    D becomes I with the deleted row, I becomes D, and U goes back to the
    key's previous version (its latest earlier I/U, else the snapshot row),
    or becomes D when there is none or the previous change was a delete.
    """
    base, feed = load(spark, tables_dir)
    log = replay_log(feed)
    target = largest_delete(log)
    if target is None:
        return log.limit(0).select(OP, *base.columns)
    return revert_commit(base, log, target)


def largest_delete(log: DataFrame) -> int | None:
    """The commit that deleted the most orders, the first of equal ones; copies of a change count once."""
    deletes = log.filter(F.col(OP) == "D").select(LSN, *KEY).distinct()
    top = deletes.groupBy(LSN).count().orderBy(F.desc("count"), F.asc(LSN)).first()
    return None if top is None else top[LSN]


def revert_commit(base: DataFrame, log: DataFrame, target_lsn: int) -> DataFrame:
    """The changes that undo one commit of ``log``, in which changes may be repeated.

    Earlier rows are looked up for the updated keys alone: deletes and inserts carry what undoes them.
    """
    cols = base.columns
    x = log.filter(F.col(LSN) == target_lsn).dropDuplicates(KEY)
    updated = pinned_keys(x.filter(F.col(OP) == "U").select(*KEY))
    earlier = log.filter(F.col(LSN) < target_lsn).join(updated, KEY, "left_semi")
    prev = latest_changes(earlier, KEY).select(*KEY, F.col(OP).alias("_prev_op"),
                                               F.struct(*[F.col(c) for c in cols]).alias("_prev"))
    in_base = base.join(updated, KEY, "left_semi").select(
        *KEY, F.struct(*[F.col(c) for c in cols]).alias("_base"))
    j = x.join(prev, KEY, "left").join(in_base, KEY, "left")
    has_prev = F.col("_prev_op").isNotNull()
    restore_prev = has_prev & F.col("_prev_op").isin("I", "U")
    restore_base = ~has_prev & F.col("_base").isNotNull()
    new_op = (F.when(F.col(OP) == "D", F.lit("I"))
              .when(F.col(OP) == "I", F.lit("D"))
              .when(restore_prev | restore_base, F.lit("U"))
              .otherwise(F.lit("D")))
    row = (F.when((F.col(OP) == "U") & restore_prev, F.col("_prev"))
           .when((F.col(OP) == "U") & restore_base, F.col("_base"))
           .otherwise(F.struct(*[F.col(c) for c in cols])))
    return j.select(new_op.alias(OP), row.alias("_row")).select(OP, *[F.col(f"_row.`{c}`").alias(c) for c in cols])


# -- the log itself ------------------------------------------------------------

ORDERS_DATASET = "orders_db"


def _ts(value) -> dt.datetime:
    return value if isinstance(value, dt.datetime) else dt.datetime.fromisoformat(str(value))


def orders_catalog(spark: SparkSession, tables_dir: str, run_dir: str) -> BackupCatalog:
    """A private copy of the backup catalog for one run."""
    return BackupCatalog.create(
        spark, f"{run_dir}/catalog", read_table(spark, tables_dir, "backup_sets"),
        read_table(spark, tables_dir, "backup_media"), read_table(spark, tables_dir, "datasets"))


def lsn_at(log: DataFrame, ts) -> int:
    """Highest ``_lsn`` committed at or before ``ts`` (0 if none); one aggregate row."""
    v = log.filter(F.col(COMMIT_TS) <= F.lit(ts).cast("timestamp_ntz")).agg(F.max(LSN)).first()[0]
    return 0 if v is None else int(v)


def archive_segment(log: DataFrame, path: str, from_lsn: int, to_lsn: int | None) -> DataFrame:
    """Write the changes with ``from_lsn < _lsn <= to_lsn`` as one immutable segment.

    ``to_lsn`` None means everything after ``from_lsn``.  Rows are sorted by
    ``_lsn`` inside each file so readers that stop early skip row groups.
    The folder must not exist: a segment is never overwritten.
    """
    cond = F.col(LSN) > F.lit(from_lsn)
    if to_lsn is not None:
        cond = cond & (F.col(LSN) <= F.lit(to_lsn))
    log.filter(cond).sortWithinPartitions(LSN).write.mode("errorifexists").parquet(path)
    return log.sparkSession.read.schema(log.schema).parquet(path)


def register_log_set(catalog: BackupCatalog, dataset: str, name: str, path: str, segment: DataFrame,
                     from_lsn: int, to_lsn: int | None, as_of_ts, is_tail: bool = False, empty_at=None) -> int:
    """Register an archived segment as a LOG set; returns its backup_id.

    Without ``as_of_ts`` the set is complete up to its last change, or to ``empty_at`` if it has none.
    """
    stats = segment.agg(F.max(LSN).alias("hi"), F.max(COMMIT_TS).alias("last")).first()
    upper = to_lsn if to_lsn is not None else (int(stats["hi"]) if stats["hi"] is not None else from_lsn)
    stamp = as_of_ts or stats["last"] or empty_at or dt.datetime.now()
    media_id = catalog.add_media(name, path)
    backup_id = catalog.next_id()
    catalog.append_sets(catalog.new_set_row(
        backup_id, dataset, "LOG", name, stamp, stamp, stamp, from_lsn, upper,
        session.total_size(catalog.spark, path), media_id, is_tail=is_tail))
    return backup_id


def changelog_archive(spark: SparkSession, tables_dir: str,
                      after: str = "2025-03-10 00:00:00", upto: str = "2025-03-11 00:00:00") -> DataFrame:
    """Archive the valid changes committed in ``(after, upto]`` as one LOG segment.

    The bounds become commit numbers (the last valid ``_lsn`` at each time);
    the segment is written once and registered as a LOG set, and the rows
    read back from it are returned.  The interval's rows with an invalid
    ``_op`` go to a quarantine beside the segments.
    """
    _, feed = load(spark, tables_dir)
    run = session.new_run_dir(spark, "changelog_archive")
    catalog = orders_catalog(spark, tables_dir, run)
    log = clean_log(feed)
    lo, hi = lsn_at(replay_log(feed), after), lsn_at(replay_log(feed), upto)
    feed.filter(in_interval(after, upto) & ~is_valid_op()).write.parquet(f"{run}/quarantine")
    path = f"{run}/segments/{lo:020d}-{hi:020d}"
    seg = archive_segment(log, path, lo, hi)
    register_log_set(catalog, ORDERS_DATASET, f"log-{lo}-{hi}", path, seg, lo, hi, _ts(upto))
    return seg


def archive_tail(log: DataFrame, catalog: BackupCatalog, dataset: str, path: str, taken_at=None) -> DataFrame:
    """Save every change after the dataset's archived log, register it as a tail, close the dataset.

    The set is complete up to ``taken_at``, or to its last change if that isn't given.

    The start is the highest ``to_lsn`` of the dataset's successful LOG sets
    (one aggregate row); the segment has no upper bound.  The dataset is set
    to RESTORING, in which write jobs refuse to run until a restore is
    published.
    """
    catalog.require_writable(dataset)
    start, covered_to = (catalog.sets().filter((F.col("dataset") == F.lit(dataset)) & (F.col("kind") == "LOG")
                                   & F.col("finished_at").isNotNull())
             .agg(F.max("to_lsn"), F.max("as_of_ts")).first())
    start = int(start or 0)
    seg = archive_segment(log, path, start, None)
    register_log_set(catalog, dataset, "tail", path, seg, start, None, taken_at, is_tail=True, empty_at=covered_to)
    catalog.set_state(dataset, RESTORING)
    return seg


def changelog_archive_tail(spark: SparkSession, tables_dir: str,
                           archived_until: str = "2025-03-29 00:00:00") -> DataFrame:
    """Tail backup before a restore: every valid change after the last archived one.

    The log up to ``archived_until`` is archived first as the regular
    segment; the tail then starts at its ``to_lsn``, late arrivals included.
    """
    _, feed = load(spark, tables_dir)
    run = session.new_run_dir(spark, "changelog_archive_tail")
    catalog = orders_catalog(spark, tables_dir, run)
    catalog.set_state(ORDERS_DATASET, ONLINE, change_capture=True)
    log = clean_log(feed)
    hi = lsn_at(log, archived_until)
    regular = f"{run}/segments/{0:020d}-{hi:020d}"
    seg = archive_segment(log, regular, 0, hi)
    register_log_set(catalog, ORDERS_DATASET, "log-until", regular, seg, 0, hi, _ts(archived_until))
    return archive_tail(log, catalog, ORDERS_DATASET, f"{run}/segments/tail")


def register_segments(catalog: BackupCatalog, index: DataFrame, dataset: str, path: str) -> DataFrame:
    """Append a LOG set for every segment of the archive ``path`` not yet registered; returns the new rows.

    A segment counts as registered when the dataset has a LOG set with
    ``as_of_ts`` equal to its end, so a rerun appends nothing.  New ids
    continue above the highest id in the catalog, numbered in segment order;
    the numbering window runs over the index (one row per segment), never
    over change rows.
    """
    existing = (catalog.sets().filter((F.col("dataset") == F.lit(dataset)) & (F.col("kind") == "LOG"))
                .select(F.col("as_of_ts").alias("segment_end")).distinct())
    fresh = index.join(existing, "segment_end", "left_anti")
    base, media_id = catalog.next_id(), catalog.add_media("log segments", path)
    numbered = fresh.withColumn("_n", F.row_number().over(Window.orderBy("segment_end")))
    rows = numbered.select(
        (F.lit(base) + F.col("_n") - 1).cast("bigint").alias("backup_id"),
        F.lit(dataset).alias("dataset"), F.lit("LOG").alias("kind"),
        F.concat(F.lit("log-"), F.date_format("segment_end", "yyyyMMddHH")).alias("name"),
        F.col("segment_end").alias("started_at"), F.col("segment_end").alias("finished_at"),
        F.col("segment_end").alias("as_of_ts"), "from_lsn", "to_lsn", F.lit(False).alias("is_tail"),
        F.lit(None).cast("bigint").alias("size_bytes"), F.lit(media_id).cast("bigint").alias("media_id"),
    ).checkpoint(eager=True)
    if rows.limit(1).count():
        catalog.append_sets(rows)
    return rows.select("backup_id", "dataset", "kind", "as_of_ts", "from_lsn", "to_lsn", "is_tail")


def hourly_log_backup_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the whole feed as hourly LOG segments and register them.

    One job writes all segments (see ``sources.segments``); the index of
    segment bounds is registered in the catalog and returned.
    """
    _, feed = load(spark, tables_dir)
    run = session.new_run_dir(spark, "hourly_log_backup_run")
    catalog = orders_catalog(spark, tables_dir, run)
    index = write_segments(replay_log(feed), f"{run}/segments", WINDOW_START, 3600, HOURS_IN_WINDOW, keys=KEY)
    register_segments(catalog, index, ORDERS_DATASET, f"{run}/segments")
    return index.select("segment_end", "from_lsn", "to_lsn", "change_rows")


def backup_catalog_register(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the feed's hourly segments and register them as LOG sets; returns the appended rows."""
    _, feed = load(spark, tables_dir)
    run = session.new_run_dir(spark, "backup_catalog_register")
    catalog = orders_catalog(spark, tables_dir, run)
    index = write_segments(replay_log(feed), f"{run}/segments", WINDOW_START, 3600, HOURS_IN_WINDOW, keys=KEY)
    return register_segments(catalog, index, ORDERS_DATASET, f"{run}/segments")


def segment_verify(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the hourly segments, then check each against the feed without applying it."""
    _, feed = load(spark, tables_dir)
    run = session.new_run_dir(spark, "segment_verify")
    log = replay_log(feed)
    path = f"{run}/segments"
    write_segments(log, path, WINDOW_START, 3600, HOURS_IN_WINDOW, keys=KEY)
    return verify_segments(spark, path, log)


def table_update_where(spark: SparkSession, tables_dir: str, status: str = "open", employee_id: int = 7) -> DataFrame:
    """Give all orders of a status to one employee; returns the table afterwards, and whether each row ``changed``.

    The update is one commit of the new table version and a ``U`` row for each changed order.
    """
    base = read_table(spark, tables_dir, "order_rows")
    run = session.new_run_dir(spark, "table_update_where")
    live = live_orders(spark, run, base)
    lsn = live.update_where(F.col("status") == status, {"employee_id": F.lit(employee_id)}, _ts("2025-04-01 10:00:00"))
    logged = live.log(after=lsn - 1).select(*KEY, F.lit(True).alias("_logged"))
    return live.current().join(logged, KEY, "left").select(*base.columns, F.col("_logged").isNotNull().alias("changed"))


def live_orders(spark: SparkSession, run_dir: str, rows: DataFrame) -> LiveTable:
    """The orders as a live table of a new workspace, with change capture."""
    catalog = BackupCatalog.create(spark, f"{run_dir}/live_catalog")
    catalog.set_state(ORDERS_DATASET, ONLINE, change_capture=True)
    return LiveTable(spark, f"{run_dir}/live/order_rows", ORDERS_DATASET, catalog).create(rows)


def capture_write(before: DataFrame, after: DataFrame, keys: list[str], lsn: int, commit_ts) -> DataFrame:
    """Change rows of one write: I/U with the new row, D with the old one.

    One row per key whose presence or any column differs (null-safe, by
    value); the commit's number and time are literals.
    """
    diff = keyed_diff(before, after, keys)
    return diff.select(F.lit(lsn).cast("bigint").alias(LSN),
                       F.lit(commit_ts).cast("timestamp_ntz").alias(COMMIT_TS), "*")


def append_changes(changes: DataFrame, log_path: str, lsn: int) -> DataFrame:
    """Append the change rows of commit ``lsn`` to a log; returns that commit's rows as stored.

    Each commit has a folder of its own, which appears as a whole.  A commit that the log has is
    left as it is, so a retry adds nothing.
    """
    spark, folder = changes.sparkSession, f"{log_path}/commit-{lsn:020d}"
    if not session.path_exists(spark, folder):
        staged = f"{log_path}/.staged-{uuid.uuid4().hex}"
        changes.write.parquet(staged)
        if not session.rename(spark, staged, folder):
            raise RuntimeError(f"commit {lsn} can't be added to {log_path}")
    return spark.read.schema(changes.schema).parquet(folder)


def changelog_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split the raw feed into the clean log and a quarantine with reasons.

    Rows with an invalid ``_op`` are quarantined as ``invalid_op``; among the
    rest each extra copy of a change is ``redelivered``.  Copies are counted
    with one partial aggregate per change, and each extra copy gives one row
    in the task that owns the change.  The clean log and the quarantine are
    both written; valid plus quarantined rows equal the input.  Returns the
    quarantine as written.
    """
    _, feed = load(spark, tables_dir)
    run = session.new_run_dir(spark, "changelog_validate")
    invalid = (feed.filter(~is_valid_op())
               .select(LSN, *KEY, OP, RECEIVED_AT, F.lit("invalid_op").alias("reason")))
    copies = (feed.filter(is_valid_op()).groupBy(LSN, *KEY)
              .agg(F.first(OP).alias(OP), F.first(RECEIVED_AT).alias(RECEIVED_AT), F.count(F.lit(1)).alias("_n"))
              .filter(F.col("_n") > 1)
              .select(LSN, *KEY, OP, RECEIVED_AT,
                      F.explode(F.sequence(F.lit(2).cast("bigint"), F.col("_n"))).alias("_copy"))
              .select(LSN, *KEY, OP, RECEIVED_AT, F.lit("redelivered").alias("reason")))
    quarantine = invalid.unionByName(copies)
    valid_changes(feed, KEY).sortWithinPartitions(LSN).write.parquet(f"{run}/clean_log")
    quarantine.write.parquet(f"{run}/quarantine")
    return spark.read.schema(quarantine.schema).parquet(f"{run}/quarantine")


def changelog_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw feed row once, compared on every column."""
    _, feed = load(spark, tables_dir)
    return feed.dropDuplicates()


def changelog_net_changes(spark: SparkSession, tables_dir: str,
                          after: str = "2025-03-10 00:00:00", upto: str = "2025-03-20 00:00:00") -> DataFrame:
    """Per key changed in ``(after, upto]``: its last change and how many it had."""
    _, feed = load(spark, tables_dir)
    log = clean_log(feed.filter(in_interval(after, upto)))
    others = [c for c in log.columns if c not in KEY]
    return (log.groupBy(*KEY)
            .agg(F.max_by(F.struct(*[F.col(c) for c in others]), F.col(LSN)).alias("_r"),
                 F.count(F.lit(1)).alias("changes"))
            .select(*KEY, "_r.*", "changes")
            .select(*log.columns, "changes"))


def row_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity intervals of every order version (snapshot rows and I/U changes)."""
    base, feed = load(spark, tables_dir)
    log = clean_log(feed)
    cols = ["status", "ship_city", "total"]
    versions = (base.select(*KEY, F.lit(0).cast("bigint").alias(LSN),
                            F.lit(WINDOW_START).cast("timestamp_ntz").alias(COMMIT_TS),
                            F.lit("B").alias(OP), *cols)
                .unionByName(log.select(*KEY, LSN, COMMIT_TS, OP, *cols)))
    seq = ordered_scan(versions, KEY, [LSN], next=[COMMIT_TS])
    return seq.filter(F.col(OP) != "D").select(
        *KEY, F.col(LSN).alias("version_lsn"), F.col(COMMIT_TS).alias("valid_from"),
        F.col(f"next_{COMMIT_TS}").alias("valid_to"), *cols)


def changelog_history_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid changes whose operation does not fit the key's history."""
    base, feed = load(spark, tables_dir)
    log = clean_log(feed).select(*KEY, LSN, OP)
    marks = base.select(*KEY, F.lit(-1).cast("bigint").alias(LSN), F.lit("B").alias(OP))
    seq = ordered_scan(marks.unionByName(log), KEY, [LSN], prev=[OP])
    present_before = F.coalesce(F.col(f"prev_{OP}").isin("I", "U", "B"), F.lit(False))
    problem = (F.when((F.col(OP) == "I") & present_before, F.lit("insert_present"))
               .when((F.col(OP) == "U") & ~present_before, F.lit("update_absent"))
               .when((F.col(OP) == "D") & ~present_before, F.lit("delete_absent")))
    return (seq.filter(F.col(OP) != "B").withColumn("problem", problem)
            .filter(F.col("problem").isNotNull()).select(LSN, *KEY, OP, "problem"))


def commit_rule_violations(feed: DataFrame, snapshot_ts=WINDOW_START) -> DataFrame:
    """Commits that break the feed's rules, one row per commit and rule.

    One aggregate row per commit (``_lsn``), then an ordered scan over the
    commits for the running maximum of earlier commit times; nothing runs
    per change row beyond the aggregate.
    """
    rows = feed.dropDuplicates()
    per_commit = rows.groupBy(LSN).agg(
        F.min(COMMIT_TS).alias("_min_ts"), F.max(COMMIT_TS).alias("_max_ts"),
        F.count(F.lit(1)).alias("_rows"), F.count_distinct(*KEY).alias("_keys"))
    seq = ordered_scan(per_commit.withColumn("_all", F.lit(0)), ["_all"], [LSN], max_before=["_max_ts"])
    rules = F.array(
        F.when(F.col("_min_ts") != F.col("_max_ts"), F.lit("commit_ts_varies")),
        F.when(F.col("_min_ts") < F.col("max_before__max_ts"), F.lit("commit_ts_falls")),
        F.when(F.col("_keys") < F.col("_rows"), F.lit("key_repeated")),
        F.when(F.col("_min_ts") < F.lit(snapshot_ts).cast("timestamp_ntz"), F.lit("before_snapshot")),
    )
    return seq.select(LSN, F.explode(F.array_compact(rules)).alias("rule"))


def changelog_commit_check(spark: SparkSession, tables_dir: str,
                           snapshot_ts: str = WINDOW_START) -> DataFrame:
    """Commits of the raw feed that break the commit rules."""
    _, feed = load(spark, tables_dir)
    return commit_rule_violations(feed, snapshot_ts)


class FeedRuleViolation(ValueError):
    """The change feed breaks a commit rule and must not be loaded."""


def load_feed(feed: DataFrame, dest: str, snapshot_ts=WINDOW_START) -> DataFrame:
    """Load a raw feed as the clean change log, failing if any commit rule breaks.

    The check runs first and nothing is written when it finds a violation.
    """
    bad = commit_rule_violations(feed, snapshot_ts).limit(1).collect()
    if bad:
        raise FeedRuleViolation(f"commit {bad[0][LSN]} breaks rule {bad[0]['rule']}")
    clean_log(feed).sortWithinPartitions(LSN).write.mode("errorifexists").parquet(dest)
    return feed.sparkSession.read.parquet(dest)


def schema_drift_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns of the snapshot against the payload columns of its change log."""
    base, feed = load(spark, tables_dir)
    from keepsake.operators.tables import schema_compare
    return schema_compare(spark, base.schema,
                          feed.select(*payload_columns(feed)).schema)


# -- time travel ----------------------------------------------------------------

def order_as_of_lookup(spark: SparkSession, tables_dir: str, order_id: int = 10000007,
                       origin: str = WINDOW_START, hours: int = HOURS_IN_WINDOW) -> DataFrame:
    """One order's state at every hour of the window."""
    base, feed = load(spark, tables_dir)
    log = replay_log(feed).filter(F.col("order_id") == F.lit(order_id))
    per_hour = (log.withColumn("_k", F.greatest(period_index(COMMIT_TS, origin, 3600), F.lit(0)))
                .filter(F.col("_k") <= hours)
                .groupBy("_k").agg(F.max_by(F.struct(LSN, OP, "status", "total"), F.col(LSN)).alias("_c")))
    start = (base.filter(F.col("order_id") == F.lit(order_id))
             .select(F.lit(0).cast("bigint").alias("_k"),
                     F.struct(F.lit(0).cast("bigint").alias(LSN), F.lit("B").alias(OP), "status", "total").alias("_b")))
    grid = spark.range(0, hours + 1).withColumnRenamed("id", "_k").withColumn("_seg", F.lit(0))
    seq = (grid.join(per_hour, "_k", "left").join(start, "_k", "left")
           .withColumn("_v", F.coalesce("_c", "_b")))
    upto = Window.partitionBy("_seg").orderBy("_k").rowsBetween(Window.unboundedPreceding, 0)
    seq = seq.withColumn("last__v", F.last("_v", ignorenulls=True).over(upto))
    v = F.col("last__v")
    present = v.isNotNull() & (v[OP] != "D")
    return (seq.filter(F.col("_k") >= 1)
            .select(period_bound(F.col("_k"), origin, 3600).alias("at"),
                    present.alias("present"),
                    F.when(present, v[LSN]).alias("version_lsn"),
                    F.when(present, v["status"]).alias("status"),
                    F.when(present, v["total"]).alias("total")))


def _daily_key_states(base: DataFrame, log: DataFrame, origin: str, days: int) -> DataFrame:
    """Per key and day with a change: the key's deciding change as of that day's end."""
    return (log.withColumn("_d", F.greatest(period_index(COMMIT_TS, origin, 86400), F.lit(1)))
            .filter(F.col("_d") <= days)
            .groupBy(*KEY, "_d")
            .agg(F.max_by(F.struct(*[F.col(c) for c in log.columns if c not in KEY]), F.col(LSN)).alias("_c")))


def _day_grid(spark, origin: str, days: int) -> DataFrame:
    return spark.range(1, days + 1).withColumnRenamed("id", "_d").select(
        "_d", period_bound(F.col("_d"), origin, 86400).alias("at"))


def live_row_count_timeline(spark: SparkSession, tables_dir: str,
                            origin: str = WINDOW_START, days: int = DAYS_IN_WINDOW) -> DataFrame:
    """Number of live orders at the end of every day of the window.

    Per key, only the days on which its presence flips matter: the job turns
    each key's daily deciding change into +1/-1 steps and sums them, so the
    cost is one pass over the changes, not one restore per day.
    """
    base, feed = load(spark, tables_dir)
    log = replay_log(feed)
    daily = _daily_key_states(base, log, origin, days).select(
        *KEY, "_d", (F.col("_c")[OP] != "D").alias("_live"))
    in_base = base.select(*KEY, F.lit(0).cast("bigint").alias("_d"), F.lit(True).alias("_live"))
    seq = ordered_scan(daily.unionByName(in_base), KEY, ["_d"], prev=["_live"])
    before = F.coalesce(F.col("prev__live"), F.lit(False))
    step = F.col("_live").cast("int") - before.cast("int")
    steps = seq.groupBy("_d").agg(F.sum(step).cast("bigint").alias("_step"))
    grid = (spark.range(0, days + 1).withColumnRenamed("id", "_d")
            .join(steps, "_d", "left").withColumn("_all", F.lit(0)))
    live = F.sum(F.coalesce("_step", F.lit(0))).over(_running_window()).cast("bigint")
    return (grid.select("_d", live.alias("live_rows")).filter(F.col("_d") >= 1)
            .select(period_bound(F.col("_d"), origin, 86400).alias("at"), "live_rows"))


def _running_window():
    return Window.partitionBy("_all").orderBy("_d").rowsBetween(Window.unboundedPreceding, 0)


def differential_growth_daily(spark: SparkSession, tables_dir: str,
                              origin: str = WINDOW_START, days: int = DAYS_IN_WINDOW) -> DataFrame:
    """Size of the cumulative differential against the snapshot at every day's end.

    A key's class (inserted, updated, deleted or unchanged against the
    snapshot) only changes on days it is changed, so each key contributes a
    few class steps that are summed per day.
    """
    base, feed = load(spark, tables_dir)
    log = replay_log(feed)
    cols = base.columns
    types = {f.name: f.dataType for f in base.schema.fields}
    daily = _daily_key_states(base, log, origin, days)
    b = base.select(*KEY, F.struct(*[F.col(c) for c in cols]).alias("_b"))
    j = daily.join(b, KEY, "left")
    c, bb = F.col("_c"), F.col("_b")
    live = c[OP] != "D"
    same = None
    for name in cols:
        if name in KEY:
            continue
        e = null_safe_equal(c[name], bb[name], types[name])
        same = e if same is None else same & e
    cls = (F.when(bb.isNull() & live, F.lit(1))
           .when(bb.isNotNull() & ~live, F.lit(3))
           .when(bb.isNotNull() & live & ~same, F.lit(2))
           .otherwise(F.lit(0)))
    per_day = j.select(*KEY, "_d", cls.alias("_cls"))
    seq = ordered_scan(per_day, KEY, ["_d"], prev=["_cls"])
    prev_cls = F.coalesce(F.col("prev__cls"), F.lit(0))
    steps = seq.groupBy("_d").agg(
        *[(F.sum(F.when(F.col("_cls") == k, 1).otherwise(0)) - F.sum(F.when(prev_cls == k, 1).otherwise(0))).alias(f"_s{k}")
          for k in (1, 2, 3)])
    grid = _day_grid(spark, origin, days).join(steps, "_d", "left").withColumn("_all", F.lit(0))
    run = {k: F.sum(F.coalesce(F.col(f"_s{k}"), F.lit(0))).over(_running_window()).cast("bigint") for k in (1, 2, 3)}
    return grid.select("at", run[1].alias("inserted"), run[2].alias("updated"), run[3].alias("deleted"))


# -- activity reports -----------------------------------------------------------------

def commit_stats_hourly(spark: SparkSession, tables_dir: str,
                        origin: str = WINDOW_START, hours: int = HOURS_IN_WINDOW) -> DataFrame:
    """Commit activity per hour of commit time, empty hours included."""
    _, feed = load(spark, tables_dir)
    log = clean_log(feed)
    per = (log.withColumn("_k", period_index(COMMIT_TS, origin, 3600))
           .filter((F.col("_k") >= 1) & (F.col("_k") <= hours))
           .groupBy("_k").agg(
               F.count_distinct(LSN).alias("commits"),
               F.count(F.when(F.col(OP) == "I", 1)).alias("inserts"),
               F.count(F.when(F.col(OP) == "U", 1)).alias("updates"),
               F.count(F.when(F.col(OP) == "D", 1)).alias("deletes"),
               F.count_distinct(*KEY).alias("distinct_keys")))
    grid = spark.range(1, hours + 1).withColumnRenamed("id", "_k")
    out = grid.join(per, "_k", "left")
    return out.select(period_bound(F.col("_k"), origin, 3600).alias("hour_end"),
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                        for c in ("commits", "inserts", "updates", "deletes", "distinct_keys")])


def hot_key_report(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most changed orders (ties to the lower order_id)."""
    _, feed = load(spark, tables_dir)
    return (clean_log(feed).groupBy(*KEY)
            .agg(F.count(F.lit(1)).alias("changes"), F.min(COMMIT_TS).alias("first_change"),
                 F.max(COMMIT_TS).alias("last_change"))
            .orderBy(F.desc("changes"), F.asc("order_id")).limit(k))


def largest_commits(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` commits that changed the most rows (ties to the lower ``_lsn``)."""
    _, feed = load(spark, tables_dir)
    return (clean_log(feed).groupBy(LSN)
            .agg(F.min(COMMIT_TS).alias(COMMIT_TS), F.count(F.lit(1)).alias("rows"),
                 F.count(F.when(F.col(OP) == "I", 1)).alias("inserts"),
                 F.count(F.when(F.col(OP) == "U", 1)).alias("updates"),
                 F.count(F.when(F.col(OP) == "D", 1)).alias("deletes"))
            .orderBy(F.desc("rows"), F.asc(LSN)).limit(k))


def late_arrival_report(spark: SparkSession, tables_dir: str, late_after_seconds: int = 3600) -> DataFrame:
    """Per commit day: changes, late changes and the longest delivery delay."""
    _, feed = load(spark, tables_dir)
    valid = valid_changes(feed, KEY)
    delay = F.timestamp_diff("MICROSECOND", F.col(COMMIT_TS), F.col(RECEIVED_AT))
    return (valid.groupBy(F.to_date(COMMIT_TS).alias("day"))
            .agg(F.count(F.lit(1)).alias("changes"),
                 F.count(F.when(delay > F.lit(late_after_seconds * 1_000_000), 1)).alias("late_changes"),
                 (F.max(delay) / F.lit(1e6)).cast("double").alias("max_delay_seconds")))


def changed_keys_estimate(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct changed orders per commit day (HyperLogLog++)."""
    _, feed = load(spark, tables_dir)
    return (feed.filter(is_valid_op()).groupBy(F.to_date(COMMIT_TS).alias("day"))
            .agg(F.approx_count_distinct("order_id", rsd).cast("double").alias("keys_estimate")))


# -- reference SQL (DuckDB, over the input tables registered as views) ---------------------
# Tests run these next to the Spark jobs and compare the results as multisets.

ORDER_COLUMNS = ["order_id", "customer_code", "employee_id", "order_ts", "required_ts", "status",
                 "ship_city", "ship_to", "tags", "freight", "total", "note"]
_COLS = ", ".join(ORDER_COLUMNS)
_VALID = "SELECT DISTINCT * FROM order_changes WHERE _op IN ('I', 'U', 'D')"


def _state_sql(cutoff: str | None) -> str:
    """The orders table as of ``cutoff`` (None: the end of the feed)."""
    cut = "" if cutoff is None else f"WHERE _commit_ts <= TIMESTAMP '{cutoff}'"
    return f"""
    (WITH v AS ({_VALID}),
     last AS (SELECT * FROM v {cut}
              QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _lsn DESC) = 1)
     SELECT {_COLS} FROM order_rows WHERE order_id NOT IN (SELECT order_id FROM last)
     UNION ALL
     SELECT {_COLS} FROM last WHERE _op <> 'D')"""


ORDERS_AT_CUTOFF_SQL = f"SELECT * FROM {_state_sql('2025-03-21 12:00:00')} s"

def _differential_sql(cutoff: str) -> str:
    """Changed order rows between the snapshot and the state at ``cutoff``, with ``_op``."""
    return f"""
WITH cur AS (SELECT * FROM {_state_sql(cutoff)} s)
SELECT CASE WHEN c.order_id IS NULL THEN 'D' WHEN b.order_id IS NULL THEN 'I' ELSE 'U' END AS _op,
       {", ".join(f"CASE WHEN c.order_id IS NULL THEN b.{x} ELSE c.{x} END AS {x}" for x in ORDER_COLUMNS)}
FROM order_rows b FULL OUTER JOIN cur c ON b.order_id = c.order_id
WHERE b.order_id IS NULL OR c.order_id IS NULL
   OR {" OR ".join(f"b.{x} IS DISTINCT FROM c.{x}" for x in ORDER_COLUMNS[1:])}
"""


ORDERS_DIFFERENTIAL_SQL = _differential_sql("2025-03-15 00:00:00")

ORDERS_DELETED_SINCE_SQL = f"""
SELECT * FROM {_state_sql('2025-03-21 12:00:00')} t
WHERE order_id NOT IN (SELECT order_id FROM {_state_sql(None)} n)
"""

ORDERS_FINAL_STATE_SQL = f"SELECT * FROM {_state_sql(None)} s"

ARCHIVED_INTERVAL_SQL = f"""
SELECT _lsn, _commit_ts, _op, {_COLS} FROM ({_VALID}) v
WHERE _commit_ts > TIMESTAMP '2025-03-10 00:00:00' AND _commit_ts <= TIMESTAMP '2025-03-11 00:00:00'
"""

ALL_VALID_CHANGES_SQL = f"SELECT _lsn, _commit_ts, _op, {_COLS} FROM ({_VALID}) v"

DISTINCT_FEED_ROWS_SQL = "SELECT DISTINCT * FROM order_changes"

NET_CHANGES_SQL = f"""
WITH v AS (SELECT * FROM ({_VALID}) x
           WHERE _commit_ts > TIMESTAMP '2025-03-10 00:00:00' AND _commit_ts <= TIMESTAMP '2025-03-20 00:00:00')
SELECT _lsn, _commit_ts, _op, {_COLS}, count(*) OVER (PARTITION BY order_id) AS changes FROM v
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _lsn DESC) = 1
"""

MOST_CHANGED_ORDERS_SQL = f"""
SELECT order_id, count(*) AS changes, min(_commit_ts) AS first_change, max(_commit_ts) AS last_change
FROM ({_VALID}) v GROUP BY order_id ORDER BY changes DESC, order_id LIMIT 10
"""

LARGEST_COMMITS_SQL = f"""
SELECT _lsn, min(_commit_ts) AS _commit_ts, count(*) AS rows,
       count(*) FILTER (WHERE _op = 'I') AS inserts, count(*) FILTER (WHERE _op = 'U') AS updates,
       count(*) FILTER (WHERE _op = 'D') AS deletes
FROM ({_VALID}) v GROUP BY _lsn ORDER BY rows DESC, _lsn LIMIT 5
"""

_HOUR_OF = ("CAST(ceil((epoch_us(_commit_ts) - epoch_us(TIMESTAMP '2025-03-01 00:00:00')) / 3600000000.0) "
            "AS BIGINT)")

COMMITS_PER_HOUR_SQL = f"""
WITH v AS (SELECT *, {_HOUR_OF} AS k FROM ({_VALID}) x),
hours AS (SELECT range AS k FROM range(1, 721))
SELECT TIMESTAMP '2025-03-01 00:00:00' + to_hours(h.k) AS hour_end,
       count(DISTINCT v._lsn) AS commits,
       count(v._op) FILTER (WHERE v._op = 'I') AS inserts,
       count(v._op) FILTER (WHERE v._op = 'U') AS updates,
       count(v._op) FILTER (WHERE v._op = 'D') AS deletes,
       count(DISTINCT v.order_id) AS distinct_keys
FROM hours h LEFT JOIN v ON v.k = h.k GROUP BY h.k
"""

HOURLY_SEGMENT_BOUNDS_SQL = f"""
WITH v AS (SELECT *, {_HOUR_OF} AS k FROM ({_VALID}) x),
per AS (SELECT k, count(*) AS n, max(_lsn) AS hi FROM v GROUP BY k),
hours AS (SELECT range AS k FROM range(1, 721)),
chain AS (SELECT h.k, coalesce(p.n, 0) AS change_rows,
                 coalesce(max(p.hi) OVER (ORDER BY h.k ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS to_lsn
          FROM hours h LEFT JOIN per p ON p.k = h.k)
SELECT TIMESTAMP '2025-03-01 00:00:00' + to_hours(k) AS segment_end,
       coalesce(lag(to_lsn) OVER (ORDER BY k), 0) AS from_lsn, to_lsn, change_rows
FROM chain
"""

CHANGES_PER_TEN_MINUTES_SQL = f"""
SELECT time_bucket(INTERVAL 10 MINUTE, _commit_ts, TIMESTAMP '2025-03-01 00:00:00') AS window_start,
       _op, count(*) AS changes
FROM ({_VALID}) v GROUP BY ALL
"""

LATE_CHANGES_PER_HOUR_SQL = f"""
WITH v AS (SELECT *, TIMESTAMP '2025-03-01 00:00:00' + to_hours({_HOUR_OF}) AS hour_end FROM ({_VALID}) x)
SELECT hour_end, count(*) AS changes,
       count(*) FILTER (WHERE _received_at > hour_end + INTERVAL 1 HOUR) AS late_changes
FROM v GROUP BY hour_end
"""

LIVE_ORDERS_PER_DAY_SQL = f"""
WITH v AS ({_VALID}),
days AS (SELECT TIMESTAMP '2025-03-01 00:00:00' + to_days(CAST(range AS INTEGER)) AS at FROM range(1, 31)),
last AS (SELECT d.at, v.order_id, arg_max(v._op, v._lsn) AS op
         FROM days d JOIN v ON v._commit_ts <= d.at GROUP BY d.at, v.order_id)
SELECT d.at,
       (SELECT count(*) FROM order_rows b WHERE b.order_id NOT IN (SELECT order_id FROM last l WHERE l.at = d.at))
       + (SELECT count(*) FROM last l WHERE l.at = d.at AND l.op <> 'D') AS live_rows
FROM days d
"""

UNFITTING_CHANGES_SQL = f"""
WITH v AS ({_VALID}),
seq AS (SELECT _lsn, order_id, _op,
               lag(_op) OVER (PARTITION BY order_id ORDER BY _lsn) AS prev_op FROM v),
fit AS (SELECT s.*, CASE WHEN s.prev_op IS NOT NULL THEN s.prev_op IN ('I', 'U')
                         ELSE s.order_id IN (SELECT order_id FROM order_rows) END AS present FROM seq s)
SELECT _lsn, order_id, _op,
       CASE WHEN _op = 'I' AND present THEN 'insert_present'
            WHEN _op = 'U' AND NOT present THEN 'update_absent'
            WHEN _op = 'D' AND NOT present THEN 'delete_absent' END AS problem
FROM fit
WHERE (_op = 'I' AND present) OR (_op IN ('U', 'D') AND NOT present)
"""

UNDO_TO_POINT_SQL = f"""
WITH t AS (SELECT * FROM {_state_sql('2025-03-21 12:00:00')} x),
n AS (SELECT * FROM {_state_sql(None)} y)
SELECT CASE WHEN n.order_id IS NULL THEN 'I' WHEN t.order_id IS NULL THEN 'D' ELSE 'U' END AS _op,
       {", ".join(f"CASE WHEN t.order_id IS NULL THEN n.{x} ELSE t.{x} END AS {x}" for x in ORDER_COLUMNS)}
FROM t FULL OUTER JOIN n ON t.order_id = n.order_id
WHERE t.order_id IS NULL OR n.order_id IS NULL
   OR {" OR ".join(f"t.{x} IS DISTINCT FROM n.{x}" for x in ORDER_COLUMNS[1:])}
"""

STATE_COMPARISON_SQL = f"""
WITH e AS (SELECT {_COLS}, count(*) AS ne FROM {_state_sql('2025-03-21 12:00:00')} x GROUP BY ALL),
a AS (SELECT {_COLS}, count(*) AS na FROM {_state_sql(None)} y GROUP BY ALL),
j AS (SELECT coalesce(ne, 0) AS ne, coalesce(na, 0) AS na FROM e FULL OUTER JOIN a ON
      {" AND ".join(f"e.{x} IS NOT DISTINCT FROM a.{x}" for x in ORDER_COLUMNS)})
SELECT CAST(sum(least(ne, na)) AS BIGINT) AS matching, CAST(sum(greatest(ne - na, 0)) AS BIGINT) AS missing,
       CAST(sum(greatest(na - ne, 0)) AS BIGINT) AS extra FROM j
"""

STATE_AT_DIFFERENTIAL_SQL = f"SELECT * FROM {_state_sql('2025-03-15 00:00:00')} s"

STATE_AFTER_SEGMENT_SQL = f"SELECT * FROM {_state_sql('2025-03-11 00:00:00')} s"

# Reference SQL (DuckDB): valid changes, late ones and the longest delay per commit day.
LATE_CHANGES_PER_DAY_SQL = f"""
WITH v AS ({_VALID})
SELECT CAST(_commit_ts AS DATE) AS day, count(*) AS changes,
       count(*) FILTER (WHERE epoch_us(_received_at) - epoch_us(_commit_ts) > 3600000000) AS late_changes,
       max(epoch_us(_received_at) - epoch_us(_commit_ts)) / 1e6 AS max_delay_seconds
FROM v GROUP BY CAST(_commit_ts AS DATE)
"""

_FEED_COLUMNS = f"_lsn, _commit_ts, _op, {_COLS}, _received_at"

# Reference SQL (DuckDB): every version of every order with its validity interval.
ORDER_VERSIONS_SQL = f"""
WITH v AS ({_VALID}),
versions AS (
  SELECT order_id, CAST(0 AS BIGINT) AS version_lsn, TIMESTAMP '2025-03-01 00:00:00' AS valid_from,
         status, ship_city, total FROM order_rows
  UNION ALL
  SELECT order_id, _lsn, _commit_ts, status, ship_city, total FROM v WHERE _op IN ('I', 'U'))
SELECT x.order_id, x.version_lsn, x.valid_from,
       (SELECT arg_min(c._commit_ts, c._lsn) FROM v c
        WHERE c.order_id = x.order_id AND c._lsn > x.version_lsn) AS valid_to,
       x.status, x.ship_city, x.total
FROM versions x
"""

# Reference SQL (DuckDB): feed rows with an invalid op, and each extra copy of a valid row.
QUARANTINED_CHANGES_SQL = f"""
SELECT _lsn, order_id, _op, _received_at, 'invalid_op' AS reason FROM order_changes
WHERE _op IS NULL OR _op NOT IN ('I', 'U', 'D')
UNION ALL
SELECT _lsn, order_id, _op, _received_at, 'redelivered' FROM (
  SELECT *, row_number() OVER (PARTITION BY {_FEED_COLUMNS}) AS copy FROM order_changes
  WHERE _op IN ('I', 'U', 'D')) x
WHERE copy > 1
"""

# Reference SQL (DuckDB): commits breaking a rule of the feed, one row per rule.
BROKEN_COMMIT_RULES_SQL = """
WITH d AS (SELECT DISTINCT * FROM order_changes),
c AS (SELECT _lsn, min(_commit_ts) AS lo, count(DISTINCT _commit_ts) AS times,
             max(_commit_ts) AS hi FROM d GROUP BY _lsn),
f AS (SELECT *, max(hi) OVER (ORDER BY _lsn ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS hi_before FROM c),
k AS (SELECT DISTINCT _lsn FROM d GROUP BY _lsn, order_id HAVING count(*) > 1)
SELECT _lsn, 'commit_ts_varies' AS rule FROM c WHERE times > 1
UNION ALL SELECT _lsn, 'commit_ts_falls' FROM f WHERE lo < hi_before
UNION ALL SELECT _lsn, 'key_repeated' FROM k
UNION ALL SELECT _lsn, 'before_snapshot' FROM c WHERE lo < TIMESTAMP '2025-03-01 00:00:00'
"""

# Reference SQL (DuckDB): order 10000007 as it stood at every hour of the window.
ORDER_HOURLY_STATE_SQL = f"""
WITH v AS (SELECT * FROM ({_VALID}) x WHERE order_id = 10000007),
hours AS (SELECT TIMESTAMP '2025-03-01 00:00:00' + k * INTERVAL 1 HOUR AS at FROM range(1, 721) t(k)),
decided AS (
  SELECT h.at, v._lsn, v._op, v.status, v.total FROM hours h JOIN v ON v._commit_ts <= h.at
  QUALIFY row_number() OVER (PARTITION BY h.at ORDER BY v._lsn DESC) = 1),
base AS (SELECT status, total FROM order_rows WHERE order_id = 10000007)
SELECT h.at,
       CASE WHEN d.at IS NULL THEN EXISTS (SELECT 1 FROM base) ELSE d._op <> 'D' END AS present,
       CASE WHEN d.at IS NULL THEN CASE WHEN EXISTS (SELECT 1 FROM base) THEN CAST(0 AS BIGINT) END
            WHEN d._op <> 'D' THEN d._lsn END AS version_lsn,
       CASE WHEN d.at IS NULL THEN (SELECT status FROM base) WHEN d._op <> 'D' THEN d.status END AS status,
       CASE WHEN d.at IS NULL THEN (SELECT total FROM base) WHEN d._op <> 'D' THEN d.total END AS total
FROM hours h LEFT JOIN decided d ON d.at = h.at
"""

# Reference SQL (DuckDB): size of the differential against the snapshot at each day of the window.
DIFFERENTIAL_GROWTH_SQL = "\nUNION ALL\n".join(
    f"""SELECT TIMESTAMP '{at}' AS at, count(*) FILTER (WHERE _op = 'I') AS inserted,
       count(*) FILTER (WHERE _op = 'U') AS updated, count(*) FILTER (WHERE _op = 'D') AS deleted
FROM ({_differential_sql(at)}) d"""
    for at in [f"2025-03-{day:02d} 00:00:00" for day in range(2, 32)])

# Reference SQL (DuckDB): the orders after all open ones went to employee 7, and which rows that changed.
OPEN_ORDERS_REASSIGNED_SQL = """
SELECT * REPLACE (CASE WHEN status = 'open' THEN 7 ELSE employee_id END AS employee_id),
       status IS NOT DISTINCT FROM 'open' AND employee_id IS DISTINCT FROM 7 AS changed
FROM order_rows
"""

# Reference SQL (DuckDB): valid changes after the last commit archived by 29 March.
UNARCHIVED_CHANGES_SQL = f"""
WITH v AS ({_VALID})
SELECT _lsn, _commit_ts, _op, {_COLS} FROM v
WHERE _lsn > (SELECT coalesce(max(_lsn), 0) FROM v WHERE _commit_ts <= TIMESTAMP '2025-03-29 00:00:00')
"""

# Reference SQL (DuckDB): what undoes the commit with the most deletes.  A row's previous version is its
# latest earlier change, or else its row of the snapshot.
LARGEST_DELETE_UNDONE_SQL = f"""
WITH v AS ({_VALID}),
x AS (SELECT * FROM v WHERE _lsn = (
  SELECT _lsn FROM v WHERE _op = 'D' GROUP BY _lsn ORDER BY count(*) DESC, _lsn LIMIT 1)),
versions AS (
  SELECT _lsn AS version, _op AS was, {_COLS} FROM v WHERE _lsn < (SELECT max(_lsn) FROM x)
  UNION ALL SELECT -1, 'I', {_COLS} FROM order_rows),
before AS (SELECT * FROM versions QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY version DESC) = 1)
SELECT CASE WHEN x._op = 'D' THEN 'I' WHEN x._op = 'U' AND b.was IN ('I', 'U') THEN 'U' ELSE 'D' END AS _op,
       {", ".join(f"CASE WHEN x._op = 'U' AND b.was IN ('I', 'U') THEN b.{c} ELSE x.{c} END AS {c}" for c in ORDER_COLUMNS)}
FROM x LEFT JOIN before b ON b.order_id = x.order_id
"""

# Reference SQL (DuckDB): the LOG sets that the hourly segments add to the catalog, numbered above its ids.
REGISTERED_SEGMENTS_SQL = f"""
SELECT (SELECT coalesce(max(backup_id), 0) FROM backup_sets) + row_number() OVER (ORDER BY segment_end) AS backup_id,
       'orders_db' AS dataset, 'LOG' AS kind, segment_end AS as_of_ts, from_lsn, to_lsn, false AS is_tail
FROM ({HOURLY_SEGMENT_BOUNDS_SQL}) s
"""
