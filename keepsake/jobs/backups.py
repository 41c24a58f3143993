"""Backup and restore jobs over the trading dataset.

The dataset is four tables: ``order_rows`` (keyed by ``order_id``),
``stock_moves`` (no key; repeated rows are real), ``products`` (keyed by
``product_id``, with a map column) and ``vital_records`` (its ids repeat, so
it is handled without a key).  Each job works on its own fresh workspace
folder: the catalog tables are copied there first (``backup_sets``,
``backup_media``, ``datasets``), so the input tables are never changed and
a job can be repeated.

Every job writes its copies before it registers anything: the catalog row is
the commit point, so a failed copy leaves the catalog as it was.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keepsake import session
from keepsake.functions.digest import count_and_digest
from keepsake.operators.diff import multiset_compare
from keepsake.sources.catalog import MEDIA_SCHEMA, ONLINE, BackupCatalog
from keepsake.sources.snapshots import (
    copy_tables_new, read_manifest, read_snapshot, restore_snapshot, verify_snapshot,
    write_snapshot,
)
from keepsake.sources.tables import read_table

DATASET = "tenant_000000_erp"
TABLES = ("order_rows", "stock_moves", "products", "vital_records")
# Declared keys; stock_moves has none and the ids of vital_records repeat.
KEYS = {"order_rows": ["order_id"], "products": ["product_id"], "stock_moves": [], "vital_records": []}
FULL_MEDIA_ID = 0
BACKUP_CLOCK = "2025-03-31 02:00:00"


def dataset_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, tables_dir, name) for name in TABLES}


def workspace_catalog(spark: SparkSession, tables_dir: str, run_dir: str) -> BackupCatalog:
    """A private catalog for one run, starting from the given catalog tables."""
    return BackupCatalog.create(
        spark, f"{run_dir}/catalog",
        read_table(spark, tables_dir, "backup_sets"),
        read_table(spark, tables_dir, "backup_media"),
        read_table(spark, tables_dir, "datasets"))


def _clock(value) -> dt.datetime:
    if value is None:
        return dt.datetime.now().replace(microsecond=0)
    return value if isinstance(value, dt.datetime) else dt.datetime.fromisoformat(str(value))


def _log_position(catalog: BackupCatalog, dataset: str) -> int:
    """The dataset's newest registered commit number (0 if none)."""
    v = (catalog.sets().filter((F.col("dataset") == F.lit(dataset)) & F.col("finished_at").isNotNull())
         .agg(F.max("to_lsn")).first()[0])
    return 0 if v is None else int(v)


def take_full_backup(spark: SparkSession, tables: dict[str, DataFrame], catalog: BackupCatalog,
                     dataset: str, dest: str, name: str, media_name: str | None = None,
                     media_id: int | None = None, clock=None, to_lsn: int | None = None) -> tuple[DataFrame, int]:
    """Copy ``tables`` to ``dest``, then register one FULL set (and its media).

    ``to_lsn`` is the last commit that the tables hold, by default the newest one registered.

    Returns the manifest and the new ``backup_id``.  A backup only reads the
    dataset, so it runs whatever the dataset's state.
    """
    started = _clock(clock)
    manifest = write_snapshot(spark, tables, dest, {n: KEYS.get(n, []) for n in tables})
    size = int(manifest.agg(F.sum("size_bytes")).first()[0] or 0)
    if media_id is None:
        media_id = catalog.add_media(media_name, dest)
    backup_id = catalog.next_id()
    catalog.append_sets(catalog.new_set_row(
        backup_id, dataset, "FULL", name, started, started, started,
        None, _log_position(catalog, dataset) if to_lsn is None else to_lsn, size, media_id))
    return manifest, backup_id


def snapshot_full(spark: SparkSession, tables_dir: str, name: str = "tenant_000000_erp-full",
                  media_name: str = "tenant_000000_erp_manual") -> DataFrame:
    """Copy the four tables as one named full backup set; return its manifest."""
    run = session.new_run_dir(spark, "snapshot_full")
    catalog = workspace_catalog(spark, tables_dir, run)
    manifest, _ = take_full_backup(spark, dataset_tables(spark, tables_dir), catalog, DATASET,
                                   f"{run}/media/{name}", name, media_name, clock=BACKUP_CLOCK)
    return manifest.select("table_name", "row_count", "column_count", "digest", "size_bytes")


def table_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count and order-independent digest of each table of the dataset."""
    parts = [count_and_digest(df).select(F.lit(name).alias("table_name"), "row_count", "digest")
             for name, df in dataset_tables(spark, tables_dir).items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# -- restores ---------------------------------------------------------------------

def restore_full_set(spark: SparkSession, snapshot_path: str, catalog: BackupCatalog, dataset: str,
                     target_root: str, replace: bool = False, publish: bool = True) -> dict[str, DataFrame]:
    """Restore every table of one full set into ``target_root/<table>``.

    Publishing writes new table versions and sets the dataset ONLINE; without
    publishing nothing is written and the lazy tables come back.
    """
    targets = {n: f"{target_root.rstrip('/')}/{n}" for n in read_snapshot(spark, snapshot_path)}
    restored = restore_snapshot(spark, snapshot_path, targets, replace=replace, publish=publish)
    if publish:
        catalog.set_state(dataset, ONLINE)
    return restored


def restore_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot the dataset, restore the set to a new target, return the restored orders."""
    run = session.new_run_dir(spark, "restore_full")
    catalog = workspace_catalog(spark, tables_dir, run)
    dest = f"{run}/media/full"
    take_full_backup(spark, dataset_tables(spark, tables_dir), catalog, DATASET, dest, "full",
                     "full", clock=BACKUP_CLOCK)
    restored = restore_full_set(spark, dest, catalog, DATASET, f"{run}/restored")
    return restored["order_rows"]


def side_by_side(spark: SparkSession, snapshot_path: str, catalog: BackupCatalog, new_name: str,
                 location_root: str) -> dict[str, DataFrame]:
    """Restore a set as a new dataset in new locations; the source stays untouched."""
    tables = read_snapshot(spark, snapshot_path)
    locations = {n: f"{location_root.rstrip('/')}/{new_name}/{n}" for n in tables}
    restored = copy_tables_new(spark, tables, locations)
    catalog.set_state(new_name, ONLINE)
    return restored


def compare_tables(sources: dict[str, DataFrame], copies: dict[str, DataFrame]) -> DataFrame:
    """Per table: matching, missing and extra rows as multisets of whole rows."""
    parts = []
    for name, src in sources.items():
        parts.append(multiset_compare(src, copies[name]).select(F.lit(name).alias("table_name"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def restore_side_by_side(spark: SparkSession, tables_dir: str,
                         new_name: str = "tenant_000000_copy") -> DataFrame:
    """Restore a fresh backup under a new name and location and compare it with the source."""
    run = session.new_run_dir(spark, "restore_side_by_side")
    catalog = workspace_catalog(spark, tables_dir, run)
    sources = dataset_tables(spark, tables_dir)
    dest = f"{run}/media/full"
    take_full_backup(spark, sources, catalog, DATASET, dest, "full", "full", clock=BACKUP_CLOCK)
    copies = side_by_side(spark, dest, catalog, new_name, f"{run}/restored")
    cmp = compare_tables(sources, copies)
    return cmp.select(
        "table_name", (F.col("matching") + F.col("missing")).alias("source_rows"),
        (F.col("matching") + F.col("extra")).alias("restored_rows"),
        ((F.col("missing") == 0) & (F.col("extra") == 0)).alias("same"))


def test_backup(spark: SparkSession, sources: dict[str, DataFrame], snapshot_path: str,
                catalog: BackupCatalog, new_name: str, location_root: str) -> DataFrame:
    """Verify a set, restore it side by side and compare each copy with its source."""
    verdicts = verify_snapshot(spark, snapshot_path).select("table_name", F.col("ok").alias("verify_ok"))
    copies = side_by_side(spark, snapshot_path, catalog, new_name, location_root)
    cmp = compare_tables(sources, copies)
    return verdicts.join(cmp, "table_name", "full_outer").select(
        "table_name", F.coalesce("verify_ok", F.lit(False)).alias("verify_ok"), "matching", "missing", "extra")


def backup_test_drill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Back up the dataset, then verify, restore side by side and compare the copy."""
    run = session.new_run_dir(spark, "backup_test_drill")
    catalog = workspace_catalog(spark, tables_dir, run)
    sources = dataset_tables(spark, tables_dir)
    dest = f"{run}/media/full"
    take_full_backup(spark, sources, catalog, DATASET, dest, "full", "full", clock=BACKUP_CLOCK)
    return test_backup(spark, sources, dest, catalog, "tenant_000000_test", f"{run}/restored")


def snapshot_verify_set(spark: SparkSession, snapshot_path: str) -> DataFrame:
    """Check a backup set against its manifest without restoring it."""
    return verify_snapshot(spark, snapshot_path)


# -- superseding backups ------------------------------------------------------------

def replace_backup(spark: SparkSession, tables: dict[str, DataFrame], catalog: BackupCatalog,
                   dataset: str, media_id: int, run_id: str, dest_root: str, clock=None) -> DataFrame:
    """A full backup that supersedes every earlier set on ``media_id``; safe to repeat.

    Order of work: copy the tables to a new folder, record the finished copy
    and how many sets it retires in ``<dest_root>/<run_id>/_COMMITTED``, then
    publish one catalog version that drops the superseded sets and adds the
    new one.  Running again with the same ``run_id`` finds the registered set
    and returns the same manifest without copying or retiring anything.

    Output: ``table_name, rows, retired``.
    """
    run_root = f"{dest_root.rstrip('/')}/{run_id}"
    marker = f"{run_root}/_COMMITTED"
    registered = (catalog.sets().filter((F.col("name") == F.lit(run_id)) & (F.col("media_id") == F.lit(media_id)))
                  .limit(1).count() > 0)
    record = json.loads(session.read_text(spark, marker)) if session.path_exists(spark, marker) else None
    if record is None:
        if registered:
            raise RuntimeError(f"{run_id} is registered but its copy record is missing")
        folder = f"{run_root}/{uuid.uuid4().hex}"
        manifest = write_snapshot(spark, tables, folder, {n: KEYS.get(n, []) for n in tables})
        on_media = F.col("media_id") == F.lit(media_id)
        retired = catalog.sets().filter(on_media).count()
        size = int(manifest.agg(F.sum("size_bytes")).first()[0] or 0)
        record = {"folder": folder, "retired": retired, "size_bytes": size}
        session.write_text(spark, marker, json.dumps(record))
    if not registered:
        started = _clock(clock)
        new_row = catalog.new_set_row(catalog.next_id(), dataset, "FULL", run_id, started, started, started,
                                      None, _log_position(catalog, dataset), record["size_bytes"], media_id)
        kept = catalog.sets().filter(~F.col("media_id").eqNullSafe(F.lit(media_id)))
        catalog.replace_sets(kept.unionByName(new_row))
    return read_manifest(spark, record["folder"]).select(
        "table_name", F.col("row_count").alias("rows"), F.lit(int(record["retired"])).cast("bigint").alias("retired"))


def snapshot_replace(spark: SparkSession, tables_dir: str, run_id: str = "replace-2025-03-31") -> DataFrame:
    """Full backup of the dataset onto media 0, superseding the sets already there."""
    run = session.new_run_dir(spark, "snapshot_replace")
    catalog = workspace_catalog(spark, tables_dir, run)
    return replace_backup(spark, dataset_tables(spark, tables_dir), catalog, DATASET, FULL_MEDIA_ID,
                          run_id, f"{run}/media/{FULL_MEDIA_ID}", clock=BACKUP_CLOCK)


def nightly_full_backup(spark: SparkSession, tables_dir: str, run_id: str = "nightly-2025-03-31") -> DataFrame:
    """The nightly job's payload; returns the catalog after it ran."""
    run = session.new_run_dir(spark, "nightly_full_backup")
    catalog = workspace_catalog(spark, tables_dir, run)
    replace_backup(spark, dataset_tables(spark, tables_dir), catalog, DATASET, FULL_MEDIA_ID,
                   run_id, f"{run}/media/{FULL_MEDIA_ID}", clock=BACKUP_CLOCK)
    return catalog.sets().select("backup_id", "dataset", "kind", "name", "media_id")


def format_media(spark: SparkSession, tables: dict[str, DataFrame], catalog: BackupCatalog, dataset: str, media_id: int,
                 media_name: str, dest: str, clock=None) -> int:
    """A full backup that takes over its media: earlier sets on it are gone and it gets a new name; returns the set's id.

    The copies are complete before anything is removed, and sets and media change in one catalog version.
    """
    manifest = write_snapshot(spark, tables, dest, {n: KEYS.get(n, []) for n in tables})
    started, backup_id, here = _clock(clock), catalog.next_id(), F.col("media_id").eqNullSafe(F.lit(media_id))
    size = int(manifest.agg(F.sum("size_bytes")).first()[0] or 0)
    row = catalog.new_set_row(backup_id, dataset, "FULL", f"{media_name}-full", started, started, started, None, _log_position(catalog, dataset), size, media_id)
    media = catalog.media().filter(~here).unionByName(spark.createDataFrame([(media_id, media_name, dest)], MEDIA_SCHEMA))
    catalog.replace_sets(catalog.sets().filter(~here).unionByName(row), media)
    return backup_id


def snapshot_format_media(spark: SparkSession, tables_dir: str, media_name: str = "tenant_backups") -> DataFrame:
    """Full backup of the dataset onto media 0, formatted first; returns all media and the number of sets on each."""
    run = session.new_run_dir(spark, "snapshot_format_media")
    catalog = workspace_catalog(spark, tables_dir, run)
    format_media(spark, dataset_tables(spark, tables_dir), catalog, DATASET, FULL_MEDIA_ID, media_name, f"{run}/media/{FULL_MEDIA_ID}", clock=BACKUP_CLOCK)
    counts = catalog.sets().groupBy("media_id").agg(F.count(F.lit(1)).alias("sets"))
    return catalog.media().join(counts, "media_id", "left").select("media_id", "media_name", F.coalesce("sets", F.lit(0)).alias("sets"))


# Reference SQL (DuckDB): media and their sets after media 0 was formatted for one new set.
MEDIA_AFTER_FORMAT_SQL = """
SELECT m.media_id, m.media_name, count(s.media_id) AS sets
FROM (SELECT DISTINCT media_id, media_name, path FROM backup_media WHERE media_id IS DISTINCT FROM 0) m
LEFT JOIN backup_sets s ON s.media_id = m.media_id GROUP BY m.media_id, m.media_name, m.path
UNION ALL SELECT 0, 'tenant_backups', 1
"""

# Reference SQL (DuckDB): every table of a restored copy has the rows of its source.
COPIED_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS source_rows, count(*) AS restored_rows, true AS same FROM {name}"
    for name in TABLES)

TESTED_TABLES_SQL = f"""
SELECT table_name, true AS verify_ok, source_rows AS matching, CAST(0 AS BIGINT) AS missing, CAST(0 AS BIGINT) AS extra
FROM ({COPIED_TABLES_SQL}) t
"""
