"""Erasing a customer from backups, so that no restore brings the orders back.

Archived sets are never altered in place.  Each affected one is written anew without the customer's rows; then one
catalog version leads the registered sets to the new copies.  The sets keep their ids and commit ranges, so restore
chains stay whole.  The old copies can go after that, and until then a failure leaves the archive as it was.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keepsake import session
from keepsake.functions.changes import is_valid_op
from keepsake.jobs.backups import take_full_backup
from keepsake.jobs.orders import _VALID, HOURS_IN_WINDOW, KEY, ORDERS_DATASET, WINDOW_START, _ts, load, register_segments, replay_log
from keepsake.operators.state import pinned_keys
from keepsake.sources.catalog import BackupCatalog
from keepsake.sources.segments import SEGMENT, index_files, read_index, read_segments, verify_segments, write_segments
from keepsake.sources.snapshots import read_manifest, read_snapshot, verify_snapshot, write_snapshot

TABLE = "order_rows"


class ErasureFailed(RuntimeError):
    """A rewritten set doesn't pass verification; the catalog still names the old ones."""


def orders_of(customer: str, *tables: DataFrame) -> DataFrame:
    """Keys of the orders that had the customer's code in any row of the tables."""
    return reduce(DataFrame.unionByName, [t.filter(F.col("customer_code") == customer).select(*KEY) for t in tables]).distinct()


def erase_from_full(spark: SparkSession, path: str, keys: DataFrame, dest: str) -> DataFrame:
    """Write the full set at ``path`` anew without the rows of ``keys``; one row with ``erased_rows`` and ``kept_rows``."""
    before = read_manifest(spark, path).first()["row_count"]
    after = write_snapshot(spark, {TABLE: read_snapshot(spark, path)[TABLE].join(keys, KEY, "left_anti")}, dest, {TABLE: KEY})
    if verify_snapshot(spark, dest).filter(~F.col("ok")).count():
        raise ErasureFailed(f"the copy of {path} is not whole")
    return after.select((F.lit(before) - F.col("row_count")).alias("erased_rows"), F.col("row_count").alias("kept_rows"))


def erase_from_log(spark: SparkSession, path: str, log: DataFrame, keys: DataFrame, dest: str) -> DataFrame:
    """Write the segment archive at ``path`` and its quarantine anew without the changes of ``keys``.

    ``log`` is what the archive should hold.  Segments keep their bounds, also those that lose all their rows.
    Returns per segment its end, ``erased_rows`` and ``kept_rows``.
    """
    schema = log.schema
    kept = read_segments(spark, path, schema).join(keys, KEY, "left_anti").select(*schema.fieldNames(), SEGMENT)
    kept.write.parquet(f"{dest}/data")  # rows stay in the archive's order
    spark.read.parquet(f"{path}/quarantine").join(keys, KEY, "left_anti").write.parquet(f"{dest}/quarantine")
    index_files(spark, dest)
    left = spark.read.parquet(f"{dest}/files").groupBy(SEGMENT).agg(F.sum("change_rows").alias("kept_rows"))
    index = read_index(spark, path).join(left, SEGMENT, "left").fillna(0, ["kept_rows"])
    index.select(SEGMENT, "segment_end", "from_lsn", "to_lsn", F.col("kept_rows").alias("change_rows")).coalesce(1).write.parquet(f"{dest}/index")
    if verify_segments(spark, dest, log.join(keys, KEY, "left_anti").select(*schema.fieldNames())).filter(~F.col("ok")).count():
        raise ErasureFailed(f"the copy of {path} is not whole")
    return index.select("segment_end", (F.col("change_rows") - F.col("kept_rows")).alias("erased_rows"), "kept_rows")


def erase_orders(catalog: BackupCatalog, keys: DataFrame, log: DataFrame, full: str, archive: str, dest: str) -> DataFrame:
    """Erase orders from the full set at ``full`` and the segments at ``archive``; new copies go under ``dest``.

    Returns ``kind``, ``as_of_ts``, ``erased_rows`` and ``kept_rows`` of each set.
    """
    spark, keys = catalog.spark, pinned_keys(keys)
    in_full = erase_from_full(spark, full, keys, f"{dest}/full").select(F.lit("FULL").alias("kind"), F.lit(_ts(WINDOW_START)).cast("timestamp_ntz").alias("as_of_ts"), "*")
    in_log = erase_from_log(spark, archive, log, keys, f"{dest}/log").select(F.lit("LOG").alias("kind"), F.col("segment_end").alias("as_of_ts"), "erased_rows", "kept_rows")
    in_full.unionByName(in_log).coalesce(1).write.parquet(f"{dest}/report")
    moved = F.when(F.col("path") == full, f"{dest}/full").when(F.col("path") == archive, f"{dest}/log").otherwise(F.col("path"))
    catalog.replace_sets(catalog.sets(), catalog.media().withColumn("path", moved))
    return spark.read.parquet(f"{dest}/report")


def backup_erase_customer(spark: SparkSession, tables_dir: str, customer: str = "CU00001") -> DataFrame:
    """Archive the orders and their hourly log, erase one customer from all sets, and report what each set lost."""
    base, feed = load(spark, tables_dir)
    log = replay_log(feed)
    run = session.new_run_dir(spark, "backup_erase_customer")
    full, archive = f"{run}/media/full", f"{run}/media/log"
    catalog = BackupCatalog.create(spark, f"{run}/catalog")
    take_full_backup(spark, {TABLE: base}, catalog, ORDERS_DATASET, full, "full", "full", clock=WINDOW_START, to_lsn=0)
    index = write_segments(log, archive, WINDOW_START, 3600, HOURS_IN_WINDOW, keys=KEY)
    feed.filter(~is_valid_op()).write.parquet(f"{archive}/quarantine")
    register_segments(catalog, index, ORDERS_DATASET, archive)
    report = erase_orders(catalog, orders_of(customer, base, feed), log, full, archive, f"{run}/erased")
    for old in (full, archive):  # made above, and no longer named by the catalog
        session.delete_own(spark, old)
    return report


# Reference SQL (DuckDB): rows that each set loses and keeps when customer CU00001 is erased.
ERASED_ROWS_SQL = f"""
WITH gone AS (SELECT order_id FROM order_rows WHERE customer_code = 'CU00001'
              UNION SELECT order_id FROM order_changes WHERE customer_code = 'CU00001'),
v AS (SELECT *, TIMESTAMP '2025-03-01 00:00:00' + to_hours(CAST(ceil(
        (epoch_us(_commit_ts) - epoch_us(TIMESTAMP '2025-03-01 00:00:00')) / 3600000000.0) AS BIGINT)) AS as_of_ts FROM ({_VALID}) x),
h AS (SELECT TIMESTAMP '2025-03-01 00:00:00' + k * INTERVAL 1 HOUR AS as_of_ts FROM range(1, 721) t(k))
SELECT 'FULL' AS kind, TIMESTAMP '2025-03-01 00:00:00' AS as_of_ts, count(*) FILTER (WHERE order_id IN (SELECT order_id FROM gone)) AS erased_rows,
       count(*) FILTER (WHERE order_id NOT IN (SELECT order_id FROM gone)) AS kept_rows FROM order_rows
UNION ALL
SELECT 'LOG', h.as_of_ts, count(*) FILTER (WHERE v.order_id IN (SELECT order_id FROM gone)),
       count(*) FILTER (WHERE v.order_id NOT IN (SELECT order_id FROM gone)) FROM h LEFT JOIN v ON v.as_of_ts = h.as_of_ts GROUP BY h.as_of_ts
"""
