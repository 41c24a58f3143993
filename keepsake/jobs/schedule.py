"""A month of scheduled backups of a changing table, from a fixed number of passes over its log.

A key's row only changes when a change of it is committed.  So the log gives *versions*: rows with the first and
last set that find them, and beside each the row that the night's FULL found.  They are stored once.  Each FULL set is
copied from them, and all DIFF sets are written by one job that compares the two rows.  No set replays the log, and
the many copies of a row that doesn't change are never shuffled.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from keepsake import session
from keepsake.functions.changes import COMMIT_TS, LSN, OP, period_bound, period_index
from keepsake.functions.normalize import null_safe_equal
from keepsake.jobs.orders import KEY, ORDERS_DATASET, load, replay_log
from keepsake.sources.catalog import SETS_SCHEMA, BackupCatalog

FIRST_FULL = dt.datetime(2025, 3, 1, 2)
NIGHTS, STEPS = 30, 4  # a FULL every night; DIFF sets after 6, 12 and 18 hours
STEP_SECONDS = 86_400 // STEPS
SET = "set_no"  # moments are numbered from 0 in steps of six hours; every fourth is a FULL


def table_versions(base: DataFrame, log: DataFrame) -> DataFrame:
    """Every version of a row that a scheduled set can find, with ``first`` and ``last``, the numbers of those sets.

    ``old`` is the version that the night's FULL found, for versions which began after it.  Deleted rows count as
    versions with ``_op`` ``D``.  A key has one version for each moment at most, so the windows stay small however
    often it changes.  Redelivered changes are harmless.
    """
    cols = base.columns
    step = F.greatest(period_index(COMMIT_TS, FIRST_FULL, STEP_SECONDS), F.lit(0))
    latest = (log.withColumn("step", step).where(F.col("step") < NIGHTS * STEPS).groupBy(*KEY, "step")
              .agg(F.max_by(F.struct(OP, *cols), F.col(LSN)).alias("row")))
    there = base.select(*KEY, F.lit(-1).cast("bigint").alias("step"), F.struct(F.lit("B").alias(OP), *cols).alias("row"))
    day = F.ceil(F.col("step") / STEPS).cast("bigint")  # changes after a FULL, up to the next one
    of_key = Window.partitionBy(*KEY)
    following = F.min("step").over(of_key.orderBy("step").rangeBetween(1, Window.unboundedFollowing))
    at_full = F.max_by("row", "step").over(of_key.orderBy("day").rangeBetween(Window.unboundedPreceding, -1))
    seen = latest.unionByName(there).withColumn("day", day).select("step", "row", following.alias("next"), at_full.alias("old"))
    within_day = (F.col("step") > 0) & (F.col("step") % STEPS != 0) & (F.col(f"old.{OP}") != "D")
    first, last = F.greatest("step", F.lit(0)), F.coalesce("next", F.lit(NIGHTS * STEPS)) - 1
    return seen.select(first.alias("first"), last.alias("last"), "row.*", F.when(within_day, F.col("old")).alias("old")).where(F.col("first") <= F.col("last"))


def full_set(versions: DataFrame, number: int) -> DataFrame:
    """The rows of the FULL set with this number."""
    found = (F.col("first") <= number) & (F.col("last") >= number) & (F.col(OP) != "D")
    return versions.where(found).drop("first", "last", OP, "old")


def diff_sets(versions: DataFrame) -> DataFrame:
    """The rows of every DIFF set with its ``set_no`` and ``_op``: what differs between the night's FULL and the set's moment."""
    types = {f.name: f.dataType for f in versions.schema.fields if f.name not in ("first", "last", OP, "old")}
    gone, new = F.col(OP) == "D", F.col("old").isNull()
    same = reduce(and_, [null_safe_equal(F.col(c), F.col(f"old.{c}"), t) for c, t in types.items()])
    kind = F.when(new & ~gone, "I").when(~new & gone, "D").when(~new & ~same, "U")
    # A version that begins after a FULL counts until it is replaced or the next FULL is taken.
    until = F.least("last", F.col("first") - F.col("first") % STEPS + STEPS - 1)
    found = versions.where((F.col("first") % STEPS != 0) & kind.isNotNull())
    return found.select(F.explode(F.sequence("first", until)).alias(SET), kind.alias(OP), *[F.when(gone, F.col(f"old.{c}")).otherwise(F.col(c)).alias(c) for c in types])


def _write_fulls(versions: DataFrame, path: str) -> None:
    """One folder for each FULL set, copied from the stored versions without moving or sorting rows."""
    for number in range(0, NIGHTS * STEPS, STEPS):
        full_set(versions, number).write.parquet(f"{path}/{SET}={number}")


def _write_diffs(rows: DataFrame, path: str) -> None:
    """One folder for each DIFF set."""
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows.repartition(n, SET, F.pmod(F.xxhash64(*KEY), F.lit(max(1, n // STEPS)))).write.partitionBy(SET).parquet(path)


def _row_counts(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """How many rows each set under ``path`` has, read back from there."""
    stored = spark.read.schema(StructType([*schema.fields, StructField(SET, LongType())])).parquet(path)
    return stored.groupBy(SET).agg(F.count(F.lit(1)).alias("row_count"))


def run_schedule(base: DataFrame, log: DataFrame, catalog: BackupCatalog, path: str) -> DataFrame:
    """Write and register the month's sets; returns ``as_of_ts``, ``kind``, ``from_lsn``, ``to_lsn`` and ``row_count`` of each.

    Sets are registered in one catalog version once all copies are complete.  ``FULL`` and ``DIFF`` rows
    lie in ``<path>/full/set_no=<n>`` and ``<path>/diff/set_no=<n>``.
    """
    spark = base.sparkSession
    table_versions(base, log).write.parquet(f"{path}/versions")
    versions = spark.read.parquet(f"{path}/versions")
    _write_fulls(versions, f"{path}/full")
    _write_diffs(diff_sets(versions), f"{path}/diff")
    session.delete_own(spark, f"{path}/versions")
    counts = _row_counts(spark, f"{path}/full", base.schema).unionByName(_row_counts(spark, f"{path}/diff", base.schema))
    reached = log.groupBy(F.greatest(period_index(COMMIT_TS, FIRST_FULL, STEP_SECONDS), F.lit(0)).alias(SET)).agg(F.max(LSN).alias("_lsn_at"))
    moments = spark.range(NIGHTS * STEPS).withColumnRenamed("id", SET).join(counts, SET, "left").join(reached, SET, "left")
    in_order = Window.partitionBy(F.lit(0)).orderBy(SET)
    to_lsn = F.coalesce(F.max("_lsn_at").over(in_order), F.lit(0))
    full = F.col(SET) % STEPS == 0
    sets = moments.withColumn("to_lsn", to_lsn).withColumn("from_lsn", F.when(~full, F.last(F.when(full, F.col("to_lsn")), ignorenulls=True).over(in_order)))
    sets.select(SET, period_bound(F.col(SET), FIRST_FULL, STEP_SECONDS).alias("as_of_ts"), F.when(full, "FULL").otherwise("DIFF").alias("kind"),
                "from_lsn", "to_lsn", F.coalesce("row_count", F.lit(0)).alias("row_count")).coalesce(1).write.parquet(f"{path}/sets")
    done = spark.read.parquet(f"{path}/sets")
    media, first_id = catalog.add_media("scheduled backups", path), catalog.next_id()
    row = {"backup_id": F.col(SET) + first_id, "dataset": F.lit(ORDERS_DATASET), "name": F.concat(F.lower("kind"), F.date_format("as_of_ts", "-yyyyMMddHH")),
           "started_at": F.col("as_of_ts"), "finished_at": F.col("as_of_ts"), "is_tail": F.lit(False), "size_bytes": F.lit(None), "media_id": F.lit(media)}
    catalog.append_sets(done.select(*[row.get(c, F.col(c)).alias(c) for c in SETS_SCHEMA.fieldNames()]))
    return done.drop(SET)


def backup_schedule_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Thirty nightly FULL sets of the orders and three DIFF sets a day against each, written and registered."""
    base, feed = load(spark, tables_dir)
    run = session.new_run_dir(spark, "backup_schedule_run")
    return run_schedule(base, replay_log(feed), BackupCatalog.create(spark, f"{run}/catalog"), f"{run}/media")


# Reference SQL (DuckDB): the month's sets; a DIFF counts the orders whose state differs from that of its FULL.
SCHEDULED_SETS_SQL = """
WITH v AS (SELECT DISTINCT * FROM order_changes WHERE _op IN ('I', 'U', 'D')),
m AS (SELECT k, TIMESTAMP '2025-03-01 02:00:00' + k * INTERVAL 6 HOUR AS as_of_ts,
             TIMESTAMP '2025-03-01 02:00:00' + (k - k % 4) * INTERVAL 6 HOUR AS full_ts FROM range(120) t(k)),
r AS (SELECT order_id, CAST(0 AS BIGINT) AS _lsn, TIMESTAMP '2025-03-01 00:00:00' AS _commit_ts, TRUE AS live,
             md5(CAST(ROW(customer_code, employee_id, order_ts, required_ts, status, ship_city, ship_to, tags, freight, total, note) AS VARCHAR)) AS h
      FROM order_rows UNION ALL
      SELECT order_id, _lsn, _commit_ts, _op <> 'D',
             md5(CAST(ROW(customer_code, employee_id, order_ts, required_ts, status, ship_city, ship_to, tags, freight, total, note) AS VARCHAR)) FROM v),
t AS (SELECT m.k, order_id, arg_max({'live': live, 'h': h}, _lsn) AS now FROM m JOIN r ON r._commit_ts <= m.as_of_ts GROUP BY ALL),
lsn AS (SELECT m.k, coalesce(max(v._lsn), 0) AS to_lsn FROM m LEFT JOIN v ON v._commit_ts <= m.as_of_ts GROUP BY m.k),
fulls AS (SELECT k, count(*) FILTER (WHERE now.live) AS n FROM t WHERE k % 4 = 0 GROUP BY k),
diffs AS (SELECT a.k, count(*) FILTER (WHERE coalesce(b.now.live, FALSE) <> a.now.live OR (a.now.live AND a.now.h <> b.now.h)) AS n
          FROM t a LEFT JOIN t b ON b.order_id = a.order_id AND b.k = a.k - a.k % 4 WHERE a.k % 4 <> 0 GROUP BY a.k)
SELECT m.as_of_ts, CASE WHEN m.k % 4 = 0 THEN 'FULL' ELSE 'DIFF' END AS kind,
       CASE WHEN m.k % 4 <> 0 THEN f.to_lsn END AS from_lsn, l.to_lsn, coalesce(fulls.n, diffs.n) AS row_count
FROM m JOIN lsn l ON l.k = m.k JOIN lsn f ON f.k = m.k - m.k % 4 LEFT JOIN fulls ON fulls.k = m.k LEFT JOIN diffs ON diffs.k = m.k
"""
