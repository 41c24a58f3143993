"""Streaming jobs over the given tables, run to completion once.

Each job streams the table's Parquet files with a fresh output folder and
checkpoint under the workspace and returns the final result; run again with
the same folders (the functions in ``streaming.changes``) it resumes from
its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keepsake import session
from keepsake.jobs.orders import KEY, ORDERS_DATASET, WINDOW_START, register_segments
from keepsake.sources.catalog import BackupCatalog
from keepsake.sources.tables import read_table
from keepsake.streaming import changes as streams
from keepsake.streaming import intervals


def _source(spark: SparkSession, tables_dir: str, name: str) -> str:
    """Path for the file stream source: the table folder, or a one-file glob.

    The stream source lists a folder; a table stored as a single file is
    matched with a glob that names only it.
    """
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    if session.list_dir(spark, path) and not session.is_file(spark, path):
        return path
    return f"{path[:-1]}[t]"


def _schema(spark: SparkSession, tables_dir: str, name: str):
    return read_table(spark, tables_dir, name).schema


def changelog_archive_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the feed as segments by micro-batch; returns the union of the segments."""
    run = session.new_run_dir(spark, "changelog_archive_stream")
    schema = _schema(spark, tables_dir, "order_changes")
    streams.archive_stream(spark, _source(spark, tables_dir, "order_changes"), schema, f"{run}/out", KEY,
                           f"{run}/checkpoint", WINDOW_START)
    return streams.archived_changes(spark, f"{run}/out", schema)


def change_rate_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid changes per ten-minute window of commit time and operation."""
    run = session.new_run_dir(spark, "change_rate_stream")
    return streams.change_rate_stream(spark, _source(spark, tables_dir, "order_changes"),
                                      _schema(spark, tables_dir, "order_changes"), f"{run}/out", KEY,
                                      f"{run}/checkpoint", WINDOW_START)


def late_change_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid changes per commit hour, with those that arrived after the hour closed."""
    run = session.new_run_dir(spark, "late_change_stream")
    return streams.late_change_stream(spark, _source(spark, tables_dir, "order_changes"),
                                      _schema(spark, tables_dir, "order_changes"), f"{run}/out", KEY,
                                      f"{run}/checkpoint", WINDOW_START)


def replica_apply_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A replica of the orders table kept current from the change stream."""
    run = session.new_run_dir(spark, "replica_apply_stream")
    return streams.replica_stream(spark, read_table(spark, tables_dir, "order_rows"),
                                  _source(spark, tables_dir, "order_changes"),
                                  _schema(spark, tables_dir, "order_changes"), f"{run}/out", KEY,
                                  f"{run}/checkpoint")


def catalog_status_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest successful backup per kind for each dataset, from the catalog as a stream."""
    run = session.new_run_dir(spark, "catalog_status_stream")
    return streams.catalog_status_stream(spark, _source(spark, tables_dir, "backup_sets"),
                                         _schema(spark, tables_dir, "backup_sets"), f"{run}/out",
                                         f"{run}/checkpoint")


def log_backup_interval_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take a log backup for every hour of arrival, register each, and show how far it makes the orders recoverable.

    A set's lsn range is what it adds to the recoverable commits.
    """
    run = session.new_run_dir(spark, "log_backup_interval_stream")
    intervals.interval_backup_stream(spark, _source(spark, tables_dir, "order_changes"), _schema(spark, tables_dir, "order_changes"),
                                     f"{run}/out", KEY, f"{run}/checkpoint", WINDOW_START)
    intervals.recoverable_commits(spark, f"{run}/out", WINDOW_START).coalesce(1).write.parquet(f"{run}/result")
    result = spark.read.parquet(f"{run}/result")
    before = F.lag("recoverable_lsn").over(Window.partitionBy(F.lit(0)).orderBy("backup_at"))
    index = result.select(F.col("backup_at").alias("segment_end"), F.coalesce(before, F.lit(0)).alias("from_lsn"),
                          F.coalesce("recoverable_lsn", F.lit(0)).alias("to_lsn"))
    register_segments(BackupCatalog.create(spark, f"{run}/catalog"), index, ORDERS_DATASET, f"{run}/out/backups")
    return result


# Reference SQL (DuckDB): changes per hour of arrival, and the highest commit that nothing is missing from or before.
HOURLY_ARRIVALS_SQL = """
WITH v AS (SELECT DISTINCT * FROM order_changes WHERE _op IN ('I', 'U', 'D')),
h AS (SELECT *, TIMESTAMP '2025-03-01 00:00:00' + to_hours(CAST(ceil(
        (epoch_us(_received_at) - epoch_us(TIMESTAMP '2025-03-01 00:00:00')) / 3600000000.0) AS BIGINT)) AS backup_at FROM v),
b AS (SELECT backup_at, count(*) AS change_rows, min(_lsn) AS lo FROM h GROUP BY backup_at),
f AS (SELECT *, min(lo) OVER (ORDER BY backup_at ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS missing FROM b)
SELECT backup_at, change_rows, (SELECT max(_lsn) FROM v WHERE f.missing IS NULL OR _lsn < f.missing) AS recoverable_lsn FROM f
"""
