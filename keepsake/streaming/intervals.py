"""Log backups by the hour of arrival, taken from the change feed as a stream.

Every micro-batch stores its new valid changes once, marked with the hour in which the feed received them;
the changes of an hour are that hour's log backup.  Beside them it notes, for each commit, the hour in which
the last of its changes arrived.

A table can be recovered up to a commit only if no change of it or an earlier commit is still to come.  So the
report looks at commits in order and carries the latest hour of arrival along: a commit is recoverable from that
hour on.  A late change thus holds back all commits after it until it arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from keepsake.functions.changes import LSN, RECEIVED_AT, period_bound, period_index
from keepsake.operators.sequence import ordered_scan
from keepsake.streaming.feed import ChangeIds, read_batches, run_file_stream, split_valid, write_batch

HOUR = "backup_hour"
COMMITS = StructType([StructField(LSN, LongType()), StructField(HOUR, LongType()), StructField("change_rows", LongType())])


def interval_backup_stream(spark: SparkSession, source: str, schema: StructType, out_root: str, keys: list[str], checkpoint: str, origin,
                           max_files_per_trigger: int | None = None, processing_time: str | None = None) -> StreamingQuery:
    """Store the feed's valid changes as log backups, one for each hour of arrival since ``origin``.

    Outputs under ``out_root``: ``backups`` (the changes with their ``backup_hour``), ``quarantine`` (rows with
    an invalid ``_op``), ``commits`` and ``ids``, each with a folder for every batch, which a repeated batch
    replaces.  With ``processing_time`` the stream goes on at that interval until the query is stopped;
    without it, it ends when it has stored what is there.
    """
    root = out_root.rstrip("/")
    ids = ChangeIds(spark, f"{root}/ids", keys)

    def handle(batch: DataFrame, batch_id: int) -> None:
        valid, bad = split_valid(batch)
        write_batch(bad, f"{root}/quarantine", batch_id)
        fresh = ids.fresh(valid, batch_id).withColumn(HOUR, period_index(RECEIVED_AT, origin, 3600))
        write_batch(fresh.drop(RECEIVED_AT).sortWithinPartitions(HOUR, LSN), f"{root}/backups", batch_id)
        write_batch(fresh.groupBy(LSN, HOUR).agg(F.count(F.lit(1)).alias("change_rows")), f"{root}/commits", batch_id)

    return run_file_stream(spark, source, schema, checkpoint, handle, max_files_per_trigger, processing_time)


def read_backup(spark: SparkSession, out_root: str, schema: StructType, hour: int) -> DataFrame:
    """The changes that the log backup of one hour saved."""
    stored = StructType([f for f in schema.fields if f.name != RECEIVED_AT] + [StructField(HOUR, LongType())])
    return read_batches(spark, f"{out_root.rstrip('/')}/backups", stored).where(F.col(HOUR) == hour).drop(HOUR, "batch")


def recoverable_commits(spark: SparkSession, out_root: str, origin) -> DataFrame:
    """For each hour that saved a change: ``backup_at``, ``change_rows`` and ``recoverable_lsn``, NULL if nothing is recoverable.

    One pass over the commits, however many hours there are.
    """
    stored = read_batches(spark, f"{out_root.rstrip('/')}/commits", COMMITS)
    commits = stored.groupBy(LSN).agg(F.max(HOUR).alias("whole_at")).withColumn("_all", F.lit(0))
    seen = ordered_scan(commits, ["_all"], [LSN], max_before=["whole_at"])
    reached = seen.groupBy(F.greatest("whole_at", "max_before_whole_at").alias(HOUR)).agg(F.max(LSN).alias("_lsn_at"))
    saved = stored.groupBy(HOUR).agg(F.sum("change_rows").alias("change_rows"))
    upto = Window.partitionBy(F.lit(0)).orderBy(HOUR).rowsBetween(Window.unboundedPreceding, 0)
    hours = saved.join(reached, HOUR, "left").withColumn("recoverable_lsn", F.max("_lsn_at").over(upto))
    return hours.select(period_bound(F.col(HOUR), origin, 3600).alias("backup_at"), F.col("change_rows").cast("bigint").alias("change_rows"), "recoverable_lsn")
