"""Streaming jobs over the orders change feed and the backup catalog.

Each job reads Parquet files as they land in a folder, keeps its progress in
a checkpoint and writes idempotent, batch-keyed outputs (see ``feed``).
Stopping a job and starting it again with the same folders continues where
it stopped: no change is lost and none is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    BooleanType, LongType, StringType, StructField, StructType, TimestampNTZType,
)

from keepsake.functions.changes import (
    COMMIT_TS, LSN, OP, RECEIVED_AT, period_bound, period_index, period_start_index,
)
from keepsake.operators.state import latest_changes
from keepsake.streaming.feed import (
    BATCH, ChangeIds, VersionedResult, read_batches, run_file_stream, split_valid, write_batch,
)


def _payload(schema: StructType) -> list[str]:
    return [c for c in schema.fieldNames() if c != RECEIVED_AT]


# -- archive ------------------------------------------------------------------------

PROGRESS_SCHEMA = StructType([
    StructField("batch_id", LongType()),
    StructField("max_received_at", TimestampNTZType()),
    StructField("to_lsn", LongType()),
])


def archive_stream(spark: SparkSession, source: str, schema: StructType, out_root: str,
                   keys: list[str], checkpoint: str, origin, lateness_hours: int = 36,
                   max_files_per_trigger: int | None = None, processing_time: str | None = None) -> StreamingQuery:
    """Archive valid changes as one segment per micro-batch.

    With ``processing_time`` (such as ``"15 minutes"``) the stream goes on at that interval until
    the returned query is stopped; without it, it ends when it has archived what is there.

    Outputs under ``out_root``: ``segments/batch=<n>`` (the new valid changes
    of batch n, without ``_received_at``, sorted by ``_lsn``),
    ``quarantine/batch=<n>`` (rows with an invalid ``_op``), ``ids`` (change
    ids taken) and ``registered`` (per batch: the archive's registered
    ``to_lsn``).  A commit counts as complete once the feed has delivered
    rows received ``lateness_hours`` after it, the promised bound on late
    delivery; ``to_lsn`` advances only over whole hours of complete commits,
    tracked by a per-batch summary of the highest ``_lsn`` per commit hour.
    """
    root = out_root.rstrip("/")
    ids = ChangeIds(spark, f"{root}/ids", keys)
    registered = VersionedResult(spark, f"{root}/registered", PROGRESS_SCHEMA)
    payload = _payload(schema)

    def handle(batch: DataFrame, batch_id: int) -> None:
        valid, bad = split_valid(batch)
        write_batch(bad, f"{root}/quarantine", batch_id)
        fresh = ids.fresh(valid, batch_id)
        write_batch(fresh.select(*payload).sortWithinPartitions(LSN), f"{root}/segments", batch_id)
        hours = (fresh.groupBy(period_index(COMMIT_TS, origin, 3600).alias("hour"))
                 .agg(F.max(LSN).alias("max_lsn")))
        write_batch(hours, f"{root}/hours", batch_id)
        prev = registered.before(batch_id).first()
        seen = batch.agg(F.max(RECEIVED_AT)).first()[0]
        top = max([t for t in (seen, prev["max_received_at"] if prev else None) if t is not None], default=None)
        to_lsn = prev["to_lsn"] if prev else 0
        if top is not None:
            horizon_hour = (spark.range(1).select(
                period_index(F.timestamp_add("HOUR", F.lit(-lateness_hours), F.lit(top)), origin, 3600)
                .alias("h")).first()[0])
            done = (spark.read.parquet(f"{root}/hours")
                    .filter((F.col("batch") <= F.lit(batch_id)) & (F.col("hour") < F.lit(horizon_hour)))
                    .agg(F.max("max_lsn")).first()[0])
            to_lsn = max(int(to_lsn or 0), int(done or 0))
        registered.write(spark.createDataFrame([(batch_id, top, to_lsn)], PROGRESS_SCHEMA), batch_id)

    return run_file_stream(spark, source, schema, checkpoint, handle, max_files_per_trigger, processing_time)


def archived_changes(spark: SparkSession, out_root: str, schema: StructType) -> DataFrame:
    """The union of all segments an archive stream wrote."""
    seg_schema = StructType([f for f in schema.fields if f.name != RECEIVED_AT])
    return read_batches(spark, f"{out_root.rstrip('/')}/segments", seg_schema).select(*seg_schema.fieldNames())


def registered_to_lsn(spark: SparkSession, out_root: str) -> int:
    row = VersionedResult(spark, f"{out_root.rstrip('/')}/registered", PROGRESS_SCHEMA).latest().first()
    return 0 if row is None else int(row["to_lsn"] or 0)


# -- running counts ----------------------------------------------------------------------

RATE_SCHEMA = StructType([
    StructField("window_start", TimestampNTZType()),
    StructField(OP, StringType()),
    StructField("changes", LongType()),
])
LATE_SCHEMA = StructType([
    StructField("hour_end", TimestampNTZType()),
    StructField("changes", LongType()),
    StructField("late_changes", LongType()),
])


def _counting_stream(spark, source, schema, out_root, keys, checkpoint, result_schema, count_batch,
                     max_files_per_trigger):
    root = out_root.rstrip("/")
    ids = ChangeIds(spark, f"{root}/ids", keys)
    result = VersionedResult(spark, f"{root}/result", result_schema)
    group_cols = [f.name for f in result_schema.fields if f.dataType != LongType()]
    sum_cols = [f.name for f in result_schema.fields if f.dataType == LongType()]

    def handle(batch: DataFrame, batch_id: int) -> None:
        valid, bad = split_valid(batch)
        write_batch(bad, f"{root}/quarantine", batch_id)
        counts = count_batch(ids.fresh(valid, batch_id))
        merged = (result.before(batch_id).unionByName(counts).groupBy(*group_cols)
                  .agg(*[F.sum(c).cast("bigint").alias(c) for c in sum_cols]))
        result.write(merged.repartition(1), batch_id)

    run_file_stream(spark, source, schema, checkpoint, handle, max_files_per_trigger)
    return result


def change_rate_stream(spark: SparkSession, source: str, schema: StructType, out_root: str,
                       keys: list[str], checkpoint: str, origin, window_seconds: int = 600,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Valid changes per ``[start, start + window)`` of commit time and ``_op``.

    Late rows are added to their own window whenever they arrive.
    """
    def count_batch(fresh: DataFrame) -> DataFrame:
        start = period_bound(period_start_index(COMMIT_TS, origin, window_seconds), origin, window_seconds)
        return fresh.groupBy(start.alias("window_start"), OP).agg(F.count(F.lit(1)).cast("bigint").alias("changes"))

    return _counting_stream(spark, source, schema, out_root, keys, checkpoint, RATE_SCHEMA,
                            count_batch, max_files_per_trigger).latest()


def late_change_stream(spark: SparkSession, source: str, schema: StructType, out_root: str,
                       keys: list[str], checkpoint: str, origin, late_after_hours: int = 1,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Valid changes per hour ``(end - 1h, end]`` of commit time, and those received
    more than ``late_after_hours`` after the hour closed; late rows update their hour."""
    def count_batch(fresh: DataFrame) -> DataFrame:
        end = period_bound(period_index(COMMIT_TS, origin, 3600), origin, 3600)
        late = F.col(RECEIVED_AT) > F.timestamp_add("HOUR", F.lit(late_after_hours), end)
        return fresh.groupBy(end.alias("hour_end")).agg(
            F.count(F.lit(1)).cast("bigint").alias("changes"),
            F.count(F.when(late, 1)).cast("bigint").alias("late_changes"))

    return _counting_stream(spark, source, schema, out_root, keys, checkpoint, LATE_SCHEMA,
                            count_batch, max_files_per_trigger).latest()


# -- replica -----------------------------------------------------------------------------

APPLIED, DELETED = "_applied_lsn", "_deleted"


def replica_stream(spark: SparkSession, base: DataFrame, source: str, schema: StructType, out_root: str,
                   keys: list[str], checkpoint: str, max_files_per_trigger: int | None = None,
                   compact_every: int = 16) -> DataFrame:
    """Keep a replica of a keyed table current by applying the change stream.

    The replica is merge-on-read, so a micro-batch costs what its own rows
    cost, not what the table costs:

    * ``replica/base/v<n>`` -- the whole replica folded up to batch ``n - 1``
      (``v0`` is the table before the stream), every row with the ``_lsn``
      last applied to it (0 for untouched rows) and a delete marker, so
      deleted keys stay as markers;
    * ``replica/delta/batch=<n>`` -- per key, the decisive change of batch
      ``n`` (its highest ``_lsn``) as a replica row.

    Reading folds the newest base with the deltas after it: a key's row is
    the one with the highest applied ``_lsn``, so late, repeated or
    reordered changes cannot roll a key back.  Every ``compact_every``
    batches a batch also writes the folded replica as a new base version.
    Both outputs are keyed by batch id, so a replayed batch rewrites the same
    rows.  Returns the live rows.
    """
    root = out_root.rstrip("/")
    cols = base.columns
    state_schema = StructType(list(base.schema.fields) + [StructField(APPLIED, LongType()),
                                                          StructField(DELETED, BooleanType())])
    bases = VersionedResult(spark, f"{root}/replica/base", state_schema)
    deltas = f"{root}/replica/delta"
    if not bases._versions():
        bases.write(base.select(*cols, F.lit(0).cast("bigint").alias(APPLIED), F.lit(False).alias(DELETED)), 0)
    payload = _payload(schema)

    def handle(batch: DataFrame, batch_id: int) -> None:
        valid, bad = split_valid(batch)
        write_batch(bad, f"{root}/quarantine", batch_id)
        latest = latest_changes(valid.select(*payload), keys)
        write_batch(latest.select(*cols, F.col(LSN).alias(APPLIED), (F.col(OP) == "D").alias(DELETED)),
                    deltas, batch_id)
        if (batch_id + 1) % compact_every == 0:
            bases.write(_fold(spark, bases, deltas, state_schema, keys, batch_id + 1), batch_id + 1)

    run_file_stream(spark, source, schema, checkpoint, handle, max_files_per_trigger)
    return _fold(spark, bases, deltas, state_schema, keys, None).filter(~F.col(DELETED)).select(*cols)


def _fold(spark: SparkSession, bases: VersionedResult, deltas: str, state_schema: StructType,
          keys: list[str], upto: int | None) -> DataFrame:
    """The replica rows as of version ``upto`` (None: everything written).

    Takes the newest base older than or at ``upto`` and the deltas of the
    batches after it; per key the delta rows reduce to the one with the
    highest applied ``_lsn`` (a partial aggregation, so a hot key does not
    land whole in one task), which then meets the base in one outer join.
    """
    found = [v for v in bases._versions() if upto is None or v < upto]
    start = found[-1] if found else 0
    cur = bases.before(start + 1).alias("c")
    layer = read_batches(spark, deltas, StructType(list(state_schema.fields) + [StructField(BATCH, LongType())]))
    layer = layer.filter(F.col(BATCH) >= F.lit(start))
    if upto is not None:
        layer = layer.filter(F.col(BATCH) < F.lit(upto))
    others = [c for c in state_schema.fieldNames() if c not in keys]
    newest = (layer.groupBy(*keys)
              .agg(F.max_by(F.struct(*[F.col(f"`{c}`") for c in others]), F.col(APPLIED)).alias("_r"))
              .select(*keys, "_r.*").alias("n"))
    cond = None
    for k in keys:
        e = F.col(f"c.`{k}`") == F.col(f"n.`{k}`")
        cond = e if cond is None else cond & e
    take = F.col(f"n.{APPLIED}").isNotNull() & (F.col(f"c.{APPLIED}").isNull()
                                                | (F.col(f"n.{APPLIED}") > F.col(f"c.{APPLIED}")))
    return cur.join(newest, cond, "full_outer").select(
        *[F.when(take, F.col(f"n.`{c}`")).otherwise(F.col(f"c.`{c}`")).alias(c)
          for c in state_schema.fieldNames()])


# -- catalog status ------------------------------------------------------------------------

STATUS_SCHEMA = StructType([
    StructField("dataset", StringType()),
    StructField("last_full", TimestampNTZType()),
    StructField("last_diff", TimestampNTZType()),
    StructField("last_log", TimestampNTZType()),
    StructField("good_sets", LongType()),
])


def catalog_status_stream(spark: SparkSession, source: str, schema: StructType, out_root: str,
                          checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Latest successful backup per kind and dataset, kept by a stateful aggregation.

    Spark's state store holds one row per dataset and survives restarts via
    the checkpoint; each batch writes the complete (small) status table as
    version ``v<n>``.
    """
    root = out_root.rstrip("/")
    result = VersionedResult(spark, f"{root}/status", STATUS_SCHEMA)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    ok = reader.parquet(source).filter(F.col("finished_at").isNotNull())
    status = ok.groupBy("dataset").agg(
        F.max(F.when(F.col("kind") == "FULL", F.col("finished_at"))).alias("last_full"),
        F.max(F.when(F.col("kind") == "DIFF", F.col("finished_at"))).alias("last_diff"),
        F.max(F.when(F.col("kind") == "LOG", F.col("finished_at"))).alias("last_log"),
        F.count(F.lit(1)).cast("bigint").alias("good_sets"))
    query = (status.writeStream.outputMode("complete")
             .foreachBatch(lambda df, batch_id: result.write(df.repartition(1), batch_id))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return result.latest()
