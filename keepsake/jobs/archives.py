"""Jobs over whole archives of backup sets: many moments at once, from a fixed number of passes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keepsake import session
from keepsake.functions.changes import COMMIT_TS, LSN, OP, period_bound, period_index
from keepsake.functions.normalize import hashable
from keepsake.jobs.orders import HOURS_IN_WINDOW, KEY, WINDOW_START, load, replay_log
from keepsake.operators.sequence import ordered_scan
from keepsake.sources.segments import SEGMENT, read_segments, write_segments


class ReplayDiffers(RuntimeError):
    """Replaying archived segments doesn't give the table that the whole log gives."""


def _version(rows: DataFrame, columns: list[str], live: Column) -> Column:
    """What two versions of an order are compared by: nothing if it is gone, else its total and a 128-bit hash of its columns."""
    types = {f.name: f.dataType for f in rows.schema.fields}
    values = [hashable(F.col(c), types[c]) for c in columns]
    return F.struct(live.alias("live"), F.when(live, F.col("total")).alias("total"), *[F.when(live, F.xxhash64(F.lit(seed), *values)).alias(f"h{seed}") for seed in (1, 2)])


def compare_replays(base: DataFrame, archived: DataFrame, log: DataFrame, periods: int) -> DataFrame:
    """Two replays of ``base`` compared after each period 1 to ``periods``, in a fixed number of passes.

    ``archived`` and ``log`` are changes with their ``segment``.  A key's version only changes in periods
    with changes of it, so each of its versions counts from its own period until the next one's.  Summing these
    steps gives every period without replaying any.  Returns ``segment``, ``live_rows``, ``total_sum`` and
    ``differing``, where the first two describe the archived side.
    """
    cols = base.columns
    sides = []
    for side, changes in (("a", archived), ("b", log)):
        last = F.max_by(_version(changes, cols, F.col(OP) != "D"), F.col(LSN)).alias(side)
        sides.append(changes.where(F.col(SEGMENT) <= periods).groupBy(*KEY, F.greatest(SEGMENT, F.lit(0)).cast("bigint").alias(SEGMENT)).agg(last))
    touched = sides[0].select(*KEY).unionByName(sides[1].select(*KEY)).distinct()
    start = _version(base, cols, F.lit(True))
    at_start = base.join(touched, KEY, "left_semi").select(*KEY, F.lit(-1).cast("bigint").alias(SEGMENT), start.alias("a"), start.alias("b"))
    events = at_start.unionByName(sides[0], allowMissingColumns=True).unionByName(sides[1], allowMissingColumns=True)
    events = events.groupBy(*KEY, SEGMENT).agg(F.max("a").alias("a"), F.max("b").alias("b"))
    seen = ordered_scan(events, KEY, [SEGMENT], next=[SEGMENT], last=["a", "b"])

    a, b = F.col("last_a"), F.col("last_b")
    live = lambda side: F.coalesce(side["live"], F.lit(False))
    differs = (live(a) != live(b)) | (live(a) & live(b) & ~(a.eqNullSafe(b)))
    values = {"live_rows": live(a).cast("bigint"), "total_sum": F.coalesce(a["total"], F.lit(0)).cast("decimal(38,2)"), "differing": differs.cast("bigint")}
    step = F.explode(F.array(F.struct(F.greatest(SEGMENT, F.lit(0)).alias("at"), F.lit(1).alias("sign")), F.struct(F.col(f"next_{SEGMENT}").alias("at"), F.lit(-1).alias("sign"))))
    steps = seen.select(*[v.alias(c) for c, v in values.items()], step.alias("step")).where("step.at is not null")
    sums = steps.groupBy(F.greatest(F.col("step.at"), F.lit(0)).alias(SEGMENT)).agg(*[F.sum(F.col(c) * F.col("step.sign")).alias(c) for c in values])
    rest = base.join(touched, KEY, "left_anti").agg(F.count("*").alias("live_rows"), F.coalesce(F.sum("total"), F.lit(0)).cast("decimal(38,2)").alias("total_sum"))
    sums = sums.unionByName(rest.select(F.lit(0).cast("bigint").alias(SEGMENT), "*", F.lit(0).cast("bigint").alias("differing")))

    grid = base.sparkSession.range(periods + 1).withColumnRenamed("id", SEGMENT).join(sums.groupBy(SEGMENT).agg(*[F.sum(c).alias(c) for c in values]), SEGMENT, "left")
    upto = Window.partitionBy(F.lit(0)).orderBy(SEGMENT).rowsBetween(Window.unboundedPreceding, 0)
    kinds = {"live_rows": "bigint", "total_sum": "decimal(38,2)", "differing": "bigint"}
    return grid.select(SEGMENT, *[F.coalesce(F.sum(c).over(upto), F.lit(0)).cast(kind).alias(c) for c, kind in kinds.items()]).where(F.col(SEGMENT) > 0)


def segment_replay_equivalence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the feed by the hour and compare its replay with that of the whole log at every boundary.

    Returns per boundary the live orders, the sum of their totals and how many orders differ; any
    difference makes the job fail.
    """
    base, feed = load(spark, tables_dir)
    run = session.new_run_dir(spark, "segment_replay_equivalence")
    log = replay_log(feed)
    write_segments(log, f"{run}/segments", WINDOW_START, 3600, HOURS_IN_WINDOW, keys=KEY)
    return checked_replay(base, read_segments(spark, f"{run}/segments", log.schema), log, f"{run}/result")


def checked_replay(base: DataFrame, archived: DataFrame, log: DataFrame, dest: str) -> DataFrame:
    """Compare hourly segments with the log at each boundary, store the result at ``dest``, and fail if they differ."""
    spark = base.sparkSession
    found = compare_replays(base, archived, log.withColumn(SEGMENT, period_index(COMMIT_TS, WINDOW_START, 3600)), HOURS_IN_WINDOW)
    found.select(period_bound(F.col(SEGMENT), WINDOW_START, 3600).alias("segment_end"), "live_rows", "total_sum", "differing").coalesce(1).write.parquet(dest)
    result = spark.read.parquet(dest)
    first = result.where("differing > 0").agg(F.min("segment_end")).first()[0]
    if first:
        raise ReplayDiffers(f"archived segments and the log differ from {first} on; see {dest}")
    return result


# Reference SQL (DuckDB): live orders and the sum of their totals at the end of every hour.
HOURLY_STATE_SUMS_SQL = """
WITH v AS (SELECT DISTINCT * FROM order_changes WHERE _op IN ('I', 'U', 'D')),
hours AS (SELECT TIMESTAMP '2025-03-01 00:00:00' + k * INTERVAL 1 HOUR AS at FROM range(1, 721) t(k)),
last AS (SELECT h.at, v.order_id, arg_max({'op': v._op, 'total': v.total}, v._lsn) AS c
         FROM hours h JOIN v ON v._commit_ts <= h.at GROUP BY ALL),
changed AS (SELECT l.at, count(*) FILTER (WHERE c.op <> 'D') - count(b.order_id) AS rows,
                   coalesce(sum(c.total) FILTER (WHERE c.op <> 'D'), 0) - coalesce(sum(b.total), 0) AS total
            FROM last l LEFT JOIN order_rows b ON b.order_id = l.order_id GROUP BY l.at)
SELECT h.at AS segment_end, (SELECT count(*) FROM order_rows) + coalesce(c.rows, 0) AS live_rows,
       CAST((SELECT coalesce(sum(total), 0) FROM order_rows) + coalesce(c.total, 0) AS DECIMAL(38, 2)) AS total_sum,
       CAST(0 AS BIGINT) AS differing
FROM hours h LEFT JOIN changed c ON c.at = h.at
"""
