"""Archived log segments: the change log cut at fixed commit-time boundaries.

Layout of one archive folder::

    <path>/data/     the valid changes with their segment, sorted by segment and _lsn
    <path>/files/    one row per data file and segment: file, segment, change_rows, max_lsn
    <path>/index/    one row per segment: segment, segment_end, from_lsn, to_lsn, change_rows

Segment k covers ``(origin + (k-1)w, origin + kw]`` of ``_commit_ts``; since
commit times never fall as ``_lsn`` rises, that is the lsn range
``(from_lsn, to_lsn]``, and a commit is never split.  All segments are written
by one job: rows are range-partitioned on ``(segment, _lsn)``, so an hour
holding a mass update is spread over many tasks and quiet hours share a file.
Files are sorted, so that Parquet statistics lead a reader of some segments
to their rows.  An empty segment has an index row and no data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from keepsake import session
from keepsake.functions.changes import COMMIT_TS, LSN, period_bound, period_index
from keepsake.functions.digest import count_and_digest, row_hashes
from keepsake.plans.ranges import choose_bin_width, points_in_intervals

SEGMENT = "segment"


def segment_index(per: DataFrame, origin, width_seconds: int, count: int) -> DataFrame:
    """Per segment 1..count: its end, chained lsn bounds and number of changes.

    ``per`` has ``change_rows`` and ``max_lsn`` of the segments with changes, perhaps in several rows.
    The chaining runs over the ``count`` summary rows only.  ``to_lsn`` is the segment's highest
    ``_lsn`` or, when it is empty, the previous segment's; ``from_lsn`` is the
    previous segment's ``to_lsn`` (0 for the first).
    """
    per = per.groupBy(SEGMENT).agg(F.sum("change_rows").alias("change_rows"), F.max("max_lsn").alias("_max_lsn"))
    grid = per.sparkSession.range(1, count + 1).withColumnRenamed("id", SEGMENT).withColumn("_all", F.lit(0))
    seq = (grid.join(per, SEGMENT, "left")
           .withColumn("change_rows", F.coalesce("change_rows", F.lit(0)).cast("bigint")))
    upto = Window.partitionBy("_all").orderBy(SEGMENT).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("_all").orderBy(SEGMENT).rowsBetween(Window.unboundedPreceding, -1)
    return seq.select(
        F.col(SEGMENT).cast("bigint").alias(SEGMENT),
        period_bound(F.col(SEGMENT), origin, width_seconds).alias("segment_end"),
        F.coalesce(F.max("_max_lsn").over(before), F.lit(0)).cast("bigint").alias("from_lsn"),
        F.coalesce(F.max("_max_lsn").over(upto), F.lit(0)).cast("bigint").alias("to_lsn"),
        F.col("change_rows"),
    )


def with_segment(log: DataFrame, origin, width_seconds: int, count: int) -> DataFrame:
    """The changes tagged with their segment; one outside segments 1..count makes the job fail."""
    k = period_index(COMMIT_TS, origin, width_seconds)
    outside = F.raise_error(F.concat(F.lit(f"outside the {count} segments from {origin}: a change of "),
                                     F.coalesce(F.col(COMMIT_TS).cast("string"), F.lit("no commit time"))))
    return log.withColumn(SEGMENT, F.when((k >= 1) & (k <= count), k).otherwise(outside.cast("bigint")))


def write_segments(log: DataFrame, path: str, origin, width_seconds: int, count: int,
                   num_partitions: int | None = None, keys: list[str] | None = None) -> DataFrame:
    """Archive ``log`` as segments under ``path`` (which must not exist); returns the index.

    With ``keys``, those of the table, changes may be repeated in ``log`` and are archived once.  Copies meet
    in the shuffle that sorts the archive, so they need none of their own.
    """
    spark = log.sparkSession
    if session.path_exists(spark, path):
        raise FileExistsError(f"segment archive {path} already exists")
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = with_segment(log, origin, width_seconds, count)
    change = [SEGMENT, LSN, *(keys or [])]
    ranges = tagged.repartitionByRange(n, *change)
    ((ranges.dropDuplicates(change) if keys else ranges).sortWithinPartitions(SEGMENT, LSN)
     .write.mode("errorifexists").parquet(f"{path}/data"))
    index_files(spark, path)
    segment_index(spark.read.parquet(f"{path}/files"), origin, width_seconds, count).coalesce(1).write.parquet(f"{path}/index")
    return read_index(spark, path)


def index_files(spark: SparkSession, path: str) -> None:
    """Note which file holds how many rows of which segment; reads two narrow columns."""
    rows = spark.read.parquet(f"{path}/data").groupBy(F.col("_metadata.file_name").alias("file"), SEGMENT)
    rows.agg(F.count(F.lit(1)).alias("change_rows"), F.max(LSN).alias("max_lsn")).coalesce(1).write.parquet(f"{path}/files")


def read_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(f"{path}/index")


def read_segments(spark: SparkSession, path: str, schema: StructType, files: list[str] | None = None) -> DataFrame:
    """Rows of the archive (or of some of its files) with their ``segment``."""
    full = StructType([*schema.fields, StructField(SEGMENT, LongType())])
    if files is not None and not files:
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(*([f"{path}/data"] if files is None else [f"{path}/data/{f}" for f in files]))


class SegmentDamaged(ValueError):
    """An archived segment doesn't hold the rows that its index names."""


def read_range(spark: SparkSession, path: str, schema: StructType, from_lsn: int, to_lsn: int) -> DataFrame:
    """The changes of the segments in ``(from_lsn, to_lsn]``; refused unless each has all rows that the index names.

    Files are sorted by commit number, so statistics keep the scan to these segments.
    """
    within = (F.col(LSN) > from_lsn) & (F.col(LSN) <= to_lsn)
    rows = read_segments(spark, path, schema).where(within)
    wanted = read_index(spark, path).where((F.col("from_lsn") >= from_lsn) & (F.col("to_lsn") <= to_lsn) & (F.col("change_rows") > 0))
    found = rows.groupBy(SEGMENT).agg(F.count(F.lit(1)).alias("found"))
    short = wanted.join(found, SEGMENT, "left").where(~F.col("change_rows").eqNullSafe(F.col("found"))).select("segment_end").first()
    if short:
        raise SegmentDamaged(f"the segment of {path} that ends at {short[0]} is missing or not whole")
    return rows.drop(SEGMENT)


def unreadable_files(spark: SparkSession, path: str, schema: StructType, files: list[str]) -> list[str]:
    """Those of ``files`` that can't be read, found by halves: a few jobs for each, however many files there are."""
    try:
        # A count would read the footers only; the digest reads every page.
        count_and_digest(read_segments(spark, path, schema, files)).collect()
        return []
    except Exception:
        if len(files) == 1:
            return files
        half = len(files) // 2
        return unreadable_files(spark, path, schema, files[:half]) + unreadable_files(spark, path, schema, files[half:])


def verify_segments(spark: SparkSession, path: str, expected_log: DataFrame) -> DataFrame:
    """Per segment: expected and actual rows, ok and reason, without applying anything.

    The expected rows are those of ``expected_log`` with ``from_lsn < _lsn <= to_lsn``
    of the stored index, so a wrong bound shows as well as a wrong row; copies
    of a change count once there.  Both sides are compared as multisets in one
    aggregation keyed by segment, commit and two hashes of the whole row, so
    the rows themselves aren't shuffled.  The archive is first read in one job; only if that fails
    are the damaged files looked for.  Segments with rows in a damaged or missing
    file are unreadable.
    """
    schema = expected_log.schema
    index = read_index(spark, path)
    ranges = index.select(SEGMENT, (F.col("from_lsn") + 1).alias("_lo"), F.col("to_lsn").alias("_hi"))
    row = [F.col(LSN), *[h.alias(name) for h, name in zip(row_hashes(schema), ("_h1", "_h2"))]]
    expected = points_in_intervals(expected_log.select(*row), LSN, ranges, "_lo", "_hi", [], choose_bin_width(ranges, "_lo", "_hi"))
    e = expected.select(SEGMENT, LSN, "_h1", "_h2", F.lit(1).alias("_e"), F.lit(0).alias("_a"))

    def compare(actual: DataFrame) -> DataFrame:
        a = actual.select(SEGMENT, *row, F.lit(0).alias("_e"), F.lit(1).alias("_a"))
        per_row = (e.unionByName(a).groupBy(SEGMENT, LSN, "_h1", "_h2")
                   .agg(F.max("_e").alias("_e"), F.sum("_a").alias("_a")))
        return per_row.groupBy(SEGMENT).agg(
            F.sum("_e").cast("bigint").alias("expected_rows"), F.sum("_a").cast("bigint").alias("_actual"),
            F.sum(F.abs(F.col("_e") - F.col("_a"))).cast("bigint").alias("_mismatch")).checkpoint(eager=True)

    there = [name for name in session.list_dir(spark, f"{path}/data") if name.endswith(".parquet")]
    held = spark.read.parquet(f"{path}/files")
    try:
        per_seg, bad = compare(read_segments(spark, path, schema, there)), []
    except Exception:
        bad = unreadable_files(spark, path, schema, there)
        per_seg = compare(read_segments(spark, path, schema, [f for f in there if f not in bad]))
    whole = [f for f in there if f not in bad]
    lost = held.where(~F.col("file").isin(whole)).select(SEGMENT).distinct().withColumn("_bad", F.lit(True))
    j = index.join(per_seg, SEGMENT, "left").join(lost, SEGMENT, "left")
    exp = F.coalesce(F.col("expected_rows"), F.lit(0)).cast("bigint")
    act = F.coalesce(F.col("_actual"), F.lit(0)).cast("bigint")
    unread = F.coalesce(F.col("_bad"), F.lit(False))
    reason = (F.when(unread, F.lit("unreadable"))
              .when(exp != act, F.lit("row_count"))
              .when(F.coalesce(F.col("_mismatch"), F.lit(0)) > 0, F.lit("content")))
    return j.select("segment_end", exp.alias("expected_rows"),
                    F.when(unread, F.lit(None).cast("bigint")).otherwise(act).alias("actual_rows"),
                    reason.isNull().alias("ok"), reason.alias("reason"))
