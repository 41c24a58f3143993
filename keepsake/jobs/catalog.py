"""Reports and plans over the backup catalog.

Inputs: ``backup_sets`` (one row per backup set: FULL, DIFF or LOG, with the
lsn range it covers and the time it is complete to), ``backup_media``,
``datasets`` (the registry) and ``restore_requests``.  A set *succeeded*
when ``finished_at`` is set.  Dataset names are compared exactly: a name
that differs in case or white space is a different dataset, which
``catalog_dataset_name_mismatch`` reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keepsake import session
from keepsake.operators.sequence import ordered_scan
from keepsake.plans.chain import plan_chains, successful
from keepsake.plans.ranges import choose_bin_width, overlapping_intervals
from keepsake.sources.tables import read_table

CHAIN_STOP = "2025-03-20 00:00:00"
HISTORY_DATASET = "tenant_000000_erp"


def _sets(spark, d):
    return read_table(spark, d, "backup_sets")


def _seconds(end, start):
    return (F.timestamp_diff("MICROSECOND", start, end) / F.lit(1e6)).cast("double")


def backup_history(spark: SparkSession, tables_dir: str, dataset: str = HISTORY_DATASET, k: int = 10) -> DataFrame:
    """A dataset's ``k`` latest backups with start, finish, kind, size and media path."""
    sets = _sets(spark, tables_dir).filter(F.col("dataset") == F.lit(dataset))
    media = read_table(spark, tables_dir, "backup_media").select("media_id", "path")
    return (sets.join(media, "media_id", "inner")
            .orderBy(F.col("finished_at").desc_nulls_last(), F.col("backup_id").desc())
            .limit(k)
            .select("backup_id", "dataset", "started_at", "finished_at", "kind", "size_bytes", "path"))


def dataset_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each dataset's state, capture setting and the recovery model it implies."""
    return read_table(spark, tables_dir, "datasets").select(
        "dataset", "state", "change_capture",
        F.when(F.col("change_capture"), F.lit("FULL")).otherwise(F.lit("SIMPLE")).alias("recovery_model"))


def changelog_gap_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Breaks in each dataset's log chain: a segment starting beyond the coverage so far."""
    ok = successful(_sets(spark, tables_dir))
    logs = ok.filter(F.col("kind") == "LOG").select("dataset", "backup_id", "from_lsn", "to_lsn")
    first_full = (ok.filter((F.col("kind") == "FULL") & F.col("as_of_ts").isNotNull()).groupBy("dataset")
                  .agg(F.min_by("to_lsn", F.struct("as_of_ts", "backup_id")).alias("_full_lsn")))
    seq = ordered_scan(logs, ["dataset"], ["to_lsn", "backup_id"], max_before=["to_lsn"])
    reach = F.coalesce(F.col("max_before_to_lsn"), F.col("_full_lsn"))
    return (seq.join(first_full, "dataset", "left")
            .filter(reach.isNotNull() & (F.col("from_lsn") > reach))
            .select("dataset", reach.alias("gap_from_lsn"), F.col("from_lsn").alias("gap_to_lsn")))


def log_coverage_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each dataset's log segments merged into the lsn ranges they cover.

    A set covers ``(from_lsn, to_lsn]``; sets that overlap or touch merge.
    A set without a start, or with one above its end, merges with no range: such sets of one dataset
    and end share a row without ``cover_from_lsn``.  So every successful LOG set is counted once.
    """
    every = successful(_sets(spark, tables_dir)).filter(F.col("kind") == "LOG").select("dataset", "backup_id", "from_lsn", "to_lsn")
    placed = F.coalesce(F.col("from_lsn") <= F.col("to_lsn"), F.lit(False))
    logs = every.filter(placed)
    adrift = (every.filter(~placed).groupBy("dataset", F.col("to_lsn").alias("cover_to_lsn")).agg(F.count(F.lit(1)).alias("segments"))
              .select("dataset", F.lit(None).cast("bigint").alias("cover_from_lsn"), "cover_to_lsn", "segments"))
    order = ["from_lsn", "to_lsn", "backup_id"]
    seq = ordered_scan(logs, ["dataset"], order, max_before=["to_lsn"])
    starts = seq.withColumn(
        "_island", F.when(F.col("max_before_to_lsn").isNull() | (F.col("from_lsn") > F.col("max_before_to_lsn")),
                          F.col("from_lsn")))
    seq2 = ordered_scan(starts.drop("max_before_to_lsn"), ["dataset"], order, last=["_island"])
    return (seq2.groupBy("dataset", F.col("last__island").alias("_i"))
            .agg(F.min("from_lsn").alias("cover_from_lsn"), F.max("to_lsn").alias("cover_to_lsn"),
                 F.count(F.lit(1)).alias("segments"))
            .drop("_i").unionByName(adrift))


def log_chain_resolve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every log segment: hops back to its chain start, the start, and the FULL it grows from.

    Pointer jumping: every round doubles how far each segment has walked, so
    a chain of n segments needs about log2(n) joins.  A chain of any length
    holds all shorter ones, so once a round completes no walk, those still
    open run in a loop (of empty segments at one lsn); they get NULL results.
    """
    ok = successful(_sets(spark, tables_dir))
    logs = ok.filter(F.col("kind") == "LOG").select("dataset", "backup_id", "from_lsn", "to_lsn")
    # A segment is never its own predecessor, so the two lowest ids that end at an lsn are enough.
    at_end = Window.partitionBy("dataset", "to_lsn").orderBy("backup_id")
    ends = (logs.filter(F.col("to_lsn").isNotNull()).withColumn("_place", F.row_number().over(at_end))
            .filter(F.col("_place") <= 2)
            .select("dataset", F.col("to_lsn").alias("from_lsn"), F.col("backup_id").alias("_before")))
    pred = (logs.join(ends, ["dataset", "from_lsn"]).filter(F.col("_before") != F.col("backup_id"))
            .groupBy("backup_id").agg(F.min("_before").alias("_pred")))
    walk = (logs.join(pred, "backup_id", "left")
            .select("backup_id", F.coalesce("_pred", "backup_id").alias("anc"),
                    F.when(F.col("_pred").isNull(), F.lit(1)).otherwise(F.lit(2)).cast("bigint").alias("hops"),
                    F.col("_pred").isNull().alias("done"))
            .checkpoint(eager=True))
    before, still_open = None, walk.filter(~F.col("done")).count()
    while still_open and still_open != before:
        a = walk.alias("w")
        b = walk.alias("x")
        walk = (a.join(b, F.col("w.anc") == F.col("x.backup_id"), "left")
                .select(F.col("w.backup_id").alias("backup_id"),
                        F.when(F.col("w.done"), F.col("w.anc")).otherwise(F.col("x.anc")).alias("anc"),
                        F.when(F.col("w.done"), F.col("w.hops"))
                        .otherwise(F.col("w.hops") + F.col("x.hops") - 1).alias("hops"),
                        (F.col("w.done") | F.col("x.done")).alias("done"))
                .checkpoint(eager=True))
        before, still_open = still_open, walk.filter(~F.col("done")).count()
    starts = logs.select(F.col("backup_id").alias("anc"), "dataset", F.col("from_lsn").alias("_start_from"))
    roots = (ok.filter(F.col("kind") == "FULL").groupBy("dataset", F.col("to_lsn").alias("_start_from"))
             .agg(F.min("backup_id").alias("root_backup_id")))
    return (walk.join(starts, "anc").join(roots, ["dataset", "_start_from"], "left")
            .select("backup_id",
                    F.when(F.col("done"), F.col("hops")).alias("hops"),
                    F.when(F.col("done"), F.col("anc")).alias("start_backup_id"),
                    F.when(F.col("done"), F.col("root_backup_id")).alias("root_backup_id")))


def duplicate_segment_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log segments registered more than once for the same lsn range."""
    return (_sets(spark, tables_dir).filter(F.col("kind") == "LOG")
            .groupBy("dataset", "from_lsn", "to_lsn")
            .agg(F.count(F.lit(1)).alias("copies"), F.array_sort(F.collect_list("backup_id")).alias("backup_ids"))
            .filter(F.col("copies") > 1))


def media_orphan_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Media referenced but missing from the media table, and media nobody uses."""
    used = _sets(spark, tables_dir).groupBy("media_id").agg(F.count(F.lit(1)).alias("sets"))
    media = read_table(spark, tables_dir, "backup_media").select("media_id").distinct()
    missing = used.join(media, "media_id", "left_anti").select("media_id", F.lit("missing").alias("problem"), "sets")
    unused = media.join(used, "media_id", "left_anti").select(
        "media_id", F.lit("unused").alias("problem"), F.lit(0).cast("bigint").alias("sets"))
    return missing.unionByName(unused)


def _loose(col):
    """A name with surrounding white space removed and lower-cased."""
    return F.lower(F.regexp_replace(col, r"^\s+|\s+$", ""))


def catalog_dataset_name_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog dataset names missing from the registry, with the registry name they likely mean."""
    values = _sets(spark, tables_dir).groupBy(F.col("dataset").alias("dataset_value")).agg(
        F.count(F.lit(1)).alias("sets"))
    registry = read_table(spark, tables_dir, "datasets").select("dataset")
    unknown = values.join(registry, values["dataset_value"] == registry["dataset"], "left_anti")
    loose = registry.groupBy(_loose(F.col("dataset")).alias("_loose")).agg(F.min("dataset").alias("matched_dataset"))
    return (unknown.withColumn("_loose", _loose(F.col("dataset_value")))
            .join(loose, "_loose", "left").select("dataset_value", "sets", "matched_dataset"))


def last_good_backups(sets: DataFrame) -> DataFrame:
    """Per dataset: latest successful finish per kind and the number of successful sets."""
    ok = successful(sets)
    return ok.groupBy("dataset").agg(
        F.max(F.when(F.col("kind") == "FULL", F.col("finished_at"))).alias("last_full"),
        F.max(F.when(F.col("kind") == "DIFF", F.col("finished_at"))).alias("last_diff"),
        F.max(F.when(F.col("kind") == "LOG", F.col("finished_at"))).alias("last_log"),
        F.count(F.lit(1)).alias("good_sets"))


def dataset_last_good_backup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return last_good_backups(_sets(spark, tables_dir))


def rpo_breach_report(spark: SparkSession, tables_dir: str, limit_seconds: int = 7200) -> DataFrame:
    """Each dataset's longest stretch without a successful backup, and stretches over the limit."""
    ok = successful(_sets(spark, tables_dir)).select("dataset", "backup_id", "as_of_ts")
    seq = ordered_scan(ok, ["dataset"], ["as_of_ts", "backup_id"], prev=["as_of_ts"])
    gap = _seconds(F.col("as_of_ts"), F.col("prev_as_of_ts"))
    return (seq.filter(F.col("prev_as_of_ts").isNotNull()).groupBy("dataset")
            .agg(F.max(gap).alias("max_gap_seconds"),
                 F.count(F.when(gap > F.lit(float(limit_seconds)), 1)).alias("breaches")))


def backup_size_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successful backup counts and bytes per dataset, start day and kind."""
    return (successful(_sets(spark, tables_dir))
            .groupBy("dataset", F.to_date("started_at").alias("day"), "kind")
            .agg(F.count(F.lit(1)).alias("sets"), F.sum("size_bytes").cast("bigint").alias("bytes")))


def _durations(sets):
    return successful(sets).withColumn("duration_seconds", _seconds(F.col("finished_at"), F.col("started_at")))


def backup_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and 95th percentile backup duration per kind (approximate, rank error <= 0.001)."""
    d = _durations(_sets(spark, tables_dir))
    q = F.percentile_approx("duration_seconds", [0.5, 0.95], 10000)
    return (d.groupBy("kind").agg(F.count(F.lit(1)).alias("sets"), q.alias("_q"))
            .select("kind", "sets", F.col("_q")[0].alias("p50_seconds"), F.col("_q")[1].alias("p95_seconds")))


def backup_duration_outliers(spark: SparkSession, tables_dir: str, factor: float = 3.0) -> DataFrame:
    """Backups longer than ``factor`` times the median of their dataset and kind."""
    d = _durations(_sets(spark, tables_dir))
    med = d.groupBy("dataset", "kind").agg(F.median("duration_seconds").alias("median_seconds"))
    return (d.join(med, ["dataset", "kind"])
            .filter(F.col("duration_seconds") > F.lit(factor) * F.col("median_seconds"))
            .select("backup_id", "dataset", "kind", "duration_seconds", "median_seconds"))


def backup_retention_plan(spark: SparkSession, tables_dir: str, window_days: int = 7) -> DataFrame:
    """Keep or delete per set so that every point of the last ``window_days`` stays restorable.

    The anchor is the latest successful FULL complete at least
    ``window_days`` before the dataset's newest successful set (else its
    earliest successful FULL); successful sets started at or after the
    anchor are kept.  A FULL without ``as_of_ts`` counts as the earliest, so
    an unknown time makes the plan keep more sets, never fewer.
    """
    sets = _sets(spark, tables_dir)
    ok = successful(sets)
    latest = ok.groupBy("dataset").agg(F.max("as_of_ts").alias("_L"))
    fulls = ok.filter(F.col("kind") == "FULL").join(latest, "dataset")
    horizon = F.timestamp_add("DAY", F.lit(-window_days), F.col("_L"))
    older = (fulls.filter(F.col("as_of_ts") <= horizon).groupBy("dataset")
             .agg(F.max_by("started_at", F.struct("as_of_ts", "backup_id")).alias("_a1")))
    earliest = fulls.groupBy("dataset").agg(
        F.min_by("started_at", F.struct("as_of_ts", F.col("backup_id"))).alias("_a2"))
    anchors = earliest.join(older, "dataset", "left").select(
        "dataset", F.coalesce("_a1", "_a2").alias("_anchor_start"))
    failed = F.col("finished_at").isNull()
    keep = ~failed & (F.col("_anchor_start").isNull() | (F.col("started_at") >= F.col("_anchor_start")))
    plan = (sets.join(anchors, "dataset", "left")
            .select("backup_id", "dataset", F.when(keep, F.lit("keep")).otherwise(F.lit("delete")).alias("action")))
    # The plan is written for an operator to act on; nothing is deleted here.
    path = session.new_run_dir(spark, "backup_retention_plan") + "/plan"
    plan.write.parquet(path)
    return spark.read.schema(plan.schema).parquet(path)


def capture_setting_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Datasets whose capture setting disagrees with the log backups taken."""
    logs = (successful(_sets(spark, tables_dir)).filter(F.col("kind") == "LOG")
            .groupBy("dataset").agg(F.count(F.lit(1)).alias("log_sets")))
    reg = read_table(spark, tables_dir, "datasets").join(logs, "dataset", "left").withColumn(
        "log_sets", F.coalesce("log_sets", F.lit(0)).cast("bigint"))
    problem = (F.when(~F.col("change_capture") & (F.col("log_sets") > 0), F.lit("capture_off_with_logs"))
               .when(F.col("change_capture") & (F.col("log_sets") == 0), F.lit("capture_on_without_logs")))
    return (reg.withColumn("problem", problem).filter(F.col("problem").isNotNull())
            .select("dataset", "change_capture", "log_sets", "problem"))


def backup_media_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each media set holds and when it was used."""
    usage = _sets(spark, tables_dir).groupBy("media_id").agg(
        F.count(F.lit(1)).alias("sets"), F.sum("size_bytes").alias("bytes"),
        F.min("started_at").alias("first_started"), F.max("started_at").alias("last_started"))
    return (read_table(spark, tables_dir, "backup_media").join(usage, "media_id", "left")
            .select("media_id", "media_name", "path",
                    F.coalesce("sets", F.lit(0)).cast("bigint").alias("sets"),
                    F.coalesce("bytes", F.lit(0)).cast("bigint").alias("bytes"),
                    "first_started", "last_started"))


def differential_base_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Differential backups whose base FULL is missing or failed."""
    sets = _sets(spark, tables_dir)
    fulls = (sets.filter(F.col("kind") == "FULL")
             .groupBy("dataset", F.col("to_lsn").alias("from_lsn"))
             .agg(F.max(F.col("finished_at").isNotNull().cast("int")).alias("_ok")))
    diffs = sets.filter(F.col("kind") == "DIFF").select("backup_id", "dataset", "from_lsn")
    j = diffs.join(fulls, ["dataset", "from_lsn"], "left")
    return (j.filter(F.coalesce(F.col("_ok"), F.lit(0)) == 0)
            .select("backup_id", "dataset", "from_lsn",
                    F.when(F.col("_ok").isNotNull(), F.lit("base_failed")).otherwise(F.lit("base_missing")).alias("reason")))


def backup_failure_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dataset and start day: all sets, failed sets and the kinds that failed."""
    failed = F.col("finished_at").isNull()
    return (_sets(spark, tables_dir).groupBy("dataset", F.to_date("started_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("total_sets"), F.count(F.when(failed, 1)).alias("failed_sets"),
                 F.array_sort(F.collect_set(F.when(failed, F.col("kind")))).alias("failed_kinds"))
            .filter(F.col("failed_sets") > 0))


def tail_overlap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where tail log backups overlap the regular segments of their dataset."""
    logs = successful(_sets(spark, tables_dir)).filter(F.col("kind") == "LOG")
    tails = logs.filter(F.col("is_tail")).select(
        "dataset", F.col("backup_id").alias("tail_id"), (F.col("from_lsn") + 1).alias("_tlo"), F.col("to_lsn").alias("_thi"))
    nbrs = logs.filter(~F.col("is_tail")).select(
        "dataset", F.col("backup_id").alias("neighbour_id"), (F.col("from_lsn") + 1).alias("_nlo"), F.col("to_lsn").alias("_nhi"))
    width = choose_bin_width(nbrs, "_nlo", "_nhi")
    pairs = overlapping_intervals(tails, "_tlo", "_thi", nbrs, "_nlo", "_nhi", ["dataset"], width)
    return pairs.select("tail_id", "neighbour_id", "dataset",
                        (F.greatest("_tlo", "_nlo") - 1).alias("overlap_from"),
                        F.least("_thi", "_nhi").alias("overlap_to"))


# -- restore planning -------------------------------------------------------------------

def restore_chain_select(spark: SparkSession, tables_dir: str, stop: str = CHAIN_STOP) -> DataFrame:
    """Per dataset of the catalog, the sets to apply in order to restore it to ``stop``."""
    sets = _sets(spark, tables_dir)
    targets = (sets.select("dataset").distinct()
               .select(F.col("dataset").alias("target_id"), "dataset",
                       F.lit(stop).cast("timestamp_ntz").alias("stop")))
    return (plan_chains(sets, targets)
            .select(F.col("target_id").alias("dataset"), "step", "backup_id", "kind", "complete"))


def _request_targets(spark, tables_dir):
    return read_table(spark, tables_dir, "restore_requests").select(
        F.col("request_id").alias("target_id"), "dataset", F.col("stop_at").alias("stop"))


def restore_request_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plan the restore chain of every queued request; rejected requests are written with a reason.

    A request is rejected when the catalog cannot serve it (see
    ``restore_coverage_check``) or when its target -- the named one, or the
    dataset itself for a restore in place -- already exists and the request
    does not ask to replace it.  The chains of all requests with a FULL by
    their stop time are returned and written next to the rejections.
    """
    sets = _sets(spark, tables_dir)
    chains = plan_chains(sets, _request_targets(spark, tables_dir)).checkpoint(eager=True)
    run = session.new_run_dir(spark, "restore_request_batch")
    request_rejections(spark, tables_dir, sets, chains).write.parquet(f"{run}/rejected")
    out = chains.select(F.col("target_id").alias("request_id"), "step", "backup_id", "kind", "complete")
    out.write.parquet(f"{run}/chains")
    return spark.read.schema(out.schema).parquet(f"{run}/chains")


# Reference SQL (DuckDB): restore chains of the targets of ``{targets}`` (``target, dataset,
# stop``), the log walk as a recursive query; ``chains`` has one row per chosen set.
CHAIN_WALK_SQL = """
WITH RECURSIVE ok AS (SELECT * FROM backup_sets WHERE finished_at IS NOT NULL),
targets AS ({targets}),
full_pick AS (
  SELECT r.target, r.stop, f.dataset, f.backup_id, f.kind, f.as_of_ts, f.size_bytes, f.to_lsn
  FROM targets r JOIN ok f ON f.dataset = r.dataset AND f.kind = 'FULL' AND f.as_of_ts <= r.stop
  QUALIFY row_number() OVER (PARTITION BY r.target ORDER BY f.as_of_ts DESC, f.backup_id DESC) = 1),
diff_pick AS (
  SELECT fp.target, fp.stop, d.backup_id, d.kind, d.as_of_ts, d.size_bytes, d.to_lsn
  FROM full_pick fp JOIN ok d ON d.dataset = fp.dataset AND d.kind = 'DIFF' AND d.from_lsn = fp.to_lsn
       AND d.as_of_ts <= fp.stop
  QUALIFY row_number() OVER (PARTITION BY fp.target ORDER BY d.as_of_ts DESC, d.backup_id DESC) = 1),
walk(target, dataset, stop, step, backup_id, kind, as_of_ts, size_bytes, p) AS (
  SELECT fp.target, fp.dataset, fp.stop, CASE WHEN dp.target IS NULL THEN 1 ELSE 2 END,
         CAST(NULL AS BIGINT), CAST(NULL AS VARCHAR), CAST(NULL AS TIMESTAMP), CAST(NULL AS BIGINT),
         coalesce(dp.to_lsn, fp.to_lsn)
  FROM full_pick fp LEFT JOIN diff_pick dp USING (target)
  UNION ALL
  SELECT w.target, w.dataset, w.stop, w.step + 1, l.backup_id, l.kind, l.as_of_ts, l.size_bytes, l.to_lsn
  FROM walk w, LATERAL (SELECT * FROM ok l WHERE l.dataset = w.dataset AND l.kind = 'LOG'
                        AND l.from_lsn <= w.p AND w.p < l.to_lsn
                        ORDER BY l.to_lsn, l.backup_id LIMIT 1) l
  WHERE w.backup_id IS NULL OR NOT coalesce(w.as_of_ts >= w.stop, false)),
chain AS (
  SELECT target, 1 AS step, backup_id, kind, as_of_ts, size_bytes, stop FROM full_pick
  UNION ALL SELECT target, 2, backup_id, kind, as_of_ts, size_bytes, stop FROM diff_pick
  UNION ALL SELECT target, step, backup_id, kind, as_of_ts, size_bytes, stop FROM walk
  WHERE backup_id IS NOT NULL),
chains AS (
  SELECT target, CAST(step AS INTEGER) AS step, backup_id, kind, size_bytes,
         coalesce(max_by(as_of_ts, step) OVER (PARTITION BY target) >= stop, false) AS complete
  FROM chain)
"""

_REQUEST_TARGETS_SQL = "SELECT request_id AS target, dataset, stop_at AS stop FROM restore_requests"

# Reference SQL (DuckDB): the restore chain of every request.
RESTORE_CHAINS_SQL = CHAIN_WALK_SQL.format(targets=_REQUEST_TARGETS_SQL) + """
SELECT target AS request_id, step, backup_id, kind, complete FROM chains
"""

# Reference SQL (DuckDB): the chain of every dataset of the catalog at 2025-03-20 00:00.
DATASET_CHAINS_SQL = CHAIN_WALK_SQL.format(
    targets="SELECT DISTINCT dataset AS target, dataset, TIMESTAMP '2025-03-20 00:00:00' AS stop FROM backup_sets") + """
SELECT target AS dataset, step, backup_id, kind, complete FROM chains
"""

# Reference SQL (DuckDB): sets, bytes and log sets each request's restore reads.
RESTORE_COST_SQL = CHAIN_WALK_SQL.format(targets=_REQUEST_TARGETS_SQL) + """
SELECT r.request_id, CAST(count(c.target) AS INTEGER) AS sets,
       CAST(coalesce(sum(c.size_bytes), 0) AS BIGINT) AS bytes,
       CAST(count(c.target) FILTER (WHERE c.kind = 'LOG') AS INTEGER) AS log_sets,
       coalesce(bool_and(c.complete), false) AS complete
FROM restore_requests r LEFT JOIN chains c ON c.target = r.request_id
GROUP BY r.request_id
"""

# Reference SQL (DuckDB): whether the catalog can serve each request, first failing rule first.
RESTORE_COVERAGE_SQL = CHAIN_WALK_SQL.format(targets=_REQUEST_TARGETS_SQL) + """
SELECT r.request_id, CASE
  WHEN NOT EXISTS (SELECT 1 FROM backup_sets s WHERE s.dataset = r.dataset) THEN 'unknown_dataset'
  WHEN NOT EXISTS (SELECT 1 FROM ok f WHERE f.dataset = r.dataset AND f.kind = 'FULL'
                   AND f.as_of_ts <= r.stop_at) THEN 'before_first_full'
  WHEN r.stop_at > (SELECT max(a.as_of_ts) FROM ok a WHERE a.dataset = r.dataset) THEN 'after_last_backup'
  WHEN NOT coalesce((SELECT bool_and(c.complete) FROM chains c WHERE c.target = r.request_id), false)
    THEN 'broken_chain'
  ELSE 'ok' END AS status
FROM restore_requests r
"""


def request_rejections(spark: SparkSession, tables_dir: str, sets: DataFrame, chains: DataFrame) -> DataFrame:
    """``request_id, reason`` for every request that must not be run as asked."""
    coverage = _coverage(spark, tables_dir, sets, chains).filter(F.col("status") != "ok")
    req = read_table(spark, tables_dir, "restore_requests")
    registry = read_table(spark, tables_dir, "datasets").select(F.col("dataset").alias("_target"),
                                                                 F.lit(True).alias("_exists"))
    target = F.coalesce(F.col("target_name"), F.col("dataset"))
    clash = (req.withColumn("_target", target).join(registry, "_target", "left")
             .filter(F.col("_exists") & ~F.col("replace_existing"))
             .select("request_id", F.lit("target_exists").alias("reason")))
    return coverage.select("request_id", F.col("status").alias("reason")).unionByName(clash)


def restore_cost_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sets, bytes and log sets each request's restore must read."""
    sets = _sets(spark, tables_dir)
    chains = plan_chains(sets, _request_targets(spark, tables_dir))
    per = chains.groupBy("target_id").agg(
        F.count(F.lit(1)).cast("int").alias("sets"), F.sum("size_bytes").cast("bigint").alias("bytes"),
        F.count(F.when(F.col("kind") == "LOG", 1)).cast("int").alias("log_sets"),
        F.bool_and("complete").alias("complete"))
    req = read_table(spark, tables_dir, "restore_requests").select("request_id")
    return (req.join(per, req["request_id"] == per["target_id"], "left")
            .select("request_id", F.coalesce("sets", F.lit(0)).cast("int").alias("sets"),
                    F.coalesce("bytes", F.lit(0)).cast("bigint").alias("bytes"),
                    F.coalesce("log_sets", F.lit(0)).cast("int").alias("log_sets"),
                    F.coalesce("complete", F.lit(False)).alias("complete")))


def restore_coverage_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the catalog can serve each restore request, and if not, why."""
    sets = _sets(spark, tables_dir)
    return _coverage(spark, tables_dir, sets, plan_chains(sets, _request_targets(spark, tables_dir)))


def _coverage(spark: SparkSession, tables_dir: str, sets: DataFrame, chains: DataFrame) -> DataFrame:
    ok = successful(sets)
    req = read_table(spark, tables_dir, "restore_requests")
    known = sets.select("dataset").distinct().withColumn("_known", F.lit(True))
    first_full = ok.filter(F.col("kind") == "FULL").groupBy("dataset").agg(F.min("as_of_ts").alias("_first_full"))
    last_any = ok.groupBy("dataset").agg(F.max("as_of_ts").alias("_last"))
    done = chains.groupBy(F.col("target_id").alias("request_id")).agg(F.bool_and("complete").alias("_complete"))
    j = (req.join(known, "dataset", "left").join(first_full, "dataset", "left")
         .join(last_any, "dataset", "left").join(done, "request_id", "left"))
    status = (F.when(F.col("_known").isNull(), F.lit("unknown_dataset"))
              .when(~F.coalesce(F.col("_first_full") <= F.col("stop_at"), F.lit(False)), F.lit("before_first_full"))
              .when(F.col("_last").isNull() | (F.col("stop_at") > F.col("_last")), F.lit("after_last_backup"))
              .when(~F.coalesce(F.col("_complete"), F.lit(False)), F.lit("broken_chain"))
              .otherwise(F.lit("ok")))
    return j.select("request_id", status.alias("status"))


# -- reference SQL (DuckDB, over the input tables registered as views) ---------------------

LATEST_BACKUPS_SQL = """
SELECT s.backup_id, s.dataset, s.started_at, s.finished_at, s.kind, s.size_bytes, m.path
FROM backup_sets s JOIN backup_media m ON s.media_id = m.media_id
WHERE s.dataset = 'tenant_000000_erp'
ORDER BY s.finished_at DESC NULLS LAST, s.backup_id DESC LIMIT 10
"""

LAST_GOOD_BACKUPS_SQL = """
SELECT dataset,
       max(finished_at) FILTER (WHERE kind = 'FULL') AS last_full,
       max(finished_at) FILTER (WHERE kind = 'DIFF') AS last_diff,
       max(finished_at) FILTER (WHERE kind = 'LOG') AS last_log,
       count(*) AS good_sets
FROM backup_sets WHERE finished_at IS NOT NULL GROUP BY dataset
"""

DATASET_STATUS_SQL = """
SELECT dataset, state, change_capture,
       CASE WHEN change_capture THEN 'FULL' ELSE 'SIMPLE' END AS recovery_model
FROM datasets
"""

BACKUP_BYTES_PER_DAY_SQL = """
SELECT dataset, CAST(started_at AS DATE) AS day, kind, count(*) AS sets, CAST(sum(size_bytes) AS BIGINT) AS bytes
FROM backup_sets WHERE finished_at IS NOT NULL GROUP BY ALL
"""

FAILURES_PER_DAY_SQL = """
SELECT dataset, CAST(started_at AS DATE) AS day, count(*) AS total_sets,
       count(*) FILTER (WHERE finished_at IS NULL) AS failed_sets,
       list_sort(list_distinct(list(kind) FILTER (WHERE finished_at IS NULL))) AS failed_kinds
FROM backup_sets GROUP BY ALL HAVING count(*) FILTER (WHERE finished_at IS NULL) > 0
"""

ORPHAN_MEDIA_SQL = """
SELECT media_id, 'missing' AS problem, count(*) AS sets FROM backup_sets
WHERE media_id NOT IN (SELECT media_id FROM backup_media) GROUP BY media_id
UNION ALL
SELECT DISTINCT media_id, 'unused', CAST(0 AS BIGINT) FROM backup_media
WHERE media_id NOT IN (SELECT media_id FROM backup_sets)
"""

# Reference SQL (DuckDB): sets, bytes and first and last start per media set.
MEDIA_USAGE_SQL = """
SELECT m.media_id, m.media_name, m.path, count(s.media_id) AS sets,
       CAST(coalesce(sum(s.size_bytes), 0) AS BIGINT) AS bytes,
       min(s.started_at) AS first_started, max(s.started_at) AS last_started
FROM backup_media m LEFT JOIN backup_sets s ON s.media_id = m.media_id
GROUP BY m.media_id, m.media_name, m.path
"""

# Reference SQL (DuckDB): datasets whose capture setting disagrees with their log sets.
CAPTURE_SETTING_MISMATCH_SQL = """
WITH logs AS (SELECT dataset, count(*) AS n FROM backup_sets
              WHERE finished_at IS NOT NULL AND kind = 'LOG' GROUP BY dataset),
audit AS (
  SELECT d.dataset, d.change_capture, coalesce(l.n, 0) AS log_sets,
         CASE WHEN NOT d.change_capture AND coalesce(l.n, 0) > 0 THEN 'capture_off_with_logs'
              WHEN d.change_capture AND coalesce(l.n, 0) = 0 THEN 'capture_on_without_logs' END AS problem
  FROM datasets d LEFT JOIN logs l ON l.dataset = d.dataset)
SELECT * FROM audit WHERE problem IS NOT NULL
"""

# Reference SQL (DuckDB): catalog dataset names missing from the registry, with their likely name.
UNREGISTERED_NAMES_SQL = """
WITH v AS (SELECT dataset AS dataset_value, count(*) AS sets FROM backup_sets s
           WHERE NOT EXISTS (SELECT 1 FROM datasets d WHERE d.dataset = s.dataset)
           GROUP BY dataset)
SELECT v.dataset_value, v.sets,
       (SELECT min(d.dataset) FROM datasets d
        WHERE lower(trim(d.dataset)) = lower(trim(v.dataset_value))) AS matched_dataset
FROM v
"""

# Reference SQL (DuckDB): lsn ranges no log covers, per dataset.
LOG_CHAIN_GAPS_SQL = """
WITH ok AS (SELECT * FROM backup_sets WHERE finished_at IS NOT NULL),
logs AS (
  SELECT dataset, from_lsn, max(to_lsn) OVER (PARTITION BY dataset ORDER BY to_lsn, backup_id
                                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach_before
  FROM ok WHERE kind = 'LOG'),
first_full AS (
  SELECT dataset, to_lsn FROM ok WHERE kind = 'FULL'
  QUALIFY row_number() OVER (PARTITION BY dataset ORDER BY as_of_ts, backup_id) = 1),
reach AS (SELECT l.dataset, coalesce(l.reach_before, f.to_lsn) AS reach, l.from_lsn
          FROM logs l LEFT JOIN first_full f USING (dataset))
SELECT dataset, reach AS gap_from_lsn, from_lsn AS gap_to_lsn FROM reach WHERE from_lsn > reach
"""

# Reference SQL (DuckDB): longest stretch between successful sets and stretches over two hours.
LONGEST_BACKUP_GAPS_SQL = """
WITH ok AS (SELECT dataset, as_of_ts FROM backup_sets WHERE finished_at IS NOT NULL),
gaps AS (SELECT dataset, epoch_us(as_of_ts) - epoch_us(lag(as_of_ts) OVER (PARTITION BY dataset ORDER BY as_of_ts))
                AS gap_us FROM ok)
SELECT dataset, max(gap_us) / 1e6 AS max_gap_seconds, count(*) FILTER (WHERE gap_us > 7200000000) AS breaches
FROM gaps GROUP BY dataset HAVING count(*) >= 2
"""

# Reference SQL (DuckDB): successful sets slower than three times their dataset and kind's median.
SLOW_BACKUPS_SQL = """
WITH d AS (SELECT backup_id, dataset, kind,
                  (epoch_us(finished_at) - epoch_us(started_at)) / 1e6 AS duration_seconds
           FROM backup_sets WHERE finished_at IS NOT NULL),
m AS (SELECT *, median(duration_seconds) OVER (PARTITION BY dataset, kind) AS median_seconds FROM d)
SELECT backup_id, dataset, kind, duration_seconds, median_seconds FROM m
WHERE duration_seconds > 3 * median_seconds
"""

# Reference SQL (DuckDB): merged lsn ranges of each dataset's log sets with known bounds.
LOG_COVERAGE_SQL = """
WITH l AS (SELECT dataset, from_lsn, to_lsn FROM backup_sets WHERE finished_at IS NOT NULL AND kind = 'LOG'
           AND from_lsn <= to_lsn),
r AS (SELECT *, max(to_lsn) OVER (PARTITION BY dataset ORDER BY from_lsn, to_lsn
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach FROM l),
i AS (SELECT *, sum(CASE WHEN reach IS NULL OR from_lsn > reach THEN 1 ELSE 0 END)
                OVER (PARTITION BY dataset ORDER BY from_lsn, to_lsn ROWS UNBOUNDED PRECEDING) AS island FROM r)
SELECT dataset, min(from_lsn) AS cover_from_lsn, max(to_lsn) AS cover_to_lsn, count(*) AS segments
FROM i GROUP BY dataset, island
UNION ALL
SELECT dataset, NULL, to_lsn, count(*) FROM backup_sets
WHERE finished_at IS NOT NULL AND kind = 'LOG' AND (from_lsn <= to_lsn) IS NOT TRUE GROUP BY dataset, to_lsn
"""

# Reference SQL (DuckDB): tail logs and the regular logs whose lsn ranges they share.
TAIL_OVERLAPS_SQL = """
WITH l AS (SELECT * FROM backup_sets WHERE finished_at IS NOT NULL AND kind = 'LOG')
SELECT t.backup_id AS tail_id, n.backup_id AS neighbour_id, t.dataset,
       greatest(t.from_lsn, n.from_lsn) AS overlap_from, least(t.to_lsn, n.to_lsn) AS overlap_to
FROM l t JOIN l n ON t.dataset = n.dataset AND t.is_tail AND NOT n.is_tail
     AND greatest(t.from_lsn, n.from_lsn) < least(t.to_lsn, n.to_lsn)
"""

# Reference SQL (DuckDB): keep or delete per set so the last seven days stay restorable.
RETENTION_PLAN_SQL = """
WITH ok AS (SELECT * FROM backup_sets WHERE finished_at IS NOT NULL),
latest AS (SELECT dataset, max(as_of_ts) AS last FROM ok GROUP BY dataset),
fulls AS (SELECT f.*, l.last FROM ok f JOIN latest l USING (dataset) WHERE f.kind = 'FULL'),
older AS (SELECT dataset, started_at FROM fulls WHERE as_of_ts <= last - INTERVAL 7 DAY
          QUALIFY row_number() OVER (PARTITION BY dataset ORDER BY as_of_ts DESC, backup_id DESC) = 1),
earliest AS (SELECT dataset, started_at FROM fulls
             QUALIFY row_number() OVER (PARTITION BY dataset ORDER BY as_of_ts ASC NULLS FIRST, backup_id) = 1),
anchors AS (SELECT e.dataset, coalesce(o.started_at, e.started_at) AS anchor_start
            FROM earliest e LEFT JOIN older o USING (dataset))
SELECT s.backup_id, s.dataset,
       CASE WHEN s.finished_at IS NULL THEN 'delete'
            WHEN a.anchor_start IS NULL OR s.started_at >= a.anchor_start THEN 'keep'
            ELSE 'delete' END AS action
FROM backup_sets s LEFT JOIN anchors a ON a.dataset = s.dataset
"""


def missed_full_backups(spark: SparkSession, tables_dir: str, first: str = "2025-03-01", nights: int = 30) -> DataFrame:
    """Dates on which a registered dataset got no successful full backup, with the last good one before."""
    full = _sets(spark, tables_dir).filter((F.col("kind") == "FULL") & F.col("started_at").isNotNull())
    days = full.groupBy("dataset", F.to_date("started_at").alias("day")).agg(
        F.count(F.lit(1)).alias("attempts"), F.max("finished_at").alias("done_at"))
    day = F.explode(F.transform(F.sequence(F.lit(0), F.lit(nights - 1)), lambda k: F.date_add(F.lit(first).cast("date"), k))).alias("day")
    due = read_table(spark, tables_dir, "datasets").select("dataset").distinct().select("dataset", day).withColumn("due", F.lit(True))
    earlier = Window.partitionBy("dataset").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)  # one row per date
    return (due.join(days, ["dataset", "day"], "full_outer").withColumn("last_full_at", F.max("done_at").over(earlier))
            .filter(F.col("due") & F.col("done_at").isNull())
            .select("dataset", F.col("day").alias("missed_on"), F.coalesce("attempts", F.lit(0)).alias("attempts"), "last_full_at"))


# Reference SQL (DuckDB): each registered dataset's dates without a successful full backup.
NIGHTS_WITHOUT_BACKUP_SQL = """
WITH f AS (SELECT dataset, CAST(started_at AS DATE) AS day, finished_at FROM backup_sets WHERE kind = 'FULL'),
d AS (SELECT DISTINCT dataset, DATE '2025-03-01' + CAST(k AS INTEGER) AS day FROM datasets, range(30) t(k))
SELECT d.dataset, d.day AS missed_on, (SELECT count(*) FROM f WHERE f.dataset = d.dataset AND f.day = d.day) AS attempts,
       (SELECT max(finished_at) FROM f WHERE f.dataset = d.dataset AND f.day < d.day) AS last_full_at
FROM d WHERE NOT EXISTS (SELECT 1 FROM f WHERE f.dataset = d.dataset AND f.day = d.day AND f.finished_at IS NOT NULL)
"""

# Reference SQL (DuckDB): differentials without a successful full set at their start.
DIFFERENTIALS_WITHOUT_BASE_SQL = """
SELECT d.backup_id, d.dataset, d.from_lsn, CASE WHEN count(f.kind) > 0 THEN 'base_failed' ELSE 'base_missing' END AS reason
FROM (SELECT *, row_number() OVER () AS n FROM backup_sets WHERE kind = 'DIFF') d
LEFT JOIN backup_sets f ON f.kind = 'FULL' AND f.dataset = d.dataset AND f.to_lsn = d.from_lsn
GROUP BY d.n, d.backup_id, d.dataset, d.from_lsn HAVING count(f.finished_at) = 0
"""

# Reference SQL (DuckDB): lsn ranges with more than one LOG set.
REPEATED_SEGMENTS_SQL = """
SELECT dataset, from_lsn, to_lsn, count(*) AS copies, list_sort(list(backup_id)) AS backup_ids
FROM backup_sets WHERE kind = 'LOG' GROUP BY dataset, from_lsn, to_lsn HAVING count(*) > 1
"""
