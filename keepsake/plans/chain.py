"""Restore planning: which backup sets rebuild a dataset at a moment.

For a target ``(dataset, stop)`` and the *successful* sets of the catalog
(``finished_at`` not NULL) the chain is:

1. the FULL with the latest ``as_of_ts <= stop`` (ties: highest id);
2. optionally the DIFF based on it (``from_lsn`` = the FULL's ``to_lsn``)
   with the latest ``as_of_ts <= stop`` (ties: highest id);
3. log segments: from the lsn ``p`` reached so far, the LOG with
   ``from_lsn <= p < to_lsn`` and the smallest ``to_lsn`` (ties: lowest
   id), repeated from its ``to_lsn``, stopping after the first LOG with
   ``as_of_ts >= stop`` or when none fits.

The chain is *complete* when its last set has ``as_of_ts >= stop``.  A set
without ``as_of_ts`` is never picked as FULL or DIFF, and a LOG without
one does not end the walk.

Everything is distributed:

* steps 1 and 2 are as-of joins, done as a sorted scan (``ordered_scan``)
  over the union of sets and targets -- no pairing of every target with
  every set;
* the successor of every lsn position is found once with a binned range
  join (``ranges``);
* the log walk uses pointer doubling: jump tables for 1, 2, 4 ... steps,
  each level one self-join pinned with ``checkpoint()``, so a chain of n
  logs costs about log2(n) joins however long it is; the descent over the
  levels is one plan of log2(n) joins, pinned once.

A single restore reads the sets of one dataset since its FULL, a row each, and
follows the same rules in a plain walk (``walk_chain``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from keepsake.operators.sequence import ordered_scan
from keepsake.plans.ranges import choose_bin_width, points_in_intervals

SET_COLS = ["backup_id", "kind", "as_of_ts", "from_lsn", "to_lsn", "size_bytes"]


def successful(sets: DataFrame) -> DataFrame:
    return sets.filter(F.col("finished_at").isNotNull())


def _as_of_pick(sets: DataFrame, targets: DataFrame, keys: list[str], value_name: str,
                tie_cols: list[str]) -> DataFrame:
    """For each target row, the latest set of the same ``keys`` with ``as_of_ts <= stop``.

    Sets without a time never qualify.  Sets and targets are merged into
    one stream ordered by time; at equal
    times sets come first (the bound is inclusive), and among sets of equal
    time the preferred one comes last.  The forward-filled set value at a
    target row is the answer.
    """
    s = sets.filter(F.col("as_of_ts").isNotNull()).select(*keys, F.col("as_of_ts").alias("_t"), F.lit(0).alias("_side"),
                    *[F.col(c).alias(f"_tie{i}") for i, c in enumerate(tie_cols)],
                    F.lit(None).cast(targets.schema["target_id"].dataType).alias("_tid"),
                    F.struct(*[F.col(c) for c in SET_COLS]).alias("_v"))
    t = targets.select(*keys, F.col("stop").alias("_t"), F.lit(1).alias("_side"),
                       *[F.lit(None).cast(sets.schema[c].dataType).alias(f"_tie{i}") for i, c in enumerate(tie_cols)],
                       F.col("target_id").alias("_tid"),
                       F.lit(None).cast(s.schema["_v"].dataType).alias("_v"))
    order = ["_t", "_side"] + [f"_tie{i}" for i in range(len(tie_cols))] + ["_tid"]
    scanned = ordered_scan(s.unionByName(t), keys, order, last=["_v"])
    return (scanned.filter(F.col("_side") == 1)
            .select(F.col("_tid").alias("target_id"), F.col("last__v").alias(value_name)))


def successor_table(sets: DataFrame, positions: DataFrame) -> DataFrame:
    """Per ``(dataset, p)``: the LOG chosen from position ``p``, if any.

    ``positions`` has ``dataset`` and ``p``.  Output: ``dataset, p`` and
    struct ``log`` with the chosen set's columns.
    """
    logs = successful(sets).filter(F.col("kind") == "LOG").select(
        "dataset", F.col("from_lsn").alias("_lo"), (F.col("to_lsn") - 1).alias("_hi"),
        F.struct(*[F.col(c) for c in SET_COLS]).alias("log"))
    width = choose_bin_width(logs, "_lo", "_hi")
    pairs = points_in_intervals(positions.select("dataset", "p").distinct(), "p", logs, "_lo", "_hi",
                                ["dataset"], width)
    return (pairs.groupBy("dataset", "p")
            .agg(F.min_by(F.col("log"), F.struct(F.col("log.to_lsn"), F.col("log.backup_id"))).alias("log")))


def walk_chain(sets: DataFrame, stop: dt.datetime) -> tuple[list[Row], bool]:
    """The chain for one dataset's ``sets`` and one moment, and whether it is complete.

    Rows of the sets since the chosen FULL reach the driver, which needs the chain's to name its files.
    """
    ok, at = successful(sets), F.lit(stop).cast("timestamp_ntz")
    full = ok.filter((F.col("kind") == "FULL") & (F.col("as_of_ts") <= at)).orderBy(F.desc("as_of_ts"), F.desc("backup_id")).first()
    if full is None:
        return [], False
    diffs = (F.col("kind") == "DIFF") & (F.col("from_lsn") == full["to_lsn"]) & (F.col("as_of_ts") <= at)
    later = ok.filter(diffs | ((F.col("kind") == "LOG") & (F.col("to_lsn") > full["to_lsn"]))).collect()
    chain = [full, *sorted((s for s in later if s["kind"] == "DIFF"), key=lambda s: (s["as_of_ts"], s["backup_id"]))[-1:]]
    logs = sorted((s for s in later if s["kind"] == "LOG" and s["from_lsn"] is not None), key=lambda s: (s["to_lsn"], s["backup_id"]))
    for s in logs:
        if s["from_lsn"] <= chain[-1]["to_lsn"] < s["to_lsn"]:
            chain.append(s)
            if s["as_of_ts"] is not None and s["as_of_ts"] >= stop:
                break
    return chain, chain[-1]["as_of_ts"] is not None and chain[-1]["as_of_ts"] >= stop


def _jump_levels(succ: DataFrame) -> list[DataFrame]:
    """Jump tables: level k maps ``(dataset, p)`` to the position 2^k logs on.

    Columns: ``dataset, p, q`` (position after the jump) and ``mx`` (largest
    ``as_of_ts`` among the logs jumped over).  Levels are checkpointed so
    each is computed once.
    """
    lvl = succ.select("dataset", "p", F.col("log.to_lsn").alias("q"), F.col("log.as_of_ts").alias("mx"))
    lvl = lvl.checkpoint(eager=True)
    levels = [lvl]
    while True:  # every log moves its position forward, so jumps run out
        a = levels[-1].alias("a")
        b = levels[-1].alias("b")
        nxt = (a.join(b, (F.col("a.dataset") == F.col("b.dataset")) & (F.col("a.q") == F.col("b.p")))
               .select(F.col("a.dataset").alias("dataset"), F.col("a.p").alias("p"), F.col("b.q").alias("q"),
                       F.greatest(F.col("a.mx"), F.col("b.mx")).alias("mx"))
               .checkpoint(eager=True))
        if nxt.limit(1).count() == 0:
            break
        levels.append(nxt)
    return levels


def plan_chains(sets: DataFrame, targets: DataFrame) -> DataFrame:
    """Restore chains for ``targets`` (``target_id, dataset, stop``).

    Output: one row per chosen set with ``target_id, step, backup_id, kind,
    as_of_ts, size_bytes, complete``.  Targets without a FULL by ``stop``
    give no rows.
    """
    ok = successful(sets)
    fulls = ok.filter(F.col("kind") == "FULL")
    diffs = ok.filter(F.col("kind") == "DIFF")

    full_pick = _as_of_pick(fulls, targets, ["dataset"], "full", ["backup_id"])
    t1 = targets.join(full_pick.filter(F.col("full").isNotNull()), "target_id")
    t1 = t1.withColumn("base_lsn", F.col("full.to_lsn"))
    diff_pick = _as_of_pick(diffs.withColumnRenamed("from_lsn", "base_lsn").withColumn("from_lsn", F.col("base_lsn")),
                            t1, ["dataset", "base_lsn"], "diff", ["backup_id"])
    t2 = (t1.join(diff_pick, "target_id", "left")
          .withColumn("p0", F.coalesce(F.col("diff.to_lsn"), F.col("full.to_lsn")))
          .checkpoint(eager=True))

    log_positions = ok.filter(F.col("kind") == "LOG").select("dataset", F.col("to_lsn").alias("p"))
    positions = log_positions.unionByName(t2.select("dataset", F.col("p0").alias("p")))
    succ = successor_table(sets, positions).checkpoint(eager=True)
    levels = _jump_levels(succ)

    # Greedy descent: take every jump whose logs all end before ``stop``.
    walk = t2.select("target_id", "dataset", "stop", F.col("p0").alias("pos"),
                     F.lit(0).cast("bigint").alias("taken"))
    for k in range(len(levels) - 1, -1, -1):
        lv = levels[k].alias("j")
        w = walk.alias("w")
        joined = w.join(lv, (F.col("w.dataset") == F.col("j.dataset")) & (F.col("w.pos") == F.col("j.p")), "left")
        # A log without a time never ends the walk: only ``as_of_ts >= stop`` does.
        jump = F.col("j.q").isNotNull() & (F.col("j.mx").isNull() | (F.col("j.mx") < F.col("w.stop")))
        walk = joined.select(
            F.col("w.target_id").alias("target_id"), F.col("w.dataset").alias("dataset"), F.col("w.stop").alias("stop"),
            F.when(jump, F.col("j.q")).otherwise(F.col("w.pos")).alias("pos"),
            (F.col("w.taken") + F.when(jump, F.lit(1 << k)).otherwise(F.lit(0))).alias("taken"))
    # The walk holds one row per target and its lineage is one join per
    # level, so it runs as one plan and is pinned once.
    walk = walk.checkpoint(eager=True)
    # One more log, if any, is the first at or after ``stop``.
    fin = (walk.join(succ.withColumnRenamed("p", "pos"), ["dataset", "pos"], "left")
           .select("target_id", "taken", F.col("log").isNotNull().alias("_more")))
    n_logs = (F.col("taken") + F.col("_more").cast("bigint")).alias("n_logs")
    meta = t2.join(fin, "target_id").select("target_id", "dataset", "stop", "full", "diff", "p0", n_logs)

    # Enumerate the log steps: position after i jumps, via the binary digits of i.
    steps = meta.filter(F.col("n_logs") > 0).select(
        "target_id", "dataset", "p0",
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("n_logs") - 1)).alias("i"))
    cur = steps.withColumn("pos", F.col("p0"))
    for k, lv in enumerate(levels):
        j = lv.alias("j")
        c = cur.alias("c")
        bit = (F.shiftright(F.col("c.i"), k) % 2) == 1
        cur = (c.join(j, bit & (F.col("c.dataset") == F.col("j.dataset")) & (F.col("c.pos") == F.col("j.p")), "left")
               .select(F.col("c.target_id").alias("target_id"), F.col("c.dataset").alias("dataset"),
                       F.col("c.p0").alias("p0"), F.col("c.i").alias("i"),
                       F.when(bit, F.col("j.q")).otherwise(F.col("c.pos")).alias("pos")))
    log_rows = (cur.join(succ.withColumnRenamed("p", "pos"), ["dataset", "pos"])
                .select("target_id", F.col("i"), F.col("log").alias("set")))

    has_diff = F.col("diff").isNotNull()
    first = meta.select("target_id", F.lit(-2).cast("bigint").alias("i"), F.col("full").alias("set"))
    second = meta.filter(has_diff).select("target_id", F.lit(-1).cast("bigint").alias("i"), F.col("diff").alias("set"))
    rows = first.unionByName(second).unionByName(log_rows)
    base_steps = meta.select("target_id", "stop", F.when(has_diff, 2).otherwise(1).alias("_nb"))
    rows = rows.join(base_steps, "target_id")
    step = F.when(F.col("i") == -2, 1).when(F.col("i") == -1, 2).otherwise(F.col("_nb") + F.col("i") + 1)
    rows = rows.select("target_id", step.cast("int").alias("step"), F.col("set.*"), "stop")
    last = rows.groupBy("target_id").agg(F.max_by("as_of_ts", "step").alias("_last_asof"))
    return (rows.join(last, "target_id")
            .withColumn("complete", F.coalesce(F.col("_last_asof") >= F.col("stop"), F.lit(False)))
            .select("target_id", "step", "backup_id", "kind", "as_of_ts", "size_bytes", "complete"))
