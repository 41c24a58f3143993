"""Point-in-time replay, diffs and the skew-safe ordered scan against brute force."""

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from keepsake.operators.diff import (
    NegativeCopies, apply_keyed_diff, apply_keyless_diff, keyed_diff, keyless_diff,
)
from keepsake.operators.sequence import ordered_scan
from keepsake.operators.state import state_at

BASE_SCHEMA = "k bigint, v string, n array<int>"
LOG_SCHEMA = "_lsn bigint, _commit_ts timestamp_ntz, _op string, k bigint, v string, n array<int>"
T0 = dt.datetime(2025, 3, 1)


def _random_history(seed, keys=12, commits=40):
    """A base table and a valid change log made up for the test (one change per key per commit)."""
    rnd = random.Random(seed)
    live = {k: (f"b{k}", [k]) for k in range(keys) if rnd.random() < 0.6}
    base = [(k, v, n) for k, (v, n) in live.items()]
    log, state = [], dict(live)
    for lsn in range(1, commits + 1):
        ts = T0 + dt.timedelta(minutes=lsn // 2)          # two commits may share a time
        for k in rnd.sample(range(keys), rnd.randint(1, 4)):
            if k in state and rnd.random() < 0.3:
                log.append((lsn, ts, "D", k) + state.pop(k))
            else:
                row = (rnd.choice([None, "x", "X", "x "]), rnd.choice([None, [], [1, None]]))
                log.append((lsn, ts, "U" if k in state else "I", k) + row)
                state[k] = row
    return base, log


def _brute_state(base, log, cutoff):
    state = {r[0]: r[1:] for r in base}
    for lsn, ts, op, k, v, n in sorted(log):
        if cutoff is not None and ts > cutoff:
            continue
        if op == "D":
            state.pop(k, None)
        else:
            state[k] = (v, n)
    return sorted((k, v, n) for k, (v, n) in state.items())


def _rows(df):
    return sorted((r["k"], r["v"], list(r["n"]) if r["n"] is not None else None) for r in df.collect())


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_replay_to_any_cutoff_equals_commit_by_commit(spark, seed):
    base, log = _random_history(seed)
    b = spark.createDataFrame(base, BASE_SCHEMA)
    lg = spark.createDataFrame(log, LOG_SCHEMA)
    for cutoff in [T0, T0 + dt.timedelta(minutes=7), T0 + dt.timedelta(minutes=13, seconds=30), None]:
        want = [(k, v, list(n) if n is not None else None) for k, v, n in _brute_state(base, log, cutoff)]
        assert _rows(state_at(b, lg, ["k"], cutoff)) == want


def test_keyed_diff_round_trip(spark):
    base, log = _random_history(7)
    b = spark.createDataFrame(base, BASE_SCHEMA)
    cur = state_at(b, spark.createDataFrame(log, LOG_SCHEMA), ["k"], None)
    diff = keyed_diff(b, cur, ["k"])
    assert _rows(apply_keyed_diff(b, diff, ["k"])) == _rows(cur)
    assert keyed_diff(b, b, ["k"]).count() == 0


def test_keyless_diff_round_trip_and_refusal(spark):
    rows = [(1, "a"), (1, "a"), (2, None), (3, "IST-01 "), (3, "ist-01")]
    base = spark.createDataFrame(rows, "p int, w string")
    cur = spark.createDataFrame([(1, "a"), (2, None), (2, None), (4, "x")], "p int, w string")
    diff = keyless_diff(base, cur)
    got = sorted(tuple(r) for r in apply_keyless_diff(base, diff).collect())
    assert got == sorted(tuple(r) for r in cur.collect())
    too_much = spark.createDataFrame([(-3, 1, "a")], "_delta bigint, p int, w string")
    with pytest.raises(NegativeCopies):
        apply_keyless_diff(base, too_much)


@pytest.mark.parametrize("batch_rows", [10000, 37])
def test_ordered_scan_matches_window_functions_with_a_hot_key(spark, batch_rows):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch_rows))
    rnd = random.Random(5)
    rows = [(0 if rnd.random() < 0.5 else rnd.randint(1, 30), i, rnd.choice([None, rnd.randint(0, 100)]))
            for i in range(3000)]
    df = spark.createDataFrame(rows, "k int, o int, x int")
    got = ordered_scan(df, ["k"], ["o"], prev=["x"], next=["x"], max_before=["x"], last=["x"],
                       num_partitions=7)
    w = Window.partitionBy("k").orderBy("o")
    want = df.select("k", "o", "x",
                     F.lag("x").over(w).alias("prev_x"), F.lead("x").over(w).alias("next_x"),
                     F.max("x").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("max_before_x"),
                     F.last("x", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("last_x"))
    cols = ["k", "o", "x", "prev_x", "next_x", "max_before_x", "last_x"]
    try:
        assert sorted(tuple(r) for r in got.select(*cols).collect()) == sorted(tuple(r) for r in want.collect())
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
