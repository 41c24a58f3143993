"""Streaming jobs survive stops, restarts and redelivered files without loss or repeats."""

import datetime as dt
import os
import uuid

from pyspark.sql import functions as F

from keepsake.operators.state import state_at
from keepsake.streaming import changes as streams
from keepsake.streaming import intervals

SCHEMA = ("_lsn bigint, _commit_ts timestamp_ntz, _op string, k bigint, v string, "
          "_received_at timestamp_ntz")
T0 = dt.datetime(2025, 3, 1)


def _feed():
    """A small feed made up for the test: copies, an invalid op, a late row."""
    rows = []
    for lsn in range(1, 41):
        ts = T0 + dt.timedelta(minutes=7 * lsn)
        rows.append((lsn, ts, "U" if lsn > 3 else "I", lsn % 5, f"v{lsn}", ts + dt.timedelta(seconds=5)))
    rows.append((41, T0 + dt.timedelta(hours=5), "D", 2, "v37", T0 + dt.timedelta(hours=30)))  # late
    rows.append((42, T0 + dt.timedelta(hours=5, minutes=1), "UPD", 3, "bad", T0 + dt.timedelta(hours=5)))
    rows.append((43, T0 + dt.timedelta(hours=5, minutes=2), None, 3, "bad", T0 + dt.timedelta(hours=5)))
    return rows


def _write_files(spark, folder, chunks):
    for i, chunk in enumerate(chunks):
        spark.createDataFrame(chunk, SCHEMA).coalesce(1).write.parquet(f"{folder}/part{i:03d}")


def _setup(spark, label):
    root = f"{spark.conf.get('spark.keepsake.root')}/{label}-{uuid.uuid4().hex}"
    os.makedirs(f"{root}/in", exist_ok=True)
    return root


def test_archive_stream_restarts_without_loss_or_repeats(spark):
    rows = _feed()
    root = _setup(spark, "archive")
    schema = spark.createDataFrame([], SCHEMA).schema
    # First run: three files; the third repeats two rows of the first (redelivered copies).
    _write_files(spark, f"{root}/in/a", [rows[:15], rows[15:30], rows[:2]])
    streams.archive_stream(spark, f"{root}/in/*/*", schema, f"{root}/out", ["k"], f"{root}/ckpt", T0,
                           lateness_hours=2, max_files_per_trigger=1)
    # Second run after a stop: the rest arrives, and one more copy.
    _write_files(spark, f"{root}/in/b", [rows[30:], rows[20:21]])
    streams.archive_stream(spark, f"{root}/in/*/*", schema, f"{root}/out", ["k"], f"{root}/ckpt", T0,
                           lateness_hours=2, max_files_per_trigger=1)
    got = sorted(tuple(r) for r in streams.archived_changes(spark, f"{root}/out", schema).collect())
    want = sorted({r[:5] for r in rows if r[2] in ("I", "U", "D")})
    assert got == want
    quarantined = spark.read.parquet(f"{root}/out/quarantine").count()
    assert quarantined == 2
    # The newest receipt is 30 h in; with a 2 h bound every valid commit is complete.
    assert streams.registered_to_lsn(spark, f"{root}/out") == 41


def test_archive_stream_runs_on_an_interval_and_resumes(spark):
    rows = _feed()
    root = _setup(spark, "interval")
    schema = spark.createDataFrame([], SCHEMA).schema
    for name, part in (("a", rows[:20]), ("b", rows[18:])):  # two changes come twice
        _write_files(spark, f"{root}/in/{name}", [part])
        query = streams.archive_stream(spark, f"{root}/in/*/*", schema, f"{root}/out", ["k"], f"{root}/ckpt", T0,
                                       processing_time="1 second")
        assert query.isActive
        query.processAllAvailable()
        query.stop()
    got = sorted(tuple(r) for r in streams.archived_changes(spark, f"{root}/out", schema).collect())
    assert got == sorted({r[:5] for r in rows if r[2] in ("I", "U", "D")})


def test_replica_and_counts_streams_equal_batch_results(spark):
    rows = _feed()
    root = _setup(spark, "replica")
    schema = spark.createDataFrame([], SCHEMA).schema
    base = spark.createDataFrame([(0, "base0"), (9, "base9")], "k bigint, v string")
    # Files arrive out of commit order; the late delete sits in the first file.
    _write_files(spark, f"{root}/in/a", [rows[40:], rows[20:40], rows[:20], rows[5:6]])
    replica = streams.replica_stream(spark, base, f"{root}/in/*/*", schema, f"{root}/rep", ["k"],
                                     f"{root}/ckpt", max_files_per_trigger=1)
    log = spark.createDataFrame(rows, SCHEMA).filter(F.col("_op").isin("I", "U", "D")).drop("_received_at")
    want = sorted(tuple(r) for r in state_at(base, log, ["k"], None).collect())
    assert sorted(tuple(r) for r in replica.collect()) == want

    rates = streams.change_rate_stream(spark, f"{root}/in/*/*", schema, f"{root}/rate", ["k"],
                                       f"{root}/ckpt-rate", T0, max_files_per_trigger=2)
    assert rates.agg(F.sum("changes")).first()[0] == 41
    late = streams.late_change_stream(spark, f"{root}/in/*/*", schema, f"{root}/late", ["k"],
                                      f"{root}/ckpt-late", T0, max_files_per_trigger=2)
    assert late.agg(F.sum("late_changes")).first()[0] == 1


def test_replica_folds_deltas_into_bases_across_restarts(spark):
    rows = _feed()
    root = _setup(spark, "replica-fold")
    schema = spark.createDataFrame([], SCHEMA).schema
    base = spark.createDataFrame([(0, "base0"), (9, "base9")], "k bigint, v string")
    log = spark.createDataFrame(rows, SCHEMA).filter(F.col("_op").isin("I", "U", "D")).drop("_received_at")
    # First run: five out-of-order files with a redelivered copy, folded every two batches.
    _write_files(spark, f"{root}/in/a", [rows[40:], rows[30:40], rows[10:20], rows[12:14], rows[:5]])
    first = streams.replica_stream(spark, base, f"{root}/in/*/*", schema, f"{root}/rep", ["k"],
                                   f"{root}/ckpt", max_files_per_trigger=1, compact_every=2)
    seen = log.filter(F.col("_lsn").between(1, 5) | F.col("_lsn").between(11, 20)
                      | F.col("_lsn").between(31, 41))
    assert sorted(tuple(r) for r in first.collect()) == sorted(
        tuple(r) for r in state_at(base, seen, ["k"], None).collect())
    # Second run after a stop: the rest, then an old copy that must not roll keys back.
    _write_files(spark, f"{root}/in/b", [rows[20:30], rows[5:10], rows[:3]])
    replica = streams.replica_stream(spark, base, f"{root}/in/*/*", schema, f"{root}/rep", ["k"],
                                     f"{root}/ckpt", max_files_per_trigger=1, compact_every=2)
    assert os.path.isdir(f"{root}/rep/replica/base/v{4:010d}")
    want = sorted(tuple(r) for r in state_at(base, log, ["k"], None).collect())
    assert sorted(tuple(r) for r in replica.collect()) == want


def test_late_changes_hold_back_what_a_log_backup_recovers(spark):
    rows = [r for r in _feed() if r[0] != 41]
    late = [(12, rows[11][1], "U", 77, "late", T0 + dt.timedelta(hours=3, minutes=30)), (1, rows[0][1], "I", 78, "late", T0 + dt.timedelta(hours=2))]
    rows = sorted(rows + late, key=lambda r: r[-1])
    schema = spark.createDataFrame([], SCHEMA).schema
    hour = lambda t: -(-(t - T0) // dt.timedelta(hours=1))
    valid = [r for r in rows if r[2] in ("I", "U", "D")]
    want = []
    for h in sorted({hour(r[-1]) for r in valid}):
        missing = min((r[0] for r in valid if hour(r[-1]) > h), default=1 << 60)
        want.append((T0 + dt.timedelta(hours=h), sum(hour(r[-1]) == h for r in valid), max((r[0] for r in valid if r[0] < missing), default=None)))
    assert want[0][2] is None and want[-1][2] == 40
    for split in ([rows[:7], rows[7:20], rows[3:9], rows[20:]], [rows[30:], rows[:30]]):
        root = _setup(spark, "intervals")
        for i, part in enumerate(split):  # the stream stops after each part and starts again
            _write_files(spark, f"{root}/in/{i}", [part])
            intervals.interval_backup_stream(spark, f"{root}/in/*/*", schema, f"{root}/out", ["k"], f"{root}/ckpt", T0)
        assert sorted(map(tuple, intervals.recoverable_commits(spark, f"{root}/out", T0).collect())) == want
        saved = intervals.read_backup(spark, f"{root}/out", schema, 3).collect()
        assert sorted(map(tuple, saved)) == sorted(r[:-1] for r in valid if hour(r[-1]) == 3)


def test_status_totals_are_not_all_made_by_one_task(spark, written):
    root = f"{spark.conf.get('spark.keepsake.root')}/status-{uuid.uuid4().hex}"
    done = dt.datetime(2025, 3, 1, 2)
    sets = spark.createDataFrame([("a", "FULL", done), ("a", "LOG", None), ("b", "LOG", done)], "dataset string, kind string, finished_at timestamp_ntz")
    sets.write.parquet(f"{root}/in")
    got = streams.catalog_status_stream(spark, f"{root}/in", sets.schema, f"{root}/out", f"{root}/checkpoint")
    assert sorted(map(tuple, got.collect())) == [("a", done, None, None, 1), ("b", None, None, done, 1)]
    plans = [plan for path, plan in written.items() if path.startswith(f"{root}/out/status")]
    assert plans and not any("Coalesce" in plan for plan in plans)
