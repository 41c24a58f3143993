"""Whole archives compared with the log, on a small order history made up for the test."""

import datetime as dt
import random
import uuid

import pytest
from pyspark.sql import functions as F

from keepsake.jobs import archives, erasure, repairs, schedule
from keepsake.jobs.chains import archive_orders, chain_sets, read_chain
from keepsake.jobs.orders import ORDERS_DATASET, clean_log, live_orders, replay_log
from keepsake.operators.state import state_at
from keepsake.sources.catalog import BackupCatalog, DatasetRestoring

START = dt.datetime(2025, 3, 1)


@pytest.fixture(scope="module")
def history(spark):
    rng = random.Random(9)
    base = spark.createDataFrame([(k, "new", float(k)) for k in range(12)], "order_id bigint, status string, total double")
    feed = [(n, START + dt.timedelta(minutes=50 * n), rng.choice("IUUD"), rng.randrange(1 if n % 3 else 15), rng.choice(["a", "b", None]), float(n), START) for n in range(1, 90)]
    schema = "_lsn bigint, _commit_ts timestamp_ntz, _op string, order_id bigint, status string, total double, _received_at timestamp_ntz"
    cast = lambda df: df.withColumn("total", F.col("total").cast("decimal(14,2)"))
    return cast(base), cast(spark.createDataFrame([*feed, feed[4]], schema))


def test_replays_are_compared_after_each_hour(spark, history):
    base, feed = history
    log = clean_log(feed).withColumn("segment", F.expr("cast(ceil((_lsn * 50) / 60) as bigint)"))
    altered = log.withColumn("status", F.when(F.col("_lsn").between(30, 40), "wrong").otherwise(F.col("status")))
    got = {r["segment"]: tuple(r)[1:] for r in archives.compare_replays(base, altered, log, 80).collect()}
    changes = sorted((tuple(r) for r in altered.select("segment", "_lsn", "_op", "order_id", "status", "total").collect()), key=lambda r: r[1])
    right = {r["_lsn"]: r["status"] for r in log.collect()}
    for hour in range(1, 81):
        rows = {r["order_id"]: (r["total"], False) for r in base.collect()}
        for _, n, op, key, status, total in (c for c in changes if c[0] <= hour):
            rows.pop(key, None)
            if op != "D":
                rows[key] = (total, status != right[n])
        assert got[hour] == (len(rows), sum(t for t, _ in rows.values()), sum(d for _, d in rows.values()))
    assert any(d for _, _, d in got.values())


def test_an_altered_segment_fails_the_job(spark, history):
    base, feed = history
    log = clean_log(feed).withColumn("segment", F.expr("cast(ceil((_lsn * 50) / 60) as bigint)"))
    dest = f"{spark.conf.get('spark.keepsake.root')}/replays-{uuid.uuid4().hex}"
    archives.checked_replay(base, log, replay_log(feed), f"{dest}/whole")
    with pytest.raises(archives.ReplayDiffers):
        archives.checked_replay(base, log.where("_lsn not between 40 and 50"), replay_log(feed), f"{dest}/short")


def test_every_scheduled_set_rebuilds_its_moment(spark, history):
    base, feed = history
    log = clean_log(feed)
    root = f"{spark.conf.get('spark.keepsake.root')}/schedule-{uuid.uuid4().hex}"
    catalog = BackupCatalog.create(spark, f"{root}/catalog")
    sets = schedule.run_schedule(base, log, catalog, f"{root}/media").orderBy("as_of_ts").collect()
    assert len(sets) == 120 == catalog.sets().count()
    fulls = spark.read.parquet(f"{root}/media/full").collect()
    diffs = spark.read.parquet(f"{root}/media/diff").collect()
    for k in (0, 1, 2, 3, 4, 6, 11, 12, 119):
        at = schedule.FIRST_FULL + dt.timedelta(hours=6 * k)
        table = {r["order_id"]: (r["status"], r["total"]) for r in fulls if r["set_no"] == k - k % 4}
        own = [r for r in diffs if r["set_no"] == k]
        for r in own:
            assert (r["_op"] == "I") == (r["order_id"] not in table)
            table.pop(r["order_id"], None)
            if r["_op"] != "D":
                table[r["order_id"]] = (r["status"], r["total"])
        want = {r["order_id"]: (r["status"], r["total"]) for r in state_at(base, log, ["order_id"], at).collect()}
        assert table == want and sets[k]["row_count"] == (len(own) if k % 4 else len(want))


def test_full_sets_are_copied_without_a_shuffle(spark, history, written):
    base, feed = history
    root = f"{spark.conf.get('spark.keepsake.root')}/schedule-{uuid.uuid4().hex}"
    schedule.run_schedule(base, replay_log(feed), BackupCatalog.create(spark, f"{root}/catalog"), f"{root}/media")
    fulls = [plan for path, plan in written.items() if path.startswith(f"{root}/media/full")]
    assert fulls and not any("Exchange" in plan or "Sort" in plan for plan in fulls)


@pytest.fixture
def archived(spark, history):
    """The history with a customer, archived as a full set and hourly segments with a quarantine."""
    named = lambda df: df.withColumn("customer_code", F.when(F.col("order_id") % 4 == 1, "gone").otherwise("stays"))
    base, feed = map(named, history)
    feed = feed.unionByName(feed.where("_lsn = 7").withColumn("_op", F.lit("?")).withColumn("order_id", F.lit(2).cast("bigint")).withColumn("customer_code", F.lit("gone")))
    root = f"{spark.conf.get('spark.keepsake.root')}/erase-{uuid.uuid4().hex}"
    base.write.parquet(f"{root}/in/order_rows.parquet")
    feed.write.parquet(f"{root}/in/order_changes.parquet")
    catalog = archive_orders(spark, f"{root}/in", root)
    feed.where("_op = '?'").write.parquet(f"{root}/media/log/quarantine")
    return root, catalog, base, feed


def test_erased_orders_come_back_by_no_restore(spark, archived):
    root, catalog, base, feed = archived
    log, keys = clean_log(feed), erasure.orders_of("gone", base, feed)
    assert {r[0] for r in keys.collect()} == {1, 2, 5, 9, 13}  # 2 by a broken change alone
    first = erasure.erase_orders(catalog, keys, log, f"{root}/media/full", f"{root}/media/log", f"{root}/new").agg(F.sum("erased_rows"), F.sum("kept_rows")).first()
    again = erasure.erase_orders(catalog, keys, log, f"{root}/new/full", f"{root}/new/log", f"{root}/newer").agg(F.sum("erased_rows"), F.sum("kept_rows")).first()
    assert first[0] > 5 and tuple(again) == (0, first[1])
    assert spark.read.parquet(f"{root}/newer/log/quarantine").count() == 0
    stop = START + dt.timedelta(days=2)
    chain = chain_sets(catalog, ORDERS_DATASET, stop)
    assert {s["path"] for s in chain} == {f"{root}/newer/full", f"{root}/newer/log"}
    got = {r["order_id"] for r in read_chain(spark, chain, "order_rows", ["order_id"], stop).collect()}
    assert got == {r["order_id"] for r in state_at(base, log, ["order_id"], stop).collect()} - {1, 2, 5, 9, 13}


def test_sets_are_erased_where_they_lie(spark, archived, written):
    root, catalog, base, feed = archived
    erasure.erase_orders(catalog, erasure.orders_of("gone", base, feed), replay_log(feed), f"{root}/media/full", f"{root}/media/log", f"{root}/new")
    assert not any("partitioning(" in written[f"{root}/new/{copy}"] for copy in ("full/tables/order_rows", "log/data"))


def test_an_archive_is_shuffled_once(spark, archived, written):
    root, _, _, feed = archived
    archive_orders(spark, f"{root}/in", f"{root}/again", "2025-03-02 00:00:00")
    assert written[f"{root}/again/media/log/data"].count("partitioning(") == 1
    assert "first(" not in written[f"{root}/again/media/diff/rows"]  # copies of changes are harmless there
    assert spark.read.parquet(f"{root}/again/media/log/data").count() == clean_log(feed).count() < replay_log(feed).count()


def test_undoing_an_accident_carries_no_copies_apart(spark, archived, written):
    repairs.accident_undo_in_place(spark, f"{archived[0]}/in")
    rows = [plan for path, plan in written.items() if "/live/order_rows/" in path]
    assert rows and not any("first(" in plan for plan in rows)


def test_references_are_checked_by_keys_alone(spark, archived):
    """Moves refer to an order that is there, one that was deleted and one that never was."""
    root, _, base, feed = archived
    keys = lambda df: {r[0] for r in df.select("order_id").collect()}
    there = keys(state_at(base, replay_log(feed), ["order_id"]))
    gone = min(keys(base.unionByName(clean_log(feed).select(*base.columns))) - there)
    refs = [f"SO-{min(there)}", f"SO-{gone}", f"SO-{gone}", "SO-99", None]
    spark.createDataFrame([(START, r) for r in refs], "moved_at timestamp_ntz, ref string").write.parquet(f"{root}/in/stock_moves.parquet")
    found = repairs.restore_reference_check(spark, f"{root}/in", "2025-04-01 00:00:00")
    assert set(map(tuple, found.collect())) == {("SO-99", 1, "unknown"), (f"SO-{gone}", 2, "deleted")} and found.count() == 2
    assert "customer_code" not in found._jdf.queryExecution().executedPlan().toString()


def test_a_failed_erasure_leaves_the_old_sets(spark, archived, monkeypatch):
    root, catalog, base, feed = archived
    media = sorted(map(tuple, catalog.media().collect()))
    monkeypatch.setattr(erasure, "index_files", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        erasure.erase_orders(catalog, erasure.orders_of("gone", base, feed), clean_log(feed), f"{root}/media/full", f"{root}/media/log", f"{root}/new")
    assert sorted(map(tuple, catalog.media().collect())) == media
    assert chain_sets(catalog, ORDERS_DATASET, START + dt.timedelta(days=2))


def test_an_undone_accident_keeps_later_changes(spark):
    """Commit 5 deletes orders 1 to 3; order 2 comes back later by itself."""
    base = spark.createDataFrame([(k, "new") for k in range(1, 5)], "order_id bigint, status string")
    made = [(2, "U", 1, "paid"), (5, "D", 1, "paid"), (5, "D", 2, "new"), (5, "D", 3, "new"), (6, "I", 2, "again"), (7, "U", 4, "sent")]
    log = spark.createDataFrame([(n, START, op, k, s) for n, op, k, s in made], "_lsn bigint, _commit_ts timestamp_ntz, _op string, order_id bigint, status string")
    live = live_orders(spark, f"{spark.conf.get('spark.keepsake.root')}/undo-{uuid.uuid4().hex}", state_at(base, log, ["order_id"]))
    before = sorted(map(tuple, live.current().collect()))
    live.catalog.set_state(ORDERS_DATASET, "RESTORING")
    with pytest.raises(DatasetRestoring):
        repairs.undo_commit(live, base, log, 5, ["order_id"], START)
    assert sorted(map(tuple, live.current().collect())) == before == [(2, "again"), (4, "sent")]
    live.catalog.set_state(ORDERS_DATASET, "ONLINE")
    left = repairs.undo_commit(live, base, log, 5, ["order_id"], START)
    assert [tuple(r) for r in left.collect()] == [(2, 6)]
    assert sorted(map(tuple, live.current().collect())) == [(1, "paid"), (2, "again"), (3, "new"), (4, "sent")]
    assert sorted(tuple(r)[:4] for r in live.log().collect()) == [(8, START, "I", 1), (8, START, "I", 3)]
