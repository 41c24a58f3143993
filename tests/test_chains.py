"""Restores from archived sets, on a small order history made up for the test."""

import datetime as dt
import random
import uuid

import pytest
from pyspark.sql import functions as F

from keepsake.jobs import chains
from keepsake.jobs.orders import KEY, ORDERS_DATASET
from keepsake.plans.chain import plan_chains, walk_chain
from keepsake.session import rename
from keepsake.sources.catalog import SETS_SCHEMA
from keepsake.sources.segments import SegmentDamaged

ROW = "order_id bigint, status string"
START = dt.datetime(2025, 3, 1)
# Commit number, day, operation, key, status.  Commit 6 is the accident.
CHANGES = [(1, 2, "U", 1, "paid"), (2, 3, "I", 4, "new"), (3, 10, "D", 2, "new"), (4, 16, "U", 4, "sent"), (5, 20, "I", 5, "new"),
           *[(6, 25, "D", k, "x") for k in (1, 3, 4, 5)]]


def _state(day):
    rows = {1: "new", 2: "new", 3: None}
    for _, on, op, key, status in CHANGES:
        if on <= day:
            rows.pop(key, None)
            if op != "D":
                rows[key] = status
    return sorted(rows.items())


@pytest.fixture(scope="module")
def archived(spark):
    root = f"{spark.conf.get('spark.keepsake.root')}/chains-{uuid.uuid4().hex}"
    spark.createDataFrame([(1, "new"), (2, "new"), (3, None)], ROW).write.parquet(f"{root}/in/order_rows.parquet")
    feed = [(n, START + dt.timedelta(days=d), op, k, s, START + dt.timedelta(days=d)) for n, d, op, k, s in CHANGES]
    feed += [feed[1], (9, START, "?", 1, "bad", START)]  # a redelivered change and a broken one
    spark.createDataFrame(feed, f"_lsn bigint, _commit_ts timestamp_ntz, _op string, {ROW}, _received_at timestamp_ntz").write.parquet(f"{root}/in/order_changes.parquet")
    return root, chains.archive_orders(spark, f"{root}/in", f"{root}/run", "2025-03-15 00:00:00")


def _at(day):
    return START + dt.timedelta(days=day, hours=1)


@pytest.mark.parametrize("day", [1, 15, 26])
def test_a_chain_rebuilds_the_table_at_any_moment(spark, archived, day):
    _, catalog = archived
    chain = chains.chain_sets(catalog, ORDERS_DATASET, _at(day))
    assert [s["kind"] for s in chain[:2]] == (["FULL", "DIFF"] if day >= 14 else ["FULL", "LOG"])
    assert sorted(map(tuple, chains.read_chain(spark, chain, "order_rows", KEY, _at(day)).collect())) == _state(day)


def test_a_second_restore_does_not_repeat_the_accident(spark, archived):
    root, catalog = archived
    later = dt.datetime(2025, 4, 2)
    with pytest.raises(chains.ChainIncomplete):
        chains.chain_sets(catalog, ORDERS_DATASET, later)
    for i, stop in enumerate((_at(24), later)):
        got = chains.restore_from_sets(spark, catalog, ORDERS_DATASET, "order_rows", KEY, stop, f"{root}/restored", f"{root}/full-{i}", later)
        assert sorted(map(tuple, got.collect())) == _state(24)
    assert catalog.state_of(ORDERS_DATASET) == "ONLINE"
    # The old chain is still restorable up to the fork, and what was undone isn't.
    old = chains.chain_sets(catalog, ORDERS_DATASET, _at(15))
    assert sorted(map(tuple, chains.read_chain(spark, old, "order_rows", KEY, _at(15)).collect())) == _state(15)
    with pytest.raises(chains.ChainIncomplete, match="undone"):
        chains.chain_sets(catalog, ORDERS_DATASET, _at(26))
    new = chains.chain_sets(catalog, ORDERS_DATASET, later)
    with pytest.raises(chains.ForeignSegment):
        chains.check_chain(catalog, ORDERS_DATASET, [*new, old[-1]])
    assert catalog.sets().filter(F.col("kind") == "FULL").count() == 3


def test_a_lost_segment_stops_the_restore(spark, archived):
    """A commit's rows are taken out of the archive behind the catalog's back."""
    root, catalog = archived
    chain = chains.chain_sets(catalog, ORDERS_DATASET, _at(10))
    log = next(s["path"] for s in chain if s["kind"] == "LOG")
    aside = f"{root}/lost-{uuid.uuid4().hex}"
    spark.read.parquet(f"{log}/data").where("_lsn != 3").write.parquet(aside)
    rename(spark, f"{log}/data", f"{aside}-data")
    rename(spark, aside, f"{log}/data")
    try:
        with pytest.raises(SegmentDamaged):
            chains.read_chain(spark, chain, "order_rows", KEY, _at(10))
        assert sorted(map(tuple, chains.read_chain(spark, chain[:1], "order_rows", KEY, START).collect())) == _state(0)
    finally:
        rename(spark, f"{log}/data", aside)
        rename(spark, f"{aside}-data", f"{log}/data")


def test_one_chain_follows_the_rules_for_many(spark):
    """Sets with equal times, gaps, failures and overlaps, drawn at random."""
    rng = random.Random(6)
    made, at = [], lambda h: START + dt.timedelta(hours=h)
    for k in range(150):
        kind, low = rng.choice(["FULL", "DIFF", "LOG", "LOG", "LOG"]), rng.randrange(30)
        done = None if rng.random() < 0.1 else at(low)
        to_lsn = low + rng.randrange(4)
        made.append((k, "d", kind, "n", at(low), done, done and at(to_lsn), None if kind == "FULL" else low, to_lsn, False, 1, 1))
    sets = spark.createDataFrame(made, SETS_SCHEMA)
    stops = [at(h / 2) for h in range(0, 70, 7)]
    targets = spark.createDataFrame([(k, "d", s) for k, s in enumerate(stops)], "target_id bigint, dataset string, stop timestamp_ntz")
    want = {}
    for r in plan_chains(sets, targets).orderBy("target_id", "step").collect():
        want.setdefault(r["target_id"], ([], r["complete"]))[0].append(r["backup_id"])
    for k, stop in enumerate(stops):
        chain, complete = walk_chain(sets, stop)
        assert ([s["backup_id"] for s in chain], complete) == want.get(k, ([], False))
