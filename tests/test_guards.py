"""Refusals: wrong differential base, misplaced segment, bad inserts, broken feeds, reused ids."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from keepsake.jobs.orders import FeedRuleViolation, SegmentMismatch, load_feed, merge_segment
from keepsake.jobs.records import insert_rows, open_identity_table
from keepsake.operators.diff import keyed_diff
from keepsake.operators.tables import ConstraintViolation
from keepsake.sources.catalog import ONLINE, BackupCatalog
from keepsake.sources.differentials import (
    DifferentialBaseMismatch, check_base, read_differential, write_differential,
)
from keepsake.sources.live import LiveTable
from keepsake.sources.tables import latest_version, write_version

T0 = dt.datetime(2025, 3, 1)


def _dir(spark, label):
    return f"{spark.conf.get('spark.keepsake.root')}/{label}-{uuid.uuid4().hex}"


def test_differential_refuses_another_base(spark):
    base = spark.createDataFrame([(1, "a"), (2, "b")], "k bigint, v string")
    other = spark.createDataFrame([(1, "a"), (2, "B")], "k bigint, v string")
    cur = spark.createDataFrame([(1, "a"), (3, "c")], "k bigint, v string")
    path = _dir(spark, "diff")
    write_differential(base, keyed_diff(base, cur, ["k"]), path)
    _, recorded = read_differential(spark, path)
    check_base(base, recorded)
    with pytest.raises(DifferentialBaseMismatch):
        check_base(other, recorded)
    with pytest.raises(DifferentialBaseMismatch):
        write_differential(other, keyed_diff(other, cur, ["k"]), _dir(spark, "diff"), expected_base=recorded)


def test_segment_must_start_at_the_tables_lsn(spark):
    table_dir = _dir(spark, "table")
    write_version(spark, spark.createDataFrame([(1, "a")], "order_id bigint, v string"), table_dir)
    seg = spark.createDataFrame([(6, T0, "U", 1, "b")],
                                "_lsn bigint, _commit_ts timestamp_ntz, _op string, order_id bigint, v string")
    with pytest.raises(SegmentMismatch):
        merge_segment(spark, table_dir, 5, seg, 3)
    once = merge_segment(spark, table_dir, 5, seg, 5)
    twice = merge_segment(spark, table_dir, 5, seg, 5)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect())) == [(1, "b")]


def _recovery(spark):
    cat = BackupCatalog.create(spark, _dir(spark, "catalog"))
    cat.set_state("db", ONLINE, change_capture=True)
    rows = spark.createDataFrame([(i, f"row {i}", T0, 1) for i in range(1, 6)],
                                 "id bigint, data string, created_at timestamp_ntz, batch_id bigint")
    return open_identity_table(LiveTable(spark, _dir(spark, "vital"), "db", cat), rows)


def test_deleted_ids_are_not_reused(spark):
    live = _recovery(spark)
    live.delete_where(F.col("id") == 5, T0)
    out = insert_rows(live, ["new"], T0 + dt.timedelta(hours=1))
    assert out.filter(F.col("data") == "new").first()["id"] == 6
    assert live.log().filter(F.col("_op") == "I").count() == 1


def test_insert_with_too_long_data_writes_nothing(spark):
    live = _recovery(spark)
    before = latest_version(spark, live.data_dir)
    with pytest.raises(ConstraintViolation):
        insert_rows(live, ["ok", "ğ" * 101], T0)    # 101 characters, made up for the test
    assert latest_version(spark, live.data_dir) == before


def test_feed_with_falling_commit_time_is_not_loaded(spark):
    schema = ("_lsn bigint, _commit_ts timestamp_ntz, _op string, order_id bigint, v string, "
              "_received_at timestamp_ntz")
    feed = spark.createDataFrame([(1, T0 + dt.timedelta(hours=2), "I", 1, "a", T0 + dt.timedelta(hours=2)),
                                  (2, T0 + dt.timedelta(hours=1), "U", 1, "b", T0 + dt.timedelta(hours=2))],
                                 schema)
    dest = _dir(spark, "log")
    with pytest.raises(FeedRuleViolation):
        load_feed(feed, dest)
    good = feed.filter(F.col("_lsn") == 1)
    assert load_feed(good, dest).count() == 1
