"""Writes to a live table: the table and its log agree after every success and every failure.  Rows are made up."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from keepsake.jobs.orders import append_changes
from keepsake.operators.state import state_at
from keepsake.sources import live as live_module
from keepsake.sources.catalog import ONLINE, RESTORING, BackupCatalog, DatasetRestoring
from keepsake.sources.live import LiveTable
from keepsake.sources.tables import VersionConflict, latest_version, read_commit

T0 = dt.datetime(2025, 4, 1)
ROWS = [(1, "open", 7), (2, "open", None), (3, "open", 4), (4, None, 5), (5, "shipped", 6)]
SCHEMA = "id bigint, status string, clerk int"


@pytest.fixture
def table(spark):
    root = f"{spark.conf.get('spark.keepsake.root')}/live-{uuid.uuid4().hex}"
    catalog = BackupCatalog.create(spark, f"{root}/catalog")
    catalog.set_state("db", ONLINE, change_capture=True)
    return LiveTable(spark, f"{root}/t", "db", catalog).create(spark.createDataFrame(ROWS, SCHEMA))


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def agrees(spark, table):
    """Replaying the log on the first version gives the current table."""
    return rows(state_at(spark.createDataFrame(ROWS, SCHEMA), table.log(), ["id"])) == rows(table.current())


def test_an_update_logs_the_rows_that_it_changes(spark, table):
    assert table.update_where(F.col("status") == "open", {"clerk": F.lit(7)}, T0) == 1
    assert rows(table.current()) == rows(spark.createDataFrame([(1, "open", 7), (2, "open", 7), (3, "open", 7), (4, None, 5), (5, "shipped", 6)], SCHEMA))
    assert rows(table.log()) == [(1, T0, "U", 2, "open", 7), (1, T0, "U", 3, "open", 7)]
    table.delete_where(F.col("clerk") == 5, T0)
    table.insert(spark.createDataFrame([(9, "new", 1)], SCHEMA), T0)
    assert [r[0] for r in rows(table.log(after=1))] == [2, 3] and agrees(spark, table)


def test_an_insert_leaves_stored_rows_where_they_are(spark, table):
    before = read_commit(spark, table.data_dir, 0)["rows"]
    table.insert(spark.createDataFrame([(9, "new")], "id int, status string").withColumn("clerk", F.lit(None)), T0)
    assert read_commit(spark, table.data_dir, 1)["rows"][:-1] == before
    assert agrees(spark, table) and table.current().count() == 6


@pytest.mark.parametrize("step", ["write_rows", "publish_version"])
def test_a_failed_write_leaves_neither_rows_nor_changes(spark, table, monkeypatch, step):
    def fail(*args, **_):
        if step == "publish_version" or args[-1] == "changes":
            raise OSError("made up")
        return write(*args)

    write = live_module.write_rows
    with monkeypatch.context() as broken:
        broken.setattr(live_module, step, fail)
        for change in (lambda: table.delete_where(F.col("id") == 1, T0), lambda: table.update_where(F.lit(True), {"clerk": F.lit(0)}, T0)):
            with pytest.raises(OSError):
                change()
    assert rows(table.current()) == rows(spark.createDataFrame(ROWS, SCHEMA)) and rows(table.log()) == []
    assert table.next_lsn() == 1


def test_of_two_writers_with_one_commit_number_one_fails(spark, table, monkeypatch):
    start = table._begin()
    table.delete_where(F.col("id") == 1, T0, lsn=5)
    monkeypatch.setattr(table, "_begin", lambda: start)
    with pytest.raises(VersionConflict):
        table.delete_where(F.col("id") == 2, T0, lsn=5)
    assert rows(table.log()) == [(5, T0, "D", 1, "open", 7)] and agrees(spark, table)


def test_commit_numbers_rise_and_restoring_tables_take_no_writes(spark, table):
    table.delete_where(F.col("id") == 1, T0, lsn=5)
    with pytest.raises(ValueError, match="follow"):
        table.delete_where(F.col("id") == 2, T0, lsn=5)
    table.catalog.set_state("db", RESTORING)
    with pytest.raises(DatasetRestoring):
        table.update_where(F.lit(True), {"clerk": F.lit(0)}, T0)
    assert latest_version(spark, table.data_dir) == 1


def test_a_retried_commit_is_appended_once(spark):
    log = f"{spark.conf.get('spark.keepsake.root')}/log-{uuid.uuid4().hex}"
    changes = spark.createDataFrame([(1, "I", 4)], "_lsn bigint, _op string, id int")
    for _ in range(2):
        assert rows(append_changes(changes, log, 1)) == [(1, "I", 4)]
    append_changes(changes.withColumn("_lsn", F.lit(2).cast("bigint")), log, 2)
    assert spark.read.parquet(f"{log}/*").count() == 2
