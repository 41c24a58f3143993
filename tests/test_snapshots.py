"""Digests, snapshots, verification and restores on small rows built here."""

import datetime as dt
import os
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from keepsake.functions.digest import count_and_digest
from keepsake.sources.catalog import ONLINE, RESTORING, BackupCatalog, DatasetRestoring
from keepsake.sources.snapshots import (
    TargetExists, read_snapshot, restore_snapshot, verify_snapshot, write_snapshot,
)
from keepsake.operators.diff import multiset_compare

SCHEMA = ("id bigint, name string, price decimal(10,2), at timestamp_ntz, "
          "tags array<string>, addr struct<city:string,zip:string>, attrs map<string,string>")
T0 = dt.datetime(2025, 3, 1, 12, 0, 0)
ROWS = [
    (1, "a", Decimal("1.50"), T0, ["x", "y"], ("İstanbul", "34000"), {"k": "v", "z": None}),
    (2, None, None, None, None, None, None),
    (2, None, None, None, None, None, None),          # a repeated row counts twice
    (3, "", Decimal("0.00"), T0, [], (None, None), {}),
    (4, "b", Decimal("-2.25"), T0, [None], ("ankara ", None), {"a": "1"}),
]


def _scratch(spark, label):
    return f"{spark.conf.get('spark.keepsake.root')}/{label}-{uuid.uuid4().hex}"


def _digest(spark, rows):
    return count_and_digest(spark.createDataFrame(rows, SCHEMA)).first()


def test_digest_ignores_order_and_layout(spark):
    a = _digest(spark, ROWS)
    b = count_and_digest(spark.createDataFrame(list(reversed(ROWS)), SCHEMA).repartition(3)).first()
    assert (a["row_count"], a["digest"]) == (b["row_count"], b["digest"]) == (5, a["digest"])


def test_digest_of_empty_table_is_zero(spark):
    assert _digest(spark, [])["digest"] == 0


@pytest.mark.parametrize("change", [
    lambda r: r[:1] + ("",) + r[2:],                                   # NULL name becomes ''
    lambda r: r[:3] + (r[3] + dt.timedelta(microseconds=1),) + r[4:],  # one microsecond
    lambda r: r[:4] + (list(reversed(r[4])),) + r[5:],                 # swapped array values
    lambda r: r[:5] + ((r[5][1], r[5][0]),) + r[6:],                   # swapped struct fields
])
def test_digest_sees_small_changes(spark, change):
    base = [ROWS[0]]
    changed = [change(ROWS[0]) if ROWS[0][1] is not None else ROWS[0]]
    if ROWS[0][1] is not None and changed == base:
        pytest.skip("change is a no-op for this row")
    assert _digest(spark, base)["digest"] != _digest(spark, changed)["digest"]


def test_null_against_empty_string_changes_digest(spark):
    assert _digest(spark, [ROWS[1]])["digest"] != _digest(spark, [ROWS[1][:1] + ("",) + ROWS[1][2:]])["digest"]


def test_digest_counts_map_entries_in_any_order(spark):
    a = spark.createDataFrame([(1, {"a": "1", "b": "2"})], "id int, m map<string,string>")
    b = spark.createDataFrame([(1, {"b": "2", "a": "1"})], "id int, m map<string,string>")
    assert count_and_digest(a).first()["digest"] == count_and_digest(b).first()["digest"]


def test_snapshot_round_trip_verify_and_damage(spark):
    src = spark.createDataFrame(ROWS, SCHEMA)
    other = spark.range(10).withColumn("v", F.col("id") * 2)
    path = _scratch(spark, "snap")
    manifest = {r["table_name"]: r for r in write_snapshot(spark, {"t": src, "u": other}, path).collect()}
    assert manifest["t"]["row_count"] == 5 and manifest["t"]["column_count"] == 7
    with pytest.raises(FileExistsError):
        write_snapshot(spark, {"t": src}, path)

    tables = read_snapshot(spark, path)
    assert tables["t"].schema.simpleString() == src.schema.simpleString()
    cmp = multiset_compare(src, tables["t"]).first()
    assert (cmp["matching"], cmp["missing"], cmp["extra"]) == (5, 0, 0)
    assert all(r["ok"] for r in verify_snapshot(spark, path).collect())

    # Damage the copy of "u" by adding a file with one extra row (made up for the test).
    spark.range(1).withColumn("v", F.lit(7).cast("bigint")).write.mode("append").parquet(f"{path}/tables/u")
    verdict = {r["table_name"]: r for r in verify_snapshot(spark, path).collect()}
    assert verdict["t"]["ok"] and not verdict["u"]["ok"]
    assert verdict["u"]["actual_rows"] == 11 and verdict["u"]["reason"]


def test_unreadable_copy_is_a_failed_row(spark):
    path = _scratch(spark, "snap")
    write_snapshot(spark, {"t": spark.range(5)}, path)
    folder = f"{path}/tables/t"
    part = [n for n in os.listdir(folder) if n.endswith(".parquet")][0]
    with open(os.path.join(folder, part), "wb") as fh:
        fh.write(b"not parquet")                       # deliberately corrupted for the test
    row = verify_snapshot(spark, path).first()
    assert row["ok"] is False and row["actual_rows"] is None and row["reason"].startswith("unreadable")


def test_restore_refuses_existing_target_and_unpublished_writes_nothing(spark):
    src = spark.createDataFrame(ROWS, SCHEMA)
    path = _scratch(spark, "snap")
    write_snapshot(spark, {"t": src}, path)
    target = _scratch(spark, "target")
    lazy = restore_snapshot(spark, path, {"t": target}, publish=False)
    assert lazy["t"].count() == 5 and not os.path.exists(target)
    restore_snapshot(spark, path, {"t": target})
    before = sorted(os.listdir(target))
    with pytest.raises(TargetExists):
        restore_snapshot(spark, path, {"t": target})
    assert sorted(os.listdir(target)) == before
    restored = restore_snapshot(spark, path, {"t": target}, replace=True)
    assert restored["t"].count() == 5


def test_catalog_state_blocks_writes_while_restoring(spark):
    cat = BackupCatalog.create(spark, _scratch(spark, "catalog"))
    cat.set_state("db", RESTORING)
    with pytest.raises(DatasetRestoring):
        cat.require_writable("db")
    cat.set_state("db", ONLINE)
    cat.require_writable("db")
