"""Version publishing, log chains, digests and segment checks on small rows made up for each test."""

import datetime as dt
import uuid
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from keepsake.functions.digest import count_and_digest
from keepsake.jobs.backups import format_media, replace_backup
from keepsake.jobs.catalog import log_chain_resolve
from keepsake.operators.sequence import ordered_scan
from keepsake.plans.ranges import choose_bin_width, explode_bins
from keepsake.sources import tables
from keepsake.sources.catalog import SETS_SCHEMA, BackupCatalog
from keepsake.sources.segments import SegmentDamaged, read_range, verify_segments, write_segments

T0 = dt.datetime(2025, 3, 1)


def _dir(spark, label):
    return f"{spark.conf.get('spark.keepsake.root')}/{label}-{uuid.uuid4().hex}"


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_a_failed_write_does_not_block_the_next(spark):
    table = _dir(spark, "table")
    with pytest.raises(Exception):
        tables.write_version(spark, spark.sql("SELECT raise_error('made up') AS v"), table)
    assert tables.latest_version(spark, table) is None
    assert tables.write_version(spark, spark.range(2), table) == 0
    assert _rows(tables.read_version(spark, table)) == [(0,), (1,)]


def test_of_two_writers_one_fails_and_no_rows_are_lost(spark, monkeypatch):
    table = _dir(spark, "table")
    tables.write_version(spark, spark.range(2), table)
    with monkeypatch.context() as stale:
        stale.setattr(tables, "versions", lambda *_: [])
        with pytest.raises(RuntimeError, match="another writer"):
            tables.write_version(spark, spark.range(9), table)
    assert _rows(tables.read_version(spark, table)) == [(0,), (1,)]


def _set(backup_id, dataset, kind, from_lsn, to_lsn, media_id=1):
    row = {"backup_id": backup_id, "dataset": dataset, "kind": kind, "name": "n", "started_at": T0, "finished_at": T0, "as_of_ts": T0,
           "from_lsn": from_lsn, "to_lsn": to_lsn, "is_tail": False, "size_bytes": 1, "media_id": media_id}
    return tuple(row[c] for c in SETS_SCHEMA.fieldNames())


def test_chains_through_empty_logs_end_and_loops_give_nulls(spark):
    made = [_set(1, "a", "FULL", None, 10), _set(2, "a", "LOG", 10, 20), _set(5, "a", "LOG", 20, 30), _set(6, "a", "LOG", 30, 40)]
    made += [_set(k, "a", "LOG", 20, 20) for k in (3, 4)]
    made += [_set(7, "b", "LOG", 5, 5), _set(8, "b", "LOG", 5, 5), _set(9, "b", "LOG", 5, 9)]
    folder = _dir(spark, "input")
    spark.createDataFrame(made, SETS_SCHEMA).write.parquet(f"{folder}/backup_sets.parquet")
    got = {r[0]: tuple(r[1:]) for r in log_chain_resolve(spark, folder).collect()}
    assert got == {2: (1, 2, 1), 3: (2, 2, 1), 4: (2, 2, 1), 5: (2, 2, 1), 6: (3, 2, 1), **dict.fromkeys((7, 8, 9), (None, None, None))}


def test_a_replacing_backup_keeps_sets_on_other_or_no_media(spark):
    catalog = BackupCatalog.create(spark, _dir(spark, "catalog"), backup_sets=spark.createDataFrame(
        [_set(1, "d", "FULL", None, 5, 0), _set(2, "d", "LOG", 5, 6, 3), _set(3, "d", "LOG", 6, 7, None)], SETS_SCHEMA))
    media = _dir(spark, "media")
    for _ in range(2):  # a rerun changes nothing
        done = replace_backup(spark, {"t": spark.range(4)}, catalog, "d", 0, "night", media, clock=T0)
        assert _rows(done.select("table_name", "rows", "retired")) == [("t", 4, 1)]
        assert _rows(catalog.sets().select("backup_id")) == [(2,), (3,), (4,)]


def test_digests_see_values_that_move_between_arrays(spark):
    schema = "a array<int>, b array<int>, m map<string,int>"
    one, two = (count_and_digest(spark.createDataFrame([r], schema)).first()["digest"] for r in (([0], [], {}), ([], [0], {})))
    assert one != two


def test_ordered_scan_keeps_large_numbers_and_runs_no_python(spark):
    big = 9007199254740993
    made = [("hot", i, None if i % 3 else big + i) for i in range(300)] + [(None, 1, big), ("z", 1, None), ("z", 2, big)]
    df = spark.createDataFrame(made, "k string, o int, v bigint").repartition(5)
    got = ordered_scan(df, ["k"], ["o"], prev=["v"], next=["v"], max_before=["v"], last=["v"], num_partitions=6)
    want = []
    for k in ("hot", None, "z"):
        own = [(o, v) for key, o, v in made if key == k]
        for i, (o, v) in enumerate(own):
            known = [x for _, x in own[: i + 1] if x is not None]
            earlier = [x for _, x in own[:i] if x is not None]
            want.append((k, o, v, own[i - 1][1] if i else None, own[i + 1][1] if i + 1 < len(own) else None,
                         max(earlier, default=None), known[-1] if known else None))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)
    assert "Python" not in got._jdf.queryExecution().executedPlan().toString()


def test_a_very_long_range_touches_few_bins(spark):
    ranges = spark.createDataFrame([(i, i + 1) for i in range(99)] + [(0, 10**12)], "lo bigint, hi bigint")
    assert explode_bins(ranges, "lo", "hi", choose_bin_width(ranges, "lo", "hi")).count() <= 3 * 100


def test_damaged_and_misplaced_segments_are_found(spark):
    log = spark.createDataFrame([(i, T0 + dt.timedelta(minutes=20 * i), "I", i, "x" * 50 + str(i)) for i in range(1, 10)],
                                "_lsn bigint, _commit_ts timestamp_ntz, _op string, order_id bigint, note string")
    path = _dir(spark, "segments")
    write_segments(log, path, "2025-03-01 00:00:00", 3600, 3, num_partitions=3)
    assert [(r.expected_rows, r.actual_rows, r.ok) for r in verify_segments(spark, path, log).orderBy("segment_end").collect()] == [(3, 3, True)] * 3
    twice = log.unionByName(log.where("_lsn = 5"))  # a redelivered change counts once
    assert [r.expected_rows for r in verify_segments(spark, path, twice).collect()] == [3, 3, 3]
    other = log.withColumn("note", F.when(F.col("_lsn") == 5, "other").otherwise(F.col("note")))
    assert [r.reason for r in verify_segments(spark, path, other).orderBy("segment_end").collect()] == [None, "content", None]
    (name,) = (r.file for r in spark.read.parquet(f"{path}/files").where("segment = 2").collect())
    data = Path(path.removeprefix("file:"), "data", name)
    raw = bytearray(data.read_bytes())
    raw[4:200] = bytes(196)  # deliberately damaged pages; the footer stays whole
    data.write_bytes(raw)
    for crc in data.parent.glob(".*.crc"):
        crc.unlink()
    got = [(r.actual_rows, r.reason) for r in verify_segments(spark, path, log).orderBy("segment_end").collect()]
    assert got == [(3, None), (None, "unreadable"), (3, None)]
    data.unlink()
    got = [(r.actual_rows, r.reason) for r in verify_segments(spark, path, log).orderBy("segment_end").collect()]
    assert got == [(3, None), (None, "unreadable"), (3, None)]
    assert read_range(spark, path, log.schema, 6, 9).count() == 3
    with pytest.raises(SegmentDamaged, match="02:00"):
        read_range(spark, path, log.schema, 0, 6)
    with pytest.raises(Exception, match="outside the 2 segments"):
        write_segments(log, _dir(spark, "segments"), "2025-03-01 00:00:00", 3600, 2)


def test_a_failed_copy_formats_no_media(spark):
    catalog = BackupCatalog.create(spark, _dir(spark, "catalog"), spark.createDataFrame([_set(1, "a", "FULL", None, 4, 0), _set(2, "b", "LOG", 4, 9, 0), _set(3, "a", "LOG", 4, 9, 5)], SETS_SCHEMA))
    catalog.add_media("old", "somewhere")
    state = lambda: (_rows(catalog.sets().select("backup_id", "media_id")), _rows(catalog.media()))
    before = state()
    with pytest.raises(Exception, match="made up"):
        format_media(spark, {"t": spark.sql("SELECT raise_error('made up') AS v")}, catalog, "a", 0, "new", _dir(spark, "copy"), T0)
    assert state() == before == ([(1, 0), (2, 0), (3, 5)], [(0, "old", "somewhere")])
    dest = _dir(spark, "copy")
    assert format_media(spark, {"t": spark.range(3)}, catalog, "a", 0, "new", dest, T0) == 4
    assert state() == ([(3, 5), (4, 0)], [(0, "new", dest)])
