"""Jobs over small made-up tables: declared tables, stamps, column drift, repeated registration, dataset restores."""

import datetime as dt

from keepsake.functions.digest import count_and_digest
from keepsake.jobs import backups, drills, orders, records
from keepsake.sources.catalog import BackupCatalog

T0 = dt.datetime(2025, 3, 1)
CHANGES = "_lsn bigint, _commit_ts timestamp_ntz, _op string, order_id bigint, note string, _received_at timestamp_ntz"


def save(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def test_an_absent_table_is_created_empty_outside_the_input_folder(spark, tmp_path):
    for _ in range(2):
        table = records.table_create_if_absent(spark, str(tmp_path))
        assert table.count() == 0
        assert [(f.name, f.dataType) for f in table.schema] == [(f.name, f.dataType) for f in records.SCHEMA]
    assert not list(tmp_path.iterdir())


def test_an_existing_table_is_left_as_it_is(spark, tmp_path):
    rows = [(1, "a", T0, 1), (1, "b", None, 2)]
    save(spark, tmp_path, "vital_records", rows, records.SCHEMA)
    assert sorted(map(tuple, records.table_create_if_absent(spark, str(tmp_path)).collect())) == rows


def test_all_rows_get_one_time_of_the_query(spark, tmp_path):
    save(spark, tmp_path, "order_rows", [(k, "x") for k in range(50)], "order_id bigint, note string")
    now = lambda: dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    start = now()
    stamps = {r.stamped_at for r in records.current_time_job(spark, str(tmp_path)).collect()}
    assert len(stamps) == 1 and start <= stamps.pop() <= now()


def test_columns_that_drifted_are_reported(spark, tmp_path):
    save(spark, tmp_path, "order_rows", [(1, 5, "x")], "order_id bigint, total int, old string")
    save(spark, tmp_path, "order_changes", [(1, T0, "I", 1, "5", 2, T0)], CHANGES.replace("note string", "total string, new int"))
    found = {tuple(r) for r in orders.schema_drift_check(spark, str(tmp_path)).collect()}
    assert found == {("order_id", "bigint", "bigint", True), ("total", "int", "string", False), ("old", "string", None, False), ("new", None, "int", False)}


def test_registering_segments_again_appends_nothing(spark, tmp_path):
    catalog = BackupCatalog.create(spark, str(tmp_path / "catalog"))
    index = lambda hours: spark.createDataFrame([(T0 + dt.timedelta(hours=k), k, k + 1) for k in range(hours)], "segment_end timestamp_ntz, from_lsn bigint, to_lsn bigint")
    first = orders.register_segments(catalog, index(3), "db", "archive")
    assert orders.register_segments(catalog, index(3), "db", "archive").count() == 0
    later = orders.register_segments(catalog, index(5), "db", "archive").collect()
    assert [r.from_lsn for r in sorted(later)] == [3, 4]
    assert min(r.backup_id for r in later) > max(r.backup_id for r in first.collect())
    assert catalog.sets().count() == 5


def test_all_tables_go_back_to_one_moment(spark, tmp_path):
    day = lambda k: T0 + dt.timedelta(days=k)
    save(spark, tmp_path, "order_rows", [(1, "a"), (2, "b"), (3, None)], "order_id bigint, note string")
    changes = [(1, day(1), "U", 1, "a2", day(1)), (2, day(2), "D", 2, "b", day(2)), (3, day(5), "D", 1, "a2", day(5)), (4, day(6), "I", 4, "d", day(6))]
    save(spark, tmp_path, "order_changes", changes, CHANGES)
    save(spark, tmp_path, "stock_moves", [(1, day(1)), (1, day(1)), (1, day(4))], "product_id int, moved_at timestamp_ntz")
    save(spark, tmp_path, "products", [(1, "p")], "product_id int, name string")
    save(spark, tmp_path, "vital_records", [(1, "x", day(1), 1), (2, None, None, 1), (3, "y", day(4), 2), (4, "z", None, 3)], records.SCHEMA)
    want = {
        "order_rows": spark.createDataFrame([(1, "a2"), (3, None)], "order_id bigint, note string"),
        "stock_moves": spark.createDataFrame([(1, day(1)), (1, day(1))], "product_id int, moved_at timestamp_ntz"),
        "products": spark.createDataFrame([(1, "p")], "product_id int, name string"),
        "vital_records": spark.createDataFrame([(1, "x", day(1), 1), (2, None, None, 1), (4, "z", None, 3)], records.SCHEMA),
    }
    got = {r.table_name: (r.row_count, r.digest) for r in drills.dataset_point_in_time_restore(spark, str(tmp_path), str(day(3))).collect()}
    assert set(got) == set(backups.TABLES)
    assert got == {name: tuple(count_and_digest(rows).first()) for name, rows in want.items()}
