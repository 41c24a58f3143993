"""Jobs over the recovery test table ``vital_records``.

The table is declared as ``id bigint`` (identity, primary key), ``data``
(at most 100 characters), ``created_at`` (defaults to the insert time) and
``batch_id``.  The raw rows break those rules in places; these jobs enforce
them the way the declared table would.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from keepsake import session
from keepsake.functions.clock import current_time
from keepsake.operators.tables import (
    check_before_write, column_default, create_if_absent, identity_assign,
    length_violations, primary_key_violations,
)
from keepsake.sources.catalog import ONLINE, BackupCatalog
from keepsake.sources.live import LiveTable
from keepsake.sources.tables import read_table, read_version, write_version

TABLE = "vital_records"
DATASET = "recovery_db"
SCHEMA = StructType([
    StructField("id", LongType()),
    StructField("data", StringType()),
    StructField("created_at", TimestampNTZType()),
    StructField("batch_id", LongType()),
])
KEY = ["id"]
DATA_MAX_CHARS = 100
LOAD_CLOCK = "2025-04-01 09:00:00"


def records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TABLE)


def table_create_if_absent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The recovery table; if the folder lacks it, an empty one with its declared schema in the workspace."""
    path = f"{tables_dir.rstrip('/')}/{TABLE}.parquet"
    if not session.path_exists(spark, path):
        path = f"{session.workspace_root(spark)}/tables/{TABLE}"
    return create_if_absent(spark, path, SCHEMA)


def recovery_table(spark: SparkSession, tables_dir: str, run_dir: str) -> LiveTable:
    """The recovery table as a live table of a private workspace, capture on."""
    catalog = BackupCatalog.create(spark, f"{run_dir}/catalog")
    catalog.set_state(DATASET, ONLINE, change_capture=True)
    return open_identity_table(LiveTable(spark, f"{run_dir}/{TABLE}", DATASET, catalog), records(spark, tables_dir))


def open_identity_table(live: LiveTable, rows: DataFrame) -> LiveTable:
    """Create the table from ``rows`` if absent and record its last identity once."""
    live.create(rows)
    if not session.path_exists(live.spark, _identity_path(live)):
        top = live.current().agg(F.max("id")).first()[0]
        session.write_text(live.spark, _identity_path(live), json.dumps({"last": int(top or 0)}))
    return live


def _identity_path(live: LiveTable) -> str:
    return f"{live.root}/identity.json"


def last_identity(live: LiveTable) -> int:
    """The stored last identity or the highest id, whichever is larger.

    An insert publishes its rows before it stores their last identity, so after a crash in between
    the table is ahead.
    """
    top = int(live.current().agg(F.max("id")).first()[0] or 0)
    if session.path_exists(live.spark, _identity_path(live)):
        return max(top, int(json.loads(session.read_text(live.spark, _identity_path(live)))["last"]))
    return top


def insert_rows(live: LiveTable, data_values: list[str | None], clock) -> DataFrame:
    """Append rows that give only ``data``: numbered, stamped, batched, checked, captured.

    Ids continue after the stored last identity (so ids of deleted rows are
    never reused), in the given order; ``created_at`` is the clock and
    ``batch_id`` the next batch number.  The new rows are checked against
    the declared key and length before anything is written.  The insert is
    one commit of the rows and their ``I`` change rows; the new last identity
    is stored after it.
    """
    spark = live.spark
    live.catalog.require_writable(live.dataset)
    table = live.current()
    last = last_identity(live)
    batch = table.agg(F.max("batch_id")).first()[0]
    new = spark.createDataFrame([(i, v) for i, v in enumerate(data_values)], "_ord long, data string")
    numbered = identity_assign(new, "id", [F.col("_ord")], seed=1, step=1, last=last)
    filled = column_default(numbered.drop("_ord"), {
        "created_at": current_time(clock),
        "batch_id": F.lit((batch or 0) + 1),
    }, SCHEMA).checkpoint(eager=True)
    check_before_write(filled, KEY, {"data": DATA_MAX_CHARS})
    live.insert(filled, clock)
    session.write_text(spark, _identity_path(live), json.dumps({"last": last + len(data_values)}), overwrite=True)
    return live.current()


def table_insert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table after inserting three rows that give only their data."""
    values = ["deneme 1", "deneme 2", "Deneme kaydı ğ"]
    live = recovery_table(spark, tables_dir, session.new_run_dir(spark, "table_insert"))
    return insert_rows(live, values, dt.datetime.fromisoformat(LOAD_CLOCK))


def identity_assign_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consecutive ``new_id`` from 1 over all rows in (batch_id, id, created_at, data) order."""
    t = records(spark, tables_dir)
    order = [F.col("batch_id").asc_nulls_first(), F.col("id").asc_nulls_first(),
             F.col("created_at").asc_nulls_first(), F.col("data").asc_nulls_first()]
    return identity_assign(t, "new_id", order, seed=1, step=1).select(
        "new_id", "id", "batch_id", "data", "created_at")


def column_default_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows without ``created_at`` get the clock; rows that carry it keep it, NULL included."""
    t = records(spark, tables_dir)
    clock = current_time(dt.datetime.fromisoformat(LOAD_CLOCK))
    a = column_default(t.drop("created_at"), {"created_at": clock}, SCHEMA).withColumn("variant", F.lit("A"))
    b = column_default(t, {"created_at": clock}, SCHEMA).withColumn("variant", F.lit("B"))
    return a.unionByName(b).select("variant", "id", "data", "created_at", "batch_id")


def primary_key_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids occurring more than once, or NULL, with their number of rows."""
    return primary_key_violations(records(spark, tables_dir), KEY).select("id", "copies")


def string_length_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose data exceeds 100 characters."""
    return length_violations(records(spark, tables_dir), "data", DATA_MAX_CHARS).select(
        "id", "batch_id", "data_length")


def table_delete_where(spark: SparkSession, tables_dir: str,
                       before: str = "2025-03-05 00:00:00") -> DataFrame:
    """Delete the rows with ``created_at < before`` (NULL created_at is kept); returns them.

    The kept rows become the next table version and the deleted ones are
    captured as ``D`` change rows; refused while the dataset is restoring.
    """
    live = recovery_table(spark, tables_dir, session.new_run_dir(spark, "table_delete_where"))
    return live.delete_where(F.col("created_at") < F.lit(before).cast("timestamp_ntz"),
                             dt.datetime.fromisoformat(LOAD_CLOCK))


def split_load(raw: DataFrame, clock) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected-with-reason) for a raw load into the declared table."""
    dup_ids = primary_key_violations(raw.filter(F.col("id").isNotNull()), KEY).select("id")
    too_long = F.coalesce(F.char_length("data") > F.lit(DATA_MAX_CHARS), F.lit(False))
    marked = (raw.join(dup_ids.withColumn("_dup", F.lit(True)), KEY, "left")
              .withColumn("reason", F.when(F.col("id").isNull(), F.lit("null_key"))
                          .when(F.col("_dup"), F.lit("duplicate_key"))
                          .when(too_long, F.lit("data_too_long")))
              .drop("_dup"))
    accepted = (marked.filter(F.col("reason").isNull())
                .withColumn("created_at", F.coalesce("created_at", current_time(clock)))
                .select(*[f.name for f in SCHEMA.fields]))
    rejected = marked.filter(F.col("reason").isNotNull())
    return accepted, rejected


def recovery_table_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the raw rows into the declared table; rejects go to a quarantine with a reason.

    Accepted rows are written as the table (NULL created_at becomes the load
    clock) and rejected ones to the quarantine; together they are the input.
    Returns the table as written.
    """
    run = session.new_run_dir(spark, "recovery_table_load")
    accepted, rejected = split_load(records(spark, tables_dir), dt.datetime.fromisoformat(LOAD_CLOCK))
    rejected.write.parquet(f"{run}/quarantine")
    version = write_version(spark, accepted, f"{run}/{TABLE}")
    return read_version(spark, f"{run}/{TABLE}", version, schema=accepted.schema)


def current_time_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order stamped with one time value taken once for the query."""
    return read_table(spark, tables_dir, "order_rows").select("order_id", current_time().alias("stamped_at"))


# -- reference SQL (DuckDB) ---------------------------------------------------------------

REPEATED_OR_NULL_IDS_SQL = """
SELECT id, count(*) AS copies FROM vital_records GROUP BY id HAVING count(*) > 1 OR id IS NULL
"""

OVERLONG_DATA_SQL = """
SELECT id, batch_id, CAST(length(data) AS INTEGER) AS data_length FROM vital_records WHERE length(data) > 100
"""

RECORDS_SQL = "SELECT id, data, created_at, batch_id FROM vital_records"

NUMBERED_RECORDS_SQL = """
SELECT row_number() OVER (ORDER BY batch_id NULLS FIRST, id NULLS FIRST, created_at NULLS FIRST, data NULLS FIRST) AS new_id,
       id, batch_id, data, created_at
FROM vital_records
"""

RECORDS_WITH_DEFAULTS_SQL = """
SELECT 'A' AS variant, id, data, TIMESTAMP '2025-04-01 09:00:00' AS created_at, batch_id FROM vital_records
UNION ALL SELECT 'B', id, data, created_at, batch_id FROM vital_records
"""

ACCEPTED_RECORDS_SQL = """
SELECT id, data, coalesce(created_at, TIMESTAMP '2025-04-01 09:00:00') AS created_at, batch_id
FROM (SELECT *, count(*) OVER (PARTITION BY id) AS copies FROM vital_records) r
WHERE id IS NOT NULL AND copies = 1 AND coalesce(length(data), 0) <= 100
"""

RECORDS_AFTER_INSERT_SQL = """
SELECT id, data, created_at, batch_id FROM vital_records
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM vital_records) + n, data, TIMESTAMP '2025-04-01 09:00:00',
       (SELECT coalesce(max(batch_id), 0) FROM vital_records) + 1
FROM (VALUES (1, 'deneme 1'), (2, 'deneme 2'), (3, 'Deneme kaydı ğ')) v(n, data)
"""

RECORDS_DELETED_SQL = """
SELECT id, data, created_at, batch_id FROM vital_records WHERE created_at < TIMESTAMP '2025-03-05 00:00:00'
"""
