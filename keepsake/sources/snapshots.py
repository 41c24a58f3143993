"""Full snapshots: immutable Parquet copies of a set of tables and their manifest.

Layout of one snapshot folder::

    <path>/tables/<table_name>/   Parquet copy, written with the table's schema
    <path>/_manifest/             one row per table (see MANIFEST_SCHEMA)

Each copy is written by one Spark job; ``df.observe`` collects the row count
and the order-independent digest in that same pass, so the source is read
once.  The manifest is written after every copy is complete, and only then
does a caller register the set in the catalog.

Verification reads each copy with the schema found in its files (so a lost
column is noticed instead of read as NULLs), recomputes count and digest with
one partial aggregate, and compares them with the manifest.  A missing or
damaged copy is reported as a failed row, never raised.

Restoring reads the copies with the manifest's schema and either returns the
lazy tables or publishes them as new versions of target tables.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, DataType, DecimalType, IntegerType, LongType, MapType, StringType,
    StructField, StructType,
)

from keepsake import session
from keepsake.functions.digest import DIGEST_TYPE, count_and_digest, digest_agg
from keepsake.sources.tables import latest_version, read_version, write_version

MANIFEST_SCHEMA = StructType([
    StructField("table_name", StringType()),
    StructField("schema_json", StringType()),
    StructField("key_columns", ArrayType(StringType())),
    StructField("column_count", IntegerType()),
    StructField("row_count", LongType()),
    StructField("digest", DecimalType(38, 0)),
    StructField("size_bytes", LongType()),
])


class TargetExists(FileExistsError):
    """A restore target already holds a table and ``replace`` was not given."""


def table_path(snapshot_path: str, name: str) -> str:
    return f"{snapshot_path.rstrip('/')}/tables/{name}"


def manifest_path(snapshot_path: str) -> str:
    return f"{snapshot_path.rstrip('/')}/_manifest"


def write_snapshot(spark: SparkSession, tables: dict[str, DataFrame], path: str,
                   keys: dict[str, list[str]] | None = None) -> DataFrame:
    """Copy every table to ``path`` and write the manifest; returns the manifest.

    ``path`` must not exist yet: snapshots are never overwritten.
    """
    keys = keys or {}
    if session.path_exists(spark, path):
        raise FileExistsError(f"snapshot folder {path} already exists")
    rows = []
    for name, df in tables.items():
        obs = Observation(f"snapshot_{name}")
        observed = df.observe(obs, F.count(F.lit(1)).alias("row_count"),
                              digest_agg(df.schema).alias("digest"))
        dest = table_path(path, name)
        observed.write.mode("errorifexists").parquet(dest)
        metrics = obs.get
        rows.append((name, df.schema.json(), list(keys.get(name, [])), len(df.columns),
                     int(metrics["row_count"]), metrics["digest"], session.total_size(spark, dest)))
    manifest = spark.createDataFrame(rows, MANIFEST_SCHEMA)
    manifest.coalesce(1).write.mode("errorifexists").parquet(manifest_path(path))
    return read_manifest(spark, path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(MANIFEST_SCHEMA).parquet(manifest_path(path))


def _manifest_entries(spark: SparkSession, path: str) -> list:
    """The manifest's rows (one per table, a handful) on the driver."""
    return read_manifest(spark, path).collect()


def read_snapshot(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """The snapshot's tables, read lazily with the schemas the manifest records."""
    out = {}
    for m in _manifest_entries(spark, path):
        schema = StructType.fromJson(json.loads(m["schema_json"]))
        out[m["table_name"]] = spark.read.schema(schema).parquet(table_path(path, m["table_name"]))
    return out


def _strip_nullability(dtype: DataType) -> DataType:
    if isinstance(dtype, StructType):
        return StructType([StructField(f.name, _strip_nullability(f.dataType), True) for f in dtype.fields])
    if isinstance(dtype, ArrayType):
        return ArrayType(_strip_nullability(dtype.elementType), True)
    if isinstance(dtype, MapType):
        return MapType(_strip_nullability(dtype.keyType), _strip_nullability(dtype.valueType), True)
    return dtype


def same_schema(a: StructType, b: StructType) -> bool:
    """Schemas equal in names, order and types, nullability ignored."""
    return _strip_nullability(a) == _strip_nullability(b)


def verify_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """One row per table in the manifest or the folder: expected and actual rows, ok, reason.

    Writes nothing.  Each copy costs one scan with a partial aggregate; one
    row per table reaches the driver.
    """
    try:
        entries = {m["table_name"]: m for m in _manifest_entries(spark, path)}
    except Exception as exc:  # the manifest itself is unreadable
        entries = {}
        manifest_error = f"manifest unreadable: {type(exc).__name__}"
    else:
        manifest_error = None
    found = set(session.list_dir(spark, f"{path.rstrip('/')}/tables"))
    rows = []
    for name in sorted(set(entries) | found):
        m = entries.get(name)
        expected = None if m is None else int(m["row_count"])
        if m is None:
            rows.append((name, expected, None, False, manifest_error or "not in manifest"))
            continue
        if name not in found:
            rows.append((name, expected, None, False, "copy missing"))
            continue
        try:
            copy = spark.read.parquet(table_path(path, name))
            want = StructType.fromJson(json.loads(m["schema_json"]))
            if not same_schema(copy.schema, want):
                actual = copy.count()
                rows.append((name, expected, int(actual), False, "schema differs"))
                continue
            got = count_and_digest(copy).first()
        except Exception as exc:
            rows.append((name, expected, None, False, f"unreadable: {type(exc).__name__}"))
            continue
        actual = int(got["row_count"])
        if actual != expected:
            rows.append((name, expected, actual, False, "row count differs"))
        elif got["digest"] != m["digest"]:
            rows.append((name, expected, actual, False, "digest differs"))
        else:
            rows.append((name, expected, actual, True, None))
    return spark.createDataFrame(
        rows, "table_name string, expected_rows bigint, actual_rows bigint, ok boolean, reason string")


def restore_snapshot(spark: SparkSession, path: str, targets: dict[str, str] | None = None,
                     replace: bool = False, publish: bool = True) -> dict[str, DataFrame]:
    """Restore every table of a snapshot.

    Without ``publish`` nothing is written and the lazy tables are returned,
    so more changes can be applied before anything becomes visible.  With
    ``publish`` each table is written as the next version of its target
    folder (``targets[name]``); if any target already holds a version and
    ``replace`` is False the restore fails before writing anything.
    Replacing keeps the earlier versions: nothing the caller owns is deleted.
    """
    tables = read_snapshot(spark, path)
    if not publish:
        return tables
    return publish_tables(spark, tables, targets or {}, replace)


def publish_tables(spark: SparkSession, tables: dict[str, DataFrame], targets: dict[str, str],
                   replace: bool = False) -> dict[str, DataFrame]:
    """Write each table as the next version of its target and read it back."""
    missing = [n for n in tables if n not in targets]
    if missing:
        raise ValueError(f"no target location for {missing}")
    if not replace:
        taken = [targets[n] for n in tables if latest_version(spark, targets[n]) is not None]
        if taken:
            raise TargetExists(f"restore targets already exist: {taken}; pass replace=True")
    out = {}
    for name, df in tables.items():
        version = write_version(spark, df, targets[name])
        out[name] = read_version(spark, targets[name], version, schema=df.schema)
    return out


def copy_tables_new(spark: SparkSession, tables: dict[str, DataFrame], locations: dict[str, str]) -> dict[str, DataFrame]:
    """Write each table to a location that must not exist yet (checked for all first)."""
    taken = [loc for loc in locations.values() if session.path_exists(spark, loc)]
    if taken:
        raise TargetExists(f"target locations already exist: {taken}")
    out = {}
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(locations[name])
        out[name] = spark.read.schema(df.schema).parquet(locations[name])
    return out


__all__ = [
    "MANIFEST_SCHEMA", "TargetExists", "write_snapshot", "read_manifest", "read_snapshot",
    "verify_snapshot", "restore_snapshot", "publish_tables", "copy_tables_new", "same_schema",
    "DIGEST_TYPE",
]
