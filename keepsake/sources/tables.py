"""Reading input tables and writing versioned Parquet tables."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from keepsake import session


def read_table(spark: SparkSession, tables_dir: str, name: str,
               schema: StructType | None = None) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` (a file or a folder of parts).

    Jobs start by reading their inputs, so this is also where the session is
    given a checkpoint folder if it names none (see ``ensure_checkpoint_dir``).
    """
    session.ensure_checkpoint_dir(spark)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


class VersionConflict(RuntimeError):
    """Another writer published a version meanwhile; the write must start again from the new one."""


def _commit_file(table_dir: str, version: int) -> str:
    return f"{table_dir.rstrip('/')}/v{version:08d}"


def read_commit(spark: SparkSession, table_dir: str, version: int) -> dict | None:
    """What a version consists of: ``rows``, the folders of its rows, and what its writer noted; None if unfinished."""
    # A commit file that is still empty belongs to a writer that is just publishing.
    return json.loads(session.read_text(spark, _commit_file(table_dir, version)) or "null")


def versions(spark: SparkSession, table_dir: str) -> list[int]:
    """Numbers of all versions in order, unfinished ones included."""
    return sorted(int(n[1:]) for n in session.list_dir(spark, table_dir) if n.startswith("v") and n[1:].isdigit())


def latest_version(spark: SparkSession, table_dir: str) -> int | None:
    """Highest published version of a versioned table, or None."""
    return next((v for v in reversed(versions(spark, table_dir)) if read_commit(spark, table_dir, v)), None)


def write_rows(df: DataFrame, table_dir: str, kind: str = "rows") -> str:
    """Write rows to a new folder of the table, which no reader sees before a version names it; returns its name."""
    folder = f"{kind}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(f"{table_dir.rstrip('/')}/{folder}")
    return folder


def publish_version(spark: SparkSession, table_dir: str, commit: dict, base: int | None = None) -> int:
    """Publish the folders that ``commit`` names as the next version.

    A small commit file does it.  It is created without overwriting, so of two writers that aim at the
    same version one fails.  With ``base``, the version that the write started from, it also fails
    if another one was published since.
    """
    found = versions(spark, table_dir)
    nxt = max(found, default=-1) + 1
    if base is not None and nxt != base + 1:
        raise VersionConflict(f"{table_dir} went on from version {base} to {nxt - 1}")
    try:
        session.write_text(spark, _commit_file(table_dir, nxt), json.dumps(commit))
    except Exception as error:
        raise VersionConflict(f"version {nxt} of {table_dir} was published by another writer") from error
    return nxt


def write_version(spark: SparkSession, df: DataFrame, table_dir: str) -> int:
    """Write ``df`` as the next version of a versioned table.

    A write that fails leaves the previous version current and the way free.
    """
    folder = write_rows(df, table_dir)
    try:
        return publish_version(spark, table_dir, {"rows": [folder]})
    except VersionConflict:
        session.delete_own(spark, f"{table_dir.rstrip('/')}/{folder}")
        raise


def read_version(spark: SparkSession, table_dir: str, version: int | None = None,
                 schema: StructType | None = None) -> DataFrame:
    """Read one version (default: the latest) of a versioned table."""
    if version is None:
        version = latest_version(spark, table_dir)
    commit = None if version is None else read_commit(spark, table_dir, version)
    if commit is None:
        raise FileNotFoundError(f"no version of {table_dir}")
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(*[f"{table_dir.rstrip('/')}/{folder}" for folder in commit["rows"]])
