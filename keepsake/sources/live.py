"""A live table: versioned Parquet data plus the change log its writes emit.

Plain Parquet has no DELETE or UPDATE, so every write publishes the next
version of the table (see ``sources.tables``).  With change capture on, a write
puts its change rows in a folder of their own, and the version's commit file
names that folder beside those of the rows.  One small file thus publishes a
table and its log together: after any failure both have the write or neither,
and the log is read from published versions alone.

Commits are numbered.  A write continues from the version that it has read; if
another writer was faster it fails with ``VersionConflict`` and changes nothing.

An insert adds a folder of new rows and leaves the others as they are.  Updates
and deletes write the table anew.

Change rows carry ``_lsn``, ``_commit_ts`` and ``_op`` before the table's
columns: ``D`` rows hold the deleted row, ``I`` the inserted and ``U`` the updated
one.  For a table without a key each copy of a row is one change row, and replay
adds or removes copies.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from keepsake.functions.changes import COMMIT_TS, LSN, OP
from keepsake.functions.normalize import null_safe_equal
from keepsake.operators.state import apply_latest
from keepsake.operators.tables import delete_where
from keepsake.sources.catalog import BackupCatalog
from keepsake.sources.tables import latest_version, publish_version, read_commit, read_version, versions, write_rows, write_version

META = [StructField(LSN, LongType()), StructField(COMMIT_TS, TimestampNTZType()), StructField(OP, StringType())]


class LiveTable:
    """Table ``name`` of ``dataset``, kept under ``root``."""

    def __init__(self, spark: SparkSession, root: str, dataset: str, catalog: BackupCatalog,
                 capture: bool = True):
        self.spark, self.root = spark, root.rstrip("/")
        self.dataset, self.catalog, self.capture = dataset, catalog, capture

    @property
    def data_dir(self) -> str:
        return f"{self.root}/data"

    def create(self, rows: DataFrame) -> "LiveTable":
        """Publish ``rows`` as the first version; an existing table is left alone."""
        if latest_version(self.spark, self.data_dir) is None:
            write_version(self.spark, rows, self.data_dir)
        return self

    def current(self) -> DataFrame:
        return read_version(self.spark, self.data_dir)

    def _commits(self) -> list[dict]:
        """The published commits that changed rows, in order (a small file for each version)."""
        found = (read_commit(self.spark, self.data_dir, v) for v in versions(self.spark, self.data_dir))
        return [c for c in found if c and c.get("changes")]

    def log(self, after: int = 0) -> DataFrame:
        """The captured changes of all published commits with a number above ``after``."""
        schema = StructType([*META, *self.current().schema.fields])
        folders = [f"{self.data_dir}/{c['changes']}" for c in self._commits() if c["lsn"] > after]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def next_lsn(self) -> int:
        """One more than the number of the newest published commit."""
        return self._position(latest_version(self.spark, self.data_dir)) + 1

    def _position(self, version: int | None) -> int:
        """The number of the last commit that a version holds."""
        return 0 if version is None else int(read_commit(self.spark, self.data_dir, version).get("lsn", 0))

    def _commit(self, base: int, rows: DataFrame | None, changes: DataFrame, commit_ts, lsn: int | None, keep: bool = False) -> int:
        """Publish ``rows`` and ``changes`` (``_op`` and the table's columns) as one commit; returns its number.

        With ``keep`` the rows are added to those of version ``base``, else they take their place.
        """
        last = self._position(base)
        lsn = last + 1 if lsn is None else lsn
        if lsn <= last:
            raise ValueError(f"commit {lsn} doesn't follow commit {last}")
        commit = {"rows": [*(read_commit(self.spark, self.data_dir, base)["rows"] if keep else []), write_rows(rows, self.data_dir)], "lsn": lsn}
        if self.capture:
            stamped = changes.select(F.lit(lsn).cast("bigint").alias(LSN), F.lit(commit_ts).cast("timestamp_ntz").alias(COMMIT_TS), "*")
            commit["changes"] = write_rows(stamped, self.data_dir, "changes")
        publish_version(self.spark, self.data_dir, commit, base)
        return lsn

    def _begin(self) -> tuple[int, DataFrame]:
        """The version that a write starts from; refused while the dataset is restoring."""
        self.catalog.require_writable(self.dataset)
        base = latest_version(self.spark, self.data_dir)
        return base, read_version(self.spark, self.data_dir, base)

    def insert(self, rows: DataFrame, commit_ts, lsn: int | None = None) -> int:
        """Add ``rows`` in one commit, whose cost doesn't depend on the table's size; returns its number."""
        base, table = self._begin()
        rows = rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in table.schema.fields])
        return self._commit(base, rows, rows.select(F.lit("I").alias(OP), "*"), commit_ts, lsn, keep=True)

    def delete_where(self, predicate: Column, commit_ts, lsn: int | None = None) -> DataFrame:
        """Delete the rows matching ``predicate`` (NULL keeps the row) in one commit; returns the deleted rows."""
        base, table = self._begin()
        kept, deleted = delete_where(table, predicate)
        self._commit(base, kept, deleted.select(F.lit("D").alias(OP), "*"), commit_ts, lsn)
        return deleted  # reads the previous version, which is never removed

    def update_where(self, predicate: Column, values: dict[str, Column], commit_ts, lsn: int | None = None) -> int:
        """Set ``values`` in the rows matching ``predicate`` (NULL keeps the row) in one commit; returns its number.

        Only rows that the update changes are logged, as ``U`` rows.
        """
        base, table = self._begin()
        types = {f.name: f.dataType for f in table.schema.fields}
        hit = F.coalesce(predicate, F.lit(False))
        new = {c: value.cast(types[c]) for c, value in values.items()}
        after = table.select(*[F.when(hit, new[c]).otherwise(F.col(c)).alias(c) if c in new else F.col(c) for c in table.columns])
        differs = reduce(or_, [~null_safe_equal(F.col(c), value, types[c]) for c, value in new.items()], F.lit(False))
        changed = table.where(hit & differs).select(F.lit("U").alias(OP), *[new[c].alias(c) if c in new else F.col(c) for c in table.columns])
        return self._commit(base, after, changed, commit_ts, lsn)

    def apply_changes(self, changes: DataFrame, keys: list[str], commit_ts, lsn: int | None = None) -> int:
        """Apply ``changes`` (``_op`` and the table's columns), one for each key at most, in one commit; returns its number."""
        base, table = self._begin()
        return self._commit(base, apply_latest(table, changes, keys), changes.select(OP, *table.columns), commit_ts, lsn)

    def publish(self, rows: DataFrame, lsn: int | None = None) -> DataFrame:
        """Publish ``rows`` as the next version (a restore) and read it back.

        Commits go on after ``lsn``, by default after those of the version that is replaced.
        """
        base = latest_version(self.spark, self.data_dir)
        commit = {"rows": [write_rows(rows, self.data_dir)], "lsn": max(lsn or 0, self._position(base))}
        version = publish_version(self.spark, self.data_dir, commit, base)
        return read_version(self.spark, self.data_dir, version, schema=rows.schema)
