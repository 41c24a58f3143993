"""The backup catalog as versioned Parquet tables.

Four tables make the catalog: ``backup_sets`` (one row per backup set),
``backup_media``, ``datasets`` (the registry with each dataset's state) and
``log_chains`` (one row per restore that began a new history).
A change writes the tables that it alters anew and publishes them with one small
commit file, which names the current rows of every table (see ``sources.tables``).
So readers always see a whole catalog, also where two tables change together, and a
failed job leaves the previous version current.  Registering a backup set is
the commit point of every backup job: copies are written first, the catalog
row last.

The catalog holds one row per backup, not per data row, so rewriting a
version stays cheap next to the data it describes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType, LongType, StringType, StructField, StructType, TimestampNTZType,
)

from keepsake.sources.tables import latest_version, publish_version, read_commit, write_rows

SETS_SCHEMA = StructType([
    StructField("backup_id", LongType()),
    StructField("dataset", StringType()),
    StructField("kind", StringType()),
    StructField("name", StringType()),
    StructField("started_at", TimestampNTZType()),
    StructField("finished_at", TimestampNTZType()),
    StructField("as_of_ts", TimestampNTZType()),
    StructField("from_lsn", LongType()),
    StructField("to_lsn", LongType()),
    StructField("is_tail", BooleanType()),
    StructField("size_bytes", LongType()),
    StructField("media_id", LongType()),
])
MEDIA_SCHEMA = StructType([
    StructField("media_id", LongType()),
    StructField("media_name", StringType()),
    StructField("path", StringType()),
])
DATASETS_SCHEMA = StructType([
    StructField("dataset", StringType()),
    StructField("state", StringType()),
    StructField("change_capture", BooleanType()),
])
# A log chain begins with each restore: ``first_id`` is its FULL set, and its sets are those up to the next chain's.
# ``forked_at`` is the moment that was restored, in the history of the chain ``parent_id`` (NULL: the first one).
CHAINS_SCHEMA = StructType([
    StructField("dataset", StringType()),
    StructField("first_id", LongType()),
    StructField("parent_id", LongType()),
    StructField("forked_at", TimestampNTZType()),
    StructField("started_at", TimestampNTZType()),
])
TABLES = {"backup_sets": SETS_SCHEMA, "backup_media": MEDIA_SCHEMA, "datasets": DATASETS_SCHEMA, "log_chains": CHAINS_SCHEMA}

ONLINE, RESTORING = "ONLINE", "RESTORING"


class DatasetRestoring(RuntimeError):
    """A write was attempted on a dataset that is being restored."""


def _conform(df: DataFrame, schema: StructType) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


class BackupCatalog:
    """Catalog tables under ``root``: ``backup_sets``, ``backup_media``, ``datasets``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- creation ------------------------------------------------------------
    @classmethod
    def create(cls, spark: SparkSession, root: str, backup_sets: DataFrame | None = None,
               backup_media: DataFrame | None = None, datasets: DataFrame | None = None) -> "BackupCatalog":
        """A catalog at ``root`` whose first version holds the given tables.

        A catalog that exists is left as it is.
        """
        cat = cls(spark, root)
        if latest_version(spark, cat.root) is None:
            given = {"backup_sets": backup_sets, "backup_media": backup_media, "datasets": datasets}
            cat._publish({name: spark.createDataFrame([], schema) if given.get(name) is None else given[name] for name, schema in TABLES.items()})
        return cat

    # -- reads ---------------------------------------------------------------
    def _read(self, name: str) -> DataFrame:
        version = latest_version(self.spark, self.root)
        if version is None:
            raise FileNotFoundError(f"no catalog at {self.root}")
        return self.spark.read.schema(TABLES[name]).parquet(f"{self.root}/{read_commit(self.spark, self.root, version)[name]}")

    def sets(self) -> DataFrame:
        return self._read("backup_sets")

    def media(self) -> DataFrame:
        return self._read("backup_media")

    def datasets(self) -> DataFrame:
        return self._read("datasets")

    def chains(self, dataset: str) -> list[Row]:
        """The dataset's log chains after its first one, in order (one row per restore)."""
        return self._read("log_chains").filter(F.col("dataset") == F.lit(dataset)).orderBy("first_id").collect()

    def next_id(self, table: str = "backup_sets", column: str = "backup_id") -> int:
        """One more than the highest id in use (one aggregate row)."""
        df = self.sets() if table == "backup_sets" else self.media()
        top = df.agg(F.max(column)).first()[0]
        return 0 if top is None else int(top) + 1

    def state_of(self, dataset: str) -> str | None:
        row = self.datasets().filter(F.col("dataset") == F.lit(dataset)).select("state").first()
        return None if row is None else row[0]

    def require_writable(self, dataset: str) -> None:
        """Refuse to run a write operator while the dataset is restoring."""
        if self.state_of(dataset) == RESTORING:
            raise DatasetRestoring(f"{dataset} is restoring; writes are refused until a restore is published")

    # -- writes --------------------------------------------------------------
    def _publish(self, tables: dict[str, DataFrame]) -> int:
        """Publish new contents of some tables together."""
        version = latest_version(self.spark, self.root)
        commit = {} if version is None else read_commit(self.spark, self.root, version)
        written = {name: write_rows(_conform(df, TABLES[name]), self.root, name) for name, df in tables.items()}
        return publish_version(self.spark, self.root, commit | written, version)

    def replace_sets(self, new_sets: DataFrame, new_media: DataFrame | None = None) -> int:
        """Publish ``new_sets``, and perhaps the media that they need, as the catalog's next version."""
        return self._publish({"backup_sets": new_sets} | ({} if new_media is None else {"backup_media": new_media}))

    def append_sets(self, rows: DataFrame) -> int:
        return self.replace_sets(self.sets().unionByName(_conform(rows, SETS_SCHEMA)))

    def add_media(self, media_name: str | None, path: str) -> int:
        """Register a media set and return its id."""
        media_id = self.next_id("backup_media", "media_id")
        row = self.spark.createDataFrame([(media_id, media_name, path)], MEDIA_SCHEMA)
        self._publish({"backup_media": self.media().unionByName(row)})
        return media_id

    def start_chain(self, dataset: str, first_id: int, parent_id: int | None, forked_at: dt.datetime, started_at: dt.datetime) -> None:
        """Begin a new log chain with the FULL set ``first_id``."""
        row = self.spark.createDataFrame([(dataset, first_id, parent_id, forked_at, started_at)], CHAINS_SCHEMA)
        self._publish({"log_chains": self._read("log_chains").unionByName(row)})

    def set_state(self, dataset: str, state: str, change_capture: bool | None = None) -> None:
        """Set a dataset's state, adding it to the registry if absent."""
        reg = self.datasets()
        other = reg.filter(F.col("dataset") != F.lit(dataset))
        prev = reg.filter(F.col("dataset") == F.lit(dataset)).first()
        capture = change_capture if change_capture is not None else (bool(prev["change_capture"]) if prev else False)
        row = self.spark.createDataFrame([(dataset, state, capture)], DATASETS_SCHEMA)
        self._publish({"datasets": other.unionByName(row)})

    def new_set_row(self, backup_id: int, dataset: str, kind: str, name: str | None,
                    started_at: dt.datetime, finished_at: dt.datetime | None, as_of_ts: dt.datetime | None,
                    from_lsn: int | None, to_lsn: int | None, size_bytes: int | None, media_id: int,
                    is_tail: bool = False) -> DataFrame:
        return self.spark.createDataFrame(
            [(backup_id, dataset, kind, name, started_at, finished_at, as_of_ts,
              from_lsn, to_lsn, is_tail, size_bytes, media_id)], SETS_SCHEMA)
