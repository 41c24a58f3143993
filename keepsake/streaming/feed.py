"""Exactly-once building blocks for Structured Streaming over a change feed.

The feed is read with the file stream source and processed with
``foreachBatch``.  Spark may run a micro-batch again after a failure (same
``batch_id``, same input), so every sink here is keyed by batch id:

* outputs of batch ``n`` go to ``.../batch=<n>`` and a replay rewrites that
  folder with the same rows;
* running results are versions ``v<n>`` computed from the newest version
  older than ``n``, so a replayed batch is applied once.

Redelivered copies of a change can arrive in different files, hence in
different batches.  ``ChangeIds`` records the ``(_lsn, key)`` of every change
already taken, partitioned by batch, and each batch drops the changes seen
in earlier batches with an anti-join.  That join reads only the id store's
rows in the batch's ``_lsn`` range (Parquet statistics prune the rest).  A
watermark-based de-duplication would be cheaper, but it drops rows that
arrive behind the watermark, and no change may be lost for being late.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from keepsake import session
from keepsake.functions.changes import LSN, is_valid_op

BATCH = "batch"


def batch_dir(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{BATCH}={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one batch's rows; a replay of the batch replaces its own folder."""
    df.write.mode("overwrite").parquet(batch_dir(root, batch_id))


def read_batches(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """All batch folders under ``root`` as one table (without the batch column)."""
    if not session.list_dir(spark, root):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(root)


def run_file_stream(spark: SparkSession, source: str, schema: StructType, checkpoint: str,
                    handler: Callable[[DataFrame, int], None], max_files_per_trigger: int | None = None,
                    processing_time: str | None = None) -> StreamingQuery:
    """Stream Parquet files from ``source`` into ``handler`` with a checkpoint.

    Without ``processing_time`` the query processes what is there and stops
    (``availableNow``) -- the form a scheduled job uses; it resumes from the
    checkpoint next time.  With it the query keeps running.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    stream = reader.parquet(source)
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    query = writer.start()
    if not processing_time:
        query.awaitTermination()
    return query


class ChangeIds:
    """Which changes earlier batches already took, by ``(_lsn, key)``."""

    def __init__(self, spark: SparkSession, root: str, keys: list[str]):
        self.spark, self.root, self.keys = spark, root.rstrip("/"), list(keys)

    def fresh(self, valid: DataFrame, batch_id: int) -> DataFrame:
        """The batch's valid changes not taken before, each once; records their ids.

        The result is checkpointed so that recording the ids and using the
        rows see the same data.
        """
        ids = [LSN, *self.keys]
        once = valid.dropDuplicates(ids)
        earlier = [n for n in session.list_dir(self.spark, self.root)
                   if n.startswith(f"{BATCH}=") and n != f"{BATCH}={batch_id}"]
        if earlier:
            bounds = once.agg(F.min(LSN).alias("lo"), F.max(LSN).alias("hi")).first()
            if bounds["lo"] is not None:
                seen = (self.spark.read.parquet(self.root)
                        .filter((F.col(BATCH) != F.lit(batch_id))
                                & F.col(LSN).between(F.lit(bounds["lo"]), F.lit(bounds["hi"])))
                        .select(*ids))
                once = once.join(seen, ids, "left_anti")
        once = once.checkpoint(eager=True)
        write_batch(once.select(*ids).sortWithinPartitions(LSN), self.root, batch_id)
        return once


def split_valid(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid changes, rows with an invalid ``_op``)."""
    ok = is_valid_op()
    return batch.filter(ok), batch.filter(~ok)


class VersionedResult:
    """A small running result kept as one version per batch id."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema

    def _versions(self) -> list[int]:
        return sorted(int(n[1:]) for n in session.list_dir(self.spark, self.root)
                      if n.startswith("v") and n[1:].isdigit())

    def before(self, batch_id: int) -> DataFrame:
        """The newest version older than ``batch_id`` (empty if none)."""
        older = [v for v in self._versions() if v < batch_id]
        if not older:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/v{older[-1]:010d}")

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.root}/v{batch_id:010d}")

    def latest(self) -> DataFrame:
        versions = self._versions()
        if not versions:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/v{versions[-1]:010d}")
