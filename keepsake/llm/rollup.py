"""Token totals that follow a corpus by its changes, without a recount.

Each commit adds signed sums: an inserted document counts once, a deleted one minus once, and a
revised one by both its old and new counts.  Totals by source, language and tokenizer version are
the sums of all commits.  A commit is a folder named for its batch id that appears as a whole, so a
batch that is sent again changes nothing.

A history of texts is a table of *versions*: each names the batch that ``added`` it and the one that
``removed`` it, NULL while it stands.  A revision removes one version and adds another in one batch.

Defined results: a missing source or language is a group of its own; an empty or missing text is a
document with no tokens; a version that one batch both adds and removes changes nothing; versions that
no batch adds don't count; groups whose documents are all gone are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keepsake.llm import bpe
from keepsake.session import list_dir, mkdirs, new_run_dir, path_exists, rename

KEYS = ("source", "lang", "tokenizer")
SUMS = ("documents", "tokens")
SCHEMA = "source string, lang string, tokenizer string, documents bigint, tokens bigint"


def count_tokens(versions: DataFrame, vocabulary: str, tokenizer: str) -> DataFrame:
    """``versions`` (``source``, ``lang``, ``text``, ``added``, ``removed``) with ``tokens`` in place of the text.

    Every version is encoded once, though its count enters two batches if it is removed again.
    """
    of = F.struct("source", "lang", "added", "removed").alias("of")
    encoded = bpe.encode(versions.select(of, "text"), vocabulary, id_col="of")
    return encoded.select("id.*", F.lit(tokenizer).alias("tokenizer"), (F.octet_length("tokens") / 4).cast("bigint").alias("tokens"))


class TokenTotals:
    """A store of commits under ``folder``, which all executors share."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder.rstrip("/")

    def commit(self, batch: str, changes: DataFrame) -> bool:
        """Add a batch of changes; False if it was added before.

        ``changes`` has the KEYS, ``sign`` (1: the document is new, -1: it is gone) and ``tokens``, its
        count.  A revised document is two rows, the old count with -1 and the new one with 1.
        """
        if not batch or "/" in batch or batch.startswith((".", "_")):
            raise ValueError(f"a batch id names a folder: {batch!r}")
        target = f"{self.folder}/{batch}"
        if path_exists(self.spark, target):
            return False
        sums = changes.groupBy(*[F.col(c).cast("string").alias(c) for c in KEYS]).agg(
            F.sum(F.col("sign").cast("bigint")).alias("documents"), F.sum(F.col("sign") * F.col("tokens").cast("bigint")).alias("tokens")
        )
        written = new_run_dir(self.spark, "token_commits")
        sums.coalesce(1).write.parquet(written)
        mkdirs(self.spark, self.folder)
        if not rename(self.spark, written, target) or path_exists(self.spark, f"{target}/{written.rsplit('/', 1)[1]}"):
            raise RuntimeError(f"batch {batch} was committed by another writer at the same time")
        return True

    def follow(self, counted: DataFrame) -> int:
        """Commit the batches of ``counted`` versions in order; returns how many were new.

        After a failure the same call goes on where the last one ended.
        """
        batches = counted.select(F.explode(F.array("added", "removed")).alias("batch")).where("batch is not null").distinct()
        given = lambda c, batch: F.coalesce(F.col(c) == batch, F.lit(False)).cast("int")
        done = 0
        for (batch,) in sorted(batches.collect()):
            sign = given("added", batch) - F.when(F.col("added").isNotNull(), given("removed", batch)).otherwise(0)
            done += self.commit(f"batch-{batch}", counted.withColumn("sign", sign).where("sign != 0"))
        return done

    def totals(self) -> DataFrame:
        """KEYS with their ``documents`` and ``tokens`` after all commits."""
        commits = [f"{self.folder}/{x}" for x in list_dir(self.spark, self.folder)]
        rows = self.spark.read.schema(SCHEMA).parquet(*commits) if commits else self.spark.createDataFrame([], SCHEMA)
        return rows.groupBy(*KEYS).agg(*[F.sum(c).alias(c) for c in SUMS]).where("documents != 0 or tokens != 0")
