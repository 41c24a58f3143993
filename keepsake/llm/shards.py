"""Shards that all hold the same mixture of sources.

Rows are shuffled by a seeded hash and ranked within their source.  A row's rank over its source's
size says how far through the source it lies.  Rows in order of that share are interleaved in
proportion, so every cut of the order has each source's share of rows, to within a row.

Defined results: rows without a source form a source of their own; equal rows are shuffled by all
that the shards report about them, so they may trade places and nothing else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keepsake.llm.ranking import ranked
from keepsake.session import new_run_dir


def interleave(docs: DataFrame, shards: int, seed: int = 0, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Each row's ``id``, ``size`` (bytes of its text and eight more), ``crc`` of its text, ``shard`` and ``slot`` there.

    Row counts of shards differ by one at most; slots begin at 0 and have no gaps.
    """
    spark = docs.sparkSession
    source = F.when(F.col(source_col).isNull(), F.lit("")).otherwise(F.concat(F.lit("="), F.col(source_col).cast("string")))
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), source.alias("source"), (F.octet_length(text) + 8).cast("bigint").alias("size"), F.crc32(text.cast("binary")).alias("crc"))
    folder = new_run_dir(spark, "shard_rows")
    rows.withColumn("mixed", F.xxhash64(F.lit(seed), "id", "crc", "size")).write.parquet(folder)
    rows = spark.read.parquet(folder)
    n = rows.count()
    ties = ["id", "crc", "size"]
    sizes = rows.groupBy("source").agg(F.count("*").alias("of"))
    through = ranked(rows, ["source"], "mixed", ties, n).join(sizes, "source")
    # From the least to the largest bigint, so that the next ranking can cut it into even ranges.
    share = (((F.col("rank") + 0.5) / F.col("of") - 0.5) * float(2**64 - 2**12)).cast("bigint")
    order = ranked(through.select("id", "source", "size", "crc", "mixed", share.alias("share"), F.lit(0).alias("all")), ["all"], "share", ["source", "mixed", *ties], n)
    shard = F.expr(f"(rank * {shards}) div {max(n, 1)}")
    slot = F.col("rank") - F.expr(f"(shard * {n} + {shards - 1}) div {shards}")
    return order.withColumn("shard", shard).withColumn("slot", slot).select("id", "size", "crc", F.col("shard").cast("int").alias("shard"), F.col("slot").cast("bigint").alias("slot"))
