"""Exact dedup against a persistent index of text digests.

The index is a table bucketed and sorted by digest.  A load digests its texts, finds the digests that
the index lacks by a sort-merge anti-join, and appends them; a first load meets an empty index.  The
index side of that join is never shuffled, so a load costs what its own rows cost, however large the
index has grown.

Digests are stored with the name of their load.  A load that is repeated, because its result was lost before
it was written, disregards what it stored itself and marks the same rows as the first time.

Texts are equal if they are the same after A-Z are lower-cased.  Defined results: a null text counts
as an empty one; of rows that agree in id and text one stays; a row without an id stays only if no
equal text has one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keepsake.session import new_run_dir

LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def digest(text: Column) -> Column:
    """SHA-256 of a text with A-Z lower-cased.  ``lower`` does that, and faster, where all characters are ASCII."""
    text = F.coalesce(text, F.lit(""))
    lowered = F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, LETTERS, LETTERS.lower()))
    return F.unhex(F.sha2(lowered.cast("binary"), 256))


def mark_copies(docs: DataFrame, index: str, buckets: int = 64, id_col: str = "doc_id", text_col: str = "text", carry: bool = False, load: str | None = None) -> DataFrame:
    """Find copies among ``docs`` and in the table ``index``, and add what is new to that table.

    Returns for each row ``id``, ``digest``, ``kept`` (it is the one of its text that stays),
    ``keep_id`` (the id of the row that stays) and ``group_size`` (rows of this load with its text).
    Of new texts the row with the largest id stays; a text that the index has keeps its earlier row.
    With ``carry`` there is also ``row``, a struct of all columns of ``docs``.  ``load`` names this load: give a
    repeated one the same name and rows.  Without it every call is a load of its own.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "text_digests")
    rows = docs.select(F.col(id_col).alias("id"), digest(F.col(text_col)).alias("digest"), *([F.struct(*[docs[c] for c in docs.columns]).alias("row")] if carry else []))
    # Written down once: the numbers that tell equal rows apart must not change when a task runs again.
    rows.withColumn("number", F.monotonically_increasing_id()).write.parquet(folder)
    rows = spark.read.parquet(folder)
    last = F.max(F.struct("id", "number"))
    texts = rows.groupBy("digest").agg(last.alias("last"), F.count("*").alias("group_size"))
    texts = texts.select("digest", "group_size", F.col("last.id").alias("keep_id"), F.col("last.number").alias("number"))
    new_folder = new_run_dir(spark, "new_digests")
    id_type = rows.schema["id"].dataType.simpleString()
    spark.sql(f"CREATE TABLE IF NOT EXISTS {index} (digest BINARY, keep_id {id_type}, load STRING) USING parquet CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS")
    load = load or uuid.uuid4().hex
    known = spark.table(index).where(F.col("load") != load).select("digest", F.col("keep_id").alias("known_id"))
    fresh = texts.join(known.hint("merge"), "digest", "left_anti")
    old = texts.join(known.hint("merge"), "digest").select("digest", "group_size", F.col("known_id").alias("keep_id"), F.lit(None).cast("bigint").alias("number"))
    fresh.unionByName(old).write.parquet(new_folder)
    texts = spark.read.parquet(new_folder)
    stored = spark.table(index).where(F.col("load") == load).select("digest")
    added = texts.where("number is not null").join(stored.hint("merge"), "digest", "left_anti")
    added = added.select("digest", "keep_id", F.lit(load).alias("load")).repartition(buckets, "digest")
    added.write.bucketBy(buckets, "digest").sortBy("digest").mode("append").format("parquet").saveAsTable(index)
    kept = F.coalesce(F.col("number") == F.col("stays"), F.lit(False)).alias("kept")
    return rows.join(texts.withColumnRenamed("number", "stays"), "digest").select("id", "digest", kept, "keep_id", "group_size", *(["row"] if carry else []))
