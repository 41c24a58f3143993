"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame, which is written as Parquet
and read again as the next stage's documents.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keepsake.llm import digests, packing, passages, queries, simhash, toxicity
from keepsake.session import new_run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that score 0.7 or more for toxicity."""
    model = queries.toxicity_model(spark, tables_dir, docs, F.lit(True))
    return toxicity.score(docs, model).where("score < 0.7").select("row.*")


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return digests.mark_copies(docs, f"text_digests_{uuid.uuid4().hex}", carry=True).where("kept").select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates; rows without an id stay."""
    found = simhash.near_duplicates(docs, shingle=3, radius=3, seed=42)
    gone = found.where("id is not null").groupBy("id").agg(F.max(F.col("id") == F.col("component")).alias("stays")).where("not stays")
    return docs.join(gone.select(F.col("id").alias("doc_id")), "doc_id", "left_anti").select(*docs.columns)


def cut_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of 13 words or more that an earlier document holds; untouched texts keep their white space."""
    cut = passages.cut_repeats(docs, window=13)
    changed = {"text": F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("row.text"))}
    changed["n_chars"] = F.when(F.col("n_removed") > 0, F.char_length("kept").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("row.n_chars"))
    return cut.select(*[changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place every document's tokens in sequences of 2048; one row per piece."""
    packed = packing.pack(docs, queries.tokenizer_json("word_bpe_49k.json"), capacity=2048, end=0)
    return packed.withColumnRenamed("id", "doc_id")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("substring dedup", cut_passages),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of ``tables_dir``."""
    docs = queries.documents(spark, tables_dir)
    for name, stage in STAGES:
        folder = new_run_dir(spark, "corpus_" + name.replace(" ", "_"))
        stage(spark, docs, tables_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
