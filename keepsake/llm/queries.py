"""Ready-made jobs over a folder of tables.

Each takes ``(spark, tables_dir)`` and returns a DataFrame with one row per document, unless it says
otherwise.  They read ``documents.parquet`` (``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``)
and, where a model is learned, ``labels.parquet`` (``doc_id``, ``quality``, ``toxic``).  Tokenizer
files are looked for in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
import uuid
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keepsake.llm import anomalies, bpe, digests, mixture, packing, passages, rules, shards, simhash, toxicity, traits
from keepsake.llm.ranking import least
from keepsake.session import new_run_dir


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def _labels(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """``doc_id`` and ``label``, once for each labelled document."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(f"{name} is not null and doc_id is not null")
    return labels.groupBy("doc_id").agg(F.max(name).alias("label"))


def _part(of: int) -> Column:
    """A lasting split of documents into parts, from 0, that depends on the id alone."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % of


def tokenizer_json(name: str) -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each text without passages of 13 words or more that an earlier document holds."""
    cut = passages.cut_repeats(documents(spark, tables_dir).select("doc_id", "text"), window=13)
    return cut.select(F.col("doc").alias("doc_id"), "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def _counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = new_run_dir(spark, "text_counts")
    traits.text_counts(documents(spark, tables_dir)).withColumnRenamed("id", "doc_id").write.parquet(folder)
    return spark.read.parquet(folder)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How good each text is, by rules learned from four fifths of the labelled documents."""
    counts = _counts(spark, tables_dir).withColumns(traits.shares())
    labelled = counts.join(_labels(spark, tables_dir, "quality"), "doc_id").where(_part(5) != 0)
    model = rules.learn(labelled, list(traits.shares()), settings=rules.Settings(decision=0.3))
    scored = counts.withColumn("score", model.score())
    return scored.select("doc_id", F.coalesce(_part(5) == 0, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document goes in sequences of 2048 tokens; one row per piece."""
    packed = packing.pack(documents(spark, tables_dir), tokenizer_json("word_bpe_49k.json"), capacity=2048, end=0)
    return packed.select(F.col("id").alias("doc_id"), F.col("piece").cast("int").alias("piece"), "start", "length", F.col("crc").alias("ids_crc32"), F.col("sequence").alias("sequence_id"), "offset")


def mixture_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """24 shards with equally many documents and the same share of every source."""
    placed = shards.interleave(documents(spark, tables_dir), shards=24, seed=17)
    return placed.select(F.col("id").alias("doc_id"), "size", F.col("crc").alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprints over 3-word runs, and groups of documents linked at 3 bits or fewer."""
    found = simhash.near_duplicates(documents(spark, tables_dir), shingle=3, radius=3, seed=42)
    return found.select(F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), F.col("component").alias("component_id"))


def toxicity_model(spark: SparkSession, tables_dir: str, docs: DataFrame, wanted: Column) -> toxicity.Model:
    """Learn from labelled documents; a bounded sample of their ids is broadcast, so texts aren't shuffled."""
    settings = toxicity.Settings()
    labels = _labels(spark, tables_dir, "toxic").where(wanted).withColumn("draw", F.xxhash64(F.lit(settings.seed), "doc_id"))
    labels = least(labels, "draw", settings.rows).drop("draw")
    return toxicity.learn(docs.select("doc_id", "text").join(F.broadcast(labels), "doc_id"), settings)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How toxic each text is, learned from two thirds of the labelled documents."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    model = toxicity_model(spark, tables_dir, docs, _part(3) != 1)
    scored = toxicity.score(docs.select("doc_id", "text"), model).select("row.doc_id", "score")
    return scored.select("doc_id", F.coalesce(_part(3) == 1, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def quality_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents to keep: not too short or repetitive, and not odd by an isolation forest over their statistics."""
    counts = _counts(spark, tables_dir)
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    judged = counts.withColumn("base_failed", failed).withColumns(traits.statistics())
    labels = _labels(spark, tables_dir, "quality")
    forest = anomalies.fit(judged.where(~failed).join(labels, "doc_id"), list(traits.statistics()), ordinary=F.col("label") == 1)
    folder = new_run_dir(spark, "oddness")
    anomalies.score(judged, forest).select("row.*", "oddness").write.parquet(folder)
    scored = spark.read.parquet(folder)
    limit = anomalies.threshold(scored.where("not base_failed").join(labels, "doc_id"))
    kept = ~F.col("base_failed") & (F.col("oddness") < limit)
    return scored.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", kept.alias("kept"), "oddness")


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of each text's token ids and of the text that they decode to."""
    vocabulary = tokenizer_json("byte_bpe_50k.json")
    decoded = bpe.decode(bpe.encode(documents(spark, tables_dir), vocabulary), vocabulary)
    return decoded.select(
        F.col("id").alias("doc_id"), (F.octet_length("tokens") / 4).cast("bigint").alias("n_tokens"), F.sha2("tokens", 256).alias("ids_sha256"), F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256")
    )


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document of each text stays, from a first load into a new digest index."""
    marked = digests.mark_copies(documents(spark, tables_dir), f"text_digests_{uuid.uuid4().hex}")
    return marked.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each document is taken into a mix of half as many words again, with sources weighted 3, 1 and 2 in turn."""
    docs = documents(spark, tables_dir)
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weights = docs.select("source").distinct().select("source", F.element_at(F.array(F.lit(3), F.lit(1), F.lit(2)), (number - 1) % 3 + 1).alias("weight"))
    mixed = mixture.mix(docs, weights, times=1.5, most=2, seed=11)
    return mixed.select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken")
