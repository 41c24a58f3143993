"""Mix sources to target weights, to the word.

Every source gets a budget of words by its weight, but not more than a set number of times its size; what
it can't use goes to the others.  A source's documents are all taken as many whole times as the budget
allows.  What remains is a subset-sum problem: choose documents whose lengths add up to it.

Documents of one length are alike for that, so they are counted by exact length.  An even share of
every length covers most of what remains, which keeps the source's own mix of lengths.  Bounded-knapsack
dynamic programming finds documents for the last few thousand words.  Which documents of a length are
taken is decided by a seeded hash.

The counts of one source have at most about sqrt(2 * its words) rows, as that many different lengths add up
to all its words.  Each source is fitted in a task of its own.

Defined results: a null text has no words; a missing source is a source; a source without a weight gets no
words; documents without words are never taken; equal rows may trade places and nothing else.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keepsake.llm.ranking import ranked
from keepsake.llm.words import blocks
from keepsake.session import ensure_on_executors, new_run_dir

#: Words of a budget that are left to dynamic programming.
LAST = 1 << 14


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = [words.counts for _, _, words in blocks(batch["text"])]
        yield pa.RecordBatch.from_arrays([*(batch[c] for c in ("id", "source", "mixed")), pa.array(np.concatenate(sizes) if sizes else [], pa.int64())], names=["id", "source", "mixed", "size"])


def _exact(lengths: np.ndarray, left: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that they add up to ``budget``, or to the nearest lesser sum."""
    taken = np.zeros(len(lengths), dtype=np.int64)
    reached = np.zeros(budget + 1, dtype=bool)
    reached[0] = True
    via = np.full(budget + 1, -1)
    items: list[tuple[int, int]] = []
    for k in np.argsort(-left, kind="stable").tolist():
        length, some, count = int(lengths[k]), 1, int(left[k])
        while count and length * min(some, count) <= budget and not reached[budget]:
            # 1, 2, 4 ... documents of a length as one item each give every number of them.
            some = min(some, count)
            weight = length * some
            new = reached[:-weight] & ~reached[weight:]
            via[weight:][new] = len(items)
            reached[weight:] |= new
            items.append((k, some))
            count, some = count - some, 2 * some
    total = int(np.flatnonzero(reached)[-1])
    while total:
        k, some = items[via[total]]
        taken[k] += some
        total -= int(lengths[k]) * some
    return taken


def fit(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their lengths add up to ``budget``.

    Lengths are different and above 0; all documents together have at least ``budget`` words.  If no choice
    that was tried gives the budget, the sum is as near as one document can bring it.
    """
    whole = int((lengths * counts).sum())
    share = counts * (max(0, budget - LAST) / whole)
    taken = np.floor(share).astype(np.int64)
    left = budget - int((lengths * taken).sum())
    for k in np.lexsort((-lengths, taken - share)).tolist():
        if taken[k] < counts[k] and lengths[k] <= left - LAST:
            taken[k] += 1
            left -= int(lengths[k])
    for k in np.argsort(-lengths, kind="stable").tolist():
        more = min(int(counts[k] - taken[k]), max(0, left - LAST) // int(lengths[k]))
        taken[k] += more
        left -= more * int(lengths[k])
    if left <= 2 * LAST:
        more = _exact(lengths, counts - taken, left)
        taken += more
        left -= int((lengths * more).sum())
    else:  # only long documents are left
        for k in np.argsort(-lengths, kind="stable").tolist():
            if taken[k] < counts[k] and lengths[k] <= left:
                taken[k] += 1
                left -= int(lengths[k])
    rest = np.flatnonzero(taken < counts)
    if left and len(rest):
        k = rest[lengths[rest].argmin()]
        if lengths[k] < 2 * left:
            taken[k] += 1
    return taken


def _fitted(source: pd.DataFrame) -> pd.DataFrame:
    """For each length of a source: whole times that all documents are taken, and how many are taken once more."""
    lengths, counts = source["size"].to_numpy(np.int64), source["documents"].to_numpy(np.int64)
    whole = int((lengths * counts).sum())
    times, budget = divmod(round(float(source["target"].iloc[0])), whole)
    return pd.DataFrame({"source": source["source"], "size": lengths, "times": times, "more": fit(lengths, counts, budget) if budget else 0})


def targets(sources: DataFrame, times: float, most: float) -> DataFrame:
    """``sources`` (``source``, ``source_size``, ``weight``) with ``target``, its words in the mix.

    The mix has ``times`` the words of all sources, but no source is taken more than ``most`` times.
    """
    limit = F.col("source_size") * F.lit(float(most))
    weight = F.col("weight").cast("decimal(28,9)")
    budget = times * float(sources.agg(F.sum("source_size")).first()[0] or 0)
    level, full = 0.0, -1
    while True:
        # Each pass finds the sources that their limit stops at this level, and shares out anew what they leave.
        stopped = (F.lit(level) * weight.cast("double")) >= limit
        n, used, free = sources.agg(F.count_if(stopped), F.sum(F.when(stopped, limit)), F.sum(F.when(~stopped, weight))).first()
        if not free:
            return sources.withColumn("target", F.when(weight > 0, limit).otherwise(0.0))
        if n == full:
            return sources.withColumn("target", F.least(limit, F.lit(level) * weight.cast("double")))
        full, level = n, max(0.0, budget - (used or 0.0)) / float(free)


def mix(docs: DataFrame, weights: DataFrame, times: float = 1.5, most: float = 2, seed: int = 0, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """For each document ``id``, ``source``, ``size`` (its words), ``source_size``, ``target`` and ``taken``.

    ``weights`` has ``source`` and ``weight``, at least 0, once for each source.  The mix has ``times`` the
    words of ``docs``; ``target`` is what a source should have in it.  ``taken`` are the words that the mix
    takes from a document, which is its size times the number of its copies in the mix.
    """
    spark = docs.sparkSession
    ensure_on_executors(spark)
    # A missing source gets a name that no other has, so that it can be joined like any other.
    named = lambda c: F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), named(source_col).alias("source"), F.xxhash64(F.lit(seed), id_col, text_col).alias("mixed"), F.col(text_col).alias("text"))
    folder = new_run_dir(spark, "document_sizes")
    rows.mapInArrow(_word_counts, T.StructType([*[rows.schema[c] for c in ("id", "source", "mixed")], T.StructField("size", T.LongType())])).write.parquet(folder)
    rows = spark.read.parquet(folder)
    lengths = rows.groupBy("source", "size").agg(F.count("*").alias("documents"))
    sizes = lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("documents")).alias("source_size"))
    sources_folder = new_run_dir(spark, "source_sizes")
    sizes.join(weights.select(named("source").alias("source"), "weight"), "source", "left").fillna(0, ["weight"]).write.parquet(sources_folder)
    sources = targets(spark.read.parquet(sources_folder), times, most).select("source", "source_size", "target")
    choice = lengths.where("size > 0").join(sources, "source").groupBy("source").applyInPandas(_fitted, "source string, size long, times long, more long")
    choice_folder = new_run_dir(spark, "chosen_lengths")
    choice.write.parquet(choice_folder)
    order = ranked(rows, ["source", "size"], "mixed", ["id"], rows.count())
    chosen = order.join(spark.read.parquet(choice_folder), ["source", "size"], "left").join(sources, "source")
    taken = F.col("size") * (F.col("times") + (F.col("rank") < F.col("more")).cast("bigint"))
    source = F.when(F.col("source") != "", F.substring("source", 2, 1 << 30)).alias("source")
    return chosen.select("id", source, "size", "source_size", "target", F.coalesce(taken, F.lit(0)).cast("bigint").alias("taken"))
