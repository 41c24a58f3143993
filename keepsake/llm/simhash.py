"""Near-duplicate documents by SimHash: 64-bit fingerprints that differ in a few bits.

All different fingerprints are compared exactly, in tiles.  A tile holds fingerprints whose four
16-bit quarters have the same numbers of one-bits.  Two fingerprints within the radius have counts
that differ by no more than the radius in total, so other pairs of tiles are never formed.  A pair
of tiles is one exclusive-or and bit count over numpy arrays.  It yields links that connect what is
close, one per fingerprint at most, and never all pairs of a group.

Defined results: a text without words has fingerprint zero; a row without an id is grouped like
any other, but never names its group unless the whole group has none.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keepsake.llm.components import components
from keepsake.llm.words import blocks
from keepsake.session import ensure_on_executors, new_run_dir

#: Fingerprints in a tile, at most about; a fuller class of bit counts is split into several tiles.
TILE = 4096
CELLS = 1 << 20


def _fingerprint(text: bytes, starts: np.ndarray, ends: np.ndarray, size: int, seed: int) -> int:
    """Bits that are set in over half the hashes of all runs of ``size`` words."""
    if not len(starts):
        return 0
    size = min(size, len(starts))
    hashed = xxhash.xxh64_intdigest
    hashes = np.array([hashed(text[a:b], seed) for a, b in zip(starts[: len(starts) - size + 1].tolist(), ends[size - 1 :].tolist(), strict=True)], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def _fingerprints(size: int, seed: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[int] = []
            for begin, to, words in blocks(batch["text"], lower=True):
                data, lengths = words.data.tobytes(), words.end - words.start
                for k in range(to - begin):
                    own = slice(words.first[k], words.first[k + 1])
                    ends = np.cumsum(lengths[own] + 1) - 1
                    found.append(_fingerprint(b" ".join(data[words.offsets[k] : words.offsets[k + 1]].split()), ends - lengths[own], ends, size, seed))
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(found, pa.int64())], names=["id", "print"])

    return scan


def fingerprints(docs: DataFrame, shingle: int = 3, seed: int = 42, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``print``, the fingerprint of each whole text over runs of ``shingle`` words, A-Z lower-cased."""
    ensure_on_executors(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(_fingerprints(shingle, seed), T.StructType([rows.schema["id"], T.StructField("print", T.LongType())]))


def _links(radius: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A scan over pairs of tiles that links the fingerprints within the radius into a forest."""

    def forest(left: np.ndarray, right: np.ndarray) -> Iterator[tuple[int, int]]:
        root = np.arange(len(left) + len(right))
        nodes = np.concatenate([left, right])
        step = max(1, CELLS // len(right))
        for at in range(0, len(left), step):
            # Of a signed number, numpy counts the bits of its absolute value.
            near = np.bitwise_count((left[at : at + step, None] ^ right[None, :]).view(np.uint64)) <= radius
            for i in np.flatnonzero(near.any(axis=1)):
                met = np.unique(root[np.append(len(left) + np.flatnonzero(near[i]), at + i)])
                if len(met) > 1:
                    root[np.isin(root, met)] = met[0]
                    yield from ((int(nodes[met[0]]), int(nodes[x])) for x in met[1:] if nodes[x] != nodes[met[0]])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[tuple[int, int]] = []
            sides = [(c.offsets.to_numpy(), c.values.to_numpy(zero_copy_only=False)) for c in (batch["left"], batch["right"])]
            for k in range(batch.num_rows):
                left, right = (values[at[k] : at[k + 1]] for at, values in sides)
                found += forest(left, right)
            a, b = np.array(found, dtype=np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    return scan


def _steps(radius: int) -> Column:
    """Class numbers of tiles to compare with, relative to a tile's own, each pair of classes once."""
    steps = [d for d in product(range(-radius, radius + 1), repeat=4) if sum(map(abs, d)) <= radius and d >= (0, 0, 0, 0)]
    return F.array(*[F.lit(((a * 64 + b) * 64 + c) * 64 + d) for a, b, c, d in steps])


def link(prints: DataFrame, radius: int = 3) -> DataFrame:
    """Links ``a``, ``b`` that connect all different values of ``print`` within ``radius`` bits of each other."""
    spark = prints.sparkSession
    ensure_on_executors(spark)
    quarters = [F.bit_count(F.shiftrightunsigned("print", 16 * k).bitwiseAND(F.lit(0xFFFF).cast("bigint"))) for k in range(4)]
    kind = ((quarters[0] * 64 + quarters[1]) * 64 + quarters[2]) * 64 + quarters[3]
    different = prints.select("print").distinct().withColumn("kind", kind)
    # At most 17^4 classes of bit counts exist, whatever the number of documents.
    sizes = different.groupBy("kind").agg(F.ceil(F.count("*") / TILE).alias("tiles"))
    tiles = different.join(F.broadcast(sizes), "kind").withColumn("tile", F.pmod(F.xxhash64("print"), F.col("tiles")))
    folder = new_run_dir(spark, "fingerprint_tiles")
    tiles.groupBy("kind", "tile").agg(F.collect_list("print").alias("prints")).write.parquet(folder)
    tiles = spark.read.parquet(folder)
    left = tiles.select("tile", F.col("kind").alias("own"), F.explode(_steps(radius)).alias("step"), F.col("prints").alias("left"))
    left = left.select(F.col("tile").alias("from"), "own", (F.col("own") + F.col("step")).alias("kind"), "left")
    pairs = left.join(tiles.withColumnRenamed("prints", "right"), "kind").where((F.col("own") != F.col("kind")) | (F.col("from") <= F.col("tile")))
    return pairs.select("left", "right").mapInArrow(_links(radius), "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3, seed: int = 42, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``print`` and ``component``, the least id that can be reached over links, for each row."""
    spark = docs.sparkSession
    folder = new_run_dir(spark, "fingerprints")
    fingerprints(docs, shingle, seed, id_col, text_col).write.parquet(folder)
    prints = spark.read.parquet(folder)
    roots = components(spark, link(prints, radius))
    least = prints.groupBy("print").agg(F.min("id").alias("least")).join(roots, F.col("print") == F.col("node"), "left")
    least = least.select("print", "least", F.coalesce("root", "print").alias("root"))
    groups = least.groupBy("root").agg(F.min("least").alias("component"))
    return prints.join(least.select("print", "root").join(groups, "root").select("print", "component"), "print").select("id", "print", "component")
