"""An isolation forest over text statistics: documents that few random cuts set apart are odd.

The trees are grown on a bounded sample of ordinary rows, and every node knows the box that its rows
fill.  A random cut may part a row from that box: the farther outside the row lies, the likelier.
So a value that no ordinary row has counts, too, even where all of those are equal.  Each document's
oddness comes from its expected path length, and the score beyond which it is dropped from labelled rows.

Defined results: a null statistic counts as zero.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keepsake.llm.ranking import least
from keepsake.session import ensure_on_executors, new_run_dir


@dataclass(frozen=True)
class Tree:
    """Nodes as arrays: the input that each tests (-1: a leaf), its cut, its first child, the path length left at a leaf, and its box."""

    feature: np.ndarray
    cut: np.ndarray
    below: np.ndarray
    rest: np.ndarray
    low: np.ndarray
    high: np.ndarray


@dataclass(frozen=True)
class Forest:
    """Trees over ``inputs`` divided by ``scale``; ``usual`` is the mean path length of a random tree."""

    inputs: tuple[str, ...]
    scale: np.ndarray
    trees: tuple[Tree, ...]
    usual: float

    def scores(self, x: np.ndarray) -> np.ndarray:
        """From 0 to 1; ordinary rows have about 0.5 or less."""
        x, total = x / self.scale, np.zeros(len(x))
        for tree in self.trees:
            width = (tree.high - tree.low).sum(axis=1)
            row, node, inside = np.arange(len(x)), np.zeros(len(x), dtype=np.int64), np.ones(len(x))
            own = x
            while len(row):
                outside = (np.maximum(tree.low[node] - own, 0) + np.maximum(own - tree.high[node], 0)).sum(axis=1)
                parted = outside / np.maximum(outside + width[node], 1e-300)
                leaf = tree.feature[node] < 0
                total[row] += inside * np.where(leaf, parted + (1 - parted) * tree.rest[node], 1.0)
                on = ~leaf & (parted < 1)
                row, node, own, inside = row[on], node[on], own[on], (inside * (1 - parted))[on]
                node = tree.below[node] + (own[np.arange(len(own)), tree.feature[node]] > tree.cut[node])
        return 2 ** (-total / len(self.trees) / self.usual)


def _usual(n: int) -> float:
    """The mean path length of a search in a random tree of ``n`` rows."""
    return 0.0 if n < 2 else 1.0 if n == 2 else 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n


def _grown(x: np.ndarray, limit: int, rng: np.random.Generator) -> Tree:
    """Cut the rows at random until each is alone; wide inputs are cut more often."""
    feature, cut, below, rest, boxes = [-1], [0.0], [0], [0.0], [(x.min(axis=0), x.max(axis=0))]
    open_nodes = [(0, x, 0)]
    while open_nodes:
        node, own, level = open_nodes.pop()
        low, high = boxes[node]
        ends = np.cumsum(high - low)
        if level >= limit or ends[-1] <= 0:
            rest[node] = _usual(len(own))
            continue
        pick = int(np.searchsorted(ends, rng.uniform(0, ends[-1]), "right"))
        at = float(rng.uniform(low[pick], high[pick]))
        feature[node], cut[node], below[node] = pick, at, len(feature)
        for part in (own[own[:, pick] <= at], own[own[:, pick] > at]):
            open_nodes.append((len(feature), part, level + 1))
            boxes.append((part.min(axis=0), part.max(axis=0)))
            for values, empty in ((feature, -1), (cut, 0.0), (below, 0), (rest, 0.0)):
                values.append(empty)
    low, high = (np.array(side) for side in zip(*boxes, strict=True))
    return Tree(np.array(feature), np.array(cut), np.array(below), np.array(rest), low, high)


def fit(rows: DataFrame, inputs: list[str], ordinary: Column | None = None, sample: int = 20_000, trees: int = 200, size: int = 256, seed: int = 8) -> Forest:
    """Grow trees of ``size`` rows each from ``sample`` rows of ``rows`` at most, those with the least seeded hashes.

    The trees hold the rows that are ``ordinary``, or all.  An input's unit is the range of these rows, or the mean
    distance of all rows from their median if that is more, as it is where ordinary rows are all alike.
    The hash is over all columns of ``rows``.  With an id among them, rows with equal inputs are drawn one by one.
    """
    draw, usual = F.xxhash64(F.lit(seed), *rows.columns).alias("_draw"), F.coalesce(F.lit(True) if ordinary is None else ordinary, F.lit(False)).alias("_usual")
    picked = rows.select(draw, usual, *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in inputs])
    table = least(picked, "_draw", sample).drop("_draw").toPandas().sort_values(inputs)
    x = table[inputs].to_numpy(float)
    own = x[table["_usual"].to_numpy(bool)]
    own = own if len(own) else x if len(x) else np.zeros((1, len(inputs)))
    scale = np.ptp(own, axis=0)
    if len(x):
        scale = np.maximum(scale, np.abs(x - np.median(own, axis=0)).mean(axis=0))
    scale[scale == 0] = 1.0
    rng, size = np.random.default_rng(seed), min(size, len(own))
    limit = int(np.ceil(np.log2(max(size, 2)))) + 4
    made = tuple(_grown(own[rng.choice(len(own), size, replace=False)] / scale, limit, rng) for _ in range(trees))
    return Forest(tuple(inputs), scale, made, max(_usual(size), 1.0))


def _scored(forest: Forest) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.column_stack([batch[c].fill_null(0.0).to_numpy(zero_copy_only=False) for c in forest.inputs])
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(forest.scores(x))], names=["row", "oddness"])

    return scan


def score(rows: DataFrame, forest: Forest) -> DataFrame:
    """``row``, a struct of all columns of ``rows``, and its ``oddness``."""
    ensure_on_executors(rows.sparkSession)
    given = rows.select(F.struct(*[rows[c] for c in rows.columns]).alias("row"), *[F.col(c).cast("double").alias(c) for c in forest.inputs])
    return given.mapInArrow(_scored(forest), T.StructType([given.schema["row"], T.StructField("oddness", T.DoubleType())]))


def threshold(labelled: DataFrame, keep: float = 0.999, bins: int = 4096) -> float:
    """The least ``oddness`` that ``keep`` of the rows with ``label`` 1 stay below, which drops the most of the others.

    Counts all labelled rows.  Rows of label 1 are counted by ranges of oddness, and those of the range that holds the
    limit by smaller ones, until one value is left; so the driver gets ``bins`` numbers at a time.
    Infinity, which drops nothing, if either label is missing.
    """
    rows = labelled.where("label is not null").groupBy("oddness", F.col("label").cast("int").alias("label")).count()
    folder = new_run_dir(labelled.sparkSession, "oddness_counts")
    rows.write.parquet(folder)
    counts = labelled.sparkSession.read.parquet(folder)
    total = {r.label: r.n for r in counts.groupBy("label").agg(F.sum("count").alias("n")).collect()}
    good = total.get(1, 0)
    if not good or not total.get(0):
        return float("inf")
    above = good - min(good - 1, int(np.ceil(keep * good)))
    part = counts.where("label = 1")
    low, high = part.agg(F.min("oddness"), F.max("oddness")).first()
    while low < high:
        place = F.least(F.lit(bins - 1), F.floor((F.col("oddness") - low) / (high - low) * bins)).alias("place")
        ranges = part.where(F.col("oddness").between(low, high)).groupBy(place).agg(F.sum("count").alias("n"), F.min("oddness").alias("low"), F.max("oddness").alias("high"))
        for r in sorted(ranges.collect(), key=lambda r: -r.place):
            low, high = r.low, r.high
            if r.n >= above:
                break
            above -= r.n
    return float(np.nextafter(high, np.inf))
