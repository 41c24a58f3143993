"""Toxicity scores from a sparse logistic regression over hashed words, word pairs and skip-grams.

The weights are learned by follow-the-regularized-leader with per-coordinate rates: an L1 term
keeps a weight at exactly zero until a feature has earned it, so the model is a few thousand
numbers that every scan can hold.  Learning reads a bounded sample of labelled texts as a stream;
scoring reads every text in full.

Defined results: a null or empty text scores like one without any telling word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keepsake.llm.ranking import least
from keepsake.llm.words import LOWER, Words, find_words, mixed, text_bytes
from keepsake.session import ensure_on_executors

#: Lower-cased bytes, with ASCII marks that may surround a word as spaces.
PLAIN = LOWER.copy()
PLAIN[list(b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~")] = 32
SCAN_BYTES = 1 << 20


@dataclass(frozen=True)
class Settings:
    """How the weights are learned.

    ``rows`` bounds the labelled texts that learning reads.  ``decision`` is the score given to the
    margin that parts toxic from other texts best, as ``folds`` models find on texts they haven't seen.
    """

    bits: int = 20
    rows: int = 20_000
    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 6.0
    l2: float = 0.1
    passes: int = 2
    folds: int = 3
    decision: float = 0.7
    seed: int = 11


@dataclass(frozen=True)
class Model:
    """The features whose weight isn't zero, in order, with their weights."""

    bits: int
    bias: float
    features: np.ndarray
    weights: np.ndarray


def _features(words: Words, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The text and the number of each word, pair of neighbours, and pair with one word between."""
    own, row = words.hashes(), words.rows()
    found, rows = [own], [row]
    for gap, salt in ((1, 0x2545F4914F6CDD1D), (2, 0x5DEECE66D1234567)):
        same = row[gap:] == row[:-gap]
        found.append(mixed(own[:-gap] * np.uint64(3) + own[gap:] + np.uint64(salt))[same])
        rows.append(row[gap:][same])
    return np.concatenate(rows), (np.concatenate(found) >> np.uint64(64 - bits)).astype(np.int64)


def _scans(texts: pa.Array) -> Iterator[tuple[int, int, Words]]:
    data, offsets = text_bytes(texts)
    at = 0
    while at < len(offsets) - 1:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SCAN_BYTES, "right")) - 1)
        yield at, to, find_words(PLAIN[data[offsets[at] : offsets[to]]], offsets[at : to + 1] - offsets[at])
        at = to


def _sampled(bits: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[bytes] = []
            for begin, to, words in _scans(batch["text"]):
                row, feature = _features(words, bits)
                both = np.unique((row << bits) | feature)
                parts = np.split(both & ((1 << bits) - 1), np.searchsorted(both, np.arange(1, to - begin) << bits))
                found += [x.astype(np.uint32).tobytes() for x in parts]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), batch["label"]], names=["features", "label"])

    return scan


def learn(labelled: DataFrame, settings: Settings = Settings()) -> Model:
    """Fit the weights on columns ``text`` and ``label`` (1: toxic); rows without a label are left out.

    Of more than ``settings.rows`` rows, those with the least seeded hashes of all their columns are read.
    With an id among the columns, copies of a text are drawn one by one.
    The rows reach the driver one partition at a time, as numbers of features.
    """
    ensure_on_executors(labelled.sparkSession)
    draw = F.xxhash64(F.lit(settings.seed), *labelled.columns).alias("_draw")
    rows = labelled.where(F.col("label").isNotNull()).select("text", F.col("label").cast("int").alias("label"), draw)
    sample = least(rows, "_draw", settings.rows).select("text", "label").mapInArrow(_sampled(settings.bits), "features binary, label int")
    examples = [(np.frombuffer(r.features, np.uint32), r.label) for r in sample.toLocalIterator()]
    if not examples:
        return Model(settings.bits, -30.0, np.zeros(0, np.int64), np.zeros(0))
    part = np.random.default_rng(settings.seed).integers(0, settings.folds, len(examples))
    margins = np.zeros(len(examples))
    for fold in range(settings.folds):
        w = _weights([x for x, p in zip(examples, part, strict=True) if p != fold], settings)
        for k in np.flatnonzero(part == fold):
            margins[k] = w[examples[k][0]].sum() + w[-1]
    w = _weights(examples, settings)
    kept = np.flatnonzero(w[:-1])
    cut = _best_cut(margins, np.array([y for _, y in examples]))
    return Model(settings.bits, float(w[-1] - cut + np.log(settings.decision / (1 - settings.decision))), kept, w[kept])


def _weights(examples: list[tuple[np.ndarray, int]], settings: Settings) -> np.ndarray:
    """The weight of every feature, and of the bias behind them, after some passes over the examples."""
    n = 1 << settings.bits
    z, squares = np.zeros(n + 1), np.zeros(n + 1)

    def weight(at: np.ndarray) -> np.ndarray:
        z_at = z[at]
        shrunk = np.sign(z_at) * np.maximum(np.abs(z_at) - np.where(at == n, 0, settings.l1), 0)
        return -shrunk / ((settings.beta + np.sqrt(squares[at])) / settings.alpha + settings.l2)

    order = np.random.default_rng(settings.seed)
    for _ in range(settings.passes):
        for k in order.permutation(len(examples)):
            features, label = examples[k]
            at = np.append(features, np.uint32(n))
            w = weight(at)
            slope = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
            root = np.sqrt(squares[at])
            squares[at] += slope * slope
            z[at] += slope - (np.sqrt(squares[at]) - root) / settings.alpha * w
    return weight(np.arange(n + 1))


def _best_cut(margins: np.ndarray, labels: np.ndarray) -> float:
    """The margin that parts unseen toxic texts from others with the best F1 score."""
    order = np.argsort(-margins, kind="stable")
    margins, hits = margins[order], np.cumsum(labels[order])
    ends = np.append(margins[1:] != margins[:-1], True)
    f1 = np.where(ends, 2 * hits / (np.arange(1, len(hits) + 1) + max(hits[-1], 1)), -1)
    best = int(f1.argmax())
    return float((margins[best] + margins[min(best + 1, len(margins) - 1)]) / 2)


def _scored(model: Model, text_col: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros(1 << model.bits, dtype=np.float32)
        weights[model.features] = model.weights
        for batch in batches:
            sums = np.full(batch.num_rows, model.bias)
            for begin, to, words in _scans(batch["row"].field(text_col)):
                row, feature = _features(words, model.bits)
                telling = weights[feature] != 0
                both = np.unique((row[telling] << model.bits) | feature[telling])
                sums[begin:to] += np.bincount(both >> model.bits, weights[both & ((1 << model.bits) - 1)], minlength=to - begin)
            score = 1 / (1 + np.exp(-np.clip(sums, -30, 30)))
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(score)], names=["row", "score"])

    return scan


def score(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """``row``, a struct of all columns of ``docs``, and ``score`` from 0 to 1 (likelier toxic)."""
    ensure_on_executors(docs.sparkSession)
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    return rows.mapInArrow(_scored(model, text_col), T.StructType([rows.schema["row"], T.StructField("score", T.DoubleType())]))
