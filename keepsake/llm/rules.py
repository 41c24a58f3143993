"""A quality classifier made of a few readable rules over text counts.

Small boosted trees over a bounded sample of labelled rows propose rules: every path from a root is a
conjunction of comparisons.  A lasso logistic regression picks and weighs a few of them.  The model
is a Spark column expression, so scoring is part of any query plan.

Defined results: a text without words has all shares at zero and is scored like any other.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keepsake.llm.ranking import least

#: A comparison: input number, threshold, and whether the input must lie above it.
Test = tuple[int, float, bool]


@dataclass(frozen=True)
class Settings:
    """``rows`` bounds the labelled rows that learning reads; ``decision`` is the score at the best cut."""

    rows: int = 50_000
    trees: int = 30
    depth: int = 3
    cuts: int = 32
    shrink: float = 0.3
    least: int = 5
    lasso: float = 0.002
    steps: int = 1500
    decision: float = 0.5
    seed: int = 5


@dataclass(frozen=True)
class Model:
    inputs: tuple[str, ...]
    rules: tuple[tuple[Test, ...], ...]
    weights: tuple[float, ...]
    bias: float

    def score(self) -> Column:
        """The chance of label 1, over columns named like the inputs."""
        total = F.lit(self.bias)
        for rule, weight in zip(self.rules, self.weights, strict=True):
            tests = [F.col(self.inputs[i]) > cut if above else F.col(self.inputs[i]) <= cut for i, cut, above in rule]
            total = total + F.when(reduce(and_, tests), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def _grow(x: np.ndarray, slope: np.ndarray, curve: np.ndarray, rows: np.ndarray, cuts: list[np.ndarray], path: tuple[Test, ...], s: Settings, out: np.ndarray, rules: dict) -> None:
    """Split rows where the loss falls most; note every path, and each leaf's step in ``out``."""
    if path:
        rules[tuple(sorted(path))] = None
    best, pick = 1e-6, None
    if len(path) < s.depth and len(rows) >= 2 * s.least:
        worth = slope[rows].sum() ** 2 / (curve[rows].sum() + 1)
        for i, options in enumerate(cuts):
            bin_of = np.searchsorted(options, x[rows, i])
            g, h, n = (np.cumsum(np.bincount(bin_of, w, len(options) + 1))[:-1] for w in (slope[rows], curve[rows], np.ones(len(rows))))
            gain = g**2 / (h + 1) + (slope[rows].sum() - g) ** 2 / (curve[rows].sum() - h + 1) - worth
            gain[(n < s.least) | (len(rows) - n < s.least)] = 0
            if len(gain) and gain.max() > best:
                best, pick = gain.max(), (i, float(options[gain.argmax()]))
    if pick is None:
        out[rows] = slope[rows].sum() / (curve[rows].sum() + 1)
        return
    above = x[rows, pick[0]] > pick[1]
    for side, part in ((False, rows[~above]), (True, rows[above])):
        _grow(x, slope, curve, part, cuts, (*path, (*pick, side)), s, out, rules)


def _holds(x: np.ndarray, rule: tuple[Test, ...]) -> np.ndarray:
    return reduce(and_, [(x[:, i] > cut) == above for i, cut, above in rule])


def learn(labelled: DataFrame, inputs: list[str], label: str = "label", settings: Settings = Settings()) -> Model:
    """Fit rules on the columns ``inputs`` of rows whose ``label`` is 0 or 1; others are left out.

    Of more than ``settings.rows`` rows, those with the least seeded hashes of all their columns are read.
    With an id among the columns, rows with equal inputs are drawn one by one.
    """
    draw = F.xxhash64(F.lit(settings.seed), *labelled.columns).alias("_draw")
    rows = labelled.where(F.col(label).isNotNull()).select(draw, *[F.col(c).cast("double").alias(c) for c in inputs], F.col(label).cast("int").alias("y"))
    table = least(rows, "_draw", settings.rows).drop("_draw").toPandas().sort_values([*inputs, "y"])
    x, y = table[inputs].to_numpy(), table["y"].to_numpy(float)
    if not len(y) or y.min() == y.max():
        return Model(tuple(inputs), (), (), 0.0 if not len(y) else 4.0 * (2 * float(y[0]) - 1))
    middle = lambda v: np.unique((v[1:] + v[:-1]) / 2) if len(v) > 1 else np.zeros(0)
    cuts = [middle(np.unique(np.quantile(x[:, i], np.linspace(0, 1, settings.cuts + 1)))) for i in range(len(inputs))]
    # Half of the cuts follow the rarer label, whose rows may all lie in a narrow range.
    rare = x[y == (y.mean() < 0.5)]
    cuts = [np.unique(np.concatenate([c, middle(np.unique(np.quantile(rare[:, i], np.linspace(0, 1, settings.cuts + 1))))])) for i, c in enumerate(cuts)]
    total, rules = np.zeros(len(y)), {}
    for _ in range(settings.trees):
        p, step = 1 / (1 + np.exp(-total)), np.zeros(len(y))
        _grow(x, y - p, p * (1 - p), np.arange(len(y)), cuts, (), settings, step, rules)
        total += settings.shrink * step
    found = list(rules)
    hits = np.array([_holds(x, r) for r in found], dtype=np.float32).T
    weights, bias = _lasso(hits, y, settings)
    used = np.flatnonzero(weights)
    bias -= _cut(hits[:, used] @ weights[used] + bias, y) - np.log(settings.decision / (1 - settings.decision))
    return Model(tuple(inputs), tuple(found[k] for k in used), tuple(float(weights[k]) for k in used), float(bias))


def _lasso(hits: np.ndarray, y: np.ndarray, s: Settings) -> tuple[np.ndarray, float]:
    """Logistic weights under an L1 penalty, by accelerated proximal steps."""
    n, m = hits.shape
    vector = np.ones(m + 1, dtype=np.float32)
    wide = np.hstack([hits, np.ones((n, 1), np.float32)])
    for _ in range(20):
        vector = wide.T @ (wide @ vector)
        size = float(np.linalg.norm(vector))
        vector /= size
    rate = 4 * n / (1.05 * size)
    w = ahead = np.zeros(m + 1)
    for k in range(s.steps):
        slope = wide.T @ (1 / (1 + np.exp(-(wide @ ahead.astype(np.float32)))) - y).astype(np.float32) / n
        new = ahead - rate * slope
        new[:-1] = np.sign(new[:-1]) * np.maximum(np.abs(new[:-1]) - rate * s.lasso, 0)
        w, ahead = new, new + k / (k + 3) * (new - w)
    return w[:-1], float(w[-1])


def _cut(margins: np.ndarray, y: np.ndarray) -> float:
    """The margin that parts the labels best, each label counting the same in total."""
    order = np.argsort(margins, kind="stable")
    margins, y = margins[order], y[order]
    right = np.cumsum(1 - y) / (1 - y).sum() + 1 - np.cumsum(y) / y.sum()
    right[:-1][margins[1:] - margins[:-1] < 1e-9] = -1
    best = int(right[:-1].argmax())
    return float((margins[best] + margins[best + 1]) / 2)
