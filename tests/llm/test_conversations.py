"""Operators on conversations, and source mixtures, against plain re-statements on small made-up rows."""

from __future__ import annotations

import collections
import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from keepsake.llm import groups, mixture, prefixes, repair

SCHEMA = "conv_id bigint, turn bigint, role string, text string, id string, place int, depth string, audit string"


def table(spark, rows):
    """Turns with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(*r, "x", 5, "y", "DD") for r in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def turns():
    """Made-up conversations that branch off each other, with NULLs, repeated rows, copies and a long one."""
    rng = random.Random(8)
    made = []
    for c in range(120):
        n = 150 if c in (70, 71) else rng.randrange(7)
        text = lambda k: f"{rng.choice('ab') if k % 3 == 2 else 'a'}{k}." + " long" * (3000 * (c == 9))
        made += [(c, k if k else None, ("user", "assistant")[k % 2] if rng.random() < 0.95 else None, text(k) if rng.random() < 0.97 else None) for k in range(n)]
    return [*made, made[5], made[-1]]


def by_conversation(rows):
    found = collections.defaultdict(list)
    for c, turn, role, text in rows:
        found[c].append((turn is not None, turn or 0, role or "", text or ""))
    return {c: sorted(r) for c, r in found.items()}


def test_the_trie_has_every_distinct_beginning(spark, turns):
    told = {c: [r[2:] for r in rows] for c, rows in by_conversation(turns).items()}
    told |= {c: [] for c in range(200, 204)}
    members = collections.defaultdict(list)
    for c, seq in told.items():
        for k in range(len(seq) + 1):
            members[tuple(seq[:k])].append(c)
    children = collections.Counter(node[:-1] for node in members if node)
    leaves, saved = collections.Counter(), collections.Counter()
    for node, own in members.items():
        for k in range(len(node) + 1):
            leaves[node[:k]] += not children[node]
            saved[node[:k]] += (len(own) - 1) * len(node[-1][1]) if node else 0
    digest = lambda ids: hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()
    want = [
        (min(own), len(node), min(members[node[:-1]]) if node else None, len(own), children[node], leaves[node], saved[node], digest(c for c in own if len(told[c]) == len(node)))
        for node, own in members.items()
    ]
    ids = spark.createDataFrame([(c,) for c in [*told, 200, None]], "conv_id bigint")
    nodes = prefixes.end_digests(prefixes.grow(table(spark, turns), ids))
    got = nodes.select("id", "depth", "parent_id", "members", "children", "leaves", "saved", "ends_sha256").collect()
    assert collections.Counter(map(tuple, got)) == collections.Counter(want)
    assert max(depth for _, depth, *_ in want) >= 150


def test_no_conversations_give_no_nodes(spark):
    assert prefixes.end_digests(prefixes.grow(table(spark, []))).count() == 0
    assert repair.plan(table(spark, [])).count() == 0


def wanted_repair(rows):
    """All edits up to the answer, by cost and then audit, over whole role strings."""
    def cost(kept):
        return {"u": "ua", "a": "ua", "s": "s", "x": ""}[kept.lower()]

    frontier = [(0, "", 0, "")]
    while frontier:
        frontier.sort(reverse=True)
        total, audit, k, roles = frontier.pop()
        if k == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return total, audit
        if len(roles) < len(rows) + 3:
            frontier += [(total + 2, audit + "I", k, roles + r) for r in "ua" if re.fullmatch("s?(ua)*u?", roles + r)]
        if k < len(rows):
            frontier.append((total + 3, audit + "D", k + 1, roles))
            if rows[k] != "-":
                own = total + rows[k].isupper()
                options = [(own, "K", rows[k].lower())] + [(own + 2, "R", r) for r in "ua"]
                frontier += [(t, audit + e, k + 1, roles + r) for t, e, r in options if re.fullmatch("s?(ua)*u?", roles + r)]


@given(st.text("xsuaXSUA-", max_size=5))
@settings(max_examples=150, deadline=None)
def test_repairs_are_cheapest_and_first_in_the_alphabet(rows):
    assert repair.cheapest_edits(rows) == wanted_repair(rows)


def test_very_long_conversations_are_repaired():
    assert repair.cheapest_edits("ua" * 20_000 + "u") == (2, "K" * 40_001 + "I")


def test_plans_count_faults_and_applied_edits_keep_texts(spark):
    # Made-up chat turns; texts stand for whole messages.
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),
        (2, 3, "user", "So"), (2, 5, "user", "Then?"), (2, 5, "user", "Then?"), (2, 9, "assistant", " \n"), (2, None, "assistant", None),
        (3, 1, "user", ""), (None, 1, "user", "Who?"),
    ]
    broken = table(spark, rows)
    plans = repair.plan(broken)
    assert {r[0]: tuple(r)[1:] for r in plans.collect()} == {
        1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (4, 2, 1, 1, 2, 12, "DKRDD"), 3: (0, 1, 0, 0, 0, 3, "D"), None: (0, 0, 0, 0, 0, 2, "KI"),
    }
    got = collections.defaultdict(list)
    for r in repair.apply(broken, plans).orderBy("place").collect():
        got[r.id].append((r.role, r.text, r.edit))
    assert got == {
        1: [("system", "Be kind.", "K"), ("user", "Hi!", "K"), ("assistant", "Hello.", "K")],
        2: [("user", "So", "K"), ("assistant", "Then?", "R")], None: [("user", "Who?", "K"), ("assistant", "", "I")],
    }


def test_joined_digests_cross_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        rows = spark.range(100).select(F.when(F.col("id") < 60, 1).otherwise(F.col("id")).alias("g"), "id")
        got = {r.g: r.sha256 for r in groups.joined_sha256(rows, ["g"], ["id"], F.col("id").cast("string"), "; ").collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    digest = lambda ids: hashlib.sha256("; ".join(map(str, ids)).encode()).hexdigest()
    assert got == {1: digest(range(60)), **{k: digest([k]) for k in range(60, 100)}}


@given(st.dictionaries(st.integers(1, 60_000), st.integers(1, 400), min_size=1, max_size=60), st.floats(0, 1))
@settings(max_examples=60, deadline=None)
def test_chosen_lengths_come_near_the_budget(counts, share):
    lengths, there = np.array(list(counts)), np.array(list(counts.values()))
    budget = int(share * int((lengths * there).sum()))
    taken = mixture.fit(lengths, there, budget)
    assert (taken >= 0).all() and (taken <= there).all()
    assert abs(int((lengths * taken).sum()) - budget) <= lengths.max() / 2


def test_small_budgets_are_met_exactly():
    lengths, there = np.array([7, 11, 400]), np.array([9, 5, 2])
    sums = {7 * a + 11 * b + 400 * c for a in range(10) for b in range(6) for c in range(3)}
    for budget in sorted(sums):
        assert int((lengths * mixture.fit(lengths, there, budget)).sum()) == budget


def test_sources_get_their_share_of_the_mix(spark):
    rng = random.Random(3)
    rows = [(k, "so it goes \n" * rng.randrange(9), rng.choice(["a", "a", "a", "b", None])) for k in range(900)] + [(None, None, "a"), (3, "w " * 40_000, "a"), (4, "one", "rare"), (4, "one", "rare"), (5, "x y", "none")]
    docs = spark.createDataFrame([(*r, "q", 1, 2.0) for r in rows], "doc_id bigint, text string, source string, id string, size int, target double")
    weights = spark.createDataFrame([("a", 1.0), ("b", 1.0), (None, 2.0), ("rare", 90.0)], "source string, weight double")
    got = mixture.mix(docs, weights, times=1.2, most=2, seed=1)
    first = sorted(map(repr, got.collect()))
    size = collections.Counter()
    for _, text, source in rows:
        size[source] += len((text or "").split())
    taken, target = collections.Counter(), {}
    for r in got.collect():
        assert r["size"] == 0 or r.taken in (0, r["size"], 2 * r["size"])
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert target["rare"] == 4 and target["none"] == 0 and sum(r.taken == 2 for r in got.where("source = 'rare'").collect()) == 2
    assert target["b"] == 2 * size["b"] and target[None] == 2 * size[None]
    assert sum(target.values()) == pytest.approx(1.2 * sum(size.values()))
    assert all(abs(taken[s] - t) <= 2 for s, t in target.items() if s != "a") and abs(taken["a"] - target["a"]) <= 20_000
    assert sorted(map(repr, mixture.mix(docs.repartition(7), weights, times=1.2, most=2, seed=1).collect())) == first


def test_an_empty_corpus_gives_an_empty_mix(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string, source string")
    assert mixture.mix(docs, spark.createDataFrame([("a", 1)], "source string, weight int")).count() == 0
