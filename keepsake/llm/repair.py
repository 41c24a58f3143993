"""Repair conversations whose turns are damaged, by the cheapest edits.

A well-formed conversation is empty, or it has at most one system turn, at the start, and then user
and assistant in turns; the assistant has the last word.  Blank turns and exact repeats of an earlier
turn must go.

The cheapest edits are found as a lightest derivation (Knuth's generalisation of Dijkstra's method).
An item says: from this row on, after these roles, the rest can be made well formed.  Each edit deduces
one item from another and from a row.  Items leave the agenda by cost; the first that is about all
rows from the start is the answer.

An audit lists the edits by their initials: D(elete), I(nsert), K(eep), R(erole).  Of audits with equal
costs the first in the alphabet counts.  Edits are put in front of an audit, and two edits of one item
never have the same initial, so the first letter settles every tie and no audits need be compared.

Defined results: rows without an id form one conversation; a null role or text is an empty one; turns
without a number come first; turns with the same number are ordered by role, the start of their text and its hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keepsake.llm.groups import numbered, whole_groups
from keepsake.session import ensure_on_executors

SPACES = " \t\n\v\f\r"
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1

#: What came before: nothing, a system turn, a user turn or an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The states that a turn of each role may follow, and that a conversation may end in.
FOLLOWS = {SYSTEM: (START,), USER: (START, SYSTEM, ASSISTANT), ASSISTANT: (USER,)}
ENDS = (START, ASSISTANT)
ROLES = {USER: "user", ASSISTANT: "assistant"}

COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal")


def cheapest_edits(rows: str) -> tuple[int, str]:
    """Cost and audit for a row of signs: ``s``, ``u``, ``a`` or ``x`` for a role, in capitals if truncated; ``-`` must go."""
    agenda = [(0, 0, "", state, None) for state in ENDS]  # cost, rows that the item is about, edit, state before them, item behind
    found: dict[tuple[int, int], tuple[str, tuple[int, int] | None]] = {}
    while True:
        # At equal costs, items about fewer rows come first: a free edit leads from them to longer ones.
        cost, n, edit, state, behind = heappop(agenda)
        if (n, state) in found:
            continue
        found[here := (n, state)] = edit, behind
        if here == (len(rows), START):
            break
        for before in FOLLOWS[state] if state in ROLES else ():
            heappush(agenda, (cost + INSERT, n, "I", before, here))
        if n == len(rows):
            continue
        heappush(agenda, (cost + DELETE, n + 1, "D", state, here))
        row = rows[-1 - n]
        if row == "-" or state == START:
            continue
        cost += TRUNCATED * row.isupper()
        for before in FOLLOWS[state]:
            if row.lower() == "_sua"[state]:
                heappush(agenda, (cost, n + 1, "K", before, here))
            if state in ROLES:
                heappush(agenda, (cost + REROLE, n + 1, "R", before, here))
    total, audit, at = cost, [], here
    while at is not None:
        edit, at = found[at]
        audit.append(edit)
    return total, "".join(audit)


_short = lru_cache(1 << 16)(cheapest_edits)


def _plans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each conversation: its faults, and the cost and audit of its repair."""
    for block in whole_groups(batches):
        place, a, b, initial, blank, cut = (block[c].to_numpy(zero_copy_only=False) for c in ("place", "a", "b", "initial", "blank", "cut"))
        starts = np.flatnonzero(place == 1)
        first, of = place == 1, np.cumsum(place == 1)
        sums = lambda x: np.add.reduceat(x.astype(np.int64), starts)
        order = np.lexsort((place, b, a, of))
        again = np.zeros(len(place), dtype=bool)
        again[order[1:]] = (of[order[1:]] == of[order[:-1]]) & (a[order[1:]] == a[order[:-1]]) & (b[order[1:]] == b[order[:-1]])
        again &= ~blank
        cut = cut & ~blank & ~again
        known = block["turn"].is_valid().to_numpy(zero_copy_only=False)
        turn = block["turn"].fill_null(0).to_numpy()
        new = known & (first | ~np.roll(known, 1) | (turn != np.roll(turn, 1)))
        ends = np.append(starts[1:], len(place)) - 1
        lowest = turn[np.minimum(starts + sums(~known), ends)]
        gaps = np.where(known[ends], turn[ends] - lowest + 1 - sums(new), 0)
        was = np.roll(initial, 1)
        legal = first | ((initial == USER) & ((was == SYSTEM) | (was == ASSISTANT))) | ((initial == ASSISTANT) & (was == USER))
        signs = np.frombuffer(b"xsuaXSUA", np.uint8)[initial + 4 * cut]
        signs = np.where(blank | again, ord("-"), signs).astype(np.uint8).tobytes().decode()
        plans = [(_short if e - s < 100 else cheapest_edits)(signs[s : e + 1]) for s, e in zip(starts.tolist(), ends.tolist(), strict=True)]
        numbers = [gaps, sums(blank), sums(again), sums(cut), sums(~legal), np.array([p[0] for p in plans], dtype=np.int64)]
        yield pa.RecordBatch.from_arrays([block["id"].take(pa.array(starts)), *map(pa.array, numbers), pa.array([p[1] for p in plans])], names=["id", *COUNTS, "cost", "audit"])


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply audits to rows: a conversation's audit comes in a row of its own before its turns."""
    audit, at, state, place = "", 0, START, 0
    for batch in batches:
        plans, initials = batch["audit"].to_pylist(), batch["initial"].to_pylist()
        out: list[tuple[int, int | None, int, str | None, str]] = []
        for k, plan in enumerate(plans):
            if plan is not None:
                audit, at, state, place = plan, 0, START, 0
            else:
                edit, at = audit[at], at + 1
                if edit != "D":
                    state, place = (initials[k] if edit == "K" else USER if state != USER else ASSISTANT), place + 1
                    out.append((k, k, place, None if edit == "K" else ROLES[state], edit))
            while audit[at : at + 1] == "I":
                at, state, place = at + 1, (USER if state != USER else ASSISTANT), place + 1
                out.append((k, None, place, ROLES[state], "I"))
        rows, texts, places, roles, edits = zip(*out, strict=True) if out else ((),) * 5
        rows, texts = pa.array(rows, pa.int64()), pa.array(texts, pa.int64())
        role = pa.compute.coalesce(pa.array(roles, pa.string()), batch["role"].take(rows).cast(pa.string()))
        yield pa.RecordBatch.from_arrays(
            [batch["id"].take(rows), pa.array(places, pa.int64()), role, batch["text"].take(texts).cast(pa.string()).fill_null(""), pa.array(edits, pa.string())], names=["id", "place", "role", "text", "edit"]
        )


def _rows(turns: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    initial = sum((F.when(F.left(role, F.lit(1)) == letter, state).otherwise(0) for letter, state in (("s", SYSTEM), ("u", USER), ("a", ASSISTANT))), F.lit(0))
    rows = turns.select(F.col(id_col).alias("id"), F.col(turn_col).cast("bigint").alias("turn"), role.alias("role"), text.alias("text"), initial.alias("initial"))
    return rows.withColumns({"start": F.left("text", F.lit(64)), "a": F.xxhash64(F.lit(1), "role", "text"), "b": F.xxhash64(F.lit(2), "role", "text")})


#: The order of a conversation's turns.  Rows that it leaves open are equal.
ORDER: tuple[Column | str, ...] = ("turn", "role", "start", "a", "b")


def plan(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """For each conversation its ``id``, faults and cheapest repair: ``cost`` and ``audit``.

    Faults are ``gaps`` (numbers missing between the first and last turn), the turns that are ``blank``,
    ``duplicate`` or else ``truncated`` (they don't end in ``.``, ``!`` or ``?``), and ``illegal``, the
    neighbours whose roles don't follow each other.  Texts stay where they are; only signs are shuffled.
    """
    ensure_on_executors(turns.sparkSession)
    end = F.right(F.rtrim("text", F.lit(SPACES)), F.lit(1))
    rows = _rows(turns, id_col, turn_col, role_col, text_col).withColumns({"blank": end == "", "cut": ~end.isin(".", "!", "?")}).drop("text")
    schema = T.StructType([T.StructField("id", turns.schema[id_col].dataType), *[T.StructField(c, T.LongType()) for c in (*COUNTS, "cost")], T.StructField("audit", T.StringType())])
    return numbered(rows, ["id"], list(ORDER)).drop("role", "start").mapInArrow(_plans, schema)


def apply(turns: DataFrame, plans: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """The repaired turns: ``id``, ``place`` from 1, ``role``, ``text`` and the ``edit`` that each comes from."""
    ensure_on_executors(turns.sparkSession)
    rows = _rows(turns, id_col, turn_col, role_col, text_col).withColumn("audit", F.lit(None).cast("string"))
    both = rows.unionByName(plans.select("id", "audit"), allowMissingColumns=True)
    ordered = numbered(both, ["id"], [F.col("audit").isNull(), *ORDER])
    schema = T.StructType([T.StructField("id", turns.schema[id_col].dataType), T.StructField("place", T.LongType()), *[T.StructField(c, T.StringType()) for c in ("role", "text", "edit")]])
    return ordered.select("id", "role", "text", "initial", "audit", "place").mapInArrow(_edited, schema)
