"""A trie of conversations: which beginnings they share, and what sharing them saves.

A node stands for a distinct sequence of first turns, from the empty one at the root.  Nodes are found
by peeling: conversations of the greatest depth come first; at each depth those that end there are merged
with what is left of deeper ones; then everything loses its last turn and is grouped again.  A merged
node goes on as one row with its sums, so each node is handled once, however many conversations share it.

Peeling runs in many tasks at once.  A beginning that more than sqrt(n) conversations share, of n turns in
all, is *common*.  There are fewer than sqrt(n) such nodes.  What lies below them falls into groups of at most
sqrt(n) conversations, each of which one task peels.  The common nodes then take up the sums of the groups.

A beginning is known by a 128-bit key: the exclusive-or of the hashes of its turns and their places.

Defined results: a null role or text is an empty one; turns without a number come first, and turns with the
same number are ordered by a hash of role and text; rows without an id are left out; no conversations, no nodes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keepsake.llm.groups import joined_sha256, numbered, whole_groups
from keepsake.session import ensure_on_executors, new_run_dir

#: ``key_a`` and ``key_b`` name a node; ``above_a`` and ``above_b`` its parent.  ``id`` is the least member's.
NODES = "key_a long, key_b long, above_a long, above_b long, id long, depth long, parent_id long, members long, children long, leaves long, saved long"
NAMES = [field.split()[0] for field in NODES.split(", ")]
KEY, ABOVE, TOP = ["key_a", "key_b"], ["above_a", "above_b"], ["top_a", "top_b"]


@dataclass
class Trie:
    """``nodes`` as NODES says, and ``ends``: for each conversation its ``id`` and the key of the node where it ends."""

    nodes: DataFrame
    ends: DataFrame


def _peel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes below common ones, from the turns of whole groups, ordered by conversation and depth."""
    for block in whole_groups(batches):
        c = {name: block[name].to_numpy(zero_copy_only=False) for name in (*KEY, *ABOVE, "id", "depth", "length", "place")}
        depth, n = c["depth"], len(c["depth"])
        # A group's conversations begin at its top, so a row that doesn't go on from the one before is a top.
        goes_on = np.zeros(n, dtype=bool)
        goes_on[1:] = (c["place"][1:] != 1) & (c["id"][1:] == c["id"][:-1])
        ends = np.flatnonzero(~np.append(goes_on[1:], False))
        ends = ends[np.argsort(-depth[ends], kind="stable")]
        last = -depth[ends]
        at = np.zeros(0, dtype=np.int64)  # for each surviving node a row of its least member, at the node's depth
        sums = np.zeros((0, 4), dtype=np.int64)  # members, children, leaves, saved
        nodes, found = 0, []
        waiting = np.zeros(0, dtype=np.int64)  # numbers of the nodes that survived
        parents: list[tuple[np.ndarray, np.ndarray]] = []
        level = int(depth.max())
        while level > 0:
            ended = ends[np.searchsorted(last, -level, "left") : np.searchsorted(last, -level, "right")]
            rows = np.concatenate([at, ended])
            if not len(rows):
                level = int(-last[np.searchsorted(last, -level, "right")]) if last[-1] > -level else 0
                continue
            sums = np.concatenate([sums, np.tile(np.array([[1, 0, 0, 0]]), (len(ended), 1))])
            order = np.lexsort((c["id"][rows], c["key_b"][rows], c["key_a"][rows]))
            rows, sums = rows[order], sums[order]
            new = np.ones(len(rows), dtype=bool)
            new[1:] = (c["key_a"][rows[1:]] != c["key_a"][rows[:-1]]) | (c["key_b"][rows[1:]] != c["key_b"][rows[:-1]])
            starts = np.flatnonzero(new)
            came = order < len(waiting)
            parents.append((waiting[order[came]], c["id"][rows[starts]][np.cumsum(new)[came] - 1]))
            rows, sums = rows[starts], np.add.reduceat(sums, starts)
            sums[:, 2] += sums[:, 1] == 0
            sums[:, 3] += (sums[:, 0] - 1) * c["length"][rows]
            found.append((rows, sums))
            numbers = np.arange(nodes, nodes + len(rows))
            nodes += len(rows)
            on = goes_on[rows]
            at, waiting = rows[on] - 1, numbers[on]
            # To its parent a node brings its members, itself as a child, its leaves and its savings.
            sums = sums[on]
            sums[:, 1] = 1
            level -= 1
        rows, sums = np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])
        parent, has = np.zeros(nodes, dtype=np.int64), np.zeros(nodes, dtype=bool)
        for number, conversation in parents:
            parent[number], has[number] = conversation, True
        columns = [pa.array(c[name][rows]) for name in (*KEY, *ABOVE, "id", "depth")]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(parent, mask=~has), *(pa.array(np.ascontiguousarray(sums[:, k])) for k in range(4))], names=NAMES)


def _gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Finish the common nodes, from the deepest up; fewer than the square root of the number of turns."""
    rows = sorted((row for batch in batches for row in batch.to_pylist()), key=lambda row: -row["depth"])
    nodes = {(row["key_a"], row["key_b"]): row for row in rows}
    for row in rows:
        row["leaves"] += row["children"] == 0
        row["saved"] += (row["members"] - 1) * row["length"]
        if row["depth"]:
            above = nodes[row["above_a"], row["above_b"]]
            row["parent_id"] = above["id"]
            above["children"] += 1
            above["leaves"] += row["leaves"]
            above["saved"] += row["saved"]
    if rows:
        yield pa.RecordBatch.from_pylist([{name: row.get(name) for name in NAMES} for row in rows], pa.schema([(name, pa.int64()) for name in NAMES]))


def grow(turns: DataFrame, conversations: DataFrame | None = None, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> Trie:
    """The trie of all conversations in ``turns``; ids are whole numbers.

    ``conversations`` names further ones by ``id_col``.  Those without turns end at the root.  ``saved``
    counts the characters, in a node and all below it, that are stored once and not for each member.
    """
    spark = turns.sparkSession
    ensure_on_executors(spark)
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    rows = turns.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("bigint").alias("id"), F.col(turn_col).alias("turn"), F.xxhash64(F.lit(1), role, text).alias("a"), F.xxhash64(F.lit(2), role, text).alias("b"), F.char_length(text).cast("bigint").alias("length")
    )
    rows = numbered(rows, ["id"], ["turn", "a", "b"]).withColumnRenamed("place", "depth")
    so_far = Window.partitionBy("id").orderBy("turn", "a", "b")
    own = rows.withColumns({"own_a": F.xxhash64("depth", "a", "b"), "own_b": F.xxhash64("b", "depth", "a")})
    upto = so_far.rowsBetween(Window.unboundedPreceding, 0)
    keys = own.withColumns({"key_a": F.bit_xor("own_a").over(upto), "key_b": F.bit_xor("own_b").over(upto), "ends": F.lead("depth").over(so_far).isNull()})
    folder = new_run_dir(spark, "prefix_turns")
    keys.select("id", "depth", "length", "ends", *KEY, F.col("key_a").bitwiseXOR(F.col("own_a")).alias("above_a"), F.col("key_b").bitwiseXOR(F.col("own_b")).alias("above_b")).write.parquet(folder)
    rows = spark.read.parquet(folder)
    most = isqrt(rows.count())

    ends = rows.where("ends").select("id", *KEY)
    if conversations is not None:
        others = conversations.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("bigint").alias("id")).distinct()
        ends = ends.unionByName(others.join(ends, "id", "left_anti").select("id", *[F.lit(0).cast("bigint").alias(c) for c in KEY]))

    root = ends.agg(F.min("id").alias("id"), F.count("*").alias("members")).where("members > 0")
    root = root.select(*[F.lit(0).cast("bigint").alias(c) for c in (*KEY, *ABOVE, "depth", "length")], "id", "members")
    alike = rows.groupBy(*KEY).agg(*[F.min(c).alias(c) for c in (*ABOVE, "depth", "length", "id")], F.count("*").alias("members"))
    common_folder = new_run_dir(spark, "common_prefixes")
    alike.where(F.col("members") > most).unionByName(root).write.parquet(common_folder)
    common = F.broadcast(spark.read.parquet(common_folder))  # fewer than sqrt(n) rows, and the root

    # Below the common nodes a conversation belongs to the group of its first node there.
    marked = rows.join(common.select(*KEY, F.lit(True).alias("common")), KEY, "left").where("common is null").drop("common", "ends")
    along = Window.partitionBy("id").orderBy("depth")
    below = marked.withColumns({top: F.first(key).over(along) for top, key in zip(TOP, KEY, strict=True)})
    peeled_folder = new_run_dir(spark, "peeled_prefixes")
    numbered(below, TOP, ["id", "depth"]).drop(*TOP).mapInArrow(_peel, NODES).write.parquet(peeled_folder)
    peeled = spark.read.parquet(peeled_folder)

    tops = peeled.where("parent_id is null").groupBy(*ABOVE).agg(F.count("*").alias("children"), *[F.sum(c).alias(c) for c in ("leaves", "saved")])
    sums = tops.select(F.col("above_a").alias("key_a"), F.col("above_b").alias("key_b"), "children", "leaves", "saved")
    upper_folder = new_run_dir(spark, "common_nodes")
    upper = spark.read.parquet(common_folder).join(sums, KEY, "left").fillna(0, ["children", "leaves", "saved"])
    upper.repartition(1).mapInArrow(_gather, NODES).write.parquet(upper_folder)
    upper = spark.read.parquet(upper_folder)

    names = F.broadcast(upper.select(F.col("key_a").alias("above_a"), F.col("key_b").alias("above_b"), F.col("id").alias("common_id")))
    lower = peeled.join(names, ABOVE, "left").withColumn("parent_id", F.coalesce("parent_id", "common_id"))
    return Trie(lower.select(*NAMES).unionByName(upper.select(*NAMES)), ends)


def end_digests(trie: Trie) -> DataFrame:
    """``trie.nodes`` with ``ends_sha256``: of the ids that end at each node, in order, joined by commas."""
    digests = joined_sha256(trie.ends, KEY, ["id"], F.col("id").cast("string"), ",").withColumnRenamed("sha256", "ends_sha256")
    nothing = F.sha2(F.lit("").cast("binary"), 256)
    return trie.nodes.join(digests, KEY, "left").withColumn("ends_sha256", F.coalesce("ends_sha256", nothing))
