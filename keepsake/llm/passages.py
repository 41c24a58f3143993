"""Substring dedup: cut out passages that an earlier document already holds.

Windows of some consecutive words are the edges of a De Bruijn graph over all documents.
A word goes if it lies in a window whose words also begin in a document with a smaller id.
Shuffling every window would cost more than the texts, so the graph is compacted first:

1. Of the short runs of words in a window, the one with the least hash is its *anchor*.
   Equal windows have equal anchors, and a text has about a fifth as many anchors as words.
   All windows of one anchor form a *path*; its words are hashed together.
2. Documents that share an anchor meet through a shuffle on it.  If an earlier document has
   the same path, the path is repeated as a whole.  Where documents agree on the anchor
   but not on the path, the graph branches, and the path's windows are looked up one by one.
3. Results come back as coordinates (document, word) and are joined to the texts.  Words go
   where the hash found there fits.  Equal hashes alone decide: the words of the earlier
   document are not compared.

Copies inside one batch of rows are settled before the shuffle, so an anchor that a third of
all documents share sends a few rows per batch.

Defined results: a null text has no words; documents without an id stay whole and repeat
nothing; rows with the same id never cut each other; texts shorter than a window stay whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keepsake.llm.words import Words, blocks, covered, mixed, powers, sliding, window_hashes
from keepsake.session import ensure_on_executors, new_run_dir

ANCHOR_WORDS = 5
#: Different paths of one anchor that a batch sends to the shuffle; its others go on as branches.
PATHS_SENT = 8

_BASE = np.uint64(0xA0761D6478BD642F)
_BASE_INVERSE = np.uint64(pow(0xA0761D6478BD642F, -1, 1 << 64))
_TAG = np.uint64(0x7FFFFFFF)
_BRANCH = np.int64(1 << 31)

FOUND = "key bigint, path bigint, doc bigint, place bigint, shared boolean, known array<bigint>"


def _paths(words: Words, window: int) -> tuple[np.ndarray, ...]:
    """Each anchor's word, hash, and the first and last window that it stands for, with their joint hash."""
    hashes = words.hashes()
    n, size = len(hashes), min(ANCHOR_WORDS, window)
    width = window - size + 1
    runs, _ = window_hashes(hashes, words.first, size)
    left = np.repeat(words.first[1:], words.counts) - np.arange(n)
    least = np.where(left >= window, sliding(runs, width, np.minimum), np.uint64(0))
    at = np.flatnonzero((sliding(least[::-1], width, np.maximum)[::-1] == runs) & (runs > 0))
    low, high = np.full(len(at), n), np.full(len(at), -1)
    for back in range(width):
        start = at - back
        mine = (start >= 0) & (least[start] == runs[at])
        low[mine] = start[mine]
        high[mine] = np.maximum(high[mine], start[mine])
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(hashes * powers(_BASE, n), out=sums[1:])
    whole = (sums[high + window] - sums[low]) * powers(_BASE_INVERSE, n + 1)[low]
    path = mixed(whole + mixed(((at - low) * 4096 + (high - low)).astype(np.uint64) + np.uint64(1)))
    return at, runs[at], low, high, path


def _packed(doc: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Entries as one list per document."""
    order = np.argsort(doc, kind="stable")
    ids, first = np.unique(doc[order], return_index=True)
    return ids, pa.ListArray.from_arrays(pa.array(np.append(first, len(doc)).astype(np.int32)), pa.array(entries[order]))


def _rows(key, path, doc, place, shared, known_doc, known) -> pa.RecordBatch:
    """Rows of FOUND: what still has to meet others, and what a batch has settled by itself."""
    ids, lists = _packed(known_doc, known)
    n, m = len(key), len(ids)
    spread = mixed(ids.astype(np.uint64) + np.uint64(0x5851F42D4C957F2D)).view(np.int64)
    join = lambda a, b: pa.array(np.concatenate([a, b]))
    return pa.RecordBatch.from_arrays(
        [
            join(key.view(np.int64), spread), join(path.view(np.int64), np.zeros(m, np.int64)),
            join(doc, ids), join(place.astype(np.int64), np.zeros(m, np.int64)), join(shared, np.zeros(m, bool)),
            pa.concat_arrays([pa.nulls(n, pa.list_(pa.int64())), lists.cast(pa.list_(pa.int64()))]),
        ],
        names=["key", "path", "doc", "place", "shared", "known"],
    )


def _entries(place: np.ndarray, path: np.ndarray, branch: np.ndarray | int) -> np.ndarray:
    """Word position, whether the path branches, and part of the path's hash in one number."""
    return (place.astype(np.int64) << 32) | np.where(branch, _BRANCH, 0) | (path & _TAG).astype(np.int64)


def _with_id(batch: pa.RecordBatch) -> pa.RecordBatch:
    return batch.filter(batch["doc"].is_valid()) if batch["doc"].null_count else batch


def _anchored(window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A scan that finds the paths of every document, and settles those with a copy in the same batch."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in map(_with_id, batches):
            ids, parts = batch["doc"].to_numpy(), []
            for begin, to, words in blocks(batch["text"]):
                at, key, _, _, path = _paths(words, window)
                row = words.rows()[at]
                parts.append((key, path, ids[begin:to][row], at - words.first[row]))
            if not parts:
                continue
            key, path, doc, place = (np.concatenate(x) for x in zip(*parts, strict=True))
            order = np.lexsort((doc, path, key))
            key, path, doc, place = key[order], path[order], doc[order], place[order]
            if not len(key):
                continue
            new_key = np.append(True, key[1:] != key[:-1])
            new_path = new_key | np.append(True, path[1:] != path[:-1])
            of_key, of_path = np.cumsum(new_key) - 1, np.cumsum(new_path) - 1
            copied = doc > doc[np.flatnonzero(new_path)][of_path]
            starts = np.flatnonzero(new_key)
            shared = (np.minimum.reduceat(doc, starts) < np.maximum.reduceat(doc, starts))[of_key]
            late = shared & (of_path - of_path[starts][of_key] >= PATHS_SENT) & ~copied
            send, known = ~copied & ~late, copied | late
            yield _rows(key[send], path[send], doc[send], place[send], shared[send], doc[known], _entries(place[known], path[known], late[known]))

    return scan


def _branches(window: int, text_col: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A scan over texts with their entries that finds the single windows of paths that branch."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.filter(b["entries"].is_valid()) for b in batches):
            ids, parts = batch["doc"].to_numpy(), []
            for begin, to, words in blocks(batch["row"].field(text_col)):
                at, _, low, high, path = _paths(words, window)
                there = _checked(words, at, path, batch["entries"].slice(begin, to - begin), branch=True)
                edges, inside = window_hashes(words.hashes(), words.first, window)
                wanted = np.zeros(len(edges) + 1, dtype=np.int64)
                np.add.at(wanted, low[there], 1)
                np.add.at(wanted, high[there] + 1, -1)
                start = np.flatnonzero((np.cumsum(wanted)[:-1] > 0) & inside)
                row = words.rows()[start]
                parts.append((edges[start], ids[begin:to][row], start - words.first[row]))
            if not parts:
                continue
            key, doc, place = (np.concatenate(x) for x in zip(*parts, strict=True))
            order = np.lexsort((doc, key))
            key, doc, place = key[order], doc[order], place[order]
            if not len(key):
                continue
            new = np.append(True, key[1:] != key[:-1])
            copied = doc > doc[np.flatnonzero(new)][np.cumsum(new) - 1]
            send = ~copied
            yield _rows(key[send], key[send], doc[send], place[send], np.zeros(send.sum(), bool), doc[copied], _entries(place[copied], key[copied], 0))

    return scan


def _listed(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The row and value of all list elements."""
    lists = lists.fill_null([]) if lists.null_count else lists
    counts = lists.value_lengths().to_numpy(zero_copy_only=False)
    return np.repeat(np.arange(len(lists)), counts), lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64)


def _checked(words: Words, at: np.ndarray, path: np.ndarray, entries: pa.Array, branch: bool) -> np.ndarray:
    """Which of the values ``path`` at the words ``at`` the entries name; the rest of an entry must fit, too."""
    row, value = _listed(entries)
    picked = ((value & _BRANCH) != 0) == branch
    row, value = row[picked], value[picked]
    place = words.first[row] + (value >> 32)
    place, value = place[ok := place < words.first[row + 1]], value[ok]
    spot = np.searchsorted(at, place)
    spot, place, value = spot[ok := spot < len(at)], place[ok], value[ok]
    fits = (at[spot] == place) & ((path[spot] & _TAG).astype(np.int64) == (value & np.int64(0x7FFFFFFF)))
    return np.unique(spot[fits])


def _cut(window: int, text_col: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A scan over texts with their entries that drops the words of repeated windows."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, n_words, n_removed = [], [], []
            for begin, to, words in blocks(batch["row"].field(text_col)):
                gone = np.zeros(len(words.start), dtype=bool)
                paths, edges = (batch[c].slice(begin, to - begin) for c in ("entries", "edges"))
                if paths.null_count < len(paths) or edges.null_count < len(edges):
                    at, _, low, high, path = _paths(words, window)
                    there = _checked(words, at, path, paths, branch=False)
                    mark = np.zeros(len(gone) + 1, dtype=np.int64)
                    np.add.at(mark, low[there], 1)
                    np.add.at(mark, high[there] + window, -1)
                    hashes, _ = window_hashes(words.hashes(), words.first, window)
                    single = _checked(words, np.arange(len(hashes)), hashes, edges, branch=False)
                    gone = (np.cumsum(mark)[:-1] > 0) | covered(single, window, len(gone))
                data, first = words.data.tobytes(), words.first
                cut = np.add.reduceat(np.append(gone, False).astype(np.int64), first[:-1]) * (words.counts > 0)
                for k in range(to - begin):
                    own = data[words.offsets[k] : words.offsets[k + 1]].split()
                    kept.append(b" ".join(compress(own, (~gone[first[k] : first[k + 1]]).tolist()) if cut[k] else own))
                n_words.append(words.counts)
                n_removed.append(cut)
            if kept:
                columns = [batch["doc"], pa.array(kept, pa.binary()).cast(pa.string()), pa.array(np.concatenate(n_words).astype(np.int64)), pa.array(np.concatenate(n_removed).astype(np.int64)), batch["row"]]
                yield pa.RecordBatch.from_arrays(columns, names=["doc", "kept", "n_words", "n_removed", "row"])

    return scan


def _entry(branch: Column) -> Column:
    """What _entries computes, for the rows that met in a shuffle."""
    return F.shiftleft("place", 32).bitwiseOR(F.when(branch, F.lit(1 << 31)).otherwise(F.lit(0)).cast("bigint")).bitwiseOR(F.col("path").bitwiseAND(F.lit(0x7FFFFFFF).cast("bigint")))


def _by_document(found: DataFrame, entry: Column, name: str) -> DataFrame:
    """One list of entries for each document."""
    lists = found.select("doc", F.coalesce("known", F.when(entry.isNotNull(), F.array(entry))).alias(name)).where(F.col(name).isNotNull())
    return lists.repartition("doc").groupBy("doc").agg(F.flatten(F.collect_list(name)).alias(name))


def cut_repeats(docs: DataFrame, window: int = 13, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove the words of every window of ``window`` words that also begins in a document with a smaller id.

    Windows are judged on the given texts, not on what other cuts leave.  Returns one row for each
    row of ``docs``: ``doc`` (its id), ``kept`` (the words left, joined by single spaces),
    ``n_words``, ``n_removed``, and ``row``, a struct of all its own columns.
    """
    spark = docs.sparkSession
    ensure_on_executors(spark)
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc"), F.struct(*[docs[c] for c in docs.columns]).alias("row"))

    found = texts.select("doc", F.col("row")[text_col].alias("text")).mapInArrow(_anchored(window), FOUND).repartition("key")
    same_path, same_key = Window.partitionBy("key", "path"), Window.partitionBy("key")
    found = found.withColumn("first", F.min("doc").over(same_path)).withColumn(
        "met", (F.min("doc").over(same_key) < F.max("doc").over(same_key)) | F.max("shared").over(same_key)
    )
    copied = F.col("first") < F.col("doc")
    folder = new_run_dir(spark, "repeated_passages")
    _by_document(found, F.when(copied | F.col("met"), _entry(~copied)), "entries").write.parquet(folder)
    entries = spark.read.parquet(folder)

    # Both joins read one shuffle of the texts.  For that reason this one keeps all rows and columns of it,
    # and the scan behind it leaves out texts that have no branches.
    branching = entries.where(F.exists("entries", lambda x: x.bitwiseAND(F.lit(1 << 31).cast("bigint")) != 0))
    edges = texts.join(branching, "doc", "left").mapInArrow(_branches(window, text_col), FOUND).repartition("key")
    edges = edges.withColumn("first", F.min("doc").over(same_key))
    single = _by_document(edges, F.when(F.col("first") < F.col("doc"), _entry(F.lit(False))), "edges")
    schema = T.StructType([
        T.StructField("doc", T.LongType()), T.StructField("kept", T.StringType()), T.StructField("n_words", T.LongType()),
        T.StructField("n_removed", T.LongType()), texts.schema["row"],
    ])
    return texts.join(entries, "doc", "left").join(single, "doc", "left").mapInArrow(_cut(window, text_col), schema)
