"""Pack tokenized documents into as few sequences of fixed length as possible.

Lengths are whole numbers up to the capacity, so a table of how many pieces have each length has a
few thousand rows however many documents there are.  The plan is made on that table:

1. Large lengths, in order, are cut into groups of equal cardinality and rounded up to the largest
   of their group.
2. For those few sizes, a linear program over configurations (which sizes share a sequence) is
   solved by column generation.
3. Actual lengths take the places of the rounded ones; the last in a sequence may be longer.
4. What is left, and all small pieces, go where they fit best.

The plan is a list of runs: sequences in a row that hold the same lengths.  A piece finds its place
from its length and its rank among pieces of that length.

Defined results: a null text is packed like an empty one, as its closing token alone.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Callable, Iterator
from functools import cache
from itertools import pairwise
from string import ascii_letters, digits, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keepsake.llm.ranking import ranked
from keepsake.llm.words import LOWER, text_bytes
from keepsake.session import ensure_on_executors, new_run_dir

SEEN = 400_000
BLOCK_BYTES = 1 << 21

WORD_END, PUNCTUATION = (np.isin(np.arange(256), list(x.encode())) for x in (ascii_letters + digits, punctuation))


@cache
def _tokenizer(spec: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(spec)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return tokenizer, {}


def _split(texts: pa.Array, data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Parts of texts that the vocabulary never joins, with A-Z in lower case, and how many precede each text.

    Parts end at a space or line break, and between a letter or digit and a punctuation mark.  Texts that
    may hold a special token are only split at spaces and keep their case.
    """
    plain = LOWER[data]
    apart = np.zeros(len(data) + 1, dtype=bool)
    apart[1:-1] = WORD_END[plain[:-1]] & PUNCTUATION[plain[1:]]
    latin = (plain[:-2] == 0xC3) & (plain[1:-1] != 0x97) & (plain[1:-1] != 0xB7)
    apart[2:-1] |= latin & PUNCTUATION[plain[2:]]
    special = pc.match_substring(texts, "<|").fill_null(False).to_numpy(zero_copy_only=False)
    if special.any():
        whole = np.repeat(special, np.diff(offsets))
        plain = np.where(whole, data, plain)
        apart[:-1] &= ~whole
    apart[offsets] = True
    inside = (plain != 0x20) & (plain != 0x0A)
    apart[1:-1] |= ~inside[:-1]
    starts = np.flatnonzero(inside & apart[:-1])
    sizes = np.add.reduceat(inside, starts, dtype=np.int64) if len(starts) else np.zeros(0, np.int64)
    places = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    parts = pa.StringArray.from_buffers(len(starts), pa.py_buffer(places), pa.py_buffer(plain[inside]))
    return parts, np.searchsorted(starts, offsets)


def _token_ids(parts: pa.Array, first: np.ndarray, ids_of: Callable[[list[str]], list[bytes]], end: int) -> tuple[np.ndarray, np.ndarray]:
    """The token ids of all texts, each closed by ``end``, and where each text's begin."""
    coded = parts.dictionary_encode()
    ids = [*ids_of(coded.dictionary.to_pylist()), np.array([end], "<u4").tobytes()]
    lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
    firsts = np.cumsum(lengths) - lengths
    order = np.insert(coded.indices.to_numpy(), first[1:], len(ids) - 1)
    upto = np.cumsum(lengths[order])
    places = np.arange(upto[-1]) + np.repeat(firsts[order] - upto + lengths[order], lengths[order])
    return np.frombuffer(b"".join(ids), "<u4")[places], np.concatenate([[0], upto[first[1:] + np.arange(len(first) - 1)]])


def _pieces(spec, capacity: int, end: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A scan that tokenizes texts and cuts those beyond the capacity.

    Each different part of the texts is tokenized once in a block of rows, and the first SEEN parts once in a worker.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, seen = _tokenizer(spec.value)

        def ids_of(parts: list[str]) -> list[bytes]:
            new = [part for part in parts if part not in seen]
            own = {part: array("I", x.ids).tobytes() for part, x in zip(new, tokenizer.encode_batch_fast(new, add_special_tokens=False), strict=True)}
            if len(seen) < SEEN:
                seen.update(own)
            return [own[part] if part in own else seen[part] for part in parts]

        for batch in batches:
            data, offsets = text_bytes(batch["text"])
            at = 0
            while at < batch.num_rows:
                to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + BLOCK_BYTES, "right")) - 1)
                ids, firsts = _token_ids(*_split(batch["text"].slice(at, to - at), data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at]), ids_of, end)
                found = []
                for k, (first, last) in enumerate(pairwise(firsts.tolist()), at):
                    for piece, start in enumerate(range(first, last, capacity)):
                        part = ids[start : min(start + capacity, last)]
                        found.append((k, piece, start - first, len(part), zlib.crc32(part)))
                row, *columns = np.array(found, dtype=np.int64).reshape(-1, 5).T
                yield pa.RecordBatch.from_arrays([batch["id"].take(pa.array(row)), *map(pa.array, columns)], names=["id", "piece", "start", "length", "crc"])
                at = to

    return scan


def _configurations(sizes: np.ndarray, counts: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """How often to use which numbers of each size, from a linear program solved by column generation."""
    basis = np.diag(np.maximum(capacity // sizes, 1)).astype(float)
    for _ in range(40 * len(sizes)):
        amounts, worth = np.linalg.solve(basis, counts), np.linalg.solve(basis.T, np.ones(len(sizes)))
        best, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
        for room in range(int(sizes.min()), capacity + 1):
            fits = np.where(sizes <= room, best[np.maximum(room - sizes, 0)] + worth, -1)
            pick = int(fits.argmax())
            if fits[pick] > best[room - 1] + 1e-12:
                best[room], last[room] = fits[pick], pick
            else:
                best[room] = best[room - 1]
        if best[capacity] <= 1 + 1e-7:
            break
        column, room = np.zeros(len(sizes)), capacity
        while room > 0:
            if last[room] < 0:
                room -= 1
            else:
                column[last[room]] += 1
                room -= int(sizes[last[room]])
        change = np.linalg.solve(basis, column)
        ratio = np.where(change > 1e-9, amounts / np.where(change > 1e-9, change, 1), np.inf)
        basis[:, int(ratio.argmin())] = column
    amounts = np.floor(np.linalg.solve(basis, counts) + 1e-6)
    return [(basis[:, k].astype(int), int(n)) for k, n in enumerate(amounts) if n >= 1]


class _Runs:
    """Sequences that are still open: how many hold the same lengths, by the room that they have left."""

    def __init__(self, capacity: int) -> None:
        self.capacity, self.by_room = capacity, [[] for _ in range(capacity + 1)]

    def add(self, held: tuple[int, ...], count: int, room: int) -> None:
        if count:
            self.by_room[room].append((held, count))

    def best_fit(self, length: int, count: int) -> None:
        """Put pieces of one length where the least room is left, else into new sequences."""
        room = length
        while count and room <= self.capacity:
            if not self.by_room[room]:
                room += 1
                continue
            held, there = self.by_room[room].pop()
            count -= self._fill(held, there, room, length, count)
        while count:
            count -= self._fill((), -(-count // (self.capacity // length)), self.capacity, length, count)

    def _fill(self, held: tuple[int, ...], there: int, room: int, length: int, count: int) -> int:
        each = min(room // length, count)
        full = min(there, count // each)
        self.add((*held, *[length] * each), full, room - each * length)
        if held:
            self.add(held, there - full, room)
        return full * each


def plan(lengths: dict[int, int], capacity: int, groups: int = 24, small: float = 0.4) -> list[tuple[tuple[int, ...], int]]:
    """Runs of sequences: the lengths that each of them holds, and how many there are."""
    runs = _Runs(capacity)
    runs.add((capacity,), lengths.get(capacity, 0), 0)
    left = {k: n for k, n in lengths.items() if k < capacity}
    large = sorted((k for k in left if k >= small * capacity), reverse=True)
    if large:
        ends = np.cumsum([left[k] for k in large])
        of = np.minimum((ends - 1) * groups // ends[-1], groups - 1)
        members = [[k for k, g in zip(large, of, strict=True) if g == group] for group in np.unique(of)]
        sizes, counts = np.array([m[0] for m in members]), np.array([sum(left[k] for k in m) for m in members])
        for numbers, times in _configurations(sizes, counts, capacity):
            slots = np.repeat(np.arange(len(sizes)), numbers).tolist()
            while times:
                held: list[int] = []
                for g in slots[:-1]:
                    held += [k for k in members[g] if left[k] > held.count(k)][:1]
                # The last place goes to the largest piece that fits, which takes up what rounding left.
                room = capacity - sum(held)
                held += [k for k in large if k <= room and left[k] > held.count(k)][:1]
                if not held:
                    break
                same = min(times, *(left[k] // held.count(k) for k in set(held)))
                for k in held:
                    left[k] -= same
                runs.add(tuple(held), same, capacity - sum(held))
                times -= same
    for k in sorted(left, reverse=True):
        runs.best_fit(k, left[k])
    return [run for same in runs.by_room for run in same]


def _places(runs: list[tuple[tuple[int, ...], int]]) -> tuple[np.ndarray, ...]:
    """For each length and range of ranks: the first sequence and the offset there."""
    used: dict[int, int] = {}
    rows, sequence = [], 0
    for held, count in runs:
        offset = 0
        for k in held:
            rows.append((k, used.get(k, 0), sequence, offset))
            used[k] = used.get(k, 0) + count
            offset += k
        sequence += count
    length, rank, first, offset = np.array(sorted(rows), dtype=np.int64).reshape(-1, 4).T
    return (length << 48) + rank, rank, first, offset


def _placed(places) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, ranks, first, offset = places.value
        for batch in batches:
            rank = batch["rank"].to_numpy()
            at = np.searchsorted(keys, (batch["length"].to_numpy() << 48) + rank, "right") - 1
            columns = [batch[c] for c in ("id", "piece", "start", "length", "crc")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(first[at] + rank - ranks[at]), pa.array(offset[at])], names=["id", "piece", "start", "length", "crc", "sequence", "offset"])

    return scan


def pack(docs: DataFrame, tokenizer: str, capacity: int = 2048, end: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Where each document's tokens go, one row for each piece of it.

    ``tokenizer`` is the JSON text of a tokenizer file whose vocabulary keeps words apart; every
    document is closed by the token ``end``.  Returns ``id``, ``piece`` (from 0), ``start`` (of the
    document's tokens), ``length``, ``crc`` (of the ids as little-endian 32-bit numbers),
    ``sequence`` and ``offset`` there.
    """
    spark = docs.sparkSession
    ensure_on_executors(spark)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    numbers = [T.StructField(c, T.LongType()) for c in ("piece", "start", "length", "crc")]
    folder = new_run_dir(spark, "token_pieces")
    rows.mapInArrow(_pieces(spark.sparkContext.broadcast(tokenizer), capacity, end), T.StructType([rows.schema["id"], *numbers])).write.parquet(folder)
    pieces = spark.read.parquet(folder)
    lengths = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most one row per length up to the capacity
    places = spark.sparkContext.broadcast(_places(plan(lengths, capacity)))
    mixed = pieces.withColumn("mixed", F.xxhash64("id", "piece", "crc"))
    placed = ranked(mixed, ["length"], "mixed", ["id", "piece", "crc"], sum(lengths.values()))
    schema = T.StructType([rows.schema["id"], *numbers, T.StructField("sequence", T.LongType()), T.StructField("offset", T.LongType())])
    return placed.select("id", "piece", "start", "length", "crc", "rank").withColumn("rank", F.col("rank").cast("bigint")).mapInArrow(_placed(places), schema)
