"""Byte-level BPE: encode whole texts with a published vocabulary, and decode token ids.

A piece of text is a doubly linked list of symbols.  A priority queue holds the merge rank of every
neighbouring pair; the best pair merges first, and an entry whose pair has changed since is skipped.
Most words repeat, so each worker keeps the tokens of words that it has seen, up to a limit.

Defined results: a null text is encoded like an empty one, to no tokens.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from functools import cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keepsake.session import ensure_on_executors

#: How a text is cut before merging: endings such as 's, then letters, digits and other marks with
#: a space before them, then white space.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
_DOUBLE_SPACE = re.compile(r"\s\s")
SEEN = 400_000
_LOW = (1 << 32) - 1


@cache
def _byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in vocabulary strings."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = (b for b in range(256) if b not in plain)
    return {b: chr(b) for b in plain} | {b: chr(256 + n) for n, b in enumerate(others)}


class _Seen(dict):
    """Remembers what ``make`` returns for the first SEEN keys; frequent words are among them."""

    def __init__(self, make: Callable[[str], bytes]) -> None:
        self.make = make

    def __missing__(self, key: str) -> bytes:
        value = self.make(key)
        if len(self) < SEEN:
            self[key] = value
        return value


class Encoder:
    """A vocabulary with its merges.  Token ids are passed on as little-endian 32-bit numbers."""

    def __init__(self, vocabulary: str) -> None:
        """``vocabulary`` is the JSON text of a tokenizer file with a byte-level BPE model."""
        spec = json.loads(vocabulary)
        ids, letters = spec["model"]["vocab"], _byte_letters()
        self.symbols = [ids[letters[b]] for b in range(256)]
        self.ranks: dict[int, int] = {}
        self.merged: list[int] = []
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.ranks[ids[left] << 32 | ids[right]] = rank
            self.merged.append(ids[left + right])
        self.special = {x["content"]: np.array([x["id"]], "<u4").tobytes() for x in spec["added_tokens"]}
        self.at_special = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))) if self.special else None
        bytes_of = {letter: b for b, letter in letters.items()}
        self.strings = [b""] * (max([*ids.values(), *(x["id"] for x in spec["added_tokens"])]) + 1)
        for string, n in ids.items():
            self.strings[n] = bytes(bytes_of[c] for c in string)
        for x in spec["added_tokens"]:
            self.strings[x["id"]] = x["content"].encode()
        self.pieces, self.words, self.firsts = _Seen(self._merge), _Seen(lambda word: self._cut(" " + word)), _Seen(self._cut)

    def _merge(self, piece: str) -> bytes:
        symbols = [self.symbols[b] for b in piece.encode("utf-8", "surrogatepass")]
        n, rank_of, merged = len(symbols), self.ranks.get, self.merged
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        queue = [rank << 32 | i for i in range(n - 1) if (rank := rank_of(symbols[i] << 32 | symbols[i + 1])) is not None]
        heapify(queue)
        while queue:
            entry = heappop(queue)
            i, rank = entry & _LOW, entry >> 32
            j = after[i]
            if j >= n or symbols[i] < 0 or rank_of(symbols[i] << 32 | symbols[j]) != rank:
                continue
            symbols[i], symbols[j] = merged[rank], -1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (rank := rank_of(symbols[i] << 32 | symbols[k])) is not None:
                    heappush(queue, rank << 32 | i)
            if (h := before[i]) >= 0 and (rank := rank_of(symbols[h] << 32 | symbols[i])) is not None:
                heappush(queue, rank << 32 | h)
        return np.array([x for x in symbols if x >= 0], dtype="<u4").tobytes()

    def _cut(self, text: str) -> bytes:
        return b"".join(map(self.pieces.__getitem__, PIECES.findall(text)))

    def _plain(self, text: str) -> bytes:
        """Tokens of a text without special tokens.

        A single space between two words always begins a piece, so each word can be looked up
        by itself.  Texts with white space in a row are cut as a whole.
        """
        if _DOUBLE_SPACE.search(text):
            return self._cut(text)
        first, *others = text.split(" ")
        return self.firsts[first] + b"".join(map(self.words.__getitem__, others))

    def encode(self, text: str) -> bytes:
        if not any(x in text for x in self.special):
            return self._plain(text)
        out, at = [], 0
        for found in self.at_special.finditer(text):
            out += [self._plain(text[at : found.start()]), self.special[found[0]]]
            at = found.end()
        return b"".join([*out, self._plain(text[at:])])

    def decode(self, ids: bytes) -> str:
        return b"".join(map(self.strings.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


@cache
def _encoder(vocabulary: str) -> Encoder:
    return Encoder(vocabulary)


def _encoded(vocabulary) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(vocabulary.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                rows = batch.slice(at, 1000)
                tokens = [encoder.encode(x.as_py() or "") for x in rows["text"]]
                yield pa.RecordBatch.from_arrays([rows["id"], pa.array(tokens, pa.binary())], names=["id", "tokens"])

    return scan


def _decoded(vocabulary) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(vocabulary.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                rows = batch.slice(at, 1000)
                texts = [encoder.decode(x.as_py() or b"") for x in rows["tokens"]]
                yield pa.RecordBatch.from_arrays([rows["id"], rows["tokens"], pa.array(texts, pa.string())], names=["id", "tokens", "text"])

    return scan


def encode(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``tokens``, the ids of each whole text as little-endian 32-bit numbers.

    ``vocabulary`` is the JSON text of the tokenizer file, a few MB whatever the data.
    """
    spark = docs.sparkSession
    ensure_on_executors(spark)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = T.StructType([rows.schema["id"], T.StructField("tokens", T.BinaryType())])
    return rows.mapInArrow(_encoded(spark.sparkContext.broadcast(vocabulary)), schema)


def decode(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """The rows of ``encoded`` (``id``, ``tokens``) with their ``text``; bytes that form no character become U+FFFD."""
    spark = encoded.sparkSession
    ensure_on_executors(spark)
    schema = T.StructType([encoded.schema["id"], T.StructField("tokens", T.BinaryType()), T.StructField("text", T.StringType())])
    return encoded.select("id", "tokens").mapInArrow(_decoded(spark.sparkContext.broadcast(vocabulary)), schema)
