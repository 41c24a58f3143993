"""Counts that describe each text: words, symbols, repeated lines and repeated windows of words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keepsake.llm.words import Words, blocks, covered, mixed, powers, window_hashes
from keepsake.session import ensure_on_executors

#: Characters that prose seldom holds.
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_digits", "n_marks", "n_echoes")

_LINE_BYTE = np.random.default_rng(8).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LINE_BASE = np.uint64(0xE7037ED1A0B428DB)
_IS_SYMBOL, _IS_UPPER, _IS_DIGIT, _IS_MARK = (np.isin(np.arange(256), list(x)) for x in (SYMBOLS.encode(), range(65, 91), range(48, 58), b"!?"))
_BEGINS_CHAR = (np.arange(256) & 0xC0) != 0x80


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.zeros(len(flags) + 1, dtype=np.int64)
    np.cumsum(flags, out=total[1:])
    return np.diff(total[offsets])


def _lines(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """For each text: its lines with a word, and how many of them equal an earlier one."""
    data, n_texts = words.data, len(words.offsets) - 1
    if not len(words.start):
        return np.zeros(n_texts, np.int64), np.zeros(n_texts, np.int64)
    brk = data == 10
    begins = np.zeros(len(data) + 1, dtype=bool)
    begins[words.offsets] = True
    begins[1:] |= brk
    start = np.flatnonzero(begins[:-1])
    place = np.arange(len(data)) - np.repeat(start, np.diff(start, append=len(data)))
    value = _LINE_BYTE[data] * powers(_LINE_BASE, int(place.max()) + 1)[place]
    value[brk] = 0
    line = np.add.reduceat(value, start)
    used = np.zeros(len(start), dtype=bool)
    used[np.searchsorted(start, words.start, "right") - 1] = True
    row = np.searchsorted(words.offsets, start[used], "right") - 1
    unlike = np.unique(mixed(line[used]) + mixed(row.astype(np.uint64) + np.uint64(1)), return_index=True)[1]
    count = np.bincount(row, minlength=n_texts)
    return count, count - np.bincount(row[unlike], minlength=n_texts)


def _repeated(words: Words) -> np.ndarray:
    """For each text: its words in windows that occur twice or more in it."""
    row = words.rows()
    edges, inside = window_hashes(words.hashes(), words.first, REPEAT_WINDOW)
    start = np.flatnonzero(inside)
    edges = edges[start] + mixed(row[start].astype(np.uint64) + np.uint64(1))
    order = np.argsort(edges)
    same = edges[order][1:] == edges[order][:-1]
    twice = np.append(same, False) | np.append(False, same) if len(edges) else np.zeros(0, bool)
    return np.bincount(row[covered(start[order[twice]], REPEAT_WINDOW, len(row))], minlength=len(words.offsets) - 1)


def _echoes(words: Words) -> np.ndarray:
    """For each text: its words that equal the word before."""
    row, own = words.rows(), words.hashes()
    return np.bincount(row[1:][(own[1:] == own[:-1]) & (row[1:] == row[:-1])], minlength=len(words.offsets) - 1)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for _, _, words in blocks(batch["text"]):
            data, at = words.data, words.offsets
            inner = np.zeros(len(data) + 1, dtype=np.int8)
            inner[words.start] = 1
            inner[words.end] -= 1
            in_word = np.cumsum(inner[:-1], dtype=np.int8).astype(bool)
            lines, copies = _lines(words)
            found.append([
                words.counts, _per_text(_BEGINS_CHAR[data] & in_word, at), _per_text(_IS_SYMBOL[data], at), copies, _repeated(words),
                lines, _per_text(_IS_UPPER[data], at), _per_text(_IS_DIGIT[data], at), _per_text(_IS_MARK[data], at), _echoes(words),
            ])
        if found:
            counts = [pa.array(np.concatenate(x).astype(np.int64)) for x in zip(*found, strict=True)]
            yield pa.RecordBatch.from_arrays([batch["id"], *counts], names=["id", *COUNTS])


def text_counts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and the COUNTS of each row's whole text; a null text has none of anything.

    ``n_dup_lines`` counts lines with a word that equal an earlier line of the text,
    ``n_repeat_words`` the words in windows of eight that the text holds twice or more, and
    ``n_echoes`` the words that equal the word before.
    """
    ensure_on_executors(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = T.StructType([rows.schema["id"], *(T.StructField(c, T.LongType()) for c in COUNTS)])
    return rows.mapInArrow(_count, schema)


def _per(a: str, b: str) -> Column:
    return F.coalesce(F.col(a) / F.when(F.col(b) > 0, F.col(b)), F.lit(0.0))


def shares() -> dict[str, Column]:
    """What the counts say about a text whatever its length, from 0 up; 0 for a text without words."""
    return {
        "log_words": F.log1p("n_words"), "word_length": _per("word_chars", "n_words"), "symbols": _per("n_symbols", "n_words"), "repeat_lines": _per("n_dup_lines", "n_lines"),
        "repeat_words": _per("n_repeat_words", "n_words"), "upper": _per("n_upper", "word_chars"), "digits": _per("n_digits", "word_chars"), "marks": _per("n_marks", "n_words"),
    }


def statistics() -> dict[str, Column]:
    """The shares, and that of words which equal the word before."""
    return shares() | {"echoes": _per("n_echoes", "n_words")}
