"""Groups of any size as streams of Arrow batches, so that a task never has to hold one."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def numbered(rows: DataFrame, group: list[str], order: list[Column | str]) -> DataFrame:
    """``rows`` with ``place``, from 1 in each group.

    Tasks get whole groups, one after another and in order, so a scan that follows at once can tell
    by a place of 1 where a group begins.  Large groups are sorted on disk.
    """
    return rows.withColumn("place", F.row_number().over(Window.partitionBy(*group).orderBy(*order)).cast("bigint"))


def whole_groups(batches: Iterator[pa.RecordBatch], rows: int = 1 << 16) -> Iterator[pa.RecordBatch]:
    """Numbered batches joined to blocks of about ``rows`` rows, which end where a group ends."""
    held, n, enough = [], 0, rows
    for batch in batches:
        held.append(batch)
        n += batch.num_rows
        if n < enough:
            continue
        block = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
        last = int(np.flatnonzero(block["place"].to_numpy() == 1)[-1])
        if last:
            yield block.slice(0, last)
        held, n = [block.slice(last)], block.num_rows - last
        enough = max(rows, 2 * n)  # a long group isn't joined anew for each batch
    if n:
        yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]


def joined_sha256(rows: DataFrame, group: list[str], order: list[Column | str], value: Column, separator: str) -> DataFrame:
    """The ``group`` columns and ``sha256``: of each group's values in order with ``separator`` between, as lowercase hex."""
    between = separator.encode()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_row, digest = None, None
        for batch in batches:
            values = batch["value"].cast(pa.binary()).to_pylist()
            starts = np.flatnonzero(batch["place"].to_numpy() == 1).tolist()
            keys = pa.Table.from_batches([batch.select(group)])
            if values and (not starts or starts[0]):
                digest.update(between + between.join(values[: starts[0] if starts else None]))
            if not starts:
                continue
            found = [digest.hexdigest()] if digest else []
            for a, b in pairwise([*starts, len(values)]):
                digest = hashlib.sha256(between.join(values[a:b]))
                found.append(digest.hexdigest())
            done = pa.concat_tables([*([open_row] if open_row else []), keys.take(pa.array(starts))]).combine_chunks()
            open_row = done.slice(len(done) - 1)
            yield from done.slice(0, len(done) - 1).append_column("sha256", pa.array(found[:-1], pa.string())).to_batches()
        if open_row:
            yield from open_row.append_column("sha256", pa.array([digest.hexdigest()])).to_batches()

    ordered = numbered(rows.withColumn("value", value), group, order).select(*group, "place", "value")
    return ordered.mapInArrow(scan, T.StructType([*[rows.schema[c] for c in group], T.StructField("sha256", T.StringType())]))
