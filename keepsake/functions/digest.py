"""Order-independent table digests.

A row's hash is ``xxhash64`` over its hash-ready columns (see
``normalize.hashable``), so a changed cell, a NULL against an empty string,
two values swapped between columns or a timestamp one microsecond off all
change it.  A table's digest is the *sum* of its row hashes as
``decimal(38,0)``: it depends only on the multiset of rows (not on order or
file layout), a repeated row counts each time (XOR would cancel it), an empty
table gives 0, and the sum cannot overflow before about 10^19 rows.  The sum
is an ordinary aggregate, so Spark computes it with a partial aggregate per
task and ships one value per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keepsake.functions.normalize import hashable

DIGEST_TYPE = "decimal(38,0)"


def row_hash(schema: StructType, prefix: str | None = None) -> Column:
    """64-bit hash of a whole row of ``schema``."""
    cols = []
    for f in schema.fields:
        c = F.col(f"`{prefix}`.`{f.name}`") if prefix else F.col(f"`{f.name}`")
        cols.append(hashable(c, f.dataType))
    return F.xxhash64(*cols)


def row_hashes(schema: StructType) -> tuple[Column, Column]:
    """Two hashes of a whole row by different methods, 96 bits together, to tell single rows apart."""
    return row_hash(schema), F.hash(*[hashable(F.col(f"`{f.name}`"), f.dataType) for f in schema.fields])


def digest_agg(schema: StructType) -> Column:
    """Aggregate: digest of the rows in the group (0 when there are none)."""
    return sum_of_hashes(row_hash(schema))


def sum_of_hashes(hashes: Column) -> Column:
    """Aggregate: digest of the rows with these hashes."""
    return F.coalesce(F.sum(hashes.cast(DIGEST_TYPE)), F.lit(0).cast(DIGEST_TYPE)).cast(DIGEST_TYPE)


def count_and_digest(df: DataFrame) -> DataFrame:
    """One row: ``row_count`` and ``digest`` of ``df``."""
    return df.agg(F.count(F.lit(1)).alias("row_count"),
                  digest_agg(df.schema).alias("digest"))
