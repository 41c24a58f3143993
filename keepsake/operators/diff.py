"""Differences between two versions of a table, and applying them.

Keyed tables compare rows by key with a full outer join; every column is
compared null-safely and by value (maps by their sorted entries).  Tables
without a key compare multisets: each row is weighted -1 (base) or +1
(current) and the weights are summed per distinct row, one partial-aggregated
shuffle and no join at all.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keepsake.functions.changes import OP
from keepsake.functions.normalize import comparable, null_safe_equal

DELTA = "_delta"


def rows_differ(schema, left: str, right: str, columns: list[str]):
    """Column: the two aliased rows differ in any of ``columns``."""
    types = {f.name: f.dataType for f in schema.fields}
    eqs = [null_safe_equal(F.col(f"{left}.`{c}`"), F.col(f"{right}.`{c}`"), types[c]) for c in columns]
    return ~reduce(lambda a, b: a & b, eqs) if eqs else F.lit(False)


def keyed_diff(base: DataFrame, current: DataFrame, keys: list[str],
               carry_current_on_update: bool = True) -> DataFrame:
    """Net row changes from ``base`` to ``current`` by key.

    One row per key whose presence or any column differs: ``I`` (only in
    current, current row), ``D`` (only in base, base row) or ``U`` (both,
    current row; the base row when ``carry_current_on_update`` is False).
    """
    cols = base.columns
    others = [c for c in cols if c not in keys]
    b = base.withColumn("_in", F.lit(True)).alias("b")
    c = current.withColumn("_in", F.lit(True)).alias("c")
    cond = [F.col(f"b.`{k}`") == F.col(f"c.`{k}`") for k in keys]
    j = b.join(c, reduce(lambda x, y: x & y, cond), "full_outer")
    in_b, in_c = F.col("b._in").isNotNull(), F.col("c._in").isNotNull()
    op = (F.when(in_b & in_c, F.lit("U"))
          .when(in_c, F.lit("I"))
          .otherwise(F.lit("D")))
    changed = (~(in_b & in_c)) | rows_differ(base.schema, "b", "c", others)
    if carry_current_on_update:
        picked = [F.when(in_c, F.col(f"c.`{x}`")).otherwise(F.col(f"b.`{x}`")).alias(x) for x in cols]
    else:
        picked = [F.when(in_b, F.col(f"b.`{x}`")).otherwise(F.col(f"c.`{x}`")).alias(x) for x in cols]
    return j.filter(changed).select(op.alias(OP), *picked)


def apply_keyed_diff(base: DataFrame, diff: DataFrame, keys: list[str]) -> DataFrame:
    """Rebuild a table from its base and a keyed differential."""
    kept = base.join(diff.select(*keys), keys, "left_anti")
    upserts = diff.filter(F.col(OP) != "D").select(*base.columns)
    return kept.unionByName(upserts)


def _group_columns(df: DataFrame):
    """Columns to group whole rows by; maps are grouped by sorted entries."""
    return [comparable(F.col(f"`{f.name}`"), f.dataType).alias(f.name) for f in df.schema.fields]


def keyless_diff(base: DataFrame, current: DataFrame) -> DataFrame:
    """Net change in the number of copies of each distinct row.

    Output: ``_delta`` then the row's columns; rows with equal counts give
    nothing.  Grouping is by whole rows, NULL equal to NULL.
    """
    cols = base.columns
    weighted = (base.withColumn(DELTA, F.lit(-1).cast("bigint"))
                .unionByName(current.select(*cols).withColumn(DELTA, F.lit(1).cast("bigint"))))
    if any(f.dataType.typeName() == "map" for f in base.schema.fields):
        raise TypeError("keyless diff of map columns is not supported; drop or convert them")
    return (weighted.groupBy(*[F.col(f"`{c}`") for c in cols])
            .agg(F.sum(DELTA).alias(DELTA))
            .filter(F.col(DELTA) != 0)
            .select(DELTA, *cols))


class NegativeCopies(ValueError):
    """A keyless differential would leave a row with fewer than zero copies."""


def apply_keyless_diff(base: DataFrame, diff: DataFrame, check: bool = True) -> DataFrame:
    """Rebuild a keyless table: change each row's copy count by its ``_delta``.

    Copies are regenerated with ``explode(sequence(...))`` inside the task
    that owns the row, so no row count is collected anywhere.
    """
    cols = base.columns
    counts = (base.withColumn(DELTA, F.lit(1).cast("bigint"))
              .unionByName(diff.select(DELTA, *cols))
              .groupBy(*[F.col(f"`{c}`") for c in cols])
              .agg(F.sum(DELTA).alias("_n")))
    if check:
        bad = counts.filter(F.col("_n") < 0).limit(1).count()
        if bad:
            raise NegativeCopies("the differential removes more copies than the base holds")
    return (counts.filter(F.col("_n") > 0)
            .select(*cols, F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_n"))).alias("_copy"))
            .drop("_copy"))


def multiset_compare(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """One row: ``matching``, ``missing`` (expected only), ``extra`` (actual only).

    Rows are whole-row multisets; one partial-aggregated shuffle by row.
    """
    cols = expected.columns
    e = expected.select(*_group_columns(expected)).withColumn("_e", F.lit(1).cast("bigint")).withColumn("_a", F.lit(0).cast("bigint"))
    a = actual.select(*_group_columns(actual.select(*cols))).withColumn("_e", F.lit(0).cast("bigint")).withColumn("_a", F.lit(1).cast("bigint"))
    per_row = e.unionByName(a).groupBy(*cols).agg(F.sum("_e").alias("_e"), F.sum("_a").alias("_a"))
    return per_row.agg(
        F.coalesce(F.sum(F.least("_e", "_a")), F.lit(0)).cast("bigint").alias("matching"),
        F.coalesce(F.sum(F.greatest(F.col("_e") - F.col("_a"), F.lit(0))), F.lit(0)).cast("bigint").alias("missing"),
        F.coalesce(F.sum(F.greatest(F.col("_a") - F.col("_e"), F.lit(0))), F.lit(0)).cast("bigint").alias("extra"),
    )
