"""Ordered scans within a key that stay balanced when one key is huge.

Questions such as "the next change of this order", "the highest ``to_lsn``
before this segment" or "the latest island start so far" are window
functions over ``partitionBy(key).orderBy(...)``.  Spark runs such a window
with every row of a key in one task, so a key holding a third of the data
stalls the job.  This operator instead:

1. range-partitions the rows by ``(key, order)``: range bounds include the
   order columns, so a hot key is spread over many parts, and pins that
   layout with ``checkpoint()`` on the shared checkpoint folder;
2. runs the window functions within ``(part, key)``;
3. carries values over the edges of parts.  Only the first and the last key
   of a part can continue in another one, so what is carried has two rows per
   part at most, whatever the number of rows.

Supported outputs per row, all within its key and in ``order``:
``prev_<c>`` / ``next_<c>`` (neighbouring row's value), ``max_before_<c>``
(maximum over strictly earlier rows) and ``last_<c>`` (latest non-NULL value
up to and including the row).
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_PART = "__part"


def ordered_scan(df: DataFrame, keys: list[str], order: list[str], *,
                 prev: list[str] = (), next: list[str] = (),
                 max_before: list[str] = (), last: list[str] = (),
                 num_partitions: int | None = None) -> DataFrame:
    """Add neighbour and running-aggregate columns within each key.

    ``order`` must make rows of a key totally ordered for the result to be
    deterministic.  ``max_before`` columns must be orderable scalars.
    """
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by = [F.col(c).asc_nulls_first() for c in order]
    rows = (df.repartitionByRange(max(1, n), *[F.col(c).asc_nulls_first() for c in keys], *by)
            .withColumn(_PART, F.spark_partition_id()).checkpoint(eager=True))

    own = Window.partitionBy(_PART, *keys).orderBy(*by)
    before = own.rowsBetween(Window.unboundedPreceding, -1)
    upto = own.rowsBetween(Window.unboundedPreceding, 0)
    seen = rows.select(
        "*", F.lag(F.lit(False), 1, True).over(own).alias("__first"), F.lead(F.lit(False), 1, True).over(own).alias("__last"),
        *[F.lag(c).over(own).alias(f"prev_{c}") for c in prev],
        *[F.lead(c).over(own).alias(f"next_{c}") for c in next],
        *[F.max(c).over(before).alias(f"max_before_{c}") for c in max_before],
        *[F.last(c, ignorenulls=True).over(upto).alias(f"last_{c}") for c in last])

    key = F.struct(*keys)
    ends = rows.groupBy(_PART).agg(F.min(key).alias("lo"), F.max(key).alias("hi"))
    ends = ends.select(_PART, F.explode(F.array_distinct(F.array("lo", "hi"))).alias("__key")).select(
        F.col(_PART).alias("__at"), *[F.col("__key")[c].alias(f"__{c}") for c in keys])
    same = [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in keys]
    edge = seen.filter("__first or __last").join(F.broadcast(ends), reduce(and_, same, F.col(_PART) == F.col("__at")))
    nothing = F.lit(None)
    parts = edge.groupBy("__at", *[f"__{c}" for c in keys]).agg(
        F.lit(0).alias("__"),
        *[F.max(F.when(F.col("__last"), F.struct(F.col(c).alias("v")))).alias(f"p_{c}") for c in prev],
        *[F.max(F.when(F.col("__first"), F.struct(F.col(c).alias("v")))).alias(f"n_{c}") for c in next],
        *[F.max(F.when(F.col("__last"), F.greatest(c, f"max_before_{c}"))).alias(f"m_{c}") for c in max_before],
        *[F.max(F.when(F.col("__last"), F.struct(F.col(f"last_{c}").alias("v")))).alias(f"l_{c}") for c in last])
    along = Window.partitionBy(*[f"__{c}" for c in keys]).orderBy("__at")
    earlier = along.rowsBetween(Window.unboundedPreceding, -1)
    carried = parts.select(
        "__at", *[f"__{c}" for c in keys],
        *[F.lag(f"p_{c}").over(along)["v"].alias(f"p_{c}") for c in prev],
        *[F.lead(f"n_{c}").over(along)["v"].alias(f"n_{c}") for c in next],
        *[F.max(f"m_{c}").over(earlier).alias(f"m_{c}") for c in max_before],
        *[F.last(F.col(f"l_{c}")["v"], ignorenulls=True).over(earlier).alias(f"l_{c}") for c in last])

    met = seen.join(F.broadcast(carried), reduce(and_, same, F.col(_PART) == F.col("__at")), "left")
    return met.select(
        *df.columns,
        *[F.when(F.col("__first"), F.col(f"p_{c}")).otherwise(F.col(f"prev_{c}")).alias(f"prev_{c}") for c in prev],
        *[F.when(F.col("__last"), F.col(f"n_{c}")).otherwise(F.col(f"next_{c}")).alias(f"next_{c}") for c in next],
        *[F.greatest(f"max_before_{c}", f"m_{c}").alias(f"max_before_{c}") for c in max_before],
        *[F.coalesce(f"last_{c}", f"l_{c}").alias(f"last_{c}") for c in last])
