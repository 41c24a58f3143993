"""Table writes and the constraints a declared table enforces.

Plain Parquet has no DELETE, identity or DEFAULT, so each is a DataFrame
step that produces the next version of a table: identity numbering, column
defaults, primary-key and string-length checks, and predicate deletes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keepsake import session


class ConstraintViolation(ValueError):
    """A write would break the table's key or length rules."""


def create_if_absent(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The table at ``path``; an empty one with ``schema`` is created if absent.

    An existing table is never overwritten or altered.
    """
    if not session.path_exists(spark, path):
        spark.createDataFrame([], schema).write.mode("ignore").parquet(path)
    return spark.read.parquet(path)


def identity_assign(rows: DataFrame, column: str, order_by: list[Column], seed: int = 1,
                    step: int = 1, last: int | None = None) -> DataFrame:
    """Number rows consecutively in ``order_by`` order: seed, seed+step, ...

    With ``last`` (the table's stored last identity) numbering continues
    after it.  The rows are range-partitioned and sorted, the layout is
    pinned with ``checkpoint()``, per-partition counts (one row per
    partition) give offsets, and each row's number is its offset plus its
    position -- no global window on one task.
    """
    start = seed if last is None else last + step
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pinned = (rows.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id() - F.shiftleft(F.col("_pid").cast("bigint"), 33))
              .checkpoint(eager=True))
    counts = sorted(pinned.groupBy("_pid").count().collect())
    offsets, acc = [], 0
    for r in counts:
        offsets.append((r["_pid"], acc))
        acc += r["count"]
    spark = rows.sparkSession
    off = spark.createDataFrame(offsets or [(0, 0)], "_pid int, _off bigint")
    return (pinned.join(F.broadcast(off), "_pid")
            .withColumn(column, (F.lit(start) + F.lit(step) * (F.col("_off") + F.col("_pos"))).cast("bigint"))
            .drop("_pid", "_pos", "_off"))


def column_default(rows: DataFrame, defaults: dict[str, Column], schema: StructType) -> DataFrame:
    """Add columns the rows omit, with their defaults; explicit NULLs stay NULL.

    The result has the declared ``schema``'s columns and types.
    """
    out = rows
    for f in schema.fields:
        if f.name not in out.columns:
            value = defaults.get(f.name, F.lit(None))
            out = out.withColumn(f.name, value.cast(f.dataType))
    return out.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def primary_key_violations(table: DataFrame, keys: list[str]) -> DataFrame:
    """Key values that occur more than once or are NULL, with their row counts."""
    any_null = None
    for k in keys:
        any_null = F.col(k).isNull() if any_null is None else any_null | F.col(k).isNull()
    return (table.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"))
            .filter((F.col("copies") > 1) | any_null))


def length_violations(table: DataFrame, column: str, max_chars: int) -> DataFrame:
    """Rows whose ``column`` holds more than ``max_chars`` characters (NULL passes)."""
    return (table.withColumn("data_length", F.char_length(F.col(column)).cast("int"))
            .filter(F.col("data_length") > F.lit(max_chars)))


def check_before_write(table: DataFrame, keys: list[str], lengths: dict[str, int]) -> None:
    """Fail a write whose rows break the key or a declared length."""
    if keys and primary_key_violations(table, keys).limit(1).count():
        raise ConstraintViolation(f"duplicate or NULL key in {keys}")
    for col, n in lengths.items():
        if length_violations(table, col, n).limit(1).count():
            raise ConstraintViolation(f"{col} longer than {n} characters")


def delete_where(table: DataFrame, predicate: Column) -> tuple[DataFrame, DataFrame]:
    """Split into (kept, deleted); a predicate that is NULL keeps the row."""
    hit = F.coalesce(predicate, F.lit(False))
    return table.filter(~hit), table.filter(hit)


def schema_compare(spark: SparkSession, left: StructType, right: StructType) -> DataFrame:
    """Column-by-column comparison of two schemas, ignoring nullability."""
    lt = {f.name: f.dataType for f in left.fields}
    rt = {f.name: f.dataType for f in right.fields}
    names = [f.name for f in left.fields] + [f.name for f in right.fields if f.name not in lt]
    rows = []
    for n in names:
        a, b = lt.get(n), rt.get(n)
        rows.append((n, a.simpleString() if a else None, b.simpleString() if b else None,
                     bool(a is not None and b is not None and a.simpleString() == b.simpleString())))
    return spark.createDataFrame(rows, "column_name string, base_type string, log_type string, same boolean")
