"""Jobs over ``stock_moves``, a ledger without a key.

Repeated identical rows are real repeated moves, so the table is a multiset:
diffs count copies per distinct row instead of joining on a key, and a
rebuild regenerates the right number of copies.  Rows are compared whole,
NULL equal to NULL and strings exactly (``ist-01`` and ``IST-01`` differ).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keepsake.operators.diff import apply_keyless_diff, keyless_diff
from keepsake.sources.tables import read_table

TABLE = "stock_moves"


def stock_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TABLE)


def duplicate_rows(table: DataFrame) -> DataFrame:
    """Distinct rows occurring more than once, with their number of copies.

    One partial-aggregated shuffle by whole row; a row repeated millions of
    times is counted map-side before it is shuffled.
    """
    cols = table.columns
    return (table.groupBy(*[F.col(f"`{c}`") for c in cols]).agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1).select(*cols, "copies"))


def keyless_duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of ``stock_moves`` that occur more than once."""
    return duplicate_rows(stock_moves(spark, tables_dir))


def differential_keyless(base: DataFrame, current: DataFrame) -> DataFrame:
    """Net change in copies of each distinct row from ``base`` to ``current``."""
    return keyless_diff(base, current)


def restore_keyless(base: DataFrame, diff: DataFrame) -> DataFrame:
    """Base with each row's copy count changed by ``_delta``; refuses negative counts."""
    return apply_keyless_diff(base, diff, check=True)


def site(warehouse: Column) -> Column:
    """Warehouse code without case or padding: ``ist-01`` and ``IST-01 `` are one site."""
    return F.upper(F.trim(warehouse))


def on_hand(moves: DataFrame, as_of: str) -> DataFrame:
    """Quantity on hand per product and site after every move up to ``as_of`` (inclusive).

    The cut-off reaches the parquet scan as a pushed filter, and the sum is
    combined map-side, so a product holding a third of the ledger still
    shuffles one partial row per task.  Moves without a time are left out;
    NULL quantities add nothing.
    """
    cutoff = F.lit(as_of).cast("timestamp")
    return (moves.filter(F.col("moved_at") <= cutoff)
            .groupBy("product_id", site(F.col("warehouse")).alias("warehouse"))
            .agg(F.sum("qty").cast("bigint").alias("on_hand"),
                 F.count(F.lit(1)).cast("bigint").alias("moves"),
                 F.max("moved_at").alias("last_moved_at")))


def stock_moves_as_of(spark: SparkSession, tables_dir: str,
                      as_of: str = "2025-03-21 12:00:00") -> DataFrame:
    """The ledger's on-hand quantity per product and site as it stood at ``as_of``."""
    return on_hand(stock_moves(spark, tables_dir), as_of)


def daily_balances(moves: DataFrame) -> DataFrame:
    """Closing quantity per product, site and day, on every day the site moved the product.

    Moves are first summed per product, site and day, so the running total
    runs over one row per day of each pair rather than over its moves; a hot
    product adds days, not rows, to its window partition.
    """
    day = F.to_date("moved_at")
    daily = (moves.filter(F.col("moved_at").isNotNull())
             .groupBy("product_id", site(F.col("warehouse")).alias("warehouse"), day.alias("day"))
             .agg(F.sum("qty").cast("bigint").alias("net_qty"),
                  F.count(F.lit(1)).cast("bigint").alias("moves")))
    running = (Window.partitionBy("product_id", "warehouse").orderBy("day")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.withColumn("closing_qty", F.coalesce(F.sum("net_qty").over(running), F.lit(0)).cast("bigint"))


def stock_balance_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily closing balances of the whole ledger."""
    return daily_balances(stock_moves(spark, tables_dir))


# Reference SQL (DuckDB): on-hand quantity per product and site at 2025-03-21 12:00.
ON_HAND_AT_CUTOFF_SQL = """
SELECT product_id, upper(trim(warehouse)) AS warehouse, CAST(sum(qty) AS BIGINT) AS on_hand,
       count(*) AS moves, max(moved_at) AS last_moved_at
FROM stock_moves WHERE moved_at <= TIMESTAMP '2025-03-21 12:00:00'
GROUP BY product_id, upper(trim(warehouse))
"""

# Reference SQL (DuckDB): closing quantity per product, site and day with moves.
DAILY_BALANCES_SQL = """
WITH daily AS (
  SELECT product_id, upper(trim(warehouse)) AS warehouse, CAST(moved_at AS DATE) AS day,
         CAST(sum(qty) AS BIGINT) AS net_qty, count(*) AS moves
  FROM stock_moves WHERE moved_at IS NOT NULL GROUP BY ALL)
SELECT *, CAST(coalesce(sum(net_qty) OVER (PARTITION BY product_id, warehouse ORDER BY day
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS BIGINT) AS closing_qty
FROM daily
"""


# Reference SQL (DuckDB): repeated whole rows of the ledger, NULLs grouped together.
REPEATED_MOVES_SQL = """
SELECT product_id, warehouse, qty, unit_cost, moved_at, ref, count(*) AS copies
FROM stock_moves GROUP BY ALL HAVING count(*) > 1
"""
