"""Stored differentials that remember which base they were taken against.

A differential is only meaningful on top of its own full snapshot.  Next to
the differential's rows (``<path>/rows``) the base's identity is stored
(``<path>/base.json``: row count and order-independent digest, one aggregate
over the base), and applying the differential to any other table is refused.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from keepsake import session
from keepsake.functions.digest import count_and_digest


class DifferentialBaseMismatch(ValueError):
    """A differential was applied to, or taken against, a table that is not its base."""


def table_identity(df: DataFrame) -> dict:
    """Row count and digest of a table (one aggregate row)."""
    r = count_and_digest(df).first()
    return {"row_count": int(r["row_count"]), "digest": str(r["digest"])}


def write_differential(base: DataFrame, diff: DataFrame, path: str,
                       expected_base: dict | None = None, **info) -> DataFrame:
    """Write ``diff`` (taken against ``base``) to ``path`` with the base's identity.

    With ``expected_base`` (the identity recorded for the full snapshot the
    differential must be based on), a different base is rejected before
    anything is written.  Returns the rows read back.
    """
    ident = table_identity(base)
    if expected_base is not None and (ident["row_count"], ident["digest"]) != (
            int(expected_base["row_count"]), str(expected_base["digest"])):
        raise DifferentialBaseMismatch("the base is not the set's full snapshot")
    return store_differential(diff, path, ident, **info)


def store_differential(diff: DataFrame, path: str, base_identity: dict, **info) -> DataFrame:
    """Write ``diff``, taken against a stored copy whose row count and digest its manifest holds."""
    spark = diff.sparkSession
    ident = {"row_count": int(base_identity["row_count"]), "digest": str(base_identity["digest"])}
    diff.write.mode("errorifexists").parquet(f"{path}/rows")
    session.write_text(spark, f"{path}/base.json", json.dumps({**ident, **info}))
    return spark.read.schema(diff.schema).parquet(f"{path}/rows")


def read_differential(spark: SparkSession, path: str) -> tuple[DataFrame, dict]:
    return spark.read.parquet(f"{path}/rows"), json.loads(session.read_text(spark, f"{path}/base.json"))


def check_base(base: DataFrame, recorded: dict) -> None:
    """Refuse ``base`` unless it is the table the differential was taken against."""
    ident = table_identity(base)
    if (ident["row_count"], ident["digest"]) != (int(recorded["row_count"]), str(recorded["digest"])):
        raise DifferentialBaseMismatch("the differential was taken against another full snapshot")
