"""keepsake: table snapshots, change logs and point-in-time recovery on Spark.

The library protects a dataset (a named set of Parquet tables) the way a
database protects itself with full, differential and log backups, but every
step is a Spark job over DataFrames:

* ``operators``  -- DataFrame-to-DataFrame building blocks (state as of a
  time, diffs, digests, table writes and checks).
* ``sources``    -- reading and writing versioned Parquet tables, snapshots
  and the backup catalog.
* ``functions``  -- column expressions (row digests, change-feed helpers,
  clock).
* ``plans``      -- restore planning over the backup catalog (restore
  chains, coverage and retention).
* ``streaming``  -- Structured Streaming jobs over the change feed and the
  catalog.
* ``jobs``       -- ready-made jobs over a folder of input tables; each takes
  ``(spark, tables_dir)`` and returns a DataFrame.
"""

__version__ = "0.1.0"
