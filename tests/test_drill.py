"""The recovery drill on rows built here: the accident is undone, the legitimate change kept."""

import uuid

import pytest
from pyspark.sql import functions as F

from keepsake.jobs.drills import DRILL_DATASET, run_drill
from keepsake.sources.catalog import BackupCatalog, DatasetRestoring
from keepsake.sources.live import LiveTable

ROWS = [(1, "deneme 1", None, 1), (2, "deneme 2", None, 1), (2, "reused id", None, 2),
        (3, None, None, 2), (4, "ğİş", None, 3)]
SCHEMA = "id bigint, data string, created_at timestamp_ntz, batch_id bigint"


def _drill(spark, replay=True):
    run = f"{spark.conf.get('spark.keepsake.root')}/drill-{uuid.uuid4().hex}"
    table = spark.createDataFrame(ROWS, SCHEMA)
    out = run_drill(spark, table, run, "2025-04-01 10:00:00",
                    F.col("data").isNull(), "2025-04-01 10:00:02",
                    F.col("batch_id") == 1, "2025-04-01 10:00:05",
                    "2025-04-01 10:00:06", "2025-04-01 10:00:03", replay=replay)
    return run, sorted(tuple(r) for r in out.collect())


def test_drill_restores_to_between_the_commits(spark):
    run, got = _drill(spark)
    assert got == sorted(r for r in ROWS if r[1] is not None)
    state = BackupCatalog(spark, f"{run}/catalog").state_of(DRILL_DATASET)
    assert state == "ONLINE"


def test_restore_that_ignores_the_log_is_detectably_wrong(spark):
    _, got = _drill(spark, replay=False)
    assert got == sorted(ROWS)
    assert got != sorted(r for r in ROWS if r[1] is not None)


def test_writes_are_refused_while_restoring(spark):
    run = f"{spark.conf.get('spark.keepsake.root')}/live-{uuid.uuid4().hex}"
    cat = BackupCatalog.create(spark, f"{run}/catalog")
    cat.set_state("db", "RESTORING")
    live = LiveTable(spark, f"{run}/t", "db", cat).create(spark.createDataFrame(ROWS, SCHEMA))
    with pytest.raises(DatasetRestoring):
        live.delete_where(F.col("id") == 1, "2025-04-01 10:00:00")
