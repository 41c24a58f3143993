"""Estimating jobs against exact answers: each estimate must fall inside its promised band."""

import math
import os

import pytest

from compare import duck_connection
from keepsake.jobs import catalog, orders

DURATIONS_SQL = """
SELECT kind, list((epoch_us(finished_at) - epoch_us(started_at)) / 1e6 ORDER BY
                  (epoch_us(finished_at) - epoch_us(started_at))) AS durations, count(*) AS sets
FROM backup_sets WHERE finished_at IS NOT NULL GROUP BY kind
"""


def _band(sorted_values, q, slack=0.01):
    """Exact values at ranks ``q - slack`` and ``q + slack`` of the sorted values."""
    values = [v for v in sorted_values if v is not None]
    last = len(values) - 1
    lo = values[max(0, math.floor((q - slack) * last))]
    hi = values[min(last, math.ceil((q + slack) * last))]
    return lo, hi


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_duration_quantiles_fall_in_their_rank_band(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    if not os.path.isdir(tables):
        pytest.skip(f"no {scale} tables")
    exact = {k: (d, n) for k, d, n in duck_connection(tables).execute(DURATIONS_SQL).fetchall()}
    got = {r["kind"]: r for r in catalog.backup_duration_quantiles(spark, tables).collect()}
    assert set(got) == set(exact)
    for kind, (durations, sets) in exact.items():
        row = got[kind]
        assert row["sets"] == sets
        for q, column in [(0.5, "p50_seconds"), (0.95, "p95_seconds")]:
            lo, hi = _band(durations, q)
            assert lo - 1e-6 <= row[column] <= hi + 1e-6, (kind, column, row[column], lo, hi)


CHANGED_KEYS_SQL = """
SELECT CAST(_commit_ts AS DATE) AS day, count(DISTINCT order_id) AS keys
FROM order_changes WHERE _op IN ('I', 'U', 'D') GROUP BY 1
"""


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_changed_keys_estimate_within_five_percent(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    if not os.path.isdir(tables):
        pytest.skip(f"no {scale} tables")
    exact = dict(duck_connection(tables).execute(CHANGED_KEYS_SQL).fetchall())
    got = {r["day"]: r["keys_estimate"] for r in orders.changed_keys_estimate(spark, tables).collect()}
    assert set(got) == set(exact)
    for day, keys in exact.items():
        assert abs(got[day] - keys) <= 0.05 * keys, (day, got[day], keys)
