"""Physical plans: filters reach the scan, no Python in the hot path, no window over table rows."""

import datetime as dt

from hypothesis import given, settings, strategies as st

from keepsake.functions.changes import is_valid_op
from keepsake.functions.digest import count_and_digest
from keepsake.jobs import orders, stock
from keepsake.operators.state import apply_latest, latest_changes, state_at


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_point_in_time_plan_pushes_the_cutoff_and_avoids_windows(spark, sf001):
    base, feed = orders.load(spark, sf001)
    plan = _plan(state_at(base, orders.replay_log(feed), orders.KEY, "2025-03-21 12:00:00"))
    pushed = [line.split("PushedFilters: ")[1] for line in plan.splitlines() if "_lsn" in line and "PushedFilters: " in line]
    assert pushed and all("LessThanOrEqual(_commit_ts,2025-03-21T12:00)" in x and "In(_op, [" in x for x in pushed)
    assert "Window" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_projection_reaches_the_scan(spark, sf001):
    _, feed = orders.load(spark, sf001)
    plan = _plan(feed.filter(is_valid_op()).groupBy("_lsn").count())
    assert "ReadSchema: struct<_lsn:bigint,_op:string>" in plan


def test_digest_is_a_partial_aggregate_without_python(spark, sf001):
    base, _ = orders.load(spark, sf001)
    plan = _plan(count_and_digest(base))
    assert plan.count("HashAggregate") >= 2 and "Python" not in plan


def test_on_hand_pushes_the_cutoff_and_combines_map_side(spark, sf001):
    plan = _plan(stock.stock_moves_as_of(spark, sf001))
    assert "PushedFilters: [IsNotNull(moved_at), LessThanOrEqual(moved_at,2025-03-21T12:00)" in plan
    assert "ReadSchema: struct<product_id:int,warehouse:string,qty:int,moved_at:timestamp" in plan
    assert "partial_sum" in plan and "Window" not in plan and "Python" not in plan


def test_daily_balances_window_over_days_not_moves(spark, sf001):
    plan = _plan(stock.stock_balance_daily(spark, sf001))
    # The running total's window sits above the per-day aggregate, never on raw moves.
    assert plan.index("Window") < plan.rindex("partial_sum")
    assert "Python" not in plan


LOG_SCHEMA = "_lsn bigint, _commit_ts timestamp_ntz, _op string, k bigint, v string"
T0 = dt.datetime(2025, 3, 1)

changes = st.lists(st.tuples(st.integers(0, 5), st.sampled_from(["I", "U", "D"]), st.sampled_from([None, "a", "b"])),
                   min_size=1, max_size=25)


@settings(max_examples=6, deadline=None)
@given(changes, st.integers(1, 24))
def test_applying_segments_in_order_equals_one_replay(spark, rows, cut):
    """Cutting the log at any commit and applying the two parts in turn changes nothing."""
    log_rows = [(i + 1, T0 + dt.timedelta(minutes=i), op, k, v) for i, (k, op, v) in enumerate(rows)]
    log = spark.createDataFrame(log_rows, LOG_SCHEMA)
    base = spark.createDataFrame([(1, "base"), (3, None)], "k bigint, v string")
    whole = state_at(base, log, ["k"], None)
    first = apply_latest(base, latest_changes(log.filter(log._lsn <= cut), ["k"]), ["k"])
    second = apply_latest(first, latest_changes(log.filter(log._lsn > cut), ["k"]), ["k"])
    assert sorted(map(tuple, whole.collect())) == sorted(map(tuple, second.collect()))
