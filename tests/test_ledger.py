"""Ledger state on small hand-built rows, checked against a brute-force count in Python."""

import datetime as dt
from collections import defaultdict

from keepsake.jobs.stock import daily_balances, on_hand

SCHEMA = "product_id int, warehouse string, qty int, unit_cost decimal(10,2), moved_at timestamp, ref string"
T = dt.datetime(2025, 3, 1, 8)

# Made up for the test: repeated identical moves, site codes in other case or padded,
# a NULL quantity, a move without a time and a NULL product.
ROWS = [
    (1, "IST-01", 10, None, T, "SO-1"),
    (1, "IST-01", 10, None, T, "SO-1"),
    (1, "ist-01 ", -3, None, T + dt.timedelta(hours=5), None),
    (1, "ANK-01", 4, None, T + dt.timedelta(days=1), "SO-2"),
    (1, "IST-01", None, None, T + dt.timedelta(days=1, hours=2), "SO-3"),
    (2, "IST-01", 7, None, None, "SO-4"),
    (None, "IST-01", 5, None, T, "SO-5"),
    (1, "IST-01", -2, None, T + dt.timedelta(days=3), "SO-6"),
]


def _site(w):
    return w.strip().upper()


def test_on_hand_matches_a_brute_force_count(spark):
    cut = T + dt.timedelta(days=1, hours=2)
    want = defaultdict(lambda: [0, 0, None])
    for p, w, q, _, at, _ in ROWS:
        if at is None or at > cut:
            continue
        acc = want[(p, _site(w))]
        acc[0] += q or 0
        acc[1] += 1
        acc[2] = at if acc[2] is None else max(acc[2], at)
    got = {(r["product_id"], r["warehouse"]): [r["on_hand"], r["moves"], r["last_moved_at"]]
           for r in on_hand(spark.createDataFrame(ROWS, SCHEMA), cut.isoformat(sep=" ")).collect()}
    assert got == dict(want)


def test_daily_closing_balances_are_running_sums_of_daily_moves(spark):
    daily = defaultdict(int)
    for p, w, q, _, at, _ in ROWS:
        if at is not None:
            daily[(p, _site(w), at.date())] += q or 0
    want, running = {}, defaultdict(int)
    for (p, w, d) in sorted(daily, key=lambda k: (str(k[0]), k[1], k[2])):
        running[(p, w)] += daily[(p, w, d)]
        want[(p, w, d)] = running[(p, w)]
    got = {(r["product_id"], r["warehouse"], r["day"]): r["closing_qty"]
           for r in daily_balances(spark.createDataFrame(ROWS, SCHEMA)).collect()}
    assert got == want
