"""Jobs with a reference time, and the estimates, against exact answers."""

from __future__ import annotations

import collections
import datetime as dt
import math

import pytest

from binwise import jobs
from binwise.plans import orders, tags

from compare import diff, duck, rows_of_duck, rows_of_spark
from test_allocation import brute_force


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_overdue_invoices(spark, request, which):
    base = request.getfixturevalue(which)
    as_of = dt.date(2026, 9, 1)
    got = rows_of_spark(jobs.overdue_invoices(spark, base, as_of=as_of))
    want = rows_of_duck(duck(base), orders.OVERDUE_INVOICES_SQL.format(as_of="2026-09-01"))
    assert got == want, diff(got, want)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
@pytest.mark.parametrize("as_of", [dt.datetime(2027, 1, 4, 18, 0), dt.datetime(2026, 12, 30, 6, 30)])
def test_queue_backlog_age(spark, request, which, as_of):
    base = request.getfixturevalue(which)
    got = rows_of_spark(jobs.queue_backlog_age(spark, base, as_of=as_of))
    want = rows_of_duck(duck(base), tags.QUEUE_BACKLOG_AGE_SQL.format(as_of=as_of.isoformat(sep=" ")))
    assert got == want, diff(got, want)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_distinct_tag_estimate_within_5_percent(spark, request, which):
    base = request.getfixturevalue(which)
    exact = dict(((r[0],), r[1]) for r in duck(base).sql(
        "SELECT lot, count(DISTINCT barcode) FROM erp_tag_reads WHERE company = 1 GROUP BY lot").fetchall())
    est = {(r["lot"],): r["est_tags"] for r in jobs.approx_distinct_tags_per_lot(spark, base).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_balance_quantiles_within_rank_tolerance(spark, request, which):
    base = request.getfixturevalue(which)
    values = sorted(r[0] for r in duck(base).sql(
        "SELECT count(sku) FROM bin_tags WHERE source = 'shelf' GROUP BY bin, sku").fetchall())
    row = jobs.approx_bin_balance_quantiles(spark, base).first()
    n = len(values)
    for q, name in ((0.5, "q50"), (0.9, "q90"), (0.99, "q99")):
        target = math.ceil(q * n)
        lo, hi = max(1, math.floor(target - 0.01 * n)), min(n, math.ceil(target + 0.01 * n))
        assert row[name] in values[lo - 1:hi]


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_top_demand_skus(spark, request, which):
    base = request.getfixturevalue(which)
    need = dict(duck(base).sql("SELECT l.sku, sum(l.need) FROM order_lines l JOIN pick_queue q USING (order_id) "
                               "WHERE l.need > 0 GROUP BY 1").fetchall())
    got = {r["sku"]: r["est_need"] for r in jobs.approx_top_demand_skus(spark, base).collect()}
    assert len(got) == min(20, len(need))
    cut = sorted(need.values(), reverse=True)[len(got) - 1]
    assert all(abs(v - need[s]) <= 0.01 * need[s] for s, v in got.items())
    assert all(s in got for s, v in need.items() if v > cut * 1.01)
    assert all(need[s] >= cut * 0.99 for s in got)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_bin_overdraw_matches_brute_force(spark, request, which):
    base = request.getfixturevalue(which)
    alloc = brute_force(base)
    allocated = collections.Counter()
    for (o, s, b, a), n in alloc.items():
        allocated[(s, b)] += a * n
    stock = {(s, b): k for b, s, k in duck(base).sql(
        "SELECT bin, sku, count(sku) FROM bin_tags WHERE source = 'shelf' GROUP BY ALL").fetchall()}
    want = {(s, b, stock[(s, b)], v) for (s, b), v in allocated.items() if v > stock[(s, b)]}
    got = {tuple(r) for r in jobs.bin_overdraw(spark, base).collect()}
    assert got == want
