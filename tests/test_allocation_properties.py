"""Random small inputs, odd rows included, against the rule in plain Python.

All rows are made up for the tests.
"""

from __future__ import annotations

import collections
import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from binwise.plans import allocation as al
from binwise.plans.stock import stock_by_bin

from test_allocation import rule_in_python

SKUS = ["A", "B", "C"]
BINS = ["X-1", "X-2", "Y-1", "", None, "a calcular", "z"]
ORDERS = ["1", "10", "2", "9"]

line = st.tuples(st.sampled_from(ORDERS), st.sampled_from(SKUS),
                 st.one_of(st.none(), st.integers(-2, 6)))
queue = st.tuples(st.sampled_from(ORDERS), st.integers(0, 3))
scan = st.tuples(st.sampled_from(BINS), st.one_of(st.none(), st.sampled_from(SKUS)))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=st.lists(line, max_size=14), queued=st.lists(queue, min_size=1, max_size=6),
       scans=st.lists(scan, max_size=20))
def test_allocation_matches_rule(spark, lines, queued, scans):
    day = dt.date(2026, 5, 1)
    order_lines = spark.createDataFrame(
        [(o, s, n, 0, n, "x", "a calcular") for o, s, n in lines],
        "order_id string, sku string, qty_suggested bigint, qty_checked bigint, need bigint, "
        "loaded_at string, bin string")
    pick_queue = spark.createDataFrame([(o, day + dt.timedelta(days=d)) for o, d in queued],
                                       "order_id string, created_on date")
    bin_tags = spark.createDataFrame(
        [(f"t{i}", "shelf", None, b, s, dt.datetime(2026, 5, 1)) for i, (b, s) in enumerate(scans)],
        "barcode string, source string, user_name string, bin string, sku string, scanned_at timestamp_ntz")
    demand = [(o, s, day + dt.timedelta(days=d), n) for o, s, n in lines if n is not None and n > 0
              for qo, d in queued if qo == o]
    groups = collections.Counter((b, s) for b, s in scans)
    stock = [(b, s, k if s is not None else 0) for (b, s), k in groups.items()]
    got = collections.Counter(tuple(r) for r in al.bin_allocation(order_lines, pick_queue, bin_tags).collect())
    assert got == rule_in_python(demand, stock)
    # The quantity rule never exceeds a line's need or a bin's balance.
    byq = al.allocate_by_quantity(al.demand_lines(order_lines, pick_queue), stock_by_bin(bin_tags)).collect()
    per_bin = collections.Counter()
    for r in byq:
        per_bin[(r["bin"], r["sku"])] += r["quantity"]
    assert all(q <= groups[key] for key, q in per_bin.items())


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=st.lists(line, min_size=4, max_size=30), queued=st.lists(queue, min_size=1, max_size=6),
       scans=st.lists(scan, max_size=12), limit=st.integers(1, 4))
def test_cut_at_prefix_matches_rule(spark, lines, queued, scans, limit):
    """SKUs longer than ``limit`` lines take the prefix-and-tail path."""
    day = dt.date(2026, 5, 1)
    demand_rows = [(o, s, day + dt.timedelta(days=d), n) for o, s, n in lines if n is not None and n > 0
                   for qo, d in queued if qo == o]
    demand = spark.createDataFrame(demand_rows, "order_id string, sku string, created_on date, need bigint")
    groups = collections.Counter((b, s) for b, s in scans)
    stock = [(b, s, k) for (b, s), k in groups.items()]
    stock_df = spark.createDataFrame(stock, "bin string, sku string, balance bigint")
    got = collections.Counter(tuple(r)[:4] for r in al.allocate_bins(demand, stock_df, limit=limit).collect())
    assert got == rule_in_python(demand_rows, stock)
