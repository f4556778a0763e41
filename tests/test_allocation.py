"""Bin allocation: a hand-traced example, a brute-force run of the rule, and laws."""

from __future__ import annotations

import collections
import datetime as dt
import random

import pytest

from binwise import jobs
from binwise.plans import allocation as al
from binwise.plans.stock import stock_by_bin

from compare import duck, rows_of_duck

from compare import duck

D = dt.date(2026, 5, 1)


def _example(spark):
    """Made-up shelf and demand rows: X has A-01 (3) and A-02 (2), W has C-01 (3)
    and C-02 (1), Y has B-01 (1), Z has none, so M = 2."""
    stock = [("A-01", "X", 3), ("A-02", "X", 2), ("C-01", "W", 3), ("C-02", "W", 1), ("B-01", "Y", 1)]
    tags = [(f"t{sku}{b}{i}", "shelf", "u1", b, sku, dt.datetime(2026, 5, 1))
            for b, sku, k in stock for i in range(k)]
    bin_tags = spark.createDataFrame(tags, "barcode string, source string, user_name string, bin string, "
                                           "sku string, scanned_at timestamp_ntz")
    need = {"X": [4, 1, 1, 2, 4], "W": [1, 1, 1, 1], "Y": [1, 1], "Z": [1]}
    lines = [(f"o{i + 1}", sku, n) for sku, ns in need.items() for i, n in enumerate(ns)]
    order_lines = spark.createDataFrame(
        [(o, s, n, 0, n, "01/05/2026 10:00", "a calcular") for o, s, n in lines],
        "order_id string, sku string, qty_suggested bigint, qty_checked bigint, need bigint, "
        "loaded_at string, bin string")
    pick_queue = spark.createDataFrame([(f"o{i}", D + dt.timedelta(days=i)) for i in range(1, 6)],
                                       "order_id string, created_on date")
    return order_lines, pick_queue, bin_tags


def test_hand_traced_example(spark):
    lines, queue, tags = _example(spark)
    got = sorted(tuple(r) for r in al.bin_allocation(lines, queue, tags).collect())
    assert got == sorted([
        ("o1", "X", "A-01", 1), ("o2", "X", "A-01", 2), ("o3", "X", "A-01", 3),
        ("o4", "X", "A-02", 2), ("o5", "X", "A-02", 0),
        ("o1", "W", "C-01", 1), ("o2", "W", "C-01", 2), ("o3", "W", "C-01", 3), ("o4", "W", "C-02", -2),
        ("o1", "Y", "B-01", 1),
    ])


def test_hand_traced_example_by_quantity(spark):
    lines, queue, tags = _example(spark)
    got = sorted(tuple(r) for r in al.bin_allocation_by_quantity(lines, queue, tags).collect())
    assert got == sorted([
        ("o1", "X", "A-01", 3), ("o1", "X", "A-02", 1), ("o2", "X", "A-02", 1),
        ("o1", "W", "C-01", 1), ("o2", "W", "C-01", 1), ("o3", "W", "C-01", 1), ("o4", "W", "C-02", 1),
        ("o1", "Y", "B-01", 1),
    ])


def rule_in_python(demand, stock):
    """The rule applied line by line and round by round in plain Python.

    ``demand``: (order_id, sku, created_on, need) with need > 0;
    ``stock``: (bin, sku, balance) per shelf group.
    """
    bins = collections.defaultdict(list)
    for b, s, k in stock:
        bins[s].append((b, k))
    ranked = {s: sorted(v, key=lambda t: (-t[1], t[0] is None, t[0] or "")) for s, v in bins.items()}
    m_all = max((len(v) for v in ranked.values()), default=0)
    per_sku = collections.defaultdict(list)
    for o, s, c, n in demand:
        per_sku[s].append((c, o, n))
    out = collections.Counter()
    for s, rows in per_sku.items():
        rows.sort()
        st = [{"o": o, "n": n, "c": i + 1, "a": 0, "bin": None} for i, (c, o, n) in enumerate(rows)]
        mine = ranked.get(s, [])
        for i in range(m_all):
            b, k = mine[i] if i < len(mine) else (None, 0)
            for x in st:
                if x["a"] == 0:
                    x["bin"] = b
                    if x["c"] <= k:
                        x["a"] = x["c"]
                x["n"] = x["n"] - x["a"] if x["n"] > 0 else 0
            run = 0
            for x in st:
                run += x["n"]
                x["c"] = run
        for x in st:
            if x["bin"] not in (None, "", "a calcular"):
                out[(x["o"], s, x["bin"], x["a"])] += 1
    return out


def brute_force(base: str):
    con = duck(base)
    demand = con.sql("SELECT l.order_id, l.sku, q.created_on, l.need FROM order_lines l "
                     "JOIN pick_queue q USING (order_id) WHERE l.need > 0").fetchall()
    stock = con.sql("SELECT bin, sku, count(sku) FROM bin_tags WHERE source = 'shelf' GROUP BY ALL").fetchall()
    return rule_in_python(demand, stock)


@pytest.mark.parametrize("which", ["sf0001", "sf001", "odd_dir"])
def test_matches_brute_force(spark, request, which):
    base = request.getfixturevalue(which)
    got = collections.Counter(tuple(r) for r in jobs.bin_allocation(spark, base).collect())
    assert got == brute_force(base)


def test_result_does_not_depend_on_partitioning(spark, sf001):
    lines, queue, tags = (jobs._t(spark, sf001, n) for n in ("order_lines", "pick_queue", "bin_tags"))
    demand = al.demand_lines(lines, queue)
    a = collections.Counter(tuple(r) for r in al.allocate_bins(demand, stock_by_bin(tags), 3).collect())
    b = collections.Counter(tuple(r) for r in al.allocate_bins(demand.repartition(13), stock_by_bin(tags), 17).collect())
    assert a == b


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_quantity_laws(spark, request, which):
    base = request.getfixturevalue(which)
    con = duck(base)
    rows = jobs.bin_allocation_by_quantity(spark, base).collect()
    assert all(r["quantity"] > 0 for r in rows)
    per_bin = collections.Counter()
    per_sku = collections.Counter()
    for r in rows:
        per_bin[(r["sku"], r["bin"])] += r["quantity"]
        per_sku[r["sku"]] += r["quantity"]
    stock = {(s, b): k for b, s, k in con.sql(
        "SELECT bin, sku, count(*) FROM bin_tags WHERE source = 'shelf' AND bin <> '' GROUP BY ALL").fetchall()}
    assert all(q <= stock[key] for key, q in per_bin.items())
    need = dict(con.sql("SELECT l.sku, sum(l.need) FROM order_lines l JOIN pick_queue q USING (order_id) "
                        "WHERE l.need > 0 GROUP BY 1").fetchall())
    supply = collections.Counter()
    for (s, _b), k in stock.items():
        if s is not None:
            supply[s] += k
    for sku, total in need.items():
        assert per_sku.get(sku, 0) == min(total, supply.get(sku, 0))


def test_apply_assignments_changes_only_bins(spark, sf001):
    lines, queue, tags = (jobs._t(spark, sf001, n) for n in ("order_lines", "pick_queue", "bin_tags"))
    alloc = al.allocate_bins(al.demand_lines(lines, queue), stock_by_bin(tags))
    latest = {}
    for r in alloc.collect():
        key = (r["order_id"], r["sku"])
        if key not in latest or r["pos"] > latest[key][0]:
            latest[key] = (r["pos"], r["bin"])
    before = collections.Counter(tuple(r) for r in lines.collect())
    want = collections.Counter()
    for row, n in before.items():
        key = (row[0], row[1])
        new = row[:6] + (latest[key][1],) if key in latest else row
        want[new] += n
    got = collections.Counter(tuple(r) for r in al.apply_bin_assignments(lines, alloc).collect())
    assert got == want


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_segmented_scans_equal_windows(spark, request, which):
    """The scans give the window results however the lines are spread."""
    base = request.getfixturevalue(which)
    lines, queue, tags = (jobs._t(spark, base, n) for n in ("order_lines", "pick_queue", "bin_tags"))
    demand = al.demand_lines(lines, queue)
    stock = stock_by_bin(tags)
    by_quantity = rows_of_duck(duck(base), al.BIN_ALLOCATION_BY_QUANTITY_SQL)
    positions = rows_of_duck(duck(base), al.DEMAND_POSITIONS_SQL)
    for partitions in (None, 3, 17):
        a = collections.Counter(tuple(r) for r in al.allocate_by_quantity(demand, stock, partitions).collect())
        assert collections.Counter(r[:4] for r in a.elements()) == by_quantity
        p = collections.Counter(tuple(r) for r in al.demand_positions(lines, queue, partitions).collect())
        assert p == positions


def test_settled_state():
    # Bins of balance 2 and 1: after 2 lines, with running sums 2 (round 1)
    # and 1 (round 2), every later line stays unassigned.
    assert al._settled([2, 1], [2, 1], 2)
    assert not al._settled([2, 1], [2, 1], 1)
    assert not al._settled([2, 3], [2, 1], 5)
    assert al._settled([], [], 0)


@pytest.mark.parametrize("limit", [1, 2, 3, 5, 8])
def test_long_skus_cut_at_prefix(spark, limit):
    """A SKU with many lines, cut after ``limit`` lines, gives the rule's rows.

    Made-up rows: SKU H has the most bins (2), so its unassigned lines keep
    its last bin; G has one bin and drops them; K has a bin of balance 9, so
    it settles late or not at all within the cut.
    """
    day = dt.date(2026, 5, 1)
    demand_rows = ([(f"h{i:02d}", "H", day + dt.timedelta(days=i), 3) for i in range(12)]
                   + [(f"g{i:02d}", "G", day + dt.timedelta(days=i), 1 + i % 2) for i in range(9)]
                   + [(f"k{i:02d}", "K", day, 1) for i in range(10)]
                   + [("n1", None, day, 2), ("n2", None, day, 2)])
    stock = [("H-1", "H", 2), ("H-2", "H", 1), ("G-1", "G", 1), ("K-1", "K", 9)]
    demand = spark.createDataFrame(demand_rows, "order_id string, sku string, created_on date, need bigint")
    stock_df = spark.createDataFrame(stock, "bin string, sku string, balance bigint")
    got = collections.Counter(tuple(r)[:4] for r in al.allocate_bins(demand, stock_df, limit=limit).collect())
    expected = rule_in_python(demand_rows, stock)
    assert got == expected
    assert any(b == "H-2" and a == 0 for (_, _, b, a) in expected)


@pytest.mark.parametrize("limit", [2, 3])
def test_needs_below_one_after_the_cut(spark, limit):
    """A line with need 0 or below after the cut sends its SKU to a whole rescan.

    Made-up rows: such lines do not raise the running sums.  Here the state
    after 2 lines is settled, yet the third line (need -1) meets a running
    sum equal to the second bin's balance and is allocated 2 pieces.
    """
    day = dt.date(2026, 5, 1)
    needs = [3, 0, -1, 2, 3, 2, 3, 3]
    demand_rows = [(f"h{i:02d}", "H", day + dt.timedelta(days=i), n) for i, n in enumerate(needs)]
    stock = [("H-1", "H", 2), ("H-2", "H", 2)]
    demand = spark.createDataFrame(demand_rows, "order_id string, sku string, created_on date, need bigint")
    stock_df = spark.createDataFrame(stock, "bin string, sku string, balance bigint")
    got = collections.Counter(tuple(r)[:4] for r in al.allocate_bins(demand, stock_df, limit=limit).collect())
    assert got == rule_in_python(demand_rows, stock)


@pytest.mark.parametrize("partitions", [None, 7])
def test_unsettled_skus_are_spread_over_tasks(spark, partitions):
    """Made-up rows: large bins keep the running sums of A and B low for long, needs of 0 keep C from settling."""
    draw = random.Random(3)
    day = dt.date(2026, 5, 1)
    demand_rows = [(f"{draw.randrange(10**6):06d}", sku, day + dt.timedelta(days=draw.randrange(60)), draw.randrange(low, 5))
                   for sku, n, low in (("A", 900, 1), ("B", 300, 1), ("C", 400, 0), ("D", 30, 1)) for _ in range(n)]
    stock = [(f"{sku}-{i}", sku, k) for sku, all_k in (("A", (60, 40, 40, 9, 1)), ("B", (50, 30)), ("C", (5, 4, 3, 2, 1)), ("D", (3,)))
             for i, k in enumerate(all_k)]
    demand = spark.createDataFrame(demand_rows, "order_id string, sku string, created_on date, need bigint")
    stock_df = spark.createDataFrame(stock, "bin string, sku string, balance bigint")
    got = collections.Counter(tuple(r)[:4] for r in al.allocate_bins(demand, stock_df, partitions, limit=40).collect())
    assert got == rule_in_python(demand_rows, stock)
