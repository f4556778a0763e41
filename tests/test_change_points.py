"""Levels of demand against every way to cut a series."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import numpy as np

from binwise import jobs
from binwise.plans import demand

from compare import duck


def plain_cuts(series):
    """The best of all cuts into levels of at least 4 values."""
    n = len(series)
    penalty = 3 * np.mean(np.diff(series) ** 2) / 2 * np.log(n)
    best = None
    for k in range(n // 4):
        for cuts in itertools.combinations(range(4, n - 3), k):
            edges = [0, *cuts, n]
            if all(b - a >= 4 for a, b in zip(edges, edges[1:])):
                total = sum(((p - p.mean()) ** 2).sum() for p in np.split(series, cuts)) + k * penalty
                if best is None or total < best[0] - 1e-9 * best[0]:
                    best = total, list(cuts)
    return best[1] if best else []


def test_cuts_are_the_best():
    draw = random.Random(1)
    for n in (3, 7, 8, 9, 16, 19):
        for _ in range(12):
            series = np.array([draw.randrange(3) + 9 * (i > n // 2) * draw.randrange(2) for i in range(n)], float)
            assert demand.change_points(series) == (plain_cuts(series) if n >= 8 else [])
    assert demand.change_points(np.ones(40)) == []
    assert demand.change_points(np.repeat([0.0, 50.0, 5.0], 10)) == [10, 20]


def test_changes_of_every_sku(spark, sf001):
    rows = duck(sf001).sql("""
        WITH o AS (SELECT order_id, min(created_on) AS day FROM erp_suggestions WHERE company = 1 GROUP BY order_id)
        SELECT sku, day, sum(qty_suggested) FROM erp_suggestion_lines JOIN o USING (order_id)
        WHERE company = 1 AND sku IS NOT NULL GROUP BY ALL""").fetchall()
    monday = lambda day: day - dt.timedelta(days=day.weekday())
    first = monday(min(r[1] for r in rows) + dt.timedelta(days=6))
    weeks = (monday(max(r[1] for r in rows) + dt.timedelta(days=1)) - first).days // 7
    series = {}
    for sku, day, quantity in rows:
        week = (day - first).days // 7
        if 0 <= week < weeks:
            series.setdefault(sku, np.zeros(weeks))[week] += int(quantity)
    want = set()
    for sku, values in series.items():
        cuts = demand.change_points(values)
        levels = [round(float(p.mean()), 6) for p in np.split(values, cuts)]
        want |= {(sku, first + dt.timedelta(weeks=c), a, b) for c, a, b in zip(cuts, levels, levels[1:])}
    got = jobs.demand_change_points(spark, sf001).collect()
    assert want and len(got) == len(want)
    assert {(r[0], r[1], round(r[2], 6), round(r[3], 6)) for r in got} == want


def test_no_demand(spark):
    lines = spark.createDataFrame([], "order_id string, company int, sku string, qty_suggested long")
    assert demand.demand_change_points(lines, spark.createDataFrame([], "order_id string, company int, created_on date")).count() == 0
