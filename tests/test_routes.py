"""Walks through bins against all possible ones and against the order of codes."""

from __future__ import annotations

import itertools
import random
import re

from pyspark.sql import functions as F

from binwise import jobs
from binwise.plans import picking


def walk_length(bins, end):
    places = [(ord(m[1].upper()), int(m[2])) for m in (re.match(picking.BIN_CODE, b) for b in bins) if m]
    steps = 0
    for (a, r), (b, s) in zip(places, places[1:]):
        steps += abs(r - s) if a == b else abs(a - b) + min(r + s, 2 * end - r - s)
    return steps


def by_code(bins):
    return sorted(bins, key=str.upper)


def test_short_walks_are_the_shortest():
    draw = random.Random(1)
    for _ in range(60):
        bins = list({f"{draw.choice('abCDe')}-{draw.randrange(1, 20):02d}-01" for _ in range(draw.randrange(1, 8))})
        found = picking.walk_through([*bins, "DOCA"], 20)
        assert sorted(found) == sorted([*bins, "DOCA"]) and found[-1] == "DOCA"
        assert walk_length(found, 20) == min(walk_length(p, 20) for p in itertools.permutations(bins))


def test_long_walks_are_never_longer_than_by_code():
    draw, total, plain = random.Random(2), 0, 0
    for n in (10, 15, 30, 60, 500):
        for _ in range(8):
            bins = list({f"{draw.choice('ABCDEFGH')}-{draw.randrange(1, 60):02d}-{draw.randrange(3):02d}" for _ in range(n)})
            found = picking.walk_through(bins, 60)
            assert sorted(found) == sorted(bins)
            length, other = walk_length(found, 60), walk_length(by_code(bins), 60)
            assert length <= other
            total, plain = total + length, plain + other
    assert total < 0.7 * plain


def test_routes_cover_the_pick_list(spark, sf0001, odd_dir):
    for base in (sf0001, odd_dir):
        route = jobs.pick_route(spark, base).checkpoint()
        wanted = jobs.order_pick_list(spark, base).select("order_id", "bin", "pieces")
        assert wanted.exceptAll(route.select(*wanted.columns)).isEmpty() and route.count() == wanted.count()
        rows = route.groupBy("batch_id").agg(F.collect_set(F.struct("stop", "bin")).alias("stops")).collect()
        codes = [re.match(picking.BIN_CODE, s["bin"]) for r in rows for s in r["stops"]]
        end = max(int(m[2]) for m in codes if m) + 1
        for r in rows:
            stops = sorted((s["stop"], s["bin"]) for s in r["stops"])
            assert [s for s, _ in stops] == list(range(1, len(stops) + 1))
            bins = [b for _, b in stops]
            assert walk_length(bins, end) <= walk_length(by_code(bins), end)
