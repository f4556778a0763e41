"""Storage zones against the plain rule that moves one SKU at a time."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest

from binwise import jobs
from binwise.plans import demand, zones

from compare import duck

PAIRS = "sku_a string, sku_b string, orders_together long, lift double"


def quality(links, zone):
    total, inside, degree = sum(w for _, _, w in links), 0, Counter()
    for a, b, w in links:
        inside += w * (zone[a] == zone[b])
        degree[zone[a]] += w
        degree[zone[b]] += w
    return inside / total - sum(d * d for d in degree.values()) / (4 * total * total)


def plain_zones(links):
    """In ascending order each SKU moves to the linked zone that raises the quality most, until none moves."""
    beside = defaultdict(Counter)
    for a, b, w in links:
        beside[a][b] += w
        beside[b][a] += w
    total = sum(w for _, _, w in links)
    degree = {v: sum(n.values()) for v, n in beside.items()}
    zone, size = {v: v for v in beside}, Counter(degree)
    moved = True
    while moved:
        moved = False
        for v in sorted(beside):
            near = Counter()
            for u, w in beside[v].items():
                near[zone[u]] += w
            size[zone[v]] -= degree[v]
            gain = lambda z: 2 * total * near[z] - degree[v] * size[z]
            best = max(sorted(near), key=gain)
            if gain(best) > gain(zone[v]):
                zone[v], moved = best, True
            size[zone[v]] += degree[v]
    return zone


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_as_good_as_the_plain_rule(spark, sf001, folder):
    base = os.path.join(os.path.dirname(sf001), folder)
    links = [r[:3] for r in duck(base).sql(demand.SKU_AFFINITY_SQL).fetchall() if r[3] > 1]
    rows = jobs.sku_zones(spark, base).collect()
    got = {r["sku"]: r["zone_id"] for r in rows}
    assert len(got) == len(rows) and set(got) == {s for link in links for s in link[:2]}
    assert quality(links, got) >= 0.9 * quality(links, plain_zones(links))


def test_separate_groups(spark):
    group = lambda names: [(a, b, 9, 2.0) for a in names for b in names if a < b]
    rows = group("abcd") + group("efgh") + [("d", "e", 5, 1.1), ("x", "y", 5, 1.5), ("a", "x", 50, 1.0)]
    got = defaultdict(set)
    for sku, zone in zones.sku_zones(spark.createDataFrame(rows, PAIRS)).collect():
        got[zone].add(sku)
    assert sorted(map(sorted, got.values())) == [list("abcd"), list("efgh"), list("xy")]


def test_no_links(spark):
    got = zones.sku_zones(spark.createDataFrame([("a", "b", 9, 0.5)], PAIRS))
    assert got.count() == 0 and got.dtypes == [("sku", "string"), ("zone_id", "bigint")]
