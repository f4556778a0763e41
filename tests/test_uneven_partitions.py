"""Allocation results when AQE coalesces shuffle partitions unevenly.

A tiny advisory partition size makes every shuffle coalesce into partitions
of different counts on different inputs, the condition under which a union
of two key-partitioned inputs can lose its co-partitioning.
"""

from __future__ import annotations

import collections

import pytest

from binwise import jobs
from binwise.plans import allocation as al
from binwise.plans.stock import stock_by_bin

from compare import diff, duck, rows_of_duck, rows_of_spark
from test_allocation import brute_force

SETTINGS = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}


@pytest.fixture()
def uneven(spark):
    before = {k: spark.conf.get(k) for k in SETTINGS}
    for k, v in SETTINGS.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in before.items():
        spark.conf.set(k, v)


@pytest.mark.parametrize("limit", [al.SCANNED_LINES, 10])
def test_historical_rule(uneven, sf001, limit):
    lines, queue, tags = (jobs._t(uneven, sf001, n) for n in ("order_lines", "pick_queue", "bin_tags"))
    alloc = al.allocate_bins(al.demand_lines(lines, queue), stock_by_bin(tags), limit=limit)
    assert collections.Counter(tuple(r)[:4] for r in alloc.collect()) == brute_force(sf001)


def test_quantity_rule(uneven, sf001):
    got = rows_of_spark(jobs.bin_allocation_by_quantity(uneven, sf001))
    want = rows_of_duck(duck(sf001), al.BIN_ALLOCATION_BY_QUANTITY_SQL)
    assert got == want, diff(got, want)
