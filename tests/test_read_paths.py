"""Paths of reads against every path that a piece goes through."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

from binwise import jobs
from binwise.plans import paths

from compare import duck

READS = "barcode string, company int, txn int, lot string, read_at timestamp_ntz"


def all_paths(reads, longest=99):
    """Every path up to a length through one piece's (time, transaction) rows."""
    times = defaultdict(set)
    for at, txn in reads:
        times[at].add(txn)
    found = {()}
    for at in sorted(times):
        found |= {p + (t,) for p in found if len(p) < longest for t in times[at]}
    return found


def plain_patterns(rows, min_share, longest=99):
    pieces = defaultdict(set)
    for barcode, txn, at in rows:
        pieces[barcode].add((at, txn))
    counts = Counter(p for reads in pieces.values() for p in all_paths(reads, longest))
    return {p: n for p, n in counts.items() if len(p) > 1 and n >= 2 and n / len(pieces) >= min_share}


def test_every_path_of_small_tables(spark):
    draw = random.Random(3)
    start = dt.datetime(2026, 5, 1)
    for share in (0.0, 0.3):
        rows = [(f"p{draw.randrange(12)}", 1, draw.choice([100, 200, 3500]), None, start + dt.timedelta(hours=draw.randrange(6)))
                for _ in range(60)]
        other = [(b, 2, t, lot, at - dt.timedelta(days=1)) for b, _, t, lot, at in rows]
        got = paths.read_path_patterns(spark.createDataFrame(rows + rows[:20] + other, READS), share).collect()
        want = plain_patterns([(b, t, at) for b, _, t, _, at in rows], share)
        assert want and len(got) == len(want) and {tuple(r[0]): r[1] for r in got} == want


def test_given_reads(spark, sf001):
    rows = duck(sf001).sql("SELECT DISTINCT barcode, txn, read_at FROM erp_tag_reads WHERE company = 1").fetchall()
    got = {tuple(r[0]): r for r in jobs.read_path_patterns(spark, sf001).collect()}
    # No path of the given tables is as long as 6; the tag with thousands of reads has too many longer ones to list.
    want = plain_patterns(rows, 0.01, longest=6)
    assert max(map(len, want)) < 6 and {p: r[1] for p, r in got.items()} == want
    total = len({r[0] for r in rows})
    assert all(abs(r["share"] - r["pieces"] / total) < 1e-12 for r in got.values())


def test_no_reads(spark):
    empty = paths.read_path_patterns(spark.createDataFrame([], READS))
    assert empty.count() == 0 and empty.dtypes == [("path", "array<int>"), ("pieces", "bigint"), ("share", "double")]
    one = [("p", 1, 100, None, dt.datetime(2026, 5, 1))] * 3
    assert paths.read_path_patterns(spark.createDataFrame(one, READS)).count() == 0
