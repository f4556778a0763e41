"""Estimates from daily summaries against exact counts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from binwise import jobs
from binwise.plans import tag_sets

from compare import duck

SETS = """
WITH r AS (SELECT 1 AS k, CAST(read_at AS DATE) AS day, barcode FROM erp_tag_reads WHERE company = 1
           UNION SELECT 2, CAST(try_strptime(loaded_at, '%d/%m/%Y %H:%M') AS DATE), barcode FROM tag_queue
           UNION SELECT if(source = 'shelf', 3, 4), CAST(scanned_at AS DATE), barcode FROM bin_tags),
m AS (SELECT DISTINCT k, {period} AS period, barcode FROM r WHERE day IS NOT NULL)
"""
EXACT = SETS + """
, p AS (SELECT a.k AS a, b.k AS b, period FROM (SELECT DISTINCT period FROM m), range(1, 5) a(k), range(1, 5) b(k) WHERE a.k <= b.k)
SELECT period, a, b, (SELECT count(*) FROM m x JOIN m y USING (period, barcode) WHERE x.period = p.period AND x.k = a AND y.k = b),
       (SELECT count(DISTINCT barcode) FROM m x WHERE x.period = p.period AND x.k IN (a, b)) AS either FROM p
"""


def exact(base, period):
    found = duck(base).sql(EXACT.format(period=period)).fetchall()
    name = lambda k: tag_sets.TAG_SETS[k - 1]
    return {(p, name(a), name(b)): (both, either) for p, a, b, both, either in found if either and p is not None}


def assert_close(got, want):
    assert got.keys() == want.keys()
    assert all(abs(got[k] - both) <= 0.05 * either for k, (both, either) in want.items())


def test_months_and_other_periods(spark, sf001, odd_dir, tmp_path):
    for n, base in enumerate((sf001, odd_dir)):
        path = str(tmp_path / str(n))
        got = {tuple(r)[:3]: r[3] for r in jobs.tag_set_sketches(spark, base, path).collect()}
        assert_close(got, exact(base, "CAST(date_trunc('month', day) AS DATE)"))
        # Any range of days is answered from the stored summaries.
        days = F.when(F.col("day").between(dt.date(2026, 5, 20), dt.date(2026, 9, 3)), F.lit("summer"))
        got = {tuple(r)[:3]: r[3] for r in tag_sets.tags_in_sets(spark.read.parquet(path), days).collect()}
        assert_close(got, exact(base, "CASE WHEN day BETWEEN DATE '2026-05-20' AND DATE '2026-09-03' THEN 'summer' END"))
