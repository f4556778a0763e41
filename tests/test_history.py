"""Stays, waiting times and sessions on small rows whose answers are plain."""

from __future__ import annotations

import datetime as dt

from binwise.plans import history

T0 = dt.datetime(2026, 5, 1, 23, 0)
SCANS = "barcode string, source string, user_name string, bin string, scanned_at timestamp_ntz"


def at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def test_stays(spark):
    rows = [("p", "shelf", None, "A", at(0)), ("p", "count", None, "A", at(5)), ("p", "shelf", None, "B", at(9)),
            ("p", "shelf", None, "C", at(9)), ("p", "shelf", None, "", at(10)), ("p", "shelf", None, "A", at(20)),
            ("q", "shelf", None, "A", at(9)), ("r", "shelf", None, "A", at(9)), ("s", "shelf", None, None, at(9))]
    got = history.bin_history(spark.createDataFrame(rows + rows[:3], SCANS))
    assert {tuple(r) for r in got.collect()} == {
        ("p", "A", at(0), at(9), 1), ("p", "B", at(9), at(20), 1), ("p", "A", at(20), None, 3),
        ("q", "A", at(9), None, 2), ("r", "A", at(9), None, 2)}  # p left A at the moment when q and r came
    assert history.bin_history(got.sparkSession.createDataFrame([], SCANS)).count() == 0


def test_survival(spark):
    stamp = lambda t: t.strftime("%d/%m/%Y %H:%M")
    queue = [("a", stamp(at(0))), ("a", stamp(at(-60))), ("b", stamp(at(0))), ("c", stamp(at(0))), ("d", stamp(at(0))),
             ("e", "?"), ("f", stamp(at(50)))]
    scans = [("a", "shelf", None, "A", at(70)), ("b", "count", None, "A", at(30)), ("b", "shelf", None, "A", at(90)),
             ("c", "shelf", None, "A", at(300)), ("f", "shelf", None, "A", at(40))]
    queue, scans = spark.createDataFrame(queue * 2, "barcode string, loaded_at string"), spark.createDataFrame(scans * 2, SCANS)
    got = [tuple(r) for r in history.put_away_survival(queue, scans).orderBy("wait_hours").collect()]
    # b left the risk after 0 hours unshelved; a was shelved after 2, c after 5 hours, d waits still.
    assert got == [(2, 3, 1, 1 - 1 / 3), (5, 2, 1, (1 - 1 / 3) * 0.5)]
    early = history.put_away_survival(queue, scans, str(at(100))).collect()
    assert [tuple(r)[:3] for r in early] == [(2, 1, 1)]


def test_sessions(spark):
    rows = [("p", "shelf", "ana", "A", at(0)), ("q", "shelf", "ana", "A", at(30)), ("q", "shelf", "ana", "B", at(60)),
            ("r", "shelf", "ana", "A", at(90) + dt.timedelta(microseconds=1)), ("s", "count", "ana", "A", at(75)),
            ("s", "shelf", None, "A", at(75)), ("s", "shelf", "Ana", "A", at(75))]
    got = history.shelving_sessions(spark.createDataFrame(rows * 2, SCANS)).orderBy("user_name", "started_at").collect()
    assert [tuple(r)[:5] for r in got] == [("Ana", at(75), at(75), 1, None), ("ana", at(0), at(60), 2, 2.0),
                                           ("ana", rows[3][4], rows[3][4], 1, None)]
    assert got[1]["idle_minutes"] is None and abs(got[2]["idle_minutes"] - 30) < 1e-6
