"""Jobs that stamp their rows, checked against DuckDB with the same stamp."""

from __future__ import annotations

import datetime as dt

import pytest

from binwise import jobs
from binwise.plans import orders, tags

from compare import diff, duck, rows_of_duck, rows_of_spark

RUN = dt.datetime(2027, 1, 4, 18, 0)
STAMP = "04/01/2027 18:00"


@pytest.mark.parametrize("which", ["sf0001", "sf001", "odd_dir"])
def test_tag_queue_refresh(spark, request, which):
    base = request.getfixturevalue(which)
    got = rows_of_spark(jobs.tag_queue_refresh(spark, base, run_ts=RUN))
    want = rows_of_duck(duck(base), tags.TAG_QUEUE_REFRESH_SQL.format(loaded_at=STAMP))
    assert got == want, diff(got, want)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
@pytest.mark.parametrize("cap", [100_000, 500])
def test_pick_queue_refresh(spark, request, which, cap):
    base = request.getfixturevalue(which)
    got = rows_of_spark(jobs.pick_queue_refresh(spark, base, run_ts=RUN, header_cap=cap))
    want = rows_of_duck(duck(base), orders.PICK_QUEUE_REFRESH_SQL.format(loaded_at=STAMP, header_cap=cap))
    assert got == want, diff(got, want)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_open_line_snapshot_and_increment(spark, request, which):
    base = request.getfixturevalue(which)
    con = duck(base)
    got = rows_of_spark(jobs.open_line_snapshot(spark, base, run_ts=RUN))
    assert got == rows_of_duck(con, orders.OPEN_LINE_SNAPSHOT_SQL.format(loaded_at=STAMP))
    got = rows_of_spark(jobs.order_line_increment(spark, base, run_ts=RUN))
    assert got == rows_of_duck(con, orders.ORDER_LINE_INCREMENT_SQL.format(loaded_at=STAMP))


def test_tag_queue_request_counts_and_second_request(spark, sf001, tmp_path):
    root = str(tmp_path / "store")
    first = jobs.tag_queue_request(spark, sf001, run_ts=RUN, store_root=root).first()
    want = rows_of_duck(duck(sf001), tags.TAG_QUEUE_REFRESH_SQL.format(loaded_at=STAMP))
    assert first["added_tags"] == sum(want.values()) and first["loaded_at"] == STAMP
    second = jobs.tag_queue_request(spark, sf001, run_ts=RUN, store_root=root).first()
    # A tag that is still stored without a status is queued again.
    again = duck(sf001)
    again.execute(f"CREATE TABLE first AS {tags.TAG_QUEUE_REFRESH_SQL.format(loaded_at=STAMP)}")
    assert second["added_tags"] == again.sql(
        "SELECT count(*) FROM first WHERE barcode IN (SELECT barcode FROM tag_queue WHERE tag_status IS NULL)").fetchall()[0][0]
    exports = list((tmp_path / "store" / "exports").glob("*/*.csv"))
    header = exports[0].read_text(encoding="utf-8").splitlines()[0]
    assert header.startswith("barcode,nature,style_code")
