"""Reports and refresh counts against independent DuckDB answers."""

from __future__ import annotations

import datetime as dt

import pytest

from binwise import jobs
from binwise.plans import orders, stock, tags
from binwise.sources.sinks import replace_sink

from compare import diff, duck, rows_of_duck, rows_of_spark

RUN = dt.datetime(2027, 1, 4, 18, 0)
STAMP = "04/01/2027 18:00"


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_sku_bin_map(spark, request, which):
    base = request.getfixturevalue(which)
    got = {r["sku"]: [tuple(b) for b in r["bins"]] for r in jobs.sku_bin_map(spark, base).collect()}
    want = {}
    for sku, bin_code, balance, rank in sorted(duck(base).sql(stock.RANKED_BINS_SQL).fetchall(), key=lambda r: r[3]):
        want.setdefault(sku, []).append((rank, bin_code, balance))
    assert got == want


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
@pytest.mark.parametrize("n", [None, 50])
def test_latest_rows(spark, request, which, n):
    base = request.getfixturevalue(which)
    latest = lambda rows, key: f"{key} >= (SELECT min({key}) FROM (SELECT {key} FROM {rows} ORDER BY {key} DESC NULLS LAST LIMIT {n}))"
    moves, own = "(FROM erp_phase_moves WHERE company = 1 AND phase = 236)", "(FROM erp_orders WHERE company = 1)"
    got = rows_of_spark(jobs.latest_phase_totals(spark, base, n))
    want = rows_of_duck(duck(base), f"""
        SELECT prod_order, CASE WHEN regexp_full_match(total_pieces, '[0-9]+') THEN CAST(total_pieces AS BIGINT) ELSE 0 END
        FROM {moves} WHERE {latest(moves, "prod_order") if n else "true"}""")
    assert got == want, diff(got, want)
    got = rows_of_spark(jobs.latest_order_headers(spark, base, n))
    want = rows_of_duck(duck(base), f"""SELECT order_id, customer_id, customer_name, rep_id FROM {own}
                                        WHERE {latest(own, "order_id") if n else "true"}""")
    assert got == want, diff(got, want)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_put_away_lead_time(spark, request, which):
    base = request.getfixturevalue(which)
    got = rows_of_spark(jobs.put_away_lead_time(spark, base))
    want = rows_of_duck(duck(base), """
        WITH q AS (SELECT barcode, min(try_strptime(loaded_at, '%d/%m/%Y %H:%M')) AS queued_at FROM tag_queue GROUP BY barcode),
        s AS (SELECT barcode, min(scanned_at) AS shelved_at FROM bin_tags WHERE source = 'shelf' GROUP BY barcode)
        SELECT barcode, queued_at, shelved_at, (epoch_us(shelved_at) - epoch_us(queued_at)) / 3600e6
        FROM q JOIN s USING (barcode) WHERE queued_at IS NOT NULL""")
    assert got == want, diff(got, want)


@pytest.mark.parametrize("cap", [None, 20])
def test_summary_counts(spark, sf001, cap):
    con = duck(sf001)
    rows = {r["table_name"]: r for r in
            jobs.refresh_summary(spark, sf001, run_ts=RUN, phase_cap=cap, header_cap=cap).collect()}
    count = lambda sql: con.sql(f"SELECT count(*) FROM ({sql})").fetchall()[0][0]
    assert rows["tag_queue"]["rows_added"] == count(tags.TAG_QUEUE_REFRESH_SQL.format(loaded_at=STAMP))
    assert rows["line_snapshot"]["rows_added"] == count(orders.OPEN_LINE_SNAPSHOT_SQL.format(loaded_at=STAMP))
    assert rows["order_lines"]["rows_added"] == count(orders.ORDER_LINE_INCREMENT_SQL.format(loaded_at=STAMP))
    kept = count(orders.PRUNE_FINISHED_ORDERS_SQL)
    assert rows["pick_queue"]["rows_removed"] == rows["pick_queue"]["rows_before"] - kept


def test_empty_snapshot_keeps_the_stored_one(spark, sf001, tmp_path):
    store = jobs.open_store(spark, sf001, str(tmp_path / "store"))
    lines = store.read("order_lines")
    _, _, n = replace_sink(store, "line_snapshot", lines, keep_when_empty=True)
    assert replace_sink(store, "line_snapshot", lines.limit(0), keep_when_empty=True)[2] == 0
    assert store.read("line_snapshot").count() == n == lines.count()
