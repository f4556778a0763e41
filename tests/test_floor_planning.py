"""Repairs of the stored tables, the demand forecast and picking batches."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from binwise import jobs
from binwise.functions.columns import STATUS_NOT_STARTED, STATUS_SHELVED
from binwise.plans import demand, orders, picking, pieces

from compare import diff, duck, rows_of_duck, rows_of_spark

RUN = dt.datetime(2027, 1, 4, 18, 0)


@pytest.mark.parametrize("which", ["sf0001", "odd_dir"])
def test_repaired_queue(spark, request, which):
    base = request.getfixturevalue(which)
    queue = jobs.tag_queue_repair(spark, base)
    con, rows = duck(base), {r["barcode"]: r for r in queue.collect()}
    want = con.sql("""
        WITH q AS (SELECT barcode, min(user_name) AS u, min(try_strptime(loaded_at, '%d/%m/%Y %H:%M')) AS stamp FROM tag_queue GROUP BY barcode),
        s AS (SELECT barcode, user_name, row_number() OVER (PARTITION BY barcode ORDER BY scanned_at DESC, user_name) AS n
              FROM bin_tags WHERE source = 'shelf' AND user_name IS NOT NULL)
        SELECT q.barcode, coalesce(s.user_name, u), strftime(stamp, '%d/%m/%Y %H:%M')
        FROM q LEFT JOIN s ON s.barcode = q.barcode AND s.n = 1""").fetchall()
    assert queue.count() == len(rows) == len(want)
    for barcode, user, stamp in want:
        row = rows[barcode]
        assert row["user_name"] == user and (stamp is None or row["loaded_at"] == stamp)
        assert row["tag_status"] == (STATUS_SHELVED if user else STATUS_NOT_STARTED)
    again = pieces.tag_queue_repair(queue, spark.read.parquet(f"{base}/bin_tags.parquet"))
    assert rows_of_spark(again) == rows_of_spark(queue)


@pytest.mark.parametrize("which", ["sf0001", "odd_dir"])
def test_resynced_lines(spark, request, which, tmp_path):
    base = request.getfixturevalue(which)
    store = str(tmp_path / "store")
    got = rows_of_spark(jobs.order_line_resync(spark, base, RUN, store))
    want = rows_of_duck(duck(base), orders.ORDER_LINE_RESYNC_SQL.format(loaded_at="04/01/2027 18:00"))
    assert got == want, diff(got, want)


@pytest.mark.parametrize("which", ["sf0001", "odd_dir"])
def test_resynced_picking_queue(spark, request, which, tmp_path):
    base = request.getfixturevalue(which)
    queue = jobs.pick_queue_resync(spark, base, RUN, str(tmp_path / "store"))
    got = rows_of_spark(queue.drop("invoice_label", "terms_label"))
    want = rows_of_duck(duck(base), orders.PICK_QUEUE_RESYNC_SQL.format(loaded_at="04/01/2027 18:00"))
    assert got == want, diff(got, want)
    table = lambda name: spark.read.parquet(f"{base}/{name}.parquet")
    labels = {(r["label_kind"], r["join_key"]): r["label"] for r in
              orders.label_table(table("erp_orders")).orderBy(F.desc("label")).collect()}
    for r in queue.collect():
        assert r["invoice_label"] == labels.get(("invoice", r["invoice_type"])) and r["terms_label"] == labels.get(("terms", r["terms_code"]))
    again = orders.pick_queue_resync(queue, table("erp_suggestions"), table("erp_orders"), dt.datetime(2027, 2, 1))
    assert rows_of_spark(again) == rows_of_spark(queue)


def test_resync_is_stable(spark, sf0001):
    table = lambda name: spark.read.parquet(f"{sf0001}/{name}.parquet")
    once = orders.order_line_resync(table("order_lines"), table("erp_suggestion_lines"), table("erp_suggestions"), RUN)
    twice = orders.order_line_resync(once, table("erp_suggestion_lines"), table("erp_suggestions"), RUN)
    assert rows_of_spark(once) == rows_of_spark(twice)


def test_forecast_beats_the_last_weeks(spark, sf001):
    lines, sugg = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("erp_suggestion_lines", "erp_suggestions"))
    for as_of in ("2026-12-06", "2026-11-01"):
        got = {r["sku"]: r["forecast_qty"] for r in demand.sku_demand_forecast(lines, sugg, as_of).collect()}
        sums = duck(sf001).sql(f"""
            WITH o AS (SELECT order_id, min(created_on) AS day FROM erp_suggestions WHERE company = 1 GROUP BY order_id)
            SELECT sku, sum(qty_suggested) FILTER (day > DATE '{as_of}' AND day <= DATE '{as_of}' + 28),
                   sum(qty_suggested) FILTER (day <= DATE '{as_of}' AND day > DATE '{as_of}' - 28)
            FROM erp_suggestion_lines JOIN o USING (order_id) WHERE company = 1
            GROUP BY sku HAVING min(day) <= DATE '{as_of}'""").fetchall()
        assert len(got) == len(sums)
        error = sum(abs(got[sku] - float(later or 0)) for sku, later, _ in sums)
        assert error <= 0.85 * sum(abs(float(last or 0) - float(later or 0)) for _, later, last in sums)
        known = sugg.where(F.col("created_on") <= as_of)
        assert got == {r["sku"]: r["forecast_qty"] for r in demand.sku_demand_forecast(lines, known, as_of).collect()}


def plain_batches(orders, limit):
    """Batches of (order, pieces) filled one order at a time."""
    found, batch, filling = {}, 0, limit
    for order, n in orders:
        if filling + n > limit:
            batch, filling = batch + 1, 0
        filling += n
        found[order] = batch
    return found


@pytest.mark.parametrize("limit", [1, 7, 50])
def test_batches_filled_in_ranges(spark, limit):
    rows = [(f"{i:04d}", i * 37 % 11 + 1) for i in range(500)]
    frame = spark.createDataFrame(rows, "order_id string, pieces long").repartition(5)
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # keeps all ranges apart
    try:
        got = {r["order_id"]: r["batch_id"] for r in picking.fill_batches(frame, [F.col("order_id")], limit).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert got == plain_batches(rows, limit)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_pick_batches(spark, request, which):
    base = request.getfixturevalue(which)
    taken = jobs.order_pick_list(spark, base).collect()
    batches = jobs.pick_batches(spark, base).collect()
    total, filled = {}, {}
    for r in taken:
        total[r["order_id"]] = total.get(r["order_id"], 0) + r["pieces"]
    assert {r["order_id"]: r["pieces"] for r in batches} == total and len(batches) == len(total)
    for r in batches:
        filled.setdefault(r["batch_id"], []).append(r["pieces"])
    assert all(sum(p) <= 50 or len(p) == 1 for p in filled.values())
    first = dict(duck(base).sql("SELECT order_id, min(created_on) FROM pick_queue GROUP BY order_id").fetchall())
    plain = plain_batches([(o, total[o]) for o in sorted(total, key=lambda o: (first[o], o))], 50)
    visits = lambda plan: len({(plan[r["order_id"]], r["bin"]) for r in taken})
    assert visits({r["order_id"]: r["batch_id"] for r in batches}) <= visits(plain)
    print(which, visits({r["order_id"]: r["batch_id"] for r in batches}), visits(plain))


def test_affinity_of_long_orders(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/erp_suggestion_lines.parquet")
    assert rows_of_spark(demand.sku_affinity(lines, block=4)) == rows_of_spark(demand.sku_affinity(lines))
