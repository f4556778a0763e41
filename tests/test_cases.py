"""Small hand-made cases for the rules that are easy to get wrong.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from binwise.functions import columns as C
from binwise.operators.ordering import global_row_number
from binwise.operators.relational import anti_join_on_payload
from binwise.operators.relational import keep_latest, update_by_key
from binwise.plans import orders as od
from binwise.plans import tags as tg
from binwise.schemas import (
    BIN_TAGS, ERP_EPC, ERP_ORDERS, ERP_PHASE_MOVES, ERP_SKUS, ERP_SUGGESTIONS, ERP_TAG_READS, ERP_TAGS,
    ORDER_LINES, PICK_QUEUE, TAG_QUEUE,
)

RUN = dt.datetime(2026, 6, 1, 9, 30)
TS = dt.datetime(2026, 5, 1, 8, 0)


def _df(spark, rows, schema):
    names = [f.name for f in schema]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def test_column_functions(spark):
    df = spark.createDataFrame(
        [("1||E28||2", "12 - A - B", "7"), ("E28", "12-A", ""), (None, None, None), ("2||X", "3 -x", "12a")],
        "epc string, label string, pieces string")
    got = df.select(C.extract_epc("epc"), C.label_code("label"), C.company_key(C.label_code("label")),
                    C.pieces_or_zero("pieces"), C.whole_number("pieces")).collect()
    assert [tuple(r) for r in got] == [
        ("E28||2", "12", "1||12", 7, 7), (None, "12-A", "1||12-A", 0, None),
        (None, None, None, 0, None), ("X", "3", "1||3", 0, None)]


def test_stamp_round_trip(spark):
    row = spark.range(1).select(C.load_stamp(RUN).alias("s")).select(
        "s", C.parse_stamp("s").alias("t"), C.parse_stamp(F.lit("31/02/2026 10:00")).alias("bad"),
        C.parse_stamp(F.lit("soon")).alias("junk")).first()
    assert row["s"] == "01/06/2026 09:30" and row["t"] == RUN
    assert row["bad"] is None and row["junk"] is None


def test_guarded_subtract_is_not_a_clamp(spark):
    df = spark.createDataFrame([(5, 7), (0, 3), (-2, 1)], "n bigint, a bigint")
    assert [r[0] for r in df.select(C.guarded_subtract("n", "a")).collect()] == [-2, 0, 0]


def _tag_inputs(spark):
    tags = [dict(barcode=b, company=1, nature=5, status=3, style_code="S", sku="K1", prod_order="P1",
                 tagged_at=TS) for b in ("b1", "b2", "b3", "b4", "b5")]
    tags.append(dict(barcode="b6", company=1, nature=7, status=3, sku="K1"))
    skus = [dict(sku="K1", item_name="CAMISA", company=1, color="0001", size_seq=1, size_label="P")]
    moves = [dict(prod_order="P1", company=1, phase=236, total_pieces="", moved_at=TS),
             dict(prod_order="P1", company=1, phase=236, total_pieces="40", moved_at=TS)]
    reads = [dict(barcode="b5", company=1, txn=3500, lot="24A1", read_at=TS)]
    epc = [dict(epc_id="1||EB", barcode="b5"), dict(epc_id="1||EA", barcode="b5")]
    bins = [dict(barcode="b1", source="shelf", user_name=None, bin="A-1", sku="K1", scanned_at=TS),
            dict(barcode="b2", source="shelf", user_name="ana", bin="A-1", sku="K1", scanned_at=TS)]
    queue = [dict(barcode="b3", user_name="rui", tag_status=None, loaded_at="01/05/2026 08:00"),
             dict(barcode="b4", user_name=None, tag_status="Reposto", loaded_at="01/05/2026 08:00")]
    return (_df(spark, tags, ERP_TAGS), _df(spark, skus, ERP_SKUS), _df(spark, moves, ERP_PHASE_MOVES),
            _df(spark, reads, ERP_TAG_READS), _df(spark, epc, ERP_EPC), _df(spark, bins, BIN_TAGS),
            _df(spark, queue, TAG_QUEUE))


def test_tag_queue_rules(spark):
    got = {r["barcode"]: r for r in tg.tag_queue_refresh(*_tag_inputs(spark), RUN).collect()}
    # b1: shelved without a user, still queued; b2: shelved by a user; b4: queued with a status.
    assert sorted(got) == ["b1", "b3", "b5"]
    assert got["b3"]["tag_status"] == "Reposto" and got["b3"]["user_name"] == "rui"
    assert got["b1"]["tag_status"] == "Reposição não Iniciada"
    # Two EPCs give one row with the first code; a blank total ranks as 0.
    assert got["b5"]["epc"] == "EA" and got["b5"]["total_pieces"] == 0
    assert got["b1"]["nature"] == "5" and got["b1"]["loaded_at"] == "01/06/2026 09:30"


def test_phase_cap_keeps_ties(spark):
    moves = _df(spark, [dict(prod_order=p, company=1, phase=236, total_pieces="1", moved_at=TS)
                        for p in ("9", "8", "8", "10")], ERP_PHASE_MOVES)
    got = sorted(r[0] for r in keep_latest(moves, "prod_order", 2).collect())
    assert got == ["8", "8", "9"]


def _order_inputs(spark):
    sugg = [dict(order_id=o, company=1, created_on=dt.date(2026, 5, 1), priority="N", amount=10.0, status=2,
                 changed_at=TS) for o in ("9", "10", "11", "12")]
    orders = [dict(order_id=o, company=1, customer_id=7, customer_name="LOJA", rep_id=3, rep_name="REP",
                   invoice_type="1", terms_code="1||28", invoice_label="1 - VENDA", terms_label="28 - 28 DIAS")
              for o in ("9", "10", "11")]
    queue = [dict(order_id="11", created_on=dt.date(2026, 4, 1), status=2, customer_id=7, loaded_at="x")]
    return (_df(spark, sugg, ERP_SUGGESTIONS), _df(spark, orders, ERP_ORDERS), _df(spark, queue, PICK_QUEUE))


def test_pick_queue_groups_new_orders_only(spark):
    sugg, orders, queue = _order_inputs(spark)
    got = {r["order_id"]: r for r in od.pick_queue_refresh(sugg, orders, queue, RUN).collect()}
    assert sorted(got) == ["10", "12", "9"]
    assert got["9"]["order_count"] == 2 and got["9"]["order_group"] == "10/9"
    assert got["9"]["invoice_label"] == "1 - VENDA" and got["9"]["terms_label"] == "28 - 28 DIAS"
    # An order without a header is kept with empty header fields and no group.
    assert got["12"]["customer_id"] is None and got["12"]["order_group"] is None


def test_new_line_on_stored_order_is_not_added(spark):
    snap = _df(spark, [dict(order_id="1", sku="A", need=1), dict(order_id="1", sku="B", need=2),
                       dict(order_id="2", sku="A", need=0)], ORDER_LINES)
    stored = _df(spark, [dict(order_id="1", sku="A", need=1)], ORDER_LINES)
    assert [(r["order_id"], r["sku"]) for r in od.order_line_increment(snap, stored).collect()] == [("2", "A")]


def test_update_by_key_last_change_wins(spark):
    target = spark.createDataFrame([("1", "A", "old"), ("1", "A", "old"), ("2", "B", "keep")],
                                   "order_id string, sku string, bin string")
    changes = spark.createDataFrame([("1", "A", "x", 1), ("1", "A", "y", 5), ("3", "C", "z", 9)],
                                    "order_id string, sku string, bin string, pos int")
    got = sorted(tuple(r) for r in update_by_key(target, changes, ["order_id", "sku"], ["bin"], "pos").collect())
    assert got == [("1", "A", "y"), ("1", "A", "y"), ("2", "B", "keep")]


def test_global_row_number_matches_window(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5003).alias("k"), (F.col("id") % 3).alias("g"))
    ranked = global_row_number(df, [F.col("g").asc(), F.col("k").asc()], "rn", partitions=7)
    rows = sorted((r["rn"], r["g"], r["k"]) for r in ranked.collect())
    assert [r[0] for r in rows] == list(range(1, 5001))
    assert [(g, k) for _, g, k in rows] == sorted((g, k) for _, g, k in rows)


def test_segmented_scan_with_one_hot_key(spark):
    from binwise.operators.scan import segmented_scan
    # One key, and the rows without a key, span several range partitions.
    df = spark.range(0, 6000).select(
        F.when(F.col("id") % 10 < 4, F.lit("hot")).when(F.col("id") % 10 > 5, (F.col("id") % 7).cast("string")).alias("k"),
        F.col("id").alias("o"), (F.col("id") % 5).alias("v"),
        F.when(F.col("id") % 97 == 0, F.col("id")).alias("f"))
    args = ("k", [F.col("o").asc()], {"run": "v"}, {"fill": "f"}, "pos")
    seg = {tuple(r) for r in segmented_scan(df, *args, partitions=9)
           .select("k", "o", "v", "f", "pos", "run", "fill").collect()}
    w = Window.partitionBy("k").orderBy("o")
    win = {tuple(r) for r in df.withColumns({"pos": F.row_number().over(w), "run": F.sum("v").over(w),
                                             "fill": F.last("f", ignorenulls=True).over(w)})
           .select("k", "o", "v", "f", "pos", "run", "fill").collect()}
    assert seg == win


def test_nth_largest(spark, sf001):
    from binwise.operators.relational import nth_largest
    from binwise.sources.tables import read_table
    moves = read_table(spark, sf001, "erp_phase_moves").select("prod_order")
    values = sorted((r[0] for r in moves.collect() if r[0] is not None), reverse=True)
    total = len(values)
    for n in (1, 2, 17, 300, total - 1, total, total + 5):
        assert nth_largest(moves, "prod_order", n, partitions=5) == values[min(n, total) - 1]
    # Many repeats of one value, so the n-th row sits inside a run of ties.
    tied = spark.createDataFrame([("b",)] * 50 + [("a",)] * 3 + [("c",)] * 2, "v string")
    assert [nth_largest(tied, "v", n, partitions=3) for n in (1, 2, 3, 52, 53, 60)] == \
        ["c", "c", "b", "b", "a", "a"]


def test_stamps_and_ages_ignore_the_session_time_zone(spark, sf001):
    from binwise import jobs
    as_of = dt.datetime(2026, 11, 2, 12, 0)
    before = spark.conf.get("spark.sql.session.timeZone")
    seen = set()
    try:
        for tz in ("UTC", "America/Sao_Paulo", "Asia/Tokyo", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            # This time does not exist in New York: its clocks go forward then.
            stamp = spark.range(1).select(C.parse_stamp(F.lit("08/03/2026 02:30")).cast("string")).first()[0]
            assert stamp == "2026-03-08 02:30:00"
            seen.add((spark.range(1).select(C.load_stamp(RUN)).first()[0],
                      tuple(sorted(map(tuple, jobs.queue_backlog_age(spark, sf001, as_of=as_of).collect()))),
                      tuple(sorted(map(tuple, jobs.put_away_lead_time(spark, sf001).collect())))))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert len(seen) == 1


def test_one_open_match_lets_a_row_through(spark):
    left = spark.createDataFrame([("none",), ("open",), ("both",), ("set",)], "k string")
    right = spark.createDataFrame([("open", None), ("both", None), ("both", "x"), ("set", "x"), ("set", "y")],
                                  "k string, payload string")
    kept = anti_join_on_payload(left, right, "k", "payload").collect()
    assert sorted(r["k"] for r in kept) == ["both", "none", "open"]
