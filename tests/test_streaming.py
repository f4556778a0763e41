"""Streaming jobs over tables that arrive in several files, with restarts."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pyarrow.parquet as pq

from binwise import jobs
from binwise.plans import orders as od
from binwise.plans import tags as tg
from binwise.sources.tables import read_table
from binwise.streaming import jobs as sj

RUN = dt.datetime(2027, 1, 4, 18, 0)


def _split(src: str, dest, parts: int) -> list[str]:
    """Copy a table into ``parts`` files in arrival order, as new files of a folder."""
    table = pq.read_table(src)
    dest.mkdir()
    step = -(-table.num_rows // parts)
    names = []
    for i in range(parts):
        name = dest / f"part-{i:03d}.parquet"
        pq.write_table(table.slice(i * step, step), name)
        names.append(str(name))
    return names


def test_epc_stream_restart_equals_batch(spark, sf001, tmp_path):
    src = tmp_path / "reads"
    _split(f"{sf001}/erp_tag_reads.parquet", src, 3)
    epc = read_table(spark, sf001, "erp_epc")
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    q = sj.stream_epc_reads(sj.read_stream(spark, str(src), "erp_tag_reads", max_files=1), epc, sink, ckpt)
    q.awaitTermination()
    # A restart from the same checkpoint reads nothing twice.
    q = sj.stream_epc_reads(sj.read_stream(spark, str(src), "erp_tag_reads", max_files=1), epc, sink, ckpt)
    q.awaitTermination()
    got = Counter(tuple(r) for r in spark.read.parquet(sink).select("epc", "barcode").collect())
    want = Counter(tuple(r) for r in jobs.tag_epc_extract(spark, sf001).collect())
    assert got == want


def test_tag_queue_stream_adds_each_tag_once(spark, sf001, tmp_path):
    src = tmp_path / "tags"
    _split(f"{sf001}/erp_tags.parquet", src, 3)
    store = jobs.open_store(spark, sf001, str(tmp_path / "store"))
    start = store.read("tag_queue").count()
    static = {n: read_table(spark, sf001, n)
              for n in ("erp_skus", "erp_phase_moves", "erp_tag_reads", "erp_epc", "bin_tags")}
    ckpt = str(tmp_path / "ckpt")
    for _ in range(2):
        q = sj.stream_tag_queue(sj.read_stream(spark, str(src), "erp_tags", max_files=1), static, store, ckpt,
                                stamp=lambda: RUN)
        q.awaitTermination()
    store.refresh()
    assert store.last_batch(sj.writer_id("stream_tag_queue", ckpt)) == 2
    batch = tg.tag_queue_refresh(read_table(spark, sf001, "erp_tags"), static["erp_skus"],
                                 static["erp_phase_moves"], static["erp_tag_reads"], static["erp_epc"],
                                 static["bin_tags"], read_table(spark, sf001, "tag_queue"), RUN)
    final = store.read("tag_queue")
    assert final.count() == start + batch.count()
    added = Counter(tuple(r) for r in final.subtract(read_table(spark, sf001, "tag_queue")).collect())
    assert added == Counter(tuple(r) for r in batch.collect())


def test_replayed_batch_changes_nothing(spark, sf001, tmp_path):
    store = jobs.open_store(spark, sf001, str(tmp_path / "store"))
    calls = []
    body = sj._once_per_batch(store, "w", lambda df, i: calls.append(i) or store.commit({}, writer="w", batch_id=i))
    df = spark.range(1)
    body(df, 0)
    body(df, 0)
    body(df, 1)
    assert calls == [0, 1] and store.last_batch("w") == 1


def test_inventory_purge_stream_equals_batch(spark, sf001, tmp_path):
    src = tmp_path / "scans"
    _split(f"{sf001}/bin_tags.parquet", src, 4)
    store = jobs.open_store(spark, sf001, str(tmp_path / "store"))
    q = sj.stream_inventory_purge(sj.read_stream(spark, str(src), "bin_tags", max_files=1), store,
                                  str(tmp_path / "ckpt"))
    q.awaitTermination()
    store.refresh()
    got = Counter(tuple(r) for r in store.read("tag_queue").collect())
    want = Counter(tuple(r) for r in tg.inventory_purge(read_table(spark, sf001, "tag_queue"),
                                                        read_table(spark, sf001, "bin_tags")).collect())
    assert got == want


def test_pick_queue_stream_enters_each_order_once(spark, sf001, tmp_path):
    src = tmp_path / "sugg"
    _split(f"{sf001}/erp_suggestions.parquet", src, 3)
    store = jobs.open_store(spark, sf001, str(tmp_path / "store"))
    q = sj.stream_pick_queue(sj.read_stream(spark, str(src), "erp_suggestions", max_files=1),
                             read_table(spark, sf001, "erp_orders"), store, str(tmp_path / "ckpt"),
                             stamp=lambda: RUN)
    q.awaitTermination()
    got = Counter(tuple(r) for r in store.read("pick_queue").select("order_id", "created_on").distinct().collect())
    start = read_table(spark, sf001, "pick_queue").select("order_id", "created_on")
    new = (read_table(spark, sf001, "erp_suggestions").where("company = 1 AND status = 2")
           .join(start.select("order_id"), "order_id", "left_anti").select("order_id", "created_on"))
    want = Counter(tuple(r) for r in start.unionByName(new).distinct().collect())
    assert got == want
    # No order enters twice across batches.
    per_order = Counter(r["order_id"] for r in store.read("pick_queue").subtract(
        read_table(spark, sf001, "pick_queue")).select("order_id", "loaded_at").distinct().collect())
    assert max(per_order.values()) == 1


def _order_line_stream(spark, folder, store, ckpt, **pace):
    streams = (sj.read_stream(spark, f"{folder}/{name}", name, max_files=1) for name in ("erp_suggestion_lines", "erp_suggestions"))
    return sj.stream_order_lines(*streams, lambda: read_table(spark, str(folder), "erp_suggestions"), store, ckpt,
                                 stamp=lambda: RUN, **pace)


def test_order_lines_stream_whichever_arrives_first(spark, sf001, tmp_path):
    """Lines and suggestions arrive in turns, some in runs of their own, some while the stream runs."""
    names = ("erp_suggestion_lines.parquet", "erp_suggestions.parquet")
    parts = [_split(f"{sf001}/{name}", tmp_path / f"all-{name}", 4) for name in names]
    live = tmp_path / "live"
    for name in names:
        (live / name).mkdir(parents=True)
        (live / name.removesuffix(".parquet")).symlink_to(live / name)

    def arrive(table, part):
        pq.write_table(pq.read_table(parts[table][part]), live / names[table] / f".{part}")
        (live / names[table] / f".{part}").rename(live / names[table] / f"{part}.parquet")

    store, ckpt = jobs.open_store(spark, sf001, str(tmp_path / "store")), str(tmp_path / "ckpt")
    arrive(0, 0)  # lines before any suggestion but the last ones
    arrive(1, 3)
    _order_line_stream(spark, live, store, ckpt).awaitTermination()
    arrive(1, 0)  # suggestions alone
    _order_line_stream(spark, live, jobs.open_store(spark, sf001, str(tmp_path / "store")), ckpt).awaitTermination()
    store.refresh()
    running = _order_line_stream(spark, live, store, ckpt, available_now=False, processing_time="1 second")
    for table, part in ((0, 2), (1, 2), (0, 1), (0, 3), (1, 1)):
        arrive(table, part)
        running.processAllAvailable()
    running.stop()
    start = read_table(spark, sf001, "order_lines")
    want = od.order_line_increment(od.open_line_snapshot(read_table(spark, sf001, "erp_suggestion_lines"),
                                                         read_table(spark, sf001, "erp_suggestions"), RUN), start)
    # A repeated suggestion repeats its lines only if both copies are there when the lines are stored.
    got = {tuple(r) for r in store.read("order_lines").collect()}
    assert got == {tuple(r) for r in start.unionByName(want).collect()}


def test_order_lines_job_equals_the_increment(spark, sf001):
    start = read_table(spark, sf001, "order_lines")
    want = od.order_line_increment(od.open_line_snapshot(read_table(spark, sf001, "erp_suggestion_lines"),
                                                         read_table(spark, sf001, "erp_suggestions"), RUN), start)
    count = lambda df: Counter(tuple(r) for r in df.drop("loaded_at").collect())
    assert count(sj.stream_order_lines_job(spark, sf001)) == count(start.unionByName(want))


def test_scheduled_refresh_goes_on_after_a_stop(spark, sf0001, tmp_path):
    again = {"store_root": str(tmp_path / "store"), "checkpoint": str(tmp_path / "ticks"), "interval": "1 second"}
    first = sj.scheduled_refresh_job(spark, sf0001, cycles=2, **again).collect()
    assert Counter(r["cycle_version"] for r in first) == {0: 4, 1: 4}
    rows = sj.scheduled_refresh_job(spark, sf0001, cycles=1, **again).collect()
    assert Counter(r["cycle_version"] for r in rows) == {0: 4, 1: 4, 2: 4}
    # Later cycles see the same ERP snapshot: no new orders or lines.
    for r in rows:
        if r["cycle_version"] and r["table_name"] in ("pick_queue", "order_lines"):
            assert r["rows_added"] == 0


def test_new_checkpoint_on_an_old_store_loses_nothing(spark, sf001, tmp_path):
    src = tmp_path / "sugg"
    files = _split(f"{sf001}/erp_suggestions.parquet", src, 2)
    orders, store = read_table(spark, sf001, "erp_orders"), jobs.open_store(spark, sf001, str(tmp_path / "store"))
    for n, name in enumerate(files):
        folder = tmp_path / f"part{n}"
        folder.mkdir()
        pq.write_table(pq.read_table(name), folder / "rows.parquet")
        sj.stream_pick_queue(sj.read_stream(spark, str(folder), "erp_suggestions"), orders, store,
                             str(tmp_path / f"ckpt{n}"), stamp=lambda: RUN).awaitTermination()
    waiting = (read_table(spark, sf001, "erp_suggestions").where("company = 1 AND status = 2")
               .join(store.read("pick_queue"), "order_id", "left_anti"))
    assert waiting.isEmpty()


def test_pick_queue_stream_returns_each_order_once(spark, odd_dir):
    got = sj.stream_pick_queue_job(spark, odd_dir)
    assert got.count() == got.select("order_id").distinct().count()
