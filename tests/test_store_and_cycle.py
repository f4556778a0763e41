"""Versioned store, full refresh cycles and their summary."""

from __future__ import annotations

import csv
import datetime as dt

from pyspark.sql import functions as F

from binwise import jobs
from binwise.plans.cycle import refresh_cycle
from binwise.sources.store import TableStore

RUN = dt.datetime(2027, 1, 4, 18, 0)


def test_store_versions(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "s"))
    assert store.version == -1
    a = store.write_folder("order_lines", spark.createDataFrame([("1", "A", 1, 0, 1, "x", "b")],
                                                                "order_id string, sku string, qty_suggested bigint, "
                                                                "qty_checked bigint, need bigint, loaded_at string, bin string"))
    store.commit({"order_lines": ("replace", [a], 1)})
    b = store.write_folder("order_lines", store.read("order_lines"))
    store.commit({"order_lines": ("append", [b], 1)}, writer="w", batch_id=4)
    reopened = TableStore(spark, str(tmp_path / "s"))
    assert reopened.version == 1 and reopened.read("order_lines").count() == 2
    assert reopened.last_batch("w") == 4 and reopened.row_count("order_lines") == 2


def test_cycles_publish_consistent_state(spark, sf001, tmp_path):
    store = jobs.open_store(spark, sf001, str(tmp_path / "s"))
    erp = jobs.erp_tables(spark, sf001)
    first = {r["table_name"]: r for r in refresh_cycle(store, erp, RUN).collect()}
    for name in ("tag_queue", "order_lines", "pick_queue"):
        r = first[name]
        assert r["rows_after"] == r["rows_before"] + r["rows_added"] - r["rows_removed"]
        assert store.read(name).count() == r["rows_after"]
    exports = list((tmp_path / "s" / "exports").glob("*/*.csv"))
    rows = [line for e in exports for line in csv.DictReader(e.open(encoding="utf-8"))]
    assert len(rows) == first["tag_queue"]["rows_added"] and rows[0]["barcode"]
    queue = store.read("tag_queue")
    open_again = (queue.where("tag_status IS NULL").select("barcode").distinct()
                  .join(queue.where(F.col("loaded_at") == first["tag_queue"]["loaded_at"]), "barcode", "left_semi").count())
    second = {r["table_name"]: r for r in refresh_cycle(store, erp, RUN).collect()}
    # Same snapshot again: nothing new to queue or store; counted tags come back and go again,
    # and tags still stored without a status are queued again.
    assert second["pick_queue"]["rows_added"] == 0 and second["pick_queue"]["rows_removed"] == 0
    assert second["order_lines"]["rows_added"] == 0
    assert second["tag_queue"]["rows_added"] == second["tag_queue"]["rows_removed"] + open_again
    assert store.read("refresh_summary").count() == 8


def test_purge_and_prune_are_idempotent(spark, sf001, tmp_path):
    root = str(tmp_path / "s")
    once = jobs.inventory_purge(spark, sf001, store_root=root).count()
    assert jobs.inventory_purge(spark, sf001, store_root=root).count() == once
    kept = jobs.prune_finished_orders(spark, sf001, store_root=root).count()
    assert jobs.prune_finished_orders(spark, sf001, store_root=root).count() == kept
