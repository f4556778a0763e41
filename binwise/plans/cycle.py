"""One refresh of the warehouse state from one ERP snapshot.

A cycle runs, in this order, each step on the state left by the one before:

1. put-away queue refresh (new tags appended, exported as CSV),
2. inventory purge (queued tags found by a stock count removed),
3. snapshot of open suggestion lines (kept as it was when empty),
4. bin allocation of the stored lines of queued orders,
5. the allocated bins written onto the stored lines,
6. lines of orders not stored yet appended,
7. finished orders pruned from the picking queue,
8. newly open orders appended to the picking queue.

Every intermediate result is written once to a new folder of the store and
read back by the next step, which cuts the lineage and means no step is
computed twice.  Nothing is visible until the final commit publishes all
four state tables, and the summary, as one version.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from binwise.functions.columns import load_stamp
from binwise.plans.allocation import allocate_bins, apply_bin_assignments, demand_lines
from binwise.plans.orders import (
    HEADER_CAP, open_line_snapshot, order_line_increment, pick_queue_refresh, prune_finished_orders,
)
from binwise.plans.stock import stock_by_bin
from binwise.plans.tags import PHASE_ROW_CAP, inventory_purge, tag_queue_refresh
from binwise.schemas import REFRESH_SUMMARY, STATE_TABLES, TABLES
from binwise.sources.sinks import csv_export
from binwise.sources.store import TableStore

ERP_TABLES = ("erp_tags", "erp_skus", "erp_phase_moves", "erp_tag_reads", "erp_epc",
              "erp_suggestions", "erp_suggestion_lines", "erp_orders", "bin_tags")


def current_run_ts() -> _dt.datetime:
    """The local wall-clock time to the minute, the stamp of a scheduled run."""
    return _dt.datetime.now().replace(second=0, microsecond=0)


def stamp_text(spark: SparkSession, run_ts) -> str:
    """The load stamp text of ``run_ts``, as the jobs write it."""
    return spark.range(1).select(load_stamp(run_ts)).first()[0]


def _read_folders(store: TableStore, table: str, folders: list[str]) -> DataFrame:
    if not folders:
        return store.spark.createDataFrame([], TABLES[table])
    return store.spark.read.schema(TABLES[table]).parquet(*folders)


@dataclass
class TagQueueStep:
    folder: str
    added: int
    export: str | None


def refresh_tag_queue(store: TableStore, erp: dict[str, DataFrame], run_ts,
                      export_dir: str | None = None, phase_cap: int | None = PHASE_ROW_CAP) -> TagQueueStep:
    """Compute the new put-away rows, write them, and export them as CSV (not committed)."""
    new = tag_queue_refresh(erp["erp_tags"], erp["erp_skus"], erp["erp_phase_moves"],
                            erp["erp_tag_reads"], erp["erp_epc"], erp["bin_tags"],
                            store.read("tag_queue"), run_ts, phase_cap)
    folder = store.write_folder("tag_queue", new)
    added = store.folder_rows(folder)
    export = None
    if export_dir is not None:
        export = csv_export(_read_folders(store, "tag_queue", [folder]), export_dir)
    return TagQueueStep(folder, added, export)


def tag_queue_request(store: TableStore, erp: dict[str, DataFrame], run_ts=None,
                      export_dir: str | None = None, phase_cap: int | None = PHASE_ROW_CAP) -> DataFrame:
    """Refresh the put-away queue once; answer with the tags added and the stamp."""
    run_ts = run_ts or current_run_ts()
    step = refresh_tag_queue(store, erp, run_ts, export_dir, phase_cap)
    store.commit({"tag_queue": ("append", [step.folder], step.added)}, writer="request")
    spark = store.spark
    return spark.createDataFrame([(step.added, stamp_text(spark, run_ts))],
                                 "added_tags bigint, loaded_at string")


def refresh_cycle(store: TableStore, erp: dict[str, DataFrame], run_ts=None, prune: bool = True,
                  export_dir: str | None = None, writer: str = "cycle", batch_id: int | None = None,
                  phase_cap: int | None = PHASE_ROW_CAP, header_cap: int | None = HEADER_CAP) -> DataFrame:
    """Run one full cycle and publish it; returns the cycle's summary rows.

    The put-away queue (steps 1-2), the order lines (3-6) and the picking
    queue (7-8) touch different tables and read the state as it was at the
    start of the cycle (the allocation sees the picking queue before the
    prune, as the step order requires), so the three chains are submitted
    from separate threads and run as concurrent Spark jobs.  Nothing is
    visible until the single commit at the end.  The new put-away rows are also
    written as CSV, by default to a new folder below the store's ``exports``.
    """
    spark = store.spark
    run_ts = run_ts or current_run_ts()
    export_dir = export_dir or f"{store.root}/exports/tag_queue-v{store.version + 1}-{uuid.uuid4().hex[:8]}"
    before = {t: store.row_count(t) for t in ("tag_queue", "order_lines", "pick_queue")}
    sugg, bins = erp["erp_suggestions"], erp["bin_tags"]
    queued = store.read("pick_queue")

    def tag_chain():
        step = refresh_tag_queue(store, erp, run_ts, export_dir, phase_cap)
        queue = store.read("tag_queue").unionByName(_read_folders(store, "tag_queue", [step.folder]))
        kept = store.write_folder("tag_queue", inventory_purge(queue, bins))
        return step, kept, store.folder_rows(kept)

    def line_chain():
        snap = store.write_folder("line_snapshot",
                                  open_line_snapshot(erp["erp_suggestion_lines"], sugg, run_ts))
        lines = store.read("order_lines")
        alloc = allocate_bins(demand_lines(lines, queued), stock_by_bin(bins))
        updated = store.write_folder("order_lines", apply_bin_assignments(lines, alloc))
        inc = store.write_folder("order_lines", order_line_increment(
            _read_folders(store, "line_snapshot", [snap]), _read_folders(store, "order_lines", [updated])))
        return snap, store.folder_rows(snap), updated, inc, store.folder_rows(inc)

    def order_chain():
        if prune:
            kept = store.write_folder("pick_queue", prune_finished_orders(queued, sugg))
            folders, n_kept = [kept], store.folder_rows(kept)
        else:
            folders, n_kept = store.folders("pick_queue"), before["pick_queue"]
        new = store.write_folder("pick_queue", pick_queue_refresh(
            sugg, erp["erp_orders"], _read_folders(store, "pick_queue", folders), run_ts, header_cap))
        return folders, n_kept, new, store.folder_rows(new)

    with ThreadPoolExecutor(max_workers=3) as pool:
        tags_f, lines_f, orders_f = (pool.submit(tag_chain), pool.submit(line_chain),
                                     pool.submit(order_chain))
        step, kept_tags, n_tags = tags_f.result()
        snap, n_snap, updated, inc, n_inc = lines_f.result()
        orders_folders, n_kept_orders, new_orders, n_new_orders = orders_f.result()

    stamp = stamp_text(spark, run_ts)
    rows = [
        ("tag_queue", before["tag_queue"], step.added, before["tag_queue"] + step.added - n_tags),
        ("order_lines", before["order_lines"], n_inc, 0),
        ("pick_queue", before["pick_queue"], n_new_orders, before["pick_queue"] - n_kept_orders),
        ("line_snapshot", 0, n_snap, 0),
    ]
    summary = spark.createDataFrame(
        [(t, b, a, r, b + a - r, stamp) for t, b, a, r in rows], REFRESH_SUMMARY)
    summary_folder = store.write_folder("refresh_summary", summary, f"v{store.version + 1}-")

    changes = {
        "tag_queue": ("replace", [kept_tags], n_tags),
        "order_lines": ("replace", [updated, inc], before["order_lines"] + n_inc),
        "pick_queue": ("replace", orders_folders + [new_orders], n_kept_orders + n_new_orders),
        "refresh_summary": ("append", [summary_folder], len(rows)),
    }
    if n_snap > 0:
        changes["line_snapshot"] = ("replace", [snap], n_snap)
    store.commit(changes, writer=writer, batch_id=batch_id)
    return _read_folders(store, "refresh_summary", [summary_folder])


def seed_store(spark: SparkSession, root: str, sources: dict[str, str]) -> TableStore:
    """Open a store and, when it is new, start it from existing state tables.

    A new store's starting tables are referenced in place; they are written
    to the log with the store's first commit.
    """
    store = TableStore(spark, root)
    if store.version < 0:
        store.start_from({t: [sources[t]] if t in sources else []
                          for t in (*STATE_TABLES, "refresh_summary")})
    return store


