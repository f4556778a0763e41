"""Runnable jobs: each takes a Spark session and the folder holding the tables.

The folder holds one Parquet table per name (``<folder>/<name>.parquet``).
Every job reads the whole tables it needs with their declared schemas and
returns a DataFrame; jobs that change state (queues, stored lines) work on a
versioned store below ``spark.checkpoint.dir`` that starts from the folder's
state tables, so the input folder itself is only ever read.
"""

from __future__ import annotations

import datetime as _dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from binwise.plans import allocation as al
from binwise.plans import cycle as cy
from binwise.plans import demand as dm
from binwise.plans import history as hs
from binwise.plans import orders as od
from binwise.plans import paths as pt
from binwise.plans import picking as pk
from binwise.plans import pieces as pc
from binwise.plans import stock as st
from binwise.plans import tag_sets as ts
from binwise.plans import tags as tg
from binwise.plans import zones as zn
from binwise.schemas import STATE_TABLES
from binwise.session import checkpoint_root, new_run_folder, shared_path
from binwise.sources.sinks import replace_sink, append_sink
from binwise.sources.store import TableStore
from binwise.sources.tables import read_table, table_path


log = logging.getLogger("binwise")


def _t(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


def erp_tables(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """Every ERP table and the shelf scans, read from the folder."""
    return {name: _t(spark, base_dir, name) for name in cy.ERP_TABLES}


def open_store(spark: SparkSession, base_dir: str, store_root: str | None = None) -> TableStore:
    """A store seeded from the folder's state tables (a new one per run by default)."""
    root = store_root or new_run_folder(spark, "store")
    sources = {t: table_path(base_dir, t) for t in STATE_TABLES if t != "line_snapshot"}
    return cy.seed_store(spark, root, sources)


def _now() -> _dt.datetime:
    return cy.current_run_ts()


# -- stock -----------------------------------------------------------------

def stock_by_bin(spark, base_dir):
    """Shelf pieces per (bin, sku)."""
    return st.stock_by_bin(_t(spark, base_dir, "bin_tags"))


def ranked_bins(spark, base_dir):
    """Each SKU's bins ranked fullest first."""
    return st.ranked_bins(_t(spark, base_dir, "bin_tags"))


def max_bin_depth(spark, base_dir):
    """The most bins any single SKU occupies."""
    return st.max_bin_depth(_t(spark, base_dir, "bin_tags"))


def sku_bin_map(spark, base_dir):
    """One row per SKU with its ranked bins and balances."""
    return st.sku_bin_map(_t(spark, base_dir, "bin_tags"))


def stock_by_sku(spark, base_dir):
    """Shelf pieces and real bins per SKU."""
    return st.stock_by_sku(_t(spark, base_dir, "bin_tags"))


def bin_occupancy_by_aisle(spark, base_dir):
    """Bins, pieces and SKUs per aisle."""
    return st.bin_occupancy_by_aisle(_t(spark, base_dir, "bin_tags"))


def shelved_without_user(spark, base_dir):
    """Shelf scans with no user."""
    return st.shelved_without_user(_t(spark, base_dir, "bin_tags"))


def shelving_by_user_daily(spark, base_dir):
    """Put-away work per user and day."""
    return st.shelving_by_user_daily(_t(spark, base_dir, "bin_tags"))


def tags_in_two_bins(spark, base_dir):
    """Pieces recorded on the shelf in two or more bins."""
    return st.tags_in_two_bins(_t(spark, base_dir, "bin_tags"))


def inventory_vs_shelf(spark, base_dir):
    """Per counted bin: pieces on record, counted, missing and extra."""
    return st.inventory_vs_shelf(_t(spark, base_dir, "bin_tags"))


def put_away_bin_suggestion(spark, base_dir):
    """The bin each waiting piece should be shelved in."""
    return st.put_away_bin_suggestion(_t(spark, base_dir, "tag_queue"), _t(spark, base_dir, "bin_tags"))


def approx_bin_balance_quantiles(spark, base_dir):
    """Median, 90th and 99th percentile of per-bin balances."""
    return st.approx_bin_balance_quantiles(_t(spark, base_dir, "bin_tags"))


# -- allocation ------------------------------------------------------------

def _demand(spark, base_dir):
    return al.demand_lines(_t(spark, base_dir, "order_lines"), _t(spark, base_dir, "pick_queue"))


def bin_allocation(spark, base_dir):
    """One bin per open line of a queued order, by the historical rule."""
    return al.bin_allocation(_t(spark, base_dir, "order_lines"), _t(spark, base_dir, "pick_queue"),
                             _t(spark, base_dir, "bin_tags"))


def bin_allocation_by_quantity(spark, base_dir):
    """Open lines split over bins by quantity, never overdrawing."""
    return al.bin_allocation_by_quantity(_t(spark, base_dir, "order_lines"),
                                         _t(spark, base_dir, "pick_queue"),
                                         _t(spark, base_dir, "bin_tags"))


def demand_positions(spark, base_dir):
    """Open demand numbered per SKU in picking order, with running need."""
    return al.demand_positions(_t(spark, base_dir, "order_lines"), _t(spark, base_dir, "pick_queue"))


def apply_bin_assignments(spark, base_dir, store_root: str | None = None):
    """Write allocated bins onto the stored lines and publish them as a new version."""
    store = open_store(spark, base_dir, store_root)
    lines, queued = store.read("order_lines"), store.read("pick_queue")
    alloc = al.allocate_bins(al.demand_lines(lines, queued), st.stock_by_bin(_t(spark, base_dir, "bin_tags")))
    _, folder, _ = replace_sink(store, "order_lines", al.apply_bin_assignments(lines, alloc),
                                writer="apply_bin_assignments")
    return store.read("order_lines")


def bin_overdraw(spark, base_dir):
    """Bins the historical rule assigns more pieces than they hold."""
    bins = _t(spark, base_dir, "bin_tags")
    alloc = al.allocate_bins(_demand(spark, base_dir), st.stock_by_bin(bins))
    return al.bin_overdraw(alloc, st.stock_by_bin(bins))


def order_fill_rate(spark, base_dir):
    """Share of each queued order's open need that shelf stock covers."""
    demand = _demand(spark, base_dir)
    byq = al.allocate_by_quantity(demand, st.stock_by_bin(_t(spark, base_dir, "bin_tags")))
    return al.order_fill_rate(demand, byq)


def order_pick_list(spark, base_dir):
    """Per queued order and bin: pieces to take and SKUs."""
    return al.order_pick_list(bin_allocation_by_quantity(spark, base_dir))


def unstocked_demand(spark, base_dir):
    """Open demand for SKUs with no piece on any shelf."""
    return al.unstocked_demand(_demand(spark, base_dir), _t(spark, base_dir, "bin_tags"))


def sku_supply_gap(spark, base_dir):
    """Open need against shelf pieces per SKU."""
    return al.sku_supply_gap(_demand(spark, base_dir), _t(spark, base_dir, "bin_tags"))


def pick_load_by_aisle(spark, base_dir):
    """Picking work per aisle from the quantity allocation."""
    return al.pick_load_by_aisle(bin_allocation_by_quantity(spark, base_dir))


def approx_top_demand_skus(spark, base_dir):
    """The twenty SKUs with the most open need."""
    return al.top_demand_skus(_demand(spark, base_dir), 20)


# -- tags ------------------------------------------------------------------

def eligible_tags(spark, base_dir):
    """Tags of finished, active pieces of the warehouse's company."""
    return tg.eligible_tags(_t(spark, base_dir, "erp_tags"))


def put_away_reads(spark, base_dir):
    """Reads at the finishing transactions for the covered seasons' lots."""
    return tg.put_away_reads(_t(spark, base_dir, "erp_tag_reads"))


def tag_epc_extract(spark, base_dir):
    """RFID codes of the qualifying reads."""
    return tg.tag_epc_extract(_t(spark, base_dir, "erp_tag_reads"), _t(spark, base_dir, "erp_epc"))


def epc_suffix(spark, base_dir):
    """Every RFID code without its company prefix."""
    return tg.epc_suffix(_t(spark, base_dir, "erp_epc"))


def tag_enrichment(spark, base_dir):
    """Every company tag with item name, colour and size."""
    return tg.tag_enrichment(_t(spark, base_dir, "erp_tags"), _t(spark, base_dir, "erp_skus"))


def latest_phase_totals(spark, base_dir, n: int | None = tg.PHASE_ROW_CAP):
    """Pieces posted at the put-away phase for the latest production orders."""
    return tg.latest_phase_totals(_t(spark, base_dir, "erp_phase_moves"), n)


def tag_queue_refresh(spark, base_dir, run_ts=None, store_root: str | None = None,
                      phase_cap: int | None = tg.PHASE_ROW_CAP):
    """New put-away rows: appended to the queue, exported as CSV, returned as written."""
    store = open_store(spark, base_dir, store_root)
    export = f"{store.root}/exports/tag_queue-v{store.version + 1}"
    step = cy.refresh_tag_queue(store, erp_tables(spark, base_dir), run_ts or _now(), export, phase_cap)
    store.commit({"tag_queue": ("append", [step.folder], step.added)}, writer="tag_queue_refresh")
    log.info("put-away queue: %d tags added, exported to %s, version %d", step.added, step.export,
             store.version)
    return spark.read.schema(store.read("tag_queue").schema).parquet(step.folder)


def tag_queue_request(spark, base_dir, run_ts=None, store_root: str | None = None,
                      phase_cap: int | None = tg.PHASE_ROW_CAP):
    """Refresh the put-away queue once; answer with the count and the stamp."""
    store = open_store(spark, base_dir, store_root)
    export = f"{store.root}/exports/tag_queue-v{store.version + 1}"
    return cy.tag_queue_request(store, erp_tables(spark, base_dir), run_ts or _now(), export, phase_cap)


def inventory_purge(spark, base_dir, store_root: str | None = None):
    """Remove counted tags from the queue, publish the kept rows, return them."""
    store = open_store(spark, base_dir, store_root)
    before = store.row_count("tag_queue")
    kept = tg.inventory_purge(store.read("tag_queue"), _t(spark, base_dir, "bin_tags"))
    _, _, n = replace_sink(store, "tag_queue", kept, writer="inventory_purge")
    log.info("inventory purge: %d queue rows removed, version %d", before - n, store.version)
    return store.read("tag_queue")


def tags_without_epc(spark, base_dir):
    """Company tags that carry no RFID code."""
    return tg.tags_without_epc(_t(spark, base_dir, "erp_tags"), _t(spark, base_dir, "erp_epc"))


def multi_epc_tags(spark, base_dir):
    """Tags linked to two or more RFID codes."""
    return tg.multi_epc_tags(_t(spark, base_dir, "erp_epc"))


def orphan_epcs(spark, base_dir):
    """RFID codes linked to no known tag."""
    return tg.orphan_epcs(_t(spark, base_dir, "erp_epc"), _t(spark, base_dir, "erp_tags"))


def duplicate_queue_tags(spark, base_dir):
    """Tags stored more than once in the put-away queue."""
    return tg.duplicate_queue_tags(_t(spark, base_dir, "tag_queue"))


def queue_backlog_age(spark, base_dir, as_of=None):
    """Queue rows not started yet, by age bucket at ``as_of`` (default now)."""
    return tg.queue_backlog_age(_t(spark, base_dir, "tag_queue"), as_of or _dt.datetime.now())


def put_away_lead_time(spark, base_dir):
    """Hours from a tag's first queue stamp to its first shelf scan."""
    return tg.put_away_lead_time(_t(spark, base_dir, "tag_queue"), _t(spark, base_dir, "bin_tags"))


def reads_per_lot_daily(spark, base_dir):
    """Reads and distinct tags per lot and day."""
    return tg.reads_per_lot_daily(_t(spark, base_dir, "erp_tag_reads"))


def last_read_per_tag(spark, base_dir):
    """Each tag's latest read and read count."""
    return tg.last_read_per_tag(_t(spark, base_dir, "erp_tag_reads"))


def read_not_shelved(spark, base_dir):
    """Pieces read at finishing that no shelf scan has seen."""
    return tg.read_not_shelved(_t(spark, base_dir, "erp_tag_reads"), _t(spark, base_dir, "bin_tags"))


def op_put_away_progress(spark, base_dir):
    """Per production order: tags, shelved tags and pieces posted."""
    return tg.op_put_away_progress(_t(spark, base_dir, "erp_tags"), _t(spark, base_dir, "bin_tags"),
                                   _t(spark, base_dir, "erp_phase_moves"))


def bin_sku_mismatch(spark, base_dir):
    """Shelf scans whose SKU differs from the ERP tag's."""
    return tg.bin_sku_mismatch(_t(spark, base_dir, "bin_tags"), _t(spark, base_dir, "erp_tags"))


def approx_distinct_tags_per_lot(spark, base_dir):
    """Estimated distinct tags read per lot."""
    return tg.approx_distinct_tags_per_lot(_t(spark, base_dir, "erp_tag_reads"))


# -- orders ----------------------------------------------------------------

def active_suggestions(spark, base_dir):
    """Suggestions of the company that are open or being picked."""
    return od.active_suggestions(_t(spark, base_dir, "erp_suggestions"))


def lines_with_need(spark, base_dir):
    """Stored order lines that still need pieces."""
    return od.lines_with_need(_t(spark, base_dir, "order_lines"))


def addressed_lines(spark, base_dir):
    """Stored order lines that already hold a bin code."""
    return od.addressed_lines(_t(spark, base_dir, "order_lines"))


def distinct_order_labels(spark, base_dir):
    """Invoice-type and payment-terms labels with their codes and join keys."""
    return od.label_table(_t(spark, base_dir, "erp_orders"))


def latest_order_headers(spark, base_dir, n: int | None = od.HEADER_CAP):
    """The latest company order headers with their customer."""
    return od.latest_order_headers(_t(spark, base_dir, "erp_orders"), n).select(
        "order_id", "customer_id", "customer_name", "rep_id")


def open_line_snapshot(spark, base_dir, run_ts=None, store_root: str | None = None):
    """Snapshot and return the open lines; replaces the stored snapshot unless there are none."""
    store = open_store(spark, base_dir, store_root)
    snap = od.open_line_snapshot(_t(spark, base_dir, "erp_suggestion_lines"),
                                 _t(spark, base_dir, "erp_suggestions"), run_ts or _now())
    _, _, n = replace_sink(store, "line_snapshot", snap, keep_when_empty=True, writer="open_line_snapshot")
    return store.read("line_snapshot") if n else store.read("line_snapshot").limit(0)


def order_line_increment(spark, base_dir, run_ts=None, store_root: str | None = None):
    """Append the open lines of orders with no stored line; return the appended rows."""
    store = open_store(spark, base_dir, store_root)
    snap = od.open_line_snapshot(_t(spark, base_dir, "erp_suggestion_lines"),
                                 _t(spark, base_dir, "erp_suggestions"), run_ts or _now())
    _, folder, n = append_sink(store, "order_lines", od.order_line_increment(snap, store.read("order_lines")),
                               writer="order_line_increment")
    log.info("order lines: %d lines appended, version %d", n, store.version)
    return spark.read.schema(store.read("order_lines").schema).parquet(folder)


def unqueued_active_orders(spark, base_dir):
    """Active company orders that are not in the picking queue."""
    return od.unqueued_active_orders(_t(spark, base_dir, "erp_suggestions"), _t(spark, base_dir, "pick_queue"))


def prune_finished_orders(spark, base_dir, store_root: str | None = None):
    """Drop finished orders from the picking queue, publish and return the kept rows."""
    store = open_store(spark, base_dir, store_root)
    before = store.row_count("pick_queue")
    kept = od.prune_finished_orders(store.read("pick_queue"), _t(spark, base_dir, "erp_suggestions"))
    _, _, n = replace_sink(store, "pick_queue", kept, writer="prune_finished_orders")
    log.info("picking queue: %d finished rows removed, version %d", before - n, store.version)
    return store.read("pick_queue")


def pick_queue_refresh(spark, base_dir, run_ts=None, header_cap: int | None = od.HEADER_CAP,
                       store_root: str | None = None):
    """Append newly open orders to the picking queue; return the appended rows."""
    store = open_store(spark, base_dir, store_root)
    run_ts = run_ts or _now()
    new = od.pick_queue_refresh(_t(spark, base_dir, "erp_suggestions"), _t(spark, base_dir, "erp_orders"),
                                store.read("pick_queue"), run_ts, header_cap)
    _, folder, n = append_sink(store, "pick_queue", new, writer="pick_queue_refresh")
    log.info("picking queue: %d rows appended at %s, version %d", n, cy.stamp_text(spark, run_ts),
             store.version)
    return spark.read.schema(store.read("pick_queue").schema).parquet(folder)


def customer_order_counts(spark, base_dir):
    """Queued rows and order ids per customer."""
    return od.customer_order_counts(_t(spark, base_dir, "pick_queue"))


def customer_pick_waves(spark, base_dir):
    """One picking wave per customer with its open pieces."""
    return od.customer_pick_waves(_t(spark, base_dir, "pick_queue"), _t(spark, base_dir, "order_lines"))


def open_order_priority_rank(spark, base_dir):
    """Open orders ranked for picking: prioritised first, then oldest."""
    return od.open_order_priority_rank(_t(spark, base_dir, "erp_suggestions"))


def lines_by_age(spark, base_dir):
    """Open suggestion lines with the dense age rank of their order."""
    return od.lines_by_age(_t(spark, base_dir, "erp_suggestion_lines"), _t(spark, base_dir, "erp_suggestions"))


def stale_line_quantities(spark, base_dir):
    """Stored lines whose quantities no longer match the ERP."""
    return od.stale_line_quantities(_t(spark, base_dir, "order_lines"),
                                    _t(spark, base_dir, "erp_suggestion_lines"))


def orphan_order_lines(spark, base_dir):
    """Stored lines whose order left the picking queue."""
    return od.orphan_order_lines(_t(spark, base_dir, "order_lines"), _t(spark, base_dir, "pick_queue"))


def queued_orders_without_lines(spark, base_dir):
    """Queued orders with no stored line."""
    return od.queued_orders_without_lines(_t(spark, base_dir, "pick_queue"), _t(spark, base_dir, "order_lines"))


def customer_open_value(spark, base_dir):
    """Value and count of open orders per customer."""
    return od.customer_open_value(_t(spark, base_dir, "erp_suggestions"), _t(spark, base_dir, "erp_orders"))


def rep_open_orders(spark, base_dir):
    """Value and count of open orders per sales representative."""
    return od.rep_open_orders(_t(spark, base_dir, "erp_suggestions"), _t(spark, base_dir, "erp_orders"))


def suggestion_status_counts(spark, base_dir):
    """Suggestions per company and status."""
    return od.suggestion_status_counts(_t(spark, base_dir, "erp_suggestions"))


def overdue_invoices(spark, base_dir, as_of=None):
    """Active orders whose planned invoicing date is before ``as_of`` (default today)."""
    return od.overdue_invoices(_t(spark, base_dir, "erp_suggestions"), as_of or _dt.date.today())


def order_line_resync(spark, base_dir, run_ts=None, store_root: str | None = None):
    """Bring the stored order lines in line with the ERP, publish and return them."""
    store = open_store(spark, base_dir, store_root)
    before = store.row_count("order_lines")
    lines = od.order_line_resync(store.read("order_lines"), _t(spark, base_dir, "erp_suggestion_lines"),
                                 _t(spark, base_dir, "erp_suggestions"), run_ts or _now())
    _, _, n = replace_sink(store, "order_lines", lines, writer="order_line_resync")
    log.info("order lines: %d before, %d after, version %d", before, n, store.version)
    return store.read("order_lines")


def pick_queue_resync(spark, base_dir, run_ts=None, store_root: str | None = None):
    """Bring the whole picking queue in line with the ERP, publish and return it."""
    store = open_store(spark, base_dir, store_root)
    before = store.row_count("pick_queue")
    queue = od.pick_queue_resync(store.read("pick_queue"), _t(spark, base_dir, "erp_suggestions"), _t(spark, base_dir, "erp_orders"),
                                 run_ts or _now())
    _, _, n = replace_sink(store, "pick_queue", queue, writer="pick_queue_resync")
    log.info("picking queue: %d before, %d after, version %d", before, n, store.version)
    return store.read("pick_queue")


def sku_affinity(spark, base_dir, min_orders: int = 5):
    """SKUs often ordered together."""
    return dm.sku_affinity(_t(spark, base_dir, "erp_suggestion_lines"), min_orders)


def sku_zones(spark, base_dir, min_orders: int = 5):
    """The storage zone of every SKU that is often ordered together with others."""
    return zn.sku_zones(sku_affinity(spark, base_dir, min_orders))


def sku_demand_forecast(spark, base_dir, as_of="2026-12-06"):
    """Expected demand of each SKU in the four weeks after ``as_of``."""
    return dm.sku_demand_forecast(_t(spark, base_dir, "erp_suggestion_lines"), _t(spark, base_dir, "erp_suggestions"), as_of)


def demand_change_points(spark, base_dir):
    """The weeks in which the demand for a SKU moved to a new level."""
    return dm.demand_change_points(_t(spark, base_dir, "erp_suggestion_lines"), _t(spark, base_dir, "erp_suggestions"))


def put_away_for_orders(spark, base_dir):
    """Waiting pieces to shelve first, with the order line that lacks each."""
    return pk.put_away_for_orders(_t(spark, base_dir, "tag_queue"), _t(spark, base_dir, "bin_tags"), _demand(spark, base_dir))


def pick_batches(spark, base_dir, max_pieces: int = 50):
    """Queued orders in batches that one picker collects in a single walk."""
    return pk.pick_batches(order_pick_list(spark, base_dir), _t(spark, base_dir, "pick_queue"), max_pieces)


def pick_route(spark, base_dir, max_pieces: int = 50):
    """The bins of each picking batch in the order in which to walk them."""
    checkpoint_root(spark)
    pick_list = order_pick_list(spark, base_dir).checkpoint()
    return pk.pick_route(pick_list, pk.pick_batches(pick_list, _t(spark, base_dir, "pick_queue"), max_pieces))


# -- history ---------------------------------------------------------------

def bin_history(spark, base_dir):
    """Every stay of a piece in a bin, with the pieces in that bin when it began."""
    return hs.bin_history(_t(spark, base_dir, "bin_tags"))


def put_away_survival(spark, base_dir, as_of: str | None = None):
    """The share of queued pieces that still wait to be shelved after each number of hours."""
    return hs.put_away_survival(_t(spark, base_dir, "tag_queue"), _t(spark, base_dir, "bin_tags"), as_of)


def shelving_sessions(spark, base_dir, gap_minutes: int = 30):
    """Put-away work in sessions per user, with pace and idle time."""
    return hs.shelving_sessions(_t(spark, base_dir, "bin_tags"), gap_minutes)


def read_path_patterns(spark, base_dir, min_share: float = 0.01):
    """Sequences of read transactions that many pieces go through."""
    return pt.read_path_patterns(_t(spark, base_dir, "erp_tag_reads"), min_share)


def tag_set_sketches(spark, base_dir, summaries: str | None = None):
    """Estimated tags a month in each set and pair of sets, from daily summaries written to ``summaries``."""
    path = summaries or shared_path(spark, "tag-summaries")
    ts.daily_tag_summaries(*[_t(spark, base_dir, t) for t in ("erp_tag_reads", "tag_queue", "bin_tags")]).write.parquet(path)
    return (ts.tags_in_sets(spark.read.parquet(path), F.trunc("day", "month"))
            .withColumnRenamed("period", "month"))


# -- pieces ----------------------------------------------------------------

def piece_trace(spark, base_dir):
    """Every piece from tag to shelf."""
    return pc.piece_trace(*[_t(spark, base_dir, t) for t in ("erp_tags", "erp_tag_reads", "tag_queue", "bin_tags")])


def piece_locations(spark, base_dir, store_root: str | None = None):
    """Write and return the stock table with one row per piece, in its last bin."""
    store = open_store(spark, base_dir, store_root)
    places = pc.piece_locations(_t(spark, base_dir, "bin_tags"), _t(spark, base_dir, "erp_tags"))
    replace_sink(store, "piece_locations", places, writer="piece_locations")
    return store.read("piece_locations")


def tag_queue_repair(spark, base_dir, store_root: str | None = None):
    """Reduce the put-away queue to one row per tag, publish and return it."""
    store = open_store(spark, base_dir, store_root)
    before = store.row_count("tag_queue")
    repaired = pc.tag_queue_repair(store.read("tag_queue"), _t(spark, base_dir, "bin_tags"))
    _, _, n = replace_sink(store, "tag_queue", repaired, writer="tag_queue_repair")
    log.info("put-away queue: %d repeated rows removed, version %d", before - n, store.version)
    return store.read("tag_queue")


# -- cycle -----------------------------------------------------------------

def refresh_summary(spark, base_dir, run_ts=None, store_root: str | None = None,
                    phase_cap: int | None = tg.PHASE_ROW_CAP, header_cap: int | None = od.HEADER_CAP):
    """Run one full refresh cycle and return its per-table summary."""
    store = open_store(spark, base_dir, store_root)
    return cy.refresh_cycle(store, erp_tables(spark, base_dir), run_ts or _now(), phase_cap=phase_cap,
                     header_cap=header_cap)


def refresh_cycle(spark, base_dir, run_ts=None, store_root: str | None = None,
                  phase_cap: int | None = tg.PHASE_ROW_CAP, header_cap: int | None = od.HEADER_CAP):
    """Run one full refresh cycle; returns the published version of each state table."""
    store = open_store(spark, base_dir, store_root)
    cy.refresh_cycle(store, erp_tables(spark, base_dir), run_ts or _now(), phase_cap=phase_cap,
                     header_cap=header_cap)
    rows = [(t, store.version, store.row_count(t), len(store.folders(t))) for t in STATE_TABLES]
    return spark.createDataFrame(rows, "table_name string, version bigint, row_count bigint, folders int")
