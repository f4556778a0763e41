"""Every job that has DuckDB SQL returns the same rows as that SQL."""

from __future__ import annotations

import pytest

from binwise import jobs
from binwise.plans import allocation, demand, history, orders, picking, pieces, stock, tags

from compare import diff, duck, rows_of_duck, rows_of_spark

CASES = {
    "bin_history": (jobs.bin_history, history.BIN_HISTORY_SQL),
    "put_away_survival": (jobs.put_away_survival, history.PUT_AWAY_SURVIVAL_SQL),
    "shelving_sessions": (jobs.shelving_sessions, history.SHELVING_SESSIONS_SQL),
    "stock_by_bin": (jobs.stock_by_bin, stock.STOCK_BY_BIN_SQL),
    "ranked_bins": (jobs.ranked_bins, stock.RANKED_BINS_SQL),
    "max_bin_depth": (jobs.max_bin_depth, stock.MAX_BIN_DEPTH_SQL),
    "stock_by_sku": (jobs.stock_by_sku, stock.STOCK_BY_SKU_SQL),
    "bin_occupancy_by_aisle": (jobs.bin_occupancy_by_aisle, stock.BIN_OCCUPANCY_BY_AISLE_SQL),
    "shelved_without_user": (jobs.shelved_without_user, stock.SHELVED_WITHOUT_USER_SQL),
    "shelving_by_user_daily": (jobs.shelving_by_user_daily, stock.SHELVING_BY_USER_DAILY_SQL),
    "tags_in_two_bins": (jobs.tags_in_two_bins, stock.TAGS_IN_TWO_BINS_SQL),
    "inventory_vs_shelf": (jobs.inventory_vs_shelf, stock.INVENTORY_VS_SHELF_SQL),
    "demand_positions": (jobs.demand_positions, allocation.DEMAND_POSITIONS_SQL),
    "bin_allocation_by_quantity": (jobs.bin_allocation_by_quantity, allocation.BIN_ALLOCATION_BY_QUANTITY_SQL),
    "unstocked_demand": (jobs.unstocked_demand, allocation.UNSTOCKED_DEMAND_SQL),
    "order_fill_rate": (jobs.order_fill_rate, allocation.ORDER_FILL_RATE_SQL),
    "order_pick_list": (jobs.order_pick_list, allocation.ORDER_PICK_LIST_SQL),
    "sku_supply_gap": (jobs.sku_supply_gap, allocation.SKU_SUPPLY_GAP_SQL),
    "eligible_tags": (jobs.eligible_tags, tags.ELIGIBLE_TAGS_SQL),
    "put_away_reads": (jobs.put_away_reads, tags.PUT_AWAY_READS_SQL),
    "tag_epc_extract": (jobs.tag_epc_extract, tags.TAG_EPC_EXTRACT_SQL),
    "epc_suffix": (jobs.epc_suffix, tags.EPC_SUFFIX_SQL),
    "tag_enrichment": (jobs.tag_enrichment, tags.TAG_ENRICHMENT_SQL),
    "inventory_purge": (jobs.inventory_purge, tags.INVENTORY_PURGE_SQL),
    "tags_without_epc": (jobs.tags_without_epc, tags.TAGS_WITHOUT_EPC_SQL),
    "multi_epc_tags": (jobs.multi_epc_tags, tags.MULTI_EPC_TAGS_SQL),
    "orphan_epcs": (jobs.orphan_epcs, tags.ORPHAN_EPCS_SQL),
    "duplicate_queue_tags": (jobs.duplicate_queue_tags, tags.DUPLICATE_QUEUE_TAGS_SQL),
    "reads_per_lot_daily": (jobs.reads_per_lot_daily, tags.READS_PER_LOT_DAILY_SQL),
    "last_read_per_tag": (jobs.last_read_per_tag, tags.LAST_READ_PER_TAG_SQL),
    "read_not_shelved": (jobs.read_not_shelved, tags.READ_NOT_SHELVED_SQL),
    "op_put_away_progress": (jobs.op_put_away_progress, tags.OP_PUT_AWAY_PROGRESS_SQL),
    "bin_sku_mismatch": (jobs.bin_sku_mismatch, tags.BIN_SKU_MISMATCH_SQL),
    "active_suggestions": (jobs.active_suggestions, orders.ACTIVE_SUGGESTIONS_SQL),
    "lines_with_need": (jobs.lines_with_need, orders.LINES_WITH_NEED_SQL),
    "addressed_lines": (jobs.addressed_lines, orders.ADDRESSED_LINES_SQL),
    "distinct_order_labels": (jobs.distinct_order_labels, orders.DISTINCT_ORDER_LABELS_SQL),
    "unqueued_active_orders": (jobs.unqueued_active_orders, orders.UNQUEUED_ACTIVE_ORDERS_SQL),
    "prune_finished_orders": (jobs.prune_finished_orders, orders.PRUNE_FINISHED_ORDERS_SQL),
    "customer_order_counts": (jobs.customer_order_counts, orders.CUSTOMER_ORDER_COUNTS_SQL),
    "customer_pick_waves": (jobs.customer_pick_waves, orders.CUSTOMER_PICK_WAVES_SQL),
    "open_order_priority_rank": (jobs.open_order_priority_rank, orders.OPEN_ORDER_PRIORITY_RANK_SQL),
    "lines_by_age": (jobs.lines_by_age, orders.LINES_BY_AGE_SQL),
    "stale_line_quantities": (jobs.stale_line_quantities, orders.STALE_LINE_QUANTITIES_SQL),
    "orphan_order_lines": (jobs.orphan_order_lines, orders.ORPHAN_ORDER_LINES_SQL),
    "queued_orders_without_lines": (jobs.queued_orders_without_lines, orders.QUEUED_ORDERS_WITHOUT_LINES_SQL),
    "customer_open_value": (jobs.customer_open_value, orders.CUSTOMER_OPEN_VALUE_SQL),
    "rep_open_orders": (jobs.rep_open_orders, orders.REP_OPEN_ORDERS_SQL),
    "suggestion_status_counts": (jobs.suggestion_status_counts, orders.SUGGESTION_STATUS_COUNTS_SQL),
    "put_away_bin_suggestion": (jobs.put_away_bin_suggestion, stock.PUT_AWAY_BIN_SUGGESTION_SQL),
    "piece_trace": (jobs.piece_trace, pieces.PIECE_TRACE_SQL),
    "piece_locations": (jobs.piece_locations, pieces.PIECE_LOCATIONS_SQL),
    "put_away_for_orders": (jobs.put_away_for_orders, picking.PUT_AWAY_FOR_ORDERS_SQL),
    "sku_affinity": (jobs.sku_affinity, demand.SKU_AFFINITY_SQL),
    "pick_load_by_aisle": (jobs.pick_load_by_aisle, allocation.PICK_LOAD_BY_AISLE_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, which, name):
    base = request.getfixturevalue(which)
    job, sql = CASES[name]
    got = rows_of_spark(job(spark, base))
    want = rows_of_duck(duck(base), sql)
    assert got == want, diff(got, want)
