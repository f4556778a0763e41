"""Declared schemas of the ERP extract and the warehouse state tables.

Jobs read every table with these schemas instead of inferring types, so a
changed extract fails loudly at the scan instead of silently re-typing a
column.  Codes held as text (barcodes, order ids, SKUs) stay strings and are
compared as text.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType, DateType, DoubleType, IntegerType, LongType, StringType,
    StructField, StructType, TimestampNTZType,
)


def _s(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, I, L, D, DT, TS = (StringType(), IntegerType(), LongType(), DoubleType(),
                      DateType(), TimestampNTZType())

ERP_TAGS = _s(("barcode", S), ("company", I), ("nature", I), ("status", I),
              ("style_code", S), ("sku", S), ("prod_order", S), ("tagged_at", TS))

ERP_TAG_READS = _s(("barcode", S), ("company", I), ("txn", I), ("lot", S),
                   ("read_at", TS))

ERP_EPC = _s(("epc_id", S), ("barcode", S))

ERP_SKUS = _s(("sku", S), ("item_name", S), ("company", I), ("color", S),
              ("size_seq", I), ("size_label", S))

ERP_PHASE_MOVES = _s(("prod_order", S), ("company", I), ("phase", I),
                     ("total_pieces", S), ("moved_at", TS))

ERP_SUGGESTIONS = _s(("order_id", S), ("company", I), ("created_on", DT),
                     ("priority", S), ("amount", D), ("status", I),
                     ("invoice_on", DT), ("changed_at", TS))

ERP_SUGGESTION_LINES = _s(("order_id", S), ("company", I), ("sku", S),
                          ("qty_suggested", L), ("qty_checked", L))

ERP_ORDERS = _s(("order_id", S), ("company", I), ("customer_id", L),
                ("customer_name", S), ("city", S), ("state", S), ("rep_id", L),
                ("rep_name", S), ("invoice_type", S), ("terms_code", S),
                ("invoice_label", S), ("terms_label", S))

BIN_TAGS = _s(("barcode", S), ("source", S), ("user_name", S), ("bin", S),
              ("sku", S), ("scanned_at", TS))

TAG_QUEUE = _s(("barcode", S), ("nature", S), ("style_code", S), ("sku", S),
               ("item_name", S), ("prod_order", S), ("color", S),
               ("size_label", S), ("total_pieces", L), ("user_name", S),
               ("tag_status", S), ("epc", S), ("loaded_at", S))

PICK_QUEUE = _s(("order_id", S), ("created_on", DT), ("priority", S),
                ("amount", D), ("status", I), ("invoice_on", DT),
                ("customer_id", L), ("customer_name", S), ("rep_name", S),
                ("city", S), ("state", S), ("rep_id", L), ("invoice_type", S),
                ("terms_code", S), ("invoice_label", S), ("terms_label", S),
                ("loaded_at", S), ("order_count", L), ("order_group", S))

ORDER_LINES = _s(("order_id", S), ("sku", S), ("qty_suggested", L),
                 ("qty_checked", L), ("need", L), ("loaded_at", S), ("bin", S))

# The snapshot of open lines has the shape of a stored order line.
LINE_SNAPSHOT = ORDER_LINES

REFRESH_SUMMARY = _s(("table_name", S), ("rows_before", L), ("rows_added", L),
                     ("rows_removed", L), ("rows_after", L), ("loaded_at", S))

PIECE_LOCATIONS = _s(("barcode", S), ("sku", S), ("bin", S), ("last_seen_at", TS))

BIN_ENTRY = _s(("bin_rank", I), ("bin", S), ("balance", L))
BIN_LIST = ArrayType(BIN_ENTRY, True)

TABLES: dict[str, StructType] = {
    "erp_tags": ERP_TAGS,
    "erp_tag_reads": ERP_TAG_READS,
    "erp_epc": ERP_EPC,
    "erp_skus": ERP_SKUS,
    "erp_phase_moves": ERP_PHASE_MOVES,
    "erp_suggestions": ERP_SUGGESTIONS,
    "erp_suggestion_lines": ERP_SUGGESTION_LINES,
    "erp_orders": ERP_ORDERS,
    "bin_tags": BIN_TAGS,
    "tag_queue": TAG_QUEUE,
    "pick_queue": PICK_QUEUE,
    "order_lines": ORDER_LINES,
    "line_snapshot": LINE_SNAPSHOT,
    "refresh_summary": REFRESH_SUMMARY,
    "piece_locations": PIECE_LOCATIONS,
}

# State tables a refresh cycle rewrites; the rest are read-only inputs.
STATE_TABLES = ("tag_queue", "order_lines", "pick_queue", "line_snapshot")
