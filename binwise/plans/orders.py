"""Picking: open shipping suggestions, the picking queue and stored order lines.

A shipping suggestion in status 2 is open; 3 and 5 are being picked; 9 is
invoiced and 4 cancelled.  Open orders enter the picking queue once, with
their customer, sales rep and reporting labels; their lines are stored once
per order and later get a bin (see :mod:`binwise.plans.allocation`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from binwise.functions.columns import (
    BIN_TO_COMPUTE, STAMP_FORMAT, calendar_day, company_key, label_code, load_stamp, outstanding_need, parse_stamp,
)
from binwise.operators.ordering import global_row_number
from binwise.operators.relational import anti_join, keep_latest, semi_join
from binwise.session import checkpoint_root

OWN_COMPANY = 1
OPEN = 2
ACTIVE = (2, 3, 5)
HEADER_CAP = 100_000

PICK_QUEUE_COLUMNS = ["order_id", "created_on", "priority", "amount", "status", "invoice_on",
                      "customer_id", "customer_name", "rep_name", "city", "state", "rep_id",
                      "invoice_type", "terms_code", "invoice_label", "terms_label",
                      "loaded_at", "order_count", "order_group"]
ORDER_LINE_COLUMNS = ["order_id", "sku", "qty_suggested", "qty_checked", "need", "loaded_at", "bin"]


def own(df: DataFrame, company: int = OWN_COMPANY) -> DataFrame:
    """Rows of the warehouse's company."""
    return df.where(F.col("company") == company)


def open_suggestions(sugg: DataFrame) -> DataFrame:
    """Company suggestions that are open (status 2)."""
    return own(sugg).where(F.col("status") == OPEN)


def active_suggestions(sugg: DataFrame, statuses: Sequence[int] = ACTIVE) -> DataFrame:
    """Suggestions of the company that are open or being picked."""
    return own(sugg).where(F.col("status").isin(list(statuses)))


ACTIVE_SUGGESTIONS_SQL = """
SELECT * FROM erp_suggestions WHERE company = 1 AND status IN (2, 3, 5)
"""


def lines_with_need(order_lines: DataFrame) -> DataFrame:
    """Stored lines with need > 0 (NULL need excluded)."""
    return order_lines.where(F.col("need") > 0)


LINES_WITH_NEED_SQL = "SELECT * FROM order_lines WHERE need > 0"


def addressed_lines(order_lines: DataFrame) -> DataFrame:
    """Stored lines whose bin already holds a bin code (contains '-')."""
    return order_lines.where(F.col("bin").contains("-")).select("order_id", "bin")


ADDRESSED_LINES_SQL = "SELECT order_id, bin FROM order_lines WHERE contains(bin, '-')"


def label_table(orders: DataFrame) -> DataFrame:
    """Distinct invoice-type and payment-terms labels with their codes and join keys."""
    c1 = own(orders)
    inv = (c1.select(F.col("invoice_label").alias("label")).where(F.col("label").isNotNull()).distinct()
           .select(F.lit("invoice").alias("label_kind"), "label", label_code("label").alias("code"))
           .withColumn("join_key", F.col("code")))
    terms = (c1.select(F.col("terms_label").alias("label")).where(F.col("label").isNotNull()).distinct()
             .select(F.lit("terms").alias("label_kind"), "label", label_code("label").alias("code"))
             .withColumn("join_key", company_key("code", OWN_COMPANY)))
    return inv.unionByName(terms)


DISTINCT_ORDER_LABELS_SQL = """
SELECT DISTINCT 'invoice' AS label_kind, invoice_label AS label,
       split_part(invoice_label, ' -', 1) AS code, split_part(invoice_label, ' -', 1) AS join_key
FROM erp_orders WHERE company = 1 AND invoice_label IS NOT NULL
UNION ALL
SELECT DISTINCT 'terms', terms_label, split_part(terms_label, ' -', 1), '1||' || split_part(terms_label, ' -', 1)
FROM erp_orders WHERE company = 1 AND terms_label IS NOT NULL
"""


def latest_order_headers(orders: DataFrame, n: int | None = HEADER_CAP) -> DataFrame:
    """The n company order headers with the highest order_id as text."""
    return keep_latest(own(orders), "order_id", n)


def open_line_snapshot(sugg_lines: DataFrame, sugg: DataFrame, run_ts) -> DataFrame:
    """Lines of open suggestions with the pieces still needed and no bin yet.

    A line pairs with every open suggestion row of its order, so a repeated
    suggestion row repeats its lines.
    """
    heads = open_suggestions(sugg).select("order_id", "company")
    return (own(sugg_lines).join(heads, ["company", "order_id"], "inner")
            .select("order_id", "sku", "qty_suggested", "qty_checked",
                    outstanding_need("qty_suggested", "qty_checked").alias("need"),
                    load_stamp(run_ts).alias("loaded_at"),
                    F.lit(BIN_TO_COMPUTE).alias("bin")))


def order_line_increment(snapshot: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Snapshot lines of orders with no stored line (newness is per order)."""
    return anti_join(snapshot, order_lines, "order_id")


def order_line_resync(order_lines: DataFrame, sugg_lines: DataFrame, sugg: DataFrame, run_ts) -> DataFrame:
    """The stored order lines as the ERP has them now, with the bins already assigned.

    Brings in changed quantities and lines added since, drops the lines of finished
    orders, and gives a line the bin stored for its order and SKU.
    """
    placed = F.when(~F.col("bin").isin("", BIN_TO_COMPUTE), F.col("bin"))
    bins = (order_lines.groupBy("order_id", "sku").agg(F.min(placed).alias("placed")).where(F.col("placed").isNotNull()))
    return (semi_join(own(sugg_lines), active_suggestions(sugg), "order_id")
            .join(bins, ["order_id", "sku"], "left")
            .select("order_id", "sku", "qty_suggested", "qty_checked",
                    outstanding_need("qty_suggested", "qty_checked").alias("need"),
                    load_stamp(run_ts).alias("loaded_at"),
                    F.coalesce("placed", F.lit(BIN_TO_COMPUTE)).alias("bin")))


ORDER_LINE_RESYNC_SQL = """
WITH b AS (SELECT order_id, sku, min(bin) AS bin FROM order_lines WHERE bin NOT IN ('', 'a calcular') GROUP BY ALL)
SELECT l.order_id, l.sku, l.qty_suggested, l.qty_checked, l.qty_suggested - l.qty_checked AS need,
       '{loaded_at}' AS loaded_at, coalesce(b.bin, 'a calcular') AS bin
FROM erp_suggestion_lines l LEFT JOIN b ON b.order_id = l.order_id AND b.sku = l.sku
WHERE l.company = 1 AND l.order_id IN (SELECT order_id FROM erp_suggestions WHERE company = 1 AND status IN (2, 3, 5))
"""


def unqueued_active_orders(sugg: DataFrame, pick_queue: DataFrame) -> DataFrame:
    """Order ids of active company suggestions not in the picking queue."""
    return anti_join(active_suggestions(sugg), pick_queue, "order_id").select("order_id")


UNQUEUED_ACTIVE_ORDERS_SQL = """
SELECT order_id FROM erp_suggestions s WHERE company = 1 AND status IN (2, 3, 5)
  AND NOT EXISTS (SELECT 1 FROM pick_queue q WHERE q.order_id = s.order_id)
"""


def prune_finished_orders(pick_queue: DataFrame, sugg: DataFrame) -> DataFrame:
    """Queue rows whose order is still open or being picked (the rows kept)."""
    return semi_join(pick_queue, active_suggestions(sugg), "order_id")


PRUNE_FINISHED_ORDERS_SQL = """
SELECT * FROM pick_queue q WHERE EXISTS
  (SELECT 1 FROM erp_suggestions s WHERE s.company = 1 AND s.status IN (2, 3, 5) AND s.order_id = q.order_id)
"""


def customer_groups(rows: DataFrame) -> DataFrame:
    """Per non-null customer: row count and distinct order ids joined by '/'.

    Ids sort as text, so '10' comes before '9'.
    """
    return (rows.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("order_count"),
                 F.array_join(F.array_sort(F.collect_set("order_id")), "/").alias("order_group")))


def order_lookups(orders: DataFrame, header_cap: int | None = HEADER_CAP) -> dict[str, DataFrame]:
    """Headers (the ``header_cap`` latest) and label tables of the picking refresh.

    They depend only on the order headers, so a stream can build them once.
    """
    headers = latest_order_headers(orders, header_cap).select(
        "order_id", "customer_id", "customer_name", "rep_name", "city", "state", "rep_id",
        "invoice_type", "terms_code")
    labels = label_table(orders)
    inv = labels.where(F.col("label_kind") == "invoice").select(
        F.col("join_key").alias("invoice_type"), F.col("label").alias("invoice_label"))
    terms = labels.where(F.col("label_kind") == "terms").select(
        F.col("join_key").alias("terms_code"), F.col("label").alias("terms_label"))
    return {"headers": headers, "invoice_labels": inv, "terms_labels": terms}


def pick_queue_rows(sugg: DataFrame, lookups: dict[str, DataFrame], pick_queue: DataFrame, run_ts) -> DataFrame:
    """New picking queue rows from suggestions and prepared lookups."""
    rows = anti_join(open_suggestions(sugg), pick_queue, "order_id").drop("company", "changed_at")
    rows = (rows.join(lookups["headers"], "order_id", "left")
            .join(lookups["invoice_labels"], "invoice_type", "left")
            .join(lookups["terms_labels"], "terms_code", "left")
            .withColumn("loaded_at", load_stamp(run_ts)))
    checkpoint_root(rows.sparkSession)
    rows = rows.checkpoint()  # the counts below and the rows themselves read one result
    return rows.join(customer_groups(rows), "customer_id", "left").select(*PICK_QUEUE_COLUMNS)


def pick_queue_refresh(sugg: DataFrame, orders: DataFrame, pick_queue: DataFrame, run_ts,
                       header_cap: int | None = HEADER_CAP) -> DataFrame:
    """New picking queue rows: open suggestions whose order is not queued yet.

    Each row takes its order header (only among the ``header_cap`` latest
    headers), then the invoice-type and payment-terms labels whose code
    matches; several matching labels multiply the row.  Customer counts and
    groups cover the new rows only.
    """
    return pick_queue_rows(sugg, order_lookups(orders, header_cap), pick_queue, run_ts)


def pick_queue_resync(pick_queue: DataFrame, sugg: DataFrame, orders: DataFrame, run_ts) -> DataFrame:
    """The whole picking queue as the ERP has it now: one row for each active order.

    An order takes the values of its latest suggestion, its header and one label of each
    kind, and keeps the stamp with which it was first stored.  Customer counts and groups
    cover the whole queue.
    """
    fields = ("created_on", "priority", "amount", "status", "invoice_on")
    age = F.timestamp_diff("MICROSECOND", "changed_at", F.lit("2200-01-01").cast("timestamp_ntz"))
    smallest = [x for c in fields for x in (F.col(c).isNull(), F.col(c))]
    latest = (active_suggestions(sugg).groupBy("order_id")
              .agg(F.min_by(F.struct(*fields), F.struct(age, *smallest)).alias("row")).select("order_id", "row.*"))
    lookups = order_lookups(orders, None)
    one = lambda name, key, label: lookups[name].groupBy(key).agg(F.min(label).alias(label))
    stored = pick_queue.groupBy("order_id").agg(F.min(parse_stamp("loaded_at")).alias("stored_at"))
    rows = (latest.join(lookups["headers"].dropDuplicates(["order_id"]), "order_id", "left")
            .join(one("invoice_labels", "invoice_type", "invoice_label"), "invoice_type", "left")
            .join(one("terms_labels", "terms_code", "terms_label"), "terms_code", "left")
            .join(stored, "order_id", "left")
            .withColumn("loaded_at", F.coalesce(F.date_format("stored_at", STAMP_FORMAT), load_stamp(run_ts))))
    checkpoint_root(rows.sparkSession)
    rows = rows.checkpoint()  # the counts below and the rows themselves read one result
    return rows.join(customer_groups(rows), "customer_id", "left").select(*PICK_QUEUE_COLUMNS)


PICK_QUEUE_RESYNC_SQL = """
WITH s AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, created_on, priority NULLS LAST,
                  amount NULLS LAST, status, invoice_on NULLS LAST) AS n
           FROM erp_suggestions WHERE company = 1 AND status IN (2, 3, 5)),
h AS (SELECT DISTINCT order_id, customer_id, customer_name, rep_name, city, state, rep_id, invoice_type, terms_code
      FROM erp_orders WHERE company = 1),
q AS (SELECT order_id, min(try_strptime(loaded_at, '%d/%m/%Y %H:%M')) AS stored_at FROM pick_queue GROUP BY order_id),
g AS (SELECT customer_id, count(*) AS order_count, string_agg(order_id, '/' ORDER BY order_id) AS order_group
      FROM s JOIN h USING (order_id) WHERE n = 1 GROUP BY customer_id)
SELECT s.order_id, created_on, priority, amount, status, invoice_on, h.customer_id, customer_name, rep_name, city, state,
       rep_id, invoice_type, terms_code, coalesce(strftime(stored_at, '%d/%m/%Y %H:%M'), '{loaded_at}') AS loaded_at,
       order_count, order_group
FROM s LEFT JOIN h ON h.order_id = s.order_id LEFT JOIN q ON q.order_id = s.order_id LEFT JOIN g ON g.customer_id = h.customer_id
WHERE n = 1
"""


def customer_order_counts(pick_queue: DataFrame) -> DataFrame:
    """Queued rows and '/'-joined order ids per non-null customer."""
    return customer_groups(pick_queue).withColumnRenamed("order_count", "order_rows")


CUSTOMER_ORDER_COUNTS_SQL = """
SELECT customer_id, count(*) AS order_rows, array_to_string(list_sort(list(DISTINCT order_id)), '/') AS order_group
FROM pick_queue WHERE customer_id IS NOT NULL GROUP BY customer_id
"""


def customer_pick_waves(pick_queue: DataFrame, order_lines: DataFrame) -> DataFrame:
    """One picking wave per customer: its queued orders and their open pieces."""
    pairs = pick_queue.where(F.col("customer_id").isNotNull()).select("customer_id", "order_id").distinct()
    need = lines_with_need(order_lines).groupBy("order_id").agg(F.sum("need").alias("need"))
    return (pairs.join(need, "order_id", "left")
            .groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("order_count"),
                 F.coalesce(F.sum("need"), F.lit(0).cast("bigint")).alias("pieces"),
                 F.array_sort(F.collect_list("order_id")).alias("order_ids")))


CUSTOMER_PICK_WAVES_SQL = """
WITH p AS (SELECT DISTINCT customer_id, order_id FROM pick_queue WHERE customer_id IS NOT NULL),
n AS (SELECT order_id, sum(need) AS need FROM order_lines WHERE need > 0 GROUP BY order_id)
SELECT customer_id, count(*) AS order_count, CAST(coalesce(sum(n.need), 0) AS BIGINT) AS pieces,
       list_sort(list(p.order_id)) AS order_ids
FROM p LEFT JOIN n ON n.order_id = p.order_id GROUP BY customer_id
"""


def open_order_priority_rank(sugg: DataFrame) -> DataFrame:
    """Open orders ranked for picking: prioritised ('S') first, then oldest."""
    keys = open_suggestions(sugg).select("order_id", "priority", "created_on").distinct()
    order = [F.coalesce(F.col("priority") == "S", F.lit(False)).desc(), F.col("created_on").asc(),
             F.col("order_id").asc(), F.col("priority").asc_nulls_last()]
    ranked = global_row_number(keys, order, "priority_rank")
    return ranked.withColumn("priority_rank", F.col("priority_rank").cast("int"))


OPEN_ORDER_PRIORITY_RANK_SQL = """
SELECT order_id, priority, created_on,
       CAST(row_number() OVER (ORDER BY coalesce(priority = 'S', false) DESC, created_on, order_id,
                               priority NULLS LAST) AS INTEGER) AS priority_rank
FROM (SELECT DISTINCT order_id, priority, created_on FROM erp_suggestions WHERE company = 1 AND status = 2)
"""


def lines_by_age(sugg_lines: DataFrame, sugg: DataFrame) -> DataFrame:
    """Open suggestion lines with the dense rank of their order's age."""
    heads = open_suggestions(sugg).select("order_id", "company", "created_on")
    lines = own(sugg_lines).join(heads, ["company", "order_id"], "inner").select("order_id", "sku", "created_on")
    ranks = global_row_number(lines.select("created_on", "order_id").distinct(),
                              [F.col("created_on").asc(), F.col("order_id").asc()], "order_rank")
    return (lines.join(ranks, ["created_on", "order_id"], "inner")
            .select("order_id", "sku", "created_on", "order_rank"))


LINES_BY_AGE_SQL = """
WITH l AS (SELECT l.order_id, l.sku, s.created_on FROM erp_suggestion_lines l
           JOIN erp_suggestions s ON s.company = l.company AND s.order_id = l.order_id
           WHERE l.company = 1 AND s.status = 2)
SELECT order_id, sku, created_on, dense_rank() OVER (ORDER BY created_on, order_id) AS order_rank FROM l
"""


def stale_line_quantities(order_lines: DataFrame, sugg_lines: DataFrame) -> DataFrame:
    """Stored lines whose quantities differ from the ERP line (NULL-safe)."""
    erp = own(sugg_lines).select("order_id", "sku", F.col("qty_suggested").alias("erp_suggested"),
                                 F.col("qty_checked").alias("erp_checked"))
    stored = order_lines.select("order_id", "sku", F.col("qty_suggested").alias("stored_suggested"),
                                F.col("qty_checked").alias("stored_checked"))
    differs = (~F.col("stored_suggested").eqNullSafe(F.col("erp_suggested"))
               | ~F.col("stored_checked").eqNullSafe(F.col("erp_checked")))
    return (stored.join(erp, ["order_id", "sku"], "inner").where(differs)
            .select("order_id", "sku", "stored_suggested", "erp_suggested",
                    "stored_checked", "erp_checked"))


STALE_LINE_QUANTITIES_SQL = """
SELECT o.order_id, o.sku, o.qty_suggested AS stored_suggested, e.qty_suggested AS erp_suggested,
       o.qty_checked AS stored_checked, e.qty_checked AS erp_checked
FROM order_lines o JOIN erp_suggestion_lines e ON e.order_id = o.order_id AND e.sku = o.sku AND e.company = 1
WHERE o.qty_suggested IS DISTINCT FROM e.qty_suggested OR o.qty_checked IS DISTINCT FROM e.qty_checked
"""


def orphan_order_lines(order_lines: DataFrame, pick_queue: DataFrame) -> DataFrame:
    """Stored lines whose order_id is in no picking queue row."""
    return anti_join(order_lines, pick_queue, "order_id").select("order_id", "sku", "need", "bin")


ORPHAN_ORDER_LINES_SQL = """
SELECT order_id, sku, need, bin FROM order_lines l
WHERE NOT EXISTS (SELECT 1 FROM pick_queue q WHERE q.order_id = l.order_id)
"""


def queued_orders_without_lines(pick_queue: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Distinct queued orders whose order_id has no stored line."""
    return (anti_join(pick_queue, order_lines, "order_id")
            .select("order_id", "created_on", "customer_id").distinct())


QUEUED_ORDERS_WITHOUT_LINES_SQL = """
SELECT DISTINCT order_id, created_on, customer_id FROM pick_queue q
WHERE NOT EXISTS (SELECT 1 FROM order_lines l WHERE l.order_id = q.order_id)
"""


def _open_value_by(sugg: DataFrame, orders: DataFrame, key: str) -> DataFrame:
    opened = open_suggestions(sugg).select("order_id", "amount").distinct()
    owner = own(orders).where(F.col(key).isNotNull()).select("order_id", key)
    return (opened.join(owner, "order_id", "inner")
            .groupBy(key)
            .agg(F.count_distinct("order_id").alias("open_orders"),
                 F.sum("amount").alias("open_amount")))


def customer_open_value(sugg: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct open orders and their value per customer."""
    return _open_value_by(sugg, orders, "customer_id")


def rep_open_orders(sugg: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct open orders and their value per sales representative."""
    return _open_value_by(sugg, orders, "rep_id")


def _open_value_sql(key: str) -> str:
    return f"""
WITH o AS (SELECT DISTINCT order_id, amount FROM erp_suggestions WHERE company = 1 AND status = 2)
SELECT h.{key}, count(DISTINCT o.order_id) AS open_orders, sum(o.amount) AS open_amount
FROM o JOIN erp_orders h ON h.order_id = o.order_id AND h.company = 1
WHERE h.{key} IS NOT NULL GROUP BY h.{key}
"""


CUSTOMER_OPEN_VALUE_SQL = _open_value_sql("customer_id")
REP_OPEN_ORDERS_SQL = _open_value_sql("rep_id")


def suggestion_status_counts(sugg: DataFrame) -> DataFrame:
    """Distinct orders and rows per (company, status)."""
    return sugg.groupBy("company", "status").agg(
        F.count_distinct("order_id").alias("orders"), F.count(F.lit(1)).alias("row_count"))


SUGGESTION_STATUS_COUNTS_SQL = """
SELECT company, status, count(DISTINCT order_id) AS orders, count(*) AS row_count
FROM erp_suggestions GROUP BY company, status
"""


def overdue_invoices(sugg: DataFrame, as_of) -> DataFrame:
    """Active orders whose planned invoicing date is before ``as_of``."""
    day = calendar_day(as_of)
    return (active_suggestions(sugg)
            .where(F.col("invoice_on").isNotNull() & (F.col("invoice_on") < day))
            .select("order_id", "invoice_on").distinct()
            .withColumn("days_late", F.datediff(day, F.col("invoice_on")).cast("int")))


# DuckDB forms of the stamped jobs, used as independent checks;
# ``{loaded_at}`` is the stamp text of the run.
OPEN_LINE_SNAPSHOT_SQL = """
SELECT l.order_id, l.sku, l.qty_suggested, l.qty_checked, l.qty_suggested - l.qty_checked AS need,
       '{loaded_at}' AS loaded_at, 'a calcular' AS bin
FROM erp_suggestion_lines l JOIN erp_suggestions s ON s.company = l.company AND s.order_id = l.order_id
WHERE l.company = 1 AND s.status = 2
"""

ORDER_LINE_INCREMENT_SQL = """
SELECT * FROM (""" + OPEN_LINE_SNAPSHOT_SQL + """) n
WHERE NOT EXISTS (SELECT 1 FROM order_lines o WHERE o.order_id = n.order_id)
"""

PICK_QUEUE_REFRESH_SQL = """
WITH r AS (SELECT * FROM erp_suggestions s WHERE company = 1 AND status = 2
           AND NOT EXISTS (SELECT 1 FROM pick_queue q WHERE q.order_id = s.order_id)),
h AS (SELECT * FROM erp_orders WHERE company = 1 ORDER BY order_id DESC LIMIT {header_cap}),
il AS (SELECT DISTINCT invoice_label FROM erp_orders WHERE company = 1 AND invoice_label IS NOT NULL),
tl AS (SELECT DISTINCT terms_label FROM erp_orders WHERE company = 1 AND terms_label IS NOT NULL),
x AS (SELECT r.order_id, r.created_on, r.priority, r.amount, r.status, r.invoice_on, h.customer_id,
             h.customer_name, h.rep_name, h.city, h.state, h.rep_id, h.invoice_type, h.terms_code,
             il.invoice_label, tl.terms_label
      FROM r LEFT JOIN h ON h.order_id = r.order_id
             LEFT JOIN il ON split_part(il.invoice_label, ' -', 1) = h.invoice_type
             LEFT JOIN tl ON '1||' || split_part(tl.terms_label, ' -', 1) = h.terms_code),
g AS (SELECT customer_id, count(*) AS order_count,
             array_to_string(list_sort(list(DISTINCT order_id)), '/') AS order_group
      FROM x WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT x.*, '{loaded_at}' AS loaded_at, g.order_count, g.order_group
FROM x LEFT JOIN g ON g.customer_id = x.customer_id
"""

# ``{as_of}`` is the reference date, as 'YYYY-MM-DD'.
OVERDUE_INVOICES_SQL = """
SELECT DISTINCT order_id, invoice_on, CAST(DATE '{as_of}' - invoice_on AS INTEGER) AS days_late
FROM erp_suggestions WHERE company = 1 AND status IN (2, 3, 5)
  AND invoice_on IS NOT NULL AND invoice_on < DATE '{as_of}'
"""
