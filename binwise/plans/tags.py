"""Put-away: tags of finished pieces, their RFID codes, and the put-away queue.

A finished piece of the warehouse's company (company 1, nature 5, status 3)
must be shelved.  It enters the put-away queue once, enriched with catalog
data, the pieces posted for its production order and its RFID code, unless
a user already shelved it or it is already queued with a status.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from binwise.functions.columns import (
    extract_epc, load_stamp, parse_stamp, pieces_or_zero, queue_status,
    starts_with_any, wall_clock, whole_number, STATUS_NOT_STARTED,
)
from binwise.operators.relational import anti_join, anti_join_on_payload, keep_latest
from binwise.plans.stock import count_rows, shelf_rows

OWN_COMPANY = 1
FINISHED_NATURE = 5
ACTIVE_STATUS = 3
# Transactions of the finishing phases whose reads carry a tag's RFID code.
FINISHING_TXNS = (3500, 501)
# Lot codes of the seasons the put-away queue covers start with these digits.
SEASON_PREFIXES = ("22", "23", "24", "25")
PUT_AWAY_PHASE = 236
PHASE_ROW_CAP = 200_000

TAG_QUEUE_COLUMNS = ["barcode", "nature", "style_code", "sku", "item_name", "prod_order",
                     "color", "size_label", "total_pieces", "user_name", "tag_status",
                     "epc", "loaded_at"]


def eligible_tags(erp_tags: DataFrame, company: int = OWN_COMPANY,
                  nature: int = FINISHED_NATURE, status: int = ACTIVE_STATUS) -> DataFrame:
    """Tags of finished, active pieces of one company."""
    return erp_tags.where((F.col("company") == company) & (F.col("nature") == nature)
                          & (F.col("status") == status))


ELIGIBLE_TAGS_SQL = """
SELECT * FROM erp_tags WHERE company = 1 AND nature = 5 AND status = 3
"""


def put_away_reads(reads: DataFrame, company: int = OWN_COMPANY,
                   txns: Sequence[int] = FINISHING_TXNS,
                   prefixes: Sequence[str] = SEASON_PREFIXES) -> DataFrame:
    """Reads at the finishing transactions for lots of the covered seasons."""
    return reads.where((F.col("company") == company) & F.col("txn").isin(list(txns))
                       & starts_with_any("lot", prefixes))


PUT_AWAY_READS_SQL = """
SELECT * FROM erp_tag_reads WHERE company = 1 AND txn IN (3500, 501)
  AND (starts_with(lot, '22') OR starts_with(lot, '23') OR starts_with(lot, '24') OR starts_with(lot, '25'))
"""


def tag_epc_extract(reads: DataFrame, epc: DataFrame) -> DataFrame:
    """RFID codes of qualifying reads: one row per (read, EPC of its barcode)."""
    codes = epc.where(F.col("barcode").isNotNull()).select("epc_id", "barcode")
    return (put_away_reads(reads).select("barcode")
            .join(codes, "barcode", "inner")
            .select(F.col("epc_id").alias("epc"), "barcode"))


TAG_EPC_EXTRACT_SQL = """
SELECT e.epc_id AS epc, r.barcode FROM erp_tag_reads r JOIN erp_epc e ON e.barcode = r.barcode
WHERE r.company = 1 AND r.txn IN (3500, 501)
  AND (starts_with(r.lot, '22') OR starts_with(r.lot, '23') OR starts_with(r.lot, '24') OR starts_with(r.lot, '25'))
"""


def epc_suffix(epc: DataFrame) -> DataFrame:
    """Every RFID code with its company prefix removed."""
    return epc.select("epc_id", "barcode", extract_epc("epc_id").alias("epc"))


EPC_SUFFIX_SQL = """
SELECT epc_id, barcode,
       CASE WHEN strpos(epc_id, '||') > 0 THEN substr(epc_id, strpos(epc_id, '||') + 2) END AS epc
FROM erp_epc
"""


def catalog_lookup(erp_skus: DataFrame, company: int = OWN_COMPANY) -> DataFrame:
    """Item name of every SKU; colour and size only for the company's variant."""
    own = F.col("company") == company
    return erp_skus.select("sku", "item_name",
                           F.when(own, F.col("color")).alias("color"),
                           F.when(own, F.col("size_label")).alias("size_label"))


def tag_enrichment(erp_tags: DataFrame, erp_skus: DataFrame, company: int = OWN_COMPANY) -> DataFrame:
    """Every tag of the company with item name, colour and size from the catalog."""
    tags = erp_tags.where(F.col("company") == company).select("barcode", "sku")
    return tags.join(catalog_lookup(erp_skus, company), "sku", "left").select(
        "barcode", "sku", "item_name", "color", "size_label")


TAG_ENRICHMENT_SQL = """
SELECT t.barcode, t.sku, s.item_name,
       CASE WHEN s.company = 1 THEN s.color END AS color,
       CASE WHEN s.company = 1 THEN s.size_label END AS size_label
FROM erp_tags t LEFT JOIN erp_skus s ON s.sku = t.sku WHERE t.company = 1
"""


def put_away_phase_rows(moves: DataFrame, company: int = OWN_COMPANY,
                        phase: int = PUT_AWAY_PHASE) -> DataFrame:
    """Phase postings of the company at the put-away phase."""
    return moves.where((F.col("company") == company) & (F.col("phase") == phase))


def latest_phase_totals(moves: DataFrame, n: int | None = PHASE_ROW_CAP) -> DataFrame:
    """Pieces posted at the put-away phase for the most recent production orders.

    Only the rows down to the n-th highest production order (as text, ties at
    the cut kept) count; a missing or non-numeric total is 0.
    """
    rows = keep_latest(put_away_phase_rows(moves), "prod_order", n)
    return rows.select("prod_order", pieces_or_zero("total_pieces").alias("total_pieces"))


def tag_lookups(erp_skus: DataFrame, moves: DataFrame, reads: DataFrame, epc: DataFrame,
                phase_cap: int | None = PHASE_ROW_CAP) -> dict[str, DataFrame]:
    """The lookups of the put-away refresh, each with one row per key.

    ``catalog`` by sku, ``pieces`` (smallest posted total) by prod_order and
    ``codes`` (first RFID code of a qualifying read) by barcode.  They depend
    only on ERP tables, so a stream can build them once and reuse them.
    """
    pieces = (latest_phase_totals(moves, phase_cap)
              .groupBy("prod_order").agg(F.min("total_pieces").alias("total_pieces")))
    read_tags = put_away_reads(reads).select("barcode").distinct()
    codes = (read_tags.join(epc.where(F.col("barcode").isNotNull()), "barcode", "inner")
             .groupBy("barcode").agg(F.min("epc_id").alias("epc_id")))
    return {"catalog": catalog_lookup(erp_skus), "pieces": pieces, "codes": codes}


def tag_queue_rows(erp_tags: DataFrame, lookups: dict[str, DataFrame], bin_tags: DataFrame,
                   tag_queue: DataFrame, run_ts) -> DataFrame:
    """New put-away queue rows from candidate tags and prepared lookups."""
    cands = eligible_tags(erp_tags).select("barcode", "nature", "style_code", "sku", "prod_order")
    shelved = shelf_rows(bin_tags).select("barcode", "user_name")
    cands = anti_join_on_payload(cands, shelved, "barcode", "user_name")
    cands = anti_join_on_payload(cands, tag_queue.select("barcode", "tag_status"), "barcode", "tag_status")
    users = (tag_queue.where(F.col("tag_status").isNull())
             .groupBy("barcode").agg(F.min("user_name").alias("user_name")))
    out = (cands
           .join(lookups["catalog"], "sku", "left")
           .join(lookups["pieces"], "prod_order", "left")
           .join(users, "barcode", "left")
           .join(lookups["codes"], "barcode", "left"))
    return out.select(
        "barcode", F.col("nature").cast("string").alias("nature"), "style_code", "sku",
        "item_name", "prod_order", "color", "size_label",
        F.coalesce("total_pieces", F.lit(0).cast("bigint")).alias("total_pieces"),
        "user_name", queue_status("user_name").alias("tag_status"),
        extract_epc("epc_id").alias("epc"), load_stamp(run_ts).alias("loaded_at"))


def tag_queue_refresh(erp_tags: DataFrame, erp_skus: DataFrame, moves: DataFrame,
                      reads: DataFrame, epc: DataFrame, bin_tags: DataFrame,
                      tag_queue: DataFrame, run_ts, phase_cap: int | None = PHASE_ROW_CAP) -> DataFrame:
    """New put-away queue rows: eligible tags neither shelved nor queued.

    A tag is blocked if it has shelf scans and all of them name a user, or
    queue rows and all of them have a status.  One scan without a user or one
    queue row without a status lets it through (so a tag with such a queue
    row is queued again on every refresh).

    A tag can match several production-order totals, queue rows and RFID
    codes.  Its row takes the first combination by (epc_id, total_pieces,
    user_name), NULLs last; because the three lookups are independent, that
    is the minimum of each, so the combinations are never materialised:
    every lookup is aggregated to one row per key before it is joined.
    """
    lookups = tag_lookups(erp_skus, moves, reads, epc, phase_cap)
    return tag_queue_rows(erp_tags, lookups, bin_tags, tag_queue, run_ts)


def inventory_purge(tag_queue: DataFrame, bin_tags: DataFrame) -> DataFrame:
    """Queue rows whose tag turned up in no stock count (the rows that stay)."""
    counted = count_rows(bin_tags).select("barcode")
    return anti_join(tag_queue, counted, "barcode")


INVENTORY_PURGE_SQL = """
SELECT * FROM tag_queue q
WHERE NOT EXISTS (SELECT 1 FROM bin_tags b WHERE b.source = 'count' AND b.barcode = q.barcode)
"""


def tags_without_epc(erp_tags: DataFrame, epc: DataFrame, company: int = OWN_COMPANY) -> DataFrame:
    """Company tags whose barcode has no RFID code."""
    tags = erp_tags.where(F.col("company") == company).select("barcode", "sku", "prod_order")
    return anti_join(tags, epc.where(F.col("barcode").isNotNull()), "barcode")


TAGS_WITHOUT_EPC_SQL = """
SELECT barcode, sku, prod_order FROM erp_tags t
WHERE company = 1 AND NOT EXISTS (SELECT 1 FROM erp_epc e WHERE e.barcode = t.barcode)
"""


def multi_epc_tags(epc: DataFrame) -> DataFrame:
    """Tags linked to two or more RFID codes (a sign of re-tagging)."""
    return (epc.where(F.col("barcode").isNotNull())
            .groupBy("barcode")
            .agg(F.count(F.lit(1)).alias("epc_count"),
                 F.array_sort(F.collect_list("epc_id")).alias("epc_ids"))
            .where(F.col("epc_count") >= 2))


MULTI_EPC_TAGS_SQL = """
SELECT barcode, count(*) AS epc_count, list_sort(list(epc_id)) AS epc_ids
FROM erp_epc WHERE barcode IS NOT NULL GROUP BY barcode HAVING count(*) >= 2
"""


def orphan_epcs(epc: DataFrame, erp_tags: DataFrame) -> DataFrame:
    """RFID codes linked to no known tag of any company."""
    return anti_join(epc, erp_tags.select("barcode"), "barcode").select("epc_id", "barcode")


ORPHAN_EPCS_SQL = """
SELECT epc_id, barcode FROM erp_epc e
WHERE barcode IS NULL OR NOT EXISTS (SELECT 1 FROM erp_tags t WHERE t.barcode = e.barcode)
"""


def duplicate_queue_tags(tag_queue: DataFrame) -> DataFrame:
    """Barcodes queued two or more times, with the copies lacking a status."""
    return (tag_queue.groupBy("barcode")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.count_if(F.col("tag_status").isNull()).alias("null_status_copies"))
            .where(F.col("copies") >= 2))


DUPLICATE_QUEUE_TAGS_SQL = """
SELECT barcode, count(*) AS copies, count(*) FILTER (WHERE tag_status IS NULL) AS null_status_copies
FROM tag_queue GROUP BY barcode HAVING count(*) >= 2
"""


def queue_backlog_age(tag_queue: DataFrame, as_of) -> DataFrame:
    """Queue rows not started yet, bucketed by how long ago they were loaded."""
    loaded = parse_stamp("loaded_at")
    as_of_col = wall_clock(as_of)
    # Difference of wall-clock values, independent of the session time zone.
    days = F.timestamp_diff("MICROSECOND", loaded, as_of_col) / 86_400e6
    bucket = (F.when(loaded.isNull(), "unknown")
              .when(days < 1, "0-1d").when(days < 3, "1-3d").when(days < 7, "3-7d")
              .otherwise("7d+"))
    return (tag_queue.where(F.col("tag_status") == STATUS_NOT_STARTED)
            .groupBy(bucket.alias("age_bucket"))
            .agg(F.count(F.lit(1)).alias("tags")))


def put_away_lead_time(tag_queue: DataFrame, bin_tags: DataFrame) -> DataFrame:
    """Hours from a tag's first queue stamp to its first shelf scan."""
    queued = (tag_queue.select("barcode", parse_stamp("loaded_at").alias("queued_at"))
              .where(F.col("queued_at").isNotNull())
              .groupBy("barcode").agg(F.min("queued_at").alias("queued_at")))
    shelved = (shelf_rows(bin_tags).groupBy("barcode")
               .agg(F.min("scanned_at").alias("shelved_at")))
    micros = F.timestamp_diff("MICROSECOND", F.col("queued_at"), F.col("shelved_at"))
    return (queued.join(shelved, "barcode", "inner")
            .withColumn("lead_hours", micros / 3_600e6))


def reads_per_lot_daily(reads: DataFrame, company: int = OWN_COMPANY) -> DataFrame:
    """Company reads and distinct tags per (lot, calendar day)."""
    return (reads.where(F.col("company") == company)
            .groupBy("lot", F.to_date("read_at").alias("read_day"))
            .agg(F.count(F.lit(1)).alias("reads"), F.count_distinct("barcode").alias("tags")))


READS_PER_LOT_DAILY_SQL = """
SELECT lot, CAST(read_at AS DATE) AS read_day, count(*) AS reads, count(DISTINCT barcode) AS tags
FROM erp_tag_reads WHERE company = 1 GROUP BY 1, 2
"""


def last_read_per_tag(reads: DataFrame, company: int = OWN_COMPANY) -> DataFrame:
    """Each tag's latest read (highest txn among equal times) and its read count."""
    moments = (reads.where(F.col("company") == company).groupBy("barcode", "read_at")
               .agg(F.count(F.lit(1)).alias("reads"), F.max("txn").alias("txn")))
    last = F.max("read_at")
    return moments.groupBy("barcode").agg(
        F.sum("reads").alias("reads"), last.alias("last_read_at"),
        # A tag without any time of reading has one row here.
        F.when(last.isNull(), F.max("txn")).otherwise(F.max_by("txn", "read_at")).alias("last_txn"))


LAST_READ_PER_TAG_SQL = """
SELECT barcode, count(*) AS reads, max(read_at) AS last_read_at,
       arg_max(txn, (read_at, txn)) AS last_txn
FROM erp_tag_reads WHERE company = 1 GROUP BY barcode
"""


def read_not_shelved(reads: DataFrame, bin_tags: DataFrame, company: int = OWN_COMPANY) -> DataFrame:
    """Pieces read at finishing (any lot) that no shelf scan has seen."""
    read = (reads.where((F.col("company") == company) & F.col("txn").isin(list(FINISHING_TXNS)))
            .groupBy("barcode").agg(F.min("read_at").alias("first_read_at")))
    return anti_join(read, shelf_rows(bin_tags), "barcode")


READ_NOT_SHELVED_SQL = """
SELECT barcode, min(read_at) AS first_read_at FROM erp_tag_reads r
WHERE company = 1 AND txn IN (3500, 501)
  AND NOT EXISTS (SELECT 1 FROM bin_tags b WHERE b.source = 'shelf' AND b.barcode = r.barcode)
GROUP BY barcode
"""


def op_put_away_progress(erp_tags: DataFrame, bin_tags: DataFrame, moves: DataFrame,
                         company: int = OWN_COMPANY) -> DataFrame:
    """Per production order: tagged pieces, how many are shelved, pieces posted."""
    shelved = shelf_rows(bin_tags).select("barcode").distinct().withColumn("on_shelf", F.lit(True))
    tags = (erp_tags.where((F.col("company") == company) & F.col("prod_order").isNotNull())
            .select("barcode", "prod_order")
            .join(shelved, "barcode", "left")
            .groupBy("prod_order")
            .agg(F.count(F.lit(1)).alias("tags"),
                 F.count("on_shelf").alias("shelved")))
    posted = (put_away_phase_rows(moves, company)
              .groupBy("prod_order").agg(F.max(whole_number("total_pieces")).alias("posted_pieces")))
    return tags.join(posted, "prod_order", "left")


OP_PUT_AWAY_PROGRESS_SQL = """
WITH s AS (SELECT DISTINCT barcode FROM bin_tags WHERE source = 'shelf'),
t AS (SELECT t.prod_order, count(*) AS tags, count(s.barcode) AS shelved
      FROM erp_tags t LEFT JOIN s ON s.barcode = t.barcode
      WHERE t.company = 1 AND t.prod_order IS NOT NULL GROUP BY t.prod_order),
p AS (SELECT prod_order,
             max(CASE WHEN regexp_full_match(total_pieces, '[0-9]+') THEN TRY_CAST(total_pieces AS BIGINT) END) AS posted_pieces
      FROM erp_phase_moves WHERE company = 1 AND phase = 236 GROUP BY prod_order)
SELECT t.prod_order, t.tags, t.shelved, p.posted_pieces FROM t LEFT JOIN p ON p.prod_order = t.prod_order
"""


def bin_sku_mismatch(bin_tags: DataFrame, erp_tags: DataFrame, company: int = OWN_COMPANY) -> DataFrame:
    """Shelf scans whose SKU differs (as exact text) from the ERP tag's SKU."""
    tags = erp_tags.where(F.col("company") == company).select("barcode", F.col("sku").alias("tag_sku"))
    scans = shelf_rows(bin_tags).select("barcode", "bin", F.col("sku").alias("shelf_sku"))
    return (scans.join(tags, "barcode", "inner")
            .where(~F.col("shelf_sku").eqNullSafe(F.col("tag_sku")))
            .select("barcode", "bin", "shelf_sku", "tag_sku"))


BIN_SKU_MISMATCH_SQL = """
SELECT b.barcode, b.bin, b.sku AS shelf_sku, t.sku AS tag_sku
FROM bin_tags b JOIN erp_tags t ON t.barcode = b.barcode AND t.company = 1
WHERE b.source = 'shelf' AND b.sku IS DISTINCT FROM t.sku
"""


def approx_distinct_tags_per_lot(reads: DataFrame, company: int = OWN_COMPANY,
                                 rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct tags per lot (one pass, no shuffle of barcodes)."""
    return (reads.where(F.col("company") == company)
            .groupBy("lot")
            .agg(F.approx_count_distinct("barcode", rsd).cast("double").alias("est_tags")))


# DuckDB form of the put-away refresh, used as an independent check: it
# builds every combination of lookups and keeps the first per barcode.
# ``{loaded_at}`` is the stamp text of the run.
TAG_QUEUE_REFRESH_SQL = """
WITH c AS (
  SELECT * FROM erp_tags t WHERE company = 1 AND nature = 5 AND status = 3
    AND (NOT EXISTS (SELECT 1 FROM bin_tags b WHERE b.source = 'shelf' AND b.barcode = t.barcode)
         OR EXISTS (SELECT 1 FROM bin_tags b WHERE b.source = 'shelf' AND b.barcode = t.barcode AND b.user_name IS NULL))
    AND (NOT EXISTS (SELECT 1 FROM tag_queue q WHERE q.barcode = t.barcode)
         OR EXISTS (SELECT 1 FROM tag_queue q WHERE q.barcode = t.barcode AND q.tag_status IS NULL))),
p236 AS (SELECT * FROM erp_phase_moves WHERE company = 1 AND phase = 236),
ph AS (
  SELECT prod_order,
         CASE WHEN regexp_full_match(total_pieces, '[0-9]+') THEN coalesce(TRY_CAST(total_pieces AS BIGINT), 0)
              ELSE 0 END AS pieces
  FROM p236
  WHERE prod_order >= (SELECT min(prod_order) FROM
                       (SELECT prod_order FROM p236 ORDER BY prod_order DESC LIMIT 200000))),
ep AS (
  SELECT e.epc_id, r.barcode FROM erp_tag_reads r JOIN erp_epc e ON e.barcode = r.barcode
  WHERE r.company = 1 AND r.txn IN (3500, 501)
    AND (starts_with(r.lot, '22') OR starts_with(r.lot, '23') OR starts_with(r.lot, '24') OR starts_with(r.lot, '25'))),
combos AS (
  SELECT c.barcode, c.nature, c.style_code, c.sku, s.item_name, c.prod_order,
         CASE WHEN s.company = 1 THEN s.color END AS color,
         CASE WHEN s.company = 1 THEN s.size_label END AS size_label,
         coalesce(ph.pieces, 0) AS total_pieces, q.user_name, ep.epc_id
  FROM c LEFT JOIN erp_skus s ON s.sku = c.sku
         LEFT JOIN ph ON ph.prod_order = c.prod_order
         LEFT JOIN tag_queue q ON q.barcode = c.barcode AND q.tag_status IS NULL
         LEFT JOIN ep ON ep.barcode = c.barcode),
firsts AS (
  SELECT *, row_number() OVER (PARTITION BY barcode
                               ORDER BY epc_id NULLS LAST, total_pieces NULLS LAST, user_name NULLS LAST) AS rn
  FROM combos)
SELECT barcode, CAST(nature AS VARCHAR) AS nature, style_code, sku, item_name, prod_order, color, size_label,
       CAST(total_pieces AS BIGINT) AS total_pieces, user_name,
       CASE WHEN user_name IS NOT NULL THEN 'Reposto' ELSE 'Reposição não Iniciada' END AS tag_status,
       CASE WHEN strpos(epc_id, '||') > 0 THEN substr(epc_id, strpos(epc_id, '||') + 2) END AS epc,
       '{loaded_at}' AS loaded_at
FROM firsts WHERE rn = 1
"""

# ``{as_of}`` is the reference time, as 'YYYY-MM-DD HH:MM:SS'.
QUEUE_BACKLOG_AGE_SQL = """
WITH q AS (SELECT CASE WHEN regexp_full_match(loaded_at, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}')
                       THEN try_strptime(loaded_at, '%d/%m/%Y %H:%M') END AS t
           FROM tag_queue WHERE tag_status = 'Reposição não Iniciada'),
a AS (SELECT CASE WHEN t IS NULL THEN 'unknown'
                  WHEN epoch(TIMESTAMP '{as_of}') - epoch(t) < 86400 THEN '0-1d'
                  WHEN epoch(TIMESTAMP '{as_of}') - epoch(t) < 3 * 86400 THEN '1-3d'
                  WHEN epoch(TIMESTAMP '{as_of}') - epoch(t) < 7 * 86400 THEN '3-7d'
                  ELSE '7d+' END AS age_bucket FROM q)
SELECT age_bucket, count(*) AS tags FROM a GROUP BY age_bucket
"""
