"""Single pieces: where each one is, how far it has come, and a clean put-away queue.

A piece is known by its barcode.  Reads, queue rows and scans of a piece are reduced
to one row a barcode before they meet its tag, so repeated rows never repeat a piece.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from binwise.functions.columns import parse_stamp, queue_status
from binwise.plans.stock import COUNT, SHELF, shelf_rows
from binwise.plans.tags import FINISHING_TXNS, OWN_COMPANY, TAG_QUEUE_COLUMNS


def _own_tags(erp_tags: DataFrame, *columns: str) -> DataFrame:
    """One row for each of the company's barcodes; the first in column order if a tag is repeated."""
    tag = F.min(F.struct(*columns)).alias("tag")
    return erp_tags.where(F.col("company") == OWN_COMPANY).groupBy("barcode").agg(tag).select("barcode", "tag.*")


def _latest(rows: DataFrame, value: str, also: dict[str, Column] | None = None) -> DataFrame:
    """Per barcode the filled ``value`` scanned last (the smallest of several) and its time.

    ``also`` names further aggregates, which must give the same when applied twice.
    """
    also = also or {}
    seen = rows.groupBy("barcode", "scanned_at").agg(F.min(value).alias(value), *[a.alias(c) for c, a in also.items()])
    at = F.when(F.col(value).isNotNull(), F.col("scanned_at"))
    # Values without any time are ordered by themselves.
    return seen.groupBy("barcode").agg(F.coalesce(F.max_by(value, at), F.min(value)).alias(value),
                                       F.max(at).alias("last_seen_at"), *[a.alias(c) for c, a in also.items()])


def piece_trace(erp_tags: DataFrame, reads: DataFrame, tag_queue: DataFrame, bin_tags: DataFrame) -> DataFrame:
    """Every piece of the company with the time of each step and the stage it has reached."""
    read = (reads.where((F.col("company") == OWN_COMPANY) & F.col("txn").isin(*FINISHING_TXNS))
            .groupBy("barcode").agg(F.min("read_at").alias("first_read_at"), F.lit(True).alias("is_read")))
    queued = tag_queue.groupBy("barcode").agg(F.min(parse_stamp("loaded_at")).alias("queued_at"),
                                              F.lit(True).alias("is_queued"))
    of = lambda source: F.when(F.col("source") == source, F.col("scanned_at"))
    stored = bin_tags.groupBy("barcode").agg(F.min(of(SHELF)).alias("shelved_at"), F.max(of(COUNT)).alias("counted_at"),
                                             F.lit(True).alias("is_stored"))
    stage = (F.when(F.col("is_stored"), "stored").when(F.col("is_queued"), "queued")
             .when(F.col("is_read"), "read").otherwise("tagged"))
    return (_own_tags(erp_tags, "tagged_at", "sku", "prod_order")
            .join(read, "barcode", "left").join(queued, "barcode", "left").join(stored, "barcode", "left")
            .select("barcode", "sku", "prod_order", "tagged_at", "first_read_at", "queued_at", "shelved_at",
                    "counted_at", stage.alias("stage")))


PIECE_TRACE_SQL = """
WITH r AS (SELECT barcode, min(read_at) AS first_read_at FROM erp_tag_reads
           WHERE company = 1 AND txn IN (3500, 501) GROUP BY barcode),
q AS (SELECT barcode, min(try_strptime(loaded_at, '%d/%m/%Y %H:%M')) AS queued_at FROM tag_queue GROUP BY barcode),
b AS (SELECT barcode, min(scanned_at) FILTER (source = 'shelf') AS shelved_at,
             max(scanned_at) FILTER (source = 'count') AS counted_at FROM bin_tags GROUP BY barcode)
SELECT DISTINCT t.barcode, t.sku, t.prod_order, t.tagged_at, r.first_read_at, q.queued_at, b.shelved_at, b.counted_at,
       CASE WHEN b.barcode IS NOT NULL THEN 'stored' WHEN q.barcode IS NOT NULL THEN 'queued'
            WHEN r.barcode IS NOT NULL THEN 'read' ELSE 'tagged' END AS stage
FROM erp_tags t LEFT JOIN r ON r.barcode = t.barcode LEFT JOIN q ON q.barcode = t.barcode
LEFT JOIN b ON b.barcode = t.barcode WHERE t.company = 1
"""


def piece_locations(bin_tags: DataFrame, erp_tags: DataFrame) -> DataFrame:
    """One row a scanned piece, in the bin where it was last seen by put-away or a stock count."""
    scans = bin_tags.select("barcode", "scanned_at", "sku", F.when(F.col("bin") != "", F.col("bin")).alias("bin"))
    places = _latest(scans, "bin", {"sku": F.min("sku")})
    tags = _own_tags(erp_tags, "sku").select("barcode", F.col("sku").alias("tag_sku"), F.lit(True).alias("tagged"))
    return places.join(tags, "barcode", "left").select(
        "barcode", F.when(F.col("tagged"), F.col("tag_sku")).otherwise(F.col("sku")).alias("sku"), "bin", "last_seen_at")


PIECE_LOCATIONS_SQL = """
WITH seen AS (SELECT barcode, bin, scanned_at, row_number() OVER (PARTITION BY barcode ORDER BY scanned_at DESC, bin) AS n
              FROM bin_tags WHERE bin <> ''),
p AS (SELECT barcode, min(sku) AS sku FROM bin_tags GROUP BY barcode),
t AS (SELECT barcode, min(sku) AS sku FROM erp_tags WHERE company = 1 GROUP BY barcode)
SELECT p.barcode, CASE WHEN t.barcode IS NOT NULL THEN t.sku ELSE p.sku END AS sku, s.bin, s.scanned_at AS last_seen_at
FROM p LEFT JOIN t ON t.barcode = p.barcode LEFT JOIN seen s ON s.barcode = p.barcode AND s.n = 1
"""


def tag_queue_repair(tag_queue: DataFrame, bin_tags: DataFrame) -> DataFrame:
    """The put-away queue with one row a tag, its first, marked as shelved where a user shelved it.

    Every row has a status afterwards, so refreshes don't add its tag again.
    """
    parsed = parse_stamp("loaded_at")
    # Stamps that can't be read come last, missing ones after them.
    first = F.struct(parsed.isNull(), parsed, F.col("loaded_at").isNull(), F.col("loaded_at"))
    kept = [c for c in TAG_QUEUE_COLUMNS if c not in ("barcode", "user_name", "tag_status")]
    rows = tag_queue.groupBy("barcode").agg(F.min_by(F.struct(*kept), first).alias("row"),
                                            F.min("user_name").alias("queue_user"))
    shelved = _latest(shelf_rows(bin_tags), "user_name").select("barcode", F.col("user_name").alias("shelf_user"))
    user = F.coalesce("shelf_user", "queue_user")
    return (rows.join(shelved, "barcode", "left")
            .select("barcode", "row.*", user.alias("user_name"), queue_status(user).alias("tag_status"))
            .select(*TAG_QUEUE_COLUMNS))
