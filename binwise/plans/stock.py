"""Shelf stock: pieces per bin and SKU, bin rankings and occupancy reports.

Shelf stock is the ``bin_tags`` rows scanned by put-away (source 'shelf');
rows from stock counts (source 'count') are a separate view of the same bins.
Bins and SKUs are taken exactly as stored: NULL forms its own group, '' and
lower-case codes are distinct values.  Every aggregate here is a plain
``groupBy`` with map-side partial aggregation, so a SKU or bin that holds a
large share of the rows is combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHELF = "shelf"
COUNT = "count"


def shelf_rows(bin_tags: DataFrame) -> DataFrame:
    """Scans of put-away stock (source 'shelf')."""
    return bin_tags.where(F.col("source") == SHELF)


def count_rows(bin_tags: DataFrame) -> DataFrame:
    """Scans of stock counts (source 'count')."""
    return bin_tags.where(F.col("source") == COUNT)


def _real_bin(c: str = "bin"):
    """A bin value that names a place: neither NULL nor ''."""
    return F.when(F.col(c).isNotNull() & (F.col(c) != ""), F.col(c))


def stock_by_bin(bin_tags: DataFrame) -> DataFrame:
    """Pieces per (bin, sku); the balance counts rows whose sku is set."""
    return (shelf_rows(bin_tags)
            .groupBy("bin", "sku")
            .agg(F.count("sku").alias("balance")))


STOCK_BY_BIN_SQL = """
SELECT bin, sku, CAST(count(sku) AS BIGINT) AS balance
FROM bin_tags WHERE source = 'shelf' GROUP BY bin, sku
"""


def rank_bins(stock: DataFrame) -> DataFrame:
    """Rank each SKU's bins fullest first, then by bin text, NULL bin last.

    The window partitions by SKU; the rows are distinct (bin, sku) pairs, so a
    partition holds one SKU's bins, a number bounded by the warehouse's bins.
    """
    w = Window.partitionBy("sku").orderBy(F.col("balance").desc(), F.col("bin").asc_nulls_last())
    return stock.select("sku", "bin", "balance",
                        F.row_number().over(w).cast("int").alias("bin_rank"))


def ranked_bins(bin_tags: DataFrame) -> DataFrame:
    """Shelf stock per (bin, sku) with each SKU's bin ranks."""
    return rank_bins(stock_by_bin(bin_tags))


RANKED_BINS_SQL = """
SELECT sku, bin, balance,
       CAST(row_number() OVER (PARTITION BY sku ORDER BY balance DESC, bin ASC NULLS LAST) AS INTEGER) AS bin_rank
FROM (SELECT bin, sku, CAST(count(sku) AS BIGINT) AS balance
      FROM bin_tags WHERE source = 'shelf' GROUP BY bin, sku)
"""


def bins_per_sku(stock: DataFrame) -> DataFrame:
    """Number of distinct bins (a NULL bin counting as one) of every SKU."""
    return stock.groupBy("sku").agg(F.count(F.lit(1)).cast("int").alias("bin_count"))


def max_bin_depth(bin_tags: DataFrame) -> DataFrame:
    """One row: the most bins any single SKU (NULL SKU included) occupies; 0 if none."""
    return (bins_per_sku(stock_by_bin(bin_tags))
            .agg(F.coalesce(F.max("bin_count"), F.lit(0)).cast("int").alias("max_bin_rank")))


MAX_BIN_DEPTH_SQL = """
SELECT CAST(coalesce(max(n), 0) AS INTEGER) AS max_bin_rank
FROM (SELECT sku, count(*) AS n FROM
      (SELECT DISTINCT bin, sku FROM bin_tags WHERE source = 'shelf') GROUP BY sku)
"""


def bin_lists(ranked: DataFrame) -> DataFrame:
    """One row per SKU with its (bin_rank, bin, balance) entries in rank order."""
    entry = F.struct(F.col("bin_rank"), F.col("bin"), F.col("balance"))
    return ranked.groupBy("sku").agg(F.array_sort(F.collect_list(entry)).alias("bins"))


def sku_bin_map(bin_tags: DataFrame) -> DataFrame:
    """Ranked bins of every SKU as one list per SKU."""
    return bin_lists(ranked_bins(bin_tags))


def stock_by_sku(bin_tags: DataFrame) -> DataFrame:
    """Shelf pieces (rows) and distinct real bins per SKU."""
    return (shelf_rows(bin_tags)
            .groupBy("sku")
            .agg(F.count(F.lit(1)).alias("pieces"),
                 F.count_distinct(_real_bin()).alias("bins")))


STOCK_BY_SKU_SQL = """
SELECT sku, count(*) AS pieces,
       count(DISTINCT CASE WHEN bin <> '' THEN bin END) AS bins
FROM bin_tags WHERE source = 'shelf' GROUP BY sku
"""


def bin_occupancy_by_aisle(bin_tags: DataFrame) -> DataFrame:
    """Bins, pieces and SKUs per aisle, the part of a bin code before its first '-'."""
    return (shelf_rows(bin_tags)
            .where(F.col("bin").contains("-"))
            .withColumn("aisle", F.substring_index("bin", "-", 1))
            .groupBy("aisle")
            .agg(F.count_distinct("bin").alias("bins"),
                 F.count(F.lit(1)).alias("pieces"),
                 F.count_distinct("sku").alias("skus")))


BIN_OCCUPANCY_BY_AISLE_SQL = """
SELECT split_part(bin, '-', 1) AS aisle, count(DISTINCT bin) AS bins,
       count(*) AS pieces, count(DISTINCT sku) AS skus
FROM bin_tags WHERE source = 'shelf' AND contains(bin, '-') GROUP BY 1
"""


def shelved_without_user(bin_tags: DataFrame) -> DataFrame:
    """Shelf scans with no user; they do not stop a tag from being queued again."""
    return shelf_rows(bin_tags).where(F.col("user_name").isNull())


SHELVED_WITHOUT_USER_SQL = """
SELECT * FROM bin_tags WHERE source = 'shelf' AND user_name IS NULL
"""


def shelving_by_user_daily(bin_tags: DataFrame) -> DataFrame:
    """Put-away work per user and calendar day of the scan."""
    return (shelf_rows(bin_tags)
            .withColumn("scan_day", F.to_date("scanned_at"))
            .groupBy("user_name", "scan_day")
            .agg(F.count(F.lit(1)).alias("pieces"),
                 F.count_distinct("barcode").alias("tags"),
                 F.count_distinct(_real_bin()).alias("bins")))


SHELVING_BY_USER_DAILY_SQL = """
SELECT user_name, CAST(scanned_at AS DATE) AS scan_day, count(*) AS pieces,
       count(DISTINCT barcode) AS tags,
       count(DISTINCT CASE WHEN bin <> '' THEN bin END) AS bins
FROM bin_tags WHERE source = 'shelf' GROUP BY 1, 2
"""


def tags_in_two_bins(bin_tags: DataFrame) -> DataFrame:
    """Pieces whose shelf rows name two or more distinct bins."""
    per_tag = (shelf_rows(bin_tags)
               .where(F.col("bin").isNotNull())
               .select("barcode", "bin").distinct()
               .groupBy("barcode")
               .agg(F.count(F.lit(1)).alias("bin_count"),
                    F.array_sort(F.collect_list("bin")).alias("bins")))
    return per_tag.where(F.col("bin_count") >= 2)


TAGS_IN_TWO_BINS_SQL = """
SELECT barcode, count(DISTINCT bin) AS bin_count, list_sort(list(DISTINCT bin)) AS bins
FROM bin_tags WHERE source = 'shelf' AND bin IS NOT NULL
GROUP BY barcode HAVING count(DISTINCT bin) >= 2
"""


def inventory_vs_shelf(bin_tags: DataFrame) -> DataFrame:
    """Per counted bin: pieces on record, pieces counted, missing and extra.

    Two aggregation levels: first one row per (bin, barcode) saying where the
    piece was seen, then one row per bin.  No per-bin list is ever built.
    """
    seen = (bin_tags
            .where(F.col("bin").isNotNull() & F.col("source").isin(SHELF, COUNT))
            .groupBy("bin", "barcode")
            .agg(F.max(F.col("source") == SHELF).alias("on_shelf"),
                 F.max(F.col("source") == COUNT).alias("counted")))
    per_bin = seen.groupBy("bin").agg(
        F.count_if("on_shelf").alias("shelf_pieces"),
        F.count_if("counted").alias("counted_pieces"),
        F.count_if(F.col("on_shelf") & ~F.col("counted")).alias("missing"),
        F.count_if(F.col("counted") & ~F.col("on_shelf")).alias("extra"))
    return per_bin.where(F.col("counted_pieces") > 0)


INVENTORY_VS_SHELF_SQL = """
WITH seen AS (
  SELECT bin, barcode, bool_or(source = 'shelf') AS on_shelf, bool_or(source = 'count') AS counted
  FROM bin_tags WHERE bin IS NOT NULL AND source IN ('shelf', 'count') GROUP BY bin, barcode)
SELECT bin, count(*) FILTER (WHERE on_shelf) AS shelf_pieces,
       count(*) FILTER (WHERE counted) AS counted_pieces,
       count(*) FILTER (WHERE on_shelf AND NOT counted) AS missing,
       count(*) FILTER (WHERE counted AND NOT on_shelf) AS extra
FROM seen GROUP BY bin HAVING count(*) FILTER (WHERE counted) > 0
"""


def approx_bin_balance_quantiles(bin_tags: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of the per-(bin, sku) balances.

    ``percentile_approx`` keeps a mergeable sketch per partition, so the
    estimate needs one pass and no sort; with ``accuracy`` 10000 the rank
    error is at most N/10000.
    """
    q = F.percentile_approx("balance", [0.5, 0.9, 0.99], accuracy)
    return (stock_by_bin(bin_tags)
            .agg(q.alias("q"))
            .select(*[F.col("q")[i].cast("bigint").alias(n)
                      for i, n in enumerate(["q50", "q90", "q99"])]))


def main_bins(bin_tags: DataFrame) -> DataFrame:
    """Each SKU's fullest real bin (neither NULL nor ''), ties broken by bin text.

    The window runs over distinct (bin, sku) pairs, so one SKU's partition
    holds at most its bins.
    """
    real = stock_by_bin(bin_tags).where(F.col("bin").isNotNull() & (F.col("bin") != "")
                                        & F.col("sku").isNotNull())
    w = Window.partitionBy("sku").orderBy(F.col("balance").desc(), F.col("bin").asc())
    return (real.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1)
            .select("sku", F.col("bin").alias("suggested_bin"), F.col("balance").alias("bin_balance")))


def put_away_bin_suggestion(tag_queue: DataFrame, bin_tags: DataFrame) -> DataFrame:
    """Where each not-yet-started queued piece should go: its SKU's fullest bin.

    Shelving a piece where its SKU already has the most pieces keeps SKUs
    together.  Pieces of SKUs with no shelf stock get NULL.
    """
    waiting = tag_queue.where(F.col("tag_status") == "Reposição não Iniciada").select("barcode", "sku")
    return waiting.join(main_bins(bin_tags), "sku", "left").select(
        "barcode", "sku", "suggested_bin", "bin_balance")


PUT_AWAY_BIN_SUGGESTION_SQL = """
WITH s AS (SELECT bin, sku, count(sku) AS balance FROM bin_tags
           WHERE source = 'shelf' AND bin IS NOT NULL AND bin <> '' AND sku IS NOT NULL GROUP BY bin, sku),
m AS (SELECT sku, bin AS suggested_bin, balance AS bin_balance FROM
      (SELECT *, row_number() OVER (PARTITION BY sku ORDER BY balance DESC, bin) AS rn FROM s) WHERE rn = 1)
SELECT q.barcode, q.sku, m.suggested_bin, CAST(m.bin_balance AS BIGINT) AS bin_balance
FROM tag_queue q LEFT JOIN m ON m.sku = q.sku WHERE q.tag_status = 'Reposição não Iniciada'
"""
