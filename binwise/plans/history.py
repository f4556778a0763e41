"""What the scans tell about the past: stays in bins, waiting times and work sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from binwise.functions.columns import parse_stamp
from binwise.operators.scan import segmented_scan
from binwise.plans.stock import shelf_rows
from binwise.session import checkpoint_root


def _hours(start, end):
    """Hours from one time to the other, with their fraction."""
    return F.timestamp_diff("MICROSECOND", start, end) / 3.6e9


def bin_history(bin_tags: DataFrame) -> DataFrame:
    """Every stay of a piece in a bin, with the pieces in that bin when it began.

    A piece stays in a bin until it is scanned in another one.  How full a bin was comes
    from one sweep over its entries and exits, which is spread over tasks for a busy bin.
    """
    checkpoint_root(bin_tags.sparkSession)
    scans = (bin_tags.where(F.col("bin").isNotNull() & (F.col("bin") != ""))
             .groupBy("barcode", F.col("scanned_at").alias("entered_at")).agg(F.min("bin").alias("bin")))
    moves = Window.partitionBy("barcode").orderBy("entered_at")
    stays = (scans.withColumn("before", F.lag("bin").over(moves)).where("before is null or before != bin").drop("before")
             .withColumn("left_at", F.lead("entered_at").over(moves)).checkpoint())
    events = (stays.select("bin", F.col("entered_at").alias("at"), F.lit(1).alias("change"))
              .unionByName(stays.where("left_at is not null").select("bin", F.col("left_at").alias("at"), F.lit(-1).alias("change")))
              .groupBy("bin", "at").agg(F.sum("change").alias("change")))
    filled = segmented_scan(events, "bin", [F.col("at")], sums={"pieces_then": "change"}, fills={})
    return (stays.join(filled.select("bin", F.col("at").alias("entered_at"), "pieces_then"), ["bin", "entered_at"])
            .select("barcode", "bin", "entered_at", "left_at", "pieces_then"))


BIN_HISTORY_SQL = """
WITH s AS (SELECT barcode, scanned_at, min(bin) AS bin FROM bin_tags WHERE bin <> '' GROUP BY barcode, scanned_at),
m AS (SELECT *, lag(bin) OVER (PARTITION BY barcode ORDER BY scanned_at) AS before FROM s),
t AS (SELECT barcode, bin, scanned_at AS entered_at, lead(scanned_at) OVER (PARTITION BY barcode ORDER BY scanned_at) AS left_at
      FROM m WHERE before IS DISTINCT FROM bin),
e AS (SELECT bin, entered_at AS moment, 1 AS change FROM t UNION ALL SELECT bin, left_at, -1 FROM t WHERE left_at IS NOT NULL),
f AS (SELECT DISTINCT bin, moment, sum(change) OVER (PARTITION BY bin ORDER BY moment) AS pieces FROM e)
SELECT barcode, t.bin, entered_at, left_at, CAST(pieces AS BIGINT) AS pieces_then
FROM t JOIN f ON f.bin = t.bin AND f.moment = t.entered_at
"""


def put_away_survival(tag_queue: DataFrame, bin_tags: DataFrame, as_of: str | None = None) -> DataFrame:
    """The share of queued pieces that still wait to be shelved after each number of hours.

    This is the product-limit estimate: pieces that are not shelved yet, or that turned
    up in a stock count first, count for as long as they were seen waiting.  Rows after
    ``as_of`` (by default the latest time in the tables) are ignored.
    """
    stamps = tag_queue.select("barcode", parse_stamp("loaded_at").alias("at"))
    limit = (F.lit(as_of).cast("timestamp_ntz") if as_of else
             F.lit(stamps.select("at").unionByName(bin_tags.select(F.col("scanned_at").alias("at"))).agg(F.max("at").cast("string"))
                   .first()[0]).cast("timestamp_ntz"))
    queued = stamps.where(F.col("at") <= limit).groupBy("barcode").agg(F.min("at").alias("began"))
    found = (bin_tags.where(F.col("scanned_at") <= limit).groupBy("barcode")
             .agg(F.min("scanned_at").alias("found"), F.min(F.when(F.col("source") == "shelf", F.col("scanned_at"))).alias("shelved")))
    waits = (queued.join(found, "barcode", "left")
             .select(_hours("began", F.coalesce("found", limit)).alias("hours"),
                     F.coalesce(F.col("shelved") == F.col("found"), F.lit(False)).cast("long").alias("shelved"))
             .where("hours >= 0"))
    hours = (waits.groupBy(F.floor("hours").alias("wait_hours"))
             .agg(F.count("*").alias("ended"), F.sum("shelved").alias("shelved")))
    # From here on there is one row an hour of waiting, however many pieces there are.
    later = Window.orderBy(F.desc("wait_hours"))
    steps = hours.withColumn("at_risk", F.sum("ended").over(later)).where("shelved > 0")
    still = F.product(1 - F.col("shelved") / F.col("at_risk")).over(Window.orderBy("wait_hours"))
    return steps.select("wait_hours", "at_risk", "shelved", still.alias("still_waiting"))


PUT_AWAY_SURVIVAL_SQL = """
WITH q AS (SELECT barcode, try_strptime(loaded_at, '%d/%m/%Y %H:%M') AS moment FROM tag_queue),
x AS (SELECT greatest((SELECT max(moment) FROM q), (SELECT max(scanned_at) FROM bin_tags)) AS as_of),
b AS (SELECT barcode, min(scanned_at) AS found, min(scanned_at) FILTER (source = 'shelf') AS shelved FROM bin_tags GROUP BY barcode),
w AS (SELECT min(moment) AS began, coalesce(any_value(found), (SELECT as_of FROM x)) AS ended, coalesce(any_value(found) = any_value(shelved), false) AS done
      FROM q LEFT JOIN b ON b.barcode = q.barcode WHERE moment IS NOT NULL GROUP BY q.barcode),
h AS (SELECT floor((epoch_us(ended) - epoch_us(began)) / 3.6e9) AS wait_hours, count(*) AS n, count(*) FILTER (done) AS shelved FROM w WHERE ended >= began GROUP BY ALL),
r AS (SELECT *, sum(n) OVER (ORDER BY wait_hours DESC) AS at_risk FROM h)
SELECT CAST(wait_hours AS BIGINT) AS wait_hours, CAST(at_risk AS BIGINT) AS at_risk, shelved,
       (SELECT product(1 - e.shelved / e.at_risk) FROM r e WHERE e.wait_hours <= r.wait_hours) AS still_waiting
FROM r WHERE shelved > 0
"""


def shelving_sessions(bin_tags: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Put-away work in sessions: a user's scans with no more than ``gap_minutes`` between them."""
    sessions = (shelf_rows(bin_tags).where(F.col("user_name").isNotNull())
                .groupBy("user_name", F.session_window("scanned_at", f"{gap_minutes} minutes").alias("session"))
                .agg(F.min("scanned_at").alias("started_at"), F.max("scanned_at").alias("ended_at"),
                     F.count_distinct("barcode").alias("pieces")))
    before = F.lag("ended_at").over(Window.partitionBy("user_name").orderBy("started_at"))
    return sessions.select("user_name", "started_at", "ended_at", "pieces",
                           F.when(F.col("ended_at") > F.col("started_at"), F.col("pieces") / _hours("started_at", "ended_at")).alias("pieces_per_hour"),
                           (_hours(before, "started_at") * 60).alias("idle_minutes"))


SHELVING_SESSIONS_SQL = """
WITH s AS (SELECT user_name, barcode, scanned_at, lag(scanned_at) OVER (PARTITION BY user_name ORDER BY scanned_at) AS before
           FROM bin_tags WHERE source = 'shelf' AND user_name IS NOT NULL),
n AS (SELECT *, count(*) FILTER (before IS NULL OR scanned_at - before > INTERVAL 30 MINUTE)
                OVER (PARTITION BY user_name ORDER BY scanned_at) AS session FROM s),
g AS (SELECT user_name, min(scanned_at) AS started_at, max(scanned_at) AS ended_at, count(DISTINCT barcode) AS pieces
      FROM n GROUP BY user_name, session)
SELECT user_name, started_at, ended_at, pieces, pieces / nullif((epoch_us(ended_at) - epoch_us(started_at)) / 3.6e9, 0) AS pieces_per_hour,
       (epoch_us(started_at) - epoch_us(lag(ended_at) OVER (PARTITION BY user_name ORDER BY started_at))) / 3.6e9 * 60 AS idle_minutes FROM g
"""
