"""Planning work on the floor: what to shelve first and which orders to pick together."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from binwise.functions.columns import STATUS_NOT_STARTED
from binwise.operators.scan import segmented_scan
from binwise.plans.allocation import with_positions
from binwise.plans.stock import stock_by_bin
from binwise.session import checkpoint_root

#: A bin code with an aisle, a rack and a shelf.
BIN_CODE = r"^([A-Za-z])-([0-9]{2})-[0-9]{2}$"
#: Places for which all walks are compared, and for which walks are improved by turning parts of them around.
COMPARED_PLACES, IMPROVED_PLACES = 9, 200


def put_away_for_orders(tag_queue: DataFrame, bin_tags: DataFrame, demand: DataFrame) -> DataFrame:
    """Waiting pieces that queued orders lack, each with the order line it serves.

    The open lines of a SKU cover consecutive stretches of its running need.  Stock on
    the shelves serves the beginning; waiting pieces, by barcode, take the places after
    it.  A piece serves the line in whose stretch its place lies.
    """
    waiting = (tag_queue.where(F.col("tag_status") == STATUS_NOT_STARTED)
               .groupBy("barcode").agg(F.min("sku").alias("sku")).where(F.col("sku").isNotNull())
               .join(bin_tags.select("barcode"), "barcode", "left_anti"))
    stock = (stock_by_bin(bin_tags).where(F.col("bin") != "").groupBy("sku").agg(F.sum("balance").alias("stock")))
    pieces = (segmented_scan(waiting, "sku", [F.col("barcode")], sums={}, fills={}, position="n")
              .join(stock, "sku", "left")
              .select("sku", (F.coalesce("stock", F.lit(0)) + F.col("n") - 1).alias("point"), "barcode"))
    lines = (with_positions(demand.where(F.col("sku").isNotNull()))
             .select("sku", (F.col("running_need") - F.col("need")).alias("point"),
                     F.struct("order_id", "created_on", "running_need").alias("begun")))
    served = segmented_scan(lines.unionByName(pieces, allowMissingColumns=True), "sku",
                            [F.col("point"), F.col("barcode").asc_nulls_first()], sums={}, fills={"line": "begun"})
    return (served.where(F.col("barcode").isNotNull() & (F.col("point") < F.col("line.running_need")))
            .select("barcode", "sku", "line.order_id", "line.created_on"))


PUT_AWAY_FOR_ORDERS_SQL = """
WITH d AS (SELECT l.order_id, l.sku, q.created_on, l.need,
                  sum(l.need) OVER (PARTITION BY l.sku ORDER BY q.created_on, l.order_id, l.need
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS l_end
           FROM order_lines l JOIN pick_queue q ON l.order_id = q.order_id WHERE l.need > 0),
s AS (SELECT sku, count(*) AS stock FROM bin_tags WHERE source = 'shelf' AND bin <> '' GROUP BY sku),
w AS (SELECT barcode, min(sku) AS sku FROM tag_queue t WHERE tag_status = 'Reposição não Iniciada'
        AND NOT EXISTS (SELECT 1 FROM bin_tags b WHERE b.barcode = t.barcode) GROUP BY barcode),
p AS (SELECT w.barcode, w.sku, coalesce(stock, 0) + row_number() OVER (PARTITION BY w.sku ORDER BY barcode) AS place
      FROM w LEFT JOIN s ON s.sku = w.sku)
SELECT p.barcode, p.sku, d.order_id, d.created_on
FROM p JOIN d ON d.sku = p.sku AND p.place > d.l_end - d.need AND p.place <= d.l_end
"""


def fill_batches(orders: DataFrame, by: list[Column], max_pieces: int) -> DataFrame:
    """``orders`` (order_id, pieces) with a batch_id, put into batches one after the other in the order ``by``.

    An order joins the current batch if it fits, else it opens the next one.  What a
    range of orders does depends only on how full the batch is that it begins with.  So
    every range first tells, for each filling, the filling it leaves and the batches it
    opens; these rows, one a range, give the true beginnings, and all ranges are filled
    at the same time.
    """
    checkpoint_root(orders.sparkSession)
    ranges = (orders.repartitionByRange(*by).sortWithinPartitions(*by)
              .select("order_id", "pieces", F.spark_partition_id().alias("part")).checkpoint())

    def outcomes(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, filling, opened = None, np.arange(max_pieces + 1), np.zeros(max_pieces + 1, np.int64)
        for some in rows:
            for part, pieces in zip(some["part"], some["pieces"].clip(upper=max_pieces)):
                fits = filling + pieces <= max_pieces
                filling, opened = np.where(fits, filling + pieces, pieces), opened + ~fits
        if part is not None:
            yield pd.DataFrame({"part": [part], "filling": [filling], "opened": [opened]})

    begin, filling, batch = {}, max_pieces, 0  # a full batch before the first order
    found = ranges.mapInPandas(outcomes, "part int, filling array<long>, opened array<long>").collect()
    for r in sorted(found, key=lambda r: r["part"]):
        begin[r["part"]] = filling, batch
        filling, batch = r["filling"][filling], batch + r["opened"][filling]

    def fill(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filling = None
        for some in rows:
            ids = []
            for part, pieces in zip(some["part"], some["pieces"]):
                if filling is None:
                    filling, batch = begin[part]
                if filling + pieces <= max_pieces:
                    filling += pieces
                else:
                    filling, batch = min(pieces, max_pieces), batch + 1
                ids.append(batch)
            yield pd.DataFrame({"order_id": some["order_id"], "batch_id": ids, "pieces": some["pieces"]})

    return ranges.mapInPandas(fill, "order_id string, batch_id long, pieces long")


def pick_batches(pick_list: DataFrame, pick_queue: DataFrame, max_pieces: int = 50) -> DataFrame:
    """Orders in batches of up to ``max_pieces`` pieces that share bins.

    ``pick_list`` has a row (order_id, bin, pieces) for each bin an order is picked from.
    Orders are put side by side by the bins they need, those that most orders need first,
    and filled into batches.  The same is done oldest order first; the arrangement with
    fewer visits to bins is returned.
    """
    checkpoint_root(pick_list.sparkSession)
    taken = pick_list.select("order_id", "bin", "pieces").checkpoint()
    wanted = taken.groupBy("bin").agg(F.count("*").alias("orders"))
    first = pick_queue.groupBy("order_id").agg(F.min("created_on").alias("created_on"))
    orders = (taken.join(wanted, "bin").groupBy("order_id")
              .agg(F.sum("pieces").alias("pieces"),
                   F.array_sort(F.collect_list(F.struct((-F.col("orders")).alias("orders"), "bin"))).alias("bins"))
              .join(first, "order_id", "left").checkpoint())
    plans = [fill_batches(orders, [F.col(c), F.col("order_id")], max_pieces).checkpoint() for c in ("created_on", "bins")]
    visits = [p.join(taken.select("order_id", "bin"), "order_id").select("batch_id", "bin").distinct().count() for p in plans]
    return plans[visits.index(min(visits))].select("order_id", "batch_id", "pieces")


def walking_distances(aisle: np.ndarray, rack: np.ndarray, end: int) -> np.ndarray:
    """Distances between places of a warehouse whose aisles meet at rack 0 and at ``end``."""
    both = rack[:, None] + rack[None, :]
    across = np.abs(aisle[:, None] - aisle[None, :])
    return np.where(across == 0, np.abs(rack[:, None] - rack[None, :]), across + np.minimum(both, 2 * end - both))


def _shortest_walk(distance: np.ndarray) -> list[int]:
    """The shortest walk through all places, from the shortest ones through each subset of them."""
    n = len(distance)
    best, last = np.full((1 << n, n), np.inf), np.zeros((1 << n, n), int)
    best[1 << np.arange(n), np.arange(n)] = 0
    for places in range(1, 1 << n):
        for j in range(n):
            if places >> j & 1 and places != 1 << j:
                ways = best[places ^ 1 << j] + distance[:, j]
                last[places, j] = ways.argmin()
                best[places, j] = ways[last[places, j]]
    places = (1 << n) - 1
    walk = [int(best[places].argmin())]
    while places != 1 << walk[-1]:
        places, before = places ^ 1 << walk[-1], int(last[places, walk[-1]])
        walk.append(before)
    return walk


def _improved_walk(distance: np.ndarray, walk: np.ndarray) -> np.ndarray:
    """``walk`` with parts of it turned around as long as that makes it shorter."""
    # A place at no distance from any other stands before the first and behind the last one.
    padded = np.pad(distance, (0, 1))
    outside = len(distance)
    while True:
        a, b = np.append(outside, walk[:-1]), np.append(walk[1:], outside)
        # Turning the part from i to j around joins the place before i with j, and i with the place behind j.
        gain = (padded[a, walk][:, None] + padded[walk, b][None, :]
                - padded[a[:, None], walk[None, :]] - padded[walk[:, None], b[None, :]])
        i, j = np.unravel_index(np.triu(gain, 1).argmax(), gain.shape)
        if i >= j or gain[i, j] <= 0:
            return walk
        walk = np.concatenate((walk[:i], walk[i:j + 1][::-1], walk[j + 1:]))


def walk_through(bins: list[str], end: int) -> list[str]:
    """``bins`` in walking order; those without a place in an aisle come last.

    Up to COMPARED_PLACES places give the shortest walk.  More are walked by code, or up
    one aisle and down the next if that is shorter, and improved from there.
    """
    places: dict[tuple[int, int], list[str]] = {}
    others = []
    for code in sorted(bins, key=lambda b: (b.upper(), b)):
        found = re.match(BIN_CODE, code)
        if found:
            places.setdefault((ord(found[1].upper()), int(found[2])), []).append(code)
        else:
            others.append(code)
    if not places:
        return others
    keys = sorted(places)
    aisle, rack = np.array(keys).T
    distance = walking_distances(aisle, rack, end)
    if len(keys) <= COMPARED_PLACES:
        walk = _shortest_walk(distance)
    else:
        turn = np.unique(aisle, return_inverse=True)[1] % 2
        plans = [np.arange(len(keys)), np.lexsort((np.where(turn, -rack, rack), aisle))]
        if len(keys) <= IMPROVED_PLACES:
            plans = [_improved_walk(distance, p) for p in plans]
        walk = min(plans, key=lambda p: distance[p[:-1], p[1:]].sum())
    return [code for i in walk for code in places[keys[i]]] + others


def pick_route(pick_list: DataFrame, batches: DataFrame) -> DataFrame:
    """The rows of ``pick_list`` with their batch and the stop at which the picker collects them.

    Stops number the bins of a batch in walking order; orders that share a bin share its
    stop.  Each batch is one task's work, and its places are at most those of the warehouse.
    """
    checkpoint_root(pick_list.sparkSession)
    taken = pick_list.select("order_id", "bin", "pieces").join(batches.select("order_id", "batch_id"), "order_id").checkpoint()
    racks = F.regexp_extract("bin", BIN_CODE, 2)
    end = int(taken.agg(F.max(F.when(racks != "", racks.cast("int")))).first()[0] or 0) + 1

    def number(batch: pd.DataFrame) -> pd.DataFrame:
        walk = walk_through(batch["bin"].tolist(), end)
        return pd.DataFrame({"batch_id": batch["batch_id"].iloc[0], "bin": walk, "stop": range(1, len(walk) + 1)})

    stops = taken.select("batch_id", "bin").distinct().groupBy("batch_id").applyInPandas(number, "batch_id long, bin string, stop int")
    return taken.join(stops, ["batch_id", "bin"]).select("order_id", "bin", "pieces", "batch_id", "stop")
