"""What customers order: SKUs that sell together and the demand to expect.

Both read all suggestion lines of the company, whatever became of the order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from binwise.functions.columns import calendar_day
from binwise.plans.orders import own
from binwise.session import checkpoint_root

#: Days after which an order counts half in the forecast.
HALF_LIFE = 180
#: SKUs of one order that a task pairs with each other at once.
BLOCK_SKUS = 1000
#: Weights are whole numbers of this fraction, so sums don't depend on the order of rows.
WEIGHT_STEPS = 1_000_000


def sku_affinity(sugg_lines: DataFrame, min_orders: int = 5, block: int = BLOCK_SKUS) -> DataFrame:
    """Pairs of SKUs that ``min_orders`` or more orders hold together, and their lift.

    SKUs in fewer orders than that are left out before any pairs are built, and pairs are
    counted where they arise.  The SKUs of a long order are dealt into blocks, each pair
    of which is a group of its own, so that no order has to be paired in one task.
    """
    checkpoint_root(sugg_lines.sparkSession)
    lines = own(sugg_lines).where(F.col("order_id").isNotNull())
    orders = lines.agg(F.count_distinct("order_id")).first()[0]
    held = lines.where(F.col("sku").isNotNull()).select("order_id", "sku").distinct().checkpoint()
    sold = held.groupBy("sku").agg(F.count("*").alias("n")).where(F.col("n") >= min_orders)
    held = held.join(sold, "sku")
    blocks = held.groupBy("order_id").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    dealt = held.join(blocks, "order_id").withColumn("own", F.pmod(F.xxhash64("sku"), F.col("blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    a = dealt.select("order_id", F.col("own").alias("i"), other.alias("j"), F.col("sku").alias("sku_a"), F.col("n").alias("n_a"))
    b = dealt.select("order_id", other.alias("i"), F.col("own").alias("j"), F.col("sku").alias("sku_b"), F.col("n").alias("n_b"))
    together = (a.join(b, ["order_id", "i", "j"]).where("sku_a < sku_b").groupBy("sku_a", "sku_b")
                .agg(F.count("*").alias("orders_together"), F.max("n_a").alias("n_a"), F.max("n_b").alias("n_b"))
                .where(F.col("orders_together") >= min_orders))
    lift = F.col("orders_together").cast("double") * orders / (F.col("n_a").cast("double") * F.col("n_b"))
    return together.select("sku_a", "sku_b", "orders_together", lift.alias("lift"))


SKU_AFFINITY_SQL = """
WITH l AS (SELECT DISTINCT order_id, sku FROM erp_suggestion_lines WHERE company = 1),
n AS (SELECT sku, count(DISTINCT order_id) AS n FROM l GROUP BY sku)
SELECT a.sku AS sku_a, b.sku AS sku_b, count(*) AS orders_together,
       count(*) * CAST((SELECT count(DISTINCT order_id) FROM l) AS DOUBLE) / (any_value(na.n) * any_value(nb.n)) AS lift
FROM l a JOIN l b ON a.order_id = b.order_id AND a.sku < b.sku
JOIN n na ON na.sku = a.sku JOIN n nb ON nb.sku = b.sku
GROUP BY a.sku, b.sku HAVING count(*) >= 5
"""


def sku_demand_forecast(sugg_lines: DataFrame, sugg: DataFrame, as_of, days: int = 28,
                        half_life: int = HALF_LIFE) -> DataFrame:
    """Expected demand of every SKU over the ``days`` after ``as_of``.

    The mean demand a day since the first order, in which older days count less: a SKU
    sells too rarely for its last few weeks to tell more than chance.
    """
    placed = own(sugg).groupBy("order_id").agg(F.min("created_on").alias("day"))
    until = calendar_day(as_of)
    demand = (own(sugg_lines).where(F.col("sku").isNotNull()).join(placed.where(F.col("day") <= until), "order_id")
              .withColumn("age", F.datediff(until, "day")))
    oldest = demand.agg(F.max("age")).first()[0] or 0
    weight = lambda age: round(0.5 ** (age / half_life) * WEIGHT_STEPS)
    span = sum(map(weight, range(oldest + 1)))
    steps = F.round(F.pow(F.lit(0.5), F.col("age") / half_life) * WEIGHT_STEPS).cast("long")
    expected = F.sum(F.col("qty_suggested") * steps).cast("double") * days / span
    return demand.groupBy("sku").agg(F.greatest(F.coalesce(expected, F.lit(0.0)), F.lit(0.0)).alias("forecast_qty"))


#: Weeks that a level of demand lasts at least.
LEVEL_WEEKS = 4


def change_points(series: np.ndarray, shortest: int = LEVEL_WEEKS) -> list[int]:
    """Where ``series`` moves to a new level, as indexes of the levels' first values.

    The levels, each of ``shortest`` values or more, have the least sum of squared
    deviations from their means plus 3 v ln(n) for each cut, where v is half the mean
    squared difference between neighbours.  Of equal sums fewer cuts win, then earlier ones.
    """
    n = len(series)
    if n < 2 * shortest:
        return []
    penalty = 3 * np.mean(np.diff(series) ** 2) / 2 * np.log(n)
    sums, squares = (np.concatenate(([0.0], np.cumsum(x))) for x in (series, series ** 2.0))
    # For each beginning of a last part of the series: the least sum, its cuts, and the next level's beginning.
    best, cuts, following = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.full(n + 1, n)
    best[n] = 0
    for start in range(n - shortest, -1, -1):
        ends = np.arange(start + shortest, n + 1)
        spread = squares[ends] - squares[start] - (sums[ends] - sums[start]) ** 2 / (ends - start)
        total = np.maximum(spread, 0) + best[ends] + np.where(ends < n, penalty, 0)
        number = cuts[ends] + (ends < n)
        ties = np.flatnonzero(total <= total.min() + 1e-9 * abs(total.min()))
        first = ties[np.lexsort((ends[ties], number[ties]))[0]]
        best[start], cuts[start], following[start] = total[first], number[first], ends[first]
    found = [int(following[0])]
    while found[-1] < n:
        found.append(int(following[found[-1]]))
    return found[:-1]


def demand_change_points(sugg_lines: DataFrame, sugg: DataFrame) -> DataFrame:
    """The weeks in which the demand for a SKU moved to a new level, with the levels beside them.

    Demand is summed by SKU and week first, so a task holds one number a week for each of
    its SKUs, however often they are ordered.  Whole weeks between the first and the last
    day with demand count; weeks without demand are 0.
    """
    checkpoint_root(sugg_lines.sparkSession)
    dated = own(sugg).groupBy("order_id").agg(F.min("created_on").alias("day"))
    daily = (own(sugg_lines).join(dated, "order_id").where("sku is not null and day is not null")
             .groupBy("sku", "day").agg(F.sum("qty_suggested").alias("quantity")).checkpoint())
    span = daily.select(F.date_trunc("week", F.date_add(F.min("day"), 6)).cast("date").alias("first"),
                        F.date_trunc("week", F.date_add(F.max("day"), 1)).cast("date").alias("end")).first()
    weeks = (span["end"] - span["first"]).days // 7 if span["first"] else 0
    week = F.floor(F.datediff("day", F.lit(span["first"])) / 7).cast("int")
    series = (daily.where((F.col("day") >= F.lit(span["first"])) & (F.col("day") < F.lit(span["end"])))
              .groupBy("sku", week.alias("week")).agg(F.sum("quantity").alias("quantity"))
              .groupBy("sku").agg(F.collect_list(F.struct("week", "quantity")).alias("demand"))
              .select("sku", F.col("demand.week").alias("week"), F.col("demand.quantity").alias("quantity")))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for sku, at, quantity in zip(batch["sku"], batch["week"], batch["quantity"]):
                demand = np.zeros(weeks)
                demand[at] = quantity
                points = change_points(demand)
                levels = [float(part.mean()) for part in np.split(demand, points)]
                found += zip([sku] * len(points), points, levels, levels[1:])
            yield pd.DataFrame(found, columns=["sku", "week", "level_before", "level_after"])

    return (series.mapInPandas(cut, "sku string, week int, level_before double, level_after double")
            .select("sku", F.date_add(F.lit(span["first"]).cast("date"), F.col("week") * 7).alias("changed_on"),
                    "level_before", "level_after"))
