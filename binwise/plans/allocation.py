"""Bin allocation: from which bin each open line of a queued order is picked.

Demand is every stored order line with ``need > 0`` paired with every picking
queue row of its order; within a SKU the lines are served in the order
(created_on, order_id, need).  Supply is the shelf stock per (sku, bin).

Two rules are offered:

* :func:`allocate_bins` keeps the warehouse's historical round-by-round rule
  exactly, including its quirks (a line's *position* is compared with a bin's
  balance, bins can be overdrawn, a line that fits nowhere keeps the last bin
  only when its SKU has the most bins of any SKU).
* :func:`allocate_by_quantity` splits lines over bins by quantity and never
  takes more than a bin holds or a line needs.

Both partition the work by SKU once and then make one ordered pass over it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from binwise.functions.columns import BIN_TO_COMPUTE
from binwise.operators.relational import update_by_key
from binwise.operators.scan import segmented_scan
from binwise.plans.stock import bins_per_sku, rank_bins, shelf_rows, stock_by_bin
from binwise.session import checkpoint_root

DEMAND_ORDER = ("created_on", "order_id", "need")
# Lines of one SKU that a single task scans before the rest is decided in parallel.
SCANNED_LINES = 500_000


def demand_lines(order_lines: DataFrame, pick_queue: DataFrame) -> DataFrame:
    """Open lines of queued orders: one row per (line with need > 0, queue row)."""
    lines = order_lines.where(F.col("need") > 0).select("order_id", "sku", "need")
    queued = pick_queue.select("order_id", "created_on")
    return lines.join(queued, "order_id", "inner")


def _running(w: Window) -> Window:
    return w.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _demand_order() -> list[Column]:
    return [F.col(c).asc() for c in DEMAND_ORDER]


def _written(df: DataFrame) -> DataFrame:
    """``df`` computed once and read back from the shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def with_positions(demand: DataFrame, partitions: int | None = None) -> DataFrame:
    """Add each line's 1-based position within its SKU and the running need.

    A SKU with many lines is spread over several tasks.
    """
    return segmented_scan(_written(demand), "sku", _demand_order(), sums={"running_need": "need"}, fills={},
                          position="line_position", partitions=partitions)


def demand_positions(order_lines: DataFrame, pick_queue: DataFrame, partitions: int | None = None) -> DataFrame:
    """Open demand with its position and running need per SKU."""
    return with_positions(demand_lines(order_lines, pick_queue), partitions).select(
        "order_id", "sku", "created_on", "need", F.col("line_position").cast("int").alias("line_position"),
        "running_need")


DEMAND_POSITIONS_SQL = """
WITH d AS (SELECT l.order_id, l.sku, q.created_on, l.need
           FROM order_lines l JOIN pick_queue q ON l.order_id = q.order_id WHERE l.need > 0)
SELECT order_id, sku, created_on, need,
       CAST(row_number() OVER w AS INTEGER) AS line_position,
       CAST(sum(need) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_need
FROM d WINDOW w AS (PARTITION BY sku ORDER BY created_on, order_id, need)
"""


# ---------------------------------------------------------------------------
# Round-by-round rule
# ---------------------------------------------------------------------------

ALLOCATION_SCHEMA = "order_id string, sku string, bin string, bin_need bigint, pos bigint"
# The scan's output: allocations (settled NULL) and, in prefix mode, one
# status row per SKU cut at the prefix (order_id NULL, settled set).
_SCAN_SCHEMA = ALLOCATION_SCHEMA + ", settled boolean"
# Stock bin codes that do not name a place an allocated line can be picked from.
_NOT_A_BIN = (None, "", BIN_TO_COMPUTE)


def _rounds(need, position, balances, before):
    """The rule's rounds over consecutive lines of one SKU.

    ``before`` has each round's running sum over the SKU's earlier lines.  Returns
    each line's last bin (its index) and a, and what the lines add to the running sums.
    """
    import numpy as np
    n, c, a = need.copy(), position, np.zeros(len(need), np.int64)
    last, added = np.full(len(need), -1), np.zeros(len(balances), np.int64)
    for i, balance in enumerate(balances):
        free = a == 0
        last[free] = i
        a = np.where(free & (c <= balance), c, a)
        n = np.where(n > 0, n - a, 0)
        c = np.cumsum(n) + before[i]
        added[i] = n.sum()
    return last, a, added


def _settled(bal, carry, lines: int) -> bool:
    """Whether every later line of the SKU (need >= 1) stays unassigned.

    A new line is compared in round 1 with its position (``lines + 1``) and
    in round i > 1 with the running sum of round i-1 plus its own need.  When
    ``lines >= k_1`` and every running sum ``carry[i-1] >= k_i``, each
    comparison fails, the line keeps a = 0 and adds its need (>= 1) to every
    running sum, so the condition holds again for the line after it.
    """
    m = len(bal)
    if m == 0:
        return True
    if lines < bal[0]:
        return False
    return all(carry[i - 1] >= bal[i] for i in range(1, m))


def _allocation_scan(max_rank: int, prefix: int | None = None):
    """Per-partition scan of the historical rule over rows sorted by (sku, kind, demand order).

    Each SKU arrives as one header row (kind 0: its ranked bin codes and
    balances) followed by its demand lines (kind 1) in demand order.  Round i
    of line j only needs the running sum of round i-1 over the lines up to j,
    so one ordered pass that carries one running sum per round is exact: the
    state per SKU is O(bins), and a SKU spread over many Arrow batches is
    never held in memory at once.  Within a batch the rounds are vectorised
    over the SKU's lines.

    With ``prefix`` the rows are the first ``prefix`` lines of each SKU; a
    SKU that fills its prefix also gets a status row saying whether its
    state is settled (see :func:`_settled`), i.e. whether its later lines
    can be allocated without the scan.
    """
    import numpy as np
    import pandas as pd

    def status(sku, bal, carry, lines):
        return {"sku": sku, "settled": _settled(bal, carry, lines), "pos": lines}

    def scan(batches):
        cur, names, bal, carry, pos_carry = None, [], np.zeros(0, np.int64), np.zeros(0, np.int64), 0
        for pdf in batches:
            if pdf.empty:
                continue
            skus = pdf["sku"].to_numpy(dtype=object)
            kinds = pdf["kind"].to_numpy()
            needs = pdf["need"].fillna(0).to_numpy(dtype=np.int64)
            orders = pdf["order_id"].to_numpy(dtype=object)
            heads_names, heads_bal = pdf["bin_names"].to_numpy(), pdf["balances"].to_numpy()
            starts = np.concatenate(([0], np.flatnonzero(skus[1:] != skus[:-1]) + 1, [len(pdf)]))
            out_o, out_s, out_b, out_a, out_p, done = [], [], [], [], [], []
            for lo, hi in zip(starts[:-1], starts[1:]):
                sku = skus[lo]
                if sku != cur:
                    if prefix and pos_carry == prefix:
                        done.append(status(cur, bal, carry, pos_carry))
                    cur, names, bal, pos_carry = sku, [], np.zeros(0, np.int64), 0
                    carry = np.zeros(0, np.int64)
                if kinds[lo] == 0:
                    names = list(heads_names[lo])
                    bal = np.asarray(heads_bal[lo], dtype=np.int64)
                    lo += 1
                if lo >= hi:
                    continue
                m, count = len(names), hi - lo
                if len(carry) < m:
                    carry = np.concatenate((carry, np.zeros(m - len(carry), np.int64)))
                pos = np.arange(pos_carry + 1, pos_carry + count + 1, dtype=np.int64)
                pos_carry += count
                last, a, added = _rounds(needs[lo:hi], pos, bal, carry)
                carry[:m] += added
                binv = np.array([*names, None], dtype=object)[last]
                keep = (a != 0) | (m == max_rank)
                keep &= np.fromiter((b not in _NOT_A_BIN for b in binv), bool, count)
                if keep.any():
                    out_o.append(orders[lo:hi][keep])
                    out_s.append(np.full(int(keep.sum()), sku, dtype=object))
                    out_b.append(binv[keep])
                    out_a.append(a[keep])
                    out_p.append(pos[keep])
            if out_o:
                yield pd.DataFrame({"order_id": np.concatenate(out_o), "sku": np.concatenate(out_s),
                                    "bin": np.concatenate(out_b), "bin_need": np.concatenate(out_a),
                                    "pos": np.concatenate(out_p),
                                    "settled": pd.array([None] * sum(map(len, out_o)), dtype="boolean")})
            if done:
                yield _status_frame(done)
        if prefix and pos_carry == prefix:
            yield _status_frame([status(cur, bal, carry, pos_carry)])

    def _status_frame(rows):
        k = len(rows)
        return pd.DataFrame({"order_id": np.full(k, None, dtype=object),
                             "sku": np.array([r["sku"] for r in rows], dtype=object),
                             "bin": np.full(k, None, dtype=object),
                             "bin_need": pd.array([None] * k, dtype="Int64"),
                             "pos": np.array([r["pos"] for r in rows], dtype=np.int64),
                             "settled": pd.array([r["settled"] for r in rows], dtype="boolean")})
    return scan


def _bin_heads(ranked: DataFrame) -> DataFrame:
    """One kind-0 row per SKU with its bin codes and balances in rank order."""
    return (ranked.where(F.col("sku").isNotNull())
            .groupBy("sku")
            .agg(F.array_sort(F.collect_list(F.struct("bin_rank", "bin", "balance"))).alias("e"))
            .select("sku", F.lit(0).alias("kind"),
                    F.lit(None).cast("date").alias("created_on"),
                    F.lit(None).cast("string").alias("order_id"),
                    F.lit(None).cast("bigint").alias("need"),
                    F.col("e.bin").alias("bin_names"), F.col("e.balance").alias("balances")))


def _run_scan(heads: DataFrame, demand: DataFrame, max_rank: int, partitions: int | None,
              prefix: int | None = None) -> DataFrame:
    """Bin lists and demand lines partitioned by SKU, sorted, and scanned once."""
    lines = demand.select("sku", F.lit(1).alias("kind"), "created_on", "order_id",
                          F.col("need").cast("bigint"),
                          F.lit(None).cast("array<string>").alias("bin_names"),
                          F.lit(None).cast("array<bigint>").alias("balances"))
    # The shuffle key is a hash of the SKU rather than the SKU itself: when
    # both inputs already arrive partitioned by SKU, their union may report
    # that partitioning and a repartition by the bare column would then be
    # planned away, leaving a SKU's bin list and lines in different
    # partitions.  Without an explicit count, AQE may coalesce the shuffle's
    # small partitions.
    route = F.xxhash64("sku")
    both = heads.unionByName(lines)
    both = both.repartition(partitions, route) if partitions else both.repartition(route)
    rows = both.sortWithinPartitions("sku", "kind", *DEMAND_ORDER)
    return rows.mapInPandas(_allocation_scan(max_rank, prefix), _SCAN_SCHEMA)


def allocate_bins(demand: DataFrame, stock: DataFrame, partitions: int | None = None,
                  limit: int = SCANNED_LINES) -> DataFrame:
    """The historical allocation rule (see the module docstring).

    ``demand`` has order_id, sku, created_on, need; ``stock`` has bin, sku,
    balance.  Returns order_id, sku, bin, bin_need and the line's position.

    A line starts with n = need, c = its position and a = 0.  In round i,
    with (b, k) the SKU's rank-i bin and balance, a line with a = 0 takes bin
    b and, if c <= k, a = c; then n = n - a while n > 0 (else 0); then c =
    the SKU's running sum of n.  ``M``, the most bins of any SKU, decides the
    end: a SKU with m < M bins drops its lines still unassigned after round
    m (the next round would give them no bin), a SKU with M bins keeps them
    on its last bin with a = 0.  Lines whose bin is NULL, '' or the
    placeholder are not output.

    Plan: the bin lists (one small row per SKU) are unioned with the demand
    lines, hash-partitioned by SKU and sorted within partitions, then one
    ``mapInPandas`` pass applies all rounds.  Only the scalar M reaches the
    driver; the plan has one shuffle and one sort whatever M is.

    No SKU with more than ``limit`` lines is scanned whole by one task:
    see :func:`_allocate_hot_skus`.
    """
    demand, stock = _written(demand), _written(stock)
    ranked = rank_bins(stock)
    max_rank = int(bins_per_sku(stock).agg(F.max("bin_count")).first()[0] or 0)
    heads = _bin_heads(ranked)
    largest = demand.groupBy("sku").count().agg(F.max("count")).first()[0] or 0
    if largest <= limit:
        return _run_scan(heads, demand, max_rank, partitions).drop("settled")
    return _allocate_hot_skus(demand, ranked, heads, max_rank, partitions, limit)


def _allocate_hot_skus(demand: DataFrame, ranked: DataFrame, heads: DataFrame, max_rank: int,
                       partitions: int | None, limit: int) -> DataFrame:
    """The rule when some SKU has more than ``limit`` lines.

    1. Every line gets its position in its SKU (a scan that is itself split
       over tasks for a large SKU).
    2. The first ``limit`` lines of each SKU are scanned as usual; a SKU cut
       there reports whether its state is settled.
    3. The later lines of a settled SKU all stay unassigned: they keep the
       SKU's last bin with bin_need 0 when the SKU has M bins, and are
       dropped otherwise.  This is a column expression over the lines, so it
       runs in parallel however many lines the SKU has.
    4. A SKU that is not settled at its cut, or whose later lines include a
       need below 1, is computed round by round over ranges of its lines: see
       :func:`_allocate_by_rounds`.

    The status rows number at most (lines / limit); the scanned prefix is
    checkpointed so both its uses read one result.
    """
    placed = segmented_scan(demand, "sku", _demand_order(), sums={}, fills={}, position="line_position")
    first = (_run_scan(heads, placed.where(F.col("line_position") <= limit), max_rank,
                       partitions, prefix=limit)
             .checkpoint(eager=True))
    later = placed.where(F.col("line_position") > limit)
    status = first.where(F.col("settled").isNotNull()).select("sku", "settled")
    short_need = later.where(F.coalesce(F.col("need"), F.lit(0)) < 1).select("sku").distinct()
    # Every SKU here has more than ``limit`` lines, so these tables hold at
    # most (lines / limit) rows and are broadcast: the long SKUs' lines are
    # never shuffled by their SKU to meet them.
    rescan = F.broadcast(status.where(~F.col("settled")).select("sku")
                         .unionByName(short_need).where(F.col("sku").isNotNull()).distinct())
    last_bins = (ranked.where(F.col("sku").isNotNull())
                 .groupBy("sku")
                 .agg(F.max("bin_rank").alias("m"), F.max_by("bin", "bin_rank").alias("last_bin")))
    keeps_last = F.broadcast(status.where(F.col("settled")).select("sku")
                             .join(rescan, "sku", "left_anti")
                             .join(last_bins, "sku")
                             .where((F.col("m") == max_rank) & F.col("last_bin").isNotNull()
                                    & ~F.col("last_bin").isin("", BIN_TO_COMPUTE))
                             .select("sku", "last_bin"))
    tail = later.join(keeps_last, "sku").select(
        "order_id", "sku", F.col("last_bin").alias("bin"), F.lit(0).cast("bigint").alias("bin_need"),
        F.col("line_position").alias("pos"))
    prefix_rows = (first.where(F.col("settled").isNull()).drop("settled")
                   .join(rescan, "sku", "left_anti"))
    whole = _allocate_by_rounds(placed.join(rescan, "sku"), heads.join(rescan, "sku"), max_rank, partitions)
    return (prefix_rows.unionByName(tail).unionByName(whole)
            .select("order_id", "sku", "bin", "bin_need", "pos"))


def _allocate_by_rounds(placed: DataFrame, heads: DataFrame, max_rank: int, partitions: int | None) -> DataFrame:
    """The rule for long SKUs, with the lines of each spread over many tasks.

    A round needs the running sum of the round before over all earlier lines.
    The lines, with their positions, are written once in ranges of demand
    order.  Each round is then one parallel pass in which every range reports
    what it adds to the running sum, and the sums of earlier ranges become
    the start of later ones.  A pass computes the earlier rounds again from
    their known starts instead of writing them, so nothing but the sums is
    kept between passes and a lost task costs one range.

    ``heads`` has the bins of these SKUs, each of which has more lines than a
    task scans, so they are few and go to every task.
    """
    import numpy as np
    import pandas as pd

    bins = {r["sku"]: (r["bin_names"], np.array(r["balances"], np.int64)) for r in heads.collect()}
    key = [F.col("sku"), *_demand_order()]
    ranged = placed.repartitionByRange(partitions, *key) if partitions else placed.repartitionByRange(*key)
    rows = (ranged.sortWithinPartitions(*key).withColumn("part", F.spark_partition_id())
            .select("part", "sku", "order_id", F.coalesce("need", F.lit(0)).cast("bigint").alias("need"), "line_position")
            .checkpoint())
    before: dict[tuple[int, str], np.ndarray] = {}

    def runs(batches, rounds: int):
        """(rows, bin names, last bin, a) of each run of a SKU, and the sums of the last round at the end."""
        sums: dict[tuple[int, str], np.ndarray] = {}
        for batch in batches:
            for at, run in batch.groupby(["part", "sku"], sort=False):
                names, balances = bins.get(at[1], ((), np.zeros(0, np.int64)))
                balances = balances[:rounds]
                start = before.get(at, np.zeros(max_rank, np.int64))
                so_far = sums.setdefault(at, np.zeros(len(balances), np.int64))
                last, a, added = _rounds(run["need"].to_numpy(), run["line_position"].to_numpy(), balances,
                                         start[:len(balances)] + so_far)
                so_far += added
                yield run, names, last, a
        yield sums

    def add_up(rounds: int):
        def total(batches):
            *_, sums = runs(batches, rounds)
            found = [(*at, int(s[-1])) for at, s in sums.items() if len(s) == rounds]
            yield pd.DataFrame(found, columns=["part", "sku", "total"])
        return total

    def allocate(batches):
        for run, names, last, a in (x for x in runs(batches, max_rank) if isinstance(x, tuple)):
            names = np.array([*names, None], dtype=object)[last]
            keep = ((a != 0) | (last == max_rank - 1)) & np.array([b not in _NOT_A_BIN for b in names], bool)
            yield pd.DataFrame({"order_id": run["order_id"], "sku": run["sku"], "bin": names, "bin_need": a,
                                "pos": run["line_position"]})[keep]

    for done in range(max((len(b) for b, _ in bins.values()), default=0)):
        sums: dict[str, int] = {}
        for part, sku, total in sorted(map(tuple, rows.mapInPandas(add_up(done + 1), "part int, sku string, total bigint").collect())):
            before.setdefault((part, sku), np.zeros(max_rank, np.int64))[done] = sums.get(sku, 0)
            sums[sku] = sums.get(sku, 0) + total
    return rows.mapInPandas(allocate, ALLOCATION_SCHEMA)


def bin_allocation(order_lines: DataFrame, pick_queue: DataFrame, bin_tags: DataFrame) -> DataFrame:
    """The historical rule over stored lines, queue and shelf scans."""
    alloc = allocate_bins(demand_lines(order_lines, pick_queue), stock_by_bin(bin_tags))
    return alloc.drop("pos")


# ---------------------------------------------------------------------------
# Quantity-based rule
# ---------------------------------------------------------------------------

def allocate_by_quantity(demand: DataFrame, stock: DataFrame, partitions: int | None = None) -> DataFrame:
    """Split lines over bins: line and bin intervals per SKU, one row per overlap.

    Lines in demand order cover consecutive intervals of length ``need``; bins
    (NULL and '' excluded), fullest first, cover intervals of length
    ``balance``.  Instead of pairing every line with every bin of its SKU, the
    interval starts of both sides are merged into one ordered list per SKU and
    the latest started line and bin are forward-filled onto every start.  The
    segment opened at a start runs to the nearer of the two ends, because the
    next start of either side is exactly where its current interval ends.  A
    segment of length 0 (two starts at one point) is dropped.  The work is
    linear in lines + bins, and the scans stay parallel however many lines a SKU has.
    """
    supply = stock.where(F.col("bin").isNotNull() & (F.col("bin") != "")
                         & F.col("sku").isNotNull() & (F.col("balance") > 0))
    wb = Window.partitionBy("sku").orderBy(F.col("balance").desc(), F.col("bin").asc())
    bins = _written(supply.withColumn("b_end", F.sum("balance").over(_running(wb)))
                    .withColumn("b_start", F.col("b_end") - F.col("balance")))
    lines = segmented_scan(_written(demand), "sku", _demand_order(), sums={"l_end": "need"}, fills={},
                           position="pos", partitions=partitions)
    line_ev = lines.select(
        "sku", (F.col("l_end") - F.col("need")).alias("point"), F.lit(0).alias("kind"),
        F.struct("pos", "order_id", "l_end").alias("line_start"),
        F.lit(None).cast("struct<bin:string,b_end:bigint>").alias("slot_start"))
    bin_ev = bins.select(
        "sku", F.col("b_start").alias("point"), F.lit(1).alias("kind"),
        F.lit(None).cast("struct<pos:bigint,order_id:string,l_end:bigint>").alias("line_start"),
        F.struct("bin", "b_end").alias("slot_start"))
    events = segmented_scan(line_ev.unionByName(bin_ev), "sku", [F.col("point").asc(), F.col("kind").asc()],
                            sums={}, fills={"line": "line_start", "slot": "slot_start"}, partitions=partitions)
    seg_end = F.least(F.col("line.l_end"), F.col("slot.b_end"))
    return (events
            .where(F.col("line").isNotNull() & F.col("slot").isNotNull())
            .withColumn("quantity", seg_end - F.col("point"))
            .where(F.col("quantity") > 0)
            .select(F.col("line.order_id").alias("order_id"), "sku",
                    F.col("slot.bin").alias("bin"), "quantity",
                    F.col("line.pos").alias("pos")))


def bin_allocation_by_quantity(order_lines: DataFrame, pick_queue: DataFrame,
                               bin_tags: DataFrame) -> DataFrame:
    """The quantity rule over stored lines, queue and shelf scans."""
    alloc = allocate_by_quantity(demand_lines(order_lines, pick_queue), stock_by_bin(bin_tags))
    return alloc.drop("pos")


BIN_ALLOCATION_BY_QUANTITY_SQL = """
WITH d AS (SELECT l.order_id, l.sku, q.created_on, l.need
           FROM order_lines l JOIN pick_queue q ON l.order_id = q.order_id WHERE l.need > 0),
lines AS (SELECT order_id, sku,
                 sum(need) OVER (PARTITION BY sku ORDER BY created_on, order_id, need
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS l_end, need
          FROM d),
s AS (SELECT bin, sku, count(sku) AS balance FROM bin_tags
      WHERE source = 'shelf' AND bin IS NOT NULL AND bin <> '' AND sku IS NOT NULL GROUP BY bin, sku),
bins AS (SELECT bin, sku, sum(balance) OVER (PARTITION BY sku ORDER BY balance DESC, bin
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS b_end, balance
         FROM s)
SELECT l.order_id, l.sku, b.bin,
       CAST(least(l.l_end, b.b_end) - greatest(l.l_end - l.need, b.b_end - b.balance) AS BIGINT) AS quantity
FROM lines l JOIN bins b ON l.sku = b.sku
 AND l.l_end - l.need < b.b_end AND b.b_end - b.balance < l.l_end
"""


# ---------------------------------------------------------------------------
# Reports built on the allocations
# ---------------------------------------------------------------------------

def apply_bin_assignments(order_lines: DataFrame, allocation: DataFrame) -> DataFrame:
    """Stored lines with the allocated bin written on; nothing else changes.

    ``allocation`` carries ``pos``; for an (order_id, sku) with several
    allocated lines the one latest in demand order wins.
    """
    return update_by_key(order_lines, allocation, ["order_id", "sku"], ["bin"], "pos")


def bin_overdraw(allocation: DataFrame, stock: DataFrame) -> DataFrame:
    """(sku, bin) pairs to which the historical rule assigns more than they hold."""
    allocated = allocation.groupBy("sku", "bin").agg(F.sum("bin_need").alias("allocated"))
    return (allocated.join(stock, ["sku", "bin"], "inner")
            .where(F.col("allocated") > F.col("balance"))
            .select("sku", "bin", "balance", "allocated"))


def order_fill_rate(demand: DataFrame, by_quantity: DataFrame) -> DataFrame:
    """Share of each queued order's open need that shelf stock covers."""
    need = demand.groupBy("order_id").agg(F.sum("need").alias("need"))
    got = by_quantity.groupBy("order_id").agg(F.sum("quantity").alias("allocated"))
    return (need.join(got, "order_id", "left")
            .withColumn("allocated", F.coalesce("allocated", F.lit(0).cast("bigint")))
            .withColumn("fill_rate", F.col("allocated").cast("double") / F.col("need")))


def order_pick_list(by_quantity: DataFrame) -> DataFrame:
    """Per queued order and bin: pieces to take and how many SKUs they are."""
    return by_quantity.groupBy("order_id", "bin").agg(
        F.sum("quantity").alias("pieces"), F.count_distinct("sku").alias("skus"))


def unstocked_demand(demand: DataFrame, bin_tags: DataFrame) -> DataFrame:
    """Open demand lines whose SKU has no shelf row at all."""
    stocked = shelf_rows(bin_tags).select("sku").where(F.col("sku").isNotNull())
    return demand.join(stocked, "sku", "left_anti").select("order_id", "sku", "need")


UNSTOCKED_DEMAND_SQL = """
SELECT l.order_id, l.sku, l.need
FROM order_lines l JOIN pick_queue q ON l.order_id = q.order_id
WHERE l.need > 0 AND NOT EXISTS (SELECT 1 FROM bin_tags b WHERE b.source = 'shelf' AND b.sku = l.sku)
"""


def sku_supply_gap(demand: DataFrame, bin_tags: DataFrame) -> DataFrame:
    """Open need against shelf pieces per SKU (full outer join of two aggregates)."""
    need = demand.groupBy("sku").agg(F.sum("need").alias("open_need"))
    shelf = (shelf_rows(bin_tags).where(F.col("sku").isNotNull())
             .groupBy("sku").agg(F.count(F.lit(1)).alias("on_shelf")))
    zero = F.lit(0).cast("bigint")
    return (need.join(shelf, "sku", "full")
            .select("sku", F.coalesce("open_need", zero).alias("open_need"),
                    F.coalesce("on_shelf", zero).alias("on_shelf"))
            .withColumn("gap", F.col("open_need") - F.col("on_shelf")))


SKU_SUPPLY_GAP_SQL = """
WITH n AS (SELECT l.sku, sum(l.need) AS open_need FROM order_lines l
           JOIN pick_queue q ON l.order_id = q.order_id WHERE l.need > 0 GROUP BY l.sku),
s AS (SELECT sku, count(*) AS on_shelf FROM bin_tags WHERE source = 'shelf' AND sku IS NOT NULL GROUP BY sku)
SELECT coalesce(n.sku, s.sku) AS sku, CAST(coalesce(open_need, 0) AS BIGINT) AS open_need,
       CAST(coalesce(on_shelf, 0) AS BIGINT) AS on_shelf,
       CAST(coalesce(open_need, 0) - coalesce(on_shelf, 0) AS BIGINT) AS gap
FROM n FULL JOIN s ON n.sku = s.sku
"""


def top_demand_skus(demand: DataFrame, k: int = 20) -> DataFrame:
    """The k SKUs with the most open need.

    The per-SKU sums are exact (map-side partial aggregation combines a hot
    SKU before the shuffle); the top-k keeps a bounded heap per partition.
    """
    return (demand.groupBy("sku").agg(F.sum("need").cast("double").alias("est_need"))
            .orderBy(F.col("est_need").desc(), F.col("sku").asc())
            .limit(k))


ORDER_FILL_RATE_SQL = """
WITH q AS (""" + BIN_ALLOCATION_BY_QUANTITY_SQL + """),
d AS (SELECT l.order_id, sum(l.need) AS need FROM order_lines l JOIN pick_queue p ON l.order_id = p.order_id
      WHERE l.need > 0 GROUP BY l.order_id),
a AS (SELECT order_id, sum(quantity) AS allocated FROM q GROUP BY order_id)
SELECT d.order_id, CAST(d.need AS BIGINT) AS need, CAST(coalesce(a.allocated, 0) AS BIGINT) AS allocated,
       coalesce(a.allocated, 0) / d.need AS fill_rate
FROM d LEFT JOIN a ON a.order_id = d.order_id
"""

ORDER_PICK_LIST_SQL = """
SELECT order_id, bin, CAST(sum(quantity) AS BIGINT) AS pieces, count(DISTINCT sku) AS skus
FROM (""" + BIN_ALLOCATION_BY_QUANTITY_SQL + """) GROUP BY order_id, bin
"""


def pick_load_by_aisle(by_quantity: DataFrame) -> DataFrame:
    """Picking work per aisle (bin text before its first '-'): pieces, lines, orders."""
    return (by_quantity.withColumn("aisle", F.substring_index("bin", "-", 1))
            .groupBy("aisle")
            .agg(F.sum("quantity").alias("pieces"), F.count(F.lit(1)).alias("lines"),
                 F.count_distinct("order_id").alias("orders")))


PICK_LOAD_BY_AISLE_SQL = """
SELECT split_part(bin, '-', 1) AS aisle, CAST(sum(quantity) AS BIGINT) AS pieces, count(*) AS lines,
       count(DISTINCT order_id) AS orders
FROM (""" + BIN_ALLOCATION_BY_QUANTITY_SQL + """) GROUP BY 1
"""
