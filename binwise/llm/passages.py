"""Finding passages that repeat across documents, changed words included.

1. *Seeds.*  The hash of every run of four words is a seed.  A passage of fifty words with
   ten of them replaced still has four equal words in a row.
2. *Matches.*  Each occurrence of a seed is matched with one occurrence in another
   document: the one, of all that there are, whose eight words around the seed agree
   best.  So a passage in thousands of documents makes as many matches as it has seeds,
   not one for every pair, and a phrase that is common elsewhere doesn't hide the
   passage around it.
3. *Chains.*  Matches that go forward in both documents are chained.  A Fenwick tree
   over the places in the other document finds the best chain to continue, less a cost
   for the words skipped.
4. *Alignment.*  The words around each chain are aligned, which gives the exact ends
   and the share of equal words.  They reach as far as a passage of the least length
   can, so a single match is enough to find it.
5. Pieces of a document found in different other documents are joined where they touch.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHINGLE = 4
#: Equal words needed among the AROUND words before and the AROUND words after a seed.
AROUND, AGREE = 4, 5
#: Up to so many surroundings of a seed are compared one by one, and so many pairs at once.
FEW, PAIRS = 200, 500_000
#: Inside a long equal stretch, one match of so many neighbours is enough.
NEIGHBOURS = 8
#: Characters of text for each bucket of seeds, which is matched in memory.
BUCKET_CHARS = 4_000_000
#: Cost of a skipped word, against 1 for each matched word, and the fewest words worth aligning.
SKIP_COST, PIECE_WORDS = 0.2, 10
#: Bytes of cut words sent on at once.
CUT_BYTES = 4_000_000
#: Spark's setting for removing the shuffle files of a query when it ends.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Fewest words looked at beyond each end of a chain: as far as the next seed can be.
MARGIN = SHINGLE + 2 * NEIGHBOURS


def seeds_of(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The seeds of a text, whether each is the smallest of some neighbours, and the words around.

    The words around a seed are marks of four bits, 0 where the text has no word.
    """
    words = text.encode("utf-8", "replace").lower().split()
    n = len(words) - SHINGLE + 1
    if n < 1:
        return np.zeros(0, np.uint64), np.zeros(0, bool), np.zeros(0, np.uint32)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    runs = np.zeros(n, np.uint64)
    for i in range(SHINGLE):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + hashes[i:i + n]
    runs ^= runs >> np.uint64(29)
    runs *= np.uint64(0xBF58476D1CE4E5B9)
    runs ^= runs >> np.uint64(32)
    kept = np.zeros(n, bool)
    kept[_smallest(runs, min(NEIGHBOURS, n))] = True
    marks = np.zeros(len(words) + 2 * AROUND, np.uint32)
    marks[AROUND:-AROUND] = hashes % np.uint64(15) + np.uint64(1)
    around = np.zeros(n, np.uint32)
    for i in (*range(AROUND), *range(AROUND + SHINGLE, 2 * AROUND + SHINGLE)):
        around = around << np.uint32(4) | marks[i:i + n]
    return runs, kept, around


def _differ(a: np.ndarray) -> np.ndarray:
    """The lowest bit of every four that are not all 0."""
    a = a | a >> np.uint32(1)
    return (a | a >> np.uint32(2)) & np.uint32(0x11111111)


def match_seeds(seed: np.ndarray, doc: np.ndarray, around: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each occurrence its best match in another document (-1: none) and the words around that agree.

    No other document has an occurrence that agrees in more words, if those are AGREE or more.
    Occurrences are in the order of their documents and places.  When a document has a
    seed more often than the other, its surplus occurrences begin again with the
    other's first.
    """
    best, most = np.full(len(seed), -1), np.full(len(seed), -1, np.int8)
    inside = _differ(around)

    def look(rows: np.ndarray, shared: int) -> tuple[np.ndarray, ...]:
        """Tries the first, last and neighbouring documents that share these words around a seed."""
        key = seed[rows] * np.uint64(0x9E3779B97F4A7C15) ^ (around[rows] & np.uint32(shared)) * np.uint64(0xD6E8FEB86659FD93)
        order = np.argsort(key, kind="stable")
        fresh = np.diff(key[order], prepend=~key[order[:1]]) != 0
        order = rows[order]
        holder = fresh | (np.diff(doc[order], prepend=0) != 0)  # begins the occurrences in one document
        begin = np.flatnonzero(holder)
        count = np.diff(begin, append=len(order))
        group = np.cumsum(fresh[begin]) - 1
        first = np.flatnonzero(fresh[begin])
        last = np.append(first[1:], len(begin)) - 1
        several = (last > first)[group]
        mine = np.cumsum(holder) - 1
        chosen = np.flatnonzero(several[mine])
        mine = mine[chosen]
        low, high, at, nth = first[group[mine]], last[group[mine]], order[chosen], chosen - begin[mine]
        for other in (low, high, np.maximum(mine - 1, low), np.minimum(mine + 1, high)):
            to = order[begin[other] + nth % count[other]]
            agree = np.bitwise_count(inside[at] & ~_differ(around[at] ^ around[to])).astype(np.int8)
            better = (other != mine) & (agree > most[at])
            best[at[better]], most[at[better]] = to[better], agree[better]
        return order, begin, first, last

    if not len(seed):
        return best, most
    rows = np.arange(len(seed))
    order, begin, first, last = look(rows, 0xFFFFFFFF)
    ends = np.zeros(len(seed), bool)  # of equal surroundings, two documents stand for all
    ends[order[begin[first]]] = ends[order[begin[last]]] = True
    for shared in (0x0000FFFF, 0xFFFF0000):
        look(rows, shared)
    order, begin, first, last = look(rows, 0)
    # With up to four documents, one occurrence in each, all have been tried.
    sizes = np.diff(begin[first], append=len(order))
    group = np.empty(len(seed), np.int64)
    group[order] = np.repeat(np.arange(len(first)), sizes)
    waiting = (most < 2 * AROUND - 1) & ((last - first >= 4) | (sizes > last - first + 1))[group]
    others = order[ends[order]]
    size = np.bincount(group[others], minlength=len(first))
    start = np.cumsum(size) - size
    # Few different surroundings: compare with each.
    rows = np.flatnonzero(waiting & (size <= FEW)[group])
    share = np.cumsum(size[group[rows]]) // PAIRS
    for at in np.split(rows, np.flatnonzero(np.diff(share)) + 1) if len(rows) else []:
        n = size[group[at]]
        begins = np.cumsum(n) - n
        to = others[np.repeat(start[group[at]] - begins, n) + np.arange(n.sum())]
        x = np.repeat(at, n)
        agree = np.bitwise_count(inside[x] & ~_differ(around[x] ^ around[to])).astype(np.int64)
        agree[doc[x] == doc[to]] = -1
        top = np.maximum.reduceat(agree * len(seed) + to, begins)
        better = top // len(seed) > most[at]
        best[at[better]], most[at[better]] = top[better] % len(seed), top[better] // len(seed)
    # Many: whoever agrees in n words shares one of all choices of n words, and all who share it agree as well.
    for n in range(2 * AROUND - 1, AGREE - 1, -1):
        left = waiting & (most < n) & (size > FEW)[group]
        asked = np.bincount(group[left], minlength=len(first)) > 0
        rows = np.flatnonzero(asked[group] & (left | ends))
        for places in combinations(range(2 * AROUND), n) if len(rows) else []:
            look(rows, sum(0xF << 4 * i for i in places))
    return best, most


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Where a value is the smallest of any ``width`` neighbours."""
    least = _rolling(np.minimum, values, width)
    edge = np.zeros(width - 1, values.dtype)
    return np.flatnonzero(_rolling(np.maximum, np.concatenate((edge, least, edge)), width) == values)


def _rolling(choose: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``choose`` over all windows, from windows of half the width."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = choose(values[:-step], values[step:])
        done += step
    return values


def best_chains(at: np.ndarray, other: np.ndarray) -> list[tuple[int, int, int, int]]:
    """Chains (begin, end, other begin, other end) of matches in ascending order of ``at``.

    Every match continues the best chain that ends before it in both documents, or
    begins one.  The chain with the highest score is taken first; the others lose the
    matches it used.
    """
    places = np.unique(other)
    rank = (np.searchsorted(places, other) + 1).tolist()
    x, y, n = at.tolist(), other.tolist(), len(places)
    tree: list[tuple[float, int]] = [(-np.inf, -1)] * (n + 1)  # best value among the places below
    score, before, waiting = [0.0] * len(x), [-1] * len(x), []
    for i in range(len(x)):
        while waiting and x[waiting[0]] < x[i]:  # matches of the same word can't follow each other
            j = waiting.pop(0)
            value, k = (score[j] + SKIP_COST * (x[j] + y[j]), j), rank[j]
            while k <= n:
                tree[k] = max(tree[k], value)
                k += k & -k
        best, k = (-np.inf, -1), rank[i] - 1
        while k:
            best = max(best, tree[k])
            k -= k & -k
        gain = 0.0
        if best[1] >= 0:
            j = best[1]
            step = min(SHINGLE, x[i] - x[j], y[i] - y[j])
            # Words between two seeds that are as far apart in both texts cost nothing but the wait.
            gain = best[0] - SKIP_COST * (x[i] + y[i]) + step - SHINGLE + 2 * SKIP_COST * min(x[i] - x[j], y[i] - y[j], MARGIN)
        score[i] = SHINGLE + max(0.0, gain)
        before[i] = best[1] if gain > 0 else -1
        waiting.append(i)
    used, chains = set(), []
    for i in sorted(range(len(x)), key=lambda i: -score[i]):
        if i in used:
            continue
        first = i
        used.add(i)
        while before[first] >= 0 and before[first] not in used:
            first = before[first]
            used.add(first)
        chains.append((x[first], x[i] + SHINGLE, y[first], y[i] + SHINGLE))
    return chains


def _walk(a: np.ndarray, b: np.ndarray) -> tuple[int, int, int]:
    """Follows two word sequences from their first words for as long as they stay alike.

    Returns the words passed in each and the number of equal ones, at the point where
    equal words outweigh changed ones the most.  After a difference the texts must go on
    with three equal words no more than MARGIN words later.
    """
    i = j = equal = score = 0
    best = (0, 0, 0, 0)
    while i < len(a) and j < len(b):
        n = min(len(a) - i, len(b) - j)
        same = a[i:i + n] == b[j:j + n]
        run = int(same.argmin())
        if same[run]:
            run = n
        i, j, equal, score = i + run, j + run, equal + run, score + run
        best = max(best, (score, i, j, equal))
        if run == n:
            break
        if same[run + 1:run + 4].all() and run + 3 < n:  # one word replaced
            i, j, score = i + 1, j + 1, score - 1
            continue
        # The texts may end alike without three equal words in a row.
        gains = np.cumsum(np.where(same[run:run + MARGIN], 1, -1))
        k = int(gains.argmax())
        if gains[k] > 0:
            best = max(best, (score + int(gains[k]), i + k + 1, j + k + 1, equal + np.count_nonzero(same[run:run + k + 1])))
        grid = a[i:i + MARGIN, None] == b[None, j:j + MARGIN]
        grid = grid[:-2, :-2] & grid[1:-1, 1:-1] & grid[2:, 2:]
        if not grid.any():
            break
        rows, cols = np.nonzero(grid)
        k = int((rows + cols).argmin())
        down, right = int(rows[k]), int(cols[k])
        n = min(down, right)
        # Single equal words between the changed ones count too.
        hits = max(np.count_nonzero(a[i:i + n] == b[j:j + n]),
                   np.count_nonzero(a[i + down - n:i + down] == b[j + right - n:j + right]))
        i, j, equal, score = i + down, j + right, equal + hits, score + 2 * hits - max(down, right)
    return best[1:]


def align(a: np.ndarray, b: np.ndarray, a_at: int, b_at: int, min_words: int = 0,
          similarity: float = 1.0) -> tuple[int, int, float]:
    """The stretch of ``a`` (begin, end) that is alike in ``b``, and its share of equal words.

    Both are given as the hashes of their words.  Word ``a_at`` of the one is known to
    stand for word ``b_at`` of the other.  A stretch ends where changed words begin to outweigh equal ones, so changed words at the ends of
    a passage are left out at first.  If fewer than ``min_words`` are left, the neighbouring
    words with the most equal ones fill them up, provided that the share stays at
    ``similarity`` or more and that no more of them are changed than inside the stretch:
    an exact copy ends where it ends.
    """
    a_after, b_after, after = _walk(a[a_at:], b[b_at:])
    a_before, b_before, before = _walk(a[:a_at][::-1], b[:b_at][::-1])
    begin, end, equal = a_at - a_before, a_at + a_after, after + before
    size = max(a_after + a_before, b_after + b_before, 1)
    missing = min_words - (end - begin)
    if 0 < missing and equal >= similarity * (size + missing) - missing:
        right = _equal_so_far(a[end:end + missing], b[b_at + b_after:b_at + b_after + missing])
        left = _equal_so_far(a[:begin][::-1][:missing], b[:b_at - b_before][::-1][:missing])
        ways = [(left[n] + right[missing - n], n) for n in range(len(left)) if missing - n < len(right)]
        more, n = max(ways, default=(0, 0))
        if ways and missing - more <= size - equal and equal + more >= similarity * (size + missing):
            return begin - n, end + missing - n, (equal + more) / (size + missing)
    return begin, end, equal / size


def _equal_so_far(a: np.ndarray, b: np.ndarray) -> list[int]:
    """How many of the first 0, 1, 2, ... words of both are equal in their places."""
    n = min(len(a), len(b))
    return [0, *np.cumsum(a[:n] == b[:n]).tolist()]


def _whole_groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """Tables of sorted rows cut only where one of the first ``keys`` columns changes."""
    kept: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(i).to_numpy() for i in range(keys)]
        change = np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], axis=0)) + 1
        fresh = bool(kept) and any(kept[-1].column(i)[-1].as_py() != c[0] for i, c in enumerate(columns))
        if fresh:
            yield pa.Table.from_batches(kept)
            kept = []
        if len(change):
            yield pa.Table.from_batches([*kept, batch.slice(0, int(change[-1]))])
            kept = []
            batch = batch.slice(int(change[-1]))
        kept.append(batch)
    if kept:
        yield pa.Table.from_batches(kept)


def _pack(buckets: int):
    """Seeds of about a thousand texts at a time, compressed into one row for each bucket."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000).sort_by("doc")
                found = [seeds_of(t) for t in part.column(1).to_pylist()]
                sizes = [len(s) for s, _, _ in found]
                seed, kept, around = (np.concatenate(c) for c in zip(*found))
                doc = np.repeat(part.column(0).to_numpy(), sizes)
                at = np.concatenate([np.arange(n) for n in sizes]) * 2 + kept
                bucket = (seed >> np.uint64(32)).astype(np.int64) % buckets
                order = np.argsort(bucket, kind="stable")
                cuts = np.flatnonzero(np.diff(bucket[order])) + 1
                rows = []
                for chosen in np.split(order, cuts) if len(order) else []:
                    columns = (seed[chosen].astype(np.uint32), around[chosen], at[chosen].astype(np.uint32),
                               np.diff(doc[chosen], prepend=0))
                    planes = b"".join(c.view(np.uint8).reshape(len(c), -1).T.tobytes() for c in columns)
                    rows.append((int(bucket[chosen[0]]), len(chosen), pa.compress(planes, "zstd", asbytes=True)))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), (pa.int32(), pa.int32(), pa.binary()))],
                                                     ["bucket", "n", "seeds"])
    return pack


def _unpack(n: int, packed: bytes) -> list[np.ndarray]:
    planes = np.frombuffer(pa.decompress(packed, n * 20, "zstd"), np.uint8).reshape(20, n)
    seed, around, at = (np.ascontiguousarray(planes[i:i + 4].T).view(np.uint32).ravel() for i in (0, 4, 8))
    return [seed, around, at, np.cumsum(np.ascontiguousarray(planes[12:].T).view(np.int64).ravel())]


def _match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in _whole_groups(batches, 1):
        bucket = table.column(0).to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(bucket)) + 1), len(bucket)]
        for i, j in zip(cuts, cuts[1:]):
            rows = table.slice(i, j - i)
            seed, around, at, doc = (np.concatenate(c) for c in zip(*map(
                _unpack, rows.column(1).to_pylist(), rows.column(2).to_pylist())))
            # Most seeds occur once.
            order = np.argsort(seed)
            same = np.diff(seed[order]) == 0
            again = order[np.append(same, False) | np.append(False, same)]
            again = again[np.lexsort((at[again], doc[again]))]
            seed, around, at, doc = seed[again].astype(np.uint64), around[again], at[again], doc[again]
            to, agree = match_seeds(seed, doc, around)
            chosen = np.flatnonzero((agree >= AGREE) & ((agree < 2 * AROUND) | (at & 1 == 1)))
            to, place = to[chosen], (at >> 1).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (doc[chosen], doc[to], place[chosen], place[to])],
                                             ["doc", "other", "at", "other_at"])


def _chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc", "other", "begin", "end", "other_begin", "other_end"]
    for table in _whole_groups(batches, 2):
        doc, other, at, other_at = (table.column(i).to_numpy() for i in range(4))
        cuts = np.flatnonzero((np.diff(doc) != 0) | (np.diff(other) != 0)) + 1
        rows = []
        for i, j in zip([0, *cuts], [*cuts, len(doc)]):
            rows += [(doc[i], other[i], *c) for c in best_chains(at[i:j], other_at[i:j])]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hashes of the words that each text's list of ranges asks for, one row a range."""
    for batch in batches:
        ranges = batch.column(1).flatten()
        columns = dict(zip([f.name for f in ranges.type], ranges.flatten()))
        ends = np.cumsum(batch.column(1).value_lengths().to_numpy())
        starts, tos = columns["from"].to_pylist(), columns.pop("to").to_pylist()
        cut, size, sent = [], 0, 0
        for i, end in enumerate(ends):
            words = batch.column(0)[i].as_py().lower().encode("utf-8", "replace").split()
            words = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)).astype(np.uint32)
            for j in range(sent + len(cut), end):
                cut.append(words[starts[j]:tos[j]].tobytes())
                size += len(cut[-1])
            if size > CUT_BYTES or i == len(ends) - 1:
                yield pa.RecordBatch.from_arrays([*(c.slice(sent, len(cut)) for c in columns.values()),
                                                  pa.array(cut, pa.binary())], [*columns, "words"])
                cut, size, sent = [], 0, int(end)


def repeated_passages(docs: DataFrame, min_words: int = 50, similarity: float = 0.8, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Rows (doc id, first_word, last_word, words, other_id, similarity), one for each repeated passage.

    A passage has at least ``min_words`` words (runs of anything but white space,
    numbered from 0) and occurs in another document with at least the given share of
    equal words, letter case aside.  other_id is the other document for the longest piece of it, and similarity that
    piece's share.  Rows with a null id or text have no passages; rows that repeat an
    id are one document, with the smallest of their texts; passages that repeat only within a document don't count.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text")).dropna()
    repeated = texts.groupBy("doc").count().where("count > 1").select("doc")
    if not repeated.isEmpty():
        texts = texts.join(repeated, "doc", "left_anti").unionByName(
            texts.join(repeated, "doc").groupBy("doc").agg(F.min("text").alias("text")))
    spark = docs.sparkSession
    chars = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    # The seeds take more room than the texts.  Their shuffle files go as soon as the chains are written.
    freed = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        matches = (texts.mapInArrow(_pack(chars // BUCKET_CHARS + 1), "bucket int, n int, seeds binary")
                   .repartition("bucket").sortWithinPartitions("bucket")
                   .mapInArrow(_match, "doc long, other long, at int, other_at int"))
        chains = (matches.repartition("doc").sortWithinPartitions("doc", "other", "at", "other_at")
                  .mapInArrow(_chain, "doc long, other long, begin long, end long, other_begin long, other_end long")
                  .distinct().checkpoint())
    finally:
        spark.conf.set(FREE_SHUFFLES, freed)

    # Fetch the words around both sides of each chain.  Each text is sent and split once.
    key = ["doc", "begin", "end", "other", "other_begin"]
    margin = F.greatest(F.lit(MARGIN), min_words - (F.col("end") - F.col("begin")))
    sides = [chains.select(F.col(d).alias("of"), F.greatest(F.col(b) - margin, F.lit(0)).alias("from"),
                           (F.col(e) + margin).alias("to"), F.lit(n).alias("side"), *key)
             for n, (d, b, e) in enumerate((("doc", "begin", "end"), ("other", "other_begin", "other_end")))]
    ranges = (sides[0].unionByName(sides[1]).groupBy("of")
              .agg(F.collect_list(F.struct("to", "from", "side", *key)).alias("ranges")))
    pieces = (texts.withColumnRenamed("doc", "of").join(ranges, "of").select("text", "ranges")
              .mapInArrow(_cut, "from long, side int, doc long, begin long, end long, other long, other_begin long, words binary"))
    side = lambda n, c: F.max(F.when(F.col("side") == n, F.col(c)))
    pairs = pieces.groupBy(*key).agg(side(0, "from").alias("from"), side(1, "from").alias("other_from"),
                                     side(0, "words").alias("a"), side(1, "words").alias("b"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, other, start, a, b, a_at, b_at in zip(*(c.to_pylist() for c in batch.columns)):
                begin, end, share = align(np.frombuffer(a, np.uint32), np.frombuffer(b, np.uint32), a_at, b_at, min_words, similarity)
                if share >= similarity and end - begin >= PIECE_WORDS:
                    rows.append((doc, other, start + begin, start + end, share))
            if rows:
                kinds = [pa.int64()] * 4 + [pa.float64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                                 ["doc", "other", "begin", "end", "share"])

    found = (pairs.select("doc", "other", "from", "a", "b", F.col("begin") - F.col("from"), F.col("other_begin") - F.col("other_from"))
             .mapInArrow(compare, "doc long, other long, begin long, end long, share double"))
    # Join pieces that overlap or touch.
    by_doc = Window.partitionBy("doc").orderBy("begin", "end", "other")
    reach = F.max("end").over(by_doc.rowsBetween(Window.unboundedPreceding, -1))
    fresh = F.coalesce(F.col("begin") > F.col("reach"), F.lit(True)).cast("int")
    joined = (found.withColumn("reach", reach).withColumn("passage", F.sum(fresh).over(by_doc)).groupBy("doc", "passage")
              .agg(F.min("begin").alias("begin"), F.max("end").alias("end"),
                   F.max(F.struct(F.col("end") - F.col("begin"), "share", "other")).alias("best")))
    length = F.col("end") - F.col("begin")
    return joined.where(length >= min_words).select(
        F.col("doc").alias(id_col), F.col("begin").alias("first_word"), (F.col("end") - 1).alias("last_word"),
        length.alias("words"), F.col("best.other").alias("other_id"), F.col("best.share").alias("similarity"))
