"""Compressing vectors to short codes with product quantization by active-entry Lloyd.

Vectors are cut into parts.  Each part position has a codebook, and a vector is kept as
the number of the nearest codebook entry for each of its parts.  Lloyd's rounds move each
entry to the mean of the parts assigned to it and assign the parts anew.

Most entries soon stop moving, so a part is not compared with all of them again.  If its
own entry stayed where it was, the stored distance is still exact and no other entry that
stayed can be nearer: only moved entries are looked at.  If its own entry moved, the part
is compared with all entries.  Either way the nearest entry wins, and the lower index of
equally near ones, as in a full comparison.

Everything is counted in whole numbers.  A round is one pass over the rows, which stay in
their partitions; only sums for each entry are shuffled, and only the codebooks, whose
size doesn't depend on the number of rows, reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from binwise.session import shared_path

#: Vectors compared with the codebooks at once.
SLICE_ROWS = 4096

#: One array (entry x component) for each part.
Codebooks = list[np.ndarray]


def nearest(part: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``part`` the index of the nearest entry, the lowest of equal ones, and its squared distance."""
    away = ((part[:, None, :] - entries[None, :, :]) ** 2).sum(axis=2)
    index = away.argmin(axis=1)
    return index, away[np.arange(len(part)), index]


def reassign(part: np.ndarray, index: np.ndarray, away: np.ndarray, before: np.ndarray,
             entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As `nearest`, given the nearest entries ``before`` and the distances to them."""
    moved = np.flatnonzero((entries != before).any(axis=1))
    if not len(moved):
        return index, away
    index, away = index.copy(), away.copy()
    lost = np.isin(index, moved)
    kept = np.flatnonzero(~lost)
    if len(kept):
        other, distance = nearest(part[kept], entries[moved])
        other = moved[other]
        nearer = (distance < away[kept]) | ((distance == away[kept]) & (other < index[kept]))
        index[kept[nearer]], away[kept[nearer]] = other[nearer], distance[nearer]
    if lost.any():
        index[lost], away[lost] = nearest(part[lost], entries)
    return index, away


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _lists(values: np.ndarray, kind: pa.DataType) -> pa.Array:
    offsets = np.arange(0, values.size + 1, values.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.ravel(), type=kind))


def _assign(rows: DataFrame, bounds: list[int], before: Codebooks | None, books: Codebooks) -> DataFrame:
    """``rows`` (row, vector and, from the second time on, codes and errors) with the nearest entries."""
    parts = len(books)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                some = batch.slice(start, SLICE_ROWS)
                vectors = _matrix(some.column(1), bounds[-1])
                codes, errors = (np.zeros((len(vectors), parts), np.int64) for _ in range(2))
                if before:
                    codes[:], errors[:] = _matrix(some.column(2), parts), _matrix(some.column(3), parts)
                for i, entries in enumerate(books):
                    part = vectors[:, bounds[i]:bounds[i + 1]]
                    codes[:, i], errors[:, i] = (reassign(part, codes[:, i], errors[:, i], before[i], entries) if before
                                                 else nearest(part, entries))
                yield pa.RecordBatch.from_arrays(
                    [some.column(0), some.column(1), _lists(codes, pa.int32()), _lists(errors, pa.int64())],
                    names=["row", "vector", "codes", "errors"])

    kind = T.StructType([*rows.schema.fields[:2], T.StructField("codes", T.ArrayType(T.IntegerType())),
                         T.StructField("errors", T.ArrayType(T.LongType()))])
    return rows.mapInArrow(run, kind)


def _means(rows: DataFrame, bounds: list[int], books: Codebooks) -> Codebooks:
    """The codebooks with each entry at the mean, rounded down, of its parts; entries without parts stay."""
    size = len(books[0])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(books), size), np.int64)
        sums = np.zeros((size, bounds[-1]), np.int64)
        for batch in batches:
            vectors, codes = _matrix(batch.column(0), bounds[-1]), _matrix(batch.column(1), len(books))
            for i in range(len(books)):
                counts[i] += np.bincount(codes[:, i], minlength=size)
                np.add.at(sums[:, bounds[i]:bounds[i + 1]], codes[:, i], vectors[:, bounds[i]:bounds[i + 1]])
        part = np.repeat(np.arange(len(books)), np.diff(bounds))
        entry, place = np.nonzero(counts[part].T)
        yield pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (entry, place, counts[part[place], entry], sums[entry, place])],
            names=["entry", "place", "n", "total"])

    sums = (rows.select("vector", "codes").mapInArrow(run, "entry long, place long, n long, total long")
            .groupBy("entry", "place").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).toPandas())
    whole = np.concatenate(books, axis=1)
    whole[sums["entry"], sums["place"]] = sums["total"].to_numpy() // sums["n"].to_numpy()
    return [whole[:, a:b] for a, b in zip(bounds, bounds[1:])]


def compress(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, id_col: str = "vec_id",
             vector_col: str = "embedding") -> tuple[DataFrame, Codebooks]:
    """``vectors`` with codes in place of the vectors, and the codebooks to read them with.

    The vectors hold whole numbers.  New columns: codes (the entry for each part) and
    errors (its squared distance); input columns of these names are replaced.  The
    codebooks begin with the parts of the vectors with the smallest ids.  Vectors that are
    null, hold nulls or have another length than the one with the smallest id are left
    out.  Fewer vectors than entries give smaller codebooks, an empty table gives none.
    A length that ``parts`` doesn't divide gives parts of nearly equal length.  Rows with
    a null id get codes too, but begin no entry.
    """
    spark = vectors.sparkSession
    others = [vectors[c] for c in vectors.columns if c != vector_col and c.lower() not in ("codes", "errors")]
    rows = (vectors.select(F.struct(*others).alias("row"), F.col(vector_col).cast("array<long>").alias("vector"))
            .where("vector is not null and size(vector) > 0 and not exists(vector, x -> x is null)"))
    key = F.col("row").getField(id_col)
    first = rows.where(key.isNotNull()).orderBy(key, "vector").limit(1).select("vector").first()
    width = len(first["vector"]) if first else 0
    rows = rows.where(F.size("vector") == width)
    found = rows.where(key.isNotNull()).orderBy(key, "vector").limit(entries).select("vector").collect()
    bounds = [0, *np.cumsum([len(x) for x in np.array_split(np.arange(width), parts)]).tolist()]
    start = np.array([r["vector"] for r in found], np.int64).reshape(len(found), width)
    books = [start[:, a:b] for a, b in zip(bounds, bounds[1:])] if found else []

    before = None
    for turn in range(rounds + 1 if books else 0):
        path = shared_path(spark, "vector-codes")
        _assign(rows, bounds, before, books).write.parquet(path)
        rows = spark.read.parquet(path)
        if turn < rounds:
            before, books = books, _means(rows, bounds, books)
    if not books:
        rows = rows.limit(0).withColumns({"codes": F.array().cast("array<int>"), "errors": F.array().cast("array<long>")})
    return rows.select("row.*", "codes", "errors"), books


def restore(coded: DataFrame, books: Codebooks, vector_col: str = "embedding") -> DataFrame:
    """``coded`` with the vector that each row's codes stand for."""
    table = F.lit([book.tolist() for book in books]) if books else F.array().cast("array<array<array<long>>>")
    entry = lambda code, i: F.get(F.get(table, i), code)
    return coded.withColumn(vector_col, F.flatten(F.transform("codes", entry)))
