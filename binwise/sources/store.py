"""Versioned state tables on shared storage.

Spark's plain Parquet tables cannot update or delete rows, and a table
cannot be overwritten while it is being read.  The store therefore never
changes a data folder: every write goes to a new folder, and a *version* is a
manifest naming, for each state table, the folders that make it up.  An
append adds a folder to the table's list; a replace swaps the list.  A
version becomes visible when its manifest is committed, so a refresh that
changes four tables publishes them at once, and a failed refresh leaves only
unreferenced folders behind.

Layout under ``root``::

    data/<table>/<token>/part-*.parquet   immutable data folders
    log/<version>/part-*.json             one manifest per version

A store has one writer at a time.  Opening a store whose latest version was
committed twice, by two writers at once, fails.  A streaming writer records
its micro-batch id with the version, which makes a replayed batch a no-op.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from binwise.schemas import TABLES

LOG_SCHEMA = StructType([
    StructField("version", LongType(), False),
    StructField("table_name", StringType(), False),
    StructField("paths", ArrayType(StringType()), False),
    StructField("row_count", LongType(), True),
    StructField("writer", StringType(), True),
    StructField("batch_id", LongType(), True),
    StructField("committed_at", StringType(), True),
])


@dataclass
class Manifest:
    version: int
    paths: dict[str, list[str]] = field(default_factory=dict)
    rows: dict[str, int | None] = field(default_factory=dict)
    batches: dict[str, int] = field(default_factory=dict)


class TableStore:
    """A set of versioned tables below one shared root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._manifest = self._load()

    # -- reading ---------------------------------------------------------
    def _load(self) -> Manifest:
        """Read the manifest of the latest committed version.

        Log files are listed through the ``binaryFile`` source with only the
        path selected, so no file content is read; only the latest version's
        manifest is then loaded, however many versions exist.
        """
        try:
            listing = (self.spark.read.format("binaryFile").option("pathGlobFilter", "*.json")
                       .load(f"{self.root}/log/*").select("path"))
            last = listing.agg(F.max(F.regexp_extract("path", r"/log/([0-9]+)/", 1).cast("long"))).first()[0]
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return Manifest(version=-1)
        if last is None:
            return Manifest(version=-1)
        m = Manifest(version=int(last))
        rows = self.spark.read.schema(LOG_SCHEMA).json(f"{self.root}/log/{int(last):012d}").collect()
        if len({r["table_name"] for r in rows}) < len(rows):
            raise RuntimeError(f"version {last} of {self.root} was committed by two writers")
        for r in rows:
            if r["table_name"].startswith("_batch:"):
                m.batches[r["table_name"][len("_batch:"):]] = int(r["batch_id"])
            else:
                m.paths[r["table_name"]] = list(r["paths"])
                m.rows[r["table_name"]] = r["row_count"]
        return m

    def refresh(self) -> None:
        self._manifest = self._load()

    @property
    def version(self) -> int:
        return self._manifest.version

    def tables(self) -> list[str]:
        return sorted(self._manifest.paths)

    def last_batch(self, writer: str) -> int:
        """Highest micro-batch id committed by a streaming writer, -1 if none."""
        return self._manifest.batches.get(writer, -1)

    def folders(self, table: str) -> list[str]:
        """Data folders of a table in the current version."""
        return list(self._manifest.paths[table])

    def read(self, table: str) -> DataFrame:
        paths = self._manifest.paths[table]
        schema = TABLES.get(table)
        reader = self.spark.read.schema(schema) if schema is not None else self.spark.read
        if not paths:
            return self.spark.createDataFrame([], schema)
        return reader.parquet(*paths)

    def row_count(self, table: str) -> int:
        n = self._manifest.rows.get(table)
        if n is None:
            n = self.read(table).count()
            self._manifest.rows[table] = n
        return n

    # -- writing ---------------------------------------------------------
    def write_folder(self, table: str, df: DataFrame, prefix: str = "") -> str:
        """Write rows to a new, not yet referenced data folder and return it."""
        path = f"{self.root}/data/{table}/{prefix}{uuid.uuid4().hex}"
        schema = TABLES.get(table)
        out = df.select(*[F.col(f.name).cast(f.dataType) for f in schema]) if schema is not None else df
        out.write.mode("errorifexists").parquet(path)
        return path

    def folder_rows(self, path: str) -> int:
        """Row count of a written folder (answered from Parquet footers)."""
        return self.spark.read.parquet(path).count()

    def commit(self, changes: dict[str, tuple[str, list[str], int | None]],
               writer: str = "batch", batch_id: int | None = None) -> int:
        """Publish a new version.

        ``changes`` maps a table to ``(mode, folders, rows_in_folders)`` with
        mode 'append' or 'replace'; tables not named keep their folders.
        """
        m = self._manifest
        paths = {t: list(p) for t, p in m.paths.items()}
        rows = dict(m.rows)
        for table, (mode, folders, n) in changes.items():
            if mode == "append":
                paths[table] = paths.get(table, []) + list(folders)
                before = rows.get(table)
                rows[table] = None if before is None or n is None else before + n
            elif mode == "replace":
                paths[table] = list(folders)
                rows[table] = n
            else:
                raise ValueError(f"unknown mode {mode!r}")
        version = m.version + 1
        stamp = _dt.datetime.now(_dt.timezone.utc).isoformat(timespec="seconds")
        batches = dict(m.batches)
        if batch_id is not None:
            batches[writer] = batch_id
        log_rows = [(version, t, paths[t], rows.get(t), writer, batch_id, stamp) for t in sorted(paths)]
        log_rows += [(version, f"_batch:{w}", [], None, w, b, stamp) for w, b in sorted(batches.items())]
        (self.spark.createDataFrame(log_rows, LOG_SCHEMA).coalesce(1)
         .write.mode("errorifexists").json(f"{self.root}/log/{version:012d}"))
        self._manifest = Manifest(version=version, paths=paths, rows=rows, batches=batches)
        return version

    def start_from(self, sources: dict[str, list[str]]) -> None:
        """Start a new store from existing Parquet tables, referenced in place.

        The source folders are only ever read; later versions add or swap
        folders inside the store.  Nothing is written until the first commit,
        which records these tables together with its own changes.
        """
        if self.version >= 0:
            raise ValueError("the store already has versions")
        self._manifest = Manifest(version=-1, paths={t: list(p) for t, p in sources.items()},
                                  rows={t: None for t in sources})
