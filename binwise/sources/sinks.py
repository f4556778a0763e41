"""Writing results: appends, guarded replaces, CSV exports and keyed deletes.

The store-based sinks publish through :class:`binwise.sources.store.TableStore`
so a reader never sees half of a change.  The keyed ``update`` and
``delete`` operations are joins producing the new table
(:func:`binwise.operators.relational.update_by_key`, ``anti_join``);
these helpers then publish it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from binwise.sources.store import TableStore


def append_sink(store: TableStore, table: str, df: DataFrame, **commit) -> tuple[int, str, int]:
    """Append rows to a state table; returns (version, folder, rows added)."""
    path = store.write_folder(table, df)
    n = store.folder_rows(path)
    version = store.commit({table: ("append", [path], n)}, **commit)
    return version, path, n


def replace_sink(store: TableStore, table: str, df: DataFrame, keep_when_empty: bool = False,
                 **commit) -> tuple[int, str | None, int]:
    """Replace a state table with ``df``.

    With ``keep_when_empty`` an empty input leaves the table as it was (the
    snapshot of open lines keeps its last non-empty state).  Returns
    (version, folder or None, rows written).
    """
    path = store.write_folder(table, df)
    n = store.folder_rows(path)
    if n == 0 and keep_when_empty:
        return store.version, None, 0
    version = store.commit({table: ("replace", [path], n)}, **commit)
    return version, path, n


def csv_export(df: DataFrame, path: str) -> str:
    """Write rows as CSV files with a header line (no index column)."""
    df.write.mode("errorifexists").option("header", True).csv(path)
    return path
