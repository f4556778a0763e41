"""JDBC scans and writes for reading the ERP and a warehouse database directly.

Connection settings (URL, user, password, driver) always come from the
caller; nothing is embedded here.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType


def jdbc_query_scan(spark: SparkSession, url: str, query: str,
                    properties: dict[str, str] | None = None,
                    fetch_size: int = 10_000) -> DataFrame:
    """Run a SQL query on the source database and load its result.

    The query runs as one statement (one task).  Use :func:`jdbc_table_scan`
    with a partition column for large tables.
    """
    return (spark.read.format("jdbc")
            .options(url=url, query=query, fetchsize=str(fetch_size), **(properties or {}))
            .load())


def jdbc_table_scan(spark: SparkSession, url: str, table: str,
                    columns: Sequence[str] | None = None, where=None,
                    partition_column: str | None = None, lower_bound: int | None = None,
                    upper_bound: int | None = None, num_partitions: int | None = None,
                    properties: dict[str, str] | None = None,
                    fetch_size: int = 10_000) -> DataFrame:
    """Read chosen columns and rows of a table, optionally in parallel ranges.

    With a numeric ``partition_column`` and bounds, Spark opens
    ``num_partitions`` connections, each reading one stride.  ``columns`` and
    ``where`` are pushed into the generated SELECT.
    """
    opts = dict(properties or {}, url=url, dbtable=table, fetchsize=str(fetch_size))
    if partition_column is not None:
        opts.update(partitionColumn=partition_column, lowerBound=str(lower_bound),
                    upperBound=str(upper_bound), numPartitions=str(num_partitions or 1))
    df = spark.read.format("jdbc").options(**opts).load()
    if where is not None:
        df = df.where(where)
    if columns is not None:
        df = df.select(*columns)
    return df


def jdbc_string_types(schema: StructType, length: int = 4000) -> str:
    """``createTableColumnTypes`` text declaring string columns as VARCHAR."""
    return ", ".join(f"{f.name} VARCHAR({length})" for f in schema if isinstance(f.dataType, StringType))


def jdbc_write(df: DataFrame, url: str, table: str, mode: str = "append",
               properties: dict[str, str] | None = None, batch_size: int = 10_000,
               string_length: int | None = 4000) -> None:
    """Append to (or overwrite) a database table, creating it when missing.

    Every partition writes over its own connection in batches of
    ``batch_size`` rows.  String columns are created as VARCHAR of
    ``string_length``; ``None`` leaves the database's default string type.
    """
    opts = dict(properties or {}, url=url, dbtable=table, batchsize=str(batch_size))
    types = jdbc_string_types(df.schema, string_length) if string_length else ""
    if types and "createTableColumnTypes" not in opts:
        opts["createTableColumnTypes"] = types
    df.write.format("jdbc").options(**opts).mode(mode).save()


#: The column whose values spread each large ERP table over several connections.
SPLIT_COLUMNS = {"erp_tags": "barcode", "erp_tag_reads": "barcode", "erp_epc": "epc_id", "erp_skus": "sku",
                 "erp_phase_moves": "prod_order", "erp_suggestions": "order_id", "erp_suggestion_lines": "order_id",
                 "erp_orders": "order_id"}


def text_key_predicates(column: str, parts: int, endings: str = "0123456789ABCDEF") -> list[str]:
    """Conditions that split a table by the last character of a text key.

    Codes are numbered in sequence, so their last characters are evenly spread,
    whatever their lengths and beginnings.  Every row, one without a key
    included, meets exactly one condition.  LIKE is the same in every database,
    while hash functions are not.
    """
    parts = min(parts, len(endings) + 1)
    if parts <= 1:
        return ["1 = 1"]
    shares = [endings[i::parts - 1] for i in range(parts - 1)]
    ends = lambda chars: " OR ".join(f"{column} LIKE '%{c}'" for c in chars)
    return [f"({ends(share)})" for share in shares] + [f"({column} IS NULL OR NOT ({ends(endings)}))"]


def read_erp_tables(spark: SparkSession, url: str, sources: dict[str, str],
                    properties: dict[str, str] | None = None, connections: int = 9,
                    split_columns: dict[str, str] | None = None, fetch_size: int = 10_000) -> dict[str, DataFrame]:
    """Load ERP tables over JDBC, typed with the declared schemas.

    Each table is read over ``connections`` connections at once, split by the
    text column that ``split_columns`` names for it (by default its main
    code); a table without one is read over a single connection.

    ``sources`` maps a table name of :mod:`binwise.schemas` to either a table
    name in the database or a SELECT that returns the declared column names
    (a query such as ``SELECT tag_code AS barcode, ...`` maps a source's
    own names).  Each column is cast to its declared type, so the jobs see
    the same DataFrames as from Parquet.
    """
    from binwise.schemas import TABLES
    out, split_columns = {}, SPLIT_COLUMNS if split_columns is None else split_columns
    for name, source in sources.items():
        table = f"({source}) source_rows" if source.lstrip().lower().startswith("select") else source
        options = {"fetchsize": str(fetch_size), **(properties or {})}
        df = spark.read.jdbc(url, table, properties=options)
        by_lower = {c.lower(): c for c in df.columns}
        if name in split_columns and connections > 1:
            # The database may have the name in upper or lower case; its own quotes keep it as it is.
            quoted = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url).quoteIdentifier(by_lower[split_columns[name].lower()])
            df = spark.read.jdbc(url, table, predicates=text_key_predicates(quoted, connections), properties=options)
        out[name] = df.select(*[F.col(by_lower[f.name.lower()]).cast(f.dataType).alias(f.name)
                                for f in TABLES[name]])
    return out


def jdbc_bounds(spark: SparkSession, url: str, table: str, column: str,
                properties: dict[str, str] | None = None) -> tuple[int | None, int | None]:
    """Min and max of a numeric column, to size a partitioned scan."""
    row = (jdbc_query_scan(spark, url, f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}",
                           properties)
           .select(F.col("lo").cast("long"), F.col("hi").cast("long")).first())
    return row[0], row[1]
