"""Parquet scans of the input tables, always with the declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from binwise.schemas import TABLES


def table_path(base_dir: str, name: str) -> str:
    """Path of a table in a folder."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan ``<base_dir>/<name>.parquet`` with the table's declared schema.

    Filters and projections applied later are pushed into this scan by
    Catalyst, so callers select only what they need.
    """
    return spark.read.schema(TABLES[name]).parquet(table_path(base_dir, name))
