"""Reading the project's Parquet tables.

Each table is a Parquet dataset ``<base>/<name>.parquet``.  Reads go through
``spark.read.parquet`` so column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("bidding_zones", "unit_requests", "api_responses", "gen_records",
          "status_ledger", "archive_files")


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One project table from the folder ``base``."""
    return spark.read.parquet(table_path(base, name))
