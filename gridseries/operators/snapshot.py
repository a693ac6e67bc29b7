"""One row per requested unit for status dashboards.

Joins four unit-level summaries: the requests (valid zones only), the current
ledger entry, the fetch attempts and the current exported file.  Each summary
is a hash aggregate on (zone, year) with map-side partial aggregation, so the
joins meet co-partitioned tables of one row per unit and never move raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridseries.operators.archive import current_files
from gridseries.operators.ledger import merge_status
from gridseries.operators.requests import catalog_zones

UNIT = ["zone", "year"]


def requested_units(requests: DataFrame, zones: DataFrame) -> DataFrame:
    """Distinct units requested with a catalog zone (exact match), with how many
    runs asked for each and when it was first requested."""
    valid = requests.join(catalog_zones(zones), "zone", "left_semi")
    return valid.groupBy(*UNIT).agg(F.count_distinct("run_id").alias("n_runs"),
                                    F.min("requested_at").alias("first_requested"))


def fetch_summary(responses: DataFrame) -> DataFrame:
    """Per unit: fetch attempts and the latest fetch time (bodies are not read)."""
    return responses.groupBy(*UNIT).agg(F.count(F.lit(1)).alias("n_fetches"),
                                        F.max("fetched_at").alias("last_fetched_at"))


def unit_status_snapshot(requests: DataFrame, zones: DataFrame, ledger: DataFrame,
                         responses: DataFrame, files: DataFrame) -> DataFrame:
    """Per valid requested unit: current status (0 without a ledger entry), the latest
    entry's outcome, run, rows and time, fetch attempts, and the current export."""
    current = merge_status(ledger).select(
        *UNIT, "status", F.col("outcome").alias("last_outcome"), F.col("run_id").alias("last_run_id"),
        "n_rows", F.col("logged_at").alias("last_logged_at"))
    exports = current_files(files).select(*UNIT, "current_path", F.col("file_rows").alias("archive_rows"))
    j = (requested_units(requests, zones)
         .join(current, UNIT, "left")
         .join(fetch_summary(responses), UNIT, "left")
         .join(exports, UNIT, "left"))
    return j.select(
        *UNIT, "n_runs", "first_requested",
        F.coalesce(F.col("status"), F.lit(0)).cast("int").alias("status"),
        "last_outcome", "last_run_id", "n_rows", "last_logged_at",
        F.coalesce(F.col("n_fetches"), F.lit(0)).cast("long").alias("n_fetches"), "last_fetched_at",
        F.col("current_path").isNotNull().alias("has_archive"), "archive_rows", "current_path")
