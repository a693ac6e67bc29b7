"""Backfill requests: unit grids, zone validation and run descriptions.

Zones are compared exactly as typed: no trimming or case folding, so a padded
or lower-case code is unsupported.  A run with any unsupported zone fails
before anything is fetched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridseries.operators.joins import broadcast_if_small

UNIT = ["zone", "year"]

# Years the platform publishes; requests outside are reported as odd.
FIRST_YEAR, LAST_YEAR = 2010, 2025


def catalog_zones(zones: DataFrame) -> DataFrame:
    """Distinct catalog zone codes (one row per code)."""
    return zones.select("zone").distinct()


def unit_grid(requests: DataFrame) -> DataFrame:
    """Per run, every pair of its distinct requested years and zones."""
    years = requests.select("run_id", "year").distinct()
    zones = requests.select("run_id", "zone").distinct()
    return zones.join(years, "run_id", "inner").select("run_id", "zone", "year")


def with_catalog_flag(requests: DataFrame, zones: DataFrame) -> DataFrame:
    """Requests with ``supported`` = the zone is in the catalog by exact match."""
    cat = catalog_zones(zones).withColumn("supported", F.lit(True))
    return (requests.join(cat, "zone", "left")
            .withColumn("supported", F.coalesce(F.col("supported"), F.lit(False))))


def unsupported_zones(requests: DataFrame, zones: DataFrame) -> DataFrame:
    """Per run, requested zones missing from the catalog and how often they were asked for."""
    return (requests.join(catalog_zones(zones), "zone", "left_anti")
            .groupBy("run_id", "zone").agg(F.count(F.lit(1)).alias("n_requests")))


def period_bounds(years: DataFrame) -> DataFrame:
    """Request bounds ``YYYY01010000`` and ``YYYY12312359`` of each distinct year."""
    y = F.col("year").cast("long")
    return (years.select("year").distinct()
            .select("year", (y * 100000000 + 1010000).alias("period_start"),
                    (y * 100000000 + 12312359).alias("period_end")))


def rejected_runs(requests: DataFrame, zones: DataFrame) -> DataFrame:
    """Per run: valid or not, its unsupported zones (sorted), and distinct units requested."""
    flagged = with_catalog_flag(requests, zones)
    return flagged.groupBy("run_id").agg(
        F.bool_and("supported").alias("valid"),
        F.sort_array(F.collect_set(F.when(~F.col("supported"), F.col("zone")))).alias("bad_zones"),
        F.count_distinct("zone", "year").alias("n_units"))


def run_summary(requests: DataFrame, zones: DataFrame) -> DataFrame:
    """Per run: size, repeats, distinct years and zones, odd years, validity."""
    flagged = with_catalog_flag(requests, zones)
    odd = F.when((F.col("year") < FIRST_YEAR) | (F.col("year") > LAST_YEAR), F.col("year"))
    agg = flagged.groupBy("run_id").agg(
        F.bool_or("resume").alias("resume"),
        F.min("requested_at").alias("requested_at"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("zone", "year").alias("n_units"),
        F.count_distinct("year").alias("n_years"),
        F.count_distinct("zone").alias("n_zones"),
        F.count_distinct(odd).alias("odd_years"),
        F.bool_and("supported").alias("valid"))
    return agg.select("run_id", "resume", "requested_at", "n_rows", "n_units",
                      (F.col("n_rows") - F.col("n_units")).alias("n_repeats"),
                      "n_years", "n_zones", "odd_years", "valid")


def requested_never_fetched(requests: DataFrame, zones: DataFrame, responses: DataFrame) -> DataFrame:
    """Valid requested units without any fetch attempt."""
    valid = requests.join(catalog_zones(zones), "zone", "left_semi")
    units = valid.groupBy(*UNIT).agg(F.min("requested_at").alias("first_requested"),
                                     F.count_distinct("run_id").alias("n_runs"))
    fetched = responses.select(*UNIT).distinct()
    return units.join(fetched, UNIT, "left_anti")


def suggest_zones(requests: DataFrame, zones: DataFrame, max_distance: int = 3) -> DataFrame:
    """For each unsupported zone text the catalog zones that were probably meant.

    Texts are compared without case and white space at their edges, by the fewest characters to
    insert, delete or replace.  ``suggestions`` holds all zones at the smallest ``distance``, if that is
    at most ``max_distance``.  Only texts of nearly equal length meet, so the join is by length.
    """
    def plain(zone: str) -> Column:
        return F.lower(F.regexp_replace(zone, r"(?U)^\s+|\s+$", ""))

    asked = (requests.join(catalog_zones(zones), "zone", "left_anti").where("zone is not null")
             .groupBy("zone").agg(F.count_distinct("run_id").alias("n_runs")).withColumn("_text", plain("zone")))
    near = F.sequence(F.length("_known") - max_distance, F.length("_known") + max_distance)
    catalog = (catalog_zones(zones).where("zone is not null").select(F.col("zone").alias("_zone"), plain("zone").alias("_known"))
               .select("_zone", "_known", F.explode(near).alias("_length")))
    distance = F.levenshtein("_text", "_known")
    met = (asked.join(broadcast_if_small(catalog), F.length("_text") == F.col("_length"), "left")
           .groupBy("zone", "n_runs").agg(F.collect_list(F.struct(distance.alias("distance"), "_zone")).alias("_met")))
    least = F.array_min(F.transform("_met", lambda m: m["distance"]))
    chosen = F.transform(F.filter("_met", lambda m: m["distance"] == F.col("distance")), lambda m: m["_zone"])
    return (met.withColumn("distance", F.when(least <= max_distance, least).cast("int"))
            .select("zone", F.sort_array(F.coalesce(chosen, F.array().cast("array<string>"))).alias("suggestions"),
                    "distance", "n_runs"))
