"""Data-quality audits over flat generation records.

All of these are hash aggregations with map-side partial aggregation, so a hot
zone or unit is combined inside each task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridseries.functions.codes import is_mapped_code
from gridseries.functions.timestamps import RESOLUTION_MINUTES
from gridseries.operators.joins import broadcast_measured

UNIT = ["zone", "year"]

# Every field of a flat record except its id, used to recognise exact copies.
RECORD_VALUE_COLUMNS = ["zone", "year", "psr_type", "resource_name", "resource_mrid",
                        "point_quantity", "quantity_measure_unit_name", "period_resolution",
                        "point_position", "timestamp"]

# Quantities above this many MW are implausible for a single plant.
MAX_PLAUSIBLE_MW = 100000.0


def null_field_profile(records: DataFrame) -> DataFrame:
    """Per unit, how many records lack each required field (empty text is present)."""
    def nulls(c):
        return F.count_if(F.col(c).isNull())
    return records.groupBy(*UNIT).agg(
        F.count(F.lit(1)).alias("n_records"),
        nulls("psr_type").alias("null_type"),
        nulls("resource_name").alias("null_plant"),
        nulls("point_quantity").alias("null_quantity"),
        nulls("quantity_measure_unit_name").alias("null_unit"),
        nulls("timestamp").alias("null_timestamp"),
    )


def unit_of_measure_audit(records: DataFrame, expected: str = "MW") -> DataFrame:
    """Records per (zone, unit of measure) whose unit is not exactly ``expected``."""
    unit = F.col("quantity_measure_unit_name")
    return (records.where(unit.isNull() | (unit != F.lit(expected)))
            .groupBy("zone", unit.alias("unit"))
            .agg(F.count(F.lit(1)).alias("n_records")))


def resolution_mix(records: DataFrame) -> DataFrame:
    """Points per (zone, resolution), with null timestamps and whether the resolution is known."""
    res = F.col("period_resolution")
    return (records.groupBy("zone", res.alias("resolution"))
            .agg(F.count(F.lit(1)).alias("n_points"),
                 F.count_if(F.col("timestamp").isNull()).alias("n_null_ts"))
            .withColumn("known", F.col("resolution").isin(*RESOLUTION_MINUTES)))


def unit_time_span(records: DataFrame) -> DataFrame:
    """Per unit: first and last point time, distinct timestamps and distinct plants."""
    return records.groupBy(*UNIT).agg(
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
        F.count_distinct("timestamp").alias("n_distinct_ts"),
        F.count_distinct("resource_mrid").alias("n_plants"),
    )


def year_start(year_col) -> F.Column:
    """Midnight of 1 January of a year, in UTC."""
    return F.make_timestamp(year_col, F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))


def out_of_year_records(records: DataFrame) -> DataFrame:
    """Units with records timed before or after their requested year (they stay filed there)."""
    ts = F.col("timestamp")
    agg = records.groupBy(*UNIT).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(ts < year_start(F.col("year"))).alias("n_before"),
        F.count_if(ts >= year_start(F.col("year") + 1)).alias("n_after"),
        F.count_if(ts.isNull()).alias("n_null_ts"),
    )
    return agg.where((F.col("n_before") + F.col("n_after")) > 0)


def duplicate_records(records: DataFrame) -> DataFrame:
    """Groups of records equal in every field but the id (nulls equal), with their size.

    Most records occur once.  Counting hashes, which take little memory, finds those that may not, and only
    these are compared in full.
    """
    hashed = records.withColumn("_hash", F.xxhash64(*RECORD_VALUE_COLUMNS))
    repeated = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where("_n >= 2").select("_hash")
    return (hashed.join(broadcast_measured(repeated), "_hash", "left_semi").groupBy(*RECORD_VALUE_COLUMNS)
            .agg(F.min("record_id").alias("first_record_id"), F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2)
            .select("zone", "year", "first_record_id", "copies"))


def conflicting_points(records: DataFrame) -> DataFrame:
    """Plant readings at one time reported with two or more different quantities."""
    q = F.col("point_quantity")
    return (records.where(F.col("timestamp").isNotNull())
            .groupBy("zone", "year", F.col("resource_mrid").alias("mrid"), "timestamp")
            .agg(F.count(F.lit(1)).alias("n_records"), F.count_distinct(q).alias("n_values"),
                 F.min(q).alias("min_q"), F.max(q).alias("max_q"))
            .where(F.col("n_values") >= 2))


def suspect_quantities(records: DataFrame, max_mw: float = MAX_PLAUSIBLE_MW) -> DataFrame:
    """Negative or implausibly large quantities, one row per record."""
    q = F.col("point_quantity")
    reason = F.when(q < 0, F.lit("negative")).when(q > F.lit(max_mw), F.lit("too_large"))
    return (records.where(q.isNotNull())
            .select("record_id", "zone", "year", F.col("resource_mrid").alias("mrid"),
                    F.col("resource_name").alias("plant_name"), q.alias("quantity"),
                    reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def normal_plant_name(name) -> F.Column:
    """Plant name with white space runs (any Unicode space, line breaks) collapsed,
    trimmed and lower-cased."""
    return F.lower(F.trim(F.regexp_replace(name, r"(?U)\s+", " ")))


def plant_name_variants(records: DataFrame) -> DataFrame:
    """Names of one plant that differ only in case or white space."""
    names = (records.where(F.col("resource_name").isNotNull())
             .select(F.col("resource_mrid").alias("mrid"), F.col("resource_name").alias("name"))
             .distinct())
    return (names.groupBy("mrid", normal_plant_name(F.col("name")).alias("normal_name"))
            .agg(F.count(F.lit(1)).cast("int").alias("n_variants"),
                 F.sort_array(F.collect_list("name")).alias("variants"))
            .where(F.col("n_variants") >= 2))


def plant_type_conflicts(records: DataFrame) -> DataFrame:
    """Plants reported under two or more raw production-type codes."""
    codes = (records.where(F.col("psr_type").isNotNull())
             .select(F.col("resource_mrid").alias("mrid"), F.col("psr_type").alias("code"))
             .distinct())
    return (codes.groupBy("mrid")
            .agg(F.sort_array(F.collect_list("code")).alias("codes"),
                 F.count(F.lit(1)).cast("int").alias("n_codes"))
            .where(F.col("n_codes") >= 2))


def plant_registry(records: DataFrame) -> DataFrame:
    """One row per (zone, plant): most common name and type code, period seen, record count.

    Ties go to the smallest text by code point.  The records are read once and reduced to one
    row per spelling and code of a plant; only that small table is ordered per plant.
    """
    keys = ["zone", "mrid"]
    spellings = (records.groupBy("zone", F.col("resource_mrid").alias("mrid"), F.col("resource_name").alias("name"),
                                 F.col("psr_type").alias("type_code"))
                 .agg(F.count(F.lit(1)).alias("n"), F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
                 .repartition(*keys))

    def most_frequent(value: str) -> Column:
        times = F.col(f"_{value}")
        return F.min_by(value, F.when(F.col(value).isNotNull(), F.struct(-times, F.col(value)))).alias(value)

    for value in ("name", "type_code"):
        spellings = spellings.withColumn(f"_{value}", F.sum("n").over(Window.partitionBy(*keys, value)))
    return spellings.groupBy(*keys).agg(
        most_frequent("name"), most_frequent("type_code"), F.min("first").alias("first_seen"),
        F.max("last").alias("last_seen"), F.sum("n").alias("n_records"))


def unmapped_code_report(records: DataFrame, codes: dict[str, str] | None = None) -> DataFrame:
    """Raw codes per zone that fail decoding (null is its own group) and would be dropped."""
    return (records.where(~is_mapped_code("psr_type", codes))
            .groupBy("zone", F.col("psr_type").alias("raw_code"))
            .agg(F.count(F.lit(1)).alias("n_records"),
                 F.count_distinct("year").alias("n_units")))


def zone_activity_violations(records: DataFrame, zones: DataFrame) -> DataFrame:
    """Units filed under a year outside the zone's publication period."""
    per_unit = records.groupBy(*UNIT).agg(F.count(F.lit(1)).alias("n_records"))
    catalog = zones.groupBy("zone").agg(F.min("first_year").alias("first_year"),
                                        F.max("last_year").alias("last_year"))
    j = per_unit.join(catalog, "zone", "inner")
    bad = (F.col("year") < F.col("first_year")) | (
        F.col("last_year").isNotNull() & (F.col("year") > F.col("last_year")))
    return j.where(bad).select("zone", "year", "first_year", "last_year", "n_records")


def approx_distinct_plants(records: DataFrame) -> DataFrame:
    """Distinct plants per unit and the record count.

    The count is exact: one row per (unit, plant) is left after a map-side aggregate, and
    plants per unit number in the hundreds, far less than a sketch per unit and task would hold.
    """
    plants = records.groupBy(*UNIT, "resource_mrid").agg(F.count(F.lit(1)).alias("_n"))
    return plants.groupBy(*UNIT).agg(F.count("resource_mrid").alias("n_plants"), F.sum("_n").alias("n_records"))


def approx_quantity_quantiles(records: DataFrame, accuracy: int = 10000,
                              codes: dict[str, str] | None = None) -> DataFrame:
    """Approximate median and 95th percentile of quantity per decoded production type."""
    from gridseries.functions.codes import decode_production_type
    rows = (records.select(decode_production_type("psr_type", codes).alias("production_type"),
                           F.col("point_quantity").alias("q"))
            .where(F.col("production_type").isNotNull() & F.col("q").isNotNull()))
    agg = rows.groupBy("production_type").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("q", [0.5, 0.95], accuracy).alias("_p"))
    return agg.select("production_type", "n", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p95"))


def dedupe_generation(generation: DataFrame) -> DataFrame:
    """Generation rows with exact repeats inside a unit removed, keeping the first row index."""
    values = ["zone", "year", "production_type", "plant_name", "quantity", "unit", "timestamp"]
    return (generation.groupBy(*values).agg(F.min("row_index").alias("row_index"))
            .select("zone", "year", "row_index", "production_type", "plant_name", "quantity",
                    "unit", "timestamp"))


def series_completeness(records: DataFrame) -> DataFrame:
    """Per plant series (zone, year, plant, resolution): distinct point times present
    against the steps expected between its first and last point.

    Only known resolutions and non-null timestamps count; ``completeness`` is
    ``n_points / expected_points`` (1.0 for a gap-free series).
    """
    from gridseries.functions.timestamps import resolution_minutes

    minutes = resolution_minutes("period_resolution")
    rows = (records.where(F.col("timestamp").isNotNull())
            .withColumn("_step", minutes).where(F.col("_step").isNotNull()))
    agg = rows.groupBy("zone", "year", F.col("resource_mrid").alias("mrid"),
                       F.col("period_resolution").alias("resolution"), "_step").agg(
        F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"),
        F.count_distinct("timestamp").alias("n_points"))
    span_us = F.unix_micros("last_ts") - F.unix_micros("first_ts")
    expected = (F.floor(span_us / (F.col("_step").cast("long") * F.lit(60_000_000))) + 1).cast("long")
    return agg.select("zone", "year", "mrid", "resolution", "first_ts", "last_ts", "n_points",
                      expected.alias("expected_points"),
                      (F.col("n_points") / expected).alias("completeness"))


def series_gap_ranges(records: DataFrame) -> DataFrame:
    """Runs of missing time steps inside each plant series (zone, year, plant, resolution).

    For consecutive distinct point times ``a < b`` of a series with ``b - a`` longer
    than one step, one row: ``gap_start = a + step``, ``gap_end = b - step`` and
    ``n_missing`` grid steps strictly between them.  Only known resolutions and
    non-null timestamps count.  A series holds at most one point per step of its
    year, so ordering it in one window partition is bounded by the calendar.
    """
    from gridseries.functions.timestamps import resolution_minutes

    series = ["zone", "year", "mrid", "resolution"]
    points = (records.where(F.col("timestamp").isNotNull())
              .select("zone", "year", F.col("resource_mrid").alias("mrid"),
                      F.col("period_resolution").alias("resolution"),
                      resolution_minutes("period_resolution").cast("long").alias("_step"), "timestamp")
              .where(F.col("_step").isNotNull()).distinct())
    nxt = F.lead("timestamp").over(Window.partitionBy(*series).orderBy("timestamp"))
    step_us = F.col("_step") * F.lit(60_000_000)
    diff_us = F.unix_micros("_next") - F.unix_micros("timestamp")
    return (points.withColumn("_next", nxt).where(diff_us > step_us)
            .select(*series,
                    F.timestamp_add("MINUTE", F.col("_step"), F.col("timestamp")).alias("gap_start"),
                    F.timestamp_add("MINUTE", -F.col("_step"), F.col("_next")).alias("gap_end"),
                    (F.ceil(diff_us / step_us) - 1).cast("long").alias("n_missing")))
