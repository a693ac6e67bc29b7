"""Energy and output figures from the cleaned generation rows.

Energy of a point is its quantity (MW) times the length of its resolution step
in hours; points with an unknown resolution or a null quantity carry no energy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridseries.functions.timestamps import resolution_hours, utc_date

UNIT = ["zone", "year"]


def energy_points(generation: DataFrame, resolution: str = "period_resolution") -> DataFrame:
    """Generation rows that carry energy, with ``energy_mwh`` per row."""
    hours = resolution_hours(resolution)
    return (generation.withColumn("_hours", hours)
            .where(F.col("_hours").isNotNull() & F.col("quantity").isNotNull())
            .withColumn("energy_mwh", F.col("quantity") * F.col("_hours"))
            .drop("_hours"))


def energy_by_type_year(generation: DataFrame) -> DataFrame:
    """Energy (MWh) and point count per zone, year and production type."""
    return (energy_points(generation).groupBy("zone", "year", "production_type")
            .agg(F.sum("energy_mwh").alias("energy_mwh"), F.count(F.lit(1)).alias("n_points")))


def generation_mix_share(energy: DataFrame) -> DataFrame:
    """Share of each production type in its unit's energy; null when the unit total is <= 0."""
    total = F.sum("energy_mwh").over(Window.partitionBy(*UNIT))
    share = F.when(F.col("_total") > 0, F.col("energy_mwh") / F.col("_total"))
    return (energy.withColumn("_total", total)
            .select("zone", "year", "production_type", share.alias("share")))


def top_plants_by_energy(generation: DataFrame, k: int = 10, plant: str = "mrid") -> DataFrame:
    """The ``k`` plants with the most energy per unit; ties by plant code ascending."""
    per_plant = (energy_points(generation).groupBy("zone", "year", plant)
                 .agg(F.sum("energy_mwh").alias("energy_mwh")))
    order = Window.partitionBy(*UNIT).orderBy(F.col("energy_mwh").desc(), F.col(plant).asc())
    return (per_plant.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k)
            .select("zone", "year", F.col("rank").cast("int").alias("rank"), plant, "energy_mwh"))


def daily_peak_by_zone(generation: DataFrame) -> DataFrame:
    """Per zone and UTC day: the highest total output over plants and when it first occurred."""
    totals = (generation.where(F.col("timestamp").isNotNull() & F.col("quantity").isNotNull())
              .groupBy("zone", "timestamp").agg(F.sum("quantity").alias("total")))
    return (totals.groupBy("zone", utc_date("timestamp").alias("day"))
            .agg(F.max("total").alias("peak_mw"),
                 F.min_by("timestamp", F.struct(-F.col("total"), F.col("timestamp"))).alias("peak_at")))


def hourly_output_profile(generation: DataFrame) -> DataFrame:
    """Average daily shape of output: per zone, production type and UTC hour of day,
    the mean and peak quantity of the points at that hour and their count.

    Points without a timestamp or quantity carry no hour or value and are left out;
    one hash aggregate with map-side combining, so a hot zone is reduced in place.
    """
    hour = (F.floor(F.unix_seconds("timestamp") / F.lit(3600)) % F.lit(24)).cast("int")
    rows = generation.where(F.col("timestamp").isNotNull() & F.col("quantity").isNotNull())
    return (rows.groupBy("zone", "production_type", hour.alias("hour"))
            .agg(F.avg("quantity").alias("mean_mw"), F.max("quantity").alias("peak_mw"),
                 F.count(F.lit(1)).alias("n_points")))


def generation_with_zone_info(generation: DataFrame, zones: DataFrame) -> DataFrame:
    """Generation rows with the zone's country and area name; no row is dropped or repeated."""
    catalog = zones.groupBy("zone").agg(F.min(F.struct("country", "area_name")).alias("_z"))
    return (generation.join(catalog, "zone", "left")
            .select("zone", "year", "row_index", F.col("_z.country").alias("country"),
                    F.col("_z.area_name").alias("area_name"), "production_type", "quantity",
                    "timestamp"))


def plant_capacity_estimate(generation: DataFrame, plant: str = "mrid", accuracy: int = 10000) -> DataFrame:
    """Per zone, plant and year: the 99th percentile of reported output as an estimate of
    installed capacity, the peak, the point count and the plant's most reported type.

    Percentiles are approximate sketches merged map-side (rank error about
    1/``accuracy`` of the points), so a plant with many points costs no sort.
    """
    rows = generation.where(F.col("quantity").isNotNull())
    stats = rows.groupBy("zone", plant, "year").agg(
        F.percentile_approx("quantity", 0.99, accuracy).alias("capacity_mw"),
        F.max("quantity").alias("peak_mw"),
        F.count(F.lit(1)).alias("n_points"))
    types = (rows.groupBy("zone", plant, "year", "production_type").agg(F.count(F.lit(1)).alias("_c"))
             .groupBy("zone", plant, "year")
             .agg(F.min_by("production_type", F.struct(-F.col("_c"), F.col("production_type")))
                  .alias("production_type")))
    return stats.join(types, ["zone", plant, "year"], "left").select(
        "zone", plant, "year", "production_type", "capacity_mw", "peak_mw", "n_points")
