"""Readings over time: versions across fetches, plants behind archived names, and one history of all sources."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridseries.operators import documents
from gridseries.operators.joins import broadcast_measured
from gridseries.operators.quality import normal_plant_name

UNIT = ["zone", "year"]
READING = [*UNIT, "mrid", "timestamp"]


def reading_versions(responses: DataFrame) -> DataFrame:
    """Every value a plant reading had, with the time from and to which it was the known one.

    A unit's written responses, by fetch time, are its snapshots.  A version is a run of
    successive snapshots that hold the reading with the same quantity; it ends with the first
    snapshot that changes or lacks it (``valid_to`` null: still known).  If a body repeats a
    reading, its last one counts.  Readings without plant code or time are left out.
    """
    by_fetch = Window.partitionBy(*UNIT).orderBy("fetched_at", "response_id")
    snapshots = broadcast_measured(
        documents.classify_outcomes(responses).where(F.col("outcome") == "WRITTEN")
        .select("response_id", F.row_number().over(by_fetch).alias("_n"), F.col("fetched_at").alias("_from"),
                F.lead("fetched_at").over(by_fetch).alias("_to")))
    rows = documents.normalize_responses(responses, extra=("mrid",))
    readings = (rows.where(F.col("mrid").isNotNull() & F.col("timestamp").isNotNull())
                .repartition(*READING).groupBy(*READING, "response_id")
                .agg(F.max_by("quantity", "row_index").alias("quantity")).join(snapshots, "response_id"))
    order = Window.partitionBy(*READING).orderBy("_n")
    same = ((F.lag("_n").over(order) == F.col("_n") - 1)
            & F.lag("quantity").over(order).eqNullSafe(F.col("quantity")))
    runs = (readings.withColumn("_start", F.when(same, 0).otherwise(1))
            .withColumn("_version", F.sum("_start").over(order)))
    return (runs.groupBy(*READING, "_version")
            .agg(F.min_by(F.struct("response_id", "quantity", F.col("_from").alias("valid_from")), "_n").alias("_first"),
                 F.max_by("_to", "_n").alias("valid_to"))
            .select(*READING, "_first.*", "valid_to"))


def link_plant_names(archived: DataFrame, records: DataFrame) -> DataFrame:
    """Plant codes reported under each archived (zone, plant name), ignoring case and extra white space.

    Archived rows are counted per name before the join, and records reduced to their distinct
    names and codes, so neither table is shuffled row by row.
    """
    names = archived.where(F.col("plant_name").isNotNull()).groupBy("zone", "plant_name").agg(
        F.count(F.lit(1)).alias("n_rows"))
    known = (records.where(F.col("resource_name").isNotNull() & F.col("resource_mrid").isNotNull())
             .select("zone", "resource_name", "resource_mrid").distinct()
             .groupBy("zone", normal_plant_name(F.col("resource_name")).alias("_name"))
             .agg(F.sort_array(F.collect_set("resource_mrid")).alias("mrids")))
    mrids = F.coalesce("mrids", F.array().cast("array<string>"))
    match = F.when(F.size("mrids") == 0, "none").when(F.size("mrids") == 1, "one").otherwise("several")
    return (names.withColumn("_name", normal_plant_name(F.col("plant_name"))).join(known, ["zone", "_name"], "left")
            .select("zone", "plant_name", "n_rows", mrids.alias("mrids")).withColumn("match", match))


def name_archived_plants(archived: DataFrame, records: DataFrame) -> DataFrame:
    """Archived rows with the ``mrid`` of their plant, where its name belongs to exactly one code."""
    links = link_plant_names(archived, records).where(F.col("match") == "one")
    return archived.join(broadcast_measured(links.select("zone", "plant_name", F.col("mrids")[0].alias("mrid"))),
                         ["zone", "plant_name"])


def merge_histories(sources: dict[str, DataFrame]) -> DataFrame:
    """One value per plant and time from several sources of readings, given best first.

    Each source has zone, mrid, timestamp, year, row_index, production_type, quantity and unit.
    Within a source the row filed under the highest year counts, then that with the highest row
    index.  The best source that has a reading gives its values; ``sources`` lists all that have
    it, and ``conflict`` tells whether their quantities differ.  Rows without plant code, time or
    quantity are left out.  All sources are merged in one aggregation, which combines rows
    before they are shuffled.
    """
    columns = ["zone", "mrid", "timestamp", "year", "row_index", "production_type", "quantity", "unit"]
    rows = reduce(DataFrame.unionByName,
                  [table.select(*columns, F.lit(name).alias("source")) for name, table in sources.items()])
    value = F.struct("production_type", "quantity", "unit", "source")
    newest = [F.max_by(value, F.when(F.col("source") == name, F.struct("year", "row_index"))).alias(f"_{i}")
              for i, name in enumerate(sources)]
    readings = (rows.dropna(subset=["mrid", "timestamp", "quantity"]).groupBy("zone", "mrid", "timestamp").agg(*newest)
                .select("zone", "mrid", "timestamp", F.array_compact(F.array(*[f"_{i}" for i in range(len(sources))])).alias("_all")))
    return readings.select("zone", "mrid", "timestamp", F.col("_all")[0].alias("_best"), "_all").select(
        "zone", "mrid", "timestamp", "_best.*", F.col("_all.source").alias("sources"),
        (F.size(F.array_distinct("_all.quantity")) > 1).alias("conflict"))
