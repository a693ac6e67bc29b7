"""Jobs over the flat generation records (``gen_records``).

Each job takes the session and the folder holding the tables and returns a
DataFrame.  Where SQL can state the result exactly, a reference query over
the same tables sits beside the job (``*_SQL``); tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridseries.functions.codes import decode_production_type as decode_expr
from gridseries.operators import energy, normalize, quality
from gridseries.plans.common import CODES_SQL, GENERATION_CTE_SQL, STEPS_SQL
from gridseries.sources.tables import read_table


def _records(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "gen_records")


def generation_rows(spark: SparkSession, base: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """The cleaned generation table, optionally carrying more source columns."""
    return normalize.normalize_generation(_records(spark, base), extra=extra)


# --- the cleaning steps ---------------------------------------------------------------

def normalize_generation(spark: SparkSession, base: str) -> DataFrame:
    """Typed, decoded generation rows of every unit: rejected units removed, rows
    numbered in source order before unmapped codes are dropped."""
    return generation_rows(spark, base)


NORMALIZE_GENERATION_SQL = f"""
WITH {GENERATION_CTE_SQL}
SELECT zone, year, row_index, production_type, plant_name, quantity, unit, timestamp
FROM generation
"""


def project_records(spark: SparkSession, base: str) -> DataFrame:
    """The five relevant fields under their short names, with id, zone and year."""
    return normalize.project_records(_records(spark, base))


PROJECT_RECORDS_SQL = """
SELECT record_id, zone, year, psr_type AS production_type, resource_name AS plant_name,
       point_quantity AS quantity, quantity_measure_unit_name AS unit, timestamp
FROM gen_records
"""


def check_required_columns(spark: SparkSession, base: str) -> DataFrame:
    """Per unit: whether each required field appears in some record, and which do not."""
    return normalize.check_required_columns(normalize.project_records(_records(spark, base)))


CHECK_REQUIRED_COLUMNS_SQL = """
WITH f AS (
  SELECT zone, year, count(*) AS n_records,
         count(psr_type) > 0 AS a, count(resource_name) > 0 AS b, count(point_quantity) > 0 AS c,
         count(quantity_measure_unit_name) > 0 AS d, count(timestamp) > 0 AS e
  FROM gen_records GROUP BY zone, year)
SELECT zone, year, n_records, a AND b AND c AND d AND e AS passes,
       list_filter([CASE WHEN NOT a THEN 'production_type' END, CASE WHEN NOT b THEN 'plant_name' END,
                    CASE WHEN NOT c THEN 'quantity' END, CASE WHEN NOT d THEN 'unit' END,
                    CASE WHEN NOT e THEN 'timestamp' END], lambda x: x IS NOT NULL) AS missing
FROM f
"""


def add_row_index(spark: SparkSession, base: str) -> DataFrame:
    """Every record numbered from 0 within its unit in record-id order."""
    recs = _records(spark, base).select("record_id", "zone", "year")
    return normalize.add_row_index(recs).select("record_id", "zone", "year", "row_index")


ADD_ROW_INDEX_SQL = """
SELECT record_id, zone, year,
       row_number() OVER (PARTITION BY zone, year ORDER BY record_id) - 1 AS row_index
FROM gen_records
"""


def decode_production_type(spark: SparkSession, base: str) -> DataFrame:
    """Each record's raw production-type code beside its label (null when unknown)."""
    recs = _records(spark, base)
    return recs.select("record_id", F.col("psr_type").alias("raw_code"),
                       decode_expr("psr_type").alias("label"))


DECODE_PRODUCTION_TYPE_SQL = f"""
SELECT r.record_id, r.psr_type AS raw_code, c.label
FROM gen_records r LEFT JOIN (SELECT * FROM {CODES_SQL}) c ON c.code = r.psr_type
"""


def drop_unmapped(spark: SparkSession, base: str) -> DataFrame:
    """Records whose production type decodes, with the label."""
    recs = _records(spark, base).select("record_id", decode_expr("psr_type").alias("production_type"))
    return normalize.drop_unmapped(recs)


DROP_UNMAPPED_SQL = f"""
SELECT r.record_id, c.label AS production_type
FROM gen_records r JOIN (SELECT * FROM {CODES_SQL}) c ON c.code = r.psr_type
"""


def unit_row_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per unit: records in, rejected or not, rows kept and dropped by the cleaning."""
    return normalize.unit_row_counts(_records(spark, base))


UNIT_ROW_COUNTS_SQL = f"""
WITH {GENERATION_CTE_SQL},
kept AS (SELECT zone, year, count(*) AS n FROM generation GROUP BY zone, year),
units AS (SELECT zone, year, count(*) AS n_in FROM gen_records GROUP BY zone, year)
SELECT u.zone, u.year, u.n_in,
       NOT EXISTS (SELECT 1 FROM passing p WHERE p.zone = u.zone AND p.year = u.year) AS rejected,
       coalesce(k.n, 0) AS n_out, u.n_in - coalesce(k.n, 0) AS n_dropped
FROM units u LEFT JOIN kept k ON k.zone = u.zone AND k.year = u.year
"""


def dedupe_generation(spark: SparkSession, base: str) -> DataFrame:
    """The generation table without exact repeats inside a unit (first row kept)."""
    return quality.dedupe_generation(generation_rows(spark, base))


DEDUPE_GENERATION_SQL = f"""
WITH {GENERATION_CTE_SQL}
SELECT zone, year, min(row_index) AS row_index, production_type, plant_name, quantity, unit,
       timestamp
FROM generation
GROUP BY zone, year, production_type, plant_name, quantity, unit, timestamp
"""


# --- audits ---------------------------------------------------------------------------

def null_field_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per unit, how many records lack each required field."""
    return quality.null_field_profile(_records(spark, base))


NULL_FIELD_PROFILE_SQL = """
SELECT zone, year, count(*) AS n_records,
       count(*) - count(psr_type) AS null_type, count(*) - count(resource_name) AS null_plant,
       count(*) - count(point_quantity) AS null_quantity,
       count(*) - count(quantity_measure_unit_name) AS null_unit,
       count(*) - count(timestamp) AS null_timestamp
FROM gen_records GROUP BY zone, year
"""


def unit_of_measure_audit(spark: SparkSession, base: str) -> DataFrame:
    """Records per zone whose unit of measure is not exactly MW."""
    return quality.unit_of_measure_audit(_records(spark, base))


UNIT_OF_MEASURE_AUDIT_SQL = """
SELECT zone, quantity_measure_unit_name AS unit, count(*) AS n_records
FROM gen_records
WHERE quantity_measure_unit_name IS DISTINCT FROM 'MW'
GROUP BY zone, quantity_measure_unit_name
"""


def resolution_mix(spark: SparkSession, base: str) -> DataFrame:
    """Points per zone and resolution, exposing resolutions that give no timestamp."""
    return quality.resolution_mix(_records(spark, base))


RESOLUTION_MIX_SQL = f"""
SELECT zone, period_resolution AS resolution, count(*) AS n_points,
       count(*) FILTER (WHERE timestamp IS NULL) AS n_null_ts,
       period_resolution IN (SELECT resolution FROM {STEPS_SQL}) AS known
FROM gen_records GROUP BY zone, period_resolution
"""


def unit_time_span(spark: SparkSession, base: str) -> DataFrame:
    """Per unit: earliest and latest point time, distinct timestamps and plants."""
    return quality.unit_time_span(_records(spark, base))


UNIT_TIME_SPAN_SQL = """
SELECT zone, year, min(timestamp) AS first_ts, max(timestamp) AS last_ts,
       count(DISTINCT timestamp) AS n_distinct_ts, count(DISTINCT resource_mrid) AS n_plants
FROM gen_records GROUP BY zone, year
"""


def out_of_year_records(spark: SparkSession, base: str) -> DataFrame:
    """Units with records timed outside their requested year."""
    return quality.out_of_year_records(_records(spark, base))


OUT_OF_YEAR_RECORDS_SQL = """
WITH c AS (
  SELECT zone, year, count(*) AS n_records,
         count(*) FILTER (WHERE timestamp < make_timestamptz(year, 1, 1, 0, 0, 0.0, 'UTC')) AS n_before,
         count(*) FILTER (WHERE timestamp >= make_timestamptz(year + 1, 1, 1, 0, 0, 0.0, 'UTC')) AS n_after,
         count(*) FILTER (WHERE timestamp IS NULL) AS n_null_ts
  FROM gen_records GROUP BY zone, year)
SELECT * FROM c WHERE n_before + n_after > 0
"""


def duplicate_records(spark: SparkSession, base: str) -> DataFrame:
    """Groups of records that repeat each other in every field but the id."""
    return quality.duplicate_records(_records(spark, base))


DUPLICATE_RECORDS_SQL = """
SELECT zone, year, min(record_id) AS first_record_id, count(*) AS copies
FROM gen_records
GROUP BY zone, year, psr_type, resource_name, resource_mrid, point_quantity,
         quantity_measure_unit_name, period_resolution, point_position, timestamp
HAVING count(*) >= 2
"""


def conflicting_points(spark: SparkSession, base: str) -> DataFrame:
    """Plant readings at one time reported with different quantities."""
    return quality.conflicting_points(_records(spark, base))


CONFLICTING_POINTS_SQL = """
SELECT zone, year, resource_mrid AS mrid, timestamp, count(*) AS n_records,
       count(DISTINCT point_quantity) AS n_values, min(point_quantity) AS min_q,
       max(point_quantity) AS max_q
FROM gen_records WHERE timestamp IS NOT NULL
GROUP BY zone, year, resource_mrid, timestamp
HAVING count(DISTINCT point_quantity) >= 2
"""


def suspect_quantities(spark: SparkSession, base: str) -> DataFrame:
    """Points with a negative or implausibly large quantity."""
    return quality.suspect_quantities(_records(spark, base))


SUSPECT_QUANTITIES_SQL = f"""
SELECT record_id, zone, year, resource_mrid AS mrid, resource_name AS plant_name,
       point_quantity AS quantity,
       CASE WHEN point_quantity < 0 THEN 'negative' ELSE 'too_large' END AS reason
FROM gen_records
WHERE point_quantity < 0 OR point_quantity > {quality.MAX_PLAUSIBLE_MW}
"""


def plant_name_variants(spark: SparkSession, base: str) -> DataFrame:
    """Plants whose names differ only in case or white space."""
    return quality.plant_name_variants(_records(spark, base))


PLANT_NAME_VARIANTS_SQL = """
WITH n AS (SELECT DISTINCT resource_mrid AS mrid, resource_name AS name
           FROM gen_records WHERE resource_name IS NOT NULL)
SELECT mrid, lower(trim(regexp_replace(name, '\\s+', ' ', 'g'))) AS normal_name,
       CAST(count(*) AS INTEGER) AS n_variants, list_sort(list(name)) AS variants
FROM n GROUP BY 1, 2 HAVING count(*) >= 2
"""


def plant_type_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Plants reported under more than one production-type code."""
    return quality.plant_type_conflicts(_records(spark, base))


PLANT_TYPE_CONFLICTS_SQL = """
WITH c AS (SELECT DISTINCT resource_mrid AS mrid, psr_type AS code
           FROM gen_records WHERE psr_type IS NOT NULL)
SELECT mrid, list_sort(list(code)) AS codes, CAST(count(*) AS INTEGER) AS n_codes
FROM c GROUP BY mrid HAVING count(*) >= 2
"""


def plant_registry(spark: SparkSession, base: str) -> DataFrame:
    """Registry of plants per zone: most common name and type, period seen."""
    return quality.plant_registry(_records(spark, base))


PLANT_REGISTRY_SQL = """
WITH names AS (
  SELECT zone, resource_mrid AS mrid, resource_name AS name,
         row_number() OVER (PARTITION BY zone, resource_mrid ORDER BY count(*) DESC, resource_name) AS rk
  FROM gen_records WHERE resource_name IS NOT NULL GROUP BY zone, resource_mrid, resource_name),
types AS (
  SELECT zone, resource_mrid AS mrid, psr_type AS type_code,
         row_number() OVER (PARTITION BY zone, resource_mrid ORDER BY count(*) DESC, psr_type) AS rk
  FROM gen_records WHERE psr_type IS NOT NULL GROUP BY zone, resource_mrid, psr_type),
base AS (
  SELECT zone, resource_mrid AS mrid, min(timestamp) AS first_seen, max(timestamp) AS last_seen,
         count(*) AS n_records
  FROM gen_records GROUP BY zone, resource_mrid)
SELECT b.zone, b.mrid, n.name, t.type_code, b.first_seen, b.last_seen, b.n_records
FROM base b
LEFT JOIN names n ON n.zone = b.zone AND n.mrid = b.mrid AND n.rk = 1
LEFT JOIN types t ON t.zone = b.zone AND t.mrid = b.mrid AND t.rk = 1
"""


def unmapped_code_report(spark: SparkSession, base: str) -> DataFrame:
    """Raw production-type codes per zone that fail decoding."""
    return quality.unmapped_code_report(_records(spark, base))


UNMAPPED_CODE_REPORT_SQL = f"""
SELECT zone, psr_type AS raw_code, count(*) AS n_records, count(DISTINCT year) AS n_units
FROM gen_records
WHERE psr_type IS NULL OR psr_type NOT IN (SELECT code FROM {CODES_SQL})
GROUP BY zone, psr_type
"""


def zone_activity_violations(spark: SparkSession, base: str) -> DataFrame:
    """Units filed under years outside the zone's publication period."""
    return quality.zone_activity_violations(_records(spark, base),
                                            read_table(spark, base, "bidding_zones"))


ZONE_ACTIVITY_VIOLATIONS_SQL = """
WITH u AS (SELECT zone, year, count(*) AS n_records FROM gen_records GROUP BY zone, year)
SELECT u.zone, u.year, z.first_year, z.last_year, u.n_records
FROM u JOIN bidding_zones z ON z.zone = u.zone
WHERE u.year < z.first_year OR (z.last_year IS NOT NULL AND u.year > z.last_year)
"""


def approx_distinct_plants(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct plants per unit and the exact record count."""
    return quality.approx_distinct_plants(_records(spark, base))


def approx_quantity_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median and 95th percentile of quantity per production type."""
    return quality.approx_quantity_quantiles(_records(spark, base))


# --- energy figures -------------------------------------------------------------------

def _energy_rows(spark: SparkSession, base: str) -> DataFrame:
    return normalize.kept_records(_records(spark, base), extra=("period_resolution", "resource_mrid"))


def energy_by_type_year(spark: SparkSession, base: str) -> DataFrame:
    """Energy (MWh) per zone, year and production type from the cleaned rows."""
    return energy.energy_by_type_year(_energy_rows(spark, base))


ENERGY_CTE_SQL = f"""
{GENERATION_CTE_SQL},
steps AS (SELECT * FROM {STEPS_SQL}),
points AS (
  SELECT g.*, g.quantity * s.minutes / 60.0 AS energy_mwh
  FROM generation g JOIN steps s ON s.resolution = g.period_resolution
  WHERE g.quantity IS NOT NULL),
energy AS (
  SELECT zone, year, production_type, sum(energy_mwh) AS energy_mwh, count(*) AS n_points
  FROM points GROUP BY zone, year, production_type)
"""

ENERGY_BY_TYPE_YEAR_SQL = f"""
WITH {ENERGY_CTE_SQL}
SELECT * FROM energy
"""


def generation_mix_share(spark: SparkSession, base: str) -> DataFrame:
    """Share of each production type in its unit's yearly energy."""
    return energy.generation_mix_share(energy.energy_by_type_year(_energy_rows(spark, base)))


GENERATION_MIX_SHARE_SQL = f"""
WITH {ENERGY_CTE_SQL},
t AS (SELECT *, sum(energy_mwh) OVER (PARTITION BY zone, year) AS total FROM energy)
SELECT zone, year, production_type, CASE WHEN total > 0 THEN energy_mwh / total END AS share
FROM t
"""


def top_plants_by_energy(spark: SparkSession, base: str) -> DataFrame:
    """The ten plants with the most energy per unit."""
    rows = _energy_rows(spark, base).withColumnRenamed("resource_mrid", "mrid")
    return energy.top_plants_by_energy(rows)


TOP_PLANTS_BY_ENERGY_SQL = f"""
WITH {ENERGY_CTE_SQL},
p AS (SELECT zone, year, resource_mrid AS mrid, sum(energy_mwh) AS energy_mwh
      FROM points GROUP BY zone, year, resource_mrid),
r AS (SELECT *, row_number() OVER (PARTITION BY zone, year ORDER BY energy_mwh DESC, mrid) AS rk
      FROM p)
SELECT zone, year, CAST(rk AS INTEGER) AS rank, mrid, energy_mwh FROM r WHERE rk <= 10
"""


def daily_peak_by_zone(spark: SparkSession, base: str) -> DataFrame:
    """Each zone's highest total output per UTC day and when it first occurred."""
    return energy.daily_peak_by_zone(normalize.kept_records(_records(spark, base)))


DAILY_PEAK_BY_ZONE_SQL = f"""
WITH {GENERATION_CTE_SQL},
t AS (SELECT zone, timestamp, sum(quantity) AS total FROM generation
      WHERE timestamp IS NOT NULL AND quantity IS NOT NULL GROUP BY zone, timestamp),
d AS (SELECT *, CAST(timezone('UTC', timestamp) AS DATE) AS day,
             row_number() OVER (PARTITION BY zone, CAST(timezone('UTC', timestamp) AS DATE)
                                ORDER BY total DESC, timestamp) AS rk FROM t)
SELECT zone, day, total AS peak_mw, timestamp AS peak_at FROM d WHERE rk = 1
"""


def generation_with_zone_info(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned generation rows with the zone's country and area name."""
    return energy.generation_with_zone_info(generation_rows(spark, base),
                                            read_table(spark, base, "bidding_zones"))


GENERATION_WITH_ZONE_INFO_SQL = f"""
WITH {GENERATION_CTE_SQL}
SELECT g.zone, g.year, g.row_index, z.country, z.area_name, g.production_type, g.quantity,
       g.timestamp
FROM generation g LEFT JOIN bidding_zones z ON z.zone = g.zone
"""



def plant_capacity_estimate(spark: SparkSession, base: str) -> DataFrame:
    """Estimated capacity (99th percentile output) of every plant per zone and year."""
    rows = _energy_rows(spark, base).withColumnRenamed("resource_mrid", "mrid")
    return energy.plant_capacity_estimate(rows)


def hourly_output_profile(spark: SparkSession, base: str) -> DataFrame:
    """Mean and peak output per zone, production type and UTC hour of day."""
    return energy.hourly_output_profile(normalize.kept_records(_records(spark, base)))


HOURLY_OUTPUT_PROFILE_SQL = f"""
WITH {GENERATION_CTE_SQL}
SELECT zone, production_type, CAST(hour(timezone('UTC', timestamp)) AS INTEGER) AS hour,
       avg(quantity) AS mean_mw, max(quantity) AS peak_mw, count(*) AS n_points
FROM generation WHERE timestamp IS NOT NULL AND quantity IS NOT NULL
GROUP BY 1, 2, 3
"""


def series_gap_ranges(spark: SparkSession, base: str) -> DataFrame:
    """Runs of missing time steps inside each plant series, as start, end and length."""
    return quality.series_gap_ranges(_records(spark, base))


SERIES_GAP_RANGES_SQL = f"""
WITH r AS (
  SELECT DISTINCT g.zone, g.year, g.resource_mrid AS mrid, g.period_resolution AS resolution,
         CAST(s.minutes AS BIGINT) AS minutes, g.timestamp
  FROM gen_records g JOIN (SELECT * FROM {STEPS_SQL}) s ON s.resolution = g.period_resolution
  WHERE g.timestamp IS NOT NULL),
n AS (
  SELECT *, lead(timestamp) OVER (PARTITION BY zone, year, mrid, resolution ORDER BY timestamp) AS nxt
  FROM r)
SELECT zone, year, mrid, resolution,
       timestamp + to_minutes(minutes) AS gap_start, nxt - to_minutes(minutes) AS gap_end,
       CAST(ceil((epoch_us(nxt) - epoch_us(timestamp)) / (minutes * 60000000.0)) - 1 AS BIGINT)
         AS n_missing
FROM n WHERE epoch_us(nxt) - epoch_us(timestamp) > minutes * 60000000
"""


def series_completeness(spark: SparkSession, base: str) -> DataFrame:
    """Share of expected time steps present in each plant's series."""
    return quality.series_completeness(_records(spark, base))


SERIES_COMPLETENESS_SQL = f"""
WITH r AS (
  SELECT g.*, s.minutes FROM gen_records g JOIN (SELECT * FROM {STEPS_SQL}) s
    ON s.resolution = g.period_resolution
  WHERE g.timestamp IS NOT NULL),
a AS (
  SELECT zone, year, resource_mrid AS mrid, period_resolution AS resolution, min(timestamp) AS first_ts,
         max(timestamp) AS last_ts, count(DISTINCT timestamp) AS n_points, any_value(minutes) AS minutes
  FROM r GROUP BY zone, year, resource_mrid, period_resolution)
SELECT zone, year, mrid, resolution, first_ts, last_ts, n_points,
       CAST(floor((epoch_us(last_ts) - epoch_us(first_ts)) / (minutes * 60000000.0)) + 1 AS BIGINT)
         AS expected_points,
       n_points / (floor((epoch_us(last_ts) - epoch_us(first_ts)) / (minutes * 60000000.0)) + 1)
         AS completeness
FROM a
"""
