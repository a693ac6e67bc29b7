"""Jobs over raw API responses (``api_responses``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridseries.operators import documents, normalize, open_records, outages
from gridseries.functions.timestamps import utc_date
from gridseries.plans.common import CODES_SQL, STEPS_SQL
from gridseries.session import new_run_dir
from gridseries.sources.tables import read_table


def _responses(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "api_responses")


# Points of OK object bodies, in SQL: one row per point with raw attributes,
# 0-based positions and the derived UTC timestamp.
POINTS_CTE_SQL = f"""
ok AS (
  SELECT response_id, zone, year, fetched_at, body FROM api_responses
  WHERE fetch_state = 'OK' AND (CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END)),
s AS (
  SELECT response_id, zone, year,
         unnest(json_extract(body, '$.time_series[*]')) AS s,
         generate_subscripts(json_extract(body, '$.time_series[*]'), 1) - 1 AS series_pos
  FROM ok WHERE json_type(body, '$.time_series') = 'ARRAY'),
p AS (
  SELECT response_id, zone, year, series_pos,
         json_extract_string(s, '$.mkt_psrtype.psr_type') AS psr_type,
         json_extract_string(s, '$.mkt_psrtype.power_system_resources.name') AS plant_name,
         json_extract_string(s, '$.registered_resource.mrid') AS mrid,
         json_extract_string(s, '$.quantity_measure_unit_name') AS unit,
         unnest(json_extract(s, '$.period[*]')) AS p,
         generate_subscripts(json_extract(s, '$.period[*]'), 1) - 1 AS period_pos
  FROM s WHERE json_type(s, '$.period') = 'ARRAY'),
pt AS (
  SELECT response_id, zone, year, series_pos, period_pos, psr_type, plant_name, mrid, unit,
         json_extract_string(p, '$.start') AS start,
         json_extract_string(p, '$.resolution') AS resolution,
         unnest(json_extract(p, '$.point[*]')) AS pt,
         generate_subscripts(json_extract(p, '$.point[*]'), 1) - 1 AS point_pos
  FROM p WHERE json_type(p, '$.point') = 'ARRAY'),
points AS (
  SELECT response_id, zone, year, CAST(series_pos AS INTEGER) AS series_pos,
         CAST(period_pos AS INTEGER) AS period_pos, CAST(point_pos AS INTEGER) AS point_pos,
         psr_type, plant_name, mrid, unit, start, pt.resolution,
         TRY_CAST(json_extract(pt, '$.position') AS INTEGER) AS position,
         TRY_CAST(json_extract(pt, '$.quantity') AS DOUBLE) AS quantity
  FROM pt),
timed AS (
  SELECT points.*,
         coalesce(try_strptime(start, '%Y-%m-%dT%H:%MZ'),
                  try_strptime(start, '%Y-%m-%dT%H:%M:%SZ'),
                  timezone('UTC', try_strptime(start, '%Y-%m-%dT%H:%M%z')),
                  timezone('UTC', try_strptime(start, '%Y-%m-%dT%H:%M:%S%z')),
                  try_strptime(start, '%Y-%m-%d %H:%M'),
                  try_strptime(start, '%Y-%m-%d %H:%M:%S'))
           + (position - 1) * st.minutes * INTERVAL 1 MINUTE AS timestamp
  FROM points LEFT JOIN (SELECT * FROM {STEPS_SQL}) st ON st.resolution = points.resolution)
"""

# Outcome of every response in SQL (see ``gridseries.operators.documents``).
OUTCOMES_CTE_SQL = f"""
{POINTS_CTE_SQL},
checks AS (
  SELECT response_id, count(*) AS n_records,
         count(psr_type) > 0 AND count(plant_name) > 0 AND count(quantity) > 0
           AND count(unit) > 0 AND count(timestamp) > 0 AS all_fields
  FROM timed GROUP BY response_id),
described AS (
  SELECT r.*, (CASE WHEN json_valid(r.body) THEN json_type(r.body) = 'OBJECT' ELSE false END) AS is_object,
         CASE WHEN NOT (CASE WHEN json_valid(r.body) THEN json_type(r.body) = 'OBJECT' ELSE false END)
              THEN 0
              WHEN json_type(r.body, '$.time_series') = 'ARRAY'
              THEN json_array_length(r.body, '$.time_series') ELSE 0 END AS n_series
  FROM api_responses r),
outcomes AS (
  SELECT d.*,
         CASE WHEN fetch_state = 'UNAVAILABLE' THEN 'UNAVAILABLE'
              WHEN fetch_state = 'REJECTED' OR (fetch_state = 'OK' AND NOT is_object) THEN 'BAD_RESPONSE'
              WHEN fetch_state = 'EMPTY' OR (fetch_state = 'OK' AND n_series = 0) THEN 'NO_DATA'
              WHEN coalesce(c.n_records, 0) = 0 THEN 'MISSING_COLUMNS'
              WHEN NOT c.all_fields THEN 'MISSING_COLUMNS'
              ELSE 'WRITTEN' END AS outcome
  FROM described d LEFT JOIN checks c USING (response_id))
"""

# Generation rows of every OK response taken as its own unit, in SQL.
RESPONSE_GENERATION_CTE_SQL = f"""
numbered AS (
  SELECT t.*, row_number() OVER (PARTITION BY response_id
                                 ORDER BY series_pos, period_pos, point_pos) - 1 AS row_index
  FROM timed t),
passing AS (
  SELECT response_id FROM timed GROUP BY response_id
  HAVING count(psr_type) > 0 AND count(plant_name) > 0 AND count(quantity) > 0
     AND count(unit) > 0 AND count(timestamp) > 0),
response_generation AS (
  SELECT n.zone, n.year, n.response_id, n.row_index, c.label AS production_type, n.plant_name,
         n.quantity, n.unit, n.timestamp
  FROM numbered n JOIN passing USING (response_id)
  JOIN (SELECT * FROM {CODES_SQL}) c ON c.code = n.psr_type)
"""


def decode_responses(spark: SparkSession, base: str) -> DataFrame:
    """Whether each body parses as a document, is empty, and its series/period/point counts."""
    d = documents.decode_responses(_responses(spark, base))
    return d.select("response_id", "fetch_state", "parsed", "empty", "n_series", "n_periods",
                    "n_points")


DECODE_RESPONSES_SQL = """
WITH d AS (
  SELECT response_id, fetch_state, body,
         (CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END) AS obj
  FROM api_responses),
e AS (
  SELECT *, CASE WHEN obj THEN json_extract(body, '$.time_series') IS NULL
                          OR json_type(body, '$.time_series') = 'ARRAY' ELSE false END AS parsed,
         CASE WHEN NOT obj THEN NULL
              WHEN json_type(body, '$.time_series') = 'ARRAY'
              THEN json_extract(body, '$.time_series[*]') END AS ts
  FROM d)
SELECT response_id, fetch_state, parsed,
       body IS NULL OR trim(body) = '' OR trim(body) = 'null'
         OR (CASE WHEN obj THEN json_extract(body, '$.time_series') IS NULL ELSE false END)
         OR (parsed AND coalesce(len(ts), 0) = 0) AS empty,
       CAST(CASE WHEN parsed THEN coalesce(len(ts), 0) ELSE 0 END AS INTEGER) AS n_series,
       CAST(CASE WHEN parsed THEN coalesce(list_sum(list_transform(ts,
              lambda s: coalesce(json_array_length(s, '$.period'), 0))), 0) ELSE 0 END AS INTEGER)
         AS n_periods,
       CAST(CASE WHEN parsed THEN coalesce(list_sum(list_transform(ts,
              lambda s: coalesce(list_sum(list_transform(json_extract(s, '$.period[*]'),
                lambda p: coalesce(json_array_length(p, '$.point'), 0))), 0))), 0) ELSE 0 END AS BIGINT)
         AS n_points
FROM e
"""


def flatten_series(spark: SparkSession, base: str) -> DataFrame:
    """One row per point of every OK object body, with raw attributes and positions."""
    decoded = documents.decode_responses(
        _responses(spark, base).where(F.col("fetch_state") == F.lit("OK")))
    return documents.flatten_series(decoded)


FLATTEN_SERIES_SQL = f"""
WITH {POINTS_CTE_SQL}
SELECT response_id, zone, year, series_pos, period_pos, point_pos, psr_type, plant_name, mrid,
       unit, start, resolution, position, quantity
FROM points
"""


def derive_timestamps(spark: SparkSession, base: str) -> DataFrame:
    """The UTC timestamp of every flattened point."""
    pts = documents.response_points(_responses(spark, base))
    return pts.select("response_id", *documents.POSITION_COLUMNS, "timestamp")


DERIVE_TIMESTAMPS_SQL = f"""
WITH {POINTS_CTE_SQL}
SELECT response_id, series_pos, period_pos, point_pos, timestamp FROM timed
"""


def classify_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """Outcome, 0/1 status and retry flag of every fetch attempt."""
    c = documents.classify_outcomes(_responses(spark, base))
    return c.select("response_id", "zone", "year", "outcome", "status", "retry")


CLASSIFY_OUTCOMES_SQL = f"""
WITH {OUTCOMES_CTE_SQL}
SELECT response_id, zone, year, outcome,
       CAST(CASE WHEN outcome IN ('WRITTEN', 'NO_DATA') THEN 1 ELSE 0 END AS INTEGER) AS status,
       outcome NOT IN ('WRITTEN', 'NO_DATA') AS retry
FROM outcomes
"""


def normalize_response_bodies(spark: SparkSession, base: str) -> DataFrame:
    """Generation rows from each unit's newest OK response."""
    return documents.normalize_response_bodies(_responses(spark, base))


NORMALIZE_RESPONSE_BODIES_SQL = f"""
WITH {POINTS_CTE_SQL},
{RESPONSE_GENERATION_CTE_SQL},
newest AS (
  SELECT response_id FROM (
    SELECT response_id, row_number() OVER (PARTITION BY zone, year
                                           ORDER BY fetched_at DESC, response_id DESC) AS rk
    FROM api_responses WHERE fetch_state = 'OK') WHERE rk = 1)
SELECT g.* FROM response_generation g JOIN newest USING (response_id)
"""


def latest_response_per_unit(spark: SparkSession, base: str) -> DataFrame:
    """Each unit's newest fetch, whatever order the files landed in."""
    latest = documents.latest_per_unit(_responses(spark, base))
    return latest.select("zone", "year", "response_id", "fetch_state", "fetched_at", "landed_at",
                         "n_fetches")


LATEST_RESPONSE_PER_UNIT_SQL = """
SELECT zone, year, response_id, fetch_state, fetched_at, landed_at, n_fetches FROM (
  SELECT *, row_number() OVER (PARTITION BY zone, year ORDER BY fetched_at DESC, response_id DESC) AS rk,
         count(*) OVER (PARTITION BY zone, year) AS n_fetches
  FROM api_responses) WHERE rk = 1
"""


def quarantine_responses(spark: SparkSession, base: str) -> DataFrame:
    """Unusable responses set aside in their own table, read back from it."""
    q = documents.quarantine_responses(_responses(spark, base))
    path = new_run_dir(spark, "quarantine") + "/quarantine"
    q.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


QUARANTINE_RESPONSES_SQL = """
SELECT response_id, zone, year,
       CASE WHEN fetch_state = 'REJECTED' THEN 'rejected'
            WHEN fetch_state = 'UNAVAILABLE' THEN 'unavailable' ELSE 'corrupt' END AS reason,
       body
FROM api_responses
WHERE fetch_state IN ('REJECTED', 'UNAVAILABLE')
   OR (fetch_state = 'OK' AND NOT (CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END))
"""


def body_unit_mismatch(spark: SparkSession, base: str) -> DataFrame:
    """OK responses whose body names another zone or year than their unit."""
    return documents.body_unit_mismatch(_responses(spark, base))


BODY_UNIT_MISMATCH_SQL = """
WITH o AS (
  SELECT response_id, zone, year, body FROM api_responses
  WHERE fetch_state = 'OK' AND (CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END)),
b AS (
  SELECT response_id, zone, year,
         CASE WHEN json_type(body, '$.zone') = 'VARCHAR' THEN json_extract_string(body, '$.zone') END
           AS body_zone,
         CASE WHEN json_type(body, '$.year') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract(body, '$.year') AS INTEGER) END AS body_year
  FROM o)
SELECT * FROM b WHERE body_zone IS DISTINCT FROM zone OR body_year IS DISTINCT FROM year
"""


def series_position_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Periods whose point positions do not run 1, 2, 3, ... without repeats."""
    decoded = documents.decode_responses(
        _responses(spark, base).where(F.col("fetch_state") == F.lit("OK")))
    return documents.series_position_gaps(documents.flatten_series(decoded))


SERIES_POSITION_GAPS_SQL = f"""
WITH {POINTS_CTE_SQL},
g AS (
  SELECT response_id, series_pos, period_pos, count(*) AS n_points, min(position) AS min_pos,
         max(position) AS max_pos, count(DISTINCT position) AS n_distinct
  FROM points WHERE position IS NOT NULL GROUP BY response_id, series_pos, period_pos)
SELECT * FROM g
WHERE min_pos <> 1 OR n_distinct < max_pos - min_pos + 1 OR n_distinct < n_points
"""


def landing_delay_by_day(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC fetch day: files, files landing over a day late, max and mean delay."""
    r = _responses(spark, base)
    delay = (F.unix_micros("landed_at") - F.unix_micros("fetched_at")) / F.lit(1e6)
    return (r.select(utc_date("fetched_at").alias("day"), delay.alias("d"))
            .groupBy("day")
            .agg(F.count(F.lit(1)).alias("n_files"), F.count_if(F.col("d") > 86400).alias("n_late"),
                 F.max("d").cast("double").alias("max_delay_s"),
                 F.avg("d").cast("double").alias("mean_delay_s")))


LANDING_DELAY_BY_DAY_SQL = """
WITH d AS (
  SELECT CAST(timezone('UTC', fetched_at) AS DATE) AS day,
         (epoch_us(landed_at) - epoch_us(fetched_at)) / 1e6 AS d
  FROM api_responses)
SELECT day, count(*) AS n_files, count(*) FILTER (WHERE d > 86400) AS n_late,
       CAST(max(d) AS DOUBLE) AS max_delay_s, CAST(avg(d) AS DOUBLE) AS mean_delay_s
FROM d GROUP BY day
"""


def union_records(spark: SparkSession, base: str) -> DataFrame:
    """Flat records and flattened response points in one table, matched by column name."""
    recs = (read_table(spark, base, "gen_records")
            .withColumn("source", F.lit("records"))
            .withColumnRenamed("record_id", "source_id"))
    pts = documents.response_points(_responses(spark, base)).select(
        F.lit("responses").alias("source"), F.col("response_id").alias("source_id"), "zone", "year",
        "psr_type", F.col("plant_name").alias("resource_name"),
        F.col("mrid").alias("resource_mrid"), F.col("quantity").alias("point_quantity"),
        F.col("unit").alias("quantity_measure_unit_name"),
        F.col("resolution").alias("period_resolution"),
        F.col("position").alias("point_position"), "timestamp", "start")
    both = normalize.union_records(recs, pts)
    return both.select("source", "source_id", "zone", "year", "psr_type", "resource_name",
                       "resource_mrid", "point_quantity", "quantity_measure_unit_name",
                       "period_resolution", "point_position", "timestamp")


UNION_RECORDS_SQL = f"""
WITH {POINTS_CTE_SQL}
SELECT 'records' AS source, record_id AS source_id, zone, year, psr_type, resource_name,
       resource_mrid, point_quantity, quantity_measure_unit_name, period_resolution,
       point_position, timestamp
FROM gen_records
UNION ALL
SELECT 'responses', response_id, zone, year, psr_type, plant_name, mrid, quantity, unit,
       resolution, position, timestamp
FROM timed
"""


def outage_episodes(spark: SparkSession, base: str) -> DataFrame:
    """The platform's outages, the units they hit and how many of these still need fetching."""
    return outages.outage_episodes(_responses(spark, base))


OUTAGE_EPISODES_SQL = f"""
WITH {OUTCOMES_CTE_SQL},
sequence AS (SELECT *, row_number() OVER (ORDER BY fetched_at, response_id) AS pos FROM outcomes),
grouped AS (SELECT *, count(*) FILTER (WHERE fetch_state <> 'UNAVAILABLE') OVER (ORDER BY pos) AS answered FROM sequence),
failed AS (SELECT * FROM grouped WHERE fetch_state = 'UNAVAILABLE'),
finished AS (SELECT zone, year, max(pos) AS last FROM sequence WHERE outcome IN ('WRITTEN', 'NO_DATA') GROUP BY zone, year)
SELECT arg_min(e.response_id, e.pos) AS first_response_id, min(e.fetched_at) AS started_at,
       (SELECT min(q.fetched_at) FROM sequence q WHERE q.pos = max(e.pos) + 1) AS ended_at,
       count(*) AS n_attempts, count(DISTINCT (e.zone, e.year)) AS n_units,
       count(DISTINCT CASE WHEN coalesce(d.last, 0) < e.pos THEN (e.zone, e.year) END) AS n_open
FROM failed e LEFT JOIN finished d ON d.zone = e.zone AND d.year = e.year GROUP BY e.answered
"""


def tabulate_open_responses(spark: SparkSession, base: str) -> DataFrame:
    """Write all records with every field found as one table, and report which fields each unit has.

    Units that lack a required field are written beside the records, as ``rejected``.
    """
    folder = new_run_dir(spark, "open-records")
    levels = open_records.record_levels(_responses(spark, base)).checkpoint()
    fields = open_records.open_fields(levels)
    profile = open_records.profile_fields(levels, fields).checkpoint()
    open_records.record_table(levels, fields, profile).write.parquet(f"{folder}/records")
    open_records.units_to_reject(profile).write.parquet(f"{folder}/rejected")
    return profile
